"""Event-time arithmetic on epoch milliseconds.

Windows, slots and formatted times are computed from epoch milliseconds with
integer arithmetic, so results do not depend on the session time zone. A zone
is an explicit parameter: ``"UTC"``, a fixed offset such as ``"+08:00"``, or
a region name such as ``"Asia/Shanghai"``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
SLOT_MS = 10 * MS_PER_MINUTE

_UNITS = {
    "millisecond": 1, "second": MS_PER_SECOND, "minute": MS_PER_MINUTE,
    "hour": MS_PER_HOUR, "day": MS_PER_DAY,
}
_OFFSET = re.compile(r"^(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_ms(text: str | int) -> int:
    """Milliseconds in a duration such as ``"1 minute"`` or ``"5 seconds"``."""
    if isinstance(text, int):
        return text
    parts = text.strip().lower().split()
    if len(parts) != 2:
        raise ValueError(f"duration must be '<n> <unit>', got {text!r}")
    unit = parts[1].rstrip("s")
    if unit not in _UNITS:
        raise ValueError(f"unknown duration unit in {text!r}")
    return int(parts[0]) * _UNITS[unit]


def fixed_offset_ms(tz: str) -> int | None:
    """Offset of ``tz`` in ms when it is UTC or a fixed offset, else None."""
    t = tz.strip()
    if t.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return 0
    m = _OFFSET.match(t)
    if not m:
        return None
    sign = -1 if m.group(1) == "-" else 1
    return sign * (int(m.group(2)) * MS_PER_HOUR + int(m.group(3) or 0) * MS_PER_MINUTE)


def local_ms(ms: Column | str, tz: str = "UTC") -> Column:
    """Epoch ms shifted to the wall clock of ``tz`` (still a long)."""
    c = _col(ms)
    off = fixed_offset_ms(tz)
    if off is not None:
        return c + F.lit(off) if off else c
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(c), tz))


def floor_to(ms: Column | str, step_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``step_ms`` holding ``ms``."""
    c = _col(ms)
    return c - F.pmod(c, F.lit(step_ms))


def window_start_ms(ms: Column | str, size: str | int = "1 minute") -> Column:
    return floor_to(ms, duration_ms(size))


def window_end_ms(ms: Column | str, size: str | int = "1 minute") -> Column:
    return floor_to(ms, duration_ms(size)) + F.lit(duration_ms(size))


def to_timestamp_ms(ms: Column | str) -> Column:
    """Epoch ms as a timestamp (an instant)."""
    return F.timestamp_millis(_col(ms))


def slot_parts(ms: Column | str, tz: str = "UTC") -> tuple[Column, Column]:
    """(hour 0-23, slot number 1-6) of the ten-minute slot of the day."""
    tod = F.pmod(local_ms(ms, tz), F.lit(MS_PER_DAY))
    hour = ((tod - F.pmod(tod, F.lit(MS_PER_HOUR))) / MS_PER_HOUR).cast("int")
    in_hour = F.pmod(tod, F.lit(MS_PER_HOUR))
    slot_no = ((in_hour - F.pmod(in_hour, F.lit(SLOT_MS))) / SLOT_MS).cast("int") + 1
    return hour, slot_no


def slot_label_of(hour: Column, slot_no: Column) -> Column:
    """``'<hour>.<slot>h'``, unpadded: ``'0.1h'`` to ``'23.6h'``."""
    return F.format_string("%d.%dh", hour, slot_no)


def slot_label(ms: Column | str, tz: str = "UTC") -> Column:
    """Ten-minute slot of the day of an epoch-ms time; no date is kept."""
    hour, slot_no = slot_parts(ms, tz)
    return slot_label_of(hour, slot_no)


def label_hour(label: Column | str) -> Column:
    """Hour part of a slot label such as ``'13.4h'``."""
    return F.regexp_extract(_col(label), r"^(\d+)\.(\d+)h$", 1).try_cast("int")


def label_slot_no(label: Column | str) -> Column:
    """Slot-number part of a slot label such as ``'13.4h'``."""
    return F.regexp_extract(_col(label), r"^(\d+)\.(\d+)h$", 2).try_cast("int")


ORDER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_order_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC time; null if it does not fit.

    Null, empty, slashed or otherwise different text and impossible dates
    give null, never an error. The pattern is needed because the cast also
    takes shorter and longer forms.
    """
    t = _col(text)
    return F.when(t.rlike(ORDER_TIME_PATTERN), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def order_time_slot(text: Column | str) -> Column:
    """Slot label read from order-time text; null when the text does not parse."""
    no_time = slot_label(F.lit(None).cast("long"))
    # The parsed time stands only inside the label, so that Spark computes it once per row; under a
    # condition on it, it would be parsed again for every use.
    return F.nullif(slot_label(F.unix_millis(parse_order_time(text))), no_time)


def format_millis(ms: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss",
                  tz: str = "UTC") -> Column:
    """Format epoch ms in zone ``tz``; milliseconds are dropped, not rounded.

    ``pattern`` may be ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss``.
    """
    if pattern not in ("yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss"):
        raise ValueError(f"unsupported pattern {pattern!r}")
    sep = pattern[4]
    wall = local_ms(ms, tz)
    tod = F.pmod(wall, F.lit(MS_PER_DAY))
    day = F.date_from_unix_date(((wall - tod) / MS_PER_DAY).cast("int"))
    hh = ((tod - F.pmod(tod, F.lit(MS_PER_HOUR))) / MS_PER_HOUR).cast("int")
    mi = F.pmod(tod, F.lit(MS_PER_HOUR))
    mm = ((mi - F.pmod(mi, F.lit(MS_PER_MINUTE))) / MS_PER_MINUTE).cast("int")
    se = F.pmod(tod, F.lit(MS_PER_MINUTE))
    ss = ((se - F.pmod(se, F.lit(MS_PER_SECOND))) / MS_PER_SECOND).cast("int")
    return F.when(
        _col(ms).isNotNull(),
        F.format_string(f"%04d{sep}%02d{sep}%02d %02d:%02d:%02d",
                        F.year(day), F.month(day), F.dayofmonth(day), hh, mm, ss))
