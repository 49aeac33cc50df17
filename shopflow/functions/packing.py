"""Compact text values of the result store and JSON map entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .money import integral, truncated


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack_values(sep: str, *cols: Column | str) -> Column:
    """Join values as text with ``sep``: ``'<ms>:<units>'``, ``'<units>,<amount>'``."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def unpack_point(text: Column | str, default_time_ms: int | Column) -> tuple[Column, Column]:
    """Split ``'<ms>:<units>'`` into (time_ms, units).

    Without ``':'`` the whole text is the units and the time is
    ``default_time_ms``. White space around parts is ignored; a part that is
    not an integer gives null.
    """
    t = F.trim(_col(text))
    has_sep = t.contains(":")
    default = default_time_ms if isinstance(default_time_ms, Column) else F.lit(default_time_ms)
    before = F.regexp_extract(t, r"(?s)^([^:]*):(.*)$", 1)
    after = F.regexp_extract(t, r"(?s)^([^:]*):(.*)$", 2)
    time_ms = F.when(has_sep, integral(F.trim(before))).otherwise(default.cast("bigint"))
    units = integral(F.trim(F.when(has_sep, after).otherwise(t)))
    return time_ms, units


def json_number(doc: Column | str, key: str, default: int | None = 0) -> Column:
    """Integer part of entry ``key`` of a JSON object, quoted or not.

    ``{"男":"16.00","女":2.0}`` gives 16 for ``男``. A missing or non-numeric
    entry, or a document that is not a JSON object, gives ``default``.
    """
    m = F.from_json(_col(doc), "map<string,string>")
    raw = F.try_element_at(m, F.lit(key))
    value = truncated(raw.try_cast("decimal(38,18)"))
    return value if default is None else F.coalesce(value, F.lit(default).cast("bigint"))
