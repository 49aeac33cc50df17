"""Order messages: blank filtering, tolerant JSON decoding, validation, encoding.

Decoding reads every field as text with ``from_json`` (single-quoted and
unquoted field names allowed, unknown fields and text after the first object
ignored), then types each field with ``try_cast``. All of it is built-in
column expressions, so a whole topic decodes inside whole-stage code
generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY, integral
from ..schema import CORRUPT, WIRE_TEXT_SCHEMA, WIRE_TO_COLUMN

# Anything but ASCII white space (space, tab, CR, LF, FF, VT) and Unicode
# space separators.
NON_BLANK = r"[^\s\p{Zs}]"

JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "columnNameOfCorruptRecord": CORRUPT,
    "mode": "PERMISSIVE",
}


def is_blank(value: Column) -> Column:
    """True for null, empty and white-space-only text."""
    return value.isNull() | ~value.rlike(NON_BLANK)


def drop_blank(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop null, empty and white-space-only messages; nothing else is filtered."""
    return df.where(F.col(col).rlike(NON_BLANK))


def decode_orders(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode JSON order text into typed order columns plus ``decoded``.

    ``decoded`` is true when the text, trimmed, starts with one JSON object;
    arrays, scalars, ``null`` and truncated text give false with every field
    null. ``{}`` decodes, with every field null. Text fields keep their text
    (a JSON number becomes its text); ``event_ms`` and ``num`` are the integer
    value of an integral number or numeric string; ``price`` and
    ``total_price`` round half up to cents; ``phone`` is null unless integral.
    ``total_exact`` keeps the unrounded total for threshold tests.
    """
    # The parser itself takes form feeds and vertical tabs for content.
    text = F.btrim(F.col(col), F.lit(" \t\n\x0b\f\r"))
    j = F.from_json(text, WIRE_TEXT_SCHEMA, JSON_OPTIONS)
    # Parsing happens once per message inside a one-element explode: a filter
    # on the decoded fields cannot be pushed below it, so the optimizer never
    # copies the parse into filter predicates.
    parsed = df.select(*keep, F.col(col).alias("_raw"), F.explode(F.array(j)).alias("_j"))
    ok = (F.col("_j").isNotNull() & F.col(f"_j.{CORRUPT}").isNull()
          & F.col("_raw").rlike(r"^\s*\{"))

    def field(name: str) -> Column:
        return F.when(ok, F.col(f"_j.{name}"))

    cols = [F.col(k) for k in keep] + [ok.alias("decoded")]
    for wire, name in WIRE_TO_COLUMN.items():
        v = field(wire)
        if wire == "orderTimeSeries":
            cols.append(integral(v, "bigint").alias("event_ms"))
        elif wire == "num":
            cols.append(integral(v, "int").alias("num"))
        elif wire in ("price", "totalPrice"):
            cols.append(v.try_cast(MONEY).alias(name))
        elif wire == "phone":
            cols.append(integral(v, "bigint").alias("phone"))
        else:
            cols.append(v.alias(name))
    cols.append(field("totalPrice").try_cast("decimal(38,10)").alias("total_exact"))
    return parsed.select(*cols)


def is_valid(decoded: DataFrame | None = None) -> Column:
    """A decoded message is a complete order: numeric time, quantity and total."""
    return (F.col("decoded") & F.col("event_ms").isNotNull() & F.col("num").isNotNull()
            & F.col("total_price").isNotNull())


def valid_orders(decoded: DataFrame, on_error: str = "drop") -> DataFrame:
    """Keep complete orders. ``on_error="drop"`` skips the rest, so one bad
    record cannot stall a stream; ``"fail"`` raises on the first bad one."""
    if on_error == "drop":
        return decoded.where(is_valid())
    if on_error == "fail":
        return decoded.where(F.when(is_valid(), F.lit(True)).otherwise(
            F.raise_error(F.lit("invalid order record"))))
    raise ValueError("on_error must be 'drop' or 'fail'")


def metric_columns(decoded: DataFrame, threshold: float = 3000) -> DataFrame:
    """Add the metric inputs ``amount`` and ``high_value`` to decoded orders."""
    return decoded.withColumns({
        "amount": F.col("total_price"),
        "high_value": F.col("total_exact") > F.lit(threshold),
    })


def read_lines_strict(lines: DataFrame, line_col: str = "line",
                      keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Decode export-file lines, failing the whole read on any invalid line.

    The check is a filter that raises, so it stays in the plan whatever
    columns a caller selects, and a failing job commits no output.
    """
    return valid_orders(decode_orders(lines, line_col, keep), on_error="fail")


def encode_orders(orders: DataFrame) -> Column:
    """Wire JSON of landed orders: camel-case names, nulls left out.

    Numbers stay JSON numbers that read back to the same double or integer.
    """
    fields = [F.col(col).alias(wire) for wire, col in WIRE_TO_COLUMN.items()
              if col in orders.columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
