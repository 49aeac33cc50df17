"""The dashboard's key-value result store as DataFrames.

The store holds text: scalars ``(store_key, null, value)`` and hashes
``(store_key, field, value)``. These operators read it as typed numbers,
merge new results into it, and render merged values back to text.

Merges are written as *union then aggregate* rather than joins: the state
and the delta are stacked and summed per key, which is an additive upsert
(known keys add, new keys insert, the rest stay) with partial aggregation and
no skew from large hashes. The result is the new absolute value, so writing
it again after a retried batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clock
from ..functions.money import MONEY_SUM, STORED_NUMBER, exact_number, money_text, stored_number, truncated
from ..functions.packing import pack_values, unpack_point

UNIT_KEYS = ["total_units", "gender_units", "category_units", "brand_units"]
AMOUNT_KEYS = ["total_amount", "gender_amount", "category_amount", "brand_amount",
               "user_high_value_amount"]
NUMERIC_KEYS = ["total_units", "total_amount", "gender_units", "gender_amount",
                "gender_order_count", "category_units", "category_amount", "brand_units",
                "brand_amount", "user_high_value_amount"]
SLOT_KEY = "slot_gender_units"
MINUTE_KEY, MINUTES_KEY = "latest_minute", "minute_series"


def read_numbers(store: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(store_key, field, number)``: stored text read as a decimal number.

    Plain, decimal and exponent forms are read and rounded half up to two
    places; anything else is null (an absent value).
    """
    keys = NUMERIC_KEYS if keys is None else keys
    return (store.where(F.col("store_key").isin(*keys))
            .select("store_key", "field", stored_number("value").alias("number")))


def scalar(store: DataFrame, key: str) -> Column:
    """Aggregate expression picking the exact value of scalar ``key``."""
    return F.max(F.when(F.col("store_key") == key, exact_number("value")))


def accumulate(state: DataFrame, delta: DataFrame, keys: list[str],
               value: str = "value", changed: bool = False) -> DataFrame:
    """Additive upsert: sum ``value`` per ``keys`` over state and delta.

    A key on one side keeps its value. A null value counts as absent: an
    unreadable stored value leaves the delta alone, and with no delta the
    key has no row. With ``changed`` only keys of the delta are returned.
    """
    both = state.select(*keys, value, F.lit(False).alias("_new")) \
        .unionByName(delta.select(*keys, value, F.lit(True).alias("_new"))).where(F.col(value).isNotNull())
    sums = both.groupBy(*keys).agg(F.sum(value).alias(value), F.max("_new").alias("_new"))
    return (sums.where("_new") if changed else sums).drop("_new")


def replace_latest(state: DataFrame, delta: DataFrame, keys: list[str],
                   value: str = "value") -> DataFrame:
    """Last write wins per key: the delta's value where it has one, else the
    state's. Null (unreadable) stored values count as absent."""
    both = (state.where(F.col(value).isNotNull()).select(*keys, value, F.lit(0).alias("_w"))
            .unionByName(delta.select(*keys, value, F.lit(1).alias("_w"))))
    return both.groupBy(*keys).agg(F.max_by(value, "_w").alias(value))


def newest(points: DataFrame, time_col: str = "time_ms", priority: str = "_w") -> DataFrame:
    """The single newest point (largest time; on a tie the higher priority)."""
    best = F.max_by(F.struct(*[c for c in points.columns]), F.struct(time_col, priority))
    return points.agg(best.alias("_p")).select("_p.*")


def accumulate_scalar(state: DataFrame, delta: DataFrame, value: str = "value") -> DataFrame:
    """Add a delta to one stored total; a missing total starts from the delta."""
    return accumulate(state.withColumn("_one", F.lit(1)), delta.withColumn("_one", F.lit(1)),
                      ["_one"], value).drop("_one")


def accumulate_keyed(state: DataFrame, delta: DataFrame, keys: list[str],
                     value: str = "value") -> DataFrame:
    """Additive upsert per key (see :func:`accumulate`)."""
    return accumulate(state, delta, keys, value)


def accumulate_maps(state: DataFrame, delta: DataFrame, key: str, map_col: str) -> DataFrame:
    """Merge map values per key: shared entries add, one-sided entries stay.

    Maps are exploded to ``(key, entry, value)`` rows, summed as an additive
    upsert, and collected back into one map per key.
    """
    def entries(df: DataFrame) -> DataFrame:
        return df.select(key, F.explode(map_col).alias("_entry", "_value"))
    summed = accumulate(entries(state), entries(delta), [key, "_entry"], "_value")
    return summed.groupBy(key).agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct("_entry", "_value")))).alias(map_col))


def replace_scalar(state: DataFrame, delta: DataFrame, order_by: str) -> DataFrame:
    """Keep only the newest value (largest ``order_by``; a tie goes to the delta)."""
    both = state.withColumn("_w", F.lit(0)).unionByName(delta.withColumn("_w", F.lit(1)))
    return newest(both, order_by, "_w").drop("_w")


def replace_keyed(state: DataFrame, delta: DataFrame, keys: list[str],
                  value: str = "value") -> DataFrame:
    """Upsert where the last write per key wins (see :func:`replace_latest`)."""
    return replace_latest(state, delta, keys, value)


def stored_slot_entries(store: DataFrame) -> DataFrame:
    """``(slot, gender, units)`` entries of the stored slot documents.

    A document that is not a JSON object counts as ``{}``; an entry whose
    value is not a number is ignored; numbers keep their integer part.
    """
    docs = store.where(F.col("store_key") == SLOT_KEY)
    m = F.from_json(F.col("value"), "map<string,string>")
    entries = docs.select(F.col("field").alias("slot"),
                          F.explode_outer(m).alias("gender", "_text"))
    return entries.select("slot", "gender",
                          truncated(F.col("_text").try_cast("decimal(38,18)")).alias("units"))


def slot_documents(entries: DataFrame, slots: DataFrame | None = None) -> DataFrame:
    """One ``(slot, doc)`` row per slot: a compact JSON object gender -> units.

    Keys are in code-point order, values JSON integers, characters
    unescaped. Null genders and null units are left out. ``slots`` may list
    slots that must appear even with no entries (as ``{}``).
    """
    e = entries.where(F.col("gender").isNotNull() & F.col("units").isNotNull()) \
        .select("slot", F.struct("gender", F.col("units").cast("bigint").alias("units")).alias("_e"))
    if slots is not None:
        e = e.unionByName(slots.select("slot", F.lit(None).cast(e.schema["_e"].dataType).alias("_e")))
    docs = e.groupBy("slot").agg(F.array_sort(F.collect_list("_e")).alias("_entries"))
    return docs.select("slot", F.to_json(F.map_from_entries("_entries")).alias("doc"))


def merge_slot_maps(store: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge per-slot gender units into the stored slot maps: ``(slot, gender, units)``.

    Shared genders add up; genders on one side are kept. Delta rows with a
    null gender are skipped.
    """
    stored = stored_slot_entries(store).where(F.col("gender").isNotNull())
    d = delta.where(F.col("gender").isNotNull()).select("slot", "gender", "units")
    return accumulate(stored, d, ["slot", "gender"], "units")


def number_text(store_key: Column, number: Column) -> Column:
    """Merged number as store text: integers for unit keys, two decimals otherwise."""
    return F.when(store_key.isin(*UNIT_KEYS), truncated(number).cast("string")) \
        .otherwise(money_text(number))


def plain_text(store_key: Column, number: Column) -> Column:
    """A number as store text that reads back as the same number: whole units without decimals."""
    whole = store_key.isin(*UNIT_KEYS, MINUTES_KEY, "gender_order_count") & (number == truncated(number))
    return F.when(whole, truncated(number).cast("string")).otherwise(money_text(number))


def add_numbers(store: DataFrame, delta: DataFrame) -> DataFrame:
    """Store rows that change when ``delta`` (store_key, field, number) is added to scalars and hashes.

    A missing or unreadable stored number starts from the delta.
    """
    stored = store.select("store_key", "field", stored_number("value").alias("number"))
    sums = accumulate(stored, delta, ["store_key", "field"], "number", changed=True)
    return sums.select("store_key", "field", plain_text(F.col("store_key"), F.col("number")).alias("value"))


def add_slot_units(store: DataFrame, delta: DataFrame) -> DataFrame:
    """Store rows of the slot maps that change when ``delta`` (slot, gender, units) is merged in."""
    touched = delta.where("gender is not null").select("slot").distinct()
    entries = merge_slot_maps(store, delta).join(touched, "slot", "left_semi")
    return slot_documents(entries).select(F.lit(SLOT_KEY).alias("store_key"), F.col("slot").alias("field"), F.col("doc").alias("value"))


def latest_minute(store: DataFrame) -> DataFrame:
    """``(time_ms, units)`` of the stored minute point; no row if it is missing or unreadable."""
    time_ms, units = unpack_point("value", 0)
    points = store.where((F.col("store_key") == MINUTE_KEY) & F.col("value").contains(":"))
    return points.select(time_ms.alias("time_ms"), units.alias("units")).where("time_ms is not null and units is not null")


def replace_minute(store: DataFrame, point: DataFrame) -> DataFrame:
    """The minute point's store row after ``point`` (time_ms, units): an older one never replaces a newer."""
    return (replace_scalar(latest_minute(store), point, "time_ms").where("time_ms is not null")
            .select(F.lit(MINUTE_KEY).alias("store_key"), F.lit(None).cast("string").alias("field"), pack_values(":", "time_ms", "units").alias("value")))


def replace_numbers(delta: DataFrame) -> DataFrame:
    """Store rows that put the numbers of ``delta`` (store_key, field, number) in place of the stored ones."""
    return delta.select("store_key", "field", plain_text(F.col("store_key"), F.col("number")).alias("value"))


def to_metric_rows(df: DataFrame, key: str, measures: list[str] = ("units", "amount")) -> DataFrame:
    """One ``(key, measure, value)`` text row per key and measure.

    Units become plain integer text, amounts decimals with two places and no
    exponent. Either measure can be left out.
    """
    texts = [F.struct(F.lit(m).alias("measure"), (F.col(m).cast("string") if m == "units" else money_text(m)).alias("value"))
             for m in measures]
    return df.select(key, F.inline(F.array(*texts)))


def slot_label_columns(label: str = "slot") -> list[Column]:
    return [clock.label_hour(label).alias("hour"), clock.label_slot_no(label).alias("slot_no")]


__all__ = [
    "AMOUNT_KEYS", "MONEY_SUM", "NUMERIC_KEYS", "SLOT_KEY", "STORED_NUMBER",
    "UNIT_KEYS", "accumulate", "merge_slot_maps", "newest", "number_text", "read_numbers",
    "replace_latest", "scalar", "slot_documents", "slot_label_columns", "stored_slot_entries",
    "to_metric_rows",
]
