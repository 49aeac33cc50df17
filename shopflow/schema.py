"""The order record: wire field names and the typed columns we use.

Orders travel as one JSON object per message or file line, with camel-case
field names. Landed tables use the snake-case column names below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wire name -> column name, in the order of the wire format.
WIRE_TO_COLUMN = {
    "orderId": "order_id",
    "userName": "user_name",
    "gender": "gender",
    "goods": "goods",
    "goodsType": "goods_type",
    "brand": "brand",
    "orderTime": "order_time",
    "orderTimeSeries": "order_time_series",
    "price": "price",
    "num": "num",
    "totalPrice": "total_price",
    "status": "status",
    "address": "address",
    "phone": "phone",
}

TEXT_FIELDS = ["orderId", "userName", "gender", "goods", "goodsType", "brand",
               "orderTime", "status", "address"]

CORRUPT = "_corrupt_record"

# Every field is read as text and typed afterwards: a numeric JSON schema
# would reject quoted numbers ("8") and integral decimals (2.0).
WIRE_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in WIRE_TO_COLUMN]
    + [T.StructField(CORRUPT, T.StringType())])

LANDED_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("goods", T.StringType()),
    T.StructField("goods_type", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("order_time", T.StringType()),
    T.StructField("order_time_series", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("num", T.IntegerType()),
    T.StructField("total_price", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("phone", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
