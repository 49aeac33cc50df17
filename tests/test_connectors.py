"""Connectors checked without live services: option building and the
mapping between Kafka-shaped rows and the feed layout."""

from __future__ import annotations

import datetime as dt

from shopflow.schema import FEED_SCHEMA
from shopflow.sources import kafka, messages


def test_source_options():
    opts = kafka.kafka_source_options("b1:9092,b2:9092", "orders", max_offsets_per_trigger=5000,
                                      min_partitions=64)
    assert opts["minPartitions"] == "64"
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "orders"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "5000"


def test_kafka_rows_become_feed_rows(spark):
    # Made-up rows in the shape Spark's Kafka source produces.
    ts = dt.datetime(2026, 3, 2, 0, 0, 1)
    raw = spark.createDataFrame(
        [(None, b'{"num":1,"totalPrice":2,"orderTimeSeries":3}', "orders", 0, 7, ts, 0),
         (None, b"  ", "orders", 1, 8, ts, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    feed = kafka.as_feed(raw)
    assert [(f.name, f.dataType) for f in feed.schema.fields] == \
        [(f.name, f.dataType) for f in FEED_SCHEMA.fields]
    valid = messages.valid_orders(messages.decode_orders(messages.drop_blank(feed), keep=("feed_offset",)))
    assert [r.feed_offset for r in valid.collect()] == [7]


def test_topic_messages_are_unkeyed_text(spark):
    df = spark.createDataFrame([('{"a":1}',)], "value string")
    msgs = kafka.to_topic_messages(df)
    assert [(f.name, f.dataType.simpleString()) for f in msgs.schema.fields] == \
        [("key", "string"), ("value", "string")]
    assert msgs.first().key is None
