"""The order topic on Kafka: subscribe as a stream, publish JSON messages.

These need Spark's Kafka connector (``spark-sql-kafka``) on the classpath;
without it Spark reports the missing ``kafka`` data source when the query
starts. Everything downstream takes the ``value`` text column, so tests and
replays feed the same code from a table of messages instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_source_options(servers: str, topic: str, starting: str = "earliest",
                         max_offsets_per_trigger: int | None = None,
                         min_partitions: int | None = None) -> dict[str, str]:
    """Options that subscribe to one topic, starting at ``starting`` when no
    offsets are checkpointed yet.

    ``min_partitions`` lets Spark cut large topic partitions into several
    tasks, so one busy partition (a third of all messages, say) does not
    become one task per micro-batch.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting, "failOnDataLoss": "true"}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """Stream of topic messages in the feed layout: ``feed_offset``,
    ``feed_partition``, ``broker_ts`` and the ``value`` text."""
    raw = (spark.readStream.format("kafka")
           .options(**kafka_source_options(servers, topic, starting, max_offsets_per_trigger,
                                           min_partitions))
           .load())
    return as_feed(raw)


def as_feed(raw: DataFrame) -> DataFrame:
    """Map Kafka source columns to the feed layout."""
    return raw.select(F.col("offset").alias("feed_offset"),
                      F.col("partition").alias("feed_partition"),
                      F.col("timestamp").alias("broker_ts"),
                      F.col("value").cast("string").alias("value"))


def to_topic_messages(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Unkeyed string messages ``(key, value)`` as the topic writer takes them."""
    return values.select(F.lit(None).cast("string").alias("key"),
                         F.col(value_col).cast("string").alias("value"))


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``(key, value)`` messages to ``topic`` (batch DataFrame)."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
