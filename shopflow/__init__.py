"""shopflow: order-stream analytics for an online shop's sales dashboard, on Spark.

The library turns order records (landed tables, JSON messages from a topic, or
JSON-lines export files) into the numbers a sales dashboard shows: units sold
and revenue by time window, gender, category, brand and buyer; units per
ten-minute slot of the day; running totals; rankings; and cumulative results
kept in a key-value result store. Every operator is a plain function from
DataFrame to DataFrame built on the DataFrame API, so Catalyst plans it and the
same code runs on a laptop or a large cluster.

Sub-packages:

* ``functions`` -- column expressions (money rounding, slot labels, time text,
  packed store values, JSON map entries).
* ``sources`` -- readers and writers: tables, topic messages, export files,
  the result store.
* ``operators`` -- aggregations, ordered scans, reports and store merges.
* ``streaming`` -- Structured Streaming jobs with exact event-time lateness,
  idempotent per-batch result tables and resumable state.
* ``plans`` -- the named end-to-end jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
