"""Named end-to-end jobs. Each is a function of ``(spark, data_dir)`` that
reads the shop's tables from ``data_dir`` and returns a DataFrame.

Jobs whose result can be stated in plain SQL carry that SQL as a module
constant ending in ``_SQL``; it is written for DuckDB over the same tables
(registered as views under their table names) and serves as an independent
check of the Spark plan.
"""
