"""marketlens: daily market-data loading, indicators, star schema and data checks on Spark.

Sub-packages:

* ``functions`` -- ``Column -> Column`` building blocks (exact decimal rules, labels, keys, clocks).
* ``sources`` -- readers of raw tables and landed files, and the table store used as a sink.
* ``operators`` -- ``DataFrame -> DataFrame`` operators (staging, indicators, marts, checks,
  loading, reports, observability).
* ``plans`` -- runnable jobs that take ``(spark, tables_dir)`` and compose operators.
* ``streaming`` -- Structured Streaming versions of the incremental load and its audit.
"""

__version__ = "0.1.0"
