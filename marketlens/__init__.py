"""marketlens: Spark-native batch and streaming analytics for till baskets,
property listings and labelled plant measurements.

The library is a set of plain functions over Spark DataFrames:

* ``marketlens.functions`` - column expressions (the basket split rule, UTC days,
  text checks) that stay inside Spark's generated code.
* ``marketlens.operators`` - reusable operators: exact distributed ranking,
  counting and top-k, keyed deduplication and merges, column profiles,
  sketches and the classifier steps.
* ``marketlens.sources`` - declared schemas, table readers and text/CSV writers.
* ``marketlens.plans`` - the end-to-end queries and jobs, one function per
  result, each taking ``(spark, source_dir)``.
* ``marketlens.streaming`` - Structured Streaming ingest and running counts.

The caller owns the SparkSession; nothing here starts servers or collects
unbounded data to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
