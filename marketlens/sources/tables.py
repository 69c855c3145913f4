"""Table readers for the raw inputs.

Each reader returns a lazy DataFrame, so Catalyst prunes columns and pushes
filters into the Parquet scan of whatever query uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import join_path


def table_path(source_dir: str, name: str) -> str:
    return join_path(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with the schema of its footer."""
    return spark.read.parquet(table_path(source_dir, name))


def basket_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "basket_lines")


def listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "listings")


def measurement_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "measurement_lines")
