"""Listing versions with validity periods, from scraped snapshots in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.keyed_tables import merge_keyed, read_keyed
from marketlens.session import join_path, work_dir
from marketlens.sources.tables import listings


def listing_versions(snapshots: DataFrame) -> DataFrame:
    """One row per version of a listing: version, valid_from, valid_to, n_snapshots and every source column but scraped_at.

    A version begins with each snapshot that differs from the one before it; nulls equal
    each other, and so do NaNs. ``snapshots`` has one row per listing_id and scraped_at.
    """
    state = [c for c in snapshots.columns if c != "scraped_at"]
    in_time = Window.partitionBy("listing_id").orderBy("scraped_at")
    now = F.struct(*state)
    begins = ~F.coalesce(now.eqNullSafe(F.lag(now).over(in_time)), F.lit(False))
    marked = snapshots.withColumn("begins", begins).withColumn("version", F.sum(F.col("begins").cast("long")).over(in_time))
    first = F.min(F.struct("scraped_at", *[c for c in state if c != "listing_id"])).alias("first")
    versions = marked.groupBy("listing_id", "version").agg(first, F.count("*").alias("n_snapshots"))
    valid_to = F.lead("first.scraped_at").over(Window.partitionBy("listing_id").orderBy("version"))
    rest = [F.col(f"first.{c}").alias(c) for c in state if c != "listing_id"]
    return versions.select("listing_id", "version", F.col("first.scraped_at").alias("valid_from"), valid_to.alias("valid_to"), "n_snapshots", *rest)


def listing_history_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge new snapshots into the stored ones, and write all versions to ``versions`` under ``out_dir``.

    Snapshots may come in one run or in many, older ones after newer ones included;
    running again with the same ones changes nothing.
    """
    out_dir = out_dir or work_dir(spark, "listing_history")
    rows = listings(spark, source_dir)
    merge_keyed(spark, join_path(out_dir, "snapshots"), rows, ["listing_id", "scraped_at"], "scraped_at")
    versions = listing_versions(read_keyed(spark, join_path(out_dir, "snapshots"), rows.schema))
    versions.write.mode("overwrite").parquet(join_path(out_dir, "versions"))
    versions = spark.read.schema(versions.schema).parquet(join_path(out_dir, "versions"))
    return versions.select("listing_id", "version", "valid_from", "valid_to", "n_snapshots", "price", "number_of_reviews")
