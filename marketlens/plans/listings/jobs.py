"""Listing jobs that write outputs.

Output locations are parameters; with none, a fresh folder under the
session's shared checkpoint folder is used.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.baskets import latest_per_key
from marketlens.operators.classifier import split_of
from marketlens.operators.keyed_tables import merge_keyed, read_keyed
from marketlens.plans.listings.queries import (
    CURRENT_COLUMNS,
    best_listings,
    price_range_columns,
    pricey_top_value_condition,
)
from marketlens.session import join_path, work_dir
from marketlens.sources import files
from marketlens.sources.tables import listings


def upsert_snapshots(spark: SparkSession, snapshots: DataFrame, table: str) -> None:
    """Merge scraped snapshots into the current-listings table keyed by
    listing_id: a stored row is replaced only by a strictly newer scrape, so
    re-running with the same or older snapshots changes nothing."""
    merge_keyed(spark, table, snapshots, "listing_id", "scraped_at", keep="latest")


def latest_listing_snapshot(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """One current row per listing, the newest scrape winning whatever the
    arrival order; every source column is kept in the table."""
    table = table or join_path(work_dir(spark, "current_listings"), "listings")
    rows = listings(spark, source_dir)
    upsert_snapshots(spark, rows, table)
    return read_keyed(spark, table, rows.schema).select(*CURRENT_COLUMNS)


PRICE_FEATURES = ["accommodates", "bathrooms", "bedrooms", "beds", "minimum_nights", "number_of_reviews"]


def listing_price_model_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimate the price of held-out listings by least squares.

    The price is a constant per room type plus a coefficient times each of
    PRICE_FEATURES, fitted on the current rows of 70% of the listings. Writes the
    ``model``, the estimates and their root mean squared error (``error``) to
    ``out_dir``. Rows that lack a value are left out; a room type that no train row
    has gets no estimate.
    """
    out_dir = out_dir or work_dir(spark, "listing_prices")
    columns = ["listing_id", "scraped_at", "price", "room_type", *PRICE_FEATURES]
    rows = latest_per_key(listings(spark, source_dir), "listing_id", "scraped_at", columns).where(F.col("room_type").isNotNull())
    for name in ["price", *PRICE_FEATURES]:
        rows = rows.where(F.col(name).isNotNull() & ~F.isnan(name))
    rows = rows.withColumn("split", split_of("listing_id")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Unseen room types get the last index, which the encoder gives no column.
        steps = [
            StringIndexer(inputCol="room_type", outputCol="room_index", handleInvalid="keep"),
            OneHotEncoder(inputCol="room_index", outputCol="room", dropLast=True),
            VectorAssembler(inputCols=["room", *PRICE_FEATURES], outputCol="features"),
            LinearRegression(labelCol="price", fitIntercept=False, solver="normal"),
        ]
        model = Pipeline(stages=steps).fit(rows.where(F.col("split") == F.lit("train")))
        model.write().overwrite().save(join_path(out_dir, "model"))
        known = F.col("room_index") < F.lit(len(model.stages[0].labels))
        estimates = model.transform(rows.where(F.col("split") == F.lit("test"))).select(
            "listing_id", "price", F.when(known, F.col("prediction")).alias("predicted_price")
        )
        estimates.write.mode("overwrite").parquet(join_path(out_dir, "estimates"))
    finally:
        rows.unpersist()
    estimates = spark.read.parquet(join_path(out_dir, "estimates"))
    error = estimates.agg(F.sqrt(F.avg((F.col("price") - F.col("predicted_price")) ** 2)).alias("rmse"))
    files.write_csv(error, join_path(out_dir, "error"), header=True, single_part=True)
    return estimates


def listing_insights_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole listing job, three CSV outputs:

    * ``price_summary``: min_price, max_price, row_count (with header);
    * ``room_means``: avg_bathrooms, avg_bedrooms of listings priced above 500
      with a value score of 10 (with header);
    * ``best_capacity``: accommodates of the best-scored rows (no header).

    All rows are ranked once; the winners are materialised in the shared
    checkpoint folder, written, and returned (column ``accommodates``).
    """
    out_dir = out_dir or work_dir(spark, "listing_insights")
    rows = listings(spark, source_dir)
    # Both one-row summaries come from a single aggregation pass.
    selected = pricey_top_value_condition()
    summary = rows.agg(
        *price_range_columns(),
        F.avg(F.when(selected, F.col("bathrooms"))).alias("avg_bathrooms"),
        F.avg(F.when(selected, F.col("bedrooms"))).alias("avg_bedrooms"),
    ).checkpoint(eager=True)
    files.write_csv(summary.select("min_price", "max_price", "row_count"), join_path(out_dir, "price_summary"), header=True, single_part=True)
    files.write_csv(summary.select("avg_bathrooms", "avg_bedrooms"), join_path(out_dir, "room_means"), header=True, single_part=True)
    winners = (
        best_listings(rows.select("price", "review_scores_rating", "accommodates"))
        .select("accommodates")
        .checkpoint(eager=True)
    )
    files.write_csv(winners, join_path(out_dir, "best_capacity"), header=False)
    return winners
