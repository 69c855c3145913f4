"""Listing queries over scraped property snapshots (``listings``).

The listing ranking scores each row by ``price_rank + rating_rank / 2``:
price ranked descending with nulls last (the cheapest row gets the largest
rank), rating ranked ascending with nulls first (the best rating gets the
largest rank), both as SQL ``RANK`` over the whole table (or a neighbourhood).
Price therefore weighs double. The ranks are exact and distributed; see
``marketlens.operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.baskets import latest_per_key
from marketlens.operators.profiles import column_summary, null_profile, numeric_columns
from marketlens.operators.ranking import SortKey, attach_ranks, rank_table, top_k, weighted_rank_score
from marketlens.operators.ranking import best_by_weighted_rank as best_by_weighted_rank_rows
from marketlens.operators.sketches import approx_quantiles
from marketlens.sources.schemas import FLAGGED_LISTING_COLUMNS
from marketlens.sources.tables import listings

PRICE_RANK = SortKey("price", ascending=False, nulls_first=False)
RATING_RANK = SortKey("review_scores_rating", ascending=True, nulls_first=True)
# Weights of the two ranks in the listing score: price counts fully, rating half.
PRICE_WEIGHT = 1.0
RATING_WEIGHT = 0.5

RANK_COLUMNS = [
    "listing_id",
    "scraped_at",
    "price",
    "review_scores_rating",
    "accommodates",
    "weighted_price",
    "weighted_review_scores_rating",
    "weighted_result",
]

CURRENT_COLUMNS = [
    "listing_id",
    "scraped_at",
    "host_id",
    "neighbourhood",
    "room_type",
    "accommodates",
    "bathrooms",
    "bedrooms",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_value",
    "price",
]

QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

# The listing score: price rank at full weight plus half the rating rank.
SCORE_CRITERIA = [
    (PRICE_RANK, PRICE_WEIGHT, "weighted_price"),
    (RATING_RANK, RATING_WEIGHT, "weighted_review_scores_rating"),
]


def score_listings(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add weighted_price, weighted_review_scores_rating (BIGINT ranks) and
    weighted_result (DOUBLE) to every row."""
    return weighted_rank_score(rows, SCORE_CRITERIA, score="weighted_result", by=by)


def price_range_columns():
    """min_price, max_price and row_count (rows with a price) aggregates."""
    return [
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count("price").alias("row_count"),
    ]


def price_range(rows: DataFrame) -> DataFrame:
    """min_price, max_price and row_count (rows with a price)."""
    return rows.agg(*price_range_columns())


def pricey_top_value_condition(min_price: float = 500.0, value_score: float = 10.0):
    """Priced strictly above ``min_price`` with a value score equal to
    ``value_score``; a null in either fails."""
    return (F.col("price") > F.lit(min_price)) & (F.col("review_scores_value") == F.lit(value_score))


def pricey_top_value(rows: DataFrame, min_price: float = 500.0, value_score: float = 10.0) -> DataFrame:
    """Rows priced strictly above ``min_price`` whose value score equals
    ``value_score``; nulls fail both tests."""
    return rows.where(pricey_top_value_condition(min_price, value_score))


def room_means(rows: DataFrame) -> DataFrame:
    return rows.agg(F.avg("bathrooms").alias("avg_bathrooms"), F.avg("bedrooms").alias("avg_bedrooms"))


def price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum and maximum nightly price and the number of priced rows."""
    return price_range(listings(spark, source_dir))


def filtered_room_means(spark: SparkSession, source_dir: str, min_price: float = 500.0, value_score: float = 10.0) -> DataFrame:
    """Mean bathrooms and bedrooms of pricey listings with a top value score."""
    return room_means(pricey_top_value(listings(spark, source_dir), min_price, value_score))


def filtered_room_means_by_room_type(spark: SparkSession, source_dir: str, min_price: float = 500.0, value_score: float = 10.0) -> DataFrame:
    """The same means per room type, with the selected row count."""
    rows = pricey_top_value(listings(spark, source_dir), min_price, value_score)
    return rows.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("bathrooms").alias("avg_bathrooms"),
        F.avg("bedrooms").alias("avg_bedrooms"),
    )


def price_summary_by_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price range, priced rows and all rows per exact neighbourhood text."""
    return listings(spark, source_dir).groupBy("neighbourhood").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count("price").alias("row_count"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def listing_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing row with its price rank, rating rank and score."""
    rows = listings(spark, source_dir).select(*RANK_COLUMNS[:5])
    return score_listings(rows).select(*RANK_COLUMNS)


def ranked_listings_head(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the listing ranking, numbered from 1."""
    ranked = listing_ranks(spark, source_dir)
    order = [F.col(c).asc() for c in ["weighted_price", "weighted_review_scores_rating", "listing_id", "scraped_at"]]
    head = top_k(ranked, order, n)
    # At most n rows: numbering them in one window is bounded.
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return head.select(position.alias("position"), *RANK_COLUMNS)


def best_listings(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose score equals the maximum (of their group), ties kept."""
    return best_by_weighted_rank_rows(rows, SCORE_CRITERIA, score="weighted_result", by=by)


def best_by_weighted_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capacity of the listings that best combine low price and high rating."""
    rows = listings(spark, source_dir).select("price", "review_scores_rating", "accommodates")
    return best_listings(rows).select("accommodates", "weighted_result")


def best_by_weighted_rank_per_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best listings of every neighbourhood, ranks taken within it."""
    rows = listings(spark, source_dir).select(
        "neighbourhood", "listing_id", "scraped_at", "price", "review_scores_rating", "accommodates"
    )
    return best_listings(rows, by=("neighbourhood",)).select(
        "neighbourhood", "listing_id", "scraped_at", "accommodates", "weighted_result"
    )


def latest_snapshots(rows: DataFrame) -> DataFrame:
    """One row per listing: its newest scrape, every column as stored."""
    return latest_per_key(rows, "listing_id", "scraped_at", rows.columns)


def listing_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price and review-count changes between consecutive snapshots."""
    rows = listings(spark, source_dir).select("listing_id", "scraped_at", "price", "number_of_reviews")
    # Copies collapse in each map task (partial aggregation) before the
    # shuffle, so a listing with many copies does not load one task.
    snaps = rows.dropDuplicates(["listing_id", "scraped_at"])
    w = Window.partitionBy("listing_id").orderBy("scraped_at")
    return (
        snaps.select(
            "listing_id",
            "scraped_at",
            F.lag("scraped_at").over(w).alias("previous_scraped_at"),
            F.lag("price").over(w).alias("previous_price"),
            "price",
            F.lag("number_of_reviews").over(w).alias("previous_reviews"),
            "number_of_reviews",
        )
        .where(F.col("previous_scraped_at").isNotNull())
        .select(
            "listing_id",
            "scraped_at",
            "previous_scraped_at",
            "previous_price",
            "price",
            (F.col("price") - F.col("previous_price")).alias("price_change"),
            "previous_reviews",
            "number_of_reviews",
        )
    )


def neighbourhood_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per neighbourhood (of the newer snapshot): snapshot pairs with both
    prices, how many rose, fell or held, and the mean price change."""
    rows = listings(spark, source_dir).select("listing_id", "scraped_at", "neighbourhood", "price")
    snaps = rows.dropDuplicates(["listing_id", "scraped_at"])
    w = Window.partitionBy("listing_id").orderBy("scraped_at")
    change = F.col("price") - F.lag("price").over(w)
    pairs = snaps.select("neighbourhood", change.alias("price_change")).where(F.col("price_change").isNotNull())
    return pairs.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.sum((F.col("price_change") > 0).cast("long")).alias("n_up"),
        F.sum((F.col("price_change") < 0).cast("long")).alias("n_down"),
        F.sum((F.col("price_change") == 0).cast("long")).alias("n_same"),
        F.avg("price_change").alias("mean_change"),
    )


def host_listing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host: distinct listings, rows and price range and mean."""
    return listings(spark, source_dir).groupBy("host_id").agg(
        F.countDistinct("listing_id").alias("n_listings"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )


def listing_table_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every DOUBLE listing column."""
    rows = listings(spark, source_dir)
    return column_summary(rows, numeric_columns(rows))


def listing_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column and disagreement between missing-value flags and values."""
    return null_profile(listings(spark, source_dir), FLAGGED_LISTING_COLUMNS)


def price_quantiles(spark: SparkSession, source_dir: str, probabilities=tuple(QUANTILE_PROBABILITIES), accuracy: int = 10_000) -> DataFrame:
    """Approximate price percentiles over all rows (stored values, rank error
    at most n / accuracy); null where no listing has a price."""
    rows = listings(spark, source_dir)
    none = F.array_repeat(F.lit(None).cast("double"), len(probabilities))
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    return (
        rows.agg(F.coalesce(approx_quantiles(F.col("price"), probabilities, accuracy), none).alias("_v"))
        .select(F.arrays_zip(qs.alias("q"), F.col("_v").alias("price")).alias("_z"))
        .select(F.explode(F.col("_z")).alias("_r"))
        .select(F.col("_r.q").alias("q"), F.col("_r.price").cast("double").alias("price"))
    )


def neighbourhood_median_price(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile price per neighbourhood."""
    rows = listings(spark, source_dir)
    return rows.groupBy("neighbourhood").agg(
        F.count("price").alias("n_priced"),
        approx_quantiles(F.col("price"), [0.5, 0.9], accuracy).alias("_v"),
    ).select(
        "neighbourhood",
        "n_priced",
        F.col("_v")[0].cast("double").alias("median_price"),
        F.col("_v")[1].cast("double").alias("p90_price"),
    )


def neighbourhood_price_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each row's price percentile within its neighbourhood:
    (rank - 1) / (m - 1) over the m priced rows, 0 when m = 1."""
    rows = listings(spark, source_dir).select("listing_id", "scraped_at", "neighbourhood", "price")
    priced = rows.where(F.col("price").isNotNull())
    ranks = rank_table(priced, [SortKey("price", ascending=True)], by=["neighbourhood"], name="rank")
    sizes = priced.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("_m")).withColumnRenamed("neighbourhood", "_nb")
    ranked = attach_ranks(rows, [ranks], how="left")
    with_m = ranked.join(sizes, ranked["neighbourhood"].eqNullSafe(sizes["_nb"]), "left").drop("_nb")
    pct = (
        F.when(F.col("rank").isNull(), F.lit(None).cast("double"))
        .when(F.col("_m") == 1, F.lit(0.0))
        .otherwise((F.col("rank") - 1).cast("double") / (F.col("_m") - 1).cast("double"))
    )
    return with_m.select("listing_id", "scraped_at", "neighbourhood", "price", "rank", pct.alias("pct"))
