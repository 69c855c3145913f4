"""Basket queries over the till feed (``basket_lines``).

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame.
Items follow the basket split rule of ``marketlens.functions.items``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.items import hours_between, utc_day, week_start
from marketlens.operators import baskets as B
from marketlens.operators.sketches import approx_distinct, heavy_hitters
from marketlens.sources.tables import basket_lines

FEED_COLUMNS = ["line_id", "store_code", "file_name", "line_no", "written_at", "received_at", "line"]


def basket_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct item bought across all baskets."""
    return B.catalog(basket_lines(spark, source_dir))


def basket_catalog_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact number of distinct items (``n_items``)."""
    return B.catalog_size(basket_lines(spark, source_dir))


def basket_top_items(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k most purchased items with their occurrence counts."""
    return B.top_items(basket_lines(spark, source_dir), k)


def item_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of every item with its place in the top-k order."""
    return B.ranked_item_counts(basket_lines(spark, source_dir)).select("item", "n", "rank")


def basket_split_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw line with its ordered item list."""
    lines = basket_lines(spark, source_dir).select("line_id", "received_at", "line")
    return B.split_items(lines)


def basket_items_exploded(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per item occurrence with its line and 1-based position."""
    return B.explode_items(basket_lines(spark, source_dir), keep=["line_id", "received_at"])


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many baskets hold 0, 1, 2, ... items."""
    return B.size_distribution(basket_lines(spark, source_dir))


def item_basket_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per item: baskets containing it, total occurrences and basket share."""
    return B.item_support(basket_lines(spark, source_dir))


def top_items_per_store(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k most purchased items of every store (null store is one group)."""
    return B.top_items_per_group(basket_lines(spark, source_dir), ["store_code"], k)


def dedup_lines(lines: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Each feed line once, from its earliest load, with the given columns only."""
    columns = list(dict.fromkeys(["line_id", "received_at", *columns]))
    return B.earliest_per_key(lines.select(*columns), "line_id", "received_at", columns)


def distinct_line_top_items(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Top items counting each feed line once, so repeated loads do not
    inflate counts. Lines sharing a line_id carry the same text, so any one
    row per line_id will do."""
    lines = basket_lines(spark, source_dir).select("line_id", "line").dropDuplicates(["line_id"])
    return B.top_items(lines, k)


def daily_item_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item occurrences per UTC day the baskets were written."""
    lines = basket_lines(spark, source_dir).select(utc_day("written_at").alias("day"), "line")
    return B.item_counts(lines, by=["day"])


def weekly_item_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each item's share of baskets per week written (weeks start on Monday,
    UTC), to watch the top items drift. Each line counts once, from its
    earliest load; lines without a write time form a week of their own (null).

    Columns: week_start, item, n_baskets (lines of the week holding the item),
    n_week_baskets (lines of the week) and share = n_baskets / n_week_baskets.
    """
    lines = dedup_lines(basket_lines(spark, source_dir), ["written_at", "line"]).select(
        week_start(utc_day("written_at")).alias("week_start"), "line_id", "line"
    )
    per_week = lines.groupBy("week_start").agg(F.count(F.lit(1)).alias("n_week_baskets"))
    holding = (
        lines.select("week_start", F.explode(F.array_distinct(B.basket_items("line"))).alias("item"))
        .groupBy("week_start", "item")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
    )
    joined = holding.join(per_week, holding["week_start"].eqNullSafe(per_week["week_start"])).drop(per_week["week_start"])
    return joined.select(
        "week_start",
        "item",
        "n_baskets",
        "n_week_baskets",
        (F.col("n_baskets").cast("double") / F.col("n_week_baskets").cast("double")).alias("share"),
    )


def item_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items written in several spellings that differ only by case, edge
    white space or Unicode composition."""
    return B.spelling_variants(basket_lines(spark, source_dir))


def basket_line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many feed rows show each kind of malformed basket text."""
    return B.line_quality(basket_lines(spark, source_dir))


def late_basket_lines(spark: SparkSession, source_dir: str, max_delay_hours: float = 48.0) -> DataFrame:
    """Feed lines that arrived more than ``max_delay_hours`` after the till
    wrote them; exact repeated rows collapse."""
    lines = basket_lines(spark, source_dir)
    late = lines.select(
        "line_id",
        "received_at",
        "store_code",
        "file_name",
        "written_at",
        hours_between("received_at", "written_at").alias("lateness_hours"),
    ).where(F.col("written_at").isNotNull() & (F.col("lateness_hours") > F.lit(float(max_delay_hours))))
    return late.dropDuplicates(["line_id", "received_at"])


def store_late_share(spark: SparkSession, source_dir: str, max_delay_hours: float = 48.0) -> DataFrame:
    """Feed monitoring per store: distinct lines, lines whose first load came
    more than ``max_delay_hours`` after they were written, and that share.

    Each line_id counts once, from its earliest load; lines without a write
    time are never late.
    """
    lines = dedup_lines(basket_lines(spark, source_dir), ["store_code", "written_at"])
    late = F.col("written_at").isNotNull() & (hours_between("received_at", "written_at") > F.lit(float(max_delay_hours)))
    return (
        lines.groupBy("store_code")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(late.cast("long")).alias("n_late"))
        .withColumn("late_share", F.col("n_late").cast("double") / F.col("n_lines").cast("double"))
    )


def basket_redelivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export files whose lines were loaded more than once."""
    lines = basket_lines(spark, source_dir)
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("line_id").alias("n_lines"),
        F.countDistinct("received_at").alias("n_loads"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_file.where(F.col("n_rows") > F.col("n_lines"))


def store_catalog_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct items and basket rows per store."""
    lines = basket_lines(spark, source_dir)
    occ = lines.select("store_code", F.posexplode_outer(B.basket_items("line")).alias("_pos", "item"))
    first_of_row = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return occ.groupBy("store_code").agg(
        F.sum(first_of_row.cast("long")).alias("n_rows"),
        F.countDistinct("item").alias("n_items"),
    )


def store_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct lines and files received per store and UTC day."""
    lines = basket_lines(spark, source_dir)
    return (
        lines.select("store_code", utc_day("received_at").alias("day"), "line_id", "file_name")
        .groupBy("store_code", "day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("line_id").alias("n_lines"),
            F.countDistinct("file_name").alias("n_files"),
        )
    )


def approx_catalog_size(spark: SparkSession, source_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct items (HyperLogLog sketch)."""
    items = basket_lines(spark, source_dir).select(F.explode(B.basket_items("line")).alias("item"))
    return items.agg(approx_distinct(F.col("item"), lg_k).alias("n_items_estimate"))


def approx_store_catalog_size(spark: SparkSession, source_dir: str, lg_k: int = 14) -> DataFrame:
    """Exact rows and estimated distinct items per store."""
    lines = basket_lines(spark, source_dir)
    occ = lines.select("store_code", F.posexplode_outer(B.basket_items("line")).alias("_pos", "item"))
    first_of_row = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return occ.groupBy("store_code").agg(
        F.sum(first_of_row.cast("long")).alias("n_rows"),
        approx_distinct(F.col("item"), lg_k).alias("n_items_estimate"),
    )


def approx_top_items(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Heavy hitters: the k most purchased items with estimated counts."""
    items = basket_lines(spark, source_dir).select(F.explode(B.basket_items("line")).alias("item"))
    return heavy_hitters(items, "item", k)
