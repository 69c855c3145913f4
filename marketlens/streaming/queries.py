"""Streaming queries run to completion over a source folder.

Each function starts its stream with an available-now trigger over the
table file in ``source_dir``, waits until everything available is processed,
and returns the result table as a batch DataFrame. Results, state and
checkpoints go to a fresh folder under the session's shared checkpoint
folder unless a ``work`` folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.operators.keyed_tables import read_keyed
from marketlens.plans.listings.queries import CURRENT_COLUMNS
from marketlens.session import join_path, work_dir
from marketlens.sources.schemas import BASKET_LINES, LISTINGS
from marketlens.streaming import feeds

ITEM_COUNTS = T.StructType([T.StructField("item", T.StringType()), T.StructField("n", T.LongType())])
DAILY_TOP = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("item", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
FIRST_SEEN = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("first_received_at", T.TimestampType()),
        T.StructField("first_line_id", T.LongType()),
    ]
)
CURRENT_LISTINGS = T.StructType([LISTINGS[c] for c in CURRENT_COLUMNS])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_basket_ingest(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Deduplicated line table built from the basket feed stream."""
    work = work or work_dir(spark, "stream_ingest")
    table = join_path(work, "lines")
    _run(feeds.ingest_baskets(feeds.basket_stream(spark, source_dir), table, join_path(work, "checkpoint")))
    return feeds.read_result(spark, table, BASKET_LINES)


def streaming_item_counts(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Running occurrence count of every item over distinct lines."""
    work = work or work_dir(spark, "stream_counts")
    table = join_path(work, "counts")
    _run(feeds.running_item_counts(feeds.basket_stream(spark, source_dir), table, join_path(work, "checkpoint")))
    return read_keyed(spark, table, ITEM_COUNTS)


def streaming_daily_top_items(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Top five items per UTC day written, over distinct lines."""
    work = work or work_dir(spark, "stream_daily_top")
    top = join_path(work, "top")
    _run(
        feeds.daily_top_items(
            feeds.basket_stream(spark, source_dir), join_path(work, "counts"), top, join_path(work, "checkpoint")
        )
    )
    return feeds.read_result(spark, top, DAILY_TOP)


def streaming_windowed_counts_with_watermark(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Hourly item counts by write time, dropping lines over two days late;
    the finished hours written so far."""
    work = work or work_dir(spark, "stream_hourly")
    out = join_path(work, "hourly")
    _run(feeds.hourly_counts_with_watermark(feeds.basket_stream(spark, source_dir), out, join_path(work, "checkpoint")))
    return feeds.read_result(spark, out, HOURLY)


def streaming_catalog_first_seen(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Item catalogue grown from the stream, with when each item first arrived."""
    work = work or work_dir(spark, "stream_catalog")
    table = join_path(work, "catalog")
    _run(feeds.catalog_first_seen(feeds.basket_stream(spark, source_dir), table, join_path(work, "checkpoint")))
    return read_keyed(spark, table, FIRST_SEEN)


def streaming_listing_upsert(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Current-listings table kept up to date from the snapshot stream."""
    work = work or work_dir(spark, "stream_listings")
    table = join_path(work, "listings")
    _run(feeds.upsert_listings(feeds.listing_stream(spark, source_dir), table, join_path(work, "checkpoint")))
    return read_keyed(spark, table, CURRENT_LISTINGS)
