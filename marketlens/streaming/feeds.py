"""Structured Streaming over the basket and listing feeds.

Sources are file streams with a declared schema (nothing is inferred on a
stream). Sinks are either ``foreachBatch`` writers whose every write is
idempotent (so a batch replayed after a failure changes nothing), or the file
sink with its exactly-once commit log. Progress lives in the checkpoint
folder given to each query; stopping and restarting a query with the same
checkpoint resumes where it left off.

Stateful pieces:

* Each ``line_id`` counts once, from its earliest load. A batch claims its
  new lines: the earliest row per line_id within the batch, minus lines that
  earlier batches claimed (an anti-join on line_id). Claims are written to a
  line table partitioned by batch id (``run_id``), where a replayed batch
  replaces its own partition. Redeliveries can come days later, so this state
  is not bounded by a watermark.
* A batch's counts are merged into a keyed table under the batch id, so a
  replayed batch counts once; running counts are that table's sums.
* The hourly window uses a two-day watermark on ``written_at``: lines later
  than that are dropped and finished windows are emitted once; within an
  open hour a line counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.items import basket_items, utc_day
from marketlens.operators.baskets import item_counts, top_order
from marketlens.operators.keyed_tables import append_new_keys, claim_new_keys, merge_keyed, read_keyed
from marketlens.operators.ranking import top_k_per_group
from marketlens.session import checkpoint_dir, is_folder, join_path, read_parquet
from marketlens.sources.schemas import BASKET_LINES, LISTINGS

FEED_COLUMNS = [f.name for f in BASKET_LINES.fields]
DAY_ITEM_COUNTS = T.StructType().add("day", "date").add("item", "string").add("n", "long")


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` with a declared schema; only
    files matching ``file_glob`` are read."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table of ``folder``: the files of ``<table>.parquet`` when it
    is a Parquet folder, else the single file ``<table>.parquet``. With
    ``file_glob`` the files of ``folder`` matching it are streamed instead
    (a feed folder that receives new files)."""
    if file_glob is not None:
        return file_stream(spark, folder, schema, file_glob, max_files_per_trigger)
    path = join_path(folder, f"{table}.parquet")
    if is_folder(spark, path):
        return file_stream(spark, path, schema, "*.parquet", max_files_per_trigger)
    return file_stream(spark, folder, schema, f"{table}.parquet", max_files_per_trigger)


def basket_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, folder, "basket_lines", BASKET_LINES, file_glob, max_files_per_trigger)


def listing_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, folder, "listings", LISTINGS, file_glob, max_files_per_trigger)


def _start(df: DataFrame, checkpoint: str, batch: Callable | None = None, output_mode: str = "append", available_now: bool = True, sink=None) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if batch is not None:
        writer = writer.foreachBatch(batch)
    elif sink is not None:
        writer = sink(writer)
    return writer.start()


def claim_new_lines(df: DataFrame, lines_table: str, batch_id: int) -> DataFrame:
    """The lines this batch adds: the earliest row per line_id in the batch,
    less lines claimed by earlier batches (see ``claim_new_keys``)."""
    return claim_new_keys(df.select(*FEED_COLUMNS), lines_table, "line_id", "received_at", batch_id)


def ingest_baskets(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new feed line once, from its earliest load, to a line
    table (partitioned by the batch that added it)."""

    def batch(df: DataFrame, batch_id: int) -> None:
        checkpoint_dir(df.sparkSession)
        claim_new_lines(df, table, batch_id)

    return _start(stream, checkpoint, batch, available_now=available_now)


def running_item_counts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, state: str | None = None) -> StreamingQuery:
    """Occurrence count of every item over distinct lines, summed in the keyed
    table ``table``. ``state`` holds the claimed lines (default: beside ``table``)."""
    lines_table = join_path(state or f"{table.rstrip('/')}_state", "lines")

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        checkpoint_dir(spark)
        merge_keyed(spark, table, item_counts(claim_new_lines(df, lines_table, batch_id)), "item", "n", keep="sum", run=batch_id)

    return _start(stream, checkpoint, batch, available_now=available_now)


def daily_top_items(stream: DataFrame, state: str, top_table: str, checkpoint: str, k: int = 5, available_now: bool = True) -> StreamingQuery:
    """Top-k items per UTC day written, late lines included: each line counts
    once, for the day it was written, however late it arrives. After each
    batch the top-k of every day it touched is rewritten in ``top_table`` (one
    partition per day). ``state`` holds the claimed lines and the counts."""
    lines_table, counts = join_path(state, "lines"), join_path(state, "counts")

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        checkpoint_dir(spark)
        new_lines = claim_new_lines(df, lines_table, batch_id)
        delta = (
            new_lines.select(utc_day("written_at").alias("day"), F.explode(basket_items("line")).alias("item"))
            .groupBy("day", "item")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        delta = delta.checkpoint(eager=True)
        merge_keyed(spark, counts, delta, ["day", "item"], "n", keep="sum", run=batch_id)
        totals, touched = read_keyed(spark, counts, DAY_ITEM_COUNTS), delta.select("day").distinct()
        totals = totals.join(touched, totals["day"].eqNullSafe(touched["day"]), "left_semi")
        top = top_k_per_group(totals, ["day"], top_order(), k, name="rank").select(
            "day", F.col("rank").cast("int").alias("rank"), "item", "n"
        )
        (
            top.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(top_table)
        )

    return _start(stream, checkpoint, batch, available_now=available_now)


def hourly_counts_with_watermark(stream: DataFrame, out_path: str, checkpoint: str, lateness: str = "2 days", available_now: bool = True) -> StreamingQuery:
    """Hourly item counts by write time; lines more than ``lateness`` behind
    the latest write time seen are dropped, and each finished hour is written
    once (append mode, exactly-once file sink).

    A line counts once however often it is loaded: the state keeps the line_id and
    write time of lines not yet behind the watermark, and repeats of them are
    dropped before items are counted. A batch closes the hours that end at or
    before its watermark and drops rows at or before the previous batch's
    watermark, so rows of an hour still open are merged and a repeat of a line
    arriving after its hour closed is late and dropped.
    """
    counts = (
        stream.where(F.col("written_at").isNotNull())
        .withWatermark("written_at", lateness)
        .dropDuplicates(["line_id", "written_at"])
        .select("written_at", F.explode(basket_items("line")).alias("item"))
        .groupBy(F.window("written_at", "1 hour").alias("w"), "item")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item", "n")
    )
    return _start(counts, checkpoint, None, output_mode="append", available_now=available_now, sink=lambda w: w.format("parquet").option("path", out_path))


def catalog_first_seen(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Grow the item catalogue: append each new item once with the earliest
    received_at of a line containing it and the smallest line_id at that
    time. Items already in the catalogue are never re-emitted or changed."""

    def batch(df: DataFrame, batch_id: int) -> None:
        firsts = (
            df.select("received_at", "line_id", F.explode(basket_items("line")).alias("item"))
            .groupBy("item")
            .agg(F.min(F.struct("received_at", "line_id")).alias("_f"))
            .select("item", F.col("_f.received_at").alias("first_received_at"), F.col("_f.line_id").alias("first_line_id"))
        )
        append_new_keys(df.sparkSession, table, firsts, "item", "first_received_at")

    return _start(stream, checkpoint, batch, available_now=available_now)


def upsert_listings(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a current-listings table keyed by listing_id: each batch is merged
    so that only a strictly newer scrape replaces a stored row."""

    def batch(df: DataFrame, batch_id: int) -> None:
        merge_keyed(df.sparkSession, table, df, "listing_id", "scraped_at", keep="latest")

    return _start(stream, checkpoint, batch, available_now=available_now)


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Batch read of a streaming result table with the given schema; empty
    when nothing has arrived yet."""
    return read_parquet(spark, path, schema).select(*[f.name for f in schema.fields])


def result_path(base: str, name: str) -> str:
    return join_path(base, name)
