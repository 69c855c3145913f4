"""Basket jobs that write outputs.

Each job takes its output location as a parameter; with none it writes into
a fresh folder under the session's shared checkpoint folder. Every write
replaces earlier output at its path, so a job can be rerun safely.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.items import basket_items, pair_text
from marketlens.operators import baskets as B
from marketlens.operators.baskets import earliest_per_key
from marketlens.operators.item_sets import association_rules, frequent_item_sets
from marketlens.operators.keyed_tables import RUN, claim_new_keys, last_run, merge_keyed, read_claims, read_keyed, run_ids
from marketlens.operators.ranking import SortKey, rank_keys, top_k
from marketlens.plans.baskets.queries import FEED_COLUMNS
from marketlens.session import checkpoint_dir, join_path, read_parquet, work_dir
from marketlens.sources import files
from marketlens.sources.schemas import BASKET_LINES
from marketlens.sources.tables import basket_lines

TOP_K = 5


def _counts_once(lines: DataFrame) -> DataFrame:
    """Item counts, kept for the several outputs derived from them."""
    return B.item_counts(lines).persist(StorageLevel.MEMORY_AND_DISK)


def write_basket_outputs(counts: DataFrame, out_dir: str, k: int = TOP_K) -> DataFrame:
    """Write catalogue, size and top-k from an item count table; returns the
    top-k rows (item, n).

    * ``catalog``: one distinct item per line, byte-exact, written in parallel.
    * ``size``: the number of distinct items as one line.
    * ``top``: ``(item,n)`` lines, largest first, in one part file.
    """
    top = top_k(counts, B.top_order(), k)
    files.write_lines(counts, "item", join_path(out_dir, "catalog"))
    files.write_value(counts.agg(F.count(F.lit(1)).alias("n_items")), "n_items", join_path(out_dir, "size"))
    files.write_pairs(top, "item", "n", join_path(out_dir, "top"), B.top_order())
    return top


def basket_stats_job(spark: SparkSession, source_dir: str, out_dir: str | None = None, k: int = TOP_K) -> DataFrame:
    """Whole basket job: read raw till lines, write the item catalogue, its
    size and the k most purchased items; returns the top-k rows."""
    out_dir = out_dir or work_dir(spark, "basket_stats")
    counts = _counts_once(basket_lines(spark, source_dir).select("line"))
    try:
        top = write_basket_outputs(counts, out_dir, k)
        result = spark.createDataFrame(top.collect(), top.schema)
    finally:
        counts.unpersist()
    return result


def basket_files_job(spark: SparkSession, source_dir: str, out_dir: str | None = None, k: int = TOP_K) -> DataFrame:
    """The basket job over a folder of till export files, one basket per line.

    Empty lines that end a file are no baskets. Writes the catalogue, its size and the
    k most purchased items to ``out_dir``; returns every item with its count.
    """
    out_dir = out_dir or work_dir(spark, "basket_files")
    checkpoint_dir(spark)
    lines = files.without_final_blanks(files.read_file_lines(spark, source_dir))
    counts = B.item_counts(lines).checkpoint(eager=True)
    write_basket_outputs(counts, out_dir, k)
    return counts


#: Rules are made of item sets in at least 6 of 1000 baskets.
RULE_BASKETS_PER_MILLE = 6
RULE_CONFIDENCE = 0.25


def basket_association_rules(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    per_mille: int = RULE_BASKETS_PER_MILLE,
    min_confidence: float = RULE_CONFIDENCE,
) -> DataFrame:
    """Which items make a further item likely in the same basket.

    Mines the item sets that at least ``per_mille`` of 1000 baskets contain, each feed
    line once, and writes them to ``item_sets`` under ``out_dir`` with their basket
    counts. Returns a rule per set and consequent with enough confidence; the
    antecedent's items are in order, joined by commas.
    """
    out_dir = out_dir or work_dir(spark, "basket_rules")
    items = F.array_distinct(basket_items("line")).alias("items")
    first = earliest_per_key(basket_lines(spark, source_dir), "line_id", "received_at", ["line_id", "received_at", "line"])
    baskets = first.select(items).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = baskets.count()
        least = -(-per_mille * total // 1000)
        frequent_item_sets(baskets, least).write.mode("overwrite").parquet(join_path(out_dir, "item_sets"))
        item_sets = spark.read.schema("items array<string>, freq long").parquet(join_path(out_dir, "item_sets"))
        rules = association_rules(item_sets, total, min_confidence).withColumn("antecedent", F.array_join("antecedent", ","))
        rules.write.mode("overwrite").parquet(join_path(out_dir, "rules"))
    finally:
        baskets.unpersist()
    return spark.read.schema(rules.schema).parquet(join_path(out_dir, "rules"))


def export_basket_results(catalog: DataFrame, size: DataFrame, top: DataFrame, out_dir: str) -> DataFrame:
    """Write given basket results in their text formats and return the lines
    written: output ('catalog', 'size', 'top'), line_no and text.

    ``catalog`` has ``item`` (and optionally ``rank`` for its line numbers),
    ``size`` has ``n_items``, ``top`` has ``item`` and ``n`` (at most k rows).
    """
    if "rank" not in catalog.columns:
        catalog = rank_keys(catalog.select("item"), [SortKey("item")], name="rank")
    files.write_lines(catalog, "item", join_path(out_dir, "catalog"))
    files.write_value(size, "n_items", join_path(out_dir, "size"))
    files.write_pairs(top, "item", "n", join_path(out_dir, "top"), B.top_order())
    top_lines = top.select(
        F.lit("top").alias("output"),
        F.row_number().over(Window.orderBy(*B.top_order())).cast("long").alias("line_no"),
        pair_text("item", "n").alias("text"),
    )
    return (
        catalog.select(F.lit("catalog").alias("output"), F.col("rank").cast("long").alias("line_no"), F.col("item").alias("text"))
        .unionByName(size.select(F.lit("size").alias("output"), F.lit(1).cast("long").alias("line_no"), F.col("n_items").cast("string").alias("text")))
        .unionByName(top_lines)
    )


def basket_text_exports(spark: SparkSession, source_dir: str, out_dir: str | None = None, k: int = TOP_K) -> DataFrame:
    """Catalogue, size and top-k of the feed written as text; returns the
    written lines."""
    out_dir = out_dir or work_dir(spark, "basket_exports")
    lines = basket_lines(spark, source_dir).select("line")
    ranked = B.ranked_item_counts(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        catalog = ranked.select("item", "rank")
        size = ranked.agg(F.count(F.lit(1)).alias("n_items"))
        top = ranked.where(F.col("rank") <= k).select("item", "n")
        written = export_basket_results(catalog, size, top, out_dir)
        result = written.checkpoint(eager=True)
    finally:
        ranked.unpersist()
    return result


def dedup_into_table(spark: SparkSession, feed: DataFrame, table: str) -> DataFrame:
    """Merge the feed into a line table keyed by line_id, each line from its
    earliest load; rerunning with the same input leaves it unchanged."""
    lines = feed.select(*FEED_COLUMNS)
    merge_keyed(spark, table, lines, "line_id", "received_at", keep="earliest")
    return read_keyed(spark, table, lines.schema).select(*FEED_COLUMNS)


def dedup_basket_lines(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Remove repeated loads of the basket feed: each line once, from its
    first load, written as a table keyed by line_id."""
    table = table or join_path(work_dir(spark, "basket_lines_dedup"), "lines")
    return dedup_into_table(spark, basket_lines(spark, source_dir), table)


# --- scheduled refresh -----------------------------------------------------
# High marks and cut-offs are received_at values in UTC microseconds, so they
# never depend on a session or process time zone.

MARK_SCHEMA = T.StructType([T.StructField("high_mark_micros", T.LongType())])


def read_high_mark(spark: SparkSession, state_dir: str) -> int | None:
    """The received_at high mark (UTC microseconds) of the last completed
    run, or None before the first."""
    marks = read_parquet(spark, join_path(state_dir, "marks"), MARK_SCHEMA)
    return marks.agg(F.max("high_mark_micros")).collect()[0][0]


def _record_high_mark(spark: SparkSession, state_dir: str, mark: int) -> None:
    # Marks are appended, never rewritten: a crash while recording leaves the
    # previous mark in force and the run is simply repeated.
    spark.createDataFrame([(int(mark),)], MARK_SCHEMA).coalesce(1).write.mode("append").parquet(join_path(state_dir, "marks"))


def _latest_micros(feed: DataFrame) -> int | None:
    return feed.agg(F.max(F.unix_micros("received_at"))).collect()[0][0]


COUNT_SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("n", T.LongType())])


def _count_claimed_lines(spark: SparkSession, lines_table: str, counts_table: str, schema: T.StructType) -> None:
    """Merge the item counts of every run that claimed lines and isn't counted
    yet, in order; a run that failed after claiming is counted here too."""
    counted = last_run(spark, counts_table)
    for run in run_ids(spark, lines_table, schema):
        if counted is None or run > counted:
            lines = read_claims(spark, lines_table, schema).where(F.col(RUN) == F.lit(run)).select("line")
            merge_keyed(spark, counts_table, B.item_counts(lines), "item", "n", keep="sum", run=run)


def daily_refresh_run(spark: SparkSession, feed: DataFrame, state_dir: str, cutoff_micros: int | None = None, k: int = TOP_K) -> DataFrame:
    """One scheduled run: load feed rows received after the last high mark up
    to the cut-off (inclusive; default: everything), store the lines no
    earlier run stored, rewrite catalogue, size and top-k, and only then
    record the new high mark. Returns the top-k rows.

    Work is incremental: a run claims its new lines in a partition of the
    line table of its own and merges their item counts; the outputs are the
    sums. Runs are numbered in order of their start, whatever their
    cut-off. A failed or repeated run is safe: lines that any other run claimed
    are not claimed again, counts missing after a failure are made from the
    claims, outputs are rewritten whole, and the mark moves last. Lines that a
    failed run had claimed stay stored, also if the next cut-off is earlier.
    """
    mark = read_high_mark(spark, state_dir)
    if cutoff_micros is None:
        cutoff_micros = _latest_micros(feed)
    lines_table = join_path(state_dir, "lines")
    counts_table = join_path(state_dir, "counts")
    received = F.unix_micros("received_at")
    new = feed.select(*FEED_COLUMNS)
    if mark is not None:
        new = new.where(received > F.lit(mark))
    if cutoff_micros is not None:
        new = new.where(received <= F.lit(cutoff_micros))
        checkpoint_dir(spark)
        earlier = [*run_ids(spark, lines_table, new.schema), last_run(spark, counts_table) or 0]
        claim_new_keys(new, lines_table, "line_id", "received_at", max(earlier, default=0) + 1)
    _count_claimed_lines(spark, lines_table, counts_table, new.schema)
    counts = read_keyed(spark, counts_table, COUNT_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        top = write_basket_outputs(counts, join_path(state_dir, "outputs"), k)
        result = spark.createDataFrame(top.collect(), top.schema)
    finally:
        counts.unpersist()
    if cutoff_micros is not None and (mark is None or cutoff_micros > mark):
        _record_high_mark(spark, state_dir, cutoff_micros)
    return result


def stored_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The lines the refresh runs have stored, one per line_id."""
    return read_claims(spark, join_path(state_dir, "lines"), BASKET_LINES).select(*FEED_COLUMNS)


def refresh_cutoffs(feed: DataFrame, runs: int) -> list[int]:
    """Cut-offs (UTC microseconds) splitting the feed's received_at range into
    ``runs`` runs of about equal row counts, ending at the latest row."""
    last = _latest_micros(feed)
    if last is None:
        return []
    probs = [i / runs for i in range(1, runs)]
    micros = feed.select(F.unix_micros("received_at").cast("double").alias("t"))
    qs = micros.approxQuantile("t", probs, 0.01) if probs else []
    cuts = sorted({int(q) for q in qs if int(q) < last})
    return cuts + [last]


def _as_micros(cutoff) -> int:
    if isinstance(cutoff, int):
        return cutoff
    if cutoff.tzinfo is None:
        raise ValueError("give the cut-off as UTC microseconds or a timezone-aware datetime")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (cutoff - epoch) // dt.timedelta(microseconds=1)


def basket_daily_refresh(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    runs: int = 3,
    cutoff: int | dt.datetime | None = None,
) -> DataFrame:
    """The scheduled refresh over the feed in ``source_dir``, keeping its
    lines, outputs and high mark in ``state_dir``.

    With ``cutoff`` (UTC microseconds or a timezone-aware datetime) this is
    one scheduled run up to it. Without, it catches up over the whole feed in
    ``runs`` runs. Returns the top-k over the stored lines after the last run.
    """
    state_dir = state_dir or work_dir(spark, "basket_refresh")
    feed = basket_lines(spark, source_dir)
    if cutoff is not None:
        return daily_refresh_run(spark, feed, state_dir, _as_micros(cutoff))
    cutoffs = refresh_cutoffs(feed, runs) if runs > 1 else []
    result = None
    for cutoff in cutoffs or [None]:
        result = daily_refresh_run(spark, feed, state_dir, cutoff)
    return result
