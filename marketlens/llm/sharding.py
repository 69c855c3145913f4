"""Shards that each match the mixture of sources.

Rows are shuffled within their source and get their fractional rank there.
Sorted by that rank, the sources interleave in proportion; equal cuts of this
order make shards with row counts at most one apart, each with its share of
every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.rows import packed, unpacked, with_positions
from marketlens.llm.tables import corpus_table, stored

BLOCKS = 1024


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with shard (from 0) and slot (its place there, from 0).

    Needs doc_id and source; null is a source of its own. The same rows and seed
    give the same shards; rows that repeat a doc_id may swap places. Added
    columns replace ones of the same name.
    """
    rows = packed(
        docs,
        known=F.col("source").isNotNull(),
        source=F.coalesce(F.col("source").cast("string"), F.lit("")),
        place=F.xxhash64(F.lit(seed), F.col("doc_id")),
    ).withColumn("part", F.pmod("place", F.lit(BLOCKS)).cast("int"))
    source = ["known", "source"]
    blocks = rows.groupBy(*source, "part").agg(F.count("*").alias("rows"))
    sizes = blocks.groupBy(*source).agg(F.sum("rows").alias("source_rows"))
    ranked = with_positions(rows, blocks.join(sizes, source), source, ["part"], [F.col("place"), F.col("row.doc_id")])
    ranked = ranked.withColumn("rank", (F.col("position") + 0.5) / F.col("source_rows")).drop("position")
    ranked = stored(ranked.withColumn("cut", F.floor(F.col("rank") * BLOCKS).cast("int")), "ranks")

    cuts = ranked.groupBy("cut").agg(F.count("*").alias("rows"))
    total = ranked.count()
    order = [F.col("rank"), F.col("known"), F.col("source"), F.col("place"), F.col("row.doc_id")]
    placed = with_positions(ranked, cuts, [], ["cut"], order)
    placed = placed.withColumn("shard", F.expr(f"position * {shards} div {max(total, 1)}").cast("int"))
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return unpacked(placed.withColumn("slot", F.col("position") - start), "shard", "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the documents table placed in 24 shards."""
    text = F.coalesce("text", F.lit(""))
    docs = corpus_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = interleaved_shards(docs, 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
