"""Exact duplicates by sorting content.

Texts are equal if they are identical once each run of ASCII white space is one
space. Rows are range-partitioned by their content with sampled splitters and
sorted, so that equal texts are neighbours; each group then compares whole
texts and keeps the smallest doc_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.rows import packed, unpacked
from marketlens.llm.tables import corpus_table

#: A text with more than this share of all rows is sorted in pieces; so at most
#: as many texts as its inverse are treated so.
HOT_SHARE = 1 / 4096
HOT_ROWS = 64
PIECES = 64


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with keep_id, group_size, kept and text_sha256 added.

    keep_id is the smallest doc_id among equal texts, group_size their number of
    rows, kept true for exactly one row of each group: the one with that doc_id.
    A null text counts as empty. Rows without a doc_id sort last, so keep_id is
    null only if no copy has one. Added columns replace ones of the same name.
    """
    text = normalised(F.col("text"))
    contents = docs.select(F.xxhash64(text).alias("content"))
    most = max(HOT_ROWS, int(docs.count() * HOT_SHARE))
    hot = [r.content for r in contents.groupBy("content").count().filter(F.col("count") > most).collect()]

    # The first characters and a hash stand for the content in the splitters, which stay small.
    keys = {"lead": F.substring(text, 1, 16), "content": F.xxhash64(text)}
    if hot:
        keys["piece"] = F.when(keys["content"].isin(hot), F.pmod(F.xxhash64("doc_id"), F.lit(PIECES))).otherwise(0)
    placed = packed(docs, **keys).repartitionByRange(*keys).withColumn("text", normalised(F.col("row.text")))
    equal = Window.partitionBy(*keys, "text")
    first = equal.orderBy(F.col("row.doc_id").asc_nulls_last())
    groups = placed.select(
        "row",
        F.sha2("text", 256).alias("text_sha256"),
        F.first("row.doc_id").over(first).alias("keep_id"),
        F.row_number().over(first).alias("place"),
        F.count("*").over(equal).alias("group_size"),
    )
    kept = F.col("place") == 1
    if hot:  # a bounded number of texts, each counted over its pieces
        totals = docs.filter(F.xxhash64(text).isin(hot)).groupBy(text.alias("text")).agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
        totals = totals.select(F.sha2("text", 256).alias("text_sha256"), "least", "rows")
        groups = groups.join(F.broadcast(totals), "text_sha256", "left")
        kept = kept & (F.col("rows").isNull() | F.col("keep_id").eqNullSafe(F.col("least")))
        groups = groups.withColumn("kept", kept).withColumn("keep_id", F.coalesce("least", "keep_id")).withColumn("group_size", F.coalesce("rows", "group_size"))
    else:
        groups = groups.withColumn("kept", kept)
    return unpacked(groups, "keep_id", "group_size", "kept", "text_sha256")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that exact de-duplication keeps, with their own columns."""
    return unpacked(exact_duplicate_groups(packed(docs, doc_id=F.col("doc_id"), text=F.col("text"))).filter("kept"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate groups over the whole documents table."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return exact_duplicate_groups(docs).drop("text")
