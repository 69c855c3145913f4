"""Mixing sources to target weights by systematic sampling.

Each document of a source is expected to be copied as often as the source's
target exceeds its size. Expected copies are summed along the source, a random
offset is added, and a document is emitted once for each whole number that its
step crosses. Documents are lined up by size, so the words taken stay close to
the target.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.rows import packed, unpacked, with_positions, word_count
from marketlens.llm.tables import corpus_table, stored

#: No source is repeated more often than this.
MOST_COPIES = 3
BLOCKS = 64


def cyclic_weight(number: Column) -> Column:
    """Weights 1, 2, 3, repeating, for sources numbered from 0."""
    return number % 3 + 1


def source_targets(sizes: DataFrame, weight=cyclic_weight) -> DataFrame:
    """Share all words among sources by weight, at most three times their size.

    ``sizes`` has one row per source: known (false for rows without a source),
    source and source_size. Sources are numbered by code point, rows without a
    source last. Sources are lined up by how soon they reach their limit; the
    first one that stays below it sets the level for all that follow. The
    windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("known").desc(), "source")
    sizes = sizes.withColumn("weight", weight(F.row_number().over(by_name) - 1)).withColumn("most", MOST_COPIES * F.col("source_size"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("known").desc(), "source")
    spent = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    sizes = sizes.withColumn("level", (total - spent) / shares)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return sizes.select("known", "source", "source_size", F.least(level * F.col("weight"), "most").cast("double").alias("target"))


def mixed_copies(docs: DataFrame, seed: int = 0, weight=cyclic_weight) -> DataFrame:
    """Every row of ``docs`` with size, source_size, target and copies added.

    size counts the words of text (null: 0), copies says how often the mix takes
    the row, from 0 to 3. Null is a source of its own. The same rows and seed
    give the same copies. Added columns replace ones of the same name.
    """
    rows = packed(
        docs,
        known=F.col("source").isNotNull(),
        source=F.coalesce(F.col("source").cast("string"), F.lit("")),
        size=word_count(F.col("text")),
        place=F.xxhash64(F.lit(seed), F.col("doc_id")),
    )
    rows = rows.withColumn("scale", F.floor(4 * F.log2(F.col("size") + 1)).cast("int")).withColumn("part", F.pmod("place", F.lit(BLOCKS)).cast("int"))
    source, block = ["known", "source"], ["scale", "part"]
    blocks = stored(rows.groupBy(*source, *block).agg(F.count("*").alias("rows"), F.sum("size").alias("words")), "blocks")
    targets = source_targets(blocks.groupBy(*source).agg(F.sum("words").alias("source_size")), weight)
    placed = with_positions(rows, blocks.drop("words").join(targets, source), source, block, [F.col("size"), F.col("place"), F.col("row.doc_id")])

    offset = random.Random(seed).uniform(0.001, 0.999)
    step = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(offset + (F.col("position") + 1) * step) - F.floor(offset + F.col("position") * step)
    return unpacked(placed.withColumn("copies", copies.cast("int")), "size", "source_size", "target", "copies")


def mixed(docs: DataFrame, seed: int = 0, weight=cyclic_weight) -> DataFrame:
    """The mix itself: rows of ``docs``, each repeated as often as it is taken."""
    taken = mixed_copies(packed(docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")), seed, weight)
    return unpacked(taken.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each row of the documents table."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_copies(docs).select("doc_id", "size", "source_size", "target", taken)
