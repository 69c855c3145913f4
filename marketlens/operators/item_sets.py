"""Item sets that many baskets share, counted in bitmaps."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Candidates counted at once in a bitmap.
CANDIDATES = 1024


def _bitmaps(baskets: DataFrame, items: list[str]) -> DataFrame:
    """For some thousands of baskets at a time, a bit per item and basket: whether the basket has the item."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(items, pa.string())
        for batch in batches:
            lists = batch.column(0)
            places = pc.index_in(lists.flatten(), known)
            held = places.is_valid().to_numpy(zero_copy_only=False)
            bits = np.zeros((len(items), len(lists)), bool)
            bits[places.drop_null().to_numpy(), pc.list_parent_indices(lists).to_numpy()[held]] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())], ["bits"])

    return baskets.select(F.col("items").cast("array<string>")).mapInArrow(packed, "bits binary")


def _counted(bitmaps: DataFrame, n_items: int, sets: np.ndarray) -> np.ndarray:
    """How many baskets hold each of the sets, given as rows of item numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(sets), np.int64)
        for batch in batches:
            for value in batch.column(0):
                bits = np.frombuffer(value.as_py(), np.uint8).reshape(n_items, -1)
                for i in range(0, len(sets), CANDIDATES):
                    both = np.bitwise_and.reduce(bits[sets[i : i + CANDIDATES]], axis=1)
                    found[i : i + CANDIDATES] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["place", "n"])

    total = np.zeros(len(sets), np.int64)
    for place, n in bitmaps.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        total[place] = n
    return total


def _candidates(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one more item, all of whose parts are among the given ones."""
    known, after = set(sets), {}
    for found in sets:
        after.setdefault(found[:-1], []).append(found[-1])
    longer = ((*start, *pair) for start, ends in after.items() for pair in combinations(sorted(ends), 2))
    return [c for c in longer if all(c[:i] + c[i + 1 :] in known for i in range(len(c) - 2))]


def frequent_item_sets(baskets: DataFrame, least: int) -> DataFrame:
    """items (in order) and freq for every set of items that at least ``least`` baskets hold.

    ``baskets`` has an array ``items`` without repeats. Each round counts the sets with one
    more item. Only the frequent sets reach the driver; with ``least`` a share of the
    baskets, their number doesn't grow with the table.
    """
    spark = baskets.sparkSession
    single = baskets.select(F.explode("items").alias("item")).groupBy("item").count().filter(F.col("count") >= max(least, 1)).collect()
    counts = dict(sorted(map(tuple, single)))
    items = list(counts)
    found = [([item], n) for item, n in counts.items()]
    bitmaps = _bitmaps(baskets, items).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sets = _candidates([(i,) for i in range(len(items))])
        while sets:
            numbers = _counted(bitmaps, len(items), np.array(sets)).tolist()
            frequent = [(s, n) for s, n in zip(sets, numbers) if n >= least]
            found += [([items[i] for i in s], n) for s, n in frequent]
            sets = _candidates([s for s, _ in frequent])
    finally:
        bitmaps.unpersist()
    return spark.createDataFrame(found, "items array<string>, freq long")


def association_rules(item_sets: DataFrame, total: int, min_confidence: float) -> DataFrame:
    """antecedent (an array in order), consequent, n_baskets, support, confidence and lift.

    One row per frequent set and item of it, if enough of the baskets with the other items hold it too.
    """
    rules = item_sets.filter(F.size("items") > 1).select("items", F.col("freq").alias("n_baskets"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    rules = rules.join(item_sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent")), "antecedent")
    single = item_sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent"))
    confidence = F.col("n_baskets") / F.col("n_antecedent")
    rules = rules.join(single, "consequent").withColumn("confidence", confidence).filter(F.col("confidence") >= min_confidence)
    lift = F.col("confidence") / (F.col("n_consequent") / F.lit(total))
    return rules.select("antecedent", "consequent", "n_baskets", (F.col("n_baskets") / F.lit(total)).alias("support"), "confidence", lift.alias("lift"))
