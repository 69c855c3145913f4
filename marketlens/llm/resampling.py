"""Draw documents that resemble a target text collection.

Texts become hashed counts of words and word pairs. A bucket's gain is the logarithm of
how much more often it occurs in the target than in the documents; a document's weight is
its mean gain. With Gumbel noise added to the weights, the highest scores are a draw
without replacement in proportion to exp(weight). A distributed quickselect finds the
lowest score that is drawn, so only the drawn documents are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.checksums import joined_crcs, span_crcs
from marketlens.llm.shingles import text_blocks
from marketlens.llm.tables import corpus_table, stored
from marketlens.operators.ranking import SortKey, rank_keys

BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20
SEED = 7
#: Pivots of one pass of the quickselect; n rows take about log(n) / log(PIVOTS) passes.
PIVOTS = 32

#: Bytes of words: ASCII letters and digits, and everything beyond ASCII.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words and of all pairs of consecutive words, their texts' numbers, and the words of each text."""
    inside, edge = _IN_WORD[data], np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])[: len(data)]))
    ends = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True)[: len(data)])) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    owners = np.repeat(np.arange(len(counts)), counts)
    data = np.append(_LOWER[data], np.uint8(32))
    words = span_crcs(data, starts, ends)
    space = span_crcs(data, np.array([len(data) - 1]), np.array([len(data)]))
    pairs = np.flatnonzero(owners[1:] == owners[:-1])
    spaced = joined_crcs(words[pairs], space, np.ones(len(pairs), np.int64))
    pairs_found = joined_crcs(spaced, words[pairs + 1], (ends - starts)[pairs + 1])
    return np.concatenate([words, pairs_found]) % BUCKETS, np.concatenate([owners, owners[pairs]]), counts


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                found += np.bincount(_features(data, offsets)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(found)], ["bucket", "n"])

    found = np.zeros(BUCKETS)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """1000 times the logarithm of the smoothed ratio of both shares, rounded down, by bucket."""
    s, t = feature_counts(docs), feature_counts(target)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row.

    The weight is the mean gain of the text's features, rounded down, and 0 without any.
    The noise depends on the seed and doc_id alone; rows without a doc_id share one value.
    """

    def weigh(texts: pa.Array) -> pa.Array:
        words, sizes, weights = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for _, data, offsets in text_blocks(texts):
            buckets, owners, counts = _features(data, offsets)
            order = np.argsort(owners, kind="stable")
            sums = np.append(0, np.cumsum(gains[buckets[order]]))
            n = counts + np.maximum(counts - 1, 0)
            ends = np.cumsum(n)
            words.append(counts)
            sizes.append(n)
            weights.append((sums[ends] - sums[ends - n]) // np.maximum(n, 1))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (words, sizes, weights)], ["n_words", "n_features", "weight"])

    found = F.arrow_udf(weigh, "n_words long, n_features long, weight long")(F.col("text"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.left(F.sha2(name, 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    return docs.select("doc_id", found.alias("found"), noise.alias("noise")).select("doc_id", "found.*", (F.col("found.weight") + F.col("noise")).alias("score"))


def _least_drawn(keys: DataFrame, k: int):
    """The k-th greatest value of column ``key``, k >= 1.

    Each pass draws pivots among the values still possible, counts the rows above, at and
    between them exactly, and goes on between the two that enclose the k-th.
    """
    low = high = None
    while True:
        left = keys if low is None else keys.filter(F.col("key") > low)
        left = left if high is None else left.filter(F.col("key") < high)
        drawn = left.select("key").distinct().orderBy(F.xxhash64(F.lit(k), "key"), "key").limit(PIVOTS).collect()
        pivots = sorted((tuple(r.key) for r in drawn), reverse=True)
        values = [F.struct(*[F.lit(v).cast("long").alias(name) for v, name in zip(p, drawn[0].key.__fields__)]) for p in pivots]
        above = F.size(F.filter(F.array(*values), lambda p: p > F.col("key")))
        equal = F.array_contains(F.array(*values), F.col("key"))
        counts = {(r.above, r.equal): r["count"] for r in left.groupBy(above.alias("above"), equal.alias("equal")).count().collect()}
        for i in range(len(pivots) + 1):
            between, at = counts.get((i, False), 0), counts.get((i, True), 0)
            if k <= between:
                low, high = (values[i] if i < len(pivots) else low), (values[i - 1] if i else high)
                break
            k -= between
            if k <= at:
                return values[i]
            k -= at


def drawn(scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Adds ``rank`` to a stored table of ``weighted`` rows: 1, 2, ... by falling score for the drawn ones, else null.

    Of the N rows with ``min_words`` words, floor(percent * N / 100) are drawn; ties go
    to the smaller doc_id, and rows without one come last.
    """
    order = F.struct(F.col("score"), F.bitwise_not(F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1))).alias("later"), "n_features")
    keys = scored.withColumn("key", F.when(F.col("n_words") >= min_words, order))
    k = percent * keys.filter("key is not null").count() // 100
    if not k:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    wins = F.coalesce(F.col("key") >= _least_drawn(keys.filter("key is not null"), k), F.lit(False))
    ranked = rank_keys(keys.filter(wins), [SortKey("key", ascending=False)])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))  # the last rows may be equal
    return ranked.unionByName(keys.filter(~wins).withColumn("rank", F.lit(None).cast("long"))).drop("key")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight, score and rank in a draw that resembles the benchmark texts."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    gains = bucket_gains(docs, corpus_table(spark, folder, "benchmark"))
    return drawn(stored(weighted(docs, gains), "weights")).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
