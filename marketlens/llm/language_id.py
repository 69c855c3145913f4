"""Language identification by the nearest centroid.

A text becomes a normalised TF-IDF vector of its byte trigrams, hashed into a
fixed number of features. Each language has several centroids, found by
clustering a bounded sample of its documents; the language of the most similar
centroid wins. A text much less like it than the language's own labelled texts are
is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.shingles import text_blocks
from marketlens.llm.tables import corpus_table

FEATURES = 4096
CENTROIDS = 4
#: Labelled documents per language that the centroids are clustered from.
SAMPLE = 512
#: A text is rejected below this part of what all but a few labelled texts reach.
MARGIN = 0.5
FEW = 0.01
UNDETERMINED = "und"

#: Bytes that count as white space: all of ASCII but its letters.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[:128] = 32
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Trigram counts, one row per text; every text is framed by spaces."""
    n = len(offsets) - 1
    framed = np.full(len(data) + 2 * n, 32, np.uint32)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    framed[np.arange(len(data)) + 2 * owner + 1] = _FOLDED[data]
    codes = framed[:-2] | framed[1:-1] << 8 | framed[2:] << 16
    features = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)
    texts = np.repeat(np.arange(n), np.diff(offsets) + 2)[:-2]
    inside = (texts == np.repeat(np.arange(n), np.diff(offsets) + 2)[2:]) & (codes != 0x202020)
    cells = texts[inside] * FEATURES + features[inside]
    return np.bincount(cells, minlength=n * FEATURES).reshape(n, FEATURES)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts, dtype=np.float32) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _closeness(similar: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The best cosine of each text over the root of its number of distinct trigrams.

    Cosines grow with that root, in known and unknown languages alike, so this compares
    short texts with long ones.
    """
    return similar.max(axis=1) / np.sqrt(np.maximum((counts > 0).sum(axis=1), 1))


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, data, offsets in text_blocks(texts, most_rows=256):
        yield data, offsets


@dataclass
class LanguageModel:
    """Feature weights, and the centroids (one row each) with their languages and least closeness."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: np.ndarray

    def detect(self, text: Column) -> Column:
        """A struct of lang, score (cosine, 0 to 1) and accepted for each text.

        Null and texts without a letter are ``und`` with score 0, not accepted. Ties
        go to the language that comes first.
        """

        def nearest(texts: pa.Array) -> pa.Array:
            best, score, close = [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0)]
            for data, offsets in _blocks(texts):
                counts = _counts(data, offsets)
                similar = _vectors(counts, self.weights) @ self.centroids.T
                best.append(similar.argmax(axis=1))
                score.append(np.clip(similar.max(axis=1), 0, 1))
                close.append(_closeness(similar, counts))
            best, score, close = np.concatenate(best), np.concatenate(score), np.concatenate(close)
            lang = pa.array(self.languages, pa.string()).take(pa.array(best))
            accepted = (close > 0) & (close >= self.limits[best])
            return pa.StructArray.from_arrays([lang, pa.array(score, pa.float64()), pa.array(accepted)], ["lang", "score", "accepted"])

        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
        found = F.arrow_udf(nearest, "lang string, score double, accepted boolean")(text) if self.languages else unknown
        return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for data, offsets in _blocks(batch.column(0)):
            found += (_counts(data, offsets) > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(found)], ["feature", "docs"])


def _clusters(vectors: np.ndarray, k: int = CENTROIDS, rounds: int = 20) -> np.ndarray:
    """Spherical k-means; each start is the vector least like the earlier ones."""
    mean = vectors.mean(axis=0)
    starts = [int(np.argmax(vectors @ mean))]
    while len(starts) < min(k, len(vectors)):
        starts.append(int(np.argmin((vectors @ vectors[starts].T).max(axis=1))))
    centroids = vectors[starts]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return np.concatenate([centroids, (mean / max(np.linalg.norm(mean), 1e-9))[None]])


def _least_closeness(vectors: np.ndarray, counts: np.ndarray) -> float:
    """The closeness below which a text is not of the language that the sample shows.

    Each half of the sample is measured by the clusters of the other, as new texts
    would be. A single text shows nothing, so there is no limit then.
    """
    if len(vectors) < 2:
        return 0.0
    halves = [_closeness(vectors[i::2] @ _clusters(vectors[1 - i :: 2]).T, counts[i::2]) for i in (0, 1)]
    return MARGIN * float(np.quantile(np.concatenate(halves), FEW))


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from text and lang; rows without either, or without a letter, are left out.

    Document frequencies cover all rows. The centroids come from at most ``SAMPLE``
    distinct texts per language, those with the smallest hash.
    """
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    found = labelled.select("text").mapInArrow(_document_frequencies, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs"))
    docs = np.zeros(FEATURES)
    for row in found.collect():
        docs[row.feature] = row.docs
    weights = np.log((1 + docs.max()) / (1 + docs)).astype(np.float32) + np.float32(0.1)

    def cluster(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("place")
        counts = np.concatenate([_counts(*block) for block in _blocks(sample["text"].combine_chunks())])
        vectors = _vectors(counts, weights)
        centroids = _clusters(vectors)
        lang, least = sample["lang"][0].as_py(), _least_closeness(vectors, counts)
        return pa.table({"lang": [lang] * len(centroids), "least": [least] * len(centroids), "centroid": list(centroids.astype(np.float32))})

    # A limit on the hash leaves about twice the sample, so that what is gathered doesn't grow with the table.
    labelled = labelled.withColumn("hash", F.xxhash64("text"))
    share = (F.lit(2.0 * SAMPLE) / F.approx_count_distinct("hash")).alias("share")
    shares = F.broadcast(labelled.groupBy("lang").agg(share))  # a row per language, as few as the centroids
    few = labelled.join(shares, "lang").filter(F.col("hash") / 2.0**64 + 0.5 <= F.col("share"))
    order = Window.partitionBy("lang").orderBy("hash", "text")
    sample = few.select("lang", "hash", "text").distinct().withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE)
    rows = sorted(sample.groupBy("lang").applyInArrow(cluster, "lang string, least double, centroid array<float>").collect(), key=lambda r: r.lang)
    centroids = np.array([r.centroid for r in rows], np.float32).reshape(len(rows), FEATURES)
    return LanguageModel(weights, centroids, [r.lang for r in rows], np.array([r.least for r in rows]))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text a model learnt from their own labels accepts."""
    accepted = fit_languages(docs).detect(F.col("text"))["accepted"]
    return docs.filter(accepted)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, having learnt from three quarters."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.detect(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.accepted").alias("accepted"))
