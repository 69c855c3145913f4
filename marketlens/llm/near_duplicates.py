"""Near-duplicate groups of documents by the similarity of their word shingles.

Fast similarity sketches propose candidates: documents whose sketches agree in
all rows of a band share a bucket. Inside each bucket the full shingle sets are
compared, so every link is exact, and components of links form the groups.
With 32 bands of 4 rows, two documents at a similarity of 0.75 share no bucket
with a probability of 5 in a million; more similar ones still more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.ngram_join import SET_COST, settled_groups, signatures
from marketlens.llm.rows import packed, unpacked
from marketlens.llm.shingles import SHINGLE_WORDS, mix, set_digests, shingle_sets, similarity_sketches, text_blocks
from marketlens.llm.tables import corpus_table, stored

BANDS, ROWS = 32, 4
MIN_PERCENT = 75
#: Shingles compared in one task; a larger bucket is cut into blocks, and what they leave open is settled by signatures.
BLOCK_SHINGLES = 1_000_000


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1)):
            sets, sizes = shingle_sets(data, offsets)
            sketches = similarity_sketches(sets, sizes, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), sketches.shape[:2])
            for k in range(ROWS):
                keys = mix(keys + sketches[:, :, k])
            ends = np.append(0, np.cumsum((sizes > 0) * BANDS)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(sizes)),
                    pa.array(sizes),
                    pa.array(set_digests(sets, sizes), pa.binary()),
                    pa.ListArray.from_arrays(ends, keys.astype(np.int64, copy=False).reshape(-1)),
                ],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1)):
            sets, sizes = shingle_sets(data, offsets)
            columns = [pa.array(sizes), pa.array(set_digests(sets, sizes), pa.binary()), pa.array(signatures(sets, sizes), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sizes)), *columns], ["rep", "n_shingles", "set_id", "bits"])


def _linked(sets: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (member, first member) of each component of similar sets.

    One set at a time is compared with all sets that are in no component yet, so
    a group of copies takes one pass and memory stays that of the sets.
    """
    vocabulary, ids = np.unique(sets, return_inverse=True)
    marked = np.zeros(len(vocabulary), bool)
    own = np.split(ids, np.cumsum(sizes)[:-1])
    rest, flat = np.arange(len(sizes)), ids
    while len(rest) > 1:
        first, queue = rest[0], [rest[0]]
        rest, flat = rest[1:], flat[sizes[rest[0]] :]
        while queue and len(rest):
            one = queue.pop()
            marked[own[one]] = True
            common = np.add.reduceat(marked[flat], np.append(0, np.cumsum(sizes[rest])[:-1]), dtype=np.int64)
            marked[own[one]] = False
            similar = 100 * common >= MIN_PERCENT * (sizes[one] + sizes[rest] - common)
            if similar.any():
                yield from ((int(m), int(first)) for m in rest[similar])
                queue.extend(rest[similar])
                flat, rest = flat[np.repeat(~similar, sizes[rest])], rest[~similar]


def _bucket_links(bucket: pa.Table) -> pa.Table:
    """Links inside one bucket (or one block of a large one), from whole texts."""
    bucket = bucket.combine_chunks()
    sets, sizes, kept, row = [], [], [], 0
    for row, data, offsets in text_blocks(bucket["text"].combine_chunks()):
        own, n = shingle_sets(data, offsets)
        wanted = bucket["set_id"].slice(row, len(n)).to_pylist()
        right = np.array([a == b for a, b in zip(set_digests(own, n), wanted)], bool)  # repeated doc_ids may have other texts
        sets.append(own[np.repeat(right, n)])
        sizes.append(n[right])
        kept.append(row + np.flatnonzero(right))
    docs = bucket["rep"].to_numpy()[np.concatenate(kept)]
    pairs = list(_linked(np.concatenate(sets), np.concatenate(sizes)))
    left, right = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"a": docs[left], "b": docs[right]})


def _groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """(node, component) for the sets that are linked to others; ``members`` has their buckets."""
    # Near copies share many bands; buckets with the same members count once.
    content = F.bit_xor(F.xxhash64("set_id")).alias("content")
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.min("rep").alias("hub"), content)
    buckets = buckets.filter("n > 1").groupBy("n", "size", "hub", "content").agg(F.min("bucket").alias("bucket"))
    buckets = buckets.select("bucket", "n", "size", "hub", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))

    # Each set is compared within one block of its bucket; the bucket's first set is in every block and ties them together.
    block = F.expr("explode(if(rep = hub, sequence(0, blocks - 1), array(cast(pmod(xxhash64(set_id), blocks) as int))))")
    cost = (F.col("size") + F.col("n") * SET_COST).alias("size")
    placed = stored(members.drop("n_shingles").join(buckets, "bucket").select("bucket", "blocks", cost, block.alias("block"), "rep", "set_id"), "placed-sets")
    texts = placed.select("bucket", "block", "rep", "set_id").join(docs, F.col("rep") == F.col("doc_id")).drop("doc_id")
    links = texts.groupBy("bucket", "block").applyInArrow(_bucket_links, "a long, b long")
    large = placed.filter("blocks > 1")
    if large.isEmpty():
        return connected_components(links)

    # Loosely similar sets of a large bucket may have links across blocks: their signatures tell which texts to compare.
    tiles = large.select("rep", "set_id", F.col("bucket").alias("tile"), "size").distinct()
    own = tiles.select("rep", "set_id").distinct()
    signed = docs.join(own.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_signed, "rep long, n_shingles long, set_id binary, bits binary")
    classes = stored(signed.join(own, ["rep", "set_id"], "left_semi").dropDuplicates(["rep", "set_id"]), "signatures")
    judged = stored(links.withColumn("similar", F.lit(True)), "near-links")
    return settled_groups(tiles.drop("set_id"), judged, docs, classes, SHINGLE_WORDS, MIN_PERCENT)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    ``docs`` needs doc_id (whole numbers) and text; other columns are ignored.
    Documents are linked if 100 * |A and B| >= 75 * |A or B| for their sets of
    distinct five-word shingles; component_id is the smallest doc_id reachable.
    A null, empty or blank text has no shingles and no links. Rows that share a
    doc_id count as one document. A row without a doc_id takes the component of
    an equal set, if there is one, else null, and is not kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set_id binary, bands array<long>"
    sketches = stored(docs.mapInArrow(_sketched, schema), "sketches")

    # Copies collapse first: only one document of each distinct set is compared.
    classes = sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    members = stored(classes.select("rep", "set_id", "n_shingles", F.explode("bands").alias("bucket")), "buckets")
    named = classes.select("set_id", "rep").join(_groups(docs, members), F.col("rep") == F.col("node"), "left")
    named = named.select("set_id", F.coalesce("component", "rep").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", F.expr("if(n_shingles > 0, set_id, null)").alias("set_id")).join(named, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without near-duplicates of a kept one.

    Rows go by a key made of doc_id and text, so texts that share a doc_id, or have
    none, are judged on their own. The smallest key of a group stays; equal rows stay together.
    """
    key = F.xxhash64("doc_id", "text")
    dropped = near_duplicate_groups(docs.select(key.alias("doc_id"), "text")).filter("not kept").select(F.col("doc_id").alias("key"))
    return unpacked(packed(docs, key=key).join(dropped.distinct(), "key", "left_anti"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return near_duplicate_groups(corpus_table(spark, folder, "documents"))
