"""Exact join of documents by the Jaccard similarity of their word n-grams.

Two sets that are similar enough have sizes in one band, and within a band they differ
in a bounded number of elements. So each set is cut into more slices than that, by hash,
and similar sets agree in some slice as a whole. Sets that agree in a slice share a tile;
only they are compared. A signature holds one bit per hash value, flipped by each element:
the bits in which two signatures differ bound the overlap from above, and only pairs
within that bound have their sorted n-grams intersected. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.shingles import mix, set_digests, shingle_sets, text_blocks
from marketlens.llm.tables import corpus_table, split_by_keys, stored

WORDS = 4
MIN_PERCENT = 85
#: How much a band's lesser sets grow from the smallest to the largest.
BAND_STEP = 2
#: Signature bits per element, at least.
BITS = 4
#: Signatures compared in one task: their n-grams, and SET_COST for each. A tile with more is compared block by block.
BLOCK = 4_000_000
SET_COST = 1000


@dataclass
class Bands:
    """Ranges of set sizes. They overlap, so that any similar pair has one in common.

    Sets in a band are cut into ``slices``, more than any two similar ones differ in.
    """

    low: np.ndarray
    high: np.ndarray
    slices: np.ndarray
    percent: int

    @classmethod
    def of(cls, percent: int) -> Bands:
        low = [1]
        while low[-1] < 1 << 40:
            low.append(low[-1] * BAND_STEP)
        low = np.array(low)
        lesser = low[1:] - 1
        high = 100 * lesser // percent
        differ = (lesser + high) * (100 - percent) // (100 + percent)
        return cls(low[:-1], high, 1 + differ + differ // 8, percent)

    def most_unlike(self, sizes: np.ndarray) -> np.ndarray:
        """In how many elements a set can differ from a similar one."""
        return (sizes + 100 * sizes // self.percent) * (100 - self.percent) // (100 + self.percent)


def _slice_keys(sets: np.ndarray, sizes: np.ndarray, band: np.ndarray, slices: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Keys of the ``keep`` fullest slices of each set.

    Similar sets disagree in fewer slices than either of them keeps. So the fullest
    slice in which they agree is one that both keep: all sets order equal slices alike.
    """
    first = np.cumsum(slices) - slices
    drawn = mix(sets + np.uint64(1))
    shares = np.repeat(slices.astype(np.uint64), sizes)
    place = np.repeat(first, sizes) + ((drawn >> np.uint64(32)) * shares >> np.uint64(32)).astype(np.int64)
    content = np.zeros(int(slices.sum()), np.uint64)
    np.add.at(content, place, drawn)
    filled = np.bincount(place, minlength=len(content))
    owner = np.repeat(np.arange(len(sizes)), slices)
    number = np.arange(len(content)) - first[owner]
    order = np.lexsort((content, filled, owner))
    kept = order[number >= (slices - keep)[owner]]
    salt = (band[owner[kept]].astype(np.uint64) << np.uint64(40)) + number[kept].astype(np.uint64)
    return mix(content[kept] + mix(salt))


def tile_keys(sets: np.ndarray, sizes: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """The tiles of all sets one after another, and their number per set."""
    first, last = np.searchsorted(bands.high, sizes), np.searchsorted(bands.low, sizes, "right") - 1
    unlike = bands.most_unlike(sizes)
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for step in range(int((last - first).max(initial=-1)) + 1):
        own = (first + step <= last) & (unlike > 0)  # else only equal sets are similar
        if own.any():
            band = first[own] + step
            keep = np.minimum(unlike[own] + 1, bands.slices[band])
            keys.append(_slice_keys(sets[np.repeat(own, sizes)], sizes[own], band, bands.slices[band], keep))
            owners.append(np.repeat(np.flatnonzero(own), keep))
    owners = np.concatenate(owners)
    return np.concatenate(keys)[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(sizes))


def signatures(sets: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """A bitmap per set, whose length is a power of two; a bit is set if an odd number of elements fall on it."""
    widths = 1 << np.ceil(np.log2(np.maximum(BITS * sizes, 64))).astype(np.int64)
    ends = np.cumsum(widths)
    places = mix(sets + np.uint64(2)) & np.repeat(widths - 1, sizes).astype(np.uint64)
    odd = np.bincount(places.astype(np.int64) + np.repeat(ends - widths, sizes), minlength=int(widths.sum())) & 1
    packed = np.packbits(odd.astype(bool)).tobytes()
    return [packed[(e - w) // 8 : e // 8] for e, w in zip(ends.tolist(), widths.tolist())]


def folded(signature: bytes, length: int) -> np.ndarray:
    """The signature of the same set with ``length`` bytes, a shorter power of two."""
    return np.bitwise_xor.reduce(np.frombuffer(signature, np.uint8).reshape(-1, length), axis=0)


def _enough(common, one, other, percent: int):
    return 100 * common >= percent * (one + other - common)


def _signed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    bands = Bands.of(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                sets, sizes = shingle_sets(data, offsets, width)
                keys, counts = tile_keys(sets, sizes, bands)
                tiles = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), keys.view(np.int64))
                columns = [pa.array(sizes), pa.array(set_digests(sets, sizes), pa.binary()), pa.array(signatures(sets, sizes), pa.binary()), tiles]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sizes)), *columns], ["doc_id", "n_shingles", "set_id", "bits", "tiles"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, bits binary, tiles array<long>")


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of class representatives whose signatures allow them to be similar."""

    def possible(bits_a: pa.Array, n_a: pa.Array, bits_b: pa.Array, n_b: pa.Array) -> pa.Array:
        found = []
        for one, n, other, m in zip(bits_a.to_pylist(), n_a.to_pylist(), bits_b.to_pylist(), n_b.to_pylist()):
            length = min(len(one), len(other))
            unlike = int(np.bitwise_count(folded(one, length) ^ folded(other, length)).sum())
            found.append(_enough((n + m - unlike) // 2, n, m, percent))
        return pa.array(found, pa.bool_())

    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("rep").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("bits").alias(f"bits_{end}")), end)
    return pairs.filter(F.arrow_udf(possible, "boolean")("bits_a", "n_a", "bits_b", "n_b")).select("a", "b")


def _judged(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b, similar) for pairs of class representatives, by their whole texts.

    Only the texts of these pairs are moved to one another, not the whole corpus.
    """

    def similar(text_a: pa.Array, set_a: pa.Array, text_b: pa.Array, set_b: pa.Array) -> pa.Array:
        found = []
        for one, a, other, b in zip(text_a, set_a.to_pylist(), text_b, set_b.to_pylist()):
            (x, n), (y, m) = (shingle_sets(d, o, width) for t in (one, other) for _, d, o in text_blocks(pa.array([t.as_py()])))
            same = set_digests(x, n) == [a] and set_digests(y, m) == [b]  # rows that repeat a doc_id may have other texts
            found.append(same and bool(_enough(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)))
        return pa.array(found, pa.bool_())

    docs, _ = split_by_keys(docs, "doc_id", pairs.select(F.explode(F.array("a", "b"))))
    for end in ("a", "b"):
        own = classes.select(F.col("rep").alias(end), F.col("set_id").alias(f"set_{end}"))
        pairs = pairs.join(own, end).join(docs.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    judged = pairs.select("a", "b", F.arrow_udf(similar, "boolean")("text_a", "set_a", "text_b", "set_b").alias("similar"))
    return judged.groupBy("a", "b").agg(F.max("similar").alias("similar"))


def _untested(percent: int, most: int):
    """For each set of a tile, or of two of its blocks, the ``most`` likeliest links to other groups that no test has refused."""

    def link(tile: pa.Table) -> pa.Table:
        names, groups, sizes = (tile[c].to_numpy() for c in ("rep", "group", "n_shingles"))
        signed, refused = tile["bits"].to_pylist(), tile["refused"].to_pylist()
        length = min(map(len, signed))
        bits = np.stack([folded(b, length) for b in signed])
        ones, others, differ = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i in range(len(names)):
            unlike = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = np.flatnonzero(_enough((sizes + sizes[i] - unlike) // 2, sizes, sizes[i], percent) & (groups != groups[i]))
            if refused[i]:
                near = near[~np.isin(names[near], refused[i])]
            near = near[np.argsort(unlike[near], kind="stable")[:most]]
            ones.append(np.full(len(near), names[i]))
            others.append(names[near])
            differ.append(unlike[near])
        return pa.table({"tile": pa.array([tile["tile"][0].as_py()] * sum(map(len, ones)), pa.int64()), "one": np.concatenate(ones), "other": np.concatenate(others), "unlike": np.concatenate(differ)})

    return link


def _tiles(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """(tile, rep, hub, size) for the tiles in ``shared``; ``hub`` is the least of their sets."""
    members = shared.join(classes.select("rep", "n_shingles"), "rep")
    content = F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("content")
    tiles = members.groupBy("tile").agg(F.sum(F.col("n_shingles") + SET_COST).alias("size"), F.count("*").alias("n"), F.min("rep").alias("hub"), content)
    tiles = tiles.groupBy("n", "size", "hub", "content").agg(F.min("tile").alias("tile"))  # tiles with the same members count once
    return stored(shared.join(tiles.select("tile", "size", "hub"), "tile"), "shared-tiles")


def _groups(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) for the class representatives that are similar to others."""
    # Most tiles hold a single set. They are told apart where the tiles are first brought together.
    placed = classes.select("rep", F.explode("tiles").alias("tile")).withColumn("n", F.count("*").over(Window.partitionBy("tile")))
    shared = stored(placed.filter("n > 1").select("rep", "tile"), "tiles")
    compared, _ = split_by_keys(classes.select("rep", "set_id", "n_shingles", "bits"), "rep", shared.select("rep"))
    classes = stored(compared, "compared-sets")
    members = _tiles(shared, classes)

    # Every set is compared with the first one of its tiles. That connects most groups, however large.
    pairs = members.filter("rep <> hub").select(F.col("rep").alias("a"), F.col("hub").alias("b")).distinct()
    possible = stored(_possible(pairs, classes, percent), "possible-pairs")
    judged = stored(_judged(possible, classes, docs, width, percent), "links")
    return settled_groups(members, judged, docs, classes, width, percent)


def settled_groups(members: DataFrame, judged: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) once every link within a tile is known or inside a component.

    ``members`` has tile, rep and the tile's size; ``judged`` has the pairs (a, b) tested
    so far and whether they are similar; ``classes`` has rep, set_id, n_shingles and bits.
    """
    most, untested = 1, None
    while True:
        # Sets are compared across the groups found so far, until no untested link is possible.
        groups = connected_components(judged.filter("similar").select("a", "b"))
        grouped = members.join(groups, F.col("rep") == F.col("node"), "left").withColumn("group", F.coalesce("component", "rep"))
        mixed = grouped.groupBy("tile").agg(F.min("group").alias("least"), F.max("group").alias("greatest")).filter("least <> greatest")
        mixed = mixed if untested is None else mixed.join(untested, "tile", "left_semi")
        ends = F.explode(F.array(F.struct(F.col("a").alias("rep"), F.col("b").alias("no")), F.struct(F.col("b").alias("rep"), F.col("a").alias("no"))))
        refused = judged.filter("not similar").select(ends.alias("e")).groupBy("e.rep").agg(F.collect_set("e.no").alias("refused"))
        left = grouped.join(mixed.select("tile"), "tile").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
        left = left.withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        left = left.withColumn("next", F.explode(F.expr("filter(sequence(0, blocks - 1), i -> blocks = 1 or i <> own)")))
        left = left.select("tile", F.least("own", "next").alias("low"), F.greatest("own", "next").alias("high"), "rep", "group")
        left = left.join(classes.select("rep", "n_shingles", "bits"), "rep").join(refused, "rep", "left")
        found = stored(left.groupBy("tile", "low", "high").applyInArrow(_untested(percent, most), "tile long, one long, other long, unlike long"), "possible-links")
        if found.isEmpty():
            return groups
        untested = found.select("tile").distinct()
        likeliest = Window.partitionBy("one").orderBy("unlike", "other")
        pairs = found.select("one", "other", "unlike").distinct().withColumn("place", F.row_number().over(likeliest)).filter(F.col("place") <= most)
        pairs = pairs.select(F.greatest("one", "other").alias("a"), F.least("one", "other").alias("b")).distinct()
        judged = stored(judged.unionByName(_judged(pairs, classes, docs, width, percent)), "links")
        most *= 4


def similar_groups(docs: DataFrame, width: int = WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id for every row of ``docs``.

    ``docs`` needs doc_id (whole numbers) and text; other columns are ignored. A
    document's set holds its distinct runs of ``width`` words, or all its words if they
    are fewer. Documents are linked if 100 * |A and B| >= percent * |A or B|, and
    component_id is the smallest doc_id that links lead to. Null, empty and blank texts
    have no links. Rows that share a doc_id count as one document. A row without a
    doc_id takes the component of an equal set, if there is one, else null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(_signed(docs, width, percent), "signatures")
    sets = signed.filter("n_shingles > 0 and doc_id is not null").withColumnRenamed("doc_id", "rep")

    # Most sets occur once and are a class as they stand; only copies have to be brought together.
    copied = stored(sets.groupBy("set_id").count().filter("count > 1").select("set_id"), "copied-sets")
    copies, classes = split_by_keys(sets, "set_id", copied)
    columns = [F.first(c).alias(c) for c in ("n_shingles", "bits", "tiles")]
    classes = classes.unionByName(stored(copies.groupBy("set_id").agg(F.min("rep").alias("rep"), *columns), "classes-of-copies"))
    named = classes.select("set_id", "rep").join(_groups(docs, classes, width, percent), F.col("rep") == F.col("node"), "left")
    named = named.select("set_id", F.coalesce("component", "rep").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", F.expr("if(n_shingles > 0, set_id, null)").alias("set_id")).join(named, "set_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents over the whole documents table."""
    return similar_groups(corpus_table(spark, folder, "documents"))
