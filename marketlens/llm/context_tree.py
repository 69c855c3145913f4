"""Language-model scores by context-tree weighting over bytes.

A text is read as its words in lower case (A-Z), one space apart, and an end
mark. Each byte is decomposed into eight binary choices. For every context of 0
to 5 earlier bytes and every choice, the training texts give a
Krichevsky-Trofimov estimate; the context tree mixes the estimates of all
depths by how well each explains the training texts.

Counting, weighting and mixing are aggregations and joins over all distinct
contexts. To score, documents are dealt into blocks, and a block gets just the
entries that occur in it, so no task ever holds the whole model.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.shingles import text_blocks, word_hashes
from marketlens.llm.tables import corpus_table, stored

#: Bytes of context. A context and the byte after it are one number.
DEPTH = 5
#: Contexts that end in the same bytes, this many, are weighed in one task.
ENDING = 3
#: Distinct contexts with their next byte that a task gets, about.
GRAMS_IN_TASK = 1 << 20
#: Bytes of text in a block of documents that is scored together.
BLOCK_BYTES = 32 << 20
END = 10
#: Words are numbered above all contexts.
_WORDS = 1 << 62

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with its context as one number, text after text, and how many per text.

    End marks stand before a text as its first context.
    """
    n = len(offsets) - 1
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space & (edge[:-1] | np.append(True, space[:-1])[: len(data)]))
    first = np.searchsorted(starts, offsets[:-1])
    later = np.ones(len(starts), bool)
    later[first[first < len(starts)]] = False  # a text's first word has no space before it
    kept = ~space
    kept[starts[later] - 1] = True
    counts = np.diff(np.append(0, np.cumsum(kept))[offsets])
    places = np.arange(counts.sum()) + np.repeat(np.arange(n) * (DEPTH + 1) + DEPTH, counts)
    line = np.full(counts.sum() + n * (DEPTH + 1), END, np.uint8)
    line[places] = np.where(space[kept], np.uint8(32), _LOWER[data[kept]])
    codes = np.zeros(len(line) - DEPTH if n else 0, np.int64)
    for k in range(DEPTH + 1 if n else 0):
        codes <<= 8
        codes |= line[k : len(line) - DEPTH + k]
    scored = np.ones(len(codes), bool)
    ends = np.cumsum(counts + DEPTH + 1)[:-1]
    scored[(ends[:, None] - DEPTH + np.arange(DEPTH)).reshape(-1)] = False  # the marks before the next text
    return codes[scored], counts + 1


def _word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, counts = word_hashes(data, offsets)
    return (words >> np.uint64(2)).astype(np.int64) | _WORDS, counts


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _counted(docs: pa.Table) -> pa.Table:
    """All distinct contexts and words of a block, counted in its training texts."""
    keys, counts, waiting = [], [], 0
    docs = docs.combine_chunks()
    held_out = docs["held_out"].to_numpy()
    for row, data, offsets in text_blocks(docs["text"].combine_chunks()):
        for found, lengths in (_grams(data, offsets), _word_keys(data, offsets)):
            skip = np.repeat(held_out[row : row + len(lengths)], lengths)
            for part, out in ((found[~skip], 1), (found[skip], 0)):
                part, n = np.unique(part, return_counts=True)
                keys.append(part)
                counts.append(n * out)
                waiting += len(part)
        if waiting > GRAMS_IN_TASK:  # sum up now and then, so that memory follows the distinct ones
            keys, counts = ([x] for x in _summed(keys, counts))
            waiting = 0
    keys, counts = _summed(keys, counts)
    return pa.table({"block": pa.array(np.full(len(keys), docs["block"][0].as_py(), np.int32)), "key": keys, "n": counts.astype(np.int64)})


def _log_gamma(x, log):
    """Natural logarithm of the gamma function for x > 0, by Stirling's series; of a Column or an array."""
    y = x + 5
    series = (y - 0.5) * log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))


def _log_estimate(zeros, ones, log):
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5, log) + _log_gamma(ones + 0.5, log) - _log_gamma(zeros + ones + 1.0, log) - math.log(math.pi)


def _long_contexts(keys: np.ndarray, n: np.ndarray, bit: int) -> list[tuple]:
    """The nodes that choose one bit of the next byte, from the longest contexts to those of ENDING bytes.

    A node is its context and the bits chosen before, as one number. Each level has
    its nodes, which of them every row of the level before belongs to, their counts,
    the log probability of these in their subtree, and the own estimate's share in it.
    """
    byte = keys & 255
    nodes = keys >> 8 << 8 | 1 << bit | byte >> 8 - bit
    ones = n * (byte >> 7 - bit & 1)
    zeros, mixed, levels = n - ones, None, []
    for depth in range(DEPTH, ENDING - 1, -1):
        nodes, at = np.unique(nodes & (1 << 8 * depth + 8) - 1, return_inverse=True)
        zeros, ones = np.bincount(at, zeros), np.bincount(at, ones)
        own = _log_estimate(zeros, ones, np.log)
        both = own if mixed is None else np.logaddexp(own, np.bincount(at, mixed))
        mixed = both if mixed is None else both - math.log(2)
        levels.append((nodes, at, zeros, ones, mixed, np.exp(own - both)))
    return levels


def _ending_nodes(grams: pa.Table) -> pa.Table:
    """Nodes of the contexts of ENDING bytes, with the counts and probabilities of all longer ones."""
    keys, n = grams["key"].to_numpy(), grams["n"].to_numpy()
    found = [_long_contexts(keys, n, bit)[-1] for bit in range(8)]
    return pa.table({name: np.concatenate([level[i] for level in found]) for name, i in (("node", 0), ("zeros", 2), ("ones", 3), ("mixed", 4))})


def _gram_values(grams: pa.Table, above: pa.Table) -> pa.Table:
    """log10 of every byte's probability, given what shorter contexts than ENDING bytes estimate."""
    keys, n = grams["key"].to_numpy(), grams["n"].to_numpy()
    above = above.sort_by("node")
    known = above["node"].to_numpy()
    values = np.zeros(len(keys))
    for bit in range(8):
        levels = _long_contexts(keys, n, bit)
        rows = np.searchsorted(known, levels[-1][0])
        so_far, left, estimate = (above[name].to_numpy()[rows] for name in ("so_far", "left", "estimate"))
        for nodes, at, zeros, ones, _, share in reversed(levels):
            estimate = np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), estimate)
            so_far, left = so_far + left * share * estimate, left * (1 - share)
            so_far, left, estimate = so_far[at], left[at], estimate[at]
        values += np.log10(np.where(keys >> 7 - bit & 1, so_far, 1 - so_far))
    return pa.table({"key": keys, "value": values})


def context_tree(grams: DataFrame) -> DataFrame:
    """log10 of the probability of each byte after its context: (key, value).

    ``grams`` has one row (key, n) per distinct context and next byte, with its count
    in the training texts, 0 if it occurs elsewhere only. The weight of contexts that
    the training texts lack goes to the longest one that they have.

    Contexts with the same last ENDING bytes share a task, which weighs and mixes them
    there. Two further bytes and the next one bound such a group to 2**24 rows. The
    few shorter contexts are aggregated and joined level by level.
    """
    tasks = grams.count() // GRAMS_IN_TASK + 1

    def task(ending: Column) -> Column:
        return F.pmod(F.xxhash64(ending), F.lit(tasks)).alias("task")

    def shorter(depth: int) -> Column:
        return F.col("node").bitwiseAND(F.lit((1 << 8 * depth + 8) - 1))

    ending = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * ENDING) - 1))
    grams = grams.select("key", "n", task(ending))
    levels = [stored(grams.groupBy("task").applyInArrow(_ending_nodes, "node long, zeros double, ones double, mixed double"), "contexts")]
    own, most = _log_estimate(F.col("zeros"), F.col("ones"), F.log), F.greatest("own", "below")
    both = most + F.log(F.exp(F.col("own") - most) + F.exp(F.col("below") - most))
    for depth in range(ENDING - 1, -1, -1):
        sums = levels[-1].groupBy(shorter(depth).alias("node")).agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("below"))
        mixed = sums.withColumn("own", own).withColumn("both", both)
        levels.append(stored(mixed.select("node", "zeros", "ones", (F.col("both") - math.log(2)).alias("mixed"), F.exp(F.col("own") - F.col("both")).alias("share")), "contexts"))

    # From the empty context down: what is estimated so far, the weight that is left, and the last estimate.
    above = levels.pop().withColumns({"so_far": F.lit(0.0), "left": F.lit(1.0), "estimate": F.lit(0.5)})
    total = F.col("zeros") + F.col("ones")
    for depth in range(ENDING):
        above = above.withColumn("estimate", F.when(total > 0, (F.col("ones") + 0.5) / (total + 1)).otherwise(F.col("estimate")))
        above = above.select(
            F.col("node").alias("above"),
            (F.col("so_far") + F.col("left") * F.col("share") * F.col("estimate")).alias("so_far"),
            (F.col("left") * (1 - F.col("share"))).alias("left"),
            "estimate",
        )
        above = levels.pop().withColumn("above", shorter(depth)).join(above, "above")
    above = above.select("node", "so_far", "left", "estimate", task(F.shiftright("node", 8)))
    return grams.groupBy("task").cogroup(above.groupBy("task")).applyInArrow(_gram_values, "key long, value double")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text, having learnt from those that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and
    bits_per_byte. score is log10 of the text's probability under the context
    tree, base_score the same under single-word counts with one added. Tokens are
    words and one end per text; null is an empty text. With nothing to learn from,
    every choice is even.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), text.alias("text"))
    total = docs.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    n_blocks, train_docs = (total[0] or 0) // BLOCK_BYTES + 1, total[1]
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_blocks)).cast("int"))

    found = stored(docs.groupBy("block").applyInArrow(_counted, "block int, key long, n long"), "counts")
    totals = stored(found.groupBy("key").agg(F.sum("n").alias("n")), "totals")
    is_word = F.col("key") >= _WORDS
    words = totals.filter(is_word)
    learnt = words.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    n, v = (learnt[0] or 0) + train_docs, learnt[1] + (train_docs > 0)
    model = context_tree(totals.filter(~is_word)).unionByName(words.select("key", F.col("n").cast("double").alias("value")))
    entries = found.select("block", "key").join(model, "key")

    def scored(docs: pa.Table, entries: pa.Table) -> pa.Table:
        keys, values = entries["key"].to_numpy(), entries["value"].to_numpy()
        index = pd.Index(keys)
        docs = docs.combine_chunks()
        columns = {name: [np.empty(0)] for name in ("n_tokens", "n_known", "base_score", "score", "bits_per_byte")}

        def sums(x: np.ndarray, counts: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0.0, np.cumsum(x))[np.append(0, np.cumsum(counts))])

        for _, data, offsets in text_blocks(docs["text"].combine_chunks()):
            grams, lengths = _grams(data, offsets)
            score = sums(values[index.get_indexer(grams)], lengths)
            words, counts = _word_keys(data, offsets)
            known = values[index.get_indexer(words)]
            base = sums(np.log10((known + 1) / (n + v + 1)), counts) + math.log10((train_docs + 1) / (n + v + 1))
            columns["n_tokens"].append(counts + 1)
            columns["n_known"].append(sums(known > 0, counts) + (train_docs > 0))
            columns["base_score"].append(base)
            columns["score"].append(score)
            columns["bits_per_byte"].append(-score * math.log2(10) / lengths)
        columns = {name: np.concatenate(x) for name, x in columns.items()}
        whole = {name: pa.array(columns.pop(name).astype(np.int64)) for name in ("n_tokens", "n_known")}
        return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], **whole, "train_tokens": pa.array(np.full(len(docs), n, np.int64)), **columns})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return docs.groupBy("block").cogroup(entries.groupBy("block")).applyInArrow(scored, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, having learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(corpus_table(spark, folder, "documents"), held_out)
