"""Spelling variants of words: which words differ by one character, and which of them is meant.

Two words are near if one inserted, deleted or replaced character turns one into the
other. Every prefix of a word is a node of a trie, every suffix a node of a trie of
reversed words, and all nodes are numbered. A word is filed under the pairs (prefix
node, suffix node) that it consists of, and under those that leave out one character.
Near words share such a pair, so neighbours are found by equal pairs of integers and
no two words are compared.

Tables that grow with the words meet in merge joins: numbers compress so well that Spark
would take them for small and gather them in the driver to broadcast them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import lower_ascii
from marketlens.llm.tables import stored
from marketlens.operators.ranking import SortKey, rank_keys

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
#: A word is a variant of a near one that occurs at least so many times as often.
TIMES = 5


def letter_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word) for every run of letters in ``text``, A-Z in lower case. Shorter runs are left out; null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def frequent_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the words of at least ``min_length`` characters and ``min_count`` occurrences."""
    counts = words.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= min_count)


def _numbered(pairs: DataFrame, part: str) -> DataFrame:
    """Replaces the text in column ``part`` by the number of its trie node.

    128 bits of hash stand for the text, so that a very long word costs little.
    """
    pairs = pairs.withColumns({"a": F.xxhash64(part), "b": F.xxhash64(F.lit(part), part)}).drop(part)
    nodes = stored(pairs.select("a", "b").distinct().withColumn(part, F.monotonically_increasing_id()), "trie-nodes")
    return pairs.join(nodes.hint("merge"), ["a", "b"]).drop("a", "b")


def _filed(words: DataFrame) -> DataFrame:
    """(place, prefix, suffix, whole, last): the node pairs of every word, ``whole`` or without one character.

    Any character of a run of equal ones can be left out with the same result, so ``last`` marks the run's last.
    """
    at = F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("i")
    cut = words.select("place", "word", at).withColumn("prefix", F.expr("left(word, i)"))
    last = F.expr("substring(word, i + 1, 1) <> substring(word, i + 2, 1)")
    whole = F.struct(F.expr("substring(word, i + 1)").alias("suffix"), F.lit(True).alias("whole"), F.lit(False).alias("last"))
    short = F.struct(F.expr("substring(word, i + 2)").alias("suffix"), F.lit(False).alias("whole"), last.alias("last"))
    ways = F.when(F.col("i") < F.char_length("word"), F.array(whole, short)).otherwise(F.array(whole))
    pairs = cut.select("place", "prefix", F.explode(ways).alias("way")).select("place", "prefix", "way.*")
    return _numbered(_numbered(pairs, "prefix"), "suffix")


def near_words(words: DataFrame) -> DataFrame:
    """(place, n_near, best) for every word with near ones; ``best`` is the smallest place among them.

    ``words`` holds distinct words with distinct numbers ``place``. Words that share a
    node pair differ in the character left out, so there are no more of them than
    letters, and one word that has no further character.
    """
    members = F.collect_list(F.struct("place", "whole", "last")).alias("members")
    shared = _filed(words).groupBy("prefix", "suffix").agg(members).filter(F.size("members") > 1)

    def near(one, other):
        replaced = ~one["whole"] & ~other["whole"] & (one["place"] != other["place"])
        return replaced | (one["whole"] & other["last"]) | (one["last"] & other["whole"])

    found = shared.select("members", F.explode("members").alias("one"))
    found = found.select("one.place", F.filter("members", lambda other: near(F.col("one"), other)).alias("others")).filter(F.size("others") > 0)
    return found.groupBy("place").agg(F.sum(F.size("others")).alias("n_near"), F.min(F.array_min("others.place")).alias("best"))


def _roots(forms: DataFrame, most: int, times: int) -> DataFrame:
    """(word, root): forms followed to the last. Every round doubles the steps taken.

    Each step leads to a word ``times`` as frequent, which bounds their number.
    """
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(max(most, 1), times)))):
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further.hint("merge"), "root").select("word", F.col("next").alias("root"))
    return roots


def spelling_forms(words: DataFrame, times: int = TIMES) -> DataFrame:
    """word, form, root, n, n_near and form_n for a table of distinct words with counts ``n``.

    n_near counts the near words. The form is the most frequent of them, the first in
    code-point order among equals, if it occurs at least ``times`` as often as the word;
    else it is null. The root is the last of the forms of forms, the word itself without any.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, so that forms can't lead back")
    words = stored(rank_keys(words.select("word", "n"), [SortKey("n", ascending=False), SortKey("word")], name="place"), "words")
    best = words.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = words.join(near_words(words).hint("merge"), "place", "left").join(best.hint("merge"), "best", "left")
    meant = F.col("form_n") >= times * F.col("n")
    forms = found.select("word", F.when(meant, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(meant, F.col("form_n")).alias("form_n"))
    forms = stored(forms, "forms")
    most = forms.agg(F.max("n")).first()[0] or 1
    return forms.join(_roots(forms, most, times).hint("merge"), "word").select("word", "form", "root", "n", "n_near", "form_n")
