"""Fixed-size fingerprints of texts that estimate how alike two texts are.

One-permutation MinHash: every five-word shingle is hashed once, its highest bits
choose a bin, and a bin keeps its smallest hash. An empty bin borrows the value of
the filled bin that comes first in an order of its own (optimal densification),
so texts that share shingles borrow alike. Of each bin only the lowest bits are
stored; the likeness allows for bins that agree by chance.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 128
#: Stored bits of each bin: two hexadecimal digits.
BITS = 8
#: Random bins that an empty bin tries before it compares all filled ones.
TRIES = 8

_REST = 64 - (BINS.bit_length() - 1)
_LARGEST = (1 << _REST) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times, also inside lambdas."""
    return F.transform(F.array(value), use).getItem(0)


def _bin(hashed: Column) -> Column:
    return F.shiftright(hashed, _REST)


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words; fewer words make one shingle."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    return _let(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE_WORDS)])))


def _binned(hashes: Column) -> Column:
    """The smallest hash of every bin in turn; the bin's largest value if it is empty."""
    ends = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(b.cast("long"), _REST).bitwiseOR(F.lit(_LARGEST)))
    ordered = F.sort_array(F.concat(hashes, ends))
    return _let(ordered, lambda all_: F.filter(all_, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(all_, i - 1)))))


def _densified(bins: Column) -> Column:
    """Fill empty bins: each tries other bins in a random order of its own, the same
    for every text, until one is filled. After a few tries it takes the filled bin
    with the smallest hash, which is as random but looks at all of them."""
    draw = random.Random(BINS)
    tries = [F.lit([draw.randrange(BINS) for _ in range(BINS)]) for _ in range(TRIES)]
    known = F.transform(bins, lambda x: F.when(x.bitwiseAND(F.lit(_LARGEST)) != _LARGEST, x))

    def last_resort(filled: Column, i: Column) -> Column:
        return F.array_min(F.transform(filled, lambda x: F.struct(F.xxhash64(i, _bin(x)), x.alias("x")))).getField("x")

    def filled_up(values: Column) -> Column:
        filled = F.filter(values, lambda x: x.isNotNull())
        return F.transform(values, lambda x, i: F.coalesce(x, *[F.get(values, F.get(t, i)) for t in tries], last_resort(filled, i)))

    return _let(known, filled_up)


def _words(text: Column) -> Column:
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def fingerprint(text: Column) -> Column:
    """The text's fingerprint, 256 hexadecimal digits; equal texts have equal ones.

    A text without words, or null, has an empty string.
    """
    words = _words(F.coalesce(text, F.lit("")))
    digits = F.lit([f"{i:02x}" for i in range(1 << BITS)])

    def packed(bins: Column) -> Column:
        return F.array_join(F.transform(bins, lambda x: F.get(digits, x.bitwiseAND(F.lit((1 << BITS) - 1)).cast("int"))), "")

    return _let(words, lambda w: F.when(F.size(w) > 0, packed(_densified(_binned(_shingles(w))))).otherwise(F.lit("")))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the shingles behind two fingerprints.

    Two empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    places = F.sequence(F.lit(1), F.lit(2 * BINS), F.lit(2))

    def agreeing(a: Column, b: Column) -> Column:
        return F.size(F.filter(places, lambda i: F.substring(a, i, F.lit(2)) == F.substring(b, i, F.lit(2)))) / BINS

    same = _let(one.cast("binary"), lambda a: _let(other.cast("binary"), lambda b: agreeing(a, b)))
    chance = 2.0**-BITS
    estimate = F.greatest((same - chance) / (1 - chance), F.lit(0.0))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(estimate)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its text's fingerprint, which replaces a column of that name."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))
