"""Word-shingle sets and similarity sketches of text batches, as numpy arrays.

These helpers run inside Spark tasks on one Arrow batch at a time. Words are
runs of anything but ASCII white space, A-Z in lower case. A document's set
holds its distinct ``width``-word shingles as 64-bit hashes; a text with fewer
words has one shingle, its whole word sequence; no words, no shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
#: Bytes of text worked on at once; a longer single text is taken whole.
BLOCK_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_PAD = np.uint64(0x5851F42D4C957F2D)
_FULL = np.iinfo(np.uint64).max


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer (the splitmix finaliser), on a copy of x."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random value per byte; the same for A-Z and a-z; whether it is a word's.
LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_FOLDED_LETTER = LETTER.copy()
_FOLDED_LETTER[65:91] = LETTER[97:123]
_INK = np.ones(256, bool)
_INK[[9, 10, 11, 12, 13, 32]] = False


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as far as needed."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(0, np.uint64), np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            factors = np.full(n, self.base, np.uint64)
            factors[0] = 1
            self.up = np.multiply.accumulate(factors)
            factors[1:] = pow(self.base, -1, 1 << 64)
            self.down = np.multiply.accumulate(factors)
        return self.up, self.down


_powers = _Powers(0xD1342543DE82EF95)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column one text after another, and the
    ``len(texts) + 1`` offsets of the texts. Null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES, most_rows: int = 1 << 20):
    """Cut a column into runs of rows with about ``limit`` bytes and at most
    ``most_rows`` rows: yields the first row, the bytes and the offsets of each run."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, row + most_rows)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, up to and without its end; ``letters`` has a value per byte."""
    up, down = _powers.upto(len(data))
    sums = np.append(np.uint64(0), np.cumsum(letters[data] * up[: len(data)], dtype=np.uint64))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in turn, and the number of words per text."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    ink = _INK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(ink & (edge[:-1] | np.append(True, ~ink[:-1])))
    ends = np.flatnonzero(ink & (edge[1:] | np.append(~ink[1:], True)))
    hashes = span_hashes(data, starts, ends + 1, _FOLDED_LETTER)
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The sets of all texts one after another, each sorted, and their sizes."""
    words, counts = word_hashes(data, offsets)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):  # fill short texts up with a value that no word has
        ends = np.cumsum(counts)
        missing = width - counts[short]
        words = np.insert(words, np.repeat(ends[short], missing), _PAD)
        counts[short] = width
    sizes = np.zeros(len(counts), np.int64)
    if not len(words):
        return words, sizes
    shingles = words[: len(words) - width + 1].copy()
    for k in range(1, width):
        shingles *= np.uint64(_ODD)
        shingles += words[k : len(words) - width + 1 + k]
    shingles = mix(shingles)
    sets, ends = [], np.cumsum(counts)
    for i in np.flatnonzero(counts):
        own = shingles[ends[i] - counts[i] : ends[i] - width + 1]
        own.sort()
        own = own[np.append(True, own[1:] != own[:-1])]
        sets.append(own)
        sizes[i] = len(own)
    return np.concatenate(sets), sizes


def set_digests(sets: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """128 bits that stand for each sorted set."""
    ends = np.cumsum(sizes)
    return [xxhash.xxh3_128_digest(sets[e - n : e]) for e, n in zip(ends, sizes)]


def similarity_sketches(elements: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Fast similarity sketches: one row of ``length`` values per non-empty set.

    In each round every element falls into one bin with a random value, and a
    bin keeps the smallest value of the first round that reaches it. The first
    ``length`` rounds choose bins at random; each later one sends every element
    to the next bin in turn, so at most ``2 * length`` rounds fill every bin. A
    set stops once it is full: large sets need one or two rounds. Two sketches
    agree in a bin with a probability equal to the sets' Jaccard similarity, and
    the share of agreeing bins is concentrated like that of as many
    independent draws.
    """
    sizes = sizes[sizes > 0]
    owners = np.repeat(np.arange(len(sizes)), sizes)
    filled = np.full((len(sizes), length), _FULL, np.uint64)
    for step in range(2 * length):
        if not len(owners):
            break
        drawn = mix(elements + np.uint64(_ODD * (step + 1) % (1 << 64)))
        if step < length:
            bins = ((drawn >> np.uint64(32)) * np.uint64(length) >> np.uint64(32)).astype(np.int64)
        else:
            bins = np.int64(step - length)
        values = np.uint64(step << 32) | (drawn * np.uint64(_ODD) >> np.uint64(32))
        np.minimum.at(filled.reshape(-1), owners * length + bins, values)
        left = ~(filled != _FULL).all(axis=1)[owners]
        owners, elements = owners[left], elements[left]
    return filled
