"""The n-gram join, spelling variants and resampling against brute-force versions, on rows made up here."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from marketlens.llm import near_duplicates, ngram_join, resampling, spelling
from marketlens.llm.checksums import joined_crcs, span_crcs
from marketlens.llm.tables import split_by_keys, stored
from tests.frames import executed_plan, shuffled_bytes

SCHEMA = "doc_id long, text string, component_id string, rank string"
LETTERS = list("abcdefghijklmnopqrstuvwxyz")


def _words(seed: int, n: int) -> list[str]:
    """Made-up words of four letters."""
    return ["".join(w) for w in np.random.default_rng(seed).choice(LETTERS, (n, 4))]


def _edited(words: list[str], seed: int, edits: int) -> str:
    words = list(words)
    for i in np.random.default_rng(seed).integers(0, len(words), edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def _grams(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _components(rows: list[tuple], width: int, percent: int) -> dict:
    sets = {r[0]: _grams(r[1], width) for r in rows}
    found = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and found[a] != found[b] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    found[a] = found[b] = min(found[a], found[b])
                    changed = True
    return found


@pytest.mark.parametrize("block", [4_000_000, 20_000])
def test_similar_groups_match_brute_force(spark, monkeypatch, block):
    """Tight, loose and chained groups of copies, sizes from none to long, odd rows and a clashing column."""
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    texts = [None, "", " \n", "one", "One", "one two", "x " * 20_000, "é ü 日本 語"]
    for size, most in ((12, 1), (40, 2), (150, 6), (400, 12)):
        base = _words(size, size)
        texts += [_edited(base, seed, seed % (most + 1)) for seed in range(24)]
        texts += [" ".join(base[k:] + _words(9, k)) for k in range(0, most * 3)]  # each is like the next
    rows = [(i, t, "odd", None) for i, t in enumerate(texts)]
    want = _components(rows, 4, 85)
    found = ngram_join.similar_groups(spark.createDataFrame([*rows, rows[3]], SCHEMA)).collect()
    assert len(found) == len(rows) + 1 and len(set(want.values())) < len(rows) - 60
    for r in found:
        assert (r.n_shingles, r.component_id) == (len(_grams(texts[r.doc_id], 4)), want[r.doc_id])


@pytest.mark.parametrize("block", [4_000_000, 3_000])
def test_large_loose_groups_match_brute_force(spark, monkeypatch, block):
    """Texts around one passage, most of them too unlike for a link, in buckets much larger than a block."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    shared = _words(1, 120)
    texts = [" ".join(shared + _words(seed, 20 + seed)) for seed in range(2, 50)]
    texts += [_edited(texts[seed % 9].split(), 100 + seed, 1 + seed % 6) for seed in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, texts[3])]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = _components(rows[: len(texts)], 5, 75)
    assert len(set(want.values())) > 5
    assert len(found) == len(rows) and {r.doc_id: r.component_id for r in found} == want | {None: want[3]}


def test_similar_groups_without_rows(spark):
    assert ngram_join.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_texts_to_be_compared_are_moved(spark, monkeypatch):
    """Among many unlike texts, two pairs are similar and one text has a copy."""
    moved = []

    def measured(df, name):
        if name == "links":
            moved.append(shuffled_bytes(df))
        return stored(df, name)

    monkeypatch.setattr(ngram_join, "stored", measured)
    texts = [" ".join(_words(seed, 300)) for seed in range(300)]
    texts += [_edited(texts[5].split(), 1, 3), _edited(texts[9].split(), 2, 3), texts[20]]
    found = ngram_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id != r.component_id} == {300: 5, 301: 9, 302: 20}
    assert 0 < sum(moved) < sum(map(len, texts)) / 10


def test_rows_split_by_keys(spark):
    rows = [(i % 5000 if i % 7 else None, f"é{i % 5000}") for i in range(10_000)]
    df = spark.createDataFrame(rows, "number long, `a name` string")
    for column, place, keys in (("number", 0, [3, 4999, -1, None]), ("a name", 1, ["é3", "é70", ""]), ("number", 0, [])):
        kind = df.schema[column].dataType.simpleString()
        having, others = (list(map(tuple, d.collect())) for d in split_by_keys(df, column, spark.createDataFrame([(k,) for k in keys], f"key {kind}")))
        assert collections.Counter(having + others) == collections.Counter(rows)
        wanted = sum(r[place] in keys for r in rows)
        assert not any(r[place] in keys for r in others) and wanted <= len(having) <= wanted + 20


def test_similar_sets_share_a_tile_and_pass_the_bound():
    random = np.random.default_rng(1)
    for percent in (75, 85):
        bands = ngram_join.Bands.of(percent)
        for size in [2, 7, 20, 60, 200, 900] * 8:
            common = random.integers(0, 1 << 63, size, dtype=np.uint64)
            unlike = random.integers(0, 1 << 63, int(size * (100 - percent) / percent), dtype=np.uint64)
            cut = random.integers(0, len(unlike) + 1)
            one, other = np.sort(np.append(common, unlike[:cut])), np.sort(np.append(common, unlike[cut:]))
            sizes = np.array([len(one), len(other)])
            keys, counts = ngram_join.tile_keys(np.concatenate([one, other]), sizes, bands)
            assert not len(unlike) or set(keys[: counts[0]]) & set(keys[counts[0] :])
            bits = ngram_join.signatures(np.concatenate([one, other]), sizes)
            length = min(map(len, bits))
            unlike_bits = np.bitwise_count(ngram_join.folded(bits[0], length) ^ ngram_join.folded(bits[1], length)).sum()
            assert (sizes.sum() - unlike_bits) // 2 >= size


def test_spelling_forms_match_brute_force(spark):
    random = np.random.default_rng(2)
    counts = {"".join(random.choice(list("abé"), random.integers(6, 8))): int(5 * 10 ** random.uniform(0, 3)) for _ in range(400)}
    counts |= {"q" * 3000: 50, "q" * 2999: 5, "single": 9}
    found = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
        return len(long) == len(short) + 1 and short[same:] == long[same + 1 :]

    others = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 5 * counts[w] else None for w, v in others.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert len(found) == len(counts) and any(form[f] for f in form.values() if f)
    for r in found:
        assert (r.n, r.n_near, r.form, r.root, r.form_n) == (counts[r.word], len(others[r.word]), form[r.word], root(r.word), counts.get(form[r.word]))


def test_near_words_are_never_gathered_in_the_driver(spark):
    """However small Spark takes a table for, it is not broadcast."""
    words = spark.createDataFrame([("letter", 1), ("setter", 2), ("better", 3)], "word string, place long")
    found = spelling.near_words(words)
    assert "Broadcast" not in executed_plan(found)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2), (2, 2, 1), (3, 2, 1)]


def test_words_are_runs_of_letters(spark):
    rows = [(1, "ÀB-Lettere LETTERE lettères×x short"), (2, None), (3, ""), (4, "letter1letter " * 5)]
    words = spelling.letter_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collections.Counter(r.word for r in words.collect()) == {"lettere": 2, "lettères×x": 1, "letter": 10}
    assert [tuple(r) for r in spelling.frequent_words(words).collect()] == [("letter", 10)]
    assert spelling.spelling_forms(spelling.frequent_words(words.limit(0))).count() == 0


def test_checksums_of_spans():
    data = np.frombuffer(b"the quick brown fox " + b"z" * 500, np.uint8)
    starts, ends = np.array([0, 4, 20, 3, 3]), np.array([3, 9, 520, 3, 4])
    spans = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    crcs = span_crcs(data, starts, ends)
    assert crcs.tolist() == [zlib.crc32(s) for s in spans]
    assert joined_crcs(crcs, crcs[::-1], (ends - starts)[::-1]).tolist() == [zlib.crc32(a + b) for a, b in zip(spans, spans[::-1])]


def test_resampling_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    random = np.random.default_rng(4)
    texts = [None, "", "- -", "One", "日本 é1 É", "x" * 5000]
    texts += [" ".join(random.choice(_words(i % 3, 50), random.integers(15, 60))) for i in range(300)]
    rows = [(i, t, None, "odd") for i, t in enumerate(texts)]
    target = [" ".join(_words(1, 50)), None]

    def features(text: str | None) -> tuple[int, list[int]]:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    s, t = (collections.Counter(f for text in x for f in features(text)[1]) for x in (texts, target))
    gains = [math.floor(1000 * math.log((t[i] + 1) * (s.total() + 10_000) / ((s[i] + 1) * (t.total() + 10_000)))) for i in range(10_000)]
    want, long = {}, []
    for i, text in enumerate(texts):
        words, found = features(text)
        weight = sum(gains[f] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        long += [i] if words >= 20 else []
    for place, i in enumerate(sorted(long, key=lambda i: (-want[i][2], i))[: len(long) // 4], 1):
        want[i][3] = place
    docs = spark.createDataFrame(rows, SCHEMA)
    gained = resampling.bucket_gains(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    scored = resampling.weighted(docs, gained).checkpoint()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in resampling.drawn(scored).collect()} == want
    assert resampling.drawn(scored.limit(0)).count() == 0


def test_equal_rows_are_drawn_once_each(spark):
    """Made-up weights: four equal rows compete for the last places."""
    rows = [(7, 30, 59, 5, 100)] * 4 + [(i, 30, 59, 5, 200) for i in range(2)] + [(None, 30, 59, 5, 100), (9, 3, 5, 5, 900)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long, score long")
    found = resampling.drawn(scored, percent=60).collect()
    assert len(found) == 8 and sorted((r["rank"], r.doc_id) for r in found if r["rank"]) == [(1, 0), (2, 1), (3, 7), (4, 7)]
