"""Corpus operators against brute-force versions, on small rows made up here."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import chat, context_tree, exact_duplicates, language_id, mixing, near_duplicates, sentencepiece_tokens, sharding, url_filter
from marketlens.llm.components import connected_components
from marketlens.llm.fingerprints import fingerprint, likeness
from marketlens.llm.shingles import similarity_sketches

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row long"
WORDS = "the quick brown fox jumps over a lazy dog while seven zebras watch from behind green hills".split()


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _odd_rows() -> list[tuple]:
    """Made-up documents: nulls, blanks, copies, near copies, a long text, clashing columns."""
    base = _text(1, 60)
    texts = [None, "", " \t\n", "one", "One", "two words", base, base, base.replace(" ", "\n\n"), base + " more", base.upper(), _text(2, 60), "x " * 30_000, "é ü 日本", "123 456"]
    texts += [_text(i, 40) for i in range(3, 40)]
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", None, "odd", i) for i, t in enumerate(texts)]
    return rows + [rows[6]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_duplicates_keep_the_smallest_id(docs, empty):
    def normal(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")

    groups = collections.defaultdict(list)
    for row in _odd_rows():
        groups[normal(row[1])].append(row[0])
    found = exact_duplicates.exact_duplicate_groups(docs).collect()
    assert len(found) == len(_odd_rows())
    for r in found:
        ids = groups[normal(r.text)]
        assert (r.keep_id, r.group_size, r.text_sha256) == (min(ids), len(ids), hashlib.sha256(normal(r.text).encode()).hexdigest())
    kept = exact_duplicates.keep_first_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values())
    assert exact_duplicates.exact_duplicate_groups(empty).count() == 0


def test_hot_copies_are_sorted_in_pieces(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 1, "same text").otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_duplicates.exact_duplicate_groups(rows).filter("text = 'same text'")
    assert found.count() == 250 and found.filter("kept").count() == 1
    assert {(r.keep_id, r.group_size) for r in found.collect()} == {(1, 250)}


def test_near_duplicates_match_brute_force(docs, empty):
    rows = {r[0]: _shingles(r[1]) for r in _odd_rows()}
    component = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if rows[a] and 100 * len(rows[a] & rows[b]) >= 75 * len(rows[a] | rows[b]):
                    component[a] = component[b] = min(component[a], component[b])
    for r in near_duplicates.near_duplicate_groups(docs).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(rows[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 200)
    words = _text(5, 100).split()
    texts = [" ".join(words[:i] + [f"new{i}"] + words[i + 1 :]) for i in range(0, 100, 5)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_sketches_fill_and_estimate_similarity():
    elements = np.random.default_rng(0).integers(0, 2**63, 900).astype(np.uint64)
    pair = np.concatenate([elements[:600], elements[300:], elements[:1]])
    one, other, single = similarity_sketches(pair, np.array([600, 600, 1]), 1024)
    assert abs((one == other).mean() - 1 / 3) < 0.06 and (single != np.iinfo(np.uint64).max).all()


def test_mix_takes_about_the_target(spark, docs, empty):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"), F.expr("repeat('w ', int(id % 50))").alias("text"))
    found = mixing.mixed_copies(many).withColumn("taken", F.col("size") * F.col("copies"))
    for r in found.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken / r.target - 1) < 0.03
    rows = mixing.mixed_copies(docs)
    total = rows.agg(F.sum("size")).first()[0]
    targets = rows.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert math.isclose(sum(r.target for r in targets), total) and all(r.target <= 3 * r["size"] + 1e-6 for r in targets)
    assert rows.filter("copies > 3").count() == 0 and sorted(rows.collect(), key=str) == sorted(mixing.mixed_copies(docs).collect(), key=str)
    assert mixing.mixed(docs).columns == docs.columns and mixing.mixed_copies(empty).count() == 0


def test_shards_match_the_mixture(docs, empty):
    found = sharding.interleaved_shards(docs, 7).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(found) == len(_odd_rows()) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_source = collections.Counter((r.shard, r.source) for r in found)
    for source, n in collections.Counter(r.source for r in found).items():
        assert all(abs(by_source[shard, source] - n / 7) < 2 for shard in range(7))
    assert sharding.interleaved_shards(empty, 7).count() == 0


def test_fingerprints_estimate_likeness(spark):
    words = _text(7, 400).split()
    texts = [" ".join(words), " ".join(words[:300]), _text(8, 400), "", None, "one two", " one  two"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").withColumn("print", fingerprint(F.col("text")))
    pairs = rows.alias("a").crossJoin(rows.alias("b")).select("a.i", F.col("b.i").alias("j"), likeness(F.col("a.print"), F.col("b.print")).alias("near"))
    for r in pairs.collect():
        a, b = (_shingles(texts[k]) for k in (r.i, r.j))
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1.0)) < 0.17


def test_languages_of_held_out_texts(spark, sf_mid, docs, empty):
    table = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    model = language_id.fit_languages(table.filter("doc_id % 4 > 0"))
    found = table.filter("doc_id % 4 = 0").select("lang", model.detect(F.col("text")).alias("found"))
    assert found.filter("lang = found.lang").count() >= 0.97 * found.count()
    odd = {r.doc_id: r.found for r in docs.select("doc_id", model.detect(F.col("text")).alias("found")).collect()}
    assert all((odd[i].lang, odd[i].accepted) == ("und", False) for i in (0, 1, 2, 14))
    assert language_id.keep_known_languages(empty).count() == 0


def test_texts_in_unlearned_languages_are_rejected(spark, sf_mid):
    """Made-up texts: three languages without labels, random letters and encoded bytes, short and long."""
    random = np.random.default_rng(3)
    unknown = [
        "Вчера вечером мы долго гуляли по старому городу и говорили о том, как быстро проходит время.",
        "昨天晚上我们在老城区散步，谈论时间过得多么快，周围的人们又是如何变化的。",
        "Χθες το βράδυ περπατήσαμε στην παλιά πόλη και μιλήσαμε για το πόσο γρήγορα περνάει ο χρόνος.",
        *("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz    "), n)) for n in (200, 20_000)),
        *(base64.b64encode(random.bytes(n)).decode() for n in (200, 20_000)),
    ]
    table = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    model = language_id.fit_languages(table.filter("doc_id % 4 > 0"))
    texts = spark.createDataFrame([(t,) for t in unknown], "text string")
    assert texts.filter(model.detect(F.col("text"))["accepted"]).count() == 0
    held_out = table.filter("doc_id % 4 = 0")
    assert held_out.filter(model.detect(F.col("text"))["accepted"]).count() >= 0.99 * held_out.count()


def test_byte_probabilities_sum_to_one(spark):
    """Over all 256 next bytes of a context, seen or not, the tree's probabilities add up."""
    context = int.from_bytes(b"abca", "big")
    counts = {ord("b"): 5, ord("c"): 1}
    rows = [((context << 8) | byte, counts.get(byte, 0)) for byte in range(256)]
    found = {r.key & 255: 10**r.value for r in context_tree.context_tree(spark.createDataFrame(rows, "key long, n long")).collect()}
    assert math.isclose(sum(found.values()), 1, rel_tol=1e-6) and max(found, key=found.get) == ord("b")


def test_unseen_contexts_follow_the_longest_seen_one(spark):
    """After x, the training texts have only y, whatever comes before; a new longer context expects the same."""
    seen = [(int.from_bytes(bytes([a, a, a, a]) + b"xy", "big"), 50) for a in b"abcdef"]
    new = [(int.from_bytes(b"qrstx" + bytes([byte]), "big"), 0) for byte in range(256)]
    found = {r.key: 10**r.value for r in context_tree.context_tree(spark.createDataFrame(seen + new, "key long, n long")).collect()}
    assert math.isclose(sum(found[key] for key, _ in new), 1, rel_tol=1e-6) and found[int.from_bytes(b"qrstxy", "big")] > 0.9


def test_scores_of_odd_texts(docs, empty):
    held_out = F.col("doc_id") % 4 == 0
    rows = [(r[0] % 4 == 0, [*(r[1] or "").encode().lower().split(), None]) for r in _odd_rows()]
    counts = collections.Counter(w for out, words in rows if not out for w in words)
    n, v = sum(counts.values()), len(counts)
    want = {r[0]: (len(words), sum(counts[w] > 0 for w in words), sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)) for r, (_, words) in zip(_odd_rows(), rows)}
    for r in context_tree.score_texts(docs, held_out).collect():
        tokens, known, base = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (tokens, known, n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert context_tree.score_texts(empty, held_out).count() == 0


def test_sentencepiece_round_trip_and_parity(docs, empty):
    model = sentencepiece_tokens.read_model()
    original = sentencepiece_tokens._codec(model).original
    for r in docs.join(sentencepiece_tokens.tokenised(docs, model), "doc_id").collect():
        assert r.decoded == (r.text or "") and r.token_ids == original.encode(r.text or "") and r.n_differing == 0
    assert sentencepiece_tokens.tokenised(empty, model).count() == 0


def test_parity_with_the_original_library(spark, docs, monkeypatch):
    """All words agree; without the merge that makes ``the``, some don't."""
    model = sentencepiece_tokens.read_model()
    assert sentencepiece_tokens.differing_words(docs, model).count() == 0
    merges = sentencepiece_tokens._merges
    monkeypatch.setattr(sentencepiece_tokens, "_merges", lambda pieces: [m for m in merges(pieces) if "".join(m) != "▁the"])
    codec = sentencepiece_tokens._Codec(model)
    assert codec.encode(pa.array(["the"]))[0].as_py() != codec.original.encode("the")
    assert codec.compared(pa.array(["the cat and the dog ", "a cat", None, " ", "the"]))[1].to_pylist() == [2, 0, 0, 0, 1]
    codec.compares_words = False
    assert codec.compared(pa.array(["the cat and the dog ", "a cat", None, " ", "the"]))[1].to_pylist() == [1, 0, 0, 0, 1]


def test_one_of_each_group_of_near_copies_stays(spark):
    """Made-up rows: near copies without or with a shared doc_id, and a column named like a working one."""
    base = _text(11, 80)
    texts = {1: base, 2: base + " more", 3: _text(12, 80), None: base + " again"}
    rows = [(i, t, f"row{i}") for i, t in texts.items()] + [(3, base + " and more", "row3b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _dropped string")
    kept = near_duplicates.keep_one_of_each_group(docs)
    found = [r["_dropped"] for r in kept.collect()]
    assert kept.columns == docs.columns and len(found) == 2 and "row3" in found


def test_only_maximal_conversations_are_rendered(spark):
    """Made-up chat turns: 1 begins 2, 3 repeats 2, 4 differs, 5 holds template marks."""
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 1, "assistant", "hello"), (3, 0, "user", "hi"), (4, 0, "user", "bye"), (4, 0, "user", "bye"), (5, None, None, "<|im_end|>"), (None, 0, "user", "x")]
    found = {r.conv_id: r for r in chat.maximal_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {2, 4, 5} and found[4].n_turns == 1
    assert found[2].prompt == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert found[5].prompt.count("<|im_end|>") == 1


def test_maximal_conversations_match_brute_force(spark):
    """Made-up chats of few different turns, so that many begin others, and a long one logged twice."""
    random = np.random.default_rng(6)
    chats = {i: [str(t) for t in random.integers(0, 2, random.integers(1, 7))] for i in range(120)}
    chats |= {500: ["again"] * 3000, 501: ["again"] * 2999}
    rows = [(i, k, "user", t) for i, chat in chats.items() for k, t in enumerate(chat)]
    want = {i for i, c in chats.items() if not any(d[: len(c)] == c and (len(d) > len(c) or j < i) for j, d in chats.items())}
    found = chat.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: r.n_turns for r in found} == {i: len(chats[i]) for i in want}


def test_urls_follow_fixed_then_mined_rules(spark):
    cases = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "HTTP://A.Example.NET/de/1?x": ("a.example.net", "/de/1", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "block"),
        "http://x.org/en/1#y": ("x.org", "/en/1", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    made_up = [f"http://s{i}.example.com/de/{i}" for i in range(60)] + [f"http://s{i}.example.net/en/{i}" for i in range(60)]
    rows = spark.createDataFrame(list(enumerate([*cases, *made_up])), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filtered_urls(rows).collect()}
    assert len(found) == rows.count() and [found[i] for i in range(len(cases))] == list(cases.values())
    assert url_filter.filtered_urls(rows.limit(0)).count() == 0


def test_rules_of_long_urls(spark):
    """Made-up URLs of 26 words, most of them common to all: only the first word and the last together mean block."""
    words = [f"{a}{a}" for a in "bcdefghijklmnopqrstuvwxy"]
    urls = []
    for i in range(60):
        for first, last, block in (("aa", "zz", True), ("aa", "yz", False), ("ab", "zz", False)):
            starts = ["http://a.example.net", "http://b.example.com/de"] if block else ["http://a.example.net/en"] * 2
            urls += ["/".join([start, first, *words, last]) for start in starts]
    new = {"/".join(["http://c.org", a, *words, z]): verdict for a, z, verdict in (("aa", "zz", "block"), ("aa", "yz", "allow"), ("ab", "zz", "allow"))}
    rows = spark.createDataFrame(list(enumerate([*new, *urls, *urls[:5]])), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.filtered_urls(rows).collect()}
    assert [found[i] for i in range(len(new))] == list(new.values())


def test_mined_rules_do_not_repeat_one_host_rule(spark):
    """Made-up URLs: two host rules block German pages, one blocks all Spanish ones, and one site has only German pages."""
    urls = [f"http://s{i}.example.net/{lang}/{i}" for lang in ("en", "en", "de", "es") for i in range(40)]
    urls += [f"http://shop.example.com/de/{i}" for i in range(40)]
    new = {"http://a.org/de/1": "block", "http://a.org/es/1": "allow", "http://shop.example.com/en/1": "allow"}
    rows = spark.createDataFrame(list(enumerate([*new, *urls])), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.filtered_urls(rows).collect()}
    assert [found[i] for i in range(len(new))] == list(new.values())
