"""The corpus pipeline, stage by stage, against brute-force versions of what each stage keeps."""

from __future__ import annotations

import collections
import os
import re

import corpus_pipeline
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def _words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _shingles(text: str) -> set:
    words = _words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_each_stage_keeps_what_it_should(spark, sf_small, scratch):
    """The small table with made-up rows: exact copies, near copies, and texts of no learned language."""
    table = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    own = [r for r in table.filter("text is not null").orderBy("doc_id").collect() if len(_words(r.text)) >= 40][:6]
    top = table.agg(F.max("doc_id")).first()[0]
    made = [own[0].text, own[1].text.replace(" ", "\n "), own[2].text + " more", "again " + own[3].text, None, "", "12 34", "昨天晚上我们在老城区散步，谈论时间过得多么快。"]
    planted = {top + 1 + i: text for i, text in enumerate(made)}
    rows = [{**own[0].asDict(), "doc_id": i, "text": text, "lang": None} for i, text in planted.items()]
    table.unionByName(spark.createDataFrame(rows, table.schema)).write.parquet(os.path.join(scratch, "documents.parquet"))
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))

    results = [docs]
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, results[-1], scratch).write.parquet(os.path.join(scratch, str(k)))
        results.append(spark.read.parquet(os.path.join(scratch, str(k))))
        assert k == len(corpus_pipeline.STAGES) - 1 or results[-1].columns == docs.columns, name
    before, known, exact, near, mixed = ({r.doc_id: r.text for r in found.collect()} for found in results[:5])

    copies, unknown = list(planted)[:4], list(planted)[4:]
    assert set(copies) <= set(known) and not set(unknown) & set(known)
    assert len(known) >= 0.98 * (len(before) - len(unknown))

    first: dict[str, int] = {}
    for i in sorted(known):
        first.setdefault(re.sub(SPACES, " ", known[i]), i)
    assert set(exact) == set(first.values())

    group = {i: i for i in exact}
    sets = {i: _shingles(text) for i, text in exact.items()}
    links = [(a, b) for a in exact for b in exact if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in exact:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert collections.Counter(group[i] for i in near) == dict.fromkeys(group.values(), 1)
    assert len(near) < len(exact) < len(known) and all(exact[i] == text for i, text in near.items())

    assert set(mixed) <= set(near)
    tokens = {r.doc_id: r for r in results[5].collect()}
    assert results[5].count() == results[4].count() and set(tokens) == set(mixed)
    assert all(r.decoded == mixed[i] and len(r.token_ids) for i, r in tokens.items())
