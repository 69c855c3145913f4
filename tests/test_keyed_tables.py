"""Keyed tables: merges against a plain dictionary, also after crashes and joined parts."""

from __future__ import annotations

import os

import pytest

from marketlens.operators import keyed_tables
from marketlens.operators.keyed_tables import append_new_keys, last_run, merge_keyed, read_keyed

SCHEMA = "id long, t long, name string"


def _stored(spark, table, schema=None) -> dict:
    rows = read_keyed(spark, table, (schema or spark.createDataFrame([], SCHEMA)).schema).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_many_merges_keep_the_latest_row_in_few_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_tables, "MOST_PARTS", 4)
    table, want = os.path.join(scratch, "t"), {}
    for step in range(11):
        rows = [(i, (i * step * 7) % 10, f"{i}-{(i * step * 7) % 10}") for i in range(step, step + 5)]
        merge_keyed(spark, table, spark.createDataFrame(rows, SCHEMA), "id", "t")
        for i, t, name in rows:
            want[i] = max(want.get(i, (-1, "")), (t, name))
        assert _stored(spark, table) == want
        assert len(keyed_tables._current(spark, table)[1].parts) <= 4


@pytest.mark.parametrize("step", ["part", "record"])
def test_a_crash_during_a_merge_loses_nothing(spark, scratch, step):
    """Made-up crashes: the merge stops before its part is complete, or while its record is written."""
    table = os.path.join(scratch, "t")
    merge_keyed(spark, table, spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], SCHEMA), "id", "t")
    left = os.path.join(table, "parts", "unfinished") if step == "part" else os.path.join(table, "log", "000000000002")
    os.makedirs(os.path.join(left, "_temporary"))
    assert _stored(spark, table) == {1: (1, "a"), 2: (1, "b")}
    merge_keyed(spark, table, spark.createDataFrame([(2, 2, "c")], SCHEMA), "id", "t")
    assert _stored(spark, table) == {1: (1, "a"), 2: (2, "c")}


def test_a_repeated_run_counts_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_tables, "MOST_PARTS", 3)
    table, total = os.path.join(scratch, "t"), 0
    assert last_run(spark, table) is None
    for run in range(7):
        counts = spark.createDataFrame([("x", run), ("x", 1), (None, 1)], "item string, n long")
        for _ in range(1 + run % 2):
            merge_keyed(spark, table, counts, "item", "n", keep="sum", run=run)
        total += run + 1
        assert _stored(spark, table, counts) == {"x": (total,), None: (run + 1,)} and last_run(spark, table) == run
    with pytest.raises(ValueError):
        merge_keyed(spark, table, counts, "item", "n", keep="latest")


def test_appended_keys_never_change(spark, scratch):
    table = os.path.join(scratch, "t")
    assert _stored(spark, table) == {}
    append_new_keys(spark, table, spark.createDataFrame([(1, 5, "a"), (1, 4, "b")], SCHEMA), "id", "t")
    append_new_keys(spark, table, spark.createDataFrame([(1, 1, "c"), (2, 9, "d")], SCHEMA), "id", "t")
    assert _stored(spark, table) == {1: (4, "b"), 2: (9, "d")}
