"""Jobs that start from files, and the mining and pricing jobs, against plain Python versions."""

from __future__ import annotations

import collections
import itertools
import os

import numpy as np
import pytest
from marketlens.plans.baskets import jobs as basket_jobs
from marketlens.plans.measurements.queries import parse_measurements


def _text(folder: str) -> list[str]:
    names = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    return "".join(open(os.path.join(folder, n), newline="").read() for n in names).split("\n")[:-1]


def test_basket_files_keep_inner_blanks_and_carriage_returns(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.mkdir(source)
    made_up = {"a": "milk,bread,,\n\nmilk\r\n\n\n", "b": ",,\nbread, milk\nmilk,milk\n", "c": "\n\n", "d": ""}
    for name, text in made_up.items():
        with open(os.path.join(source, name), "w", newline="") as fh:
            fh.write(text)
    want = {"milk": 3, "bread": 2, "": 1, "milk\r": 1, " milk": 1}
    assert {r.item: r.n for r in basket_jobs.basket_files_job(spark, source, out).collect()} == want
    assert sorted(_text(os.path.join(out, "catalog"))) == sorted(want)
    assert _text(os.path.join(out, "size")) == ["5"]
    assert _text(os.path.join(out, "top")) == ["(milk,3)", "(bread,2)", "(,1)", "( milk,1)", "(milk\r,1)"]


def test_one_large_file_is_read_in_parts(spark, scratch):
    source = os.path.join(scratch, "in")
    os.mkdir(source)
    with open(os.path.join(source, "a"), "w") as fh:
        fh.write("milk\n\n" * 5000 + "\n" * 3000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = {r.item: r.n for r in basket_jobs.basket_files_job(spark, source).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {"milk": 5000, "": 4999}


def test_association_rules_equal_all_counted_sets(spark, scratch):
    """300 made-up baskets; every set of items is counted in plain Python."""
    rng = np.random.default_rng(7)
    lines = [",".join(rng.choice(list("abcdefg"), rng.integers(0, 5))) + "," * int(i % 3 == 0) for i in range(300)]
    rows = [(i, i % 4, line) for i, line in enumerate(lines)] + [(0, 9, "a,b,c,d,e,f,g")] * 2
    spark.createDataFrame(rows, "line_id long, received_at int, line string").write.parquet(os.path.join(scratch, "basket_lines.parquet"))
    sets = collections.Counter()
    for line in lines:
        body = line.rstrip(",")
        items = sorted(set(body.split(",") if body or not line else []))
        sets.update(s for k in range(1, len(items) + 1) for s in itertools.combinations(items, k))
    want = {}
    for found, n in sets.items():
        for last in found if len(found) > 1 and 1000 * n >= 10 * len(lines) else ():
            rest = tuple(i for i in found if i != last)
            if n / sets[rest] >= 0.25:
                want[",".join(rest), last] = (n, n / len(lines), n / sets[rest], n / sets[rest] / (sets[(last,)] / len(lines)))
    got = {(r[0], r[1]): tuple(r[2:]) for r in basket_jobs.basket_association_rules(spark, scratch, per_mille=10).collect()}
    assert got.keys() == want.keys() and len(want) > 20
    assert all(got[k] == pytest.approx(want[k]) for k in want)
