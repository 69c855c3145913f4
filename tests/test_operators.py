"""Operators on small rows the tests build, including odd rows: the split
rule, ranking, CSV reading, sinks, sketches and plan shape."""

from __future__ import annotations

import glob
import itertools
import math
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.items import basket_items, pair_text, utc_day
from marketlens.operators import baskets as B
from marketlens.operators.ranking import SortKey, rank_rows, rows_at_max, weighted_rank_score
from marketlens.plans.baskets import queries as BQ
from marketlens.sources.schemas import MEASUREMENT_RECORD
from tests.frames import duckdb_rows


def jvm_split(line: str) -> list[str]:
    """``String.split(",")`` on the JVM: split at every comma, then drop
    trailing empty fields, except that an empty string gives one empty field."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _lines_df(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id long, line string")


def test_split_matches_jvm_on_all_short_strings(spark):
    alphabet = ["a", ",", " ", "\r"]
    lines = ["".join(p) for n in range(6) for p in itertools.product(alphabet, repeat=n)]
    got = {r.id: list(r.items) for r in _lines_df(spark, lines).select("id", basket_items("line").alias("items")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == jvm_split(s), repr(s)


def test_basket_edge_rows(spark):
    lines = _lines_df(spark, ["tea,jam", "tea,tea", "jam ,Jam", "oat,,tea", "rye,,", ",,", ""])
    assert B.catalog_size(lines).collect()[0].n_items == 7
    top = [(r.item, r.n) for r in B.top_items(lines, k=10).collect()]
    assert top == [("tea", 4), ("", 2), ("Jam", 1), ("jam", 1), ("jam ", 1), ("oat", 1), ("rye", 1)]
    sizes = {r.basket_size: r.n_baskets for r in B.size_distribution(lines).collect()}
    assert sizes == {2: 3, 3: 1, 1: 2, 0: 1}
    support = {r.item: (r.n_baskets, r.n_occurrences) for r in B.item_support(lines).collect()}
    assert support["tea"] == (3, 4) and support[""] == (2, 2)


def test_null_line_has_no_items(spark):
    df = spark.createDataFrame([(1, None), (2, "a,b")], "id long, line string")
    assert {r.id: list(r.items) for r in df.select("id", basket_items("line").alias("items")).collect()} == {1: [], 2: ["a", "b"]}


def test_pair_text_and_utc_day(spark):
    df = spark.createDataFrame([("jam \r", 3)], "item string, n long")
    assert df.select(pair_text("item", "n")).collect()[0][0] == "(jam \r,3)"
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.sql("SELECT TIMESTAMP'2026-01-01 23:30:00 America/Los_Angeles' AS ts").select(utc_day("ts")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(row) == "2026-01-02"


WEIGHTED = [(1, 50.0, 80.0), (2, 60.0, 100.0), (3, 600.0, 90.0), (4, 600.0, 70.0), (5, 900.0, None)]


def _score(df):
    return weighted_rank_score(
        df,
        [
            (SortKey("price", ascending=False, nulls_first=False), 1.0, "price_rank"),
            (SortKey("rating", ascending=True, nulls_first=True), 0.5, "rating_rank"),
        ],
    )


def test_weighted_rank_keeps_all_tied_winners(spark):
    df = spark.createDataFrame(WEIGHTED, "id long, price double, rating double")
    scored = {r.id: r.weighted_result for r in _score(df).collect()}
    assert scored == {1: 6.5, 2: 6.5, 3: 4.0, 4: 3.0, 5: 1.5}
    best = sorted(r.id for r in rows_at_max(_score(df), "weighted_result").collect())
    assert best == [1, 2]


def test_null_price_can_win(spark):
    df = spark.createDataFrame(WEIGHTED + [(6, None, 95.0)], "id long, price double, rating double")
    best = [(r.id, r.weighted_result) for r in rows_at_max(_score(df), "weighted_result").collect()]
    assert best == [(6, 8.5)]


def _random_values(rng, n):
    pool = [None, float("nan"), 0.0, -1.5, 2.0, 2.0, 3.25, 10.0, 1e9]
    return [rng.choice(pool) if rng.random() < 0.5 else round(rng.uniform(-5, 5), 1) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("ascending,nulls_first", [(True, True), (True, False), (False, True), (False, False)])
def test_rank_rows_equals_builtin_rank(spark, seed, ascending, nulls_first):
    rng = random.Random(seed)
    n = 400
    rows = [(i, rng.choice(["a", "b", None]), v) for i, v in enumerate(_random_values(rng, n))]
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(7)
    key = SortKey("v", ascending=ascending, nulls_first=nulls_first)
    for by in ([], ["g"]):
        ours = {r.id: r.r for r in rank_rows(df, [key], by=by, name="r").collect()}
        w = Window.partitionBy(*by).orderBy(key.expr()) if by else Window.orderBy(key.expr())
        theirs = {r.id: r.r for r in df.withColumn("r", F.rank().over(w)).collect()}
        assert ours == theirs
        assert len(ours) == n


def test_top_items_per_group_orders_ties_by_item(spark):
    lines = spark.createDataFrame([("s1", "b,a"), ("s1", "c"), ("s2", "z,z,y"), (None, "q")], "store_code string, line string")
    got = [(r.store_code, r.rank, r.item, r.n) for r in B.top_items_per_group(lines, ["store_code"], k=2).orderBy("store_code", "rank").collect()]
    assert got == [(None, 1, "q", 1), ("s1", 1, "a", 1), ("s1", 2, "b", 1), ("s2", 1, "z", 2), ("s2", 2, "y", 1)]


def test_earliest_and_latest_per_key(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 3, "y"), (2, 9, None), (2, 1, "w")], "k long, t long, v string")
    assert sorted(tuple(r) for r in B.earliest_per_key(df, "k", "t").collect()) == [(1, 3, "y"), (2, 1, "w")]
    assert sorted(tuple(r) for r in B.latest_per_key(df, "k", "t").collect()) == [(1, 5, "x"), (2, 9, None)]


# Made-up CSV lines for the test: good rows, a bad number, wrong widths, an
# empty field and a blank line.
MALFORMED_CSV = "1,1,1,1,a\n2,2,2,2,a\nx,3,3,3,b\n4,4,4,b\n5,5,5,5,b,z\n,6,6,6,c\n\n7,7,7,7,c\n"


def test_measurement_schema_is_declared():
    assert [f.name for f in MEASUREMENT_RECORD.fields] == ["sepal_length", "sepal_width", "petal_length", "petal_width", "class"]


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_sketches_within_stated_error(spark, request, where):
    source = request.getfixturevalue(where)
    items_sql = """
        WITH s AS (SELECT store_code, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(line, ','), ',') END AS items FROM basket_lines)
        SELECT store_code, unnest(items) AS item FROM s"""
    _, occ = duckdb_rows(source, items_sql)
    exact_distinct = len({i for _, i in occ})
    est = BQ.approx_catalog_size(spark, source).collect()[0][0]
    assert abs(est - exact_distinct) <= 0.05 * exact_distinct
    per_store: dict = {}
    for s, i in occ:
        per_store.setdefault(s, set()).add(i)
    for r in BQ.approx_store_catalog_size(spark, source).collect():
        d = len(per_store.get(r.store_code, ()))
        assert abs(r.n_items_estimate - d) <= 0.05 * d
    counts: dict = {}
    for _, i in occ:
        counts[i] = counts.get(i, 0) + 1
    total = sum(counts.values())
    e = 0.001
    ranked = sorted(counts.values(), reverse=True)
    t = ranked[4] if len(ranked) >= 5 else ranked[-1]
    got = BQ.approx_top_items(spark, source).collect()
    assert len(got) == min(5, len(counts))
    returned = {r.item for r in got}
    for r in got:
        assert abs(r.n_estimate - counts[r.item]) <= e * total
        assert counts[r.item] >= t - 2 * e * total
    for item, n in counts.items():
        if n > t + 2 * e * total:
            assert item in returned


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, sf_small):
    top = BQ.basket_top_items(spark, sf_small)
    plan = _plan(top)
    assert "TakeOrderedAndProject" in plan
    for name in ["basket_top_items", "item_counts", "basket_catalog_size", "top_items_per_store", "daily_item_counts"]:
        text = _plan(getattr(BQ, name)(spark, sf_small))
        assert "EvalPython" not in text, name


def test_scan_prunes_columns(spark, sf_small):
    df = BQ.basket_top_items(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in text or "struct<line:string>" in text


def test_no_nan_in_small_summary(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    from marketlens.operators.profiles import column_summary

    r = column_summary(df, ["x"]).collect()[0]
    assert r.n == 2 and math.isnan(r.mean) and math.isnan(r.max) and r.min == 1.0


def test_unicode_queries_run_where_workers_cannot_import_the_package(sf_small, scratch):
    """Python workers get the UDF code with each task, so the package need
    not be importable from the workers' folder."""
    import subprocess
    import sys

    repo = os.path.abspath(os.path.join(os.path.dirname(__file__), ".."))
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from marketlens.session import local_session\n"
        "from marketlens.plans.baskets import queries as Q\n"
        "spark = local_session(2)\n"
        "print(Q.item_spelling_variants(spark, %r).count(), Q.basket_line_quality(spark, %r).count())\n"
    ) % (repo, sf_small, sf_small)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().split()[-1] == "9"


def test_rank_keys_with_unit_weights_is_row_number(spark):
    from marketlens.operators.ranking import rank_keys

    rng = random.Random(7)
    rows = list({(rng.randint(1, 30), "".join(rng.choice("abc") for _ in range(3))) for _ in range(2000)})
    df = spark.createDataFrame(rows, "n long, item string").repartition(9)
    order = [SortKey("n", ascending=False), SortKey("item", ascending=True)]
    ours = {(r.n, r.item): r.rank for r in rank_keys(df, order, name="rank").collect()}
    w = Window.orderBy(F.col("n").desc(), F.col("item").asc())
    theirs = {(r.n, r.item): r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert ours == theirs


def test_no_unpartitioned_window_over_data_rows(spark, sf_small):
    """A window without a partition clause runs in one task; the only one
    allowed is over the per-partition weight totals of the ranking."""
    from marketlens.plans.listings import queries as LQ

    for df in [LQ.listing_ranks(spark, sf_small), LQ.best_by_weighted_rank(spark, sf_small), BQ.item_counts(spark, sf_small)]:
        windows = [line for line in _plan(df).splitlines() if "Window [" in line]
        assert windows
        for line in windows:
            if ", [], [" in line:
                assert "_pw" in line, line


def test_copies_collapse_before_the_shuffle(spark, sf_small):
    """De-duplication and counting plan a partial aggregation below the
    first exchange, so a key with a third of all rows costs one row per map
    task."""
    from marketlens.plans.listings import queries as LQ
    from marketlens.sources.tables import basket_lines, listings

    frames = [
        BQ.dedup_lines(basket_lines(spark, sf_small)),
        LQ.latest_snapshots(listings(spark, sf_small)),
        LQ.listing_snapshot_changes(spark, sf_small),
        BQ.store_catalog_size(spark, sf_small),
        BQ.top_items_per_store(spark, sf_small),
    ]
    for df in frames:
        plan = _plan(df)
        leaf_side = plan[plan.rfind("Exchange"):]
        assert "partial_" in leaf_side or "WindowGroupLimit" in leaf_side, plan


def test_command_line_finds_queries_and_jobs():
    from marketlens.__main__ import find_query
    from marketlens.plans.baskets import jobs as BJ
    from marketlens.streaming import queries as SQ

    assert find_query("basket_top_items") is BQ.basket_top_items
    assert find_query("basket_stats_job") is BJ.basket_stats_job
    assert find_query("streaming_item_counts") is SQ.streaming_item_counts
    with pytest.raises(SystemExit):
        find_query("dedup_lines")


def test_hot_keys_keep_results_whole(spark, scratch):
    """A third of the rows share one sort value, one line key and one store;
    ranks, merges and per-store top items still match a brute-force count."""
    from collections import Counter

    from marketlens.operators.keyed_tables import merge_keyed, read_keyed

    rng = random.Random(11)
    n = 3000
    values = [7.0 if i % 3 == 0 else float(rng.randint(0, 200)) for i in range(n)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double").repartition(12)
    ours = {r.id: r.r for r in rank_rows(df, [SortKey("v", ascending=False)], name="r").collect()}
    for i, v in enumerate(values):
        assert ours[i] == 1 + sum(1 for w in values if w > v)

    # One line key copied a thousand times among distinct lines.
    rows = [(1, i, "hot") for i in range(1000)] + [(k, 5, f"line{k}") for k in range(2, 2001)]
    updates = spark.createDataFrame(rows, "line_id long, t long, line string").repartition(8)
    table = os.path.join(scratch, "keyed")
    merge_keyed(spark, table, updates, "line_id", "t", keep="earliest")
    stored = {r.line_id: (r.t, r.line) for r in read_keyed(spark, table, updates.schema).collect()}
    assert len(stored) == 2000 and stored[1] == (0, "hot")

    stores = [("hot" if i % 3 == 0 else f"s{i % 7}", ",".join(rng.choice("abcdef") for _ in range(3))) for i in range(n)]
    lines = spark.createDataFrame(stores, "store_code string, line string").repartition(9)
    got = {(r.store_code, r.rank): (r.item, r.n) for r in B.top_items_per_group(lines, ["store_code"], k=3).collect()}
    for store in {s for s, _ in stores}:
        counts = Counter(item for s, line in stores if s == store for item in line.split(","))
        expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        assert [got[(store, r)] for r in (1, 2, 3)] == expected


def test_csv_lines_with_few_fields_are_malformed_not_errors(spark):
    from marketlens.operators.csv_lines import classify_lines

    # Made-up CSV lines for the test, one file with a header line.
    lines = ["a,b,c,d,e", "x", "1,2", "", "  ", "1,2,3,4,k", '"1",2,3,4,"k"', "1,2,3,4,5,6"]
    df = spark.createDataFrame([(i, "f.csv", i + 1, s) for i, s in enumerate(lines)], "line_id long, file_name string, line_no int, line string")
    got = {r.line_id: (r.status, r.reason, r.sepal_length, r["class"]) for r in classify_lines(
        df, ["sepal_length", "sepal_width", "petal_length", "petal_width"], ["class"]).collect()}
    assert got[0][0] == "header"
    assert got[1] == ("malformed", "field_count", None, None)
    assert got[2] == ("malformed", "field_count", None, None)
    assert got[3][0] == "blank" and got[4][0] == "blank"
    assert got[5] == ("kept", None, 1.0, "k")
    assert got[6] == ("kept", None, 1.0, "k")
    assert got[7] == ("malformed", "field_count", None, None)


def test_paths_without_a_scheme_resolve_like_reads_do(spark, scratch):
    """With another default file system, a stored table is still found."""
    from marketlens.session import is_folder, path_exists

    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    spark.range(3).write.parquet(f"file://{scratch}/t")
    conf.set("fs.viewfs.mounttable.own.link./data", f"file://{scratch}")
    conf.set("fs.defaultFS", "viewfs://own/")
    try:
        assert path_exists(spark, "/data/t") and is_folder(spark, "/data/t")
        assert not path_exists(spark, f"{scratch}/t")
    finally:
        conf.set("fs.defaultFS", before)


def test_price_quantiles_without_prices_are_null(spark, sf_small, scratch):
    from pyspark.sql import functions as F

    from marketlens.plans.listings.queries import price_quantiles
    from marketlens.sources.tables import listings

    listings(spark, sf_small).withColumn("price", F.lit(None).cast("double")).write.parquet(f"{scratch}/listings.parquet")
    rows = price_quantiles(spark, scratch).collect()
    assert len(rows) == 7 and all(r.price is None for r in rows)


def test_unicode_normalisation_runs_on_distinct_items_only(spark, sf_small):
    from marketlens.plans.baskets.queries import item_spelling_variants

    plan = item_spelling_variants(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [item" in plan.split("ArrowEvalPython", 1)[1]


def test_late_share_reads_no_basket_text(spark, sf_small):
    from marketlens.plans.baskets.queries import store_late_share

    plan = store_late_share(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "line:string" not in plan
