"""Jobs that write outputs: round trips of the written files, reruns that
change nothing, and results against reference SQL."""

from __future__ import annotations

import glob
import os

import pytest

from marketlens.operators.keyed_tables import read_keyed
from marketlens.plans.baskets import jobs as BJ
from marketlens.plans.baskets import queries as BQ
from marketlens.plans.listings import jobs as LJ
from marketlens.sources.tables import basket_lines, listings
from tests.frames import assert_same, normalise


def _sql(module, name: str) -> str:
    with open(os.path.join(os.path.dirname(module.__file__), f"{name}.sql")) as fh:
        return fh.read()


def _text_lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, "rb") as fh:
            data = fh.read().decode("utf-8")
        assert data == "" or data.endswith("\n")
        out += data.split("\n")[:-1] if data else []
    return out


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_basket_stats_job_writes_exact_text(spark, request, scratch, where):
    source = request.getfixturevalue(where)
    out = os.path.join(scratch, "basket")
    top = BJ.basket_stats_job(spark, source, out)
    assert_same(top, source, _sql(BQ, "basket_stats_job"))
    catalog = _text_lines(os.path.join(out, "catalog"))
    expected = sorted(r[0] for r in BQ.basket_catalog(spark, source).collect())
    assert sorted(catalog) == expected
    assert _text_lines(os.path.join(out, "size")) == [str(len(expected))]
    assert _text_lines(os.path.join(out, "top")) == [f"({r.item},{r.n})" for r in BQ.basket_top_items(spark, source).collect()]
    # Running again replaces the outputs rather than adding to them.
    BJ.basket_stats_job(spark, source, out)
    assert sorted(_text_lines(os.path.join(out, "catalog"))) == expected


def test_basket_text_exports(spark, sf_mid, scratch):
    rows = BJ.basket_text_exports(spark, sf_mid, os.path.join(scratch, "exports"))
    assert_same(rows, sf_mid, _sql(BJ, "basket_text_exports"))
    top = _text_lines(os.path.join(scratch, "exports", "top"))
    assert top == [r.text for r in rows.where("output = 'top'").orderBy("line_no").collect()]


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_dedup_table_is_idempotent(spark, request, scratch, where):
    source = request.getfixturevalue(where)
    table = os.path.join(scratch, "lines")
    first = BJ.dedup_basket_lines(spark, source, table)
    assert_same(first, source, _sql(BQ, "dedup_basket_lines"))
    again = BJ.dedup_basket_lines(spark, source, table)
    assert_same(again, source, _sql(BQ, "dedup_basket_lines"))


def test_daily_refresh_in_runs_with_repeats(spark, odd_dir, scratch):
    state = os.path.join(scratch, "refresh")
    feed = basket_lines(spark, odd_dir)
    cuts = BJ.refresh_cutoffs(feed, 4)
    assert len(cuts) >= 2
    BJ.daily_refresh_run(spark, feed, state, cuts[0])
    BJ.daily_refresh_run(spark, feed, state, cuts[0])  # a repeated run
    for c in cuts[1:]:
        top = BJ.daily_refresh_run(spark, feed, state, c)
    top = BJ.daily_refresh_run(spark, feed, state, cuts[-1])  # rerun after the end
    assert_same(top, odd_dir, _sql(BQ, "basket_daily_refresh"))
    assert_same(BJ.stored_lines(spark, state), odd_dir, _sql(BQ, "dedup_basket_lines"))


def test_latest_snapshot_merge_is_idempotent(spark, odd_dir, scratch):
    table = os.path.join(scratch, "current")
    current = LJ.latest_listing_snapshot(spark, odd_dir, table)
    assert_same(current, odd_dir, _sql(LJ, "latest_listing_snapshot"))
    # Older snapshots arriving later change nothing.
    rows = listings(spark, odd_dir)
    oldest = rows.orderBy("scraped_at").limit(500)
    LJ.upsert_snapshots(spark, oldest, table)
    stored = read_keyed(spark, table, rows.schema)
    again = stored.select(*current.columns)
    assert_same(again, odd_dir, _sql(LJ, "latest_listing_snapshot"))
    assert stored.columns == rows.columns and stored.where("description is not null").count() > 0


def test_listing_insights_job(spark, sf_mid, scratch):
    out = os.path.join(scratch, "insights")
    best = LJ.listing_insights_job(spark, sf_mid, out)
    assert_same(best, sf_mid, _sql(LJ, "listing_insights_job"))
    summary = _text_lines(os.path.join(out, "price_summary"))
    assert summary[0] == "min_price,max_price,row_count"
    means = _text_lines(os.path.join(out, "room_means"))
    assert means[0] == "avg_bathrooms,avg_bedrooms"
    capacity = _text_lines(os.path.join(out, "best_capacity"))
    assert sorted(capacity) == sorted(str(r.accommodates) for r in best.collect())


def test_normalise_helper_orders_rows():
    assert normalise([(2, "b"), (1, None)]) == normalise([(1, None), (2, "b")])


def test_daily_refresh_after_a_failed_run(spark, odd_dir, scratch):
    """A run that claimed its new lines but died before its count delta,
    outputs and mark is repeated, here with a later cut-off; no line is
    stored or counted twice, and none is lost."""
    from marketlens.operators.keyed_tables import claim_new_keys

    state = os.path.join(scratch, "refresh")
    feed = basket_lines(spark, odd_dir)
    cuts = BJ.refresh_cutoffs(feed, 3)
    first = feed.where(f"unix_micros(received_at) <= {cuts[0]}").select(*BQ.FEED_COLUMNS)
    claim_new_keys(first, os.path.join(state, "lines"), "line_id", "received_at", cuts[0])
    assert BJ.read_high_mark(spark, state) is None
    for c in cuts[1:]:
        top = BJ.daily_refresh_run(spark, feed, state, c)
    assert_same(top, odd_dir, _sql(BQ, "basket_daily_refresh"))
    stored = BJ.stored_lines(spark, state)
    assert stored.count() == stored.select("line_id").distinct().count()
    assert_same(stored, odd_dir, _sql(BQ, "dedup_basket_lines"))
    assert BJ.read_high_mark(spark, state) == cuts[-1]


def test_daily_refresh_with_cutoffs_as_parameters(spark, odd_dir, scratch):
    import datetime as dt

    state = os.path.join(scratch, "refresh")
    feed = basket_lines(spark, odd_dir)
    cuts = BJ.refresh_cutoffs(feed, 2)
    first = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=cuts[0])
    BJ.basket_daily_refresh(spark, odd_dir, state, cutoff=first)
    assert BJ.read_high_mark(spark, state) == cuts[0]
    top = BJ.basket_daily_refresh(spark, odd_dir, state, cutoff=cuts[-1])
    assert_same(top, odd_dir, _sql(BQ, "basket_daily_refresh"))
    with pytest.raises(ValueError):
        BJ.basket_daily_refresh(spark, odd_dir, state, cutoff=dt.datetime(2026, 1, 1))


def test_refresh_counts_each_line_once_when_a_failed_run_is_followed_by_an_earlier_cutoff(spark, sf_small, scratch, monkeypatch):
    from marketlens.plans.baskets import jobs, queries
    from marketlens.sources.tables import basket_lines

    feed = basket_lines(spark, sf_small)
    early, latest = jobs.refresh_cutoffs(feed, 2)

    def broken(*_args):
        raise OSError("disk full")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "write_basket_outputs", broken)
        with pytest.raises(OSError):
            jobs.daily_refresh_run(spark, feed, scratch, latest)
    jobs.daily_refresh_run(spark, feed, scratch, early)
    top = jobs.daily_refresh_run(spark, feed, scratch, latest)
    assert sorted(top.collect()) == sorted(queries.distinct_line_top_items(spark, sf_small).collect())
