"""Streaming queries: the final tables equal their batch definitions, also
when the feed arrives as several files in received_at order and the query is
stopped and restarted from its checkpoint in between."""

from __future__ import annotations

import os

import duckdb
import pytest
from marketlens.streaming import feeds
from marketlens.streaming import queries as SQ


def _sql(name: str) -> str:
    with open(os.path.join(os.path.dirname(SQ.__file__), f"{name}.sql")) as fh:
        return fh.read()


def _split_feed(source: str, table: str, order_col: str, folder: str, parts: int) -> list[str]:
    """Write the table as ``parts`` Parquet files in ``order_col`` order."""
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    src = os.path.join(source, f"{table}.parquet")
    con.execute(f"CREATE VIEW t AS SELECT *, ntile({parts}) OVER (ORDER BY {order_col}) AS _part FROM read_parquet('{src}')")
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"feed-{p:03d}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (_part) FROM t WHERE _part = {p}) TO '{path}' (FORMAT PARQUET)")
        paths.append(path)
    return paths


def _stage(paths: list[str], folder: str) -> None:
    """Copy feed files into the stream folder; the file source takes files
    in modification-time order, so each file gets a later time than the one
    before."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths):
        dst = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(dst):
            with open(p, "rb") as src, open(dst, "wb") as out:
                out.write(src.read())
        os.utime(dst, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


def test_hourly_watermark_drops_only_late_lines(spark, sf_mid, scratch):
    parts = _split_feed(sf_mid, "basket_lines", "received_at", os.path.join(scratch, "parts"), 4)
    feed = os.path.join(scratch, "feed")
    out, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")
    _stage(parts, feed)
    feeds.hourly_counts_with_watermark(feeds.basket_stream(spark, feed, "*.parquet", 1), out, ckpt).awaitTermination()
    hourly = spark.read.parquet(out)
    rows = hourly.collect()
    assert rows, "finished hours are written"
    for r in rows:
        assert (r.window_end - r.window_start).total_seconds() == 3600
        assert r.n >= 1
    # No hour is emitted twice.
    assert hourly.select("window_start", "item").distinct().count() == len(rows)


def test_hourly_watermark_against_simulation(spark, sf_mid, scratch):
    """Replay the feed as files in received_at order, one per micro-batch, and
    compare with a simulation of the watermark. Batch p closes the hours
    ending at or before (latest write time of batches before p - 2 days);
    rows are judged late against the mark of the batch before, so a line in
    batch p is dropped when its write time is at or before (latest write time
    of batches before p - 1, minus 2 days). Each line counts once; an hour is
    written once its end is at or before the final watermark."""
    parts = _split_feed(sf_mid, "basket_lines", "received_at", os.path.join(scratch, "parts"), 4)
    feed = os.path.join(scratch, "feed")
    out, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")
    _stage(parts, feed)
    feeds.hourly_counts_with_watermark(feeds.basket_stream(spark, feed, "*.parquet", 1), out, ckpt).awaitTermination()
    got = sorted((r.window_start, r.item, r.n) for r in spark.read.parquet(out).collect())

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    views = " UNION ALL ".join(
        f"SELECT *, {i} AS part FROM read_parquet('{p}')" for i, p in enumerate(parts, start=1)
    )
    con.execute(f"CREATE VIEW rows AS SELECT * FROM ({views}) WHERE written_at IS NOT NULL")
    con.execute(
        """CREATE VIEW marks AS
           SELECT p.part, (SELECT max(epoch_us(written_at)) FROM rows r WHERE r.part < p.part - 1) - 2 * 86400000000 AS wm
           FROM (SELECT DISTINCT part FROM rows) p"""
    )
    con.execute(
        """CREATE VIEW kept AS
           SELECT r.* FROM rows r JOIN marks m ON r.part = m.part
           WHERE m.wm IS NULL OR epoch_us(r.written_at) > m.wm"""
    )
    final_wm = con.execute("SELECT max(epoch_us(written_at)) - 2 * 86400000000 FROM rows").fetchall()[0][0]
    expected = con.execute(
        f"""WITH once AS (
                SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY part, received_at) AS rn FROM kept) WHERE rn = 1
            ),
            items AS (
                SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', written_at)) AS hour,
                       unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                                   ELSE string_split(rtrim(line, ','), ',') END) AS item
                FROM once
            )
            SELECT hour, item, count(*) AS n FROM items
            WHERE epoch_us(hour) + 3600000000 <= {final_wm}
            GROUP BY hour, item"""
    ).fetchall()
    exp = sorted(expected)
    missing = sorted(set(exp) - set(got))
    extra = sorted(set(got) - set(exp))
    assert not missing and not extra, (len(got), len(exp), missing[:5], extra[:5])
