"""Named views for SQL users.

``register_views`` names the raw tables and the derived results other
queries build on as session temp views, so analysts can query them with
``spark.sql`` in stages: name a result, then query it by name. The views are
the same lazy DataFrames the library uses, so Catalyst inlines them and
pushes filters and column pruning into the scans.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from marketlens.operators import baskets as B
from marketlens.plans.baskets.queries import dedup_lines
from marketlens.plans.listings.queries import RANK_COLUMNS, score_listings
from marketlens.plans.measurements.queries import parse_measurements
from marketlens.sources.tables import basket_lines, listings, measurement_lines


def register_views(spark: SparkSession, source_dir: str, scored: bool = False) -> list[str]:
    """Register temp views over the tables in ``source_dir``:

    * ``basket_lines``, ``listings``, ``measurement_lines``: the raw tables;
    * ``basket_items``: one row per item occurrence (line_id, received_at,
      position, item), by the basket split rule;
    * ``basket_lines_once``: each feed line once, from its earliest load;
    * ``measurements``: the parsed measurement records;
    * ``listing_scores`` (when ``scored``): every listing row with its price
      rank, rating rank and weighted score. Ranking runs when the view is
      registered, since it checkpoints the sorted keys.

    Returns the names registered.
    """
    lines = basket_lines(spark, source_dir)
    views = {
        "basket_lines": lines,
        "listings": listings(spark, source_dir),
        "measurement_lines": measurement_lines(spark, source_dir),
        "basket_items": B.explode_items(lines, keep=["line_id", "received_at"]),
        "basket_lines_once": dedup_lines(lines),
        "measurements": parse_measurements(spark, source_dir),
    }
    if scored:
        rows = listings(spark, source_dir).select(*RANK_COLUMNS[:5])
        views["listing_scores"] = score_listings(rows).select(*RANK_COLUMNS)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
