"""Staged SQL over the registered views gives the library's results."""

from __future__ import annotations

from marketlens.plans.baskets import queries as BQ
from marketlens.plans.listings import queries as LQ
from marketlens.plans.views import register_views
from tests.frames import normalise


def test_staged_sql_over_views(spark, sf_mid):
    names = register_views(spark, sf_mid, scored=True)
    assert {"basket_items", "listing_scores", "measurements"} <= set(names)
    # Stage 1: name the item counts; stage 2: query the named result.
    spark.sql("SELECT item, count(*) AS n FROM basket_items GROUP BY item").createOrReplaceTempView("item_totals")
    top = spark.sql("SELECT item, n FROM item_totals ORDER BY n DESC, item ASC LIMIT 5")
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in BQ.basket_top_items(spark, sf_mid).collect()]
    best = spark.sql(
        """SELECT accommodates, weighted_result FROM listing_scores
           WHERE weighted_result IN (SELECT max(weighted_result) FROM listing_scores)"""
    )
    assert normalise(best.collect()) == normalise(LQ.best_by_weighted_rank(spark, sf_mid).collect())
    once = spark.sql("SELECT count(*) FROM basket_lines_once").collect()[0][0]
    assert once == spark.sql("SELECT count(DISTINCT line_id) FROM basket_lines").collect()[0][0]
