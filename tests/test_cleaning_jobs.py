"""Cleaning, repair and forecasting jobs: reference SQL, a plain Python version, and the forecast's own error."""

from __future__ import annotations

import collections
import os
import re

import pytest

from marketlens.plans.baskets import cleaning, forecast
from tests.frames import assert_same


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_clean_baskets(spark, request, scratch, where):
    source = request.getfixturevalue(where)
    with open(os.path.join(os.path.dirname(cleaning.__file__), "basket_cleaning_job.sql")) as file:
        found = cleaning.basket_cleaning_job(spark, source, scratch)
        assert_same(found, source, file.read())
    names = spark.read.parquet(os.path.join(scratch, "names"))
    assert names.count() == names.select("item").distinct().count() and names.where("item <> product").count() > 0
    left = spark.read.parquet(os.path.join(scratch, "without_products"))
    assert left.count() and left.where("trim(translate(line, ',\\t\\r', '')) <> ''").count() == 0


def test_forecasts_beat_repeating_the_week_before(spark, sf_mid, scratch):
    rows = forecast.item_demand_forecast_job(spark, sf_mid, scratch)
    assert rows.count() == rows.select("week", "item").distinct().count() and rows.where("forecast is null or forecast < 0").count() == 0
    weeks = {r.week: (r.all, r.sold) for r in rows.selectExpr("week", "n").groupBy("week").agg({"*": "count", "n": "count"}).toDF("week", "all", "sold").collect()}
    assert len(weeks) == 5 and [n for _, (_, n) in sorted(weeks.items())][-1] == 0 and all(w.weekday() == 0 for w in weeks)
    errors = spark.read.option("header", True).option("inferSchema", True).csv(os.path.join(scratch, "errors")).collect()
    assert len(errors) == 4 and sum(e.error for e in errors) < sum(e.error_of_preceding_week for e in errors)
