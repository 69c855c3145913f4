"""Comparisons and history of listings against reference SQL, and on rows made up here."""

from __future__ import annotations

import os

import numpy as np
import pytest
from marketlens.plans.listings import history
from marketlens.sources.tables import listings
from tests.frames import  normalise, spark_rows


def test_a_value_that_returns_begins_a_version(spark):
    nan = float("nan")
    rows = [(1, 1, nan), (1, 2, nan), (1, 3, None), (1, 4, None), (1, 5, nan)]
    found = history.listing_versions(spark.createDataFrame(rows, "listing_id long, scraped_at long, price double"))
    want = [(1, 1, 1, 3, 2, nan), (1, 2, 3, 5, 2, None), (1, 3, 5, None, 1, nan)]
    assert normalise(spark_rows(found)) == normalise(want)
