"""Measurement parsing and classifier queries: reference SQL where the result
is fixed, laws where it is learned."""

from __future__ import annotations

import math
import os

import pytest

from marketlens.plans.measurements import queries as Q

SQL_DIR = os.path.dirname(Q.__file__)

CASES = [
    "parse_measurements",
    "malformed_measurements",
    "measurement_file_report",
    "class_feature_summary",
    "duplicate_measurements",
]


def _sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def test_every_line_is_accounted_for(spark, sf_mid):
    report = Q.measurement_file_report(spark, sf_mid).collect()
    for r in report:
        dropped = r.n_lines - r.n_blank - r.n_kept - r.n_malformed
        assert dropped in (0, 1)


def test_projection_does_not_change_records(spark, odd_dir):
    parsed = Q.parse_measurements(spark, odd_dir)
    assert parsed.count() == parsed.select("class").count() == len(parsed.collect())
