"""Approximate distinct counts, heavy hitters and quantiles with stated error.

All three are mergeable sketches that Spark builds per partition and merges
in the final aggregation, so memory per task is bounded by the sketch size,
never by the data or by a hot group.

* Distinct counts: the HyperLogLog sketch (``hll_sketch_agg``) with
  ``2 ** lg_k`` registers; its relative standard error is about
  1.04 / sqrt(2 ** lg_k), 0.8% for the default lg_k = 14, so a 5% bound is
  about six standard errors. Small sets are counted exactly, and the binary
  sketches can be kept and unioned later (``hll_union_agg``).
* Heavy hitters: the frequent-items sketch behind ``approx_top_k``. With a
  map of M counters its reported counts are off by at most about 3.5 N / M;
  the map holds at least ``max_items_tracked`` counters, so for the default
  10,000 the error stays under 0.00035 N, inside a 0.001 N bound.
* Quantiles: ``percentile_approx`` (Greenwald-Khanna summaries) returns stored
  values whose rank is within N / accuracy of the requested rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
DEFAULT_TRACKED = 10_000
DEFAULT_ACCURACY = 10_000


def approx_distinct(values: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated distinct non-null values, as BIGINT."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k)).cast("long")


def heavy_hitters(df: DataFrame, column: str, k: int, max_items_tracked: int = DEFAULT_TRACKED) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with estimated counts:
    ``column`` and ``n_estimate`` (BIGINT), largest first."""
    sketch = F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(max_items_tracked)).alias("_top")
    return (
        df.agg(sketch)
        .select(F.posexplode("_top").alias("_pos", "_e"))
        .select(F.col("_e.item").alias(column), F.col("_e.count").cast("long").alias("n_estimate"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def approx_quantiles(values: Column, probabilities: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Array of stored values at the given probabilities."""
    return F.percentile_approx(values, list(probabilities), accuracy)
