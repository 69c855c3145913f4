"""Column profiles computed in one aggregation pass.

A profile is a single partial-then-final aggregation over the whole table (one
small row per map task crosses the network), unpivoted into one output row
per column afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numeric_columns(df: DataFrame, kind=T.DoubleType) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kind)]


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: n (non-null values), mean, sample stddev (null when n < 2),
    min and max. NaN counts as a value, making mean and stddev NaN and being
    the max."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(F.col(c)).alias(f"n{i}"),
            F.avg(F.col(c)).alias(f"mean{i}"),
            F.stddev_samp(F.col(c)).alias(f"sd{i}"),
            F.min(F.col(c)).alias(f"min{i}"),
            F.max(F.col(c)).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("n"),
                F.col(f"mean{i}").cast("double").alias("mean"),
                F.col(f"sd{i}").cast("double").alias("stddev"),
                F.col(f"min{i}").cast("double").alias("min"),
                F.col(f"max{i}").cast("double").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.explode(rows).alias("_r")).select("_r.*")


def null_profile(df: DataFrame, flagged: Sequence[str], flag_suffix: str = "_na") -> DataFrame:
    """Per column of ``df``: n_rows, n_null; for ``flagged`` columns also
    n_flagged (flag = 1.0) and n_null_unflagged (value null, flag not 1.0)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"null{i}"))
    for j, c in enumerate(flagged):
        flag = F.col(c + flag_suffix) == F.lit(1.0)
        aggs.append(F.sum(flag.cast("long")).alias(f"flag{j}"))
        unflagged_null = F.col(c).isNull() & ~F.coalesce(flag, F.lit(False))
        aggs.append(F.sum(unflagged_null.cast("long")).alias(f"nuf{j}"))
    wide = df.agg(*aggs)
    index = {c: j for j, c in enumerate(flagged)}
    rows = []
    for i, c in enumerate(df.columns):
        j = index.get(c)
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").cast("long").alias("n_rows"),
                F.coalesce(F.col(f"null{i}"), F.lit(0)).cast("long").alias("n_null"),
                (F.coalesce(F.col(f"flag{j}"), F.lit(0)) if j is not None else F.lit(None)).cast("long").alias("n_flagged"),
                (F.coalesce(F.col(f"nuf{j}"), F.lit(0)) if j is not None else F.lit(None)).cast("long").alias("n_null_unflagged"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
