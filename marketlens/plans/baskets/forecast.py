"""Weekly demand per item, forecast from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.items import utc_day, week_start
from marketlens.operators.baskets import item_counts
from marketlens.plans.baskets.queries import dedup_lines
from marketlens.session import checkpoint_dir, join_path, work_dir
from marketlens.sources import files
from marketlens.sources.tables import basket_lines

#: Finished weeks that are forecast to measure the error.
TEST_WEEKS = 4
#: Numbers of past weeks whose mean may serve as the forecast.
SPANS = (1, 2, 4, 8, 16)
#: Stands for the weeks of an empty feed.
NO_WEEK = dt.date(1970, 1, 5)


def weekly_item_counts(lines: DataFrame) -> DataFrame:
    """(week, item, n) by the Monday of the week of writing; lines without ``written_at`` are left out."""
    dated = lines.where(F.col("written_at").isNotNull())
    return item_counts(dated.select(week_start(utc_day("written_at")).alias("week"), "line"), ["week"])


def _past_means(counts: DataFrame, weeks: list, targets: range) -> DataFrame:
    """(target, item, span_1, span_2, ...): mean weekly counts before each target week, for all items seen before it."""
    numbers = F.create_map(*[x for i, w in enumerate(weeks) for x in (F.lit(w), F.lit(i))])
    seen = counts.withColumn("number", numbers[F.col("week")])
    seen = seen.withColumn("target", F.explode(F.array(*[F.lit(t) for t in targets]))).where(F.col("number") < F.col("target"))

    def mean(span: int) -> Column:
        recent = F.when(F.col("number") >= F.col("target") - span, F.col("n")).otherwise(0)
        return (F.sum(recent) / F.least(F.lit(span), F.first("target"))).alias(f"span_{span}")

    return seen.groupBy("target", "item").agg(*[mean(s) for s in SPANS])


def item_demand_forecast_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the newest, unfinished week and, as a test, the ``TEST_WEEKS`` before it.

    A forecast is the mean of the latest weeks before. How many weeks serves best is
    learnt for each forecast week from the forecasts of the weeks before it.
    Writes ``forecasts``, and ``errors``: the sum of absolute errors of each
    finished week, beside that of repeating the preceding week.
    """
    out_dir = out_dir or work_dir(spark, "demand_forecast")
    checkpoint_dir(spark)
    counts = weekly_item_counts(dedup_lines(basket_lines(spark, source_dir), ["written_at", "line"])).checkpoint(eager=True)
    weeks = [r.week for r in counts.select("week").distinct().orderBy("week").collect()] or [NO_WEEK]  # one row per week
    first = max(len(weeks) - 1 - TEST_WEEKS, 0)
    tried = range(max(first - TEST_WEEKS, 1), len(weeks)) or range(1)  # some weeks more, to learn from; the first has none before it
    means = _past_means(counts, weeks, tried)
    names = F.create_map(*[x for i, w in enumerate(weeks) for x in (F.lit(i), F.lit(w))])
    actual = counts.withColumnRenamed("n", "sold")
    past = means.withColumn("week", names[F.col("target")]).join(actual, ["week", "item"], "left").na.fill(0, ["sold"]).checkpoint(eager=True)

    errors = past.groupBy("target").agg(*[F.sum(F.abs(F.col(f"span_{s}") - F.col("sold"))).alias(f"span_{s}") for s in SPANS]).collect()
    forecast = F.col(f"span_{SPANS[2]}")
    for target in tried:
        known = [e for e in errors if target - TEST_WEEKS <= e.target < target]
        if known:
            best = min(SPANS, key=lambda s: sum(e[f"span_{s}"] for e in known))
            forecast = F.when(F.col("target") == target, F.col(f"span_{best}")).otherwise(forecast)
    finished = F.col("target") < len(weeks) - 1
    result = past.where(F.col("target") >= first).select(
        "week", "item", F.when(finished, F.col("sold")).alias("n"), forecast.alias("forecast"), F.col("span_1").alias("preceding")
    )
    result.write.mode("overwrite").parquet(join_path(out_dir, "forecasts"))
    result = spark.read.schema(result.schema).parquet(join_path(out_dir, "forecasts"))
    report = result.where("n is not null").groupBy("week").agg(
        F.sum(F.abs(F.col("forecast") - F.col("n"))).alias("error"), F.sum(F.abs(F.col("preceding") - F.col("n"))).alias("error_of_preceding_week")
    )
    files.write_csv(report.orderBy("week"), join_path(out_dir, "errors"), header=True, single_part=True)
    return result.select("week", "item", "n", "forecast")
