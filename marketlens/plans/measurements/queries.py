"""Queries over labelled measurement CSV lines (``measurement_lines``).

Each file_name is one CSV file whose lines are rows; records are
``sepal_length,sepal_width,petal_length,petal_width,class``. Parsing follows
``marketlens.operators.csv_lines`` with a header line per file by default.
The classifier is an elastic-net multinomial logistic regression on the four
measurements (``marketlens.operators.classifier``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from marketlens.operators.csv_lines import classify_lines, header_matches
from marketlens.session import join_path
from marketlens.sources.schemas import MEASUREMENT_FEATURES
from marketlens.sources.tables import measurement_lines

FEATURES = MEASUREMENT_FEATURES
HEADER_TEXT = ",".join(FEATURES + ["class"])
PARSED_COLUMNS = ["line_id", "file_name", "line_no", *FEATURES, "class"]


def classified(spark: SparkSession, source_dir: str, header: bool = True) -> DataFrame:
    """Every measurement line with its parse status, reason and typed fields."""
    return classify_lines(measurement_lines(spark, source_dir), FEATURES, ["class"], header=header)


def parsed_records(lines: DataFrame) -> DataFrame:
    """Kept records of classified lines."""
    return lines.where(F.col("status") == F.lit("kept")).select(*PARSED_COLUMNS)


def complete_records(parsed: DataFrame) -> DataFrame:
    """Records with every measurement and a class, as the classifier uses."""
    cond = F.col("class").isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return parsed.where(cond)


def parse_measurements(spark: SparkSession, source_dir: str, header: bool = True) -> DataFrame:
    """Typed measurement rows; malformed records dropped the same way under
    any projection."""
    return parsed_records(classified(spark, source_dir, header))


def malformed_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine: the records parsing rejects, with the reason."""
    lines = classified(spark, source_dir)
    return lines.where(F.col("status") == F.lit("malformed")).select("line_id", "file_name", "line_no", "line", "reason")


def measurement_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per CSV file: lines, blank lines, whether the dropped first line is
    the column names, kept, malformed and null-bearing records."""
    lines = classified(spark, source_dir)
    kept = F.col("status") == F.lit("kept")
    has_null = F.col("class").isNull()
    for f in FEATURES:
        has_null = has_null | F.col(f).isNull()
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((F.col("status") == F.lit("blank")).cast("long")).alias("n_blank"),
        F.coalesce(F.max(F.when(F.col("is_header"), header_matches(F.col("line"), HEADER_TEXT))), F.lit(False)).alias(
            "header_is_names"
        ),
        F.sum(kept.cast("long")).alias("n_kept"),
        F.sum((F.col("status") == F.lit("malformed")).cast("long")).alias("n_malformed"),
        F.sum((kept & has_null).cast("long")).alias("n_with_null"),
    )


def class_feature_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per class and measurement: count, mean, sample stddev, min and max."""
    rows = parse_measurements(spark, source_dir).where(F.col("class").isNotNull())
    long_form = rows.select(
        "class",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])).alias("_m"),
    ).select("class", "_m.feature", "_m.value")
    return long_form.groupBy("class", "feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def duplicate_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records occurring in two or more rows (nulls equal to nulls)."""
    rows = parse_measurements(spark, source_dir)
    return (
        rows.groupBy(*FEATURES, "class")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line_id"))
        .where(F.col("n") >= 2)
    )


@dataclass
class FittedClassifier:
    """A fitted classifier with what is needed to apply and explain it."""

    model: PipelineModel
    names: list[str]
    labelled: DataFrame  # complete records with label and split

    @property
    def test_rows(self) -> DataFrame:
        return self.labelled.where(F.col("split") == F.lit("test"))


TEST_ROW_COLUMNS = ["line_id", *FEATURES, "class", "label", "probability", "prediction", "predicted_class"]


COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("label", T.DoubleType()),
        T.StructField("class", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
    ]
    + [T.StructField(f"coef_{f}", T.DoubleType()) for f in FEATURES]
)
