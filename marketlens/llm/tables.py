"""Reading corpus tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import work_dir

#: Keys are marked by hash in so many bits, at most 64 to a row.
MARKS = 1 << 24


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work nor depend on executors that may be
    lost, and the planner knows the table's size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_keys(df: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that may have one of the ``keys``, and those that have none.

    ``keys`` has one column of the same type. No row of ``df`` is moved: a table of marks,
    bounded in size, goes to every task. The first part has all rows with a key and,
    by chance, a few others; rows with equal values stay together.
    """

    def mark(name: str) -> str:
        return f"pmod(xxhash64(`{name}`), {MARKS})"

    place, own = mark(column), mark(keys.columns[0])
    marks = keys.groupBy(F.expr(f"{own} div 64").alias("_word")).agg(F.expr(f"bit_or(shiftleft(1L, int({own} % 64)))").alias("_marks"))
    marked = F.expr(f"{place} div 64 = _word and getbit(_marks, int({place} % 64)) = 1")
    return df.join(F.broadcast(marks), marked, "left_semi"), df.join(F.broadcast(marks), marked, "left_anti")
