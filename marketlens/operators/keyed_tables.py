"""Keyed tables that runs and streams merge into, safe against crashes at any point.

A keyed table is a folder of immutable parts and a log. A merge writes its rows as a
new part and then one small record that names all current parts; until that record is
complete, readers see the table as it was. Nothing is overwritten or deleted.

Reading reduces the parts to one row per key: the latest, the earliest, or the sum of a
count. When parts add up, a merge also joins the newest ones into one part, and older
ones as long as they are no larger. So the number of parts stays below ``MOST_PARTS``,
and a row is rewritten a few times however many merges follow.

A run number makes sums repeatable: merging under the number of the last run again
replaces what that run had merged. One writer at a time: a second one fails on the record.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.baskets import earliest_per_key, latest_per_key
from marketlens.session import checkpoint_dir, folder_names, join_path, read_parquet

MOST_PARTS = 16
_LOG = "key array<string>, order string, keep string, parts array<struct<name:string,run:long,n:long>>"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _current(spark: SparkSession, path: str) -> tuple[int, Row | None]:
    """The number of the last record begun, and the last complete record."""
    names = sorted(folder_names(spark, join_path(path, "log")), reverse=True)
    for name in names:
        found = read_parquet(spark, join_path(path, "log", name), T.StructType.fromDDL(_LOG)).first()
        if found:
            return int(names[0]), found
    return int(names[0]) if names else 0, None


def _reduced(rows: DataFrame, key: list[str], order: str, keep: str) -> DataFrame:
    """One row per key, by a partial-then-final aggregation: copies of a hot key collapse before the shuffle."""
    if keep == "sum":
        return rows.groupBy(*key).agg(F.sum(order).cast("long").alias(order)).select(*rows.columns)
    return (latest_per_key if keep == "latest" else earliest_per_key)(rows, key, order, rows.columns)


def _rows(spark: SparkSession, path: str, record: Row, parts: list, columns: list[str] | None = None) -> DataFrame:
    rows = spark.read.parquet(*[join_path(path, "parts", p.name) for p in parts])
    if columns:
        rows = rows.select(*dict.fromkeys([*record.key, record.order, *columns]))
    return rows if len(parts) == 1 else _reduced(rows, record.key, record.order, record.keep)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, one row per key; empty before the first merge."""
    _, record = _current(spark, path)
    if record is None:
        return spark.createDataFrame([], schema)
    columns = [f.name for f in schema.fields]
    return _rows(spark, path, record, record.parts, columns).select(*columns)


def last_run(spark: SparkSession, path: str) -> int | None:
    """The greatest run number merged so far."""
    _, record = _current(spark, path)
    return max((p.run for p in record.parts if p.run is not None), default=None) if record else None


def _write_part(spark: SparkSession, path: str, rows: DataFrame, run: int | None) -> Row:
    name = uuid.uuid4().hex
    rows.write.parquet(join_path(path, "parts", name))
    return Row(name=name, run=run, n=spark.read.schema(rows.schema).parquet(join_path(path, "parts", name)).count())


def merge_keyed(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str | Sequence[str],
    order: str,
    keep: str = "latest",
    run: int | None = None,
) -> None:
    """Merge ``updates`` into the keyed table at ``path``.

    Of the stored row and the update rows of a key, the one with the greatest
    (``keep='latest'``) or smallest (``'earliest'``) ``order`` stays, so merging again
    changes nothing. With ``'sum'`` the column ``order`` is added up over all merges; give
    each merge the number of its run, in rising order.
    """
    if keep not in ("latest", "earliest", "sum"):
        raise ValueError("keep must be 'latest', 'earliest' or 'sum'")
    number, record = _current(spark, path)
    mine = Row(key=_keys(key), order=order, keep=keep, parts=[])
    if record and (record.key, record.order, record.keep) != (mine.key, order, keep):
        raise ValueError(f"the table at {path} has another key, order or rule")
    new = _write_part(spark, path, _reduced(updates, mine.key, order, keep), run)
    parts = [p for p in record.parts if run is None or p.run != run] if record else []
    if len(parts) + 1 >= MOST_PARTS:
        parts = _joined(spark, path, mine, parts)
    spark.createDataFrame([(mine.key, order, keep, [*parts, new])], _LOG).coalesce(1).write.parquet(join_path(path, "log", f"{number + 1:012d}"))


def _joined(spark: SparkSession, path: str, record: Row, parts: list) -> list:
    """The newest half of the parts as one, with older ones that are no larger than those after them."""
    first = len(parts) // 2
    while first and parts[first - 1].n <= sum(p.n for p in parts[first:]):
        first -= 1
    run = max((p.run for p in parts[first:] if p.run is not None), default=None)
    return [*parts[:first], _write_part(spark, path, _rows(spark, path, record, parts[first:]), run)]


def append_new_keys(spark: SparkSession, path: str, rows: DataFrame, key: str | Sequence[str], order: str) -> None:
    """Add the rows whose key the table does not hold yet; stored rows never change.

    Among new rows with one key, the one with the smallest ``order`` is added.
    """
    stored = read_keyed(spark, path, rows.schema).select(*_keys(key))
    merge_keyed(spark, path, rows.join(stored, _keys(key), "left_anti").select(*rows.columns), key, order, keep="earliest")


# --- claims by run ---------------------------------------------------------
# A claim table holds rows partitioned by the run (or streaming batch) that
# first added their key. A run replaces only its own partition, and computes
# what it claims against all other runs, so repeating a run rewrites
# identical data.

RUN = "run_id"


def _claims_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != RUN] + [T.StructField(RUN, T.LongType())])


def read_claims(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every claimed row with its ``run_id`` (empty when nothing is claimed)."""
    return read_parquet(spark, path, _claims_schema(schema))


def replace_run(df: DataFrame, path: str, run_id: int) -> None:
    """Write ``df`` as the partition of run ``run_id``, replacing it."""
    (
        df.withColumn(RUN, F.lit(run_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN)
        .parquet(path)
    )


def claim_new_keys(rows: DataFrame, path: str, key: str | Sequence[str], order: str, run_id: int) -> DataFrame:
    """Claim for run ``run_id`` the keys of ``rows`` that no other run
    claimed: the row with the smallest ``order`` per new key is written as the
    run's partition of the claim table (replacing it) and returned as read
    back from there. Only claims between the smallest and the largest new key are
    looked up, which skips most files where keys grow with time."""
    spark = rows.sparkSession
    columns = rows.columns
    checkpoint_dir(spark)
    fresh = earliest_per_key(rows, key, order, columns).checkpoint(eager=True)
    first = _keys(key)[0]
    least, most = fresh.agg(F.min(first), F.max(first)).first()
    others = read_claims(spark, path, rows.schema).where(F.col(RUN) != F.lit(run_id))
    if least is not None:
        others = others.where(F.col(first).between(F.lit(least), F.lit(most)))
    fresh = fresh.join(others.select(*_keys(key)), _keys(key), "left_anti")
    # Materialise before replacing a partition of the table it was read from.
    replace_run(fresh.checkpoint(eager=True), path, run_id)
    return read_claims(spark, path, rows.schema).where(F.col(RUN) == F.lit(run_id)).drop(RUN)


def run_ids(spark: SparkSession, path: str, schema: T.StructType) -> list[int]:
    """The runs present in a run-partitioned table (one value per run)."""
    return sorted(r[0] for r in read_claims(spark, path, schema).select(RUN).distinct().collect())
