"""Exact ranking without a single-partition window.

``RANK() OVER (ORDER BY x)`` with no partition clause makes Spark move every
row into one task. These operators compute the same numbers distributed:

1. Collapse rows to their distinct sort keys with a weight (row count), a
   partial-then-final aggregation, so a hot value costs one row.
2. Sort the keys with a range-partitioned ``orderBy`` and tag each with
   ``monotonically_increasing_id`` (partition index in the high bits, position
   within the partition in the low bits). The sorted keys are checkpointed
   into the shared checkpoint folder so every later branch sees one fixed
   layout, and a lost executor cannot reshuffle it.
3. Sum the weights per partition (one row per partition, a table whose size
   is bounded by the partition count, so broadcasting it is safe) and turn the
   sums into offsets.
4. rank = 1 + partition offset + weights of earlier keys in the partition.
5. Join the ranks back to the rows by null-safe key equality; the planner
   (with adaptive execution) chooses broadcast or shuffle from measured sizes.

Ranks follow SQL ``RANK``: ties share a rank and the next rank skips. Nulls
go where the ``nulls_first`` flag says; NaN sorts above every number and NaNs
tie, as in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir

_POSITION_BITS = 33


@dataclass(frozen=True)
class SortKey:
    """One sort key of a ranking: column name, direction and null placement."""

    column: str
    ascending: bool = True
    nulls_first: bool | None = None

    def expr(self, name: str | None = None) -> Column:
        c = F.col(name or self.column)
        nulls_first = self.ascending if self.nulls_first is None else self.nulls_first
        if self.ascending:
            return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def _null_safe_join_condition(left: DataFrame, right: DataFrame, left_cols: Sequence[str], right_cols: Sequence[str]) -> Column:
    cond = None
    for lc, rc in zip(left_cols, right_cols):
        part = left[lc].eqNullSafe(right[rc])
        cond = part if cond is None else cond & part
    return cond


def rank_keys(
    keys: DataFrame,
    order: Sequence[SortKey],
    by: Sequence[str] = (),
    weight: str | None = None,
    name: str = "rank",
) -> DataFrame:
    """Rank a table of distinct keys.

    ``keys`` holds distinct combinations of ``by`` and the order columns, and
    optionally a ``weight`` column (how many rows each key stands for; 1 when
    omitted). Adds ``name`` (BIGINT): 1 + the total weight of keys in the same
    ``by`` group that sort strictly before it.
    """
    spark = keys.sparkSession
    checkpoint_dir(spark)
    w = F.col(weight) if weight else F.lit(1).cast("long")
    sort_exprs = [F.col(b).asc_nulls_first() for b in by] + [k.expr() for k in order]
    ordered = (
        keys.withColumn("_w", w.cast("long"))
        .orderBy(*sort_exprs)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_p", F.shiftright(F.col("_rid"), _POSITION_BITS))
        .checkpoint(eager=True)
    )
    part_totals = ordered.groupBy("_p").agg(F.sum("_w").alias("_pw"))
    offsets = part_totals.select(
        "_p",
        (F.sum("_pw").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_pw")).alias(
            "_off"
        ),
    )
    if weight is None:
        # Unit weights: the keys before this one in its partition are exactly
        # its position there, the low bits of its id; no window is needed.
        earlier_in_part = F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    else:
        earlier_in_part = F.coalesce(
            F.sum("_w").over(Window.partitionBy("_p").orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )
    # One offset per partition of the sorted keys: broadcasting it is bounded
    # by the partition count, not by the data.
    ranked = (
        ordered.withColumn("_before", earlier_in_part)
        .join(F.broadcast(offsets), "_p")
        .withColumn("_before", F.col("_before") + F.col("_off"))
    )
    if by:
        starts = ranked.groupBy(*by).agg(F.min("_before").alias("_start"))
        renamed = starts.select(*[F.col(b).alias(f"_g{i}") for i, b in enumerate(by)], "_start")
        cond = _null_safe_join_condition(ranked, renamed, list(by), [f"_g{i}" for i in range(len(by))])
        ranked = ranked.join(renamed, cond).withColumn("_before", F.col("_before") - F.col("_start"))
    helpers = ["_w", "_rid", "_p", "_off", "_before", "_start", *[f"_g{i}" for i in range(len(by))]]
    return ranked.withColumn(name, (F.col("_before") + 1).cast("long")).drop(*helpers)


def rank_table(
    df: DataFrame,
    order: Sequence[SortKey],
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """The distinct ``by`` + order keys of ``df`` with their SQL ``RANK()``."""
    key_cols = list(by) + [k.column for k in order]
    keys = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
    return rank_keys(keys, order, by=by, weight="_n", name=name).select(*key_cols, name)


def attach_ranks(df: DataFrame, tables: Sequence[DataFrame], how: str = "inner") -> DataFrame:
    """Join rank tables (from ``rank_table``) back to the rows of ``df`` by
    null-safe equality of their key columns."""
    out = df
    for t_i, table in enumerate(tables):
        rank_col = table.columns[-1]
        key_cols = table.columns[:-1]
        aliases = [f"_k{t_i}_{i}" for i in range(len(key_cols))]
        right = table.select(*[F.col(c).alias(a) for c, a in zip(key_cols, aliases)], rank_col)
        cond = _null_safe_join_condition(out, right, key_cols, aliases)
        out = out.join(right, cond, how).drop(*aliases)
    return out


def rank_rows(
    df: DataFrame,
    order: Sequence[SortKey],
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add SQL ``RANK()`` over ``order`` within ``by`` groups to every row.

    Equal to ``rank().over(Window.partitionBy(by).orderBy(order))`` but never
    gathers a group, or the whole table, into one task.
    """
    return attach_ranks(df, [rank_table(df, order, by=by, name=name)])


def weighted_rank_score(
    df: DataFrame,
    criteria: Sequence[tuple[SortKey, float, str]],
    score: str = "weighted_result",
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank rows under several criteria and add the weighted sum of the ranks.

    ``criteria`` holds (sort key, weight, rank column name). Each rank is a
    full-table (or per-group) SQL ``RANK`` computed from the base rows; the
    score is ``sum(weight * rank)`` as a double.
    """
    tables = [rank_table(df, [key], by=by, name=rank_name) for key, _, rank_name in criteria]
    out = attach_ranks(df, tables)
    total = None
    for _, weight, rank_name in criteria:
        term = F.col(rank_name).cast("double") * F.lit(float(weight))
        total = term if total is None else total + term
    return out.withColumn(score, total)


def best_by_weighted_rank(
    df: DataFrame,
    criteria: Sequence[tuple[SortKey, float, str]],
    score: str = "weighted_result",
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``df`` whose weighted rank score is the maximum (per ``by``
    group), all ties kept, with their ranks and score.

    The score depends only on the values of the criteria columns, so the rows
    are first collapsed to their distinct value combinations with row counts
    (a partial-then-final aggregation, checkpointed). The rank tables, the
    scores and the maxima are computed on that table, and the rows are read
    once more only to pick the winning combinations.
    """
    cols = list(by) + [key.column for key, _, _ in criteria]
    combos = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    checkpoint_dir(df.sparkSession)
    combos = combos.checkpoint(eager=True)
    tables = []
    for key, _, rank_name in criteria:
        per_value = combos.groupBy(*by, key.column).agg(F.sum("_n").alias("_n"))
        ranked = rank_keys(per_value, [key], by=by, weight="_n", name=rank_name)
        tables.append(ranked.select(*by, key.column, rank_name))
    scored = attach_ranks(combos, tables)
    total = None
    for _, weight, rank_name in criteria:
        term = F.col(rank_name).cast("double") * F.lit(float(weight))
        total = term if total is None else total + term
    winners = rows_at_max(scored.withColumn(score, total), score, by=by).drop("_n")
    aliases = [f"_w{i}" for i in range(len(cols))]
    right = winners.select(*[F.col(c).alias(a) for c, a in zip(cols, aliases)], *[n for _, _, n in criteria], score)
    cond = _null_safe_join_condition(df, right, cols, aliases)
    return df.join(right, cond).drop(*aliases)


def rows_at_max(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` equals the maximum (of their ``by`` group), all
    ties kept. The maxima are an aggregate joined back, never a window that
    would gather a group into one task."""
    if not by:
        best = df.agg(F.max(column).alias("_max"))
        # One row: broadcasting it is bounded by construction.
        return df.join(F.broadcast(best), df[column] == best["_max"]).drop("_max")
    best = df.groupBy(*by).agg(F.max(column).alias("_max"))
    renamed = best.select(*[F.col(b).alias(f"_g{i}") for i, b in enumerate(by)], "_max")
    cond = _null_safe_join_condition(df, renamed, list(by), [f"_g{i}" for i in range(len(by))]) & (df[column] == renamed["_max"])
    return df.join(renamed, cond).drop("_max", *[f"_g{i}" for i in range(len(by))])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k
    merged once (TakeOrderedAndProject), never a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k in ``order``.

    The ``row_number() <= k`` filter lets Spark insert a group limit before the
    shuffle, so at most k rows per group leave each map task, however hot a
    group is.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
