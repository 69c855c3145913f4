"""Basket operators: items, counts, catalogue, top-k and feed checks.

Every operator takes a DataFrame of basket lines (a ``line`` column plus any
feed columns) and returns a lazy DataFrame. Counting is partial-then-final
hash aggregation, so a hot item or store costs one row per map task, not one
task for the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.items import basket_items, comma_count, is_ascii, strip_trailing_commas, without_final_cr
from marketlens.functions.text import is_nfc, normal_item
from marketlens.operators.ranking import SortKey, rank_keys, top_k, top_k_per_group


def top_order() -> list[Column]:
    """Top-k order of an item frequency table: largest count, then item by
    code point."""
    return [F.col("n").desc(), F.col("item").asc()]


def split_items(lines: DataFrame, line: str = "line", items: str = "items") -> DataFrame:
    """Add the ordered item list of every line; one output row per input row."""
    return lines.withColumn(items, basket_items(line))


def explode_items(lines: DataFrame, keep: Sequence[str] = (), line: str = "line") -> DataFrame:
    """One row per item occurrence: ``keep`` columns, ``position`` (1-based
    INT) and ``item``. Lines with no items give no rows."""
    return lines.select(*keep, F.posexplode(basket_items(line)).alias("_pos", "item")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"), "item"
    )


def item_counts(lines: DataFrame, by: Sequence[str] = (), line: str = "line") -> DataFrame:
    """Occurrences of every item (per ``by`` group): columns ``by``, item, n."""
    return (
        lines.select(*by, F.explode(basket_items(line)).alias("item"))
        .groupBy(*by, "item")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def ranked_item_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Item counts with ``rank``: 1 + items before it by n descending, then
    item ascending (no ties). Ranked distributed, never in one task."""
    counts = item_counts(lines, line=line)
    return rank_keys(counts, [SortKey("n", ascending=False), SortKey("item", ascending=True)], name="rank")


def top_items(lines: DataFrame, k: int = 5, line: str = "line") -> DataFrame:
    """The k most frequent items (item, n), ties broken by item ascending."""
    return top_k(item_counts(lines, line=line), top_order(), k)


def top_items_per_group(lines: DataFrame, by: Sequence[str], k: int = 5, line: str = "line", rank: str = "rank") -> DataFrame:
    """The k most frequent items of every group, with ``rank`` 1..k (INT)."""
    counts = item_counts(lines, by=by, line=line)
    ranked = top_k_per_group(counts, by, top_order(), k, name=rank)
    return ranked.select(*by, F.col(rank).cast("int").alias(rank), "item", "n")


def catalog(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every distinct item once (column ``item``)."""
    return lines.select(F.explode(basket_items(line)).alias("item")).distinct()


def catalog_size(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: ``n_items``, the exact number of distinct items."""
    return catalog(lines, line=line).agg(F.count(F.lit(1)).alias("n_items"))


def size_distribution(lines: DataFrame, line: str = "line") -> DataFrame:
    """How many lines hold 0, 1, 2, ... items: basket_size, n_baskets."""
    return (
        lines.select(F.size(basket_items(line)).cast("long").alias("basket_size"))
        .groupBy("basket_size")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
    )


def item_support(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per item: n_baskets (lines containing it), n_occurrences and share
    (n_baskets over all lines). One aggregation: an occurrence counts towards
    n_baskets only at the item's first position in its sorted line."""
    total = lines.select(F.count(F.lit(1))).scalar()
    with_items = lines.select(F.array_sort(basket_items(line)).alias("_items"))
    occ = with_items.select("_items", F.posexplode("_items").alias("_pos", "item"))
    first = (~F.get("_items", F.col("_pos") - 1).eqNullSafe(F.col("item"))).cast("long")
    return (
        occ.groupBy("item")
        .agg(F.sum(first).alias("n_baskets"), F.count(F.lit(1)).alias("n_occurrences"))
        .withColumn("share", F.col("n_baskets").cast("double") / total.cast("double"))
    )


def _pick_per_key(df: DataFrame, key, order: str, columns, pick) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns or df.columns)
    rest = [c for c in cols if c not in keys and c != order]
    best = pick(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c == order:
            out.append(F.col("_best._o").alias(order))
        else:
            out.append(F.col(f"_best.{c}").alias(c))
    return picked.select(*out)


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value.

    A partial-then-final ``min`` over a struct led by ``order``, so repeated
    keys collapse in each map task before the shuffle. Rows tied on key and
    order must be identical for the choice not to matter.
    """
    return _pick_per_key(df, key, order, columns, F.min)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value (rows tied
    on key and order must be identical)."""
    return _pick_per_key(df, key, order, columns, F.max)


# Issues the line-quality report counts, in report order.
LINE_ISSUES = [
    "all_rows",
    "empty_line",
    "commas_only",
    "carriage_return",
    "trailing_comma",
    "empty_field",
    "padded_item",
    "not_nfc",
    "long_line",
]


def line_issue_flags(raw: str = "_raw", s: str = "_s", body: str = "_body", long_line_fields: int = 100) -> dict[str, Column]:
    """Boolean expressions for every issue except ``not_nfc``, over three
    columns: the raw line, ``s`` (the line without one final carriage
    return) and ``body`` (``s`` without its trailing commas). Only plain
    string tests, no regular expressions."""
    raw_c, s_c, body_c = F.col(raw), F.col(s), F.col(body)
    commas_only = (s_c != F.lit("")) & (body_c == F.lit(""))
    return {
        "all_rows": F.lit(True),
        "empty_line": s_c == F.lit(""),
        "commas_only": commas_only,
        "carriage_return": raw_c.endswith("\r"),
        "trailing_comma": s_c.endswith(",") & ~commas_only,
        "empty_field": (body_c != F.lit("")) & (body_c.startswith(",") | body_c.contains(",,")),
        "padded_item": s_c.startswith(" ") | s_c.endswith(" ") | s_c.contains(", ") | s_c.contains(" ,"),
        "long_line": comma_count(s_c) + 1 > F.lit(long_line_fields),
    }


def with_line_parts(lines: DataFrame, line: str = "line") -> DataFrame:
    """The raw line, ``s`` and ``body`` as computed once per row."""
    s = without_final_cr(line)
    return lines.select(F.col(line).alias("_raw"), s.alias("_s")).withColumn("_body", strip_trailing_commas("_s"))


def line_quality(lines: DataFrame, line: str = "line") -> DataFrame:
    """Rows showing each kind of malformed basket text (issue, n_rows).

    One aggregation pass counts the expression-based issues. ``not_nfc`` needs
    Unicode normalisation, which Spark lacks. A comma takes no part in
    canonical composition or reordering, so a line is NFC exactly when each
    of its comma-separated fields is. The NFC test therefore runs in Python
    once per distinct non-ASCII field (ASCII text is always NFC), a
    catalogue-sized set; rows are then flagged by a semi-join of their fields
    against the non-NFC ones.
    """
    flags = line_issue_flags()
    counted = with_line_parts(lines, line).agg(*[F.sum(cond.cast("long")).alias(name) for name, cond in flags.items()])
    non_ascii = lines.where(~is_ascii(line)).select(F.col(line).alias("_line"))
    fields = F.explode(F.split(F.col("_line"), ",", -1)).alias("_field")
    not_nfc_fields = (
        non_ascii.select(fields)
        .where(~is_ascii("_field"))
        .distinct()
        .where(~is_nfc(F.col("_field")))
    )
    occurrences = non_ascii.select(F.monotonically_increasing_id().alias("_rid"), fields)
    not_nfc_rows = (
        occurrences.join(not_nfc_fields, "_field", "left_semi")
        .agg(F.countDistinct("_rid"))
        .scalar()
    )
    wide = counted.withColumn("not_nfc", not_nfc_rows)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("issue"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias("n_rows")) for name in LINE_ISSUES])
    )
    return wide.select(stacked.alias("_r")).select("_r.issue", "_r.n_rows")


def spelling_variants(lines: DataFrame, line: str = "line") -> DataFrame:
    """Raw spellings of items whose normal form (NFC, edge white space
    removed, lower case) has at least two distinct spellings: normal_item,
    spelling, n. The normal form is computed once per distinct item."""
    counts = item_counts(lines, line=line)
    normalised = counts.withColumn("normal_item", normal_item(F.col("item"))).where(F.col("normal_item") != F.lit(""))
    variants = normalised.groupBy("normal_item").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") >= 2)
    return normalised.join(variants.select("normal_item"), "normal_item").select(
        "normal_item", F.col("item").alias("spelling"), "n"
    )
