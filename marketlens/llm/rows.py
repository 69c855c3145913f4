"""Whole rows packed beside working columns, and exact positions without one big task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def packed(df: DataFrame, **working: Column) -> DataFrame:
    """The row as one struct column ``row``, so that working columns can't clash
    with its names; their expressions may use the columns of ``df``."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[c.alias(name) for name, c in working.items()])


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The packed row's columns again, and the added ones, which replace columns of the same name."""
    own = [c for c in df.schema["row"].dataType.names if c not in added]
    return df.select(*[F.col("row").getField(c).alias(c) for c in own], *added)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    mixed = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(mixed)  # much faster


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_positions(df: DataFrame, blocks: DataFrame, group: list[str], block: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Number rows from 0 within their group, by block and then by ``order``.

    ``blocks`` holds one row for each group and block with its number of ``rows``,
    and any columns to add. Offsets are summed over blocks, so each task numbers
    the rows of single blocks and even a group with most rows is spread out.
    """
    before = Window.partitionBy(*group).orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("offset", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows")
    own = F.row_number().over(Window.partitionBy(*group, *block).orderBy(*order))
    return df.join(offsets, [*group, *block], "left").withColumn(name, F.col("offset") + own - 1).drop("offset")
