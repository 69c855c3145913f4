"""Parse CSV files stored one line per row into typed records.

Input rows carry ``file_name``, ``line_no``, ``line`` (and an id). Every line
is classified once, with built-in expressions only:

* ``blank``: empty or only white space; skipped.
* ``header``: with a header, the first non-blank line of each file; dropped
  whatever it holds.
* ``kept``: exactly the expected number of fields, each numeric field empty
  or a decimal number (optional sign, digits, optional fraction and exponent,
  surrounding spaces ignored).
* ``malformed``: anything else, with reason ``field_count`` or ``bad_number``.

Fields split at every comma; a field wholly in double quotes loses them. The
classification of a line never depends on which columns a query selects, so
``count()`` and any projection see the same records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction and exponent,
# with surrounding spaces allowed.
DECIMAL_PATTERN = "^ *[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)? *\\z"
BLANK_PATTERN = "^\\s*\\z"


def unquote(field: Column) -> Column:
    """The field without surrounding double quotes, if it is wholly quoted."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)


def classify_lines(
    lines: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str],
    header: bool = True,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Add ``status`` (blank, header, kept, malformed), ``reason`` and the
    typed fields (numeric as DOUBLE, text as STRING) to every line.

    Typed fields are set on kept lines only. The header of a file is found
    with a per-file ``min(line_no)`` aggregate joined back, not a window, so
    no file is gathered into one task.
    """
    blank = F.col(line_col).rlike(BLANK_PATTERN)
    out = lines.withColumn("_blank", blank)
    if header:
        firsts = (
            out.where(~F.col("_blank"))
            .groupBy(F.col(file_col).alias("_f"))
            .agg(F.min(line_no_col).alias("_first"))
        )
        out = out.join(firsts, out[file_col] == firsts["_f"], "left").drop("_f")
        is_header = (~F.col("_blank")) & (F.col(line_no_col) == F.col("_first"))
    else:
        is_header = F.lit(False)
    fields = F.transform(F.split(F.col(line_col), ",", -1), unquote)
    names = list(numeric) + list(text)
    out = out.withColumn("_header", is_header).withColumn("_fields", fields)
    width_ok = F.size("_fields") == F.lit(len(names))
    numbers_ok = F.lit(True)
    for i in range(len(numeric)):
        f = F.get(F.col("_fields"), i)
        numbers_ok = numbers_ok & ((f == F.lit("")) | f.rlike(DECIMAL_PATTERN))
    status = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_header"), F.lit("header"))
        .when(width_ok & numbers_ok, F.lit("kept"))
        .otherwise(F.lit("malformed"))
    )
    reason = F.when(status != F.lit("malformed"), F.lit(None).cast("string")).when(~width_ok, F.lit("field_count")).otherwise(
        F.lit("bad_number")
    )
    out = out.withColumn("status", status).withColumn("reason", reason)
    kept = F.col("status") == F.lit("kept")
    typed = []
    for i, name in enumerate(numeric):
        f = F.get(F.col("_fields"), i)
        typed.append(F.when(kept & (f != F.lit("")), F.trim(f).cast("double")).alias(name))
    for j, name in enumerate(text):
        f = F.get(F.col("_fields"), len(numeric) + j)
        typed.append(F.when(kept & (f != F.lit("")), f).alias(name))
    return out.select(*lines.columns, "status", "reason", *typed, F.col("_header").alias("is_header"))


def header_matches(line: Column, expected: str) -> Column:
    """Whether a header line equals ``expected`` after removing surrounding
    white space."""
    return F.regexp_replace(line, "^\\s+|\\s+\\z", "") == F.lit(expected)
