"""Null handling for text exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that CSV exports use for a missing value; they read as NULL,
# as does an empty cell.
NA_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]


def null_if_missing(c: Column) -> Column:
    """NULL for an empty cell or an NA token, else the text unchanged."""
    return F.when((c == "") | c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def null_if_empty(c: Column) -> Column:
    """NULL for an empty cell, else the text unchanged."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def na_cell_sql(expr: str) -> str:
    """SQL (DuckDB dialect) for :func:`null_if_missing` over the text expression ``expr``."""
    tokens = ", ".join(f"'{t}'" for t in NA_TOKENS)
    return f"CASE WHEN ({expr}) = '' OR ({expr}) IN ({tokens}) THEN NULL ELSE ({expr}) END"
