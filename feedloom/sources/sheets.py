"""Exported spreadsheet grids to records.

A grid row holds a worksheet's cells by position; row 1 is the header row.
Header rows are joined to data rows on (key, gid): one header row per
worksheet, so that side is small and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SHEET_KEYS = ["key", "gid"]


def grid_headers(grid: DataFrame) -> DataFrame:
    return grid.where(F.col("row_no") == 1).select(*SHEET_KEYS, F.col("cells").alias("header"))


def with_headers(grid: DataFrame) -> DataFrame:
    """Data rows (row_no above 1) with their worksheet's header; sheets without row 1 drop out."""
    data = grid.where(F.col("row_no") > 1)
    return data.join(grid_headers(grid), SHEET_KEYS, "inner")


def padded_cells(missing: Column) -> Column:
    """Cells padded (or cut) to the header width, missing cells given ``missing``."""
    return F.transform(F.col("header"),
                       lambda _h, i: F.coalesce(F.try_element_at(F.col("cells"), i + 1), missing))


def grid_records(grid: DataFrame) -> DataFrame:
    """One record per data row mapping each header, by position, to its cell ('' if missing).

    A header repeated in one worksheet maps to its first column's cell, and
    an empty (NULL) header cell maps nothing, since map keys are unique and
    never NULL.
    """
    rows = with_headers(grid)
    pairs = F.arrays_zip(F.col("header").alias("k"), padded_cells(F.lit("")).alias("v"))
    first = F.filter(pairs, lambda p, i: p["k"].isNotNull()
                     & (F.array_position(F.col("header"), p["k"]) == i + 1))
    return rows.select(*SHEET_KEYS, "title", "row_no", F.map_from_entries(first).alias("record"))
