"""Raw call-centre CSV files to header-to-cell rows.

Each file arrives whole in one value and orders its columns as it likes.
Spark's CSV reader can't read quoted line breaks from a column, so a small
function splits a file into cells; all rules about files and rows are
DataFrame expressions. A broken file is rejected whole and reported, and the
others land.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..functions.names import staged_name_basic_col
from ..functions.nulls import null_if_missing
from ..operators.loads import ORDER
from ..sources.tables import read_table
from .calls import call_value

# Columns of the table of calls from raw files, and their types.
FILE_CALL_COLUMNS = [
    ("Call_Id", "string"), ("Project", "string"), ("Member", "string"), ("Flow_Start_Time", "timestamp_ntz"),
    ("Interaction_Type", "string"), ("Remote_Party", "string"), ("Talk_Time", "bigint"), ("Email_Subject", "string"),
    ("Connection_Duration_Seconds", "decimal(10,3)"), ("Disposition", "string"), ("firstName__Lead", "string"),
    ("lastName__Lead", "string"),
]

# A cell and what ends it: the quoted part, its closing quote, the plain text, then a comma, a line end or the file's end.
CELL = re.compile(r'(?:"((?:[^"]++|"")*+)("?))?([^,\n]*?)(,|\r?\n|\Z)')


def split_cells(content: str) -> list[list[str]] | None:
    """The lines of a CSV text as cells, without blank lines; None if it ends inside a quoted cell."""
    lines, cells, at = [], [], 0
    content = content.removeprefix("\ufeff")
    while at < len(content) or cells:
        found = CELL.match(content, at)
        quoted, closing, plain, end = found.groups()
        if quoted is not None and not closing:
            return None
        cells.append((quoted or "").replace('""', '"') + plain)
        at = found.end()
        if end != ",":
            if len(cells) > 1 or cells[0] or quoted is not None:
                lines.append(cells)
            cells = []
    return lines


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def _lines(contents: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in contents:
        yield batch.map(split_cells, na_action="ignore")


def parsed_call_files(files: DataFrame) -> DataFrame:
    """Each file's header, lines and status: landed, empty, skipped or rejected, with the reason."""
    is_csv = F.col("file_name").endswith(".csv")
    parsed = files.select("file_name", "landed_ts", is_csv.alias("is_csv"), F.when(is_csv, F.coalesce("content", F.lit(""))).alias("content"))
    parsed = parsed.withColumn("lines", _lines("content")).withColumn("header", F.get("lines", F.lit(0)))
    reason = (F.when(~F.col("is_csv"), "not a .csv file")
               .when(F.col("lines").isNull(), "ends inside a quoted cell")
               .when(F.size(F.array_distinct("header")) < F.size("header"), "repeats a header")
               .when(F.exists("lines", lambda cells: F.size(cells) > F.size("header")), "a row has more cells than headers"))
    status = (F.when(~F.col("is_csv"), "skipped").when(F.col("reason").isNotNull(), "rejected")
               .when(F.size("lines") <= 1, "empty").otherwise("landed"))
    return parsed.withColumn("reason", reason).withColumn("status", status)


def landed_file_rows(files: DataFrame) -> DataFrame:
    """One row per data row of every good file: its number from 1 and its cells by header."""
    return rows_of_parsed(parsed_call_files(files))


def rows_of_parsed(files: DataFrame) -> DataFrame:
    good = files.where(F.col("status") == "landed")
    rows = good.select("file_name", "landed_ts", "header", F.posexplode("lines").alias("row_no", "cells")).where("row_no > 0")
    cells = F.transform("header", lambda _, i: F.get("cells", i))
    return rows.select("file_name", "landed_ts", "row_no", F.map_from_arrays("header", cells).alias("record"))


def call_batch(rows: DataFrame) -> DataFrame:
    """Rows of raw files as typed calls to upsert by Call_Id; rows without one are left out.

    Of a call's rows the one that landed last is the newest, then that of the
    greatest file name and row. Headers that the table lacks are ignored.
    """
    cells = F.transform(F.map_entries("record"), lambda e: F.struct(staged_name_basic_col(e["key"]).alias("name"), e["value"]))
    staged = rows.withColumn("cells", cells)
    value = lambda name: null_if_missing(F.get(F.filter("cells", lambda c: c["name"] == name), F.lit(0))["value"])
    typed = staged.select(*[call_value(n, value(n)).cast(t).alias(n) for n, t in FILE_CALL_COLUMNS], "file_name",
                          F.struct("landed_ts", "file_name", "row_no").alias(ORDER))
    return typed.where("Call_Id IS NOT NULL")


def land_call_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of all raw call export files, whatever each file's column order."""
    return landed_file_rows(read_table(spark, base_dir, "call_files"))


def landed_call_file_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw call export file: landed, empty, skipped or rejected with its reason, and its data rows."""
    files = parsed_call_files(read_table(spark, base_dir, "call_files"))
    n_rows = F.when(F.col("status") == "landed", F.size("lines") - 1).otherwise(0)
    return files.select("file_name", "landed_ts", "status", "reason", n_rows.alias("n_rows"))


def land_new_files(files: DataFrame, out_path: str, landed: DataFrame | None = None) -> None:
    """Append the rows of files that ``landed``, usually ``out_path`` read back, does not hold yet."""
    if landed is not None:
        files = files.join(landed.select("file_name").distinct(), "file_name", "left_anti")
    landed_file_rows(files).write.mode("append").parquet(out_path)
