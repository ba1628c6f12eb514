"""CSV export rows: call-centre and ad performance drops.

Each landed row carries its file name, landing time, 1-based row number and
a map from the raw CSV header to the raw cell text. Only files named
``*.csv`` (case matters) are exports; ``.txt`` and ``.csv.tmp`` files are
skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import staged_name_basic, staged_name_basic_col
from ..functions.nulls import null_if_missing


def csv_rows(df: DataFrame) -> DataFrame:
    """Rows of files whose name ends in ``.csv``."""
    return df.where(F.col("file_name").endswith(".csv"))


def raw_headers(df: DataFrame) -> DataFrame:
    """Distinct raw headers across the rows."""
    return df.select(F.explode(F.map_keys("record")).alias("raw_header")).distinct()


def header_names(df: DataFrame) -> list[str]:
    """The distinct raw headers, collected: a short list of column names."""
    return sorted(r["raw_header"] for r in raw_headers(df).collect())


def staged_columns(df: DataFrame, rule=staged_name_basic) -> dict[str, list[str]]:
    """Staged column name -> raw headers that stage to it, from the data's headers."""
    return by_staged_name(header_names(df), rule)


def by_staged_name(raws: list[str], rule=staged_name_basic) -> dict[str, list[str]]:
    """Staged column name -> those of the raw headers that stage to it."""
    out: dict[str, list[str]] = {}
    for raw in raws:
        out.setdefault(rule(raw), []).append(raw)
    return out


def raw_cell(record: Column, raws: list[str]) -> Column:
    """The text under the first of some raw headers that is present."""
    vals = [F.try_element_at(record, F.lit(r)) for r in raws]
    return vals[0] if len(vals) == 1 else F.coalesce(*vals)


def cell(record: Column, raws: list[str]) -> Column:
    """A staged cell: the first present raw header's text, NA tokens as NULL."""
    return null_if_missing(raw_cell(record, raws))


def file_headers(df: DataFrame, *by: str) -> DataFrame:
    """Per file, and per value of the columns ``by``: row count and header (sorted distinct keys of its records).

    Partial aggregation collects each task's distinct key lists before the
    shuffle, so a file that holds a third of all rows stays cheap.
    """
    return (df.groupBy(*by, "file_name")
              .agg(F.count("*").alias("n_rows"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.map_keys("record")))))
                    .alias("header")))


def union_by_first_file(files: DataFrame, header_col: str = "header") -> DataFrame:
    """Decide which files join a union by name: the first file by name fixes the columns.

    Adds ``status`` ('accepted' or 'rejected' when a header is outside the
    schema) and ``n_missing`` (schema columns the file lacks).
    """
    # The schema is one file header: a single aggregate row reaches the driver.
    first = files.agg(F.min_by(header_col, "file_name").alias("h")).first()["h"] or []
    schema = F.array(*[F.lit(h) for h in first]).cast("array<string>")
    outside = F.size(F.array_except(F.col(header_col), schema))
    return (files.withColumn("status", F.when(outside > 0, "rejected").otherwise("accepted"))
                 .withColumn("n_missing", F.size(F.array_except(schema, F.col(header_col))).cast("int")))


def staged_header(c: Column) -> Column:
    return F.array_sort(F.array_distinct(F.transform(c, staged_name_basic_col)))


def accepted_rows(rows: DataFrame, staged: bool = True) -> tuple[DataFrame, DataFrame]:
    """Rows of files accepted by :func:`union_by_first_file`, and the per-file status table."""
    files = file_headers(rows)
    if staged:
        files = files.withColumn("header", staged_header(F.col("header")))
    status = union_by_first_file(files)
    ok = status.where(F.col("status") == "accepted").select("file_name")
    return rows.join(ok, "file_name", "left_semi"), status
