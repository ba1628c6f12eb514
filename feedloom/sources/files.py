"""Landed files: CSV drops and JSON record batches, read as DataFrames.

These readers produce the landed tables the feed jobs start from. All of
them are one Spark scan over a folder (recursively, filtered by a file-name
pattern), so a day of drops or a whole history is read in parallel and the
file each row came from is kept from the scan's metadata column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from ..functions.convert import export_stamp_from_file_name
from ..functions.nulls import null_if_missing
from ..operators.names import col


MALFORMED = "__malformed"


def _csv_by_header(spark: SparkSession, path: str, pattern: str) -> list[DataFrame]:
    """The CSV files under ``path``, one DataFrame for each distinct header line.

    Spark applies one header to all files of a scan, so files are grouped by
    their first line before they are read. Rows with more or fewer cells than
    their header keep their text in ``MALFORMED``.
    """
    found = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    first = (found.text(path).where(F.col("_metadata.file_block_start") == 0)
                  .select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("at"))
                  .groupBy("path").agg(F.min_by("value", "at").alias("header")))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("header")
    csv = {"header": True, "escape": '"', "multiLine": True, "columnNameOfCorruptRecord": MALFORMED}
    parts = []
    for group in groups.collect():
        cells = spark.read.options(**csv).csv(group["paths"]).schema
        schema = StructType([*cells, StructField(MALFORMED, StringType())])
        parts.append(spark.read.options(**csv).schema(schema).csv(group["paths"]))
    return parts


def read_csv_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Every CSV file under ``path`` matching ``pattern``, headers on, all values text.

    Quoted cells may span lines. Empty cells and NA tokens are NULL. Adds
    ``file_name`` and ``file_path`` from the scan; empty files add no rows.
    Files may order their columns differently or lack some: columns are
    matched by name, and absent ones are NULL.
    """
    parts = [df.select(*[null_if_missing(col(c)).alias(c) for c in df.columns if c != MALFORMED],
                       F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("file_path"))
             for df in _csv_by_header(spark, path, pattern)]
    if not parts:
        return spark.createDataFrame([], "file_name string, file_path string")
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)


def read_export_rows(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """CSV drops as landed export rows: file name, landing time, row number and header-to-cell map.

    This is the shape that the call and ad jobs start from. ``malformed`` marks
    rows whose cells do not fit their file's header, as in a truncated file.
    """
    parts = []
    for df in _csv_by_header(spark, path, pattern):
        names = [c for c in df.columns if c != MALFORMED]
        record = F.map_from_arrays(F.array(*[F.lit(c) for c in names]), F.array(*[col(c) for c in names]))
        # Spark notices malformed rows only where a query reads all cells, so the flag refers to them.
        malformed = F.col(MALFORMED).isNotNull() & (F.size(record) >= 0)
        parts.append(df.select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("file_path"),
                               F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_ts"),
                               record.alias("record"), malformed.alias("malformed"),
                               F.monotonically_increasing_id().alias("__at")))
    if not parts:
        return spark.createDataFrame([], "file_name string, landed_ts timestamp_ntz, row_no int, "
                                         "record map<string,string>, malformed boolean")
    # A multi-line CSV file is read by one task, so a file's rows are a group that a task holds anyway.
    row_no = F.row_number().over(Window.partitionBy("file_path").orderBy("__at"))
    return reduce(DataFrame.unionByName, parts).select("file_name", "landed_ts", row_no.alias("row_no"), "record", "malformed")


def export_file_status(rows: DataFrame) -> DataFrame:
    """Per export file: its rows, how many are malformed, and 'loaded' or 'malformed'."""
    return (rows.groupBy("file_name").agg(F.count("*").alias("n_rows"), F.count_if("malformed").alias("n_malformed"))
                .withColumn("status", F.when(F.col("n_malformed") > 0, "malformed").otherwise("loaded")))


def read_call_drop(spark: SparkSession, path: str) -> DataFrame:
    """A call export drop: CSV rows labelled with the export time in their file name."""
    df = read_csv_files(spark, path, "*.csv")
    return df.withColumn("export_stamp", export_stamp_from_file_name(F.col("file_name")))


def _json_batches(spark: SparkSession, path: str, schema: str, pattern: str, strip: str) -> DataFrame:
    text = (spark.read.option("wholetext", True).option("recursiveFileLookup", True)
            .option("pathGlobFilter", pattern).text(path)
            .select(F.col("_metadata.file_path").alias("landed_path"), F.col("value")))
    cleaned = F.translate(F.col("value"), strip, "") if strip else F.col("value")
    return text.select("landed_path", F.from_json(cleaned, f"array<struct<{schema}>>").alias("records"),
                       F.try_parse_json(cleaned).isNotNull().alias("valid"))


def read_json_batches(spark: SparkSession, path: str, schema: str, pattern: str = "*.json",
                      strip: str = ";") -> DataFrame:
    """Landed JSON batch files (each one array of records) to one row per record.

    Every ``strip`` character is deleted from the file text before parsing,
    as the landing rule requires; records follow the declared ``schema``.
    Adds ``landed_path`` and ``line_no``, the record's 0-based position in
    its file. A file that is not valid JSON gives no records; it is reported
    by :func:`json_batch_status`.
    """
    parsed = _json_batches(spark, path, schema, pattern, strip).where("valid")
    return parsed.select("landed_path", F.posexplode("records").alias("line_no", "r")).select(
        "landed_path", F.col("line_no").cast("int").alias("line_no"), "r.*")


def json_batch_status(spark: SparkSession, path: str, schema: str, pattern: str = "*.json",
                      strip: str = ";") -> DataFrame:
    """Per JSON batch file: 'loaded' or 'corrupt', and its number of records."""
    batches = _json_batches(spark, path, schema, pattern, strip)
    return batches.select("landed_path", F.when(F.col("valid"), "loaded").otherwise("corrupt").alias("status"),
                          F.when(F.col("valid"), F.coalesce(F.size("records"), F.lit(0))).otherwise(0).alias("n_records"))


def run_stamp_from_path(path_col: str = "landed_path") -> F.Column:
    """The ``yyyy-MM-dd-HH-mm-ss`` stamp folder of a landed path as a zoneless time."""
    stamp = F.regexp_extract(F.col(path_col), r"/([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})/", 1)
    return F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd-HH-mm-ss")).cast("timestamp_ntz")


def on_run_date(df: DataFrame, run_date: str, path_col: str = "landed_path") -> DataFrame:
    """Rows of files whose path holds ``run_date``; the filter reaches partition pruning
    when the date is a partition column and stays a cheap string test otherwise."""
    return df.where(F.col(path_col).contains(f"/{run_date}-") | F.col(path_col).contains(f"={run_date}/"))


def entity_route(path_col: str = "landed_path") -> F.Column:
    """Which job a landed CRM file feeds: contacts go wide, countries to code rows, others flat."""
    base = F.substring_index(F.substring_index(F.col(path_col), "/", -1), "-", 1)
    return (F.when(base == "contacts", "wide").when(base == "countries", "dictionary").otherwise("flat"))
