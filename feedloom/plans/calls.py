"""Call-centre feed: morning CSV exports to the published call table and call reports.

Exports land as rows keyed by file and row number with a raw header-to-text
map. Staging renames headers by the basic rule and reads empty cells and NA
tokens as NULL. Publishing keeps only the business day (the day before the
run) and types times, durations and the connection length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.convert import (DURATION_PATTERN, decimal_text, duration_seconds,
                                 export_stamp_from_file_name, parse_us_timestamp)
from ..functions.names import staged_name_basic_col
from ..functions.nulls import na_cell_sql, null_if_missing
from ..operators.latest import latest_per_key
from ..operators.publish import audit_columns
from ..operators.sinks import stored
from ..sources.exports import (accepted_rows, by_staged_name, cell, csv_rows, file_headers, raw_cell, raw_headers,
                               staged_columns, staged_header, union_by_first_file)
from ..sources.tables import read_table

DURATIONS = ["Agent_Ring_Duration", "Preview_Time", "Handle_Time", "Talk_Time", "Hold_Time",
             "Wrapup_Time", "Transfer_Talk_Time", "Email_Response_Time", "Email_Handle_Time"]

# Published call columns and their types, in table order.
CALL_COLUMNS = [
    ("Call_Id", "string"), ("Project", "string"), ("Member", "string"),
    ("Flow_Start_Time", "timestamp_ntz"), ("Interaction_Type", "string"), ("Remote_Party", "string"),
    ("Local_Party", "string"), ("Agent_Ring_Duration", "bigint"), ("Preview_Time", "bigint"),
    ("Handle_Time", "bigint"), ("Talk_Time", "bigint"), ("Hold_Time", "bigint"),
    ("Wrapup_Time", "bigint"), ("Transfer_Talk_Time", "bigint"), ("Email_Subject", "string"),
    ("Email_Response_Time", "bigint"), ("Email_Handle_Time", "bigint"),
    ("Disposition_Service", "string"), ("Connection_Duration_Seconds", "decimal(10,3)"),
    ("Abandoned_Dialer", "string"), ("Transfer_Mode", "string"), ("Transfer_Type", "string"),
    ("Transfer_Status", "string"), ("Ext_CRMID", "string"), ("CRMID", "string"),
    ("Disposition", "string"), ("Flow_Type", "string"), ("Urgent", "string"), ("Scheduled", "string"),
    ("Local_Hangup", "string"), ("System_Disposition", "string"),
    ("System_Disposition_Reason", "string"), ("firstName__Lead", "string"),
    ("lastName__Lead", "string"), ("email__Lead", "string"),
]


def call_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "call_rows")


def call_value(name: str, text: Column) -> Column:
    """A call's text under a staged name as its typed value; NULL if it doesn't read."""
    if name == "Flow_Start_Time":
        return parse_us_timestamp(text)
    if name in DURATIONS:
        return duration_seconds(text)
    if name == "Connection_Duration_Seconds":
        return decimal_text(text, 10, 3)
    return text


def business_day_text(run_date: str) -> Column:
    """The day before the run as ``MM/dd/yyyy``, the form the exports use."""
    return F.date_format(F.date_sub(F.to_date(F.lit(run_date)), 1), "MM/dd/yyyy")


def start_text(names: dict[str, list[str]]) -> Column:
    """The text of a call's start time, NULL if no file has that column."""
    return raw_cell(F.col("record"), names["Flow_Start_Time"]) if "Flow_Start_Time" in names else F.lit(None).cast("string")


def typed_calls(rows: DataFrame, names: dict[str, list[str]], *keep: str) -> DataFrame:
    """Staged calls with their published columns and types; ``names`` gives the raw headers of each staged column.

    Durations are converted by one ``transform``. Besides looking each of them up once, this keeps
    Spark from compiling all columns into one method, which would be too long for the JVM to optimise.
    """
    durations = [n for n in DURATIONS if n in names]
    seconds = F.transform(F.array(*[raw_cell(F.col("record"), names[n]) for n in durations]).cast("array<string>"),
                          duration_seconds)
    texts = {n: cell(F.col("record"), names[n]) if n in names else F.lit(None).cast("string") for n, _ in CALL_COLUMNS}
    typed = rows.select(*keep, seconds.alias("_seconds"), *[call_value(n, texts[n]).cast(t).alias(n)
                                                            for n, t in CALL_COLUMNS if n not in durations])
    return typed.select(*keep, *[F.get("_seconds", F.lit(durations.index(n))).alias(n) if n in durations else n
                                 for n, _ in CALL_COLUMNS])


def publish_calls_day(spark: SparkSession, base_dir: str, run_date: str = "2024-02-15",
                      run_ts: str | None = None) -> DataFrame:
    """Yesterday's calls from the morning's exports, typed, for the day's slice.

    The batch is the ``.csv`` files landed on ``run_date``. The first file by
    name fixes the staged column set and a file with any other header is
    rejected whole (see :func:`call_file_status`). Rows whose start time text
    begins with the business day are kept; repeats stay.
    """
    run_ts = run_ts or f"{run_date} 00:00:00"
    batch = csv_rows(call_rows(spark, base_dir)).where(F.to_date("landed_ts") == F.to_date(F.lit(run_date)))
    ok, _ = accepted_rows(batch)
    names = staged_columns(ok)
    day = ok.where(start_text(names).startswith(business_day_text(run_date)))
    return audit_columns(typed_calls(day, names), run_ts)


def calls_of_all_days(rows: DataFrame) -> DataFrame:
    """What :func:`publish_calls_day` gives for every day on which files landed, with that ``landed_date``.

    All days are read in one pass; each day's first file fixes that day's columns. The
    files' headers are stored first, so that Spark knows how few they are when it joins them with the calls.
    """
    rows = csv_rows(rows).withColumn("landed_date", F.to_date("landed_ts"))
    files = stored(file_headers(rows, "landed_date"), "call-headers")
    names = by_staged_name(sorted(r[0] for r in files.select(F.explode("header")).distinct().collect()))
    staged = files.select("landed_date", "file_name", staged_header(F.col("header")).alias("header"))
    columns = staged.groupBy("landed_date").agg(F.min_by("header", "file_name").alias("columns"))
    accepted = staged.join(columns, "landed_date").where(F.size(F.array_except("header", "columns")) == 0)
    yesterday = F.date_format(F.date_sub("landed_date", 1), "MM/dd/yyyy")
    days = (rows.where(start_text(names).startswith(yesterday))
                .join(accepted.select("landed_date", "file_name"), ["landed_date", "file_name"], "left_semi"))
    return audit_columns(typed_calls(days, names, "landed_date"), F.col("landed_date").cast("timestamp_ntz"))


def call_file_status(spark: SparkSession, base_dir: str, run_date: str = "2024-02-15") -> DataFrame:
    """Per batch file of ``run_date``: accepted or rejected (with the staged header), missing columns."""
    batch = csv_rows(call_rows(spark, base_dir)).where(F.to_date("landed_ts") == F.to_date(F.lit(run_date)))
    return accepted_rows(batch)[1].select("file_name", "n_rows", "status", "n_missing")


def union_call_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which call export files join a union by exact header name."""
    files = file_headers(csv_rows(call_rows(spark, base_dir)))
    return union_by_first_file(files).select("file_name", "n_rows", "status", "n_missing")


def sanitize_call_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw call header with its staged name and whether it collides."""
    h = raw_headers(call_rows(spark, base_dir)).withColumn("staged_name", staged_name_basic_col(F.col("raw_header")))
    counts = h.groupBy("staged_name").agg(F.count("*").alias("__n"))
    return h.join(counts, "staged_name").select("raw_header", "staged_name", (F.col("__n") > 1).alias("collides"))


def _staged_cells(rows: DataFrame) -> DataFrame:
    """One row per present cell: staged column name and value (NA tokens NULL)."""
    cells = rows.select(F.explode("record").alias("raw", "text"))
    return cells.select(staged_name_basic_col(F.col("raw")).alias("column_name"),
                        null_if_missing(F.col("text")).alias("value"))


BIGINT_PATTERN = r"^-?[0-9]+$"


def infer_types(rows: DataFrame) -> DataFrame:
    """Staging type per staged column: bigint, boolean or text.

    bigint when every row holds a 64-bit integer, boolean when every row
    holds true or false (any case), else text; a missing or NULL cell makes
    text. One aggregate per column over exploded cells, compared with the
    total row count.
    """
    total = rows.count()
    v = F.col("value")
    is_int = v.rlike(BIGINT_PATTERN) & v.try_cast("bigint").isNotNull()
    is_bool = F.lower(v).isin("true", "false")
    agg = (_staged_cells(rows).groupBy("column_name")
           .agg(F.count_if(is_int).alias("n_int"), F.count_if(is_bool).alias("n_bool")))
    return agg.select("column_name",
                      F.when(F.col("n_int") == total, "bigint")
                       .when(F.col("n_bool") == total, "boolean")
                       .otherwise("text").alias("inferred_type"))


def infer_call_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred staging type of every staged call column over all exports."""
    return infer_types(csv_rows(call_rows(spark, base_dir)))


def backfill_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """A separate history table from every call export, staged and typed by inference.

    No date stamp or filter: all ``.csv`` rows, the superset of staged
    columns, each cast to its inferred type (integers through a total cast).
    """
    rows = csv_rows(call_rows(spark, base_dir))
    types = {r["column_name"]: r["inferred_type"] for r in infer_types(rows).collect()}
    names = staged_columns(rows)
    cast = {"bigint": lambda c: c.try_cast("bigint"), "boolean": lambda c: F.lower(c) == "true",
            "text": lambda c: c}
    # Columns come grouped by type (integers, then text, then flags), by name within a group.
    group = {"bigint": 0, "text": 1, "boolean": 2}
    ordered = sorted(names, key=lambda n: (group[types.get(n, "text")], n))
    cols = [cast[types.get(n, "text")](cell(F.col("record"), names[n])).alias(n) for n in ordered]
    return rows.select("file_name", "row_no", *cols)


def conversion_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present call values that fail their type conversion, per converted column."""
    converted = ["Flow_Start_Time", *DURATIONS, "Connection_Duration_Seconds"]
    cells = _staged_cells(csv_rows(call_rows(spark, base_dir))).where(F.col("column_name").isin(converted))
    v = F.col("value")
    failed = (F.when(F.col("column_name") == "Flow_Start_Time", parse_us_timestamp(v).isNull())
               .when(F.col("column_name") == "Connection_Duration_Seconds", decimal_text(v).isNull())
               .otherwise(~v.rlike(DURATION_PATTERN)))
    return (cells.groupBy("column_name")
                 .agg(F.count(v).alias("present"), F.count_if(v.isNotNull() & failed).alias("rejects")))


def _text(raw: str) -> Column:
    return null_if_missing(F.try_element_at(F.col("record"), F.lit(raw)))


def unique_calls(spark: SparkSession, base_dir: str, fields: dict[str, str],
                 exact: dict[str, str] | None = None) -> DataFrame:
    """Each call once: of a Call Id's rows, the latest landed, then greatest file and row.

    ``fields`` maps output column names to the raw headers they read; only
    those cells (NA tokens as NULL) travel through the shuffle, never the
    whole record. ``exact`` does the same for cells copied as they are. Calls whose start time does not read are left out; the
    parsed time is ``call_time``.
    """
    rows = csv_rows(call_rows(spark, base_dir)).select(
        "landed_ts", "file_name", "row_no", _text("Call Id").alias("call_id"),
        _text("Flow Start Time").alias("__start"), *[_text(raw).alias(n) for n, raw in fields.items()],
        *[F.try_element_at("record", F.lit(raw)).alias(n) for n, raw in (exact or {}).items()])
    latest = latest_per_key(rows.where(F.col("call_id").isNotNull()), ["call_id"],
                            ["landed_ts", "file_name", "row_no"])
    return (latest.withColumn("call_time", parse_us_timestamp(F.col("__start")))
                  .where(F.col("call_time").isNotNull()).drop("__start"))


def agent_daily_call_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent and day: calls, talk and handle seconds, and sales."""
    calls = unique_calls(spark, base_dir, {"member": "Member", "talk": "Talk Time", "handle": "Handle Time",
                                           "disposition": "Disposition"})
    return (calls.groupBy("member", F.to_date("call_time").alias("call_date"))
                 .agg(F.count("*").alias("calls"),
                      F.coalesce(F.sum(duration_seconds(F.col("talk"))), F.lit(0)).alias("talk_seconds"),
                      F.coalesce(F.sum(duration_seconds(F.col("handle"))), F.lit(0)).alias("handle_seconds"),
                      F.count_if(F.col("disposition") == "Sale").alias("sales")))


def peak_concurrent_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most calls that each project held at one moment of each day, and when it first did.

    Every call adds one when it starts and takes it back when it ends, on each
    day that it touches. Changes at the same moment are summed before they are
    put in order.
    """
    calls = unique_calls(spark, base_dir, {"project": "Project", "held": "Connection Duration(Seconds)"})
    seconds = decimal_text(F.col("held"), 10, 3)
    zero = F.lit(0)
    calls = calls.withColumn("until", F.col("call_time") + F.make_dt_interval(zero, zero, zero, seconds.cast("decimal(18,6)")))
    last_moment = F.col("until") - F.expr("INTERVAL 0.000001 SECOND")
    days = calls.where(seconds > 0).select("project", "call_time", "until", F.explode(
        F.sequence(F.to_date("call_time"), F.to_date(last_moment))).alias("call_date"))
    begins = F.greatest("call_time", F.col("call_date").cast("timestamp_ntz"))
    changes = days.select("project", "call_date", F.inline(F.array(
        F.struct(begins.alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))))
    moments = (changes.where(F.to_date("at") == F.col("call_date"))
                      .groupBy("project", "call_date", "at").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("project", "call_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    held = moments.withColumn("calls", F.sum("change").over(so_far))
    return held.groupBy("project", "call_date").agg(
        F.max("calls").alias("peak"), F.min_by("at", F.struct(-F.col("calls"), "at")).alias("peak_at"))


def approx_distinct_callers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct remote parties and calls per project and day.

    The distinct count is exact: one aggregation by (project, day, remote
    party) followed by one by (project, day), both combining map-side, so
    no task ever holds a group's set of callers. A sketch (HyperLogLog)
    cannot keep its promised error on the many small groups, where a
    single register collision is already more than 5% of the count.
    """
    calls = unique_calls(spark, base_dir, {"project": "Project", "remote": "Remote Party"})
    day = calls.select("project", F.to_date("call_time").alias("call_date"), "remote")
    per_caller = day.groupBy("project", "call_date", "remote").agg(F.count("*").alias("__calls"))
    return (per_caller.groupBy("project", "call_date")
                      .agg(F.sum("__calls").alias("calls"),
                           F.count("remote").cast("double").alias("callers")))


def approx_talk_time_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of talk seconds per project."""
    calls = unique_calls(spark, base_dir, {"project": "Project", "talk_text": "Talk Time"})
    calls = calls.withColumn("talk", duration_seconds(F.col("talk_text")))
    q = F.percentile_approx("talk", [0.5, 0.9, 0.99], 10000)
    agg = (calls.where(F.col("talk").isNotNull())
                .groupBy("project")
                .agg(F.count("*").alias("n"), q.alias("q")))
    return agg.select("project", "n", *[F.col("q")[i].cast("double").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])])


def late_call_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing day: rows, rows kept by the business-day rule, late and unreadable rows."""
    rows = csv_rows(call_rows(spark, base_dir)).withColumn("landed_date", F.to_date("landed_ts"))
    text = F.try_element_at(F.col("record"), F.lit("Flow Start Time"))
    ts = parse_us_timestamp(text)
    prev = F.date_sub(F.col("landed_date"), 1)
    return (rows.groupBy("landed_date")
                .agg(F.count("*").alias("rows"),
                     F.count_if(F.coalesce(text.startswith(F.date_format(prev, "MM/dd/yyyy")), F.lit(False))).alias("kept"),
                     F.count_if(F.to_date(ts) < prev).alias("late"),
                     F.count_if(ts.isNull()).alias("unreadable")))


def duplicate_call_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls exported more than once across all export files; records are compared by a checksum of their cells.

    The checksum takes the record's place before rows are grouped: grouping
    sorts them, and whole records would fill a task's memory.
    """
    cid = F.try_element_at(F.col("record"), F.lit("Call Id"))
    checksum = F.unhex(F.sha2(F.to_json(F.sort_array(F.map_entries("record"))), 256))
    rows = (csv_rows(call_rows(spark, base_dir)).where(cid.isNotNull() & (cid != ""))
            .select(cid.alias("call_id"), "file_name", checksum.alias("checksum")))
    agg = (rows.groupBy("call_id")
               .agg(F.count("*").alias("rows"), F.countDistinct("file_name").alias("files"),
                    F.min("checksum").alias("__lo"), F.max("checksum").alias("__hi")))
    return (agg.where(F.col("rows") > 1)
               .select("call_id", "rows", "files", F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical")))


def ingest_call_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every ``.csv`` export labelled with the export time in the file name."""
    return export_rows(call_rows(spark, base_dir))


def export_rows(rows: DataFrame) -> DataFrame:
    return csv_rows(rows).select("file_name", "row_no",
                                 export_stamp_from_file_name(F.col("file_name")).alias("export_stamp"),
                                 "record")


def ingest_new_files(rows: DataFrame, out_path: str, seen: DataFrame | None = None) -> None:
    """Append the rows of files not yet ingested at ``out_path``, partitioned by export stamp.

    ``seen`` holds the rows (or just the file names) already written, usually
    ``out_path`` itself read back; files are taken whole, so a rerun over the
    same drops adds nothing. The file list is read when the write is planned,
    before any new file lands.
    """
    fresh = export_rows(rows)
    if seen is not None:
        fresh = fresh.join(seen.select("file_name").distinct(), "file_name", "left_anti")
    fresh.write.mode("append").partitionBy("export_stamp").parquet(out_path)


# Reference SQL (DuckDB dialect) for the export checks; the tests compare
# each job with it.
LATE_ROWS_PER_LANDING_DAY_SQL = """
WITH r AS (SELECT CAST(landed_ts AS DATE) AS landed_date, record['Flow Start Time'] AS t,
                  try_strptime(record['Flow Start Time'], '%m/%d/%Y %H:%M:%S') AS ts
           FROM call_rows WHERE suffix(file_name, '.csv'))
SELECT landed_date, count(*) AS rows,
       count(*) FILTER (WHERE starts_with(t, strftime(landed_date - 1, '%m/%d/%Y'))) AS kept,
       count(*) FILTER (WHERE CAST(ts AS DATE) < landed_date - 1) AS late,
       count(*) FILTER (WHERE ts IS NULL) AS unreadable
FROM r GROUP BY landed_date"""

REPEATED_CALL_IDS_SQL = """
SELECT record['Call Id'] AS call_id, count(*) AS rows, count(DISTINCT file_name) AS files,
       count(DISTINCT CAST(list_sort(map_entries(record)) AS VARCHAR)) = 1 AS identical
FROM call_rows
WHERE suffix(file_name, '.csv') AND record['Call Id'] IS NOT NULL AND record['Call Id'] <> ''
GROUP BY 1 HAVING count(*) > 1"""

STAGED_CALL_HEADERS_SQL = """
WITH h AS (SELECT DISTINCT unnest(map_keys(record)) AS raw_header FROM call_rows),
s AS (SELECT raw_header, replace(translate(raw_header, ' .(-', '____'), ')', '') AS staged_name FROM h)
SELECT raw_header, staged_name, count(*) OVER (PARTITION BY staged_name) > 1 AS collides FROM s"""

CALL_FILE_UNION_STATUS_SQL = """
WITH f AS (SELECT file_name, count(*) AS n_rows,
                  list_sort(list_distinct(flatten(list(map_keys(record))))) AS header
           FROM call_rows WHERE suffix(file_name, '.csv') GROUP BY file_name),
s AS (SELECT header AS schema FROM f ORDER BY file_name LIMIT 1)
SELECT file_name, n_rows,
       CASE WHEN len(list_filter(header, lambda x: NOT list_contains(schema, x))) > 0
            THEN 'rejected' ELSE 'accepted' END AS status,
       CAST(len(list_filter(schema, lambda x: NOT list_contains(header, x))) AS INTEGER) AS n_missing
FROM f, s"""


def _cell_sql(raw: str) -> str:
    return na_cell_sql(f"record['{raw}']")


_DURATION_SECONDS_SQL = """CASE WHEN regexp_full_match({0}, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
  THEN TRY_CAST(split_part({0}, ':', 1) AS BIGINT) * 3600 + CAST(split_part({0}, ':', 2) AS BIGINT) * 60
       + CAST(split_part({0}, ':', 3) AS BIGINT) END"""

_CSV_CELLS = f"""
SELECT replace(translate(k, ' .(-', '____'), ')', '') AS column_name, {na_cell_sql('v')} AS value
FROM (SELECT unnest(map_keys(record)) AS k, unnest(map_values(record)) AS v
      FROM call_rows WHERE suffix(file_name, '.csv'))"""

CALL_CONVERSION_REJECTS_SQL = f"""
WITH c AS ({_CSV_CELLS})
SELECT column_name, count(value) AS present,
       count(*) FILTER (WHERE value IS NOT NULL AND CASE
           WHEN column_name = 'Flow_Start_Time' THEN try_strptime(value, '%m/%d/%Y %H:%M:%S') IS NULL
           WHEN column_name = 'Connection_Duration_Seconds' THEN TRY_CAST(value AS DECIMAL(10, 3)) IS NULL
           ELSE NOT regexp_full_match(value, '[0-9]+:[0-5][0-9]:[0-5][0-9]') END) AS rejects
FROM c
WHERE column_name IN ('Flow_Start_Time', 'Connection_Duration_Seconds', {", ".join(f"'{d}'" for d in DURATIONS)})
GROUP BY column_name"""

CALL_COLUMN_TYPES_SQL = f"""
WITH c AS ({_CSV_CELLS}),
n AS (SELECT count(*) AS total FROM call_rows WHERE suffix(file_name, '.csv'))
SELECT column_name,
       CASE WHEN count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)
                 = any_value(total) THEN 'bigint'
            WHEN count(*) FILTER (WHERE lower(value) IN ('true', 'false')) = any_value(total) THEN 'boolean'
            ELSE 'text' END AS inferred_type
FROM c, n GROUP BY column_name"""

UNIQUE_CALLS_SQL = f"""
WITH r AS (SELECT landed_ts, file_name, row_no, {_cell_sql('Call Id')} AS call_id,
                  {_cell_sql('Flow Start Time')} AS st, {_cell_sql('Member')} AS member,
                  {_cell_sql('Talk Time')} AS talk, {_cell_sql('Handle Time')} AS handle,
                  {_cell_sql('Disposition')} AS disposition, {_cell_sql('Ext CRMID')} AS crm_id,
                  record['Member'] AS raw_member
           FROM call_rows WHERE suffix(file_name, '.csv')),
u AS (SELECT * FROM r WHERE call_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY landed_ts DESC, file_name DESC, row_no DESC) = 1)
SELECT *, try_strptime(st, '%m/%d/%Y %H:%M:%S') AS call_time FROM u"""

AGENT_DAY_CALL_TOTALS_SQL = f"""
SELECT member, CAST(call_time AS DATE) AS call_date, count(*) AS calls,
       CAST(coalesce(sum({_DURATION_SECONDS_SQL.format('talk')}), 0) AS BIGINT) AS talk_seconds,
       CAST(coalesce(sum({_DURATION_SECONDS_SQL.format('handle')}), 0) AS BIGINT) AS handle_seconds,
       count(*) FILTER (WHERE disposition = 'Sale') AS sales
FROM ({UNIQUE_CALLS_SQL}) WHERE call_time IS NOT NULL GROUP BY 1, 2"""

STAMPED_EXPORT_ROWS_SQL = r"""
SELECT file_name, row_no,
       strftime(make_timestamp(TRY_CAST(regexp_extract(file_name, '-([0-9]+)\.csv$', 1) AS BIGINT) * 1000),
                '%m_%d_%Y_%H_%M_%S') AS export_stamp,
       record
FROM call_rows WHERE suffix(file_name, '.csv')"""

_STAGED_KEY_SQL = "replace(translate({0}, ' .(-', '____'), ')', '')"


def _staged_cell_sql(name: str) -> str:
    """The cell of the first raw header (in sorted order) that stages to ``name``, NA tokens NULL."""
    hit = (f"list_filter(list_sort(map_entries(record)), lambda e: {_STAGED_KEY_SQL.format('e.key')} = '{name}')"
           "[1].value")
    return na_cell_sql(hit)


def _typed_call_sql(name: str, dtype: str) -> str:
    cell = _staged_cell_sql(name)
    if name == "Flow_Start_Time":
        return f"try_strptime({cell}, '%m/%d/%Y %H:%M:%S')"
    if name in DURATIONS:
        return _DURATION_SECONDS_SQL.format(cell)
    if name == "Connection_Duration_Seconds":
        return f"TRY_CAST({cell} AS DECIMAL(10, 3))"
    return cell


PUBLISHED_CALL_DAY_SQL = f"""
WITH b AS (SELECT * FROM call_rows
           WHERE suffix(file_name, '.csv') AND CAST(landed_ts AS DATE) = DATE '2024-02-15'),
f AS (SELECT file_name,
             list_sort(list_distinct(list_transform(flatten(list(map_keys(record))),
                                                    lambda k: {_STAGED_KEY_SQL.format('k')}))) AS header
      FROM b GROUP BY file_name),
s AS (SELECT header AS schema FROM f ORDER BY file_name LIMIT 1),
ok AS (SELECT file_name FROM f, s WHERE len(list_filter(header, lambda x: NOT list_contains(schema, x))) = 0),
r AS (SELECT * FROM b WHERE file_name IN (SELECT file_name FROM ok)
      AND starts_with({_staged_cell_sql('Flow_Start_Time')}, '02/14/2024'))
SELECT {", ".join(f'{_typed_call_sql(n, t)} AS "{n}"' for n, t in CALL_COLUMNS)},
       'pdl' AS upd_user, TIMESTAMP '2024-02-15 00:00:00' AS upd_date
FROM r"""

DAY_BATCH_FILE_STATUS_SQL = f"""
WITH b AS (SELECT * FROM call_rows
           WHERE suffix(file_name, '.csv') AND CAST(landed_ts AS DATE) = DATE '2024-02-15'),
f AS (SELECT file_name, count(*) AS n_rows,
             list_sort(list_distinct(list_transform(flatten(list(map_keys(record))),
                                                    lambda k: {_STAGED_KEY_SQL.format('k')}))) AS header
      FROM b GROUP BY file_name),
s AS (SELECT header AS schema FROM f ORDER BY file_name LIMIT 1)
SELECT file_name, n_rows,
       CASE WHEN len(list_filter(header, lambda x: NOT list_contains(schema, x))) > 0
            THEN 'rejected' ELSE 'accepted' END AS status,
       CAST(len(list_filter(schema, lambda x: NOT list_contains(header, x))) AS INTEGER) AS n_missing
FROM f, s"""


# The peak of a day is reached when a call starts or the day begins, so those moments are tried one by one.
PEAK_CALLS_SQL = f"""
WITH r AS (SELECT landed_ts, file_name, row_no, {_cell_sql('Call Id')} AS call_id, {_cell_sql('Flow Start Time')} AS st,
                  {_cell_sql('Project')} AS project, {_cell_sql('Connection Duration(Seconds)')} AS held
           FROM call_rows WHERE suffix(file_name, '.csv')),
u AS (SELECT project, try_strptime(st, '%m/%d/%Y %H:%M:%S') AS a, TRY_CAST(held AS DECIMAL(10, 3)) AS d
      FROM r WHERE call_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY landed_ts DESC, file_name DESC, row_no DESC) = 1),
c AS (SELECT project, a, a + to_microseconds(CAST(d * 1000000 AS BIGINT)) AS z FROM u WHERE a IS NOT NULL AND d > 0),
m AS (SELECT DISTINCT project, t, CAST(t AS DATE) AS call_date
      FROM (SELECT project, a AS t FROM c UNION SELECT project, CAST(CAST(z AS DATE) AS TIMESTAMP) FROM c
            WHERE CAST(z AS DATE) > CAST(a AS DATE) AND z > CAST(z AS DATE))),
n AS (SELECT m.project, m.call_date, m.t, count(*) AS calls FROM m JOIN c
      ON m.project IS NOT DISTINCT FROM c.project AND c.a <= m.t AND m.t < c.z GROUP BY ALL)
SELECT project, call_date, calls AS peak, t AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY project, call_date ORDER BY calls DESC, t) = 1"""
