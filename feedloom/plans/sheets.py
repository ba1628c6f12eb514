"""Spreadsheet feed: allowed worksheets to fully refreshed or upserted tables.

Only worksheets of enabled workbooks whose id is in the workbook's allow-list
are used. Headers stage by the extended rule; cells match headers by
position and a missing or empty cell is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.convert import parse_month_name_date, parse_us_date, parse_us_timestamp
from ..functions.names import staged_name_extended_col
from ..functions.nulls import null_if_empty
from ..operators.latest import latest_per_key
from ..operators.publish import audit_columns
from ..sources.sheets import SHEET_KEYS, grid_records, padded_cells, with_headers
from ..sources.tables import read_table
from . import DEFAULT_RUN_TS


def sheet_grid_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every worksheet's data rows as header-keyed records."""
    return grid_records(read_table(spark, base_dir, "sheet_grid"))


def sanitize_sheet_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw worksheet header with its staged name by the extended rule."""
    grid = read_table(spark, base_dir, "sheet_grid").where(F.col("row_no") == 1)
    h = grid.select(F.explode("cells").alias("raw_header")).distinct()
    return h.select("raw_header", staged_name_extended_col(F.col("raw_header")).alias("staged_name"))


def allowed_worksheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """(key, gid) of worksheets allowed by an enabled sheet source."""
    cfg = read_table(spark, base_dir, "source_config")
    allowed = (cfg.where((F.col("kind") == "sheet") & F.col("status"))
                  .select(F.col("sheet_key").alias("key"), F.explode("gids").alias("gid")).distinct())
    return allowed


def staged_sheet(spark: SparkSession, base_dir: str, title: str) -> DataFrame:
    """Data rows of allowed worksheets titled ``title``, with a staged-name -> cell map."""
    grid = (read_table(spark, base_dir, "sheet_grid").where(F.col("title") == title)
            .join(allowed_worksheets(spark, base_dir), SHEET_KEYS, "left_semi"))
    rows = with_headers(grid)
    staged = F.transform(F.col("header"), staged_name_extended_col)
    cells = F.transform(padded_cells(F.lit(None).cast("string")), null_if_empty)
    return rows.select(F.col("key").alias("sheet_key"), "gid", "row_no",
                       F.arrays_zip(staged.alias("name"), cells.alias("value")).alias("__cells"))


def _cell(name: str) -> Column:
    """The first cell whose staged header is ``name``, or NULL."""
    hit = F.filter(F.col("__cells"), lambda c: c["name"] == F.lit(name))
    return F.get(hit, 0).getField("value")


def _refresh(spark: SparkSession, base_dir: str, title: str, columns: list[tuple[str, object]],
             run_ts: str) -> DataFrame:
    rows = staged_sheet(spark, base_dir, title)
    out = rows.select("sheet_key", "gid", "row_no",
                      *[(conv(_cell(n)) if conv else _cell(n)).alias(n) for n, conv in columns])
    return audit_columns(out, run_ts, "dest_upd_user", "dest_upd_date")


GOAL_COLUMNS = [("Timestamp", parse_us_timestamp), ("Date", parse_us_date), ("Email_Address", None),
                ("Type_of_Goal", None), ("Amount_of_Calls", None), ("Strategy_Sessions_Set", None),
                ("Quantity_of_Sales", None), ("Volume_Of_Sales", None)]
ENERGY_COLUMNS = [("SS_Date", parse_month_name_date), ("date", parse_month_name_date), ("Rep", None),
                  ("Energy__1_10", None), ("Wins__Losses", None)]
SESSIONS_COLUMNS = [("Timestamp", parse_us_timestamp), ("Todays_Date", parse_us_date),
                    ("Email_Address", None), ("Sessions_Set", None), ("Notes", None)]
AGENT_NAME_COLUMNS = ["Id", "Member", "Enrollment_Mentor", "UPD_DT", "UPD_User"]


def refresh_goal_sheets(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The goals table, replaced from every allowed 'Goals' worksheet."""
    return _refresh(spark, base_dir, "Goals", GOAL_COLUMNS, run_ts)


def refresh_energy_board(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The energy board table, replaced from allowed worksheets, with day-month-name dates."""
    return _refresh(spark, base_dir, "Energy Board", ENERGY_COLUMNS, run_ts)


def refresh_sessions_set(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The strategy-sessions-set table, replaced from allowed 'SS Set' worksheets."""
    return _refresh(spark, base_dir, "SS Set", SESSIONS_COLUMNS, run_ts)


# Lookup worksheets refreshed as text, with no conversions.
LOOKUP_TITLES = ["Referral Partner Lookup", "Funnel Status Lookup"]


def refresh_lookup_sheets(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The lookup tables, replaced from allowed lookup worksheets, all values text.

    One row per data row with its worksheet title and a map from staged
    header to cell; a lookup has free-form columns, so they stay a map and a
    writer splits the table by ``title``.
    """
    grid = (read_table(spark, base_dir, "sheet_grid").where(F.col("title").isin(LOOKUP_TITLES))
            .join(allowed_worksheets(spark, base_dir), SHEET_KEYS, "left_semi"))
    rows = with_headers(grid)
    staged = F.transform(F.col("header"), staged_name_extended_col)
    cells = F.transform(padded_cells(F.lit(None).cast("string")), null_if_empty)
    pairs = F.arrays_zip(staged.alias("k"), cells.alias("v"))
    first = F.filter(pairs, lambda p, i: p["k"].isNotNull() & (F.array_position(staged, p["k"]) == i + 1))
    out = rows.select("title", F.col("key").alias("sheet_key"), "gid", "row_no",
                      F.map_from_entries(first).alias("record"))
    return audit_columns(out, run_ts, "dest_upd_user", "dest_upd_date")


def upsert_agent_names(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Agent name mappings upserted by Id, later rows (key, gid, row_no order) winning."""
    rows = staged_sheet(spark, base_dir, "Agent Names")
    recs = rows.select("sheet_key", "gid", "row_no", *[_cell(n).alias(n) for n in AGENT_NAME_COLUMNS])
    latest = latest_per_key(recs.where(F.col("Id").isNotNull()), ["Id"], ["sheet_key", "gid", "row_no"])
    return audit_columns(latest.select(*AGENT_NAME_COLUMNS), run_ts, "dest_upd_user", "dest_upd_date")


# Reference SQL (DuckDB dialect) for the header rule; the tests compare the
# job with it.
STAGED_SHEET_HEADERS_SQL = """
WITH h AS (SELECT DISTINCT unnest(cells) AS raw_header FROM sheet_grid WHERE row_no = 1)
SELECT raw_header,
       replace(replace(translate(raw_header, ' .(-)''&:', '____'), '/', 'or'), '+', 'plus') AS staged_name
FROM h"""

_STAGED_SQL = "replace(replace(translate({0}, ' .(-)''&:', '____'), '/', 'or'), '+', 'plus')"

GRID_RECORDS_SQL = """
WITH h AS (SELECT key, gid, cells AS header FROM sheet_grid WHERE row_no = 1),
d AS (SELECT g.key, g.gid, g.title, g.row_no, g.cells, h.header FROM sheet_grid g JOIN h USING (key, gid)
      WHERE g.row_no > 1),
z AS (SELECT *, list_zip(header, list_transform(range(len(header)), lambda j: coalesce(cells[j + 1], ''))) AS pairs
      FROM d)
SELECT key, gid, title, row_no,
       map_from_entries(list_filter(pairs, lambda p, i: p[1] IS NOT NULL AND list_position(header, p[1]) = i))
         AS record
FROM z"""


def _sheet_rows_sql(title: str) -> str:
    """Data rows of allowed worksheets titled ``title`` with their staged header list."""
    staged = _STAGED_SQL.format("x")
    return f"""
WITH a AS (SELECT DISTINCT sheet_key AS key, unnest(gids) AS gid FROM source_config WHERE kind = 'sheet' AND status),
g AS (SELECT s.* FROM sheet_grid s WHERE title = '{title}'
      AND EXISTS (SELECT 1 FROM a WHERE a.key = s.key AND a.gid = s.gid)),
h AS (SELECT key, gid, list_transform(cells, lambda x: {staged}) AS names FROM g WHERE row_no = 1)
SELECT g.key AS sheet_key, g.gid, g.row_no, g.cells, h.names FROM g JOIN h USING (key, gid) WHERE g.row_no > 1"""


def _sheet_cell_sql(name: str) -> str:
    return f"nullif(cells[list_position(names, '{name}')], '')"


_US_TIME_SQL = "try_strptime({0}, '%m/%d/%Y %H:%M:%S')"
_US_DATE_SQL = "CAST(try_strptime(split_part({0}, ' ', 1), '%m/%d/%Y') AS DATE)"
_NAMED_MONTH_SQL = "CAST(coalesce(try_strptime({0}, '%d-%B-%Y'), try_strptime({0}, '%d-%b-%Y')) AS DATE)"


def _refresh_sql(title: str, columns: list[tuple[str, str | None]]) -> str:
    cells = ",\n       ".join(
        (conv.format(_sheet_cell_sql(n)) if conv else _sheet_cell_sql(n)) + f' AS "{n}"' for n, conv in columns)
    return f"""
SELECT sheet_key, gid, row_no,
       {cells},
       'pdl' AS dest_upd_user, TIMESTAMP '2024-04-01 00:00:00' AS dest_upd_date
FROM ({_sheet_rows_sql(title)})"""


GOAL_TABLE_SQL = _refresh_sql("Goals", [
    ("Timestamp", _US_TIME_SQL), ("Date", _US_DATE_SQL), ("Email_Address", None), ("Type_of_Goal", None),
    ("Amount_of_Calls", None), ("Strategy_Sessions_Set", None), ("Quantity_of_Sales", None),
    ("Volume_Of_Sales", None)])

ENERGY_BOARD_TABLE_SQL = _refresh_sql("Energy Board", [
    ("SS_Date", _NAMED_MONTH_SQL), ("date", _NAMED_MONTH_SQL), ("Rep", None), ("Energy__1_10", None),
    ("Wins__Losses", None)])

SESSIONS_SET_TABLE_SQL = _refresh_sql("SS Set", [
    ("Timestamp", _US_TIME_SQL), ("Todays_Date", _US_DATE_SQL), ("Email_Address", None), ("Sessions_Set", None),
    ("Notes", None)])

AGENT_NAME_TABLE_SQL = f"""
WITH r AS (SELECT sheet_key, gid, row_no,
                  {", ".join(_sheet_cell_sql(n) + f' AS "{n}"' for n in AGENT_NAME_COLUMNS)}
           FROM ({_sheet_rows_sql("Agent Names")}))
SELECT {", ".join(f'"{n}"' for n in AGENT_NAME_COLUMNS)},
       'pdl' AS dest_upd_user, TIMESTAMP '2024-04-01 00:00:00' AS dest_upd_date
FROM r WHERE "Id" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "Id" ORDER BY sheet_key DESC, gid DESC, row_no DESC) = 1"""
