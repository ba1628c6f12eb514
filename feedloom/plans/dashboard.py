"""Dashboard queries over the incident fact table: slicers, counts, map, series, spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.tables import read_table

# Default slicer selection: a year, a half-open date range, the arrest flag
# and the selected primary types.
SLICER_YEAR = 2024
SLICER_FROM = "2024-02-01 00:00:00"
SLICER_UNTIL = "2024-03-01 00:00:00"
SLICER_TYPES = ["THEFT", "BATTERY"]
ANOMALY_DAYS = 7
ANOMALY_Z = 3.0
GRID_CELLS_PER_DEGREE = 100
HIERARCHY = ["Community_Area", "Beat", "Block", "Primary_Type"]


def incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "incidents")


def slice_incidents(df: DataFrame, year: int = SLICER_YEAR, start: str = SLICER_FROM,
                    end: str = SLICER_UNTIL, arrest: bool = True,
                    types: list[str] = SLICER_TYPES) -> DataFrame:
    """Incidents of a year, date range, arrest flag and selected types (NULL fails a filter)."""
    return df.where((F.col("Year") == year)
                    & (F.col("Date") >= F.lit(start).cast("timestamp_ntz"))
                    & (F.col("Date") < F.lit(end).cast("timestamp_ntz"))
                    & (F.col("Arrest") == arrest)
                    & F.col("Primary_Type").isin(types))


def report_slicers(spark: SparkSession, base_dir: str) -> DataFrame:
    return slice_incidents(incidents(spark, base_dir)).select("ID", "Date", "Primary_Type", "Community_Area", "Arrest")


def report_kpi_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline count of incidents with an ID under the slicers (0 when none)."""
    return slice_incidents(incidents(spark, base_dir)).agg(F.count("ID").alias("n"))


def report_count_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts by arrest flag and by primary type, stacked as (dim, value, n)."""
    df = incidents(spark, base_dir)
    by_arrest = df.groupBy(F.lit("Arrest").alias("dim"), F.col("Arrest").cast("string").alias("value")).count()
    by_type = df.groupBy(F.lit("Primary_Type").alias("dim"), F.col("Primary_Type").alias("value")).count()
    return by_arrest.unionByName(by_type).withColumnRenamed("count", "n")


def report_geo_density(spark: SparkSession, base_dir: str, cells: int = GRID_CELLS_PER_DEGREE) -> DataFrame:
    """Incident counts per grid cell of 1/``cells`` degree."""
    df = incidents(spark, base_dir).where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    return (df.groupBy(F.floor(F.col("Latitude") * cells).cast("bigint").alias("lat_cell"),
                       F.floor(F.col("Longitude") * cells).cast("bigint").alias("lon_cell"))
              .agg(F.count("*").alias("n")))


def daily_series(df: DataFrame) -> DataFrame:
    return (df.where(F.col("Date").isNotNull())
              .groupBy(F.to_date("Date").alias("day")).agg(F.count("*").alias("n")))


def report_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_series(incidents(spark, base_dir))


def report_anomalies(spark: SparkSession, base_dir: str, days: int = ANOMALY_DAYS,
                     z_limit: float = ANOMALY_Z) -> DataFrame:
    """Spikes in the daily series by a trailing z-score over the previous ``days`` calendar days.

    The window runs over the aggregated series (one row per day), so its
    size is bounded by the calendar, not by the incident count.
    """
    s = daily_series(incidents(spark, base_dir)).withColumn("__d", F.unix_date("day"))
    w = Window.orderBy("__d").rangeBetween(-days, -1)
    stats = (s.withColumn("mean", F.avg("n").over(w))
              .withColumn("sd", F.stddev_samp("n").over(w)))
    z = F.when(F.col("sd").isNotNull() & (F.col("sd") != 0), (F.col("n") - F.col("mean")) / F.col("sd"))
    return (stats.withColumn("z", z)
                 .withColumn("is_anomaly", F.coalesce(F.col("z") > z_limit, F.lit(False)))
                 .select("day", "n", "mean", "sd", "z", "is_anomaly"))


def report_hierarchy(spark: SparkSession, base_dir: str, levels: list[str] = HIERARCHY) -> DataFrame:
    """Subtotals for every rollup level over the hierarchy; level 0 is the finest."""
    df = incidents(spark, base_dir)
    agg = df.rollup(*levels).agg(F.count("*").alias("n"), F.grouping_id().alias("__g"))
    level = sum((F.col("__g").bitwiseAND(1 << i) > 0).cast("int") for i in range(len(levels)))
    return agg.select(*levels, level.cast("int").alias("level"), "n")


def report_sparkline_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts per primary type with each type's highest days marked."""
    df = incidents(spark, base_dir).where(F.col("Date").isNotNull())
    daily = df.groupBy("Primary_Type", F.to_date("Date").alias("day")).agg(F.count("*").alias("n"))
    # The window runs over the aggregated (type, day) series, not over incidents.
    peak = F.max("n").over(Window.partitionBy("Primary_Type"))
    return daily.withColumn("is_peak", F.col("n") == peak)


def report_drill_through(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident details of the busiest block (ties to the smallest block text)."""
    df = incidents(spark, base_dir)
    busiest = (df.where(F.col("Block").isNotNull()).groupBy("Block").agg(F.count("*").alias("n"))
                 .orderBy(F.col("n").desc(), F.col("Block").asc()).limit(1).select("Block"))
    # One row by construction (limit 1), so broadcasting it is always safe.
    return df.join(F.broadcast(busiest), "Block", "left_semi").select(
        "ID", "Block", "Case_Number", "Date", "Primary_Type", "Description", "Location_Description", "Arrest")


# Reference SQL (DuckDB dialect, tables as views under their own names) that
# states what each dashboard query returns; the tests compare the two.
_SLICER_WHERE = """
WHERE "Year" = 2024 AND "Date" >= TIMESTAMP '2024-02-01 00:00:00'
  AND "Date" < TIMESTAMP '2024-03-01 00:00:00' AND Arrest AND Primary_Type IN ('THEFT', 'BATTERY')"""

SLICED_INCIDENTS_SQL = f"""
SELECT ID, "Date", Primary_Type, Community_Area, Arrest FROM incidents {_SLICER_WHERE}"""

SLICED_INCIDENT_COUNT_SQL = f"""
SELECT count(ID) AS n FROM incidents {_SLICER_WHERE}"""

INCIDENTS_BY_ARREST_AND_TYPE_SQL = """
SELECT 'Arrest' AS dim, CAST(Arrest AS VARCHAR) AS value, count(*) AS n FROM incidents GROUP BY Arrest
UNION ALL
SELECT 'Primary_Type' AS dim, Primary_Type AS value, count(*) AS n FROM incidents GROUP BY Primary_Type"""

INCIDENTS_PER_GRID_CELL_SQL = """
SELECT CAST(floor(Latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(Longitude * 100) AS BIGINT) AS lon_cell,
       count(*) AS n
FROM incidents WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL GROUP BY 1, 2"""

INCIDENTS_PER_DAY_SQL = """
SELECT CAST("Date" AS DATE) AS day, count(*) AS n FROM incidents WHERE "Date" IS NOT NULL GROUP BY 1"""

DAILY_INCIDENT_SPIKES_SQL = f"""
WITH s AS ({INCIDENTS_PER_DAY_SQL}),
st AS (
  SELECT a.day, a.n,
         (SELECT avg(b.n) FROM s b WHERE b.day BETWEEN a.day - 7 AND a.day - 1) AS mean,
         (SELECT stddev_samp(b.n) FROM s b WHERE b.day BETWEEN a.day - 7 AND a.day - 1) AS sd
  FROM s a)
SELECT day, n, mean, sd,
       CASE WHEN sd IS NOT NULL AND sd <> 0 THEN (n - mean) / sd END AS z,
       coalesce(CASE WHEN sd IS NOT NULL AND sd <> 0 THEN (n - mean) / sd END > 3, false) AS is_anomaly
FROM st"""

INCIDENT_ROLLUP_SQL = """
SELECT Community_Area, Beat, Block, Primary_Type,
       CAST(grouping(Community_Area) + grouping(Beat) + grouping(Block) + grouping(Primary_Type) AS INTEGER) AS level,
       count(*) AS n
FROM incidents GROUP BY ROLLUP (Community_Area, Beat, Block, Primary_Type)"""

TYPE_DAILY_PEAKS_SQL = """
WITH d AS (SELECT Primary_Type, CAST("Date" AS DATE) AS day, count(*) AS n
           FROM incidents WHERE "Date" IS NOT NULL GROUP BY 1, 2)
SELECT Primary_Type, day, n, n = max(n) OVER (PARTITION BY Primary_Type) AS is_peak FROM d"""

BUSIEST_BLOCK_INCIDENTS_SQL = """
WITH b AS (SELECT Block FROM incidents WHERE Block IS NOT NULL GROUP BY Block
           ORDER BY count(*) DESC, Block ASC LIMIT 1)
SELECT ID, Block, Case_Number, "Date", Primary_Type, Description, Location_Description, Arrest
FROM incidents WHERE Block = (SELECT Block FROM b)"""
