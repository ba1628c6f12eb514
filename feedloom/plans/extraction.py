"""Extraction bookkeeping over the run history: folds, windows, retries, health.

The run history has one row per extraction attempt and doubles as the
watermark store for incremental windows. Rows with the same id are copies
and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.convert import iso_datetime
from ..operators.versions import running_position
from ..sources.tables import read_table
from .api_feeds import RECORDS_PER_RUN_SQL, rows_extracted_per_run

ATTEMPT_KEYS = ["tenant", "api", "event_id"]


def run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run history with copies removed."""
    return read_table(spark, base_dir, "run_history").dropDuplicates(["id"])


def _succeeded():
    return F.col("isExecuted") == "yes"


def extraction_gaps(spark: SparkSession, base_dir: str, run_date: str = "2024-04-01") -> DataFrame:
    """Time ranges until ``run_date`` that no successful extraction covered, per enabled API source.

    A source should be covered from its tenant's first extraction window on.
    Windows include their start and exclude their end; unreadable and empty ones don't count.
    """
    source = ["tenant", "api"]
    end = F.lit(run_date).cast("timestamp_ntz")
    windows = run_history(spark, base_dir).select(
        *source, "id", _succeeded().alias("ok"), *[iso_datetime(F.col(c)).alias(c) for c in ("since", "until")])
    windows = windows.where("since < until")
    enabled = (read_table(spark, base_dir, "source_config").where("kind = 'api' AND status")
               .select("tenant", F.col("name").alias("api")).distinct())
    begins = windows.groupBy("tenant").agg(F.min("since").alias("begin")).where(F.col("begin") < end)
    # Empty windows at both ends make the ranges before the first and after the last window gaps like the others.
    edges = enabled.join(begins, "tenant").select(*source, F.explode(F.array("begin", end)).alias("since"))
    edges = edges.withColumn("until", F.col("since"))
    covered = windows.where("ok").join(enabled, source, "left_semi").select(
        *source, F.least("since", end).alias("since"), F.least("until", end).alias("until"))
    earlier = Window.partitionBy(*source).orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (covered.unionByName(edges).distinct().withColumn("gap_start", F.max("until").over(earlier))
                   .where("gap_start < since").select(*source, "gap_start", F.col("since").alias("gap_end")))
    failed = windows.where("NOT ok").select(*source, "id", "since", "until")
    overlaps = (F.col("since") < F.col("gap_end")) & (F.col("until") > F.col("gap_start"))
    return (gaps.join(failed, source, "left").groupBy(*source, "gap_start", "gap_end")
                .agg(F.count_if(overlaps).alias("failed_attempts")))


def fold_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successes as they are; repeated failures of a source and day folded into one row."""
    h = run_history(spark, base_dir)
    cols = ["tenant", "api", "endpoint", "event_id", "isExecuted", "retry_count", "startingTime",
            "time_taken", "rows_extracted", "output"]
    ok = h.where(_succeeded()).select(*cols)
    first = F.struct("startingEpochTime", "id")
    failed = (h.where(~_succeeded() | F.col("isExecuted").isNull())
               .groupBy(*ATTEMPT_KEYS)
               .agg(F.min_by(F.struct("endpoint", "startingTime", "output"), first).alias("f"),
                    (F.count("*") - 1).cast("int").alias("retry_count"),
                    F.sum("time_taken").alias("time_taken"))
               .select("tenant", "api", F.col("f.endpoint").alias("endpoint"), "event_id",
                       F.lit("no").alias("isExecuted"), "retry_count",
                       F.col("f.startingTime").alias("startingTime"), "time_taken",
                       F.lit(None).cast("bigint").alias("rows_extracted"), F.col("f.output").alias("output")))
    return ok.unionByName(failed)


def _latest_day_per_tenant(h: DataFrame) -> DataFrame:
    return h.groupBy("tenant").agg(F.max("event_id").alias("L"))


def plan_incremental_windows(spark: SparkSession, base_dir: str, run_date: str = "2024-04-01") -> DataFrame:
    """Next window per enabled API source: since the latest day's greatest until, up to run_date.

    Without history rows on the tenant's latest day, the window starts at
    00:00 of the day before ``run_date``. Success or failure is ignored.
    """
    h = run_history(spark, base_dir)
    cfg = read_table(spark, base_dir, "source_config")
    sources = cfg.where((F.col("kind") == "api") & F.col("status")).select("tenant", F.col("name").alias("api"))
    latest = _latest_day_per_tenant(h)
    on_latest = (h.join(latest, "tenant").where(F.col("event_id") == F.col("L"))
                  .groupBy("tenant", "api").agg(F.max(iso_datetime(F.col("until"))).alias("last_until")))
    j = sources.join(on_latest, ["tenant", "api"], "left")
    day_before = F.date_sub(F.to_date(F.lit(run_date)), 1).cast("timestamp_ntz")
    return j.select("tenant", "api",
                    F.coalesce(F.col("last_until"), day_before).alias("since"),
                    F.to_date(F.lit(run_date)).cast("timestamp_ntz").alias("until"))


def retry_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sources that failed on their tenant's latest day, with fewer than two retries and no success."""
    h = run_history(spark, base_dir)
    latest = _latest_day_per_tenant(h)
    day = h.join(latest, "tenant").where(F.col("event_id") == F.col("L"))
    failing = ~_succeeded() | F.col("isExecuted").isNull()
    agg = (day.groupBy("tenant", "api")
              .agg(F.first("endpoint").alias("endpoint"), F.first("L").alias("event_id"),
                   F.count_if(_succeeded()).alias("__ok"),
                   F.count_if(failing & (F.col("retry_count") < 2)).alias("__retryable"),
                   F.max(F.when(failing, F.col("retry_count"))).alias("retry_count")))
    return (agg.where((F.col("__ok") == 0) & (F.col("__retryable") > 0))
               .select("tenant", "api", "endpoint", "event_id", F.col("retry_count").cast("int")))


def attempt_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each attempt's start: the first attempt's start plus earlier attempts' durations.

    Positions and running durations come from :func:`running_position`,
    which splits a source and day with very many attempts into ordered
    ranges; the first attempt's start is an aggregate joined back.
    """
    h = run_history(spark, base_dir)
    ranked = running_position(h, ATTEMPT_KEYS, ["id"], "time_taken")
    first = h.groupBy(*ATTEMPT_KEYS).agg(F.min_by("startingEpochTime", "id").alias("__start")).alias("f")
    r = ranked.alias("r")
    cond = None
    for k in ATTEMPT_KEYS:
        c = F.col(f"r.{k}").eqNullSafe(F.col(f"f.{k}"))
        cond = c if cond is None else cond & c
    j = r.join(first, cond)
    return j.select(F.col("r.id").alias("id"), *[F.col(f"r.{k}").alias(k) for k in ATTEMPT_KEYS],
                    F.col("r.position").alias("attempt_no"),
                    (F.col("f.__start") + F.col("r.sum_before").cast("double")).alias("attempt_start"))


def extraction_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and day: sources tried and succeeded, failed attempts, time and rows."""
    h = run_history(spark, base_dir)
    return (h.groupBy("tenant", "event_id")
             .agg(F.countDistinct("api").alias("sources"),
                  F.countDistinct(F.when(_succeeded(), F.col("api"))).alias("succeeded"),
                  F.count_if(~_succeeded() | F.col("isExecuted").isNull()).alias("failed_attempts"),
                  F.sum("time_taken").alias("seconds"),
                  F.coalesce(F.sum(F.when(_succeeded(), F.col("rows_extracted"))), F.lit(0))
                   .cast("bigint").alias("rows_extracted")))


def append_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extraction history: one row per run of an enabled API source, and per run date that a source missed.

    The window of a run date reaches back to the tenant's previous run date,
    or one day for its first.
    """
    config = read_table(spark, base_dir, "source_config")
    sources = config.where((F.col("kind") == "api") & F.col("status")).select("tenant", F.col("name").alias("api")).distinct()
    runs = (rows_extracted_per_run(spark, base_dir).join(sources, ["tenant", "api"], "left_semi")
            .select("tenant", "api", F.to_date("run_ts").alias("day"), "run_ts", "records"))
    previous = F.lag("day").over(Window.partitionBy("tenant").orderBy("day"))
    days = (runs.select("tenant", "day").distinct()
                .withColumn("since", F.coalesce(previous, F.date_sub("day", 1)).cast("timestamp_ntz")))
    return (sources.join(days, "tenant").join(runs, ["tenant", "api", "day"], "left")
                   .select("tenant", "api", F.col("day").cast("string").alias("event_id"),
                           F.when(F.col("run_ts").isNotNull(), "yes").otherwise("no").alias("isExecuted"),
                           F.col("run_ts").alias("startingTime"), F.col("records").alias("rows_extracted"),
                           "since", F.col("day").cast("timestamp_ntz").alias("until")))


def write_run_history(history: DataFrame, table_path: str, known: DataFrame | None = None) -> None:
    """Append the history rows that ``known``, usually the table read back, does not hold yet."""
    if known is not None:
        same = [history[c].eqNullSafe(known[c]) for c in ("tenant", "api", "event_id", "startingTime")]
        history = history.join(known, same, "left_anti")
    history.write.mode("append").parquet(table_path)


# Reference SQL (DuckDB dialect) for the run-history reports; the tests
# compare each job with it.
_DISTINCT_HISTORY = "SELECT DISTINCT ON (id) * FROM run_history"

DAILY_EXTRACTION_HEALTH_SQL = f"""
WITH h AS ({_DISTINCT_HISTORY})
SELECT tenant, event_id, count(DISTINCT api) AS sources,
       count(DISTINCT CASE WHEN isExecuted = 'yes' THEN api END) AS succeeded,
       count(*) FILTER (WHERE isExecuted IS DISTINCT FROM 'yes') AS failed_attempts,
       sum(time_taken) AS seconds,
       CAST(coalesce(sum(rows_extracted) FILTER (WHERE isExecuted = 'yes'), 0) AS BIGINT) AS rows_extracted
FROM h GROUP BY tenant, event_id"""

FOLDED_ATTEMPTS_SQL = f"""
WITH h AS ({_DISTINCT_HISTORY}),
failed AS (
  SELECT *, row_number() OVER (PARTITION BY tenant, api, event_id ORDER BY startingEpochTime, id) AS rn,
         count(*) OVER (PARTITION BY tenant, api, event_id) AS n,
         sum(time_taken) OVER (PARTITION BY tenant, api, event_id) AS total
  FROM h WHERE isExecuted IS DISTINCT FROM 'yes')
SELECT tenant, api, endpoint, event_id, isExecuted, retry_count, startingTime, time_taken, rows_extracted, output
FROM h WHERE isExecuted = 'yes'
UNION ALL
SELECT tenant, api, endpoint, event_id, 'no', CAST(n - 1 AS INTEGER), startingTime, total, CAST(NULL AS BIGINT), output
FROM failed WHERE rn = 1"""

ATTEMPT_STARTS_SQL = f"""
WITH h AS ({_DISTINCT_HISTORY})
SELECT id, tenant, api, event_id, CAST(row_number() OVER w AS INTEGER) AS attempt_no,
       first_value(startingEpochTime) OVER w
         + coalesce(sum(time_taken) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS attempt_start
FROM h WINDOW w AS (PARTITION BY tenant, api, event_id ORDER BY id)"""

_LATEST_DAY_ROWS = """
SELECT h.* FROM run_history h
JOIN (SELECT tenant, max(event_id) AS l FROM run_history GROUP BY tenant) d
  ON h.tenant = d.tenant AND h.event_id = d.l"""

RETRYABLE_SOURCES_SQL = f"""
WITH d AS ({_LATEST_DAY_ROWS})
SELECT tenant, api, any_value(endpoint) AS endpoint, any_value(event_id) AS event_id,
       CAST(max(CASE WHEN isExecuted IS DISTINCT FROM 'yes' THEN retry_count END) AS INTEGER) AS retry_count
FROM d GROUP BY tenant, api
HAVING count(*) FILTER (WHERE isExecuted = 'yes') = 0
   AND count(*) FILTER (WHERE isExecuted IS DISTINCT FROM 'yes' AND retry_count < 2) > 0"""

NEXT_WINDOWS_SQL = f"""
WITH d AS ({_LATEST_DAY_ROWS}),
last AS (SELECT tenant, api, max(TRY_CAST(until AS TIMESTAMP)) AS u FROM d GROUP BY tenant, api)
SELECT s.tenant, s.name AS api, coalesce(last.u, TIMESTAMP '2024-03-31 00:00:00') AS since,
       TIMESTAMP '2024-04-01 00:00:00' AS until
FROM source_config s LEFT JOIN last ON s.tenant = last.tenant AND s.name = last.api
WHERE s.kind = 'api' AND s.status"""


RUN_AND_MISSED_DAY_HISTORY_SQL = f"""
WITH s AS (SELECT DISTINCT tenant, name AS api FROM source_config WHERE kind = 'api' AND status),
r AS (SELECT tenant, api, run_ts, CAST(run_ts AS DATE) AS day, records
      FROM ({RECORDS_PER_RUN_SQL}) SEMI JOIN s USING (tenant, api)),
d AS (SELECT tenant, day, coalesce(lag(day) OVER (PARTITION BY tenant ORDER BY day), day - 1) AS since
      FROM (SELECT DISTINCT tenant, day FROM r))
SELECT tenant, api, CAST(day AS VARCHAR) AS event_id, CASE WHEN run_ts IS NULL THEN 'no' ELSE 'yes' END AS isExecuted,
       run_ts AS startingTime, records AS rows_extracted, CAST(since AS TIMESTAMP) AS since, CAST(day AS TIMESTAMP) AS until
FROM s JOIN d USING (tenant) LEFT JOIN r USING (tenant, api, day)"""

# Gaps are the ranges between neighbouring window edges that no successful window covers, joined where they touch.
EXTRACTION_GAPS_SQL = """
WITH h AS (SELECT DISTINCT ON (id) id, tenant, api, isExecuted = 'yes' AS ok, TRY_CAST(since AS TIMESTAMP) AS s,
                  TRY_CAST(until AS TIMESTAMP) AS u FROM run_history),
w AS (SELECT * FROM h WHERE s < u),
src AS (SELECT DISTINCT c.tenant, c.name AS api, b.b FROM source_config c
        JOIN (SELECT tenant, min(s) AS b FROM w GROUP BY 1) b USING (tenant) WHERE kind = 'api' AND status),
p AS (SELECT tenant, api, b AS t FROM src UNION SELECT tenant, api, TIMESTAMP '2024-04-01' FROM src
      UNION SELECT tenant, api, unnest([s, u]) FROM w SEMI JOIN src USING (tenant, api) WHERE ok),
r AS (SELECT tenant, api, t AS a, lead(t) OVER (PARTITION BY tenant, api ORDER BY t) AS z FROM p WHERE t <= TIMESTAMP '2024-04-01'),
g AS (SELECT * FROM r WHERE z IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM w WHERE w.ok AND w.tenant = r.tenant AND w.api = r.api AND w.s <= r.a AND w.u >= r.z)),
n AS (SELECT *, sum(CASE WHEN new THEN 1 ELSE 0 END) OVER (PARTITION BY tenant, api ORDER BY a) AS grp
      FROM (SELECT *, coalesce(lag(z) OVER (PARTITION BY tenant, api ORDER BY a) <> a, true) AS new FROM g)),
j AS (SELECT tenant, api, min(a) AS gap_start, max(z) AS gap_end FROM n GROUP BY tenant, api, grp)
SELECT *, (SELECT count(*) FROM w WHERE NOT w.ok AND w.tenant = j.tenant AND w.api = j.api
           AND w.s < j.gap_end AND w.u > j.gap_start) AS failed_attempts
FROM j"""
