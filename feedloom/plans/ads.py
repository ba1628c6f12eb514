"""Ad performance feed: daily CSV exports appended by unseen day.

A day already in the published table is never topped up, so a later export
that restates a day with new figures changes nothing for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.convert import integral_text
from ..functions.names import staged_name_basic
from ..functions.nulls import na_cell_sql
from ..operators.publish import append_new_days, audit_columns
from ..sources.exports import cell, staged_columns
from ..sources.tables import read_table
from . import DEFAULT_RUN_TS

DATE_COLUMNS = ["Day", "Reporting_Starts", "Reporting_Ends"]
BIGINT_COLUMNS = ["Account_ID", "Campaign_ID", "Ad_Set_ID", "Ad_ID", "Impressions"]


def _typed(name: str, dtype: str, text: Column) -> Column:
    if name in DATE_COLUMNS:
        return F.try_to_date(text, "yyyy-MM-dd")
    if name == "Link_Clicks":
        return integral_text(text)
    if dtype == "string":
        return text
    return text.try_cast(dtype)


def staged_ads(rows: DataFrame, target: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Export rows staged by the basic header rule and cast to the target's types."""
    names = staged_columns(rows, staged_name_basic)
    cols = []
    for f in target.schema.fields:
        if f.name in ("upd_user", "upd_date"):
            continue
        text = cell(F.col("record"), names[f.name]) if f.name in names else F.lit(None).cast("string")
        cols.append(_typed(f.name, f.dataType.simpleString(), text).cast(f.dataType).alias(f.name))
    return rows.select(*keep, *cols)


def publish_ads_new_days(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The ad table after appending every export row whose day it lacks."""
    target = read_table(spark, base_dir, "ads_published")
    batch = audit_columns(staged_ads(read_table(spark, base_dir, "ad_rows"), target), run_ts)
    return append_new_days(target, batch, "Day")


# The measure and key columns a replayed load is reconciled on.
REPLAY_COLUMNS = ["Day", "Ad_ID", "Campaign_ID", "Account_ID", "Impressions", "Link_Clicks",
                  "Amount_Spent__USD", "upd_user", "upd_date"]


def replay_ad_loads(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Key and measure columns of the replayed ad table (see ``replayed_ad_table``)."""
    return replayed_ad_table(spark, base_dir, run_ts).select(*REPLAY_COLUMNS)


def replayed_ad_table(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The ad table after loading every export file in landing order with the new-days rule.

    Loading files one by one appends, for each day the table lacks, exactly
    the rows of the first file (by landed_ts, then name) that holds that day;
    NULL days always pass. That closed form needs one aggregate and two
    joins instead of one job per file.
    """
    target = read_table(spark, base_dir, "ads_published")
    rows = staged_ads(read_table(spark, base_dir, "ad_rows"), target, keep=("file_name", "landed_ts"))
    known = target.select("Day").where(F.col("Day").isNotNull()).distinct()
    appended = audit_columns(first_file_rows_per_new_day(rows, known), run_ts).select(*target.columns)
    return target.unionByName(appended)


def first_file_rows_per_new_day(rows: DataFrame, known_days: DataFrame) -> DataFrame:
    """Rows a file-by-file new-days load appends, given the days already held.

    ``rows`` carry ``file_name`` and ``landed_ts``. For each day not in
    ``known_days`` only the rows of the first file (by landed_ts, then name)
    holding it are appended; rows with a NULL day always are.
    """
    unseen = rows.join(known_days, "Day", "left_anti")
    first = (unseen.where(F.col("Day").isNotNull()).groupBy("Day")
              .agg(F.min(F.struct("landed_ts", "file_name")).getField("file_name").alias("__first")))
    dated = unseen.join(first, "Day", "left")
    return dated.where(F.col("Day").isNull() | (F.col("file_name") == F.col("__first"))).drop("__first")


def ad_campaign_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily impressions, clicks, spend, click-through rate and cost per click per campaign."""
    ads = publish_ads_new_days(spark, base_dir).where(F.col("Day").isNotNull() & F.col("Campaign_ID").isNotNull())
    agg = (ads.groupBy(F.col("Campaign_ID").alias("campaign_id"), F.col("Day").alias("day"))
              .agg(F.coalesce(F.sum("Impressions"), F.lit(0)).cast("bigint").alias("impressions"),
                   F.coalesce(F.sum("Link_Clicks"), F.lit(0)).cast("bigint").alias("clicks"),
                   F.coalesce(F.sum("Amount_Spent__USD"), F.lit(0)).cast("decimal(38,2)").alias("spend")))
    ratio = lambda a, b: F.when(F.col(b) != 0, F.col(a).cast("double") / F.col(b).cast("double"))
    return agg.withColumns({"ctr": ratio("clicks", "impressions"), "cpc": ratio("spend", "clicks")})


# Reference SQL (DuckDB dialect) for the ad loads; the tests compare each job
# with it. Cells read with NA tokens as NULL, as in staging.
def _na_cell(raw: str) -> str:
    return na_cell_sql(f"record['{raw}']")


_STAGED_ADS = f"""
SELECT file_name, landed_ts,
       CAST(try_strptime({_na_cell('Day')}, '%Y-%m-%d') AS DATE) AS "Day",
       CAST(try_strptime({_na_cell('Reporting Starts')}, '%Y-%m-%d') AS DATE) AS Reporting_Starts,
       CAST(try_strptime({_na_cell('Reporting Ends')}, '%Y-%m-%d') AS DATE) AS Reporting_Ends,
       TRY_CAST({_na_cell('Account ID')} AS BIGINT) AS Account_ID, {_na_cell('Account Name')} AS Account_Name,
       TRY_CAST({_na_cell('Campaign ID')} AS BIGINT) AS Campaign_ID, {_na_cell('Campaign Name')} AS Campaign_Name,
       TRY_CAST({_na_cell('Ad Set ID')} AS BIGINT) AS Ad_Set_ID, {_na_cell('Ad Set Name')} AS Ad_Set_Name,
       TRY_CAST({_na_cell('Ad ID')} AS BIGINT) AS Ad_ID, {_na_cell('Ad Name')} AS Ad_Name,
       TRY_CAST({_na_cell('Impressions')} AS BIGINT) AS Impressions,
       CAST(trunc(TRY_CAST({_na_cell('Link Clicks')} AS DECIMAL(38, 6))) AS BIGINT) AS Link_Clicks,
       {_na_cell('Currency')} AS Currency,
       TRY_CAST({_na_cell('Amount Spent (USD)')} AS DECIMAL(18, 2)) AS Amount_Spent__USD,
       'pdl' AS upd_user, TIMESTAMP '2024-04-01 00:00:00' AS upd_date
FROM ad_rows"""

AD_TABLE_AFTER_NEW_DAYS_SQL = f"""
WITH s AS ({_STAGED_ADS})
SELECT * FROM ads_published
UNION ALL
SELECT * EXCLUDE (file_name, landed_ts) FROM s
WHERE "Day" IS NULL OR "Day" NOT IN (SELECT "Day" FROM ads_published WHERE "Day" IS NOT NULL)"""

AD_TABLE_AFTER_ORDERED_REPLAY_SQL = f"""
WITH s AS ({_STAGED_ADS}),
fresh AS (SELECT * FROM s WHERE "Day" IS NULL
          OR "Day" NOT IN (SELECT "Day" FROM ads_published WHERE "Day" IS NOT NULL)),
ranked AS (SELECT *, first_value(file_name) OVER (PARTITION BY "Day" ORDER BY landed_ts, file_name) AS first_file
           FROM fresh)
SELECT "Day", Ad_ID, Campaign_ID, Account_ID, Impressions, Link_Clicks, Amount_Spent__USD, upd_user, upd_date
FROM ads_published
UNION ALL
SELECT "Day", Ad_ID, Campaign_ID, Account_ID, Impressions, Link_Clicks, Amount_Spent__USD, upd_user, upd_date
FROM ranked WHERE "Day" IS NULL OR file_name = first_file"""

CAMPAIGN_DAY_METRICS_SQL = f"""
WITH a AS ({AD_TABLE_AFTER_NEW_DAYS_SQL}),
g AS (SELECT Campaign_ID AS campaign_id, "Day" AS day,
             CAST(coalesce(sum(Impressions), 0) AS BIGINT) AS impressions,
             CAST(coalesce(sum(Link_Clicks), 0) AS BIGINT) AS clicks,
             CAST(coalesce(sum(Amount_Spent__USD), 0) AS DECIMAL(38, 2)) AS spend
      FROM a WHERE "Day" IS NOT NULL AND Campaign_ID IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions END AS ctr,
          CASE WHEN clicks <> 0 THEN CAST(spend AS DOUBLE) / clicks END AS cpc
FROM g"""
