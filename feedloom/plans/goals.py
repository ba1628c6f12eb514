"""What teams aimed for and what they reached, day by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.convert import iso_datetime
from ..operators.latest import latest_per_key
from .calls import AGENT_DAY_CALL_TOTALS_SQL, agent_daily_call_stats
from .landed import LANDING_ORDER, landed
from .sheets import GOAL_TABLE_SQL, SESSIONS_SET_TABLE_SQL, refresh_goal_sheets, refresh_sessions_set

AMOUNT = "decimal(38,2)"
# Measures of the report and their types, in order.
MEASURES = {"calls_goal": AMOUNT, "calls": "bigint", "sessions_goal": AMOUNT, "sessions": AMOUNT, "sales_goal": AMOUNT,
            "sales": "bigint", "volume_goal": AMOUNT, "volume": AMOUNT}


def sheet_number(text: Column) -> Column:
    """A number as people write it in sheets ($1,234.50); NULL for anything else."""
    bare = F.trim(F.translate(text, "$,", ""))
    return F.when(bare.rlike(r"^[0-9]+(\.[0-9]{1,2})?$"), bare).try_cast(AMOUNT)


def goals_vs_actuals_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's goals for calls, strategy sessions and sales beside what was reached; 0 where a day has none.

    Every source is summed by day on its own, so only few rows meet.
    """
    goals = refresh_goal_sheets(spark, base_dir).select(
        F.col("Date").alias("day"), sheet_number(F.col("Amount_of_Calls")).alias("calls_goal"),
        sheet_number(F.col("Strategy_Sessions_Set")).alias("sessions_goal"),
        sheet_number(F.col("Quantity_of_Sales")).alias("sales_goal"),
        sheet_number(F.col("Volume_Of_Sales")).alias("volume_goal"))
    sessions = refresh_sessions_set(spark, base_dir).select(
        F.col("Todays_Date").alias("day"), sheet_number(F.col("Sessions_Set")).alias("sessions"))
    calls = agent_daily_call_stats(spark, base_dir).select(F.col("call_date").alias("day"), "calls")
    orders = latest_per_key(landed(spark, base_dir, "orders").select("tenant", "id", "order_date", "total", *LANDING_ORDER),
                            ["tenant", "id"], LANDING_ORDER)
    sales = orders.select(F.to_date(iso_datetime(F.col("order_date"))).alias("day"), F.lit(1).alias("sales"),
                          F.col("total").alias("volume"))
    daily = []
    for source in (goals, sessions, calls, sales):
        own = [c for c in source.columns if c != "day"]
        daily.append(source.where("day IS NOT NULL").groupBy("day").agg(*[F.sum(c).cast(MEASURES[c]).alias(c) for c in own]))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), daily)
    return rows.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in MEASURES.items()])


def _number_sql(column: str) -> str:
    bare = f"trim(translate({column}, '$,', ''))"
    return f"CASE WHEN regexp_full_match({bare}, '[0-9]+([.][0-9]{{1,2}})?') THEN CAST({bare} AS DECIMAL(38, 2)) END"


# All sources as (day, measure, value) rows, pivoted by sums.
GOALS_AND_ACTUALS_SQL = f"""
WITH g AS ({GOAL_TABLE_SQL}), s AS ({SESSIONS_SET_TABLE_SQL}), c AS ({AGENT_DAY_CALL_TOTALS_SQL}),
o AS (SELECT * FROM crm_orders
      QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY run_ts DESC, line_no DESC, landed_path DESC) = 1),
v AS (SELECT "Date" AS day, 'calls_goal' AS m, {_number_sql("Amount_of_Calls")} AS v FROM g
      UNION ALL SELECT "Date", 'sessions_goal', {_number_sql("Strategy_Sessions_Set")} FROM g
      UNION ALL SELECT "Date", 'sales_goal', {_number_sql("Quantity_of_Sales")} FROM g
      UNION ALL SELECT "Date", 'volume_goal', {_number_sql("Volume_Of_Sales")} FROM g
      UNION ALL SELECT Todays_Date, 'sessions', {_number_sql("Sessions_Set")} FROM s
      UNION ALL SELECT call_date, 'calls', calls FROM c
      UNION ALL SELECT CAST(TRY_CAST(order_date AS TIMESTAMP) AS DATE), unnest(['sales', 'volume']), unnest([1, total]) FROM o)
SELECT day, {", ".join(f"CAST(coalesce(sum(v) FILTER (WHERE m = '{c}'), 0) AS {t}) AS {c}" for c, t in MEASURES.items())}
FROM v WHERE day IS NOT NULL GROUP BY day"""
