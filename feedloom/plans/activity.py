"""What happened with a contact: orders, transactions and calls together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.convert import iso_datetime
from ..operators.asof import with_latest_event
from ..operators.sinks import stored
from ..operators.versions import running_position
from .calls import UNIQUE_CALLS_SQL, unique_calls
from .landed import LANDING_ORDER, landed, latest_records

CREDIT_DAYS = 7
CONTACT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def _latest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = landed(spark, base_dir, "orders").select(
        "id", F.col("contact.id").alias("contact_id"), "order_date", "total_paid", *LANDING_ORDER)
    return latest_records(orders).select("id", "contact_id", iso_datetime(F.col("order_date")).alias("event_time"), "total_paid")


def _contact_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call once, with the contact that its CRM id names."""
    contact = F.when(F.col("crm_id").rlike(CONTACT_PATTERN), F.col("crm_id").try_cast("bigint"))
    calls = unique_calls(spark, base_dir, {"crm_id": "Ext CRMID"}, {"member": "Member"})
    return calls.select(contact.alias("contact_id"), F.col("call_time").alias("event_time"), "call_id", "member")


def contact_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """One chronological list of activities per contact, as an agent reads it before calling.

    Activities without a contact or a readable time are left out. ``seq``
    counts a contact's activities from 1 by time, kind and reference.
    """
    payments = landed(spark, base_dir, "transactions").select("id", "contact_id", "transaction_date", "amount", *LANDING_ORDER)
    orders = _latest_orders(spark, base_dir).select(
        "contact_id", "event_time", F.lit("order").alias("kind"), F.col("id").cast("string").alias("ref"),
        F.col("total_paid").alias("amount"))
    payments = latest_records(payments).select(
        "contact_id", iso_datetime(F.col("transaction_date")).alias("event_time"), F.lit("transaction").alias("kind"),
        F.col("id").cast("string").alias("ref"), "amount")
    calls = _contact_calls(spark, base_dir).select(
        "contact_id", "event_time", F.lit("call").alias("kind"), F.col("call_id").alias("ref"),
        F.lit(None).cast("decimal(18,2)").alias("amount"))
    activities = orders.unionByName(payments).unionByName(calls).where("contact_id IS NOT NULL AND event_time IS NOT NULL")
    # Positions need the activities several times; stored, they are read from the landed tables once.
    placed = running_position(stored(activities, "activities"), ["contact_id"], ["event_time", "kind", "ref"], "amount")
    return placed.select("contact_id", F.col("position").cast("bigint").alias("seq"), "event_time", "kind", "ref", "amount")


def credit_orders_to_calls(spark: SparkSession, base_dir: str, days: int = CREDIT_DAYS) -> DataFrame:
    """Each order with the last call to its contact in the ``days`` before it, if there was one."""
    orders = _latest_orders(spark, base_dir)
    credited = with_latest_event(orders, _contact_calls(spark, base_dir), "contact_id", "event_time", "call")
    recent = F.col("call.event_time") >= F.col("event_time") - F.make_dt_interval(F.lit(days))
    return credited.select(F.col("id").alias("order_id"), "contact_id", F.col("event_time").alias("order_time"), "total_paid",
                           *[F.when(recent, F.col(f"call.{c}")).alias(n) for c, n in
                             [("call_id", "call_id"), ("event_time", "call_time"), ("member", "member")]])


# Reference SQL (DuckDB dialect); the tests compare each job with it.
_LATEST_ORDERS_SQL = """
SELECT id, contact.id AS contact_id, TRY_CAST(order_date AS TIMESTAMP) AS order_time, total_paid FROM crm_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, line_no DESC, landed_path DESC) = 1"""

_CONTACT_CALLS_SQL = f"""
SELECT call_id, call_time, TRY_CAST(crm_id AS BIGINT) AS contact_id, raw_member AS member
FROM ({UNIQUE_CALLS_SQL}) WHERE call_time IS NOT NULL"""

CONTACT_ACTIVITIES_SQL = f"""
WITH a AS (
  SELECT contact_id, order_time AS event_time, 'order' AS kind, CAST(id AS VARCHAR) AS ref, total_paid AS amount
  FROM ({_LATEST_ORDERS_SQL})
  UNION ALL
  SELECT contact_id, TRY_CAST(transaction_date AS TIMESTAMP), 'transaction', CAST(id AS VARCHAR), amount
  FROM (SELECT * FROM crm_transactions
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, line_no DESC, landed_path DESC) = 1)
  UNION ALL
  SELECT contact_id, call_time, 'call', call_id, NULL FROM ({_CONTACT_CALLS_SQL}))
SELECT contact_id, row_number() OVER (PARTITION BY contact_id ORDER BY event_time, kind, ref) AS seq,
       event_time, kind, ref, amount
FROM a WHERE contact_id IS NOT NULL AND event_time IS NOT NULL"""

ORDERS_WITH_LAST_CALL_SQL = f"""
WITH o AS ({_LATEST_ORDERS_SQL}), c AS ({_CONTACT_CALLS_SQL})
SELECT o.id AS order_id, o.contact_id, o.order_time, o.total_paid, c.call_id, c.call_time, c.member
FROM o LEFT JOIN c ON o.contact_id = c.contact_id AND c.call_time <= o.order_time
                  AND c.call_time >= o.order_time - INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY c.call_time DESC NULLS LAST, c.call_id DESC) = 1"""
