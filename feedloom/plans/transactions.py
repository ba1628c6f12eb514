"""Transaction feed: two array levels (orders, then their items) to one row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.convert import iso_datetime
from ..operators.flatten import flatten_to_rows, strip_chars_everywhere
from ..operators.latest import latest_per_key
from ..operators.publish import audit_columns
from . import DEFAULT_RUN_TS
from .landed import LANDING_COLUMNS, LANDING_ORDER, landed, latest_records

TRANSACTION_KEYS = ["id", "orders_id", "orders_order_items_id"]
# Published transaction-item columns and their types.
TRANSACTION_COLUMNS = [
    ("id", "bigint"), ("orders_id", "bigint"), ("orders_order_items_id", "bigint"),
    ("contact_id", "bigint"), ("payment_id", "bigint"), ("amount", "decimal(18,2)"),
    ("currency", "string"), ("gateway", "string"), ("type", "string"), ("status", "string"),
    ("transaction_date", "timestamp_ntz"), ("test", "boolean"), ("orders_title", "string"),
    ("orders_status", "string"), ("orders_total", "decimal(18,2)"), ("orders_order_date", "timestamp_ntz"),
    ("orders_order_items_name", "string"), ("orders_order_items_quantity", "bigint"),
    ("orders_order_items_price", "decimal(18,2)"), ("orders_order_items_product_id", "bigint"),
    ("upd_user", "string"), ("upd_date", "timestamp_ntz"),
]


def transaction_item_rows(raw: DataFrame) -> DataFrame:
    """Landed transactions flattened through orders and their items, dates typed."""
    clean = strip_chars_everywhere(raw, ";", skip=tuple(LANDING_COLUMNS))
    flat = flatten_to_rows(clean)
    return flat.withColumns({"transaction_date": iso_datetime(F.col("transaction_date")),
                             "orders_order_date": iso_datetime(F.col("orders_order_date"))})


def publish_transactions(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Published transaction items, one row per (transaction, order, item)."""
    rows = transaction_item_rows(landed(spark, base_dir, "transactions"))
    needed = [n for n, _ in TRANSACTION_COLUMNS if n not in ("upd_user", "upd_date")]
    latest = latest_per_key(rows.select(*needed, *LANDING_ORDER), TRANSACTION_KEYS, LANDING_ORDER)
    return audit_columns(latest, run_ts).select(*[F.col(n).cast(t).alias(n) for n, t in TRANSACTION_COLUMNS])


def transaction_amount_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions whose amount differs from their orders' total, or that carry no orders."""
    t = latest_records(landed(spark, base_dir, "transactions").select("id", "amount", "orders", *LANDING_ORDER))
    orders = F.coalesce(F.col("orders"), F.array())
    total = F.aggregate(orders, F.lit(None).cast("decimal(38,2)"),
                        lambda acc, o: F.when(o["total"].isNull(), acc)
                                        .otherwise(F.coalesce(acc, F.lit(0).cast("decimal(38,2)")) + o["total"]))
    out = t.select("id", "amount", F.size(orders).cast("int").alias("n_orders"),
                   total.cast("decimal(38,2)").alias("orders_total"))
    return out.where(F.col("orders_total").isNull() | F.col("amount").isNull()
                     | (F.col("orders_total") != F.col("amount")))


# Reference SQL (DuckDB dialect) for the amount check; the tests compare the
# job with it.
TRANSACTION_TOTAL_MISMATCHES_SQL = """
WITH t AS (SELECT * FROM crm_transactions
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, line_no DESC, landed_path DESC) = 1),
s AS (SELECT id, amount, CAST(coalesce(len(orders), 0) AS INTEGER) AS n_orders,
             CAST(list_sum(list_transform(orders, lambda o: o.total)) AS DECIMAL(38, 2)) AS orders_total FROM t)
SELECT * FROM s WHERE orders_total IS NULL OR amount IS NULL OR orders_total <> amount"""

# The published transaction-item table, as reference SQL: two array levels,
# ';' deleted, dates typed, the latest landing per key kept.
PUBLISHED_TRANSACTION_ITEMS_SQL = """
WITH r AS (SELECT DISTINCT * FROM crm_transactions),
a AS (
  SELECT run_ts, line_no, landed_path, id, contact_id, payment_id, amount,
         replace(currency, ';', '') AS currency, replace(gateway, ';', '') AS gateway,
         replace("type", ';', '') AS "type", replace(status, ';', '') AS status,
         TRY_CAST(replace(transaction_date, ';', '') AS TIMESTAMP) AS transaction_date, test,
         unnest(CASE WHEN orders IS NULL OR len(orders) = 0 THEN [NULL] ELSE orders END) AS o
  FROM r),
b AS (
  SELECT * EXCLUDE (o), o.id AS orders_id, replace(o.title, ';', '') AS orders_title,
         replace(o.status, ';', '') AS orders_status, o.total AS orders_total,
         TRY_CAST(replace(o.order_date, ';', '') AS TIMESTAMP) AS orders_order_date,
         unnest(CASE WHEN o.order_items IS NULL OR len(o.order_items) = 0 THEN [NULL] ELSE o.order_items END) AS it
  FROM a)
SELECT id, orders_id, it.id AS orders_order_items_id, contact_id, payment_id, amount, currency, gateway, "type",
       status, transaction_date, test, orders_title, orders_status, orders_total, orders_order_date,
       replace(it.name, ';', '') AS orders_order_items_name, it.quantity AS orders_order_items_quantity,
       it.price AS orders_order_items_price, it.product.id AS orders_order_items_product_id,
       'pdl' AS upd_user, TIMESTAMP '2024-04-01 00:00:00' AS upd_date
FROM b
QUALIFY row_number() OVER (PARTITION BY id, orders_id, it.id ORDER BY run_ts DESC, line_no DESC, landed_path DESC) = 1"""
