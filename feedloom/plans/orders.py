"""Order feed: landed order documents to the published order-item table.

A landed order document nests a contact, shipping address, payment plan and
a list of items. Publishing flattens it to one row per item, converts the
date texts, and upserts by (order id, item id), the newest landing winning.
Rows are never deleted, so an item removed from a later version stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.convert import iso_date, iso_datetime
from ..operators.flatten import flatten_to_rows, strip_chars_everywhere
from ..operators.latest import latest_per_key
from ..operators.loads import LOAD, ORDER
from ..operators.versions import mark_versions
from ..operators.publish import audit_columns
from . import DEFAULT_RUN_TS
from .landed import LANDING_COLUMNS, LANDING_ORDER, landed, latest_records

ORDER_KEYS = ["id", "order_items_id"]

# Published order-item columns and their types.
ORDER_COLUMNS = [
    ("id", "bigint"), ("order_items_id", "bigint"), ("title", "string"), ("status", "string"),
    ("recurring", "boolean"), ("total", "decimal(18,2)"), ("total_paid", "decimal(18,2)"),
    ("creation_date", "timestamp_ntz"), ("modification_date", "timestamp_ntz"),
    ("order_date", "timestamp_ntz"), ("contact_id", "bigint"), ("contact_email", "string"),
    ("contact_first_name", "string"), ("contact_last_name", "string"),
    ("contact_company_name", "string"), ("shipping_information_id", "bigint"),
    ("shipping_information_street1", "string"), ("shipping_information_city", "string"),
    ("shipping_information_zip", "string"), ("shipping_information_country", "string"),
    ("payment_plan_auto_charge", "boolean"), ("payment_plan_number_of_payments", "bigint"),
    ("payment_plan_initial_payment_date", "date"), ("payment_plan_plan_start_date", "date"),
    ("payment_plan_payment_gateway_merchant_account_id", "bigint"),
    ("payment_plan_payment_gateway_use_default", "boolean"), ("order_items_name", "string"),
    ("order_items_quantity", "bigint"), ("order_items_price", "decimal(18,2)"),
    ("order_items_discount", "decimal(18,2)"), ("order_items_product_id", "bigint"),
    ("order_items_product_name", "string"), ("order_items_product_sku", "string"),
    ("order_items_product_taxable", "boolean"), ("upd_user", "string"), ("upd_date", "timestamp_ntz"),
]
ORDER_DATETIMES = ["creation_date", "modification_date", "order_date"]
ORDER_DATES = ["payment_plan_initial_payment_date", "payment_plan_plan_start_date"]


def order_item_rows(raw: DataFrame) -> DataFrame:
    """Landed order rows to one typed row per item, landing columns kept.

    Every ';' is deleted from every text value of the document, and nothing
    else is trimmed or recased.
    """
    clean = strip_chars_everywhere(raw, ";", skip=tuple(LANDING_COLUMNS))
    flat = flatten_to_rows(clean)
    return flat.withColumns({**{c: iso_datetime(F.col(c)) for c in ORDER_DATETIMES},
                             **{c: iso_date(F.col(c)) for c in ORDER_DATES}})


def publish_orders(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Published order items, one row per (order id, item id), after upserting every landed batch."""
    latest = latest_per_key(order_item_rows(landed(spark, base_dir, "orders")), ORDER_KEYS, LANDING_ORDER)
    return audit_columns(latest, run_ts).select(*[F.col(n).cast(t).alias(n) for n, t in ORDER_COLUMNS])


def order_batch(raw: DataFrame, run_ts: Column) -> DataFrame:
    """Landed orders as a batch to upsert: published columns, and what makes a row newer than others of its key."""
    rows = audit_columns(order_item_rows(raw).withColumn(ORDER, F.struct(*LANDING_ORDER)), run_ts)
    return rows.select(*[F.col(n).cast(t).alias(n) for n, t in ORDER_COLUMNS], ORDER, *[c for c in raw.columns if c == LOAD])


def order_key_rows(raw: DataFrame) -> DataFrame:
    """(landed_path, run_ts, id, order_items_id) per flattened row, without the payload."""
    return raw.select("landed_path", "run_ts", "id",
                      F.explode_outer(F.col("order_items").getField("id")).alias("order_items_id"))


def check_order_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order keys that are NULL or repeated within one landed file."""
    keys = order_key_rows(landed(spark, base_dir, "orders"))
    counted = keys.groupBy("landed_path", "id", "order_items_id").agg(F.count("*").alias("n_rows"))
    return (counted.where(F.col("id").isNull() | (F.col("n_rows") > 1))
                   .withColumn("reason", F.when(F.col("id").isNull(), "null").otherwise("duplicate")))


def upsert_impact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows inserted and replaced by each landed file, applied in landing order.

    A key is inserted by the first file (by run_ts, then path) that holds it
    and replaced by every later one, so the counts follow from each key's
    first file: one aggregate and one join, with no per-file loop.
    """
    keys = order_key_rows(landed(spark, base_dir, "orders")).distinct()
    first = (keys.groupBy("id", "order_items_id")
                 .agg(F.min(F.struct("run_ts", "landed_path")).alias("first")))
    j = keys.alias("k").join(first.alias("f"),
                             F.col("k.id").eqNullSafe(F.col("f.id"))
                             & F.col("k.order_items_id").eqNullSafe(F.col("f.order_items_id")))
    is_first = F.col("f.first.landed_path") == F.col("k.landed_path")
    return (j.groupBy(F.col("k.landed_path").alias("landed_path"), F.col("k.run_ts").alias("run_ts"))
              .agg(F.count_if(is_first).alias("inserted"), F.count_if(~is_first).alias("replaced"))
              .withColumn("affected", F.col("inserted") + 2 * F.col("replaced")))


def order_revenue_by_product_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly item revenue per product from the published order lines."""
    items = publish_orders(spark, base_dir).where(F.col("order_items_id").isNotNull())
    line = (F.col("order_items_price") * F.col("order_items_quantity") - F.col("order_items_discount"))
    return (items.groupBy(F.col("order_items_product_id").alias("product_id"),
                          F.trunc(F.to_date("order_date"), "month").alias("month"))
                 .agg(F.count("*").alias("items"),
                      F.sum("order_items_quantity").alias("quantity"),
                      F.sum(line).cast("decimal(38,2)").alias("revenue")))


def receivables_month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """What customers owed at each month's end, as the order table stood then.

    An order's state at a month's end is its latest landing so far. Each state
    counts as its difference from the one before, so a month's figures are a
    running sum over few rows and no month reads the table again.
    """
    key = ["tenant", "id"]
    month = F.trunc("run_ts", "month").cast("date").alias("month")
    rows = landed(spark, base_dir, "orders").select(*LANDING_COLUMNS, "id", "total", "total_paid", month)
    states = latest_per_key(rows, [*key, "month"], LANDING_ORDER)
    zero = F.lit(0).cast("decimal(38,2)")
    owed = F.greatest(F.coalesce("total", zero) - F.coalesce("total_paid", zero), zero)
    before = Window.partitionBy(*key).orderBy("month")
    states = states.withColumn("owed", owed).withColumn("was", F.lag("owed").over(before))
    was = F.coalesce("was", zero)
    changes = states.groupBy("tenant", "month").agg(
        F.count_if(F.col("was").isNull()).alias("orders"),
        F.sum((F.col("owed") > 0).cast("long") - (was > 0).cast("long")).alias("open_orders"),
        F.sum(F.col("owed") - was).cast("decimal(38,2)").alias("open_amount"))
    last = rows.agg(F.max("month")).first()[0]
    by_month = Window.partitionBy("tenant").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last).cast("date"))
    totals = changes.select(
        "tenant", F.sum("orders").over(so_far).alias("orders"), F.sum("open_orders").over(so_far).alias("open_orders"),
        F.sum("open_amount").over(so_far).cast("decimal(38,2)").alias("open_amount"),
        F.sequence("month", until, F.expr("INTERVAL 1 MONTH")).alias("months"))
    return totals.select("tenant", F.explode("months").alias("month"), "orders", "open_orders", "open_amount")


def order_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions of each order across landings, with first and last status and amount paid.

    A row is a new version when its document differs from the previous row
    of the same id in landing order (NULLs equal, nested values compared
    fully); :func:`mark_versions` finds those rows without giving any id a
    task of its own. First and last rows are aggregates.
    """
    raw = landed(spark, base_dir, "orders")
    compare = [c for c in raw.columns if c not in LANDING_COLUMNS]
    marked = mark_versions(raw, ["id"], LANDING_ORDER, compare)
    order = F.struct(*LANDING_ORDER)
    return (marked.groupBy("id")
                  .agg(F.sum("is_new").cast("int").alias("versions"),
                       F.min("run_ts").alias("first_landed"),
                       F.max("run_ts").alias("last_landed"),
                       F.min_by("status", order).alias("status_first"),
                       F.max_by("status", order).alias("status_last"),
                       F.min_by("total_paid", order).alias("total_paid_first"),
                       F.max_by("total_paid", order).alias("total_paid_last")))


def contact_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contact: orders, total paid and latest order date.

    Orders are aggregated per contact before the join, so a house contact
    that holds a large share of the orders reaches the join as one row.
    """
    orders = latest_records(landed(spark, base_dir, "orders")
                            .select("id", "contact.id", "total_paid", "order_date", *LANDING_ORDER)
                            .toDF("id", "contact_id", "total_paid", "order_date", *LANDING_ORDER))
    per_contact = (orders.groupBy(F.col("contact_id").alias("id"))
                         .agg(F.count("*").alias("n_orders"),
                              F.sum("total_paid").alias("total_paid"),
                              F.max(iso_datetime(F.col("order_date"))).alias("last_order_date")))
    contacts = landed(spark, base_dir, "contacts").select("id").distinct()
    j = contacts.join(per_contact, "id", "left")
    return j.select("id",
                    F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
                    F.coalesce(F.col("total_paid"), F.lit(0)).cast("decimal(38,2)").alias("total_paid"),
                    F.col("last_order_date"))


# Reference SQL (DuckDB dialect) for the order checks and reports; the tests
# compare each job with it.
ORDER_KEY_VIOLATIONS_SQL = """
WITH k AS (
  SELECT landed_path, id,
         unnest(CASE WHEN order_items IS NULL OR len(order_items) = 0 THEN [CAST(NULL AS BIGINT)]
                     ELSE list_transform(order_items, lambda x: x.id) END) AS order_items_id
  FROM crm_orders)
SELECT landed_path, id, order_items_id, count(*) AS n_rows,
       CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS reason
FROM k GROUP BY landed_path, id, order_items_id
HAVING count(*) > 1 OR id IS NULL"""

CONTACT_ORDER_TOTALS_SQL = """
WITH o AS (SELECT * FROM crm_orders
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, line_no DESC, landed_path DESC) = 1),
p AS (SELECT o.contact.id AS cid, count(*) AS n, sum(total_paid) AS tp,
             max(TRY_CAST(order_date AS TIMESTAMP)) AS lod FROM o GROUP BY 1),
c AS (SELECT DISTINCT id FROM crm_contacts)
SELECT c.id, CAST(coalesce(p.n, 0) AS BIGINT) AS n_orders, CAST(coalesce(p.tp, 0) AS DECIMAL(38, 2)) AS total_paid,
       p.lod AS last_order_date
FROM c LEFT JOIN p ON c.id = p.cid"""

# The published order-item table, as reference SQL: flatten, delete ';',
# type the dates, keep the latest landing per (id, item id).
PUBLISHED_ORDER_ITEMS_SQL = """
WITH r AS (SELECT DISTINCT * FROM crm_orders),
f AS (
  SELECT r.run_ts, r.line_no, r.landed_path, r.id,
         replace(r.title, ';', '') AS title, replace(r.status, ';', '') AS status, r.recurring, r.total, r.total_paid,
         TRY_CAST(replace(r.creation_date, ';', '') AS TIMESTAMP) AS creation_date,
         TRY_CAST(replace(r.modification_date, ';', '') AS TIMESTAMP) AS modification_date,
         TRY_CAST(replace(r.order_date, ';', '') AS TIMESTAMP) AS order_date,
         r.contact.id AS contact_id, replace(r.contact.email, ';', '') AS contact_email,
         replace(r.contact.first_name, ';', '') AS contact_first_name,
         replace(r.contact.last_name, ';', '') AS contact_last_name,
         replace(r.contact.company_name, ';', '') AS contact_company_name,
         r.shipping_information.id AS shipping_information_id,
         replace(r.shipping_information.street1, ';', '') AS shipping_information_street1,
         replace(r.shipping_information.city, ';', '') AS shipping_information_city,
         replace(r.shipping_information.zip, ';', '') AS shipping_information_zip,
         replace(r.shipping_information.country, ';', '') AS shipping_information_country,
         r.payment_plan.auto_charge AS payment_plan_auto_charge,
         r.payment_plan.number_of_payments AS payment_plan_number_of_payments,
         TRY_CAST(replace(r.payment_plan.initial_payment_date, ';', '') AS DATE) AS payment_plan_initial_payment_date,
         TRY_CAST(replace(r.payment_plan.plan_start_date, ';', '') AS DATE) AS payment_plan_plan_start_date,
         r.payment_plan.payment_gateway.merchant_account_id AS payment_plan_payment_gateway_merchant_account_id,
         r.payment_plan.payment_gateway.use_default AS payment_plan_payment_gateway_use_default,
         unnest(CASE WHEN r.order_items IS NULL OR len(r.order_items) = 0 THEN [NULL] ELSE r.order_items END) AS it
  FROM r),
g AS (
  SELECT * EXCLUDE (it), it.id AS order_items_id, replace(it.name, ';', '') AS order_items_name,
         it.quantity AS order_items_quantity, it.price AS order_items_price, it.discount AS order_items_discount,
         it.product.id AS order_items_product_id, replace(it.product.name, ';', '') AS order_items_product_name,
         replace(it.product.sku, ';', '') AS order_items_product_sku, it.product.taxable AS order_items_product_taxable
  FROM f)
SELECT id, order_items_id, title, status, recurring, total, total_paid, creation_date, modification_date, order_date,
       contact_id, contact_email, contact_first_name, contact_last_name, contact_company_name,
       shipping_information_id, shipping_information_street1, shipping_information_city,
       shipping_information_zip, shipping_information_country, payment_plan_auto_charge,
       payment_plan_number_of_payments, payment_plan_initial_payment_date, payment_plan_plan_start_date,
       payment_plan_payment_gateway_merchant_account_id, payment_plan_payment_gateway_use_default,
       order_items_name, order_items_quantity, order_items_price, order_items_discount, order_items_product_id,
       order_items_product_name, order_items_product_sku, order_items_product_taxable,
       'pdl' AS upd_user, TIMESTAMP '2024-04-01 00:00:00' AS upd_date
FROM g
QUALIFY row_number() OVER (PARTITION BY id, order_items_id ORDER BY run_ts DESC, line_no DESC, landed_path DESC) = 1"""

PRODUCT_MONTH_REVENUE_SQL = f"""
SELECT order_items_product_id AS product_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(*) AS items, CAST(sum(order_items_quantity) AS BIGINT) AS quantity,
       CAST(sum(order_items_price * order_items_quantity - order_items_discount) AS DECIMAL(38, 2)) AS revenue
FROM ({PUBLISHED_ORDER_ITEMS_SQL}) WHERE order_items_id IS NOT NULL GROUP BY 1, 2"""

ORDER_FILE_UPSERT_COUNTS_SQL = """
WITH k AS (
  SELECT DISTINCT landed_path, run_ts, id,
         unnest(CASE WHEN order_items IS NULL OR len(order_items) = 0 THEN [CAST(NULL AS BIGINT)]
                     ELSE list_transform(order_items, lambda x: x.id) END) AS item
  FROM crm_orders),
f AS (SELECT *, first_value(landed_path) OVER (PARTITION BY id, item ORDER BY run_ts, landed_path) AS first_path
      FROM k)
SELECT landed_path, run_ts, count(*) FILTER (WHERE landed_path = first_path) AS inserted,
       count(*) FILTER (WHERE landed_path <> first_path) AS replaced,
       count(*) FILTER (WHERE landed_path = first_path) + 2 * count(*) FILTER (WHERE landed_path <> first_path)
         AS affected
FROM f GROUP BY landed_path, run_ts"""

ORDER_VERSION_SUMMARY_SQL = """
WITH p AS (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (landed_path, line_no, tenant, run_ts))) AS payload
           FROM crm_orders),
m AS (SELECT *, CASE WHEN lag(payload) OVER w IS NULL OR payload IS DISTINCT FROM lag(payload) OVER w
                     THEN 1 ELSE 0 END AS new
      FROM p WINDOW w AS (PARTITION BY id ORDER BY run_ts, line_no, landed_path)),
f AS (SELECT id, run_ts, status, total_paid FROM m
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts, line_no, landed_path) = 1),
l AS (SELECT id, run_ts, status, total_paid FROM m
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, line_no DESC, landed_path DESC) = 1),
g AS (SELECT id, CAST(sum(new) AS INTEGER) AS versions FROM m GROUP BY id)
SELECT g.id, g.versions, f.run_ts AS first_landed, l.run_ts AS last_landed, f.status AS status_first,
       l.status AS status_last, f.total_paid AS total_paid_first, l.total_paid AS total_paid_last
FROM g JOIN f USING (id) JOIN l USING (id)"""

# Each month's end read for itself: the latest landing per order before the next month began.
MONTH_END_RECEIVABLES_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(run_ts)), date_trunc('month', max(run_ts)),
                                              INTERVAL 1 MONTH)) AS DATE) AS month FROM crm_orders),
s AS (SELECT month, o.* FROM m JOIN crm_orders o ON o.run_ts < month + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY month, tenant, id ORDER BY run_ts DESC, line_no DESC, landed_path DESC) = 1),
d AS (SELECT tenant, month, CAST(coalesce(total, 0) AS DECIMAL(38, 2)) - coalesce(total_paid, 0) AS owed FROM s)
SELECT tenant, month, count(*) AS orders, count(*) FILTER (WHERE owed > 0) AS open_orders,
       CAST(coalesce(sum(owed) FILTER (WHERE owed > 0), 0) AS DECIMAL(38, 2)) AS open_amount
FROM d GROUP BY 1, 2"""
