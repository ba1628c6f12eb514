"""Typed published tables of the CRM entities, from their landed response pages.

Each landing (a tenant's run) counts with the pages that it really returned. A
record becomes one row, or one per element of a nested list; fields of nested
objects are named ``<object>_<field>``. Rows are upserted in landing order: the last row of a
key replaces the earlier one whole, and keys that a later landing lacks stay.
``;`` is deleted from text; missing values and those that don't fit are NULL.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.convert import iso_date, iso_datetime
from ..operators.latest import latest_per_key
from ..operators.loads import LOAD, ORDER, published_table, table_state, upsert_rows
from ..operators.publish import audit_columns
from ..operators.sinks import stored
from ..session import shared_dir
from ..sources.envelopes import assemble_cursor, explode_records, with_records
from ..sources.tables import read_table
from . import DEFAULT_RUN_TS


def _typed(source: Column, path: str, kind: str) -> Column:
    if kind == "string":
        return F.translate(F.try_variant_get(source, path, "string"), ";", "")
    if kind == "timestamp_ntz":
        return iso_datetime(F.try_variant_get(source, path, "string"))
    if kind == "date":
        return iso_date(F.try_variant_get(source, path, "string"))
    return F.try_variant_get(source, path, kind)


class Entity(NamedTuple):
    """How records of one API become rows.

    ``columns`` lists names and types after ``tenant``; ``objects`` are the
    record's nested objects; ``rows_of`` is a nested list whose elements become
    rows (one row without them if it is empty). Rows are named by ``keys``.
    """

    api: str
    keys: list[str]
    columns: str
    objects: tuple[str, ...] = ()
    rows_of: str | None = None

    @property
    def table_keys(self) -> list[str]:
        return ["tenant", *self.keys]


# What makes a row newer than another of its key: its landing, then its place there.
PLACE = ["run_ts", "page_no", "pos", "place"]


def landed_records(pages: DataFrame) -> DataFrame:
    """The records of the pages that each landing really returned."""
    return explode_records(assemble_cursor(with_records(pages)))


def entity_rows(records: DataFrame, entity: Entity) -> DataFrame:
    """An entity's typed rows from landed records, each with its ``_order``; their keys can be NULL."""
    records = records.where(F.col("api") == entity.api)
    rows_of = entity.rows_of
    if rows_of:
        elements = F.try_variant_get("record", f"$.{rows_of}", "array<variant>")
        records = records.select("*", F.posexplode_outer(elements).alias("place", "element"))
    else:
        records = records.withColumn("place", F.lit(0))
    values = []
    for name, kind in (c.split() for c in re.split(r",\s+", entity.columns)):
        source, path = F.col("record"), f"$.{name}"
        if name == rows_of:
            source, path = F.col("element"), "$"
        elif rows_of and name.startswith(f"{rows_of}_"):
            source, path = F.col("element"), f"$.{name[len(rows_of) + 1:]}"
        for o in entity.objects:
            if name.startswith(f"{o}_"):
                path = f"$.{o}.{name[len(o) + 1:]}"
        values.append(_typed(source, path, kind).alias(name))
    return records.select("tenant", *values, F.struct(*PLACE).alias("_order"))


def with_key(rows: DataFrame, entity: Entity) -> DataFrame:
    """The rows that a table can hold: those whose first key isn't NULL."""
    return rows.where(F.col(entity.keys[0]).isNotNull()) if entity.keys else rows


def entity_table(pages: DataFrame, entity: Entity, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The published table of one entity."""
    rows = with_key(entity_rows(landed_records(pages.where(F.col("api") == entity.api)), entity), entity)
    return audit_columns(latest_per_key(rows, entity.table_keys, ["_order"]).drop("_order"), run_ts)


TAGS = Entity("tags", ["id"], """
    id bigint, name string, description string, category_id bigint, category_name string, category_description
    string""", objects=("category",))
COMPANIES = Entity("companies", ["id"], """
    id bigint, website string, address_line1 string, address_line2 string, address_locality string,
    address_region string, address_zip_code string, address_zip_four string, address_country_code string,
    email_address string, company_name string, phone_number_number string, phone_number_extension string,
    phone_number_type string, email_status string, email_opted_in boolean""", objects=("address", "phone_number"))
OPPORTUNITIES = Entity("opportunities", ["id"], """
    id bigint, affiliate_id bigint, stage_id bigint, contact_id bigint, include_in_forecast bigint, user_id
    bigint, last_updated timestamp_ntz, opportunity_notes string, opportunity_title string, date_created
    timestamp_ntz, estimated_close_date timestamp_ntz, next_action_notes string, stage_name string,
    stage_details string, next_action_date timestamp_ntz, contact_email string, contact_first_name string,
    contact_last_name string, contact_company_name string, contact_job_title string, contact_phone_number
    string, projected_revenue_low decimal(18,2), user_first_name string, user_last_name string,
    projected_revenue_high decimal(18,2)""", objects=("contact", "stage", "user"))
PRODUCTS = Entity("products", ["id", "subscription_plans_id"], """
    id bigint, subscription_plans_id bigint, status bigint, sub_category_id bigint, sku string, url string,
    product_name string, product_desc string, product_price decimal(18,2), product_short_desc string,
    subscription_plans_cycle string, subscription_plans_frequency bigint, subscription_plans_url string,
    subscription_plans_active boolean, subscription_plans_subscription_plan_name string,
    subscription_plans_number_of_cycles bigint, subscription_plans_plan_price decimal(18,2),
    subscription_plans_subscription_plan_index bigint, subscription_only boolean""", rows_of="subscription_plans")
SUBSCRIPTIONS = Entity("subscriptions", ["id"], """
    id bigint, quantity bigint, contact_id bigint, product_id bigint, subscription_plan_id bigint,
    billing_frequency bigint, payment_gateway_id bigint, credit_card_id bigint, sale_affiliate_id bigint,
    billing_amount decimal(18,2), billing_cycle string, start_date date, next_bill_date date, end_date date,
    active boolean, auto_charge boolean, use_default_payment_gateway boolean, allow_tax boolean""")
CAMPAIGNS = Entity("campaigns", ["id"], """
    id bigint, active_contact_count bigint, completed_contact_count bigint, error_message boolean, date_created
    timestamp_ntz, name string, published_time_zone string, time_zone string, published_date timestamp_ntz,
    published_status boolean""")
AFFILIATES = Entity("affiliates", ["id"], """
    id bigint, contact_id bigint, parent_id bigint, track_leads_for bigint, code string, name string, status
    string, notify_on_lead boolean, notify_on_sale boolean""")
AFFILIATE_COMMISSIONS = Entity("affiliateCommissions", ["invoice_id"], """
    invoice_id bigint, contact_id bigint, sales_affiliate_id bigint, amount_earned decimal(18,2), description
    string, contact_first_name string, contact_last_name string, date_earned timestamp_ntz, sold_by_first_name
    string, sold_by_last_name string, product_name string""")
AFFILIATE_PROGRAMS = Entity("affiliatePrograms", ["id"], """
    id bigint, priority bigint, affiliate_id bigint, name string, notes string""")
AFFILIATE_REDIRECTS = Entity("affiliateRedirects", ["id", "program_ids"], """
    id bigint, program_ids bigint, affiliate_id bigint, name string, local_url_code string, redirect_url string""", rows_of="program_ids")
AFFILIATE_MODEL = Entity("affiliateModel", ["id"], """
    id bigint, label string, record_type string, field_type string, field_name string""")
FILES = Entity("files", ["id"], """
    id bigint, file_size bigint, created_by bigint, contact_id bigint, category string, date_created date,
    last_updated date, file_name string, remote_file_key string, file_box_type string, download_url string,
    public boolean""")
MERCHANTS = Entity("merchants", ["merchant_accounts_id"], """
    merchant_accounts_id bigint, default_merchant_account bigint, merchant_accounts_type string,
    merchant_accounts_account_name string, merchant_accounts_is_test boolean""", rows_of="merchant_accounts")
USER_INFO = Entity("userInfo", ["global_user_id"], """
    global_user_id bigint, sub string, email string, given_name string, family_name string, middle_name string,
    preferred_name string""")
ACCOUNT_PROFILE = Entity("accountProfile", [], """
    address_postal_code string, address_zip_code string, name string, email string, website string, phone
    string, address_line1 string, address_line2 string, address_locality string, address_region string,
    address_field string, address_zip_four string, address_country_code string, phone_ext string, time_zone
    string, logo_url string, currency_code string, language_tag string, business_type string,
    business_primary_color string, business_secondary_color string""", objects=("address",))

ENTITIES = [
    TAGS, COMPANIES, OPPORTUNITIES, PRODUCTS, SUBSCRIPTIONS, CAMPAIGNS, AFFILIATES, AFFILIATE_COMMISSIONS,
    AFFILIATE_PROGRAMS, AFFILIATE_REDIRECTS, AFFILIATE_MODEL, FILES, MERCHANTS, USER_INFO, ACCOUNT_PROFILE,
]


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "entity_pages")


def publish_tags(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Contact tags with their category."""
    return entity_table(_pages(spark, base_dir), TAGS, run_ts)


def publish_companies(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Companies with their address and phone number."""
    return entity_table(_pages(spark, base_dir), COMPANIES, run_ts)


def publish_opportunities(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Sales opportunities with their contact, stage and owner."""
    return entity_table(_pages(spark, base_dir), OPPORTUNITIES, run_ts)


def publish_products(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The product catalogue, one row per product and subscription plan."""
    return entity_table(_pages(spark, base_dir), PRODUCTS, run_ts)


def publish_subscriptions(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Customer subscriptions with their billing terms and dates."""
    return entity_table(_pages(spark, base_dir), SUBSCRIPTIONS, run_ts)


def publish_campaigns(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Marketing campaigns with their contact counts and publication state."""
    return entity_table(_pages(spark, base_dir), CAMPAIGNS, run_ts)


def publish_affiliates(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Affiliates with their parent, code and notification settings."""
    return entity_table(_pages(spark, base_dir), AFFILIATES, run_ts)


def publish_affiliate_commissions(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Commissions that affiliates earned, by invoice."""
    return entity_table(_pages(spark, base_dir), AFFILIATE_COMMISSIONS, run_ts)


def publish_affiliate_programs(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Affiliate programs with their priority and notes."""
    return entity_table(_pages(spark, base_dir), AFFILIATE_PROGRAMS, run_ts)


def publish_affiliate_redirects(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Affiliate redirect links, one row per link and program."""
    return entity_table(_pages(spark, base_dir), AFFILIATE_REDIRECTS, run_ts)


def publish_affiliate_model(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Custom fields defined for affiliates."""
    return entity_table(_pages(spark, base_dir), AFFILIATE_MODEL, run_ts)


def publish_files(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Metadata of files stored for contacts."""
    return entity_table(_pages(spark, base_dir), FILES, run_ts)


def publish_merchants(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Each tenant's merchant accounts, one row per account."""
    return entity_table(_pages(spark, base_dir), MERCHANTS, run_ts)


def publish_user_info(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The CRM users behind each tenant's connection."""
    return entity_table(_pages(spark, base_dir), USER_INFO, run_ts)


def publish_account_profile(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Each tenant's current account profile."""
    return entity_table(_pages(spark, base_dir), ACCOUNT_PROFILE, run_ts)


# The fields that name a row of each entity's table; an element's own fields follow the name of its list.
ENTITY_KEYS = {
    "accountProfile": [], "affiliateCommissions": ["invoice_id"], "affiliateModel": ["id"], "affiliatePrograms": ["id"],
    "affiliateRedirects": ["id", "program_ids"], "affiliates": ["id"], "campaigns": ["id"], "companies": ["id"],
    "files": ["id"], "merchants": ["merchant_accounts.id"], "opportunities": ["id"],
    "products": ["id", "subscription_plans.id"], "subscriptions": ["id"], "tags": ["id"], "userInfo": ["global_user_id"],
}
ENTITY_LISTS = {"affiliateRedirects": "program_ids", "merchants": "merchant_accounts", "products": "subscription_plans"}


def _by_api(values: dict[str, Column]) -> Column:
    """The value that belongs to the row's API, NULL for all others."""
    return F.coalesce(*[F.when(F.col("api") == api, v) for api, v in values.items()])


def _key(api: str, place: int) -> Column:
    names, rows_of = ENTITY_KEYS[api], ENTITY_LISTS.get(api)
    if place >= len(names):
        return F.lit(None).cast("bigint")
    if rows_of and names[place].startswith(rows_of):
        return F.try_variant_get("element", "$" + names[place][len(rows_of):], "bigint")
    return F.try_variant_get("record", f"$.{names[place]}", "bigint")


def entity_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each landing changed in the published entity tables.

    Per landing: its flattened rows, those without a key, the keys it added
    and replaced, and the size of the tenant's table afterwards. All entities
    are read in one pass; a key is added by the first landing that holds it.
    """
    pages = _pages(spark, base_dir).where(F.col("api").isin(list(ENTITY_KEYS)))
    landing = ["tenant", "api", "run_ts"]
    records = explode_records(assemble_cursor(with_records(pages)))
    elements = _by_api({a: F.try_variant_get("record", f"$.{name}", "array<variant>") for a, name in ENTITY_LISTS.items()})
    rows = records.select(*landing, "record", F.explode_outer(elements).alias("element"))
    keyed = rows.select(*landing, *[_by_api({a: _key(a, i) for a in ENTITY_KEYS}).alias(f"key{i}") for i in (0, 1)])
    has_key = F.col("key0").isNotNull() | F.col("api").isin([a for a, names in ENTITY_KEYS.items() if not names])
    per_key = keyed.groupBy(*landing, "key0", "key1").agg(F.count("*").alias("n"))
    first = (per_key.groupBy("tenant", "api", "key0", "key1").agg(F.min("run_ts").alias("run_ts"))
                    .where(has_key).groupBy(*landing).agg(F.count("*").alias("inserted")))
    counts = per_key.groupBy(*landing).agg(F.sum("n").alias("n_rows"), F.sum(F.when(~has_key, F.col("n"))).alias("unkeyed"),
                                           F.count_if(has_key).alias("keys"))
    count = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_rows", "unkeyed", "keys", "inserted")}
    so_far = Window.partitionBy("tenant", "api").orderBy("run_ts").rowsBetween(Window.unboundedPreceding, 0)
    return (pages.select(*landing).distinct().join(counts, landing, "left").join(first, landing, "left").withColumns(count)
                 .select(*landing, "n_rows", "unkeyed", "inserted", (F.col("keys") - F.col("inserted")).alias("replaced"),
                         F.sum("inserted").over(so_far).alias("table_rows")))


def record_fields(records: DataFrame) -> DataFrame:
    """The scalar fields of landed records: per landing, API and column, its values by kind.

    A column is named by the path to it, joined by ``_``; elements of lists
    share their list's name. Nesting is opened one level at a time.
    """
    group = ["tenant", "api", "run_ts"]
    kind = F.schema_of_variant("value")
    level = records.select(*group, F.lit(None).cast("string").alias("name"), F.col("record").alias("value"))
    level = level.where(kind.startswith("OBJECT"))
    found = []
    while True:
        level = stored(level.withColumn("kind", kind), "fields")
        found.append(level.where("NOT kind LIKE 'OBJECT%' AND NOT kind LIKE 'ARRAY%'"))
        nested = level.where("kind LIKE 'OBJECT%' OR kind LIKE 'ARRAY%'")
        if nested.isEmpty():
            break
        parts = F.map_entries(F.try_variant_get("value", "$", "map<string,variant>"))
        elements = F.transform(F.try_variant_get("value", "$", "array<variant>"),
                               lambda v: F.struct(F.lit(None).cast("string").alias("key"), v.alias("value")))
        opened = F.explode(F.when(F.col("kind").startswith("ARRAY"), elements).otherwise(parts)).alias("part")
        level = nested.select(*group, "name", opened).select(
            *group, F.concat_ws("_", "name", "part.key").alias("name"), F.col("part.value").alias("value"))
    values = reduce(DataFrame.unionByName, found)
    whole = (F.col("kind") == "BIGINT") | F.col("kind").rlike("^(TINYINT|SMALLINT|INT)$")
    number = whole | F.col("kind").rlike("^(DECIMAL|DOUBLE|FLOAT)")
    return values.groupBy(*group, F.col("name").alias("column_name")).agg(
        F.count_if(F.col("kind") != "VOID").alias("n_values"), F.count_if(F.col("kind") == "BOOLEAN").alias("n_flags"),
        F.count_if(whole).alias("n_whole"), F.count_if(number).alias("n_numbers"))


def field_register(fields: DataFrame) -> DataFrame:
    """One row per API and column that landings ever held, with a type that fits all its values."""
    total = {c: F.sum(c) for c in ("n_values", "n_flags", "n_whole", "n_numbers")}
    n = total["n_values"]
    kind = (F.when(n == 0, None).when(total["n_flags"] == n, "boolean").when(total["n_whole"] == n, "bigint")
             .when(total["n_numbers"] == n, "decimal").otherwise("string"))
    return fields.groupBy("api", "column_name").agg(
        kind.alias("type"), n.alias("n_values"), F.min("run_ts").alias("first_run_ts"), F.max("run_ts").alias("last_run_ts"))


def register_entity_fields(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the fields of landings that aren't registered yet, and return the register.

    The register lies in ``out_dir``, or in a new folder under the cluster's
    shared one. Landings only add to it, so a new field becomes a column and a
    type can only widen.
    """
    root = out_dir or shared_dir(spark, "registers", uuid.uuid4().hex)
    pages = _pages(spark, base_dir)
    loads = sorted(r[0] for r in pages.select(F.col("run_ts").cast("string")).distinct().collect())
    known = table_state(spark, root).loads
    new = [name for name in loads if name not in known]
    if new:
        landings = pages.where(F.col("run_ts").cast("string").isin(new))
        fields = record_fields(landed_records(landings)).withColumns({LOAD: F.col("run_ts").cast("string"), ORDER: F.lit(0)})
        upsert_rows(fields, root, new, ["tenant", "api", "run_ts", "column_name"], buckets=1)
    return field_register(published_table(spark, root))


def opportunity_stage_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how long opportunities stayed in each stage, per tenant.

    A stay begins where an opportunity's stage differs from that of its
    previous landing and ends where the next begins. Windows hold at most one
    row per landing of one opportunity.
    """
    pages = _pages(spark, base_dir).where(F.col("api") == "opportunities")
    records = explode_records(assemble_cursor(with_records(pages))).select(
        "tenant", "run_ts", "page_no", "pos", F.try_variant_get("record", "$.id", "bigint").alias("id"),
        F.try_variant_get("record", "$.stage.id", "bigint").alias("stage_id"))
    landed = latest_per_key(records.where("id IS NOT NULL"), ["tenant", "id", "run_ts"], ["page_no", "pos"])
    w = Window.partitionBy("tenant", "id").orderBy("run_ts")
    begins = F.lag("run_ts").over(w).isNull() | ~F.col("stage_id").eqNullSafe(F.lag("stage_id").over(w))
    stays = landed.withColumn("begins", begins).where("begins").withColumn("until", F.lead("run_ts").over(w))
    seconds = (F.col("until") - F.col("run_ts")).cast("interval second").cast("decimal(18,6)")
    return (stays.groupBy("tenant", "stage_id")
                 .agg(F.count("*").alias("stays"), F.count_if(F.col("until").isNull()).alias("open_stays"),
                      (F.avg(seconds.cast("double")) / 86400).alias("avg_days")))


def subscription_churn_monthly(spark: SparkSession, base_dir: str, last_month: str = "2024-03-01") -> DataFrame:
    """Subscriptions started, ended and still active per tenant, product and month.

    Those without a start or with an end before it don't count. Months without
    a start or end appear while subscriptions remain active.
    """
    group = ["tenant", "product_id"]
    subscriptions = publish_subscriptions(spark, base_dir).where("start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)")
    changes = subscriptions.select(*group, F.inline(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col("end_date").alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended")))))
    last = F.lit(last_month).cast("date")
    monthly = (changes.groupBy(*group, F.trunc("day", "month").cast("date").alias("month"))
                      .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended")).where(F.col("month") <= last))
    w = Window.partitionBy(*group).orderBy("month")
    active = F.sum(F.col("started") - F.col("ended")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.add_months(F.lead("month").over(w), -1), last)
    spread = monthly.select("*", active.alias("active_at_end"), until.alias("until")).select(
        *group, "started", "ended", "active_at_end",
        F.posexplode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("later", "month"))
    own = {c: F.when(F.col("later") == 0, F.col(c)).otherwise(0).cast("bigint") for c in ("started", "ended")}
    return (spread.withColumns(own).where("started > 0 OR ended > 0 OR active_at_end > 0")
                  .select(*group, "month", "started", "ended", "active_at_end"))
