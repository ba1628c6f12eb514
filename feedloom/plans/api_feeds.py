"""Feeds landed as API response pages: records, payments, countries, entities, reports.

Pages are unwrapped by the first-key rule and assembled per run (tenant,
api, run_ts) before any record is used. Records stay ``variant`` values
until a feed picks typed fields out of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.convert import (compact_timestamp, compact_to_iso_text, compact_to_midnight,
                                 iso_datetime)
from ..operators.flatten import flatten_to_rows
from ..operators.latest import latest_per_key
from ..operators.publish import audit_columns
from ..sources.envelopes import (JSON_SPACE, RUN_KEYS, assemble, assemble_cursor, assemble_numbered,
                                 explode_records, with_records)
from ..sources.tables import read_table
from . import DEFAULT_RUN_TS

# Fields longer than this do not fit the report table's text columns.
REPORT_TEXT_LIMIT = 255
REPORT_APIS = ["sales_report", "goal_report"]


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_records(read_table(spark, base_dir, "api_pages"))


def enabled_sources(spark: SparkSession, base_dir: str, kinds: list[str]) -> DataFrame:
    """(tenant, api) of enabled sources of the given kinds."""
    cfg = read_table(spark, base_dir, "source_config")
    return (cfg.where(F.col("kind").isin(kinds) & F.col("status"))
                                 .select("tenant", F.col("name").alias("api")).distinct())


def _field(rec: Column, name: str, dtype: str) -> Column:
    return F.try_variant_get(rec, f"$.{name}", dtype)


def unwrap_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's records by the first-key rule, with shape and position."""
    recs = explode_records(pages(spark, base_dir))
    return recs.select("tenant", "api", "run_ts", "page_no", F.col("pos").cast("int").alias("pos"),
                       "shape", F.to_json("record").alias("record"))


def _page_counts(assembled: DataFrame) -> DataFrame:
    return assembled.select("tenant", "api", "run_ts", "page_no",
                            F.col("n_records").cast("int").alias("records"))


def assemble_cursor_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages a cursor-paged run really returned, with their record counts."""
    p = pages(spark, base_dir).where(~F.col("api").isin(["payments", *REPORT_APIS]))
    return _page_counts(assemble_cursor(p))


def assemble_numbered_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages a numbered run really returned, with their record counts."""
    p = pages(spark, base_dir).where(F.col("api").isin(["payments", *REPORT_APIS]))
    return _page_counts(assemble_numbered(p))


def rows_extracted_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages used and records extracted per run; runs that used nothing show 0."""
    p = pages(spark, base_dir)
    used = (assemble(p).groupBy(*RUN_KEYS)
                       .agg(F.count("*").alias("pages_used"), F.sum("n_records").alias("records")))
    runs = p.select(*RUN_KEYS).distinct()
    return (runs.join(used, RUN_KEYS, "left")
                .select(*RUN_KEYS,
                        F.coalesce("pages_used", F.lit(0)).cast("int").alias("pages_used"),
                        F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def landed_records(spark: SparkSession, base_dir: str, kinds=("api", "report")) -> DataFrame:
    """Records of enabled sources' runs: tenant, api, run_ts, page_no, pos, seq, record (variant)."""
    p = pages(spark, base_dir).join(enabled_sources(spark, base_dir, list(kinds)),
                                    ["tenant", "api"], "left_semi")
    recs = explode_records(assemble(p))
    return recs.select(*RUN_KEYS, "page_no", "pos",
                       (F.col("offset") + F.col("pos")).cast("int").alias("seq"), "record")


def land_api_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of every enabled API and report source's run, as JSON text in run order."""
    recs = landed_records(spark, base_dir)
    return recs.select(*RUN_KEYS, "seq", F.to_json("record").alias("record"))


def landed_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history rows a landing appends: one per enabled source's run, with its record count.

    A run whose used pages yield no records still gets a row, with 0.
    """
    p = pages(spark, base_dir).join(enabled_sources(spark, base_dir, ["api", "report"]),
                                    ["tenant", "api"], "left_semi")
    runs = p.select(*RUN_KEYS).distinct()
    counts = assemble(p).groupBy(*RUN_KEYS).agg(F.sum("n_records").alias("__n"))
    return (runs.join(counts, RUN_KEYS, "left")
                .select(*RUN_KEYS, F.coalesce("__n", F.lit(0)).cast("bigint").alias("rows_extracted")))


def write_landing(records: DataFrame, root: str) -> None:
    """Write raw records as JSON lines partitioned by entity, run date and run stamp."""
    (records.select(F.col("api").alias("entity"),
                    F.to_date("run_ts").alias("run_date"),
                    F.date_format("run_ts", "yyyy-MM-dd-HH-mm-ss").alias("run_stamp"),
                    "tenant", "seq", F.to_json("record").alias("record"))
            .write.mode("append").partitionBy("entity", "run_date", "run_stamp").json(root))


def records_in_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records whose last update lies in their source's recorded window."""
    recs = landed_records(spark, base_dir)
    hist = read_table(spark, base_dir, "run_history").where(F.col("isExecuted") == "yes")
    windows = (hist.groupBy("tenant", "api", F.col("event_id"))
                   .agg(F.max_by(F.struct(iso_datetime(F.col("since")).alias("since"),
                                          iso_datetime(F.col("until")).alias("until")),
                                 iso_datetime(F.col("until"))).alias("w")))
    r = recs.withColumn("event_id", F.date_format("run_ts", "yyyy-MM-dd"))
    # There is one window per source and day.
    j = r.join(windows, ["tenant", "api", "event_id"], "inner")
    last = iso_datetime(_field(F.col("record"), "last_updated", "string"))
    return (j.withColumn("last_updated", last)
             .where((F.col("last_updated") >= F.col("w.since")) & (F.col("last_updated") < F.col("w.until")))
             .select(*RUN_KEYS, "seq", "last_updated"))


# Payment record fields and their published types.
PAYMENT_FIELDS = [
    ("Id", "bigint"), ("ChargeId", "bigint"), ("ContactId", "bigint"), ("InvoiceId", "bigint"),
    ("RefundId", "bigint"), ("UserId", "bigint"), ("Commission", "bigint"),
    ("PayAmt", "decimal(18,2)"), ("PayType", "string"), ("PayNote", "string"), ("Synced", "boolean"),
]


def payment_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of every payments run's assembled numbered pages."""
    p = pages(spark, base_dir).where(F.col("api") == "payments")
    return explode_records(assemble_numbered(p))


def publish_payments(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Each run's payments dated the day before the run, upserted by (tenant, Id)."""
    recs = payment_records(spark, base_dir)
    rec = F.col("record")
    day_before = F.date_format(F.date_sub(F.to_date("run_ts"), 1), "yyyyMMdd")
    typed = recs.select("tenant", "run_ts", "page_no", "pos",
                        *[_field(rec, n, t).alias(n) for n, t in PAYMENT_FIELDS],
                        _field(rec, "PayDate", "string").alias("PayDate"),
                        _field(rec, "LastUpdated", "string").alias("LastUpdated"))
    day = typed.where(F.col("PayDate").startswith(day_before) & F.col("Id").isNotNull())
    latest = latest_per_key(day, ["tenant", "Id"], ["run_ts", "page_no", "pos"])
    out = latest.withColumns({"PayDate": compact_to_midnight(F.col("PayDate")),
                              "LastUpdated": compact_to_midnight(F.col("LastUpdated"))})
    return audit_columns(out, run_ts).select("tenant", *[n for n, _ in PAYMENT_FIELDS], "PayDate",
                                              "LastUpdated", "upd_user", "upd_date")


def payments_changed_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments updated on or after the day before their run (no upper bound)."""
    recs = payment_records(spark, base_dir)
    since = F.date_sub(F.to_date("run_ts"), 1).cast("timestamp_ntz")
    return (recs.select("tenant", "run_ts",
                        _field(F.col("record"), "Id", "bigint").alias("Id"),
                        compact_timestamp(_field(F.col("record"), "LastUpdated", "string")).alias("LastUpdated"))
                .where(F.col("LastUpdated") >= since))


def payment_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily payment count and amount per tenant and payment type."""
    pub = publish_payments(spark, base_dir)
    return (pub.groupBy("tenant", F.to_date("PayDate").alias("pay_date"), F.col("PayType").alias("pay_type"))
               .agg(F.count("*").alias("n"), F.sum("PayAmt").cast("decimal(38,2)").alias("amount")))


def publish_countries(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Country dictionaries to (tenant, code, name), the latest run and page winning."""
    p = read_table(spark, base_dir, "api_pages").where(F.col("api") == "countries")
    # Any country page counts as yielding; only the next link ends a run.
    first = F.get(F.from_json(F.col("body"), "array<map<string,string>>"), 0)
    p = p.withColumns({"n_records": F.lit(1), "first_key": F.lit(None).cast("string"),
                       "names": F.when(F.ltrim("body", F.lit(JSON_SPACE)).startswith("["), first)})
    kept = assemble_cursor(p, stop_on_empty=False)
    entries = kept.select("tenant", "run_ts", "page_no", F.explode("names").alias("country_code", "country_name"))
    latest = latest_per_key(entries, ["tenant", "country_code"], ["run_ts", "page_no"])
    return audit_columns(latest.select("tenant", "country_code", "country_name"), run_ts)


# Upsert key of each CRM entity published from landed pages; entities not
# listed, and records that lack their entity's key field, are keyed by ``id``.
ENTITY_KEYS = {
    "affiliateCommissions": "invoice_id",
    "merchants": "merchant_accounts_id",
    "userInfo": "global_user_id",
}
# Fields of an entity's records read as ISO date-times or dates when its
# table is typed; other fields keep the type the records carry.
ENTITY_DATETIMES = {
    "affiliateCommissions": ["date_earned"],
    "campaigns": ["date_created", "published_date"],
    "opportunities": ["last_updated", "date_created", "estimated_close_date", "next_action_date"],
}
ENTITY_DATES = {
    "files": ["date_created", "last_updated"],
    "subscriptions": ["start_date", "next_bill_date", "end_date"],
}
# Entities with their own feed jobs (order items, transactions, contacts,
# payments, country dictionaries, saved reports).
OWN_FEEDS = ["orders", "transactions", "contacts", "payments", "countries", *REPORT_APIS]


def _entity_key() -> Column:
    key = F.lit(None).cast("string")
    for entity, field in ENTITY_KEYS.items():
        key = F.when(F.col("api") == entity, _field(F.col("record"), field, "string")).otherwise(key)
    return F.coalesce(key, _field(F.col("record"), "id", "string"))


def publish_crm_entities(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The other CRM entities from landed pages, upserted by each entity's key.

    One row per (entity, tenant, key value) holding the record of the
    latest run (then the latest position in it) as JSON text; records with
    no key at all are kept apart by ``unkeyed_entity_records``.
    :func:`entity_tables` types and flattens each entity's records.
    """
    recs = landed_records(spark, base_dir, kinds=("api",)).where(~F.col("api").isin(OWN_FEEDS))
    keyed = recs.select(F.col("api").alias("entity"), "tenant", _entity_key().alias("key"),
                        "run_ts", "seq", F.to_json("record").alias("record"))
    latest = latest_per_key(keyed.where(F.col("key").isNotNull()), ["entity", "tenant", "key"], ["run_ts", "seq"])
    return audit_columns(latest, run_ts)


def unkeyed_entity_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed entity records without any key value, which an upsert cannot place."""
    recs = landed_records(spark, base_dir, kinds=("api",)).where(~F.col("api").isin(OWN_FEEDS))
    return recs.where(_entity_key().isNull()).select("api", "tenant", "run_ts", "seq",
                                                     F.to_json("record").alias("record"))


def entity_table(published: DataFrame, entity: str, schema: str) -> DataFrame:
    """Type and flatten one entity's published records with a declared schema."""
    rows = published.where(F.col("entity") == entity).select(
        "tenant", "key", F.from_json("record", schema).alias("r"), "upd_user", "upd_date")
    flat = flatten_to_rows(rows.select("tenant", "key", "r.*", "upd_user", "upd_date"))
    casts = {c: iso_datetime(F.col(c)) for c in ENTITY_DATETIMES.get(entity, []) if c in flat.columns}
    casts.update({c: F.col(c).try_cast("date") for c in ENTITY_DATES.get(entity, []) if c in flat.columns})
    return flat.withColumns(casts) if casts else flat


def entity_schemas(published: DataFrame) -> dict[str, str]:
    """Per entity, the merged schema of its records, from one aggregate (one row per entity)."""
    merged = (published.groupBy("entity")
                       .agg(F.schema_of_variant_agg(F.parse_json("record")).alias("schema")))
    return {r["entity"]: r["schema"] for r in merged.collect()}


def entity_tables(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """One typed, flattened table per published CRM entity, its schema merged from its records."""
    published = publish_crm_entities(spark, base_dir, run_ts)
    schemas = entity_schemas(published)
    return {e: entity_table(published, e, _struct_fields(s)) for e, s in sorted(schemas.items())}


def _struct_fields(variant_schema: str) -> str:
    """``OBJECT<a: BIGINT, b: STRING>`` as the field list ``a BIGINT, b STRING`` for ``from_json``."""
    inner = variant_schema.strip()
    if inner.upper().startswith("OBJECT<") and inner.endswith(">"):
        inner = inner[len("OBJECT<"):-1]
    return (inner.replace("OBJECT<", "STRUCT<").replace(": ", " ")
                 .replace("VARIANT", "STRING"))


# Saved-report record fields and their published types.
REPORT_FIELDS = [
    ("InvoiceId", "bigint"), ("ContactId", "bigint"), ("Name", "string"),
    ("ReferralPartner", "string"), ("Products", "string"), ("InvTotal", "decimal(18,2)"),
    ("Date", "string"), ("Custom_LeadSourceData0", "string"), ("Custom_OrderID", "string"),
]


def report_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of enabled report runs' assembled pages, with their text fields."""
    p = (pages(spark, base_dir).where(F.col("api").isin(REPORT_APIS))
         .join(enabled_sources(spark, base_dir, ["report"]), ["tenant", "api"], "left_semi"))
    recs = explode_records(assemble_numbered(p))
    return recs.withColumn("__fields", F.try_variant_get(F.col("record"), "$", "map<string,variant>"))


def _long_text(v: Column) -> Column:
    return (F.schema_of_variant(v) == "STRING") & (
        F.length(F.try_variant_get(v, "$", "string")) > REPORT_TEXT_LIMIT)


def check_report_text_width(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report text values longer than the report table can hold."""
    recs = report_records(spark, base_dir)
    fields = recs.select("tenant", F.col("api").alias("report"), "run_ts", "page_no",
                         F.col("pos").cast("int").alias("pos"),
                         F.explode("__fields").alias("field", "value"))
    return (fields.where(_long_text(F.col("value")))
                  .select("tenant", "report", "run_ts", "page_no", "pos", "field",
                          F.length(F.try_variant_get("value", "$", "string")).cast("int").alias("length")))


def append_sales_reports(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Records of every enabled report run with ISO dates; over-long records are quarantined."""
    recs = report_records(spark, base_dir)
    too_long = F.exists(F.map_values("__fields"), _long_text)
    ok = recs.where(~F.coalesce(too_long, F.lit(False)))
    rec = F.col("record")
    typed = ok.select("tenant", F.col("api").alias("report"), "run_ts",
                      *[_field(rec, n, t).alias(n) for n, t in REPORT_FIELDS])
    typed = typed.withColumn("Date", compact_to_iso_text(F.col("Date")))
    return audit_columns(typed, run_ts)


def quarantined_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report records left out of the append because a text value is too long."""
    recs = report_records(spark, base_dir)
    return recs.where(F.exists(F.map_values("__fields"), _long_text)).select(
        "tenant", "api", "run_ts", "page_no", "pos", F.to_json("record").alias("record"))


# Reference SQL (DuckDB dialect) for page unwrapping and assembly; the tests
# compare each job with it. Per page: the first key, the value under it and
# the number of records the body yields.
_PAGE_YIELD = """
WITH p0 AS (SELECT *, json_valid(body) AS ok FROM api_pages),
p1 AS (SELECT *, CASE WHEN ok AND json_type(body) = 'OBJECT' THEN json_keys(body)[1] END AS first_key FROM p0),
p2 AS (SELECT *, CASE WHEN first_key IS NOT NULL
                      THEN json_extract(body, '$."' || replace(first_key, '"', '\\"') || '"') END AS v FROM p1)
SELECT tenant, api, run_ts, page_no, "next", body, first_key, v,
       CAST(CASE WHEN NOT ok THEN 0
                 WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)
                 WHEN first_key IS NULL THEN 0
                 WHEN json_type(v) = 'ARRAY' THEN json_array_length(v)
                 ELSE 1 END AS INTEGER) AS n_records
FROM p2"""

_CURSOR_KEPT = f"""
WITH y AS ({_PAGE_YIELD}),
s AS (SELECT *, min(CASE WHEN "next" IS NULL OR n_records = 0 THEN page_no END)
                  OVER (PARTITION BY tenant, api, run_ts) AS stop_at FROM y
      WHERE api NOT IN ('payments', 'sales_report', 'goal_report'))
SELECT * FROM s WHERE stop_at IS NULL OR page_no <= stop_at"""

_NUMBERED_KEPT = f"""
WITH y AS ({_PAGE_YIELD}),
n AS (SELECT *, row_number() OVER (PARTITION BY tenant, api, run_ts ORDER BY page_no) - 1 AS rn FROM y
      WHERE api IN ('payments', 'sales_report', 'goal_report') AND page_no >= 0),
s AS (SELECT *, least(min(CASE WHEN page_no <> rn THEN rn END) OVER w,
                      min(CASE WHEN first_key = 'message' OR n_records = 0 THEN page_no END) OVER w) AS stop_before
      FROM n WINDOW w AS (PARTITION BY tenant, api, run_ts))
SELECT * EXCLUDE (rn) FROM s WHERE stop_before IS NULL OR page_no < stop_before"""

CURSOR_RUN_PAGES_SQL = f"""
SELECT tenant, api, run_ts, page_no, n_records AS records FROM ({_CURSOR_KEPT})"""

NUMBERED_RUN_PAGES_SQL = f"""
SELECT tenant, api, run_ts, page_no, n_records AS records FROM ({_NUMBERED_KEPT})"""

RECORDS_PER_RUN_SQL = f"""
WITH k AS (SELECT tenant, api, run_ts, n_records FROM ({_CURSOR_KEPT})
           UNION ALL SELECT tenant, api, run_ts, n_records FROM ({_NUMBERED_KEPT})),
u AS (SELECT tenant, api, run_ts, count(*) AS pages_used, sum(n_records) AS records FROM k GROUP BY ALL),
r AS (SELECT DISTINCT tenant, api, run_ts FROM api_pages)
SELECT r.tenant, r.api, r.run_ts, CAST(coalesce(u.pages_used, 0) AS INTEGER) AS pages_used,
       CAST(coalesce(u.records, 0) AS BIGINT) AS records
FROM r LEFT JOIN u USING (tenant, api, run_ts)"""

_NUMBERED_RECORDS = f"""
WITH k AS (SELECT *, unnest(range(n_records)) AS pos FROM ({_NUMBERED_KEPT}))
SELECT tenant, api, run_ts, page_no, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[' || pos || ']')
            WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[' || pos || ']')
            WHEN json_type(v) = 'OBJECT' THEN v
            ELSE CAST(body AS JSON) END AS rec
FROM k"""

_PAYMENT_FIELDS_SQL = f"""
SELECT tenant, run_ts, page_no, pos,
       TRY_CAST(rec->>'Id' AS BIGINT) AS "Id", TRY_CAST(rec->>'ChargeId' AS BIGINT) AS ChargeId,
       TRY_CAST(rec->>'ContactId' AS BIGINT) AS ContactId, TRY_CAST(rec->>'InvoiceId' AS BIGINT) AS InvoiceId,
       TRY_CAST(rec->>'RefundId' AS BIGINT) AS RefundId, TRY_CAST(rec->>'UserId' AS BIGINT) AS UserId,
       TRY_CAST(rec->>'Commission' AS BIGINT) AS Commission, TRY_CAST(rec->>'PayAmt' AS DECIMAL(18, 2)) AS PayAmt,
       rec->>'PayType' AS PayType, rec->>'PayNote' AS PayNote, TRY_CAST(rec->>'Synced' AS BOOLEAN) AS Synced,
       rec->>'PayDate' AS PayDate, rec->>'LastUpdated' AS LastUpdated
FROM ({_NUMBERED_RECORDS}) WHERE api = 'payments'"""

PUBLISHED_PAYMENTS_SQL = f"""
SELECT tenant, "Id", ChargeId, ContactId, InvoiceId, RefundId, UserId, Commission, PayAmt, PayType, PayNote,
       Synced, CAST(try_strptime(substr(PayDate, 1, 8), '%Y%m%d') AS TIMESTAMP) AS PayDate,
       CAST(try_strptime(substr(LastUpdated, 1, 8), '%Y%m%d') AS TIMESTAMP) AS LastUpdated,
       'pdl' AS upd_user, TIMESTAMP '2024-04-01 00:00:00' AS upd_date
FROM ({_PAYMENT_FIELDS_SQL})
WHERE starts_with(PayDate, strftime(CAST(run_ts AS DATE) - 1, '%Y%m%d')) AND "Id" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant, "Id" ORDER BY run_ts DESC, page_no DESC, pos DESC) = 1"""

PAYMENTS_UPDATED_SINCE_SQL = f"""
WITH f AS (SELECT tenant, run_ts, "Id", try_strptime(LastUpdated, '%Y%m%dT%H:%M:%S') AS LastUpdated
           FROM ({_PAYMENT_FIELDS_SQL}))
SELECT * FROM f WHERE LastUpdated >= CAST(CAST(run_ts AS DATE) - 1 AS TIMESTAMP)"""

DAILY_PAYMENT_TOTALS_SQL = f"""
SELECT tenant, CAST(PayDate AS DATE) AS pay_date, PayType AS pay_type, count(*) AS n,
       CAST(sum(PayAmt) AS DECIMAL(38, 2)) AS amount
FROM ({PUBLISHED_PAYMENTS_SQL}) GROUP BY 1, 2, 3"""

PUBLISHED_COUNTRIES_SQL = f"""
WITH y AS ({_PAGE_YIELD}),
s AS (SELECT *, min(CASE WHEN "next" IS NULL THEN page_no END) OVER (PARTITION BY tenant, api, run_ts) AS stop_at
      FROM y WHERE api = 'countries'),
kept AS (SELECT * FROM s WHERE (stop_at IS NULL OR page_no <= stop_at) AND json_type(body) = 'ARRAY'
         AND json_type(json_extract(body, '$[0]')) = 'OBJECT'),
e AS (SELECT tenant, run_ts, page_no, body, unnest(json_keys(json_extract(body, '$[0]'))) AS country_code FROM kept)
SELECT tenant, country_code,
       json_extract_string(body, '$[0]."' || replace(country_code, '"', '\\"') || '"') AS country_name,
       'pdl' AS upd_user, TIMESTAMP '2024-04-01 00:00:00' AS upd_date
FROM e
QUALIFY row_number() OVER (PARTITION BY tenant, country_code ORDER BY run_ts DESC, page_no DESC) = 1"""


def _records_sql(kept: str) -> str:
    """One row per record of the pages in ``kept``, with ``pos`` and the record as JSON."""
    return f"""
WITH k AS (SELECT *, unnest(range(n_records)) AS pos FROM ({kept}))
SELECT *, CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[' || pos || ']')
               WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[' || pos || ']')
               WHEN json_type(v) = 'OBJECT' THEN v
               ELSE CAST(body AS JSON) END AS rec
FROM k"""


_PAGE_COLUMNS = "tenant, api, run_ts, page_no, body, v, first_key, n_records"

_ENABLED_RUN_PAGES = f"""
WITH k AS (SELECT {_PAGE_COLUMNS} FROM ({_CURSOR_KEPT}) UNION ALL SELECT {_PAGE_COLUMNS} FROM ({_NUMBERED_KEPT}))
SELECT *, coalesce(sum(n_records) OVER (PARTITION BY tenant, api, run_ts ORDER BY page_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS "offset"
FROM k WHERE EXISTS (SELECT 1 FROM source_config c WHERE c.kind IN ('api', 'report') AND c.status
                     AND c.tenant = k.tenant AND c.name = k.api)"""

_LANDED_RECORDS = f"""
SELECT tenant, api, run_ts, CAST("offset" + pos AS INTEGER) AS seq, rec FROM ({_records_sql(_ENABLED_RUN_PAGES)})"""

LANDED_RUN_RECORDS_SQL = f"""
SELECT tenant, api, run_ts, seq, CAST(rec AS VARCHAR) AS record FROM ({_LANDED_RECORDS})"""

UNWRAPPED_PAGE_RECORDS_SQL = f"""
SELECT tenant, api, run_ts, page_no, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(body) = 'ARRAY' THEN 'array' WHEN json_type(v) = 'ARRAY' THEN 'list'
            WHEN json_type(v) = 'OBJECT' THEN 'object' ELSE 'scalar' END AS shape,
       CAST(rec AS VARCHAR) AS record
FROM ({_records_sql(_PAGE_YIELD)})"""

WINDOWED_RECORDS_SQL = f"""
WITH r AS (SELECT *, strftime(run_ts, '%Y-%m-%d') AS event_id, TRY_CAST(rec->>'last_updated' AS TIMESTAMP) AS lu
           FROM ({_LANDED_RECORDS})),
w AS (SELECT tenant, api, event_id,
             arg_max(TRY_CAST(since AS TIMESTAMP), TRY_CAST(until AS TIMESTAMP)) AS since,
             max(TRY_CAST(until AS TIMESTAMP)) AS until
      FROM run_history WHERE isExecuted = 'yes' GROUP BY ALL)
SELECT r.tenant, r.api, r.run_ts, r.seq, r.lu AS last_updated
FROM r JOIN w USING (tenant, api, event_id) WHERE r.lu >= w.since AND r.lu < w.until"""

_REPORT_RECORDS = f"""
WITH k AS (SELECT * FROM ({_NUMBERED_KEPT}) n
           WHERE api IN ('sales_report', 'goal_report')
             AND EXISTS (SELECT 1 FROM source_config c WHERE c.kind = 'report' AND c.status
                         AND c.tenant = n.tenant AND c.name = n.api))
SELECT tenant, api, run_ts, page_no, CAST(pos AS INTEGER) AS pos, rec FROM ({_records_sql("SELECT * FROM k")})"""

_REPORT_FIELDS = f"""
SELECT *, unnest(json_keys(rec)) AS field FROM ({_REPORT_RECORDS}) WHERE json_type(rec) = 'OBJECT'"""

LONG_REPORT_TEXTS_SQL = f"""
SELECT tenant, api AS report, run_ts, page_no, pos, field,
       CAST(length(json_extract_string(rec, '$."' || field || '"')) AS INTEGER) AS length
FROM ({_REPORT_FIELDS})
WHERE json_type(json_extract(rec, '$."' || field || '"')) = 'VARCHAR'
  AND length(json_extract_string(rec, '$."' || field || '"')) > 255"""

APPENDED_REPORT_ROWS_SQL = f"""
WITH bad AS (SELECT DISTINCT tenant, report, run_ts, page_no, pos FROM ({LONG_REPORT_TEXTS_SQL}))
SELECT r.tenant, r.api AS report, r.run_ts,
       TRY_CAST(rec->>'InvoiceId' AS BIGINT) AS InvoiceId, TRY_CAST(rec->>'ContactId' AS BIGINT) AS ContactId,
       rec->>'Name' AS "Name", rec->>'ReferralPartner' AS ReferralPartner, rec->>'Products' AS Products,
       TRY_CAST(rec->>'InvTotal' AS DECIMAL(18, 2)) AS InvTotal,
       regexp_replace(rec->>'Date', '^([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})T', '\\1-\\2-\\3T') AS "Date",
       rec->>'Custom_LeadSourceData0' AS Custom_LeadSourceData0, rec->>'Custom_OrderID' AS Custom_OrderID,
       'pdl' AS upd_user, TIMESTAMP '2024-04-01 00:00:00' AS upd_date
FROM ({_REPORT_RECORDS}) r
WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.tenant = r.tenant AND b.report = r.api AND b.run_ts = r.run_ts
                  AND b.page_no = r.page_no AND b.pos = r.pos)"""

_ENTITY_KEY_SQL = ("coalesce(CASE api " + " ".join(f"WHEN '{e}' THEN rec->>'{k}'" for e, k in ENTITY_KEYS.items())
                   + " END, rec->>'id')")

PUBLISHED_ENTITY_RECORDS_SQL = f"""
WITH r AS (SELECT api AS entity, tenant, {_ENTITY_KEY_SQL} AS "key", run_ts, seq, CAST(rec AS VARCHAR) AS record
           FROM ({_LANDED_RECORDS}) WHERE api NOT IN ({", ".join(f"'{a}'" for a in OWN_FEEDS)}))
SELECT *, 'pdl' AS upd_user, TIMESTAMP '2024-04-01 00:00:00' AS upd_date FROM r
WHERE "key" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity, tenant, "key" ORDER BY run_ts DESC, seq DESC) = 1"""

LANDED_RUN_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT p.tenant, p.api, p.run_ts FROM api_pages p
           WHERE EXISTS (SELECT 1 FROM source_config c WHERE c.kind IN ('api', 'report') AND c.status
                         AND c.tenant = p.tenant AND c.name = p.api)),
n AS (SELECT tenant, api, run_ts, count(*) AS n FROM ({_LANDED_RECORDS}) GROUP BY ALL)
SELECT e.tenant, e.api, e.run_ts, CAST(coalesce(n.n, 0) AS BIGINT) AS rows_extracted
FROM e LEFT JOIN n USING (tenant, api, run_ts)"""

QUARANTINED_REPORT_RECORDS_SQL = f"""
WITH bad AS (SELECT DISTINCT tenant, report, run_ts, page_no, pos FROM ({LONG_REPORT_TEXTS_SQL}))
SELECT r.tenant, r.api, r.run_ts, r.page_no, r.pos, CAST(r.rec AS VARCHAR) AS record
FROM ({_REPORT_RECORDS}) r
WHERE EXISTS (SELECT 1 FROM bad b WHERE b.tenant = r.tenant AND b.report = r.api AND b.run_ts = r.run_ts
              AND b.page_no = r.page_no AND b.pos = r.pos)"""
