"""Contact feed: version history, tag and custom-field profiles, newest contacts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.convert import iso_datetime
from ..operators.flatten import row_fanout, scalar_array_text, strip_chars_everywhere
from ..operators.publish import audit_columns
from ..operators.versions import mark_versions
from ..sources.tables import read_table
from . import DEFAULT_RUN_TS
from .landed import LANDING_COLUMNS, LANDING_ORDER, landed, latest_records

CONTACT_ARRAYS = ["tag_ids", "email_addresses", "addresses", "custom_fields"]
NEWEST_LIMIT = 50


# Lists of objects whose published elements become columns of the wide contact table.
WIDE_CONTACT_ARRAYS = ["email_addresses", "addresses", "custom_fields"]
CONTACT_DATETIMES = ["date_created", "last_updated"]


def contact_rows(raw: DataFrame, slots: DataFrame) -> DataFrame:
    """Landed contacts as wide rows; landing columns stay.

    ``slots`` is the column catalogue: it lists, per tenant, list and field, the
    positions that are published, as ``<list>_<field>_<position>``. A column
    exists if any tenant publishes it and is NULL for the others, so the columns
    never depend on the contacts. What the catalogue leaves out is in
    :func:`unpublished_contact_values`. ``tag_ids`` is written as text ``[1, 2]``,
    ``;`` is deleted from all texts and dates read ISO text as zoneless wall clock.
    """
    clean = strip_chars_everywhere(raw, ";", skip=tuple(LANDING_COLUMNS))
    columns: dict[tuple[str, str, int], list[str]] = {}
    for row in slots.collect():
        for place in row["slots"]:
            columns.setdefault((row["list_column"], row["field"], place), []).append(row["tenant"])
    wide = [F.when(F.col("tenant").isin(tenants), F.get(name, F.lit(place))[field]).alias(f"{name}_{field}_{place}")
            for (name, field, place), tenants in sorted(columns.items())]
    typed = {"tag_ids": scalar_array_text(F.col("tag_ids")), **{c: iso_datetime(F.col(c)) for c in CONTACT_DATETIMES}}
    return clean.select(*[typed.get(c, F.col(c)).alias(c) for c in raw.columns if c not in WIDE_CONTACT_ARRAYS], *wide)


def publish_contacts(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """One wide row per contact from its latest landing, with the columns that its tenant publishes."""
    latest = latest_records(landed(spark, base_dir, "contacts"))
    rows = contact_rows(latest, read_table(spark, base_dir, "contact_slots"))
    return audit_columns(rows.drop(*[c for c in LANDING_COLUMNS if c != "tenant"]), run_ts)


def unpublished_contact_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values in contacts' lists that no published column holds: one row per contact, list, field and position."""
    latest = strip_chars_everywhere(latest_records(landed(spark, base_dir, "contacts")), ";", skip=tuple(LANDING_COLUMNS))
    values = []
    for name in WIDE_CONTACT_ARRAYS:
        fields = latest.schema[name].dataType.elementType.names
        elements = latest.select("tenant", "id", F.posexplode(name).alias("slot", "element"))
        values.append(elements.select("tenant", "id", F.lit(name).alias("list_column"), "slot", F.explode(F.create_map(
            *[c for f in fields for c in (F.lit(f), F.col("element")[f].cast("string"))])).alias("field", "value")))
    published = read_table(spark, base_dir, "contact_slots").select("tenant", "list_column", "field",
                                                                    F.explode("slots").alias("slot"))
    return (reduce(DataFrame.unionByName, values).where("value IS NOT NULL")
            .join(published, ["tenant", "list_column", "field", "slot"], "left_anti")
            .select("tenant", "id", "list_column", "field", "slot", "value"))


def contact_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each contact across landings, as validity intervals.

    A row opens a new version when anything but its landing position differs
    from the previous row of the same id (:func:`mark_versions`, which
    splits a hot id into ordered chunks). Each version's first row is an
    aggregate, and its end is the next version's start, found by a join on
    (id, version + 1) rather than a window over all of an id's versions.
    """
    raw = landed(spark, base_dir, "contacts")
    compare = [c for c in raw.columns if c not in ("landed_path", "line_no", "run_ts")]
    versioned = mark_versions(raw, ["id"], LANDING_ORDER, compare)
    order = F.struct(*LANDING_ORDER)
    firsts = (versioned.groupBy("id", "version")
                       .agg(F.min_by(F.struct("run_ts", "given_name", "email_opted_in", "email_status",
                                              "last_updated"), order).alias("r")))
    starts = firsts.select("id", (F.col("version") - 1).alias("version"), F.col("r.run_ts").alias("valid_to"))
    j = firsts.join(starts, ["id", "version"], "left")
    return j.select(
        "id", F.col("version").cast("int").alias("version"),
        F.col("r.run_ts").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.col("r.given_name").alias("given_name"),
        F.col("r.email_opted_in").alias("email_opted_in"),
        F.col("r.email_status").alias("email_status"),
        iso_datetime(F.col("r.last_updated")).alias("last_updated"))


def contact_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts carrying each tag, per tenant (a tag repeated in a list counts once)."""
    latest = latest_records(landed(spark, base_dir, "contacts").select("id", "tenant", "tag_ids", *LANDING_ORDER))
    tags = latest.select("tenant", "id", F.explode(F.array_distinct("tag_ids")).alias("tag_id"))
    return (tags.where(F.col("tag_id").isNotNull())
                .groupBy("tenant", "tag_id").agg(F.count("*").alias("contacts")))


def custom_field_widths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and custom-field slot: contacts that have the slot and that fill it.

    Landings are compared with a flag per slot, so that the fields' texts are never shuffled.
    """
    filled = F.transform("custom_fields", lambda field: F.coalesce(field.content.rlike(r"\S"), F.lit(False)))
    latest = latest_records(landed(spark, base_dir, "contacts")
                            .select("id", "tenant", filled.alias("filled"), *LANDING_ORDER))
    slots = latest.select("tenant", F.posexplode("filled").alias("slot", "filled"))
    return (slots.groupBy("tenant", F.col("slot").cast("int").alias("slot"))
                 .agg(F.count("*").alias("contacts"), F.count_if("filled").alias("filled")))


def flatten_fanout_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows full flattening would make of each landed contact, computed before exploding."""
    raw = landed(spark, base_dir, "contacts")
    return raw.select("landed_path", "line_no", "id",
                      row_fanout([F.col(c) for c in CONTACT_ARRAYS]).alias("fanout"))


def newest_contacts(spark: SparkSession, base_dir: str, n: int = NEWEST_LIMIT) -> DataFrame:
    """Per tenant, the ``n`` most recently created contacts.

    The rank filter lets Spark keep only the top rows per tenant in every map
    task before the shuffle, so the exchange carries at most ``n`` rows per
    tenant and task.
    """
    latest = latest_records(landed(spark, base_dir, "contacts")
                            .select("id", "tenant", "date_created", *LANDING_ORDER))
    created = latest.select("tenant", "id", iso_datetime(F.col("date_created")).alias("date_created"))
    w = Window.partitionBy("tenant").orderBy(F.col("date_created").desc_nulls_last(), F.col("id").asc())
    return (created.withColumn("rank", F.row_number().over(w))
                   .where(F.col("rank") <= n))


# Reference SQL (DuckDB dialect) for the contact reports; the tests compare
# each job with it.
_LATEST_CONTACTS = """
SELECT * FROM crm_contacts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, line_no DESC, landed_path DESC) = 1"""

CONTACTS_PER_TAG_SQL = f"""
WITH c AS ({_LATEST_CONTACTS}),
t AS (SELECT tenant, id, unnest(tag_ids) AS tag_id FROM c)
SELECT tenant, tag_id, count(DISTINCT id) AS contacts FROM t WHERE tag_id IS NOT NULL GROUP BY 1, 2"""

CUSTOM_FIELD_SLOT_FILL_SQL = f"""
WITH c AS ({_LATEST_CONTACTS}),
s AS (SELECT tenant, generate_subscripts(custom_fields, 1) AS i, unnest(custom_fields) AS f FROM c)
SELECT tenant, CAST(i - 1 AS INTEGER) AS slot, count(*) AS contacts,
       count(*) FILTER (WHERE f.content IS NOT NULL
                        AND regexp_replace(f.content, '^\\s+|\\s+$', '', 'g') <> '') AS filled
FROM s GROUP BY 1, 2"""

CONTACT_FLATTEN_FANOUT_SQL = """
SELECT landed_path, line_no, id,
       CAST(greatest(1, coalesce(len(tag_ids), 0)) * greatest(1, coalesce(len(email_addresses), 0))
            * greatest(1, coalesce(len(addresses), 0)) * greatest(1, coalesce(len(custom_fields), 0)) AS BIGINT)
         AS fanout
FROM crm_contacts"""

NEWEST_CONTACTS_PER_TENANT_SQL = f"""
WITH c AS ({_LATEST_CONTACTS}),
r AS (SELECT tenant, id, TRY_CAST(date_created AS TIMESTAMP) AS date_created,
             CAST(row_number() OVER (PARTITION BY tenant ORDER BY TRY_CAST(date_created AS TIMESTAMP) DESC NULLS LAST,
                                     id ASC) AS INTEGER) AS rank
      FROM c)
SELECT * FROM r WHERE rank <= 50"""

CONTACT_VERSIONS_SQL = """
WITH p AS (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (landed_path, line_no, run_ts))) AS payload FROM crm_contacts),
m AS (SELECT *, CASE WHEN lag(payload) OVER w IS NULL OR payload IS DISTINCT FROM lag(payload) OVER w
                     THEN 1 ELSE 0 END AS new
      FROM p WINDOW w AS (PARTITION BY id ORDER BY run_ts, line_no, landed_path)),
v AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY run_ts, line_no, landed_path
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM m),
firsts AS (SELECT * FROM v
           QUALIFY row_number() OVER (PARTITION BY id, version ORDER BY run_ts, line_no, landed_path) = 1)
SELECT id, CAST(version AS INTEGER) AS version, run_ts AS valid_from,
       lead(run_ts) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       lead(run_ts) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current,
       given_name, email_opted_in, email_status, TRY_CAST(last_updated AS TIMESTAMP) AS last_updated
FROM firsts"""
