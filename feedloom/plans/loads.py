"""Jobs that load newly landed data into the published tables.

``base_dir`` holds the landed tables and ``root`` is the published table's
folder. Feeds that land daily have one load per landing date, named by it; given
no dates, a job loads all that have landed and aren't loaded yet. Dates can
come in any order: the newest landing of a row wins whichever load brings it.
Jobs return the log rows of their loads (see :mod:`feedloom.operators.loads`).
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators.latest import latest_per_key
from ..operators.loads import LOAD, ORDER, WHOLE_TABLE, add_new_slices, replace_slice, upsert_rows
from ..operators.publish import audit_columns
from ..session import shared_dir
from ..sources.tables import read_table
from .ads import first_file_rows_per_new_day, staged_ads
from .api_feeds import append_sales_reports, publish_payments
from .calls import call_rows, calls_of_all_days, publish_calls_day
from .contacts import contact_rows
from .entities import ENTITIES, entity_rows, landed_records, with_key
from .landed import LANDING_COLUMNS, LANDING_ORDER, landed
from .orders import ORDER_KEYS, order_batch
from .sheets import refresh_energy_board, refresh_goal_sheets, refresh_sessions_set
from .transactions import TRANSACTION_COLUMNS, TRANSACTION_KEYS, transaction_item_rows

log = logging.getLogger(__name__)
INITIAL = "initial"


def landing_dates(rows: DataFrame, time: str = "run_ts") -> list[str]:
    """The dates on which rows landed."""
    return sorted(r[0] for r in rows.select(F.to_date(time).cast("string")).distinct().collect())


def _of_dates(rows: DataFrame, dates: Sequence[str], time: str = "run_ts") -> DataFrame:
    """The rows that landed on some dates, each with the load that brings it."""
    return rows.withColumn(LOAD, F.to_date(time).cast("string")).where(F.col(LOAD).isin(list(dates)))


def _newest_landing(rows: DataFrame) -> DataFrame:
    """Rows with what makes them newer than others, and their audit columns."""
    return audit_columns(rows.withColumn(ORDER, F.struct(*LANDING_ORDER)), F.col(LOAD).cast("timestamp_ntz"))


def load_orders(spark: SparkSession, base_dir: str, root: str, dates: Sequence[str] | None = None) -> DataFrame:
    """Upsert order items by order and item."""
    raw = landed(spark, base_dir, "orders")
    dates = dates or landing_dates(raw)
    batch = order_batch(_of_dates(raw, dates), F.col(LOAD).cast("timestamp_ntz"))
    return upsert_rows(batch, root, dates, ORDER_KEYS)


def load_transactions(spark: SparkSession, base_dir: str, root: str, dates: Sequence[str] | None = None) -> DataFrame:
    """Upsert transaction items by transaction, order and item."""
    raw = landed(spark, base_dir, "transactions")
    dates = dates or landing_dates(raw)
    rows = _newest_landing(transaction_item_rows(_of_dates(raw, dates)))
    typed = rows.select(*[F.col(n).cast(t).alias(n) for n, t in TRANSACTION_COLUMNS], LOAD, ORDER)
    return upsert_rows(typed, root, dates, TRANSACTION_KEYS)


def load_contacts(spark: SparkSession, base_dir: str, root: str, dates: Sequence[str] | None = None) -> DataFrame:
    """Upsert wide contact rows by contact."""
    raw = landed(spark, base_dir, "contacts")
    dates = dates or landing_dates(raw)
    # One row per contact and load is enough, before lists are spread into columns.
    newest = latest_per_key(_of_dates(raw, dates), ["id", LOAD], LANDING_ORDER)
    rows = _newest_landing(contact_rows(newest, read_table(spark, base_dir, "contact_slots")))
    return upsert_rows(rows.drop(*[c for c in LANDING_COLUMNS if c != "tenant"]), root, dates, ["id"])


def load_calls(spark: SparkSession, base_dir: str, root: str, dates: Sequence[str] | None = None) -> DataFrame:
    """Append the calls of the day before each landing date; a day's calls are a slice of the table."""
    raw = call_rows(spark, base_dir)
    dates = dates or landing_dates(raw, "landed_ts")
    batch = _of_dates(calls_of_all_days(_of_dates(raw, dates, "landed_ts")), dates, "landed_date").drop("landed_date")
    return add_new_slices(batch, root, dates, F.to_date("Flow_Start_Time"))


def reload_calls_day(spark: SparkSession, base_dir: str, root: str, run_date: str, load: str) -> Row:
    """Replace the calls of the day before ``run_date`` and leave all other days as they are."""
    day = spark.range(1).select(F.date_sub(F.lit(run_date).cast("date"), 1).cast("string")).first()[0]
    return replace_slice(publish_calls_day(spark, base_dir, run_date), root, load, day)


def load_ads(spark: SparkSession, base_dir: str, root: str, dates: Sequence[str] | None = None) -> DataFrame:
    """Append ad rows of days that the table lacks; it begins with the rows published so far."""
    target, raw = read_table(spark, base_dir, "ads_published"), read_table(spark, base_dir, "ad_rows")
    add_new_slices(target, root, [INITIAL], F.col("Day"))
    dates = dates or landing_dates(raw, "landed_ts")
    rows = staged_ads(_of_dates(raw, dates, "landed_ts"), target, keep=("file_name", "landed_ts", LOAD))
    known = target.select("Day").where("Day IS NOT NULL").distinct()
    fresh = audit_columns(first_file_rows_per_new_day(rows, known), F.col(LOAD).cast("timestamp_ntz"))
    return add_new_slices(fresh.select(*target.columns, LOAD), root, dates, F.col("Day"))


def load_payments(spark: SparkSession, base_dir: str, root: str, load: str) -> Row:
    """Upsert payments by tenant and id; the row updated last wins, then that of the later load."""
    batch = publish_payments(spark, base_dir).withColumn(ORDER, F.struct("LastUpdated"))
    return upsert_rows(batch, root, [load], ["tenant", "Id"]).first()


def load_sales_reports(spark: SparkSession, base_dir: str, root: str, load: str) -> Row:
    """Append the saved reports' records."""
    return replace_slice(append_sales_reports(spark, base_dir), root, load)


def load_goals(spark: SparkSession, base_dir: str, root: str, load: str) -> Row:
    """Replace the goals table; an empty batch is an error."""
    return replace_slice(refresh_goal_sheets(spark, base_dir), root, load, WHOLE_TABLE, may_be_empty=False)


def load_energy_board(spark: SparkSession, base_dir: str, root: str, load: str) -> Row:
    """Replace the energy board table; an empty batch is an error."""
    return replace_slice(refresh_energy_board(spark, base_dir), root, load, WHOLE_TABLE, may_be_empty=False)


def load_sessions_set(spark: SparkSession, base_dir: str, root: str, load: str) -> Row:
    """Replace the table of strategy sessions set; an empty batch is an error."""
    return replace_slice(refresh_sessions_set(spark, base_dir), root, load, WHOLE_TABLE, may_be_empty=False)


def _each(spark: SparkSession, jobs: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Run jobs one after the other; one that fails is logged and doesn't stop the others."""
    done = []
    for name, job in jobs.items():
        try:
            done.append(job().select(F.lit(name).alias("table_name"), "*"))
        except Exception:
            log.exception("load of %s failed", name)
    if not done:
        raise RuntimeError("all loads failed")
    return reduce(DataFrame.unionByName, done)


def load_entities(spark: SparkSession, base_dir: str, root: str, dates: Sequence[str] | None = None) -> DataFrame:
    """Load all CRM entities from their landed pages, each into its own table under ``root``.

    Rows without a key can't be upserted; they are kept in ``<table>-unkeyed``.
    """
    pages = read_table(spark, base_dir, "entity_pages")
    dates = dates or landing_dates(pages)
    records = landed_records(_of_dates(pages, dates))

    def load(entity) -> DataFrame:
        rows = entity_rows(records, entity).withColumn(LOAD, F.to_date(F.col(ORDER)["run_ts"]).cast("string"))
        path = os.path.join(root, entity.api)
        if entity.keys:
            add_new_slices(rows.where(F.col(entity.keys[0]).isNull()).drop(ORDER), f"{path}-unkeyed", dates, F.lit(None))
        return upsert_rows(audit_columns(with_key(rows, entity), F.col(LOAD).cast("timestamp_ntz")), path, dates,
                           entity.table_keys)

    return _each(spark, {e.api: lambda e=e: load(e) for e in ENTITIES})


FEEDS = {"orders": load_orders, "transactions": load_transactions, "contacts": load_contacts, "calls": load_calls,
         "ads": load_ads}


def load_daily_feeds(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed day of the five daily feeds into its tables, and report what each load changed.

    The tables lie under ``out_dir``, or in a new folder under the cluster's
    shared one. A feed that fails is logged and doesn't stop the others.
    """
    out = out_dir or shared_dir(spark, "published", uuid.uuid4().hex)
    report = _each(spark, {name: lambda name=name, job=job: job(spark, base_dir, os.path.join(out, name))
                           for name, job in FEEDS.items()})
    return report.select("table_name", F.col("load").cast("date").alias("load_date"), "inserted", "replaced", "table_rows")
