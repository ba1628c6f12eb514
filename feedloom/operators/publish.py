"""Publish modes as pure functions of (target, batch) -> new target.

Each mode returns the table as it stands after the load; thin writers put a
result in place. A result is always written to a fresh snapshot folder and
nothing is overwritten or deleted, so a failed load leaves the previous
snapshot intact.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .latest import latest_per_key
from .names import col

LOADER = "pdl"


def audit_columns(df: DataFrame, run_ts, user_col: str = "upd_user",
                  date_col: str = "upd_date", user: str = LOADER) -> DataFrame:
    """Stamp the loader name and the load time."""
    ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp_ntz")
    return df.withColumns({user_col: F.lit(user), date_col: ts})


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select, order and cast to a target column list; a missing column fails."""
    missing = [n for n, _ in columns if n not in df.columns]
    if missing:
        raise ValueError(f"batch lacks target columns: {missing}")
    return df.select(*[col(n).cast(t).alias(n) for n, t in columns])


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append every batch row; a rerun appends them again."""
    return target.unionByName(batch)


def refresh(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace all rows, keeping the target's columns and types."""
    return batch.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the whole row on a key match (NULLs equal), insert new keys, keep the rest.

    ``batch`` must hold one row per key. Rows are never deleted.
    """
    b = batch.select(*keys).alias("__b")
    t = target.alias("__t")
    cond = None
    for k in keys:
        c = F.col(f"__t.{k}").eqNullSafe(F.col(f"__b.{k}"))
        cond = c if cond is None else cond & c
    kept = t.join(b, cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_latest(target: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Upsert where the newer row by ``order`` wins, whichever side it is on.

    Both sides carry the ordering columns, so replaying a batch, or a batch
    that arrives after a later landing of the same key, changes nothing.
    """
    return latest_per_key(target.unionByName(batch.select(*target.columns)), keys, order)


def upsert_counts(target_keys: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows inserted and replaced by a batch; a replaced row counts twice in ``affected``."""
    b = batch.select(*keys).distinct().alias("__b")
    t = target_keys.select(*keys).distinct().withColumn("__hit", F.lit(True)).alias("__t")
    cond = None
    for k in keys:
        c = F.col(f"__b.{k}").eqNullSafe(F.col(f"__t.{k}"))
        cond = c if cond is None else cond & c
    j = b.join(t, cond, "left")
    return j.agg(F.count_if(F.col("__hit").isNull()).alias("inserted"),
                 F.count_if(F.col("__hit")).alias("replaced")) \
            .withColumn("affected", F.col("inserted") + 2 * F.col("replaced"))


def append_new_days(target: DataFrame, batch: DataFrame, day: str) -> DataFrame:
    """Append only batch rows whose day the target lacks; a NULL day always passes.

    A day already present gets no rows, so a partly loaded day is never topped up.
    """
    days = target.select(day).where(col(day).isNotNull()).distinct()
    fresh = batch.join(days, batch[day] == days[day], "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def replace_day(published: DataFrame, day_rows: DataFrame, day_col: str, day) -> DataFrame:
    """The published table with one day's slice replaced by ``day_rows`` (other days untouched)."""
    kept = published.where(~F.col(day_col).eqNullSafe(F.lit(day).cast(published.schema[day_col].dataType)))
    return kept.unionByName(day_rows.select(*published.columns))


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None,
                   name: str | None = None) -> str:
    """Write ``df`` to a new snapshot folder under ``root`` and return its path.

    ``name`` (for example the run stamp) makes snapshots sort by load; an
    existing snapshot is never replaced, so a failed load leaves every
    earlier snapshot intact and readers take the newest complete one.
    """
    path = os.path.join(root, f"snapshot={name or uuid.uuid4().hex}")
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
