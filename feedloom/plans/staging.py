"""Landing-zone bookkeeping: current and archived batches, staging loads per entity."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.loads import WHOLE_TABLE, replace_slice
from ..sources.files import json_batch_status, read_json_batches
from .landed import landed

ENTITIES = ["orders", "contacts", "transactions"]


def landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per landed file: path, tenant, entity, run_ts and row count (repeats included)."""
    parts = [landed(spark, base_dir, e).select("landed_path", "tenant", "run_ts", F.lit(e).alias("entity"))
             for e in ENTITIES]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("landed_path", "tenant", "entity", "run_ts").agg(F.count("*").alias("n_rows"))


def archive_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed file labelled 'current' (newest run of its tenant and entity) or 'archive'.

    Archived runs stay readable: labelling is a view over the same files.
    """
    files = landed_files(spark, base_dir)
    newest = files.groupBy("tenant", "entity").agg(F.max("run_ts").alias("__max"))
    return (files.join(newest, ["tenant", "entity"])
                 .select("landed_path", "tenant", "entity", "run_ts", "n_rows",
                         F.when(F.col("run_ts") == F.col("__max"), "current").otherwise("archive").alias("zone")))


def entity_from_path(path) -> F.Column:
    """Base file name up to its first '-': ``.../orders-2024-...json`` gives ``orders``."""
    return F.substring_index(F.substring_index(path, "/", -1), "-", 1)


def entity_from_path_spaced(path) -> F.Column:
    """Base file name up to its first '-', with spaces as '_': ``Sales Report-...`` gives ``Sales_Report``."""
    return F.replace(entity_from_path(path), F.lit(" "), F.lit("_"))


def entity_from_segment(path, segment: int = 3) -> F.Column:
    """The ``segment``-th '/'-separated part of the path (from 1) with spaces removed."""
    return F.replace(F.split_part(path, F.lit("/"), F.lit(segment)), F.lit(" "), F.lit(""))


def stage_landed_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status per landed file: loaded, or superseded by a later file of the same entity and day."""
    files = landed_files(spark, base_dir).select(
        "tenant", F.to_date("run_ts").alias("run_date"), entity_from_path(F.col("landed_path")).alias("entity"),
        "landed_path", "n_rows")
    w = Window.partitionBy("tenant", "run_date", "entity")
    return files.withColumn("status", F.when(F.col("landed_path") == F.max("landed_path").over(w), "loaded")
                                       .otherwise("superseded"))


def write_staging_tables(spark: SparkSession, base_dir: str, root: str, load: str | None = None) -> DataFrame:
    """Write the loaded file's rows of every (tenant, entity) to its own staging table.

    Each entity's table is a new snapshot folder (``load`` names it, a fresh
    id by default), so reloading recreates the table without touching an
    earlier load. Each entity is written separately, so a failing entity
    leaves the others loaded; the returned status table has one row per
    entity with the folder it wrote.
    """
    load = load or uuid.uuid4().hex
    status = stage_landed_entities(spark, base_dir)
    loaded = status.where(F.col("status") == "loaded").select("landed_path")
    results = []
    for e in ENTITIES:
        rows = landed(spark, base_dir, e).join(loaded, "landed_path", "left_semi")
        try:
            path = os.path.join(root, e, f"snapshot={load}")
            rows.write.mode("errorifexists").partitionBy("tenant").parquet(path)
            results.append((e, "loaded", path, None))
        except Exception as err:  # a failed entity is reported, the others still load
            results.append((e, "failed", None, str(err)))
    return spark.createDataFrame(results, "entity string, status string, path string, error string")


def stage_json_files(spark: SparkSession, path: str, root: str, schemas: dict[str, str], load: str) -> DataFrame:
    """Recreate each entity's staging table from its landed JSON files, and report a status row per file.

    ``schemas`` gives the record fields of each entity. A file that can't be
    parsed is reported as corrupt; the other files of its entity load.
    """
    status = []
    for entity, schema in schemas.items():
        files = f"{entity}-*.json"
        replace_slice(read_json_batches(spark, path, schema, files), os.path.join(root, entity), load, WHOLE_TABLE)
        status.append(json_batch_status(spark, path, schema, files).select(F.lit(entity).alias("entity"), "*"))
    return reduce(DataFrame.unionByName, status)


# Reference SQL (DuckDB dialect) for the landing bookkeeping; the tests
# compare each job with it.
_LANDED_FILES = """
SELECT landed_path, tenant, 'orders' AS entity, run_ts, count(*) AS n_rows FROM crm_orders GROUP BY ALL
UNION ALL
SELECT landed_path, tenant, 'contacts' AS entity, run_ts, count(*) AS n_rows FROM crm_contacts GROUP BY ALL
UNION ALL
SELECT landed_path, tenant, 'transactions' AS entity, run_ts, count(*) AS n_rows FROM crm_transactions GROUP BY ALL"""

LANDED_FILE_ZONES_SQL = f"""
WITH f AS ({_LANDED_FILES})
SELECT landed_path, tenant, entity, run_ts, n_rows,
       CASE WHEN run_ts = max(run_ts) OVER (PARTITION BY tenant, entity) THEN 'current' ELSE 'archive' END AS zone
FROM f"""

STAGED_FILE_STATUS_SQL = f"""
WITH f AS ({_LANDED_FILES}),
g AS (SELECT tenant, CAST(run_ts AS DATE) AS run_date,
             split_part(regexp_extract(landed_path, '[^/]*$'), '-', 1) AS entity, landed_path, n_rows FROM f)
SELECT *, CASE WHEN landed_path = max(landed_path) OVER (PARTITION BY tenant, run_date, entity)
               THEN 'loaded' ELSE 'superseded' END AS status
FROM g"""
