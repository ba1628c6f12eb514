"""Writers that put a published or staged table in place.

Each writer takes the table as a DataFrame and a target folder; the
table itself is computed by the publish modes in ``operators.publish``.
Writers only add new files and folders; none overwrites or deletes.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet to the cluster's shared folder and read it back, in one folder per value of ``by``.

    This cuts the lineage: later stages, and retries after a lost executor,
    read files that every executor can reach instead of computing ``df`` again.
    """
    path = shared_dir(df.sparkSession, f"stored-{name}-{uuid.uuid4().hex}")
    # Smaller files are worth the time: several intermediate copies of a corpus can lie on disk at once.
    df.write.parquet(path, partitionBy=by, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """A flat table as CSV files with a header, optionally one folder per partition value."""
    w = df.write.mode("append").option("header", True).option("escape", '"')
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def promote_zone(df: DataFrame, path: str, run_stamp: str) -> bool:
    """Carry one run's rows unchanged into the next zone as that run's own partition.

    Earlier runs stay in place, so the zone keeps its history. The run's
    folder is written once: a rerun of a run already promoted adds nothing
    and returns False, and nothing in the zone is ever overwritten. A folder
    that a crashed promotion left without rows is filled by the rerun.
    """
    target = os.path.join(path, f"__run={run_stamp}")
    try:
        df.sparkSession.read.parquet(target).limit(0).count()
        return False
    except AnalysisException:
        df.write.mode("append").parquet(target)
        return True


def label_current_runs(zone: DataFrame, keys: list[str], run_col: str = "run_ts") -> DataFrame:
    """Mark each row 'current' when it belongs to the newest run of its keys, else 'archive'."""
    newest = zone.groupBy(*keys).agg(F.max(run_col).alias("__newest"))
    return (zone.join(newest, keys)
                .withColumn("zone", F.when(F.col(run_col) == F.col("__newest"), "current").otherwise("archive"))
                .drop("__newest"))
