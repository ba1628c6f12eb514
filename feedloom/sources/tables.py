"""Access to the landed tables of one data folder.

Each table is one Parquet dataset named ``<name>.parquet`` in the folder.
Reading through Spark keeps predicate pushdown and column pruning: callers
select and filter, and Catalyst pushes both into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
