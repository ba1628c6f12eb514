"""Keeping one row per key.

Landings repeat records; the published table keeps, per key, the row from
the latest landing. This is an aggregation, not a window: ``max_by`` over a
struct runs a partial aggregate in every map task before the shuffle, so a
key that holds a third of all rows still reaches the reducer as one row per
task instead of as one giant sorted partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .names import col


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key (NULLs equal), the row greatest by the ``order`` columns."""
    others = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*[col(k) for k in keys])
                .agg(F.max_by(F.struct(*[col(c) for c in others]),
                              F.struct(*[col(c) for c in order])).alias("__row")))
    return picked.select(*[col(c) if c in keys else F.col("__row").getField(c).alias(c)
                           for c in df.columns])
