"""Comparing DataFrames as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def comparable(df: DataFrame) -> DataFrame:
    """Maps become sorted entry arrays, which set operations accept."""
    return df.select(*[F.array_sort(F.map_entries(f.name)).alias(f.name) if isinstance(f.dataType, MapType)
                       else F.col(f.name) for f in df.schema.fields])


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    a, b = comparable(a), comparable(b)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
