"""Intermediate tables and size-checked joins for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sinks import stored

__all__ = ["hinted", "stored"]

# A side is broadcast only while rows * row width stays below this many bytes.
BROADCAST_BYTES = 128 << 20


def hinted(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of the stored table ``df`` if it is small enough.

    ``row_bytes`` is an upper estimate of a row's size. Counting a stored
    table reads only its Parquet footers. Beyond ``limit`` the join that
    uses ``df`` stays a shuffle join with the same result.
    """
    return F.broadcast(df) if df.count() * row_bytes <= limit else df
