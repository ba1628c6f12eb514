"""Shared views of the landed CRM document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.latest import latest_per_key
from ..sources.tables import read_table

LANDING_COLUMNS = ["landed_path", "line_no", "tenant", "run_ts"]
# Landing order of a row: the run, then the position in the file; the path
# makes the order total when two files share a stamp.
LANDING_ORDER = ["run_ts", "line_no", "landed_path"]


def landed(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    """The landed rows of ``orders``, ``contacts`` or ``transactions``."""
    return read_table(spark, base_dir, f"crm_{entity}")


def latest_records(df: DataFrame) -> DataFrame:
    """Each id represented by its row from the latest landing."""
    return latest_per_key(df, ["id"], LANDING_ORDER)
