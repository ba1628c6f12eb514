"""Feed jobs and reports.

Every job takes ``(spark, base_dir, ...)`` and returns a lazy DataFrame. Load
times are parameters (``run_ts``, ``run_date``), never read from the clock,
so a rerun over the same input gives the same table.
"""

# Load time stamped on published rows when the caller gives none.
DEFAULT_RUN_TS = "2024-04-01 00:00:00"
