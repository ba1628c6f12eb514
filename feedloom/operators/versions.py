"""Version tracking: where a key's payload changes along its landing order.

A row starts a new version when its payload differs from the previous row
of the same key. A window partitioned by key would put every row of a hot
key (say one id landed again and again) into one task, so a hot key is cut
into ordered chunks that run in parallel. A row's chunk follows from its own
first order column and fixed boundaries, so it is the same however often
Spark computes the row. Each chunk marks its changes with a window
over (key, chunk); a per-chunk summary (its first and last payload and its
change count; one row per key and chunk) then repairs the first row of each
chunk against the last row of the chunk before it and gives each chunk the
number of versions that precede it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .names import col


def _null_safe(keys: list[str], left: str, right: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


SAMPLE_ROWS = 5000


def _chunk(df: DataFrame, keys: list[str], order: list[str], chunks: int) -> Column:
    """The ordered chunk of each row: how many boundaries its first order column has reached.

    The boundaries are quantiles of a sample and become literals. Any
    boundaries give the same result; even ones only spread the work. NULLs
    sort first and fall into chunk 0.
    """
    first = col(order[0])
    sample = (df.where(first.isNotNull()).select(first.alias("v"), F.xxhash64(*[col(c) for c in keys + order]).alias("h"))
                .orderBy("h").limit(SAMPLE_ROWS).select("v").collect())
    values = sorted(r.v for r in sample)
    bounds = sorted({values[i * len(values) // chunks] for i in range(1, chunks)}) if values else []
    if not bounds:
        return F.lit(0)
    kind = df.select(first).schema[0].dataType
    reached = F.array(*[F.lit(b).cast(kind) for b in bounds])
    # The outer function binds the row's value, so that a column which is parsed from text is parsed once a
    # row and not once a boundary.
    return F.transform(F.array(first), lambda v: F.size(F.filter(reached, lambda b: b <= v)))[0]


def mark_versions(df: DataFrame, keys: list[str], order: list[str], compare: list[str],
                  chunks: int | None = None) -> DataFrame:
    """Add ``is_new`` (1 when ``compare`` differs from the key's previous row) and ``version``.

    ``version`` counts from 1 along ``order`` within each key; NULLs compare
    equal and nested values compare fully. ``chunks`` is the number of
    ordered ranges (by default the session's shuffle partition count).
    """
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("__chunk", _chunk(df, keys, order, n))
    w = Window.partitionBy(*[col(k) for k in keys], "__chunk").orderBy(*[col(o) for o in order])
    # A digest stands for the compared columns, so whole documents aren't shuffled.
    payload = F.sha2(F.to_json(F.struct(*[col(c) for c in compare])), 256)
    marked = (ranged.withColumn("__p", payload)
                    .withColumn("__prev", F.lag("__p").over(w))
                    .withColumn("__chg", F.when(F.col("__prev").isNull()
                                                | ~F.col("__p").eqNullSafe(F.col("__prev")), 1).otherwise(0))
                    .withColumn("__cum", F.sum("__chg").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    pos = F.struct(*[col(o) for o in order])
    summary = (marked.groupBy(*[col(k) for k in keys], "__chunk")
                     .agg(F.min_by("__p", pos).alias("__fp"), F.max_by("__p", pos).alias("__lp"),
                          F.sum("__chg").alias("__sum")))
    wc = Window.partitionBy(*[col(k) for k in keys]).orderBy("__chunk")
    prev_last = F.lag("__lp").over(wc)
    # The chunk's first row was counted as a change; it is none when the
    # chunk before ends with the same payload.
    summary = summary.withColumn("__fix", F.when(prev_last.isNotNull() & F.col("__fp").eqNullSafe(prev_last), 1)
                                           .otherwise(0))
    summary = summary.withColumn(
        "__before", F.coalesce(F.sum(F.col("__sum") - F.col("__fix"))
                               .over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    s = summary.select(*keys, "__chunk", "__fix", "__before").alias("__s")
    m = marked.alias("__m")
    j = m.join(s, _null_safe(keys, "__m", "__s") & (F.col("__m.__chunk") == F.col("__s.__chunk")))
    first_in_chunk = F.col("__m.__prev").isNull()
    out = j.select(*[F.col(f"__m.{c}").alias(c) for c in df.columns],
                   (F.col("__m.__chg") - F.when(first_in_chunk, F.col("__s.__fix")).otherwise(0)).alias("is_new"),
                   (F.col("__s.__before") + F.col("__m.__cum") - F.col("__s.__fix")).cast("int").alias("version"))
    return out


def running_position(df: DataFrame, keys: list[str], order: list[str], value: str,
                     chunks: int | None = None) -> DataFrame:
    """Add ``position`` (1-based rank along ``order`` within each key) and ``sum_before``.

    ``sum_before`` is the total of ``value`` over the key's earlier rows (0
    for the first; NULLs add nothing). Like :func:`mark_versions`, the rows
    are cut into ordered ranges so a hot key runs in many tasks; each range
    adds the counts and totals of the ranges before it from a per-range
    summary.
    """
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("__chunk", _chunk(df, keys, order, n))
    w = Window.partitionBy(*[col(k) for k in keys], "__chunk").orderBy(*[col(o) for o in order])
    v = F.coalesce(col(value), F.lit(0))
    local = (ranged.withColumn("__rn", F.row_number().over(w))
                   .withColumn("__sb", F.coalesce(F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                  F.lit(0))))
    summary = local.groupBy(*[col(k) for k in keys], "__chunk").agg(F.count("*").alias("__n"), F.sum(v).alias("__t"))
    wc = Window.partitionBy(*[col(k) for k in keys]).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "__chunk",
                             F.coalesce(F.sum("__n").over(wc), F.lit(0)).alias("__n_before"),
                             F.coalesce(F.sum("__t").over(wc), F.lit(0)).alias("__t_before")).alias("__s")
    m = local.alias("__m")
    j = m.join(summary, _null_safe(keys, "__m", "__s") & (F.col("__m.__chunk") == F.col("__s.__chunk")))
    return j.select(*[F.col(f"__m.{c}").alias(c) for c in df.columns],
                    (F.col("__s.__n_before") + F.col("__m.__rn")).cast("int").alias("position"),
                    (F.col("__s.__t_before") + F.col("__m.__sb")).alias("sum_before"))
