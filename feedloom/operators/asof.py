"""The latest earlier event of the same key, for each row (an as-of join).

Rows and events meet in one window over (key, hour), so a key with very many
rows is spread over its hours. What was last seen before an hour comes from
a summary with one row per key and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_latest_event(rows: DataFrame, events: DataFrame, key: str, at: str, name: str = "event") -> DataFrame:
    """Add to each row the latest event of its ``key`` at or before its time ``at``.

    Both sides have the columns ``key`` and ``at`` (a zoneless time). The event
    comes as a struct, its time first; among events at one time the one with
    the greatest other columns, in their order, counts. Rows without a key, a
    time or an earlier event keep NULL. Every row stays, repeated ones too.
    """
    event = F.struct(at, *[c for c in events.columns if c not in (key, at)])
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    both = (rows.where(usable).select(F.col(key).alias("__key"), F.col(at).alias("__at"), F.struct(*rows.columns).alias("__row"))
                .unionByName(events.where(usable).select(F.col(key).alias("__key"), F.col(at).alias("__at"), event.alias("__event")),
                             allowMissingColumns=True)
                .withColumn("__hour", F.unix_date(F.to_date("__at")) * 24 + F.hour("__at")))
    earlier = Window.partitionBy("__key").orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (both.groupBy("__key", "__hour").agg(F.max("__event").alias("__latest"))
                 .select("__key", "__hour", F.last("__latest", ignorenulls=True).over(earlier).alias("__before")))
    so_far = (Window.partitionBy("__key", "__hour").orderBy("__at", F.col("__row").isNotNull(), "__event")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (both.withColumn("__within", F.last("__event", ignorenulls=True).over(so_far))
                 .where(F.col("__row").isNotNull())
                 .join(hours, ["__key", "__hour"])
                 .select("__row.*", F.coalesce("__within", "__before").alias(name)))
    return found.unionByName(rows.where(~usable), allowMissingColumns=True)
