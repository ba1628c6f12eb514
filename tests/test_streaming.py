"""Streaming jobs: stopped and restarted streams end with the batch result.

Each test lands a real table as several files in a fresh folder, runs the
stream over part of them, lands the rest and restarts the same stream from
its checkpoint. The result must equal the batch job over the whole table:
no row lost, none repeated.
"""

from __future__ import annotations

import os

from frames import same_rows
from pyspark.sql import functions as F

from feedloom.plans.ads import replayed_ad_table
from feedloom.plans.calls import ingest_call_drops
from feedloom.plans.ops import digest_error_logs
from feedloom.plans.orders import publish_orders
from feedloom.streaming.feeds import (STREAMED_ORDER_COLUMNS, stream_error_digest, stream_ingest_calls,
                                      stream_new_ad_days, stream_upsert_orders)
from feedloom.sources.tables import read_table


def land_in_parts(spark, src_dir: str, dst_dir: str, name: str, part_col: str, order_cols: list[str],
                  parts: int, first: int) -> list:
    """Write table ``name`` to ``dst_dir`` as one file per group, the first ``first`` groups only.

    Returns a function that lands the remaining groups.
    """
    df = read_table(spark, src_dir, name)
    keys = [r[0] for r in df.groupBy(part_col).agg(*[F.min(c).alias(c) for c in order_cols])
            .orderBy(*order_cols, part_col).select(part_col).collect()]
    groups = [keys[i::parts] for i in range(parts)]
    target = os.path.join(dst_dir, f"{name}.parquet")

    def land(batch):
        for g in batch:
            df.where(F.col(part_col).isin(g)).coalesce(1).write.mode("append").parquet(target)

    land(groups[:first])
    return lambda: land(groups[first:])


def test_call_ingest_survives_restart(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    rest = land_in_parts(spark, small_dir, landing, "call_rows", "file_name", ["landed_ts"], 4, 2)
    out = os.path.join(scratch_dir, "job")
    stream_ingest_calls(spark, landing, out_dir=out, max_files_per_trigger=1)
    rest()
    again = stream_ingest_calls(spark, landing, out_dir=out, max_files_per_trigger=1)
    stream_ingest_calls(spark, landing, out_dir=out)
    expected = ingest_call_drops(spark, small_dir)
    assert again.count() == expected.count()
    assert same_rows(again, expected)
    assert again.groupBy("file_name", "row_no").count().where("count > 1").count() == 0


def test_error_digest_survives_restart(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    rest = land_in_parts(spark, small_dir, landing, "ops_messages", "msg_id", ["received_ts"], 3, 1)
    out = os.path.join(scratch_dir, "job")
    stream_error_digest(spark, landing, out_dir=out)
    rest()
    got = stream_error_digest(spark, landing, out_dir=out, max_files_per_trigger=1)
    assert same_rows(got, digest_error_logs(spark, small_dir))


def test_order_upsert_any_arrival_order(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    # Newest landings arrive first, so older rows must not replace them.
    df = read_table(spark, small_dir, "crm_orders")
    paths = [r[0] for r in df.select("landed_path").distinct().orderBy(F.desc("landed_path")).collect()]
    target = os.path.join(landing, "crm_orders.parquet")
    half = len(paths) // 2
    for chunk in (paths[:half // 2], paths[half // 2:half]):
        df.where(F.col("landed_path").isin(chunk)).coalesce(1).write.mode("append").parquet(target)
    out = os.path.join(scratch_dir, "job")
    stream_upsert_orders(spark, landing, out_dir=out, max_files_per_trigger=1)
    for chunk in (paths[half:], paths[: half // 2]):
        # The second chunk lands files already seen once more: a replayed arrival.
        df.where(F.col("landed_path").isin(chunk)).coalesce(1).write.mode("append").parquet(target)
    got = stream_upsert_orders(spark, landing, out_dir=out, max_files_per_trigger=1)
    expected = publish_orders(spark, small_dir).select(*STREAMED_ORDER_COLUMNS)
    assert got.count() == expected.count()
    assert same_rows(got.drop("upd_date"), expected.drop("upd_date"))


def test_ad_days_stream_matches_ordered_replay(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    df = read_table(spark, small_dir, "ad_rows")
    files = [r[0] for r in df.groupBy("file_name").agg(F.min("landed_ts").alias("t"))
             .orderBy("t", "file_name").collect()]
    target = os.path.join(landing, "ad_rows.parquet")
    spark.read.parquet(os.path.join(small_dir, "ads_published.parquet")).write.parquet(
        os.path.join(landing, "ads_published.parquet"))
    out = os.path.join(scratch_dir, "job")
    for i, f in enumerate(files):
        df.where(F.col("file_name") == f).coalesce(1).write.mode("append").parquet(target)
        if i in (0, len(files) // 2):
            stream_new_ad_days(spark, landing, out_dir=out, max_files_per_trigger=1)
    got = stream_new_ad_days(spark, landing, out_dir=out, max_files_per_trigger=1)
    assert same_rows(got, replayed_ad_table(spark, small_dir))


def test_replayed_micro_batches_change_nothing(spark, small_dir, scratch_dir):
    from feedloom.operators.loads import published_table
    from feedloom.streaming.feeds import ad_append_batch, appended_ad_rows_of, empty_ad_batch, order_upsert_batch

    orders = read_table(spark, small_dir, "crm_orders")
    paths = sorted(r[0] for r in orders.select("landed_path").distinct().collect())
    first, second = orders.where(F.col("landed_path").isin(paths[::2])), orders.where(F.col("landed_path").isin(paths[1::2]))
    root = os.path.join(scratch_dir, "orders")
    upsert = order_upsert_batch(root)
    upsert(first, 0)
    upsert(second, 1)
    checked = [c for c in STREAMED_ORDER_COLUMNS if c != "upd_date"]
    expected = publish_orders(spark, small_dir).select(*checked)
    assert same_rows(published_table(spark, root).select(*checked), expected)
    before = published_table(spark, root).select(*STREAMED_ORDER_COLUMNS).collect()
    upsert(second, 1)
    after = published_table(spark, root).select(*STREAMED_ORDER_COLUMNS).collect()
    assert sorted(map(str, before)) == sorted(map(str, after))

    ads_root = os.path.join(scratch_dir, "ads")
    target = read_table(spark, small_dir, "ads_published")
    empty_ad_batch(target, ads_root)
    rows = read_table(spark, small_dir, "ad_rows")
    files = [r[0] for r in rows.groupBy("file_name").agg(F.min("landed_ts").alias("t"))
             .orderBy("t", "file_name").collect()]
    append = ad_append_batch(target, ads_root, "2024-04-01 00:00:00")
    half = len(files) // 2
    append(rows.where(F.col("file_name").isin(files[:half])), 0)
    for _ in range(2):  # the second time is a replay
        append(rows.where(F.col("file_name").isin(files[half:])), 1)
        appended = appended_ad_rows_of(spark, ads_root, target)
        assert same_rows(target.unionByName(appended), replayed_ad_table(spark, small_dir))


def test_ad_file_split_over_micro_batches_keeps_all_rows(spark, small_dir, scratch_dir):
    from feedloom.streaming.feeds import ad_append_batch, appended_ad_rows_of, empty_ad_batch

    target = read_table(spark, small_dir, "ads_published").limit(0)
    empty_ad_batch(target, scratch_dir)
    rows = read_table(spark, small_dir, "ad_rows")
    first = rows.agg(F.min("file_name")).first()[0]
    own = rows.where(F.col("file_name") == first)
    append = ad_append_batch(target, scratch_dir, "2024-04-01 00:00:00")
    append(own.where("row_no % 2 = 0"), 0)
    append(own.where("row_no % 2 = 1"), 1)
    assert appended_ad_rows_of(spark, scratch_dir, target).count() == own.count()


def test_call_files_in_any_arrivals_give_one_table(spark, small_dir, scratch_dir):
    from feedloom.operators.latest import latest_per_key
    from feedloom.operators.loads import published_table
    from feedloom.plans.call_files import call_batch, land_call_files, landed_call_file_status
    from feedloom.streaming.feeds import stream_publish_call_files

    files = read_table(spark, small_dir, "call_files")
    landing = os.path.join(scratch_dir, "landing", "call_files.parquet")
    out = os.path.join(scratch_dir, "job")
    # Later files arrive first, in two runs of the stream.
    names = [r[0] for r in files.select("file_name").orderBy(F.desc("landed_ts"), "file_name").collect()]
    for arrived in (names[:len(names) // 2], names[len(names) // 2:]):
        for part in (arrived[::2], arrived[1::2]):
            files.where(F.col("file_name").isin(part)).coalesce(1).write.mode("append").parquet(landing)
        got = stream_publish_call_files(spark, os.path.dirname(landing), out_dir=out, max_files_per_trigger=1)
    want = latest_per_key(call_batch(land_call_files(spark, small_dir)), ["Call_Id"], ["_order"]).drop("_order")
    assert got.count() > 0 and same_rows(got, want)
    rejects = published_table(spark, os.path.join(out, "table", "rejects"))
    assert same_rows(rejects.select("file_name", "reason"),
                     landed_call_file_status(spark, small_dir).where("status = 'rejected'").select("file_name", "reason"))
