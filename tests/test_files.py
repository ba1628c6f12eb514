"""File sources and sinks over small files written by the tests."""

from __future__ import annotations

import datetime as dt
import os


from feedloom.operators.sinks import label_current_runs, promote_zone, write_csv
from feedloom.sources.files import (entity_route, export_file_status, json_batch_status, on_run_date, read_call_drop,
                                    read_csv_files, read_export_rows, read_json_batches, run_stamp_from_path)


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_drop_reads_only_csv_with_na_tokens(spark, scratch_dir):
    drop = os.path.join(scratch_dir, "drop")
    # Made-up export rows: a quoted cell spanning two lines, NA tokens, an empty cell.
    _write(os.path.join(drop, "calls-1707890400000.csv"),
           'Call Id,Notes,Talk Time\nc1,"two\nlines",0:01:05\nc2,N/A,\nc3,NULL,1:00:00\n')
    _write(os.path.join(drop, "sub", "calls-1707894000000.csv"), "Call Id,Notes,Talk Time\nc4,ok,0:00:01\n")
    _write(os.path.join(drop, "calls-1707890400000.csv.tmp"), "Call Id,Notes,Talk Time\nx,x,x\n")
    _write(os.path.join(drop, "readme.txt"), "not an export\n")
    _write(os.path.join(drop, "empty.csv"), "")
    got = {r["Call Id"]: r for r in read_call_drop(spark, drop).collect()}
    assert sorted(got) == ["c1", "c2", "c3", "c4"]
    assert got["c1"]["Notes"] == "two\nlines"
    assert got["c2"]["Notes"] is None and got["c2"]["Talk Time"] is None
    assert got["c3"]["Notes"] is None
    assert got["c1"]["export_stamp"] == "02_14_2024_06_00_00"
    assert got["c4"]["file_name"] == "calls-1707894000000.csv"


def test_json_batches_strip_semicolons_and_number_records(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landed")
    path = os.path.join(root, "t1", "staging", "orders", "2024-02-01-06-00-00", "orders-2024-02-01-06-00-00.json")
    _write(path, '[{"id": 1, "title": "a;b"}, {"id": 2, "title": null}, {"id": 1, "title": "a;b"}]')
    other = os.path.join(root, "t1", "staging", "orders", "2024-02-02-06-00-00", "orders-2024-02-02-06-00-00.json")
    _write(other, "[]")
    df = read_json_batches(spark, root, "id bigint, title string")
    rows = sorted((r["line_no"], r["id"], r["title"]) for r in df.collect())
    assert rows == [(0, 1, "ab"), (1, 2, None), (2, 1, "ab")]
    stamped = df.select(run_stamp_from_path().alias("ts"), entity_route().alias("route")).distinct().collect()
    assert [(r["ts"], r["route"]) for r in stamped] == [(dt.datetime(2024, 2, 1, 6, 0, 0), "flat")]
    assert on_run_date(df, "2024-02-01").count() == 3
    assert on_run_date(df, "2024-02-02").count() == 0


def test_csv_sink_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("a", 'say "hi", twice', 1), ("b", None, 2)], "k string, v string, part int")
    out = os.path.join(scratch_dir, "csv")
    write_csv(df, out, partition_by=["part"])
    back = read_csv_files(spark, out)
    assert sorted((r["k"], r["v"]) for r in back.collect()) == [("a", 'say "hi", twice'), ("b", None)]


def test_zone_promotion_keeps_history_and_replaces_a_rerun(spark, scratch_dir):
    zone = os.path.join(scratch_dir, "zone")
    run1 = spark.createDataFrame([("orders", 1, dt.datetime(2024, 1, 1))], "entity string, v int, run_ts timestamp_ntz")
    run2 = spark.createDataFrame([("orders", 2, dt.datetime(2024, 1, 2))], "entity string, v int, run_ts timestamp_ntz")
    assert promote_zone(run1, zone, "2024-01-01-00-00-00")
    assert promote_zone(run2, zone, "2024-01-02-00-00-00")
    assert not promote_zone(run2, zone, "2024-01-02-00-00-00")
    read = spark.read.parquet(zone).drop("__run")
    labelled = sorted((r["v"], r["zone"]) for r in label_current_runs(read, ["entity"]).collect())
    assert labelled == [(1, "archive"), (2, "current")]


def test_staging_tables_load_each_entity_once(spark, small_dir, scratch_dir):
    from feedloom.plans.staging import stage_landed_entities, write_staging_tables

    root = os.path.join(scratch_dir, "staging")
    status = {r["entity"]: r["status"] for r in write_staging_tables(spark, small_dir, root).collect()}
    assert status == {"orders": "loaded", "contacts": "loaded", "transactions": "loaded"}
    loaded = stage_landed_entities(spark, small_dir).where("status = 'loaded'")
    for entity in status:
        written = spark.read.parquet(os.path.join(root, entity))
        expected = loaded.where(f"entity = '{entity}'").agg({"n_rows": "sum"}).first()[0] or 0
        assert written.count() == expected


def test_file_ingest_takes_each_file_once(spark, small_dir, scratch_dir):
    from feedloom.plans.calls import call_rows, ingest_call_drops, ingest_new_files

    out = os.path.join(scratch_dir, "ingested")
    rows = call_rows(spark, small_dir)
    files = sorted(r[0] for r in rows.select("file_name").distinct().collect())
    ingest_new_files(rows.where(rows.file_name.isin(files[: len(files) // 2])), out)
    ingest_new_files(rows, out, seen=spark.read.parquet(out))
    ingest_new_files(rows, out, seen=spark.read.parquet(out))
    got = spark.read.parquet(out)
    assert got.count() == ingest_call_drops(spark, small_dir).count()
    assert got.groupBy("file_name", "row_no").count().where("count > 1").count() == 0


def test_landing_sink_partitions_by_entity_date_and_stamp(spark, small_dir, scratch_dir):
    from feedloom.plans.api_feeds import landed_records, write_landing

    root = os.path.join(scratch_dir, "landing")
    records = landed_records(spark, small_dir)
    write_landing(records, root)
    back = spark.read.json(root)
    assert {"entity", "run_date", "run_stamp", "tenant", "seq", "record"} <= set(back.columns)
    assert back.count() == records.count()
    one = back.select("entity", "run_stamp").first()
    assert os.path.isdir(os.path.join(root, f"entity={one['entity']}"))


def test_day_slice_replaces_only_its_day(spark, scratch_dir):
    from feedloom.operators.publish import replace_day, write_snapshot

    root = os.path.join(scratch_dir, "calls")
    published = spark.createDataFrame([("c1", dt.date(2024, 2, 13)), ("c2", dt.date(2024, 2, 14))],
                                      "id string, day date")
    first = write_snapshot(published, root, name="2024-02-15")
    rerun = spark.createDataFrame([("c3", dt.date(2024, 2, 14))], "id string, day date")
    second = write_snapshot(replace_day(spark.read.parquet(first), rerun, "day", "2024-02-14"), root,
                            name="2024-02-16")
    got = sorted((r["id"], str(r["day"])) for r in spark.read.parquet(second).collect())
    assert got == [("c1", "2024-02-13"), ("c3", "2024-02-14")]
    assert spark.read.parquet(first).count() == 2


def test_snapshots_never_overwrite(spark, scratch_dir):
    from feedloom.operators.publish import write_snapshot

    root = os.path.join(scratch_dir, "published")
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    first = write_snapshot(df, root)
    second = write_snapshot(df.union(df), root)
    assert first != second
    assert spark.read.parquet(first).count() == 1
    assert spark.read.parquet(second).count() == 2


def test_exports_with_other_headers_keep_their_cells(spark, scratch_dir):
    # Made-up exports: another column order, another column, and a file cut off in its last row.
    _write(os.path.join(scratch_dir, "a-1.csv"), "Call Id,Agent\nc1,Ann\nc2,Bob\n")
    _write(os.path.join(scratch_dir, "a-2.csv"), "Agent,Call Id,Queue\nCid,c3,q\n")
    _write(os.path.join(scratch_dir, "a-3.csv"), "Call Id,Agent\nc4,Dan\nc5")
    got = {r["Call Id"]: (r["Agent"], r["Queue"]) for r in read_csv_files(spark, scratch_dir).collect()}
    assert got == {"c1": ("Ann", None), "c2": ("Bob", None), "c3": ("Cid", "q"), "c4": ("Dan", None), "c5": (None, None)}
    rows = read_export_rows(spark, scratch_dir)
    landed = {(r["file_name"], r["row_no"]): r["record"] for r in rows.collect()}
    assert landed["a-1.csv", 2] == {"Call Id": "c2", "Agent": "Bob"}
    assert landed["a-2.csv", 1] == {"Agent": "Cid", "Call Id": "c3", "Queue": "q"}
    status = {r["file_name"]: (r["status"], r["n_rows"]) for r in export_file_status(rows).collect()}
    assert status == {"a-1.csv": ("loaded", 2), "a-2.csv": ("loaded", 1), "a-3.csv": ("malformed", 2)}


def test_corrupt_json_batch_is_reported_and_others_load(spark, scratch_dir):
    # Made-up batches: the second is cut off.
    _write(os.path.join(scratch_dir, "good.json"), '[{"id": 1}, {"id": 2}]')
    _write(os.path.join(scratch_dir, "cut.json"), '[{"id": 3}, {"id": ')
    status = {os.path.basename(r["landed_path"]): (r["status"], r["n_records"])
              for r in json_batch_status(spark, scratch_dir, "id bigint").collect()}
    assert status == {"good.json": ("loaded", 2), "cut.json": ("corrupt", 0)}
    assert sorted(r["id"] for r in read_json_batches(spark, scratch_dir, "id bigint").collect()) == [1, 2]


def test_promotion_fills_a_folder_left_by_a_crash(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "__run=r1", "_temporary"))
    rows = spark.createDataFrame([(1,)], "v int")
    assert promote_zone(rows, scratch_dir, "r1")
    assert not promote_zone(rows, scratch_dir, "r1")
    assert spark.read.parquet(os.path.join(scratch_dir, "__run=r1")).count() == 1


def test_a_cut_json_file_leaves_its_entity_s_other_files(spark, scratch_dir):
    from feedloom.operators.loads import published_table
    from feedloom.plans.staging import stage_json_files

    # Made-up landings; one file is cut off.
    texts = {"orders-1": '[{"id": 1}]', "orders-2": '[{"id": 2}, {"i', "orders-3": '[{"id": 3}]', "tags-1": '[{"name": "a"}]'}
    for name, text in texts.items():
        _write(os.path.join(scratch_dir, "in", f"{name}.json"), text)
    out = os.path.join(scratch_dir, "out")
    status = stage_json_files(spark, os.path.join(scratch_dir, "in"), out, {"orders": "id bigint", "tags": "name string"}, "1")
    assert {(r.entity, os.path.basename(r.landed_path), r.status) for r in status.collect()} == {
        ("orders", "orders-1.json", "loaded"), ("orders", "orders-2.json", "corrupt"), ("orders", "orders-3.json", "loaded"),
        ("tags", "tags-1.json", "loaded")}
    assert {r.id for r in published_table(spark, os.path.join(out, "orders")).collect()} == {1, 3}
