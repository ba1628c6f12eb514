"""Loads into published tables: late, repeated, failed and merged ones."""

from __future__ import annotations

import os
import re

import pytest
from frames import same_rows
from pyspark.sql import functions as F

from feedloom.operators import loads as tables
from feedloom.operators.loads import load_log, published_table, replace_slice, upsert_rows
from feedloom.plans import ads, calls, contacts, entities, loads, orders
from feedloom.sources.tables import read_table

ROW = "id long, v string, _order long"


def rows_of(spark, root, after=None) -> set:
    return {tuple(r) for r in published_table(spark, root, after).collect()}


def test_loads_in_any_order_keep_all_rows(spark, scratch_dir):
    for name in ("2024-02-15", "2024-02-14", "9", "10"):
        row = replace_slice(spark.createDataFrame([(name,)], "v string"), scratch_dir, name)
        assert (row.inserted, row.replaced) == (1, 0)
    assert rows_of(spark, scratch_dir) == {("2024-02-15",), ("2024-02-14",), ("9",), ("10",)}
    assert rows_of(spark, scratch_dir, after="2024-02-14") == {("2024-02-15",), ("2024-02-14",)}
    # A logged load isn't repeated.
    assert replace_slice(spark.createDataFrame([("x",)], "v string"), scratch_dir, "9").table_rows == 3
    assert load_log(spark, scratch_dir).count() == 4


def test_a_slice_is_replaced_alone(spark, scratch_dir):
    day = lambda *values: spark.createDataFrame([(v,) for v in values], "v string")
    replace_slice(day("a", "b"), scratch_dir, "1", "monday")
    before = {p.folder for parts in tables.table_state(spark, scratch_dir).slices.values() for p in parts}
    replace_slice(day("c"), scratch_dir, "2", "tuesday")
    row = replace_slice(day("d"), scratch_dir, "3", "monday")
    assert (row.inserted, row.replaced, row.table_rows) == (1, 2, 2)
    assert rows_of(spark, scratch_dir) == {("c",), ("d",)} and rows_of(spark, scratch_dir, after="2") == {("a",), ("b",), ("c",)}
    assert all(os.path.isdir(os.path.join(scratch_dir, "data", f)) for f in before)
    assert replace_slice(day(), scratch_dir, "4", "tuesday").table_rows == 1 and rows_of(spark, scratch_dir) == {("d",)}


def test_newest_row_of_a_key_wins_whichever_load_brings_it(spark, scratch_dir):
    first = upsert_rows(spark.createDataFrame([(1, "new", 5), (2, "b", 1), (None, "n", 1)], ROW), scratch_dir, ["b"], ["id"]).first()
    late = upsert_rows(spark.createDataFrame([(1, "old", 2), (3, "c", 1), (None, "N", 2)], ROW), scratch_dir, ["a"], ["id"]).first()
    assert (first.inserted, first.replaced, late.inserted, late.replaced, late.table_rows) == (3, 0, 1, 2, 4)
    assert rows_of(spark, scratch_dir) == {(1, "new"), (2, "b"), (3, "c"), (None, "N")}


def test_many_loads_merge_without_changing_the_table(spark, scratch_dir):
    batch = spark.range(60).selectExpr("id % 7 AS id", "string(id) AS v", "id AS _order", "string(id div 5) AS _load")
    together = upsert_rows(batch, f"{scratch_dir}/t", [str(i) for i in range(12)], ["id"], buckets=2).collect()
    for i in range(11, -1, -1):
        upsert_rows(batch.where(F.col("_load") == str(i)).drop("_load"), f"{scratch_dir}/o", [str(i)], ["id"], buckets=2)
    assert rows_of(spark, f"{scratch_dir}/t") == rows_of(spark, f"{scratch_dir}/o") == {(i % 7, str(i)) for i in range(53, 60)}
    assert {int(r.load): (r.inserted, r.table_rows) for r in together} == {0: (5, 5), 1: (2, 7)} | {i: (0, 7) for i in range(2, 12)}
    state = tables.table_state(spark, f"{scratch_dir}/o")
    assert max(map(len, state.slices.values())) <= tables.MERGE_AT
    assert rows_of(spark, f"{scratch_dir}/t", after="0") == {(i, str(i)) for i in range(5)}


def test_new_columns_and_failed_loads(spark, scratch_dir):
    good = spark.createDataFrame([(1, "a")], "id long, v string")
    replace_slice(good, scratch_dir, "1")
    replace_slice(good.withColumn("extra", F.lit(True)), scratch_dir, "2")
    wider = good.withColumn("extra", F.lit(False))
    with pytest.raises(ValueError, match="extra"):
        replace_slice(good, scratch_dir, "3")
    with pytest.raises(ValueError, match="empty"):
        replace_slice(wider.limit(0), scratch_dir, "3", tables.WHOLE_TABLE, may_be_empty=False)
    with pytest.raises(Exception, match="broken cell"):
        replace_slice(wider.withColumn("v", F.raise_error(F.lit("broken cell")).cast("string")), scratch_dir, "3")
    assert rows_of(spark, scratch_dir) == {(1, "a", None), (1, "a", True)}
    assert replace_slice(wider, scratch_dir, "3").table_rows == 3


def test_daily_feeds(spark, small_dir, scratch_dir, monkeypatch):
    # A feed that fails leaves the others loaded.
    monkeypatch.setitem(loads.FEEDS, "broken", lambda *_: read_table(spark, small_dir, "no_such_table"))
    report = loads.load_daily_feeds(spark, small_dir, scratch_dir).collect()
    assert {r.table_name for r in report} == {"orders", "transactions", "contacts", "calls", "ads"}
    for name in ("orders", "transactions", "contacts", "calls"):
        size = 0
        for r in sorted((r for r in report if r.table_name == name), key=lambda r: r.load_date):
            size += r.inserted
            assert r.table_rows == size
    table = lambda name: published_table(spark, os.path.join(scratch_dir, name)).drop("upd_date")
    assert same_rows(table("orders"), orders.publish_orders(spark, small_dir).drop("upd_date"))
    assert same_rows(table("contacts"), contacts.publish_contacts(spark, small_dir).drop("upd_date"))
    assert same_rows(table("ads"), ads.replayed_ad_table(spark, small_dir).drop("upd_date"))
    one_day = calls.publish_calls_day(spark, small_dir, "2024-02-15").drop("upd_date")
    assert same_rows(table("calls").where("to_date(Flow_Start_Time) = '2024-02-14'"), one_day)
    # A repeated day changes nothing.
    again = loads.reload_calls_day(spark, small_dir, os.path.join(scratch_dir, "calls"), "2024-02-15", "again")
    assert again.inserted == again.replaced == one_day.count()


def made_up_calls(spark, folder, durations=True):
    """Calls made up for the test: two days, a file that lands on both, and one with a column that the first lacks."""
    files = [("a.csv", 15, {}), ("b.csv", 15, {"Extra": "x"}), ("a.csv", 16, {}), ("c.csv", 16, {"Urgent": "NA"}), ("d.txt", 16, {})]
    rows = []
    for n, (name, day, more) in enumerate(files):
        for k, talk in enumerate(["0:01:05", "NA", "", "soon", "99:59:59"]):
            record = {"Call Id": f"{n}-{k}", "Flow Start Time": f"02/{day - 1 - k // 4}/2024 09:00:0{k}", **more}
            if durations:
                record |= {"Talk Time": talk, "Handle Time": "0:00:07"}
            rows.append((name, f"2024-02-{day} 08:00:00", 10 * n + k, record))
    frame = spark.createDataFrame(rows, "file_name string, landed_ts string, row_no int, record map<string,string>")
    frame.withColumn("landed_ts", F.col("landed_ts").cast("timestamp_ntz")).write.parquet(os.path.join(folder, "call_rows.parquet"))
    return calls.call_rows(spark, folder)


@pytest.mark.parametrize("durations", [True, False])
def test_calls_of_all_days_are_those_of_each_day(spark, scratch_dir, durations):
    together = calls.calls_of_all_days(made_up_calls(spark, scratch_dir, durations))
    for day in ("2024-02-15", "2024-02-16"):
        one_day = calls.publish_calls_day(spark, scratch_dir, day)
        assert same_rows(together.where(F.col("landed_date") == day).drop("landed_date"), one_day)
    found = {r.Call_Id: (r.Talk_Time, r.Handle_Time) for r in together.collect()}
    talk = [65, None, None, None]
    assert found == {f"{n}-{k}": (talk[k], 7) if durations else (None, None) for n in (0, 2) for k in range(4)}


def test_calls_are_converted_by_methods_that_the_jvm_compiles(spark, scratch_dir, capsys):
    rows = made_up_calls(spark, scratch_dir)
    # Real exports have all columns.
    names = {n: [n, f"{n} "] for n, _ in calls.CALL_COLUMNS}
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        calls.typed_calls(rows, names).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_entity_tables_by_landing(spark, small_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(loads, "ENTITIES", [entities.TAGS, entities.PRODUCTS])
    dates = loads.landing_dates(read_table(spark, small_dir, "entity_pages"))
    loads.load_entities(spark, small_dir, scratch_dir, dates[len(dates) // 2:])
    loads.load_entities(spark, small_dir, scratch_dir, dates[:len(dates) // 2])
    for name, publish in (("tags", entities.publish_tags), ("products", entities.publish_products)):
        table = published_table(spark, os.path.join(scratch_dir, name))
        assert same_rows(table.drop("upd_date"), publish(spark, small_dir).drop("upd_date"))
