"""Reusable operators: flattening, latest-per-key and the publish modes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedloom.operators.flatten import flatten_to_rows, row_fanout, strip_chars_everywhere, widen_array
from feedloom.operators.latest import latest_per_key
from feedloom.operators.publish import append_new_days, audit_columns, refresh, upsert, upsert_counts, upsert_latest

DOC = ("id bigint, contact struct<id:bigint, email:string>, "
       "items array<struct<id:bigint, tags:array<string>>>")


def test_flatten_to_rows_keeps_empty_and_null_arrays(spark):
    rows = [(1, (10, "a@x"), [(100, ["t1", "t2"]), (101, [])]),
            (2, None, []),
            (3, (30, None), None)]
    flat = flatten_to_rows(spark.createDataFrame(rows, DOC))
    assert flat.columns == ["id", "contact_id", "contact_email", "items_id", "items_tags"]
    got = sorted(tuple(r) for r in flat.collect())
    assert got == [(1, 10, "a@x", 100, "t1"), (1, 10, "a@x", 100, "t2"), (1, 10, "a@x", 101, None),
                   (2, None, None, None, None), (3, 30, None, None, None)]


def test_row_fanout_matches_flatten(spark):
    df = spark.createDataFrame([([1, 2, 3], ["a", "b"]), ([], None), (None, ["x"])],
                               "a array<int>, b array<string>")
    got = [r[0] for r in df.select(row_fanout([F.col("a"), F.col("b")])).collect()]
    assert got == [6, 1, 1]


def test_widen_array(spark):
    df = spark.createDataFrame([(1, [(7, "x"), (8, None)]), (2, [])],
                               "id int, f array<struct<id:bigint, content:string>>")
    wide = widen_array(df, "f")
    assert wide.columns == ["id", "f_id_0", "f_id_1", "f_content_0", "f_content_1"]
    got = sorted(tuple(r) for r in wide.collect())
    assert got == [(1, 7, 8, "x", None), (2, None, None, None, None)]


def test_strip_chars_reaches_nested_text(spark):
    df = spark.createDataFrame([("a;b", ("c;;", ["d;"]))], "t string, s struct<u:string, v:array<string>>")
    r = strip_chars_everywhere(df, ";").first()
    assert r["t"] == "ab" and r["s"]["u"] == "c" and r["s"]["v"] == ["d"]


def test_latest_per_key_nulls_equal_and_order(spark):
    rows = [(1, None, "old", 1), (1, None, "new", 2), (2, 5, "only", 1), (None, None, "n1", 3), (None, None, "n2", 4)]
    df = spark.createDataFrame(rows, "k bigint, j bigint, v string, ts int")
    got = sorted(latest_per_key(df, ["k", "j"], ["ts"]).collect(), key=lambda r: (r["k"] is None, r["k"] or 0))
    assert [(r["k"], r["j"], r["v"]) for r in got] == [(1, None, "new"), (2, 5, "only"), (None, None, "n2")]


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], "k bigint, v string")
    got = sorted((r["k"] or 0, r["v"]) for r in upsert(target, batch, ["k"]).collect())
    assert got == [(0, "N"), (1, "a"), (2, "B"), (3, "C")]
    counts = upsert_counts(target, batch, ["k"]).first()
    assert (counts["inserted"], counts["replaced"], counts["affected"]) == (1, 2, 5)


def test_upsert_latest_is_idempotent_and_ignores_older(spark):
    target = spark.createDataFrame([(1, "new", 5)], "k bigint, v string, ts int")
    older = spark.createDataFrame([(1, "old", 3), (2, "x", 1)], "k bigint, v string, ts int")
    once = upsert_latest(target, older, ["k"], ["ts"])
    twice = upsert_latest(once, older, ["k"], ["ts"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "new", 5), (2, "x", 1)]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_append_new_days(spark):
    target = spark.createDataFrame([(dt.date(2024, 1, 1), 1)], "Day date, v int")
    batch = spark.createDataFrame([(dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 2), 3),
                                   (dt.date(2024, 1, 2), 3), (None, 4)], "Day date, v int")
    got = sorted((str(r["Day"]), r["v"]) for r in append_new_days(target, batch, "Day").collect())
    assert got == [("2024-01-01", 1), ("2024-01-02", 3), ("2024-01-02", 3), ("None", 4)]


def test_refresh_and_audit(spark):
    target = spark.createDataFrame([(1, "a")], "k bigint, v string")
    batch = spark.createDataFrame([("7", "z", "extra")], "k string, v string, w string")
    out = audit_columns(refresh(target, batch), "2024-04-01 00:00:00")
    r = out.first()
    assert out.columns == ["k", "v", "upd_user", "upd_date"]
    assert (r["k"], r["upd_user"], r["upd_date"]) == (7, "pdl", dt.datetime(2024, 4, 1))


def test_mark_versions_across_chunks_matches_brute_force(spark):
    import random

    from feedloom.operators.versions import mark_versions

    rng = random.Random(7)
    rows = []
    # A hot key with long runs of equal payloads (so runs cross chunk
    # boundaries), returning values (A B A) and NULL payloads, plus small keys.
    for i in range(600):
        rows.append((1, i, ["a", "b", None, "a"][(i // 37) % 4], (i // 90) % 2))
    for k in range(2, 40):
        for i in range(rng.randint(1, 6)):
            rows.append((k, i, rng.choice(["x", "y", None]), rng.choice([0, 1])))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k bigint, pos int, a string, b int")
    got = {(r["k"], r["pos"]): (r["is_new"], r["version"])
           for r in mark_versions(df, ["k"], ["pos"], ["a", "b"], chunks=9).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        version, prev = 0, object()
        for r in seq:
            new = 1 if (r[2], r[3]) != prev else 0
            version += new
            prev = (r[2], r[3])
            want[(k, r[1])] = (new, version)
    assert got == want


def test_widen_nested_arrays(spark):
    schema = ("id int, f array<struct<k:string, vals:array<int>, subs:array<struct<s:string>>>>")
    rows = [(1, [("a", [1, 2], [("x",), ("y",)]), ("b", [3], [("z",)])]),
            (2, [("c", [], None)]),
            (3, [])]
    wide = widen_array(spark.createDataFrame(rows, schema), "f")
    assert wide.columns == ["id", "f_k_0", "f_k_1", "f_vals_0", "f_vals_1", "f_subs_s_0", "f_subs_s_1"]
    got = {r["id"]: tuple(r)[1:] for r in wide.collect()}
    # Scalars take the outer index and the last inner value; struct fields take
    # the inner index from the last outer element that has it.
    assert got[1] == ("a", "b", 2, 3, "z", "y")
    assert got[2] == ("c", None, None, None, None, None)
    assert got[3] == (None, None, None, None, None, None)


def test_entity_path_rules(spark):
    from feedloom.plans.staging import entity_from_path, entity_from_path_spaced, entity_from_segment

    df = spark.createDataFrame([("t1/staging/Sales Report/2024-01-01/Sales Report-2024-01-01.json",)], "p string")
    r = df.select(entity_from_path(F.col("p")), entity_from_path_spaced(F.col("p")),
                  entity_from_segment(F.col("p"))).first()
    assert tuple(r) == ("Sales Report", "Sales_Report", "SalesReport")


def test_running_position_across_chunks_matches_brute_force(spark):
    import random

    from feedloom.operators.versions import running_position

    rng = random.Random(11)
    rows = [(1, i, float(rng.randint(0, 9)) if i % 13 else None) for i in range(500)]
    rows += [(k, i, float(rng.randint(0, 9))) for k in range(2, 30) for i in range(rng.randint(1, 5))]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k bigint, pos int, v double")
    got = {(r["k"], r["pos"]): (r["position"], r["sum_before"])
           for r in running_position(df, ["k"], ["pos"], "v", chunks=8).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        total = 0.0
        for n, r in enumerate(sorted((r for r in rows if r[0] == k), key=lambda r: r[1]), start=1):
            want[(k, r[1])] = (n, total)
            total += r[2] or 0.0
    assert got == want


def test_versions_and_positions_keep_every_row_of_a_large_hot_key(spark):
    from feedloom.operators.versions import mark_versions, running_position

    n = 60_000
    df = (spark.range(n).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997).alias("k"),
                                F.pmod(F.col("id") * 7919, F.lit(n)).alias("pos"), (F.col("id") % 5).alias("v"))
               .repartition(16))
    before = spark.conf.get("spark.sql.exchange.reuse")
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            marked = mark_versions(df, ["k"], ["pos"], ["v"])
            assert marked.agg(F.count("*"), F.countDistinct("k", "pos")).first() == (n, n)
            placed = running_position(df, ["k"], ["pos"], "v")
            row = placed.where("k = 0").agg(F.count("*"), F.max("position"), F.countDistinct("position")).first()
            assert len(set(row)) == 1 and row[0] >= n // 3
            assert placed.count() == n
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_chunks_compute_a_rows_order_column_once(spark):
    import re

    from feedloom.operators.versions import _chunk

    text = spark.range(40).select("id", F.concat(F.lit("2024-01-01 00:00:"), F.col("id") + 10).alias("text"))
    df = text.select("id", F.expr("try_to_timestamp(text)").alias("t"))
    plan = df.select(_chunk(df, ["id"], ["t"], 8).alias("chunk"))._jdf.queryExecution().optimizedPlan().toString()
    compared = re.findall(r"<= ([a-z]+)", plan)
    # Boundaries are compared with a bound value, not with an expression that is computed for each of them.
    assert compared and set(compared) == {"lambda"}, plan


def test_array_bodies_may_start_with_any_white_space(spark):
    from feedloom.sources.envelopes import with_records

    bodies = ['[{"id":1}]', '\n\t [{"id":1},{"id":2}]', '\r\n{"tags":[{"id":3}]}']
    rows = with_records(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert [r.n_records for r in rows.select("n_records").collect()] == [1, 2, 1]


def test_alarm_thresholds_are_plain_decimals(spark):
    from feedloom.plans.ops import trigger_sentence

    schema = ("t struct<Statistic:string,MetricName:string,ComparisonOperator:string,Threshold:double,"
              "EvaluationPeriods:int,Period:int>")
    values = [80.0, 20000000.0, 0.25, 0.00001]
    df = spark.createDataFrame([(("SUM", "Errors", "GreaterThanThreshold", v, 2, 300),) for v in values], schema)
    texts = [r[0].split()[3] for r in df.select(trigger_sentence(F.col("t"))).collect()]
    assert texts == ["80.0", "20000000.0", "0.25", "0.00001"]


def test_arrays_of_arrays_and_structs_in_elements(spark):
    from feedloom.operators.flatten import flatten_to_rows, normalize_structs, widen_array

    rows = spark.createDataFrame([(1, [[], [7]], (2, ["a"]))], "id int, x array<array<int>>, s struct<b int, t array<string>>")
    assert sorted(map(tuple, flatten_to_rows(rows.select("id", "x")).collect())) == [(1, 7)]
    flat = normalize_structs(rows)
    assert flat.columns == ["id", "x", "s.b", "s.t"] and tuple(flat.first()) == (1, [[], [7]], 2, ["a"])
    nested = spark.createDataFrame([(1, [((5,),), ((6,),)])], "id int, c array<struct<k struct<m int>>>")
    wide = widen_array(nested, "c")
    assert wide.columns == ["id", "c_k_m_0", "c_k_m_1"] and tuple(wide.first()) == (1, 5, 6)
