"""Jobs without exact SQL, checked against brute-force versions.

The approximate call statistics are held to their promised error bands
against exact DuckDB counts and ranks; the log digest is checked against a
plain Python decode of every payload, and on made-up payloads built here.
"""

from __future__ import annotations

import base64
import gzip
import json
import os

import duckdb
import pytest

from feedloom.plans import calls, ops


def _con(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_callers_within_five_percent(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    con = _con(data_dir)
    unique = calls.UNIQUE_CALLS_SQL.replace(
        f"{calls._cell_sql('Member')} AS member",
        f"{calls._cell_sql('Project')} AS member, {calls._cell_sql('Remote Party')} AS remote")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(
        f"SELECT member, CAST(call_time AS DATE), count(*), count(DISTINCT remote) FROM ({unique}) "
        "WHERE call_time IS NOT NULL GROUP BY 1, 2").fetchall()}
    got = {(r["project"], r["call_date"]): (r["calls"], r["callers"])
           for r in calls.approx_distinct_callers_daily(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, (n, callers) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - callers) <= 0.05 * callers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_talk_percentiles_within_rank_band(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    con = _con(data_dir)
    unique = calls.UNIQUE_CALLS_SQL.replace(f"{calls._cell_sql('Member')} AS member",
                                            f"{calls._cell_sql('Project')} AS member")
    secs = calls._DURATION_SECONDS_SQL.format("talk")
    rows = con.execute(f"SELECT member, list_sort(list({secs})) FROM ({unique}) "
                       f"WHERE call_time IS NOT NULL AND {secs} IS NOT NULL GROUP BY 1").fetchall()
    exact = {r[0]: r[1] for r in rows}
    got = {r["project"]: r for r in calls.approx_talk_time_percentiles(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for project, values in exact.items():
        n = len(values)
        assert got[project]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[project][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            # Some rank the value holds must lie within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _python_digest(payload: str):
    try:
        env = json.loads(gzip.decompress(base64.b64decode(payload, validate=True)).decode("utf-8"))
    except (ValueError, OSError, EOFError, UnicodeDecodeError):
        return None
    events = env.get("logEvents") if isinstance(env, dict) else None
    if events is None:
        return None
    return env["logGroup"].split("/")[3], len(events), "".join(e["message"] for e in events)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_digest_matches_python_decode(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    con = _con(data_dir)
    want = {}
    for msg_id, payload in con.execute("SELECT msg_id, payload FROM ops_messages WHERE kind = 'log_batch'").fetchall():
        d = _python_digest(payload)
        if d is not None:
            want[msg_id] = d
    got = {r["msg_id"]: (r["job"], r["n_events"], r["digest"]) for r in ops.digest_error_logs(spark, data_dir).collect()}
    assert got == want
    batches = con.execute("SELECT count(*) FROM ops_messages WHERE kind = 'log_batch'").fetchall()[0][0]
    assert ops.undecodable_log_batches(spark, data_dir).first()["undecodable"] == batches - len(want)
    daily = {(r["job"], r["day"]): (r["batches"], r["events"]) for r in ops.job_error_daily(spark, data_dir).collect()}
    assert sum(b for b, _ in daily.values()) == len(want)
    assert sum(e for _, e in daily.values()) == sum(n for _, n, _ in want.values())


def test_digest_round_trip_on_made_up_batches(spark):
    # Made-up log batches for the test: one valid with newlines and non-ASCII
    # text, one not gzip, one not base64, one without events.
    def enc(obj) -> str:
        return base64.b64encode(gzip.compress(json.dumps(obj).encode("utf-8"))).decode("ascii")

    good = {"messageType": "DATA_MESSAGE", "logGroup": "/platform/functions/billing-sync",
            "logStream": "s", "logEvents": [{"id": "1", "timestamp": 1, "message": "ERROR a\n"},
                                            {"id": "2", "timestamp": 2, "message": "échec ✓"}]}
    rows = [(1, "log_batch", enc(good)), (2, "log_batch", base64.b64encode(b"plain").decode()),
            (3, "log_batch", "%%%not base64"), (4, "log_batch", enc({"logGroup": "/a/b/c"})),
            (5, "alarm", enc(good))]
    msgs = spark.createDataFrame(rows, "msg_id bigint, kind string, payload string").withColumn(
        "received_ts", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("2024-01-01 00:00:00")
        .cast("timestamp_ntz"))
    out = ops.log_digest(ops.decode_log_payload(msgs.where("kind = 'log_batch'"))).collect()
    assert [(r["msg_id"], r["job"], r["n_events"], r["digest"]) for r in out] == [
        (1, "billing-sync", 2, "ERROR a\néchec ✓")]
