"""Column functions: header naming, NA tokens and text-to-type conversions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedloom.functions.convert import (compact_timestamp, compact_to_iso_text, compact_to_midnight,
                                        decimal_text, duration_seconds, export_stamp_from_file_name,
                                        integral_text, iso_date, iso_datetime, parse_month_name_date,
                                        parse_us_date, parse_us_timestamp)
from feedloom.functions.names import (staged_name_basic, staged_name_basic_col, staged_name_extended,
                                      staged_name_extended_col)
from feedloom.functions.nulls import NA_TOKENS, null_if_missing


@pytest.mark.parametrize("raw, staged", [
    ("Talk Time", "Talk_Time"),
    ("Connection Duration(Seconds)", "Connection_Duration_Seconds"),
    ("firstName (Lead)", "firstName__Lead"),
    ("Amount Spent (USD)", "Amount_Spent__USD"),
    ("Ext.CRMID", "Ext_CRMID"),
    ("a-b", "a_b"),
    ("Ünïcode/&", "Ünïcode/&"),
])
def test_basic_rule(spark, raw, staged):
    assert staged_name_basic(raw) == staged
    got = spark.createDataFrame([(raw,)], "h string").select(staged_name_basic_col(F.col("h"))).first()[0]
    assert got == staged


@pytest.mark.parametrize("raw, staged", [
    ("Today's Date", "Todays_Date"),
    ("Wins & Losses", "Wins__Losses"),
    ("Revenue/Share", "RevenueorShare"),
    ("Funel Promo + Lead Data Source", "Funel_Promo_plus_Lead_Data_Source"),
    ("Energy (1-10)", "Energy__1_10"),
    ("Time: Start", "Time_Start"),
])
def test_extended_rule(spark, raw, staged):
    assert staged_name_extended(raw) == staged
    got = spark.createDataFrame([(raw,)], "h string").select(staged_name_extended_col(F.col("h"))).first()[0]
    assert got == staged


def test_na_tokens_are_null(spark):
    values = NA_TOKENS + ["", "x", " NA", "na", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(null_if_missing(F.col("v"))).collect()]
    assert got == [None] * (len(NA_TOKENS) + 1) + ["x", " NA", "na", None]


def test_us_timestamps_and_dates(spark):
    rows = [("1/5/2024 9:03:07",), ("02/14/2024 23:59:59",), ("2/30/2024 1:00:00",), ("garbage",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(parse_us_timestamp(F.col("t")).alias("ts"), parse_us_date(F.col("t")).alias("d")).collect()
    assert got[0]["ts"] == dt.datetime(2024, 1, 5, 9, 3, 7)
    assert got[1]["ts"] == dt.datetime(2024, 2, 14, 23, 59, 59)
    assert got[1]["d"] == dt.date(2024, 2, 14)
    assert [r["ts"] for r in got[2:]] == [None, None, None]


def test_month_name_dates(spark):
    df = spark.createDataFrame([("5-January-2024",), ("5-Jan-2024",), ("31-February-2024",), ("1/2/2024",)], "t string")
    got = [r[0] for r in df.select(parse_month_name_date(F.col("t"))).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None]


def test_iso_and_compact_times(spark):
    df = spark.createDataFrame([("2024-01-05T23:30:00.000Z", "20240105T23:30:00"),
                                ("0000-00-00T00:00:00", "2024"), (None, None)], "iso string, compact string")
    got = df.select(iso_datetime(F.col("iso")).alias("a"), iso_date(F.col("iso")).alias("b"),
                    compact_timestamp(F.col("compact")).alias("c"),
                    compact_to_midnight(F.col("compact")).alias("d"),
                    compact_to_iso_text(F.col("compact")).alias("e")).collect()
    assert got[0]["a"] == dt.datetime(2024, 1, 5, 23, 30)
    assert got[0]["b"] == dt.date(2024, 1, 5)
    assert got[0]["c"] == dt.datetime(2024, 1, 5, 23, 30)
    assert got[0]["d"] == dt.datetime(2024, 1, 5)
    assert got[0]["e"] == "2024-01-05T23:30:00"
    assert got[1]["a"] is None and got[1]["c"] is None and got[1]["e"] == "2024"
    assert got[2]["a"] is None


def test_durations(spark):
    df = spark.createDataFrame([("0:01:05",), ("27:00:00",), ("1:60:00",), ("1:2:3",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(duration_seconds(F.col("t"))).collect()]
    assert got == [65, 97200, None, None, None, None]


def test_numbers(spark):
    df = spark.createDataFrame([("12.0",), ("1.2345",), ("x",), ("-3",)], "t string")
    got = df.select(integral_text(F.col("t")).alias("i"), decimal_text(F.col("t"), 10, 3).alias("d")).collect()
    assert [r["i"] for r in got] == [12, 1, None, -3]
    assert [r["d"] for r in got] == [Decimal("12.000"), Decimal("1.235"), None, Decimal("-3.000")]


def test_export_stamp(spark):
    df = spark.createDataFrame([("calls-1707890400000.csv",), ("a-b-0.csv",), ("calls.csv",)], "f string")
    got = [r[0] for r in df.select(export_stamp_from_file_name(F.col("f"))).collect()]
    assert got == ["02_14_2024_06_00_00", "01_01_1970_00_00_00", None]


def test_parse_guards_never_change_a_result(spark):
    """The shape guards in front of the parsers only skip text that cannot parse."""
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789/ :.+-eEdDfT\t\n ١٢\x01x"))
    texts = st.lists(st.text(alphabet, max_size=22), min_size=50, max_size=50)
    seeds = ["1/5/2024 9:03:07", "20240105T23:30:00", " +1.5e3 ", "١.٢", "12.0", "1/5/+2024 1:1:1"]

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values + seeds], "t string")
        t = F.col("t")
        pairs = [
            (parse_us_timestamp(t), F.try_to_timestamp(t, F.lit("M/d/yyyy H:m:s")).cast("timestamp_ntz")),
            (compact_timestamp(t), F.try_to_timestamp(t, F.lit("yyyyMMdd'T'HH:mm:ss")).cast("timestamp_ntz")),
            (decimal_text(t, 10, 3), t.try_cast("decimal(10,3)")),
            (integral_text(t), t.try_cast("decimal(38,6)").try_cast("bigint")),
        ]
        cond = None
        for guarded, plain in pairs:
            c = ~guarded.eqNullSafe(plain)
            cond = c if cond is None else cond | c
        assert df.where(cond).count() == 0

    check()


def test_wall_clock_times_do_not_depend_on_the_session_zone(spark):
    from feedloom.functions.convert import compact_timestamp, parse_us_timestamp

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Half past two does not exist in New York on this day.
        row = spark.createDataFrame([("3/10/2024 2:30:00", "20240310T02:30:00", "3/10/2024 24:00:00")], "a string, b string, c string")
        got = row.select(parse_us_timestamp(row.a).cast("string"), compact_timestamp(row.b).cast("string"),
                         parse_us_timestamp(row.c).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == ("2024-03-10 02:30:00", "2024-03-10 02:30:00", None)
