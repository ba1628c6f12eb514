"""Operational messages: compressed log batches and alarm state changes.

A log batch payload is base64 of gzip of a JSON envelope. Base64 decoding
and JSON parsing are built-in expressions; only the gunzip step runs in
Python, as an Arrow-batched pandas UDF over the binary column.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.convert import epoch_micros_to_ntz
from ..operators.versions import mark_versions
from ..sources.tables import read_table

LOG_ENVELOPE = ("struct<messageType:string, logGroup:string, logStream:string, "
                "logEvents:array<struct<id:string, timestamp:bigint, message:string>>>")
ALARM_SCHEMA = ("struct<AlarmName:string, AlarmDescription:string, OldStateValue:string, "
                "NewStateValue:string, StateChangeTime:string, Trigger:struct<Statistic:string, "
                "MetricName:string, ComparisonOperator:string, Threshold:double, "
                "EvaluationPeriods:bigint, Period:bigint>>")
ALARM_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
# Notification colour per new alarm state; any other state has none.
SEVERITY = {"ALARM": "danger", "OK": "good"}


def gunzip_utf8_udf():
    """A pandas UDF: gzip bytes to UTF-8 text, NULL when they do not decompress or decode.

    Built inside a function so that the worker receives its code with the
    task and needs no installed copy of this package.
    """

    @F.pandas_udf("string")
    def gunzip_utf8(blobs: pd.Series) -> pd.Series:
        import gzip
        import zlib

        def one(data):
            if data is None:
                return None
            try:
                return gzip.decompress(data).decode("utf-8")
            except (OSError, EOFError, zlib.error, UnicodeDecodeError):
                return None

        return blobs.map(one)

    return gunzip_utf8


def decoded_log_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log batch messages with their decoded envelope (NULL when undecodable)."""
    msgs = read_table(spark, base_dir, "ops_messages").where(F.col("kind") == "log_batch")
    return decode_log_payload(msgs)


def decode_log_payload(msgs: DataFrame) -> DataFrame:
    text = gunzip_utf8_udf()(F.try_to_binary(F.col("payload"), F.lit("base64")))
    valid = F.when(F.try_parse_json(F.col("__text")).isNotNull(), F.col("__text"))
    return (msgs.withColumn("__text", text)
                .withColumn("envelope", F.from_json(valid, LOG_ENVELOPE))
                .drop("__text"))


def log_digest(decoded: DataFrame) -> DataFrame:
    """One digest row per decodable batch: job, event count and the joined messages."""
    ok = decoded.where(F.col("envelope").isNotNull() & F.col("envelope.logEvents").isNotNull())
    return ok.select("msg_id", "received_ts",
                     F.split_part(F.col("envelope.logGroup"), F.lit("/"), F.lit(4)).alias("job"),
                     F.size("envelope.logEvents").cast("int").alias("n_events"),
                     F.array_join(F.col("envelope.logEvents.message"), "").alias("digest"))


def digest_error_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error digests of every decodable log batch."""
    return log_digest(decoded_log_batches(spark, base_dir))


def undecodable_log_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side output: how many log batch payloads failed to decode or parse."""
    d = decoded_log_batches(spark, base_dir)
    bad = F.col("envelope").isNull() | F.col("envelope.logEvents").isNull()
    return d.agg(F.count_if(bad).alias("undecodable"))


def job_error_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decodable error log batches and events per job and day."""
    d = digest_error_logs(spark, base_dir)
    return (d.groupBy("job", F.to_date("received_ts").alias("day"))
             .agg(F.count("*").alias("batches"), F.sum("n_events").cast("bigint").alias("events")))


def parsed_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = read_table(spark, base_dir, "ops_messages").where(F.col("kind") == "alarm")
    ok = msgs.where(F.try_parse_json(F.col("payload")).isNotNull())
    a = ok.withColumn("a", F.from_json("payload", ALARM_SCHEMA))
    ts = F.try_to_timestamp(F.col("a.StateChangeTime"), F.lit(ALARM_TIME))
    return a.withColumn("change_ts", ts)


def _severity(state: Column) -> Column:
    out = F.lit(None).cast("string")
    for value, colour in SEVERITY.items():
        out = F.when(state == value, colour).otherwise(out)
    return out


def _plain_number(value: Column) -> Column:
    """A number as decimal text with at least one decimal place, never with an exponent."""
    return F.regexp_replace(value.cast("decimal(38,12)").cast("string"), r"(\.[0-9]*?[1-9]|\.0)0*$", "$1")


def trigger_sentence(t: Column) -> Column:
    """'SUM Errors GreaterThanThreshold 80.0 for 2 period(s) of 300 seconds.'"""
    return F.concat_ws(" ", t.Statistic, t.MetricName, t.ComparisonOperator,
                       _plain_number(t.Threshold), F.lit("for"), t.EvaluationPeriods.cast("string"),
                       F.lit("period(s) of"), t.Period.cast("string"), F.lit("seconds."))


def alarm_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notification rows for alarm state changes: severity, epoch time and trigger sentence."""
    a = parsed_alarms(spark, base_dir)
    return a.select("msg_id", F.col("a.AlarmName").alias("alarm_name"),
                    F.col("a.AlarmDescription").alias("description"),
                    F.col("a.OldStateValue").alias("old_state"), F.col("a.NewStateValue").alias("new_state"),
                    _severity(F.col("a.NewStateValue")).alias("severity"),
                    (F.unix_micros("change_ts") / 1_000_000).alias("change_epoch"),
                    trigger_sentence(F.col("a.Trigger")).alias("trigger_text"))


def alarm_open_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intervals during which each alarm was in the ALARM state.

    Along each alarm's messages (by time, then id) the state flag changes
    at version boundaries (:func:`mark_versions`, which splits a busy alarm
    into ordered chunks): a version of ALARM messages is one interval,
    opened by its first message and closed by the first message of the next
    version, found by a join on (alarm, version + 1).
    """
    a = parsed_alarms(spark, base_dir).select(
        F.col("a.AlarmName").alias("alarm_name"), "msg_id",
        epoch_micros_to_ntz(F.unix_micros("change_ts")).alias("t"),
        F.coalesce(F.col("a.NewStateValue") == "ALARM", F.lit(False)).alias("is_alarm"))
    versions = mark_versions(a, ["alarm_name"], ["t", "msg_id"], ["is_alarm"])
    firsts = (versions.groupBy("alarm_name", "version")
                      .agg(F.min_by(F.struct("t", "is_alarm"), F.struct("t", "msg_id")).alias("f")))
    opens = firsts.where(F.col("f.is_alarm")).alias("o")
    nexts = firsts.select("alarm_name", (F.col("version") - 1).alias("version"),
                          F.col("f.t").alias("closed_at")).alias("n")
    j = opens.join(nexts, F.col("o.alarm_name").eqNullSafe(F.col("n.alarm_name"))
                   & (F.col("o.version") == F.col("n.version")), "left")
    return j.select(F.col("o.alarm_name").alias("alarm_name"), F.col("o.f.t").alias("opened_at"),
                    F.col("n.closed_at").alias("closed_at"),
                    F.timestamp_diff("SECOND", F.col("o.f.t"), F.col("n.closed_at")).alias("seconds_open"))


# Reference SQL (DuckDB dialect) for the alarm jobs; the tests compare each
# job with it.
_ALARMS = """
SELECT msg_id, payload->>'AlarmName' AS alarm_name, payload->>'AlarmDescription' AS description,
       payload->>'OldStateValue' AS old_state, payload->>'NewStateValue' AS new_state,
       try_strptime(payload->>'StateChangeTime', '%Y-%m-%dT%H:%M:%S.%g%z') AS change_ts, payload->'Trigger' AS t
FROM ops_messages WHERE kind = 'alarm' AND json_valid(payload)"""

ALARM_NOTIFICATION_ROWS_SQL = f"""
SELECT msg_id, alarm_name, description, old_state, new_state,
       CASE new_state WHEN 'ALARM' THEN 'danger' WHEN 'OK' THEN 'good' END AS severity,
       epoch(change_ts) AS change_epoch,
       concat_ws(' ', t->>'Statistic', t->>'MetricName', t->>'ComparisonOperator',
                 CAST(TRY_CAST(t->>'Threshold' AS DOUBLE) AS VARCHAR), 'for', t->>'EvaluationPeriods',
                 'period(s) of', t->>'Period', 'seconds.') AS trigger_text
FROM ({_ALARMS})"""

ALARM_STATE_INTERVALS_SQL = f"""
WITH a AS (SELECT alarm_name, msg_id, CAST(change_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS t,
                  coalesce(new_state = 'ALARM', false) AS is_alarm FROM ({_ALARMS})),
m AS (SELECT *, lag(is_alarm) OVER w AS prev,
             min(CASE WHEN NOT is_alarm THEN t END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
               AS next_other
      FROM a WINDOW w AS (PARTITION BY alarm_name ORDER BY t, msg_id)),
o AS (SELECT * FROM m WHERE is_alarm AND coalesce(NOT prev, true))
SELECT alarm_name, t AS opened_at, next_other AS closed_at,
       CAST(floor(epoch(next_other) - epoch(t)) AS BIGINT) AS seconds_open
FROM o"""
