"""Structured Streaming forms of the file-driven feed jobs.

Every job reads landed files as a file stream and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off: files
already committed are never read again and a micro-batch that failed
half way is replayed. Sinks are exactly-once either by the file sink's own
commit log (append-only results), by making each micro-batch a named load of a
published table, or by writing each attempt to a new folder and recording its
commit, readers taking each batch's first committed attempt; nothing is ever
overwritten or deleted.

The ``stream_*`` entry points run the stream over everything that has
arrived (``availableNow``) and return the resulting table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..operators.loads import published_table, replace_slice, upsert_rows
from ..operators.publish import audit_columns
from ..operators.sinks import stored
from ..plans import DEFAULT_RUN_TS
from ..plans.ads import first_file_rows_per_new_day, staged_ads
from ..plans.call_files import FILE_CALL_COLUMNS, call_batch, parsed_call_files, rows_of_parsed
from ..plans.calls import export_rows
from ..plans.ops import decode_log_payload, log_digest
from ..plans.orders import ORDER_COLUMNS, ORDER_KEYS, order_batch
from ..session import shared_dir
from ..sources.tables import read_table

# Published order-item columns checked after a streamed upsert.
STREAMED_ORDER_COLUMNS = ["id", "order_items_id", "title", "status", "total_paid",
                          "modification_date", "order_items_quantity", "order_items_price",
                          "upd_user", "upd_date"]


def landed_stream(spark: SparkSession, base_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``base_dir`` as a file stream with the table's schema.

    A table stored as a folder is streamed as that folder, each new file a
    new arrival. A table stored as one file is streamed from its parent
    folder filtered to that file name.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    static = read_table(spark, base_dir, name)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def run_available(writer: DataStreamWriter) -> None:
    """Run a stream over all input that has arrived, then stop; fail loudly."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_folders(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    """(output folder, checkpoint folder) for a job: given, or fresh under the shared folder."""
    root = out_dir or shared_dir(spark, "streams", job, uuid.uuid4().hex)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


# --- call file ingest -----------------------------------------------------------------

INGESTED_CALL_COLUMNS = ["file_name", "row_no", "export_stamp", "record"]
TASKS_PER_STAMP = 2
INGESTED_CALL_SCHEMA = "file_name string, row_no int, export_stamp string, record map<string,string>"


def ingest_calls_stream(stream: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Export rows labelled with their stamp, appended to a file sink partitioned by stamp.

    The file sink commits each micro-batch in its own log, so rows are
    written once even when a batch is replayed after a failure.
    """
    # A stamp's rows go to a few tasks, so that a micro-batch doesn't write a file per task and stamp.
    spread = F.pmod(F.col("row_no"), F.lit(TASKS_PER_STAMP))
    return (export_rows(stream).repartition("export_stamp", spread).writeStream.format("parquet")
            .option("path", out).option("checkpointLocation", checkpoint)
            .partitionBy("export_stamp").outputMode("append"))


def read_ingested_calls(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(INGESTED_CALL_SCHEMA).parquet(out).select(*INGESTED_CALL_COLUMNS)


def stream_ingest_calls(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest arriving call export rows exactly once; returns the ingested table."""
    out, cp = stream_folders(spark, "ingest_calls", out_dir)
    stream = landed_stream(spark, base_dir, "call_rows", max_files_per_trigger)
    run_available(ingest_calls_stream(stream, out, cp))
    return read_ingested_calls(spark, out)


# --- error digests --------------------------------------------------------------------

DIGEST_SCHEMA = "msg_id bigint, received_ts timestamp_ntz, job string, n_events int, digest string"


def error_digest_stream(stream: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """One digest row per decodable arriving log batch, appended to a file sink."""
    logs = stream.where(F.col("kind") == "log_batch")
    return (log_digest(decode_log_payload(logs)).writeStream.format("parquet")
            .option("path", out).option("checkpointLocation", checkpoint).outputMode("append"))


def stream_error_digest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Digest arriving log batches exactly once; returns the digest table."""
    out, cp = stream_folders(spark, "error_digest", out_dir)
    stream = landed_stream(spark, base_dir, "ops_messages", max_files_per_trigger)
    run_available(error_digest_stream(stream, out, cp))
    return spark.read.schema(DIGEST_SCHEMA).parquet(out)


# --- attempts: replay-safe micro-batch output without deleting anything -----------------

def write_attempt(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch attempt to its own new folder, then record its commit.

    Nothing is ever overwritten: a replayed batch writes a second attempt,
    and readers take each batch's first committed attempt, so a crash at any
    point leaves either no commit (the attempt is ignored) or a complete one.
    """
    spark = df.sparkSession
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(os.path.join(root, "data", f"batch={batch_id}", f"attempt={attempt}"))
    (spark.createDataFrame([(True,)], "committed boolean").write.mode("errorifexists")
          .parquet(os.path.join(root, "commits", f"batch={batch_id}", f"attempt={attempt}")))


def committed_attempts(spark: SparkSession, root: str) -> DataFrame:
    """(batch, attempt) of each batch's first committed attempt; one row per batch."""
    try:
        commits = spark.read.parquet(os.path.join(root, "commits"))
    except AnalysisException:
        return spark.createDataFrame([], "batch int, attempt string")
    return commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def committed_rows(spark: SparkSession, root: str, batches: Column | None = None) -> DataFrame:
    """The rows of every batch's chosen attempt (optionally only batches matching ``batches``)."""
    chosen = committed_attempts(spark, root)
    if batches is not None:
        chosen = chosen.where(batches)
    data = spark.read.parquet(os.path.join(root, "data"))
    if batches is not None:
        data = data.where(batches)
    return data.join(chosen, ["batch", "attempt"], "left_semi")


def _has_batch(spark: SparkSession, root: str, batch_id: int) -> bool:
    return committed_attempts(spark, root).where(F.col("batch") == batch_id).limit(1).count() > 0


# --- order upsert ---------------------------------------------------------------------

def order_upsert_batch(root: str):
    """A ``foreachBatch`` function upserting one micro-batch of landed orders into the table under ``root``.

    A micro-batch is a load named by its number, so a replayed one changes
    nothing. The newest landing of a key wins, whichever batch brings it.
    """
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(order_batch(batch, F.current_timestamp().cast("timestamp_ntz")), root, [f"batch-{batch_id}"], ORDER_KEYS)

    return upsert_batch


def table_or_empty(spark: SparkSession, root: str, columns: list[tuple[str, str]]) -> DataFrame:
    """The published table under ``root``; without rows before its first load."""
    table = published_table(spark, root)
    return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in columns)) if table is None else table


def stream_upsert_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert arriving landed order rows into the order-item table; returns its checked columns."""
    out, cp = stream_folders(spark, "upsert_orders", out_dir)
    landed = landed_stream(spark, base_dir, "crm_orders", max_files_per_trigger)
    run_available(landed.writeStream.foreachBatch(order_upsert_batch(out)).option("checkpointLocation", cp))
    return table_or_empty(spark, out, ORDER_COLUMNS).select(*STREAMED_ORDER_COLUMNS)


# --- raw call files -------------------------------------------------------------------

def call_file_batch(root: str):
    """A ``foreachBatch`` function for raw call files: good ones update ``calls``, broken ones are listed in ``rejects``."""
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        files, load = stored(parsed_call_files(batch).drop("content"), "call-files"), f"batch-{batch_id}"
        replace_slice(files.where("status = 'rejected'").select("file_name", "landed_ts", "reason"),
                      os.path.join(root, "rejects"), load)
        upsert_rows(call_batch(rows_of_parsed(files)), os.path.join(root, "calls"), [load], ["Call_Id"])

    return publish_batch


def stream_publish_call_files(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a typed table of calls current from arriving raw export files; returns the table.

    Rejected files and their reasons are in the table ``rejects`` beside ``calls``.
    """
    out, cp = stream_folders(spark, "publish_call_files", out_dir)
    stream = landed_stream(spark, base_dir, "call_files", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(call_file_batch(out)).option("checkpointLocation", cp))
    return table_or_empty(spark, os.path.join(out, "calls"), [*FILE_CALL_COLUMNS, ("file_name", "string")])


# --- ad new-days append ---------------------------------------------------------------

def ad_append_batch(target: DataFrame, root: str, run_ts):
    """A ``foreachBatch`` function appending one micro-batch of ad export rows by unseen day.

    Micro-batch ``n`` writes its appended rows as a new attempt of batch
    ``n``, unless it is committed already. It skips the target's days and those
    that another file filled in an earlier batch; a file that is split over
    micro-batches keeps adding to its own days. Within a batch, files apply in
    landing order.
    """
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _has_batch(spark, root, batch_id):
            return
        rows = staged_ads(batch, target, keep=("file_name", "landed_ts"))
        earlier = committed_rows(spark, root, F.col("batch") < batch_id)
        known = target.select("Day").where(F.col("Day").isNotNull()).distinct()
        filled = (earlier.where(F.col("Day").isNotNull()).groupBy("Day")
                         .agg(F.min("file_name").alias("__filled_by")))
        rows = (rows.join(filled, "Day", "left")
                    .where(F.col("__filled_by").isNull() | (F.col("__filled_by") == F.col("file_name")))
                    .drop("__filled_by"))
        fresh = audit_columns(first_file_rows_per_new_day(rows, known), run_ts).select(*target.columns, "file_name")
        write_attempt(fresh, root, batch_id)

    return append_batch


def empty_ad_batch(target: DataFrame, root: str) -> None:
    """Write the empty batch ``-1`` that gives the appended rows their columns, once."""
    if not _has_batch(target.sparkSession, root, -1):
        write_attempt(target.limit(0).withColumn("file_name", F.lit(None).cast("string")), root, -1)


def appended_ad_rows_of(spark: SparkSession, root: str, target: DataFrame) -> DataFrame:
    """Rows appended by every committed micro-batch."""
    return committed_rows(spark, root).select(*target.columns)


def stream_new_ad_days(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None,
                       run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Append arriving ad export rows for unseen days; returns the whole ad table."""
    out, cp = stream_folders(spark, "new_ad_days", out_dir)
    target = read_table(spark, base_dir, "ads_published")
    empty_ad_batch(target, out)
    stream = landed_stream(spark, base_dir, "ad_rows", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(ad_append_batch(target, out, run_ts))
                  .option("checkpointLocation", cp))
    return target.unionByName(appended_ad_rows_of(spark, out, target))
