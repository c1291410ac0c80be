"""Streaming monitors over service logs: error lines, heartbeats, API 5xx.

Each reads the log table as a file stream (new files are new micro-batches),
keeps its progress and state in a checkpoint folder, and can be stopped and
restarted from it without losing or double-counting rows.

* ``start_error_stream`` appends ERROR-level lines to a Parquet sink; the
  file sink's commit log makes the output exactly once.
* ``start_heartbeat_stream`` and ``start_server_error_stream`` keep running
  aggregates in the stream's state. Rows may arrive hours late, so no
  watermark drops them; the state is one row per hour or window, bounded by
  the time span. After every micro-batch the full aggregate is written as a
  new version of the result table, and readers take the latest version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentry.functions import json as J
from segmentry.operators import backlog as BL
from segmentry.operators import monitoring as MON
from segmentry.runs import Changes, Run
from segmentry.session import ensure_conf

STATE_VERSION_PREFIX = "version="


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The log table at ``path`` as a stream of (logged_at, service, line)."""
    ensure_conf(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select("logged_at", "service", "line")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def start_error_stream(logs: DataFrame, out_dir: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Append each ERROR-level line (once per occurrence) to ``out_dir``."""
    errors = MON.error_log_lines(logs)
    query = (errors.writeStream.format("parquet").outputMode("append")
             .option("path", out_dir).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query, wait)


def read_error_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select("logged_at", "service", "message")


def _versioned_writer(out_dir: str):
    """foreachBatch writer: the micro-batch's full result as a new version.

    The folder is named by the micro-batch id and an attempt id, so a re-run
    of a micro-batch writes beside, never over, an earlier attempt.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out_dir}/{STATE_VERSION_PREFIX}{batch_id}.{uuid.uuid4().hex[:12]}")
    return write


def latest_version(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete version written by a versioned stream."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(STATE_VERSION_PREFIX) and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append((int(name[len(STATE_VERSION_PREFIX):].split(".")[0]), status.getPath().toString()))
    if not versions:
        raise FileNotFoundError(f"no complete version under {out_dir}")
    return spark.read.parquet(max(versions)[1])


def start_heartbeat_stream(logs: DataFrame, out_dir: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Per hour with any log line: the heartbeats counted so far."""
    parsed = MON.parse_log(logs)
    hourly = (parsed.select(F.date_trunc("hour", "logged_at").alias("hour_start"),
                            MON.is_heartbeat(F.col("message")).alias("hb"))
              .groupBy("hour_start").agg(F.count_if("hb").alias("n_heartbeats")))
    query = (hourly.writeStream.outputMode("complete").foreachBatch(_versioned_writer(out_dir))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, wait)


def heartbeat_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hourly heartbeat states from the latest version, silent hours filled."""
    hourly = latest_version(spark, out_dir)
    grid = MON.hour_grid(hourly.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")))
    j = grid.join(hourly, "hour_start", "left")
    n = F.coalesce(F.col("n_heartbeats"), F.lit(0)).cast("bigint")
    return j.select("hour_start", n.alias("n_heartbeats"), MON.heartbeat_state(n).alias("state"))


def start_server_error_stream(logs: DataFrame, out_dir: str, checkpoint: str,
                              wait: bool = True) -> StreamingQuery:
    """API responses and 5xx counts per sliding hour window (five-minute slide)."""
    api = logs.where(F.col("service") == "api")
    parsed = MON.parse_log(api)
    resp = J.keep_where(parsed, F.coalesce(F.col("status").rlike(r"^[0-9]{3}$"), F.lit(False)),
                        ["logged_at", "status"])
    windows = (resp.groupBy(F.window("logged_at", "1 hour", "5 minutes").alias("w"))
               .agg(F.count(F.lit(1)).alias("n_responses"),
                    F.count_if(F.col("status").startswith("5")).alias("n_5xx"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "n_responses", "n_5xx"))
    query = (windows.writeStream.outputMode("complete").foreachBatch(_versioned_writer(out_dir))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, wait)


def server_error_result(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_version(spark, out_dir)
    return latest.select("window_start", "window_end", F.col("n_responses").cast("bigint").alias("n_responses"),
                         F.col("n_5xx").cast("bigint").alias("n_5xx"), (F.col("n_5xx") > 0).alias("alert"))


def read_queue_stream(spark: SparkSession, path: str, files_per_batch: int | None = None, ticking: bool = False) -> DataFrame:
    """Jobs as they reach the queue's history: enqueued_at, started_at and now (null).

    With ``ticking`` the stream also has one row a minute with the time in ``now``, so
    that the monitor goes on while no jobs arrive.
    """
    ensure_conf(spark)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    none = F.lit(None).cast("timestamp")
    jobs = reader.parquet(path).select("enqueued_at", "started_at", none.alias("now"))
    if not ticking:
        return jobs
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("advanceMillisPerBatch", 60_000).load()
    return jobs.unionByName(ticks.select(none.alias("enqueued_at"), none.alias("started_at"), F.current_timestamp().alias("now")))


def backlog_batch_handler(out_dir: str):
    """The foreachBatch function of the backlog monitor.

    What each grid point adds to the queue is kept as changes: a job that arrives late still
    counts wherever it waited, and a micro-batch that runs again after a stop counts once.
    Every micro-batch writes the ``alerts`` of the whole time so far, up to the
    latest job or tick.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = Run(spark, f"{out_dir}/version-{batch_id}")
        deltas = Changes(Run(spark, out_dir), "deltas", "ts", spark.createDataFrame([], "ts timestamp, d bigint"))
        jobs = batch.where("enqueued_at is not null")
        new = run.table("new", lambda: BL.queue_deltas(jobs))
        before = deltas.before(batch_id).join(new.select("ts"), "ts", "left_semi")
        deltas.write(batch_id, before.unionByName(new).groupBy("ts").agg(F.sum("d").alias("d")))
        last = Run(spark, f"{out_dir}/version-{batch_id - 1}")
        seen = BL.queue_span(batch.select(F.coalesce("enqueued_at", "now").alias("enqueued_at")))
        if last.finished("span"):
            seen = seen.unionByName(last.read("span"))
        span = run.table("span", lambda: seen.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
        run.table("alerts", lambda: BL.backlog_alerts(BL.series_of(deltas.before(batch_id + 1), span)))
    return handle


def start_backlog_monitor(jobs: DataFrame, out_dir: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Watch the queue for a backlog that grows or is stuck; with ``wait`` until the input is consumed."""
    writer = jobs.writeStream.foreachBatch(backlog_batch_handler(out_dir)).option("checkpointLocation", checkpoint)
    return _run((writer.trigger(availableNow=True) if wait else writer.trigger(processingTime="1 minute")).start(), wait)


def backlog_alert_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts of the last micro-batch."""
    none = spark.createDataFrame([], "ts timestamp, growing boolean, not_changing boolean, not_empty boolean, out_of_control boolean")
    versions = Changes(Run(spark, out_dir), "deltas", "ts", none).versions()
    return Run(spark, f"{out_dir}/version-{versions - 1}").read("alerts") if versions else none
