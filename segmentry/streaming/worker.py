"""The delivery worker as Structured Streaming queries.

``start_worker`` reads the event log in arrival order. Every micro-batch:

1. takes the events whose revision no earlier micro-batch has handled; the
   query's state remembers those (a redelivered event adds no second set of jobs);
2. plans their jobs (file listings and connections are static tables);
3. with a destination: has missing audiences created, sends the files of all
   waiting jobs in order and marks them delivered or failed in the ledger;
4. writes the changed rows of ledger, settings and queue, and the backlog's metric points.

``start_queue_worker`` reads the job queue itself: it sends the files of all jobs as
they arrive, however they came into the queue, and settles each job once.

A micro-batch is a :class:`segmentry.runs.Run`: if it stops half-way, the
restarted query goes on from its finished steps and sends nothing again that was
accepted in them. Late events are planned like any other: nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentry.operators import backlog as BL
from segmentry.operators import ledger as LG
from segmentry.operators import planning as P
from segmentry.plans import delivery as D
from segmentry.plans import sending as S
from segmentry.plans.audiences import next_settings
from segmentry.plans.intake import JOB_COLUMNS, commands_of
from segmentry.runs import Changes, Run
from segmentry.session import ensure_conf
from segmentry.sources import events as EV

KEYS = {"commands": "event_revision", "settings": "id", "queue": "id"}


@dataclass
class WorkerTables:
    """Static inputs of the worker.

    A destination needs the file contents, ``delivery_lines`` and
    ``snapshot_rows``. Jobs that wait in ``queue_jobs`` at the start go first.
    """
    listings: DataFrame | None
    connections: DataFrame
    commands: DataFrame
    settings: DataFrame
    profiles: DataFrame
    ad_accounts: DataFrame | None
    delivery_lines: DataFrame | None = None
    snapshot_rows: DataFrame | None = None
    queue_jobs: DataFrame | None = None

    def changes(self, spark: SparkSession, out_dir: str, name: str) -> Changes:
        """The worker's own version of ``commands``, ``settings`` or ``queue``."""
        first = getattr(self, "queue_jobs" if name == "queue" else name)
        return Changes(Run(spark, out_dir), name, KEYS[name], LG.queue_rows(_no_jobs(spark)) if first is None else first)


def _no_jobs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "revision bigint, kind string, file string, snapshot_id bigint, occurrence int")


def _read_stream(spark: SparkSession, path: str, files_per_batch: int | None) -> DataFrame:
    ensure_conf(spark)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _first_time(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """All rows of a revision in the micro-batch that first has it, later none."""
    new = not state.exists
    state.update((True,))
    for frame in frames:
        if new:
            yield frame


def read_event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Events that decode, each revision only in the first micro-batch that has it."""
    S.ship_with_tasks(S.segmentry)
    events = EV.decodable(_read_stream(spark, path, files_per_batch).select("revision", "received_at", "body"))
    return events.groupBy("revision").applyInPandasWithState(
        _first_time, "revision long, received_at timestamp, body string", "handled boolean", "append", "NoTimeout")


def read_queue_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Jobs in the order of their arrival, each id once."""
    return _read_stream(spark, path, files_per_batch).select("id", "payload", "enqueued_at").dropDuplicates(["id"])


def _settle(run: Run, jobs: DataFrame, commands: DataFrame, settings: DataFrame, tables: WorkerTables, destination,
            faults: DataFrame | None) -> DataFrame:
    """Send the files of queued jobs; the step ``settled`` has every job with its context, batches_sent and outcome."""
    context = run.table("context", lambda: LG.job_context(jobs, commands, tables.connections, settings, tables.profiles))
    deliveries = D.job_deliveries(context).where(F.col("audience_id").isNotNull())
    _, results = S.deliver(run, deliveries, tables.delivery_lines, tables.snapshot_rows, destination, faults)
    sent = results.select(F.col("delivery_id").cast("bigint").alias("id"), "batches_sent", "outcome")
    return run.table("settled", lambda: context.join(sent, "id", "left").na.fill({"batches_sent": 0, "outcome": "failed"}))


def _marked(commands: DataFrame, settled: DataFrame) -> DataFrame:
    """The commands that have settled files, with these marked."""
    touched = commands.join(settled.select(F.col("revision").alias("event_revision")), "event_revision", "left_semi")
    return LG.write_back(touched, LG.fold_outcomes(touched, D.file_outcomes(settled)))


def micro_batch_handler(tables: WorkerTables, out_dir: str, now, stage: str = "production", destination=None,
                        faults: DataFrame | None = None):
    """The foreachBatch function of the worker that reads the event log."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = Run(spark, f"{out_dir}/version-{batch_id}")
        ledger, choices, queue = (tables.changes(spark, out_dir, name) for name in KEYS)
        commands, settings, waiting = (c.before(batch_id) for c in (ledger, choices, queue))
        waiting = waiting.where(F.col("started_at").isNull())

        decoded = run.table("events", lambda: EV.events_with_payload(batch))
        planned = run.table("planned", lambda: P.planned_events(decoded, tables.connections))
        jobs = run.table("jobs", lambda: P.plan_jobs(planned, tables.listings).select(*JOB_COLUMNS))
        new = commands_of(planned, jobs, decoded)
        merged = run.table("merged", lambda: LG.merge_commands(commands.join(new, "event_revision", "left_semi"), new, now))
        resolved = run.table("audiences", lambda: P.resolve_audiences(planned, tables.profiles, settings, tables.ad_accounts))
        asked = settings.join(resolved.select(F.col("settings_id").alias("id")), "id", "left_semi")
        chosen = next_settings(run.within("creation"), resolved, tables.profiles, asked, now, destination)
        choices.write(batch_id, chosen)

        before = Run(spark, f"{out_dir}/version-{batch_id - 1}")
        last = before.read("last_id") if before.finished("last_id") else queue.first.agg(F.max("id").alias("id"))
        last_id = last.first()[0] or 0
        queued = run.table("queued", lambda: waiting.unionByName(LG.queue_rows(jobs, last_id)))
        run.table("last_id", lambda: queued.agg(F.greatest(F.max("id"), F.lit(last_id)).alias("id")))
        current = commands.join(merged, "event_revision", "left_anti").unionByName(merged)
        if destination is not None:
            settled = _settle(run, queued, current, choices.before(batch_id + 1), tables, destination, faults)
            marked = _marked(current, settled)
            merged = merged.join(marked, "event_revision", "left_anti").unionByName(marked)
            done = settled.select("id", F.col("outcome").alias("_outcome"), F.col("batches_sent").cast("int").alias("_sent"))
            at = F.current_timestamp()
            queued = queued.join(done, "id").select(
                "id", "payload", "enqueued_at", at.alias("started_at"), at.alias("finished_at"), F.col("_outcome").alias("outcome"),
                "error", F.col("_sent").alias("batches_sent"))
        ledger.write(batch_id, merged)
        queued = queue.write(batch_id, queued)
        run.table("metrics", lambda: BL.backlog_metrics(queued, current, F.current_timestamp(), stage))
    return handle


def queue_batch_handler(tables: WorkerTables, out_dir: str, stage: str = "production", destination=None,
                        faults: DataFrame | None = None):
    """The foreachBatch function of the worker that reads the job queue.

    Besides ``settled`` it writes ``rejects`` (jobs without a command), ``metrics`` (how
    many jobs waited when the micro-batch took them) and the changed rows of the ledger.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = Run(spark, f"{out_dir}/version-{batch_id}")
        ledger = tables.changes(spark, out_dir, "commands")
        commands = ledger.before(batch_id)
        none = F.lit(None)
        jobs = run.table("arrived", lambda: batch.select(
            "id", "payload", "enqueued_at", none.cast("timestamp").alias("started_at"), none.cast("timestamp").alias("finished_at"),
            none.cast("string").alias("outcome"), none.cast("string").alias("error"), none.cast("int").alias("batches_sent")))
        run.table("metrics", lambda: BL.backlog_metrics(jobs, commands, F.greatest(F.current_timestamp(), F.lit("9999-01-01").cast("timestamp")), stage)
                  .withColumn("ts", F.current_timestamp()))
        run.table("rejects", lambda: LG.jobs_without_command(jobs, commands))
        settled = _settle(run, jobs, commands, tables.settings, tables, destination, faults)
        ledger.write(batch_id, _marked(commands, settled))
    return handle


def _start(stream: DataFrame, handle, checkpoint: str, wait: bool) -> StreamingQuery:
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def start_worker(events: DataFrame, tables: WorkerTables, out_dir: str, checkpoint: str, now, destination=None,
                 wait: bool = True, faults: DataFrame | None = None) -> StreamingQuery:
    """Start the worker on the event log; with ``wait`` run until the input is consumed."""
    return _start(events, micro_batch_handler(tables, out_dir, now, destination=destination, faults=faults), checkpoint, wait)


def start_queue_worker(jobs: DataFrame, tables: WorkerTables, out_dir: str, checkpoint: str, destination,
                       wait: bool = True, faults: DataFrame | None = None) -> StreamingQuery:
    """Start the worker on the job queue; with ``wait`` run until the input is consumed."""
    return _start(jobs, queue_batch_handler(tables, out_dir, destination=destination, faults=faults), checkpoint, wait)


def latest_version(spark: SparkSession, tables: WorkerTables, out_dir: str, name: str) -> DataFrame:
    """A table as the last micro-batch left it: commands, settings or queue."""
    changes = tables.changes(spark, out_dir, name)
    return changes.before(changes.versions())


def _all(spark: SparkSession, out_dir: str, name: str, versions: int) -> list[str]:
    found = [Run(spark, f"{out_dir}/version-{v}").finished(name) for v in range(versions)]
    return [path for path in found if path]


def planned_jobs(spark: SparkSession, tables: WorkerTables, out_dir: str) -> DataFrame:
    """Every job that the worker has planned so far."""
    paths = _all(spark, out_dir, "jobs", tables.changes(spark, out_dir, "queue").versions())
    return spark.read.parquet(*paths).select(*JOB_COLUMNS) if paths else _no_jobs(spark)


def settled_jobs(spark: SparkSession, tables: WorkerTables, out_dir: str) -> DataFrame:
    """Every job that the queue worker has settled so far, with its context, batches_sent and outcome."""
    paths = _all(spark, out_dir, "settled", tables.changes(spark, out_dir, "commands").versions())
    columns = "id bigint, revision bigint, file string, snapshot_id bigint, audience_id string, failure_reason string, batches_sent bigint, outcome string"
    return spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)
