"""The delivery ledger: commands, their per-file status, and the job queue.

A command is one handled event; its status is JSON, usually
``{"type":"processing_files","files":{name: "pending"|"delivered"|"failed"}}``
or a failure type with ``details``. Keyed updates (upserts, status folds) are
joins that return the next version of a table; writers store each version in
a new folder, so a table being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentry.operators.accounts import settings_parts
from segmentry.operators.backlog import command_kinds, parse_jobs

PROCESSING_FILES = "processing_files"
FILE_STATUSES = ["pending", "delivered", "failed"]
STATUS_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("files", T.MapType(T.StringType(), T.StringType())),
    T.StructField("details", T.StringType()),
])


def empty_ledger(spark: SparkSession) -> DataFrame:
    """A ledger without commands."""
    return spark.createDataFrame([], "event_revision bigint, payload string, settings_id string, status string, "
                                     "created_at timestamp, updated_at timestamp")


def parse_status(commands: DataFrame) -> DataFrame:
    """Commands with ``status_type`` and ``files`` (null when absent)."""
    s = F.from_json(F.col("status"), STATUS_SCHEMA)
    staged = commands.select("*", s.alias("_s"))
    return staged.select(*commands.columns, F.col("_s.type").alias("status_type"),
                         F.col("_s.files").alias("files"))


def ledger_files(commands: DataFrame) -> DataFrame:
    """One row per (event_revision, file, status) of processing_files commands."""
    parsed = parse_status(commands).where(F.col("status_type") == PROCESSING_FILES)
    return parsed.select("event_revision", "settings_id", "created_at",
                         F.explode("files").alias("file", "status"))


def status_json(status_type: Column, files: Column) -> Column:
    """Status JSON text (null map values kept, keys in map order)."""
    return F.to_json(F.struct(status_type.alias("type"), files.alias("files")))


def merge_commands(commands: DataFrame, changes: DataFrame, now) -> DataFrame:
    """The next ledger: insert by revision; on conflict replace status and updated_at.

    ``changes`` has event_revision, settings_id, files and the event text as ``payload``. The
    files of a changed command are the change's, all pending again; its settings_id, payload and
    created_at stay. Applying the same changes twice gives the same table.
    """
    t = F.lit(now).cast("timestamp")
    new = changes.select("event_revision", F.col("settings_id").alias("_settings"), F.col("payload").alias("_payload"),
                         status_json(F.lit(PROCESSING_FILES), F.col("files")).alias("_status"))
    return commands.join(new, "event_revision", "full_outer").select(
        "event_revision", F.coalesce("payload", "_payload").alias("payload"),
        F.coalesce("settings_id", "_settings").alias("settings_id"), F.coalesce("_status", "status").alias("status"),
        F.coalesce("created_at", t).alias("created_at"),
        F.when(F.col("_status").isNotNull(), t).otherwise(F.col("updated_at")).alias("updated_at"))


def queue_rows(jobs: DataFrame, after_id: int = 0, replay: bool = False) -> DataFrame:
    """Waiting jobs in the columns of the queue table, with ids above ``after_id``.

    ``jobs`` (revision, file, snapshot_id) should be a written table, so that a
    task that runs again gives the same ids. No task sees more than its own rows.
    """
    kind = [F.lit("file").alias("type")] if replay else []
    return jobs.select(
        (F.lit(after_id + 1) + F.monotonically_increasing_id()).alias("id"),
        F.to_json(F.struct(*kind, F.col("revision").alias("event_revision"), "file", "snapshot_id")).alias("payload"),
        F.current_timestamp().alias("enqueued_at"), F.lit(None).cast("timestamp").alias("started_at"),
        F.lit(None).cast("timestamp").alias("finished_at"), F.lit(None).cast("string").alias("outcome"),
        F.lit(None).cast("string").alias("error"), F.lit(None).cast("int").alias("batches_sent"))


def upsert_settings(settings: DataFrame, changes: DataFrame, now) -> DataFrame:
    """Next settings table: insert by id; on conflict replace audience_id, updated_at.

    ``changes`` has (id, audience_id); repeated ids keep the first listed by
    ``first_revision`` when present.
    """
    t = F.lit(now).cast("timestamp")
    if "first_revision" in changes.columns:
        ch = changes.groupBy("id").agg(F.min_by("audience_id", "first_revision").alias("_n_audience"))
    else:
        ch = changes.groupBy("id").agg(F.min("audience_id").alias("_n_audience"))
    ch = ch.withColumn("_changed", F.lit(True))
    j = settings.join(ch, "id", "full_outer")
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    stored = F.col("created_at").isNotNull()
    return j.select(
        "id",
        F.when(changed, F.col("_n_audience")).otherwise(F.col("audience_id")).alias("audience_id"),
        F.when(stored, F.col("created_at")).otherwise(t).alias("created_at"),
        F.when(changed, t).otherwise(F.col("updated_at")).alias("updated_at"))


def latest_outcomes(queue_jobs: DataFrame) -> DataFrame:
    """Per (revision, file): the outcome of the latest finished job (ties: higher id)."""
    jobs = parse_jobs(queue_jobs).where(F.col("outcome").isNotNull())
    return jobs.groupBy("revision", "file").agg(
        F.max_by("outcome", F.struct(F.col("finished_at"), F.col("id"))).alias("outcome"))


def fold_outcomes(commands: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(event_revision, file, status) after folding (revision, file, outcome) rows.

    Only files listed in a processing_files command change; outcomes for
    unlisted files or revisions without such a command change nothing.
    """
    files = ledger_files(commands).select("event_revision", "file", F.col("status").alias("_stored"))
    out = outcomes.select(F.col("revision").alias("_r"), F.col("file").alias("_f"), "outcome")
    j = files.join(out, (files["event_revision"] == out["_r"]) & (files["file"] == out["_f"]), "left")
    return j.select("event_revision", "file", F.coalesce(F.col("outcome"), F.col("_stored")).alias("status"))


def apply_status_updates(commands: DataFrame, queue_jobs: DataFrame) -> DataFrame:
    """Per listed file of processing_files commands: its status after the fold.

    Each file takes the outcome of its latest finished job (ties: higher id);
    files with no outcome keep the stored value. ``updated_at`` is not changed.
    """
    return fold_outcomes(commands, latest_outcomes(queue_jobs))


def status_rejects(commands: DataFrame) -> DataFrame:
    """Stored file statuses other than pending, delivered or failed."""
    return ledger_files(commands).where(~F.col("status").isin(*FILE_STATUSES) | F.col("status").isNull()) \
        .select("event_revision", "file", "status")


def write_back(commands: DataFrame, folded: DataFrame) -> DataFrame:
    """The command table with folded file statuses written into ``status``."""
    maps = folded.groupBy("event_revision").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("file", "status")))).alias("_files"))
    parsed = parse_status(commands)
    j = parsed.join(maps, "event_revision", "left")
    new_status = F.when(F.col("status_type") == PROCESSING_FILES,
                        status_json(F.col("status_type"), F.coalesce(F.col("_files"), F.col("files")))) \
        .otherwise(F.col("status"))
    return j.select("event_revision", "payload", "settings_id", new_status.alias("status"), "created_at",
                    "updated_at")


def replay_jobs(commands: DataFrame, queue_jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Jobs re-created for requested revisions (all files) or named files.

    ``requests`` has (revision, file); a null file means every file of the
    revision's map. Each job keeps the snapshot id of the earliest queue job
    of its revision and file.
    """
    req = requests.select(F.col("revision").cast("bigint").alias("revision"), F.col("file").alias("_req_file")).distinct()
    parsed = parse_status(commands).where(F.col("files").isNotNull())
    files = parsed.select(F.col("event_revision").alias("revision"), F.explode(F.map_keys("files")).alias("file"))
    hit = files.join(req, "revision").where(F.col("_req_file").isNull() | (F.col("_req_file") == F.col("file")))
    jobs = hit.select("revision", "file").distinct()
    snaps = (parse_jobs(queue_jobs).groupBy("revision", "file")
             .agg(F.min_by("snapshot_id", "id").alias("snapshot_id")))
    return jobs.join(snaps, ["revision", "file"], "left").select("revision", "file", "snapshot_id")


def job_context(queue_jobs: DataFrame, commands: DataFrame, connections: DataFrame,
                settings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every queued job with its context and the first reason it cannot go."""
    jobs = parse_jobs(queue_jobs).select("id", "revision", "file", "snapshot_id")
    cmd = command_kinds(commands).join(
        commands.select("event_revision", "settings_id"), "event_revision")
    j = jobs.join(cmd, jobs["revision"] == cmd["event_revision"], "left")
    conn = connections.select(F.lower("connection_id").alias("_cid"), F.col("profile_id").alias("_c_profile"))
    j = j.join(conn, F.lower(j["connection_id"]) == conn["_cid"], "left")
    st = settings.select(F.col("id").alias("_sid"), F.col("audience_id").alias("_audience"))
    j = j.join(st, j["settings_id"] == st["_sid"], "left")
    is_sub = F.col("payload_type") == "PerformDelivery"
    conn_kind = F.col("payload_type").isin("snapshot-appended", "connection-created")
    profile = F.when(is_sub, F.col("profile_id")).otherwise(F.col("_c_profile"))
    j = j.withColumn("_profile", profile)
    prof = profiles.select(F.col("id").alias("_pid"))
    j = j.join(prof, j["_profile"] == prof["_pid"], "left")
    reason = (F.when(F.col("event_revision").isNull(), F.lit("no_command"))
              .when(conn_kind & F.col("_cid").isNull(), F.lit("no_connection"))
              .when(F.col("_sid").isNull(), F.lit("no_settings"))
              .when(F.col("_pid").isNull(), F.lit("no_profile"))
              .when(conn_kind & F.col("snapshot_id").isNull(), F.lit("no_snapshot_id")))
    return j.select("id", "revision", "file", "snapshot_id", F.col("payload_type").alias("kind"),
                    F.col("_pid").alias("profile_id"), F.col("_audience").alias("audience_id"),
                    reason.alias("failure_reason"))


def jobs_without_command(queue_jobs: DataFrame, commands: DataFrame) -> DataFrame:
    """Queue jobs whose revision has no command or is not an integer."""
    jobs = parse_jobs(queue_jobs)
    cmd = commands.select(F.col("event_revision").alias("_rev"))
    j = jobs.join(cmd, jobs["revision"] == cmd["_rev"], "left_anti")
    return j.select("id", "revision", "file", "replay", "enqueued_at")


def stale_pending_files(commands: DataFrame, queue_jobs: DataFrame, as_of, age_hours: float = 24.0) -> DataFrame:
    """Pending ledger files whose command is at least ``age_hours`` old at ``as_of``."""
    t = F.lit(as_of).cast("timestamp")
    files = ledger_files(commands).where(
        (F.col("status") == "pending")
        & (F.col("created_at") <= t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(age_hours * 3600.0))))
    waiting = (parse_jobs(queue_jobs).where(F.col("started_at").isNull())
               .select(F.col("revision").alias("_r"), F.col("file").alias("_f")).distinct()
               .withColumn("_queued", F.lit(True)))
    j = files.join(waiting, (files["event_revision"] == waiting["_r"]) & (files["file"] == waiting["_f"]), "left")
    age = (F.unix_micros(t) - F.unix_micros("created_at")) / F.lit(3600e6)
    return j.select("event_revision", "file", "created_at",
                    F.coalesce(F.col("_queued"), F.lit(False)).alias("queued"), age.alias("age_hours"))


def company_delivery_report(commands: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per company and file status: file entries and distinct commands."""
    files = ledger_files(commands)
    profile, _, _ = settings_parts(F.col("settings_id"))
    staged = files.select("event_revision", "status", profile.alias("_profile"))
    prof = profiles.select(F.col("id").alias("_pid"), "company_id")
    j = staged.join(prof, staged["_profile"] == prof["_pid"], "left")
    return j.groupBy("company_id", "status").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_distinct("event_revision").alias("n_commands"))


def invalid_token_exposure(profiles: DataFrame, commands: DataFrame) -> DataFrame:
    """Profiles without a valid token: their commands and pending files."""
    bad = profiles.where(~F.coalesce(F.col("token_valid"), F.lit(False))).select("id", "company_id", "token_valid")
    parsed = parse_status(commands)
    profile, _, _ = settings_parts(F.col("settings_id"))
    pending = F.when(F.col("status_type") == PROCESSING_FILES,
                     F.size(F.filter(F.map_values(F.coalesce(F.col("files"), F.create_map().cast("map<string,string>"))),
                                     lambda s: s == "pending"))).otherwise(F.lit(0))
    per_profile = (parsed.where(F.col("settings_id").startswith("profile_") & F.col("settings_id").contains(":"))
                   .select(profile.alias("_profile"), pending.alias("_pending"))
                   .groupBy("_profile").agg(F.count(F.lit(1)).alias("_n"), F.sum("_pending").alias("_p")))
    j = bad.join(per_profile, bad["id"] == per_profile["_profile"], "left")
    return j.select("id", "company_id", "token_valid",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_commands"),
                    F.coalesce(F.col("_p"), F.lit(0)).cast("bigint").alias("n_pending_files"))
