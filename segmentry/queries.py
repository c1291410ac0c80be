"""Named queries: one function per query, taking (spark, tables_dir).

Each reads the service tables under ``tables_dir`` (``<name>.parquet``) and
returns a DataFrame; nothing is collected. Parameters that a query needs and
the tables cannot give (an as-of time, a stage name, a deny list) have
defaults documented on the function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions import keys as K
from segmentry.operators import accounts as AC
from segmentry.operators import backlog as BL
from segmentry.operators import identity as I
from segmentry.operators import ledger as LG
from segmentry.operators import people as PE
from segmentry.operators import planning as P
from segmentry.plans import members as M
from segmentry.plans import operations as OPS
from segmentry.runs import Run
from segmentry.session import new_run_dir
from segmentry.sources import events as EV
from segmentry.sources import jsonl
from segmentry.sources import parquet as PQ
from segmentry.sources.tables import Tables, stream_path
from segmentry.streaming import monitors as SM
from segmentry.streaming import worker as SW

LINE_KEY = ["revision", "file", "line_no"]


# ---------------------------------------------------------------- members


def unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines with the person record under ``data`` as compact JSON."""
    kept = jsonl.scan_lines(Tables(spark, tables_dir).delivery_lines)
    return kept.select(*LINE_KEY, I.unwrap_envelope(F.col("line"), F.col("parsed"), "legacy").alias("record"))


def normalize_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One member (ten match keys) per kept subscription line."""
    return M.subscription_members(Tables(spark, tables_dir).delivery_lines)


def _member_subset(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    return normalize_members(spark, tables_dir).select(*LINE_KEY, *cols)


def birth_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _member_subset(spark, tables_dir, ["birth_day", "birth_month", "birth_year"])


def country_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _member_subset(spark, tables_dir, ["country"])


def gender_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _member_subset(spark, tables_dir, ["gender"])


def name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _member_subset(spark, tables_dir, ["first_name", "first_initial", "last_name"])


def email_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _member_subset(spark, tables_dir, ["email"])


def maid_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _member_subset(spark, tables_dir, ["maid"])


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(revision, file, line_no, batch_no): batches of 10,000 per file."""
    return M.subscription_batched(Tables(spark, tables_dir).delivery_lines).select(*LINE_KEY, "batch_no")


def batch_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.subscription_payloads(Tables(spark, tables_dir).delivery_lines)


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PQ.scan_parquet(Tables(spark, tables_dir).snapshot_rows)


def dropped_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines read, dropped, members and all-null members."""
    return M.file_member_counts(Tables(spark, tables_dir).delivery_lines)


def field_coverage(members, keys: tuple[str, ...]) -> DataFrame:
    """Per file and header: members, members carrying that key, and the share."""
    per_file = members.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_members"),
        *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(K.KEY_COLUMNS)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(h).alias("header"), F.col(f"_n{i}").alias("n_present"))
        for i, h in enumerate(K.HEADERS)]))
    return (per_file.select(*keys, "n_members", stacked.alias("e"))
            .select(*keys, F.col("e.header").alias("header"), "n_members",
                    F.col("e.n_present").alias("n_present"),
                    (F.col("e.n_present") / F.col("n_members")).alias("share")))


def member_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscription file and header: members carrying that key and their share."""
    return field_coverage(normalize_members(spark, tables_dir), ("revision", "file"))


def snapshot_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot file and header: members carrying that key and their share."""
    members = M.snapshot_members(Tables(spark, tables_dir).snapshot_rows)
    return field_coverage(members, ("snapshot_id", "file"))


def duplicate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: members, distinct key tuples (null equals null), repeats.

    Distinct tuples are counted by grouping on (file, tuple) first, so a hot
    file spreads over many tasks before the per-file count.
    """
    members = normalize_members(spark, tables_dir)
    tuples = members.groupBy("revision", "file", *K.KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (tuples.groupBy("revision", "file")
            .agg(F.sum("n").alias("n_members"), F.count(F.lit(1)).alias("n_distinct"))
            .withColumn("n_repeated", F.col("n_members") - F.col("n_distinct")))


# ---------------------------------------------------------------- events and planning


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.decode_events(Tables(spark, tables_dir).delivery_events)


def _planned(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.planned_events(_decoded(spark, tables_dir), t.connections)


def _planned_once(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(decoded events, planned events, jobs) from one decoding of the event log, which is written and read back."""
    t, run = Tables(spark, tables_dir), Run(spark, new_run_dir(spark, "plan"))
    decoded = run.table("events", lambda: EV.events_with_payload(t.delivery_events))
    planned = P.planned_events(decoded, t.connections)
    return decoded, planned, P.plan_jobs(planned, t.file_listings)


def event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows that do not decode, with the reason."""
    return EV.event_rejects(Tables(spark, tables_dir).delivery_events)


def quick_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each connection's decoded quick settings."""
    return P.decode_quick_settings(Tables(spark, tables_dir).connections)


def attach_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.attach_connections(_decoded(spark, tables_dir), Tables(spark, tables_dir).connections)


def plan_file_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.plan_file_jobs(_planned(spark, tables_dir), Tables(spark, tables_dir).file_listings)


def plan_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.plan_backfill(_planned(spark, tables_dir), Tables(spark, tables_dir).file_listings)


def command_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, planned, jobs = _planned_once(spark, tables_dir)
    return P.command_manifest(planned, jobs)


# ---------------------------------------------------------------- queue and ledger


def queue_snapshot_time(spark: SparkSession, tables_dir: str):
    """Latest time the queue history records: the default as-of time.

    At that time every job that has not started is still queued, which is
    the queue as it stands when the tables were taken.
    """
    jobs = Tables(spark, tables_dir).queue_jobs
    return jobs.agg(BL.default_as_of(jobs).alias("t")).first()["t"]


def ledger_time(spark: SparkSession, tables_dir: str):
    """Default 'now' of the keyed updates: the latest time any input records."""
    t = Tables(spark, tables_dir)
    rows = (t.commands.select(F.greatest("created_at", "updated_at").alias("x"))
            .unionByName(t.delivery_events.select(F.col("received_at").alias("x")))
            .unionByName(t.audience_settings.select(F.greatest("created_at", "updated_at").alias("x"))))
    return rows.agg(F.max("x").alias("t")).first()["t"]


DEFAULT_STAGE = "production"


def backlog_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.backlog_total(Tables(spark, tables_dir).queue_jobs, queue_snapshot_time(spark, tables_dir))


def backlog_by_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return BL.backlog_by_subscription(t.queue_jobs, t.commands, queue_snapshot_time(spark, tables_dir))


def backlog_by_connection(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return BL.backlog_by_connection(t.queue_jobs, t.commands, queue_snapshot_time(spark, tables_dir))


def backlog_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return BL.backlog_metrics(t.queue_jobs, t.commands, queue_snapshot_time(spark, tables_dir), DEFAULT_STAGE)


def oldest_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.oldest_jobs(Tables(spark, tables_dir).queue_jobs, 10)


def backlog_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.backlog_series(Tables(spark, tables_dir).queue_jobs)


def backlog_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.backlog_alerts(backlog_series(spark, tables_dir))


def job_wait_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.job_wait_percentiles(Tables(spark, tables_dir).queue_jobs)


def delivery_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.delivery_outcome_summary(Tables(spark, tables_dir).queue_jobs)


def classify_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BL.classify_errors(Tables(spark, tables_dir).queue_jobs)


def jobs_without_command(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return LG.jobs_without_command(t.queue_jobs, t.commands)


def stale_pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return LG.stale_pending_files(t.commands, t.queue_jobs, queue_snapshot_time(spark, tables_dir), 24.0)


def company_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return LG.company_delivery_report(t.commands, t.profiles)


def invalid_token_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return LG.invalid_token_exposure(t.profiles, t.commands)


# ---------------------------------------------------------------- logs


# ---------------------------------------------------------------- profiles and accounts


def filter_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored profiles (empty company and id lists), with the audience check."""
    return AC.filter_profiles(Tables(spark, tables_dir).profiles)


def account_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's ad accounts with an empty deny list."""
    return AC.account_eligibility(Tables(spark, tables_dir).ad_accounts)


def profile_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return AC.profile_listing(t.profile_directory, t.profiles)


def audience_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AC.audience_catalog(Tables(spark, tables_dir).ad_accounts)


def profile_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return AC.profile_audit(t.profiles, t.profile_directory, t.ad_accounts)


def disconnect_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return AC.disconnect_plan(t.profile_directory, t.profiles)


def rank_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AC.rank_accounts(Tables(spark, tables_dir).ad_accounts)


def orphan_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return AC.orphan_settings(t.audience_settings, t.ad_accounts)


# ---------------------------------------------------------------- whole jobs


def _all_lines(t: Tables) -> DataFrame:
    """Subscription lines with the tails of very long files."""
    return t.delivery_lines.unionByName(t.delivery_tails)


def _uploaded_keys(t: Tables) -> DataFrame:
    context = LG.job_context(t.queue_jobs, t.commands, t.connections, t.audience_settings, t.profiles)
    return PE.uploaded_keys(PE.uploads(t.queue_jobs, context), _all_lines(t), t.snapshot_rows)


def audience_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different people each audience really holds."""
    return PE.audience_people(Run(spark, new_run_dir(spark, "people")), _uploaded_keys(Tables(spark, tables_dir)))


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many emails and devices each pair of audiences shares."""
    return PE.audience_overlap(_uploaded_keys(Tables(spark, tables_dir)))


def export_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the backlog gauges in requests of at most 1,000 points; return the points."""
    t = Tables(spark, tables_dir)
    return OPS.export_metrics(t.queue_jobs, t.commands, queue_snapshot_time(spark, tables_dir), DEFAULT_STAGE)


def replay_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-enqueue every file the ledger marks failed, keeping snapshot ids."""
    t = Tables(spark, tables_dir)
    requests = OPS.replay_requests_for_failed(t.commands)
    return OPS.replay_to_queue(t.commands, t.queue_jobs, requests)


# ---------------------------------------------------------------- streams


def error_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log table through the error filter; return the sink's rows."""
    run = new_run_dir(spark, "error-stream")
    logs = SM.read_log_stream(spark, stream_path(tables_dir, "log_lines"))
    SM.start_error_stream(logs, f"{run}/out", f"{run}/checkpoint")
    return SM.read_error_stream_output(spark, f"{run}/out")


def heartbeat_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log table through the heartbeat monitor; return the final hours."""
    run = new_run_dir(spark, "heartbeat-stream")
    logs = SM.read_log_stream(spark, stream_path(tables_dir, "log_lines"))
    SM.start_heartbeat_stream(logs, f"{run}/out", f"{run}/checkpoint")
    return SM.heartbeat_result(spark, f"{run}/out")


def server_error_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log table through the 5xx monitor; return the final windows."""
    run = new_run_dir(spark, "server-error-stream")
    logs = SM.read_log_stream(spark, stream_path(tables_dir, "log_lines"))
    SM.start_server_error_stream(logs, f"{run}/out", f"{run}/checkpoint")
    return SM.server_error_result(spark, f"{run}/out")


def backlog_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the queue's history through the backlog monitor; return the final alerts."""
    run = new_run_dir(spark, "backlog-stream")
    SM.start_backlog_monitor(SM.read_queue_stream(spark, stream_path(tables_dir, "queue_jobs")), f"{run}/out", f"{run}/checkpoint")
    return SM.backlog_alert_result(spark, f"{run}/out")


def _worker_tables(t: Tables) -> SW.WorkerTables:
    return SW.WorkerTables(listings=t.file_listings, connections=t.connections, commands=t.commands,
                           settings=t.audience_settings, profiles=t.profiles, ad_accounts=t.ad_accounts,
                           delivery_lines=_all_lines(t), snapshot_rows=t.snapshot_rows, queue_jobs=t.queue_jobs)


def audience_creation_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience creation requests for settings keys that have no audience yet."""
    t = Tables(spark, tables_dir)
    resolved = P.resolve_audiences(_planned(spark, tables_dir), t.profiles, t.audience_settings, t.ad_accounts)
    return P.audience_creation_plan(resolved, t.profiles)
