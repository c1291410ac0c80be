"""Operator jobs: metric export, job replays and retry rounds.

Each writes new tables in a run folder under the checkpoint root and returns
what it wrote, read back, so later steps never recompute its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators import accounts as AC
from segmentry.operators import backlog as BL
from segmentry.operators import ledger as LG
from segmentry.operators.backlog import parse_jobs
from segmentry.operators.people import uploads
from segmentry.plans import sending as S
from segmentry.plans.audiences import created_audiences
from segmentry.plans.delivery import file_outcomes
from segmentry.runs import Run
from segmentry.session import new_run_dir

RETRY_ROUNDS = 5


def export_metrics(queue_jobs: DataFrame, commands: DataFrame, as_of, stage: str,
                   run_dir: str | None = None) -> DataFrame:
    """Write the backlog gauges as requests of at most 1,000 points.

    Each chunk is written as one file under ``metrics/chunk_no=<n>``; a
    chunk never holds more than 1,000 points. Returns the points with their
    chunk number.
    """
    spark = queue_jobs.sparkSession
    run_dir = run_dir or new_run_dir(spark, "metrics")
    in_ranges = BL.backlog_metrics(queue_jobs, commands, as_of, stage).repartitionByRange(*BL.METRIC_ORDER)
    in_ranges.withColumn("range_no", F.spark_partition_id()).write.parquet(f"{run_dir}/points")
    points = BL.chunk_metrics(spark.read.parquet(f"{run_dir}/points"))
    path = f"{run_dir}/metrics"
    points.repartition("chunk_no").write.partitionBy("chunk_no").parquet(path)
    schema = ("name string, stage string, dimension_name string, dimension_value string, value double, "
              "unit string, ts timestamp, chunk_no int")
    return spark.read.schema(schema).parquet(path)


def replay_requests_for_failed(commands: DataFrame) -> DataFrame:
    """Replay requests for every ledger file marked failed: (revision, file)."""
    return (LG.ledger_files(commands).where(F.col("status") == "failed")
            .select(F.col("event_revision").alias("revision"), "file"))


def replay_to_queue(commands: DataFrame, queue_jobs: DataFrame, requests: DataFrame,
                    run_dir: str | None = None) -> DataFrame:
    """Re-enqueue requested files and append them to the job queue.

    The queue rows keep the revision as an integer and the snapshot id of the
    file's first job, so replayed snapshot jobs can be delivered. Returns the
    replayed jobs (revision, file, snapshot_id).
    """
    spark = commands.sparkSession
    run_dir = run_dir or new_run_dir(spark, "replay")
    jobs = LG.replay_jobs(commands, queue_jobs, requests)
    jobs.write.parquet(f"{run_dir}/replayed")
    written = spark.read.parquet(f"{run_dir}/replayed")
    last_id = queue_jobs.agg(F.max("id").alias("m")).first()["m"] or 0
    appended = LG.queue_rows(written, last_id, replay=True)
    appended.write.mode("append").parquet(f"{run_dir}/queue_append")
    return written.select("revision", "file", "snapshot_id")


def retryable_failures(jobs: DataFrame) -> DataFrame:
    """(revision, file, snapshot_id) whose latest finished job failed retryably."""
    name = ["revision", "file", "snapshot_id"]
    parsed = parse_jobs(jobs).where(F.col("finished_at").isNotNull())
    latest = parsed.groupBy(*name).agg(F.max_by(F.struct("outcome", "error"), F.struct("finished_at", "id")).alias("j"))
    return (BL.with_error_class(latest.select(*name, "j.outcome", "j.error"))
            .where((F.col("outcome") == "failed") & (F.col("error_class") == "retryable")).select(*name))


def retry_until_settled(queue_jobs: DataFrame, commands: DataFrame, connections: DataFrame,
                        settings: DataFrame, profiles: DataFrame, delivery_lines: DataFrame,
                        snapshot_rows: DataFrame, destination, rounds: int = RETRY_ROUNDS,
                        run_dir: str | None = None, faults: DataFrame | None = None) -> DataFrame:
    """Redeliver files whose last failure is retryable, round by round.

    A round sends the files that the one before left with a retryable refusal, from the
    refused batch on: what any round had accepted isn't sent again. It ends when none remain or
    after ``rounds`` rounds. A file whose jobs all have a failure reason has no audience and is not
    sent. Returns one row per retried file: revision, file, snapshot_id, rounds, outcome.
    """
    spark = queue_jobs.sparkSession
    run = Run(spark, run_dir or new_run_dir(spark, "retry"))
    name = ["revision", "file", "snapshot_id"]

    def deliveries() -> DataFrame:
        context = LG.job_context(queue_jobs, commands, connections, settings, profiles)
        files = context.groupBy(*name).agg(F.max(F.when(F.col("failure_reason").isNull(), F.col("audience_id"))).alias("audience_id"),
                                           F.max("kind").alias("kind"))
        due = retryable_failures(queue_jobs).withColumnsRenamed({c: f"_{c}" for c in name})
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in name]
        return S.deliveries_of(files.join(due, same, "left_semi"), F.col("kind") == "PerformDelivery")

    due = run.table("deliveries", deliveries)
    contents = run.table("contents", lambda: S.contents(run, due, delivery_lines, snapshot_rows))
    receipts, settled = None, []
    for number in range(1, rounds + 1):
        if due.isEmpty():
            break
        part = run.within(f"round-{number}")
        new = S.send(part, due, run.finished("contents"), destination, faults, receipts)
        receipts = new if receipts is None else receipts.unionByName(new)
        states = part.table("batches", lambda: S.batch_states(due, contents, receipts))
        part.table("results", lambda: S.results(due, states).withColumn("rounds", F.lit(number)))
        settled.append(part.finished("results"))
        refused = states.where("state = 'refused' and error_class = 'retryable'").select("delivery_id").distinct()
        again = due.join(refused, "delivery_id", "left_semi")
        due = part.table("again", lambda: again)
    if not settled:
        return spark.createDataFrame([], "revision bigint, file string, snapshot_id bigint, rounds int, outcome string")
    return spark.read.parquet(*settled).groupBy(*name).agg(
        F.max("rounds").alias("rounds"), F.max_by("outcome", "rounds").alias("outcome"))


def restore_audiences(queue_jobs: DataFrame, commands: DataFrame, connections: DataFrame, settings: DataFrame, profiles: DataFrame,
                      ad_accounts: DataFrame, delivery_lines: DataFrame, snapshot_rows: DataFrame, destination, now,
                      run_dir: str | None = None, faults: DataFrame | None = None) -> DataFrame:
    """Replace audiences that no ad account lists any more, and send the new ones all that the lost ones had received.

    Returns one row per stored choice of such an audience: id, lost_audience_id, audience_id (null if
    the profile is unknown, so that nothing can be created), n_files, n_members and n_failed. Also
    writes the next ``settings`` and the ledger ``commands`` with the files' new outcomes.
    """
    spark = queue_jobs.sparkSession
    run = Run(spark, run_dir or new_run_dir(spark, "restore"))
    lost = run.table("lost", lambda: AC.orphan_settings(settings, ad_accounts))

    def wanted() -> DataFrame:
        account = F.concat(F.lit("act_"), F.regexp_replace("ad_account_id", "^act_", ""))
        name = F.concat(F.initcap("target_kind"), F.lit(" "), F.col("target_id"), F.lit(" Audience"))
        known = profiles.select(F.col("id").alias("profile_id"), "ad_account_id")
        return lost.join(known, "profile_id").select(F.col("id").alias("settings_id"), account.alias("ad_account"), name.alias("name"),
                                                     F.lit("").alias("description"))

    made = created_audiences(run, run.table("wanted", wanted), destination).where(F.col("audience_id").isNotNull())
    new = made.select(F.col("settings_id").alias("id"), "audience_id")
    run.table("settings", lambda: LG.upsert_settings(settings, new, now))

    def deliveries() -> DataFrame:
        files = uploads(queue_jobs, LG.job_context(queue_jobs, commands, connections, settings, profiles)).drop("audience_id")
        chosen = commands.select(F.col("event_revision").alias("revision"), F.col("settings_id").alias("id"))
        return S.deliveries_of(files.join(chosen, "revision").join(new, "id"), F.col("kind") == "PerformDelivery")

    _, results = S.deliver(run, run.table("files", deliveries), delivery_lines, snapshot_rows, destination, faults)
    run.table("commands", lambda: LG.write_back(commands, LG.fold_outcomes(commands, file_outcomes(results))))
    sent = results.groupBy("audience_id").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_members").alias("n_members"),
                                              F.count_if(F.col("outcome") == "failed").alias("n_failed"))
    return (lost.select("id", F.col("audience_id").alias("lost_audience_id")).join(new, "id", "left").join(sent, "audience_id", "left")
            .na.fill(0, ["n_files", "n_members", "n_failed"])
            .select("id", "lost_audience_id", "audience_id", "n_files", "n_members", "n_failed"))
