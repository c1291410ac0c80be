"""Queue backlog: gauges, metric points, the queue-size series and its alerts.

A job is queued at time T when it was enqueued at or before T and had not
started by T. The gauges count queued jobs in total, per subscription (legacy
subscription deliveries) and per connection (snapshot deliveries); the series
rebuilds the gauge on a five-minute grid from the queue history, and the
alert rules evaluate each trailing hour of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions import json as J

GRID_SECONDS = 300
ALERT_POINTS = 12  # one hour of five-minute points
METRICS_PER_REQUEST = 1000

# Error codes of the destination API and the class each one falls in.
INVALID_TOKEN_CODES = [190]
RETRYABLE_CODES = [1, 2, 4, 17, 341, 368]

# payload_type of the commands each per-dimension gauge counts.
SUBSCRIPTION_TYPE = "PerformDelivery"
SNAPSHOT_TYPE = "snapshot-appended"


def integral_field(value: Column, path: str) -> Column:
    """An integer at ``path``: a JSON integer or text holding one."""
    text = J.get_string(value, path)
    return F.coalesce(J.get_integer(value, path),
                      F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint")))


def parse_jobs(queue_jobs: DataFrame) -> DataFrame:
    """Queue rows with revision, file, snapshot_id and replay flag decoded."""
    v = F.col("_v")
    staged = queue_jobs.select("*", F.try_parse_json("payload").alias("_v"))
    return staged.select(
        *queue_jobs.columns,
        integral_field(v, "$.event_revision").alias("revision"),
        J.get_string(v, "$.file").alias("file"),
        J.get_integer(v, "$.snapshot_id").alias("snapshot_id"),
        F.coalesce(J.get_string(v, "$.type") == F.lit("file"), F.lit(False)).alias("replay"),
    )


def default_as_of(queue_jobs: DataFrame) -> Column:
    """Latest time the queue history knows of (a scalar subquery column)."""
    return F.greatest(F.max("enqueued_at"), F.max("started_at"), F.max("finished_at"))


def queued_at(jobs: DataFrame, as_of) -> DataFrame:
    """Jobs queued at ``as_of`` (a timestamp literal or string)."""
    t = F.lit(as_of).cast("timestamp")
    return jobs.where((F.col("enqueued_at") <= t) & (F.col("started_at").isNull() | (F.col("started_at") > t)))


def backlog_total(queue_jobs: DataFrame, as_of) -> DataFrame:
    """One row: n_queued (0 when the queue is empty)."""
    return queued_at(queue_jobs, as_of).agg(F.count(F.lit(1)).alias("n_queued"))


def command_kinds(commands: DataFrame) -> DataFrame:
    """(event_revision, payload_type, subscription_id, connection_id) per command."""
    v = F.col("_v")
    staged = commands.select("event_revision", F.try_parse_json("payload").alias("_v"))
    return staged.select(
        "event_revision",
        J.get_string(v, "$.payload_type").alias("payload_type"),
        J.get_string(v, "$.payload.subscriptionId").alias("subscription_id"),
        J.get_string(v, "$.payload.connection_id").alias("connection_id"),
        J.get_string(v, "$.payload.profileId").alias("profile_id"),
    )


def _backlog_by(queue_jobs: DataFrame, commands: DataFrame, as_of, payload_type: str,
                dim: str) -> DataFrame:
    queued = queued_at(parse_jobs(queue_jobs), as_of).select("revision")
    # Pre-aggregate per revision before joining the ledger: a revision with
    # many queued files becomes one row.
    per_rev = queued.groupBy("revision").agg(F.count(F.lit(1)).alias("_n"))
    cmd = command_kinds(commands).where(F.col("payload_type") == F.lit(payload_type))
    joined = per_rev.join(cmd, per_rev["revision"] == cmd["event_revision"])
    return joined.groupBy(F.col(dim)).agg(F.sum("_n").cast("bigint").alias("n_queued"))


def backlog_by_subscription(queue_jobs: DataFrame, commands: DataFrame, as_of) -> DataFrame:
    return _backlog_by(queue_jobs, commands, as_of, SUBSCRIPTION_TYPE, "subscription_id")


def backlog_by_connection(queue_jobs: DataFrame, commands: DataFrame, as_of) -> DataFrame:
    return _backlog_by(queue_jobs, commands, as_of, SNAPSHOT_TYPE, "connection_id")


def backlog_metrics(queue_jobs: DataFrame, commands: DataFrame, as_of, stage: str) -> DataFrame:
    """The three gauges as metric points sharing stage, unit and timestamp."""
    t = F.lit(as_of).cast("timestamp")

    def points(df: DataFrame, name: str, dim_name: str | None, dim_col: str | None) -> DataFrame:
        return df.select(
            F.lit(name).alias("name"), F.lit(stage).alias("stage"),
            F.lit(dim_name).cast("string").alias("dimension_name"),
            (F.col(dim_col) if dim_col else F.lit(None)).cast("string").alias("dimension_value"),
            F.col("n_queued").cast("double").alias("value"),
            F.lit("Count").alias("unit"), t.alias("ts"))

    return (points(backlog_total(queue_jobs, as_of), "QueueSize", None, None)
            .unionByName(points(backlog_by_subscription(queue_jobs, commands, as_of),
                                "LegacyDeliveryQueueSize", "SubscriptionId", "subscription_id"))
            .unionByName(points(backlog_by_connection(queue_jobs, commands, as_of),
                                "DeliveryQueueSize", "ConnectionId", "connection_id")))


#: Columns that put metric points in order.
METRIC_ORDER = ("name", "dimension_value")


def chunk_metrics(points: DataFrame, per_chunk: int = METRICS_PER_REQUEST) -> DataFrame:
    """Number points by (name, dimension_value nulls first); chunk_no = n div size.

    ``points`` is a written table in ranges of that order, numbered by
    ``range_no``. Points are numbered within their range, after the points of
    all earlier ones, so that no task sees more than a range.
    """
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = points.groupBy("range_no").agg(F.count(F.lit(1)).alias("_n")).select(
        "range_no", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("range_no").orderBy(*METRIC_ORDER)) - 1
    return (points.withColumn("_place", place).join(starts, "range_no")
            .withColumn("chunk_no", F.floor((F.col("_start") + F.col("_place")) / per_chunk).cast("int"))
            .drop("range_no", "_place", "_start"))


def oldest_jobs(queue_jobs: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` jobs not yet started, by id (a top-n, not a full sort)."""
    jobs = parse_jobs(queue_jobs).where(F.col("started_at").isNull())
    return jobs.orderBy("id").limit(n).select("id", "revision", "file", "enqueued_at")


def _grid_up(ts: Column) -> Column:
    """First grid point at or after ``ts`` (epoch seconds)."""
    s = F.unix_micros(ts)
    step = GRID_SECONDS * 1_000_000
    return F.timestamp_micros(F.ceil(s / F.lit(step)).cast("bigint") * step)


def _grid_down(ts: Column) -> Column:
    s = F.unix_micros(ts)
    step = GRID_SECONDS * 1_000_000
    return F.timestamp_micros(F.floor(s / F.lit(step)).cast("bigint") * step)


def queue_deltas(queue_jobs: DataFrame) -> DataFrame:
    """(ts, d): how much the queue's size changes at each grid point.

    Each job adds +1 at the first grid point at or after its enqueue and -1
    at the first at or after its start.
    """
    jobs = queue_jobs.select("enqueued_at", "started_at")
    # A job that started no later than it was enqueued is never queued.
    ever = F.col("started_at").isNull() | (F.col("started_at") > F.col("enqueued_at"))
    plus = jobs.where(ever).select(_grid_up(F.col("enqueued_at")).alias("ts"), F.lit(1).alias("d"))
    minus = (jobs.where(F.col("started_at") > F.col("enqueued_at"))
             .select(_grid_up(F.col("started_at")).alias("ts"), F.lit(-1).alias("d")))
    return plus.unionByName(minus).groupBy("ts").agg(F.sum("d").alias("d"))


def queue_span(queue_jobs: DataFrame) -> DataFrame:
    """One row (lo, hi): the first and the last grid point of the enqueue span."""
    return queue_jobs.agg(_grid_down(F.min("enqueued_at")).alias("lo"), _grid_down(F.max("enqueued_at")).alias("hi"))


def series_of(deltas: DataFrame, span: DataFrame) -> DataFrame:
    """Queue size (ts, size) on every grid point of ``span``: the running sum of ``deltas``.

    The ordered sum runs over the grid (bounded by the time span), not over the jobs.
    """
    grid = span.where("lo is not null").select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {GRID_SECONDS} SECONDS"))).alias("ts"))
    # Every delta falls at or after the first grid point (a start never
    # precedes its enqueue), so the running sum over the grid is complete.
    merged = grid.join(deltas, "ts", "left")
    w = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    return merged.select("ts", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w).cast("bigint").alias("size"))


def backlog_series(queue_jobs: DataFrame) -> DataFrame:
    """Queue size on every five-minute grid point of the enqueue span."""
    return series_of(queue_deltas(queue_jobs), queue_span(queue_jobs))


def backlog_alerts(series: DataFrame) -> DataFrame:
    """Out-of-control monitor over each trailing hour of the series.

    d(t) = size(t) - size(t - 5 min); over the 12 points ending at t:
    growing = min d > 0; not_changing = min d = 0; not_empty = min size > 0;
    out_of_control = growing or (not_empty and not_changing). Points without
    a full hour of history give no row.
    """
    order = Window.orderBy("ts")
    diffs = series.select("ts", "size", (F.col("size") - F.lag("size").over(order)).alias("d"),
                          F.row_number().over(order).alias("_i"))
    w = order.rowsBetween(-(ALERT_POINTS - 1), 0)
    rolled = diffs.select("ts", "_i", F.min("d").over(w).alias("min_d"), F.min("size").over(w).alias("min_size"))
    out = rolled.where(F.col("_i") > ALERT_POINTS)
    growing = F.col("min_d") > 0
    not_changing = F.col("min_d") == 0
    not_empty = F.col("min_size") > 0
    return out.select("ts", growing.alias("growing"), not_changing.alias("not_changing"),
                      not_empty.alias("not_empty"), (growing | (not_empty & not_changing)).alias("out_of_control"))


def error_class(code: Column) -> Column:
    return (F.when(code.isin(*INVALID_TOKEN_CODES), F.lit("invalid_token"))
            .when(code.isin(*RETRYABLE_CODES), F.lit("retryable"))
            .otherwise(F.lit("fatal")))


def with_error_class(df: DataFrame, error_col: str = "error") -> DataFrame:
    """``df`` plus error_code (``$.error.code`` of a JSON object error) and error_class."""
    parsed = J.with_parsed(df, error_col, "_err_v")
    v = F.col("_err_v")
    coded = parsed.select(*[F.col(c) for c in df.columns],
                          F.when(J.is_object(v), J.get_integer(v, "$.error.code")).alias("error_code"))
    return coded.withColumn("error_class", error_class(F.col("error_code")))


def classify_errors(queue_jobs: DataFrame) -> DataFrame:
    """Each job with an error: its code and class (invalid_token, retryable, fatal)."""
    failed = queue_jobs.where(F.col("error").isNotNull()).select("id", "error")
    return with_error_class(failed).select("id", "error_code", "error_class")


def job_wait_percentiles(queue_jobs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per enqueue day: started jobs and approximate p50, p90, p99 waits (s).

    ``percentile_approx`` keeps a bounded sketch per day and partial-merges it
    before the shuffle; its rank error is at most 1/accuracy of the count.
    """
    started = queue_jobs.where(F.col("started_at").isNotNull()).select(
        F.to_date("enqueued_at").alias("day"),
        ((F.unix_micros("started_at") - F.unix_micros("enqueued_at")) / F.lit(1e6)).alias("wait_s"))
    agg = started.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_started"),
        F.percentile_approx("wait_s", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return agg.select("day", "n_started", F.col("p")[0].alias("p50_s"), F.col("p")[1].alias("p90_s"),
                      F.col("p")[2].alias("p99_s"))


def delivery_outcome_summary(queue_jobs: DataFrame) -> DataFrame:
    """Per finish day, outcome and error class: jobs and batches sent."""
    done = queue_jobs.where(F.col("finished_at").isNotNull() & F.col("outcome").isNotNull()) \
        .select("finished_at", "outcome", "batches_sent", "error")
    staged = with_error_class(done)
    cls = F.when((F.col("outcome") != "failed") | F.col("error").isNull(), F.lit(None).cast("string")) \
        .otherwise(F.col("error_class"))
    return (staged.select(F.to_date("finished_at").alias("day"), "outcome", cls.alias("error_class"),
                          "batches_sent")
            .groupBy("day", "outcome", "error_class")
            .agg(F.count(F.lit(1)).alias("n_jobs"),
                 F.coalesce(F.sum("batches_sent"), F.lit(0)).cast("bigint").alias("batches_sent")))
