"""Event planning: connections, audiences, file jobs, backfills, commands.

From decoded events (see :mod:`segmentry.sources.events`) this module
derives what the worker must do:

* attach each connection event to its connection (unknown ones are skipped);
* decode quick settings, defaulting history to off;
* choose the destination audience per settings key;
* plan one delivery job per announced file, and one per historical dataset
  file when a connection is created with history on;
* build the ledger command of each planned event with its files pending.

Dimension tables (connections, profiles, settings, audiences) join by key;
the optimizer's runtime statistics decide whether a side is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions import json as J

INVALID_QUICK_SETTINGS = "invalid_quick_settings"


# ---------------------------------------------------------------- quick settings


def with_quick_settings(df: DataFrame, text_col: str, prefix: str = "") -> DataFrame:
    """``df`` plus audience_id, audience_name, historical_data_enabled, error.

    Decoded from the JSON text in ``text_col``. Null text: no settings,
    history off. Otherwise the text must be a JSON object whose
    ``audience_id`` / ``audience_name`` are strings and
    ``historical_data_enabled`` a boolean when present and not null; other
    keys are ignored. Anything else is ``invalid_quick_settings``. Output
    names carry ``prefix``.
    """
    parsed = J.with_parsed(df, text_col, "_qs_v")
    v = F.col("_qs_v")

    def typed_or_absent(path: str, want: str) -> Column:
        k = J.kind(v, path)
        return k.isNull() | (k == F.lit("VOID")) | (k == F.lit(want))

    valid = (J.is_object(v)
             & typed_or_absent("$.audience_id", "STRING")
             & typed_or_absent("$.audience_name", "STRING")
             & typed_or_absent("$.historical_data_enabled", "BOOLEAN"))
    staged = parsed.select("*", (F.col(text_col).isNotNull() & ~F.coalesce(valid, F.lit(False))).alias("_qs_bad"))
    bad = F.col("_qs_bad")
    return staged.select(
        *[F.col(c) for c in df.columns],
        F.when(~bad, J.get_string(v, "$.audience_id")).alias(prefix + "audience_id"),
        F.when(~bad, J.get_string(v, "$.audience_name")).alias(prefix + "audience_name"),
        F.when(bad, F.lit(False))
         .otherwise(F.coalesce(J.get_boolean(v, "$.historical_data_enabled"), F.lit(False)))
         .alias(prefix + ("history" if prefix else "historical_data_enabled")),
        F.when(bad, F.lit(INVALID_QUICK_SETTINGS)).alias(prefix + "error"),
    )


def decode_quick_settings(df: DataFrame, text_col: str = "quick_settings",
                          keep: tuple[str, ...] = ("connection_id",)) -> DataFrame:
    """``keep`` columns plus the four decoded quick-settings columns."""
    return with_quick_settings(df.select(*keep, text_col), text_col).drop(text_col)


# ---------------------------------------------------------------- connections


def attach_connections(events: DataFrame, connections: DataFrame) -> DataFrame:
    """Snapshot and connection events with their connection's fields.

    ``matched`` tells whether the connection exists (ids compare as lower-case
    text); unmatched events keep null profile, dataset and settings.
    """
    conn = connections.select(
        F.lower("connection_id").alias("_cid"), F.col("profile_id").alias("_profile"),
        F.col("dataset_id").alias("_dataset"), F.col("quick_settings").alias("_qs"))
    ev = events.where(F.col("kind").isin("snapshot", "connection"))
    joined = ev.join(conn, F.lower(ev["connection_id"]) == conn["_cid"], "left")
    matched = joined["_cid"].isNotNull()
    return joined.select(
        "revision", "kind", "connection_id", matched.alias("matched"),
        F.col("_profile").alias("profile_id"), F.col("_dataset").alias("dataset_id"),
        F.col("_qs").alias("quick_settings"))


def settings_key(profile: Column, kind: Column, subscription_id: Column, connection_id: Column) -> Column:
    """``profile_<p>:subscription_<s>`` or ``profile_<p>:connection_<c>``."""
    return F.when(kind == "subscription",
                  F.concat(F.lit("profile_"), profile, F.lit(":subscription_"), subscription_id)) \
        .otherwise(F.concat(F.lit("profile_"), profile, F.lit(":connection_"), connection_id))


def planned_events(events: DataFrame, connections: DataFrame) -> DataFrame:
    """Subscription events, and connection-kind events whose connection exists.

    Adds profile_id (event's or connection's), dataset_id (connection's for
    connection kinds), settings_id and the decoded quick settings that apply
    (the event's for subscriptions, the connection's otherwise).
    """
    conn = connections.select(F.lower("connection_id").alias("_cid"), F.col("profile_id").alias("_c_profile"),
                              F.col("dataset_id").alias("_c_dataset"), F.col("quick_settings").alias("_c_qs"))
    ev = events.where(F.col("kind").isin("subscription", "snapshot", "connection"))
    # events without a connection get keys of their own, so that they do not meet in one task
    key = F.coalesce(F.lower("connection_id"), F.concat(F.lit("revision "), F.col("revision").cast("string")))
    joined = ev.withColumn("_key", key).join(conn, F.col("_key") == F.col("_cid"), "left")
    is_sub = F.col("kind") == "subscription"
    kept = joined.where(is_sub | F.col("_cid").isNotNull())
    profile = F.when(is_sub, F.col("profile_id")).otherwise(F.col("_c_profile"))
    staged = kept.select(
        "revision", "kind", "event_ts", "subscription_id", "connection_id", "snapshot_id",
        profile.alias("profile_id"),
        F.when(is_sub, F.col("dataset_id")).otherwise(F.col("_c_dataset")).alias("dataset_id"),
        F.when(is_sub, F.col("quick_settings")).otherwise(F.col("_c_qs")).alias("_qs_text"))
    keyed = staged.select(
        "revision", "kind", "event_ts", "profile_id", "subscription_id", "connection_id", "snapshot_id",
        "dataset_id",
        settings_key(F.col("profile_id"), F.col("kind"), F.col("subscription_id"),
                     F.col("connection_id")).alias("settings_id"), "_qs_text")
    return with_quick_settings(keyed, "_qs_text", prefix="qs_").drop("_qs_text")


# ---------------------------------------------------------------- audiences


def listed_audience_ids(ad_accounts: DataFrame) -> DataFrame:
    """Distinct audience ids listed under any ad account."""
    return (ad_accounts.select(F.explode("audiences").alias("a"))
            .select(F.col("a.id").alias("audience_id")).where(F.col("audience_id").isNotNull())
            .distinct())


def resolve_audiences(planned: DataFrame, profiles: DataFrame, settings: DataFrame,
                      ad_accounts: DataFrame) -> DataFrame:
    """One audience decision per settings key; the key's first event decides.

    Rules, first match wins: invalid quick settings; unknown profile; stored
    settings; the profile's audience; the quick-settings audience; else a new
    audience to create, named by the quick settings or by default. A chosen
    audience that no ad account lists is ``unknown_audience``.
    """
    first = (planned.groupBy("settings_id")
             .agg(F.min_by(F.struct("revision", "kind", "profile_id", "subscription_id", "connection_id",
                                    "qs_audience_id", "qs_audience_name", "qs_error"),
                           F.col("revision")).alias("e"))
             .select("settings_id", "e.*"))
    prof = profiles.select(F.col("id").alias("_pid"), F.col("audience_id").alias("_p_audience"))
    stored = settings.select(F.col("id").alias("_sid"), F.col("audience_id").alias("_s_audience"))
    known = listed_audience_ids(ad_accounts).select(F.col("audience_id").alias("_known"))
    j = (first.join(prof, first["profile_id"] == prof["_pid"], "left")
         .join(stored, first["settings_id"] == stored["_sid"], "left"))
    default_name = F.when(F.col("kind") == "subscription",
                          F.concat(F.lit("Subscription "), F.col("subscription_id"), F.lit(" Audience"))) \
        .otherwise(F.concat(F.lit("Connection "), F.col("connection_id"), F.lit(" Audience")))
    error = (F.when(F.col("qs_error").isNotNull(), F.lit(INVALID_QUICK_SETTINGS))
             .when(F.col("_pid").isNull(), F.lit("missing_profile")))
    source = (F.when(error.isNotNull(), F.lit(None).cast("string"))
              .when(F.col("_sid").isNotNull(), F.lit("stored"))
              .when(F.col("_p_audience").isNotNull(), F.lit("profile"))
              .when(F.col("qs_audience_id").isNotNull(), F.lit("quick_settings"))
              .otherwise(F.lit("create")))
    audience = (F.when(source == "stored", F.col("_s_audience"))
                .when(source == "profile", F.col("_p_audience"))
                .when(source == "quick_settings", F.col("qs_audience_id")))
    decided = j.select(
        "settings_id", F.col("revision").alias("first_revision"), "profile_id",
        source.alias("source"), audience.alias("audience_id"),
        F.when(source == "create", F.coalesce(F.col("qs_audience_name"), default_name)).alias("audience_name"),
        error.alias("_error"))
    checked = decided.join(known, decided["audience_id"] == known["_known"], "left")
    status = (F.when(F.col("_error").isNotNull(), F.col("_error"))
              .when(F.col("audience_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_audience"))
              .otherwise(F.lit("ok")))
    return checked.select("settings_id", "first_revision", "profile_id", "source", "audience_id",
                          "audience_name", status.alias("status"))


# ---------------------------------------------------------------- jobs


def revision_listings(listings: DataFrame) -> DataFrame:
    """Revision file listings, exact repeated rows once."""
    return (listings.where(F.col("listing_kind") == "revision")
            .select("revision", "file", "size_bytes", "listed_at").distinct())


def dataset_listings(listings: DataFrame) -> DataFrame:
    return (listings.where(F.col("listing_kind") == "dataset")
            .select("dataset_id", "snapshot_id", "file", "size_bytes", "listed_at"))


def _number_occurrences(jobs: DataFrame) -> DataFrame:
    w = Window.partitionBy("revision", "file").orderBy(
        F.col("snapshot_id").asc_nulls_first(), F.col("_size").asc_nulls_first(), F.col("_listed").asc_nulls_first())
    return jobs.withColumn("occurrence", F.row_number().over(w).cast("int")).drop("_size", "_listed")


def plan_file_jobs(planned: DataFrame, listings: DataFrame) -> DataFrame:
    """One job per file listed for each subscription or snapshot event.

    Subscription: one per distinct listing row of the revision (a name listed
    twice with different sizes is two jobs), no snapshot id. Snapshot: one per
    distinct file of the snapshot's dataset listings, with its snapshot id.
    """
    subs = planned.where(F.col("kind") == "subscription").select("revision", "kind")
    sub_jobs = subs.join(revision_listings(listings), "revision").select(
        "revision", "kind", "file", F.lit(None).cast("bigint").alias("snapshot_id"),
        F.col("size_bytes").alias("_size"), F.col("listed_at").alias("_listed"))
    snaps = planned.where(F.col("kind") == "snapshot").select("revision", "kind", "snapshot_id")
    snap_files = dataset_listings(listings).select("snapshot_id", "file").distinct()
    snap_jobs = snaps.join(snap_files, "snapshot_id").select(
        "revision", "kind", "file", "snapshot_id",
        F.lit(None).cast("bigint").alias("_size"), F.lit(None).cast("timestamp").alias("_listed"))
    return _number_occurrences(sub_jobs.unionByName(snap_jobs))


def backfill_events(planned: DataFrame) -> DataFrame:
    """Connection-created events with valid quick settings and history on."""
    return planned.where((F.col("kind") == "connection") & F.col("qs_error").isNull()
                         & (F.col("qs_history") == F.lit(True)))


def plan_backfill(planned: DataFrame, listings: DataFrame) -> DataFrame:
    """One job per (event, distinct dataset file) listed before the event.

    Equi-join on the dataset id, then the strict time bound; a file dated
    exactly at the event is not included.
    """
    ev = backfill_events(planned).select("revision", "connection_id", "dataset_id", "event_ts")
    files = dataset_listings(listings).select("dataset_id", "snapshot_id", "file", "listed_at")
    joined = ev.join(files, "dataset_id").where(F.col("listed_at") < F.col("event_ts"))
    return joined.select("revision", "connection_id", "dataset_id", "snapshot_id", "file").distinct()


def plan_jobs(planned: DataFrame, listings: DataFrame) -> DataFrame:
    """All delivery jobs: (revision, kind, file, snapshot_id, occurrence)."""
    backfill = plan_backfill(planned, listings).select(
        "revision", F.lit("connection").alias("kind"), "file", "snapshot_id",
        F.lit(1).cast("int").alias("occurrence"))
    return plan_file_jobs(planned, listings).unionByName(backfill)


def command_manifest(planned: DataFrame, jobs: DataFrame) -> DataFrame:
    """One ledger command per planned event, its files all ``pending``.

    Events: subscriptions, snapshot events with a known connection, and
    connection events with history on (even with no files). Repeated names
    collapse in the map but count in ``n_jobs``.
    """
    ev = planned.where(F.col("kind").isin("subscription", "snapshot")
                       | ((F.col("kind") == "connection") & F.col("qs_error").isNull()
                          & (F.col("qs_history") == F.lit(True))))
    per_event = jobs.groupBy("revision").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.array_sort(F.collect_set("file")).alias("_files"))
    joined = ev.select("revision", "settings_id").join(per_event, "revision", "left")
    files = F.coalesce(F.col("_files"), F.array().cast("array<string>"))
    return joined.select(
        F.col("revision").alias("event_revision"), "settings_id",
        F.map_from_arrays(files, F.transform(files, lambda _: F.lit("pending"))).alias("files"),
        F.coalesce(F.col("n_jobs"), F.lit(0)).cast("bigint").alias("n_jobs"))


def skipped_connection_events(events: DataFrame, connections: DataFrame) -> DataFrame:
    """Connection-kind events whose connection is unknown (skipped, not failed)."""
    return attach_connections(events, connections).where(~F.col("matched"))


DESCRIPTION_LIMIT = 100


def audience_creation_plan(resolved: DataFrame, profiles: DataFrame) -> DataFrame:
    """Audiences to create: one request per settings key whose source is ``create``.

    Each request names the ad account (``act_`` prefix, as the destination
    expects), the audience name and a description. Created audiences carry no
    description, which the destination receives as the empty string (any
    description is cut to 100 characters). The key's first event asks.
    """
    todo = resolved.where((F.col("status") == "ok") & (F.col("source") == "create"))
    prof = profiles.select(F.col("id").alias("_pid"), "ad_account_id")
    j = todo.join(prof, todo["profile_id"] == prof["_pid"], "left")
    account = F.concat(F.lit("act_"), F.regexp_replace("ad_account_id", r"^act_", ""))
    description = F.substring(F.lit(""), 1, DESCRIPTION_LIMIT)
    return j.select("settings_id", "first_revision", "profile_id", account.alias("ad_account"),
                    F.col("audience_name").alias("name"), description.alias("description"))
