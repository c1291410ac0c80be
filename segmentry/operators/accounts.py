"""Profiles, ad accounts and audiences: listings, eligibility and audits.

Stored profiles tie a company's user to an ad account and, optionally, an
audience. The platform's profile directory and the per-user ad-account
listing are inputs; the rules here decide what the settings page shows and
what blocks creating or enabling a profile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Token scopes a profile needs to manage audiences, in sorted order.
REQUIRED_SCOPES = ["ads_management", "business_management"]
ACCOUNT_PREFIX = "act_"
TOS_KEY = "custom_audience_tos"


def strip_account_prefix(col: Column) -> Column:
    """Remove one leading ``act_``."""
    return F.regexp_replace(col, r"^act_", "")


def _restrict(df: DataFrame, col: str, values) -> DataFrame:
    """Keep rows whose ``col`` is in ``values`` (a list, or a one-column frame)."""
    if isinstance(values, DataFrame):
        other = values.select(values.columns[0]).withColumnRenamed(values.columns[0], "_v")
        return df.join(other, df[col] == other["_v"], "left_semi")
    if not values:
        return df
    return df.where(F.col(col).isin(list(values)))


def filter_profiles(profiles: DataFrame, company_ids: Sequence[int] | DataFrame = (),
                    ids: Sequence[str] | DataFrame = ()) -> DataFrame:
    """Profiles by company and id lists; an empty list means no restriction.

    ``error`` is ``inconsistent_audience`` when exactly one of the audience id
    and name is set.
    """
    kept = _restrict(_restrict(profiles, "company_id", company_ids), "id", ids)
    one_set = F.col("audience_id").isNull() != F.col("audience_name").isNull()
    return kept.select("id", "company_id", "user_id", "ad_account_id", "audience_id", "audience_name",
                       "business_id", F.when(one_set, F.lit("inconsistent_audience")).alias("error"))


def eligible(business_id: Column, tos: Column) -> Column:
    """Custom audiences allowed: has a business and accepted the terms (== 1)."""
    accepted = F.coalesce(F.try_element_at(tos, F.lit(TOS_KEY)) == 1, F.lit(False))
    return business_id.isNotNull() & accepted


def account_eligibility(ad_accounts: DataFrame, deny: Sequence[str] | DataFrame = ()) -> DataFrame:
    """Distinct (user, account) pairs minus deny-listed accounts, with eligibility."""
    rows = ad_accounts.select("user_id", "account_id", "name", "business_id",
                              eligible(F.col("business_id"), F.col("user_tos_accepted")).alias("eligible"))
    if isinstance(deny, DataFrame):
        d = deny.select(F.col(deny.columns[0]).alias("_deny"))
        rows = rows.join(d, rows["account_id"] == d["_deny"], "left_anti")
    elif deny:
        rows = rows.where(~F.col("account_id").isin(list(deny)))
    one = rows.groupBy("user_id", "account_id").agg(
        F.min(F.struct("name", "business_id", "eligible")).alias("a"))
    return one.select("user_id", "account_id", F.concat(F.lit(ACCOUNT_PREFIX), F.col("account_id")).alias("ad_account"),
                      "a.name", "a.business_id", "a.eligible")


def rank_accounts(ad_accounts: DataFrame) -> DataFrame:
    """Per user: eligible accounts first, then name in root collation, then id."""
    acc = account_eligibility(ad_accounts)
    w = Window.partitionBy("user_id").orderBy(
        F.col("eligible").desc(), F.collate(F.col("name"), "UNICODE"), F.col("account_id"))
    return acc.select("user_id", "account_id", "eligible", F.row_number().over(w).cast("int").alias("rank"))


def _listing_join(directory: DataFrame, profiles: DataFrame) -> DataFrame:
    d = directory.select(F.col("id").alias("_did"), F.col("company_id").alias("_dcompany"),
                         "name", "description", "status")
    return d.join(profiles, (d["_did"] == profiles["id"]) & (d["_dcompany"] == profiles["company_id"]))


def profile_listing(directory: DataFrame, profiles: DataFrame, enabled_only: bool = False) -> DataFrame:
    """Directory entries that have a stored profile, with the stored fields."""
    j = _listing_join(directory, profiles)
    if enabled_only:
        j = j.where(F.col("status") == "enabled")
    return j.select("id", "company_id", "name", "description", "status", "ad_account_id", "audience_id",
                    "audience_name", "token_valid", "created_at", "updated_at")


def disconnect_plan(directory: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per company: users whose valid tokens to revoke, and profiles to archive."""
    j = _listing_join(directory, profiles)
    revoke = j.where(F.col("token_valid") == F.lit(True)).select(
        "company_id", F.lit("revoke_user").alias("action"), F.col("user_id").alias("target"))
    archive = j.select("company_id", F.lit("archive_profile").alias("action"), F.col("id").alias("target"))
    return revoke.unionByName(archive).distinct()


def audience_catalog(ad_accounts: DataFrame) -> DataFrame:
    """One row per listed audience id, with its account and creation time."""
    aud = ad_accounts.select(F.explode("audiences").alias("a")).select(
        F.col("a.id").alias("audience_id"),
        strip_account_prefix(F.col("a.account_id")).alias("account_id"),
        F.col("a.name").alias("name"),
        F.nullif(F.col("a.description"), F.lit("")).alias("description"),
        F.timestamp_seconds(F.col("a.time_created")).alias("created_at"))
    one = (aud.where(F.col("audience_id").isNotNull()).groupBy("audience_id")
           .agg(F.min(F.struct("account_id", "name", "description", "created_at")).alias("a"))
           .select("audience_id", "a.*"))
    names = ad_accounts.groupBy(F.col("account_id").alias("_acc")).agg(F.min("name").alias("account_name"))
    j = one.join(names, one["account_id"] == names["_acc"], "left")
    return j.select("audience_id", "account_id", "account_name", "name", "description", "created_at")


def listed_audience_ids(ad_accounts: DataFrame) -> DataFrame:
    return (ad_accounts.select(F.explode("audiences.id").alias("audience_id"))
            .where(F.col("audience_id").isNotNull()).distinct())


def profile_audit(profiles: DataFrame, directory: DataFrame, ad_accounts: DataFrame) -> DataFrame:
    """First rule blocking create and enable, per profile id in either table."""
    ids = profiles.select("id").unionByName(directory.select("id")).distinct()
    visible = (ad_accounts.groupBy("user_id", "account_id")
               .agg(F.min("business_id").alias("_business"), F.lit(True).alias("_visible")))
    p = profiles.select(F.col("id").alias("_pid"), "user_id", "ad_account_id", "token_valid", "token_scopes")
    pv = p.join(visible, (p["user_id"] == visible["user_id"])
                & (strip_account_prefix(p["ad_account_id"]) == visible["account_id"]), "left") \
        .select("_pid", "token_valid", "token_scopes", "_business", "_visible")
    d = directory.select(F.col("id").alias("_did"), "status")
    j = ids.join(pv, ids["id"] == pv["_pid"], "left").join(d, ids["id"] == d["_did"], "left")
    stored = F.col("_pid").isNotNull()
    token_ok = F.coalesce(F.col("token_valid"), F.lit(False))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(s) for s in REQUIRED_SCOPES]),
                                          F.coalesce(F.col("token_scopes"), F.array().cast("array<string>"))))
    is_visible = F.coalesce(F.col("_visible"), F.lit(False))
    create = (F.when(~stored, F.lit("not_stored"))
              .when(~token_ok, F.lit("invalid_token"))
              .when(F.size(missing) > 0, F.lit("missing_scopes"))
              .when(~is_visible, F.lit("account_not_visible"))
              .when(F.col("_business").isNull(), F.lit("no_business")))
    enable = (F.when(F.col("_did").isNull(), F.lit("not_in_directory"))
              .when(F.col("status") != F.lit("disabled"), F.lit("not_disabled"))
              .when(~stored, F.lit("not_stored"))
              .when(~token_ok, F.lit("invalid_token"))
              .when(~is_visible, F.lit("account_not_visible")))
    staged = j.select("id", missing.alias("_missing"), create.alias("_create"), enable.alias("_enable"))
    modes = F.explode(F.array(
        F.struct(F.lit("create").alias("mode"), F.col("_create").alias("reason")),
        F.struct(F.lit("enable").alias("mode"), F.col("_enable").alias("reason"))))
    out = staged.select("id", "_missing", modes.alias("m"))
    return out.select("id", "m.mode", "m.reason",
                      F.when(F.col("m.reason") == "missing_scopes", F.col("_missing")).alias("missing_scopes"))


def settings_parts(settings_id: Column) -> tuple[Column, Column, Column]:
    """(profile_id, target_kind, target_id) of a ``profile_<p>:<kind>_<id>`` key."""
    profile = F.regexp_extract(settings_id, r"^profile_([^:]*):", 1)
    kind = F.regexp_extract(settings_id, r"^profile_[^:]*:([^_]*)_", 1)
    target = F.regexp_extract(settings_id, r"^profile_[^:]*:[^_]*_(.*)$", 1)
    return profile, kind, target


def orphan_settings(settings: DataFrame, ad_accounts: DataFrame) -> DataFrame:
    """Stored settings whose audience no ad account lists any more."""
    known = listed_audience_ids(ad_accounts)
    orphans = settings.join(known, "audience_id", "left_anti")
    profile, kind, target = settings_parts(F.col("id"))
    return orphans.select("id", "audience_id", profile.alias("profile_id"), kind.alias("target_kind"),
                          target.alias("target_id"))
