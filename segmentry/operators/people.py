"""Who an audience reaches: the people behind its uploads, and what audiences share.

A member's keys are its email and its device id. Members of one audience that share
a key are one person, also through a chain of others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.plans import members as M
from segmentry.runs import Run


def uploads(queue_jobs: DataFrame, context: DataFrame) -> DataFrame:
    """The files that were delivered: revision, file, snapshot_id, kind, audience_id.

    ``context`` is :func:`segmentry.operators.ledger.job_context` of ``queue_jobs``.
    """
    delivered = queue_jobs.where(F.col("outcome") == "delivered").select("id")
    return (context.where(F.col("failure_reason").isNull()).join(delivered, "id", "left_semi")
            .select("revision", "file", "snapshot_id", "kind", "audience_id").distinct())


def uploaded_keys(files: DataFrame, delivery_lines: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """How many members of each audience carry the same keys: audience_id, email, maid, n.

    A member counts once for each upload of its file. An empty key counts as none.
    """
    is_subscription = F.col("kind") == "PerformDelivery"
    keys = [F.nullif(F.col(c), F.lit("")).alias(c) for c in ("email", "maid")]

    def of(wanted: DataFrame, table: DataFrame, name: str, members) -> DataFrame:
        times = wanted.groupBy(name, "file", "audience_id").agg(F.count(F.lit(1)).alias("times"))
        rows = members(table.join(times.select(name, "file").distinct(), [name, "file"], "left_semi"))
        # alike members of a file are counted first, so that less is joined
        counted = rows.select(name, "file", *keys).groupBy(name, "file", "email", "maid").agg(F.count(F.lit(1)).alias("members"))
        return counted.join(times, [name, "file"]).select("audience_id", "email", "maid", (F.col("members") * F.col("times")).alias("n"))

    found = of(files.where(is_subscription), delivery_lines, "revision", M.subscription_members).unionByName(
        of(files.where(~is_subscription), snapshot_rows, "snapshot_id", M.snapshot_members))
    return found.groupBy("audience_id", "email", "maid").agg(F.sum("n").alias("n"))


def _key(kind: str) -> Column:
    """A key as one text that also tells its audience and kind."""
    return F.concat(F.length("audience_id").cast("string"), F.lit(":"), F.col("audience_id"), F.lit(kind[0]), F.col(kind))


def _persons(run: Run, links: DataFrame) -> DataFrame:
    """(key, person): the least key that each key is linked to, for ``links`` (a, b).

    In each round a key takes the least label beside it and then that label's own, so
    that long chains shrink by half.
    """
    both = run.table("links", lambda: links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = run.table("round-0", lambda: both.groupBy(F.col("a").alias("key")).agg(F.least("a", F.min("b")).alias("person"))
                       .withColumn("changed", F.lit(True)))
    number = 0
    while not labels.where("changed").isEmpty():
        number += 1
        beside = both.join(labels.select(F.col("key").alias("b"), "person"), "b").groupBy(F.col("a").alias("key")).agg(F.min("person").alias("beside"))
        over = labels.select(F.col("key").alias("person"), F.col("person").alias("over"))
        least = F.least("person", "beside", "over")
        following = labels.select("key", "person").join(beside, "key").join(over, "person")
        labels = run.table(f"round-{number}", lambda: following.select("key", least.alias("person"), (least < F.col("person")).alias("changed")))
    return labels.select("key", "person")


def audience_people(run: Run, keys: DataFrame) -> DataFrame:
    """Per audience: n_members, n_unkeyed (without a key, so nobody), n_people and the most keys of one person."""
    keys = run.table("keys", lambda: keys)
    sizes = keys.groupBy("audience_id").agg(
        F.sum("n").alias("n_members"), F.sum(F.when(F.coalesce("email", "maid").isNull(), F.col("n")).otherwise(0)).alias("n_unkeyed"))
    linked = _persons(run, keys.where("email is not null and maid is not null").select(_key("email").alias("a"), _key("maid").alias("b")))
    every = keys.select("audience_id", F.explode(F.array(_key("email"), _key("maid"))).alias("key")).where("key is not null").distinct()
    persons = (every.join(linked, "key", "left").groupBy("audience_id", F.coalesce("person", "key").alias("person"))
               .agg(F.count(F.lit(1)).alias("keys")))
    counts = persons.groupBy("audience_id").agg(F.count(F.lit(1)).alias("n_people"), F.max("keys").alias("max_keys"))
    return sizes.join(counts, "audience_id", "left").na.fill(0, ["n_people", "max_keys"])


def audience_overlap(keys: DataFrame) -> DataFrame:
    """Per pair of audiences with a key in common: how many emails and device ids they share.

    Values that lie in the same set of audiences are counted first, and only such sets are taken apart into pairs.
    """
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in ("email", "maid")])
    values = keys.select("audience_id", F.explode(kinds).alias("k")).select("audience_id", "k.*").where("value is not null").distinct()
    sets = (values.groupBy("kind", "value").agg(F.sort_array(F.collect_set("audience_id")).alias("audiences"))
            .where(F.size("audiences") > 1).groupBy("kind", "audiences").agg(F.count(F.lit(1)).alias("n")))
    firsts = sets.select("kind", "n", "audiences", F.posexplode("audiences").alias("at", "audience_a"))
    pairs = firsts.select("kind", "n", "audience_a", F.explode(F.slice("audiences", F.col("at") + 2, F.size("audiences"))).alias("audience_b"))
    return pairs.groupBy("audience_a", "audience_b").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(f"shared_{kind}s") for kind in ("email", "maid")])
