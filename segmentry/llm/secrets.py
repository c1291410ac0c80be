"""Secrets in documents, judged by who else has them.

Patterns find the candidates of each text. Then the whole corpus is asked how
many owners (``source``) and documents hold the same value: an example key from
a manual is copied everywhere, a real credential stays with its owner. Long
mixed strings without a telling name beside them count as secrets only if they
are specific to an owner. All steps are built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, the group that holds the secret itself, its least length.
# The first three are reported always, in this order where they start together.
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12)
ACCESS = (r"AKIA[A-Z0-9]{14,}", 0, 18)
HEX = (r"[0-9a-f]{16,}", 0, 16)
OPAQUE = (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}", 0, 24)
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "opaque": OPAQUE}
BASE = ("assign", "access", "hex")
SPAN = "struct<start: int, rank: int, kind: string, end: int, value: bigint>"
#: Values that more owners or more documents than this share are copied examples.
MOST_OWNERS = 2
MOST_DOCUMENTS = 20
#: Matches whose places are summed up together.
CHUNK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, kind: str) -> Column:
    """All leftmost, non-overlapping matches of a kind whose secret is long enough.

    What lies between the matches gives their places, in code points.
    """
    pattern, group, least = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    inner = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), inner.alias("inner"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), F.xxhash64(part["inner"]).alias("value"))
        fits = F.length(part["inner"]) >= least
        if kind == "opaque":
            fits = fits & part["inner"].rlike("[0-9]") & part["inner"].rlike("[a-z]") & part["inner"].rlike("[A-Z]")
        return F.struct(end.alias("at"), F.when(fits, F.array_append(state["out"], span)).otherwise(state["out"]).alias("out"))

    def places(chunk: Column, at: Column) -> Column:
        return F.aggregate(chunk, F.struct(at.alias("at"), F.array().cast(f"array<{SPAN}>").alias("out")), step, lambda state: state["out"])

    def length(chunk: Column) -> Column:
        return F.aggregate(chunk, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.coalesce(F.length(p["whole"]), F.lit(0)))

    def in_chunks(parts: Column) -> Column:
        """Each chunk starts where those before it end: a list that grows match by match is copied each time."""
        chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(CHUNK)), lambda i: F.slice(parts, i, CHUNK))
        return _with(chunks, lambda chunks: F.flatten(F.zip_with(chunks, _with(
            F.transform(chunks, length), lambda sizes: F.aggregate(
                sizes, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out")),
                lambda s, n: F.struct((s["at"] + n).alias("at"), F.array_append(s["out"], s["at"]).alias("out")), lambda s: s["out"])), places)))

    found = _with(parts, in_chunks)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, folder: str, most_owners: int = MOST_OWNERS,
                 most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """One row per document: counts by kind, all spans, and how its secrets are shared.

    ``spans`` lists kind:start:end (code points, end exclusive) by start,
    ``base_sha256`` is the digest of that list without ``opaque`` spans.
    ``n_live`` counts secrets that at most ``most_owners`` sources and ``most_documents``
    documents hold, ``n_copied`` the rest. A null text counts as empty, a null source as an owner
    of its own; rows alike in id, source and text are one document to the counts
    but each has its row. The new ``folder`` takes the spans of the texts.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = documents.select("doc_id", "source", text.alias("text")).select(
        "doc_id", F.xxhash64("doc_id", "source", "text").alias("row"), F.coalesce("source", F.lit("")).alias("owner"),
        *(_spans(F.col("text"), kind).alias(kind) for kind in KINDS))
    scanned.write.parquet(folder)
    found = documents.sparkSession.read.parquet(folder).withColumn("base", F.concat(*BASE))
    apart = F.filter("opaque", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    spans = found.select("row", "owner", F.explode(F.concat("base", apart)).alias("span")).distinct()
    # a value that stands in one text several times counts once for it
    texts = spans.select(F.col("span.value").alias("value"), "owner", "row").distinct()
    by_owner = texts.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("documents"))
    owners = by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("documents").alias("documents"))
    judged = spans.withColumn("value", F.col("span.value")).join(owners, "value")
    live = (F.col("owners") <= most_owners) & (F.col("documents") <= most_documents)
    shown = judged.groupBy("row").agg(
        F.count_if(live).alias("n_live"), F.count_if(~live & (F.col("span.kind") != "opaque")).alias("n_copied"),
        F.collect_list(F.when(live & (F.col("span.kind") == "opaque"), F.col("span"))).alias("more"))
    none = F.array().cast(f"array<{SPAN}>")
    return found.join(shown, "row", "left").select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", F.coalesce("more", none))).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))
