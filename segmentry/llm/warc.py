"""Web pages as WARC archives, and one ordered index over all archives.

Every task writes its records by URL key and time, so each archive is a sorted
run of captures. Reading an archive gives its run; the runs are dealt out by key
ranges, and a loser tree merges those of one range. The ranges in order are the
capture histories of all URLs.

Pages with equal payloads are stored once: the one with the largest id is the
response, the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import io
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.text import slices

RECORDS_PER_FILE = 4_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, archive string, place long")
_INDEX = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                    for name, kind in (f.split() for f in INDEX.split(", "))])


def url_key(url: Column) -> Column:
    """The sort key of a URL: host parts from the top level down, then the path; "" for null."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\.)?|#.*$|[\r\n]", "")
    host = F.regexp_extract(rest, "^[^/?]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substr(rest, F.length(host) + 1))


def _record(page: int | None, url: str, html: bytes, digest: str, response: int | None, revisit: bool, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if revisit else http + html
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{response}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to the new ``folder``.

    ``date`` is the time of capture, which the table lacks. Payloads under
    ``least_bytes`` are always stored whole. Null html is an empty payload, a null
    url an empty one. Rows that repeat the response's id are responses too; a row
    without id refers to one that has an id, if there is any.
    """
    # a header is one line; the index key is made of the address as it is written
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    shared = pages.groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisit = F.col("response").isNotNull() & ~F.col("response").eqNullSafe(F.col("page_id")) & (F.octet_length("html") >= least_bytes)
    dealt = (pages.join(shared.drop("n"), "digest", "left").withColumn("revisit", revisit)
             .withColumn("key", url_key(F.col("url"))).sortWithinPartitions("key", "page_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            records = [_record(r["page_id"], r["url"], r["html"].encode(), r["digest"], r["response"],
                               r["revisit"], date) for r in batch.to_pylist()]
            # the text writer ends each record with the line feed that is left out here
            yield pa.RecordBatch.from_arrays([pa.array([r[:-1].decode() for r in records], pa.string())], names=["value"])

    (dealt.select("page_id", "url", "html", "digest", "response", "revisit").mapInArrow(run, "value string")
     .write.option("compression", "gzip").option("lineSep", "\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, headers and block of each record of an archive."""
    while line := stream.readline():
        place = stream.tell() - len(line)
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record at {place}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.removeprefix(" ").rstrip("\r\n")
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at {place} is cut off")
        yield place, headers, block


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives, in each archive's order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows = []
                for place, head, block in records(io.BufferedReader(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())))):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    number = [None if x in ("", "None") else int(x)
                              for x in (head["warc-record-id"][10:-1], head.get("warc-refers-to", "")[10:-1])]
                    digest = head["warc-payload-digest"].removeprefix("sha1:")
                    if head["warc-type"] == "response" and (len(payload), base64.b32encode(sha1(payload).digest()).decode()) != (size, digest):
                        raise ValueError(f"the payload at {place} of {path} is not the one that was written")
                    rows.append((head["warc-target-uri"], head["warc-date"], number[0], size,
                                 digest, head["warc-type"], number[1],
                                 path.rpartition("/")[2], place))
                    if len(rows) == 1_000:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), _INDEX.types)), schema=_INDEX)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), _INDEX.types)), schema=_INDEX)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    return files.mapInArrow(run, INDEX).withColumn("url_key", url_key(F.col("url_key")))


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path to the root."""
    done = (1,)
    pull = lambda k: (0, item) if (item := next(runs[k], None)) is not None else done
    width = 1 << max(0, len(runs) - 1).bit_length()
    heads = [pull(k) if k < len(runs) else done for k in range(width)]
    winners = [0] * width + list(range(width))
    losers = [0] * width
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if heads[b] < heads[a] else (a, b)
    best = winners[1] if width > 1 else 0
    while heads[best] is not done:
        yield heads[best][1]
        heads[best] = pull(best)
        node = (best + width) >> 1
        while node:
            other = losers[node]
            if heads[other] < heads[best]:
                losers[node], best = best, other
            node >>= 1


def merge_index(captures: DataFrame) -> DataFrame:
    """All captures by URL key, time and page id; the partitions follow each other.

    Key ranges are cut by all three columns, so one busy URL or host may lie in
    several of them.
    """
    order = ["url_key", "captured_at", "page_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = list(batches)
        if not got:
            return
        table = pa.Table.from_batches(got).combine_chunks()
        archives = table.column("archive").to_pylist()
        keys = list(zip(table.column("url_key").to_pylist(), table.column("captured_at").to_pylist(),
                        [(x is not None, x or 0) for x in table.column("page_id").to_pylist()], range(len(table)), strict=True))
        cuts = [0, *(i for i in range(1, len(archives)) if archives[i] != archives[i - 1]), len(archives)]
        runs = [iter(keys[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield from table.take(pa.array([k[-1] for k in merged(runs)], pa.int64())).to_batches(max_chunksize=10_000)

    return captures.repartitionByRange(*order).sortWithinPartitions("archive", "place").mapInArrow(run, captures.schema)
