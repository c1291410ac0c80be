"""WARC archives: exact round trip, revisits, and the order of the merged index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest

from segmentry.llm.warc import merge_index, merged, read_captures, write_archives
from segmentry.session import new_run_dir


def test_loser_tree_merges_runs():
    draw = random.Random(4)
    for k in range(9):
        runs = [sorted(draw.choices(range(20), k=draw.randrange(7))) for _ in range(k)]
        assert list(merged([iter([(x,) for x in run]) for run in runs] or [iter([])])) == [(x,) for x in sorted(sum(runs, []))]


def test_archives_give_every_page_back(spark):
    odd = ["", None, "<p>é😀\r\n\r\nWARC/1.1\r\n\r\n</p>", "same", "same", "same", "x\n" * 90_000, "\r\n", "same"]
    rows = [(i, f"https://www.a{i % 3}.example.com/{i}?q#f", h, "clash") for i, h in enumerate(odd)]
    rows += [(5, None, "same", ""), (None, "no url\r\nX: y", "same", ""), (None, "", "alone", "")]
    rows += [(20 + i, u, f"own {i}", "") for i, u in enumerate(["  http://spaces.example.com/x ", "\u2028http://b.example.com/", "http://a.example.com/\x0b ", " "])]
    folder = new_run_dir(spark, "warc")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(4), folder)
    got = merge_index(read_captures(spark, folder)).collect()
    top = {}
    for i, _, html, _ in rows:
        top[html or ""] = max(top.get(html or "", -1), -1 if i is None else i)
    expected = []
    for i, _, html, _ in rows:
        raw = (html or "").encode()
        last = top[html or ""]
        again = last >= 0 and last != i
        expected.append((i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "revisit" if again else "response",
                         last if again else None))
    assert sorted(map(str, expected)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in got)
    keys = [(r.url_key, r.page_id if r.page_id is not None else -1) for r in got]
    assert keys == sorted(keys) and "com,example,a0)/0?q" in {k for k, _ in keys}


def test_empty_table(spark):
    folder = new_run_dir(spark, "warc")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert merge_index(read_captures(spark, folder)).count() == 0


def test_altered_payload_is_an_error(spark, tmp_path):
    page = spark.createDataFrame([(1, "http://a.example.com/", "<p>original</p>")], "page_id long, url string, html string")
    write_archives(page, str(tmp_path / "good"))
    archive = next((tmp_path / "good").glob("*.gz"))
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "a.gz").write_bytes(gzip.compress(gzip.decompress(archive.read_bytes()).replace(b"original", b"replaced")))
    with pytest.raises(Exception, match="not the one that was written"):
        read_captures(spark, str(tmp_path / "bad")).collect()
