"""Member keys and payloads: golden cases, odd lines, and a brute-force check."""

from __future__ import annotations

import hashlib
import json
import random

import pandas as pd
import pytest

import brute
from pyspark.sql import functions as F
from segmentry.operators import identity as I
from segmentry.plans import members as M
from segmentry import queries as Q
from segmentry.sources import jsonl

E1 = "a" * 64
E2 = "b" * 64
M1 = "6e082e7e-b941-478e-a734-98cac31bf31f"
M2 = "7660b29d-1083-4263-adbc-550e8a2a1b11"


def H(x: str) -> str:
    return hashlib.sha256(x.encode()).hexdigest()


def lines_frame(spark, records, file="f.jsonl", revision=1):
    rows = []
    for i, rec in enumerate(records, start=1):
        line = rec if isinstance(rec, str) else json.dumps(rec)
        rows.append((revision, file, i, line))
    return spark.createDataFrame(rows, "revision bigint, file string, line_no bigint, line string")


def members_of(spark, records):
    df = M.subscription_members(lines_frame(spark, records))
    return [r.asDict() for r in df.orderBy("line_no").collect()]


def wrap(rec):
    return {"data": rec}


def test_hash_anchors(spark):
    got = members_of(spark, [wrap({"birthdate": "1980-03-10T00:00:00Z",
                                   "person_name": {"given_name": "Alice", "family_name": "Bowers"}})])[0]
    assert got["birth_month"] == "0b8efa5a3bf104413a725c6ff0459a6be12b1fd33314cbb138745baf39504ae5"
    assert got["first_name"] == "2bd806c97f0e00af1a1fc3328fa763a9269723c8db8fac4f93af71db186d6e90"
    assert got["birth_day"] == H("10") and got["birth_year"] == H("1980")
    assert got["first_initial"] == H("a") and got["last_name"] == H("bowers")


GOLDEN = [
    # Edge cases of the field rules: wrong types, empty and padded text, odd dates.
    ({"iso_3166_1_country": 12}, {}),
    ({"person_name": {"given_name": ""}}, {"first_name": H("")}),
    ({"person_name": {"given_name": " Al"}}, {"first_name": H(" al"), "first_initial": H(" ")}),
    ({"unique_id": {"type": 7, "value": M1}}, {"maid": M1}),
    ({"unique_id": {"type": None, "value": M1}}, {"maid": M1}),
    ({"unique_id": {"type": "ADID", "value": M1}}, {}),
    ({"birthdate": "1980-03-10", "birth_year": 1975}, {"birth_year": H("1975")}),
    ({"birthdate": "1980-03-10T23:30:00-05:00"},
     {"birth_day": H("11"), "birth_month": H("03"), "birth_year": H("1980")}),
    ({"birthdate": "1980-03-10t23:59:60z"}, {"birth_day": H("10"), "birth_month": H("03"), "birth_year": H("1980")}),
    ({"birthdate": "1980-03-10T23:59:60+02:00"}, {"birth_day": H("10"), "birth_month": H("03"), "birth_year": H("1980")}),
    ({"birthdate": "1980-03-10T10:15:60Z", "birth_year": 1980}, {"birth_year": H("1980")}),
    ({"birthdate": "1980-03-10T10:59:60Z"}, {}),
    ({"birthdate": "1980-12-31T24:00:00Z"}, {"birth_day": H("01"), "birth_month": H("01"), "birth_year": H("1981")}),
    ({"birthdate": "1980-02-30T00:00:00Z", "birth_year": "1999"}, {"birth_year": H("1999")}),
    ({"birth_year": "1999"}, {"birth_year": H("1999")}),
    ({"birth_year": 1999.0}, {"birth_year": H("1999")}),
    ({"birth_year": 1999.5}, {}),
    ({"birth_year": True}, {}),
    ({"person_name": {"given_name": "ΟΔΟΣ"}}, {"first_name": H("οδος"), "first_initial": H("ο")}),
]


@pytest.mark.parametrize("record,expected", GOLDEN)
def test_golden_member(spark, record, expected):
    got = members_of(spark, [wrap(record)])[0]
    for key in brute.KEYS:
        assert got[key] == expected.get(key), key


def test_dataset_layout_equals_legacy(spark):
    rec = {"birthdate": "1980-03-10T00:00:00Z", "iso_3166_1_country": "US",
           "person_name": {"given_name": "Alice", "family_name": "Bowers"},
           "unique_id": {"type": "adid", "value": M1}, "sha256_hashed_email": {"value": E1}}
    from segmentry.operators import identity as I
    from segmentry.sources import jsonl
    parsed = jsonl.scan_lines(lines_frame(spark, [rec]))
    legacy = members_of(spark, [wrap(rec)])[0]
    dataset = I.normalize_members(parsed, layout="dataset").collect()[0].asDict()
    for key in brute.KEYS:
        assert legacy[key] == dataset[key]


def test_odd_lines(spark):
    # Made-up damaged lines: blank, cut off, single-quoted, trailing junk.
    records = ["", "   ", '{"data": {"a":', "{'data': 1}", '{"data": {}} x', "NaN", '{"a":1},"eol"] junk',
               "42", "null", "[]", "{}", '{"data": {"hl7_gender": {"gender": "male"}}}\r',
               '{"data": {"hl7_gender": {"gender": "female"}, "hl7_gender": {"gender": "male"}}}']
    got = members_of(spark, records)
    assert [m["line_no"] for m in got] == [8, 9, 10, 11, 12, 13]
    assert all(all(m[k] is None for k in brute.KEYS) for m in got[:4])
    assert got[4]["gender"] == H("m")
    assert got[5]["gender"] == H("m")


def test_members_follow_the_field_rules(spark):
    """Every source absent, of a wrong type, or with each kind of value, in random mixes."""
    draw = random.Random(11)
    text = [None, 5, "", "Zoë", "q" * 70]
    typed = [{"type": t, "value": v} for t in ("sha256_email", "sha1_email", "adid", "idfa", "ttd_id", None, 3) for v in text]
    sources = {
        "unique_id": [*typed, {"value": "only"}, "text"], "hashed_email": typed,
        **{name: [{"value": v} for v in text] for name in ("sha256_hashed_email", "mobile_id_unique_identifier",
                                                            "android_advertising_id", "apple_idfa")},
        "hl7_gender": [{"gender": g} for g in ("male", "female", "Female", "", 1)], "iso_3166_1_country": text,
        "person_name": [{"given_name": a, "family_name": b} for a in text for b in text] + [{"full_name": "Zoë Q"}],
        "birth_year": [2001, "2001", 2001.5, None], "birthdate": ["2001-07-09T10:00:00Z", "2001-07-09", 7]}
    records = [{name: draw.choice(values) for name, values in sources.items() if draw.random() < 0.4} for _ in range(600)]
    for record, got in zip(records, members_of(spark, [wrap(r) for r in records]), strict=True):
        expected = brute.member(wrap(record))
        assert {k: got[k] for k in brute.KEYS} == {k: expected[k] for k in brute.KEYS}, record


def test_only_null_members_give_empty_schema(spark):
    p = M.subscription_payloads(lines_frame(spark, ["42", "{}"])).collect()[0]
    assert p.schema == [] and p.data == [[], []] and p.n_members == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_members_match_brute_force(spark, data_root, scale):
    tables = data_root / scale
    pdf = pd.read_parquet(tables / "delivery_lines.parquet")
    expected = brute.members_of_lines(pdf[["revision", "file", "line_no", "line"]].itertuples(index=False))
    got = {(r.revision, r.file, r.line_no): r.asDict() for r in Q.normalize_members(spark, str(tables)).collect()}
    assert len(got) == len(expected)
    for m in expected:
        g = got[(m["revision"], m["file"], m["line_no"])]
        for k in brute.KEYS:
            assert g[k] == m[k], (m["revision"], m["file"], m["line_no"], k)


def test_rank_accounts_root_collation(spark):
    from segmentry.operators.accounts import rank_accounts
    # Made-up account listing for one user.
    rows = [("u", str(i), name, "b" if i != 4 else None, {"custom_audience_tos": 1}, [])
            for i, name in enumerate(["banana", "Apple", "éclair", "Zeta", "apple", "apple"])]
    df = spark.createDataFrame(rows, "user_id string, account_id string, name string, business_id string, "
                                     "user_tos_accepted map<string,int>, audiences array<struct<id:string,"
                                     "account_id:string,name:string,description:string,time_created:bigint>>")
    got = [r.account_id for r in rank_accounts(df).orderBy("rank").collect()]
    assert got == ["5", "1", "0", "2", "3", "4"]


def _snapshot_records(tables):
    pdf = pd.read_parquet(tables / "snapshot_rows.parquet")
    out = []
    for row in pdf.to_dict("records"):
        rec = {}
        for k, v in row.items():
            if k in ("dataset_id", "snapshot_id", "file", "row_index"):
                continue
            if isinstance(v, float) and v != v:
                v = None
            if v is not None and hasattr(v, "item"):
                v = v.item()
            if v is not None:
                rec[k] = v
        m = brute.member(rec, layout="dataset")
        m.update(revision=row["snapshot_id"], file=row["file"], line_no=row["row_index"])
        out.append(m)
    return out


def test_jsonl_files_keep_line_order_across_splits(spark):
    import os
    import tempfile
    from segmentry.sources import jsonl
    folder = tempfile.mkdtemp(prefix="jsonl-test-")
    # Made-up files: one long file and one short file, plus a blank line.
    with open(os.path.join(folder, "a.jsonl"), "w") as fh:
        for i in range(3000):
            fh.write(json.dumps({"data": {"n": i}}) + "\n")
    with open(os.path.join(folder, "b.jsonl"), "w") as fh:
        fh.write('{"data": {"n": 0}}\n\n{"data": {"n": 2}}\n')
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        os.makedirs(os.path.join(folder, "other"))
        with open(os.path.join(folder, "other", "b.jsonl"), "w") as fh:  # the same name elsewhere
            fh.write("[]\n")
        paths, index = [folder, os.path.join(folder, "other")], tempfile.mkdtemp(prefix="index-test-")
        rows = jsonl.read_jsonl_files(spark, paths, index).collect()
        again = jsonl.read_jsonl_files(spark, paths, index)
        assert sorted(again.collect()) == sorted(rows) and len(os.listdir(f"{index}/lines-before-splits")) == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [(r.line_no, r.line) for r in rows if r.path.endswith("other/b.jsonl")] == [(1, "[]")]
    rows = [r for r in rows if "/other/" not in r.path]
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file, []).append((r.line_no, r.line))
    a = sorted(by_file["a.jsonl"])
    assert [n for n, _ in a] == list(range(1, 3001))
    assert all(json.loads(line)["data"]["n"] == n - 1 for n, line in a)
    assert sorted(by_file["b.jsonl"]) == [(1, '{"data": {"n": 0}}'), (2, ""), (3, '{"data": {"n": 2}}')]


def test_typed_parquet_birthdates(spark):
    import datetime as dt
    from segmentry.operators import identity as I
    rows = [(1, dt.datetime(1980, 3, 10, 23, 30), dt.date(1980, 3, 10), 1975)]
    df = spark.createDataFrame(rows, "row_index bigint, ts timestamp, d date, birth_year bigint")
    as_ts = I.normalize_struct_members(df.withColumnRenamed("ts", "birthdate").drop("d"), ("row_index",))
    r = as_ts.collect()[0]
    assert (r.birth_day, r.birth_month, r.birth_year) == (H("10"), H("03"), H("1980"))
    as_date = df.withColumnRenamed("d", "birthdate").drop("ts")
    r = I.normalize_struct_members(as_date, ("row_index",)).collect()[0]
    assert (r.birth_day, r.birth_year) == (None, H("1975"))
    r = I.normalize_struct_members(as_date, ("row_index",), accept_dates=True).collect()[0]
    assert (r.birth_day, r.birth_year) == (H("10"), H("1980"))


SNAPSHOT_SCHEMA = ("birthdate string, birth_year bigint, iso_3166_1_country string, "
                   "hl7_gender struct<gender: string>, "
                   "person_name struct<given_name: string, family_name: string, full_name: string>, "
                   "unique_id struct<type: string, value: string>, hashed_email struct<type: string, value: string>, "
                   "sha256_hashed_email struct<value: string>, mobile_id_unique_identifier struct<value: string>, "
                   "android_advertising_id struct<value: string>, apple_idfa struct<value: string>")


def _fits_parquet(record) -> bool:
    """Whether a record's values have the snapshot column types."""
    for key, value in record.items():
        if key == "birth_year":
            if not (isinstance(value, int) and not isinstance(value, bool)):
                return False
        elif isinstance(value, dict):
            if not all(v is None or isinstance(v, str) for v in value.values()):
                return False
        elif key != "unknown" and not isinstance(value, str):
            return False
    return True


@pytest.mark.parametrize("record,expected", [(r, e) for r, e in GOLDEN if _fits_parquet(r)])
def test_golden_member_from_parquet_rows(spark, record, expected):
    from pyspark.sql import types as T
    from segmentry.operators import identity as I
    schema = T._parse_datatype_string(SNAPSHOT_SCHEMA)
    values = []
    for field in schema.fields:
        v = record.get(field.name)
        if isinstance(field.dataType, T.StructType) and v is not None:
            v = tuple(v.get(f.name) for f in field.dataType.fields)
        values.append(v)
    df = spark.createDataFrame([tuple(values)], schema).selectExpr("0L AS row_index", "*")
    got = I.normalize_struct_members(df, ("row_index",)).collect()[0].asDict()
    for key in brute.KEYS:
        assert got[key] == expected.get(key), key


def test_snapshot_files_with_retyped_columns(spark):
    import os
    import tempfile
    import pyarrow as pa
    import pyarrow.parquet as pq
    folder = tempfile.mkdtemp(prefix="snapshot-test-")
    # Made-up snapshot files: birth_year is a number in one and text in another;
    # the second also lacks the country column.
    pq.write_table(pa.table({"birth_year": pa.array([1999, None], pa.int64()),
                             "iso_3166_1_country": ["US", "ca"]}), os.path.join(folder, "f1.parquet"))
    pq.write_table(pa.table({"birth_year": ["1999", "x"]}), os.path.join(folder, "f2.parquet"))
    os.makedirs(os.path.join(folder, "more files"))
    pq.write_table(pa.table({"birth_year": ["2001"]}), os.path.join(folder, "more files", "f2.parquet"))
    members = M.snapshot_members_from_files(spark, folder, dataset_id=1, snapshot_id=2)
    assert [r.birth_year for r in members.collect() if "more" in r.path] == [H("2001")]
    members = members.where("path not like '%more%'")
    got = sorted((r.file, r.row_index, r.birth_year, r.country) for r in members.collect())
    assert got == [("f1.parquet", 0, H("1999"), H("us")), ("f1.parquet", 1, None, H("ca")),
                   ("f2.parquet", 0, H("1999"), None), ("f2.parquet", 1, None, None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_coverage_matches_brute_force(spark, data_root, scale):
    tables = data_root / scale
    cov = {}
    for m in _snapshot_records(tables):
        per = cov.setdefault((m["revision"], m["file"]), [0] * 11)
        per[0] += 1
        for i, k in enumerate(brute.KEYS):
            per[i + 1] += m[k] is not None
    got = {(r.snapshot_id, r.file, r.header): (r.n_members, r.n_present)
           for r in Q.snapshot_field_coverage(spark, str(tables)).collect()}
    assert got == {(s, f, h): (v[0], v[i + 1]) for (s, f), v in cov.items() for i, h in enumerate(brute.HEADERS)}


def test_envelope_keeps_last_record_and_long_numbers(spark):
    # Made-up lines: the data key twice, and a number that a double cannot hold.
    lines = ['{"data": {"a": 1}, "data": {"a": 2}}', '{"data": {"n": 12345678901234567890.123}}', '{"data": {"b": 1, "a": "x"}}']
    frame = spark.createDataFrame([(1, "f", i, t) for i, t in enumerate(lines)], "revision bigint, file string, line_no bigint, line string")
    kept = jsonl.scan_lines(frame).select("line_no", I.unwrap_envelope(F.col("line"), F.col("parsed")).alias("record"))
    assert dict(map(tuple, kept.collect())) == {0: '{"a":2}', 1: '{"n":12345678901234567890.123}', 2: '{"b":1,"a":"x"}'}


def test_all_fields_come_from_one_read_of_the_record(spark):
    # made-up values, all of types that these fields don't take
    records = [f'{{"data": {{"iso_3166_1_country": {v}, "hashed_email": {{"type": "sha256_email", "value": {v}}}, "person_name": {v}}}}}'
               for v in ("7", "1.5", "true", "null", "[]", '{"a": 1}', "1" * 30, "1e300")]
    good = {"data": {"birthdate": "2001-04-09T00:00:00Z", "person_name": {"family_name": "É 7"}}}
    members = M.subscription_members(lines_frame(spark, [*records, good]))
    *others, last = [{k: v for k, v in r.asDict().items() if v is not None} for r in members.orderBy("line_no").drop("revision", "file", "line_no").collect()]
    assert others == [{}] * len(records)
    assert last == {"birth_day": H("09"), "birth_month": H("04"), "birth_year": H("2001"), "last_name": H("é 7")}
    assert members._jdf.queryExecution().optimizedPlan().toString().count("variant_get(parsed#") == 1
