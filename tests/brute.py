"""Plain-Python statements of the member rules, used as test oracles.

Slow and row-at-a-time on purpose: they restate the rules as directly as
possible so the Spark expressions can be checked against them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

HEADERS = ["DOBD", "DOBM", "DOBY", "COUNTRY", "EMAIL", "FN", "FI", "GEN", "LN", "MADID"]
KEYS = ["birth_day", "birth_month", "birth_year", "country", "email", "first_name",
        "first_initial", "gender", "last_name", "maid"]


def H(x: str) -> str:
    return hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest()


def _reject_constant(name):
    raise ValueError(name)


def parse_line(line: str):
    """(ok, value): ok when the line is exactly one JSON value."""
    try:
        return True, json.loads(line, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


INSTANT = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[Tt]([0-9]{2}):([0-9]{2}):([0-9]{2})"
                     r"(\.[0-9]{1,9})?([Zz]|[+-][0-9]{2}:[0-9]{2})$")
NUMBER = re.compile(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def utc_date(s):
    if not isinstance(s, str):
        return None
    m = INSTANT.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    frac, zone = m.group(7) or "", m.group(8)
    extra = dt.timedelta(0)
    if h == 24:
        if mi or se or frac.strip(".0"):
            return None
        h, extra = 0, dt.timedelta(days=1)
    if (h, mi, se) == (23, 59, 60):
        se = 59
    try:
        wall = dt.datetime(y, mo, d, h, mi, se) + extra
    except ValueError:
        return None
    if zone in ("Z", "z"):
        off = 0
    else:
        oh, om = int(zone[1:3]), int(zone[4:6])
        if om >= 60 or oh * 60 + om > 18 * 60:
            return None
        off = (oh * 60 + om) * (1 if zone[0] == "+" else -1)
    try:
        return wall - dt.timedelta(minutes=off)
    except OverflowError:
        return None


def integral(v):
    from decimal import Decimal, InvalidOperation
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v == int(v) else None
    if isinstance(v, str) and NUMBER.match(v):
        try:
            d = Decimal(v)
        except InvalidOperation:
            return None
        return int(d) if d == d.to_integral_value() else None
    return None


def get(obj, *path):
    for p in path:
        if not isinstance(obj, dict) or p not in obj:
            return None
        obj = obj[p]
    return obj


def s(obj, *path):
    v = get(obj, *path)
    return v if isinstance(v, str) else None


def member(value, layout="legacy"):
    rec = get(value, "data") if layout == "legacy" else value
    if not isinstance(rec, dict):
        rec = {}
    out = dict.fromkeys(KEYS)
    when = utc_date(s(rec, "birthdate"))
    if when is not None:
        out["birth_day"] = H(f"{when.day:02d}")
        out["birth_month"] = H(f"{when.month:02d}")
        out["birth_year"] = H(str(when.year))
    else:
        y = integral(get(rec, "birth_year"))
        out["birth_year"] = H(str(y)) if y is not None else None
    c = s(rec, "iso_3166_1_country")
    out["country"] = H(c.lower()) if c is not None else None
    g = s(rec, "hl7_gender", "gender")
    out["gender"] = H("m") if g == "male" else H("f") if g == "female" else None
    gn, fn = s(rec, "person_name", "given_name"), s(rec, "person_name", "family_name")
    if gn is not None:
        gl = gn.lower()
        out["first_name"] = H(gl)
        out["first_initial"] = H(gl[0]) if gl else None
    if fn is not None:
        out["last_name"] = H(fn.lower())
    ut, uv = s(rec, "unique_id", "type"), s(rec, "unique_id", "value")
    email = None
    for cand in ((uv if ut == "sha256_email" else None),
                 (s(rec, "hashed_email", "value") if s(rec, "hashed_email", "type") == "sha256_email" else None),
                 s(rec, "sha256_hashed_email", "value")):
        if cand is not None:
            email = cand
            break
    out["email"] = email
    maid = None
    for cand in ((uv if (ut is None or ut in ("adid", "idfa")) else None),
                 s(rec, "mobile_id_unique_identifier", "value"),
                 s(rec, "android_advertising_id", "value"),
                 s(rec, "apple_idfa", "value")):
        if cand is not None:
            maid = cand
            break
    out["maid"] = maid
    return out


def members_of_lines(rows):
    """rows: iterable of (revision, file, line_no, line) -> list of member dicts."""
    result = []
    for rev, f, ln, line in rows:
        ok, value = parse_line(line)
        if not ok:
            continue
        m = member(value)
        m.update(revision=rev, file=f, line_no=ln)
        result.append(m)
    return result


def payloads(members, size=10_000):
    """{(revision, file, batch_no): (n, schema, data)} from member dicts."""
    by_file = {}
    for m in members:
        by_file.setdefault((m["revision"], m["file"]), []).append(m)
    out = {}
    for (rev, f), ms in by_file.items():
        ms.sort(key=lambda m: m["line_no"])
        for b in range(0, len(ms), size):
            chunk = ms[b:b + size]
            idx = [i for i, k in enumerate(KEYS) if any(m[k] is not None for m in chunk)]
            schema = [HEADERS[i] for i in idx]
            data = [[m[KEYS[i]] if m[KEYS[i]] is not None else "" for i in idx] for m in chunk]
            out[(rev, f, b // size)] = (len(chunk), schema, data)
    return out


def _escape(text: str) -> str:
    parts = ['"']
    short = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    for ch in text:
        if ch in short:
            parts.append(short[ch])
        elif ord(ch) < 0x20:
            parts.append("\\u%04x" % ord(ch))
        else:
            parts.append(ch)
    parts.append('"')
    return "".join(parts)


def payload_text(schema, data) -> str:
    s_part = ",".join(_escape(h) for h in schema)
    d_part = ",".join("[" + ",".join(_escape(v) for v in row) + "]" for row in data)
    return '{"schema":[' + s_part + '],"data":[' + d_part + "]}"
