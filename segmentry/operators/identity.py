"""Person records to members: the ten hashed match keys.

A record is read type-strictly: a field counts only when it has the JSON type
the rules expect, so a number where a string belongs is missing and the next
source in priority order is tried. Members are never filtered or deduplicated.

Two record layouts exist. Legacy subscription files hold each record under a
top-level ``data`` key; dataset snapshot files hold it at the root. The layout
is a parameter of the file kind, never guessed from the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentry.functions import json as J
from segmentry.functions import keys as K

LAYOUT_ROOTS = {"legacy": "$.data", "dataset": "$"}


def _root(layout: str) -> str:
    try:
        return LAYOUT_ROOTS[layout]
    except KeyError:
        raise ValueError(f"unknown layout {layout!r}; expected one of {sorted(LAYOUT_ROOTS)}") from None


def unwrap_envelope(line: Column, parsed: Column, layout: str = "legacy") -> Column:
    """Compact JSON of the person record of a parsed line, by layout.

    Legacy: the object under top-level ``data`` (null for anything else).
    Dataset: the line itself. Key order is kept as written, but for records
    whose text form would change a value.
    """
    root = _root(layout)
    if layout == "dataset":
        return J.compact_at(line, parsed, root)
    written, value = J.compact_at(line, parsed, root), F.to_json(J.sub(parsed, root))
    # the text form takes the first of repeated keys and shortens long numbers; the parsed value is right
    same = F.to_json(F.try_parse_json(written)) == value
    return F.when(J.is_object(parsed, root), F.when(same, written).otherwise(value))


class JsonRecord:
    """Typed field reads from a parsed (variant) record under a root path."""

    def __init__(self, parsed: Column, layout: str):
        self.v = parsed
        self.root = _root(layout)

    def _p(self, *names: str) -> str:
        return self.root + "".join(f".{n}" for n in names)

    def string(self, *names: str) -> Column:
        return J.get_string(self.v, self._p(*names))

    def integral(self, *names: str) -> Column:
        return J.get_integral(self.v, self._p(*names))

    def instant(self, *names: str) -> Column | None:
        return None

    def fields(self, texts: list[tuple[str, ...]], other: str) -> Column:
        """A struct of the JSON strings at these paths (see :func:`J.strings_at`) and the value of any type at ``other``."""
        return J.strings_at(self.v, self.root, texts, other)


class StructRecord:
    """Typed field reads from a DataFrame whose record fields are columns.

    A column that is absent, or present with another type, reads as missing.
    A timestamp-typed birthdate is accepted as an instant (it carries a zone);
    a date or zone-less timestamp is not, unless ``accept_dates`` is set, in
    which case it is read as that UTC date or wall time.
    """

    def __init__(self, schema: T.StructType, accept_dates: bool = False):
        self.schema = schema
        self.accept_dates = accept_dates

    def _find(self, names: tuple[str, ...]):
        dtype: T.DataType = self.schema
        for name in names:
            if not isinstance(dtype, T.StructType) or name not in dtype.fieldNames():
                return None
            dtype = dtype[name].dataType
        return dtype

    def _col(self, names: tuple[str, ...]) -> Column:
        return F.col(".".join(f"`{n}`" for n in names))

    def string(self, *names: str) -> Column:
        dtype = self._find(names)
        if isinstance(dtype, T.StringType):
            return self._col(names)
        return F.lit(None).cast("string")

    def integral(self, *names: str) -> Column:
        dtype = self._find(names)
        col = self._col(names)
        if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return col.cast("bigint")
        if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
            return F.when(col == F.floor(col), col.try_cast("bigint"))
        if isinstance(dtype, T.StringType):
            return J.integral_text_to_long(col)
        return F.lit(None).cast("bigint")

    def instant(self, *names: str) -> Column | None:
        dtype = self._find(names)
        if isinstance(dtype, T.TimestampType):
            return self._col(names)
        if self.accept_dates and isinstance(dtype, (T.DateType, T.TimestampNTZType)):
            return self._col(names).cast("timestamp_ntz")
        return None


# Raw record fields read before hashing: column name and path in the record.
_RAW_FIELDS = [
    ("_birthdate", ("birthdate",)),
    ("_country", ("iso_3166_1_country",)),
    ("_gender", ("hl7_gender", "gender")),
    ("_given", ("person_name", "given_name")),
    ("_family", ("person_name", "family_name")),
    ("_uid_type", ("unique_id", "type")),
    ("_uid_value", ("unique_id", "value")),
    ("_hem_type", ("hashed_email", "type")),
    ("_hem_value", ("hashed_email", "value")),
    ("_sha_email", ("sha256_hashed_email", "value")),
    ("_mobile", ("mobile_id_unique_identifier", "value")),
    ("_android", ("android_advertising_id", "value")),
    ("_apple", ("apple_idfa", "value")),
]


def project_members(df: DataFrame, rec, lineage: tuple[str, ...]) -> DataFrame:
    """Lineage columns plus the ten member keys, in header order.

    Three projections: typed field reads, then the shared intermediates (UTC
    birth time, lower-cased given name), then the keys. Each intermediate is
    used several times, and the optimizer keeps a projection whose expensive
    outputs are referenced more than once, so every read runs once per row.
    """
    keep = [F.col(c) for c in lineage]
    instant = rec.instant("birthdate")
    if isinstance(rec, JsonRecord):
        # One read of the record gives all fields; exploded, the optimizer can't copy it into each use.
        record = rec.fields([path for _, path in _RAW_FIELDS], "birth_year")
        read = df.select(*keep, F.explode(F.array(record)).alias("_record"))
        raw = read.select(*keep, *[F.col(".".join(("_record", *path))).cast("string").alias(name) for name, path in _RAW_FIELDS],
                          J.integral_of(F.col("_record.birth_year")).alias("_year"),
                          F.lit(None).cast("timestamp").alias("_instant"))
    else:
        raw = df.select(
            *keep,
            *[rec.string(*path).alias(name) for name, path in _RAW_FIELDS],
            rec.integral("birth_year").alias("_year"),
            (instant if instant is not None else F.lit(None).cast("timestamp")).alias("_instant"),
        )
    utc = K.instant_to_utc_ntz(F.col("_birthdate"))
    if instant is not None:
        utc = F.coalesce(utc, F.col("_instant").cast("timestamp_ntz"))
    staged = raw.select(*keep, *[F.col(n) for n, _ in _RAW_FIELDS], "_year",
                        utc.alias("_utc"), F.lower(F.col("_given")).alias("_g"))
    has_utc = F.col("_utc").isNotNull()
    year = F.coalesce(F.year("_utc").cast("string"), F.col("_year").cast("string"))
    values = {
        "birth_day": F.when(has_utc, K.two_digit_key(F.dayofmonth("_utc"), 31)),
        "birth_month": F.when(has_utc, K.two_digit_key(F.month("_utc"), 12)),
        "birth_year": K.sha256_hex(year),
        "country": K.country_key(F.col("_country")),
        "email": K.email_key(F.col("_uid_type"), F.col("_uid_value"), F.col("_hem_type"),
                             F.col("_hem_value"), F.col("_sha_email")),
        "first_name": K.sha256_hex(F.col("_g")),
        "first_initial": F.when(F.length("_g") > 0, K.sha256_hex(F.substring("_g", 1, 1))),
        "gender": K.gender_key(F.col("_gender")),
        "last_name": K.sha256_hex(F.lower(F.col("_family"))),
        "maid": K.maid_key(F.col("_uid_type"), F.col("_uid_value"), F.col("_mobile"),
                           F.col("_android"), F.col("_apple")),
    }
    return staged.select(*keep, *[values[c].alias(c) for c in K.KEY_COLUMNS])


def normalize_members(parsed_lines: DataFrame, layout: str = "legacy",
                      lineage: tuple[str, ...] = ("revision", "file", "line_no"),
                      parsed_col: str = "parsed") -> DataFrame:
    """One member per parsed line: lineage columns plus the ten keys.

    ``parsed_lines`` carries a variant column ``parsed`` (see
    :func:`segmentry.sources.jsonl.scan_lines`). Any valid JSON value is a
    member; a value without the expected fields has all-null keys.
    """
    return project_members(parsed_lines, JsonRecord(F.col(parsed_col), layout), lineage)


def normalize_struct_members(rows: DataFrame, lineage: tuple[str, ...], accept_dates: bool = False) -> DataFrame:
    """Members from rows whose record fields are top-level columns (Parquet)."""
    return project_members(rows, StructRecord(rows.schema, accept_dates), lineage)


def members_all_null(prefix: str = "") -> Column:
    return F.coalesce(*[F.col(prefix + c) for c in K.KEY_COLUMNS]).isNull()
