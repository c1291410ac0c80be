"""Match-key expressions: hashing, the birth-date instant, names, ids.

A member has ten optional match keys. All but ``email`` and ``maid`` are the
lower-case hex SHA-256 of a normalised text; those two arrive already hashed
or as raw device ids and pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upload headers of the ten member fields, in payload order, with the column
# that holds each one.
MEMBER_FIELDS = [
    ("DOBD", "birth_day"),
    ("DOBM", "birth_month"),
    ("DOBY", "birth_year"),
    ("COUNTRY", "country"),
    ("EMAIL", "email"),
    ("FN", "first_name"),
    ("FI", "first_initial"),
    ("GEN", "gender"),
    ("LN", "last_name"),
    ("MADID", "maid"),
]
HEADERS = [h for h, _ in MEMBER_FIELDS]
KEY_COLUMNS = [c for _, c in MEMBER_FIELDS]

# Gender values and the one-letter codes the destination expects.
GENDER_CODES = {"male": "m", "female": "f"}

# unique_id types that mark the value as an email hash, and as a device id.
EMAIL_ID_TYPE = "sha256_email"
DEVICE_ID_TYPES = ["adid", "idfa"]


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``text``."""
    return F.sha2(text, 256)


def two_digit_key(number: Column, greatest: int) -> Column:
    """:func:`sha256_hex` of a number from 1 to ``greatest`` in two digits, looked up among constants."""
    return F.element_at(F.array(*[sha256_hex(F.lit(f"{n:02d}")) for n in range(1, greatest + 1)]), number)


# yyyy-mm-dd T hh:mm:ss[.fraction] then Z or +-hh:mm; T and Z in either case.
_INSTANT = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[Tt]([0-9]{2}):([0-9]{2}):([0-9]{2})"
            r"(\.[0-9]{1,9})?([Zz]|[+-][0-9]{2}:[0-9]{2})$")


def instant_to_utc_ntz(text: Column) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of an ISO-8601 instant text.

    Requires the ``T`` separator, seconds and a zone (``Z`` or an offset);
    date-only, zone-less or day-first text gives null. ``24:00:00`` is the next
    midnight; a leap second, ``23:59:60`` before the offset, reads as second 59.
    Calendar fields are validated.
    """
    matches = F.coalesce(text.rlike(_INSTANT), F.lit(False))
    # The pattern fixes every position but the fraction, so plain substrings
    # read the fields once the pattern matched.
    year, month, day = (F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int"),
                        F.substring(text, 9, 2).cast("int"))
    hour, minute, second = (F.substring(text, 12, 2).cast("int"), F.substring(text, 15, 2).cast("int"),
                            F.substring(text, 18, 2).cast("int"))
    is_utc = text.endswith("Z") | text.endswith("z")
    zone = F.when(is_utc, F.lit("Z")).otherwise(F.substring(text, -6, 6))
    fraction = F.when(F.substring(text, 20, 1) == F.lit("."),
                      F.regexp_extract(text, r"^.{20}([0-9]+)", 1))
    end_of_day = (hour == 24) & (minute == 0) & (second == 0) & (~F.coalesce(fraction.rlike("[1-9]"), F.lit(False)))
    wall = F.try_make_timestamp_ntz(
        year, month, day,
        F.when(end_of_day, F.lit(0)).otherwise(hour),
        minute,
        F.concat(F.when(second < 60, second).when((hour == 23) & (minute == 59) & (second == 60), F.lit(59)).cast("string"), F.lit("."),
                 F.coalesce(F.substring(fraction, 1, 6), F.lit("0"))).cast("decimal(16,6)"),
    )
    wall = F.when(end_of_day, wall + F.expr("INTERVAL 1 DAY")).otherwise(wall)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    off_h = F.when(is_utc, F.lit(0)).otherwise(F.substring(zone, 2, 2).cast("int"))
    off_m = F.when(is_utc, F.lit(0)).otherwise(F.substring(zone, 5, 2).cast("int"))
    offset_ok = (off_m < 60) & ((off_h * 60 + off_m) <= 18 * 60)
    shift = F.make_dt_interval(F.lit(0), sign * off_h, sign * off_m, F.lit(0))
    return F.when(matches & offset_ok, wall - shift)


def country_key(country: Column) -> Column:
    return sha256_hex(F.lower(country))


def gender_key(gender: Column) -> Column:
    expr = F.lit(None).cast("string")
    for value, code in GENDER_CODES.items():
        expr = F.when(gender == F.lit(value), sha256_hex(F.lit(code))).otherwise(expr)
    return expr


def name_keys(given: Column, family: Column) -> tuple[Column, Column, Column]:
    """(first_name, first_initial, last_name). Lower-cased, never trimmed."""
    g = F.lower(given)
    initial = F.when(F.length(g) > 0, sha256_hex(F.substring(g, 1, 1)))
    return sha256_hex(g), initial, sha256_hex(F.lower(family))


def email_key(uid_type: Column, uid_value: Column, hem_type: Column, hem_value: Column,
              sha256_email: Column) -> Column:
    return F.coalesce(
        F.when(uid_type == F.lit(EMAIL_ID_TYPE), uid_value),
        F.when(hem_type == F.lit(EMAIL_ID_TYPE), hem_value),
        sha256_email,
    )


def maid_key(uid_type_text: Column, uid_value: Column, mobile_id: Column, android_id: Column,
             apple_idfa: Column) -> Column:
    """First device id. ``uid_type_text`` is the type when it is a string, else null.

    A unique id counts as a device id when its type is adid, idfa, or not a
    string at all (absent, null, a number); any other string type excludes it.
    """
    uid_is_device = uid_type_text.isNull() | uid_type_text.isin(*DEVICE_ID_TYPES)
    return F.coalesce(F.when(uid_is_device, uid_value), mobile_id, android_id, apple_idfa)
