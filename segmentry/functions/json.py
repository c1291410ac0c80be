"""Strict, type-aware JSON reads as Spark column expressions.

Spark's JSON readers are lenient in ways that change results: ``from_json``
turns numbers into strings and accepts single quotes, ``try_parse_json``
ignores trailing text after the first value, and ``variant_get(..., 'string')``
casts numbers to text. The helpers below keep JSON's own rules:

* a line is valid only if it is exactly one RFC 8259 value, surrounded at
  most by JSON white space;
* a field read as text is the value only when it is a JSON string.

Everything stays inside the JVM (variant expressions), so whole-stage code
generation covers the reads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_MARK = "eol"


def parse_strict(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value; null when it is not one.

    The text is parsed inside ``[text,"eol"]``: trailing junk, a second value
    or a cut-off value then breaks the array or its second element.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + _END_MARK + '"]')))
    ok = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK))
          & F.variant_get(wrapped, "$[2]", "variant").isNull() & _stays_inside(text))
    return F.when(ok, F.variant_get(wrapped, "$[0]", "variant"))


def _stays_inside(text: Column) -> Column:
    """False for a text that closes the array around it by itself, such as ``1,"eol"] x``.

    Such a text cannot close an object as well, so it breaks one.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit(',"' + _END_MARK + '":1}')))
    return ~text.contains("]") | F.coalesce(F.try_variant_get(inside, f"$.{_END_MARK}", "int") == 1, F.lit(False))


def with_parsed(df, text_col: str, out: str = "parsed"):
    """``df`` plus variant column ``out``: ``text_col`` parsed strictly.

    The parse runs in its own projection and the checks read its result, so
    each text is parsed exactly once per row (an expression used several
    times inside one conditional would otherwise be evaluated several times).
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text_col), F.lit(',"' + _END_MARK + '"]')))
    staged = df.select("*", wrapped.alias("_wrapped"))
    w = F.col("_wrapped")
    ok = ((F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARK))
          & F.variant_get(w, "$[2]", "variant").isNull() & _stays_inside(F.col(text_col)))
    return staged.select(*[F.col(c) for c in df.columns], F.when(ok, F.variant_get(w, "$[0]", "variant")).alias(out))


def sub(value: Column, path: str) -> Column:
    """The variant at ``path`` (JSONPath such as ``$.data.person_name``)."""
    return F.variant_get(value, path, "variant")


def kind(value: Column, path: str = "$") -> Column:
    """JSON type name of the value at ``path`` as Spark reports it.

    ``STRING``, ``BOOLEAN``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``,
    ``VOID`` (JSON null), ``OBJECT<...>``, ``ARRAY<...>``; null when absent.
    """
    return F.schema_of_variant(sub(value, path))


def is_object(value: Column, path: str = "$") -> Column:
    return F.coalesce(kind(value, path).startswith("OBJECT"), F.lit(False))


def get_string(value: Column, path: str) -> Column:
    """The JSON string at ``path``; null for any other type or when absent."""
    return F.when(kind(value, path) == F.lit("STRING"), F.variant_get(value, path, "string"))


def strings_at(value: Column, root: str, texts: list[tuple[str, ...]], other: str) -> Column:
    """A struct of several fields of the object at ``root``, in one read of ``value``.

    ``texts`` are paths of one or two names. Their values come as binary, for only a JSON
    string converts to that: its UTF-8 bytes. All else is null. ``other`` comes as a variant.
    """
    inner: dict[str, list[str]] = {}
    for first, *rest in texts:
        inner.setdefault(first, []).extend(f"{name}: binary" for name in rest)
    types = [f"{name}: " + (f"struct<{', '.join(found)}>" if found else "binary") for name, found in inner.items()]
    return F.try_variant_get(value, root, f"struct<{', '.join(types)}, {other}: variant>")


def integral_of(leaf: Column) -> Column:
    """A variant leaf as bigint when it is an integral number or integral text."""
    k = F.schema_of_variant(leaf)
    number = k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    text = F.when(number | (k == F.lit("STRING")), F.variant_get(leaf, "$", "string"))
    return integral_text_to_long(text)


def get_boolean(value: Column, path: str) -> Column:
    """The JSON boolean at ``path``; null for any other type or when absent."""
    return F.when(kind(value, path) == F.lit("BOOLEAN"), F.variant_get(value, path, "boolean"))


def is_number(value: Column, path: str) -> Column:
    k = kind(value, path)
    return k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def get_integer(value: Column, path: str) -> Column:
    """The JSON number at ``path`` when it is integral; null otherwise."""
    k = kind(value, path)
    exact = k.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return F.when(exact, F.variant_get(value, path, "bigint"))


def get_integral(value: Column, path: str) -> Column:
    """An integral number at ``path``, from a JSON number or integral text.

    Accepts ``12``, ``12.0`` and ``"12"``; rejects ``12.5``, ``true`` and
    non-numeric text. Returns bigint.
    """
    text = F.when(is_number(value, path), F.variant_get(value, path, "string")) \
        .when(kind(value, path) == F.lit("STRING"), F.variant_get(value, path, "string"))
    return integral_text_to_long(text)


_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def integral_text_to_long(text: Column) -> Column:
    """Integral value of a JSON-number text (``1999``, ``1999.0``, ``1e3``)."""
    dec = F.when(text.rlike(_JSON_NUMBER), text.try_cast("decimal(38,9)"))
    as_double = F.when(text.rlike(_JSON_NUMBER) & dec.isNull(), text.try_cast("double"))
    from_dec = F.when(dec == F.floor(dec), dec.try_cast("bigint"))
    from_double = F.when(as_double == F.floor(as_double), as_double.try_cast("bigint"))
    return F.coalesce(from_dec, from_double)


def compact(value: Column) -> Column:
    """Compact JSON text of a variant (null stays null). Object keys come out sorted."""
    return F.when(value.isNotNull(), F.to_json(value))


_PAIR = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"
_TOKENS = _PAIR + r"|[^\\]+|\\."


def _unescape_pairs(text: Column) -> Column:
    """Write escaped surrogate pairs (such as ``\\uD835\\uDC9C``) as the character itself.

    The JSON writer behind ``get_json_object`` escapes characters outside
    the Basic Multilingual Plane. The text is split into tokens (a pair
    escape, a run without backslashes, or one two-character escape) and each
    pair token is decoded as a JSON string, so escaped backslashes are never
    mistaken for escapes.
    """
    tokens = F.regexp_extract_all(text, F.lit(_TOKENS), 0)
    decoded = F.transform(tokens, lambda t: F.when(
        t.rlike("^" + _PAIR + "$"),
        F.from_json(F.concat(F.lit('["'), t, F.lit('"]')), "array<string>")[0]).otherwise(t))
    return F.when(text.rlike(_PAIR), F.array_join(decoded, "")).otherwise(text)


def compact_at(text: Column, value: Column, path: str) -> Column:
    """Compact JSON text of the value at ``path``, keeping object key order.

    ``value`` is ``text`` already parsed. Objects and arrays are re-written
    from the text (key order as given); scalars from the parsed value, so a
    string keeps its quotes. Null when the path is absent.
    """
    k = kind(value, path)
    nested = k.startswith("OBJECT") | k.startswith("ARRAY")
    return F.when(nested, _unescape_pairs(F.get_json_object(text, path))) \
        .when(k.isNotNull(), F.to_json(sub(value, path)))


def keep_where(df, condition: Column, columns: list[str] | None = None):
    """Rows of ``df`` where ``condition`` holds, without re-evaluating inputs.

    A plain ``filter`` on a column computed from parsed JSON is pushed below
    the projection, so the parse runs once for the filter and again for the
    output. Emitting each kept row from a one-element array (null for the
    others) is not pushed down, so the parse runs once.
    """
    cols = columns or df.columns
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in cols])))))
