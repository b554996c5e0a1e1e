"""Strict JSON object parsing and portable JSON serialization.

Portable JSON matches the output of Python's ``json.dumps(value, sort_keys=True)``, so a
client without Spark can reproduce it byte for byte.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    left,
    length,
    lit,
    lower,
    md5,
    regexp_extract_all,
    replace,
    to_json,
    transform,
    when,
)

from docmirror.functions.times import iso_text

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Printable ASCII, excluding the double quote and backslash.
_NO_ESCAPE_PATTERN = r"\A[ !#-\[\]-~]*\z"
_ESCAPE_OR_LITERAL_PATTERN = r"\\u[0-9A-F]{4}|\\.|[^\\]+"


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a map of strings; return null for any other input.

    A map distinguishes a missing key from an explicit null. Spark's parser stops after the first
    value, so the input is wrapped in a two-element array to detect trailing garbage. The second
    element is a sentinel containing the input's hash, which the input itself cannot forge.
    """
    sentinel = md5(text)
    wrapped = concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]'))
    items = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return when(get(items, 1)["seal"] == sentinel, get(items, 0))


def portable_string(text: Column) -> Column:
    """Serialize ``text`` as an ASCII-only JSON string with lowercase escapes, or ``null``."""
    json_array = to_json(array(text), {"writeNonAsciiCharacterAsCodePoint": "true"})
    escaped = btrim(json_array, lit("[]"))
    tokens = transform(
        regexp_extract_all(escaped, lit(_ESCAPE_OR_LITERAL_PATTERN), 0),
        lambda token: when(token.startswith("\\u"), lower(token)).otherwise(token),
    )
    normalized = replace(array_join(tokens, ""), lit("\x7f"), lit("\\u007f"))
    return when(~text.rlike(_NO_ESCAPE_PATTERN), normalized).otherwise(
        _quote_or_null(text)
    )


def to_json_timestamp(timestamp: Column) -> Column:
    """Serialize a timestamp as a JSON string in ISO format, or ``null``."""
    return _quote_or_null(iso_text(timestamp))


def portable_price(price: Column) -> Column:
    """Serialize a price as a JSON number, dropping the second decimal place if it is zero."""
    text = price.cast("string")
    return when(text.endswith("0"), left(text, length(text) - 1)).otherwise(text)


def to_json_array(items: Column) -> Column:
    """Join serialized JSON values into a JSON array, treating a null array as empty."""
    return concat(lit("["), concat_ws(", ", items), lit("]"))


def to_json_object(**members: Column) -> Column:
    """Build a JSON object with sorted keys from serialized JSON values or integers."""
    parts = []
    for name in sorted(members):
        prefix = ", " if parts else "{"
        parts += [lit(f'{prefix}"{name}": '), members[name].cast("string")]
    return concat(*parts, lit("}"))


def _quote_or_null(text: Column) -> Column:
    return coalesce(concat(lit('"'), text, lit('"')), lit("null"))
