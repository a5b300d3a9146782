"""Strict JSON parsing built on ``from_json``.

By itself, ``from_json`` ignores trailing content and returns the same all-null row for ``{}`` and
for malformed input. The input is therefore wrapped and parsed as ``[text, null]``. The result has
that shape only if the input is one complete value of the expected type, or if it closes the wrapper
array early. Early closure is detected by appending a third element and checking the parsed size.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# String literals that Spark coerces to numbers. Any of their characters may be Unicode-escaped.
_NON_FINITE_WORDS = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")
_QUOTED_NON_FINITE_PATTERN = "|".join(
    '"'
    + "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in word)
    + '"'
    for word in _NON_FINITE_WORDS
)
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def parse_wrapped_json(text: Column, schema: str, nulls: int = 1) -> Column:
    """Parse ``[text, null]``. Object fields with a type mismatch become null; others are kept."""
    wrapped = F.concat(F.lit("["), text, F.lit(",null" * nulls + "]"))
    return F.from_json(wrapped, f"ARRAY<{schema}>", _STRICT_JSON_OPTIONS)


def unwrap_json(items: Column, text: Column) -> Column:
    """Extract the value from ``parse_wrapped_json``; null unless ``text`` is one valid value."""
    may_close_wrapper = text.contains("]") & text.rlike(r"null\s*\]")
    is_complete = ~may_close_wrapper | (
        F.size(parse_wrapped_json(text, "STRING", nulls=2)) == 3
    )
    return F.when(
        (F.size(items) == 2) & F.isnull(F.get(items, 1)) & is_complete, F.get(items, 0)
    )


def quote_numbers(text: Column) -> Column:
    """Quote every JSON number so that parsing preserves its original text."""
    return F.regexp_replace(
        text, f"{_STRING_LITERAL_PATTERN}|({JSON_NUMBER_PATTERN})", '"$1$2"'
    )


def blank_quoted_non_finite(text: Column) -> Column:
    """Replace strings like "NaN" with empty strings so only unquoted tokens parse as numbers."""
    return F.regexp_replace(text, _QUOTED_NON_FINITE_PATTERN, '""')


def to_json_text(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def tag_strings(text: Column) -> Column:
    """Prefix the contents of each string with a space so a string map can distinguish 1 from "1".

    Without escapes, every quote is a string delimiter and a space after a closing quote is
    harmless, so most inputs can use a plain replace instead of the regex.
    """
    regex_tagged = F.regexp_replace(text, _STRING_LITERAL_PATTERN, '" $1"')
    fast_path = F.replace(text, F.lit('"'), F.lit('" '))
    return F.when(text.contains("\\"), regex_tagged).otherwise(fast_path)


def untag_string(tagged: Column | str) -> Column:
    """Strip the leading space added by ``tag_strings`` from a parsed key or string value."""
    return F.substr(tagged, F.lit(2))


def json_type(value: Column | str) -> Column:
    """Infer the JSON type of a value parsed as a string from ``tag_strings`` output."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
