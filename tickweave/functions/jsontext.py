"""JSON helpers as Spark Column expressions.

All of them run inside the JVM (variant and JSON built-ins, regular
expressions), so they stay in whole-stage code generation and never move rows
into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal (escapes included) or a run of JSON white space.
# Replacing each match by the first group keeps strings as written and drops
# the white space between tokens. The string part is written as an unrolled
# loop with possessive quantifiers: Java's regex engine then recurses once per
# escape sequence rather than once per character, so texts of many kilobytes
# cannot overflow the task's stack.
STRING_OR_SPACE = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\n\r]+'

# A string that reads entirely as a decimal number, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# White space allowed around a JSON text.
JSON_SPACE = "[ \t\n\r]"


def is_single_json(text: Column) -> Column:
    """True when text, ignoring surrounding white space, is exactly one JSON text.

    The strict variant parser accepts a valid prefix and ignores what follows,
    so two element counts close the gap: ``[text]`` must hold one element and
    ``[text,0]`` two. Trailing content either adds elements, closes the array
    early or breaks the parse.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return (F.try_parse_json(text).isNotNull()
            & F.coalesce(one == 1, F.lit(False))
            & F.coalesce(two == 2, F.lit(False)))


def is_single_json_counts(text: Column) -> Column:
    """The two element-count checks of ``is_single_json`` without the strict parse.

    Use together with a strict parse of the same text (see ``annotate``).
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce(one == 1, F.lit(False)) & F.coalesce(two == 2, F.lit(False))


def parse_single(text: Column) -> Column:
    """The variant of a text that is exactly one valid JSON text, else NULL.

    A repeated key keeps its last value (see ``session.RESULT_SETTINGS``).
    """
    return F.when(is_single_json(text), F.try_parse_json(text))


def variant_kind(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, object or array."""
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def is_object(v: Column) -> Column:
    """True for an object variant, false for any other value or NULL."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def member(v: Column, key: str) -> Column:
    """Top-level member ``key`` of an object variant as a variant; NULL when absent."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return F.try_variant_get(v, f'$["{escaped}"]', "variant")


def as_text(value: Column) -> Column:
    """The feeds' text rule for one member value.

    A JSON string stays as it is; numbers and booleans become their JSON text;
    null becomes the text ``null``; objects and arrays become empty text.
    NULL when the member is absent.
    """
    kind = variant_kind(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(kind == "null", F.lit("null"))
            .when(kind.isin("object", "array"), F.lit(""))
            .otherwise(F.try_variant_get(value, "$", "string")))


def as_number(value: Column) -> Column:
    """The feeds' number rule for one member value.

    A number is its value; a string holding a number is that number and any
    other string 0.0; true is 1.0 and false 0.0; null, objects and arrays 0.0.
    NULL when the member is absent.
    """
    text = F.trim(F.try_variant_get(value, "$", "string"))
    other = (variant_kind(value) == "string") & ~text.rlike(DECIMAL_TEXT)
    return F.when(value.isNotNull(), F.coalesce(
        F.when(~other, F.try_variant_get(value, "$", "double")), F.lit(0.0)))


def compact(text: Column) -> Column:
    """Remove JSON white space outside strings; everything else stays as written.

    Only meaningful for valid JSON text, where white space can occur only
    between tokens.
    """
    return F.regexp_replace(text, STRING_OR_SPACE, "$1")
