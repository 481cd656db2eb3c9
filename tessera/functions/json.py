"""JSON record handling on the JVM side.

Records arrive as JSON text with any set of top-level keys. A record is parsed
once into a variant and viewed as map<string, variant>, which keeps each value's
JSON type: that is what lets a boolean become 'True' while the string "true"
stays 'true', and an integer id 7 match the string id "7".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_TYPE = "map<string,variant>"


def parse_json_text(text: Column) -> Column:
    """Variant of the text, or NULL when it is not exactly one JSON value.

    Trailing text after a complete value (``{"a": 1} x`` or ``{"a": 1}, 5]``) counts as invalid. In an array of
    its own, the text must be the only element, and an element put after it must be counted, which it
    isn't if the text closes the array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(alone & followed, F.try_parse_json(text))


def as_object(v: Column) -> Column:
    """The variant's top-level object as a map, or NULL when it is not an object."""
    return v.try_cast(OBJECT_TYPE)


def parse_object(text: Column) -> Column:
    """map<string, variant> of a JSON object text; NULL for anything else."""
    return as_object(parse_json_text(text))


def value_text(v: Column) -> Column:
    """Bronze text of one JSON value (a variant, NULL when the key is absent).

    Absent or null gives ''; booleans give 'True' / 'False'; strings are
    unchanged; numbers give their decimal text; lists and objects give
    compact JSON text with non-ASCII characters unescaped.
    """
    s = v.cast("string")
    is_bool = s.isin("true", "false") & (F.schema_of_variant(v) == F.lit("BOOLEAN"))
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(""))
        .when(is_bool, F.initcap(s))
        .otherwise(s)
    )


def id_text(obj: Column, key: str = "id") -> Column:
    """The record id as text, so 7 and "7" agree; '' when absent, NULL when JSON null."""
    v = obj[key]
    return (
        F.when(v.isNull(), F.lit(""))
        .when(F.is_variant_null(v), F.lit(None).cast("string"))
        .otherwise(value_text(v))
    )


def present_id_text(obj: Column, key: str = "id") -> Column:
    """The record id as text, NULL when the id is absent or JSON null."""
    v = obj[key]
    return F.when(v.isNotNull() & ~F.is_variant_null(v), value_text(v))


# Finds the next number that is written without an exponent, past strings, other numbers and long integers.
_PLAIN_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?:\.\d++)?[eE][+-]?\d++|-?\d{16,}+)*+)(-?\d++(?:\.\d++)?)'
)


def same_value_text(text: Column) -> Column:
    """One text for all JSON texts of equal value: keys sorted, numbers by value; NULL when it isn't JSON.

    Numbers are compared as doubles, but integers of 16 and more digits by all their digits.
    """
    return F.to_json(parse_json_text(F.regexp_replace(text, _PLAIN_NUMBER, "$1$2e0")))
