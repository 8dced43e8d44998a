"""Strict, precision-preserving JSON parsing for profit cache files and service responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnmark.functions import ColumnOrName, as_column
from earnmark.functions.money import REVENUE_TYPE

JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches from the end of the previous match to the next numeric member, skipping string literals.
_NEXT_NUMBER_PATTERN = rf'\G((?:{JSON_STRING_PATTERN}|[^":]++|:(?!{JSON_WHITESPACE_PATTERN}-?[0-9]))*+:{JSON_WHITESPACE_PATTERN})({_NUMBER_PATTERN})'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_members(body: ColumnOrName) -> Column:
    """Parse a JSON object into ``array<struct<key, value>>``, keeping order and duplicate keys.

    Values are strings. Returns null unless the body is exactly one well-formed object.
    """
    # Quote numbers to preserve their precision, as Spark would otherwise parse them as doubles.
    quoted = F.regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"')
    # Spark ignores trailing content after the first value. To detect it, wrap the body in an array
    # followed by its checksum, which is the second element only if nothing comes in between.
    checksum = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit("["), quoted, F.lit(',{"seal":"'), checksum, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        F.array(parsed), lambda objects: F.get(objects, 1)["seal"] == checksum
    )
    # Failed parses are slow, so rule out most non-objects with a cheap check for a closing brace.
    return F.when(
        as_column(body).contains("}"), F.map_entries(F.get(F.get(validated, 0), 0))
    )


def get_member_value(members: ColumnOrName, key: Column) -> Column:
    """Return the value of the last member with the given key."""
    matches = F.filter(members, lambda member: member["key"] == key)
    return F.try_element_at(matches, F.lit(-1))["value"]


def extract_bare_number(body: ColumnOrName) -> Column:
    """Return the number as a string if the body is a bare JSON number, otherwise null."""
    number = F.regexp_extract(
        body,
        rf"\A{JSON_WHITESPACE_PATTERN}({_NUMBER_PATTERN}){JSON_WHITESPACE_PATTERN}\z",
        1,
    )
    return F.nullif(number, F.lit(""))


def parse_json_amount(text: ColumnOrName) -> Column:
    """Parse a JSON number, rounding half up to 8 decimal places. Null if invalid or on overflow."""
    text = as_column(text)
    # Detect near-zero values as doubles to avoid expanding an exponent like e-999999999.
    amount = F.when(F.abs(text.try_cast("double")) < 1e-9, 0).otherwise(
        text.try_cast(REVENUE_TYPE)
    )
    return F.when(text.rlike(rf"\A{_NUMBER_PATTERN}\z"), amount)
