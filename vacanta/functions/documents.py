"""Parse landed JSON documents so that an invalid field does not affect the other fields.

Parsing with a single nested schema would return partial results for truncated documents, coerce
numbers to strings, and drop an entire array because of one invalid element. Instead, documents
are checked for completeness and parsed one level at a time, with each value read as a string.
This works for any document size and session configuration. For duplicate keys, the last value
is used.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from vacanta.functions.skills import skills_or_empty
from vacanta.schemas import DOUBLE, RAW_POSTING, STRING, STRING_ARRAY, build_schema

HTTP_OK = 200

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_END_SENTINEL = "vacanta_end_of_document"

# "12" and 12 are identical when read as strings, so JSON string values are prefixed with a tag.
_STRING_TAG = "'"
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+")({_STRING_TAIL_PATTERN})'
)


def parse_json_object(body: Column, *field_ddls: str) -> Column:
    """Parse "name type" fields into a struct; null unless the body is one complete JSON object."""
    fields = ", ".join([*field_ddls, f"{_END_SENTINEL} string"])
    return _parse_complete_json(
        body, f"struct<{fields}>", {_END_SENTINEL: _END_SENTINEL}
    )


def parse_array(body: Column) -> Column:
    """Parse the elements as strings; null unless the body is one complete JSON array."""
    return _parse_complete_json(body, "array<string>", [_END_SENTINEL])


def _parse_complete_json(body: Column, schema: str, sentinel: dict | list) -> Column:
    def unwrap(pair: Column) -> Column:
        last = F.get(pair, 1)
        parsed_sentinel = (
            F.get(last, 0) if isinstance(sentinel, list) else last[_END_SENTINEL]
        )
        return F.when(parsed_sentinel == _END_SENTINEL, F.get(pair, 0))

    # The parser ignores trailing content. Wrap the body in an array with a sentinel to detect it.
    wrapped = F.concat(F.lit("["), body, F.lit(f",{json.dumps(sentinel)}]"))
    return F.transform(
        F.array(F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def successful_body() -> Column:
    """Return the response ``body`` if its ``status`` is HTTP 200, otherwise null."""
    return F.when(F.col("status") == HTTP_OK, F.col("body"))


def tag_json_strings(body: Column) -> Column:
    """Prefix each JSON string value with the tag that ``as_string`` and ``as_number`` rely on."""
    return F.regexp_replace(body, _NEXT_STRING_VALUE_PATTERN, f"$1{_STRING_TAG}$2")


def as_string(value: Column) -> Column:
    """Return a value from a tagged document without its tag, or null if it is not a JSON string."""
    return F.when(
        value.startswith(_STRING_TAG), F.substr(value, F.lit(len(_STRING_TAG) + 1))
    )


def as_number(value: Column) -> Column:
    """Cast a value from a tagged document to double; null for non-numbers and quoted numbers."""
    return value.try_cast("double")


def is_json_object(value: Column) -> Column:
    """Check whether a value from a tagged document is a JSON object."""
    return value.startswith("{")


def parse_json_array(body: Column) -> Column:
    """Parse a JSON array with its string values tagged. Return null for any other body."""
    return parse_array(tag_json_strings(body))


def extract_raw_fields(entries_df: DataFrame) -> DataFrame:
    """Replace the ``entry`` column, a tagged JSON object, with the raw posting columns.

    Fields that are missing or have the wrong type become null.
    """

    def parse_field(field: StructField) -> Column:
        value = F.col("members")[field.name]
        if field.dataType == STRING_ARRAY:
            elements = F.from_json(
                F.when(value.startswith("["), value), STRING_ARRAY, _STRICT_JSON_OPTIONS
            )
            return skills_or_empty(F.transform(elements, as_string))
        return as_number(value) if field.dataType == DOUBLE else as_string(value)

    string_schema = build_schema(**dict.fromkeys(RAW_POSTING.names, STRING))
    return (
        entries_df.withColumn(
            "members", F.from_json("entry", string_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumns({field.name: parse_field(field) for field in RAW_POSTING})
        .drop("entry", "members")
    )
