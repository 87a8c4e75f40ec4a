"""Parse JSON payloads strictly and convert their fields according to the API's loose typing.

Truthiness depends on the JSON type: the number ``0`` and ``false`` are falsy, while the strings
``"0"`` and ``"false"`` are not. Fields are therefore read as variants. When there are many fields,
they are read as strings instead, and the JSON type is looked up only for the rare ambiguous value.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    left,
    lit,
    map_keys,
    map_values,
    raise_error,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

VARIANT_MAP_SCHEMA = "map<string, variant>"
EMPTY_STRUCT_SCHEMA = "struct<>"

# By default the parser treats long strings, long numbers and deep nesting as corrupt records.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

_STRICT_JSON_OPTIONS = {
    **UNLIMITED_JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# String representations of the falsy values: the empty string, false and zero.
_FALSY_STRINGS = ("", "false", "0", "0.0", "-0.0")


def parse_json_object(payload: Column | str, schema: str) -> Column:
    """Parse the payload with ``schema``. Return null unless it is exactly one valid JSON object.

    ``schema`` is a map or struct of strings and variants, which can hold any JSON value. Spark's
    parser ignores trailing content after the first value, so the payload is wrapped as the first
    of two fields. Their keys are derived from the payload's own hash, so it cannot spoof them.
    """
    payload_hash = xxhash64(payload).cast("string")
    expected_keys = array(payload_hash, concat(payload_hash, lit("!")))
    wrapped = concat(
        lit('{"members":{"'),
        payload_hash,
        lit('":'),
        payload,
        lit(',"'),
        payload_hash,
        lit('!":null}}'),
    )
    parsed = from_json(
        wrapped, f"members map<string, {schema}>, damage string", _STRICT_JSON_OPTIONS
    )

    def unwrap_payload(result: Column) -> Column:
        is_valid = isnull(result["damage"]) & (
            map_keys(result["members"]) == expected_keys
        )
        return when(is_valid, get(map_values(result["members"]), 0))

    # Bind the result to a lambda variable so the JSON is not reparsed on every reference.
    return get(transform(array(parsed), unwrap_payload), 0)


def is_readable(payload: Column | str) -> Column:
    """Check whether the payload is exactly one valid JSON object."""
    return parse_json_object(payload, EMPTY_STRUCT_SCHEMA).isNotNull()


def parse_valid_records(records: DataFrame, schema: str) -> DataFrame:
    """Parse ``payload`` into ``body``, dropping records that are not exactly one valid JSON object.

    Invalid records are dropped with ``explode`` because a filter would be pushed down and reparse
    each payload. A valid object that does not fit the schema, such as one exceeding the variant
    size limit, fails the job.
    """
    error_message = concat(
        lit("a readable payload cannot be parsed: "), left("payload", lit(200))
    )
    error_if_readable = when(is_readable("payload"), raise_error(error_message))
    parsed = array_compact(
        array(coalesce(parse_json_object("payload", schema), error_if_readable))
    )
    return records.withColumn("body", explode(parsed))


def truthy_text_or_null(variant: Column) -> Column:
    """Cast a variant to string; null if it is falsy (missing, null, ``""``, false or zero)."""
    text = variant.cast("string")
    return when(_is_truthy(text, variant), text)


def filled_member(name: Column, text: Column) -> Column:
    """Like ``truthy_text_or_null``, for the ``payload`` field ``name`` already read as a string."""
    return when(
        _is_truthy(
            text, from_json("payload", VARIANT_MAP_SCHEMA, UNLIMITED_JSON_OPTIONS)[name]
        ),
        text,
    )


def payload_if_ambiguous() -> Column:
    """Return ``payload`` if ``filled_member`` may need it, otherwise null to reduce shuffle size.

    It may be needed if it contains a quoted falsy value, or a Unicode escape that could encode one.
    """
    ambiguous_substrings = [*(f'"{text}"' for text in _FALSY_STRINGS if text), "\\u00"]
    payload = col("payload")
    return when(reduce(or_, map(payload.contains, ambiguous_substrings)), payload)


def variant_to_long(variant: Column) -> Column:
    """Cast a variant to bigint; null unless it is a JSON number with no fractional part."""
    return when(~_is_string(variant), variant.cast("string").try_cast("bigint"))


def variant_to_array(variant: Column, element_type: str) -> Column:
    """Cast a variant to an array of ``element_type``; empty unless it is a JSON array."""
    return coalesce(try_variant_get(variant, "$", f"array<{element_type}>"), array())


def _is_truthy(text: Column, variant: Column) -> Column:
    return when(
        text.isin(*_FALSY_STRINGS), (text != "") & _is_string(variant)
    ).otherwise(True)


def _is_string(variant: Column) -> Column:
    return schema_of_variant(variant) == "STRING"
