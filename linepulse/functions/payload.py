"""Column expressions for parsing JSON payloads.

The feeds distinguish a missing key, which takes a default, from an explicit null, which is an
error. Fields where this matters are parsed as VARIANT: a missing key yields SQL null, and an
explicit null yields a variant null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    ltrim,
    map_keys,
    map_values,
    nullif,
    regexp_extract,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# A fully specified ISO 8601 timestamp, which Spark can cast directly.
_FULL_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)

# Any ISO 8601 calendar date, with optional time and zone. The capture groups are year, month, day, hour,
# minute, second, fraction down to microseconds, and zone.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?([0-5]\d)(?:[.,](\d{1,6})\d*)?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def parse_documents(body: Column, document_type: str) -> Column:
    """Parse a JSON object or array of objects into an array of documents. Return null for any other body."""
    # Spark ignores anything after the first JSON value, so wrap the body in an envelope with two map entries.
    # Both use a hash of the body as a sentinel key, which the body itself cannot supply. Finding exactly those
    # two keys confirms that the body is not truncated and has no trailing content.
    is_object = ltrim(body, lit(" \t\r\n")).startswith("{")
    sentinel = xxhash64(body).cast("string")
    json_array = when(is_object, concat(lit("["), body, lit("]"))).otherwise(body)
    envelope = from_json(
        concat(
            lit('{"sealed":{"'),
            sentinel,
            lit('":'),
            json_array,
            lit(',"'),
            sentinel,
            lit('":[]}}'),
        ),
        f"sealed map<string, array<{document_type}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        documents = get(map_values(parsed.sealed), 0)
        is_intact = parsed.unreadable.isNull() & (
            map_keys(parsed.sealed) == array_repeat(sentinel, 2)
        )
        return when(
            is_intact
            & forall(documents, isnotnull)
            & ((size(documents) == 1) | ~is_object),
            documents,
        )

    # Bind the envelope to a lambda argument so it is parsed only once, however often it is referenced.
    return transform(array(envelope), unwrap_envelope)[0]


def variant_to_string(value: Column, default: str) -> Column:
    """Cast a variant to a string, returning `default` for a missing key and null for an explicit null."""
    return when(value.isNull(), default).otherwise(value.try_cast("string"))


def variant_to_integer(value: Column, default: int) -> Column:
    """Cast a variant to a bigint, returning `default` for a missing key and null for a non-integer value."""
    is_integer = schema_of_variant(value) == "BIGINT"
    return when(value.isNull(), default).when(is_integer, value.try_cast("bigint"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string, returning null if invalid. The zone defaults to UTC and the time to midnight."""

    def extract_group(group: int, default: str | None = None) -> Column:
        return coalesce(
            nullif(regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), lit("")),
            lit(default),
        )

    normalised = concat(
        concat_ws("-", extract_group(1), extract_group(2), extract_group(3)),
        lit("T"),
        concat_ws(
            ":", extract_group(4, "00"), extract_group(5, "00"), extract_group(6, "00")
        ),
        lit("."),
        extract_group(7, "0"),
        extract_group(8, "Z"),
    )
    timestamp_text = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), normalised
    )
    return timestamp_text.try_cast("timestamp")
