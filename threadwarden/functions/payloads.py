"""Strict parsing and serialization of JSON messages."""

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    concat,
    from_json,
    get,
    get_json_object,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    schema_of_variant,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_UTC_MILLIS_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches a string-valued member, any other string, a brace, or the text between them.
_JSON_TOKEN_PATTERN = (
    rf'{_JSON_STRING_PATTERN}(?:\s*+:\s*+{_JSON_STRING_PATTERN})?|[{{}}]|[^"{{}}]++'
)


def parse_json_fields(payload: Column, fields: str) -> Column:
    """Parse ``fields`` from a payload. Check the result with :func:`validate_json_object`.

    Declare fields as ``string`` or ``variant``, which accept any value, so that a type mismatch
    does not mark the whole message as corrupt. ``from_json`` ignores anything after the first
    value, so the payload is parsed as the first of two array elements. The second is a checksum
    sentinel, which the parser reaches only if the payload has no trailing content.
    """
    return from_json(
        concat(
            lit('{"pair":['), payload, lit(',{"_seal":'), xxhash64(payload), lit("}]}")
        ),
        f"pair array<struct<{fields}, _seal string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def validate_json_object(payload: Column, parsed: Column) -> Column:
    """Return the parsed fields if the payload is exactly one valid JSON object, else null."""
    checksum_matches = get(parsed.pair, 1)["_seal"] == xxhash64(payload).cast("string")
    return when(parsed.corrupt.isNull() & checksum_matches, get(parsed.pair, 0))


def json_integer(value: Column, data_type: str = "bigint") -> Column:
    """Extract a JSON integer from a variant if it fits the type. ``"1"`` and ``1.0`` yield null."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", data_type)
    )


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant. Other types yield null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def to_payload(*fields: Column | str, keep_nulls: bool = False) -> Column:
    """Serialize the fields, in order, as a JSON object with UTC timestamps."""
    return to_json(
        struct(*fields),
        {**_UTC_MILLIS_OPTIONS, "ignoreNullFields": str(not keep_nulls)},
    )


def truncate_string_field(payload: Column, name: str, length: int) -> Column:
    """Truncate the top-level string field ``name`` of a JSON object to ``length`` characters.

    Edits the raw JSON so that all other members are unchanged. Falls back to a token-by-token scan
    when a single regex is not enough, because the name occurs more than once or there are escapes.
    """
    key_pattern = re.escape(json.dumps(name))
    field_pattern = rf'({key_pattern}\s*:\s*"[^"\\]{{{length}}})[^"\\]*+"'

    def make_state(text: Column, depth: Column) -> Column:
        return struct(text.alias("text"), depth.alias("depth"))

    def append_token(acc: Column, token: Column) -> Column:
        member = when(acc["depth"] == 1, concat(lit("{"), token, lit("}")))
        value = get_json_object(member, f"$['{name}']")
        truncated = btrim(
            to_json(struct(left(value, lit(length)).alias(name))), lit("{}")
        )
        depth_delta = (token == "{").cast("int") - (token == "}").cast("int")
        output_token = when(F.length(value) > length, truncated).otherwise(token)
        return make_state(concat(acc["text"], output_token), acc["depth"] + depth_delta)

    tokens = regexp_extract_all(payload, lit(_JSON_TOKEN_PATTERN), 0)
    fallback = aggregate(tokens, make_state(lit(""), lit(0)), append_token)["text"]
    is_top_level = regexp_substr(payload, lit(field_pattern)).endswith(
        concat(lit('"'), get_json_object(payload, f"$['{name}']"), lit('"'))
    )
    unambiguous = is_top_level & (regexp_count(payload, lit(key_pattern)) == 1)
    return when(unambiguous, regexp_replace(payload, field_pattern, '$1"')).otherwise(
        fallback
    )
