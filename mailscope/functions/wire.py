"""JSON serialization and deserialization of the mail records sent over the topic."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType, VariantType

from mailscope.functions.binding import let
from mailscope.schemas import (
    FORMATTED_MAIL_SCHEMA,
    LIST_COLUMNS,
    STRING,
    STRING_ARRAY,
    extend_schema,
    struct_of,
)

# Two columns use different keys in the wire format. Consumers rely on the misspelling.
_WIRE_KEY_OVERRIDES = {
    "email_received_on": "email_recieved_on",
    "base_domain": "base_domains",
}
WIRE_KEYS = {
    column: _WIRE_KEY_OVERRIDES.get(column, column)
    for column in FORMATTED_MAIL_SCHEMA.names
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# The key is random so that a payload cannot spoof the frame it is wrapped in for parsing.
_FRAME_KEY = f"frame_{secrets.token_hex(8)}"


def wire_columns() -> list[Column]:
    """Return the formatted table's columns aliased to their wire format keys."""
    return [F.col(column).alias(key) for column, key in WIRE_KEYS.items()]


def encode_record() -> Column:
    """Serialize a formatted row as single-line JSON with all 13 keys, including null fields."""
    return F.to_json(F.struct(*wire_columns()), {"ignoreNullFields": "false"})


def decode_record(payload: Column, columns: Sequence[str]) -> Column:
    """Deserialize ``payload`` into a struct of the given formatted table ``columns``.

    The result is null unless the payload is exactly one valid JSON object. Keys must match
    exactly, and duplicate keys use the last value. Non-string values are converted to their
    JSON text, and array fields are null unless the value is a JSON array.
    """
    typed_schema = struct_of(
        **{WIRE_KEYS[name]: FORMATTED_MAIL_SCHEMA[name].dataType for name in columns}
    )
    string_schema = struct_of(**{WIRE_KEYS[name]: STRING for name in columns})

    def recover_record(typed_frame: Column, string_record: Column) -> Column:
        def recover_field(key: str) -> Column:
            if key not in LIST_COLUMNS:
                return string_record[key]
            items = F.get(typed_frame[_FRAME_KEY], 0)[key]
            # With duplicate keys, the last value may be a string encoding of an earlier array.
            last_value = F.from_json(payload, struct_of(**{key: VariantType()}))[key]
            is_string = F.schema_of_variant(last_value).eqNullSafe("STRING")
            return F.when(
                F.from_json(string_record[key], STRING_ARRAY) == items,
                F.when(~is_string, items),
            )

        return F.when(
            string_record.isNotNull(),
            F.struct(*(recover_field(key).alias(key) for key in typed_schema.names)),
        )

    def extract_with_fallback(typed_frame: Column) -> Column:
        # Spark reports array type mismatches and malformed JSON identically. An all-string schema
        # cannot have type mismatches, so reparsing these few rows distinguishes the two cases.
        string_record = let(
            _parse_framed(payload, string_schema), _extract_single_object
        )
        fallback_record = let(
            string_record, lambda parsed: recover_record(typed_frame, parsed)
        )
        return F.coalesce(_extract_single_object(typed_frame), fallback_record)

    record = let(_parse_framed(payload, typed_schema), extract_with_fallback)
    return record.cast(StructType([FORMATTED_MAIL_SCHEMA[name] for name in columns]))


def _parse_framed(payload: Column, schema: StructType) -> Column:
    """Parse ``payload`` as the first element of an array, followed by an end sentinel.

    The sentinel detects trailing content, which ``from_json`` would otherwise ignore.
    """
    prefix = f'{{"{_FRAME_KEY}":['
    suffix = f',{{"{_FRAME_KEY}":true}}]}}'
    element_schema = extend_schema(schema, **{_FRAME_KEY: BooleanType()})
    frame_schema = struct_of(**{_FRAME_KEY: ArrayType(element_schema)}, damage=STRING)
    return F.from_json(
        F.concat(F.lit(prefix), payload, F.lit(suffix)), frame_schema, _STRICT_JSON
    )


def _extract_single_object(frame: Column) -> Column:
    is_valid = frame["damage"].isNull() & F.get(frame[_FRAME_KEY], 1)[_FRAME_KEY]
    return F.when(is_valid, F.get(frame[_FRAME_KEY], 0).dropFields(_FRAME_KEY))
