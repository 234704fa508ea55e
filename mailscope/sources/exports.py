"""Read and write mailbox exports: raw messages as JSON Lines, with mail API or snake_case fields.

MIME parts can nest to any depth, which no Spark type can represent, and Spark's JSON reader coerces
mistyped values to strings instead of reporting them. Each line is therefore validated in Python
and converted to the declared schema.
"""

import json
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from mailscope.schemas import (
    IMPORTED_MESSAGES_SCHEMA,
    MAIL_MESSAGES_SCHEMA,
    MIME_DEPTH,
    STRING,
    extend_schema,
)
from mailscope.session import pickle_module_by_value
from mailscope.sources.inputs import build_file_stream_reader

# Valid lines populate the message columns. Rejected lines keep their raw text and get a reason.
PARSED_LINES_SCHEMA = extend_schema(
    IMPORTED_MESSAGES_SCHEMA, reason=STRING, line=STRING
)

# Maps snake_case column names to the mail API's field names.
_API_FIELD_NAMES = {
    "label_ids": "labelIds",
    "internal_date": "internalDate",
    "mime_type": "mimeType",
}
_PARSE_BATCH_SIZE = 1_024


def write_exports(messages_df: DataFrame, path: str) -> None:
    """Write raw messages as export files, omitting null fields."""
    export_df = messages_df.select(*MAIL_MESSAGES_SCHEMA.names)
    export_df.write.json(path, mode="overwrite", ignoreNullFields=True)


def read_written_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_exports`` output with the declared schema, failing on malformed records."""
    return spark.read.schema(MAIL_MESSAGES_SCHEMA).json(path, mode="FAILFAST")


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of export files and parse them with ``parse_lines``.

    The mailbox comes from an enclosing ``source_mail=<address>`` folder, falling back to the line's
    ``source_mail`` field. Messages with neither are rejected with the reason ``no_mailbox``.
    """
    return _parse_files(spark.read.text(path, recursiveFileLookup=True))


def stream_exports(spark: SparkSession, path: str, bytes_per_batch: int) -> DataFrame:
    """Stream export files as they arrive, with the same output as ``read_exports``."""
    return _parse_files(
        build_file_stream_reader(spark, bytes_per_batch).text(
            path, recursiveFileLookup=True
        )
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``(source_mail, line)`` into ``PARSED_LINES_SCHEMA``; other columns pass through.

    ``reason`` names the first failed check, in order: ``no_content``, ``no_object``, ``no_id``,
    ``bad_shape`` (a known field has the wrong type) and ``no_mailbox``.
    """
    passthrough_schema = lines_df.drop("source_mail", "line").schema
    arrow_type = pa.struct(to_arrow_schema(PARSED_LINES_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PARSE_BATCH_SIZE):
                chunk = batch.slice(start, _PARSE_BATCH_SIZE)
                rows = map(
                    _parse_line,
                    chunk["source_mail"].to_pylist(),
                    chunk["line"].to_pylist(),
                )
                columns = [
                    *chunk.select(passthrough_schema.names).columns,
                    *pa.array(rows, arrow_type).flatten(),
                ]
                yield pa.record_batch(
                    columns, passthrough_schema.names + PARSED_LINES_SCHEMA.names
                )

    pickle_module_by_value(__name__)
    return lines_df.mapInArrow(
        parse_batches,
        extend_schema(
            passthrough_schema, **{f.name: f.dataType for f in PARSED_LINES_SCHEMA}
        ),
    )


def get_valid_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return parsed_df.where(F.col("reason").isNull()).drop("reason", "line")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, mailbox and ``reason``."""
    message_columns = set(IMPORTED_MESSAGES_SCHEMA.names) - {"source_mail"}
    return parsed_df.where(F.col("reason").isNotNull()).drop(*message_columns)


def _parse_files(text_df: DataFrame) -> DataFrame:
    partition_value = F.regexp_extract(
        "_metadata.file_path", "/source_mail=([^/]+)/", 1
    )
    mailbox = F.url_decode(
        F.replace(F.nullif(partition_value, F.lit("")), F.lit("+"), F.lit("%2B"))
    )
    return parse_lines(
        text_df.select(mailbox.alias("source_mail"), F.col("value").alias("line"))
    )


def _parse_line(mailbox: str | None, line: str | None) -> dict:
    def reject(reason: str) -> dict:
        return {"source_mail": mailbox, "line": line, "reason": reason}

    if not line:
        return reject("no_content")
    try:
        # No known field is numeric, so parse integers as floats to avoid the int digit limit.
        # NaN and Infinity are not valid JSON; parse_constant=int rejects them.
        raw = json.loads(line, parse_int=float, parse_constant=int)
    except (ValueError, RecursionError):
        raw = None
    if not isinstance(raw, dict):
        return reject("no_object")
    if not isinstance(raw.get("id"), str):
        return reject("no_id")
    try:
        message = _parse_message(raw)
        source_mail = (
            _get_field(raw, "source_mail", str) if mailbox is None else mailbox
        )
    except TypeError:
        return reject("bad_shape")
    return (
        reject("no_mailbox")
        if source_mail is None
        else message | {"source_mail": source_mail}
    )


def _parse_message(raw: dict) -> dict:
    message = {name: _get_field(raw, name, str) for name in ("id", "internal_date")}
    message |= {
        "label_ids": _elements(raw, "label_ids", str),
        "deep_parts": [],
        "n_parts": 0,
    }
    source = _get_field(raw, "payload", dict)
    if source is None:
        return message
    headers = _elements(source, "headers", dict)
    message["payload"] = {
        "headers": headers
        and [_get_string_fields(header, "name", "value") for header in headers],
        "body": _get_string_fields(_get_field(source, "body", dict), "data"),
    }
    queue = deque([(source, message["payload"], ())])
    while queue:
        source, target, path = queue.popleft()
        parts = _elements(source, "parts", dict)
        target["parts"] = parts and [
            _get_string_fields(part, "mime_type") for part in parts
        ]
        message["n_parts"] += len(parts or ())
        for position, (part, parsed_part) in enumerate(
            zip(parts or (), target["parts"] or ()), 1
        ):
            if part is not None:
                parsed_part["body"] = _get_string_fields(
                    _get_field(part, "body", dict), "data"
                )
                part_path = (*path, str(position))
                queue.append((part, parsed_part, part_path))
                if len(part_path) > MIME_DEPTH:
                    deep_part = {
                        "part_path": ".".join(part_path),
                        "mime_type": parsed_part["mime_type"],
                    }
                    message["deep_parts"].append(
                        deep_part | (parsed_part["body"] or {})
                    )
    return message


def _get_string_fields(source: dict | None, *names: str) -> dict | None:
    return (
        None
        if source is None
        else {name: _get_field(source, name, str) for name in names}
    )


def _elements(source: dict, name: str, element_type: type) -> list | None:
    items = _get_field(source, name, list)
    return items and [_validate_value(item, element_type) for item in items]


def _get_field(source: dict, name: str, expected_type: type) -> object:
    value = source.get(_API_FIELD_NAMES.get(name))
    return _validate_value(source.get(name) if value is None else value, expected_type)


def _validate_value(value: object, expected_type: type) -> object:
    if value is not None and not isinstance(value, expected_type):
        raise TypeError(f"expected {expected_type.__name__}")
    # JSON allows unpaired surrogates, which cannot be encoded as UTF-8.
    return value.encode(errors="replace").decode() if isinstance(value, str) else value
