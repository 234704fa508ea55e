"""Schemas for every table that the library reads or writes.

Timestamps are timezone-naive and represent UTC. ``email_received_on`` is a local time string.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampNTZType()
LONG = LongType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + struct_of(**fields).fields)


# A message id is unique only within its mailbox.
MAIL_KEY = ["source_mail", "id"]
LIST_COLUMNS = ["list_urls", "list_url_domains", "list_base_domains"]

# Spark does not support recursive types, so MIME parts are declared to a fixed depth.
MIME_DEPTH = 3
_BODY_SCHEMA = struct_of(data=STRING)


def _build_mime_parts_type(depth: int) -> ArrayType:
    part_schema = struct_of(mime_type=STRING, body=_BODY_SCHEMA)
    return ArrayType(
        part_schema
        if depth == 1
        else extend_schema(part_schema, parts=_build_mime_parts_type(depth - 1))
    )


MAILBOXES_SCHEMA = struct_of(source_mail=STRING)

LISTING_PAGES_SCHEMA = struct_of(
    source_mail=STRING,
    polled_at=TIMESTAMP,
    page_no=IntegerType(),
    messages=ArrayType(struct_of(id=STRING)),
    next_page_token=STRING,
    result_size_estimate=LONG,
)

MAIL_MESSAGES_SCHEMA = struct_of(
    id=STRING,
    source_mail=STRING,
    label_ids=STRING_ARRAY,
    internal_date=STRING,
    payload=struct_of(
        headers=ArrayType(struct_of(name=STRING, value=STRING)),
        body=_BODY_SCHEMA,
        parts=_build_mime_parts_type(MIME_DEPTH),
    ),
)

QUARANTINED_MESSAGES_SCHEMA = extend_schema(MAIL_MESSAGES_SCHEMA, reason=STRING)

EXPORT_LINES_SCHEMA = struct_of(line_id=LONG, source_mail=STRING, line=STRING)

# Parts nested deeper than MIME_DEPTH are stored in a flat array, each with its path in the message.
IMPORTED_MESSAGES_SCHEMA = extend_schema(
    MAIL_MESSAGES_SCHEMA,
    deep_parts=ArrayType(struct_of(part_path=STRING, mime_type=STRING, data=STRING)),
    n_parts=IntegerType(),
)

REDIRECTS_SCHEMA = struct_of(url=STRING, final_url=STRING, checked_at=TIMESTAMP)

HTTP_HOPS_SCHEMA = struct_of(url=STRING, status_code=IntegerType(), next_url=STRING)

SUFFIX_RULES_SCHEMA = struct_of(rule=STRING, is_private=BooleanType())

LANDING_RECORDS_SCHEMA = struct_of(seq=LONG, record_content=STRING, loaded_at=TIMESTAMP)

LANDING_TABLE_SCHEMA = extend_schema(LANDING_RECORDS_SCHEMA, load_day=DateType())

COMPACTED_LANDING_SCHEMA = struct_of(
    id=STRING, seq=LONG, loaded_at=TIMESTAMP, record_content=STRING, n_dropped=LONG
)

PASSED_RECORDS_SCHEMA = extend_schema(
    LANDING_RECORDS_SCHEMA, id=STRING, change_type=STRING, digest=BinaryType()
)

FORMATTED_MAIL_SCHEMA = struct_of(
    id=STRING,
    name=STRING,
    email_address=STRING,
    username=STRING,
    domain_name=STRING,
    email_received_on=STRING,
    urls=STRING,
    url_domains=STRING,
    base_domain=STRING,
    source_mail=STRING,
    list_urls=STRING_ARRAY,
    list_url_domains=STRING_ARRAY,
    list_base_domains=STRING_ARRAY,
)

FLATTENED_MAIL_SCHEMA = struct_of(
    id=STRING,
    name=STRING,
    email_address=STRING,
    username=STRING,
    domain_name=STRING,
    source_mail=STRING,
    email_received_on=STRING,
    urls=STRING,
    url_domains=STRING,
    base_domain=STRING,
)

THREAT_FEED_SCHEMA = struct_of(
    entry_id=LONG,
    report_id=LONG,
    provider=STRING,
    type=STRING,
    value=STRING,
    listed_at=TIMESTAMP,
)

ALERTS_SCHEMA = struct_of(
    source_mail=STRING,
    id=STRING,
    email_received_on=STRING,
    n_matches=LONG,
    indicators=STRING_ARRAY,
)

SENT_ALERTS_SCHEMA = struct_of(id=STRING, source_mail=STRING, sent_at=TIMESTAMP)

MAIL_VERDICTS_SCHEMA = struct_of(
    id=STRING, source_mail=STRING, is_phishing=BooleanType(), reviewed_at=TIMESTAMP
)

INPUT_TABLE_SCHEMAS = {
    "mailboxes": MAILBOXES_SCHEMA,
    "listing_pages": LISTING_PAGES_SCHEMA,
    "mail_messages": MAIL_MESSAGES_SCHEMA,
    "redirects": REDIRECTS_SCHEMA,
    "http_hops": HTTP_HOPS_SCHEMA,
    "suffix_rules": SUFFIX_RULES_SCHEMA,
    "landing_records": LANDING_RECORDS_SCHEMA,
    "formatted_mail": FORMATTED_MAIL_SCHEMA,
    "threat_feed": THREAT_FEED_SCHEMA,
    "sent_alerts": SENT_ALERTS_SCHEMA,
    "mail_verdicts": MAIL_VERDICTS_SCHEMA,
    "landed_verdicts": MAIL_VERDICTS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "partner_feed": THREAT_FEED_SCHEMA,
}
