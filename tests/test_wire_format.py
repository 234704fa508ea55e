"""Tests for JSON round trips of mail records and rejection of malformed payloads."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailscope.functions.wire import WIRE_KEYS
from mailscope.operators.landing import parse_records
from mailscope.plans.tables.jobs import republish_formatted
from mailscope.schemas import FORMATTED_MAIL_SCHEMA, LIST_COLUMNS, PASSED_RECORDS_SCHEMA
from mailscope.session import configured
from mailscope.sources.batch_log import CompactingBatchLog
from mailscope.sources.topics import FolderTopic, from_kafka_messages, to_kafka_messages
from mailscope.streaming.ingest import start_dropping_repeats
from tests.builders import (
    START,
    make_arrow_table,
    make_input_df,
    make_landing_rows,
    to_wire_json,
    make_formatted_mail,
)
from tests.support import assert_same_rows, database, collect_sorted_rows

TEXT_STRATEGY = st.none() | st.text(max_size=6)
ROW_STRATEGY = st.fixed_dictionaries(
    {name: TEXT_STRATEGY for name in FORMATTED_MAIL_SCHEMA.names}
    | {name: st.none() | st.lists(TEXT_STRATEGY, max_size=3) for name in LIST_COLUMNS}
    | {"id": st.text(max_size=6)}
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(ROW_STRATEGY, min_size=5, max_size=10))
def test_records_round_trip_through_json(spark, rows):
    messages_df = to_kafka_messages(make_input_df(spark, "formatted_mail", rows))
    parsed_df = parse_records(
        messages_df.select(F.col("value").alias("record_content"))
    )
    assert_same_rows(
        parsed_df.drop("record_content").toArrow(),
        make_arrow_table("formatted_mail", rows),
    )


def test_record_validation_matches_strict_json_parser(spark):
    # Generate every truncation and single-character deletion or insertion of a synthetic record.
    valid_json = '{"id": "a\\u00e9", "x": {"y": [1.5, true]}, "list_urls": ["u", null], "name": 12}'
    positions = range(len(valid_json) + 1)
    payloads = [valid_json[:n] for n in positions] + [
        valid_json[:n] + valid_json[n + 1 :] for n in positions
    ]
    payloads += [
        valid_json[:n] + char + valid_json[n:]
        for n in positions
        for char in '{}[]",:\\0 \t'
    ]

    def is_valid_record(payload):
        try:
            value = json.loads(payload)
        except ValueError:
            return False
        return isinstance(value, dict) and value.get("id") is not None

    landing_df = make_input_df(spark, "landing_records", make_landing_rows(*payloads))
    expected = sorted((payload,) for payload in payloads if is_valid_record(payload))
    assert collect_sorted_rows(parse_records(landing_df), "record_content") == expected
    assert (
        collect_sorted_rows(parse_records(landing_df, []), "record_content") == expected
    )


def test_payload_cannot_escape_json_envelope(spark):
    # Synthetic JSON injection attempts, followed by two valid records with a duplicate key.
    payloads = [
        '{"id":"a"}],"closed":true}',
        '{"id":"b"}],"x":[1',
        '],"values":[{"id":"k"}',
        '{"id":"c"},{}]}',
        '{"id":"d"},{"id":"e"}',
        '{"id":"i","list_urls":["a"],"list_urls":"[\\"a\\"]"}',
        '{"id":"j","list_urls":"[\\"a\\"]","list_urls":["a"]}',
    ]
    parsed_df = parse_records(
        make_input_df(spark, "landing_records", make_landing_rows(*payloads))
    )
    assert collect_sorted_rows(parsed_df, "id", "list_urls") == [
        ("i", None),
        ("j", ["a"]),
    ]


def test_deduplicates_records_within_one_published_batch(spark, tmp_path):
    records = [make_formatted_mail(f"{n:03}") for n in range(100)]
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    duplicate_id_records = [records[0], make_formatted_mail("001", "a.example")]
    topic.publish(
        make_input_df(spark, "formatted_mail", records + duplicate_id_records)
    )
    output_log = CompactingBatchLog(spark, f"{tmp_path}/passed", PASSED_RECORDS_SCHEMA)
    start_dropping_repeats(
        topic.stream(), output_log, f"{tmp_path}/state", None
    ).awaitTermination()
    expected = [("001", "changed"), *((record["id"], "new") for record in records)]
    assert collect_sorted_rows(output_log.read(), "id", "change_type") == sorted(
        expected
    )


def test_republished_payloads_match_stored_rows(spark, any_dir):
    decoded_rows = []
    for row in republish_formatted(spark, any_dir).collect():
        value = json.loads(row.record_content)
        assert list(value) == list(WIRE_KEYS.values())
        assert (value["id"], value["source_mail"]) == (row.id, row.source_mail)
        decoded_rows.append({column: value[key] for column, key in WIRE_KEYS.items()})
    expected = database(any_dir).table("formatted_mail").to_arrow_table()
    assert_same_rows(make_arrow_table("formatted_mail", decoded_rows), expected)


def test_kafka_messages_are_keyed_by_id_and_sequenced_by_offset(spark):
    record = make_formatted_mail("a", "shop.example", name="Zoë")
    sent_df = to_kafka_messages(make_input_df(spark, "formatted_mail", [record]))
    received_df = sent_df.select(
        F.col("value").cast("binary"),
        F.lit(7).alias("offset"),
        F.lit(f"{START}Z").cast("timestamp").alias("timestamp"),
    )
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        seq, payload, loaded_at = from_kafka_messages(received_df).first()
    assert sent_df.first().key == "a"
    assert (seq, json.loads(payload), loaded_at) == (
        7,
        json.loads(to_wire_json(record)),
        START,
    )
