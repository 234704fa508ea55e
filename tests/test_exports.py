"""Tests for importing mail service exports and matching attachments. All input is synthetic."""

import hashlib
import json

from mailscope.operators.attachments import match_file_hashes
from mailscope.plans.inbox.jobs import import_service_exports
from mailscope.schemas import MAIL_MESSAGES_SCHEMA
from mailscope.sources import exports
from tests import awkward_mail
from tests.builders import (
    MAILBOX,
    make_arrow_table,
    encode_base64url,
    make_feed_rows,
    make_input_df,
    make_message,
    make_mime_part,
    write_tables,
)
from tests.support import collect_sorted_rows


def as_service_writes(row: dict) -> str:
    line = json.dumps(
        {name: value for name, value in row.items() if name != "source_mail"}
    )
    for snake_case, camel_case in [
        ("label_ids", "labelIds"),
        ("internal_date", "internalDate"),
    ]:
        line = line.replace(snake_case, camel_case)
    return line.replace("mime_type", "mimeType")


def make_line_rows(*lines: str | None) -> list[dict]:
    return [
        {"line_id": n, "source_mail": MAILBOX, "line": line}
        for n, line in enumerate(lines)
    ]


def nest_mime_part(part: dict, depth: int) -> dict:
    return (
        nest_mime_part(make_mime_part("message/rfc822", None, None, part), depth - 1)
        if depth
        else part
    )


def test_camel_case_and_snake_case_exports_parse_to_same_messages(spark, tmp_path):
    messages = awkward_mail.build_tables()["mail_messages"]
    partition_dir = tmp_path / "source_mail=a+b@corp.example"
    partition_dir.mkdir()
    (partition_dir / "service.json").write_text(
        "\n".join(map(as_service_writes, messages))
    )
    (tmp_path / "ours.json").write_text(
        "\n".join([*map(json.dumps, messages), '{"id":"x"}', "{"])
    )

    parsed_df = exports.read_exports(spark, str(tmp_path))
    service_messages = [row | {"source_mail": "a+b@corp.example"} for row in messages]
    actual = (
        exports.get_valid_messages(parsed_df)
        .select(*MAIL_MESSAGES_SCHEMA.names)
        .toArrow()
        .to_pylist()
    )
    expected = make_arrow_table(
        "mail_messages", messages + service_messages
    ).to_pylist()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    expected_rejects = [("no_mailbox", '{"id":"x"}'), ("no_object", "{")]
    assert (
        collect_sorted_rows(exports.get_rejected_lines(parsed_df), "reason", "line")
        == expected_rejects
    )


def test_every_line_is_imported_or_quarantined(spark, tmp_path):
    nested_message = make_message(
        "deep",
        parts=[
            make_mime_part("text/plain", encode_base64url("Hi")),
            nest_mime_part(make_mime_part("a", None), 12),
        ],
    )
    valid_lines = {
        as_service_writes(nested_message): (
            "deep",
            ["INBOX"],
            nested_message["internal_date"],
            2,
            26,
            "Hi",
        ),
        '{"id":1,"id":"","labelIds":null,"label_ids":[null],"x":1}': (
            "",
            [None],
            None,
            0,
            0,
            "",
        ),
        '{"id":"\\ud800","internalDate":"5","internal_date":6}': (
            "?",
            None,
            "5",
            0,
            0,
            "",
        ),
    }
    invalid_lines = {
        None: "no_content",
        "": "no_content",
        " ": "no_object",
        '{"id":"a"}{"id":"b"}': "no_object",
        '{"id":"a","x":NaN}': "no_object",
        "[" * 100_000: "no_object",
        '{"ID":"a","labelIds":1}': "no_id",
        '{"id":"a","internalDate":5}': "bad_shape",
        '{"id":"a","payload":{"headers":["From"]}}': "bad_shape",
        as_service_writes(
            make_message("a", parts=[nest_mime_part(make_mime_part("a", False), 9)])
        ): "bad_shape",
    }
    data_dir = write_tables(
        tmp_path / "data", export_lines=make_line_rows(*valid_lines, *invalid_lines)
    )
    actual = collect_sorted_rows(import_service_exports(spark, data_dir, str(tmp_path)))
    assert [row[2:] for row in actual] == [
        *((None, *row) for row in valid_lines.values()),
        *((reason, *[None] * 6) for reason in invalid_lines.values()),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/unreadable_lines").select(
        "line", "reason"
    )
    assert dict(quarantined_df.collect()) == invalid_lines
    assert import_service_exports(spark, write_tables(tmp_path / "empty")).isEmpty()


def test_file_hashes_match_at_any_nesting_depth(spark):
    content = b"\xff\x00 made-up file"
    data = encode_base64url(content)
    digest = hashlib.sha256(content).hexdigest()
    attachment = make_mime_part("application/pdf", data)
    parts = [
        make_mime_part("x", "not base64!", attachment),
        make_mime_part(None, data.rstrip("=")),
        make_mime_part("x", ""),
    ]
    parts += [
        nest_mime_part(attachment, 2),
        nest_mime_part(attachment, 3),
        make_mime_part("x", encode_base64url(content + b"!")),
    ]
    line = as_service_writes(make_message("a", data=data, parts=parts))
    lines_df = make_input_df(spark, "export_lines", make_line_rows(line, line))
    messages_df = exports.get_valid_messages(exports.parse_lines(lines_df))
    feed_rows = make_feed_rows(
        ("domain", digest),
        ("sha256", f" {digest.upper()} "),
        ("sha256", digest),
        ("sha256", hashlib.sha256(b"").hexdigest()),
    )
    assert collect_sorted_rows(
        match_file_hashes(messages_df, make_input_df(spark, "threat_feed", feed_rows))
    ) == [
        (MAILBOX, "a", part_path, digest, len(content), feed_rows[1]["listed_at"])
        for part_path in ("1.1", "2", "4.2.2", "5.2.2.2")
    ]
