"""Tests for extracting records from raw messages, with hand-computed expected values.

The malformed input is synthetic.
"""

import pytest
from pyspark.sql import functions as F

from mailscope.functions import domains, times, urls
from mailscope.functions.domains import PublicSuffixes
from mailscope.operators import links, messages, records
from mailscope.plans.inbox import jobs
from mailscope.session import configured
from mailscope.sources.inputs import read_table
from mailscope.workspace import materialize
from tests.builders import (
    make_redirect_check,
    encode_base64url,
    make_input_df,
    make_message,
    make_mime_part,
    write_tables,
)
from tests.support import (
    evaluate_column_function,
    collect_sorted_rows,
    run_reference_sql,
)

SUFFIXES = PublicSuffixes(["com", "net", "ly", "uk", "co.uk", "*.ck", "!www.ck"])
LIST_COLUMNS = ("list_urls", "list_url_domains", "list_base_domains")


def make_raw_mail_df(spark, *rows):
    return make_input_df(spark, "mail_messages", list(rows))


def test_strict_sender_parsing_preserves_original_text(spark):
    expected = {
        "Ann Lee <ann@Example.com>": (
            "Ann Lee ",
            "ann@Example.com",
            "ann",
            "Example.com",
        ),
        '"Lee, Ann" < ann@x.com >': ('"Lee, Ann" ', "ann@x.com", "ann", "x.com"),
        "<ann@x.com>": ("", "ann@x.com", "ann", "x.com"),
        "\xa0ann@x.com\x1c": ("ann@x.com", "", "", ""),
        "Daemon <postmaster>": ("Daemon ", "postmaster", "", ""),
    }
    senders = [*expected, "A <b> <c@x.com>", "A <b@c@x.com>"]
    parsed_df = messages.extract_envelopes(
        make_raw_mail_df(
            spark, *(make_message(sender, sender=sender) for sender in senders)
        )
    )
    assert {row.id: row[3:7] for row in parsed_df.collect()} == expected


def test_tolerant_sender_parsing_recovers_address(spark):
    expected = {
        "Ann@X.com ": ("", "ann@x.com", "ann", "x.com"),
        '"A" <b> <C@x.com> d': ("A <b>", "c@x.com", "c", "x.com"),
        "A <b@c@x.com": ("A", "b@c@x.com", "b@c", "x.com"),
        "Nobody": ("Nobody", "", "", ""),
    }
    rows = (
        make_message(sender, headers=[("From", None), ("FROM", sender)])
        for sender in expected
    )
    parsed_df = messages.extract_senders_tolerant(make_raw_mail_df(spark, *rows))
    assert {row.id: row[2:] for row in parsed_df.collect()} == expected


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_received_time_uses_india_time_in_any_session_time_zone(spark, session_zone):
    expected = {
        "1704133799999": "2024-01-01 23:59:59",
        "1704133800000": "2024-01-02 00:00:00",
        "1710018000000": "2024-03-10 02:30:00",
        "soon": None,
        "-1": None,
    }
    with configured(spark, {"spark.sql.session.timeZone": session_zone}):
        actual = evaluate_column_function(
            spark,
            lambda epoch_millis: times.local_time_text(
                times.from_epoch_millis(epoch_millis)
            ),
            expected,
        )
    assert actual == expected


def test_received_time_supports_custom_time_zone(spark):
    parsed_df = messages.extract_envelopes(
        make_raw_mail_df(spark, make_message("a", internal_date="0")), zone="Asia/Tokyo"
    )
    assert parsed_df.first().email_recieved_on == "1970-01-01 09:00:00"


def test_decodes_bodies_and_flags_invalid_encodings(spark):
    decoded_df = messages.extract_bodies(
        make_raw_mail_df(
            spark,
            make_message("1 url-safe", data="Pz8_Pj4-"),
            make_message(
                "2 padded",
                parts=[
                    make_mime_part("text/plain", "YQ=="),
                    make_mime_part("text/html", "Yg"),
                ],
            ),
            make_message("3 no parts", data="YQ==", parts=[]),
            make_message(
                "4 nested",
                parts=[
                    make_mime_part(
                        "multipart/mixed", None, make_mime_part("text/plain", "YQ")
                    )
                ],
            ),
            make_message("5 cut", data="Y"),
            make_message("6 latin-1", data="6Q=="),
        )
    )
    assert collect_sorted_rows(decoded_df, "id", "n_pieces", "body", "fault") == [
        ("1 url-safe", 1, "???>>>", None),
        ("2 padded", 2, "ab", None),
        ("3 no parts", 0, "", None),
        ("4 nested", 0, "", None),
        ("5 cut", 1, None, "bad_base64"),
        ("6 latin-1", 1, None, "bad_utf8"),
    ]


def test_extracts_links_hosts_and_base_domains(spark):
    expected = {
        '<a href="https://A.Example.co.uk/x">': (
            ["https://A.Example.co.uk/x"],
            ["a.example.co.uk"],
            ["example"],
        ),
        "http://x.com http://x.net\xa0http://x.com": (
            ["http://x.com", "http://x.net"],
            ["x.com", "x.net"],
            ["x"],
        ),
        "www.x.com/a HTTP://X.COM": (["www.x.com/a"], [], []),
        "(https://x.com/a).": (["https://x.com/a)."], ["x.com"], ["x"]),
        "https://x.com/a,b": (["https://x.com/a"], ["x.com"], ["x"]),
        "http://b.com@a_b.x.net:84/": (
            ["http://b.com@a_b.x.net:84/"],
            ["a_b.x.net"],
            ["x"],
        ),
        "http://192.0.2.1/x": (["http://192.0.2.1/x"], ["192.0.2.1"], ["192.0.2.1"]),
        "http://[::1]:80": (["http://[::1]:80"], ["::1"], ["::1"]),
        "http://a.b.ck": (["http://a.b.ck"], ["a.b.ck"], ["a"]),
        "http://www.ck": (["http://www.ck"], ["www.ck"], ["www"]),
        "http://co.uk": (["http://co.uk"], ["co.uk"], [""]),
        "http://host.invalid": (["http://host.invalid"], ["host.invalid"], ["invalid"]),
    }
    records_df = records.build_records_strict(
        make_raw_mail_df(spark, *(make_message(body, body) for body in expected)),
        make_input_df(spark, "redirects", []),
        SUFFIXES,
    )
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(records_df, "id", *LIST_COLUMNS)
    } == expected


def test_short_links_are_replaced_in_place(spark):
    redirect_checks = [
        make_redirect_check("http://bit.ly/a", "http://old.com", 0),
        make_redirect_check("http://bit.ly/a", "http://new.com", 1),
        make_redirect_check("http://bit.ly/b", "http://new.com"),
        make_redirect_check("http://bit.ly/dead", "http://old.com", 0),
        make_redirect_check("http://bit.ly/dead", None, 1),
        make_redirect_check("http://long.net", "http://old.com"),
    ]
    body = "http://bit.ly/a http://long.net http://bit.ly/dead http://bit.ly/b"
    records_df = records.build_records_strict(
        make_raw_mail_df(spark, make_message("a", body)),
        make_input_df(spark, "redirects", redirect_checks),
        SUFFIXES,
    )
    assert collect_sorted_rows(records_df, "urls", "url_domains", "base_domain") == [
        (
            "http://new.com, http://long.net, http://bit.ly/dead, http://new.com",
            "new.com, long.net, bit.ly",
            "new, long, bit",
        )
    ]


def test_shortener_detection_uses_substring_match(spark):
    expected = {
        "https://support.com": True,
        "https://x.net/goo.gl": True,
        "http://BIT.LY": False,
    }
    assert evaluate_column_function(spark, urls.is_short, expected) == expected


def test_rejected_messages_keep_raw_row_and_first_failure_reason(spark):
    raw_df = make_raw_mail_df(
        spark,
        make_message("bad_from", sender="<<", internal_date=None),
        make_message("bad_date", sender="<@@", internal_date="soon"),
        make_message("bad_address", sender="<@@", data="Y"),
        *[make_message("bad_base64", data="Y")] * 2,
        make_message("bad_utf8", data="6Q"),
        make_message("bad_url", "[https://x.com]"),
        *[make_message("bad_url", "http://bit.ly/a", source_mail="other")] * 2,
        make_message("no From header", data="Y", headers=[("from", "<<")]),
    )
    redirects_df = make_input_df(
        spark, "redirects", [make_redirect_check("http://bit.ly/a", "http://[x.com")]
    )
    extracted_df = materialize(
        records.extract_records(records.parse_messages(raw_df), redirects_df, SUFFIXES)
    )
    rejected_df = records.rejected_messages(extracted_df, raw_df)

    invalid_df = raw_df.filter(F.col("id").startswith("bad")).distinct()
    assert collect_sorted_rows(rejected_df) == collect_sorted_rows(
        invalid_df.withColumn("reason", F.col("id"))
    )
    assert records.get_accepted_records(extracted_df).isEmpty()


def test_invalid_redirect_target_rereads_only_the_message_source_file(spark, tmp_path):
    rows = [
        make_message("faulty", "http://bit.ly/a"),
        make_message("sound", "http://x.com"),
    ]
    raw_df = read_table(
        spark, write_tables(tmp_path, 2, mail_messages=rows), "mail_messages"
    )
    redirects_df = make_input_df(
        spark, "redirects", [make_redirect_check("http://bit.ly/a", "http://[x.com")]
    )
    extracted_df = materialize(
        records.extract_records(records.parse_messages(raw_df), redirects_df, SUFFIXES)
    )
    (tmp_path / "mail_messages.parquet" / "1.parquet").write_text("no longer readable")
    rejected_df = records.rejected_messages(extracted_df, raw_df)
    assert collect_sorted_rows(rejected_df, "id", "reason") == [("faulty", "bad_url")]


def test_long_body_is_not_truncated(spark):
    expected_urls = [f"https://h{n}.com/{'x' * 200}" for n in range(5_000)]
    long_message = make_message(
        "a", data=encode_base64url(" ".join(expected_urls + expected_urls[-1:]))
    )
    actual = collect_sorted_rows(
        links.count_link_occurrences(make_raw_mail_df(spark, long_message)),
        "url_no",
        "url",
        "n_occurrences",
    )
    assert [url for _, url, _ in actual] == expected_urls
    assert actual[-1] == (5_000, expected_urls[-1], 2)


def test_oversized_suffix_list_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(domains, "MAX_SUFFIX_RULES", 2)
    rules_df = make_input_df(
        spark, "suffix_rules", [{"rule": r, "is_private": False} for r in "abc"]
    )
    with pytest.raises(ValueError, match="no public suffix list"):
        PublicSuffixes.from_table(rules_df)


def test_clean_records_match_clean_senders_and_links(spark, any_dir):
    rows = jobs.clean_records(spark, any_dir).collect()
    records_by_key = {(row.source_mail, row.id): row for row in rows}
    assert (
        len(rows)
        == len(records_by_key)
        == run_reference_sql("decode_bodies", any_dir).num_rows
    )

    for sender in run_reference_sql("clean_senders", any_dir).to_pylist():
        assert (
            sender.items()
            <= records_by_key[sender["source_mail"], sender["id"]].asDict().items()
        )
    expected = [
        tuple(row.values())
        for row in run_reference_sql("clean_links", any_dir).to_pylist()
    ]
    hosts = {
        (*key, host)
        for key, row in records_by_key.items()
        for host in row.list_url_domains
    }
    assert hosts == {(mailbox, mail_id, host) for mailbox, mail_id, _, host in expected}
    assert all(
        url in records_by_key[mailbox, mail_id].list_urls
        for mailbox, mail_id, url, _ in expected
    )
