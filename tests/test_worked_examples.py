"""Tests that run jobs on small synthetic datasets and check hand-computed results."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from mailscope.plans.registry import discover_jobs
from tests.builders import (
    MAILBOX,
    make_arrow_table,
    make_feed_rows,
    make_http_hop,
    make_landing_rows,
    make_message,
    minutes_after_start,
    make_formatted_mail,
    make_verdict,
    write_tables,
)
from tests.support import assert_matches_sql, collect_sorted_rows

JOBS = discover_jobs()
NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner that checks a job against its reference SQL and returns its sorted rows."""

    def run_job(job_name, **tables):
        data_dir = write_tables(tmp_path, **tables)
        result_df = JOBS[job_name](spark, data_dir)
        assert_matches_sql(result_df, job_name, data_dir)
        return collect_sorted_rows(result_df)

    return run_job


def make_timestamped_feed_rows(
    *entries: tuple[str, str], listed_at: datetime = NOON
) -> list[dict]:
    return [row | {"listed_at": listed_at} for row in make_feed_rows(*entries)]


def test_anchor_mismatch(run):
    anchor_attributes = [
        """title='href="http://bank.test"' href="http://evil.test/\"""",
        """title="x href=" HREF=" http://evil.test/ " href="http://bank.test\"""",
        """x=href="http://bank.test" href="http://evil.test/\"""",
        """data-href="http://evil.test" href="http://BANK.test/login\"""",
        """href='http://evil.test/'""",
    ]
    html = "".join(f"<a {attrs}>http://bank.test</a>" for attrs in anchor_attributes)
    actual = run("anchor_mismatch", mail_messages=[make_message("a", html)] * 2)
    assert actual == [(MAILBOX, "a", "bank.test", "evil.test", 3)]


def test_retro_hunt(run):
    # Noon in UTC is 17:30 in the mail's local time.
    mail = [
        make_formatted_mail(
            "before", "m.b.test", "a.test", email_received_on="2024-03-01 17:28:30"
        ),
        make_formatted_mail(
            "same-moment", "a.test", email_received_on="2024-03-01 17:30:00"
        ),
        make_formatted_mail(
            "one-known", "a.test", "old.test", email_received_on="2024-03-01 10:00:00"
        ),
        make_formatted_mail(
            "no-time", "a.test", email_received_on="2024-02-30 10:00:00"
        ),
    ]
    feed_rows = make_timestamped_feed_rows(
        ("domain", "b.test"), ("domain", "a.test"), ("domain", "old.test")
    )
    feed_rows[2]["listed_at"] = datetime(2024, 1, 1)
    assert run("retro_hunt", formatted_mail=mail, threat_feed=feed_rows) == [
        (MAILBOX, "before", "a.test", datetime(2024, 3, 1, 11, 58, 30), NOON, 90)
    ]


def test_alert_audit(run):
    mail = [
        *(make_formatted_mail(mail_id, "bad.test") for mail_id in "abc"),
        make_formatted_mail("d"),
        make_formatted_mail("quiet"),
    ]
    sent = [("b", 1), ("b", 1), ("c", 3), ("c", 2), ("d", 4), ("d", 5), ("e", 6)]
    alert_rows = [
        {"id": mail_id, "source_mail": MAILBOX, "sent_at": minutes_after_start(minutes)}
        for mail_id, minutes in sent
    ]
    feed_rows = make_timestamped_feed_rows(("domain", "bad.test"))
    assert run(
        "alert_audit",
        formatted_mail=mail,
        threat_feed=feed_rows,
        sent_alerts=alert_rows,
    ) == [
        (MAILBOX, "a", "missing", 0, None),
        (MAILBOX, "b", "ok", 1, minutes_after_start(1)),
        (MAILBOX, "c", "repeated", 2, minutes_after_start(2)),
        (MAILBOX, "d", "unfounded", 2, minutes_after_start(4)),
        (MAILBOX, "e", "not_stored", 1, minutes_after_start(6)),
    ]


def test_host_risk_spread(run):
    mail = [
        make_formatted_mail("a", "bad.test", sender="X@s.test"),
        make_formatted_mail("b", "near.test", sender="x@s.test"),
    ]
    mail += [
        make_formatted_mail("c", "far.test", sender="y@s.test"),
        make_formatted_mail("d", "alone.test", sender=""),
    ]
    actual = run(
        "host_risk_spread",
        formatted_mail=mail,
        threat_feed=make_timestamped_feed_rows(("domain", "bad.test")),
    )
    # Each iteration updates the risk r to 0.85 * (1 + r) / 2, which gives a geometric series.
    expected_risk = pytest.approx(0.425 * (1 - 0.425**10) / 0.575)
    assert actual == [
        ("bad.test", True, 1),
        ("far.test", False, 0),
        ("near.test", False, expected_risk),
    ]


def test_follow_redirects(run):
    hops = [
        make_http_hop("a", 301, "b"),
        make_http_hop("b", 308, "c"),
        make_http_hop("c", 404, "a"),
        make_http_hop("d", 302),
    ]
    hops += [
        make_http_hop("e", 307, "nowhere"),
        make_http_hop("f", None),
        make_http_hop("g", 303, "g"),
    ]
    assert run("follow_redirects", http_hops=hops) == [
        ("a", "resolved", "c", 404, 2),
        ("b", "resolved", "c", 404, 1),
        ("c", "resolved", "c", 404, 0),
        ("d", "resolved", "d", 302, 0),
        ("e", "unreachable", None, None, 1),
        ("f", "unreachable", None, None, 0),
        ("g", "too_many", None, None, 30),
    ]


def test_embedded_domains(run):
    mail = [make_formatted_mail(f"bank-{n}", "www.bank.example") for n in range(5)]
    mail += [make_formatted_mail(f"shop-{n}", "shop.example") for n in range(4)]
    mail += [
        make_formatted_mail(
            "lure",
            "Bank.example.evil.test.",
            "shop.example.evil.test",
            "bank.evil.test",
        )
    ]
    rules = [{"rule": rule, "is_private": False} for rule in ("example", "test")]
    assert run("embedded_domains", formatted_mail=mail, suffix_rules=rules) == [
        ("bank.example.evil.test", "evil.test", "bank.example", 1, 5)
    ]


def test_noisy_indicators(run):
    mail = [
        make_formatted_mail(mail_id, "noisy.test" if mail_id < "e" else "even.test")
        for mail_id in "abcdef"
    ]
    verdicts = [
        make_verdict("a", True),
        make_verdict("a", False, 1),
        make_verdict("b", False),
        make_verdict("c", True),
    ]
    verdicts += [
        make_verdict("d", None),
        make_verdict("e", False),
        make_verdict("f", True),
    ]
    feed_rows = make_timestamped_feed_rows(
        ("domain", "noisy.test"), ("domain", "even.test")
    )
    actual = run(
        "noisy_indicators",
        formatted_mail=mail,
        threat_feed=feed_rows,
        mail_verdicts=verdicts,
    )
    assert actual == [("noisy.test", 4, 3, 2, pytest.approx(2 / 3))]


def test_sender_address_matches(run):
    mail = [
        make_formatted_mail("a", sender="Eve@Free.test"),
        make_formatted_mail("b", sender="", name=" eve@free.test"),
    ]
    mail += [
        make_formatted_mail("c", sender="steve@free.test"),
        make_formatted_mail("d", name="eve@free.test"),
    ]
    feed_rows = make_timestamped_feed_rows(
        ("email-src", " EVE@free.test"), ("email-src", "eve@free.test")
    )
    assert run(
        "sender_address_matches", formatted_mail=mail, threat_feed=feed_rows
    ) == [(MAILBOX, mail_id, "eve@free.test", 2, NOON) for mail_id in "ab"]


def test_repaired_indicators(run):
    mail = [
        make_formatted_mail("a", "m.one.test", sender="x@two.test"),
        make_formatted_mail("b", "three.test"),
    ]
    mail += [
        make_formatted_mail("caught-anyway", "one.test", "plain.test"),
        make_formatted_mail("c", "four.test"),
    ]
    partner_feed_rows = make_timestamped_feed_rows(
        ("domain", "One[DOT]test"),
        ("url", "hxxps[://]two(.)test[:]8080/login"),
        ("domain|ip", "three{.}test|192.0.2.1"),
        ("domain|ip", "|192.0.2.1"),
        ("domain", "four[[.]]test"),
    )
    tables = {
        "threat_feed": make_timestamped_feed_rows(("domain", "plain.test")),
        "partner_feed": partner_feed_rows,
    }
    assert run("repaired_indicators", formatted_mail=mail, **tables) == [
        (MAILBOX, "a", "link", "m.one.test", "one.test", NOON),
        (MAILBOX, "a", "sender", "two.test", "two.test", NOON),
        (MAILBOX, "b", "link", "three.test", "three.test", NOON),
    ]


def test_late_record_merges_two_multi_day_bursts(spark, tmp_path):
    records = [
        make_formatted_mail(
            str(n),
            email_received_on=str(minutes_after_start(30 * n)),
            source_mail=f"box{n % 2}",
        )
        for n in range(400)
    ]
    late_rows = make_landing_rows(records.pop(200), first_seq=999)
    data_dir = write_tables(
        tmp_path / "data", landing_records=make_landing_rows(*records)
    )
    assert JOBS["stream_sender_bursts"](spark, data_dir, str(tmp_path)).count() == 2
    late_file_path = f"{data_dir}/landing_records.parquet/later.parquet"
    pq.write_table(make_arrow_table("landing_records", late_rows), late_file_path)
    assert collect_sorted_rows(
        JOBS["stream_sender_bursts"](spark, data_dir, str(tmp_path))
    ) == [
        (
            "bob@shop.example",
            minutes_after_start(0),
            minutes_after_start(30 * 399),
            400,
            2,
        )
    ]
