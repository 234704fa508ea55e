"""Tests for the CLI and the streaming pipeline behind its watch command."""

import json
import re

import pyarrow.parquet as pq
import pytest

from mailscope.__main__ import main
from mailscope.plans.chain import MailPipeline
from mailscope.plans.continuous import watch_exports
from mailscope.plans.registry import discover_jobs
from tests.builders import (
    MAILBOX,
    make_arrow_table,
    make_feed_rows,
    make_landing_rows,
    make_message,
    make_formatted_mail,
    write_tables,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())


def test_run_writes_job_output(spark, awkward_dir, tmp_path):
    output_path = f"{tmp_path}/result"
    main(
        [
            "run",
            "raise_alerts",
            awkward_dir,
            "--work-dir",
            str(tmp_path),
            "--output",
            output_path,
        ]
    )
    assert_matches_sql(spark.read.parquet(output_path), "raise_alerts", awkward_dir)


def test_sql_queries_merged_table(spark, tmp_path, capsys):
    tables = {
        "formatted_mail": [make_formatted_mail("a")],
        "landing_records": make_landing_rows(make_formatted_mail("a", name="Zoe")),
    }
    main(
        [
            "run",
            "merge_formatted",
            write_tables(tmp_path, **tables),
            "--work-dir",
            str(tmp_path),
        ]
    )
    capsys.readouterr()
    main(["sql", str(tmp_path), "SELECT name FROM mail_formatted"])
    assert re.findall(r"\w+", capsys.readouterr().out) == ["name", "Zoe"]


def test_run_rejects_work_dir_for_stateless_job(awkward_dir):
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(["run", "inbox_counts", awkward_dir, "--work-dir", "anywhere"])


def test_watch_alerts_once_across_restart_and_picks_up_feed_updates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        mailboxes=[{"source_mail": MAILBOX}],
        threat_feed=make_feed_rows(("domain", "bad.example")),
    )
    export_dir = tmp_path / "exports"
    work_dir = f"{tmp_path}/work"
    export_dir.mkdir()
    phishing_message = make_message("lure", "https://m.bad.example/login")

    def write_export(filename, *messages):
        staging_path = tmp_path / filename
        staging_path.write_text("".join(json.dumps(row) + "\n" for row in messages))
        staging_path.rename(export_dir / filename)

    early_message = make_message("early", "https://new.example/a")
    write_export(
        "first.json",
        phishing_message,
        early_message,
        make_message("note", "https://shop.example/"),
        ["no message"],
    )
    main(["watch", str(export_dir), data_dir, work_dir, "--once"])

    queries = watch_exports(
        spark, str(export_dir), data_dir, work_dir, interval="1 second"
    )
    try:
        feed_update = make_arrow_table(
            "threat_feed", make_feed_rows(("domain", "new.example"))
        )
        pq.write_table(feed_update, f"{data_dir}/threat_feed.parquet/later.parquet")
        write_export(
            "second.json",
            phishing_message,
            make_message("note", "https://new.example/"),
        )
        for query in queries:
            # Wait twice: a poll that started just before the files arrived can end the first wait.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    pipeline = MailPipeline(spark, data_dir, work_dir)
    expected_alerts = [
        ("early", ["new.example"]),
        ("lure", ["bad.example"]),
        ("note", ["new.example"]),
    ]
    assert (
        collect_sorted_rows(pipeline.alerts.read(), "id", "indicators")
        == expected_alerts
    )
    expected_hosts = [
        ("early", "new.example"),
        ("lure", "m.bad.example"),
        ("note", "new.example"),
    ]
    assert (
        collect_sorted_rows(pipeline.formatted.read(), "id", "url_domains")
        == expected_hosts
    )
    rejected_df = spark.read.parquet(f"{work_dir}/imported").dropna(subset="reason")
    assert collect_sorted_rows(rejected_df, "reason", "line") == [
        ("no_object", '["no message"]')
    ]
