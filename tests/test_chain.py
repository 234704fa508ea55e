"""Tests for polling and streaming jobs that share one set of tables. All mail is synthetic."""

import pyarrow.parquet as pq

from mailscope.plans.chain import MailPipeline
from mailscope.plans.detection.jobs import (
    inbox_to_alerts,
    resolve_and_alert,
    stream_inbox_to_alerts,
)
from mailscope.plans.tables.jobs import query_merged_tables
from tests.builders import (
    MAILBOX,
    make_arrow_table,
    make_feed_rows,
    make_http_hop,
    make_message,
    make_listing_page,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    database,
    collect_sorted_rows,
    run_reference_sql,
)

MAIL = [
    make_message("1-direct", "https://bad.example/a", internal_date="1000"),
    make_message(
        "2-hidden", "https://bit.ly/a https://bit.ly/dead", internal_date="2000"
    ),
    make_message("3-early", "https://late.example/", internal_date="3000"),
    make_message("4-faulty", internal_date="soon"),
]
HOPS = [
    make_http_hop("https://bit.ly/a", 301, "http://bad.example/"),
    make_http_hop("http://bad.example/", 200),
]
FEED = make_feed_rows(("domain", "bad.example"), ("domain", "late.example"))


def write_mailbox_tables(data_dir) -> str:
    return write_tables(
        data_dir,
        mailboxes=[{"source_mail": MAILBOX}],
        listing_pages=[
            make_listing_page(0, 1, [*(row["id"] for row in MAIL), "5-new"])
        ],
        mail_messages=MAIL,
        http_hops=HOPS,
        threat_feed=FEED[:1],
    )


def append_rows(data_dir: str, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        make_arrow_table(table_name, rows),
        f"{data_dir}/{table_name}.parquet/later.parquet",
    )


def count_stored_rows(work_dir) -> dict[str, int]:
    tables = ("landing", "quarantine", "formatted", "flattened", "redirects", "alerts")
    files = {name: (work_dir / name).rglob("*.parquet") for name in tables}
    return {
        name: sum(pq.read_metadata(file).num_rows for file in files[name])
        for name in tables
    }


def test_polling_stores_and_alerts_incrementally(spark, tmp_path):
    data_dir = write_mailbox_tables(tmp_path / "data")
    work_dir = tmp_path / "work"

    def collect_alert_ids(job) -> list[str]:
        return [
            mail_id
            for (mail_id,) in collect_sorted_rows(
                job(spark, data_dir, str(work_dir)), "id"
            )
        ]

    assert collect_alert_ids(inbox_to_alerts) == ["1-direct"]
    assert collect_alert_ids(resolve_and_alert) == ["2-hidden"]
    counts_before = count_stored_rows(work_dir)
    assert (
        counts_before["landing"],
        counts_before["quarantine"],
        counts_before["redirects"],
    ) == (4, 1, 2)
    assert (
        collect_alert_ids(resolve_and_alert) == []
        and count_stored_rows(work_dir) == counts_before
    )

    append_rows(data_dir, "threat_feed", FEED[1:])
    assert collect_alert_ids(inbox_to_alerts) == ["3-early"]
    assert count_stored_rows(work_dir) == counts_before | {"alerts": 3}


def test_streaming_deduplicates_polled_alerts_and_matches_late_indicators(
    spark, tmp_path
):
    data_dir = write_mailbox_tables(tmp_path / "data")
    work_dir = f"{tmp_path}/work"
    inbox_to_alerts(spark, data_dir, work_dir)
    assert collect_sorted_rows(
        stream_inbox_to_alerts(spark, data_dir, work_dir), "id"
    ) == [("1-direct",)]

    append_rows(data_dir, "threat_feed", FEED[1:])
    append_rows(
        data_dir, "mail_messages", [make_message("5-new", "https://m.bad.example/")]
    )
    assert collect_sorted_rows(
        stream_inbox_to_alerts(spark, data_dir, work_dir), "id", "indicator"
    ) == [
        ("1-direct", "bad.example"),
        ("3-early", "late.example"),
        ("5-new", "bad.example"),
    ]
    assert MailPipeline(spark, data_dir, work_dir).formatted.read().count() == 4


def test_streaming_pipeline_alerts_on_every_published_match(spark, awkward_dir):
    expected = {
        (row["source_mail"], row["id"], row["email_received_on"]): row["indicators"]
        for row in run_reference_sql("streamed_mail_alerts", awkward_dir).to_pylist()
    }
    actual = collect_sorted_rows(stream_inbox_to_alerts(spark, awkward_dir))
    assert expected and [row[:3] for row in actual] == sorted(expected)
    assert all(row[3] in expected[row[:3]] for row in actual)


def test_merged_tables_can_be_queried_by_name(spark, awkward_dir):
    reference_tables = {
        ("before", "formatted"): database(awkward_dir)
        .table("formatted_mail")
        .to_arrow_table(),
        ("before", "flattened"): run_reference_sql("rebuild_flattened", awkward_dir),
        ("after", "formatted"): run_reference_sql("merge_formatted", awkward_dir),
        ("after", "flattened"): run_reference_sql("merge_flattened", awkward_dir),
    }
    expected = []
    for table_key, reference_table in reference_tables.items():
        for position, (column_name, values) in enumerate(
            reference_table.to_pydict().items(), start=1
        ):
            data_type = "array<string>" if column_name.startswith("list_") else "string"
            non_null = [repr(value) for value in values if value is not None]
            expected.append(
                (
                    *table_key,
                    position,
                    column_name,
                    data_type,
                    len(values),
                    len(non_null),
                    len({*non_null}),
                )
            )
    assert collect_sorted_rows(query_merged_tables(spark, awkward_dir)) == sorted(
        expected
    )
    for table in ("formatted", "flattened"):
        assert_matches_sql(
            spark.sql(f"SELECT * FROM mail_{table}"), f"merge_{table}", awkward_dir
        )
