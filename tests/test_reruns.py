"""Test that jobs that persist tables are idempotent and recover from interrupted runs."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mailscope.plans.registry import discover_jobs, has_sql
from mailscope.schemas import (
    ALERTS_SCHEMA,
    FLATTENED_MAIL_SCHEMA,
    QUARANTINED_MESSAGES_SCHEMA,
)
from mailscope.session import configured
from mailscope.sources.batch_log import BatchLog
from mailscope.sources.keyed_table import KeyedTable
from mailscope.sources.parquet import ParquetTable
from mailscope.streaming.runtime import BATCH_BYTES_SETTING
from tests import awkward_mail
from tests.builders import (
    MAILBOX,
    make_arrow_table,
    make_landing_rows,
    make_formatted_mail,
    write_tables,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    interrupted_at,
    collect_sorted_rows,
    run_reference_sql,
)

JOBS = discover_jobs()
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_") and has_sql(name)]


@pytest.mark.parametrize(
    "name",
    [
        "merge_formatted",
        "merge_flattened",
        "rebuild_flattened",
        "create_mail_tables",
        "compact_landing",
        "load_indicators",
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, name):
    JOBS[name](spark, awkward_dir, str(tmp_path))
    assert_matches_sql(JOBS[name](spark, awkward_dir, str(tmp_path)), name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["raise_alerts", "refresh_redirects", "fetch_live_redirects"]
)
def test_rerun_adds_no_rows(spark, awkward_dir, tmp_path, name):
    assert not JOBS[name](spark, awkward_dir, str(tmp_path)).isEmpty()
    assert JOBS[name](spark, awkward_dir, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("name", "appends_before_the_stop"),
    [
        ("merge_flattened", 1),
        ("stream_inbox_to_topic", 1),
        ("stream_inbox_to_topic", 2),
        ("stream_merge_formatted", 3),
        ("stream_merge_flattened", 5),
        ("stream_drop_repeats", 2),
        ("stream_alerts", 1),
        ("stream_feed_sweep", 2),
        ("stream_first_seen_hosts", 1),
        ("stream_hourly_hosts", 3),
        ("stream_sender_bursts", 6),
    ],
)
def test_crash_after_write_causes_no_data_loss_or_duplicates(
    spark, scattered_dir, tmp_path, name, appends_before_the_stop
):
    with interrupted_at(BatchLog, "append", after_calls=appends_before_the_stop):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="on purpose"
        ):
            JOBS[name](spark, scattered_dir, str(tmp_path))
    assert_matches_sql(
        JOBS[name](spark, scattered_dir, str(tmp_path)), name, scattered_dir
    )


@pytest.mark.parametrize(
    ("name", "has_state"),
    [
        ("stream_topic_to_landing", False),
        ("stream_mail_feed_matches", True),
        ("stream_drop_repeats", True),
    ],
)
def test_batch_replayed_after_lost_commit_is_not_duplicated(
    spark, scattered_dir, tmp_path, name, has_state
):
    JOBS[name](spark, scattered_dir, str(tmp_path))
    assert any(tmp_path.glob("checkpoint/state/**/*.changelog")) == has_state
    last_commit = max(tmp_path.glob("checkpoint/commits/[1-9]"))
    for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        file.unlink()
    assert_matches_sql(
        JOBS[name](spark, scattered_dir, str(tmp_path)), name, scattered_dir
    )


@pytest.fixture(scope="module")
def after_growth(spark, tmp_path_factory):
    """Return each streaming job's result after four runs, each adding a quarter of its input."""
    root = tmp_path_factory.mktemp("growing")
    tables = awkward_mail.build_tables()
    sort_keys = {
        "landing_records": "seq",
        "threat_feed": "entry_id",
        "mail_messages": "id",
    }
    source_tables = {
        name: make_arrow_table(name, tables[name]).sort_by(sort_keys[name])
        for name in sort_keys
    }

    def run_incrementally(job_name):
        source_names = (
            ["landing_records"] if job_name == "stream_alerts" else list(source_tables)
        )
        data_dir = write_tables(
            root / job_name / "data", **tables | dict.fromkeys(source_names, [])
        )
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        for chunk_index in range(4):
            for name in source_names:
                chunk_size = -(-source_tables[name].num_rows // 4)
                file = f"{data_dir}/{name}.parquet/{chunk_index}.parquet"
                pq.write_table(
                    source_tables[name].slice(chunk_index * chunk_size, chunk_size),
                    file,
                )
            result_df = JOBS[job_name](session, data_dir, f"{root}/{job_name}/work")
        return result_df.toArrow()

    with ThreadPoolExecutor(6) as pool:
        return dict(zip(STREAMING_JOBS, pool.map(run_incrementally, STREAMING_JOBS)))


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restarted_stream_processes_new_files(after_growth, awkward_dir, name):
    assert_same_rows(after_growth[name], run_reference_sql(name, awkward_dir))


@pytest.mark.parametrize("name", ["stream_topic_to_landing", "stream_first_seen_hosts"])
def test_micro_batch_size_is_configurable(spark, scattered_dir, tmp_path, name):
    files = Path(scattered_dir, "landing_records.parquet").iterdir()
    batch_bytes = sum(file.stat().st_size for file in files) // 5 + 1
    with configured(spark, {BATCH_BYTES_SETTING: str(batch_bytes)}):
        assert_matches_sql(
            JOBS[name](spark, scattered_dir, str(tmp_path)), name, scattered_dir
        )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 5


def test_end_to_end_pipeline_resumes_without_duplicate_alerts(
    spark, awkward_dir, tmp_path
):
    def run_pipeline():
        return JOBS["inbox_to_alerts"](spark, awkward_dir, str(tmp_path))

    with interrupted_at(KeyedTable, "upsert", after_calls=1):
        with pytest.raises(StreamingQueryException, match="on purpose"):
            run_pipeline()
    assert_matches_sql(run_pipeline(), "inbox_to_alerts", awkward_dir)
    assert run_pipeline().isEmpty()

    alert_log = BatchLog(spark, f"{tmp_path}/alerts", ALERTS_SCHEMA)
    assert_matches_sql(alert_log.read(), "inbox_to_alerts", awkward_dir)
    failed_df = spark.read.parquet(f"{tmp_path}/failed_fetches")
    assert collect_sorted_rows(failed_df, "id") == [
        ("body-1",),
        ("dropped",),
        ("never-fetched",),
    ]
    assert spark.read.parquet(f"{tmp_path}/inbox_counts").count() == 8
    quarantine_df = BatchLog(
        spark, f"{tmp_path}/quarantine", QUARANTINED_MESSAGES_SCHEMA
    ).read()
    reasons_df = quarantine_df.select("source_mail", "id", "reason")
    assert_matches_sql(reasons_df, "rejected_messages", awkward_dir)
    flattened_df = KeyedTable(
        spark, f"{tmp_path}/flattened", FLATTENED_MAIL_SCHEMA
    ).read()
    assert flattened_df.count() == flattened_df.distinct().count() > 0


def test_archive_rewrites_only_affected_partitions(spark, tmp_path):
    def make_mail_on_day(day, mail_id):
        return make_formatted_mail(
            mail_id, email_received_on=f"2024-01-0{day} 10:00:00"
        )

    def list_partition_files(day):
        return set(
            Path(tmp_path, "archive", f"received_day=2024-01-0{day}").glob("*.parquet")
        )

    mails = [
        make_mail_on_day(1, "stays"),
        make_mail_on_day(2, "moves"),
        make_mail_on_day(3, "changes"),
        make_mail_on_day(3, "neighbour"),
    ]
    initial_dir = write_tables(tmp_path / "before", formatted_mail=mails)
    updates_dir = write_tables(
        tmp_path / "after",
        landing_records=make_landing_rows(make_mail_on_day(4, "moves"), mails[2]),
    )
    JOBS["archive_by_day"](spark, initial_dir, str(tmp_path))
    unaffected_files = list_partition_files(1)
    affected_files = list_partition_files(3)

    counts = collect_sorted_rows(
        JOBS["archive_by_day"](spark, updates_dir, str(tmp_path))
    )
    assert counts == [
        ("2024-01-01", 1, 0, 0),
        ("2024-01-03", 2, 1, 1),
        ("2024-01-04", 1, 1, 0),
    ]
    assert (
        list_partition_files(1) == unaffected_files
        and not list_partition_files(3) & affected_files
    )
    rerun_counts = collect_sorted_rows(
        JOBS["archive_by_day"](spark, updates_dir, str(tmp_path))
    )
    assert [row[:3] for row in rerun_counts] == [row[:3] for row in counts]


def test_purge_deletes_data_of_unmonitored_mailbox(spark, tmp_path):
    def purge(*monitored):
        data_dir = write_tables(
            tmp_path / f"data-{len(monitored)}",
            mailboxes=[{"source_mail": mailbox} for mailbox in monitored],
            formatted_mail=[
                make_formatted_mail("a"),
                *[make_formatted_mail("b", source_mail="leaver")] * 2,
            ],
        )
        stats_df = JOBS["purge_unmonitored"](spark, data_dir, f"{tmp_path}/work")
        return tuple(stats_df.filter("table_name = 'formatted_mail'").first())[1:]

    assert purge(MAILBOX, "leaver") == (0, 0, 3)
    assert purge(MAILBOX) == (2, 1, 1)
    assert purge(MAILBOX) == (0, 0, 1)
    assert not any(
        b"leaver" in file.read_bytes() for file in tmp_path.glob("work/**/*.parquet")
    )


def test_interrupted_compaction_causes_no_data_loss(spark, awkward_dir, tmp_path):
    with interrupted_at(ParquetTable, "_apply"), pytest.raises(SimulatedCrash):
        JOBS["compact_landing"](spark, awkward_dir, str(tmp_path))
    for file in tmp_path.glob("landing_records/*.parquet"):
        file.unlink()
    compacted_df = JOBS["compact_landing"](spark, awkward_dir, str(tmp_path))
    assert_matches_sql(compacted_df, "compact_landing", awkward_dir)
