"""Test that stored tables stay consistent across repeated and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mailscope import workspace
from mailscope.operators.landing import parse_records
from mailscope.operators.merging import get_latest_records
from mailscope.schemas import STRING, struct_of
from mailscope.session import configured
from mailscope.sources import catalog, keyed_table
from mailscope.sources.batch_log import BatchLog, CompactingBatchLog
from mailscope.sources.keyed_table import KeyedTable
from mailscope.sources.parquet import ParquetTable
from tests.builders import make_input_df, make_landing_rows, make_formatted_mail
from tests.support import SimulatedCrash, interrupted_at, collect_sorted_rows

ID_VALUE_SCHEMA = struct_of(id=STRING, value=STRING)


def make_versions_df(spark, *rows):
    row_type = pa.struct({"id": pa.string(), "value": pa.string(), "seq": pa.int64()})
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, row_type))
    ).coalesce(1)


def count_shuffled_rows(df):
    """Execute ``df`` and return the total shuffle records written. Requires AQE to be disabled."""

    def count_records_written(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )
        return child_total + (
            metric.get().value() if node.nodeName() == "Exchange" else 0
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def test_upsert_keeps_highest_seq_regardless_of_arrival_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA)
    table.create_if_absent(
        make_versions_df(spark, *[("kept", "x", 0)] * 2, *[("a", "start", 0)] * 2)
    )
    table.upsert(
        make_versions_df(spark, ("a", "new-1", 5), ("a", "new-2", 5), ("b", "old", -1))
    )
    table.upsert(make_versions_df(spark, ("a", "stale", 4), ("b", "new", 0)))
    table.upsert(make_versions_df(spark, ("a", "stale", 4), ("b", "new", 0)))
    expected = [
        ("a", "new-1"),
        ("a", "new-2"),
        ("b", "new"),
        ("kept", "x"),
        ("kept", "x"),
    ]
    assert collect_sorted_rows(table.read()) == expected


def test_compaction_preserves_rows_and_tombstones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, fold_after=2)
    table.create_if_absent()
    table.upsert(make_versions_df(spark, ("a", "first", 1), ("b", "first", 5)))
    table.upsert(
        make_versions_df(spark), replaced=make_versions_df(spark, ("a", None, 3))
    )
    table.upsert(
        make_versions_df(spark, ("a", "late", 2), ("b", "late", 2), ("c", "late", 2))
    )
    assert collect_sorted_rows(table.read()) == [("b", "first"), ("c", "late")]
    table.upsert(make_versions_df(spark, ("a", "later", 2)))
    assert len(table.obsolete_folders()) == 3
    assert collect_sorted_rows(table.read()) == [("b", "first"), ("c", "late")]


def test_repeated_upserts_keep_batch_count_bounded_without_full_rewrite(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, fold_after=4)
    expected = {str(key): "start" for key in range(400)}
    table.create_if_absent(
        make_versions_df(spark, *((*row, 0) for row in expected.items()))
    )
    for seq in range(50):
        changes = {str(seq * step % 450): f"by {seq}" for step in (7, 11, 30)}
        table.upsert(make_versions_df(spark, *((*row, seq) for row in changes.items())))
        expected |= changes
        assert len(table.current_batches()) <= 3 * 4
        for batch in table.current_batches():
            files = Path(batch.path.removeprefix("file:")).glob("*.parquet")
            n_rows = sum(pq.read_metadata(file).num_rows for file in files)
            assert batch.number == 1 or n_rows < len(expected) / 3
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(table.read(after_seq=48)) == sorted(changes.items())
    assert len(list(tmp_path.glob("batch=*"))) <= 3 * 4


def test_view_reflects_upserts_and_compaction_from_another_session(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA)
    table.create_if_absent(
        make_versions_df(spark, *[("a", "start", 0), ("b", "start", 0)] * 2)
    )
    table.expose("pairs")
    other_writer = KeyedTable(
        spark.newSession(), str(tmp_path), ID_VALUE_SCHEMA, fold_after=2
    )
    for seq, key in enumerate("acad"):
        other_writer.upsert(
            make_versions_df(spark, (key, f"by {seq}", seq)),
            make_versions_df(spark, ("c", None, seq)),
        )
        assert collect_sorted_rows(
            spark.sql("SELECT * FROM pairs")
        ) == collect_sorted_rows(other_writer.read())
    assert collect_sorted_rows(spark.table("pairs")) == [
        ("a", "by 2"),
        *[("b", "start")] * 2,
        ("d", "by 3"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_view_avoids_full_shuffle_and_per_row_path_parsing(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA)
    table.replace(
        make_versions_df(
            spark, *((str(row % 100), str(row), 0) for row in range(10_000))
        )
    )
    table.expose("many_pairs")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_shuffled_rows(spark.table("many_pairs")) == 0
        table.upsert(make_versions_df(spark, ("7", "changed", 1), ("new", "added", 2)))
        assert 100 <= count_shuffled_rows(spark.table("many_pairs")) < 1_000
    assert spark.table("many_pairs").count() == 9_902
    spark.table("many_pairs").explain("formatted")
    assert "file_path" not in capsys.readouterr().out


def test_view_is_correct_when_superseded_key_bitmap_is_saturated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_MARK_WORDS", 1)
    table = KeyedTable(spark, str(tmp_path / "team's"), ID_VALUE_SCHEMA)
    initial_values = {None: "start"} | {str(key): "start" for key in range(1_000)}
    changes = {str(key): "changed" for key in range(0, 1_200, 2)}
    table.replace(
        make_versions_df(spark, *((*row, 0) for row in initial_values.items()))
    )
    table.expose("crowded_pairs")
    table.upsert(make_versions_df(spark, *((*row, 5) for row in changes.items())))
    table.upsert(make_versions_df(spark, *((key, "stale", 4) for key in changes)))
    assert collect_sorted_rows(spark.table("crowded_pairs")) == collect_sorted_rows(
        table.read()
    )
    assert (
        dict(collect_sorted_rows(spark.table("crowded_pairs")))
        == initial_values | changes
    )


def test_describe_table_includes_distinct_counts_in_a_single_scan(spark, capsys):
    values = [
        ("", [], None),
        ("a", ["x", None], None),
        ("a", ["x", None], None),
        (None,) * 3,
    ]
    schema = "word string, items array<string>, unset string"
    input_df = workspace.materialize(spark.createDataFrame(values, schema))

    def describe(df):
        df.createOrReplaceTempView("counted")
        counts = catalog.count_distinct_values(spark, "counted")
        return catalog.describe_table(spark, "counted", counts)

    describe(input_df).explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert collect_sorted_rows(describe(input_df)) == [
        (1, "word", "string", 4, 3, 2),
        (2, "items", "array<string>", 4, 3, 2),
        (3, "unset", "string", 4, 0, 0),
    ]
    assert (
        collect_sorted_rows(
            describe(input_df.limit(0)), "n_rows", "n_filled", "n_distinct"
        )
        == [(0, 0, 0)] * 3
    )


def test_compacting_log_preserves_rows_and_bounds_batch_count(spark, tmp_path):
    CompactingBatchLog(spark, str(tmp_path), ID_VALUE_SCHEMA).append(
        make_versions_df(spark, ("00", "x", 0))
    )
    log = CompactingBatchLog(
        spark, str(tmp_path), ID_VALUE_SCHEMA, sort_by=["id"], fan_in=4
    )
    for i in range(1, 50):
        log.append(make_versions_df(spark, (f"{i:02}", "x", 0)))
        assert len(log.current_batches()) <= 9
    reopened_log = CompactingBatchLog(spark, str(tmp_path), ID_VALUE_SCHEMA)
    assert collect_sorted_rows(reopened_log.read()) == [
        (f"{i:02}", "x") for i in range(50)
    ]
    assert reopened_log.obsolete_folders() == [f"file:{tmp_path}/batch=1/tag=run"]


def test_compaction_deletes_only_directories_from_current_run(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA).create_if_absent()
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA)
    table.upsert(make_versions_df(spark, ("a", "x", 1)))
    table.fold()
    table.fold()
    remaining_batches = sorted(
        tag_dir.parent.name for tag_dir in tmp_path.glob("batch=*/tag=*")
    )
    assert remaining_batches == ["batch=1", "batch=3", "batch=4"]
    assert collect_sorted_rows(table.read()) == [("a", "x")]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA)
    table.create_if_absent(make_versions_df(spark, ("a", "start", 0)))
    failing_expr = F.when(F.col("id") == "b", F.raise_error("lost")).otherwise(
        F.col("value")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(
            make_versions_df(spark, ("a", "x", 1), ("b", "x", 1)).withColumn(
                "value", failing_expr
            )
        )
    assert collect_sorted_rows(table.read()) == [("a", "start")]


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ID_VALUE_SCHEMA)
    log.append(make_versions_df(spark, ("a", "x", 0)), "one")
    log.append(make_versions_df(spark, ("b", "half", 0)), "two")
    (tmp_path / "batch=2" / "tag=two" / "_SUCCESS").unlink()

    log = BatchLog(spark, str(tmp_path), ID_VALUE_SCHEMA)
    assert log.find("one") and not log.find("two")
    assert collect_sorted_rows(log.read()) == [("a", "x")]
    log.append(make_versions_df(spark, ("b", "whole", 0)), "two")
    assert collect_sorted_rows(log.read()) == [("a", "x"), ("b", "whole")]


@pytest.mark.parametrize("split_by", [None, "id"])
def test_interrupted_rewrite_is_recovered_on_open(spark, tmp_path, split_by):
    def open_table():
        return ParquetTable(spark, str(tmp_path / "table"), ID_VALUE_SCHEMA, split_by)

    table = open_table()
    table.create_if_absent(make_versions_df(spark, ("a", "x", 0), ("b", "y", 0)))
    rewritten_df = table.read().filter("id = 'a'").withColumn("value", F.upper("value"))
    with interrupted_at(ParquetTable, "_apply"), pytest.raises(SimulatedCrash):
        table.rewrite(rewritten_df, ["a", "b"] if split_by else [])
    # Simulate a partial overwrite that has already deleted an old file.
    min((tmp_path / "table").rglob("*.parquet")).unlink()
    assert collect_sorted_rows(open_table().read(), "id", "value") == [("a", "X")]

    open_table().append(make_versions_df(spark, ("c", "z", 0)))
    assert collect_sorted_rows(open_table().read(), "id", "value") == [
        ("a", "X"),
        ("c", "z"),
    ]


def test_refuses_to_overwrite_unmanaged_data_or_invalid_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), ID_VALUE_SCHEMA, "id")
    table.create_if_absent(make_versions_df(spark, ("a", "x", 0)))
    with pytest.raises(ValueError, match="must be named"):
        table.rewrite(make_versions_df(spark), ["a/../.."])
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(FileExistsError):
        table.create_if_absent(make_versions_df(spark))
    assert collect_sorted_rows(table.read(), "id", "value") == [("a", "x")]


def test_records_can_be_deduplicated_per_mailbox(spark):
    landing_rows = make_landing_rows(
        make_formatted_mail("a", source_mail="one"),
        make_formatted_mail("a", source_mail="two"),
    )
    parsed_df = parse_records(make_input_df(spark, "landing_records", landing_rows))
    assert collect_sorted_rows(get_latest_records(parsed_df), "source_mail") == [
        ("two",)
    ]
    assert get_latest_records(parsed_df, ["source_mail", "id"]).count() == 2


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    def materialize_and_get_first_file(df):
        return Path(workspace.materialize(df).inputFiles()[0].removeprefix("file://"))

    unscoped_file = materialize_and_get_first_file(spark.range(3))
    with workspace.scratch_scope(spark):
        scoped_file = materialize_and_get_first_file(spark.range(3))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
