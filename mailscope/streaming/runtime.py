"""Helpers for starting streaming queries and managing their state."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mailscope import folders
from mailscope.session import configured
from mailscope.workspace import scratch_scope

# An interval of None uses the availableNow trigger: process all available data, then stop.
DEFAULT_INTERVAL = "1 minute"

BATCH_BYTES_SETTING = "spark.mailscope.batchBytes"
DEFAULT_BATCH_BYTES = 64 * 2**30

# Reads a lookup table for a stream. Called on every micro-batch to pick up changes to the table.
TableReader = Callable[[], DataFrame]

# State that is never evicted by a watermark must be stored on disk, not on the executor heap.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STATE_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking row counts for progress metrics would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This format keeps a join's state in one store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# A query captures the session config at startup, and threads may share a session.
_QUERY_START_LOCK = threading.RLock()


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if it is None."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, batch_id)`` for each micro-batch.

    An interrupted batch is replayed after a restart, so ``batch_handler`` must be idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_with_cleanup
    )
    return start(writer, checkpoint, interval)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum total size of input files per micro-batch, in bytes."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def get_or_init_checkpoint_value(
    spark: SparkSession, checkpoint: str, name: str, value: int
) -> int:
    """Return a checkpointed setting that query state depends on, saving ``value`` on first use."""
    for stored_value in folders.list_partition_values(
        spark, f"{checkpoint}/settings", name
    ):
        return int(stored_value)
    folders.make_dirs(spark, f"{checkpoint}/settings/{name}={value}")
    return value


def get_batch_tag(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch identifier that is stable across replays and unique across queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, no matter how late duplicates arrive.

    Streaming deduplication has no map-side aggregation, so each Arrow batch is deduplicated before
    the shuffle. Otherwise all copies of a heavily duplicated row would go to one task.
    """
    columns = stream_df.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(columns, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def get_first_seen_rows(
    stream_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Emit each key's first row by ``order_col`` in the batch where the key first appears.

    Requires update output mode, in which the aggregation emits every key in a batch. A key is new
    if all its rows have the same batch timestamp, which is stable across replays. Each batch
    therefore reads state only for its own keys.
    """
    value_struct = F.struct(*(name for name in stream_df.columns if name not in keys))
    is_new = F.min("_batch") == F.max("_batch")
    return (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*keys)
        .agg(F.min_by(value_struct, order_col).alias("first"), is_new.alias("is_new"))
        .where("is_new")
        .select(*keys, "first.*")
    )


def get_previous_rows(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key that reappears in a batch, emit its last row from earlier batches.

    Rows are ordered by all columns, which must be non-null. Only the last row per key in each
    Arrow batch is shuffled, and each micro-batch reads state only for its own keys.
    """
    schema = stream_df.schema
    columns = stream_df.columns

    def keep_last_per_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values(columns).drop_duplicates(list(keys), keep="last")

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_row = state.getOption
        state.update(
            max(tuple(row) for batch in batches for row in batch.to_numpy(object))
        )
        if previous_row is not None:
            yield pd.DataFrame([previous_row], columns=columns)

    return (
        stream_df.mapInPandas(keep_last_per_key, schema)
        .groupBy(*keys)
        .applyInPandasWithState(
            update_state, schema, schema, "append", GroupStateTimeout.NoTimeout
        )
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already set."""
    with _QUERY_START_LOCK:
        has_provider = spark.conf.get(_STATE_STORE, None) is not None
        with configured(spark, {} if has_provider else _STATE_SETTINGS):
            yield
