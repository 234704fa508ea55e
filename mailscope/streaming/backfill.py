"""Backfill streaming query results by replaying stored tables from the beginning."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailscope import folders
from mailscope.scaling.joins import estimate_size_bytes
from mailscope.schemas import INPUT_TABLE_SCHEMAS
from mailscope.sources.inputs import read_table, stream_table
from mailscope.streaming.runtime import get_max_batch_bytes, start_foreach_batch

# Split even small inputs into this many batches, so results appear incrementally as in a live run.
_MIN_BATCHES = 3

# The column that defines each table's arrival order.
_ARRIVAL_ORDER_COLUMNS = {
    "landing_records": "seq",
    "threat_feed": "entry_id",
    "mail_messages": "internal_date",
}


class Backfill:
    """Replays the tables in ``data_dir`` through streaming queries in size-limited batches.

    Rerunning with the same ``work_dir`` resumes the previous run and picks up any files added to
    the tables since then.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._folder = work_dir
        self._sliced: list[str] = []

    def in_any_order(self, table_name: str) -> DataFrame:
        """Stream a table's files in place, in no guaranteed order. Each batch reads whole files."""
        size_bytes = estimate_size_bytes(
            read_table(self._spark, self._data_dir, table_name)
        )
        max_bytes = min(
            get_max_batch_bytes(self._spark), size_bytes // _MIN_BATCHES + 1
        )
        return stream_table(self._spark, self._data_dir, table_name, max_bytes)

    def in_order(self, table_name: str) -> DataFrame:
        """Stream a table with its micro-batches in arrival order.

        The file source does not guarantee an order for files that are available at the same time,
        so new files are staged as slices that ``steps`` releases one at a time.
        """
        staging_dir = self._home(table_name)
        order_col = F.col(_ARRIVAL_ORDER_COLUMNS[table_name]).try_cast("long")

        def write_slices(batch_df: DataFrame, run_id: int) -> None:
            if not folders.is_write_complete(
                self._spark, f"{staging_dir}/waiting/run={run_id}"
            ):
                n_slices = math.ceil(
                    estimate_size_bytes(batch_df) / get_max_batch_bytes(self._spark)
                )
                slice_id = _slice_number(
                    batch_df, order_col, max(n_slices, _MIN_BATCHES)
                )
                writer = folders.writer_with_success_marker(
                    batch_df.withColumn("slice", slice_id)
                )
                writer.partitionBy("slice").parquet(
                    f"{staging_dir}/waiting/run={run_id}"
                )

        # This query's checkpoint tracks which files have already been sliced.
        source_df = stream_table(self._spark, self._data_dir, table_name)
        start_foreach_batch(
            source_df, write_slices, f"{staging_dir}/checkpoint", interval=None
        ).awaitTermination()
        self._sliced.append(table_name)
        folders.make_dirs(self._spark, f"{staging_dir}/arrived")
        reader = self._spark.readStream.schema(INPUT_TABLE_SCHEMAS[table_name])
        return reader.parquet(f"{staging_dir}/arrived", recursiveFileLookup=True)

    def arrived(self, table_name: str) -> DataFrame:
        """Read the rows released so far for a table streamed with ``in_order``."""
        reader = self._spark.read.schema(INPUT_TABLE_SCHEMAS[table_name])
        return reader.parquet(
            f"{self._home(table_name)}/arrived", recursiveFileLookup=True
        )

    def steps(self) -> Iterator[None]:
        """Release one slice per ordered table at each step, yielding for the caller to process."""
        pending_slices = {
            table_name: self._waiting(table_name) for table_name in self._sliced
        }
        for step in range(max([1, *map(len, pending_slices.values())])):
            for table_name, slices in pending_slices.items():
                for run_id, slice_id in slices[step : step + 1]:
                    source_path = f"{self._home(table_name)}/waiting/run={run_id}/slice={slice_id}"
                    folders.move(
                        self._spark,
                        source_path,
                        f"{self._home(table_name)}/arrived/{run_id}-{slice_id}",
                    )
            yield

    def run(self, start: Callable[..., StreamingQuery], *args: object) -> None:
        """Run ``start(*args)`` to completion, resuming from its checkpoint at each step."""
        for _ in self.steps():
            query = start(*args, checkpoint=f"{self._folder}/checkpoint", interval=None)
            query.awaitTermination()

    def _home(self, table_name: str) -> str:
        return f"{self._folder}/slices/{table_name}"

    def _waiting(self, table_name: str) -> list[tuple[int, int]]:
        pending_dir = f"{self._home(table_name)}/waiting"
        return sorted(
            (int(run_id), int(slice_id))
            for run_id in folders.list_partition_values(self._spark, pending_dir, "run")
            for slice_id in folders.list_partition_values(
                self._spark, f"{pending_dir}/run={run_id}", "slice"
            )
        )


def _slice_number(df: DataFrame, order_col: Column, n_slices: int) -> Column:
    """Assign rows to roughly equal slices by ``order_col``. Ties share a slice; nulls go first."""
    quantiles = [i / n_slices for i in range(1, n_slices)]
    boundaries = (
        df.agg(F.percentile_approx(order_col, quantiles, 100 * n_slices)).first()[0]
        or []
    )
    return F.array_size(
        F.filter(
            F.lit(boundaries).cast("array<long>"), lambda boundary: order_col > boundary
        )
    )
