"""A merge-on-read Parquet table whose upsert cost scales with the change, not the table size.

Parquet files are immutable and message ids are random, so merging one minute of mail in place would
rewrite nearly every file. Instead, upserts append their rows and reads select the latest version of
each key. Keys are hashed into buckets, which are compacted round-robin, a few at a time.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from mailscope import folders
from mailscope.scaling.joins import lookup, prefilter_by_keys
from mailscope.schemas import LONG, extend_schema
from mailscope.sources.batch_log import Batch, BatchLog
from mailscope.sources.parquet import create_empty_df
from mailscope.workspace import materialize

# Two hours at one refresh per minute.
DEFAULT_COMPACTION_THRESHOLD = 120

_BUCKETS = range(120)
_CHANGES_FOLDER = "changes"
# A snapshot holds all rows of a range of buckets.
_SNAPSHOT_PATTERN = re.compile(r"snapshot-([0-9]+)-([0-9]+)")
_SQL_IDENTIFIER_PATTERN = re.compile(r"\w+(\.\w+)*", re.ASCII)

# basePath makes batch a partition column, so it is evaluated once per folder instead of per row.
_CREATE_VIEW_SQL = """
CREATE OR REPLACE VIEW {name} AS
WITH stored AS (
    SELECT {columns}, seq, is_row, bigint(batch) AS batch
    FROM parquet.`{files}` WITH ('basePath' = '{root}')
    WHERE bigint(batch) >= array({snapshots})[bucket]
)"""
_ALL_ROWS_SQL = """
SELECT {columns} FROM stored WHERE is_row
"""
# A view cannot count superseded versions before planning, and there may be too many to broadcast.
# Broadcast a bounded-size blocked Bloom filter instead: each version sets two bits in one word.
# Rows that miss the filter are current; only possible matches are shuffled for the exact anti join.
_LATEST_ROWS_SQL = """, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY seq DESC, batch DESC) AS rank
    FROM (SELECT DISTINCT {keys}, seq, batch FROM stored WHERE {has_keys})
), superseded AS (
    SELECT {keys}, batch FROM ranked WHERE rank > 1
), marks AS (
    SELECT {word} AS _word, bit_or({bits}) AS _bits FROM superseded GROUP BY _word
)
SELECT /*+ BROADCAST(marks) */ {columns}
FROM stored LEFT ANTI JOIN marks ON {word} = _word AND ({bits} & ~_bits) = 0
WHERE is_row
UNION ALL
SELECT /*+ BROADCAST(marks) */ {columns}
FROM stored LEFT SEMI JOIN marks ON {word} = _word AND ({bits} & ~_bits) = 0
LEFT ANTI JOIN superseded USING ({keys}, batch)
WHERE is_row
"""
_MARK_WORDS = 2**19


class KeyedTable:
    """A table in which all rows for a key are replaced together by rows with a higher ``seq``.

    Writes are atomic and idempotent, and never modify active files. Once ``fold_after`` upserts are
    pending, each further upsert compacts about ``1 / fold_after`` of the table, so a read scans at
    most ``3 * fold_after`` folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = ("id",),
        fold_after: int = DEFAULT_COMPACTION_THRESHOLD,
    ) -> None:
        self.keys = list(keys)
        self._spark = spark
        self._path = path
        self._schema = schema
        self._fold_after = fold_after
        stored_schema = extend_schema(
            schema, seq=LONG, is_row=BooleanType(), bucket=IntegerType()
        )
        self._log = BatchLog(spark, path, stored_schema)

    def create_if_absent(self, initial: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or with the ``initial`` rows."""
        if not self.exists():
            self.replace(
                create_empty_df(self._spark, self._schema)
                if initial is None
                else initial
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Their null ``seq`` lets any upsert supersede them."""
        metadata_columns = {"seq": F.lit(None).cast(LONG), "is_row": F.lit(True)}
        self._snapshot(self._with_bucket(rows.withColumns(metadata_columns)), _BUCKETS)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self._log.batches())

    def upsert(self, rows: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
        """Upsert ``rows`` by key. Keys already stored with a higher ``seq`` are unaffected.

        ``rows`` has the table's columns and one ``seq`` per key. ``replaced`` lists additional keys
        with their ``seq``; these are deleted unless they also appear in ``rows``. Returns ``rows``
        read back from storage, so callers can reuse them without recomputation.
        """
        if (
            sum(batch.tag == _CHANGES_FOLDER for batch in self.current_batches())
            >= self._fold_after
        ):
            snapshots = self._snapshots()
            stalest_bucket = snapshots.index(min(snapshots))
            self.fold(
                _BUCKETS[stalest_bucket:][: math.ceil(len(_BUCKETS) / self._fold_after)]
            )
        changes_df = rows.withColumn("is_row", F.lit(True))
        if replaced is not None:
            tombstones_df = replaced.select(
                *self.keys, "seq", F.lit(False).alias("is_row")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        stored_df = self._log.read(
            [self._append(self._with_bucket(changes_df), _CHANGES_FOLDER)]
        )
        return stored_df.filter("is_row").drop("is_row", "bucket")

    def read(self, after_seq: int | None = None) -> DataFrame:
        """Read the current rows, optionally only those with a ``seq`` above ``after_seq``."""
        return (
            self._resolved(_BUCKETS, after_seq)
            .filter("is_row")
            .select(*self._schema.names)
        )

    def expose(self, name: str) -> None:
        """Register the current rows as the catalog view ``name``, which later writers refresh."""
        if not _SQL_IDENTIFIER_PATTERN.fullmatch(name):
            raise ValueError(
                "a view must be named with letters, digits, _ and dots only"
            )
        folders.make_dirs(self._spark, f"{self._path}/_views/name={name}")
        self._renew_views()

    def fold(self, buckets: range = _BUCKETS) -> None:
        """Compact the given buckets (all by default) into a new snapshot.

        Folders superseded by an earlier compaction are deleted if this instance wrote them. Those
        superseded by this compaction are kept for in-flight readers.
        """
        self._log.discard_own_batches(but=self.current_batches())
        self._snapshot(self._resolved(buckets), buckets)

    def current_batches(self, buckets: range = _BUCKETS) -> list[Batch]:
        """Return the buckets' latest snapshots and all change batches after the oldest of them."""
        snapshots = set(self._snapshots()[buckets.start : buckets.stop])
        later_batches = (
            batch for batch in self._log.batches() if batch > min(snapshots)
        )
        return sorted(
            snapshots.union(
                batch for batch in later_batches if batch.tag == _CHANGES_FOLDER
            )
        )

    def obsolete_folders(self) -> list[str]:
        """List the folders that the table no longer reads, for a retention job to expire."""
        return [
            batch.path
            for batch in sorted({*self._log.batches()} - {*self.current_batches()})
        ]

    def _snapshots(self) -> list[Batch]:
        """Return the latest snapshot for each bucket."""
        latest_by_bucket: dict[int, Batch] = {}
        for batch in self._log.batches():
            if match := _SNAPSHOT_PATTERN.fullmatch(batch.tag):
                latest_by_bucket |= dict.fromkeys(
                    range(*map(int, match.groups())), batch
                )
        if not latest_by_bucket:
            raise FileNotFoundError(f"{self._path} has no snapshot yet")
        return [latest_by_bucket[bucket] for bucket in _BUCKETS]

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "bucket", F.pmod(F.xxhash64(*self.keys), len(_BUCKETS)).cast("int")
        )

    def _snapshot(self, rows: DataFrame, buckets: range) -> None:
        # Sort so that compacting one bucket can skip the other buckets' Parquet pages.
        tag = f"snapshot-{buckets.start}-{buckets.stop}"
        self._append(rows.sortWithinPartitions("bucket"), tag)

    def _append(self, rows: DataFrame, tag: str) -> Batch:
        batch = self._log.append(rows, tag)
        self._renew_views()
        return batch

    def _renew_views(self) -> None:
        for name in folders.list_partition_values(
            self._spark, f"{self._path}/_views", "name"
        ):
            self._spark.sql(self._view_statement(name))

    def _view_statement(self, name: str) -> str:
        batches = self.current_batches()
        partition_paths = ",".join(
            f"batch={batch.number}/tag={batch.tag}" for batch in batches
        )
        root = folders.qualify_path(self._spark, self._path)
        keys = ", ".join(self.keys)
        hash_expr = f"xxhash64({keys}, batch)"
        select_sql = (
            _LATEST_ROWS_SQL
            if any(batch.tag == _CHANGES_FOLDER for batch in batches)
            else _ALL_ROWS_SQL
        )
        return (_CREATE_VIEW_SQL + select_sql).format(
            name=name,
            files=f"{root}/{{{partition_paths}}}".replace("`", "``"),
            root=root.replace("\\", "\\\\").replace("'", "\\'"),
            snapshots=", ".join(str(batch.number) for batch in self._snapshots()),
            keys=keys,
            has_keys=" AND ".join(f"{key} IS NOT NULL" for key in self.keys),
            columns=", ".join(self._schema.names),
            word=f"pmod({hash_expr} >> 12, {_MARK_WORDS})",
            bits=f"((1L << int({hash_expr} & 63)) | (1L << int(({hash_expr} >> 6) & 63)))",
        )

    def _resolved(self, buckets: range, after_seq: int | None = None) -> DataFrame:
        """Return the stored rows, excluding superseded versions of each key.

        Most changes are inserts, so the superseded versions are few and can usually be broadcast.
        The table's rows are then filtered as they are scanned, and only keys are shuffled.
        """
        snapshot_numbers = ", ".join(str(batch.number) for batch in self._snapshots())
        predicate = F.col("bucket").between(buckets[0], buckets[-1])
        predicate &= F.expr(f"batch >= array({snapshot_numbers})[bucket]")
        if after_seq is not None:
            predicate &= F.col("seq") > after_seq

        batches = self.current_batches(buckets)
        stored_df = self._log.read_numbered(batches).filter(predicate)
        pending_batch_numbers = [
            batch.number for batch in batches if batch.tag == _CHANGES_FOLDER
        ]
        if not pending_batch_numbers:
            return stored_df
        versions_df = stored_df.select(*self.keys, "seq", "batch").distinct()
        change_versions_df = versions_df.filter(
            F.col("batch").isin(pending_batch_numbers)
        )
        snapshot_versions_df = versions_df.filter(
            ~F.col("batch").isin(pending_batch_numbers)
        )
        changes_df = self._log.read(
            [batch for batch in batches if batch.tag == _CHANGES_FOLDER]
        )
        # A key has at most one version per batch, regardless of its row count.
        version_window = Window.partitionBy(*self.keys).orderBy(
            F.desc("seq"), F.desc("batch")
        )
        superseded_df = materialize(
            change_versions_df.unionByName(
                prefilter_by_keys(
                    snapshot_versions_df, changes_df.select(*self.keys), self.keys
                )
            )
            .withColumn("rank", F.row_number().over(version_window))
            .filter(F.col("rank") > 1)
            .select(*self.keys, "batch")
        )
        return lookup(stored_df, superseded_df, superseded_df.columns, "left_anti")
