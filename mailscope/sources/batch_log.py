"""Append-only tables with atomic, exactly-once batch writes."""

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailscope import folders
from mailscope.schemas import LONG, STRING, extend_schema
from mailscope.sources.parquet import create_empty_df

DEFAULT_FAN_IN = 8

_BATCH_FOLDER_PATTERN = re.compile(r"/batch=([0-9]+)/tag=([^/]+)$")
_COMPACTED_TAG_PATTERN = re.compile(r"level-([0-9]+)-from-([0-9]+)")


class Batch(NamedTuple):
    """Metadata for one committed append."""

    number: int
    tag: str
    path: str


class BatchLog:
    """A table with one folder ``batch=<number>/tag=<tag>`` per append.

    Only committed folders are read, so an interrupted append adds no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._stored_schema = extend_schema(schema, batch=LONG, tag=STRING)
        self._format = file_format
        self._listed_by_writer: list[Batch] | None = None
        self._own_batches: set[Batch] = set()

    def batches(self) -> list[Batch]:
        """List committed batches, oldest first. The table's single writer caches the listing."""
        if self._listed_by_writer is not None:
            return list(self._listed_by_writer)
        paths = folders.list_completed_folders(
            self._spark, f"{self._path}/batch=*/tag=*"
        )
        matches = ((_BATCH_FOLDER_PATTERN.search(path), path) for path in paths)
        return sorted(Batch(int(match[1]), match[2], path) for match, path in matches)

    def current_batches(self) -> list[Batch]:
        """Return the active batches that make up the table."""
        return self.batches()

    def find(self, tag: str) -> Batch | None:
        """Return the latest committed batch with this tag, if any, so a retry can be skipped."""
        return next(
            (batch for batch in reversed(self.batches()) if batch.tag == tag), None
        )

    def append(self, df: DataFrame, tag: str = "run") -> Batch:
        """Append ``df`` as the next batch. ``tag`` must be valid in a folder name."""
        existing_batches = self.batches()
        number = existing_batches[-1].number + 1 if existing_batches else 1
        path = folders.qualify_path(
            self._spark, f"{self._path}/batch={number}/tag={tag}"
        )
        batch, self._listed_by_writer = Batch(number, tag, path), None
        folders.writer_with_success_marker(df.select(*self._schema.names)).save(
            batch.path, self._format
        )
        self._listed_by_writer = [*existing_batches, batch]
        self._own_batches.add(batch)
        return batch

    def discard_own_batches(self, but: Collection[Batch]) -> None:
        """Delete the batches written by this instance, except those in ``but``."""
        for batch in sorted(self._own_batches.difference(but)):
            file_system, batch_path = folders.get_filesystem_and_path(
                self._spark, batch.path
            )
            file_system.delete(batch_path, True)
            if not file_system.listStatus(batch_path.getParent()):
                file_system.delete(batch_path.getParent(), False)
            self._own_batches.remove(batch)
            self._listed_by_writer = None

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the given batches, or the whole table by default."""
        selected_batches = self.current_batches() if batches is None else batches
        return self.read_numbered(selected_batches).drop("batch")

    def read_numbered(self, batches: Sequence[Batch]) -> DataFrame:
        """Read the given batches, including the ``batch`` number column."""
        if not batches:
            return create_empty_df(self._spark, self._stored_schema).drop("tag")
        reader = self._spark.read.schema(self._stored_schema).option(
            "basePath", self._path
        )
        return reader.load([batch.path for batch in batches], self._format).drop("tag")

    def stream_numbered(self) -> DataFrame:
        """Stream all batches as they are appended, including the ``batch`` number column."""
        folders.make_dirs(self._spark, self._path)
        # Files only go missing when an interrupted append is retried, which rewrites their rows.
        reader = self._spark.readStream.schema(self._stored_schema)
        return reader.load(self._path, self._format, ignoreMissingFiles=True)


class CompactingBatchLog(BatchLog):
    """A batch log with tiered compaction, for frequently read tables.

    Every ``fan_in`` batches at one level are compacted into one batch at the next level, which
    supersedes them. After a year of one append per minute, a read scans fewer than 50 folders and
    write amplification is 7x. Compacted files are sorted by ``sort_by`` to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_by: Sequence[str] = (),
        fan_in: int = DEFAULT_FAN_IN,
    ) -> None:
        super().__init__(spark, path, schema)
        self._sort_by = sort_by
        self._fan_in = fan_in

    def current_batches(self) -> list[Batch]:
        """Return the batches that have not been superseded by compaction."""
        current: list[Batch] = []
        for batch in self.batches():
            while (
                current
                and current[-1].number >= _parse_compaction_info(batch).first_number
            ):
                current.pop()
            current.append(batch)
        return current

    def append(self, df: DataFrame, tag: str = "run") -> Batch:
        """Compact if needed, then append ``df``, which may be derived from this table.

        Folders superseded by compaction are kept until the next append for in-flight readers.
        """
        self.discard_own_batches(but=self.current_batches())
        while True:
            candidates = self.current_batches()[-self._fan_in :]
            if (
                len(candidates) < self._fan_in
                or _parse_compaction_info(candidates[0]).level
                != _parse_compaction_info(candidates[-1]).level
            ):
                return super().append(df, tag)
            level, first_number = _parse_compaction_info(candidates[0])
            compacted_df = self.read(candidates).hint("rebalance", *self._sort_by)
            if self._sort_by:
                compacted_df = compacted_df.sortWithinPartitions(*self._sort_by)
            super().append(compacted_df, f"level-{level + 1}-from-{first_number}")

    def obsolete_folders(self) -> list[str]:
        """List the folders that the table no longer reads, for a retention job to expire."""
        return [
            batch.path
            for batch in sorted({*self.batches()} - {*self.current_batches()})
        ]


class _CompactionInfo(NamedTuple):
    level: int
    first_number: int


def _parse_compaction_info(batch: Batch) -> _CompactionInfo:
    match = _COMPACTED_TAG_PATTERN.fullmatch(batch.tag)
    return (
        _CompactionInfo(*map(int, match.groups()))
        if match
        else _CompactionInfo(0, batch.number)
    )
