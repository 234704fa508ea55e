"""Overwrite plain Parquet tables, or safely rewrite them in place."""

import re
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailscope import folders

_PARTITION_VALUE_PATTERN = re.compile(r"[\w-]+")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).filter(F.lit(False))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. ``df`` must not read from ``path``."""
    folders.writer_with_success_marker(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ParquetTable:
    """A Parquet table, optionally partitioned by one column, that is safe to rewrite in place.

    Spark's overwrite deletes old files before the new ones are complete, so a rewrite first writes
    to a staging folder next to the table. An interrupted overwrite is retried from the staged copy
    the next time the table is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        split_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._split_by = split_by
        for staging_path in folders.list_completed_folders(spark, f"{path}.staged/*"):
            self._apply(staging_path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return folders.is_write_complete(self._spark, self._path)

    def create_if_absent(self, initial_df: DataFrame) -> None:
        """Create the table from ``initial_df`` if it does not exist."""
        if self.exists():
            return
        if folders.exists(self._spark, self._path) and self.read().inputFiles():
            raise FileExistsError(
                f"{self._path} holds data, but not from a finished write"
            )
        writer = folders.writer_with_success_marker(self._arranged(initial_df))
        writer.parquet(self._path, partitionBy=self._split_by)

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return self._spark.read.schema(self._schema).parquet(self._path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._arranged(df).write.parquet(
            self._path, mode="append", partitionBy=self._split_by
        )

    def rewrite(self, df: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        For a partitioned table, only ``partitions`` are overwritten, and every row of ``df`` must
        belong to one of them.
        """
        if not all(map(_PARTITION_VALUE_PATTERN.fullmatch, partitions)):
            raise ValueError("a split must be named with letters, digits, _ and - only")
        staging_path = f"{self._path}.staged/{uuid.uuid4().hex}"
        staged_df = df.select(*self._schema.names, F.lit(True).alias("_is_row"))
        if partitions:
            # Add one placeholder row per partition so that partitions left empty are still cleared.
            partition_column = F.explode(F.lit(sorted(partitions))).alias(
                self._split_by
            )
            placeholders_df = self._spark.range(1).select(
                partition_column, F.lit(False).alias("_is_row")
            )
            staged_df = staged_df.unionByName(placeholders_df, allowMissingColumns=True)
        folders.writer_with_success_marker(staged_df).parquet(staging_path)
        self._apply(staging_path)
        file_system, hadoop_staging_path = folders.get_filesystem_and_path(
            self._spark, staging_path
        )
        file_system.delete(hadoop_staging_path, True)

    def _apply(self, staging_path: str) -> None:
        staged_df = self._spark.read.parquet(staging_path)
        df = staged_df.filter("_is_row").drop("_is_row")
        if self._split_by is None:
            folders.writer_with_success_marker(df).parquet(self._path)
        else:
            writer = df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self._path, mode="overwrite", partitionBy=self._split_by)
            partition_status_df = staged_df.groupBy(self._split_by).agg(
                F.bool_or("_is_row").alias("is_filled")
            )
            for partition, _ in partition_status_df.filter(
                ~F.col("is_filled")
            ).collect():
                empty_df = create_empty_df(self._spark, self._schema).drop(
                    self._split_by
                )
                folders.writer_with_success_marker(empty_df).parquet(
                    f"{self._path}/{self._split_by}={partition}"
                )
        folders.move(
            self._spark,
            f"{staging_path}/{folders.SUCCESS_MARKER}",
            f"{staging_path}/_APPLIED",
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and rebalance by the partition column, if any.

        Rebalancing avoids small files while still spreading a large partition across many tasks.
        """
        df = df.select(*self._schema.names)
        return df.hint("rebalance", self._split_by) if self._split_by else df
