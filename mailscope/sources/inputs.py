"""Readers for input tables. Each is one Parquet file or folder, read with a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from mailscope.functions.domains import PublicSuffixes
from mailscope.schemas import INPUT_TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def build_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that processes each file once, regardless of its modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, including files added later."""
    # A file stream only accepts a single file through a glob, and does not fail if the glob matches
    # nothing. Opening the table with a batch read first raises an error if it is missing.
    reader = build_file_stream_reader(spark, bytes_per_batch).schema(
        read_table(spark, data_dir, name).schema
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_suffixes(spark: SparkSession, data_dir: str) -> PublicSuffixes:
    """Load the public suffix list from ``data_dir`` for splitting hostnames."""
    return PublicSuffixes.from_table(read_table(spark, data_dir, "suffix_rules"))
