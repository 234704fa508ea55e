"""Kafka and file-backed topics that carry records from extraction to the landing table."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions import times, wire
from mailscope.schemas import STRING, struct_of
from mailscope.sources.batch_log import Batch, BatchLog


class Topic(Protocol):
    """A topic with one JSON value per mail record. Reads use the landing table schema."""

    def publish(self, records_df: DataFrame, tag: str | None = None) -> object:
        """Publish formatted records. A repeated ``tag`` marks a retry of the same records."""

    def read(self) -> DataFrame:
        """Return ``(seq, record_content, loaded_at)`` for every record published so far."""

    def stream(self) -> DataFrame:
        """Stream records as they are published, with the same schema as ``read``."""


class FolderTopic:
    """A topic backed by UTF-8 text files with one value per line.

    Publishing is idempotent per tag. Records published together arrive as one batch and share a
    ``seq``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = BatchLog(spark, path, struct_of(value=STRING), "text")

    def publish(self, records_df: DataFrame, tag: str | None = None) -> list[Batch]:
        """Publish formatted records. Returns the new batch in a list, or ``[]`` for a retry."""
        if tag is not None and self._log.find(tag):
            return []
        return [
            self._log.append(
                records_df.select(wire.encode_record().alias("value")), tag or "run"
            )
        ]

    def batches(self) -> list[Batch]:
        """List committed batches, oldest first."""
        return self._log.batches()

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self._landed(
            self._log.read_numbered(self.batches() if batches is None else batches)
        )

    def stream(self) -> DataFrame:
        """Stream records as they are published."""
        return self._landed(self._log.stream_numbered())

    @staticmethod
    def _landed(lines_df: DataFrame) -> DataFrame:
        return lines_df.select(
            F.col("batch").alias("seq"),
            F.col("value").alias("record_content"),
            times.from_instant(F.current_timestamp()).alias("loaded_at"),
        )


class KafkaTopic:
    """A Kafka topic accessed through Spark's ``spark-sql-kafka`` connector.

    ``options`` are connector options, such as ``kafka.bootstrap.servers``. Records are keyed by
    message id, so offsets order the versions of each id. A retried publish writes duplicates,
    which the downstream merge deduplicates.
    """

    def __init__(
        self, spark: SparkSession, name: str, options: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._write_options = {**options, "topic": name}
        self._read_options = {
            "startingOffsets": "earliest",
            **options,
            "subscribe": name,
        }

    def publish(self, records_df: DataFrame, tag: str | None = None) -> None:
        """Publish formatted records."""
        to_kafka_messages(records_df).write.format("kafka").options(
            **self._write_options
        ).save()

    def read(self) -> DataFrame:
        """Read the records that the topic still retains."""
        return from_kafka_messages(
            self._spark.read.load(format="kafka", **self._read_options)
        )

    def stream(self) -> DataFrame:
        """Stream records as they are published."""
        messages_df = self._spark.readStream.load(format="kafka", **self._read_options)
        return from_kafka_messages(messages_df)


def to_kafka_messages(records_df: DataFrame) -> DataFrame:
    """Convert formatted records to the Kafka sink's key/value schema."""
    return records_df.select(
        F.col("id").alias("key"), wire.encode_record().alias("value")
    )


def from_kafka_messages(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the landing table schema."""
    return messages_df.select(
        F.col("offset").alias("seq"),
        F.col("value").cast("string").alias("record_content"),
        times.from_instant(F.col("timestamp")).alias("loaded_at"),
    )
