"""Helpers for running the operators' Python tasks on a cluster and managing intermediate tables."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope import folders
from mailscope.llm.corpus import empty_string_if_null
from mailscope.session import configured
from mailscope.workspace import materialize_result, resolve_work_dir

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_initialized_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured.

    A task needs tens of bytes of memory for each byte of text in a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files("mailscope"), "mailscope"
        ):
            archive.writestr(name, source)
    path = f"{resolve_work_dir(spark, 'package')}.zip"
    file_system, hadoop_path = folders.get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    stream.write(bytearray(buffer.getvalue()))
    stream.close()
    file_system.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(folders.as_uri(spark, path))
    _initialized_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict[str, Iterable]], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each non-empty Arrow batch."""
    prepare_workers(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(batch)) for batch in batches if batch.num_rows)

    return df.mapInArrow(apply, schema)


def map_values(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to each batch of ``values`` as an Arrow UDF returning ``return_type``."""
    prepare_workers(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, batches)

    return F.arrow_udf(apply, return_type)(values)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``map_values`` to a text column, treating nulls as empty strings."""
    return map_values(empty_string_if_null(text), func, return_type)


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make ``step`` materialize its result eagerly, then free scratch tables and shuffle files."""

    @wraps(step)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        with configured(df.sparkSession, _DROP_SHUFFLE_FILES):
            return materialize_result(
                df.sparkSession, lambda: step(df, *args, **kwargs)
            )

    return wrapper


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
