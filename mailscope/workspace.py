"""Working directories and intermediate tables in the cluster's shared checkpoint directory.

No data is stored solely on an executor's local disk or in its memory, so losing an executor
affects only the tasks it was running.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mailscope import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_temp_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailscope-"))
    return sc.getCheckpointDir()


def resolve_work_dir(
    spark: SparkSession, job_name: str, work_dir: str | None = None
) -> str:
    """Return ``work_dir`` if given, so the job can resume, or else a new unique path."""
    return work_dir.rstrip("/") if work_dir else _generate_unique_path(spark, job_name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared directory and read it back.

    This truncates the lineage, enables column pruning downstream, and gives the optimizer accurate
    size statistics. The table is deleted when the enclosing ``scratch_scope`` exits, or on
    application exit if there is no scope.
    """
    return _write_and_reload(rows, _scoped_temp_dirs.get())


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df()``, then delete the intermediate tables it created."""
    outer_temp_dirs = _scoped_temp_dirs.get()
    with scratch_scope(spark):
        return _write_and_reload(build_df(), outer_temp_dirs)


def allocate_scratch_dir(spark: SparkSession) -> str:
    """Return an unused path in the shared directory, cleaned up like a ``materialize`` table."""
    return _allocate_table_path(spark, _scoped_temp_dirs.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables that ``materialize`` creates in this context and delete them on exit."""
    temp_dirs: list[str] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for path in temp_dirs:
            file_system, hadoop_path = folders.get_filesystem_and_path(spark, path)
            file_system.delete(hadoop_path, True)


def _write_and_reload(rows: DataFrame, temp_dirs: list[str] | None) -> DataFrame:
    path = _allocate_table_path(rows.sparkSession, temp_dirs)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _allocate_table_path(spark: SparkSession, temp_dirs: list[str] | None) -> str:
    path = _generate_unique_path(spark, "scratch")
    file_system, hadoop_path = folders.get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if temp_dirs is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        temp_dirs.append(path)
    return f"{path}/table"


def _generate_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_dir(spark)}/mailscope/{prefix}-{uuid.uuid4().hex}"
