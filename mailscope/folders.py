"""File system helpers missing from the DataFrame API, for any storage that Spark supports."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites its directory and writes ``SUCCESS_MARKER`` on commit."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as it appears in directory listings."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return a URI with scheme and host, so non-Spark readers resolve the same location."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Check whether ``directory`` contains a success marker."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List directories that match a glob pattern and contain a success marker."""
    fs, hadoop_path = get_filesystem_and_path(spark, f"{pattern}/{SUCCESS_MARKER}")
    markers = fs.globStatus(hadoop_path) or []
    return [marker.getPath().getParent().toString() for marker in markers]


def list_partition_values(spark: SparkSession, directory: str, key: str) -> list[str]:
    """List the partition values of the ``<key>=<value>`` entries in ``directory``."""
    fs, hadoop_path = get_filesystem_and_path(spark, f"{directory}/{key}=*")
    names = (status.getPath().getName() for status in fs.globStatus(hadoop_path) or [])
    return [name.removeprefix(f"{key}=") for name in names]


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory."""
    fs, source_path = get_filesystem_and_path(spark, source)
    _, target_path = get_filesystem_and_path(spark, target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")
