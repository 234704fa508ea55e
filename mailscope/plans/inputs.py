"""Input readers shared across jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mailscope.operators import feed
from mailscope.sources.inputs import read_table
from mailscope.streaming.runtime import TableReader


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the phishing domains from the threat feed."""
    return feed.get_indicators(read_table(spark, data_dir, "threat_feed"))


def read_mail_and_indicators(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the formatted mail table and the phishing domains to match it against."""
    return read_table(spark, data_dir, "formatted_mail"), read_indicators(
        spark, data_dir
    )


def make_table_reader(
    spark: SparkSession, data_dir: str, table_name: str
) -> TableReader:
    """Return a callable that reads an input table's current contents, for streaming queries."""
    return partial(read_table, spark, data_dir, table_name)


def make_indicator_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a callable that reads the current phishing domains, for streaming queries."""
    return partial(read_indicators, spark, data_dir)
