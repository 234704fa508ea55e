"""Create, load and profile session catalog tables for querying mail with SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailscope.sources.parquet import create_empty_df


def create_table_as(df: DataFrame, name: str, path: str) -> None:
    """Save ``df`` as the Parquet table ``name`` at ``path``, replacing any table of that name."""
    df.write.saveAsTable(name, format="parquet", mode="overwrite", path=path)


def create_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Create an empty table with a fixed schema, replacing any table of that name."""
    create_table_as(create_empty_df(spark, schema), name, path)


def load_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to a table, matching columns by name."""
    df.select(*df.sparkSession.table(name).columns).write.insertInto(name)


def count_distinct_values(spark: SparkSession, name: str) -> DataFrame:
    """Compute ``(column_no, n_rows, n_filled, n_distinct)`` for each column in one pass.

    Returns no rows for an empty table.
    """
    table_df = spark.table(name)
    string_columns = [
        column if dtype == "string" else F.to_json(column)
        for column, dtype in table_df.dtypes
    ]
    return (
        table_df.select(F.posexplode(F.array(*string_columns)).alias("place", "value"))
        .groupBy((F.col("place") + 1).alias("column_no"), "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), 0).otherwise(F.col("count"))).alias(
                "n_filled"
            ),
            F.count("value").alias("n_distinct"),
        )
    )


def describe_table(
    spark: SparkSession, name: str, counts_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per column with its position, name, type, row count and non-null count.

    Pass the result of ``count_distinct_values`` as ``counts_df`` to report those counts without
    another table scan.
    """
    table_df = spark.table(name)
    fields = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(field.name.lower()).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        )
        for column_no, field in enumerate(table_df.schema, start=1)
    ]
    if counts_df is not None:
        metadata_df = spark.range(1).select(F.inline(F.array(*fields)))
        return metadata_df.join(counts_df, "column_no", "left").fillna(0)
    column_stats = [
        field.withField("n_rows", F.count("*")).withField("n_filled", F.count(column))
        for field, column in zip(fields, table_df.columns)
    ]
    return table_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
