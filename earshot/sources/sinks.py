"""Writers that overwrite a directory and return the written data as a DataFrame."""

from pyspark.sql import Column, DataFrame


def write_json(df: DataFrame, path: str, *order_by: Column | str) -> DataFrame:
    """Write JSON Lines. With ``order_by``, rows are globally sorted when the files are read in name order."""
    output_df = df.orderBy(*order_by) if order_by else df
    output_df.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write Parquet, partitioned by the ``partition_by`` columns."""
    writer = rebalance_for_write(df, *partition_by).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by the partition columns to avoid small files, letting Spark split skewed partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df
