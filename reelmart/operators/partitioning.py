"""Partitioning helpers and hints for use before joins and row-multiplying steps."""

from pyspark.sql import DataFrame


def repartition_across_cluster(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to the cluster's default parallelism, regardless of input size.

    Adaptive query execution sizes tasks by their input, so it would put a few rows with a huge output in one task.
    It does not coalesce partitions when their number is set explicitly.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle sort-merge join for the next join of ``df``. Use when both sides grow with the input.

    Spark estimates a side's size from its Parquet files. Repeated names compress so well that it would collect
    hundreds of megabytes on the driver to broadcast them. Adaptive query execution still splits skewed keys.
    """
    return df.hint("merge")
