"""Multiset operations for tables without a key, where duplicate rows are significant.

Duplicate rows compress so well that Spark, which detects skew by shuffle bytes, misses even a huge group of
them. They are therefore aggregated into one row with a ``copies`` count and expanded again after all joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.partitioning import repartition_across_cluster

COPIES_PER_CHUNK = 10_000


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def find_missing_copies(target_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return distinct rows that occur more often in ``df`` than in ``target_df``, with the difference in ``copies``."""
    incoming = df.withColumn("copies", F.lit(1))
    existing = target_df.select(*df.columns, F.lit(-1).alias("copies"))
    return (
        incoming.unionByName(existing)
        .groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )


def replicate_rows(df: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Replicate each row ``copies`` times, adding a zero-based ``copy`` index.

    Rows with more than ``chunk`` copies are first split into chunks and repartitioned across the cluster.
    All other rows are exploded within their partition, without a shuffle.
    """
    small_df = df.filter(f"copies BETWEEN 1 AND {chunk}").selectExpr("*", "0 AS _first")
    chunks = df.filter(f"copies > {chunk}").selectExpr(
        "*", f"explode(sequence(0, copies - 1, {chunk})) AS _first"
    )
    copy_expr = (
        f"explode(sequence(_first, least(_first + {chunk}, copies) - 1)) AS copy"
    )
    return (
        small_df.unionByName(repartition_across_cluster(chunks, "_first", "copies"))
        .selectExpr("*", copy_expr)
        .drop("_first", "copies")
    )
