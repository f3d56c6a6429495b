"""Many-to-one lookup joins, written so that Spark can split a skewed key across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName
from reelmart.operators.ranking import first_per_key


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed keys wherever the join is in the plan.

    Spark splits a skewed join only when both sides come directly from a shuffle and the next operator
    does not rely on the join's partitioning. A plain join does not qualify when ``lookup_df`` was just grouped
    by the join key, or when the result is grouped by it next. This join compares ``greatest(key, key)``,
    which equals the key but is a different expression to the planner, so it always gets its own shuffles.
    """
    aliases = {key: f"_matched_{key}" for key in keys}
    conditions = (
        f"greatest({key}, {key}) = greatest({alias}, {alias})"
        for key, alias in aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window function, no task has to hold an entire group."""
    return skew_aware_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def with_exists_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether the row's ``key`` exists in ``lookup_df``, where it must be unique."""
    flagged_keys = lookup_df.select(key, F.lit(True).alias(flag_col))
    return skew_aware_join(df, flagged_keys, [key]).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def lookup_first(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the columns of the first matching row of ``lookup_df``, or nulls if none matches."""
    return skew_aware_join(df, first_per_key(lookup_df, keys, order_by), keys)


def lookup_scalar(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the number of ``matches`` in ``lookup_df``, and its ``value_col`` when there is exactly one match."""
    matches = F.count("*")
    agg_df = lookup_df.groupBy(*keys).agg(
        matches.alias("matches"),
        F.when(matches == 1, F.min(value_col)).alias(value_col),
    )
    return skew_aware_join(df, agg_df, keys).fillna({"matches": 0})
