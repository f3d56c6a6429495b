"""Operations over a global sort order that avoid moving all rows to a single partition.

Rows are range-partitioned into partitions of roughly equal size, regardless of key distribution.
Each partition is processed independently, starting from an aggregate of the preceding partitions.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName
from reelmart.sources.scratch import materialize, materialize_and_measure

Totals = Mapping[str, Callable[[str], Column]]

MAX_WINDOW_ROWS = 100_000


def assign_sequential_keys(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], start: int = 1
) -> DataFrame:
    """Assign consecutive keys beginning at ``start``. ``order_by`` must uniquely identify each row.

    The result is materialized, so the keys are stable across actions.
    """
    partitioned_df = _range_partition(df, order_by)
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_slice"] + 1 if partition_stats else 1)
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = start - first_position
        start += row_count
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_slice")
    return partitioned_df.withColumn(key, F.col("_position") + offset).drop(
        "_slice", "_position"
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: Totals,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate per group, including the current row.

    The functions must support re-aggregating their own partial results: ``F.sum``, ``F.min``, ``F.max``.
    Keys must be non-null. Groups of up to ``max_window_rows`` use a plain window; larger ones are range-partitioned.
    """
    keys = list(keys)
    sizes = df.groupBy(*keys).count()
    hot_keys, hot_key_count = materialize_and_measure(
        sizes.filter(F.col("count") > max_window_rows), F.count("*")
    )
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    if not hot_key_count:
        return _accumulate(df, group_window, aggregates)
    small_group_totals = _accumulate(
        df.join(hot_keys, keys, "left_anti"), group_window, aggregates
    )
    partitioned_df = _range_partition(
        df.join(hot_keys, keys, "left_semi"), [*keys, *order_by]
    )
    return small_group_totals.unionByName(
        _accumulate_slices(partitioned_df, keys, aggregates)
    )


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort, adding the partition id (``_slice``) and a ``_position`` consecutive within it.

    Spark chooses the partition boundaries by sampling, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _accumulate(
    df: DataFrame, window: WindowSpec, aggregates: Totals, through: int = 0
) -> DataFrame:
    running_window = window.rowsBetween(Window.unboundedPreceding, through)
    return df.withColumns(
        {name: agg_fn(name).over(running_window) for name, agg_fn in aggregates.items()}
    )


def _accumulate_slices(df: DataFrame, keys: list[str], aggregates: Totals) -> DataFrame:
    """Compute running totals, seeding each partition with a row of the group's totals from earlier partitions."""
    subtotals = df.groupBy(*keys, "_slice").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    seed_rows = _accumulate(
        subtotals, Window.partitionBy(*keys).orderBy("_slice"), aggregates, through=-1
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.asc_nulls_first("_position")
    )
    totals_df = _accumulate(
        df.unionByName(seed_rows, allowMissingColumns=True),
        partition_window,
        aggregates,
    )
    return totals_df.filter("_position IS NOT NULL").drop("_slice", "_position")
