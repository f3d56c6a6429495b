"""Id ranges for data skipping, so that a small batch reads only the relevant part of a large table."""

import json
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64
_MAX_BUCKETS = 2048
_FINEST_BUCKET_BITS = 8
_BUCKET_BITS = (*range(_FINEST_BUCKET_BITS, 63, 8), 63)


def compute_id_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` inclusive ranges that cover every id in ``df`` and exclude the widest gaps.

    Ids increase over time, so a recent batch forms one range, and a late-arriving or orphan id adds only itself.
    """
    buckets = _compute_bucket_bounds(df.select(key).dropna(), key)
    if not buckets:
        return []
    gaps = sorted(
        ((left[1], right[0]) for left, right in pairwise(buckets)),
        key=lambda gap: gap[0] - gap[1],
    )
    widest_gaps = [
        gap
        for gap in gaps[: MAX_RANGES - 1]
        if gap[1] - gap[0] > 1 << _FINEST_BUCKET_BITS
    ]
    bounds = sorted(
        [
            buckets[0][0],
            *(bound for gap in widest_gaps for bound in gap),
            buckets[-1][1],
        ]
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def build_range_filter(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate for ``ranges`` that is pushed down to the Parquet scan to skip row groups and pages."""
    return F.expr(
        " OR ".join(f"({key} >= {low}L AND {key} <= {high}L)" for low, high in ranges)
        or "false"
    )


def compute_range_bounds(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return the inclusive upper bounds of at most ``num_ranges`` consecutive ranges with roughly equal row counts."""
    probabilities = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges + 1))
    quantiles_expr = (
        f"percentile_approx({key}, array({probabilities}), {10 * num_ranges})"
    )
    ends, max_id = df.selectExpr(quantiles_expr, f"max({key})").first()
    return sorted({*ends[:-1], max_id}) if ends else []


def range_index(key: str, ends: Sequence[int]) -> Column:
    """Return the number of sorted upper bounds in ``ends`` that are less than the row's id, using binary search."""
    bounds = F.from_json(F.lit(json.dumps(list(ends))), "array<bigint>")
    steps = F.lit([1 << bit for bit in range(len(ends).bit_length(), -1, -1)])

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) < F.col(key), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance_index)


def _compute_bucket_bounds(ids: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return the min and max id of each bucket, at the finest width that yields at most ``_MAX_BUCKETS`` buckets.

    All widths are aggregated in a single pass over the ids. Buckets are fetched coarsest first, with a limit
    high enough to include every width that fits and to detect that the next one does not.
    """
    buckets_by_width = (
        ids.withColumn("bits", F.explode(F.lit(list(_BUCKET_BITS))))
        .groupBy("bits", F.expr(f"shiftright({key}, bits)"))
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .orderBy(F.desc("bits"))
        .limit(len(_BUCKET_BITS) * _MAX_BUCKETS + 1)
        .groupBy("bits")
        .agg(F.collect_list(F.struct("low", "high")))
    )
    buckets = []
    for _, finer_buckets in sorted(buckets_by_width.collect(), reverse=True):
        if len(finer_buckets) > _MAX_BUCKETS:
            break
        buckets = finer_buckets
    return sorted(buckets)
