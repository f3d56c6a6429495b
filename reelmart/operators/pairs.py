"""Exact co-occurrence counts for item pairs sharing at least two baskets, without self-joining large baskets.

Small baskets produce few pairs, so they use a plain self-join. Larger baskets follow Chiba and Nishizeki,
"Arboricity and Subgraph Listing Algorithms" (1985): a pair and two of its baskets form a four-cycle,
and each basket-item edge is expanded only from its lower-degree side.

* An item whose frequency (basket count) is at least the basket's size is *high-degree* in that basket,
  and is paired with the basket's less frequent items.
* Any other item is joined to its few other baskets instead. Two such items are paired only if they
  co-occur in a second basket, so the pair is guaranteed to be in the result.

The cost of a huge basket is therefore roughly its own size plus its share of the output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.lookups import skew_aware_join, with_group_totals
from reelmart.operators.partitioning import repartition_across_cluster
from reelmart.sources.scratch import materialize, materialize_and_measure

SMALL_BASKET = 32
PARTNERS_PER_TILE = 500


def find_frequent_pairs(
    df: DataFrame,
    basket: Sequence[str],
    max_small_basket_size: int = SMALL_BASKET,
    tile: int = PARTNERS_PER_TILE,
) -> DataFrame:
    """Return ``(item_a, item_b, baskets, lift)`` from rows with non-null ``item`` and ``basket`` columns.

    ``item_a`` is the smaller item. ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    basket = list(basket)
    items = materialize(df.select(*basket, "item").distinct())
    frequencies = materialize(
        items.groupBy("item").agg(F.count("*").alias("frequency"))
    )
    is_large = F.col("size") > max_small_basket_size
    large_baskets, (basket_count, large_basket_count) = materialize_and_measure(
        items.groupBy(*basket).agg(F.count("*").alias("size")),
        F.array(F.count("*"), F.count_if(is_large)),
        is_large,
    )
    pairs = _small_basket_pairs(
        items.join(large_baskets, basket, "left_anti") if large_basket_count else items,
        basket,
    )
    if large_basket_count:
        candidates = materialize(
            items.join(large_baskets, basket)
            .join(frequencies, "item")
            .filter("frequency > 1")
        )
        pairs = pairs.unionByName(_large_basket_pairs(candidates, items, basket, tile))
    lift = (
        F.col("baskets")
        * float(basket_count)
        / (F.col("frequency_a").cast("double") * F.col("frequency_b"))
    )
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
        .filter("baskets > 1")
        .join(frequencies.toDF("item_a", "frequency_a"), "item_a")
        .join(frequencies.toDF("item_b", "frequency_b"), "item_b")
        .select("item_a", "item_b", "baskets", lift.alias("lift"))
    )


def _small_basket_pairs(items: DataFrame, basket: list[str]) -> DataFrame:
    left, right = (
        items.withColumnRenamed("item", name) for name in ("item_a", "item_b")
    )
    return left.join(right, basket).filter("item_a < item_b").select("item_a", "item_b")


def _large_basket_pairs(
    candidates: DataFrame, items: DataFrame, basket: list[str], tile: int
) -> DataFrame:
    """Return one row per item pair per large basket. Only pairs that share no other basket may be omitted."""
    high_degree_pairs = _tiled_pair_join(
        candidates.filter("frequency >= size"), candidates, basket, tile
    )
    other_keys = [f"other_{name}" for name in basket]
    other_items = items.toDF(*other_keys, "item")
    overlaps = skew_aware_join(
        candidates.filter("frequency < size").drop("size"),
        other_items,
        ["item"],
        "inner",
    ).filter(" OR ".join(f"{name} <> other_{name}" for name in basket))
    shared = materialize(
        with_group_totals(
            overlaps, basket + other_keys, F.count("*").alias("size")
        ).filter("size > 1")
    )
    low_degree_pairs = (
        _tiled_pair_join(shared, shared, basket + other_keys, tile)
        .drop(*other_keys)
        .distinct()
    )
    return high_degree_pairs.unionByName(low_degree_pairs).select("item_a", "item_b")


def _tiled_pair_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile: int
) -> DataFrame:
    """Pair each ``left`` item with the less frequent ``right`` items in its group, salting large groups into tiles."""
    num_tiles = f"ceil(size / {tile})"
    high = left.selectExpr(
        *keys,
        f"explode(sequence(0, {num_tiles} - 1)) AS tile",
        "struct(frequency, item) AS high",
    )
    low = right.selectExpr(
        *keys,
        f"pmod(xxhash64(item), {num_tiles}) AS tile",
        "struct(frequency, item) AS low",
    )
    join_keys = [*keys, "tile"]
    pairs = (
        repartition_across_cluster(high, *join_keys)
        .join(repartition_across_cluster(low, *join_keys).hint("merge"), join_keys)
        .filter("high > low")
    )
    return pairs.selectExpr(
        *keys,
        "least(high.item, low.item) AS item_a",
        "greatest(high.item, low.item) AS item_b",
    )
