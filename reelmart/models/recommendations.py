"""Recommend films that each customer has not rented yet.

Customers tend to rent repeatedly from the same (category, store) group, identified by the ``shelf`` column.
A film's score in a group is the number of films the customer rented from it, times the film's share of the
group's renters. Its final score is the maximum over all groups, including one for the whole catalogue.

Within a group, the film ranking is the same for all customers. A customer's best unseen films are therefore
always near the top of their groups, so the result is exact without scoring every customer-film pair.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.timestamps import TimestampLike, resolve_job_timestamp
from reelmart.operators.lookups import skew_aware_join, with_group_totals
from reelmart.operators.multisets import replicate_rows
from reelmart.operators.ordering import assign_sequential_keys
from reelmart.operators.ranking import top_per_group
from reelmart.plans.catalogue import main_category
from reelmart.sources.operational import Source
from reelmart.sources.scratch import materialize

CATALOGUE = "all"
# Weight of catalogue-wide popularity relative to a customer's own (category, store) groups.
CATALOGUE_POPULARITY_WEIGHT = 0.1
# Pseudocount added to each group's renter total, so that films in sparse groups do not get inflated scores.
AFFINITY_PRIOR = 20


def recommend_films(
    spark: SparkSession,
    source_dir: str,
    cutoff: TimestampLike = "now",
    places: int = 10,
) -> DataFrame:
    """Recommend unseen films to every customer who rented before ``cutoff``, using only those rentals."""
    interactions = materialize(
        get_customer_interactions(Source(spark, source_dir), cutoff)
    )
    popularity = interactions.groupBy("shelf", "film_id").agg(
        F.count("*").alias("renters")
    )
    rankings = assign_sequential_keys(
        popularity, "position", ["shelf", F.desc("renters"), "film_id"]
    )
    # Pass seen films through the same aggregation with a null score to avoid an anti-join.
    seen_films = interactions.filter(F.col("shelf") == CATALOGUE).select(
        "customer_id", "film_id"
    )
    scored = (
        _score_candidates(
            materialize(_get_candidate_groups(interactions, rankings, places)), rankings
        )
        .unionByName(seen_films, allowMissingColumns=True)
        .groupBy("customer_id", "film_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.isnotnull("score")).alias("is_new"),
        )
        .filter("is_new")
    )
    recommendations = top_per_group(
        scored, ["customer_id"], [F.desc("score"), "film_id"], places
    )
    return recommendations.select("customer_id", "place", "film_id", "score")


def get_customer_interactions(source: Source, cutoff: TimestampLike) -> DataFrame:
    """Return distinct customer-film pairs for each group (``shelf``), with the group's category (``section``)."""
    categories = source["film"].select(
        "film_id", F.concat_ws("", main_category()["category_id"]).alias("section")
    )
    inventory = (
        source["inventory"]
        .join(categories, "film_id")
        .withColumn("shelf", F.concat_ws("@", "section", "store_id"))
    )
    rentals = source["rental"].filter(
        F.isnotnull("customer_id")
        & (F.col("rental_date") < resolve_job_timestamp(source.spark, cutoff))
    )
    groups_expr = (
        f"stack(2, section, shelf, '{CATALOGUE}', '{CATALOGUE}') AS (section, shelf)"
    )
    return (
        rentals.join(inventory, "inventory_id")
        .selectExpr("customer_id", "film_id", groups_expr)
        .distinct()
    )


def _get_candidate_groups(
    interactions: DataFrame, rankings: DataFrame, places: int
) -> DataFrame:
    """Return each customer's groups, with the ranking ``depth`` needed to guarantee enough unseen films.

    The number of seen films in a group is bounded by the number rented from its category across all stores.
    """
    group_stats = rankings.groupBy("shelf").agg(
        F.min("position").alias("top"),
        F.count("*").alias("films"),
        F.sum("renters").alias("all_renters"),
    )
    customer_counts = interactions.groupBy("customer_id", "section", "shelf").agg(
        F.count("*").alias("taken")
    )
    customer_counts = with_group_totals(
        customer_counts, ["customer_id", "section"], F.sum("taken").alias("seen")
    )
    group_weight = F.when(
        F.col("shelf") == CATALOGUE, CATALOGUE_POPULARITY_WEIGHT
    ).otherwise(1.0)
    return skew_aware_join(customer_counts, group_stats, ["shelf"]).select(
        "customer_id",
        "top",
        "films",
        (group_weight * F.col("taken") / (F.col("all_renters") + AFFINITY_PRIOR)).alias(
            "weight"
        ),
        (F.col("seen") + places).alias("depth"),
    )


def _score_candidates(groups: DataFrame, rankings: DataFrame) -> DataFrame:
    """Score each group's top ``depth`` films, pruning those that cannot reach the customer's top k.

    A group with at least ``depth`` films can fill the top k alone, so its score at that depth is a lower bound.
    """
    last_candidates = groups.filter("depth <= films").selectExpr(
        "customer_id", "weight", "top + depth - 1 AS position"
    )
    thresholds = (
        last_candidates.join(rankings, "position")
        .groupBy("customer_id")
        .agg(F.expr("max(weight * renters) AS bar"))
    )
    return (
        replicate_rows(
            skew_aware_join(groups, thresholds, ["customer_id"]).withColumn(
                "copies", F.least("depth", "films")
            )
        )
        .join(rankings, F.expr("position = top + copy"))
        .filter("weight * renters >= coalesce(bar, 0)")
        .selectExpr("customer_id", "film_id", "weight * renters AS score")
    )
