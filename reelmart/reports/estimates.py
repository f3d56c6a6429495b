"""Approximate dashboard metrics that accept a bounded error in exchange for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.timestamps import elapsed_hours, month_start
from reelmart.plans.stores import store_rentals
from reelmart.sources.operational import Source
from reelmart.sources.schemas import SEARCH

# 2**13 registers give a standard error of about 1.2%.
SKETCH_BITS = 13
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
PERCENTILES = (50, 90, 99)


def approx_distinct_renters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct customers per store and month, with totals that do not double-count customers.

    Each rental is added to one HyperLogLog sketch. Totals merge the sketches instead of rescanning rentals.
    """
    rentals = store_rentals(Source(spark, source_dir)).dropna(
        subset=["customer_id", "rental_date"]
    )
    return (
        rentals.groupBy("store_id", month_start("rental_date").alias("rental_month"))
        .agg(
            F.count("*").alias("rentals"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
        .cube("store_id", "rental_month")
        .agg(
            F.sum("rentals").alias("rentals"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("renters"),
        )
    )


def approx_rental_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of rental duration, in hours, for each store."""
    rentals = store_rentals(Source(spark, source_dir)).filter(
        "return_date >= rental_date"
    )
    quantiles = [percent / 100 for percent in PERCENTILES]
    hours = F.percentile_approx(
        elapsed_hours("rental_date", "return_date"), quantiles, RANK_ACCURACY
    )
    summary = rentals.groupBy("store_id").agg(
        F.count("*").alias("rentals"), hours.alias("hours")
    )
    columns = (
        F.get("hours", index).alias(f"p{percent}_hours")
        for index, percent in enumerate(PERCENTILES)
    )
    return summary.select("store_id", "rentals", *columns)


def approx_frequent_searches(
    spark: SparkSession, source_dir: str, support_denominator: int = 500
) -> DataFrame:
    """Return the trimmed, lowercased terms that make up at least ``1 / support_denominator`` of searches.

    Deduplicating redelivered requests already requires a full shuffle. Counting terms afterwards is cheap
    because each task shuffles one row per term, so the results are exact despite the function name.
    """
    search_requests = Source(spark, source_dir).calls(SEARCH, "search_text")
    terms = search_requests.select(F.lower(F.trim("search_text")).alias("term")).filter(
        "term <> ''"
    )
    counts = terms.groupBy("term").agg(F.count("*").alias("searches"))
    return counts.filter(
        F.col("searches") * support_denominator
        >= counts.agg(F.sum("searches")).scalar()
    )
