"""Top-N rankings of films and actors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import sum_totals
from reelmart.operators.lookups import skew_aware_join
from reelmart.operators.ranking import top_per_group
from reelmart.reports.sales import rentals_and_revenue
from reelmart.sources.operational import Source


def top_films_per_store(
    spark: SparkSession, source_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top films by revenue for each store and year, breaking ties by lowest film ID."""
    source = Source(spark, source_dir)
    film_sales = rentals_and_revenue(source, "store_id", "year", "film_id")
    top_films = top_per_group(
        film_sales, ["store_id", "year"], [F.desc("total"), "film_id"], top_n
    )
    enriched = top_films.join(source["film"], "film_id")
    return enriched.select(
        "store_id", "year", "place", "film_id", "title", "rentals", "total"
    )


def top_actors_by_year(
    spark: SparkSession, source_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each year's top actors by rental count, with film revenue in full and split evenly across the cast.

    Sales are pre-aggregated per film before joining the bridge table, so individual sales do not fan out per actor.
    """
    source = Source(spark, source_dir)
    film_actors = (
        source["film_actor"]
        .join(source["actor"], "actor_id", "left_semi")
        .select("film_id", "actor_id")
    )
    cast_sizes = film_actors.groupBy("film_id").agg(F.count("*").alias("cast_size"))
    film_sales = rentals_and_revenue(source, "year", "film_id").join(
        cast_sizes, "film_id"
    )
    actor_sales = (
        skew_aware_join(film_actors, film_sales, ["film_id"], "inner")
        .groupBy("year", "actor_id")
        .agg(
            F.sum("rentals").alias("rentals"),
            sum_totals("total").alias("total"),
            F.sum(F.col("total").cast("double") / F.col("cast_size")).alias(
                "shared_total"
            ),
        )
    )
    top_actors = top_per_group(
        actor_sales, ["year"], [F.desc("rentals"), "actor_id"], top_n
    )
    enriched = top_actors.join(source["actor"], "actor_id")
    return enriched.select(
        "year",
        "place",
        "actor_id",
        "first_name",
        "last_name",
        "rentals",
        "total",
        "shared_total",
    )
