"""Film catalogue queries covering inventory, categories and cast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.lookups import skew_aware_join
from reelmart.sources.operational import Source


def film_inventory(source: Source, *film_columns: str) -> DataFrame:
    """Return ``inventory_id``, ``film_id`` and ``film_columns`` for each inventory item with a matching film."""
    films = source["film"].select("film_id", *film_columns)
    return source["inventory"].select("inventory_id", "film_id").join(films, "film_id")


def main_category() -> Column:
    """Return the element of a film's ``categories`` with the lowest id, or null if there is none."""
    return F.array_min("categories")


def film_label_columns() -> tuple[Column, Column]:
    """Return the columns that label a film in reports: ``film_title`` and the main ``category_name``."""
    return F.col("title").alias("film_title"), main_category()["category_name"].alias(
        "category_name"
    )


def film_credits(source: Source) -> DataFrame:
    """Return ``actor_id``, ``film_id`` and the actor's names for each credit whose film and actor exist."""
    pairs = source["film_actor"].select("actor_id", "film_id")
    return skew_aware_join(
        pairs.join(source["film"], "film_id", "left_semi"),
        source["actor"],
        ["actor_id"],
        "inner",
    )
