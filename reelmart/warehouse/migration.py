"""Jobs that reproduce two bugs in the legacy database's loaders, for comparison during a migration.

The star film loader swapped title and category, and several loaders did not check for existing rows, so
rerunning them inserted duplicates.

These jobs reproduce the bugs on rows that satisfy the constraints, and quarantine the rest. The legacy database
instead failed the entire statement on any invalid row; ``strict`` does the same, and so reproduces its contents.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import exceeds_length
from reelmart.operators.changes import insert_missing
from reelmart.plans.catalogue import main_category
from reelmart.sources.operational import Source
from reelmart.warehouse import loaders
from reelmart.warehouse.layouts import SNOWFLAKE, STAR, Layout, Loader
from reelmart.warehouse.tables import open_warehouse


def star_film_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the star film dimension as the legacy loader populated it, with title and category swapped.

    Each value is checked against the length limit of the column it is written to, not the intended one.
    """
    films = _swapped_films(Source(spark, source_dir))
    for name, max_length in STAR["dim_film"].constraints.lengths.items():
        films = films.filter(~exceeds_length(name, max_length)).withColumn(
            name, F.substring(name, 1, max_length)
        )
    return films


def load_snowflake_as_written(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: int = 2,
    strict: bool = False,
) -> DataFrame:
    """Count valid rows in a snowflake warehouse after ``runs`` loads that each reinsert all credits and sales."""
    layout = _build_legacy_layout(
        SNOWFLAKE,
        dim_film=_load_films_unless_conflict,
        bridge_actor=_without_existence_check(loaders.snowflake_credits),
        fact_rental=_without_existence_check(loaders.snowflake_sales),
    )
    return _load_repeatedly(spark, source_dir, warehouse_dir, layout, runs, strict)


def load_star_as_written(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: int = 2,
    strict: bool = False,
) -> DataFrame:
    """Count valid rows in a star warehouse after ``runs`` loads that swap title and category and reinsert credits."""
    layout = _build_legacy_layout(
        STAR,
        dim_film=_missing_swapped_films,
        bridge_actor=_without_existence_check(loaders.star_credits),
    )
    return _load_repeatedly(spark, source_dir, warehouse_dir, layout, runs, strict)


def _build_legacy_layout(layout: Layout, **overrides: Loader) -> Layout:
    """Copy a layout with some loaders overridden. A distinct name prevents its use on a regular warehouse."""
    tables = tuple(
        replace(table, new_rows=overrides.get(table.name, table.new_rows))
        for table in layout.tables
    )
    return replace(layout, name=f"legacy {layout.name}", tables=tables)


def _load_repeatedly(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    layout: Layout,
    runs: int,
    strict: bool,
) -> DataFrame:
    source, warehouse = open_warehouse(spark, source_dir, warehouse_dir, layout)
    load = warehouse.load_strictly if strict else warehouse.load
    for _ in range(runs):
        load(source)
    return warehouse.summary()


def _without_existence_check(loader: Loader) -> Loader:
    return lambda source, stored, *args: loader(source, stored.limit(0), *args)


def _load_films_unless_conflict(source: Source, stored: DataFrame) -> DataFrame:
    """Return all films, or none if any is already stored.

    In the legacy database, one primary key violation failed the entire statement, so new films were lost too.
    """
    films = loaders.snowflake_films(source, stored.limit(0))
    return (
        films
        if films.join(stored, "film_id", "left_semi").isEmpty()
        else films.limit(0)
    )


def _missing_swapped_films(source: Source, stored: DataFrame) -> DataFrame:
    return insert_missing(stored, _swapped_films(source), ["film_id"])


def _swapped_films(source: Source) -> DataFrame:
    categorised_films = source["film"].filter(main_category().isNotNull())
    return categorised_films.select(
        "film_id",
        F.col("title").alias("category_name"),
        main_category()["category_name"].alias("film_title"),
    )
