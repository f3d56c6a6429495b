"""Expose the title search and the late fee calculation to SQL users.

Both are SQL UDFs, which Spark inlines and optimizes as part of the calling query.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.fees import GRACE_DAYS
from reelmart.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from reelmart.functions.text import search_regex_sql
from reelmart.sources.operational import TABLE_NAMES, Source
from reelmart.sources.table_store import TableStore

# The REBALANCE hint separates the two joins on film_id so Spark can split partitions skewed by films with many copies.
_MATCHING_FILM_FEES_SQL = f"""
    WITH found AS (SELECT film_id, title FROM search_movie(:text)),
    priced AS (SELECT /*+ REBALANCE */ film_id, rental_rate FROM found JOIN {{film}} USING (film_id)),
    charged AS (
        SELECT film_id,
               count(*) AS returned_rentals,
               sum(CAST(late_fee(rental_date, return_date, rental_rate) AS {TOTAL_TYPE})) AS fee_total
        FROM priced
        JOIN {{inventory}} USING (film_id)
        JOIN {{rental}} USING (inventory_id)
        WHERE return_date IS NOT NULL
        GROUP BY film_id
    )
    SELECT film_id, title,
           coalesce(returned_rentals, 0) AS returned_rentals,
           CAST(coalesce(fee_total, 0) AS {TOTAL_TYPE}) AS fee_total
    FROM found LEFT JOIN charged USING (film_id)
"""


def register_sql_functions(film: DataFrame) -> None:
    """Register ``search_movie(text)`` over the given films, and ``late_fee(rented, returned, rate)``.

    Both are session-scoped. ``search_movie`` is a table-valued function and ``late_fee`` is a scalar function.
    """
    spark = film.sparkSession
    film.createOrReplaceTempView("searchable_film")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION search_movie(search_text STRING)
        RETURNS TABLE (film_id BIGINT, title STRING, description STRING, release_year INT)
        RETURN SELECT film_id, title, description, release_year
               FROM searchable_film
               WHERE rlike(lower(title), {search_regex_sql("search_text")})
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION late_fee(
            rented TIMESTAMP_NTZ, returned TIMESTAMP_NTZ, rate DECIMAL(4,2)
        )
        RETURNS {AMOUNT_TYPE}
        RETURN try_cast(greatest(extract(DAY FROM returned - rented) - {GRACE_DAYS}, 0) * rate AS {AMOUNT_TYPE})
    """)


def sql_routines(
    spark: SparkSession, source_dir: str, text: str = "Action"
) -> DataFrame:
    """Sum the late fees for each film matching a search, using both SQL functions."""
    source = Source(spark, source_dir)
    register_sql_functions(source["film"])
    tables = {name: source[name] for name in ("film", "inventory", "rental")}
    return spark.sql(_MATCHING_FILM_FEES_SQL, args={"text": text}, **tables)


def run_sql(
    spark: SparkSession, source_dir: str, query: str, stored_dirs: Sequence[str] = ()
) -> DataFrame:
    """Run an ad hoc SQL query with the source tables and both SQL functions registered.

    Tables in ``stored_dirs``, such as a warehouse, are also registered and shadow tables with the same name.
    """
    source = Source(spark, source_dir)
    register_sql_functions(source["film"])
    for name in TABLE_NAMES:
        if name in source:
            source[name].createOrReplaceTempView(name)
    for location in stored_dirs:
        store = TableStore(spark, location)
        for name in store.table_names:
            store.read(name).createOrReplaceTempView(name)
    return spark.sql(query)
