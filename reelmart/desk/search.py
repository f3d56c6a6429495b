"""Search for films and customers. See ``reelmart.functions.text`` for the search syntax."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import matches_search
from reelmart.operators.matching import search_join
from reelmart.sources.operational import Source
from reelmart.sources.schemas import SEARCH
from reelmart.sources.scratch import materialize

_CUSTOMER_COLUMNS = (
    "customer_id",
    "store_id",
    "first_name",
    "last_name",
    "email",
    "address_id",
    "active",
    "last_update",
)


def search_films(
    spark: SparkSession, source_dir: str, text: str | None = "Action"
) -> DataFrame:
    """Find films whose title contains ``text``, ignoring case. ``%`` and ``_`` are wildcards."""
    films = Source(spark, source_dir)["film"]
    return films.filter(matches_search("title", text)).select(
        "film_id", "title", "description", "release_year"
    )


def search_films_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all logged title searches and return the matching films and request count for each search text."""
    return get_search_results(Source(spark, source_dir))


def searches_without_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the logged search texts that match no title, such as typos and films the chain does not stock."""
    source = Source(spark, source_dir)
    searches = materialize(count_search_requests(source))
    titles = source["film"].select("film_id", "title")
    # Wildcard-only patterns just require a minimum title length, so avoid matching them against every title.
    wildcards_only = F.col("search_text").rlike(r"\A[%_]*\z")
    max_title_length = titles.agg(
        F.coalesce(F.max(F.char_length(F.lower("title"))), F.lit(-1))
    ).scalar()
    unmatched_wildcards = searches.filter(
        wildcards_only & (F.regexp_count("search_text", F.lit("_")) > max_title_length)
    )
    text_searches = searches.filter(~wildcards_only)
    matched_searches = (
        search_join(text_searches, "search_text", titles, "film_id", "title")
        .select("search_text")
        .distinct()
    )
    return text_searches.join(matched_searches, "search_text", "left_anti").unionByName(
        unmatched_wildcards
    )


def find_customers_by_name(
    spark: SparkSession, source_dir: str, first_name: str = "Maruel"
) -> DataFrame:
    """Look up accounts by exact first name, including inactive ones."""
    accounts = Source(spark, source_dir)["rental_customer"]
    return accounts.filter(F.col("first_name") == first_name).select(*_CUSTOMER_COLUMNS)


def count_search_requests(tables: Source) -> DataFrame:
    """Count the ``requests`` for each distinct ``search_text``, without normalizing the text."""
    requests = tables.calls(SEARCH, "search_text").filter("search_text IS NOT NULL")
    return requests.groupBy("search_text").agg(F.count("*").alias("requests"))


def get_search_results(tables: Source) -> DataFrame:
    """Return one row per logged search text and matching film. Texts are deduplicated before matching."""
    titles = tables["film"].select("film_id", "title")
    results = search_join(
        count_search_requests(tables), "search_text", titles, "film_id", "title"
    )
    return results.select("search_text", "film_id", "title", "requests")
