from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from reelmart.sources.normalized import import_database_dump
from reelmart.sources.schemas import ADDRESS_COLUMNS
from tests.support.tables import to_multiset, run_sql, collect_tuples

ADDRESS = ", ".join(ADDRESS_COLUMNS)
# The source database's normalized tables, some with narrower ID types or an extra column.
DUMP_QUERIES = {
    **{
        name: f"SELECT * FROM {name}"
        for name in ("rental", "payment", "inventory", "actor", "film_actor", "staff")
    },
    "film": "SELECT * EXCLUDE (categories) FROM film",
    "film_category": "SELECT film_id, unnest(categories).category_id::SMALLINT AS category_id FROM film",
    "category": """
        SELECT DISTINCT entry.category_id::INT AS category_id, entry.category_name AS name
        FROM (SELECT unnest(categories) AS entry FROM film)""",
    "city": "SELECT * EXCLUDE (country) FROM city",
    "country": "SELECT DISTINCT country_id, country FROM city WHERE country_id IS NOT NULL",
    "store": "SELECT store_id, address_id FROM store",
    "customer": f"SELECT * EXCLUDE ({ADDRESS}), address_id FROM rental_customer",
    "address": f"""
        SELECT {ADDRESS}, TIMESTAMP '2000-01-01' AS last_update
        FROM (FROM store UNION ALL BY NAME FROM rental_customer)""",
}
# Normalize category arrays for comparison: order is irrelevant, and null is equivalent to empty.
FILM_SELECT_CLAUSE = (
    "SELECT * REPLACE (list_sort(coalesce(categories, []))::TEXT AS categories)"
)


def test_sample_round_trips_through_database_dump(spark, sample, tmp_path, target):
    for name, query in DUMP_QUERIES.items():
        pq.write_table(run_sql(sample, query), tmp_path / f"{name}.parquet")
    run_import = partial(import_database_dump, spark, tmp_path, target)
    row_counts = dict(collect_tuples(run_import()))
    assert len(row_counts) == 10
    for name, count in row_counts.items():
        query = FILM_SELECT_CLAUSE if name == "film" else "SELECT *"
        original = run_sql(sample, f"{query} FROM {name}")
        assert to_multiset(
            run_sql(sample, f"{query} FROM '{target}/{name}.parquet/*.parquet'")
        ) == to_multiset(original)
        assert count == original.num_rows
    with pytest.raises(AnalysisException, match="already exists"):
        run_import()
