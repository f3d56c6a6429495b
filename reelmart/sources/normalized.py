"""Build a source directory from a table-by-table dump of the operational database.

The database normalizes addresses, countries and categories into separate tables. The jobs expect them to be
denormalized into the rows they describe, which avoids repeating those joins in every run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.sources.literals import create_literal_df
from reelmart.sources.operational import Source
from reelmart.sources.schemas import ADDRESS_COLUMNS, SOURCE_SCHEMAS

_PASSTHROUGH_TABLES = ("rental", "payment", "inventory", "actor", "film_actor", "staff")


def import_database_dump(
    spark: SparkSession, dump_dir: str, source_dir: str
) -> DataFrame:
    """Write the source tables from a Parquet dump of the fourteen database tables and return their row counts.

    Columns are cast to the declared types and undeclared columns are dropped. Existing tables are never overwritten.
    The dump does not include the request log or the access rules.
    """
    tables = _denormalize_tables(spark, dump_dir)
    for name, df in tables.items():
        typed_columns = (
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(SOURCE_SCHEMAS[name])
        )
        df.select(*typed_columns).write.parquet(f"{source_dir}/{name}.parquet")
    source = Source(spark, source_dir)
    return create_literal_df(
        spark,
        ((name, source[name].count()) for name in tables),
        "table_name string, row_count bigint",
    )


def _denormalize_tables(spark: SparkSession, dump_dir: str) -> dict[str, DataFrame]:
    def read_dump(name: str) -> DataFrame:
        return spark.read.parquet(f"{dump_dir}/{name}.parquet")

    addresses = read_dump("address").select(*ADDRESS_COLUMNS)
    # The array collected per film is bounded by the size of the category table.
    categories = (
        read_dump("film_category")
        .join(read_dump("category"), "category_id")
        .groupBy("film_id")
        .agg(
            F.collect_set(
                F.struct("category_id", F.col("name").alias("category_name"))
            ).alias("categories")
        )
    )
    return {
        **{name: read_dump(name) for name in _PASSTHROUGH_TABLES},
        "film": read_dump("film").join(categories, "film_id", "left"),
        "city": read_dump("city").join(read_dump("country"), "country_id", "left"),
        "store": read_dump("store").join(addresses, "address_id", "left"),
        "rental_customer": read_dump("customer").join(addresses, "address_id", "left"),
    }
