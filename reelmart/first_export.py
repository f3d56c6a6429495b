"""Fixed-date job runs used for the initial load of the 2024-01-01 export.

Its history was backfilled in stages, and January's sign-ups were posted in one batch at month end.
Reports were run as of the export time, and models were evaluated on the last weeks and months of data.
These functions reproduce those runs exactly. For any other export, call the jobs directly; they default to
the current time and a single run.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart import desk, models, quality, reports, warehouse

START_OF_2023 = "2023-01-01"
MIDDLE_OF_2023 = "2023-07-01"
LAST_FOUR_WEEKS = "2023-12-04"
EXPORT_TIME = "2024-01-01"
POSTING_TIME = "2024-02-01"


def load_dim_time(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    return warehouse.load_dim_time(spark, source_dir, warehouse_dir, [MIDDLE_OF_2023])


def refresh_snowflake(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    return warehouse.refresh_snowflake(
        spark, source_dir, warehouse_dir, [START_OF_2023, MIDDLE_OF_2023]
    )


def refresh_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    return warehouse.refresh_star(
        spark, source_dir, warehouse_dir, [START_OF_2023, MIDDLE_OF_2023]
    )


def extend_actor_bridge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    return warehouse.extend_actor_bridge(
        spark, source_dir, warehouse_dir, [START_OF_2023]
    )


def onboard_customers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    return desk.onboard_customers(spark, source_dir, target_dir, POSTING_TIME)


def overdue_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.overdue_rentals(spark, source_dir, EXPORT_TIME)


def check_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_precision(spark, source_dir, EXPORT_TIME)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_segments(spark, source_dir, EXPORT_TIME)


def predict_late_return(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    return models.predict_late_return(spark, source_dir, MIDDLE_OF_2023, model_dir)


def recommend_films(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    return models.recommend_films(spark, source_dir, MIDDLE_OF_2023, places)


def forecast_store_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.forecast_store_rentals(spark, source_dir, LAST_FOUR_WEEKS)
