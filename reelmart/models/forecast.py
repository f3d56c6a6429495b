"""Forecast each store's daily rentals for the coming weeks.

A single store's daily counts are too noisy to estimate seasonality, so a forecast is the product of a
chain-wide baseline, a chain-wide weekday pattern and the store's share of rentals. The baseline is the
average of the last eight weeks, scaled by the seasonal change over the same weeks in previous years.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.timestamps import (
    TimestampLike,
    calendar_date,
    resolve_job_timestamp,
)
from reelmart.plans.stores import store_rentals
from reelmart.sources.operational import Source
from reelmart.sources.scratch import materialize

# Both are whole numbers of weeks, which keeps weekdays aligned in comparisons.
RECENT_DAYS = 56
YEAR_DAYS = 364
# Half-life of the exponential decay used to weight the store and weekday shares.
HALF_LIFE_DAYS = 180
# Pseudocount added to the seasonal ratio's numerator and denominator, keeping it near 1 when history is sparse.
SEASON_PRIOR = 20


def forecast_store_rentals(
    spark: SparkSession,
    source_dir: str,
    first_day: TimestampLike = "now",
    days: int = 28,
) -> DataFrame:
    """Forecast each store's rentals for ``days`` days starting on ``first_day``, using only earlier rentals."""
    source = Source(spark, source_dir)
    start_date = calendar_date(resolve_job_timestamp(spark, first_day))
    past_rentals = store_rentals(source).filter(
        F.col("rental_date") < start_date.cast("timestamp_ntz")
    )
    age_days = F.datediff(start_date, calendar_date("rental_date"))
    history = materialize(
        past_rentals.groupBy("store_id", age_days.alias("age")).count()
    )
    weight = F.col("count") * F.pow(0.5, F.col("age") / HALF_LIFE_DAYS)
    share = F.try_divide(F.sum(weight), history.agg(F.sum(weight)).scalar())
    store_shares = history.groupBy("store_id").agg(share.alias("store_share"))
    weekday_shares = history.groupBy(F.pmod(-F.col("age"), 7).alias("weekday")).agg(
        share.alias("weekday_share")
    )
    expected_rentals = (
        7
        * _daily_baseline(history, days)
        * F.col("weekday_share")
        * F.col("store_share")
    )
    return (
        source["store"]
        .join(store_shares, "store_id", "left")
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("weekday", F.col("ahead") % 7)
        .join(weekday_shares, "weekday", "left")
        .select(
            "store_id",
            F.date_add(start_date, "ahead").alias("forecast_day"),
            F.coalesce(expected_rentals, F.lit(0.0)).alias("expected_rentals"),
        )
    )


def _daily_baseline(history: DataFrame, days: int) -> Column:
    """Estimate the chain-wide average daily rentals over the forecast horizon."""
    history_days = history.agg(F.max("age")).first()[0] or 1
    # ``offset`` is the number of days before the date that corresponds to the forecast start in that year.
    aligned = history.selectExpr(
        "count",
        f"(age + {days - 1}) div {YEAR_DAYS} AS years_back",
        f"age - years_back * {YEAR_DAYS} AS offset",
    )
    is_comparable_year = (
        f"years_back BETWEEN 1 AND {(history_days - RECENT_DAYS) // YEAR_DAYS}"
    )
    windows = {
        "recent": f"years_back = 0 AND offset <= {RECENT_DAYS}",
        "before": f"{is_comparable_year} AND offset BETWEEN 1 AND {RECENT_DAYS}",
        "after": f"{is_comparable_year} AND offset <= 0",
    }
    totals = aligned.agg(
        *(
            F.expr(f"sum(IF({predicate}, count, 0))").alias(name)
            for name, predicate in windows.items()
        )
    )
    seasonal_ratio = (F.col("after") + SEASON_PRIOR) / (
        F.col("before") * days / RECENT_DAYS + SEASON_PRIOR
    )
    return totals.select(
        F.col("recent") / min(RECENT_DAYS, history_days) * seasonal_ratio
    ).scalar()
