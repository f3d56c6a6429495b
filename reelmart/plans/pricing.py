"""Rental rates and late fees."""

from pyspark.sql import DataFrame

from reelmart.functions.columns import ColumnOrName
from reelmart.functions.fees import GRACE_DAYS, days_late
from reelmart.functions.money import multiply_price
from reelmart.plans.catalogue import film_inventory
from reelmart.sources.operational import Source


def with_rental_rate(
    source: Source, rentals: DataFrame, *film_columns: str
) -> DataFrame:
    """Add the rented film's ``rental_rate`` and ``film_columns``, or nulls if the inventory item or film is missing."""
    return rentals.join(
        film_inventory(source, "rental_rate", *film_columns), "inventory_id", "left"
    )


def with_late_fee(
    rentals_with_rate: DataFrame, as_of: ColumnOrName, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Add ``days_late`` and the late ``fee`` at time ``as_of``. The fee is uncapped, and null if the rate is null."""
    df = rentals_with_rate.withColumn(
        "days_late", days_late("rental_date", as_of, grace_days)
    )
    return df.withColumn("fee", multiply_price("days_late", "rental_rate"))
