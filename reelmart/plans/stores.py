"""Store locations and attribution of rentals to stores."""

from pyspark.sql import DataFrame

from reelmart.sources.operational import Source


def store_geography(source: Source) -> DataFrame:
    """Return every store with its ``city``, ``country_id`` and ``country``, or nulls if no city matches."""
    stores_with_city = source["store"].join(source["city"], "city_id", "left")
    return stores_with_city.select("store_id", "city", "country_id", "country")


def staff_stores(source: Source) -> DataFrame:
    """Return ``staff_id`` and ``store_id`` for each employee whose store exists."""
    return source["staff"].join(source["store"], "store_id", "left_semi")


def store_rentals(source: Source) -> DataFrame:
    """Return rentals with the ``store_id`` of the employee who processed them, not that of the inventory item."""
    return source["rental"].join(staff_stores(source), "staff_id")
