"""Late fee rule: after a three-day grace period, each full day is charged at the film's daily rate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName, to_column
from reelmart.functions.timestamps import elapsed_days

# Number of days a copy can be rented before late fees apply.
GRACE_DAYS = 3


def due_at(rented_at: ColumnOrName, grace_days: int = GRACE_DAYS) -> Column:
    """Return the due timestamp, preserving the rental's time of day."""
    return to_column(rented_at) + F.make_dt_interval(F.lit(grace_days))


def days_late(
    rented_at: ColumnOrName, returned_at: ColumnOrName, grace_days: int = GRACE_DAYS
) -> Column:
    """Count full 24-hour periods past the due time, or 0 for an early return or a null timestamp."""
    return F.greatest(elapsed_days(rented_at, returned_at) - grace_days, F.lit(0))
