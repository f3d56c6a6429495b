"""Date and time helpers. Timestamps stay ``timestamp_ntz``, so the session time zone never shifts a result."""

from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName, to_column

TimestampLike = datetime | date | str

# Accepted desk input: a date from year 1 onward, with an optional time of up to microsecond precision.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}([ T]{_TIME_PATTERN})?\z"


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Create a timestamp literal. A date is interpreted as midnight."""
    return F.lit(datetime.fromisoformat(str(timestamp)).isoformat()).cast(
        "timestamp_ntz"
    )


def resolve_job_timestamp(spark: SparkSession, as_of: TimestampLike = "now") -> Column:
    """Return a fixed timestamp for the job: ``as_of``, or for ``"now"`` the session's local time, evaluated once."""
    if as_of == "now":
        as_of = spark.range(1).select(F.localtimestamp().cast("string")).first()[0]
    return timestamp_literal(as_of)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a user-entered date or timestamp. Return null for invalid input, including nonexistent dates."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def calendar_date(timestamp: ColumnOrName) -> Column:
    return to_column(timestamp).cast("date")


def ceil_to_date(timestamp: ColumnOrName) -> Column:
    """Round up to the first date that starts at or after ``timestamp``."""
    return F.date_add(
        calendar_date(to_column(timestamp) - F.expr("INTERVAL 1 MICROSECOND")), 1
    )


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(calendar_date(timestamp), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert it through the session time zone."""
    return calendar_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def date_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return day-of-month, month and year expressions for use with ``withColumns``."""
    return {"day": F.dayofmonth(day), "month": F.month(day), "year": F.year(day)}


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods, truncated toward zero. ``datediff`` would count date boundaries instead."""
    return F.extract(F.lit("DAY"), to_column(end) - to_column(start))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in whole seconds, truncated toward zero."""
    return (to_column(end) - to_column(start)).cast("bigint")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional hours."""
    return (to_column(end) - to_column(start)).cast("decimal(19,6)").cast(
        "double"
    ) / 3600
