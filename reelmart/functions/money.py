"""Exact decimal arithmetic for money: precision 5 for individual amounts and 18 for totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName, to_column

AMOUNT_TYPE = "decimal(5,2)"
TOTAL_TYPE = "decimal(18,2)"


def multiply_price(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Multiply a price by an integer quantity. The result may exceed the range of ``AMOUNT_TYPE``."""
    return (to_column(quantity) * to_column(price)).cast(TOTAL_TYPE)


def overflows(value: ColumnOrName, numeric_type: str = AMOUNT_TYPE) -> Column:
    """Check whether a value overflows a decimal type after rounding to its scale. False for null."""
    return (
        to_column(value).isNotNull() & to_column(value).try_cast(numeric_type).isNull()
    )


def sum_amounts(amount: ColumnOrName) -> Column:
    """Sum individual amounts, returning 0 if there are none.

    Spark increases the precision of a sum by 10. An input precision of 8 yields the 18 digits of
    ``TOTAL_TYPE`` and is the highest that Spark still sums as unscaled 64-bit integers.
    """
    return total_or_zero(F.sum(to_column(amount).cast("decimal(8,2)")))


def sum_totals(total: ColumnOrName) -> Column:
    """Sum subtotals, returning 0 if there are none."""
    return total_or_zero(F.sum(total))


def total_or_zero(total: ColumnOrName) -> Column:
    return F.coalesce(total, F.lit(0)).cast(TOTAL_TYPE)
