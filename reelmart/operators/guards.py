"""Row-level validation: rejected rows are tagged with a status instead of failing the whole batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.errors import RowsRejectedError

OK = "ok"


def with_rejection_status(
    df: DataFrame, otherwise: str = OK, **conditions: Column
) -> DataFrame:
    """Add a ``status`` column with the name of the first true condition. Null conditions are treated as false."""
    reasons = (F.when(condition, reason) for reason, condition in conditions.items())
    return df.withColumn("status", F.coalesce(*reasons, F.lit(otherwise)))


def raise_on_status(df: DataFrame, statuses: Sequence[str], order_col: str) -> None:
    """Raise ``RowsRejectedError`` for the first row, ordered by ``order_col``, whose status is in ``statuses``."""
    rejected_row = (
        df.filter(F.col("status").isin(*statuses))
        .select(order_col, "status")
        .orderBy(order_col)
        .first()
    )
    if rejected_row:
        raise RowsRejectedError(
            f"{order_col} {rejected_row[order_col]} was refused: {rejected_row['status']}"
        )
