"""Updatable tables partitioned by month. Each batch rewrites only the affected partitions."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName
from reelmart.sources.scratch import materialize_and_measure
from reelmart.sources.table_store import TableStore, Transaction


def month_key(timestamp: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer, such as 202305, or 0 for a null timestamp."""
    return F.coalesce(F.year(timestamp) * 100 + F.month(timestamp), F.lit(0))


class MonthlyTable:
    """A table partitioned by the month of the column named by ``time``. It is created if it does not exist."""

    def __init__(self, store: TableStore, name: str, schema: str, time: str):
        self.store = store
        self.name = name
        self._time = time
        with store.transaction() as txn:
            txn.create(name, f"{schema}, period int")

    def periods(self) -> list[int]:
        return [month for (month,) in self.store.partitions(self.name)]

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        months = self.periods() if periods is None else periods
        return self.store.read_partitions(
            self.name, [(month,) for month in months]
        ).drop("period")

    def rewrite(
        self, txn: Transaction, periods: Collection[int], df: DataFrame
    ) -> None:
        """Overwrite the given monthly partitions with ``df``, which may also add new partitions."""
        partitioned_df = df.withColumn("period", month_key(self._time)).hint(
            "rebalance", "period"
        )
        txn.replace_partitions(
            self.name, partitioned_df, ["period"], clear=[(month,) for month in periods]
        )

    def upsert(
        self,
        txn: Transaction,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``df``, which must have unique keys. ``merge_fn`` reduces existing and new rows to one per key."""
        if not self.periods():
            self.rewrite(txn, [], df)
            return
        df, affected_periods = materialize_and_measure(
            df, F.collect_set(month_key(self._time))
        )
        self.rewrite(
            txn, affected_periods, merge_fn(self.read(affected_periods).unionByName(df))
        )
