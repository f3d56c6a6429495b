"""The static side of a stream-static join, precomputed once and range-partitioned by rental ID."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.ranges import compute_range_bounds, range_index
from reelmart.sources.files import hash_file_listing
from reelmart.sources.operational import Source
from reelmart.sources.table_store import TableStore

RENTALS_PER_RANGE = 1_000_000
MAX_RANGES = 4096


class RentalLookup:
    """A persisted copy of ``df`` for lookups by ``rental_id``, rebuilt only when the files of ``tables`` change."""

    def __init__(
        self,
        source: Source,
        store: TableStore,
        name: str,
        df: DataFrame,
        tables: Sequence[str],
    ):
        self._store, self._name = store, name
        source_hash = hash_file_listing(source.files(*tables))
        if store.marks.get(name, {}).get("built_from") == source_hash:
            return
        rentals = source["rental"]
        bounds = compute_range_bounds(
            rentals,
            "rental_id",
            min(ceil((rentals.count() + 1) / RENTALS_PER_RANGE), MAX_RANGES),
        )
        partitioned = df.withColumn("id_range", range_index("rental_id", bounds)).hint(
            "rebalance", "id_range"
        )
        with store.transaction() as txn:
            txn.drop(name)
            txn.replace_partitions(name, partitioned, ["id_range"])
            txn.marks[name] = {"built_from": source_hash, "ends": bounds}

    def near(self, batch: DataFrame) -> DataFrame:
        """Read only the partitions whose range covers a ``rental_id`` in ``batch``."""
        range_id_col = range_index("rental_id", self._store.marks[self._name]["ends"])
        range_ids = (
            batch.filter("rental_id IS NOT NULL")
            .agg(F.collect_set(range_id_col))
            .first()[0]
        )
        return self._store.read_partitions(
            self._name, [(range_id,) for range_id in range_ids]
        ).drop("id_range")
