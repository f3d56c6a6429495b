"""Create, load, read and drop the tables of a warehouse."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import TOTAL_TYPE, sum_amounts
from reelmart.operators.changes import (
    insert_missing,
    insert_returning,
    project_to_schema,
)
from reelmart.operators.constraints import with_violation_reasons
from reelmart.operators.multisets import replicate_rows
from reelmart.session import run_concurrently
from reelmart.sources.operational import Source
from reelmart.sources.table_store import TableStore, Transaction
from reelmart.warehouse.layouts import Layout, Table

# Metadata key for the state of a job that tracks the fact table's contents. Any other write to that table resets it.
FACT_WRITER_KEY = "fact_writer"


class StrictLoadResult(NamedTuple):
    table_name: str
    candidate_rows: int
    bad_rows: int
    written_rows: int


class Warehouse:
    """The tables of one layout in a ``TableStore``.

    Loads are append-only and tag each row with its ``load_run`` number. Parent tables are committed before
    their children, so an interrupted load can be completed by rerunning it.
    """

    def __init__(self, store: TableStore, layout: Layout):
        self.store = store
        self.layout = layout
        self._owner = f"a {layout.name} warehouse"
        store.check_owner(self._owner)

    def create(self) -> "Warehouse":
        """Create an empty, typed table for each table in the layout that does not exist yet."""
        with self.store.transaction() as txn:
            txn.marks.update(owner=self._owner, layout=self.layout.name)
            for table in self.layout.tables:
                txn.create(table.name, _to_ddl(_stored_columns(table)))
        return self

    def drop(self, keep_marks: Sequence[str] = ()) -> None:
        """Drop all tables, including quarantine and report tables, so that any layout can reuse the directory."""
        with self.store.transaction() as txn:
            for key in txn.marks.keys() - keep_marks:
                del txn.marks[key]
            for name in self.store.table_names:
                txn.drop(name)

    def read(self, name: str, with_run: bool = False) -> DataFrame:
        df = self.store.read(name)
        return df if with_run else df.drop("load_run")

    def quarantined(self, name: str) -> DataFrame:
        """Return the rows rejected by the latest load of a table, with ``table_name`` and ``reason``."""
        return self.store.read(_quarantine_table_name(name))

    def summary(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each stored table, plus ``amount_total`` for the fact table."""
        summaries = (
            self.read(table.name).agg(
                F.lit(table.name).alias("table_name"), *_summary_aggregates(table)
            )
            for table in self.layout.tables
        )
        return reduce(DataFrame.unionByName, summaries)

    def refusals(self) -> DataFrame:
        """Return the ``summary`` metrics for quarantined rows, by table and ``reason``."""
        return self._by_reason(lambda table: self.quarantined(table.name))

    def violations(self) -> DataFrame:
        """Return the ``summary`` metrics for stored rows that violate a constraint, by table and ``reason``."""
        return self._by_reason(
            lambda table: with_violation_reasons(
                self.read(table.name), table.constraints, self.read
            )
        )

    def load(self, source: Source, *names: str) -> None:
        """Load the named tables and their parents (all tables by default), enforcing their constraints.

        Rejected rows overwrite the quarantine table. Every load retries them, so they are loaded
        once the source data is fixed.
        """
        self._in_stages(self._load_table, source, names)

    def load_strictly(self, source: Source) -> list[StrictLoadResult]:
        """Load each table all-or-nothing: if any new row violates a constraint, skip that table and continue."""
        return self._in_stages(self._load_table_strictly, source, ())

    def refresh(self, source: Source, *names: str) -> None:
        """Append missing rows to the named tables, in the order given, without reading the other tables.

        This does a full comparison of source and stored rows. It skips payments with a null amount and
        performs no other validation.
        """
        run = self.next_run()
        if "fact_rental" in names:
            source = source.with_tables(
                payment=source["payment"].filter("amount IS NOT NULL")
            )
        for name in names:
            with self.store.transaction() as txn:
                self.append(
                    txn, name, self.layout[name].new_rows(source, self.read(name)), run
                )

    def append(self, txn: Transaction, name: str, df: DataFrame, run: int) -> None:
        """Append a loader's output to a table within ``txn``, without validation or deduplication."""
        txn.append(name, self.as_stored(name, df, run))
        txn.marks["load_run"] = run
        _invalidate_fact_writer(txn, name)

    def as_stored(self, name: str, df: DataFrame, run: int) -> DataFrame:
        """Convert a loader's output to the table's storage schema, without validation."""
        table = self.layout[name]
        unvalidated = _expand_copies(df).withColumn(
            "reason", F.lit(None).cast("string")
        )
        return project_to_schema(
            self._finish(table, unvalidated, run), _stored_columns(table)
        )

    def withdraw(self, txn: Transaction, rentals: DataFrame) -> None:
        """Delete the time and fact rows of ``rentals``. This rewrites both tables, so it is meant for corrections."""
        keys_to_delete = rentals.selectExpr("rental_id AS time_id")
        for name in ("dim_time", "fact_rental"):
            stored = txn.read(name)
            txn.replace(
                name,
                insert_missing(keys_to_delete, stored, ["time_id"]).select(
                    *stored.columns
                ),
            )
            _invalidate_fact_writer(txn, name)

    def next_run(self) -> int:
        return self.store.marks.get("load_run", 0) + 1

    def _by_reason(self, get_validated_rows: Callable[[Table], DataFrame]) -> DataFrame:
        summaries = (
            get_validated_rows(table)
            .filter("reason IS NOT NULL")
            .groupBy(F.lit(table.name).alias("table_name"), "reason")
            .agg(*_summary_aggregates(table))
            for table in self.layout.tables
        )
        return reduce(DataFrame.unionByName, summaries)

    def _in_stages(
        self, load_table: Callable, source: Source, names: Sequence[str]
    ) -> list:
        run = self.next_run()
        results = []
        for stage in self.layout.load_stages(*names):
            with self.store.transaction() as txn:
                txn.marks["load_run"] = run
                results += run_concurrently(
                    source.spark,
                    *(partial(load_table, txn, t, source, run) for t in stage),
                )
        return results

    def _load_table(
        self, txn: Transaction, table: Table, source: Source, run: int
    ) -> None:
        validated = self._checked_rows(table, source).withColumn(
            "table_name", F.lit(table.name)
        )
        columns = {**_stored_columns(table), "table_name": "string", "reason": "string"}
        df = project_to_schema(self._finish(table, validated, run), columns)
        txn.drop(_quarantine_table_name(table.name))
        txn.append_split(
            df,
            F.isnull("reason"),
            into=table.name,
            otherwise=_quarantine_table_name(table.name),
        )
        _invalidate_fact_writer(txn, table.name)

    def _load_table_strictly(
        self, txn: Transaction, table: Table, source: Source, run: int
    ) -> StrictLoadResult:
        validated = self._checked_rows(table, source).withColumn(
            "bad", F.isnotnull("reason")
        )
        if self.layout.skips_conflicts:
            validated = validated.groupBy(*table.constraints.key).agg(
                F.bool_or("bad").alias("bad")
            )
        candidate_count, bad_count = validated.agg(
            F.count("*"), F.count_if("bad")
        ).first()
        if candidate_count and not bad_count:
            self.append(
                txn, table.name, table.new_rows(source, self.read(table.name)), run
            )
        return StrictLoadResult(
            table.name,
            candidate_count,
            bad_count,
            txn.count(table.name) - self.store.count(table.name),
        )

    def _checked_rows(self, table: Table, source: Source) -> DataFrame:
        stored = self.read(table.name)
        df = (
            table.new_rows(source, stored, self.read)
            if table.flags_parents
            else table.new_rows(source, stored)
        )
        validated = with_violation_reasons(
            df,
            table.constraints,
            self.read,
            check_repeats=not self.layout.skips_conflicts,
        )
        return _expand_copies(validated)

    def _finish(self, table: Table, df: DataFrame, run: int) -> DataFrame:
        """Assign surrogate keys to valid rows and trim their excess trailing spaces. Rejected rows keep their values."""
        is_valid = F.isnull("reason")
        if table.serial:
            df = insert_returning(
                self.read(table.name), df, table.serial, table.constraints.key, is_valid
            )
        truncated_columns = {
            name: F.when(is_valid, F.substring(name, 1, max_length)).otherwise(
                F.col(name)
            )
            for name, max_length in table.constraints.lengths.items()
        }
        return df.withColumns({**truncated_columns, "load_run": F.lit(run)})


def open_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, layout: Layout
) -> tuple[Source, Warehouse]:
    """Return the source and its target warehouse, creating any warehouse tables that do not exist."""
    source = Source(spark, source_dir)
    return source, Warehouse(source.open_target(warehouse_dir), layout).create()


def _invalidate_fact_writer(txn: Transaction, name: str) -> None:
    if name == "fact_rental":
        txn.marks[FACT_WRITER_KEY] = "unknown"


def _expand_copies(df: DataFrame) -> DataFrame:
    return replicate_rows(df) if "copies" in df.columns else df


def _summary_aggregates(table: Table) -> tuple[Column, Column]:
    amount_total = (
        sum_amounts("amount")
        if "amount" in table.columns
        else F.lit(None).cast(TOTAL_TYPE)
    )
    return F.count("*").alias("row_count"), amount_total.alias("amount_total")


def _stored_columns(table: Table) -> dict[str, str]:
    return {**table.columns, "load_run": "int"}


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _quarantine_table_name(name: str) -> str:
    return f"quarantine_{name}"
