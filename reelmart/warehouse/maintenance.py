"""Jobs that audit a warehouse, migrate its layout, and repair a fact table after duplicate loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.errors import LocationError
from reelmart.functions.money import multiply_price
from reelmart.operators.multisets import replicate_rows
from reelmart.plans.sales import sales
from reelmart.sources.literals import create_literal_df
from reelmart.sources.operational import Source
from reelmart.sources.scratch import materialize
from reelmart.sources.table_store import TableStore
from reelmart.warehouse.layouts import LAYOUTS, SNOWFLAKE, STAR
from reelmart.warehouse.refreshes import SALES_TABLES
from reelmart.warehouse.tables import FACT_WRITER_KEY, Warehouse


def audit_warehouse(
    spark: SparkSession, warehouse_dir: str, layout: str = "snowflake"
) -> DataFrame:
    """Count stored rows that violate a constraint, by table and reason. Refreshes and streams can write such rows."""
    return Warehouse(TableStore(spark, warehouse_dir), LAYOUTS[layout]).violations()


def rebuild_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate a warehouse from the snowflake to the star layout, and report its row counts at each stage.

    The layouts share table names, so the old tables are dropped first. They are refreshed before the drop
    to provide baseline counts for the new tables. Counts are checkpointed after each stage, so an interrupted
    run resumes at the unfinished stage, and rerunning a completed rebuild only returns its report.
    """
    source = Source(spark, source_dir)
    store = source.open_target(warehouse_dir)
    stages = {
        "created": lambda: Warehouse(store, SNOWFLAKE).create(),
        "loaded": lambda: Warehouse(store, SNOWFLAKE).refresh(source, *SALES_TABLES),
        "dropped": lambda: Warehouse(store, SNOWFLAKE).drop(keep_marks=["rebuild"]),
        "rebuilt": lambda: Warehouse(store, STAR)
        .create()
        .refresh(source, *SALES_TABLES),
    }
    for stage, run_stage in stages.items():
        if stage not in store.marks.get("rebuild", {}):
            run_stage()
            with store.transaction() as txn:
                txn.marks.setdefault("rebuild", {})[stage] = _collect_table_counts(
                    stage, store
                )
    report_rows = [
        row for stage_rows in store.marks["rebuild"].values() for row in stage_rows
    ]
    return create_literal_df(
        spark,
        report_rows,
        "stage string, table_name string, present boolean, row_count bigint",
    )


def repair_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    repaired_dir: str | None = None,
) -> DataFrame:
    """Copy a snowflake warehouse without its surplus fact rows, and report what was removed.

    Identical payments are valid, so rows are not simply deduplicated. Each rental and amount keeps its
    earliest loaded rows, up to the number of sales in the source. The original warehouse is not modified.
    """
    source = Source(spark, source_dir)
    warehouse = Warehouse(TableStore(spark, warehouse_dir), SNOWFLAKE)
    target_store = source.open_target(repaired_dir)
    if target_store.table_names:
        raise LocationError(
            f"{target_store.location} holds tables already. Repair into a new folder."
        )
    facts = warehouse.read("fact_rental", with_run=True)
    sale_counts = materialize(_reconcile_sale_counts(facts, source))
    valid_facts = replicate_rows(
        sale_counts.withColumn(
            "copies", F.expr("least(count, source_rows - earlier_rows)")
        )
    )
    with target_store.transaction() as txn:
        txn.marks.update(
            {key: warehouse.store.marks[key] for key in ("owner", "layout")}
        )
        txn.marks.update(
            {"load_run": warehouse.next_run() - 1, FACT_WRITER_KEY: "repair"}
        )
        for name in warehouse.store.table_names:
            if name.startswith(("dim_", "bridge_", "quarantine_", "report_")):
                txn.append(name, warehouse.store.read(name))
        txn.append("fact_rental", valid_facts.select(*facts.columns))
    surplus_amount = multiply_price(
        F.col("stored_rows") - F.col("source_rows"), "amount"
    )
    return sale_counts.filter("earlier_rows = 0 AND stored_rows > source_rows").select(
        "rental_id",
        "amount",
        "stored_rows",
        "source_rows",
        surplus_amount.alias("surplus_amount"),
    )


def _reconcile_sale_counts(facts: DataFrame, source: Source) -> DataFrame:
    """Return each sale's ``count`` per run, along with its previously stored, total stored and source row counts.

    Identical rows are aggregated first, so a sale's window partition holds one row per run.
    """
    sale_key = ["rental_id", "amount"]
    sale_window = Window.partitionBy(*sale_key)
    running_window = sale_window.orderBy("load_run", *facts.columns).rowsBetween(
        Window.unboundedPreceding, 0
    )
    counts = {
        "stored_rows": F.sum("count").over(sale_window),
        "earlier_rows": F.sum("count").over(running_window) - F.col("count"),
    }
    stored_counts = facts.groupBy(*facts.columns).count().withColumns(counts)
    source_counts = sales(source).select(
        *sale_key, F.col("copies").alias("source_rows")
    )
    return stored_counts.join(source_counts, sale_key, "left").fillna(
        {"source_rows": 0}
    )


def _collect_table_counts(stage: str, store: TableStore) -> list[tuple]:
    names = (table.name for table in SNOWFLAKE.tables)
    return [
        (
            stage,
            name,
            store.exists(name),
            store.count(name) if store.exists(name) else None,
        )
        for name in names
    ]
