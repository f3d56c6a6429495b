"""The sales warehouse in its snowflake and star layouts: loads, refreshes, repairs and extracts."""

from reelmart.sources.normalized import import_database_dump
from reelmart.warehouse.corrections import release_held_sales, stale_dimension_rows
from reelmart.warehouse.export import export_sales_extract
from reelmart.warehouse.history import dimension_history
from reelmart.warehouse.loads import (
    load_dim_store,
    load_snowflake,
    load_star,
    quarantine_report,
    snowflake_actor,
    snowflake_category,
    snowflake_fact,
    snowflake_film,
    star_actor,
    star_fact,
    star_film,
    star_sales_by_day,
    strict_snowflake_load,
    strict_star_load,
)
from reelmart.warehouse.maintenance import (
    audit_warehouse,
    rebuild_warehouse,
    repair_facts,
)
from reelmart.warehouse.migration import (
    load_snowflake_as_written,
    load_star_as_written,
    star_film_as_written,
)
from reelmart.warehouse.refreshes import (
    extend_actor_bridge,
    load_dim_time,
    refresh_snowflake,
    refresh_star,
    resume_load,
)
from reelmart.warehouse.stored_reports import warehouse_sales_report

__all__ = [
    "import_database_dump",
    "load_snowflake",
    "load_star",
    "strict_snowflake_load",
    "strict_star_load",
    "quarantine_report",
    "star_sales_by_day",
    "snowflake_category",
    "load_dim_store",
    "snowflake_film",
    "snowflake_actor",
    "snowflake_fact",
    "star_film",
    "star_actor",
    "star_fact",
    "load_dim_time",
    "refresh_snowflake",
    "refresh_star",
    "extend_actor_bridge",
    "resume_load",
    "release_held_sales",
    "stale_dimension_rows",
    "dimension_history",
    "warehouse_sales_report",
    "audit_warehouse",
    "rebuild_warehouse",
    "repair_facts",
    "export_sales_extract",
    "star_film_as_written",
    "load_snowflake_as_written",
    "load_star_as_written",
]
