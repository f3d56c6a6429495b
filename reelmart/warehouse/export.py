"""A denormalized extract of all sales for reporting tools."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.errors import LocationError
from reelmart.operators.multisets import COPIES_PER_CHUNK, replicate_rows
from reelmart.plans.catalogue import film_label_columns
from reelmart.plans.sales import sales
from reelmart.plans.stores import store_geography
from reelmart.sources.files import Folder
from reelmart.sources.operational import Source
from reelmart.sources.table_store import TableStore

EXTRACT_NAME = "sales_extract"
EXTRACT_COLUMNS = (
    "rental_id",
    "return_day",
    "year",
    "month",
    "store_id",
    "city",
    "country",
    "film_id",
    "film_title",
    "category_name",
    "amount",
)

_OWNER = "export_sales_extract"


def export_sales_extract(
    spark: SparkSession,
    source_dir: str,
    export_dir: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Export sales with their film, location and date attributes, partitioned by month, and return the extract.

    The extract is written as plain Parquet to ``<export_dir>/sales_extract/year=<y>/month=<m>``. Each file is
    sorted by day and then by category. If ``months`` is given, e.g. ``["2023-05"]``, only those partitions are
    exported and replaced. Previous versions of a partition are archived under ``superseded``.
    If the job is interrupted, a partition may be missing until it is rerun, but is never duplicated.
    """
    source = Source(spark, source_dir)
    target = source.open_target(export_dir)
    _claim_ownership(target)
    if months:
        year_months = [tuple(map(int, month.split("-"))) for month in months]
        month_filter = " OR ".join(
            f"(year(return_date) = {y} AND month(return_date) = {m})"
            for y, m in year_months
        )
        source = source.with_tables(rental=source["rental"].filter(month_filter))
        partitions_to_replace = {
            f"year={year}/month={month}" for year, month in year_months
        }
    else:
        partitions_to_replace = _list_month_partitions(target.folder, EXTRACT_NAME)
    # Rebalance so that a small month yields one file, while large months and heavily duplicated sales span many tasks.
    extract = (
        replicate_rows(_enrich_sales(source))
        .withColumn("chunk", F.expr(f"copy div {COPIES_PER_CHUNK}"))
        .hint("rebalance", "year", "month", "chunk")
        .select(*EXTRACT_COLUMNS)
        .sortWithinPartitions(
            "year", "month", "return_day", F.asc_nulls_last("category_name")
        )
    )
    with target.folder.draft() as staging_dir:
        extract.write.partitionBy("year", "month").parquet(
            f"{target.location}/{staging_dir}"
        )
        _swap_partitions(target.folder, staging_dir, partitions_to_replace)
    return (
        spark.read.schema(extract.schema)
        .parquet(f"{target.location}/{EXTRACT_NAME}")
        .select(*EXTRACT_COLUMNS)
    )


def _claim_ownership(target: TableStore) -> None:
    """Record this job as the target's owner, failing if the target or an existing extract belongs to another writer."""
    target.check_owner(_OWNER)
    if "owner" not in target.marks and target.folder.exists(EXTRACT_NAME):
        raise LocationError(
            f"{target.location}/{EXTRACT_NAME} was not written by this job."
        )
    with target.transaction() as txn:
        txn.marks["owner"] = _OWNER
    target.folder.make(EXTRACT_NAME)


def _list_month_partitions(folder: Folder, subdir: str) -> set[str]:
    return {
        path.removeprefix(f"{subdir}/")
        for path in folder.find(f"{subdir}/year=*/month=*")
    }


def _swap_partitions(
    folder: Folder, staging_dir: str, partitions_to_replace: set[str]
) -> None:
    staged = _list_month_partitions(folder, staging_dir)
    archive_dir = f"superseded/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    for partition in sorted(staged | partitions_to_replace):
        if folder.exists(f"{EXTRACT_NAME}/{partition}"):
            folder.move(f"{EXTRACT_NAME}/{partition}", f"{archive_dir}/{partition}")
        if partition in staged:
            folder.move(f"{staging_dir}/{partition}", f"{EXTRACT_NAME}/{partition}")


def _enrich_sales(source: Source) -> DataFrame:
    films = source["film"].select("film_id", *film_label_columns())
    return (
        sales(source).join(films, "film_id").join(store_geography(source), "store_id")
    )
