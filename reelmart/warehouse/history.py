"""Slowly changing dimension (SCD Type 2) history for films and stores.

A *state* consists of a ``row_id``, a ``valid_from`` timestamp and ``values``, which is null while the row does not exist.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.operators.changes import insert_missing
from reelmart.operators.lookups import skew_aware_join
from reelmart.operators.ordering import running_totals
from reelmart.plans.catalogue import film_label_columns
from reelmart.plans.revisions import row_versions
from reelmart.session import run_concurrently
from reelmart.sources.operational import Source
from reelmart.sources.scratch import materialize, materialize_and_measure
from reelmart.sources.table_store import Transaction

_OWNER = "dimension_history"


def dimension_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Maintain one row per contiguous period of unchanged film or store attributes, numbered by ``version``.

    ``valid_from`` is null for a period that precedes all revisions, and the exclusive ``valid_to`` is null for the
    current version. Subsequent runs merge in newly arrived revisions, regardless of their timestamps.
    """
    source = Source(spark, source_dir)
    target = source.open_target(target_dir)
    target.check_owner(_OWNER)
    with target.transaction() as txn:
        txn.marks["owner"] = _OWNER
        run_concurrently(
            spark,
            lambda: _update_film_history(source, txn),
            lambda: _update_store_history(source, txn),
        )
    films, stores = (
        target.read(f"{table}_history").select(F.lit(table).alias("table_name"), "*")
        for table in ("dim_film", "dim_store")
    )
    return films.unionByName(stores, allowMissingColumns=True)


def _update_film_history(source: Source, txn: Transaction) -> None:
    """Build the full film history on the first run, then recompute only films with new revisions."""
    revised_ids = _consume_revised_ids(source, txn, "film")
    if not txn.exists("dim_film_history"):
        txn.append("dim_film_history", _build_validity_periods(_film_states(source)))
    elif revised_ids is not None:
        filtered_tables = {
            table: skew_aware_join(source[table], revised_ids, ["film_id"], "left_semi")
            for table in ("film", "film_revision")
        }
        unchanged = insert_missing(
            revised_ids.toDF("row_id"), txn.read("dim_film_history"), ["row_id"]
        )
        txn.replace(
            "dim_film_history",
            unchanged.unionByName(
                _build_validity_periods(
                    _film_states(source.with_tables(**filtered_tables))
                )
            ),
        )


def _update_store_history(source: Source, txn: Transaction) -> None:
    has_new_revisions = [
        _consume_revised_ids(source, txn, table) is not None
        for table in ("store", "city")
    ]
    if any(has_new_revisions) or not txn.exists("dim_store_history"):
        txn.replace("dim_store_history", _build_validity_periods(_store_states(source)))


def _consume_revised_ids(
    source: Source, txn: Transaction, table: str
) -> DataFrame | None:
    """Mark new revisions as processed and return the affected IDs, or ``None`` if there are none."""
    processed_table = f"seen_{table}_revision"
    revisions = source[f"{table}_revision"].select("revision_id", f"{table}_id")
    txn.create(processed_table, revisions.schema)
    new_revisions, count = materialize_and_measure(
        insert_missing(txn.read(processed_table), revisions, ["revision_id"]),
        F.count("*"),
    )
    return (
        txn.append_and_read(processed_table, new_revisions)
        .select(f"{table}_id")
        .distinct()
        if count
        else None
    )


def _film_states(source: Source) -> DataFrame:
    values = F.when(~F.col("deleted"), F.struct(*film_label_columns()))
    return (
        row_versions(source, "film")
        .select("film_id", "changed_at", values)
        .toDF("row_id", "valid_from", "values")
    )


def _store_states(source: Source) -> DataFrame:
    """Return store states, with a new state for each revision of a store or of its city at that time.

    The store and city tables are small, so plain window functions and an interval overlap join are sufficient.
    """

    def add_end_time(versions: DataFrame, key: str) -> DataFrame:
        return versions.withColumn(
            "until",
            F.lead("changed_at").over(Window.partitionBy(key).orderBy("changed_at")),
        )

    revision_only_cities = insert_missing(
        source["city"],
        source["city_revision"].select("city_id").distinct(),
        ["city_id"],
    )
    cities = add_end_time(
        row_versions(source, "city").unionByName(
            revision_only_cities, allowMissingColumns=True
        ),
        "city_id",
    )
    stores = add_end_time(row_versions(source, "store"), "store_id")
    overlap_condition = "s.city_id = c.city_id AND coalesce(c.changed_at < s.until, true) AND coalesce(s.changed_at < c.until, true)"
    location_expr = "named_struct('city', IF(c.deleted, NULL, city), 'country', IF(c.deleted, NULL, country))"
    return (
        stores.alias("s")
        .join(cities.alias("c"), F.expr(overlap_condition), "left")
        .selectExpr(
            "store_id AS row_id",
            "greatest(s.changed_at, c.changed_at) AS valid_from",
            f"IF(s.deleted, NULL, {location_expr}) AS values",
        )
    )


def _build_validity_periods(states: DataFrame) -> DataFrame:
    """Collapse consecutive identical states into validity periods.

    Revisions may be heavily skewed towards one film. States are therefore numbered with a running total that splits
    large groups into slices, and adjacent states are matched by a self-join on that number instead of a window.
    """
    numbered = _compute_running_counts(states.withColumn("step", F.lit(1)), "step")
    previous = numbered.selectExpr("row_id", "step + 1 AS step", "values AS previous")
    changes = numbered.join(previous, ["row_id", "step"], "left").filter(
        "values IS DISTINCT FROM previous"
    )
    transitions = changes.selectExpr(
        *states.columns, "1 AS step", "int(values IS NOT NULL) AS version"
    )
    transitions = _compute_running_counts(transitions, "step", "version")
    following = transitions.selectExpr(
        "row_id", "step - 1 AS step", "valid_from AS valid_to"
    )
    periods = transitions.filter("values IS NOT NULL").join(
        following, ["row_id", "step"], "left"
    )
    return periods.selectExpr(
        "row_id", "int(version) AS version", "valid_from", "valid_to", "values.*"
    )


def _compute_running_counts(states: DataFrame, *counter_cols: str) -> DataFrame:
    return materialize(
        running_totals(
            states, ["row_id"], ["valid_from"], dict.fromkeys(counter_cols, F.sum)
        )
    )
