"""Batch insert and update operators. Each returns a DataFrame; the caller is responsible for writing it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.columns import ColumnOrName
from reelmart.operators.lookups import skew_aware_join, lookup_first
from reelmart.operators.ordering import assign_sequential_keys
from reelmart.operators.ranking import first_per_key


def project_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``schema`` and cast them to its types. Columns are resolved by name, not position."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def insert_missing(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``target``, keeping duplicates within the batch."""
    return batch.join(target.select(*keys), list(keys), "left_anti")


def insert_skip_conflicts(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the first row by ``order_by`` for each key that is not in ``target``."""
    return first_per_key(insert_missing(target, batch, keys), keys, order_by)


def get_next_key(target: DataFrame, key: str) -> int:
    """Return the maximum existing key plus one, or 1 for an empty table."""
    return (target.agg(F.max(key)).first()[0] or 0) + 1


def insert_returning(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    accepted: Column | None = None,
) -> DataFrame:
    """Assign gapless surrogate keys to ``batch`` in the given order, continuing from the maximum key in ``target``.

    Rows where ``accepted`` is false are returned with a null key and do not consume a sequence value.
    """
    start_key = get_next_key(target, key)
    if accepted is None:
        return assign_sequential_keys(batch, key, order_by, start_key)
    numbered = assign_sequential_keys(
        batch, key, [accepted.desc(), *order_by], start_key
    )
    return numbered.withColumn(key, F.when(accepted, F.col(key)))


def update_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``target``, applying the non-key columns of ``updates`` where the keys match.

    ``updates`` must have one row per key. It may set values to null; unmatched keys are ignored.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    joined = target.join(
        updates.select(*keys, F.struct(*update_cols).alias("_new")), list(keys), "left"
    )
    assignments = {
        name: F.expr(f"IF(_new IS NULL, {name}, _new.{name})") for name in update_cols
    }
    return joined.withColumns(assignments).select(*target.columns)


def get_or_create(
    target: DataFrame, batch: DataFrame, natural_key: str, key: str, order_col: str
) -> DataFrame:
    """Look up or assign the surrogate ``key`` for each ``natural_key``, as if processing rows in ``order_col`` order.

    A natural key found in ``target`` resolves to its lowest surrogate key. Otherwise, the first row that has it
    creates a new key and is flagged in ``adds_<natural_key>``. Nulls never match, so each gets a new key.
    """
    identity = F.struct(
        natural_key,
        F.when(F.col(natural_key).isNull(), F.col(order_col)).alias(order_col),
    )
    with_identity = batch.withColumn("_identity", identity)
    existing = target.filter(F.col(key).isNotNull()).select(
        natural_key, F.col(key).alias("_known_key")
    )
    requested = with_identity.groupBy("_identity", natural_key).agg(
        F.min(order_col).alias("_added_by")
    )
    inserted = insert_returning(
        target,
        insert_missing(existing, requested, [natural_key]).drop(natural_key),
        key,
        ["_added_by"],
    )
    resolved = skew_aware_join(
        lookup_first(with_identity, existing, [natural_key], ["_known_key"]),
        inserted,
        ["_identity"],
    )
    return resolved.select(
        *batch.columns,
        F.coalesce("_known_key", key).alias(key),
        F.col("_added_by").eqNullSafe(F.col(order_col)).alias(f"adds_{natural_key}"),
    )
