"""Table constraint validation. Parquet does not enforce constraints, so they are checked with queries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.money import overflows
from reelmart.functions.text import exceeds_length
from reelmart.operators.lookups import with_exists_flag, skew_aware_join
from reelmart.sources.scratch import materialize_and_measure


@dataclass(frozen=True)
class Constraints:
    """Constraints that every row of a table must satisfy."""

    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    precisions: Mapping[str, str] = field(default_factory=dict)
    # Maps each foreign key column to its parent table, whose key column has the same name.
    parents: Mapping[str, str] = field(default_factory=dict)


def with_violation_reasons(
    df: DataFrame,
    constraints: Constraints,
    read_parent: Callable[[str], DataFrame],
    check_repeats: bool = True,
) -> DataFrame:
    """Add a ``reason`` column listing every constraint the row violates, or null if the row is valid.

    ``check_repeats=False`` avoids a shuffle when the input is already deduplicated by key. The parent table
    lookup is skipped if the input already has the flag column named by ``parent_flag_name``.
    """
    columns = df.columns
    violations = {
        f"{name} is null": F.isnull(name)
        for name in (*constraints.key, *constraints.required)
    }
    for name, limit in constraints.lengths.items():
        violations[f"{name} is longer than {limit}"] = exceeds_length(name, limit)
    for name, numeric_type in constraints.precisions.items():
        violations[f"{name} does not fit {numeric_type}"] = overflows(
            name, numeric_type
        )
    if constraints.key and check_repeats:
        # The uniqueness check shuffles only the keys. Most batches have no duplicates and skip the join.
        duplicates, duplicate_count = materialize_and_measure(
            find_key_violations(df, constraints.key), F.count("*")
        )
        if duplicate_count:
            df = skew_aware_join(df, duplicates, constraints.key)
            violations[f"{', '.join(constraints.key)} is repeated"] = F.isnotnull(
                "row_count"
            )
    for name, parent in constraints.parents.items():
        if parent_flag_name(name) not in columns:
            df = with_exists_flag(df, read_parent(parent), name, parent_flag_name(name))
        violations[f"{name} is not in {parent}"] = F.isnotnull(name) & ~F.col(
            parent_flag_name(name)
        ).eqNullSafe(True)
    reasons = F.concat_ws(
        "; ", *(F.when(condition, reason) for reason, condition in violations.items())
    )
    return df.select(*columns, F.nullif(reasons, F.lit("")).alias("reason"))


def parent_flag_name(key: str) -> str:
    """Return the name of the flag column that is true when a foreign key exists in its parent table."""
    return f"_has_{key}"


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key that is duplicated or contains a null, with its ``row_count``."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return key_counts.filter(
        " OR ".join(["row_count > 1", *(f"{key} IS NULL" for key in keys)])
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each foreign key value missing from ``parent_df``, with its ``row_count``. Null keys are allowed."""
    key_counts = (
        child_df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parent_df.select(key), key, "left_anti")


def find_null_violations(
    df: DataFrame, id_col: str, required_cols: Sequence[str]
) -> DataFrame:
    """Return the ``column_name`` and ``row_id`` of each null in a required column, using a single scan."""
    invalid_df = df.filter(" OR ".join(f"{name} IS NULL" for name in required_cols))
    flags = invalid_df.select(
        F.col(id_col).alias("row_id"),
        *(F.isnull(name).alias(name) for name in required_cols),
    )
    unpivoted_df = flags.unpivot(
        "row_id", list(required_cols), "column_name", "is_null"
    )
    return unpivoted_df.filter("is_null").select("column_name", "row_id")


def find_length_violations(
    df: DataFrame, id_col: str, limits: Mapping[str, int]
) -> DataFrame:
    """Find strings over their length limit in one scan. ``refused`` is false if the excess is only trailing spaces."""
    length_checks = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(id_col).alias("row_id"),
            F.char_length(name).alias("char_count"),
            F.lit(limit).alias("max_chars"),
            exceeds_length(name, limit).alias("refused"),
        )
        for name, limit in limits.items()
    )
    too_long_df = df.filter(
        " OR ".join(f"char_length({name}) > {limit}" for name, limit in limits.items())
    )
    return too_long_df.select(F.inline(F.array(*length_checks))).filter(
        "char_count > max_chars"
    )
