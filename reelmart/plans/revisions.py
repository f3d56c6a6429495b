"""Change history of films, stores and cities. Each revision is either a full row image or a delete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.changes import insert_missing
from reelmart.operators.ranking import first_per_key
from reelmart.sources.operational import Source
from reelmart.sources.schemas import REVISED_TABLES


def apply_revisions(source: Source) -> Source:
    """Return the source with the latest revision of each film, store and city applied."""
    return source.with_tables(
        **{table: _latest_rows(source, table) for table in REVISED_TABLES}
    )


def row_versions(source: Source, table: str) -> DataFrame:
    """Return all row versions, one per id and ``changed_at``. The original version has a null ``changed_at``.

    If revisions share a timestamp, the last to arrive (highest ``revision_id``) is kept.
    """
    revisions = first_per_key(
        source[f"{table}_revision"],
        [f"{table}_id", "changed_at"],
        [F.desc("revision_id")],
    )
    base_df = source[table].withColumn("deleted", F.lit(False))
    return base_df.unionByName(revisions.drop("revision_id"), allowMissingColumns=True)


def _latest_rows(source: Source, table: str) -> DataFrame:
    keys, base_df = [f"{table}_id"], source[table]
    latest_df = first_per_key(
        source[f"{table}_revision"], keys, [F.desc("changed_at"), F.desc("revision_id")]
    )
    return insert_missing(latest_df, base_df, keys).unionByName(
        latest_df.filter("NOT deleted").select(*base_df.columns)
    )
