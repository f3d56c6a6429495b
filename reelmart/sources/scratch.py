"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelmart.errors import LocationError
from reelmart.sources.files import Folder

_app_scratch_dirs: dict[str, str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("short_lived", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise LocationError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_scratch_root()


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the scratch root. It is deleted when the application ends."""
    root = get_scratch_root(spark)
    if root not in _app_scratch_dirs:
        _app_scratch_dirs[root] = Folder(spark, root).temporary_child()
    return _app_scratch_dirs[root]


def new_output_path(spark: SparkSession) -> str:
    """Return a unique output path for a job that has no target directory."""
    return f"{get_scratch_root(spark)}/reelmart-output-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to scratch storage and reading it back.

    This truncates the lineage and gives Spark accurate size statistics for planning downstream joins.
    """
    spark = df.sparkSession
    location = (
        f"{_scoped_scratch_dir.get() or get_app_scratch_dir(spark)}/{uuid4().hex}"
    )
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_and_measure(
    df: DataFrame, metric: Column, keep: Column | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute the aggregate ``metric`` over all input rows in the same pass.

    If ``keep`` is given, only rows matching that predicate are written.
    """
    observed_df, get_metric = observe_metric(df, metric)
    return (
        materialize(observed_df if keep is None else observed_df.filter(keep)),
        get_metric(),
    )


def observe_metric(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, Callable[[], Any]]:
    """Return ``df`` with an observation attached, and a function that fetches ``metric`` once it is written."""
    observation = Observation()
    return (
        df.observe(observation, metric.alias("value")),
        lambda: observation.get["value"],
    )


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union any number of ``materialize`` results in a single scan. They must share the same schema."""
    folders = {
        unquote(file).rpartition("/")[0] for df in dfs for file in df.inputFiles()
    }
    return dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*sorted(folders))


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete what this thread materialized in the block, so streams do not accumulate scratch files."""
    folder = Folder(spark, get_app_scratch_dir(spark))
    with folder.draft() as name:
        token = _scoped_scratch_dir.set(f"{folder.location}/{name}")
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="reelmart-")
