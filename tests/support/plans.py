"""Helpers for capturing and inspecting physical plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

_CROSS_JOIN_OR_PYTHON_UDF = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)
_SINGLE_PARTITION_WINDOW = re.compile(
    r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``df.collect()``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_writes() -> Iterator[list[str]]:
    """Record the physical plan of every Parquet write in this block, including intermediate results."""
    plans, write = [], DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@contextmanager
def plans_of_actions() -> Iterator[list[str]]:
    """Record the physical plan of every Parquet write and ``collect()`` in this block."""
    collect = ClassicDataFrame.collect

    def record_and_collect(df: DataFrame) -> list[Row]:
        plans.append(get_physical_plan(df))
        return collect(df)

    with plans_of_writes() as plans, pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "collect", record_and_collect)
        yield plans


def count_scans(plans: list[str], path: str) -> int:
    """Count file scans whose location contains ``path``. Paths in the plans must not be truncated."""
    return sum(
        "FileScan" in line and path in line
        for plan in plans
        for line in plan.splitlines()
    )


def assert_scalable(*plans: str) -> None:
    for plan in plans:
        assert not _CROSS_JOIN_OR_PYTHON_UDF.search(plan), plan
        assert not _SINGLE_PARTITION_WINDOW.search(plan), plan
