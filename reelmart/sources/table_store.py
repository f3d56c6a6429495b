"""Output tables stored as plain Parquet directories, with atomic multi-table commits.

Each table has a root directory (``home``), and every write goes to a new ``write=<id>`` subdirectory. A versioned
JSON manifest under ``_versions`` lists the directories that make up each table. Readers use the latest manifest, so
files from failed writes are never read. Committed files are never modified or deleted: a table that is
replaced, or dropped and recreated, gets a new root directory.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.errors import (
    ConcurrentWriteError,
    LocationError,
    MissingTableError,
    SchemaError,
)
from reelmart.sources.files import Folder

APPENDS_PER_MERGE = 16


class Manifest:
    """Read access to the tables in one manifest version."""

    def __init__(self, spark: SparkSession, folder: Folder, state: dict[str, Any]):
        self.spark = spark
        self.folder = folder
        self.location = folder.location
        self._state = state

    @property
    def table_names(self) -> list[str]:
        return sorted(self._state["tables"])

    def exists(self, name: str) -> bool:
        return name in self._state["tables"]

    def home(self, name: str) -> str:
        """Return the table root for external tools. It has no rejected rows or data from a dropped predecessor."""
        return f"{self.location}/{self._table(name)['home']}"

    def read(self, name: str) -> DataFrame:
        return self._read(name, self._table(name)["folders"])

    def read_partitions(
        self, name: str, partitions: Iterable[tuple[int, ...]]
    ) -> DataFrame:
        """Read the given partitions of a table without listing the files of any others."""
        partitions = set(partitions)
        return self._read(
            name,
            [
                folder
                for folder in self._table(name)["folders"]
                if _parse_partition_values(folder) in partitions
            ],
        )

    def count(self, name: str) -> int:
        """Return a table's row count. No Spark job runs if the table has no files."""
        return self.read(name).count() if self._table(name)["folders"] else 0

    def partitions(self, name: str) -> list[tuple[int, ...]]:
        """Return the partition column values for each partition of a partitioned table."""
        return sorted(
            _parse_partition_values(folder) for folder in self._table(name)["folders"]
        )

    def _table(self, name: str) -> dict[str, Any]:
        if not self.exists(name):
            raise MissingTableError(f"There is no table {name} in {self.location}.")
        return self._state["tables"][name]

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        table = self._table(name)
        schema = StructType.fromJson(table["schema"])
        if not folders:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema)
        if table["partitioned"]:
            reader = reader.option("basePath", self.home(name))
        return reader.parquet(
            *(f"{self.location}/{folder}" for folder in folders)
        ).select(*schema.names)


class TableStore(Manifest):
    """A snapshot of the tables in one directory, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, location: str):
        folder = Folder(spark, location)
        state = {"version": 0, "tables": {}, "marks": {}}
        if version := _find_latest_version(folder):
            state = json.loads(folder.read_text(_version_file(version)))
        super().__init__(spark, folder, state)

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def marks(self) -> dict[str, Any]:
        """Small metadata values committed with the tables, such as job progress."""
        return dict(self._state["marks"])

    def check_owner(self, owner: str) -> None:
        """Raise ``LocationError`` if the store's metadata names a different ``owner``."""
        if self.marks.get("owner", owner) != owner:
            raise LocationError(
                f"{self.location} belongs to {self.marks['owner']}, not to {owner}."
            )

    def compact(self) -> None:
        """Compact the appends of each unpartitioned table. Spark automatically packs small files into few tasks."""
        with self.transaction() as txn:
            for name, table in self._state["tables"].items():
                if not table["partitioned"] and len(table["folders"]) > 1:
                    txn.replace(name, self.read(name))

    def unused_folders(self) -> list[str]:
        """List the write directories that no table references: replaced, dropped or never committed.

        They are safe to delete when no job is writing to the store or reading an older version.
        """
        tables = self._state["tables"].values()
        referenced = {
            "/".join(folder.split("/")[:2])
            for table in tables
            for folder in table["folders"]
        }
        return [
            f"{self.location}/{folder}"
            for folder in self.folder.find("*/write=*")
            if folder not in referenced
        ]

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage changes and commit them as one new version if the block exits without an error.

        On error, the transaction's uncommitted files are deleted. Only a killed process leaves orphan files.
        """
        staged_state = deepcopy(self._state)
        txn = Transaction(self.spark, self.folder, staged_state)
        try:
            yield txn
            if staged_state != self._state:
                self._publish(staged_state)
        except Exception:
            path = _version_file(self.version + 1)
            if not (
                self.folder.exists(path)
                and self.folder.read_text(path) == json.dumps(staged_state)
            ):
                txn.discard()
            raise

    def _publish(self, staged_state: dict[str, Any]) -> None:
        staged_state["version"] += 1
        if not self.folder.publish(
            _version_file(staged_state["version"]), json.dumps(staged_state).encode()
        ):
            raise ConcurrentWriteError(
                f"Another job wrote to {self.location} first. Run this one again."
            )
        self._state = staged_state


class Transaction(Manifest):
    """Staged changes to a ``TableStore``. Data is written eagerly but is invisible to others until commit."""

    def __init__(self, spark: SparkSession, folder: Folder, state: dict[str, Any]):
        super().__init__(spark, folder, state)
        self._written: list[str] = []

    @property
    def marks(self) -> dict[str, Any]:
        return self._state["marks"]

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists(name):
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._state["tables"][name] = {
                "home": f"{name}-{uuid4().hex[:12]}",
                "schema": table_schema.jsonValue(),
                "partitioned": False,
                "folders": [],
            }

    def drop(self, name: str) -> None:
        """Remove a table from the manifest if it exists."""
        self._state["tables"].pop(name, None)

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, creating the table if needed."""
        table = self._admit(name, df)
        table["folders"].append(self._write(self._new_folder(table["home"]), df))

    def append_and_read(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` and read back only the new rows, so downstream steps do not recompute them."""
        self.append(name, df)
        return self._read(name, self._table(name)["folders"][-1:])

    def append_split(
        self,
        df: DataFrame,
        condition: Column,
        *,
        into: str,
        otherwise: str,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Append rows matching ``condition`` to ``into`` and the rest to ``otherwise``, in a single pass.

        ``sort_by`` sorts each file so filters can skip pages, reusing the sort that the partitioned write requires.
        """
        tables = {name: self._admit(name, df) for name in (into, otherwise)}
        routed_df = df.withColumn("table", F.when(condition, into).otherwise(otherwise))
        if sort_by:
            routed_df = routed_df.sortWithinPartitions("table", *sort_by)
        with self.folder.draft() as staging_dir:
            self._write(staging_dir, routed_df, ["table"])
            for name, table in tables.items():
                if self.folder.exists(f"{staging_dir}/table={name}"):
                    table["folders"].append(self._new_folder(table["home"]))
                    self.folder.move(
                        f"{staging_dir}/table={name}", table["folders"][-1]
                    )

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, which may be derived from the table's current contents."""
        self.drop(name)
        self.append(name, df)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        clear: Iterable[tuple[int, ...]] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` or listed in ``clear``, leaving all others unchanged.

        The ``partition_by`` columns must contain non-null integers.
        """
        table = self._admit(name, df)
        written = self.folder.find(
            self._write(self._new_folder(table["home"]), df, partition_by)
            + "/*=*" * len(partition_by)
        )
        replaced_partitions = {*clear, *map(_parse_partition_values, written)}
        retained = [
            folder
            for folder in table["folders"]
            if _parse_partition_values(folder) not in replaced_partitions
        ]
        table.update(partitioned=True, folders=retained + written)

    def merge_recent_appends(self) -> None:
        """Compact a table's last ``APPENDS_PER_MERGE`` directories whenever they share a compaction level.

        When called after every append, this keeps both directory count and write amplification logarithmic.
        """
        for name, table in self._state["tables"].items():
            while (
                not table["partitioned"] and len(table["folders"]) >= APPENDS_PER_MERGE
            ):
                recent_folders = table["folders"][-APPENDS_PER_MERGE:]
                if len(levels := set(map(_parse_compaction_level, recent_folders))) > 1:
                    break
                merged_folder = self._new_folder(
                    f"{table['home']}-merged", levels.pop() + 1
                )
                table["folders"][-APPENDS_PER_MERGE:] = [
                    self._write(merged_folder, self._read(name, recent_folders))
                ]

    def discard(self) -> None:
        """Delete the files written by this transaction."""
        while self._written:
            self.folder.discard(self._written.pop())

    def _new_folder(self, home: str, compaction_level: int = 0) -> str:
        self._written.append(
            folder := self.folder.new_name(f"{home}/write={compaction_level}-")
        )
        return folder

    def _admit(self, name: str, df: DataFrame) -> dict[str, Any]:
        """Create the table if needed and validate ``df`` against its schema. Extra columns are ignored on read."""
        self.create(name, df.schema)
        table_schema = StructType.fromJson(self._table(name)["schema"])
        missing_columns = {
            (field.name, field.dataType.simpleString()) for field in table_schema
        } - set(df.dtypes)
        if missing_columns:
            raise SchemaError(
                f"The rows for {name} lack the columns {sorted(missing_columns)}."
            )
        return self._table(name)

    def _write(
        self, folder: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        df.write.partitionBy(*partition_by).parquet(f"{self.location}/{folder}")
        return folder


def _version_file(version: int) -> str:
    return f"_versions/{version:012d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no file listing is needed."""
    upper_bound = 1
    while folder.exists(_version_file(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda version: not folder.exists(_version_file(version)),
    )


def _parse_compaction_level(folder: str) -> int:
    return int(folder.rpartition("write=")[2].partition("-")[0])


def _parse_partition_values(folder: str) -> tuple[int, ...]:
    """Parse partition values from a path, e.g. ``(2023, 5)`` from ``<home>/write=<id>/year=2023/month=5``."""
    return tuple(int(segment.partition("=")[2]) for segment in folder.split("/")[2:])
