"""Read-only access to the operational database, stored as one Parquet file or directory per table."""

from collections.abc import Collection
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.errors import LocationError
from reelmart.functions.timestamps import TimestampLike, timestamp_literal
from reelmart.sources.files import FileVersion, Folder, list_file_versions
from reelmart.sources.schemas import ADDRESS_COLUMNS, SOURCE_SCHEMAS, WRITE_TIME_COLUMNS
from reelmart.sources.scratch import new_output_path
from reelmart.sources.table_store import Manifest, TableStore

# In a desk job's output directory: the metadata key for the job's source, and the table of processed requests.
BASE_SOURCE_KEY = "based_on"
JOURNAL = "journal"

# By default a file stream ignores files that are a week older than its newest one.
_MAX_FILE_AGE = "36500d"


class Source:
    """The operational tables in one directory, accessed by name: ``source["rental"]``.

    Four tables that are denormalized into others are also exposed as derived tables:
    ``film_category``, ``category``, ``country`` and ``address``.

    A desk job's target directory is also a valid source: the job's own source with its changes applied and its
    processed requests excluded. ``versions`` holds the version of each such directory layered on the base export.
    """

    def __init__(self, spark: SparkSession, location: str):
        store = TableStore(spark, location)
        self.spark = spark
        self.location = store.location
        self.versions: tuple[int, ...] = ()
        self._export = store.folder
        self._scans: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}
        self._distinct_log: DataFrame | None = None
        self._cutoff: TimestampLike | None = None
        if BASE_SOURCE_KEY in store.marks:
            base = Source(spark, store.marks[BASE_SOURCE_KEY])
            pending_requests = base["desk_request"].join(
                store.read(JOURNAL), "request_id", "left_anti"
            )
            self._replaced = (
                base.with_changes(store)
                .with_tables(desk_request=pending_requests)
                ._replaced
            )
            self._export = base._export
            self.versions = (*base.versions, store.version)

    def __contains__(self, name: str) -> bool:
        return (
            name in self._replaced
            or name in _DERIVED_TABLES
            or self._export.exists(f"{name}.parquet")
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = self._replaced[name] if name in self._replaced else self._read(name)
        if self._cutoff is not None and name in WRITE_TIME_COLUMNS:
            return df.filter(
                F.col(WRITE_TIME_COLUMNS[name]) < timestamp_literal(self._cutoff)
            )
        return df

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream that covers both existing and newly arriving files."""
        if name in self._replaced:
            raise LocationError(
                f"A desk job has changed {name} in {self.location}, so it cannot be streamed."
            )
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{self._export.location}/{{{name}.parquet}}")

    def calls(self, request_type: str, *columns: str) -> DataFrame:
        """Return ``request_id`` and ``columns`` for the logged requests of one type, deduplicated."""
        request_log = self["desk_request"]
        requests = request_log.filter(F.col("request_type") == request_type).select(
            "request_id", *columns
        )
        return requests if request_log is self._distinct_log else requests.distinct()

    def files(self, *names: str) -> set[FileVersion]:
        """Return the file versions of the given tables, so a later run can detect new or modified files."""
        return set().union(*(list_file_versions(self[name]) for name in names))

    def in_files(self, name: str, files: Collection[FileVersion]) -> DataFrame:
        """Read only the given files of an exported table."""
        df = (
            self._scan(name, *(file.path for file in files))
            if files
            else self._read(name).limit(0)
        )
        return self.with_tables(**{name: df})[name]

    def with_distinct_calls(self, request_log: DataFrame) -> "Source":
        """Return a copy that uses ``request_log``, which must already be deduplicated."""
        updated_source = self.with_tables(desk_request=request_log)
        updated_source._distinct_log = request_log
        return updated_source

    def with_changes(self, manifest: Manifest) -> "Source":
        """Return a copy with full tables overridden from ``manifest`` and its ``new_<name>`` rows appended."""
        overrides = {}
        for name in TABLE_NAMES:
            if manifest.exists(name):
                overrides[name] = manifest.read(name)
            elif manifest.exists(f"new_{name}"):
                overrides[name] = self[name].unionByName(
                    manifest.read(f"new_{name}").select(*self[name].columns)
                )
        return self.with_tables(**overrides)

    def with_tables(self, **tables: DataFrame) -> "Source":
        """Return a copy with the named tables overridden by the given DataFrames."""
        updated_source = copy(self)
        updated_source._replaced = {**self._replaced, **tables}
        return updated_source

    def before(self, cutoff: TimestampLike | None) -> "Source":
        """Return a copy that excludes rentals, payments and film credits written at or after ``cutoff``."""
        filtered_source = copy(self)
        filtered_source._cutoff = cutoff
        return filtered_source

    def open_target(self, location: str | None = None) -> TableStore:
        """Open a job's output store at ``location`` or in a new directory. Reject locations inside the source."""
        store = TableStore(self.spark, location or new_output_path(self.spark))
        if location and any(
            root.contains(store.folder)
            for root in (self._export, Folder(self.spark, self.location))
        ):
            raise LocationError(
                f"Refusing to write to {location}, which is part of the input."
            )
        return store

    def _read(self, name: str) -> DataFrame:
        if name in _DERIVED_TABLES:
            return _DERIVED_TABLES[name](self)
        # List files only once so that every step of a job sees the same snapshot.
        if name not in self._scans:
            self._scans[name] = self._scan(
                name, f"{self._export.location}/{name}.parquet"
            )
        return self._scans[name]

    def _scan(self, name: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(*paths)


def _derive_film_category(source: Source) -> DataFrame:
    return source["film"].select("film_id", F.inline("categories"))


def _derive_category(source: Source) -> DataFrame:
    return source["film_category"].select("category_id", "category_name").distinct()


def _derive_country(source: Source) -> DataFrame:
    return (
        source["city"]
        .filter("country_id IS NOT NULL")
        .select("country_id", "country")
        .distinct()
    )


def _derive_address(source: Source) -> DataFrame:
    store_df, customer_df = (
        source[name].select(*ADDRESS_COLUMNS) for name in ("store", "rental_customer")
    )
    return store_df.unionByName(customer_df)


_DERIVED_TABLES = {
    "film_category": _derive_film_category,
    "category": _derive_category,
    "country": _derive_country,
    "address": _derive_address,
}

TABLE_NAMES = (*SOURCE_SCHEMAS, *_DERIVED_TABLES)
