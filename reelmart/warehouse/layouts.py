"""The two warehouse layouts: their tables, column types, constraints and load order."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from reelmart.functions.money import AMOUNT_TYPE
from reelmart.operators.constraints import Constraints
from reelmart.warehouse import loaders

# A loader takes the source and the existing table. With flags_parents set, it also takes a warehouse table reader.
Loader = Callable[..., DataFrame]


@dataclass(frozen=True)
class Table:
    name: str
    columns: Mapping[str, str]
    constraints: Constraints
    new_rows: Loader
    # Surrogate key column, assigned sequentially in natural key order within each run.
    serial: str | None = None
    flags_parents: bool = False


@dataclass(frozen=True)
class Layout:
    name: str
    # In load order: parent tables precede the tables that reference them.
    tables: tuple[Table, ...]
    # Whether the loaders deduplicate by key. If false, all rows sharing a duplicate key are rejected.
    skips_conflicts: bool

    def __getitem__(self, name: str) -> Table:
        return {table.name: table for table in self.tables}[name]

    def load_stages(self, *names: str) -> list[list[Table]]:
        """Return the named tables and their dependencies in load order, or all tables if none are named.

        Tables are grouped into stages, each depending only on earlier stages.
        """
        required_tables = {self[name].name for name in names} or {
            table.name for table in self.tables
        }
        for table in reversed(self.tables):
            if table.name in required_tables:
                required_tables.update(table.constraints.parents.values())
        stages: list[list[Table]] = [[]]
        for table in (table for table in self.tables if table.name in required_tables):
            if any(
                other.name in table.constraints.parents.values() for other in stages[-1]
            ):
                stages.append([])
            stages[-1].append(table)
        return stages


_DIM_CATEGORY = Table(
    "dim_category",
    {"category_id": "bigint", "category_name": "string"},
    Constraints(
        key=("category_id",), required=("category_name",), lengths={"category_name": 25}
    ),
    loaders.snowflake_categories,
)
_DIM_STORE = Table(
    "dim_store",
    {"store_id": "bigint", "city": "string", "country": "string"},
    Constraints(
        key=("store_id",),
        required=("city", "country"),
        lengths={"city": 50, "country": 50},
    ),
    loaders.snowflake_stores,
)
_DIM_TIME = Table(
    "dim_time",
    {
        "time_id": "bigint",
        "return_day": "date",
        "day": "int",
        "month": "int",
        "year": "int",
    },
    Constraints(key=("time_id",), required=("return_day", "day", "month", "year")),
    loaders.snowflake_times,
)
_DIM_FILM = Table(
    "dim_film",
    {"film_id": "bigint", "category_id": "bigint", "film_title": "string"},
    Constraints(
        key=("film_id",),
        required=("film_title",),
        lengths={"film_title": 255},
        parents={"category_id": "dim_category"},
    ),
    loaders.snowflake_films,
)
_DIM_FILM_WITH_CATEGORY_NAME = Table(
    "dim_film",
    {"film_id": "bigint", "category_name": "string", "film_title": "string"},
    Constraints(
        key=("film_id",),
        required=("category_name", "film_title"),
        lengths={"category_name": 150, "film_title": 255},
    ),
    loaders.star_films,
)
_BRIDGE_ACTOR = Table(
    "bridge_actor",
    {
        "bridge_id": "bigint",
        "actor_id": "bigint",
        "film_id": "bigint",
        "first_name": "string",
        "last_name": "string",
    },
    Constraints(
        key=("film_id", "actor_id"),
        required=("first_name", "last_name"),
        lengths={"first_name": 45, "last_name": 45},
        parents={"film_id": "dim_film"},
    ),
    loaders.snowflake_credits,
    serial="bridge_id",
)
_FACT_RENTAL = Table(
    "fact_rental",
    {
        "rental_id": "bigint",
        "film_id": "bigint",
        "store_id": "bigint",
        "time_id": "bigint",
        "amount": AMOUNT_TYPE,
    },
    Constraints(
        required=("amount",),
        precisions={"amount": AMOUNT_TYPE},
        parents={"store_id": "dim_store", "film_id": "dim_film", "time_id": "dim_time"},
    ),
    loaders.snowflake_sales,
    flags_parents=True,
)

SNOWFLAKE = Layout(
    "snowflake",
    (_DIM_CATEGORY, _DIM_STORE, _DIM_TIME, _DIM_FILM, _BRIDGE_ACTOR, _FACT_RENTAL),
    skips_conflicts=False,
)

# The star schema denormalizes category into dim_film, keys the fact by rental, and drops the bridge's film foreign key.
STAR = Layout(
    "star",
    (
        replace(_DIM_STORE, new_rows=loaders.star_stores),
        replace(_DIM_TIME, new_rows=loaders.star_times),
        _DIM_FILM_WITH_CATEGORY_NAME,
        replace(
            _FACT_RENTAL,
            new_rows=loaders.star_sales,
            constraints=replace(_FACT_RENTAL.constraints, key=("rental_id",)),
        ),
        replace(
            _BRIDGE_ACTOR,
            new_rows=loaders.star_credits,
            constraints=replace(_BRIDGE_ACTOR.constraints, parents={}),
        ),
    ),
    skips_conflicts=True,
)

LAYOUTS = {layout.name: layout for layout in (SNOWFLAKE, STAR)}
