"""Audit reports on access rules and the desk requests they govern."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.access.privileges import (
    resolve_effective_privileges,
    get_role_memberships,
    get_executable_routines,
    with_permission,
)
from reelmart.operators.graphs import shortest_paths
from reelmart.operators.lookups import with_exists_flag
from reelmart.operators.partitioning import force_shuffle_join
from reelmart.session import run_concurrently
from reelmart.sources.operational import Source

_PERMISSION_KEY = ["principal", "routine_name"]


def effective_privileges(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each principal's effective privileges, resolving roles transitively and expanding wildcard grants."""
    return resolve_effective_privileges(Source(spark, source_dir)["access_rule"])


def role_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each principal's inherited roles with the minimum hop count. A principal in a cycle inherits itself."""
    paths = shortest_paths(
        get_role_memberships(Source(spark, source_dir)["access_rule"])
    )
    return paths.selectExpr("node AS principal", "ancestor AS inherited_role", "hops")


def denied_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the desk requests that the caller was not authorized to make."""
    source = Source(spark, source_dir)
    requests = (
        source["desk_request"]
        .select("request_id", "caller", "request_type", "called_at")
        .distinct()
    )
    return (
        with_permission(requests, source["access_rule"])
        .filter("NOT permitted")
        .drop("permitted")
    )


def revoke_impact(
    spark: SparkSession, source_dir: str, role: str = "manager"
) -> DataFrame:
    """List the routines each principal would lose access to if ``role`` were dropped, with call counts."""
    source = Source(spark, source_dir)
    rules = source["access_rule"]
    references_role = F.col("principal").eqNullSafe(role) | F.col(
        "parent_role"
    ).eqNullSafe(role)
    remaining_rules = rules.filter(~references_role)
    before, after = run_concurrently(
        spark,
        lambda: get_executable_routines(rules),
        lambda: get_executable_routines(remaining_rules),
    )
    revoked = before.filter(F.col("principal") != role).join(
        force_shuffle_join(after), _PERMISSION_KEY, "left_anti"
    )
    return revoked.join(
        force_shuffle_join(_count_calls(source)), _PERMISSION_KEY, "left"
    ).fillna({"calls": 0})


def unused_privileges(spark: SparkSession, source_dir: str) -> DataFrame:
    """List revocation candidates: routines that a principal with no members can execute but has never called.

    The rules do not distinguish logins from empty roles, so both are listed. ``has_called`` flags principals that
    made at least one request, which only logins do. Self-membership does not make a principal a role.
    """
    source = Source(spark, source_dir)
    rules = source["access_rule"]
    roles = (
        get_role_memberships(rules)
        .filter("node <> parent")
        .selectExpr("parent AS principal")
        .distinct()
    )
    used = (
        source["desk_request"]
        .selectExpr("caller AS principal", "request_type AS routine_name")
        .distinct()
    )
    unused = (
        get_executable_routines(rules)
        .join(roles, "principal", "left_anti")
        .join(used, _PERMISSION_KEY, "left_anti")
    )
    return with_exists_flag(
        unused, used.select("principal").distinct(), "principal", "has_called"
    )


def _count_calls(source: Source) -> DataFrame:
    requests = source["desk_request"].selectExpr(
        "request_id", "caller AS principal", "request_type AS routine_name"
    )
    return (
        requests.distinct().groupBy(*_PERMISSION_KEY).agg(F.count("*").alias("calls"))
    )
