"""Resolve privileges from access rules.

A principal (a login or a role) has its own grants plus those of every role it belongs to, directly or
transitively. Access is denied by default. Names must match exactly, and a null name matches nothing,
except that a grant with a null object name is a wildcard for all objects of its kind.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.graphs import propagate_to_descendants
from reelmart.operators.lookups import skew_aware_join
from reelmart.operators.partitioning import force_shuffle_join

ROUTINE_KINDS = ("function", "procedure")


def get_role_memberships(rules: DataFrame) -> DataFrame:
    """Return the role graph as edges from each member (``node``) to its role (``parent``)."""
    memberships = rules.filter("entry_type = 'member'")
    return memberships.selectExpr("principal AS node", "parent_role AS parent").dropna()


def get_direct_privileges(rules: DataFrame) -> DataFrame:
    """Expand each grant to one row per existing object it covers. For routines, ALL maps to EXECUTE."""
    objects = (
        rules.filter("entry_type = 'object'")
        .select("object_kind", "object_name")
        .dropna()
        .distinct()
    )
    # Key each object by both its name and null, so a single equi-join matches named and wildcard grants.
    scopes = objects.withColumn(
        "granted_on", F.explode(F.array("object_name", F.lit(None)))
    )
    grants = rules.filter(
        "entry_type = 'grant' AND principal IS NOT NULL AND privilege IS NOT NULL"
    )
    join_key_expr = "struct(object_kind, granted_on) AS scope"
    expanded_grants = (
        grants.withColumnRenamed("object_name", "granted_on")
        .selectExpr("principal", "privilege", join_key_expr)
        .join(
            force_shuffle_join(
                scopes.selectExpr("object_kind", "object_name", join_key_expr)
            ),
            "scope",
        )
    )
    implies_execute = (F.col("privilege") == "ALL") & F.col("object_kind").isin(
        *ROUTINE_KINDS
    )
    privilege = F.when(implies_execute, "EXECUTE").otherwise(F.col("privilege"))
    return expanded_grants.select(
        "principal", privilege.alias("privilege"), "object_kind", "object_name"
    )


def resolve_effective_privileges(rules: DataFrame) -> DataFrame:
    """Return each principal's distinct object privileges, whether direct or inherited through roles."""
    direct_privileges = get_direct_privileges(rules).selectExpr(
        "principal AS node", "struct(privilege, object_kind, object_name) AS item"
    )
    return propagate_to_descendants(
        get_role_memberships(rules), direct_privileges
    ).selectExpr("node AS principal", "item.*")


def get_executable_routines(rules: DataFrame) -> DataFrame:
    """Return the distinct (``principal``, ``routine_name``) pairs with an effective EXECUTE privilege."""
    can_execute = (F.col("privilege") == "EXECUTE") & F.col("object_kind").isin(
        *ROUTINE_KINDS
    )
    direct_privileges = (
        get_direct_privileges(rules)
        .filter(can_execute)
        .selectExpr("principal AS node", "object_name AS item")
    )
    return propagate_to_descendants(
        get_role_memberships(rules), direct_privileges
    ).selectExpr("node AS principal", "item AS routine_name")


def with_permission(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``permitted`` flag indicating whether ``caller`` can execute the routine in ``request_type``."""
    permissions = get_executable_routines(rules).selectExpr(
        "principal AS caller", "routine_name AS request_type", "true AS permitted"
    )
    return skew_aware_join(requests, permissions, ["caller", "request_type"]).fillna(
        {"permitted": False}
    )
