import pytest

from reelmart import access
from tests.support.plans import get_physical_plan, plans_of_writes
from tests.support.small_shop import make_rows
from tests.support.tables import collect_tuples, write_tables


def test_unused_privileges_of_principals_without_members(spark, tmp_path):
    memberships = (("ana", "clerk"), ("ana", "ana"), ("empty team", "clerk"))
    rules = make_rows(
        "entry_type principal parent_role privilege object_kind object_name",
        *(
            ("object", None, None, None, "function", name)
            for name in ("lend", "search")
        ),
        ("grant", "clerk", None, "EXECUTE", "function", None),
        *(("member", member, role, None, None, None) for member, role in memberships),
    )
    requests = make_rows("request_id caller request_type", (1, "ana", "lend"))
    source = write_tables(tmp_path, access_rule=rules, desk_request=requests)
    assert sorted(collect_tuples(access.unused_privileges(spark, source))) == [
        ("ana", "search", True),
        ("empty team", "lend", False),
        ("empty team", "search", False),
    ]


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (access.revoke_impact, [("ana", "lend", 2), ("team", "lend", 0)]),
        (
            access.effective_privileges,
            [
                (name, "EXECUTE", "function", "lend")
                for name in ("ana", "manager", "team")
            ],
        ),
    ],
)
def test_rules_and_requests_are_not_broadcast_even_when_small(
    spark, tmp_path, report, expected
):
    rules = make_rows(
        "entry_type principal parent_role privilege object_kind object_name",
        ("object", None, None, None, "function", "lend"),
        ("grant", "manager", None, "EXECUTE", "function", None),
        ("member", "team", "manager", None, None, None),
        ("member", "ana", "team", None, None, None),
    )
    requests = make_rows(
        "request_id caller request_type",
        (1, "ana", "lend"),
        (1, "ana", "lend"),
        (2, "ana", "lend"),
    )
    source = write_tables(tmp_path, access_rule=rules, desk_request=requests)
    with plans_of_writes() as plans:
        result = report(spark, source)
    assert sorted(map(tuple, result.collect())) == expected
    assert "BroadcastExchange" not in "".join([*plans, get_physical_plan(result)])
