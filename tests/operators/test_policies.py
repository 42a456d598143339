from datetime import date

import pytest

from pitlake.operators.policies import (
    AccessPolicy,
    audit_visibility,
    apply_date_mask,
    publish_secured_view,
    register_policy_functions,
    apply_row_filter,
)
from tests.support import assert_rows, create_df

POLICY = AccessPolicy(
    "team",
    full_roles=("admin", "analyst"),
    scoped_roles=("viewer",),
    unmasked_roles=("admin",),
)
# Synthetic test users.
ROLES = [
    ("admin", "admin", None),
    ("admin", "viewer", 1),
    ("analyst", "analyst", 2),
    ("viewer", "viewer", 1),
    ("viewer", "viewer", 1),
    ("viewer", "viewer", 3),
    ("teamless", "viewer", None),
    ("guest", "Admin", 1),
    (None, "admin", None),
]
TEAMS = [1, 1, 2, 3, None]
VISIBLE_TEAMS = {
    "admin": TEAMS,
    "analyst": TEAMS,
    "viewer": [1, 1, 3],
    "teamless": [],
    "guest": [],
    "x' OR '1": [],
}
BIRTH_DATE = date(1985, 7, 9)


@pytest.fixture
def roles(spark):
    return create_df(spark, ROLES, "user_email string, user_role string, team int")


@pytest.fixture
def rows(spark):
    return create_df(
        spark, [(team, BIRTH_DATE) for team in TEAMS], "team int, born date"
    )


def expected_birth_date(user):
    return BIRTH_DATE if user == "admin" else date(1985, 1, 1)


def test_row_filter_returns_each_authorized_row_once_per_user(rows, roles):
    expected = [
        (user, team, BIRTH_DATE)
        for user, teams in VISIBLE_TEAMS.items()
        for team in teams
    ]
    assert_rows(apply_row_filter(rows, roles, list(VISIBLE_TEAMS), POLICY), expected)


def test_date_mask_preserves_all_rows(rows, roles):
    expected = [
        (user, team, expected_birth_date(user))
        for user in VISIBLE_TEAMS
        for team in TEAMS
    ]
    assert_rows(
        apply_date_mask(rows, "born", roles, list(VISIBLE_TEAMS), POLICY), expected
    )


def test_reapplying_policies_replaces_previous_policies(spark, rows, roles):
    for user, teams in VISIBLE_TEAMS.items():
        register_policy_functions(roles, POLICY, user)
        publish_secured_view(rows, "secured_rows", filter_by="team", mask=["born"])
        assert_rows(
            spark.sql("SELECT * FROM secured_rows"),
            [(team, expected_birth_date(user)) for team in teams],
        )


def test_policies_are_callable_from_sql(spark, roles):
    register_policy_functions(roles, POLICY, "viewer")
    result_df = spark.sql(
        "SELECT may_see(1), may_see(2), masked_date(DATE '1985-07-09')"
    )
    assert_rows(result_df, [(True, False, date(1985, 1, 1))])


def test_visibility_audit_matches_row_filter(rows, roles):
    teams_by_user = {user: VISIBLE_TEAMS[user] for user, _, _ in ROLES if user}
    expected = [
        (user, len(teams), len(set(teams) - {None}), user == "admin")
        for user, teams in teams_by_user.items()
    ]
    assert_rows(audit_visibility({"fact": rows}, roles, POLICY), expected)
