"""Row filters and column masks driven by a role table of ``(user_email, user_role, <scope>)``.

They control what a view exposes, but are not a security boundary against anyone who can read the underlying files.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.columns import column, is_true
from pitlake.operators.frames import union_by_name
from pitlake.operators.joins import join_lookup

_ROW_FILTER_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION may_see(scope_value {scope_type}) RETURNS boolean
    RETURN EXISTS (SELECT 1 FROM session_grants WHERE sees_all)
        OR EXISTS (SELECT 1 FROM session_grants WHERE scope = scope_value)"""
_DATE_MASK_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION masked_date(whole_date date) RETURNS date
    RETURN IF(EXISTS (SELECT 1 FROM session_grants WHERE unmasked), whole_date, trunc(whole_date, 'year'))"""


@dataclass(frozen=True)
class AccessPolicy:
    """Defines which roles can read all rows, which are limited to their ``scope`` value, and which bypass masking."""

    scope: str
    full_roles: Sequence[str]
    scoped_roles: Sequence[str]
    unmasked_roles: Sequence[str]

    def grants(self, roles: DataFrame) -> DataFrame:
        """Convert role assignments into grants of ``(user_email, scope, sees_all, unmasked)``."""
        role = F.col("user_role")
        return roles.where("user_email IS NOT NULL").select(
            "user_email",
            F.when(role.isin(*self.scoped_roles), column(self.scope)).alias("scope"),
            is_true(role.isin(*self.full_roles)).alias("sees_all"),
            is_true(role.isin(*self.unmasked_roles)).alias("unmasked"),
        )


def _users_with_permission(grants: DataFrame, permission: str) -> Column:
    """Return a scalar subquery for the array of users who have a permission."""
    return grants.where(permission).select(F.collect_set("user_email")).scalar()


def apply_row_filter(
    df: DataFrame, roles: DataFrame, users: Sequence[str], policy: AccessPolicy
) -> DataFrame:
    """Return each row once per authorized user in ``users``, tagged with their ``user_email``, in a single pass."""
    grants = policy.grants(roles).where(F.col("user_email").isin(*users))
    grants_by_scope = grants.where("scope IS NOT NULL").groupBy(
        F.col("scope").alias(policy.scope)
    )
    scoped = join_lookup(
        df,
        grants_by_scope.agg(F.collect_set("user_email").alias("_viewers")),
        [policy.scope],
        "left",
    )
    authorized_users = F.array_union("_see_all", F.coalesce("_viewers", F.array()))
    with_full_access = scoped.withColumn(
        "_see_all", _users_with_permission(grants, "sees_all")
    )
    return with_full_access.select(
        F.explode(authorized_users).alias("user_email"), *df.columns
    )


def apply_date_mask(
    df: DataFrame,
    date_col: str,
    roles: DataFrame,
    users: Sequence[str],
    policy: AccessPolicy,
) -> DataFrame:
    """Return each row once per user, with ``date_col`` truncated to the year unless the user is exempt from masking."""
    grants = policy.grants(roles).where(F.col("user_email").isin(*users))
    user = F.explode(F.array_distinct(F.lit(list(users)))).alias("user_email")
    per_user = df.withColumn(
        "_exempt", _users_with_permission(grants, "unmasked")
    ).select(user, "*")
    visible_date = F.when(
        F.array_contains("_exempt", F.col("user_email")), column(date_col)
    ).otherwise(F.trunc(date_col, "year"))
    return per_user.withColumn(date_col, visible_date).drop("_exempt")


def register_policy_functions(
    roles: DataFrame, policy: AccessPolicy, user: str | None = None
) -> None:
    """Register the SQL functions ``may_see(scope)`` and ``masked_date(date)`` for ``user`` (default: session user)."""
    user_grants = policy.grants(roles).where(
        F.col("user_email") == (F.current_user() if user is None else user)
    )
    user_grants.createOrReplaceTempView("session_grants")
    roles.sparkSession.sql(
        _ROW_FILTER_SQL.format(scope_type=dict(roles.dtypes)[policy.scope])
    )
    roles.sparkSession.sql(_DATE_MASK_SQL)


def publish_secured_view(
    df: DataFrame,
    view_name: str,
    *,
    filter_by: str | None = None,
    mask: Sequence[str] = (),
) -> None:
    """Create or replace a temporary view that applies the registered policy functions."""
    visible_df = df.where(F.call_function("may_see", filter_by)) if filter_by else df
    visible_df.withColumns(
        {date_col: F.call_function("masked_date", date_col) for date_col in mask}
    ).createOrReplaceTempView(view_name)


def audit_visibility(
    tables: Mapping[str, DataFrame], roles: DataFrame, policy: AccessPolicy
) -> DataFrame:
    """Report the visible ``<table>_rows`` and ``<table>_scopes`` counts and ``unmasked`` flag per user in ``roles``.

    Rows are pre-aggregated by scope, so the cost does not scale with users times rows.
    """
    tagged = union_by_name(
        df.select(policy.scope, F.lit(name)).toDF("scope", "table")
        for name, df in tables.items()
    )
    per_scope = tagged.groupBy("scope").agg(
        *(F.count_if(F.col("table") == name).alias(name) for name in tables)
    )
    measures = {}
    for name in tables:
        measures[f"{name}_rows"] = F.sum(name)
        measures[f"{name}_scopes"] = F.count(F.when(F.col(name) > 0, F.col("scope")))
    # Every scope counts towards the full-access grant. Non-null scopes also count towards their own scoped grant.
    per_grant = (
        per_scope.withColumn("sees_all", F.explode(F.lit([True, False])))
        .where("sees_all OR scope IS NOT NULL")
        .groupBy("sees_all", F.expr("IF(sees_all, NULL, scope) AS scope"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    grants = (
        policy.grants(roles)
        .groupBy("user_email", "sees_all", "scope")
        .agg(F.max("unmasked").alias("unmasked"))
    )

    def count_visible(measure: str) -> Column:
        full_access_total = F.max(F.when(F.col("sees_all"), F.col(measure)))
        return F.coalesce(full_access_total, F.sum(measure), F.lit(0)).alias(measure)

    grant_counts = join_lookup(grants, per_grant, ["sees_all", "scope"], "left")
    return grant_counts.groupBy("user_email").agg(
        *map(count_visible, measures), F.max("unmasked").alias("unmasked")
    )
