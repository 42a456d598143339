"""Row-level security for team results and column masking for driver birth dates."""

from pyspark.sql import DataFrame

from pitlake.operators.policies import (
    AccessPolicy,
    publish_secured_view,
    register_policy_functions,
)
from pitlake.plans.racing.tables import Reader

TEAM_ACCESS = AccessPolicy(
    scope="constructor_id",
    full_roles=("admin", "analyst"),
    scoped_roles=("constructor_viewer",),
    unmasked_roles=("admin",),
)


def publish_secured_views(
    read_table: Reader, roles_df: DataFrame, user: str | None = None
) -> None:
    """Create or replace this session's ``secured_<table>`` views for ``user``, which defaults to the session user."""
    register_policy_functions(roles_df, TEAM_ACCESS, user)
    for table in ("fact_results", "agg_constructor_season"):
        publish_secured_view(
            read_table(f"gold.{table}"), f"secured_{table}", filter_by=TEAM_ACCESS.scope
        )
    publish_secured_view(
        read_table("gold.dim_driver"), "secured_dim_driver", mask=["date_of_birth"]
    )
