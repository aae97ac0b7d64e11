"""Role-based access control for alerts: role inheritance, row-level security and column masking.

The policies are applied at read time. They do not restrict direct access to the alert files, so
external partners should be given only the output of ``jobs.export``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mimicwatch.operators.graph import nearest_seeds, transitive_closure
from mimicwatch.operators.scoring import is_serious

STANDARD_ROLES = ("admin", "engineer", "analyst", "partner")
# This role, and any role that inherits from it, is internal to the organisation.
INTERNAL_ROLE = "analyst"
MASK = "***MASKED***"
FEED_COLUMNS = (
    "domain",
    "brand_name",
    "attack_type",
    "threat_score",
    "severity",
    "seen_at",
)


@dataclass(frozen=True)
class Reader:
    """A role that reads alerts, treated as external by default."""

    role: str | None = None
    internal: bool = False


def effective_privileges(role_edges: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each role's direct and inherited privileges, with the grantee as ``via_role``."""
    closure = transitive_closure(
        role_edges.selectExpr("role_name AS src", "inherits AS dst")
    )
    distinct_grants = grants.selectExpr(
        "role_name AS via_role", "object_name", "privilege"
    ).distinct()
    direct_grants = distinct_grants.select(F.col("via_role").alias("role_name"), "*")
    inherited_roles = closure.selectExpr("src AS role_name", "dst AS via_role")
    return direct_grants.unionByName(inherited_roles.join(distinct_grants, "via_role"))


def get_internal_role_depths(role_edges: DataFrame) -> DataFrame:
    """Return each internal ``role_name`` and its fewest inheritance ``steps`` to ``INTERNAL_ROLE``."""
    reversed_edges = role_edges.selectExpr("inherits AS src", "role_name AS dst")
    single_row = role_edges.sparkSession.range(1, numPartitions=1)
    role = F.lit(INTERNAL_ROLE)
    reachable = nearest_seeds(
        reversed_edges, single_row.select(role.alias("node"), role.alias("seed"))
    )
    return reachable.selectExpr("node AS role_name", "steps")


def resolve_readers(role_edges: DataFrame, roles: Sequence[str | None]) -> list[Reader]:
    """Resolve a small list of roles to readers. Unknown or missing roles are external."""
    matched_roles = get_internal_role_depths(role_edges).filter(
        F.col("role_name").isin(list(roles))
    )
    internal_roles = {row.role_name for row in matched_roles.collect()}
    return [Reader(role, role in internal_roles) for role in roles]


def apply_row_policy(alerts: DataFrame, reader: Reader) -> DataFrame:
    """Restrict external readers to serious alerts."""
    return alerts if reader.internal else alerts.filter(is_serious())


def mask_column(
    alerts: DataFrame, reader: Reader, column: str = "cert_sha256"
) -> DataFrame:
    """Replace ``column`` with a placeholder for external readers, even where it is null."""
    return alerts if reader.internal else alerts.withColumn(column, F.lit(MASK))


def apply_access_policies(alerts: DataFrame, reader: Reader) -> DataFrame:
    """Apply the row and masking policies for this reader."""
    return mask_column(apply_row_policy(alerts, reader), reader)


def build_ioc_feed(alerts: DataFrame, reader: Reader) -> DataFrame:
    """Return one indicator of compromise per alert the reader may see, without internal columns."""
    return apply_row_policy(alerts, reader).select(*FEED_COLUMNS)


def create_feed_view(alerts: DataFrame, reader: Reader) -> str:
    """Register the reader's IOC feed as the temp view ``ioc_feed_<role>`` and return its name."""
    view_name = f"ioc_feed_{reader.role}"
    build_ioc_feed(alerts, reader).createOrReplaceTempView(view_name)
    return view_name


def compute_role_exposure(
    role_edges: DataFrame, grants: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Report each known role's inheritance depth, fingerprint access and visible alert count."""
    hierarchy_roles = role_edges.select(
        F.explode(F.array("role_name", "inherits")).alias("role_name")
    )
    roles = hierarchy_roles.union(grants.select("role_name")).distinct()
    total_count, serious_count = alerts.agg(
        F.count("*"), F.count_if(is_serious())
    ).first()
    is_internal = F.col("steps").isNotNull()
    return roles.join(get_internal_role_depths(role_edges), "role_name", "left").select(
        "role_name",
        F.col("steps").alias("steps_to_analyst"),
        is_internal.alias("sees_fingerprints"),
        F.when(is_internal, total_count)
        .otherwise(serious_count)
        .cast("bigint")
        .alias("visible_alerts"),
    )
