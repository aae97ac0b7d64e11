"""Jobs for role-based access control and the external partner feed."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mimicwatch.jobs import export
from mimicwatch.jobs.revocation import store_revocation_requests
from mimicwatch.operators import governance
from mimicwatch.plans.alerting import build_alerts
from mimicwatch.sources.inputs import Inputs
from mimicwatch.sources.warehouse import Warehouse


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and inherited privileges of each role."""
    inputs = Inputs(spark, data_dir)
    return governance.effective_privileges(
        inputs.table("role_edges"), inputs.table("role_grants")
    )


def role_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each role's unmasked access, its inheritance depth and the visible alert count."""
    inputs = Inputs(spark, data_dir)
    return governance.compute_role_exposure(
        inputs.table("role_edges"), inputs.table("role_grants"), inputs.alerts
    )


def governed_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply row access and masking policies to the stored alerts for each standard role."""
    alerts = build_alerts(spark, data_dir, output_dir)
    role_edges = Inputs(spark, data_dir).table("role_edges")
    readers = governance.resolve_readers(role_edges, governance.STANDARD_ROLES)
    return _union_reader_views(
        {r.role: governance.apply_access_policies(alerts, r) for r in readers}
    )


def ioc_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the ``ioc_feed_analyst`` and ``ioc_feed_partner`` views and return their union."""
    alerts = build_alerts(spark, data_dir, output_dir)
    role_edges = Inputs(spark, data_dir).table("role_edges")
    readers = governance.resolve_readers(role_edges, ["analyst", "partner"])
    return _union_reader_views(
        {r.role: spark.table(governance.create_feed_view(alerts, r)) for r in readers}
    )


def publish_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tlp: str = export.DEFAULT_TLP_LABEL,
) -> DataFrame:
    """Export the serious indicators for partners under a sharing label; returns the export."""
    export_dir = Warehouse(spark, output_dir).partner_export
    export.publish_feed(Inputs(spark, data_dir).alerts, export_dir, tlp)
    return export.read_feed(spark, export_dir)


def revocation_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    valid_at: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Store unexpired certificates with high-severity alerts, and their evidence, per issuer."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return store_revocation_requests(
        warehouse, inputs.entries, inputs.watchlist, valid_at
    )


def _union_reader_views(views: dict[str, DataFrame]) -> DataFrame:
    tagged_views = [
        df.select(F.lit(role).alias("reader_role"), "*") for role, df in views.items()
    ]
    return reduce(DataFrame.union, tagged_views)
