"""Publish and validate an industry's canonical views."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.config.mappings import Industry
from billwright.operators import canonical
from billwright.operators.rating import invoice_analytics
from billwright.operators.tariff import PII_COLUMNS
from billwright.session import run_concurrently
from billwright.sources.inputs import Inputs
from billwright.sources.schemas import create_literal_df
from billwright.sources.tables import Warehouse

log = logging.getLogger(__name__)

# Hash every column of every row to force a full scan and prevent column pruning.
FULL_SCAN_EXPR = "max(xxhash64(CAST(struct(*) AS STRING)))"

# Builder function and schema for each canonical view, keyed by mapping name.
_VIEWS = {
    "billing_summary": (canonical.billing_summary, canonical.SUMMARY_SCHEMA),
    "customer_profile": (canonical.customer_profile, canonical.PROFILE_SCHEMA),
    "service_catalog": (canonical.service_catalog, canonical.CATALOG_SCHEMA),
    "billing_events": (canonical.billing_events, canonical.EVENTS_SCHEMA),
}


@dataclass(frozen=True)
class ViewCheck:
    """Required and forbidden columns for a published view."""

    view: str
    required: Sequence[str]
    forbidden: Sequence[str] = ()


SUMMARY_CHECK = ViewCheck(
    "canonical_billing_summary",
    [
        "customer_id",
        "event_month",
        "base_charge",
        *canonical.CATEGORY_COLUMNS,
        "total_charges",
        "plan_name",
    ],
)
PROFILE_CHECK = ViewCheck(
    "canonical_customer_profile",
    [
        "customer_id",
        "customer_name",
        "account_identifier",
        "product_identifier",
        "plan_key",
    ],
)
CATALOG_CHECK = ViewCheck(
    "canonical_service_catalog",
    ["plan_key", "plan_id", "plan_name", "base_monthly_charge", "overage_rate"],
)
EVENTS_CHECK = ViewCheck(
    "canonical_billing_events",
    ["product_identifier", "event_category", "usage_quantity", "event_ts"],
)
ANALYTICS_CHECK = ViewCheck(
    "invoice_analytics", ["customer_id", "event_month", "total_charges"], PII_COLUMNS
)


def publish_invoice_analytics(invoices: DataFrame) -> DataFrame:
    """Publish and return the ``invoice_analytics`` view over the full invoices."""
    view_df = invoice_analytics(invoices)
    view_df.createOrReplaceTempView("invoice_analytics")
    return view_df


def find_sources(
    industry: Industry, warehouse: Warehouse, inputs: Inputs
) -> dict[str, DataFrame]:
    """Read an industry's available source tables from the warehouse, falling back to raw inputs."""
    sources = {}
    for table in {getattr(industry, view_name).table for view_name in _VIEWS}:
        if warehouse.table(table).exists():
            sources[table] = warehouse.read(table)
        elif inputs.has(table):
            sources[table] = inputs.read(table)
    return sources


def build_canonical_view(
    spark: SparkSession,
    view_name: str,
    industry: Industry,
    sources: Mapping[str, DataFrame],
) -> DataFrame:
    """Build a canonical view, such as ``billing_summary``, from the industry's source table.

    If the table is missing from ``sources``, return an empty DataFrame with the view's schema.
    """
    build_view, schema = _VIEWS[view_name]
    mapping = getattr(industry, view_name)
    if mapping.table not in sources:
        log.warning(
            "There is no table %s, so its %s is empty", mapping.table, view_name
        )
        return create_literal_df(spark, [], schema)
    return build_view(sources[mapping.table], mapping)


def publish_view(
    spark: SparkSession,
    view_name: str,
    industry: Industry,
    sources: Mapping[str, DataFrame],
) -> DataFrame:
    """Publish and return the ``canonical_<view_name>`` view for an industry."""
    view_df = build_canonical_view(spark, view_name, industry, sources)
    view_df.createOrReplaceTempView(f"canonical_{view_name}")
    return view_df


def onboard(
    spark: SparkSession, industry: Industry, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Publish an industry's four views and return the customer positions derived from them.

    Also publishes ``canonical_industry``, a single-row view with the industry name, its charge
    labels and the row count of each source table (null if the table is missing).
    """
    tables = [getattr(industry, view_name).table for view_name in _VIEWS]
    available_tables = [table for table in tables if table in sources]
    counts = run_concurrently(
        spark, *(sources[table].count for table in available_tables)
    )
    source_row_counts = dict.fromkeys(tables) | dict(
        zip(available_tables, counts, strict=True)
    )
    log.info("Rows in the sources of %s: %s", industry.name, source_row_counts)
    create_literal_df(
        spark,
        [(industry.name, industry.billing_summary.charge_labels, source_row_counts)],
        "industry STRING, charge_labels ARRAY<STRING>, source_rows MAP<STRING, BIGINT>",
    ).createOrReplaceTempView("canonical_industry")

    summary, profile, catalog, events = (
        publish_view(spark, v, industry, sources) for v in _VIEWS
    )
    positions = canonical.customer_positions(profile, catalog, summary, events)
    return positions.select(F.lit(industry.name).alias("industry"), "*")


def publish_combined_view(
    spark: SparkSession,
    view_name: str,
    industries: Sequence[Industry],
    sources: Mapping[str, DataFrame],
) -> DataFrame:
    """Publish ``canonical_<view_name>`` as a cross-industry union with an ``industry`` column."""
    industry_dfs = (
        build_canonical_view(spark, view_name, industry, sources).select(
            F.lit(industry.name).alias("industry"), "*"
        )
        for industry in industries
    )
    combined_df = reduce(DataFrame.unionByName, industry_dfs)
    combined_df.createOrReplaceTempView(f"canonical_{view_name}")
    return combined_df


def check_views(spark: SparkSession, checks: Sequence[ViewCheck]) -> DataFrame:
    """Return each view's row count, missing columns, forbidden columns and pass/fail status.

    Each view is fully scanned in a separate job, so a read failure does not affect the other
    checks. An unreadable view has a null row count.
    """

    def validate_view(check: ViewCheck) -> tuple:
        columns, row_count = set(), None
        try:
            view_df = spark.table(check.view)
            columns = {name.lower() for name in view_df.columns}
            row_count = view_df.selectExpr("count(*)", FULL_SCAN_EXPR).first()[0]
        except (PySparkException, Py4JJavaError) as error:
            log.warning(
                "The view %s cannot be read: %s", check.view, type(error).__name__
            )
        missing = ",".join(sorted(set(check.required) - columns))
        forbidden = ",".join(sorted(set(check.forbidden) & columns))
        passed = row_count is not None and not missing and not forbidden
        return check.view, row_count, missing, forbidden, passed

    return create_literal_df(
        spark,
        run_concurrently(spark, *(partial(validate_view, check) for check in checks)),
        """
        view_name STRING, row_count BIGINT, missing_columns STRING, forbidden_columns STRING,
        passed BOOLEAN
        """,
    )


def publish_and_validate(
    spark: SparkSession,
    industry: Industry,
    sources: Mapping[str, DataFrame],
    extra_checks: Sequence[ViewCheck] = (),
) -> DataFrame:
    """Publish and validate an industry's four canonical views, and run any ``extra_checks``."""
    for view_name in _VIEWS:
        try:
            publish_view(spark, view_name, industry, sources)
        except AnalysisException as error:
            log.warning(
                "The %s cannot be published: %s", view_name, error.getCondition()
            )
            # Drop any stale view from a previous call so it is not validated by mistake.
            spark.catalog.dropTempView(f"canonical_{view_name}")
    return check_views(
        spark,
        [SUMMARY_CHECK, PROFILE_CHECK, CATALOG_CHECK, EVENTS_CHECK, *extra_checks],
    )
