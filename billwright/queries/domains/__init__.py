"""Queries that map the telecom tables to the canonical cross-industry schema."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from billwright.config.mappings import load_industry
from billwright.operators import canonical
from billwright.operators.tariff import PII_COLUMNS
from billwright.plans import domains
from billwright.queries.settings import get_derived_tables


def canonical_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the canonical view of customers."""
    return _publish(
        spark,
        "customer_profile",
        customers=get_derived_tables(spark, data_dir).customers,
    )


def canonical_service_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the canonical view of valid plans."""
    return _publish(
        spark, "service_catalog", plans=get_derived_tables(spark, data_dir).plans
    )


def canonical_billing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the canonical view of billable events."""
    return _publish(
        spark,
        "billing_events",
        billable_usage=get_derived_tables(spark, data_dir).billable_usage,
    )


def charge_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that incurred each charge category, per month and plan."""
    mapping = load_industry("telecom").billing_summary
    summary = canonical.billing_summary(
        get_derived_tables(spark, data_dir).invoices, mapping
    )
    return canonical.compute_charge_incidence(summary)


def validate_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the published views and run the customer profile check on raw subscribers."""
    tables = get_derived_tables(spark, data_dir)
    domains.publish_invoice_analytics(tables.invoices)
    tables.inputs.read("subscribers").createOrReplaceTempView("subscribers")
    subscribers_check = replace(
        domains.PROFILE_CHECK, view="subscribers", forbidden=PII_COLUMNS
    )
    sources = {
        "monthly_invoices": tables.invoices,
        "customers": tables.customers,
        "plans": tables.plans,
        "billable_usage": tables.billable_usage,
    }
    return domains.publish_and_validate(
        spark,
        load_industry("telecom"),
        sources,
        [domains.ANALYTICS_CHECK, subscribers_check],
    )


def _publish(spark: SparkSession, view_name: str, **sources: DataFrame) -> DataFrame:
    return domains.publish_view(spark, view_name, load_industry("telecom"), sources)
