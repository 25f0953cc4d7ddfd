"""Billing queries that build invoices from subscriber, usage and tariff data."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import metering, rating
from billwright.plans import domains, invoicing, usage_store
from billwright.queries.settings import FIRST_DELIVERY_CUTOFF, get_derived_tables
from billwright.sources.inputs import Inputs
from billwright.sources.tables import create_scratch_warehouse


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the customer master, with one owner per device and phone number."""
    return invoicing.load_customers(
        Inputs(spark, data_dir), create_scratch_warehouse(spark)
    )


def customer_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable customers with their plan's fee and allowance."""
    pricing = get_derived_tables(spark, data_dir).pricing
    return pricing.select(
        *metering.CONTRACT_COLUMNS, "plan_name", "monthly_fee", "allowance_mb"
    )


def billable_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return usage events for priced customers, from contract start onward."""
    billable_events = get_derived_tables(spark, data_dir).billable_usage
    return usage_store.store_events(
        create_scratch_warehouse(spark), billable_events
    ).drop("event_month")


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage measures used for rating, per device and month."""
    usage = rating.with_usage_mb(get_derived_tables(spark, data_dir).readings)
    return usage.selectExpr(
        "device_id", "event_month", *rating.USAGE_MEASURES, "event_count"
    )


def monthly_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run invoicing and return the stored invoices, one per customer and month with usage."""
    invoices = invoicing.run_invoicing(
        Inputs(spark, data_dir), create_scratch_warehouse(spark)
    )
    return invoices.selectExpr(*rating.INVOICE_COLUMNS)


def invoice_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return an invoice view that excludes PII and unit rates."""
    return domains.publish_invoice_analytics(
        get_derived_tables(spark, data_dir).invoices
    )


def rebill_late_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebill late-arriving usage and return the changes to the 1 April 2025 invoices."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    invoicing.run_invoicing(inputs, warehouse, received_before=FIRST_DELIVERY_CUTOFF)
    return invoicing.rebill(inputs, warehouse)


def reconcile_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all raw events per month as either billed or dropped, with the drop reason."""
    return invoicing.reconcile_usage(
        Inputs(spark, data_dir), create_scratch_warehouse(spark)
    )


def best_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest plan for each customer based on the last six months of usage."""
    tables = get_derived_tables(spark, data_dir)
    return rating.find_cheapest_plans(
        rating.with_usage_mb(tables.recent_readings(6)), tables.plans
    )
