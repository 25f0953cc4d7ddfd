"""Lookup queries. ID lookups process all requests in the assistant's call log in one batch.

Each query also registers its lookup as a SQL function in the session.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from billwright.config.mappings import load_industry
from billwright.config.prices import load_list_prices
from billwright.operators import anomalies, lookups, metering, reports
from billwright.operators.relational import get_top_k
from billwright.plans import (
    domains,
    invoicing,
    monitoring,
    serving,
    usage_store,
    writeback,
)
from billwright.queries.settings import (
    FIRST_DELIVERY_CUTOFF,
    RUN_TIME,
    build_audited_warehouse,
    get_derived_tables,
)
from billwright.sources.inputs import Inputs
from billwright.sources.scratch import materialize
from billwright.sources.tables import create_scratch_warehouse


def lookup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested customers, excluding PII."""
    tables = get_derived_tables(spark, data_dir)
    return _run_batch_lookup(
        lookups.CUSTOMER, tables.customers, tables.requests("customer")
    )


def lookup_recent_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 billable events for each requested device."""
    tables = get_derived_tables(spark, data_dir)
    lookup = lookups.RECENT_USAGE
    usage = tables.inputs.read("usage_events")
    pricing = tables.pricing
    lookup.register(
        metering.filter_billable_events(usage, pricing, DataFrame.join), RUN_TIME
    )
    # Filter the contracts instead of the events so the events are joined only once. Materializing
    # the few requested contracts gives Spark an accurate size estimate, so it broadcasts them.
    requested_pricing = lookup.only_requested(pricing, tables.requests("usage"))
    contracts = materialize(
        requested_pricing.select("device_id", "contract_start_dt").hint("rebalance")
    )
    billable_events = metering.filter_billable_events(usage, contracts)
    return lookup.numbered(billable_events).select(
        "device_id", "row_rank", *lookup.columns[1:]
    )


def lookup_stored_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL lookup for each user-entered device ID against the bucketed usage table."""
    tables = get_derived_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    usage_store.store_events(warehouse, tables.billable_usage)
    serving.register_sql(warehouse, RUN_TIME)
    return spark.sql(
        "SELECT * FROM {requests}, LATERAL lookup_recent_usage(input_id)",
        requests=tables.requests("usage").distinct(),
    )


def lookup_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoices for the requested customers, ranked newest first."""
    tables = get_derived_tables(spark, data_dir)
    results = _run_batch_lookup(
        lookups.INVOICES, tables.invoices, tables.requests("invoices")
    )
    return lookups.INVOICES.numbered(results)


def lookup_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 anomalies by invoice total, per requested customer or overall."""
    tables = get_derived_tables(spark, data_dir)
    return _run_batch_lookup(
        lookups.ANOMALIES, materialize(tables.anomalies), tables.requests("anomalies")
    )


def lookup_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ERP profile for each requested customer."""
    tables = get_derived_tables(spark, data_dir)
    return _run_batch_lookup(
        lookups.ACCOUNT, tables.accounts, tables.requests("account")
    )


def lookup_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed and recognised revenue for the requested customers, for all months."""
    tables = get_derived_tables(spark, data_dir)
    results = _run_batch_lookup(
        lookups.ATTRIBUTION, tables.attribution, tables.requests("attribution"), ""
    )
    return lookups.ATTRIBUTION.numbered(results)


def lookup_open_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 open disputes, per requested customer or overall."""
    tables = get_derived_tables(spark, data_dir)
    disputes = tables.inputs.read("disputes")
    return _run_batch_lookup(
        lookups.OPEN_DISPUTES, disputes, tables.requests("open_disputes")
    )


def lookup_dispute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all disputes for the requested customers, including closed ones."""
    tables = get_derived_tables(spark, data_dir)
    disputes = tables.inputs.read("disputes")
    return _run_batch_lookup(
        lookups.DISPUTE_HISTORY, disputes, tables.requests("dispute_history")
    )


def lookup_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 audit records from the last 24 hours."""
    audit_log = build_audited_warehouse(spark, data_dir).read("write_audit")
    lookup = lookups.WRITE_AUDIT
    latest_records = get_top_k(
        _run_lookup(lookup, audit_log, 24), lookup.order, lookup.limit
    )
    return latest_records.drop("audit_id", "error_detail")


def lookup_operational_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform's daily KPIs with a seven-day lookback."""
    kpis = get_derived_tables(spark, data_dir).operational_kpis(load_list_prices(spark))
    return _run_lookup(lookups.OPERATIONAL_KPIS, kpis, 7)


def lookup_billing_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reliability metrics for the billing jobs, lowest success rate first."""
    return _run_lookup(
        lookups.JOB_RELIABILITY, get_derived_tables(spark, data_dir).reliability, True
    )


def lookup_finance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finance summary with a three-month lookback.

    Rows are sorted by month and billed amount, both descending.
    """
    return _run_lookup(
        lookups.FINANCE_SUMMARY, get_derived_tables(spark, data_dir).finance_summary, 3
    )


def serve_live_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-customer snapshots before and after later jobs, from views published only once."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)

    def refresh_invoices_and_anomalies(received_before: datetime | None) -> None:
        invoices = invoicing.run_invoicing(
            inputs, warehouse, received_before=received_before
        )
        monitoring.replace_anomalies(
            warehouse, anomalies.detect_anomalies(invoices, RUN_TIME)
        )

    def take_snapshot(phase: str) -> DataFrame:
        views = map(spark.table, ("invoice_analytics", "anomaly_list", "dispute_list"))
        return materialize(
            reports.summarize_customer_standing(*views).selectExpr(
                f"'{phase}' AS phase", "*"
            )
        )

    writeback.import_disputes(warehouse, inputs.read("disputes"))
    refresh_invoices_and_anomalies(FIRST_DELIVERY_CUTOFF)
    serving.register_sql(warehouse, RUN_TIME)
    initial_snapshot = take_snapshot("BEFORE")
    refresh_invoices_and_anomalies(None)
    writeback.escalate_overdue_disputes(warehouse, RUN_TIME)
    return initial_snapshot.union(take_snapshot("AFTER"))


def validate_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four basic lookups for every customer and return the validation results."""
    warehouse = create_scratch_warehouse(spark)
    invoicing.run_invoicing(Inputs(spark, data_dir), warehouse)
    serving.register_sql(warehouse, RUN_TIME)
    sources = {"customers": warehouse.read("customers")}
    domains.publish_view(spark, "customer_profile", load_industry("telecom"), sources)
    return serving.check_lookups(spark).drop("error")


def _run_lookup(lookup: lookups.Lookup, df: DataFrame, *args) -> DataFrame:
    lookup.register(df, RUN_TIME)
    return lookup(df, *args, as_of=RUN_TIME)


def _run_batch_lookup(
    lookup: lookups.IdLookup, df: DataFrame, requests: DataFrame, *args
) -> DataFrame:
    lookup.register(df, RUN_TIME)
    return lookup.answer_all(df, requests, *args)
