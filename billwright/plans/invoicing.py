"""Full and incremental invoicing runs.

``billed_files`` tracks the usage files already billed. Incremental runs read only unbilled files,
add their meter readings to the stored ones and re-rate the affected invoices. If a billed file is
modified or deleted, only the delivery containing it is reprocessed.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.errors import MissingInputError
from billwright.functions.dates import utc_midnight
from billwright.operators import lookups, metering, rating, tariff
from billwright.operators.joins import join_with_sized_partitions, lookup_join
from billwright.plans import usage_store
from billwright.session import run_concurrently
from billwright.sources.deliveries import (
    FILE_METADATA_EXPR,
    FIRST_DELIVERY,
    Delivery,
    FileLedger,
)
from billwright.sources.inputs import Inputs
from billwright.sources.scratch import materialize
from billwright.sources.tables import Warehouse
from billwright.sources.tariff_file import read_tariff_lines

log = logging.getLogger(__name__)

INVOICING_INPUTS = ("billing_plans", "subscribers", "usage_events")

_PARTITION_COLUMNS = ["event_month"]


def load_tariff(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite ``plans`` with the valid plans from a JSON Lines file and return them.

    Invalid lines are written to ``rejected_plans`` with a rejection reason. The session's
    ``lookup_plans()`` SQL function then returns the new tariff.
    """
    plans, rejected_lines = tariff.split_tariff_lines(
        read_tariff_lines(warehouse.spark, path)
    )
    stored_plans, rejected_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store("plans", plans),
        lambda: warehouse.table("rejected_plans").replace(rejected_lines),
    )
    if rejected_count:
        log.warning(
            "Rejected %d lines of %s; see the table rejected_plans",
            rejected_count,
            path,
        )
    lookups.PLANS.follow(warehouse.spark, warehouse.table("plans").relation)
    return stored_plans


def load_customers(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``customers`` with the customer master and return it."""
    return warehouse.store(
        "customers", tariff.build_customer_master(inputs.read("subscribers"))
    )


def run_invoicing(
    inputs: Inputs,
    warehouse: Warehouse,
    *,
    received_before: datetime | None = None,
    tariff_file: str | None = None,
) -> DataFrame:
    """Run a full refresh of ``plans``, ``customers``, the stored usage and ``monthly_invoices``.

    Bills all usage, or only usage received before ``received_before``, and returns the full
    invoices. Reads the tariff from ``tariff_file`` if given, otherwise from the input table.
    """
    tariff_tables = [] if tariff_file else ["billing_plans"]
    inputs.require_columns("subscribers", "usage_events", *tariff_tables)

    def load_plans() -> DataFrame:
        if tariff_file:
            return load_tariff(warehouse, tariff_file)
        return warehouse.store(
            "plans", tariff.filter_valid_plans(inputs.read("billing_plans"))
        )

    ledger = _get_file_ledger(inputs, warehouse)
    initial_delivery = ledger.restart(received_before)
    plans, customers = run_concurrently(
        inputs.spark, load_plans, lambda: load_customers(inputs, warehouse)
    )
    readings = _store_and_aggregate_usage(warehouse, initial_delivery, plans, customers)
    invoices = _rebuild_all_invoices(warehouse, readings, plans, customers)
    ledger.record(initial_delivery)
    return invoices


def rebill(
    inputs: Inputs, warehouse: Warehouse, *, received_before: datetime | None = None
) -> DataFrame:
    """Incrementally bill outstanding usage and return the change to each invoice.

    Reads only files that are not fully billed, regardless of their arrival time or event
    timestamps. Affected invoices are re-rated using the stored customers and plans; the rest are
    unchanged. The operation is idempotent. Raises ``MissingInputError`` if a billed file has been
    modified or deleted, in which case :func:`restate_invoices` or a full refresh is required.
    """
    inputs.require("usage_events")
    ledger = _get_file_ledger(inputs, warehouse)
    if ledger.unsettled():
        inputs.require_columns("usage_events")
        raise MissingInputError(
            f"{ledger.table.path} does not match the usage files; "
            "restate the invoices or make a whole invoice run"
        )
    invoice_table = warehouse.table("monthly_invoices")
    delivery = ledger.outstanding(received_before)
    if delivery is None:
        return rating.classify_invoice_changes(
            invoice_table.read(), invoice_table.read()
        )
    plans = warehouse.read("plans")
    customers = warehouse.read("customers")
    new_readings = _store_and_aggregate_usage(warehouse, delivery, plans, customers)
    is_affected_month = F.col("event_month").isin(
        usage_store.get_distinct_months(new_readings)
    )
    invoice_table.repair()
    comparison_columns = [*rating.INVOICE_KEY, "total_charges"]
    previous_totals = materialize(
        invoice_table.read().filter(is_affected_month).select(comparison_columns)
    )

    def upsert_invoices(
        existing_invoices: DataFrame, changed_keys: DataFrame
    ) -> DataFrame:
        rerated_invoices = _build_full_invoices(
            usage_store.total_meters(warehouse, changed_keys), plans, customers
        )
        unchanged_invoices = join_with_sized_partitions(
            existing_invoices, changed_keys, ["device_id", "event_month"], "left_anti"
        )
        return _repartition_for_write(unchanged_invoices.unionByName(rerated_invoices))

    invoice_table.merge_partitions(
        new_readings.select("device_id", "event_month"), upsert_invoices
    )
    ledger.record(delivery)
    invoices = invoice_table.read()
    return rating.classify_invoice_changes(
        previous_totals.union(
            invoices.filter(~is_affected_month).select(comparison_columns)
        ),
        invoices,
    )


def update_invoices(inputs: Inputs, warehouse: Warehouse) -> None:
    """Bring the tables to what a whole invoice run would store, reading little old usage or none.

    New usage is rebilled. If anything else has changed, all invoices are rated again from the
    stored meters. An earlier delivery is metered again first if one of its files has changed or
    gone, or if a changed contract makes some of its usage billable, or no longer so. Only if that
    befalls the first delivery, which holds all older history, is everything done anew.
    """
    inputs.require_columns(*INVOICING_INPUTS)
    ledger = _get_file_ledger(inputs, warehouse)
    stale_deliveries = ledger.unsettled()
    if FIRST_DELIVERY in stale_deliveries:
        run_invoicing(inputs, warehouse)
        return
    plans = tariff.filter_valid_plans(inputs.read("billing_plans"))
    customers = materialize(tariff.build_customer_master(inputs.read("subscribers")))
    old_plans = warehouse.read("plans")
    old_customers = warehouse.read("customers")
    if (
        not stale_deliveries
        and _has_same_rows(plans, old_plans)
        and _has_same_rows(customers, old_customers)
    ):
        rebill(inputs, warehouse)
        return
    stale_deliveries |= _find_affected_deliveries(
        ledger,
        tariff.join_customer_pricing(old_customers, old_plans),
        tariff.join_customer_pricing(customers, plans),
    )
    if FIRST_DELIVERY in stale_deliveries:
        run_invoicing(inputs, warehouse)
    else:
        _reprocess_deliveries(warehouse, ledger, stale_deliveries, plans, customers)


def restate_invoices(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Run :func:`update_invoices` and return the resulting credit or debit for each invoice.

    See :func:`rating.compute_invoice_adjustments`. Idempotent: a repeated call returns no rows.
    """
    invoice_table = warehouse.table("monthly_invoices")
    invoice_table.repair()
    previous_totals = materialize(
        invoice_table.read().select(*rating.INVOICE_KEY, "total_charges")
    )
    update_invoices(inputs, warehouse)
    return rating.compute_invoice_adjustments(previous_totals, invoice_table.read())


def reconcile_usage(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``dropped_usage`` with the non-billable events and the reason each was dropped.

    Returns totals for all events, including billed ones, by month and disposition.
    """
    inputs.require_columns(*INVOICING_INPUTS)
    subscribers = inputs.read("subscribers")
    classified_events = metering.with_disposition(
        inputs.read("usage_events"),
        subscribers,
        tariff.build_customer_master(subscribers),
        tariff.filter_valid_plans(inputs.read("billing_plans")),
    )
    dropped_events = classified_events.filter("disposition != 'BILLED'").hint(
        "rebalance"
    )
    log.info(
        "%d events are not billed",
        warehouse.table("dropped_usage").overwrite(dropped_events),
    )
    return metering.aggregate_by_disposition(classified_events)


def _get_file_ledger(inputs: Inputs, warehouse: Warehouse) -> FileLedger:
    return FileLedger(warehouse.table("billed_files"), inputs, "usage_events")


def _store_and_aggregate_usage(
    warehouse: Warehouse, delivery: Delivery, plans: DataFrame, customers: DataFrame
) -> DataFrame:
    """Store a delivery's billable events and return their aggregated meter readings."""
    billable_events = metering.filter_billable_events(
        delivery.rows, tariff.join_customer_pricing(customers, plans)
    )
    return usage_store.store_delivery(warehouse, billable_events, delivery.number)


def _reprocess_deliveries(
    warehouse: Warehouse,
    ledger: FileLedger,
    stale_deliveries: set[int],
    plans: DataFrame,
    customers: DataFrame,
) -> None:
    """Reprocess stale deliveries, ingest new files and re-rate all invoices on the given terms."""
    for reopened_delivery in ledger.reopen(stale_deliveries):
        log.info("Metering delivery %d again", reopened_delivery.number)
        _store_and_aggregate_usage(warehouse, reopened_delivery, plans, customers)
    if new_delivery := ledger.outstanding():
        _store_and_aggregate_usage(warehouse, new_delivery, plans, customers)
    # Write the invoices first so that a retry after a crash still detects the change.
    _rebuild_all_invoices(
        warehouse, usage_store.total_meters(warehouse), plans, customers
    )
    warehouse.table("plans").replace(plans)
    warehouse.table("customers").replace(customers)
    if new_delivery:
        ledger.record(new_delivery)
    if stale_deliveries:
        ledger.settle()


def _rebuild_all_invoices(
    warehouse: Warehouse, readings: DataFrame, plans: DataFrame, customers: DataFrame
) -> DataFrame:
    invoice_table = warehouse.table("monthly_invoices")
    invoice_table.replace(
        _repartition_for_write(_build_full_invoices(readings, plans, customers)),
        _PARTITION_COLUMNS,
    )
    return invoice_table.read()


def _build_full_invoices(
    readings: DataFrame, plans: DataFrame, customers: DataFrame
) -> DataFrame:
    customers_with_plan_key = customers.withColumnRenamed("plan", "plan_key")
    contracts = customers_with_plan_key.select(
        *metering.CONTRACT_COLUMNS, *tariff.PII_COLUMNS
    )
    return rating.rate_invoices(
        join_with_sized_partitions(contracts, readings, ["device_id"]), plans
    )


def _repartition_for_write(invoices: DataFrame) -> DataFrame:
    """Rebalance by month to size the output files, and sort so lookups can skip most pages."""
    return invoices.hint("rebalance", *_PARTITION_COLUMNS).sortWithinPartitions(
        *_PARTITION_COLUMNS, "customer_id"
    )


def _has_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows, assuming neither contains duplicates."""
    return (
        left_df.unionByName(right_df)
        .groupBy(*left_df.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    )


def _find_affected_deliveries(
    ledger: FileLedger, old_pricing: DataFrame, new_pricing: DataFrame
) -> set[int]:
    """Return the deliveries with events whose billability differs between old and new pricing.

    Reads only usage on or after the earliest changed contract start date. For new customers, this
    lets Spark skip older files based on their statistics.
    """
    old_starts, new_starts = (
        pricing.selectExpr("device_id", f"contract_start_dt AS {alias}").dropna()
        for alias, pricing in (("old", old_pricing), ("new", new_pricing))
    )
    changed_starts = materialize(
        old_starts.join(new_starts, "device_id", "full_outer").filter("NOT old <=> new")
    )
    (earliest_epoch_day,) = changed_starts.selectExpr(
        "unix_date(min(least(old, new)))"
    ).first()
    if earliest_epoch_day is None:
        return set()
    cutoff_expr = utc_midnight(f"date_from_unix_date({earliest_epoch_day})")
    usage = ledger.inputs.read(ledger.source).selectExpr(
        "device_id", "event_ts", FILE_METADATA_EXPR
    )
    was_billable, is_billable = (
        f"((event_ts >= {utc_midnight(start_column)}) IS TRUE)"
        for start_column in ("old", "new")
    )
    candidate_events = lookup_join(
        usage.filter(f"event_ts >= {cutoff_expr}"), changed_starts, ["device_id"]
    )
    return ledger.deliveries_of(
        candidate_events.filter(f"{was_billable} != {is_billable}")
        .select("file")
        .distinct()
    )
