"""Derived tables defined as lazy DataFrames over the raw inputs, with no warehouse writes."""

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.dates import DateWindow
from billwright.operators import (
    anomalies,
    commands,
    disputes,
    estimates,
    finance,
    identity,
    metering,
    rating,
    tariff,
    telemetry,
)
from billwright.sources.inputs import Inputs
from billwright.sources.schemas import add_missing_columns
from billwright.sources.scratch import materialize


@dataclass(frozen=True)
class DerivedTables:
    """Tables derived from ``inputs`` at the run timestamp ``as_of``.

    The tables are evaluated lazily, so a report reads only the inputs and columns it needs. Tables
    based on the call log require ``signing_key`` to verify its identity envelopes. Set
    ``rate_once`` to materialize the invoices in scratch storage when a report reuses them.
    """

    inputs: Inputs
    as_of: datetime
    signing_key: bytes = field(default=b"", repr=False)
    rate_once: bool = False

    @cached_property
    def plans(self) -> DataFrame:
        """Valid billing plans."""
        return tariff.filter_valid_plans(self.inputs.read("billing_plans"))

    @cached_property
    def customers(self) -> DataFrame:
        """The customer master."""
        return tariff.build_customer_master(self.inputs.read("subscribers"))

    @cached_property
    def pricing(self) -> DataFrame:
        """Customers on a valid plan, joined to their plan terms."""
        return tariff.join_customer_pricing(self.customers, self.plans)

    @cached_property
    def terms(self) -> DataFrame:
        """All customers, with null plan terms for those without a valid plan."""
        return tariff.join_customer_pricing(
            self.customers, self.plans, keep_unpriced=True
        )

    @cached_property
    def billable_usage(self) -> DataFrame:
        """Billable usage events."""
        return metering.filter_billable_events(
            self.inputs.read("usage_events"), self.pricing
        )

    @cached_property
    def readings(self) -> DataFrame:
        """Billable usage aggregated by contract and month."""
        return metering.aggregate_billable_usage(
            self.inputs.read("usage_events"), self.pricing
        )

    @cached_property
    def invoices(self) -> DataFrame:
        """Invoices with their usage and plan terms."""
        invoices = rating.rate_invoices(self.readings, self.plans)
        return materialize(invoices) if self.rate_once else invoices

    def recent_readings(self, months: int) -> DataFrame:
        """Aggregate billable usage, scanning only the last ``months`` calendar months."""
        return metering.aggregate_billable_usage(
            self._recent_usage(months), self.pricing
        )

    def recent_invoices(self, months: int) -> DataFrame:
        """Return invoices for the last ``months`` calendar months."""
        return rating.rate_invoices(self.recent_readings(months), self.plans)

    def recent_estimates(self, months: int) -> DataFrame:
        """Estimate charges for the last ``months`` calendar months, matching a caught-up stream."""
        readings = metering.aggregate_monthly_usage(self._recent_usage(months))
        return estimates.estimate_charges(readings, self.terms)

    @cached_property
    def anomalies(self) -> DataFrame:
        """Anomalies detected with the default thresholds."""
        return anomalies.detect_anomalies(self.invoices, self.as_of)

    @cached_property
    def accounts(self) -> DataFrame:
        """The account dimension."""
        return finance.account_dimension(
            self.customers, self.inputs.read("erp_accounts")
        )

    @cached_property
    def orders(self) -> DataFrame:
        """The latest record for each ERP order."""
        return finance.get_latest_orders(self.inputs.read("erp_orders"))

    @cached_property
    def procurement(self) -> DataFrame:
        """Approved procurement costs by month, category and cost type."""
        return finance.procurement_monthly(self.inputs.read("procurement_costs"))

    @cached_property
    def attribution(self) -> DataFrame:
        """Invoices joined to their recognised revenue."""
        return finance.revenue_attribution(self.invoices, self.orders, self.accounts)

    @cached_property
    def finance_summary(self) -> DataFrame:
        """Revenue, receivables and cost by month, account type and segment."""
        return finance.finance_summary(self.attribution, self.procurement)

    @cached_property
    def verified_calls(self) -> DataFrame:
        """Assistant calls with their identity verification results."""
        return identity.verify_calls(
            self.inputs.read("assistant_calls"), self.signing_key
        )

    @cached_property
    def decided_commands(self) -> DataFrame:
        """All staged write commands with their outcomes."""
        return commands.resolve_commands(
            self.inputs.read("assistant_calls"), self.signing_key
        )

    @cached_property
    def commands(self) -> DataFrame:
        """Confirmed write commands."""
        return commands.get_confirmed_commands(self.decided_commands)

    @cached_property
    def judged_commands(self) -> DataFrame:
        """Confirmed commands, with a rejection reason for those that cannot be applied."""
        existing_disputes = self.inputs.read("disputes")
        calls = self.inputs.read("assistant_calls")
        return disputes.validate_commands(
            self.commands, existing_disputes, self.anomalies, profile=calls
        )

    def anomalies_after(self, confirmed_commands: DataFrame) -> DataFrame:
        """Return the anomalies with confirmed acknowledgements applied."""
        unreviewed = add_missing_columns(self.anomalies, anomalies.REVIEW_SCHEMA)
        return anomalies.apply_acknowledgements(
            unreviewed, commands.extract_acknowledgements(confirmed_commands)
        )

    def disputes_after(self, confirmed_commands: DataFrame) -> DataFrame:
        """Return the disputes with confirmed commands applied."""
        existing_disputes = add_missing_columns(
            self.inputs.read("disputes"), disputes.DISPUTE_SCHEMA
        )
        return disputes.apply_commands(existing_disputes, confirmed_commands)

    def requests(self, tool_name: str) -> DataFrame:
        """Return the input IDs passed to the given assistant lookup tool."""
        calls = self.inputs.read("assistant_calls")
        return calls.filter(F.col("tool_name") == tool_name).select("input_id")

    @property
    def window(self) -> DateWindow:
        """The date range covered by telemetry."""
        return DateWindow.ending(self.as_of)

    @cached_property
    def daily_compute(self) -> DataFrame:
        """Compute units by day, product and resource."""
        records = telemetry.extract_compute_records(
            self.inputs.read("compute_usage"), self.window
        )
        return telemetry.aggregate_daily_compute_usage(records)

    @cached_property
    def runs(self) -> DataFrame:
        """One row per job run."""
        return telemetry.extract_job_runs(self.inputs.read("job_runs"), self.window)

    @cached_property
    def reliability(self) -> DataFrame:
        """Reliability metrics, one row per job."""
        return telemetry.job_reliability(self.runs, self.window)

    @cached_property
    def statements(self) -> DataFrame:
        """One row per statement executed on a SQL warehouse."""
        return telemetry.extract_warehouse_statements(
            self.inputs.read("query_history"), self.window
        )

    @cached_property
    def utilization(self) -> DataFrame:
        """Utilization metrics, one row per SQL warehouse and hour."""
        return telemetry.compute_hourly_utilization(self.statements)

    def operational_kpis(self, prices: DataFrame | None = None) -> DataFrame:
        """Return daily platform cost and health KPIs using the given list prices."""
        cost = telemetry.price_usage(self.daily_compute, prices)
        return telemetry.compute_daily_kpis(
            cost, self.runs, self.reliability, self.utilization, self.window
        )

    def _recent_usage(self, months: int) -> DataFrame:
        lookback_window = DateWindow.last_months(months, self.as_of)
        return self.inputs.read("usage_events").filter(
            lookback_window.has_instant("event_ts")
        )
