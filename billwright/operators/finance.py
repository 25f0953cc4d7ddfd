"""Reconcile billed revenue with the ERP ledger and derive finance metrics."""

from pyspark.sql import DataFrame

from billwright.errors import DataQualityError
from billwright.functions.columns import aliased_columns
from billwright.functions.money import percent, ratio, sum_or_zero, total_usd
from billwright.operators.rating import INTERNATIONAL_TOTAL, INVOICE_KEY, ROAMING_TOTAL
from billwright.operators.relational import get_latest_per_key

# Defaults used when a customer has no ERP account or an account field is null.
ACCOUNT_DEFAULTS = {
    "erp_account_id": "concat('ACC-UNKNOWN-', customer_id)",
    "account_type": "'UNKNOWN'",
    "credit_rating": "'UNRATED'",
    "payment_terms_days": "30",
    "account_status": "'ACTIVE'",
    "ar_balance_usd": "0",
    "overdue_balance_usd": "0",
    "lifetime_value_usd": "0",
    "erp_region": "'UNKNOWN'",
    "erp_segment": "'UNKNOWN'",
    "erp_source_system": "'UNKNOWN'",
}
_ERP_AMOUNT_COLUMNS = (
    "erp_recognized_revenue_usd",
    "erp_collected_revenue_usd",
    "erp_overdue_revenue_usd",
)


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest ingested record for each ledger order, breaking ties by column values."""
    return get_latest_per_key(
        orders,
        ["customer_id", "order_month", "erp_order_id"],
        [
            "ingested_at",
            "recognized_revenue_usd",
            "collection_status",
            "order_type",
            "revenue_category",
        ],
    )


def account_dimension(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join every customer to their latest ERP account, filling missing values with defaults."""
    latest_accounts = get_latest_per_key(accounts, ["customer_id"], ["ingested_at"])
    fill_exprs = {
        name: f"coalesce({name}, {default})"
        for name, default in ACCOUNT_DEFAULTS.items()
    }
    return customers.join(latest_accounts, "customer_id", "left").select(
        "customer_id", "plan", "contract_start_dt", *aliased_columns(**fill_exprs)
    )


def fx_daily(quotes: DataFrame) -> DataFrame:
    """Add ``usd_per_unit``, inverting rates quoted from USD and leaving other rates unchanged."""
    usd_per_unit = (
        "IF(from_currency = 'USD', try_divide(1D, exchange_rate), exchange_rate)"
    )
    return quotes.select("*", *aliased_columns(usd_per_unit=usd_per_unit))


def procurement_monthly(costs: DataFrame) -> DataFrame:
    """Aggregate approved purchase orders by month, category and cost type."""
    return (
        costs.filter("approval_status = 'APPROVED'")
        .groupBy(
            *aliased_columns(event_month="cost_month"), "cost_category", "cost_type"
        )
        .agg(
            *aliased_columns(
                total_cost_usd=total_usd("sum(cost_usd)"),
                po_count="count(po_number)",
                vendor_count="count(DISTINCT vendor_name)",
            )
        )
    )


def aggregate_monthly_cost(procurement: DataFrame) -> DataFrame:
    """Return the total procurement ``cost_usd`` per month, including capital expenditure."""
    return procurement.groupBy("event_month").agg(
        *aliased_columns(cost_usd=total_usd("sum(total_cost_usd)"))
    )


def aggregate_monthly_erp_revenue(orders: DataFrame) -> DataFrame:
    """Sum recognised revenue per customer and month, with collected and overdue subtotals.

    Amounts keep their ledger sign regardless of order type.
    """

    def sum_for_status(status: str) -> str:
        return sum_or_zero(
            f"IF(collection_status = '{status}', recognized_revenue_usd, NULL)"
        )

    return (
        orders.dropna(subset=["customer_id", "order_month", "recognized_revenue_usd"])
        .groupBy("customer_id", *aliased_columns(event_month="order_month"))
        .agg(
            *aliased_columns(
                erp_recognized_revenue_usd=sum_or_zero("recognized_revenue_usd"),
                erp_collected_revenue_usd=sum_for_status("COLLECTED"),
                erp_overdue_revenue_usd=sum_for_status("OVERDUE"),
            )
        )
    )


def revenue_attribution(
    invoices: DataFrame, orders: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join each invoice to the ledger's recognised revenue for its customer and month.

    Orders are aggregated before the join to avoid fan-out and skew from large customers. An
    invoice without orders has zero variance; use ``erp_matched`` to distinguish it from a
    reconciled invoice.
    """
    variance = total_usd("coalesce(total_charges - erp_recognized_revenue_usd, 0)")
    return (
        invoices.join(accounts, "customer_id", "left")
        .join(aggregate_monthly_erp_revenue(orders), list(INVOICE_KEY), "left")
        .select(
            *INVOICE_KEY,
            "plan_name",
            "account_type",
            "erp_segment",
            "credit_rating",
            *aliased_columns(
                billed_total_usd="total_charges",
                billed_base_usd="monthly_charges",
                billed_roaming_usd=ROAMING_TOTAL,
                billed_intl_usd=INTERNATIONAL_TOTAL,
                erp_matched="erp_recognized_revenue_usd IS NOT NULL",
                **{column: f"coalesce({column}, 0)" for column in _ERP_AMOUNT_COLUMNS},
                revenue_variance_usd=variance,
                revenue_variance_pct=percent(variance, "erp_recognized_revenue_usd"),
            ),
        )
    )


def check_fanout(rows_before: int, rows_after: int, tolerance_pct: int = 5) -> None:
    """Raise if joins grew the row count beyond the tolerance, indicating duplicate join keys."""
    if rows_after * 100 > rows_before * (100 + tolerance_pct):
        raise DataQualityError(
            f"joins turned {rows_before} rows into {rows_after}, over {tolerance_pct}% more"
        )


def finance_summary(attribution: DataFrame, procurement: DataFrame) -> DataFrame:
    """Summarize revenue, receivables and cost by month, account type and segment.

    ``total_opex_usd`` repeats the full monthly cost on each row, so it must never be summed.
    """
    revenue = attribution.groupBy("event_month", "account_type", "erp_segment").agg(
        *aliased_columns(
            customer_count="count(*)",
            total_billed_usd=sum_or_zero("billed_total_usd"),
            total_erp_revenue_usd=sum_or_zero("erp_recognized_revenue_usd"),
            total_overdue_usd=sum_or_zero("erp_overdue_revenue_usd"),
            arpu_usd=ratio("sum(billed_total_usd)", "count(*)"),
            total_roaming_revenue_usd=sum_or_zero("billed_roaming_usd"),
            total_intl_revenue_usd=sum_or_zero("billed_intl_usd"),
        )
    )
    return revenue.join(
        aggregate_monthly_cost(procurement), "event_month", "left"
    ).select(
        *revenue.columns,
        *aliased_columns(
            total_opex_usd="cost_usd",
            opex_ratio_pct=percent("cost_usd", "total_billed_usd"),
            overdue_ar_ratio_pct=percent("total_overdue_usd", "total_erp_revenue_usd"),
        ),
    )
