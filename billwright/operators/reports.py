"""Standard reports over all invoices, anomalies and finance metrics.

Each report aggregates before ranking or comparing, so unpartitioned windows only process one row
per plan, segment or month.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns, quoted
from billwright.functions.dates import first_day, in_last_months, month_key
from billwright.functions.money import percent, ratio, sum_or_zero, total_usd
from billwright.operators.alerts import SEVERITY_EXPR
from billwright.operators.disputes import IS_OPEN
from billwright.operators.finance import aggregate_monthly_cost
from billwright.operators.joins import repartition_large_input
from billwright.operators.rating import CHARGES, INVOICE_KEY
from billwright.operators.relational import get_top_k, with_grand_total


def average_bill(invoices: DataFrame) -> DataFrame:
    """Compute the average bill per plan and overall, weighting every invoice equally."""
    plan_totals = invoices.groupBy("plan_name").agg(
        *aliased_columns(invoice_count="count(*)", billed="sum(total_charges)")
    )
    return with_grand_total(plan_totals, "plan_name", "plan").select(
        "row_scope",
        "plan_name",
        "invoice_count",
        *aliased_columns(avg_total=ratio("billed", "invoice_count")),
    )


def rank_plans_by_charge(invoices: DataFrame, charge_col: str) -> DataFrame:
    """Rank plans by the average of ``charge_col``. Ties share a rank."""
    avg_charge_expr = ratio(f"sum({quoted(charge_col)})", "count(*)")
    return (
        invoices.groupBy("plan_name")
        .agg(*aliased_columns(invoice_count="count(*)", avg_charge=avg_charge_expr))
        .selectExpr("*", "rank() OVER (ORDER BY avg_charge DESC) AS plan_rank")
    )


def count_customers_per_plan(customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Count customers per plan, including plans with no customers."""
    counts = customers.groupBy(*aliased_columns(plan_key="plan")).count()
    return plans.join(counts, "plan_key", "left").selectExpr(
        "plan_key", "plan_name", "coalesce(count, 0) AS customer_count"
    )


def top_customers(
    invoices: DataFrame,
    as_of: datetime,
    charge_col: str = "total_charges",
    months: int = 3,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` customers by total ``charge_col`` in the last ``months`` calendar months."""
    customer_totals = (
        invoices.filter(in_last_months("event_month", months, as_of))
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                invoice_count="count(*)", billed_usd=sum_or_zero(quoted(charge_col))
            )
        )
    )
    return get_top_k(customer_totals, ["-billed_usd", "customer_id"], k)


def monthly_trend(
    invoices: DataFrame, charges: Sequence[str] = (*CHARGES, "total_charges")
) -> DataFrame:
    """Compute each charge's monthly total and month-over-month change, filling gaps with 0."""
    monthly_totals = invoices.groupBy(
        *aliased_columns(billed_month=first_day("event_month"))
    ).agg(
        *aliased_columns(**{charge: sum_or_zero(quoted(charge)) for charge in charges})
    )
    # Fill gaps: each billed month also emits a zero amount for every month before the next billed one.
    window_template = "OVER (PARTITION BY charge_name ORDER BY {})"
    range_end_expr = (
        f"add_months(lead(billed_month) {window_template.format('billed_month')}, -1)"
    )
    month_range_expr = (
        "sequence(billed_month, coalesce(last_covered, billed_month), INTERVAL 1 MONTH)"
    )
    return (
        monthly_totals.unpivot("billed_month", None, "charge_name", "amount")
        .select("*", *aliased_columns(last_covered=range_end_expr))
        .select("*", *aliased_columns(month=f"explode({month_range_expr})"))
        .select(
            "month",
            "charge_name",
            *aliased_columns(amount_usd="IF(month = billed_month, amount, 0)"),
        )
        .select(
            "*",
            *aliased_columns(
                previous=f"lag(amount_usd) {window_template.format('month')}"
            ),
        )
        .selectExpr(
            f"{month_key('month')} AS event_month",
            "charge_name",
            "amount_usd",
            f"{total_usd('amount_usd - previous')} AS change_usd",
            f"{percent('amount_usd - previous', 'previous')} AS change_pct",
        )
    )


def bills_above(invoices: DataFrame, amount: Decimal | int = 100) -> DataFrame:
    """Summarize bills above ``amount`` per customer: count, highest total and its earliest month."""
    highest_bill_expr = "min(struct(-total_charges AS negated_total, event_month))"
    return (
        repartition_large_input(
            invoices.filter(F.col("total_charges") > amount), "customer_id"
        )
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                high_months="count(*)",
                highest_total="max(total_charges)",
                highest_month=f"{highest_bill_expr}.event_month",
            )
        )
    )


def compare_terms(invoices: DataFrame) -> DataFrame:
    """Compute the average bill per contract length."""
    partitioned_invoices = repartition_large_input(invoices, "customer_id")
    return partitioned_invoices.groupBy("contract_months").agg(
        *aliased_columns(
            customer_count="count(DISTINCT customer_id)",
            invoice_count="count(*)",
            avg_total=ratio("sum(total_charges)", "count(*)"),
        )
    )


def get_top_running_charges(
    estimates: DataFrame, as_of: datetime, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest estimates for the month of ``as_of``."""
    current_estimates = estimates.filter(
        f"{in_last_months('event_month', 1, as_of)} AND estimated_total_charge IS NOT NULL"
    ).selectExpr(
        "customer_id",
        "plan_name",
        "estimated_total_charge",
        "last_event_ts",
        "round(estimated_total_charge, 6) AS rounded",
    )
    return get_top_k(current_estimates, ["-rounded", "customer_id"], k).drop("rounded")


def compare_estimated_to_billed(
    estimates: DataFrame, invoices: DataFrame, as_of: datetime, months: int = 3
) -> DataFrame:
    """Compare estimated and billed totals for each of the last ``months`` months that has either."""
    amounts = estimates.select("event_month", "estimated_total_charge").unionByName(
        invoices.select("event_month", "total_charges"), allowMissingColumns=True
    )
    return (
        amounts.filter(in_last_months("event_month", months, as_of))
        .groupBy("event_month")
        .agg(
            *aliased_columns(
                estimated_customers="count(estimated_total_charge)",
                estimated_usd="coalesce(sum(estimated_total_charge), 0)",
                billed_customers="count(total_charges)",
                billed_usd=sum_or_zero("total_charges"),
            )
        )
        .selectExpr("*", "billed_usd - estimated_usd AS gap_usd")
    )


def count_anomalies_by_type(anomalies: DataFrame) -> DataFrame:
    """Count the anomalies of each type."""
    return anomalies.groupBy("anomaly_type").agg(
        *aliased_columns(anomaly_count="count(*)")
    )


def rank_customers_by_anomaly_count(anomalies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` customers with the most anomalies."""
    anomaly_counts = anomalies.groupBy("customer_id").agg(
        *aliased_columns(
            anomaly_count="count(*)", flagged_months="count(DISTINCT event_month)"
        )
    )
    return get_top_k(anomaly_counts, ["-anomaly_count", "customer_id"], k)


def summarize_unalerted_by_customer(unalerted_anomalies: DataFrame) -> DataFrame:
    """Summarize unalerted anomalies per customer."""
    return unalerted_anomalies.groupBy("customer_id").agg(
        *aliased_columns(
            pending_count="count(*)",
            oldest_month="min(event_month)",
            largest_total="max(total_charges)",
        )
    )


def count_unacknowledged_by_severity(anomalies: DataFrame) -> DataFrame:
    """Count unacknowledged anomalies and affected customers per severity."""
    return (
        anomalies.filter("acknowledged_at IS NULL")
        .groupBy(*aliased_columns(severity=SEVERITY_EXPR))
        .agg(
            *aliased_columns(
                anomaly_count="count(*)", customer_count="count(DISTINCT customer_id)"
            )
        )
    )


def compute_anomaly_exposure(anomalies: DataFrame) -> DataFrame:
    """Sum the revenue on flagged invoices per quarter, counting each invoice once."""
    quarter_expr = f"""date_format({first_day("event_month")}, "yyyy-'Q'Q")"""
    return (
        anomalies.select(*INVOICE_KEY, "total_charges")
        .distinct()
        .groupBy(*aliased_columns(event_quarter=quarter_expr))
        .agg(
            *aliased_columns(
                flagged_invoices="count(*)",
                customer_count="count(DISTINCT customer_id)",
                exposure_usd=sum_or_zero("total_charges"),
            )
        )
    )


def compare_billed_to_recognized(
    attribution: DataFrame, as_of: datetime, months: int = 3
) -> DataFrame:
    """Compare billed and recognized revenue for the last ``months``, including unmatched invoices."""
    return (
        attribution.filter(in_last_months("event_month", months, as_of))
        .groupBy("event_month")
        .agg(
            *aliased_columns(
                invoice_count="count(*)",
                matched_count="count_if(erp_matched)",
                billed_usd=sum_or_zero("billed_total_usd"),
                recognized_usd=sum_or_zero("erp_recognized_revenue_usd"),
            )
        )
        .select(
            "*",
            *aliased_columns(difference_usd=total_usd("billed_usd - recognized_usd")),
        )
    )


def compute_variance_by_account_type(
    attribution: DataFrame, threshold_pct: float = 10
) -> DataFrame:
    """Sum revenue variance per account type and count variances of at least ``threshold_pct``."""
    return attribution.groupBy("account_type").agg(
        *aliased_columns(
            invoice_count="count(*)",
            billed_usd=sum_or_zero("billed_total_usd"),
            recognized_usd=sum_or_zero("erp_recognized_revenue_usd"),
            variance_usd=sum_or_zero("revenue_variance_usd"),
            large_variance_count=f"count_if({_variance_at_least(threshold_pct)})",
        )
    )


def rank_segments_by_overdue_share(attribution: DataFrame) -> DataFrame:
    """Rank segments by the overdue share of their recognized revenue."""
    rank_expr = "IF(overdue_pct IS NULL, NULL, rank() OVER (ORDER BY overdue_pct DESC NULLS LAST))"
    return (
        attribution.groupBy("erp_segment")
        .agg(
            *aliased_columns(
                overdue_usd=sum_or_zero("erp_overdue_revenue_usd"),
                recognized_usd=sum_or_zero("erp_recognized_revenue_usd"),
            )
        )
        .select(
            "*", *aliased_columns(overdue_pct=percent("overdue_usd", "recognized_usd"))
        )
        .select("*", *aliased_columns(segment_rank=rank_expr))
    )


def compute_opex_trend(
    invoices: DataFrame, procurement: DataFrame, as_of: datetime, months: int = 6
) -> DataFrame:
    """Compute cost as a percentage of billed revenue for each of the last ``months`` months."""
    return (
        invoices.filter(in_last_months("event_month", months, as_of))
        .groupBy("event_month")
        .agg(*aliased_columns(billed_usd=sum_or_zero("total_charges")))
        .join(aggregate_monthly_cost(procurement), "event_month", "left")
        .select("*", *aliased_columns(opex_ratio_pct=percent("cost_usd", "billed_usd")))
    )


def compute_procurement_trend(procurement: DataFrame, k: int = 3) -> DataFrame:
    """Compute monthly spend for the top ``k`` cost categories and the change from the previous row."""
    monthly_costs = (
        procurement.dropna(subset=["event_month", "cost_category", "total_cost_usd"])
        .groupBy("cost_category", "event_month")
        .agg(*aliased_columns(cost_usd=sum_or_zero("total_cost_usd")))
    )
    category_totals = monthly_costs.groupBy("cost_category").agg(
        *aliased_columns(cost="sum(cost_usd)")
    )
    top_categories = get_top_k(
        category_totals, ["-cost", "cost_category"], k, rank="category_rank"
    )
    previous_cost_expr = (
        "lag(cost_usd) OVER (PARTITION BY cost_category ORDER BY event_month)"
    )
    return monthly_costs.join(top_categories, "cost_category").select(
        "cost_category",
        "event_month",
        "category_rank",
        "cost_usd",
        *aliased_columns(change_usd=total_usd(f"cost_usd - {previous_cost_expr}")),
    )


def customer_briefing(
    customer_pricing: DataFrame,
    accounts: DataFrame,
    invoices: DataFrame,
    anomalies: DataFrame,
    disputes: DataFrame,
) -> DataFrame:
    """Build one summary row per customer for support staff, excluding PII.

    Every source is reduced to one row per customer first, so all joins share the same partitioning.
    """
    latest_bills = invoices.groupBy("customer_id").agg(
        *aliased_columns(latest="max(struct(event_month, total_charges))")
    )
    unacknowledged_counts = (
        anomalies.filter("acknowledged_at IS NULL")
        .groupBy("customer_id")
        .agg(*aliased_columns(unreviewed="count(*)"))
    )
    open_dispute_totals = (
        disputes.filter(IS_OPEN)
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                contested="count(*)", contested_usd=sum_or_zero("disputed_amount_usd")
            )
        )
    )
    summary = customer_pricing.select("customer_id", "plan_name")
    for source_df in (
        accounts,
        latest_bills,
        unacknowledged_counts,
        open_dispute_totals,
    ):
        summary = summary.join(source_df, "customer_id", "left")
    return summary.selectExpr(
        "customer_id",
        "plan_name",
        "account_status",
        "overdue_balance_usd",
        "latest.event_month AS latest_month",
        "latest.total_charges AS latest_total",
        "coalesce(unreviewed, 0) AS unacknowledged_anomalies",
        "coalesce(contested, 0) AS open_disputes",
        "coalesce(contested_usd, 0) AS open_disputed_usd",
    )


def summarize_billing_health(
    attribution: DataFrame,
    anomalies: DataFrame,
    disputes: DataFrame,
    procurement: DataFrame,
) -> DataFrame:
    """Summarize billed revenue, revenue at risk by cause, and the opex ratio per month.

    An invoice's full amount is at risk if it has an unacknowledged anomaly, an open dispute, a
    variance of at least 10% from the ledger, or overdue revenue.
    """
    flagged_invoices = (
        anomalies.filter("acknowledged_at IS NULL")
        .groupBy(*INVOICE_KEY)
        .agg(*aliased_columns(critical=f"count_if({SEVERITY_EXPR} = 'CRITICAL')"))
    )
    disputed_invoices = (
        disputes.filter(IS_OPEN)
        .groupBy(*INVOICE_KEY)
        .agg(*aliased_columns(disputes="count(*)"))
    )
    risk_conditions = {
        "flagged": "critical IS NOT NULL",
        "disputed": "disputes IS NOT NULL",
        "mismatched": _variance_at_least(10),
        "overdue": "erp_overdue_revenue_usd > 0",
    }
    is_at_risk = " OR ".join(risk_conditions.values())

    def sum_billed_if(condition: str) -> str:
        return sum_or_zero(f"IF({condition}, billed_total_usd, NULL)")

    return (
        attribution.join(flagged_invoices, list(INVOICE_KEY), "left")
        .join(disputed_invoices, list(INVOICE_KEY), "left")
        .groupBy("event_month")
        .agg(
            *aliased_columns(
                invoice_count="count(*)",
                billed_usd=sum_or_zero("billed_total_usd"),
                **{
                    f"{risk}_usd": sum_billed_if(condition)
                    for risk, condition in risk_conditions.items()
                },
                at_risk_count=f"count_if({is_at_risk})",
                at_risk_usd=sum_billed_if(is_at_risk),
                critical_anomalies="coalesce(sum(critical), 0)",
            )
        )
        .join(aggregate_monthly_cost(procurement), "event_month", "left")
        .selectExpr(
            "* EXCEPT (cost_usd)",
            f"{percent('cost_usd', 'billed_usd')} AS opex_ratio_pct",
        )
    )


def summarize_customer_standing(
    invoices: DataFrame, anomalies: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Summarize bills, anomalies and disputes for each customer with an invoice or a dispute."""
    invoice_totals = invoices.groupBy("customer_id").agg(
        *aliased_columns(
            invoices="count(*)",
            billed=sum_or_zero("total_charges"),
            latest="max(event_month)",
        )
    )
    anomaly_counts = anomalies.groupBy("customer_id").agg(
        *aliased_columns(anomalies="count(*)")
    )
    dispute_counts = disputes.groupBy("customer_id").agg(
        *aliased_columns(
            disputes="count(*)", escalated="count_if(status = 'ESCALATED')"
        )
    )
    return (
        invoice_totals.join(anomaly_counts, "customer_id", "left")
        .join(dispute_counts, "customer_id", "full_outer")
        .selectExpr(
            "customer_id",
            "coalesce(invoices, 0) AS invoice_count",
            "coalesce(billed, 0) AS billed_usd",
            "latest AS latest_month",
            "coalesce(anomalies, 0) AS anomaly_count",
            "coalesce(disputes, 0) AS dispute_count",
            "coalesce(escalated, 0) AS escalated_count",
        )
    )


def _variance_at_least(threshold_pct: float) -> str:
    """Build a SQL predicate for a variance of at least ``threshold_pct`` from a positive ledger amount."""
    return f"""(
        erp_recognized_revenue_usd > 0
        AND abs(revenue_variance_usd) * 100 >= erp_recognized_revenue_usd * {threshold_pct:.4f}
    )"""
