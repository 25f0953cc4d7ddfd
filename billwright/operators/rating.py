"""Rate monthly usage to produce invoices, and compare plans."""

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.functions.money import round_to_cents, total_usd
from billwright.operators.joins import (
    join_with_sized_partitions,
    fits_broadcast,
    lookup_join,
)
from billwright.operators.metering import BYTES_PER_MB, UNIT_METRICS

# Maps each invoice charge to the quantity and plan rate that are multiplied to compute it.
CHARGE_RULES = {
    "data_charges_outside_allowance": (
        "data_local_mb - allowance_mb",
        "overage_per_mb",
    ),
    "roaming_data_charges": ("data_roaming_mb", "roam_data_per_mb"),
    "roaming_call_charges": ("call_mins_roaming", "roam_call_per_min"),
    "roaming_text_charges": ("texts_roaming", "roam_text"),
    "international_call_charges": ("call_mins_international", "intl_call_per_min"),
    "international_text_charges": ("texts_international", "intl_text"),
}
CHARGES = tuple(CHARGE_RULES)
ROAMING_TOTAL = round_to_cents(
    "roaming_data_charges + roaming_call_charges + roaming_text_charges"
)
INTERNATIONAL_TOTAL = round_to_cents(
    "international_call_charges + international_text_charges"
)

USAGE_MEASURES = ("data_local_mb", "data_roaming_mb", *UNIT_METRICS)
INVOICE_KEY = ("customer_id", "event_month")
INVOICE_COLUMNS = (
    *INVOICE_KEY,
    "plan_name",
    "monthly_charges",
    *CHARGES,
    "total_charges",
)

# An allow-list, so that a PII column added to the invoices cannot leak into the view.
ANALYTICS_COLUMNS = (
    *INVOICE_KEY,
    "plan_name",
    "contract_start_dt",
    "contract_months",
    "monthly_charges",
    "calls_texts",
    "speed_mbps",
    "data_limit_gb",
    *USAGE_MEASURES,
    *CHARGES,
    "total_charges",
)

_PRICE_COLUMNS = (
    "monthly_fee",
    "allowance_mb",
    *(rate for _, rate in CHARGE_RULES.values()),
)
_PLANS_PER_BLOCK = 1000


def with_usage_mb(usage: DataFrame) -> DataFrame:
    """Add the megabyte columns used for rating to monthly usage, rounded to three decimals."""
    # The reciprocal of a power of two is a finite decimal, so the product is exact.
    megabytes_per_byte = f"{Decimal(1) / BYTES_PER_MB:f}"
    return usage.select(
        "*",
        *aliased_columns(
            data_local_mb=f"CAST(local_bytes * {megabytes_per_byte} AS DECIMAL(18, 3))",
            data_roaming_mb=f"CAST(roaming_bytes * {megabytes_per_byte} AS DECIMAL(18, 3))",
        ),
    )


def rate_invoices(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Rate each contract's monthly usage, adding its plan terms, charges and total.

    A month with any usage is charged the full fee, and a month without has no invoice. Local calls
    and texts are free. Each charge is rounded to cents before it is added to the total.
    """
    return _with_charges(lookup_join(with_usage_mb(usage), plans, ["plan_key"]))


def invoice_analytics(invoices: DataFrame) -> DataFrame:
    """Return invoices without PII, device or unit rate columns."""
    return invoices.selectExpr(*ANALYTICS_COLUMNS)


def classify_invoice_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each invoice in ``after`` as ``NEW``, ``CHANGED`` or ``UNCHANGED`` by its total."""
    previous = before.selectExpr(*INVOICE_KEY, "total_charges AS previous_total")
    change_kind = """
        CASE WHEN previous_total IS NULL THEN 'NEW'
             WHEN previous_total != total_charges THEN 'CHANGED'
             ELSE 'UNCHANGED' END
    """
    return join_with_sized_partitions(after, previous, INVOICE_KEY, "left").select(
        *INVOICE_KEY,
        "previous_total",
        "total_charges",
        *aliased_columns(change_kind=change_kind),
    )


def compute_invoice_adjustments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the invoices whose total changed, with the difference as ``adjustment``.

    ``adjustment_kind`` is ``NEW``, ``CANCELLED`` (no billable usage remains), ``CREDIT`` or
    ``DEBIT``. The adjustments sum to the change in billed revenue.
    """
    previous = before.selectExpr(*INVOICE_KEY, "total_charges AS previous_total")
    joined = join_with_sized_partitions(
        after.select(*INVOICE_KEY, "total_charges"), previous, INVOICE_KEY, "full"
    )
    adjustment = "CAST(coalesce(total_charges, 0) - coalesce(previous_total, 0) AS DECIMAL(18, 2))"
    adjustment_kind = """
        CASE WHEN previous_total IS NULL THEN 'NEW'
             WHEN total_charges IS NULL THEN 'CANCELLED'
             WHEN total_charges < previous_total THEN 'CREDIT'
             ELSE 'DEBIT' END
    """
    return joined.filter("NOT previous_total <=> total_charges").select(
        *(*INVOICE_KEY, "previous_total", "total_charges"),
        *aliased_columns(adjustment=adjustment, adjustment_kind=adjustment_kind),
    )


def find_cheapest_plans(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Rate each customer's monthly usage under every plan; return the cheapest and the saving.

    Plans are joined as an array, so a month explodes to one row per plan only inside the task that
    sums its costs. A plans table too large to broadcast is split into several arrays.
    """
    num_blocks = (
        1 if fits_broadcast(plans) else max(1, ceil(plans.count() / _PLANS_PER_BLOCK))
    )
    plan_blocks = plans.groupBy(
        *aliased_columns(block=f"pmod(hash(plan_key), {num_blocks})")
    ).agg(
        F.collect_list(F.struct("plan_key", "plan_name", *_PRICE_COLUMNS)).alias(
            "offers"
        )
    )
    usage_by_block = usage.repartition("customer_id").selectExpr(
        "customer_id",
        "plan_key AS current_plan_key",
        *USAGE_MEASURES,
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )
    usage_by_plan = lookup_join(usage_by_block, plan_blocks, ["block"]).selectExpr(
        "*", "inline(offers)"
    )
    plan_costs = (
        _with_charges(usage_by_plan)
        .groupBy("customer_id", "current_plan_key", "plan_key", "plan_name")
        .agg(*aliased_columns(months="count(*)", cost="sum(total_charges)"))
    )
    comparison = plan_costs.groupBy("customer_id", "current_plan_key").agg(
        *aliased_columns(
            months_rated="max(months)",
            current_cost="max(IF(plan_key = current_plan_key, cost, NULL))",
            best="min(struct(cost, plan_key, plan_name))",
        )
    )
    return comparison.selectExpr(
        "customer_id",
        "months_rated",
        "current_plan_key",
        "current_cost",
        "best.plan_key AS best_plan_key",
        "best.plan_name AS best_plan_name",
        "best.cost AS best_cost",
        f"{total_usd('current_cost - best.cost')} AS saving",
    )


def _with_charges(usage: DataFrame) -> DataFrame:
    # An unlimited plan has a null allowance, so its overage quantity is never positive.
    charges = {
        charge: f"IF({quantity} > 0, {round_to_cents(f'({quantity}) * {rate}')}, 0)"
        for charge, (quantity, rate) in CHARGE_RULES.items()
    }
    total = round_to_cents(" + ".join(["monthly_fee", *CHARGES]))
    return usage.select(
        "*",
        *aliased_columns(monthly_charges="monthly_fee", **charges, total_charges=total),
    )
