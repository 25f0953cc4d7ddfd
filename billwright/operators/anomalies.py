"""Detect charge spikes against each customer's baseline and track their review status."""

from dataclasses import astuple, dataclass
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.errors import ConfigurationError
from billwright.functions.columns import aliased_columns
from billwright.functions.dates import timestamp_literal
from billwright.functions.money import round_to_cents, ratio
from billwright.operators.joins import repartition_large_input
from billwright.operators.rating import (
    CHARGES,
    INTERNATIONAL_TOTAL,
    INVOICE_KEY,
    ROAMING_TOTAL,
)
from billwright.operators.relational import (
    get_latest_per_key,
    get_top_k_per_key,
    update_where,
)

ACKNOWLEDGEMENT_COLUMNS = (
    "acknowledged_by",
    "acknowledged_at",
    "acknowledgement_reason",
)
REVIEW_COLUMNS = (*ACKNOWLEDGEMENT_COLUMNS, "linked_dispute_id")
REVIEW_SCHEMA = """
    acknowledged_by STRING, acknowledged_at TIMESTAMP, acknowledgement_reason STRING,
    linked_dispute_id STRING
"""

# Invoice amounts that are compared against the customer's baseline.
_AMOUNT_EXPRS = {
    "total": "total_charges",
    "roaming": ROAMING_TOTAL,
    "international": INTERNATIONAL_TOTAL,
    "overage": "data_charges_outside_allowance",
}
# A customer has at most one invoice per calendar month, so this window is always small.
_CUSTOMER_WINDOW = "OVER (PARTITION BY customer_id)"
# For n months of invoice totals: the sample variance scaled by n * (n - 1), which is exact, and
# the sample standard deviation scaled by n.
_VARIANCE_NUMERATOR = "(total_squares * months - total_sum * total_sum)"
_SCALED_STDDEV = f"sqrt(try_divide(DOUBLE({_VARIANCE_NUMERATOR} * months), months - 1))"


@dataclass(frozen=True)
class Thresholds:
    """Spike thresholds: a z-score for the total, and multiples of the mean for its components.

    The baseline includes the scored month. With ``n`` months, multiples are bounded by ``n`` and
    z-scores by ``(n - 1) / sqrt(n)``, so the defaults need four and six months of history,
    respectively, to trigger.
    """

    total_z_score: float = 2.0
    roaming_multiple: float = 3.0
    international_multiple: float = 3.0
    overage_multiple: float = 3.0
    min_months: int = 2

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0:
            raise ConfigurationError(f"thresholds cannot be negative: {self}")


def charge_baselines(invoices: DataFrame, min_months: int = 2) -> DataFrame:
    """Compute each customer's invoice count, mean amounts and standard deviation of totals."""
    partitioned = repartition_large_input(invoices, "customer_id")
    customer_sums = partitioned.groupBy("customer_id").agg(
        *aliased_columns(**_baseline_agg_exprs())
    )
    mean_exprs = {
        f"mean_{name}": ratio(f"{name}_sum", "months") for name in _AMOUNT_EXPRS
    }
    return customer_sums.filter(f"months >= {min_months:d}").select(
        "customer_id",
        "months",
        *aliased_columns(**mean_exprs, stddev_total=f"{_SCALED_STDDEV} / months"),
    )


def detect_anomalies(
    invoices: DataFrame, as_of: datetime, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per invoice and triggered rule, in a single pass over the invoices.

    Comparisons are cross-multiplied and evaluated in decimal arithmetic, so floating-point error
    cannot flag a value that is exactly on a threshold.
    """
    detail_expr = f"""
        concat(
            'Charged $', observed_value, ' against a mean of $', {round_to_cents("baseline_mean")},
            IF(anomaly_type = 'total_charge_spike', ' (z-score ', ' (multiple '),
            CAST(score AS DECIMAL(28, 1)), ')',
            IF(anomaly_type = 'data_overage_spike', concat_ws(' ', ' on plan', plan_name), '')
        )
    """
    return (
        _with_customer_baseline(invoices, thresholds)
        .selectExpr("*", f"inline(array({_anomaly_rule_exprs(thresholds)}))")
        .filter("anomaly_type IS NOT NULL")
        .selectExpr(
            "concat_ws('-', customer_id, event_month, anomaly_type) AS anomaly_id",
            *INVOICE_KEY,
            "anomaly_type",
            "plan_name",
            "total_charges",
            "observed_value",
            "baseline_mean",
            "score",
            f"{detail_expr} AS anomaly_detail",
            f"{timestamp_literal(as_of)} AS detected_at",
        )
    )


def refresh_anomalies(existing: DataFrame, detected: DataFrame) -> DataFrame:
    """Merge newly detected anomalies into existing ones, preserving the review columns.

    ``merge_state`` is ``NEW``, ``KEPT``, or ``RETIRED`` for an acknowledged anomaly that is no
    longer detected. Unacknowledged anomalies that are no longer detected are dropped.
    """
    value_columns = [name for name in detected.columns if name != "anomaly_id"]
    old = existing.select(
        "anomaly_id", F.struct(*value_columns).alias("old"), *REVIEW_COLUMNS
    )
    new = detected.select("anomaly_id", F.struct(*value_columns).alias("new"))
    state_expr = "CASE WHEN old IS NULL THEN 'NEW' WHEN new IS NULL THEN 'RETIRED' ELSE 'KEPT' END"
    return (
        new.join(old, "anomaly_id", "full_outer")
        .filter("new IS NOT NULL OR acknowledged_at IS NOT NULL")
        .select(
            "*", *aliased_columns(current="coalesce(new, old)", merge_state=state_expr)
        )
        .select("anomaly_id", "current.*", *REVIEW_COLUMNS, "merge_state")
    )


def apply_acknowledgements(
    anomalies: DataFrame, acknowledgements: DataFrame
) -> DataFrame:
    """Apply the latest acknowledgement to each anomaly, unless it already has a newer one.

    ``acknowledgements`` has ``anomaly_id``, the three acknowledgement columns, and a ``sequence``
    that breaks ties between equal timestamps.
    """
    latest = get_latest_per_key(
        acknowledgements, ["anomaly_id"], ["acknowledged_at", "sequence"]
    )
    updates = latest.select(
        "anomaly_id", F.struct(*ACKNOWLEDGEMENT_COLUMNS).alias("new")
    )
    return update_where(
        anomalies.join(updates, "anomaly_id", "left"),
        "new.acknowledged_at >= coalesce(acknowledged_at, new.acknowledged_at)",
        **{name: f"new.{name}" for name in ACKNOWLEDGEMENT_COLUMNS},
    ).drop("new")


def explain_spikes(
    invoices: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Rank the charges on each anomalous invoice by how much they exceed the customer's mean."""
    sum_exprs = {f"{charge}_sum": f"sum({charge})" for charge in CHARGES}
    stack_args = ", ".join(f"'{charge}', {charge}, {charge}_sum" for charge in CHARGES)
    charge_breakdown = (
        _with_customer_baseline(invoices, thresholds, **sum_exprs)
        .filter(f"coalesce({_anomaly_rule_exprs(thresholds)}) IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(CHARGES)}, {stack_args}) AS (charge_name, amount_usd, charge_sum)",
        )
        .select(
            *INVOICE_KEY,
            "charge_name",
            "amount_usd",
            *aliased_columns(
                mean_usd=ratio("charge_sum", "months"),
                excess_usd=round_to_cents(
                    "(amount_usd * months - charge_sum) / months"
                ),
            ),
        )
    )
    return get_top_k_per_key(
        charge_breakdown,
        INVOICE_KEY,
        ["-excess_usd", "charge_name"],
        rank="charge_rank",
    )


def _baseline_agg_exprs() -> dict[str, str]:
    return {
        "months": "count(*)",
        **{f"{name}_sum": f"sum({amount})" for name, amount in _AMOUNT_EXPRS.items()},
        "total_squares": "sum(total_charges * total_charges)",
    }


def _with_customer_baseline(
    invoices: DataFrame, thresholds: Thresholds, **extra_aggs: str
) -> DataFrame:
    """Add amount columns and per-customer aggregates, keeping customers with enough history."""
    window_exprs = {
        name: f"{expr} {_CUSTOMER_WINDOW}"
        for name, expr in (_baseline_agg_exprs() | extra_aggs).items()
    }
    with_baseline = invoices.select(
        "*", *aliased_columns(**_AMOUNT_EXPRS, **window_exprs)
    )
    return with_baseline.filter(f"months >= {thresholds.min_months:d}")


def _anomaly_rule_exprs(thresholds: Thresholds) -> str:
    """Build comma-separated SQL expressions, one per rule: a struct if triggered, else null."""
    rules = [
        _z_score_rule(thresholds.total_z_score),
        _mean_multiple_rule("roaming_spike", "roaming", thresholds.roaming_multiple),
        _mean_multiple_rule(
            "international_spike", "international", thresholds.international_multiple
        ),
        _mean_multiple_rule(
            "data_overage_spike", "overage", thresholds.overage_multiple
        ),
    ]
    return ", ".join(rules)


def _z_score_rule(threshold: float) -> str:
    threshold_squared = Fraction(threshold).limit_denominator(1000) ** 2
    scaled_deviation = "(total * months - total_sum)"
    condition = f"""
        {scaled_deviation} > 0 AND {scaled_deviation} * {scaled_deviation} * (months - 1) * {threshold_squared.denominator}
            > {_VARIANCE_NUMERATOR} * months * {threshold_squared.numerator}
    """
    return _anomaly_struct_expr(
        "total_charge_spike",
        "total",
        condition,
        f"{scaled_deviation} / {_SCALED_STDDEV}",
    )


def _mean_multiple_rule(anomaly_type: str, amount_col: str, threshold: float) -> str:
    multiple = Fraction(threshold).limit_denominator(1000)
    condition = f"""
        {amount_col} > 0 AND {amount_col}_sum > 0
        AND {amount_col} * months * {multiple.denominator} > {amount_col}_sum * {multiple.numerator}
    """
    return _anomaly_struct_expr(
        anomaly_type,
        amount_col,
        condition,
        ratio(f"{amount_col} * months", f"{amount_col}_sum"),
    )


def _anomaly_struct_expr(
    anomaly_type: str, amount_col: str, condition: str, score_expr: str
) -> str:
    return f"""
        CASE WHEN {condition} THEN named_struct(
            'anomaly_type', '{anomaly_type}',
            'observed_value', {amount_col},
            'baseline_mean', {ratio(f"{amount_col}_sum", "months")},
            'score', {score_expr}
        ) END
    """
