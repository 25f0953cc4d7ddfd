"""Conformed finance KPIs, defined once for all teams and computed per month."""

from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from billwright.functions.columns import aliased_columns
from billwright.functions.money import percent, ratio
from billwright.operators.finance import aggregate_monthly_cost
from billwright.sources.schemas import create_literal_df


@dataclass(frozen=True)
class Kpi:
    """A ratio of two monthly totals, expressed as a percentage if its unit is ``PCT``."""

    kpi_code: str
    kpi_name: str
    numerator: str
    divisor: str
    owning_domain: str
    unit: str
    direction: str


# Conformed KPIs: code, name, numerator, divisor, owning domain, unit and direction.
KPIS = (
    Kpi(
        "ARPU_MONTHLY",
        "Mean bill",
        "billed",
        "invoices",
        "BILLING",
        "USD",
        "HIGHER_BETTER",
    ),
    Kpi(
        "COLLECTION_RATE",
        "Share collected",
        "collected",
        "billed",
        "AR",
        "PCT",
        "HIGHER_BETTER",
    ),
    Kpi(
        "OPEX_RATIO",
        "Cost share",
        "cost_usd",
        "billed",
        "FINANCE",
        "PCT",
        "LOWER_BETTER",
    ),
    Kpi(
        "ROAMING_REV_PCT",
        "Roaming share",
        "roaming",
        "billed",
        "BILLING",
        "PCT",
        "NEUTRAL",
    ),
    Kpi(
        "INTL_REV_PCT",
        "International share",
        "intl",
        "billed",
        "BILLING",
        "PCT",
        "NEUTRAL",
    ),
    Kpi(
        "OVERDUE_AR_RATIO",
        "Share overdue",
        "overdue",
        "receivable",
        "AR",
        "PCT",
        "LOWER_BETTER",
    ),
)


def kpi_definitions(spark: SparkSession) -> DataFrame:
    """Return the KPI definitions, deriving each ``formula`` from the fields used to compute it."""
    schema = ", ".join(f"{field.name} STRING" for field in fields(Kpi))
    formula = "concat(IF(unit = 'PCT', '100 * ', ''), numerator, ' / ', divisor)"
    return create_literal_df(spark, map(astuple, KPIS), schema).select(
        "kpi_code",
        "kpi_name",
        *aliased_columns(formula=formula),
        "owning_domain",
        "unit",
        "direction",
    )


def compute_conformed_kpis(
    attribution: DataFrame, procurement: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute every KPI for each billed month. A value is null unless its divisor is positive."""
    balances = accounts.select("customer_id", "ar_balance_usd", "overdue_balance_usd")
    monthly_totals = (
        attribution.join(balances, "customer_id", "left")
        .groupBy("event_month")
        .agg(
            *aliased_columns(
                invoices="count(*)",
                billed="sum(billed_total_usd)",
                collected="sum(erp_collected_revenue_usd)",
                roaming="sum(billed_roaming_usd)",
                intl="sum(billed_intl_usd)",
                overdue="sum(overdue_balance_usd)",
                receivable="sum(ar_balance_usd)",
            )
        )
        .join(aggregate_monthly_cost(procurement), "event_month", "left")
    )
    kpi_exprs = {
        kpi.kpi_code: (percent if kpi.unit == "PCT" else ratio)(
            kpi.numerator, kpi.divisor
        )
        for kpi in KPIS
    }
    wide_kpis = monthly_totals.select("event_month", *aliased_columns(**kpi_exprs))
    return wide_kpis.unpivot("event_month", list(kpi_exprs), "kpi_code", "kpi_value")
