"""Map industry-specific invoices, customers, plans and usage to a canonical schema."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.config.mappings import (
    CHARGE_CATEGORIES,
    CatalogMapping,
    EventsMapping,
    Industry,
    ProfileMapping,
    SummaryMapping,
)
from billwright.functions.columns import aliased_columns, quoted
from billwright.functions.money import sum_or_zero
from billwright.operators.joins import lookup_join
from billwright.sources.schemas import as_struct, create_literal_df

CATEGORY_COLUMNS = tuple(
    f"charge_category_{n}" for n in range(1, CHARGE_CATEGORIES + 1)
)
_AMOUNT_COLUMNS = ("base_charge", *CATEGORY_COLUMNS, "total_charges")

SUMMARY_SCHEMA = f"""
    customer_id BIGINT, event_month STRING,
    {", ".join(f"{amount} DECIMAL(18, 2)" for amount in _AMOUNT_COLUMNS)}, plan_name STRING
"""
PROFILE_SCHEMA = """
    customer_id BIGINT, customer_name STRING, account_identifier STRING, product_identifier STRING,
    plan_key BIGINT, subscription_start_date DATE
"""
CATALOG_SCHEMA = """
    plan_key BIGINT, plan_id STRING, plan_name STRING, contract_months BIGINT,
    base_monthly_charge DECIMAL(18, 2), feature_1_label STRING, feature_1_value STRING,
    feature_2_label STRING, feature_2_value STRING, overage_rate DECIMAL(10, 4),
    premium_rate_1 DECIMAL(10, 4), premium_rate_2 DECIMAL(10, 4)
"""
EVENTS_SCHEMA = """
    product_identifier STRING, event_category STRING, usage_quantity DOUBLE, data_quantity DOUBLE,
    event_ts TIMESTAMP, subscription_start DATE
"""


def billing_summary(invoices: DataFrame, mapping: SummaryMapping) -> DataFrame:
    """Map invoices to a base charge and six charge categories, filling null amounts with 0."""
    columns = asdict(mapping) | dict(
        zip(CATEGORY_COLUMNS, mapping.charge_categories, strict=True)
    )
    return _project_to_schema(
        invoices, SUMMARY_SCHEMA, columns, zero_filled=_AMOUNT_COLUMNS
    )


def customer_profile(customers: DataFrame, mapping: ProfileMapping) -> DataFrame:
    """Map customers to the profile schema, casting account and product identifiers to strings."""
    return _project_to_schema(customers, PROFILE_SCHEMA, asdict(mapping))


def service_catalog(plans: DataFrame, mapping: CatalogMapping) -> DataFrame:
    """Map plans to two labelled features, an overage rate and up to two premium rates."""
    labels = {
        name: getattr(mapping, name) for name in ("feature_1_label", "feature_2_label")
    }
    catalog = _project_to_schema(
        plans, CATALOG_SCHEMA, asdict(mapping) | dict.fromkeys(labels)
    )
    return catalog.withColumns({name: F.lit(label) for name, label in labels.items()})


def billing_events(usage: DataFrame, mapping: EventsMapping) -> DataFrame:
    """Map usage records to the events schema, filling nulls in both quantity columns with 0."""
    quantity_columns = ("usage_quantity", "data_quantity")
    return _project_to_schema(
        usage, EVENTS_SCHEMA, asdict(mapping), zero_filled=quantity_columns
    )


def compute_charge_incidence(summary: DataFrame) -> DataFrame:
    """Count billed accounts, and those charged in each category, per month and plan."""
    accounts = summary.groupBy("event_month", "plan_name", "customer_id").agg(
        *aliased_columns(
            **{category: f"bool_or({category} > 0)" for category in CATEGORY_COLUMNS}
        )
    )
    charged_counts = ", ".join(f"count_if({category})" for category in CATEGORY_COLUMNS)
    return (
        accounts.groupBy("event_month", "plan_name")
        .agg(
            *aliased_columns(
                billed_accounts="count(*)", charged=f"array({charged_counts})"
            )
        )
        .selectExpr("*", "posexplode(charged) AS (position, charged_accounts)")
        .selectExpr(
            "event_month",
            "plan_name",
            "position + 1 AS charge_category",
            "billed_accounts",
            "charged_accounts",
        )
    )


def build_invoice_line_items(
    summary: DataFrame, industries: Sequence[Industry]
) -> DataFrame:
    """Unpivot invoices into line items with industry-specific labels.

    The base charge is always included. Other charges are included only if non-zero.
    """
    labels = create_literal_df(
        summary.sparkSession,
        (
            (industry.name, ["Base Charge", *industry.billing_summary.charge_labels])
            for industry in industries
        ),
        "industry STRING, labels ARRAY<STRING>",
    )
    unpivot_expr = f"posexplode(array(base_charge, {', '.join(CATEGORY_COLUMNS)}))"
    return (
        summary.join(F.broadcast(labels), "industry")
        .selectExpr("*", f"{unpivot_expr} AS (charge_category, amount_usd)")
        .filter("charge_category = 0 OR amount_usd != 0")
        .selectExpr(
            *("industry", "customer_id", "event_month", "plan_name", "charge_category"),
            *("labels[charge_category] AS charge_label", "amount_usd"),
        )
    )


def customer_positions(
    profile: DataFrame, catalog: DataFrame, summary: DataFrame, events: DataFrame
) -> DataFrame:
    """Join one industry's four views to get each customer's plan, billing totals and usage totals."""
    plan_columns = (
        "plan_name",
        "base_monthly_charge",
        "overage_rate",
        "premium_rate_2",
    )
    billing_totals = summary.groupBy("customer_id").agg(
        *aliased_columns(
            invoice_count="count(*)", billed_usd=sum_or_zero("total_charges")
        )
    )
    usage_totals = events.groupBy("product_identifier").agg(
        *aliased_columns(
            event_count="count(*)",
            usage_total="CAST(sum(usage_quantity) AS DECIMAL(28, 2))",
            data_total="sum(data_quantity)",
        )
    )
    customer_plans = lookup_join(
        profile, catalog.select("plan_key", *plan_columns), ["plan_key"], "left"
    )
    total_columns = (*billing_totals.columns[1:], *usage_totals.columns[1:])
    return (
        lookup_join(
            customer_plans,
            usage_totals,
            ["product_identifier"],
            "left",
            profile=profile,
        )
        .join(billing_totals, "customer_id", "left")
        .selectExpr(
            *profile.drop("customer_name").columns,
            *plan_columns,
            *(f"coalesce({column}, 0) AS {column}" for column in total_columns),
        )
    )


def _project_to_schema(
    source: DataFrame,
    schema: str,
    column_mapping: Mapping[str, str | None],
    zero_filled: tuple[str, ...] = (),
) -> DataFrame:
    projection = []
    for field in as_struct(schema):
        column = column_mapping[field.name]
        expr = f"CAST({quoted(column) if column else 'NULL'} AS {field.dataType.simpleString()})"
        if field.name in zero_filled:
            expr = f"coalesce({expr}, 0)"
        projection.append(f"{expr} AS {field.name}")
    return source.selectExpr(*projection)
