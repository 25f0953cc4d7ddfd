"""Standard billing report queries."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import reports
from billwright.queries.settings import RUN_TIME, get_derived_tables
from billwright.sources.scratch import materialize


def average_bill_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average monthly bill per plan and overall."""
    return reports.average_bill(get_derived_tables(spark, data_dir).invoices)


def plans_by_roaming_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank plans by average roaming data charge."""
    ranked = reports.rank_plans_by_charge(
        get_derived_tables(spark, data_dir).invoices, "roaming_data_charges"
    )
    return ranked.withColumnRenamed("avg_charge", "avg_roaming_data")


def customers_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers on each valid plan."""
    tables = get_derived_tables(spark, data_dir)
    return reports.count_customers_per_plan(tables.customers, tables.plans)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by amount billed in the last three months."""
    return reports.top_customers(
        get_derived_tables(spark, data_dir).recent_invoices(3), RUN_TIME, months=3
    )


def monthly_charge_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly total and month-over-month change for each charge type."""
    return reports.monthly_trend(get_derived_tables(spark, data_dir).invoices)


def bills_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers billed more than 100 dollars in a single month."""
    return reports.bills_above(get_derived_tables(spark, data_dir).invoices)


def compare_contract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average bill per contract length."""
    return reports.compare_terms(get_derived_tables(spark, data_dir).invoices)


def customer_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's plan, account, latest bill, unreviewed anomalies and open disputes."""
    tables = get_derived_tables(spark, data_dir, rate_once=True)
    commands = materialize(tables.commands.drop("identity"))
    return reports.customer_briefing(
        tables.terms,
        tables.accounts,
        tables.invoices,
        tables.anomalies_after(commands),
        tables.disputes_after(commands),
    )


def billing_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed revenue, revenue at risk and cost share per month."""
    tables = get_derived_tables(spark, data_dir, rate_once=True)
    commands = materialize(tables.commands.drop("identity"))
    return reports.summarize_billing_health(
        tables.attribution,
        tables.anomalies_after(commands),
        tables.disputes_after(commands),
        tables.procurement,
    )
