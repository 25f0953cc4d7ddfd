"""Validate price plans and join customers to their plan's pricing."""

from pyspark.sql import DataFrame

from billwright.functions.columns import aliased_columns
from billwright.operators.joins import lookup_join
from billwright.operators.relational import dedupe_keys

PII_COLUMNS = ("customer_name", "phone_number", "email")
ALLOWANCE_MB = "try_cast(data_limit_gb AS BIGINT) * 1024"

_IS_VALID_DATA_LIMIT = r"data_limit_gb RLIKE r'\A(UNLIMITED|[0-9]{1,9})\z'"


def filter_valid_plans(plans: DataFrame) -> DataFrame:
    """Keep plans with a valid data limit and add ``allowance_mb`` (null if unlimited).

    Plans with a malformed limit are dropped so that a typo is never treated as unlimited data.
    """
    return plans.filter(_IS_VALID_DATA_LIMIT).select(
        "*", *aliased_columns(allowance_mb=ALLOWANCE_MB)
    )


def split_tariff_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the lines of a tariff file into valid plans and rejected ``(line, reason)`` rows."""
    invalid_limit_message = "data_limit_gb is neither UNLIMITED nor 1 to 9 digits"
    reason_expr = f"coalesce(line_error, IF({_IS_VALID_DATA_LIMIT}, NULL, '{invalid_limit_message}'))"
    parsed_plans = lines.filter("line_error IS NULL").drop("line", "line_error")
    rejected_lines = lines.select("line", *aliased_columns(reason=reason_expr)).filter(
        "reason IS NOT NULL"
    )
    return filter_valid_plans(parsed_plans), rejected_lines


def build_customer_master(subscribers: DataFrame) -> DataFrame:
    """Deduplicate subscribers by device and then by phone number, keeping the lowest customer id.

    A row dropped as a duplicate device cannot displace another row with the same phone number.
    """
    return dedupe_keys(subscribers, ["device_id", "phone_number"], "customer_id")


def join_customer_pricing(
    customers: DataFrame, plans: DataFrame, *, keep_unpriced: bool = False
) -> DataFrame:
    """Join customers to their plan's pricing, renaming the join key ``plan`` to ``plan_key``.

    Customers with no match in ``plans`` are dropped, or get null pricing if ``keep_unpriced`` is set.
    """
    keyed_customers = customers.withColumnRenamed("plan", "plan_key")
    return lookup_join(
        keyed_customers, plans, ["plan_key"], "left" if keep_unpriced else "inner"
    )
