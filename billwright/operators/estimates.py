"""Estimate month-to-date charges from batch or streaming usage.

Estimates are deliberately less precise than invoices: nothing is rounded, text messages are not
priced, and usage before the contract start is included.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from billwright.functions.columns import aliased_columns
from billwright.functions.dates import utc_date, utc_midnight, utc_month
from billwright.operators.joins import estimate_partition_count, lookup_join
from billwright.operators.metering import BYTES_PER_MB, UNIT_METRICS
from billwright.operators.tariff import ALLOWANCE_MB

PLAN_TERMS = (
    "plan_name",
    "monthly_fee",
    "data_limit_gb",
    "overage_per_mb",
    "roam_data_per_mb",
    "roam_call_per_min",
    "intl_call_per_min",
)
RUNNING_CHARGE_COLUMNS = (
    "customer_id",
    "event_month",
    "device_id",
    "plan_name",
    "data_local_mb",
    "data_roaming_mb",
    *UNIT_METRICS,
    "last_event_ts",
    "record_count",
    "estimated_overage_charge",
    "estimated_roaming_charge",
    "estimated_intl_charge",
    "estimated_total_charge",
)
MONTH_CLOSE_DELAY = timedelta(hours=48)


def enrich_usage(events: DataFrame, terms: DataFrame) -> DataFrame:
    """Enrich events with the customer and plan terms, dropping events from unknown devices.

    ``terms`` contains every customer, with null terms where the plan is unknown.
    """
    device_terms = terms.select("device_id", "customer_id", *PLAN_TERMS)
    return lookup_join(
        events, device_terms, ["device_id"], tasks=estimate_partition_count(events)
    ).selectExpr(
        "device_id",
        "customer_id",
        f"{utc_month('event_ts')} AS event_month",
        "event_type",
        "minutes",
        "bytes_transferred",
        "event_ts",
        "current_timestamp() AS ingestion_ts",
        *PLAN_TERMS,
    )


def month_close_expr(timestamp: str, delay: timedelta = MONTH_CLOSE_DELAY) -> str:
    """Return a SQL expression for when a timestamp's month closes: month end plus ``delay``."""
    month_end = utc_midnight(f"date_add(last_day({utc_date(timestamp)}), 1)")
    return f"timestamp_micros(unix_micros({month_end}) + {delay // timedelta(microseconds=1)})"


def drop_late_events(
    events: DataFrame, delay: timedelta = MONTH_CLOSE_DELAY
) -> DataFrame:
    """Keep only events received at or before the close of their month.

    The filter uses only each row's event time and arrival time, so the result is independent of
    batch boundaries and other rows.
    """
    return events.filter(f"received_at <= {month_close_expr('event_ts', delay)}")


def estimate_charges(readings: DataFrame, terms: DataFrame) -> DataFrame:
    """Estimate charges for each device's monthly readings using its customer's plan terms."""
    device_terms = terms.select("device_id", "customer_id", *PLAN_TERMS)
    return with_estimated_charges(readings.join(device_terms, "device_id"))


def with_estimated_charges(readings: DataFrame) -> DataFrame:
    """Add usage in MB and estimated charges to monthly readings that include ``PLAN_TERMS``."""
    overage_expr = f"(data_local_mb - {ALLOWANCE_MB}) * overage_per_mb"
    estimate_columns = aliased_columns(
        record_count="event_count",
        data_local_mb=f"CAST(local_bytes AS DOUBLE) / {BYTES_PER_MB}",
        data_roaming_mb=f"CAST(roaming_bytes AS DOUBLE) / {BYTES_PER_MB}",
        estimated_overage_charge=f"greatest({overage_expr}, 0D)",
        estimated_roaming_charge=(
            "data_roaming_mb * roam_data_per_mb + call_mins_roaming * DOUBLE(roam_call_per_min)"
        ),
        estimated_intl_charge="call_mins_international * DOUBLE(intl_call_per_min)",
        estimated_total_charge="""
            monthly_fee + estimated_overage_charge + estimated_roaming_charge
            + estimated_intl_charge
        """,
    )
    return readings.select("*", *estimate_columns)
