"""Test data builders and helpers. Builders supply defaults for columns that a test does not set."""

import hmac
import json
import re
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from billwright.operators.rating import CHARGES
from billwright.sources.inputs import Inputs
from billwright.sources.schemas import INPUT_SCHEMAS, as_struct

NOW = datetime(2025, 6, 30, 18, tzinfo=UTC)
MB = 2**20
# Dummy signing key, for tests only.
KEY = b"made-up-key-for-tests"

INVOICE_SCHEMA = (
    "customer_id BIGINT, event_month STRING, plan_name STRING, "
    + ", ".join(
        f"{column} DECIMAL(18, 2)"
        for column in ("monthly_charges", *CHARGES, "total_charges")
    )
)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples. ``schema`` is an input table name or DDL string."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_inputs(inputs: Inputs, **tables) -> None:
    """Append one Parquet file to each named input table."""
    for name, rows in tables.items():
        table_dir = Path(inputs.path(name))
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / f"_{uuid4().hex}.parquet"
        pq.write_table(_to_arrow_table(name, rows), staging_path)
        staging_path.rename(table_dir / staging_path.name[1:])


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Nulls sort first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(
        *(map(_normalize_value, column.to_pylist()) for column in table.columns),
        strict=True,
    )
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that are shuffled or broadcast."""
    explain_string = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain_string(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"^\(\d+\) \w*Exchange\nInput .*", plan, re.MULTILINE)
    return set(re.findall(r"(\w+)#\d", " ".join(exchange_inputs)))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_metrics(df: DataFrame, metric_name: str, table: str = "") -> list[int]:
    """Return a metric's value for each file scan of a table. ``df`` must already be collected."""

    def find_scans(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return [node] * (table in node.relation().location().rootPaths().toString())
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return find_scans(
                node.plan() if "Stage" in node_type else node.executedPlan()
            )
        children = node.children()
        return [
            scan
            for i in range(children.size())
            for scan in find_scans(children.apply(i))
        ]

    scans = find_scans(df._jdf.queryExecution().executedPlan())
    return [scan.metrics().apply(metric_name).value() for scan in scans]


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def plan(plan_key=1, **changes) -> dict:
    return {
        "plan_key": plan_key,
        "plan_id": f"P-{plan_key}",
        "plan_name": f"Plan {plan_key}",
        "contract_months": 12,
        "monthly_fee": "22.00",
        "calls_texts": "UNLIMITED",
        "speed_mbps": "50",
        "data_limit_gb": "1",
        "overage_per_mb": "0.02",
        "roam_data_per_mb": "0.05",
        "roam_call_per_min": "0.90",
        "roam_text": "0.25",
        "intl_call_per_min": "0.75",
        "intl_text": "0.30",
    } | changes


def subscriber(customer_id=1, **changes) -> dict:
    """Build a subscriber row. ``device_id`` defaults to ``100 + customer_id``."""
    return {
        "customer_id": customer_id,
        "customer_name": f"Customer {customer_id}",
        "device_id": 100 + customer_id,
        "phone_number": 5550000 + customer_id,
        "email": f"customer{customer_id}@post.example",
        "plan": 1,
        "contract_start_dt": date(2024, 1, 1),
    } | changes


def make_event(event_type="texts_local", when="2025-01-15", **changes) -> dict:
    return {
        "device_id": 101,
        "event_type": event_type,
        "minutes": "0.00",
        "bytes_transferred": 0,
        "event_ts": at(when),
        "received_at": at(when),
    } | changes


def make_invoice(customer_id=1, event_month="2025-01", fee=20, **changes) -> dict:
    """Build an invoice row whose total is the monthly fee plus all charges."""
    row = {"plan_name": "Plan 1", **dict.fromkeys(CHARGES, 0), **changes}
    total = sum(
        Decimal(str(amount)) for amount in (fee, *(row[charge] for charge in CHARGES))
    )
    key = {"customer_id": customer_id, "event_month": event_month}
    return key | row | {"monthly_charges": fee, "total_charges": total}


def order(erp_order_id="SO-1", amount=100, **changes) -> dict:
    return {
        "customer_id": 1,
        "order_month": "2025-01",
        "erp_order_id": erp_order_id,
        "recognized_revenue_usd": amount,
        "collection_status": "COLLECTED",
        "ingested_at": at("2025-02-01"),
    } | changes


def make_dispute(
    dispute_id="DSP-1", status="OPEN", age=timedelta(days=1), **changes
) -> dict:
    return {
        "dispute_id": dispute_id,
        "customer_id": 1,
        "dispute_type": "OVERCHARGE",
        "status": status,
        "description": "too high",
        "created_by": "staff",
        "created_at": NOW - age,
        "updated_at": NOW - age,
    } | changes


def envelope(key: bytes = KEY, **changes) -> dict:
    """Build a signed identity envelope for a test user."""
    claims = {
        "user_email": "kim@staff.example",
        "user_groups": ["care_desk"],
        "persona": "customer_care",
        "session_id": "se-1",
        "request_id": "rq-1",
        "issued_at": "2025-06-30T17:00:00+00:00",
        "expires_at": "2025-07-31T00:00:00+00:00",
    } | changes
    payload = json.dumps(claims, sort_keys=True).encode()
    return claims | {"signature": hmac.new(key, payload, "sha256").hexdigest()}


def make_call(call_id, tool_name="customer", seconds=0, **changes) -> dict:
    """Build a tool call with a valid identity, logged ``seconds`` after ``NOW``."""
    return {
        "call_id": call_id,
        "logged_at": NOW + timedelta(seconds=seconds),
        "tool_name": tool_name,
        "request_context": json.dumps(envelope()),
    } | changes


def make_confirmed_write_calls(command_number, action, **fields) -> list[dict]:
    """Build the stage and confirm calls for the command with ID ``10 * command_number``."""
    token = f"token-{command_number}"
    stage_call_id = 10 * command_number
    return [
        make_call(
            stage_call_id, "stage", stage_call_id, token=token, action=action, **fields
        ),
        make_call(stage_call_id + 1, "confirm", stage_call_id + 1, token=token),
    ]


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(
        as_struct(INPUT_SCHEMAS.get(schema, schema)).toNullable()
    )
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }

    def to_record(row) -> dict:
        pairs = (
            row.items()
            if isinstance(row, dict)
            else zip(arrow_schema.names, row, strict=True)
        )
        return {
            arrow_schema.field(name).name: (
                Decimal(str(value)) if name in decimal_columns else value
            )
            for name, value in pairs
            if value is not None
        }

    return pa.Table.from_pylist([to_record(row) for row in rows], arrow_schema)


def _normalize_value(value):
    """Convert datetimes to UTC, and decimals to strings so that comparisons include scale."""
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return f"{value:f}" if isinstance(value, Decimal) else value
