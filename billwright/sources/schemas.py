"""Declared raw input schemas and helpers for conforming DataFrames to a schema."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billwright.functions.columns import quoted

INPUT_SCHEMAS = {
    "billing_plans": """
        plan_key BIGINT, plan_id STRING, plan_name STRING, contract_months INT,
        monthly_fee DECIMAL(18, 2), calls_texts STRING, speed_mbps STRING, data_limit_gb STRING,
        overage_per_mb DECIMAL(10, 4), roam_data_per_mb DECIMAL(10, 4),
        roam_call_per_min DECIMAL(10, 4), roam_text DECIMAL(10, 4),
        intl_call_per_min DECIMAL(10, 4), intl_text DECIMAL(10, 4)
    """,
    "subscribers": """
        customer_id BIGINT, customer_name STRING, device_id BIGINT, phone_number BIGINT,
        email STRING, plan BIGINT, contract_start_dt DATE
    """,
    "usage_events": """
        device_id BIGINT, event_type STRING, minutes DECIMAL(7, 2), bytes_transferred BIGINT,
        event_ts TIMESTAMP, received_at TIMESTAMP
    """,
    "erp_accounts": """
        customer_id BIGINT, erp_account_id STRING, account_type STRING, credit_rating STRING,
        payment_terms_days INT, account_status STRING, ar_balance_usd DECIMAL(18, 2),
        overdue_balance_usd DECIMAL(18, 2), lifetime_value_usd DECIMAL(18, 2), erp_region STRING,
        erp_segment STRING, erp_source_system STRING, ingested_at TIMESTAMP
    """,
    "erp_orders": """
        customer_id BIGINT, order_month STRING, erp_order_id STRING,
        recognized_revenue_usd DECIMAL(18, 2), order_type STRING, revenue_category STRING,
        collection_status STRING, ingested_at TIMESTAMP
    """,
    "procurement_costs": """
        cost_month STRING, cost_category STRING, po_number STRING, vendor_name STRING,
        cost_usd DECIMAL(18, 2), cost_type STRING, approval_status STRING, ingested_at TIMESTAMP
    """,
    "fx_rates": """
        rate_date DATE, from_currency STRING, to_currency STRING, exchange_rate DOUBLE
    """,
    "compute_usage": """
        record_id STRING, tenant_id STRING, usage_start_time TIMESTAMP, usage_end_time TIMESTAMP,
        sku_name STRING, usage_quantity DECIMAL(18, 6), usage_unit STRING,
        billing_origin_product STRING, usage_type STRING,
        usage_metadata STRUCT<
            job_id: STRING, cluster_id: STRING, endpoint_name: STRING, warehouse_id: STRING
        >
    """,
    "list_prices": """
        sku_name STRING, valid_from DATE, list_price DECIMAL(9, 4)
    """,
    "job_runs": """
        run_id STRING, tenant_id STRING, job_id STRING, job_name STRING, creator_user_name STRING,
        run_name STRING, run_type STRING, trigger_type STRING, period_start_time TIMESTAMP,
        period_end_time TIMESTAMP, result_state STRING, run_duration_seconds BIGINT
    """,
    "query_history": """
        statement_id STRING, tenant_id STRING, compute STRUCT<warehouse_id: STRING>,
        execution_status STRING, statement_type STRING, client_application STRING,
        start_time TIMESTAMP, end_time TIMESTAMP, total_duration_ms BIGINT,
        execution_duration_ms BIGINT, waiting_at_capacity_duration_ms BIGINT, read_rows BIGINT,
        produced_rows BIGINT
    """,
    "disputes": """
        dispute_id STRING, customer_id BIGINT, anomaly_id STRING, event_month STRING,
        dispute_type STRING, status STRING, description STRING, resolution_notes STRING,
        disputed_amount_usd DECIMAL(18, 2), resolved_amount_usd DECIMAL(18, 2), created_by STRING,
        created_at TIMESTAMP, updated_at TIMESTAMP, resolved_at TIMESTAMP, assigned_to STRING
    """,
    "assistant_calls": """
        call_id BIGINT, logged_at TIMESTAMP, tool_name STRING, persona STRING,
        request_context STRING, catalog_name STRING, schema_name STRING, table_name STRING,
        input_id STRING, token STRING, action STRING, target_id STRING, customer_id STRING,
        reason STRING
    """,
    "asset_tags": """
        catalog_name STRING, schema_name STRING, table_name STRING, tag_name STRING,
        tag_value STRING
    """,
}

_parse_ddl_cached = cache(StructType.fromDDL)


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return _parse_ddl_cached(schema) if isinstance(schema, str) else schema


def leaf_columns(schema: StructType | str) -> Iterator[str]:
    """Yield a schema's lowercase column names, flattening nested structs into dotted paths."""
    for field in as_struct(schema):
        if isinstance(field.dataType, StructType):
            yield from (
                f"{field.name.lower()}.{nested_name}"
                for nested_name in leaf_columns(field.dataType)
            )
        else:
            yield field.name.lower()


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly.

    Missing columns are filled with nulls. A null in a ``NOT NULL`` column fails the job.
    """
    existing_columns = set(df.columns)
    select_exprs = []
    for field in as_struct(schema):
        name = quoted(field.name)
        source_expr = name if field.name in existing_columns else "NULL"
        value_expr = f"CAST({source_expr} AS {field.dataType.simpleString()})"
        if not field.nullable:
            value_expr = f"coalesce({value_expr}, raise_error('the required column {name} is null'))"
        select_exprs.append(f"{value_expr} AS {name}")
    return df.selectExpr(*select_exprs)


def add_missing_columns(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Add any missing columns from ``schema`` as nulls, keeping all existing columns."""
    missing_fields = [
        field for field in as_struct(schema) if field.name not in df.columns
    ]
    return conform_to_schema(df, StructType([*df.schema, *missing_fields]).toNullable())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a settings table, whose size is known to the optimizer."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
