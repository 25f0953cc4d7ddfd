"""Tests that each catalog query matches its DuckDB reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from billwright.operators import joins
from billwright.queries.catalog import get_all_queries
from billwright.queries.duckdb_sql import load_duckdb_sql
from tests.building import physical_plan, settings
from tests.comparing import assert_same_result, run_in_duckdb

QUERIES = get_all_queries()
# The reference SQL cannot reproduce processing timestamps or learned centroids.
SEPARATELY_TESTED_QUERIES = {"stream_enriched_usage"}
# Queries that switch join strategy when their lookup tables are too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "canonical_billing_events",
    "invoice_analytics",
    "best_plan",
    "failing_billing_jobs",
    "daily_cost_spikes",
    "audit_asset_access",
    "lookup_recent_usage",
    "lookup_open_disputes",
    "confirmed_commands",
    "reconcile_usage",
]


def compare(spark, data_dir, name):
    expected = run_in_duckdb(load_duckdb_sql(name), data_dir)
    assert expected.num_rows > 0
    result_df = QUERIES[name](spark, data_dir)
    assert_same_result(result_df, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons four at a time, since one small query leaves cores idle."""
    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, spark.newSession(), data_dir, name)
            for name in query_names
        }


def test_enriched_usage_matches_duckdb_except_processing_time(spark, data_dir):
    enriched_df = QUERIES["stream_enriched_usage"](spark, data_dir)
    result_df = enriched_df.filter("ingestion_ts IS NOT NULL").drop("ingestion_ts")
    assert_same_result(
        result_df, run_in_duckdb(load_duckdb_sql("enriched_events"), data_dir)
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_duckdb_without_broadcast_joins(
    spark, data_dir, no_broadcast, name
):
    compare(spark, data_dir, name)


@pytest.mark.parametrize("name", ["lookup_recent_usage", "customer_briefing"])
def test_usage_is_scanned_once_when_customers_exceed_broadcast_threshold(
    spark, data_dir, monkeypatch, name
):
    def count_usage_scans(df):
        return len(re.findall(r"FileScan.*usage_events", physical_plan(df)))

    def spy_on(target, attr_name, get_df):
        def wrapper(first_arg, *args, **kwargs):
            scan_counts.append(count_usage_scans(get_df(first_arg)))
            return original(first_arg, *args, **kwargs)

        original = getattr(target, attr_name)
        monkeypatch.setattr(target, attr_name, wrapper)

    scan_counts = []
    spy_on(joins, "hot_keys", lambda df: df)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, spark_conf):
        scan_counts.append(count_usage_scans(QUERIES[name](spark, data_dir)))
    assert sum(scan_counts) == 1
