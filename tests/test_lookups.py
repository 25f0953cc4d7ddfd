"""Tests that lookups return the same rows through the Python, SQL and batch APIs."""

from dataclasses import replace
from datetime import timedelta

import pytest

from billwright.config.mappings import load_industry
from billwright.operators import lookups
from billwright.plans import domains, invoicing, serving, usage_store
from tests import building
from tests.building import (
    NOW,
    make_dispute,
    make_event,
    make_df,
    write_inputs,
    physical_plan,
    subscriber,
    values,
)

_NOW = "TIMESTAMP '2025-06-30T18:00:00Z'"
_MONTH = "format_string('2025-%02d', {})".format

# Maps each SQL lookup to (arguments, column expressions over the row index n from 0 to 149,
# the column that holds n, expected values of n in result order).
LOOKUP_ORDER_CASES = {
    "lookup_plans": ("", {}, "plan_key", range(150)),
    "lookup_customer": ("'7'", {}, "customer_id", [7]),
    "lookup_account": ("'149'", {}, "customer_id", [149]),
    "lookup_recent_usage": (
        "'1'",
        {"event_ts": "n DIV 2", "event_type": "IF(n % 2 = 0, 'texts_local', NULL)"},
        "bytes_transferred",
        [n ^ 1 for n in range(149, 49, -1)],
    ),
    "lookup_invoices": (
        "'0'",
        {"customer_id": "n DIV 3", "event_month": _MONTH("9 + n % 3")},
        "total_charges",
        [2, 1, 0],
    ),
    "lookup_attribution": (
        "'1', ''",
        {"customer_id": "n DIV 3", "event_month": _MONTH("9 + n % 3")},
        "billed_total_usd",
        [5, 4, 3],
    ),
    "lookup_anomalies": (
        "''",
        {"total_charges": "n DIV 2", "customer_id": "n"},
        "anomaly_id",
        [n ^ 1 for n in range(149, 99, -1)],
    ),
    "lookup_monitoring_status": (
        "3",
        {
            "event_month": "n DIV 2",
            "last_detection_ts": f"{_NOW} - make_dt_interval(0, n)",
        },
        "anomaly_type",
        [2, 3, 0, 1],
    ),
    "lookup_operational_kpis": (
        "7",
        {"kpi_date": "DATE '2025-06-30' - n"},
        "shown",
        range(8),
    ),
    "lookup_job_reliability": (
        "false",
        {"is_billing_job": "n > 146", "success_rate_pct": "map(148, 9, 149, 1)[n]"},
        "job_id",
        [149, 148, 147, *range(147)],
    ),
    "lookup_finance_summary": (
        "2",
        {
            "event_month": _MONTH("greatest(6 - n DIV 2, 1)"),
            "account_type": "1",
            "erp_segment": "1",
        },
        "total_billed_usd",
        [1, 0, 3, 2, 5, 4],
    ),
    "lookup_open_disputes": (
        "'1'",
        {"status": "IF(n > 140, 'CLOSED', 'ESCALATED')"},
        "created_at",
        range(140, 90, -1),
    ),
    "lookup_dispute_history": (
        "'1'",
        {"created_at": "n DIV 2", "status": "'CLOSED'"},
        "dispute_id",
        [n ^ 1 for n in range(149, -1, -1)],
    ),
    "lookup_write_audit": (
        "1",
        {
            "executed_at": f"{_NOW} - make_dt_interval(0, INT(n / 60))",
            "operation_id": "n DIV 2",
        },
        "audit_id",
        [*range(59, -1, -1), *range(119, 79, -1)],
    ),
}


def requests(spark, *ids):
    return make_df(spark, "input_id STRING", [(input_id,) for input_id in ids])


@pytest.mark.parametrize(
    ("input_id", "count"),
    [("1", 50), ("002", 1), ("", 50), ("1.0", 0), ("1' OR true", 0), (None, 0)],
)
def test_python_sql_and_batch_lookups_return_same_rows(spark, input_id, count):
    rows = [
        make_dispute(f"DSP-{n // 2:02d}", age=timedelta(hours=n // 4 + 1))
        for n in range(60)
    ]
    rows += [
        make_dispute(status=s, age=timedelta(0), customer_id=2)
        for s in ("pending?", "CLOSED")
    ]
    disputes_df = make_df(spark, "disputes", rows)
    lookup = lookups.OPEN_DISPUTES
    lookup.register(disputes_df)

    python_rows = lookup(disputes_df, input_id).collect()
    sql_rows = spark.sql(
        "SELECT * FROM lookup_open_disputes(?)", args=[input_id]
    ).collect()
    batch_df = lookup.answer_all(
        disputes_df, requests(spark, input_id, input_id)
    ).orderBy("row_rank")
    assert len(python_rows) == count
    assert python_rows == sql_rows == batch_df.select(*lookup.columns).collect()


def test_customer_lookup_pushes_down_id_filter_and_prunes_pii_columns(spark, inputs):
    write_inputs(inputs, subscribers=[subscriber(7)])
    customers_df = inputs.read("subscribers")
    lookups.CUSTOMER.register(customers_df)
    sql_df = spark.sql("SELECT * FROM lookup_customer('7')")
    for result_df in (lookups.CUSTOMER(customers_df, "7"), sql_df):
        assert "EqualTo(customer_id,7)" in physical_plan(result_df)
        assert "email" not in physical_plan(result_df)
    assert "email" not in spark.table("lookup_customer_source").columns
    assert values(lookups.CUSTOMER_CONTACT(customers_df, "7"), "email") == [
        "customer7@post.example"
    ]


def test_fx_history_defaults_to_90_day_lookback(spark):
    quotes = [
        (NOW.date() - timedelta(days_ago), "USD", "EUR", days_ago)
        for days_ago in (-1, 0, 5, 90, 91)
    ]
    rates_df = make_df(spark, "fx_rates", [*quotes, (NOW.date(), "USD", "GBP", 9)])
    lookups.FX_HISTORY.register(rates_df, NOW)
    default_history_df = spark.sql("SELECT exchange_rate FROM lookup_fx_history('EUR')")
    assert values(default_history_df) == [0, 5, 90]
    assert values(
        lookups.FX_HISTORY(rates_df, "EUR", 5, as_of=NOW), "exchange_rate"
    ) == [0, 5]
    with pytest.raises(TypeError):
        lookups.FX_HISTORY(rates_df)


def test_zero_hours_returns_full_monitoring_summary(spark):
    schema = "event_month STRING, anomaly_type STRING, last_detection_ts TIMESTAMP"
    rows = [
        ("2025-01", f"{hours} hours old", NOW - timedelta(hours=hours))
        for hours in (24, 25)
    ]
    lookups.MONITORING_STATUS.register(make_df(spark, schema, rows), NOW)
    query = "SELECT * FROM lookup_monitoring_status(?)"
    assert [spark.sql(query, args=[hours]).count() for hours in (0, 23, 24)] == [
        2,
        0,
        1,
    ]


@pytest.mark.parametrize("name", LOOKUP_ORDER_CASES)
def test_sql_lookup_applies_sort_order_and_limit(spark, name):
    arguments, column_exprs, index_column, expected = LOOKUP_ORDER_CASES[name]
    (lookup,) = (lookup for lookup in lookups.STANDARD_LOOKUPS if lookup.name == name)
    column_exprs = (
        dict.fromkeys(lookup.columns or (), "1") | column_exprs | {index_column: "n"}
    )
    unordered_df = spark.range(150).selectExpr("INT(id * 7 % 150) AS n")
    lookup.register(
        unordered_df.selectExpr(*(f"{sql} AS {c}" for c, sql in column_exprs.items())),
        NOW,
    )
    result_rows = spark.sql(f"SELECT * FROM {name}({arguments})").collect()
    assert [row[index_column] for row in result_rows] == list(expected)


@pytest.fixture
def served(inputs, warehouse):
    """Run invoicing and register lookups.

    One customer has 120 events; the other has a negative ID.
    """
    customers = [subscriber(), subscriber(-2, device_id=None)]
    write_inputs(inputs, billing_plans=[building.plan()], subscribers=customers)
    write_inputs(inputs, usage_events=[make_event()] * 120)
    invoicing.run_invoicing(inputs, warehouse)
    serving.register_sql(warehouse, NOW)


def test_lookups_and_views_reflect_subsequent_writes(spark, inputs, warehouse, served):
    def get_totals():
        sources = ("lookup_invoices('1')", "invoice_analytics")
        return [
            values(spark.sql(f"SELECT total_charges FROM {source}"))
            for source in sources
        ]

    assert get_totals() == [["22.00"]] * 2
    for job, total in [(invoicing.rebill, "22.25"), (invoicing.run_invoicing, "22.50")]:
        write_inputs(inputs, usage_events=[make_event("texts_roaming")])
        job(inputs, warehouse)
        assert get_totals() == [[total]] * 2


def test_lookup_checks_detect_exposed_pii_and_missing_functions(
    spark, warehouse, served
):
    sources = {"customers": warehouse.read("customers")}
    domains.publish_view(spark, "customer_profile", load_industry("telecom"), sources)
    replace(lookups.CUSTOMER_CONTACT, name="lookup_customer").register(
        sources["customers"]
    )
    spark.sql("DROP TEMPORARY FUNCTION lookup_plans")
    assert values(
        serving.check_lookups(spark), "* EXCEPT (error)", "error IS NOT NULL"
    ) == [
        ("customer", 2, 1, 1, 1, "customer_name,email,phone_number", False, False),
        ("invoices", 2, 1, 1, 1, "", True, False),
        ("plans", 0, 0, 0, 0, "", False, True),
        ("usage", 1, 1, 100, 100, "", True, False),
    ]


@pytest.mark.parametrize(
    ("ending", "rows", "passed"),
    [
        ("", 120, False),
        ("AND false", 0, True),
        ("ORDER BY event_ts LIMIT 110", None, False),
    ],
)
def test_lookup_checks_validate_returned_row_count(
    spark, warehouse, served, ending, rows, passed
):
    sources = {"customers": warehouse.read("customers")}
    domains.publish_view(spark, "customer_profile", load_industry("telecom"), sources)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION lookup_recent_usage(input_id STRING) RETURNS TABLE
        RETURN SELECT * FROM lookup_recent_usage_source WHERE device_id = input_id {ending}
    """)
    check_result = serving.check_lookups(spark).filter("lookup_name = 'usage'").first()
    assert check_result.passed == passed and rows in (check_result.row_count, None)


def test_single_device_lookup_prunes_usage_files(spark, inputs, warehouse, monkeypatch):
    write_inputs(
        inputs,
        billing_plans=[building.plan()],
        subscribers=map(subscriber, range(1, 801)),
    )
    write_inputs(
        inputs, usage_events=[make_event(device_id=101 + n % 800) for n in range(8000)]
    )
    with monkeypatch.context() as patched:
        patched.setattr(usage_store.buckets, "bucket_count", lambda *_: 32)
        invoicing.run_invoicing(inputs, warehouse)
    serving.register_sql(warehouse, NOW)
    write_inputs(inputs, usage_events=[make_event(device_id=107)])
    invoicing.rebill(inputs, warehouse)

    result_df = spark.sql("SELECT * FROM lookup_recent_usage('107')")
    assert len(result_df.collect()) == 11
    assert len(warehouse.read("billable_usage").inputFiles()) == 33
    assert building.get_scan_metrics(result_df, "numFiles") == [2]
    assert sum(building.get_scan_metrics(result_df, "numOutputRows")) < 500
    lateral_plan = physical_plan(
        spark.sql("FROM range(900), LATERAL lookup_recent_usage(STRING(id))")
    )
    assert (
        "100, Partial" in lateral_plan
        and "NestedLoop" not in lateral_plan
        and "Cartesian" not in lateral_plan
    )


def test_bloom_filter_skips_row_groups_for_missing_device(spark, warehouse):
    devices_df = spark.range(0, 40_000, 2).withColumnRenamed("id", "device_id")
    event_df = make_df(spark, "usage_events", [make_event()]).selectExpr(
        "struct(* EXCEPT (device_id))"
    )
    usage_df = devices_df.select("*", event_df.scalar().alias("rest")).select(
        "device_id", "rest.*"
    )
    result_df = usage_store.store_events(warehouse, usage_df).filter(
        "device_id = 20001"
    )
    assert result_df.collect() == [] and building.get_scan_metrics(
        result_df, "numOutputRows"
    ) == [0]
