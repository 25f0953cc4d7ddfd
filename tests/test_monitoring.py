"""Tests for anomaly rule thresholds and the jobs that persist anomalies and alerts."""

from datetime import timedelta

import pytest

from billwright.operators import alerts, anomalies
from billwright.operators.anomalies import Thresholds
from billwright.operators.relational import update_where
from billwright.plans import monitoring
from billwright.sources.schemas import add_missing_columns
from tests.building import (
    INVOICE_SCHEMA,
    NOW,
    make_df,
    make_invoice,
    physical_plan,
    values,
)


def make_invoice_history(customer_id, charge_name, amounts):
    return [
        make_invoice(customer_id, f"2024-{month:02d}", **{charge_name: amount})
        for month, amount in enumerate(amounts, start=1)
    ]


def detect(spark, invoices, **thresholds):
    invoices_df = make_df(spark, INVOICE_SCHEMA, invoices)
    return anomalies.detect_anomalies(invoices_df, NOW, Thresholds(**thresholds))


def make_roaming_spikes(spark, totals):
    """Build one roaming anomaly per customer, on an invoice with the given total."""
    histories = [
        make_invoice_history(customer_id, "roaming_data_charges", [0, 0, 0, total - 20])
        for customer_id, total in totals.items()
    ]
    return detect(spark, sum(histories, []))


def test_total_charge_spike_requires_z_score_above_two(spark):
    invoices = [
        *make_invoice_history(1, "fee", [20, 20, 20, 20, 20, 50]),
        *make_invoice_history(2, "fee", [20, 20, 20, 20, 50]),
        *make_invoice_history(3, "fee", [20.1] * 7),
        *make_invoice_history(4, "fee", [50, 50, 50, 50, 50, 20]),
        # The mean is 20.10 and the stddev is 0.10, so the last invoice is exactly at the threshold.
        *make_invoice_history(5, "fee", [20.0, 20.0, 20.1, 20.1, 20.1, 20.1, 20.3]),
        *make_invoice_history(6, "fee", [500]),
    ]
    columns = ("anomaly_id", "baseline_mean", "round(score, 2)", "anomaly_detail")
    expected_detail = "Charged $50.00 against a mean of $25.00 (z-score 2.0)"
    assert values(detect(spark, invoices), *columns) == [
        ("1-2024-06-total_charge_spike", 25.0, 2.04, expected_detail)
    ]
    assert values(detect(spark, invoices, total_z_score=1.75), "customer_id") == [
        1,
        2,
        5,
    ]


@pytest.mark.parametrize(
    ("charge", "anomaly_type", "threshold"),
    [
        ("roaming_text_charges", "roaming_spike", "roaming_multiple"),
        ("international_call_charges", "international_spike", "international_multiple"),
        ("data_charges_outside_allowance", "data_overage_spike", "overage_multiple"),
    ],
)
def test_charge_spike_requires_more_than_three_times_mean(
    spark, charge, anomaly_type, threshold
):
    invoices = make_invoice_history(1, charge, [0, 0, 0, 0.1]) + make_invoice_history(
        2, charge, [0, 0, 0.1]
    )
    assert values(detect(spark, invoices), "customer_id", "anomaly_type", "score") == [
        (1, anomaly_type, 4.0)
    ]
    assert values(detect(spark, invoices, **{threshold: 2.9}), "customer_id") == [1, 2]


def test_all_rules_share_one_window_and_one_shuffle(spark):
    plan = physical_plan(detect(spark, make_invoice_history(1, "fee", [20, 30])))
    assert (plan.count("Window ["), plan.count("Exchange")) == (1, 1)


def test_explain_spikes_ranks_charges_by_excess_then_name(spark):
    invoices = make_invoice_history(1, "roaming_call_charges", [0, 0, 0, 10.02])
    invoices[0] = make_invoice(1, "2024-01", roaming_text_charges=0.02)
    explained_df = anomalies.explain_spikes(make_df(spark, INVOICE_SCHEMA, invoices))
    ranked_charges = values(explained_df, "charge_rank", "charge_name", "excess_usd")
    assert ranked_charges[0] == (1, "roaming_call_charges", "7.52")
    assert ranked_charges[1] == (2, "data_charges_outside_allowance", "0.00")
    assert ranked_charges[5:] == [(6, "roaming_text_charges", "-0.01")]


def test_severity_increases_strictly_above_100_and_200(spark):
    anomalies_df = make_roaming_spikes(spark, {1: 100, 2: 100.25, 3: 200, 4: 200.25})
    severities = values(
        alerts.build_alerts(anomalies_df, NOW), "customer_id", "severity"
    )
    assert severities == [(1, "MEDIUM"), (2, "HIGH"), (3, "HIGH"), (4, "CRITICAL")]


def test_dispatch_retries_failed_alerts_and_skips_delivered(spark, warehouse):
    anomalies_df = make_roaming_spikes(spark, {1: 50, 2: 50, 3: 50})
    assert monitoring.replace_anomalies(warehouse, anomalies_df) == {"roaming_spike": 3}
    alerts_table = warehouse.table("alerts")
    alerts_table.create(alerts.ALERT_SCHEMA)
    previous_alerts_df = alerts.build_alerts(
        anomalies_df.filter("customer_id < 3"), NOW - timedelta(days=1)
    )
    alerts_table.append(
        update_where(previous_alerts_df, "customer_id = 2", was_delivered="false")
    )
    summary_df = alerts.monitoring_summary(
        anomalies_df, alerts_table.read().union(alerts_table.read())
    )
    assert values(
        summary_df, "total_anomalies", "alerted_count", "pending_alert_count"
    ) == [(3, 1, 2)]

    assert monitoring.dispatch_alerts(warehouse, NOW) == {"roaming_spike": 2}
    assert monitoring.dispatch_alerts(warehouse, NOW + timedelta(days=1)) == {}
    delivery_statuses = values(alerts_table.read(), "customer_id", "was_delivered")
    assert delivery_statuses == [(1, True), (2, False), (2, True), (3, True)]
    assert len(set(values(alerts_table.read(), "alert_id"))) == 4


def test_refresh_preserves_acknowledgements(spark, warehouse):
    existing_df = add_missing_columns(
        make_roaming_spikes(spark, {1: 50, 2: 50, 3: 50}), anomalies.REVIEW_SCHEMA
    )
    reviewed_df = update_where(
        existing_df,
        "customer_id < 3",
        acknowledged_at="detected_at",
        acknowledged_by="'kim'",
    )
    warehouse.table("anomalies").replace(reviewed_df)
    scored_df = make_roaming_spikes(spark, {1: 60, 4: 60})

    merged_df = monitoring.refresh_anomalies(warehouse, scored_df)
    assert values(
        merged_df, "customer_id", "merge_state", "total_charges", "acknowledged_by"
    ) == [
        (1, "KEPT", "60.00", "kim"),
        (2, "RETIRED", "50.00", "kim"),
        (4, "NEW", "60.00", None),
    ]
    first_refresh_rows = values(warehouse.read("anomalies"))
    monitoring.refresh_anomalies(warehouse, scored_df)
    assert values(warehouse.read("anomalies")) == first_refresh_rows


def test_baseline_requires_two_months_and_uses_sample_stddev(spark):
    invoices = [
        make_invoice(1, "2025-01", 10, roaming_text_charges=3),
        make_invoice(1, "2025-02", 10, international_call_charges=6),
        make_invoice(1, "2025-03", 10, data_charges_outside_allowance=9),
        *make_invoice_history(2, "fee", [5, 5]),
        make_invoice(3),
    ]
    assert values(
        anomalies.charge_baselines(make_df(spark, INVOICE_SCHEMA, invoices))
    ) == [
        (1, 3, 16, 1, 2, 3, pytest.approx(3)),
        (2, 2, 5, 0, 0, 0, 0),
    ]


def test_coverage_counts_distinct_anomalies_and_includes_last_hour_boundary(spark):
    anomaly_types = {"a": "x", "b": "x", "c": "y"}
    anomalies_df = make_df(
        spark, "anomaly_id STRING, anomaly_type STRING", anomaly_types.items()
    )
    hour_ago = NOW - timedelta(hours=1)
    attempts = [
        ("a", True, hour_ago),
        ("a", True, hour_ago - timedelta(seconds=1)),
        ("b", False, NOW),
        ("gone", True, NOW),
    ]
    schema = "anomaly_id STRING, was_delivered BOOLEAN, alert_sent_ts TIMESTAMP"
    alerts_df = make_df(spark, schema, attempts)
    assert values(alerts.compute_alert_coverage(anomalies_df, alerts_df, NOW)) == [
        ("ALL", 3, 1, 2, 2),
        ("x", 2, 1, 1, 2),
        ("y", 1, 0, 1, 0),
    ]
