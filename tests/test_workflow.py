"""End-to-end tests for the daily workflow and CLI on a minimal telecom operator dataset."""

import os

import pytest

from billwright.cli import main
from billwright.config import SIGNING_KEY_VARIABLE
from billwright.errors import MissingInputError
from billwright.operators import lookups
from billwright.operators.commands import ACKNOWLEDGE
from billwright.plans import daily, serving
from billwright.sources.inputs import Inputs
from billwright.sources.tables import Warehouse
from tests import building
from tests.building import KEY, NOW, at, make_event, write_inputs, values

ANOMALY_ID = "1-2025-04-roaming_spike"


@pytest.fixture(scope="module")
def operator(spark, tmp_path_factory):
    """Return inputs with one anomaly and one overdue dispute, and a warehouse built by a resumed run."""
    base_dir = tmp_path_factory.mktemp("operator")
    inputs = Inputs(spark, str(base_dir / "in"))
    warehouse = Warehouse(spark, str(base_dir / "out"))
    baseline_events = [make_event(when=f"2025-0{month}-15") for month in (1, 2, 3)]
    write_inputs(
        inputs,
        billing_plans=[building.plan()],
        subscribers=[building.subscriber()],
        usage_events=[*baseline_events, make_event("texts_roaming", "2025-04-15")],
        erp_accounts=[],
        erp_orders=[building.order()],
        procurement_costs=[],
        fx_rates=[(NOW.date(), "USD", "EUR", 0.8)],
        disputes=[building.make_dispute(created_at=at("2025-05-01"))],
        assistant_calls=building.make_confirmed_write_calls(
            1, ACKNOWLEDGE, target_id=ANOMALY_ID
        ),
        asset_tags=[("corp", "billing", "disputes", None, None)],
    )
    assert daily.run_daily(inputs, warehouse, NOW, stop_after="alerts") == list(
        daily.TASKS[:3]
    )
    assert daily.run_daily(inputs, warehouse, NOW) == list(daily.TASKS[3:])
    return inputs, warehouse


@pytest.fixture
def run(operator):
    inputs, warehouse = operator
    return lambda *args: main(
        [*args, "--input", inputs.folder, "--warehouse", warehouse.folder]
    )


def test_missing_input_fails_before_any_write(inputs, warehouse):
    write_inputs(inputs, billing_plans=[building.plan()])
    with pytest.raises(MissingInputError, match="subscribers"):
        daily.run_daily(inputs, warehouse, NOW)
    assert not os.path.exists(warehouse.folder)


def test_standard_lookups_are_callable_from_sql(spark, operator):
    registered_names = serving.register_sql(operator[1], NOW)
    assert {lookup.name for lookup in lookups.STANDARD_LOOKUPS} < set(registered_names)
    assert lookups.CUSTOMER_CONTACT.name not in registered_names
    expected = {
        "lookup_plans()": 1,
        "lookup_customer('1')": 1,
        "lookup_recent_usage('101')": 4,
        "lookup_invoices('1')": 4,
        "lookup_anomalies('')": 1,
        "lookup_monitoring_status(1)": 1,
        "lookup_operational_kpis(7)": 8,
        "lookup_job_reliability(false)": 0,
        "lookup_account('1')": 1,
        "lookup_attribution('1', '2025-01')": 1,
        "lookup_finance_summary(3)": 2,
        "lookup_fx_history('EUR')": 1,
        "lookup_open_disputes('1')": 1,
        "lookup_dispute_history('1')": 1,
        "lookup_write_audit(24) WHERE action_type = 'AUTO_ESCALATE'": 2,
        "invoice_analytics": 4,
    }
    assert {
        source: spark.sql(f"SELECT * FROM {source}").count() for source in expected
    } == expected


def test_next_daily_run_adds_no_rows_and_preserves_acknowledgements(
    operator, run, monkeypatch
):
    _, warehouse = operator
    monkeypatch.setenv(SIGNING_KEY_VARIABLE, KEY.decode())
    assert run("apply-commands") == 0
    counts_before = values(daily.count_stored_rows(warehouse))
    assert {("alerts", 1), ("write_audit", 4), ("monthly_invoices", 4)} < set(
        counts_before
    )

    assert run("daily", "--as-of", "2025-07-01T18:00Z") == 0
    assert values(daily.count_stored_rows(warehouse)) == counts_before
    anomalies = values(
        warehouse.read("anomalies"), "anomaly_id", "acknowledged_by", "detected_at"
    )
    assert anomalies == [(ANOMALY_ID, "agent", at("2025-07-01T18:00"))]


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("rebill", "monthly_invoices", 4),
        ("restate", "monthly_invoices", 4),
        ("reconcile-usage", "dropped_usage", 0),
        ("validate", "customers", 1),
        ("onboard", "customer_positions", 1),
        ("tag", "tag_export", 5),
        ("audit-calls", "entitlement_audit", 2),
        ("review-sessions", "session_review", 1),
        ("disputes", "disputes", 1),
        ("stream-checks", "checked_usage", 4),
        ("stream-charges", "running_charges_progress", 1),
    ],
)
def test_jobs_run_from_cli(operator, run, monkeypatch, command, table, rows):
    monkeypatch.setenv(SIGNING_KEY_VARIABLE, KEY.decode())
    assert run(command) == 0
    assert operator[1].read(table).count() == rows


def test_check_lookups_command_succeeds(operator):
    assert main(["check-lookups", "--warehouse", operator[1].folder]) == 0


def test_missing_signing_key_fails_instead_of_using_sample_key(
    run, monkeypatch, caplog
):
    monkeypatch.delenv(SIGNING_KEY_VARIABLE, raising=False)
    assert run("apply-commands") == 1
    assert SIGNING_KEY_VARIABLE in caplog.text


def test_predefined_query_prints_results(operator, capsys):
    assert main(["query", "top_customers", "--input", operator[0].folder]) == 0
    assert "22.25" in capsys.readouterr().out
