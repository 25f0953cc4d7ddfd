"""Tests for the tariff, customer master and invoices, using hand-calculated expected values."""

import json
import os
import random
from datetime import date
from unittest.mock import Mock

import pytest

from billwright.errors import MissingInputError
from billwright.operators import estimates, metering, rating, tariff
from billwright.operators.relational import update_where
from billwright.plans import invoicing
from billwright.sources.tables import Table
from billwright.streaming.month_close import run_month_close
from billwright.streaming.running_charges import run_running_charges
from tests.building import (
    MB,
    at,
    make_event,
    make_df,
    write_inputs,
    physical_plan,
    plan,
    subscriber,
    values,
)

EVENTS_OF_ALL_TYPES = [
    make_event("data_local", bytes_transferred=1124 * MB),
    make_event("data_roaming", bytes_transferred=10_590_618),
    make_event("call_mins_roaming", minutes="1.10"),
    make_event("call_mins_roaming", minutes="1.10"),
    make_event("texts_roaming"),
    make_event("texts_roaming"),
    make_event("call_mins_international", minutes="3.00"),
    make_event("texts_international"),
    make_event("call_mins_local", minutes="60.00"),
]


def rate_events(spark, events, customers=(subscriber(),), plans=(plan(),)):
    valid_plans_df = tariff.filter_valid_plans(make_df(spark, "billing_plans", plans))
    pricing_df = tariff.join_customer_pricing(
        make_df(spark, "subscribers", customers), valid_plans_df
    )
    usage_df = metering.aggregate_billable_usage(
        make_df(spark, "usage_events", events), pricing_df
    )
    return rating.rate_invoices(usage_df, valid_plans_df)


def test_invoice_matches_hand_calculated_charges(spark, either_join):
    assert values(
        rate_events(spark, EVENTS_OF_ALL_TYPES), *rating.CHARGES, "total_charges"
    ) == [("2.00", "0.51", "3.60", "0.50", "2.25", "0.30", "31.16")]


def test_estimate_is_unrounded_and_excludes_texts(spark):
    customers_df = make_df(spark, "subscribers", [subscriber(1), subscriber(2, plan=9)])
    plans_df = tariff.filter_valid_plans(make_df(spark, "billing_plans", [plan()]))
    events = [
        *EVENTS_OF_ALL_TYPES,
        make_event(device_id=102),
        make_event(device_id=999),
    ]
    estimates_df = estimates.estimate_charges(
        metering.aggregate_monthly_usage(make_df(spark, "usage_events", events)),
        tariff.join_customer_pricing(customers_df, plans_df, keep_unpriced=True),
    )
    columns = (
        "customer_id",
        "estimated_overage_charge",
        "round(estimated_total_charge, 3)",
    )
    assert values(estimates_df, *columns) == [(1, 2.0, 30.355), (2, 0.0, None)]


def test_billing_starts_at_midnight_utc_on_contract_date(spark, either_join):
    events = [
        make_event("texts_roaming", "2025-01-09T23:59:59"),
        make_event("texts_roaming", "2025-01-10"),
        make_event("texts_roaming", event_ts=None),
        make_event("texts_roaming", device_id=None),
        make_event("texts_roaming", device_id=102),
    ]
    customers = [
        subscriber(1, contract_start_dt=date(2025, 1, 10)),
        subscriber(2, contract_start_dt=None),
        subscriber(3, device_id=None),
    ]
    assert values(
        rate_events(spark, events, customers), "customer_id", "texts_roaming"
    ) == [(1, 1)]


def test_non_chargeable_usage_incurs_only_monthly_fee(spark):
    events = [
        make_event("data_local", "2025-01-15", bytes_transferred=1024 * MB),
        make_event("data_roaming", "2025-03-15", bytes_transferred=-5 * MB),
        make_event("call_mins_roaming", "2025-03-15", minutes="-1.10"),
        make_event("call_mins_international", "2025-04-15", minutes=None),
        make_event("TEXTS_ROAMING", "2025-04-15"),
        make_event(None, "2025-04-15"),
    ]
    columns = ("data_roaming_mb", "call_mins_roaming", "event_count", "total_charges")
    assert values(rate_events(spark, events), "event_month", *columns) == [
        ("2025-01", "0.000", 0, 1, "22.00"),
        ("2025-03", "-5.000", -1, 2, "22.00"),
        ("2025-04", "0.000", 0, 3, "22.00"),
    ]


def test_megabytes_round_half_away_from_zero_and_do_not_overflow(spark):
    events = [
        make_event("data_local", "2025-01-15", bytes_transferred=MB // 16),
        make_event("data_local", "2025-02-15", bytes_transferred=-MB // 16),
        *[make_event("data_local", "2025-03-15", bytes_transferred=2**62)] * 4,
    ]
    invoices_df = rate_events(spark, events, plans=[plan(data_limit_gb="UNLIMITED")])
    assert values(invoices_df, "event_month", "data_local_mb", "total_charges") == [
        ("2025-01", "0.063", "22.00"),
        ("2025-02", "-0.063", "22.00"),
        ("2025-03", f"{2**44}.000", "22.00"),
    ]


def test_raw_events_are_partially_aggregated_before_shuffle(spark, no_broadcast):
    plan_lines = physical_plan(rate_events(spark, EVENTS_OF_ALL_TYPES)).splitlines()
    scan_index = next(
        i
        for i, line in enumerate(plan_lines)
        if "Scan" in line and "event_type" in line
    )
    assert "partial_sum" in plan_lines[scan_index - 1]


def test_customer_master_deduplicates_by_device_then_phone_number(spark):
    subscribers = [
        subscriber(1, device_id=7, phone_number=70),
        subscriber(2, device_id=7, phone_number=80),
        subscriber(3, device_id=8, phone_number=80),
        subscriber(4, device_id=9, phone_number=70),
        subscriber(5, device_id=9, phone_number=90),
        subscriber(6, device_id=None, phone_number=None),
        subscriber(7, device_id=None, phone_number=None, email=None),
    ]
    master_df = tariff.build_customer_master(make_df(spark, "subscribers", subscribers))
    expected = [
        tuple(row.values()) for row in subscribers if row["customer_id"] in (1, 3, 6, 7)
    ]
    assert (
        values(master_df) == values(tariff.build_customer_master(master_df)) == expected
    )


def test_cheapest_plan_is_found_by_rating_each_month(spark, either_join, monkeypatch):
    monkeypatch.setattr(rating, "_PLANS_PER_BLOCK", 2)
    unlimited = {"data_limit_gb": "UNLIMITED", "monthly_fee": "30.00"}
    plans = [
        plan(1),
        plan(3, **unlimited),
        plan(2, **unlimited),
        plan(4, monthly_fee="99.00"),
    ]
    events = [
        make_event("data_local", bytes_transferred=2048 * MB),
        make_event(when="2025-02-15"),
    ]
    valid_plans_df = tariff.filter_valid_plans(make_df(spark, "billing_plans", plans))
    assert values(
        rating.find_cheapest_plans(
            rate_events(spark, events, plans=plans), valid_plans_df
        )
    ) == [(1, 2, 1, "64.48", 2, "Plan 2", "60.00", "4.48")]


def test_load_tariff_validates_each_line(warehouse, tmp_path):
    valid_plans = [plan(1, plan_name=" Été "), plan(2, data_limit_gb="UNLIMITED")]
    invalid_limits = ["6 GB", "unlimited", "1\n", "1234567890", None]
    # Synthetic lines that are intentionally malformed.
    malformed_lines = [
        json.dumps(plan(3))[:-9],
        json.dumps(plan(4)) + " x",
        json.dumps([plan(5)]),
        "7",
    ]
    lines = [
        *map(
            json.dumps,
            [*valid_plans, *(plan(6, data_limit_gb=limit) for limit in invalid_limits)],
        ),
        json.dumps(plan(7, contract_months="twelve")),
        "",
        " \t",
        *malformed_lines,
    ]
    path = tmp_path / "tariff.jsonl"
    path.write_text("\n".join(lines))

    plans_df = invoicing.load_tariff(warehouse, str(path))
    assert values(plans_df, "plan_name", "allowance_mb") == [
        (" Été ", 1024),
        ("Plan 2", None),
    ]
    assert values(warehouse.read("rejected_plans").groupBy("reason").count()) == [
        ("a field has the wrong type", 1),
        ("data_limit_gb is neither UNLIMITED nor 1 to 9 digits", len(invalid_limits)),
        ("not a complete JSON object", len(malformed_lines)),
    ]


def test_invoicing_error_lists_missing_inputs(inputs, warehouse):
    write_inputs(inputs, subscribers=[subscriber()])
    with pytest.raises(MissingInputError, match="usage_events, billing_plans"):
        invoicing.run_invoicing(inputs, warehouse)


def test_incremental_rebilling_matches_full_invoice_run(inputs, warehouse):
    rng = random.Random(1)
    events = [
        make_event(
            rng.choice(
                ["data_local", "data_roaming", "call_mins_roaming", "texts_roaming"]
            ),
            f"2025-0{rng.randint(2, 3)}-10",
            device_id=rng.choice([101, 102]),
            minutes=rng.randint(1, 300) / 100,
            bytes_transferred=rng.randint(1, 400 * MB),
            received_at=at(f"2025-0{rng.randint(3, 5)}-20"),
        )
        for _ in range(80)
    ]
    events += [make_event(when="2025-01-10"), make_event(when="2025-05-10")]
    write_inputs(
        inputs,
        billing_plans=[plan()],
        subscribers=map(subscriber, [1, 2]),
        usage_events=events,
    )

    initial_df = invoicing.run_invoicing(
        inputs, warehouse, received_before=at("2025-04-01")
    )
    initial_files = set(initial_df.inputFiles())
    changes_df = invoicing.rebill(inputs, warehouse)
    assert values(changes_df.select("event_month", "change_kind").distinct()) == [
        ("2025-01", "UNCHANGED"),
        ("2025-02", "CHANGED"),
        ("2025-03", "CHANGED"),
        ("2025-05", "NEW"),
    ]
    assert set(values(invoicing.rebill(inputs, warehouse), "change_kind")) == {
        "UNCHANGED"
    }
    rebilled_df = warehouse.read("monthly_invoices")
    assert len(initial_files & set(rebilled_df.inputFiles())) == 1

    incremental_results = values(rebilled_df), values(
        warehouse.read("billable_usage").drop("delivery")
    )
    full_run_df = invoicing.run_invoicing(inputs, warehouse)
    assert incremental_results == (
        values(full_run_df),
        values(warehouse.read("billable_usage").drop("delivery")),
    )
    assert {*tariff.PII_COLUMNS, "roam_text", "data_local_mb"} < set(
        rebilled_df.columns
    )


def test_late_arriving_file_with_old_timestamps_is_rebilled_exactly_once(
    inputs, warehouse, monkeypatch
):
    write_inputs(
        inputs,
        billing_plans=[plan()],
        subscribers=[subscriber()],
        usage_events=[make_event()],
    )
    invoicing.run_invoicing(inputs, warehouse)
    write_inputs(
        inputs, usage_events=[make_event(), make_event("texts_roaming", "2025-01-02")]
    )
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Table, "merge_partitions", Mock(side_effect=SystemExit))
        invoicing.rebill(inputs, warehouse)
    for expected in [("22.00", "22.25", "CHANGED"), ("22.25", "22.25", "UNCHANGED")]:
        assert values(invoicing.rebill(inputs, warehouse)) == [
            (1, "2025-01", *expected)
        ]
        assert warehouse.read("billable_usage").count() == 3


@pytest.mark.parametrize(
    "job",
    [invoicing.run_invoicing, invoicing.rebill, run_running_charges, run_month_close],
)
def test_missing_column_fails_job_before_any_write(spark, inputs, warehouse, job):
    write_inputs(inputs, billing_plans=[plan()], subscribers=[subscriber()])
    renamed_df = make_df(spark, "usage_events", [make_event()]).withColumnRenamed(
        "event_ts", "happened_at"
    )
    renamed_df.write.parquet(inputs.path("usage_events"))
    with pytest.raises(MissingInputError, match="event_ts"):
        job(inputs, warehouse)
    assert not os.path.exists(warehouse.folder)


def test_small_input_files_are_compacted_to_one_file_per_month(inputs, warehouse):
    write_inputs(inputs, billing_plans=[plan()], subscribers=[subscriber()])
    for _ in range(8):
        write_inputs(inputs, usage_events=[make_event(), make_event(when="2025-02-15")])
    invoicing.run_invoicing(inputs, warehouse)
    assert len(warehouse.read("billable_usage").inputFiles()) == 2


def test_every_event_is_billed_or_dropped_with_first_matching_reason(inputs, warehouse):
    subscribers = [
        subscriber(1, contract_start_dt=at("2025-01-15").date()),
        subscriber(2, phone_number=5550001, plan=None),
        subscriber(3, plan=9, contract_start_dt=None),
        subscriber(4, contract_start_dt=None),
    ]
    events = [
        *(make_event(device_id=device_id) for device_id in (None, 999, 102, 103, 104)),
        make_event(event_ts=None),
        make_event(when="2025-01-14T23:59:59", minutes=None, bytes_transferred=None),
        *[make_event(minutes="-1.25", bytes_transferred=2**63 - 1)] * 2,
    ]
    write_inputs(
        inputs, billing_plans=[plan()], subscribers=subscribers, usage_events=events
    )
    for _ in range(2):
        assert values(invoicing.reconcile_usage(inputs, warehouse)) == [
            (None, "NO_EVENT_TIME", 1, 1, "0.00", "0"),
            ("2025-01", "BEFORE_CONTRACT", 1, 1, "0.00", "0"),
            ("2025-01", "BILLED", 2, 1, "-2.50", str(2**64 - 2)),
            ("2025-01", "CUSTOMER_DROPPED", 1, 1, "0.00", "0"),
            ("2025-01", "NO_CONTRACT_DATE", 1, 1, "0.00", "0"),
            ("2025-01", "NO_VALID_PLAN", 1, 1, "0.00", "0"),
            ("2025-01", "UNKNOWN_DEVICE", 2, 1, "0.00", "0"),
        ]
        assert warehouse.read("dropped_usage").count() == 7


def test_rebilling_preserves_unaffected_invoices_after_tariff_change(inputs, warehouse):
    events = [make_event(device_id=101), make_event(device_id=102)]
    write_inputs(
        inputs,
        billing_plans=[plan()],
        subscribers=map(subscriber, [1, 2]),
        usage_events=events,
    )
    invoicing.run_invoicing(inputs, warehouse)
    warehouse.table("plans").update(
        lambda plans: update_where(plans, "true", monthly_fee="30")
    )
    write_inputs(
        inputs, usage_events=[make_event("texts_roaming", received_at=at("2025-02-01"))]
    )
    changes_df = invoicing.rebill(inputs, warehouse)
    assert values(changes_df, "customer_id", "total_charges") == [
        (1, "30.25"),
        (2, "22.00"),
    ]


def test_output_files_are_sorted_by_lookup_key(inputs, warehouse):
    customer_ids = random.Random(0).sample(range(1, 40), 39)
    events = [make_event(device_id=100 + customer_id) for customer_id in customer_ids]
    write_inputs(
        inputs,
        billing_plans=[plan()],
        subscribers=map(subscriber, customer_ids),
        usage_events=events,
    )
    invoicing.run_invoicing(inputs, warehouse)
    for table, key in [
        ("billable_usage", "device_id"),
        ("monthly_invoices", "customer_id"),
    ]:
        keys_in_file_order = warehouse.read(table).select(key).collect()
        assert keys_in_file_order == sorted(keys_in_file_order)
