"""Tests that the input of each sort or aggregation task stays bounded as usage volume grows."""

import re
from contextlib import contextmanager
from datetime import date, timedelta

import pytest

from billwright.operators import anomalies, estimates, joins, lookups, rating, reports
from billwright.plans import invoicing, serving, usage_store
from billwright.plans.derived import DerivedTables
from billwright.sources.change_log import ChangeLog
from billwright.streaming import enrichment
from billwright.streaming.dimensions import make_terms_loader
from billwright.streaming.runner import wait_for
from tests.building import (
    NOW,
    make_event,
    write_inputs,
    physical_plan,
    plan,
    settings,
    subscriber,
    values,
)
from tests.measuring import measured, one_split

NUM_EVENTS = 6000
NUM_INVOICES = 2400


@pytest.fixture
def as_if_large(spark, inputs, monkeypatch):
    """Write skewed usage with a third of the events on one device.

    The returned context manager lowers the target task size so that the usage spans many tasks,
    and asserts that shuffle rows per task stay bounded.
    """

    def make_usage_event(n):
        device_id = (101, 100 + n % 23, None if n % 7 == 0 else 100 + n % 11)[n % 3]
        day = date(2023, 12, 20) + timedelta(n % 301)
        return make_event(
            "data_roaming", str(day), device_id=device_id, bytes_transferred=n * 9973
        )

    @contextmanager
    def assert_bounded_tasks():
        num_tasks = max(24, 2 * spark.sparkContext.defaultParallelism)
        input_bytes = joins.source_bytes(inputs.read("usage_events"))
        monkeypatch.setattr(
            joins, "TASK_BYTES", input_bytes // num_tasks, raising=False
        )
        with measured(spark) as metrics:
            yield
        assert metrics.most_rows_held < NUM_EVENTS / 4

    write_inputs(
        inputs,
        billing_plans=[plan()],
        subscribers=[subscriber(n) for n in range(1, 21)],
        usage_events=[make_usage_event(n) for n in range(NUM_EVENTS)],
    )
    return assert_bounded_tasks


@pytest.fixture
def many_customers(inputs):
    """Write one event per customer and month, so that each event produces one invoice."""
    customer_ids = range(1, NUM_INVOICES // 4 + 1)
    write_inputs(
        inputs,
        billing_plans=[plan()],
        subscribers=[subscriber(n) for n in customer_ids],
        usage_events=[
            make_event(
                "data_roaming",
                f"2024-0{month}-05",
                device_id=100 + n,
                bytes_transferred=n << 20,
            )
            for n in customer_ids
            for month in range(3, 7)
        ],
    )


@pytest.fixture
def as_large_as(spark, monkeypatch):
    """Lower the target task size so that a DataFrame's sources span many tasks."""

    def scale_task_bytes(df):
        num_tasks = max(12, 2 * spark.sparkContext.defaultParallelism)
        monkeypatch.setattr(joins, "TASK_BYTES", joins.source_bytes(df) // num_tasks)

    return scale_task_bytes


@pytest.fixture
def only_plans_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_salted_join_strategies(df):
    """Return the physical plan's join strategies for salted joins on skewed device IDs."""
    return set(re.findall(r"(\w+Join) \[device_id\S*, _salt", physical_plan(df)))


def test_storing_billable_events_uses_bounded_tasks(
    inputs, warehouse, either_join, as_if_large
):
    expected = values(DerivedTables(inputs, NOW).billable_usage)
    with as_if_large():
        stored = usage_store.store_events(
            warehouse, DerivedTables(inputs, NOW).billable_usage
        )
    assert values(stored.drop("event_month")) == expected


def test_event_enrichment_uses_bounded_tasks(
    inputs, warehouse, either_join, as_if_large
):
    with as_if_large():
        wait_for(
            enrichment.start_enrichment(inputs, make_terms_loader(inputs), warehouse)
        )
    matched_events = inputs.read("usage_events").filter("device_id BETWEEN 101 AND 120")
    enriched = values(
        enrichment.read_enriched(warehouse), "customer_id", "bytes_transferred"
    )
    assert enriched == values(matched_events, "device_id - 100", "bytes_transferred")


def test_metering_uses_bounded_tasks_with_many_contracts(
    inputs, no_broadcast, as_if_large
):
    expected = values(DerivedTables(inputs, NOW).readings)
    with as_if_large():
        assert values(DerivedTables(inputs, NOW).readings) == expected


def test_ranking_stored_usage_uses_bounded_tasks(spark, inputs, warehouse, as_if_large):
    with as_if_large():
        stored = usage_store.store_events(
            warehouse, DerivedTables(inputs, NOW).billable_usage
        )
    lookup = lookups.RECENT_USAGE
    expected = values(lookup.numbered(stored), *lookup.columns)
    serving.register_sql(warehouse, NOW)
    query = "SELECT found.* FROM range(100, 130), LATERAL lookup_recent_usage(STRING(id)) AS found"
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, small_partition_conf), one_split(spark), measured(
        spark
    ) as metrics:
        assert values(spark.sql(query)) == expected
    assert (
        max(metrics.most_scanned_rows_held, metrics.most_rows_held) < NUM_EVENTS * 2 / 3
    )


def test_billing_join_does_not_sort_skewed_events(inputs, no_broadcast, as_if_large):
    with as_if_large():
        assert get_salted_join_strategies(
            DerivedTables(inputs, NOW).billable_usage
        ) == {"ShuffledHashJoin"}


def test_meter_rating_uses_bounded_tasks(
    spark, inputs, warehouse, only_plans_broadcast, many_customers, as_large_as
):
    invoices = invoicing.run_invoicing(inputs, warehouse)
    expected = values(invoices)
    meters, plans, customers = map(
        warehouse.read, ("usage_meters", "plans", "customers")
    )
    as_large_as(meters)
    with measured(spark) as metrics:
        rated = invoicing._build_full_invoices(meters, plans, customers)
        assert values(rated, *invoices.columns) == expected
    assert metrics.most_rows_held < NUM_INVOICES / 4


def test_meter_and_invoice_change_detection_uses_bounded_tasks(
    spark, inputs, warehouse, only_plans_broadcast, many_customers, as_large_as
):
    after = invoicing.run_invoicing(inputs, warehouse)
    before = after.filter("customer_id % 10 > 0")

    def collect_results():
        return [
            values(usage_store.total_meters(warehouse)),
            values(
                usage_store.total_meters(
                    warehouse, before.select("device_id", "event_month")
                )
            ),
            values(rating.classify_invoice_changes(before, after)),
            values(rating.compute_invoice_adjustments(before, after)),
        ]

    expected = collect_results()
    as_large_as(warehouse.read("usage_meters"))
    with measured(spark) as metrics:
        assert collect_results() == expected
    assert metrics.most_rows_held < NUM_INVOICES / 4


@pytest.fixture
def month_totals(spark, warehouse):
    """Return an empty change log and one month of totals for customer IDs spread over 0-1M."""
    ids = spark.range(0, 10**6, 10**6 // NUM_INVOICES)
    totals = ids.selectExpr("id", "id % 7 AS total", "'2024-03' AS month")
    log = ChangeLog(warehouse.table("totals"), ["id", "month"], ["-batch_id"], "month")
    log.create(totals.schema)
    return log, totals


def test_appending_changed_totals_uses_bounded_tasks(spark, month_totals, as_large_as):
    log, totals = month_totals
    as_large_as(totals)
    with measured(spark) as metrics:
        log.append(totals, 0, may_be_replay=False)
    assert metrics.most_rows_held < NUM_INVOICES / 2
    assert log.append(totals, 0) == 0
    assert values(log.read(), *totals.columns) == values(totals)


def test_replacing_partitioned_table_uses_bounded_tasks(spark, warehouse, as_large_as):
    df = spark.range(0, NUM_INVOICES, 1, 8).selectExpr(
        "id", "concat('m', id % 2) AS month"
    )
    table = warehouse.table("bills")
    table.replace(df, ["month"])
    as_large_as(table.read())
    sorted_df = df.selectExpr("id + 1 AS id", "month").sortWithinPartitions(
        "month", "id"
    )
    with one_split(spark), measured(spark) as metrics:
        assert table.replace(sorted_df, ["month"]) == NUM_INVOICES
    assert (
        max(metrics.most_scanned_rows_held, metrics.most_rows_held) < NUM_INVOICES / 4
    )
    assert values(table.read()) == values(sorted_df)
    step = "id - lag(id) OVER (PARTITION BY _metadata.file_path ORDER BY _metadata.row_index)"
    assert table.read().selectExpr(f"{step} AS step").filter("step != 2").isEmpty()


@pytest.fixture
def check_report(inputs, only_plans_broadcast, as_if_large, monkeypatch):
    """Check that a report returns the same rows at scale and joins events without sorting them."""
    monkeypatch.setattr(
        joins, "NEGLIGIBLE_BYTES", joins.source_bytes(inputs.read("billing_plans"))
    )

    def check(report):
        expected = values(report(DerivedTables(inputs, NOW).invoices))
        with as_if_large():
            report_df = report(DerivedTables(inputs, NOW).invoices)
            assert get_salted_join_strategies(report_df) == {"ShuffledHashJoin"}
            assert values(report_df) == expected != []

    return check


def test_compare_terms_does_not_sort_events(check_report):
    check_report(reports.compare_terms)


def test_charge_baselines_does_not_sort_events(check_report):
    check_report(anomalies.charge_baselines)


def test_bills_above_does_not_sort_events(check_report):
    check_report(reports.bills_above)


def test_average_bill_does_not_sort_events(check_report):
    check_report(reports.average_bill)


def test_monthly_trend_does_not_sort_events(check_report):
    check_report(reports.monthly_trend)


def test_enrichment_join_does_not_sort_skewed_events(inputs, no_broadcast, as_if_large):
    with as_if_large():
        enriched = estimates.enrich_usage(
            inputs.read("usage_events"), make_terms_loader(inputs)()
        )
        assert get_salted_join_strategies(enriched) == {"ShuffledHashJoin"}


def test_reading_latest_totals_uses_bounded_tasks(spark, month_totals, as_large_as):
    log, totals = month_totals
    updated_totals = totals.withColumn("total", totals["total"] + 1)
    log.append(totals, 0)
    log.append(updated_totals, 1)
    as_large_as(log.table.read())
    with one_split(spark), measured(spark) as metrics:
        assert values(log.read(), *totals.columns) == values(updated_totals)
    assert (
        max(metrics.most_scanned_rows_held, metrics.most_rows_held) < NUM_INVOICES / 2
    )
    assert log.compact() == updated_totals.count()
    assert values(log.read(), *totals.columns) == values(updated_totals)


@pytest.fixture
def check_many_bills(
    spark, inputs, only_plans_broadcast, many_customers, as_large_as, monkeypatch
):
    """Check that, with a skewed device, a report is unchanged and no task holds half the invoices."""
    monkeypatch.setattr(
        joins, "NEGLIGIBLE_BYTES", joins.source_bytes(inputs.read("billing_plans"))
    )
    skewed_events = [
        make_event("data_roaming", "2024-03-09", bytes_transferred=n)
        for n in range(NUM_INVOICES)
    ]
    write_inputs(inputs, usage_events=skewed_events)

    def check(report):
        expected = values(report(DerivedTables(inputs, NOW).invoices))
        as_large_as(inputs.read("usage_events"))
        report_df = report(DerivedTables(inputs, NOW).invoices)
        assert get_salted_join_strategies(report_df)
        with measured(spark) as metrics:
            assert values(report_df) == expected != []
        assert metrics.most_rows_held < NUM_INVOICES / 2

    return check


def test_average_bill_uses_bounded_tasks_with_many_customers(check_many_bills):
    check_many_bills(reports.average_bill)


def test_monthly_trend_uses_bounded_tasks_with_many_customers(check_many_bills):
    check_many_bills(reports.monthly_trend)


@pytest.fixture
def check_per_customer(spark, inputs, warehouse, as_large_as, check_many_bills):
    """Check that a per-customer report is also bounded on stored invoices, for any file split."""

    def check(report):
        stored = warehouse.store("bills", DerivedTables(inputs, NOW).invoices)
        expected = values(report(stored))
        check_many_bills(report)
        as_large_as(stored)
        with one_split(spark), measured(spark) as metrics:
            assert values(report(stored)) == expected
        assert (
            max(metrics.most_scanned_rows_held, metrics.most_rows_held)
            < NUM_INVOICES / 4
        )

    return check


def test_compare_terms_uses_bounded_tasks_with_many_customers(check_per_customer):
    check_per_customer(reports.compare_terms)


def test_charge_baselines_uses_bounded_tasks_with_many_customers(check_per_customer):
    check_per_customer(anomalies.charge_baselines)


def test_bills_above_uses_bounded_tasks_with_many_customers(check_per_customer):
    check_per_customer(lambda invoices: reports.bills_above(invoices, 0))


def test_write_tasks_do_not_buffer_enriched_events(
    spark, inputs, warehouse, no_broadcast, many_customers, as_large_as
):
    terms = make_terms_loader(inputs)()
    as_large_as(inputs.read("usage_events"))
    enriched = estimates.enrich_usage(inputs.read("usage_events"), terms)
    table = warehouse.table(enrichment.ENRICHED_USAGE)
    table.create(enrichment.ENRICHED_SCHEMA, ["batch_id"])
    with measured(spark) as metrics:
        assert table.append_batch(enriched, 0)
    assert (metrics.written_rows, metrics.most_rows_held) == (NUM_INVOICES, 0)
    columns = ("customer_id", "event_month", "bytes_transferred", "plan_name")
    assert values(enrichment.read_enriched(warehouse), *columns) == values(
        enriched, *columns
    )


@pytest.fixture
def check_broadcastable(spark, inputs, many_customers, as_large_as, monkeypatch):
    """Check that a report is unchanged and uses bounded tasks even with broadcastable contracts."""
    monkeypatch.setattr(
        joins, "NEGLIGIBLE_BYTES", joins.source_bytes(inputs.read("billing_plans"))
    )

    def check(report, num_skewed_events):
        skewed_events = [
            make_event("data_roaming", "2024-03-09", bytes_transferred=2**20)
        ] * num_skewed_events
        write_inputs(
            inputs,
            usage_events=[
                *skewed_events,
                make_event(device_id=None),
                make_event(when="2023-12-31"),
            ],
        )
        assert joins.fits_broadcast(DerivedTables(inputs, NOW).pricing)
        expected = values(report(DerivedTables(inputs, NOW).invoices))
        as_large_as(inputs.read("usage_events"))
        with one_split(spark):
            report_df = report(DerivedTables(inputs, NOW).invoices)
            with measured(spark) as metrics:
                assert values(report_df) == expected != []
        assert metrics.most_rows_held < NUM_INVOICES / 2
        if num_skewed_events:
            # The scan uses memory for the list of skewed devices, so its rows would count as held.
            # Spark broadcasts a contracts table this small to join it to the repartitioned events.
            assert get_salted_join_strategies(report_df) == {"BroadcastHashJoin"}
        else:
            assert metrics.most_scanned_rows_held < NUM_INVOICES / 2

    return check


@pytest.mark.parametrize("busy_events", [0, NUM_INVOICES])
def test_average_bill_uses_bounded_tasks_with_broadcastable_contracts(
    check_broadcastable, busy_events
):
    check_broadcastable(reports.average_bill, busy_events)


def test_large_usage_with_few_contracts_is_aggregated_before_shuffle(
    spark, inputs, as_if_large
):
    expected = values(DerivedTables(inputs, NOW).readings)
    with as_if_large(), measured(spark) as metrics:
        assert values(DerivedTables(inputs, NOW).readings) == expected
    assert metrics.shuffled_rows < NUM_EVENTS / 4


@pytest.mark.parametrize("busy_events", [0, NUM_INVOICES])
def test_monthly_trend_uses_bounded_tasks_with_broadcastable_contracts(
    check_broadcastable, busy_events
):
    check_broadcastable(reports.monthly_trend, busy_events)
