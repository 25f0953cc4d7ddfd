"""Tests for streaming queries across multiple micro-batches, restarts and failures."""

import os
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from billwright.errors import ConfigurationError, MissingInputError
from billwright.operators import estimates, metering
from billwright.operators.relational import update_where
from billwright.plans import serving
from billwright.session import run_concurrently
from billwright.sources.tables import Table, Warehouse
from billwright.streaming import (
    enrichment,
    expectations,
    month_close,
    progress,
    running_charges,
)
from billwright.streaming.dimensions import (
    make_customers_loader,
    make_terms_loader,
    stored_terms,
)
from billwright.streaming.month_close import (
    CLOSING_CHARGES,
    read_closing_charges,
    run_month_close,
)
from billwright.streaming.runner import StreamConfig, wait_for
from billwright.streaming.running_charges import RUNNING_CHARGES, run_running_charges
from tests.building import (
    MB,
    at,
    make_event,
    make_df,
    write_inputs,
    plan,
    settings,
    subscriber,
    values,
)

ONE_FILE_PER_BATCH = StreamConfig(files_per_batch=1)
INTERVAL_TRIGGER_CONFIG = StreamConfig(every="200 milliseconds")


def read_running_charges(warehouse):
    return running_charges.get_totals_change_log(warehouse).read()


parametrize_totals_streams = pytest.mark.parametrize(
    ("run", "read"),
    [
        (run_running_charges, read_running_charges),
        (run_month_close, read_closing_charges),
    ],
)


@pytest.fixture
def terms(inputs):
    write_inputs(
        inputs,
        billing_plans=[plan()],
        subscribers=[subscriber(1), subscriber(2, plan=None)],
    )
    return make_terms_loader(inputs)


@pytest.fixture
def crash_after_next(monkeypatch):
    """Patch a Table method so that its next call completes and then raises."""

    def inject_failure(method_name):
        original = getattr(Table, method_name)

        def call_then_fail(*args, **kwargs):
            monkeypatch.setattr(Table, method_name, original)
            original(*args, **kwargs)
            raise OSError("a crash made up for the test")

        monkeypatch.setattr(Table, method_name, call_then_fail)

    return inject_failure


def test_running_charges_match_batch_result_after_restart(inputs, warehouse, terms):
    data_event = make_event("data_local", bytes_transferred=700 * MB)
    write_inputs(
        inputs,
        usage_events=[data_event, make_event(device_id=102), make_event(event_ts=None)],
    )
    unmatched_events = [make_event(device_id=999), make_event(device_id=None)]
    write_inputs(
        inputs, usage_events=[make_event(when="2025-02-15"), *unmatched_events]
    )
    run_running_charges(inputs, warehouse, ONE_FILE_PER_BATCH)
    write_inputs(inputs, usage_events=[data_event, make_event(event_ts=None)])
    run_running_charges(inputs, warehouse)

    actual_df = read_running_charges(warehouse)
    monthly_usage_df = metering.aggregate_monthly_usage(inputs.read("usage_events"))
    expected_df = estimates.estimate_charges(monthly_usage_df, terms())
    assert values(actual_df, *expected_df.columns) == values(expected_df)
    columns = ("customer_id", "event_month", "record_count", "estimated_total_charge")
    assert values(actual_df, *columns) == [
        (1, None, 2, 22.0),
        (1, "2025-01", 2, 29.52),
        (1, "2025-02", 1, 22.0),
        (2, "2025-01", 1, None),
    ]
    assert enrichment.read_enriched(warehouse).count() == 6


def test_running_streams_pick_up_new_customer(spark, inputs, warehouse, terms):
    def feed_and_stop_streams():
        deadline = time.monotonic() + 120
        try:
            while len(spark.streams.active) < 3:
                assert time.monotonic() < deadline
                time.sleep(0.2)
            for new_subscribers, device_id in (([], 101), ([subscriber(3)], 103)):
                write_inputs(
                    inputs,
                    subscribers=new_subscribers,
                    usage_events=[make_event(device_id=device_id)],
                )
                # One stream feeds another, so drain each query twice.
                for query in spark.streams.active * 2:
                    query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()

    write_inputs(inputs, usage_events=[])
    config = INTERVAL_TRIGGER_CONFIG
    events_df = inputs.stream("usage_events")
    expectations.start_usage_checks(
        events_df, make_customers_loader(inputs), warehouse, config
    )
    run_concurrently(
        spark,
        lambda: run_running_charges(inputs, warehouse, config),
        feed_and_stop_streams,
    )
    totals_df = read_running_charges(warehouse)
    assert values(totals_df, "customer_id", "record_count") == [(1, 1), (3, 1)]
    assert values(warehouse.read(expectations.CHECKED_USAGE), "device_id") == [101, 103]


def test_terms_loader_reloads_only_when_source_files_change(inputs, terms):
    cached_df = terms()
    assert terms() is cached_df
    write_inputs(inputs, billing_plans=[plan(2)])
    assert terms() is not cached_df


def test_backfill_file_with_old_mtime_is_processed(inputs, warehouse, terms):
    write_inputs(inputs, usage_events=[make_event()])
    wait_for(enrichment.start_enrichment(inputs, terms, warehouse))
    source_dir = Path(inputs.path("usage_events"))
    processed_files = set(source_dir.iterdir())
    write_inputs(inputs, usage_events=[make_event()])
    (backfill_file,) = set(source_dir.iterdir()) - processed_files
    os.utime(backfill_file, (time.time() - 31 * 86400,) * 2)
    wait_for(enrichment.start_enrichment(inputs, terms, warehouse))
    assert enrichment.read_enriched(warehouse).count() == 2


def test_restart_requires_both_table_and_checkpoint(
    spark, inputs, warehouse, terms, tmp_path
):
    write_inputs(inputs, usage_events=[make_event()])
    wait_for(enrichment.start_enrichment(inputs, terms, warehouse))
    for subdir in (enrichment.ENRICHED_USAGE, "_checkpoints"):
        partial_copy = Warehouse(spark, str(tmp_path / f"only-{subdir}"))
        shutil.copytree(warehouse.path(subdir), partial_copy.path(subdir))
        with pytest.raises(ConfigurationError, match="checkpoint"):
            enrichment.start_enrichment(inputs, terms, partial_copy)


def test_batches_append_changed_rows_and_compaction_drops_old_versions(
    spark, inputs, warehouse, terms
):
    def run_batch(device_offsets, *extra_events):
        write_inputs(
            inputs,
            usage_events=[
                *(make_event(device_id=101 + n) for n in device_offsets),
                *extra_events,
            ],
        )
        run_running_charges(
            inputs, warehouse, StreamConfig(compact_every=2), terms=terms
        )
        change_log_df = warehouse.read(RUNNING_CHARGES)
        return change_log_df.count(), set(change_log_df.inputFiles())

    write_inputs(inputs, subscribers=map(subscriber, range(3, 401)))
    row_count, initial_files = run_batch(range(400), make_event(when="2025-02-15"))
    assert row_count == 401
    row_count, files = run_batch(range(0, 400, 10))
    assert row_count == 441 and initial_files < files
    assert run_batch(range(400))[0] == 841
    row_count, files = run_batch([0])
    assert row_count == 401 and {f for f in initial_files if "2025-02" in f} < files

    serving.register_sql(warehouse)
    for current_df in (read_running_charges(warehouse), spark.table("running_charges")):
        assert values(current_df, "record_count") == [1, *[2] * 360, *[3] * 39, 4]


@parametrize_totals_streams
def test_dimension_changes_do_not_reassign_or_reprice_earlier_usage(
    spark, inputs, warehouse, run, read
):
    def run_batch(owner_id, event_count):
        customers = [subscriber(owner_id, device_id=101), subscriber(3)]
        warehouse.table("customers").replace(make_df(spark, "subscribers", customers))
        write_inputs(
            inputs,
            usage_events=[make_event()] * event_count + [make_event(device_id=103)],
        )
        run(inputs, warehouse, terms=stored_terms(warehouse))

    warehouse.table("plans").replace(make_df(spark, "billing_plans", [plan()]))
    run_batch(owner_id=20, event_count=10)
    warehouse.table("plans").update(
        lambda plans_df: update_where(plans_df, "true", monthly_fee="30")
    )
    run_batch(owner_id=10, event_count=1)
    assert values(
        read(warehouse), "customer_id", "record_count", "estimated_total_charge"
    ) == [
        (3, 1, 22.0),
        (3, 1, 30.0),
        (10, 1, 30.0),
        (20, 10, 22.0),
    ]


@parametrize_totals_streams
def test_replay_completes_partially_written_batch(
    inputs, warehouse, terms, monkeypatch, run, read
):
    def append_partially_then_fail(table, df):
        original_append(table, df.filter("customer_id = 1"))
        raise OSError("a crash made up for the test")

    original_append = Table.append
    write_inputs(
        inputs, usage_events=[make_event(), make_event(), make_event(device_id=102)]
    )
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Table, "append", append_partially_then_fail)
        run(inputs, warehouse, terms=terms)
    run(inputs, warehouse, terms=terms)
    assert values(read(warehouse), "customer_id", "record_count") == [(1, 2), (2, 1)]
    table_name = RUNNING_CHARGES if run is run_running_charges else CLOSING_CHARGES
    assert warehouse.read(table_name).count() == 2


def test_missing_source_fails_fast(inputs, warehouse):
    with pytest.raises(MissingInputError, match="usage_events"):
        run_running_charges(inputs, warehouse)


def test_salting_hot_key_preserves_matched_events(
    inputs, warehouse, terms, no_broadcast
):
    write_inputs(inputs, usage_events=[make_event()] * 30 + [make_event(device_id=102)])
    write_inputs(inputs, usage_events=[make_event()] * 30 + [make_event(device_id=999)])
    wait_for(enrichment.start_enrichment(inputs, terms, warehouse))
    counts_df = (
        enrichment.read_enriched(warehouse).groupBy("customer_id", "plan_name").count()
    )
    assert values(counts_df) == [(1, "Plan 1", 60), (2, None, 1)]


def test_hot_key_in_later_batch_is_spread_across_tasks(
    spark, inputs, warehouse, terms, no_broadcast
):
    write_inputs(inputs, usage_events=[make_event(device_id=102)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        query = enrichment.start_enrichment(
            inputs, terms, warehouse, INTERVAL_TRIGGER_CONFIG
        )
    try:
        query.processAllAvailable()
        write_inputs(
            inputs, usage_events=[make_event(bytes_transferred=n) for n in range(3000)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    output_files = Path(warehouse.path(enrichment.ENRICHED_USAGE), "batch_id=1").glob(
        "*.parquet"
    )
    rows_per_task = [pq.read_metadata(file).num_rows for file in output_files]
    assert sum(rows_per_task) == 3000 and max(rows_per_task) < 1000


def test_upsert_is_idempotent_on_replay(inputs, warehouse, terms, crash_after_next):
    def run_upsert(delivery):
        sink = running_charges.make_upsert_sink(warehouse, delivery=delivery)
        run_running_charges(inputs, warehouse, terms=terms, sink=sink)

    write_inputs(
        inputs,
        usage_events=[
            make_event(),
            make_event(device_id=102),
            make_event(when="2025-02-15"),
        ],
    )
    crash_after_next("append")
    with pytest.raises(StreamingQueryException):
        run_upsert(delivery=1)
    write_inputs(inputs, usage_events=[make_event()])
    run_upsert(delivery=2)
    totals_df = read_running_charges(warehouse)
    assert values(
        totals_df, "customer_id", "event_month", "record_count", "last_delivery"
    ) == [
        (1, "2025-01", 2, 2),
        (1, "2025-02", 1, 1),
        (2, "2025-01", 1, 1),
    ]


def test_month_closes_after_48_hour_grace_period(
    inputs, warehouse, terms, crash_after_next
):
    def get_january_files():
        return {
            f for f in warehouse.read(CLOSING_CHARGES).inputFiles() if "2025-01" in f
        }

    future_dated_event = make_event(when="2030-01-01", received_at=at("2025-01-16"))
    write_inputs(
        inputs,
        usage_events=[make_event(), future_dated_event, make_event(event_ts=None)],
    )
    crash_after_next("append_batch")
    with pytest.raises(StreamingQueryException):
        run_month_close(inputs, warehouse)
    write_inputs(inputs, usage_events=[make_event(received_at=at("2025-02-03"))])
    run_month_close(inputs, warehouse)
    files_at_close = get_january_files()

    late_arrival = {"received_at": at("2025-02-03T00:00:01")}
    write_inputs(
        inputs,
        usage_events=[
            make_event(**late_arrival),
            make_event(device_id=102, **late_arrival),
        ],
    )
    write_inputs(inputs, usage_events=[make_event(when="2025-02-04")])
    run_month_close(inputs, warehouse, ONE_FILE_PER_BATCH)

    totals_df = read_closing_charges(warehouse)
    assert values(totals_df, "customer_id", "event_month", "record_count") == [
        (1, "2025-01", 2),
        (1, "2025-02", 1),
        (1, "2030-01", 1),
    ]
    assert get_january_files() == files_at_close


def test_state_stays_bounded_without_dropping_on_time_events(inputs, warehouse, terms):
    def process_events(*events):
        write_inputs(inputs, usage_events=events)
        for query in queries:
            query.processAllAvailable()

    write_inputs(inputs, usage_events=[])
    with progress.recorded_progress(warehouse):
        events_df = inputs.stream("usage_events")
        queries = [
            month_close.start_closing_readings(
                events_df, terms, warehouse, INTERVAL_TRIGGER_CONFIG
            )
        ]
        try:
            queries.append(
                month_close.start_closing_totals(warehouse, INTERVAL_TRIGGER_CONFIG)
            )
            for month in range(1, 5):
                process_events(
                    *(
                        make_event(when=f"2025-0{month}-15", device_id=d)
                        for d in (101, 102)
                    )
                )
            # These events were received in January, but their file arrives long after month close.
            process_events(make_event(), make_event())
            process_events(make_event(), make_event(when="2025-05-15"))
            assert (
                "rocksdbSstFileSize"
                in queries[1].lastProgress.stateOperators[0].customMetrics
            )
        finally:
            for query in queries:
                query.stop()

    january_df = read_closing_charges(warehouse).filter("event_month = '2025-01'")
    assert values(january_df, "customer_id", "record_count") == [(1, 4), (2, 1)]
    progress_df = progress.read_progress(warehouse, CLOSING_CHARGES)
    state_after_eviction = values(
        progress_df.filter("evicted_rows > 0"), "batch_id", "state_rows"
    )
    assert [state_rows for _, state_rows in state_after_eviction] == [2, 2, 2, 1]
    assert values(progress_df, "max(state_rows)", "sum(dropped_rows)") == [(4, 0)]
    assert values(progress_df, "every((rows_per_second > 0) = (input_rows > 0))") == [
        True
    ]


@pytest.mark.parametrize(("observed_outcomes", "passes"), [(1000, 1), (2, 2)])
def test_check_metrics_need_second_pass_only_above_observation_limit(
    inputs, warehouse, terms, monkeypatch, observed_outcomes, passes
):
    monkeypatch.setattr(expectations, "_OBSERVED_OUTCOMES", observed_outcomes)
    edge_case_events = [
        make_event(received_at=None),
        make_event(when="1969-12-31", device_id=None),
    ]
    write_inputs(
        inputs,
        usage_events=[
            make_event(),
            make_event(),
            make_event(device_id=999),
            *edge_case_events,
        ],
    )
    with progress.recorded_progress(warehouse):
        wait_for(
            expectations.start_usage_checks(
                inputs.stream("usage_events"), terms, warehouse
            )
        )
    assert values(
        expectations.read_check_totals(warehouse).filter("rule_name = 'customer_known'")
    ) == [
        (None, "customer_known", 1, 0, 1),
        ("1969-12", "customer_known", 1, 1, 0),
        ("2025-01", "customer_known", 3, 1, 2),
    ]
    progress_df = progress.read_progress(warehouse, expectations.CHECKED_USAGE)
    assert values(progress_df, "input_rows") == [5 * passes]


def test_checks_count_each_event_exactly_once_after_crash(
    inputs, warehouse, terms, crash_after_next
):
    def run_checks():
        rules = expectations.USAGE_RULES | {"plausible_length": "minutes >= 0"}
        events_df = inputs.stream("usage_events")
        wait_for(
            expectations.start_usage_checks(events_df, terms, warehouse, rules=rules)
        )

    write_inputs(
        inputs,
        usage_events=[
            make_event(),
            make_event(device_id=None),
            make_event(device_id=999),
        ],
    )
    crash_after_next("append_batch")
    with pytest.raises(StreamingQueryException):
        run_checks()
    write_inputs(inputs, usage_events=[make_event(), make_event(minutes=None)])
    run_checks()
    assert values(expectations.read_check_totals(warehouse)) == [
        ("2025-01", "customer_known", 5, 2, 2),
        ("2025-01", "device_present", 5, 1, 2),
        ("2025-01", "plausible_length", 5, 1, 2),
    ]
    valid_df = warehouse.read(expectations.CHECKED_USAGE)
    assert values(valid_df) == [
        (*make_event().values(), batch_id) for batch_id in (0, 1)
    ]
