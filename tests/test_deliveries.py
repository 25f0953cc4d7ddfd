"""Tests for incremental billing of usage deliveries without rereading billed files."""

import os
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from billwright.errors import MissingInputError
from billwright.plans import invoicing, usage_store
from billwright.sources.deliveries import FileLedger
from billwright.sources.tables import Warehouse
from tests.building import (
    MB,
    at,
    make_event,
    make_df,
    write_inputs,
    plan,
    subscriber,
    values,
)

DATA_EVENT = make_event("data_local", bytes_transferred=700 * MB)


@pytest.fixture
def billed_file(inputs, warehouse):
    """Run invoicing and return its only usage file, which includes an unknown device's event."""
    write_inputs(inputs, billing_plans=[plan()], subscribers=map(subscriber, [1, 2]))
    write_inputs(
        inputs,
        usage_events=[DATA_EVENT, make_event(device_id=102), make_event(device_id=103)],
    )
    invoicing.run_invoicing(inputs, warehouse)
    (file,) = Path(inputs.path("usage_events")).iterdir()
    return file


def swap_content(file, content):
    """Overwrite a file, preserving its mtime, and return the original bytes.

    `content` must match the original size to bypass change detection. None zero-fills the file.
    """
    original = file.read_bytes()
    mtime_ns = file.stat().st_mtime_ns
    file.write_bytes(content or bytes(len(original)))
    os.utime(file, ns=(mtime_ns, mtime_ns))
    return original


@contextmanager
def unreadable_rows(file):
    """Temporarily zero out a Parquet file's row data, keeping the footer schema and statistics."""
    content = file.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    swap_content(file, bytes(footer_offset) + content[footer_offset:])
    yield
    swap_content(file, content)


def write_events_file(inputs, *events):
    events_dir = Path(inputs.path("usage_events"))
    existing_files = set(events_dir.iterdir())
    write_inputs(inputs, usage_events=events)
    (file,) = set(events_dir.iterdir()) - existing_files
    return file


def assert_matches_full_run(inputs, warehouse):
    fresh_warehouse = Warehouse(inputs.spark, f"{warehouse.folder}-fresh")
    invoicing.run_invoicing(inputs, fresh_warehouse)
    for table in ("monthly_invoices", "billable_usage", "customers", "plans"):
        incremental_df, full_df = (
            wh.read(table).drop("delivery") for wh in (warehouse, fresh_warehouse)
        )
        assert values(incremental_df) == values(full_df)


def test_rebill_reads_only_new_files(inputs, warehouse, billed_file, monkeypatch):
    write_inputs(
        inputs,
        usage_events=[
            DATA_EVENT | {"received_at": at("2020-01-01")},
            make_event(when="2025-02-01"),
        ],
    )
    (backfill_file,) = set(billed_file.parent.iterdir()) - {billed_file}
    os.utime(
        backfill_file.rename(billed_file.with_name("back fill [1].parquet")), (0, 0)
    )
    content = swap_content(billed_file, None)
    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(FileLedger, "record", Mock(side_effect=SystemExit))
        invoicing.rebill(inputs, warehouse)
    write_inputs(inputs, usage_events=[make_event("texts_roaming", device_id=102)])
    assert values(invoicing.rebill(inputs, warehouse)) == [
        (1, "2025-01", "29.52", "29.52", "UNCHANGED"),
        (1, "2025-02", "22.00", "22.00", "UNCHANGED"),
        (2, "2025-01", "22.00", "22.25", "CHANGED"),
    ]
    ledger_df = warehouse.read("billed_files")
    assert values(ledger_df, "delivery", "row_count") == [(0, 3), (1, 1), (1, 2)]
    write_inputs(inputs, usage_events=[make_event(device_id=999)])
    assert set(values(invoicing.rebill(inputs, warehouse), "change_kind")) == {
        "UNCHANGED"
    }
    swap_content(billed_file, content)
    assert_matches_full_run(inputs, warehouse)


@pytest.mark.parametrize(
    ("start", "deliveries"), [(date(2025, 1, 16), 2), (date(2025, 1, 15), 1)]
)
def test_historical_usage_is_rebilled_only_if_new_contract_covers_it(
    inputs, warehouse, billed_file, start, deliveries
):
    write_inputs(inputs, subscribers=[subscriber(3, contract_start_dt=start, plan=2)])
    write_inputs(
        inputs,
        billing_plans=[plan(2)],
        usage_events=[make_event(when="2025-02-01", device_id=103)],
    )
    invoicing.update_invoices(inputs, warehouse)
    assert len(set(values(warehouse.read("usage_meters"), "delivery"))) == deliveries
    assert_matches_full_run(inputs, warehouse)


def test_modified_billed_file_requires_full_run(inputs, warehouse, billed_file):
    os.utime(billed_file, (0, 0))
    with pytest.raises(MissingInputError, match="whole invoice run"):
        invoicing.rebill(inputs, warehouse)
    invoicing.update_invoices(inputs, warehouse)
    assert set(values(invoicing.rebill(inputs, warehouse), "change_kind")) == {
        "UNCHANGED"
    }
    assert warehouse.read("billable_usage").count() == 2


def test_new_file_with_missing_column_is_not_recorded_as_billed(
    inputs, warehouse, billed_file
):
    incomplete_df = make_df(inputs.spark, "usage_events", [DATA_EVENT]).drop(
        "bytes_transferred"
    )
    incomplete_df.write.mode("append").parquet(inputs.path("usage_events"))
    with pytest.raises(MissingInputError, match="bytes_transferred"):
        invoicing.rebill(inputs, warehouse)
    assert values(warehouse.read("billed_files"), "delivery") == [0]


def test_restates_corrected_and_withdrawn_files_without_reading_older_usage(
    inputs, warehouse, billed_file
):
    incorrect_file = write_events_file(inputs, DATA_EVENT)
    write_events_file(inputs, make_event(when="2025-02-01"))
    invoicing.rebill(inputs, warehouse)
    withdrawn_file = write_events_file(inputs, make_event(when="2025-03-01"))
    invoicing.rebill(inputs, warehouse)

    corrected_events = [
        make_event("texts_roaming", device_id=102),
        make_event(when="2025-04-01", device_id=102),
    ]
    write_events_file(inputs, *corrected_events).replace(incorrect_file)
    withdrawn_file.unlink()
    with unreadable_rows(billed_file):
        assert values(invoicing.restate_invoices(inputs, warehouse)) == [
            (1, "2025-01", "29.52", "22.00", "-7.52", "CREDIT"),
            (1, "2025-03", "22.00", None, "-22.00", "CANCELLED"),
            (2, "2025-01", "22.00", "22.25", "0.25", "DEBIT"),
            (2, "2025-04", None, "22.00", "22.00", "NEW"),
        ]
        assert invoicing.restate_invoices(inputs, warehouse).isEmpty()
    entries = values(
        warehouse.read("billed_files"), "delivery", "row_count", "withdrawn"
    )
    assert entries == [
        (0, 3, False),
        (1, 1, False),
        (1, 1, True),
        (2, 1, True),
        (3, 2, False),
    ]
    assert_matches_full_run(inputs, warehouse)


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (usage_store, "store_delivery"),
        (usage_store, "total_meters"),
        (FileLedger, "settle"),
    ],
)
def test_file_restored_after_failed_restatement_is_billed_once(
    inputs, warehouse, billed_file, monkeypatch, owner, step
):
    file = write_events_file(inputs, DATA_EVENT)
    invoicing.rebill(inputs, warehouse)
    hidden_file = file.rename(file.with_name("_set_aside"))
    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(owner, step, Mock(side_effect=SystemExit))
        invoicing.update_invoices(inputs, warehouse)
    hidden_file.rename(file)
    with pytest.raises(MissingInputError, match="restate"):
        invoicing.rebill(inputs, warehouse)
    with unreadable_rows(billed_file):
        invoicing.update_invoices(inputs, warehouse)
    assert_matches_full_run(inputs, warehouse)


def test_backdated_contract_restates_file_split_across_deliveries(
    inputs, warehouse, billed_file
):
    days = [f"2025-02-0{day}" for day in (1, 2, 3)]
    write_events_file(
        inputs, *(make_event("texts_roaming", day, device_id=104) for day in days)
    )
    for cutoff in days[1:]:
        invoicing.rebill(inputs, warehouse, received_before=at(cutoff))
    write_inputs(
        inputs, subscribers=[subscriber(4, contract_start_dt=date(2025, 2, 1))]
    )
    with unreadable_rows(billed_file):
        adjustments = values(invoicing.restate_invoices(inputs, warehouse))
    assert adjustments == [(4, "2025-02", None, "22.75", "22.75", "NEW")]
    meters_df = warehouse.read("usage_meters").filter("device_id = 104")
    assert values(meters_df, "delivery", "event_count") == [(1, 1), (2, 1), (3, 1)]
    assert_matches_full_run(inputs, warehouse)
