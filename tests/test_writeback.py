"""Tests for command confirmation, writeback, dispute escalation and the audit trail."""

import random
from datetime import timedelta
from unittest.mock import Mock

import pytest

from billwright.operators import audit, commands
from billwright.operators.commands import ACKNOWLEDGE, CREATE_DISPUTE, UPDATE_DISPUTE
from billwright.plans import writeback
from billwright.sources.scratch import materialize
from billwright.sources.tables import Table
from tests.building import (
    KEY,
    NOW,
    make_call,
    make_confirmed_write_calls,
    make_dispute,
    make_df,
    values,
)

OUTCOMES = {"confirm": "CONFIRMED", "cancel": "CANCELLED", "stage": "REPLACED"}
WEEK = timedelta(days=7)


def decide(spark, calls):
    return commands.resolve_commands(make_df(spark, "assistant_calls", calls), KEY)


@pytest.fixture(scope="module")
def confirmed(spark):
    write_calls = [
        make_confirmed_write_calls(1, ACKNOWLEDGE, target_id="A-1", reason="first"),
        make_confirmed_write_calls(2, ACKNOWLEDGE, target_id="A-1"),
        make_confirmed_write_calls(3, ACKNOWLEDGE, target_id="A-9"),
        make_confirmed_write_calls(
            4, CREATE_DISPUTE, customer_id="007", reason="wrong plan"
        ),
        make_confirmed_write_calls(5, CREATE_DISPUTE, customer_id="7.0"),
        make_confirmed_write_calls(
            6, UPDATE_DISPUTE, target_id="DSP-1", reason="CLOSED"
        ),
        make_confirmed_write_calls(
            7, UPDATE_DISPUTE, target_id="DSP-1", reason="UNDER_REVIEW"
        ),
        make_confirmed_write_calls(
            8, UPDATE_DISPUTE, target_id="DSP-1", reason="closed"
        ),
        make_confirmed_write_calls(9, UPDATE_DISPUTE, target_id="A-1", reason="CLOSED"),
        make_confirmed_write_calls(10, "waive_bill"),
    ]
    return materialize(
        commands.get_confirmed_commands(decide(spark, sum(write_calls, [])))
    )


@pytest.fixture
def stored(spark, warehouse):
    """Return a warehouse with two anomalies, a duplicated overdue dispute and one recent dispute."""
    warehouse.table("anomalies").replace(
        make_df(spark, "anomaly_id STRING", [("A-1",), ("A-2",)])
    )
    rows = [
        make_dispute("DSP-1", age=WEEK),
        make_dispute("DSP-1", age=WEEK),
        make_dispute("DSP-2"),
    ]
    writeback.import_disputes(warehouse, make_df(spark, "disputes", rows))
    return warehouse


def test_command_resolution_matches_sequential_log_replay(spark, either_join):
    rng = random.Random(3)
    calls = [
        make_call(
            call_id,
            rng.choice(["stage", "stage", "confirm", "confirm", "cancel", "usage"]),
            rng.randrange(0, 30_000, 300) + rng.choice([0, 0, 1]),
            token=rng.choice(["hot", "hot", "a", "b", None]),
            **({"request_context": None} if rng.random() < 0.3 else {}),
        )
        for call_id in range(600)
    ]
    log = sorted(calls, key=lambda c: (c["logged_at"], c["call_id"]))

    def replay(index, stage_call):
        for later_call in log[index + 1 :]:
            within_ttl = later_call["logged_at"] - stage_call["logged_at"] <= timedelta(
                seconds=600
            )
            is_anonymous_confirm = (
                later_call["tool_name"] == "confirm"
                and later_call["request_context"] is None
            )
            can_resolve = (
                later_call["tool_name"] in OUTCOMES and not is_anonymous_confirm
            )
            if (
                later_call["token"] == stage_call["token"]
                and within_ttl
                and can_resolve
            ):
                return (
                    stage_call["call_id"],
                    OUTCOMES[later_call["tool_name"]],
                    later_call["call_id"],
                )
        return stage_call["call_id"], "UNCONFIRMED", None

    expected = [
        replay(i, c)
        for i, c in enumerate(log)
        if c["tool_name"] == "stage" and c["token"]
    ]
    assert {outcome for _, outcome, _ in expected} == {
        *OUTCOMES.values(),
        "UNCONFIRMED",
    }
    resolved_df = decide(spark, calls + calls[:100])
    assert values(resolved_df, "command_id", "outcome", "decided_call_id") == sorted(
        expected
    )


def test_hot_token_with_identical_timestamps_is_spread_across_partitions(
    spark, no_broadcast
):
    hot_token_calls = [
        make_call(n, ("stage", "confirm")[n % 2], token="hot") for n in range(400)
    ]
    other_calls = [make_call(n, "stage", token=f"token-{n}") for n in range(400, 1200)]
    resolved_df = decide(spark, hot_token_calls + other_calls)
    assert values(
        resolved_df.filter("outcome = 'CONFIRMED'"), "command_id", "decided_call_id"
    ) == [(n, n + 1) for n in range(0, 400, 2)]
    assert (
        max(spark.read.parquet(file).count() for file in resolved_df.inputFiles()) < 200
    )


def test_token_ttl_is_exactly_ten_minutes(spark):
    calls = [
        make_call(1, "stage", 0, token="a"),
        make_call(2, "confirm", 600, token="a"),
        make_call(3, "stage", 0, token="b"),
        make_call(4, "confirm", 600.000001, token="b"),
    ]
    assert values(decide(spark, calls), "command_id", "outcome") == [
        (1, "CONFIRMED"),
        (3, "UNCONFIRMED"),
    ]


def test_latest_acknowledgement_is_preserved_on_replay(stored, confirmed):
    for batch_df in (confirmed, confirmed, confirmed.filter("command_id = 10")):
        writeback.acknowledge_anomalies(stored, batch_df)
        assert values(stored.read("anomalies")) == [
            ("A-1", "agent", NOW + timedelta(seconds=21), "", None),
            ("A-2", None, None, None, None),
        ]


def test_replayed_commands_do_not_undo_later_changes(stored, confirmed):
    assert writeback.apply_dispute_commands(stored, confirmed) == 4
    assert values(stored.read("rejected_commands"), "command_id") == [50, 80, 90, 100]
    assert values(stored.read("disputes"), "command_id", "customer_id", "status") == [
        (None, 1, "OPEN"),
        (None, 1, "UNDER_REVIEW"),
        (None, 1, "UNDER_REVIEW"),
        (40, 7, "OPEN"),
    ]
    assert writeback.escalate_overdue_disputes(stored, NOW) == 2
    rows_after_escalation = values(stored.read("disputes").drop("status_decision"))
    writeback.apply_dispute_commands(stored, confirmed)
    assert (
        values(stored.read("disputes").drop("status_decision")) == rows_after_escalation
    )


def test_restart_completes_audit_trail(spark, stored, confirmed, monkeypatch):
    legacy_audit_df = make_df(
        spark, "audit_id STRING, result_status STRING", [("legacy", "SUCCESS")]
    )
    stored.table("write_audit").replace(legacy_audit_df)
    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(audit, "command_outcomes", Mock(side_effect=SystemExit))
        writeback.apply_audited_commands(stored, confirmed)
    assert audit.unanswered_intents(stored.read("write_audit")).count() == 9

    assert writeback.apply_audited_commands(stored, confirmed) == 9
    assert writeback.apply_audited_commands(stored, confirmed) == 0
    audit_df = stored.read("write_audit")
    assert values(audit_df.groupBy("result_status").count()) == [
        ("FAILED", 4),
        ("PENDING", 9),
        ("SUCCESS", 5 + 1),
    ]
    assert values(audit_df.filter("result_status = 'FAILED'"), "operation_id") == [
        30,
        50,
        80,
        90,
    ]
    assert set(values(audit_df, "initiating_user")) == {None, "kim@staff.example"}
    assert stored.read("disputes").count() == 4


def test_escalates_only_pending_disputes_older_than_five_days(spark, warehouse):
    five_days = timedelta(days=5)
    rows = [
        make_dispute("on the day", age=five_days),
        make_dispute("over", "UNDER_REVIEW", age=five_days + timedelta(seconds=1)),
        make_dispute("already", "ESCALATED", age=WEEK),
        make_dispute("misspelt", "open", age=WEEK),
    ]
    writeback.import_disputes(warehouse, make_df(spark, "disputes", rows))
    assert [writeback.escalate_overdue_disputes(warehouse, NOW) for _ in range(2)] == [
        1,
        0,
    ]
    updated_df = warehouse.read("disputes").filter("updated_at != created_at")
    assert values(updated_df, "dispute_id", "status", "updated_at") == [
        ("over", "ESCALATED", NOW)
    ]
    assert values(
        warehouse.read("write_audit"), "target_record_id", "result_status"
    ) == [
        ("over", "PENDING"),
        ("over", "SUCCESS"),
    ]


def test_dispute_closed_upstream_is_not_escalated(spark, warehouse):
    def import_and_escalate(rows, as_of):
        imported_count = writeback.import_disputes(
            warehouse, make_df(spark, "disputes", rows)
        )
        return imported_count, writeback.escalate_overdue_disputes(warehouse, as_of)

    closed = make_dispute("DSP-1", "CLOSED", updated_at=NOW + timedelta(days=1))
    assert import_and_escalate([make_dispute("DSP-1"), make_dispute("DSP-2")], NOW) == (
        2,
        0,
    )
    assert import_and_escalate([closed, make_dispute("DSP-2")], NOW + WEEK) == (1, 1)
    assert import_and_escalate(
        [closed, make_dispute("DSP-2"), make_dispute("DSP-3", "CLOSED")], NOW + 2 * WEEK
    ) == (1, 0)
    assert values(warehouse.read("disputes"), "dispute_id", "status") == [
        ("DSP-1", "CLOSED"),
        ("DSP-2", "ESCALATED"),
        ("DSP-3", "CLOSED"),
    ]


def test_late_arriving_closure_overrides_escalation(spark, stored, confirmed):
    def import_rows(*rows):
        return writeback.import_disputes(stored, make_df(spark, "disputes", rows))

    writeback.apply_dispute_commands(stored, confirmed.filter("command_id = 70"))
    assert writeback.escalate_overdue_disputes(stored, NOW + WEEK) == 3
    assert import_rows(make_dispute("DSP-2")) == 0
    # The DSP-1 closure is ignored because it predates the command that set UNDER_REVIEW.
    assert (
        import_rows(
            *(make_dispute(f"DSP-{n}", "CLOSED", updated_at=NOW) for n in (1, 2))
        )
        == 1
    )
    assert values(stored.read("disputes"), "dispute_id", "status") == [
        *[("DSP-1", "ESCALATED")] * 2,
        ("DSP-2", "CLOSED"),
    ]


def test_dispute_job_interleaves_commands_and_escalation_across_crash(
    spark, warehouse, confirmed, monkeypatch
):
    def run_job(weeks_elapsed, *command_ids):
        commands_df = confirmed.filter(confirmed["command_id"].isin(*command_ids))
        return writeback.run_dispute_job(
            warehouse, NOW + weeks_elapsed * WEEK, commands_df
        )

    writeback.import_disputes(
        warehouse, make_df(spark, "disputes", [make_dispute("DSP-1")])
    )
    assert run_job(1, 10, 40, 100) == (1, 2)
    assert run_job(2, 60, 80) == (2, 0)
    assert values(warehouse.read("disputes"), "status") == ["CLOSED", "ESCALATED"]
    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(audit, "unanswered_intents", Mock(side_effect=SystemExit))
        run_job(3, 70)
    assert run_job(3, 70) == (0, 0)

    audit_df = warehouse.read("write_audit")
    assert values(
        audit.summarize_dispute_activity(audit_df).filter("dispute_id = 'DSP-1'")
    ) == [("DSP-1", 2, 2)]
    assert len(set(values(audit_df, "audit_id"))) == audit_df.count() == 2 * (4 + 3)
    assert values(warehouse.read("rejected_commands"), "command_id") == [80, 100]


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (SystemExit, [("PENDING", 2), ("SUCCESS", 2)]),
        (OSError, [("FAILED", 2), ("PENDING", 4), ("SUCCESS", 2)]),
    ],
)
def test_escalation_recovers_from_process_exit_or_error(
    stored, monkeypatch, failure, expected
):
    with monkeypatch.context() as patched, pytest.raises(failure):
        patched.setattr(Table, "update", Mock(side_effect=failure))
        writeback.escalate_overdue_disputes(stored, NOW)
    assert writeback.escalate_overdue_disputes(stored, NOW + timedelta(hours=1)) == 2
    audit_df = stored.read("write_audit")
    assert values(audit_df.groupBy("result_status").count()) == expected
    assert len(set(values(audit_df, "audit_id"))) == audit_df.count()
