"""Tests for attributing audited writes to assistant sessions. All users and calls are synthetic."""

import json

from billwright.config.personas import Persona, PersonaRules
from billwright.plans import governance
from tests.building import KEY, make_call, envelope, make_df, values

RULES = PersonaRules("care", {"care": Persona(["stage", "confirm"])})


def test_write_is_attributed_to_confirming_session(spark):
    other_session = {"request_context": json.dumps(envelope(session_id="se-2"))}
    forged_context = {"request_context": json.dumps(envelope(b"another key"))}
    restricted_table = {
        "catalog_name": "corp",
        "schema_name": "billing",
        "table_name": "disputes",
    }
    calls = [
        *(
            make_call(1, "stage", token="a", **restricted_table, **other_session),
            make_call(2, "confirm", token="a"),
        ),
        *(
            make_call(3, "stage", token="b", **restricted_table),
            make_call(4, "confirm", token="b", **restricted_table),
        ),
        *(
            make_call(5, "stage", token="c"),
            make_call(6, "confirm", token="c", **restricted_table),
        ),
        *(make_call(7, "stage", token="d"), make_call(8, "confirm", token="d")),
        *(
            make_call(9, "usage", **other_session),
            make_call(10, "stage", **forged_context),
        ),
    ]
    operation_statuses = {1: "SUCCESS", 3: "SUCCESS", 5: "FAILED", 7: "PENDING"}
    operation_statuses |= {99: "SUCCESS", None: "FAILED"}
    review_df = governance.review_sessions(
        make_df(spark, "assistant_calls", calls * 2),
        make_df(
            spark,
            "asset_tags",
            [(*restricted_table.values(), "gov.allowed.personas", "finance")],
        ),
        make_df(
            spark,
            "operation_id BIGINT, result_status STRING",
            operation_statuses.items(),
        ),
        KEY,
        RULES,
    )
    assert values(review_df.drop("first_call_at", "last_call_at")) == [
        (None, None, 1, 0, [99], 1, 0, 0),
        ("kim@staff.example", "se-1", 7, 3, [1, 3, 5, 7], 2, 1, 2),
        ("kim@staff.example", "se-2", 2, 2, [], 0, 0, 0),
    ]
