"""Tests for identity envelopes signed with Python's hmac. All users and keys are synthetic."""

import json

import pytest

from billwright.errors import ConfigurationError
from billwright.operators.identity import verify_calls
from tests.building import KEY, make_call, envelope, make_df, values


def verify(spark, payloads, key=KEY):
    calls = [
        make_call(call_id, request_context=payload)
        for call_id, payload in enumerate(payloads)
    ]
    return verify_calls(make_df(spark, "assistant_calls", calls * 2), key)


def get_statuses(spark, payloads, key=KEY):
    return [
        status
        for _, status in values(verify(spark, payloads, key), "call_id", "status")
    ]


def without_member(members, name):
    return {member: value for member, value in members.items() if member != name}


def test_verification_ignores_json_formatting_and_escaping(spark):
    special_char_envelope = envelope(
        user_email='zoë "📱"\\\n\x01\x7f/', user_groups=["équipe, nord", '": "', ""]
    )
    payloads = [
        json.dumps(special_char_envelope),
        json.dumps(special_char_envelope, ensure_ascii=False, separators=(",", ":")),
        json.dumps(special_char_envelope, indent=2, sort_keys=True).replace("/", "\\/")
        + "\n",
        json.dumps(envelope(user_groups=[])).replace("persona", "\\u0070ersona"),
    ]
    assert get_statuses(spark, payloads) == ["valid"] * len(payloads)
    assert values(verify(spark, payloads[:1]), "identity.user_email") == [
        special_char_envelope["user_email"]
    ]


def test_invalid_json_or_schema_mismatch_is_malformed(spark):
    valid_json = json.dumps(envelope())
    # Intentionally malformed envelopes.
    payloads = [
        valid_json[:-1],
        valid_json + " x",
        valid_json + valid_json,
        f"[{valid_json}]",
        " ",
        "null",
        '"text"',
        "{}",
    ]
    payloads.append(valid_json.replace("{", '{"persona": "executive", ', 1))
    payloads += map(
        json.dumps,
        [
            envelope(scope="all"),
            without_member(envelope(), "session_id"),
            envelope(session_id=7),
            envelope(persona=None),
            envelope(user_groups="care_desk"),
            envelope(user_groups=["a", None]),
            envelope(user_groups=[None]),
            envelope(user_groups=["a", 1]),
            envelope() | {"signature": None},
        ],
    )
    assert get_statuses(spark, [None, "", *payloads]) == ["missing"] * 2 + [
        "malformed"
    ] * len(payloads)


def test_signature_is_checked_before_expiry(spark):
    forged_envelopes = [
        envelope() | {"persona": "executive"},
        envelope(key=b"another made-up key"),
        without_member(envelope(), "signature"),
        envelope() | {"signature": envelope()["signature"].upper()},
        envelope() | {"expires_at": "2020-01-01T00:00:00+00:00"},
    ]
    verified_df = verify(spark, map(json.dumps, forged_envelopes))
    assert values(verified_df, "status", "identity") == [("bad_signature", None)] * len(
        forged_envelopes
    )


def test_envelope_is_valid_up_to_and_including_expiry(spark):
    expected = {
        "2025-06-30T18:00:00+00:00": "valid",
        "2025-06-30T20:00:00+02:00": "valid",
        "2025-06-30T18:00:00.000001Z": "valid",
        "2025-06-30T13:00-05": "valid",
        "20250630T233000+0530": "valid",
        "2025-06-30T17:59:59.999999+00:00": "expired",
        "2025-06-30T19:59:59+02:00": "expired",
        "2099-01-01T00:00:00": "expired",
        "2099-01-01": "expired",
        "2099-02-30T00:00:00Z": "expired",
        "tomorrow": "expired",
    }
    payloads = [json.dumps(envelope(expires_at=expiry)) for expiry in expected]
    assert dict(zip(expected, get_statuses(spark, payloads), strict=True)) == expected


@pytest.mark.parametrize("length", [64, 65])
def test_accepts_keys_at_and_above_hmac_block_size(spark, length):
    key = bytes(range(length))
    assert get_statuses(spark, [json.dumps(envelope(key))], key) == ["valid"]


def test_query_plans_contain_no_key_material_or_python_udfs(spark):
    verified_df = verify(spark, [json.dumps(envelope())])
    verified_df.collect()
    query_plans = verified_df._jdf.queryExecution().toString()
    for key_variant in (
        KEY,
        bytes(b ^ 0x36 for b in KEY),
        bytes(b ^ 0x5C for b in KEY),
    ):
        assert (
            key_variant.decode() not in query_plans
            and key_variant.hex() not in query_plans.lower()
        )
    assert "Python" not in query_plans


def test_rejects_empty_key(spark):
    with pytest.raises(ConfigurationError):
        verify(spark, [], b"")
