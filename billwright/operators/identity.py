"""Verify signed identity envelopes in the assistant's call log using only native Spark functions."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.errors import ConfigurationError
from billwright.functions.columns import aliased_columns
from billwright.functions.text import ascii_json_string, parse_json_strict
from billwright.operators.joins import repartition_small_input
from billwright.sources.schemas import create_literal_df

# String fields covered by the signature. The user_groups array is also signed and sorts last.
_SIGNED_STRING_FIELDS = (
    "expires_at",
    "issued_at",
    "persona",
    "request_id",
    "session_id",
    "user_email",
)
_ENVELOPE_TYPE = "STRUCT<{}, signature: STRING, user_groups: ARRAY<STRING>>".format(
    ", ".join(f"{field}: STRING" for field in _SIGNED_STRING_FIELDS)
)
# An ISO 8601 timestamp with a UTC offset, in extended or basic format.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def verify_calls(calls: DataFrame, signing_key: bytes) -> DataFrame:
    """Deduplicate logged calls and add each envelope's ``status`` and verified ``identity``.

    The status is the first match among ``missing``, ``malformed``, ``bad_signature``,
    ``expired`` and ``valid``. The identity is a struct of user, groups, persona, session and
    request, and is null unless the envelope is valid.
    """
    log_columns = [name for name in calls.columns if name != "request_context"]
    status_expr = f"""
        CASE WHEN absent THEN 'missing'
             WHEN envelope IS NULL OR exists(envelope.user_groups, g -> g IS NULL) THEN 'malformed'
             WHEN envelope.signature IS DISTINCT FROM expected_signature THEN 'bad_signature'
             WHEN logged_at <= {_parse_iso_timestamp("envelope.expires_at")} THEN 'valid'
             ELSE 'expired' END
    """
    identity_expr = """
        CASE WHEN status = 'valid' THEN struct(
            envelope.user_email, envelope.user_groups, envelope.persona, envelope.session_id,
            envelope.request_id
        ) END
    """
    envelope_expr = f"""
        CASE WHEN schema_of_variant(document) IN ({_valid_envelope_schemas()})
             THEN CAST(document AS {_ENVELOPE_TYPE}) END
    """
    # A generator (explode) is evaluated once per row. With a plain column, the JSON would be
    # re-parsed in every downstream filter that the optimizer pushes below the projection.
    return (
        repartition_small_input(calls, "call_id")
        .selectExpr(
            *log_columns,
            "coalesce(request_context, '') = '' AS absent",
            f"{parse_json_strict('request_context')} AS document",
        )
        .selectExpr(
            *log_columns, "absent", f"explode(array({envelope_expr})) AS envelope"
        )
        .withColumn(
            "expected_signature",
            _hmac_sha256(calls.sparkSession, signing_key, _build_signing_payload()),
        )
        .select(
            *log_columns, *aliased_columns(status=status_expr, identity=identity_expr)
        )
        .dropDuplicates(["call_id"])
    )


def _valid_envelope_schemas() -> str:
    """Return a SQL list of well-formed envelope schemas: signed or not, with groups or none."""
    schemas = (
        "'OBJECT<{}, user_groups: ARRAY<{}>>'".format(
            ", ".join(f"{field}: STRING" for field in sorted(string_fields)), group_type
        )
        for string_fields in (
            _SIGNED_STRING_FIELDS,
            (*_SIGNED_STRING_FIELDS, "signature"),
        )
        for group_type in ("STRING", "VOID")
    )
    return ", ".join(schemas)


def _build_signing_payload() -> Column:
    """Rebuild the canonical JSON that was signed: sorted keys, single spaces, ASCII only."""
    groups = f"array_join(transform(envelope.user_groups, g -> {ascii_json_string('g')}), ', ')"
    values = {
        name: ascii_json_string(f"envelope.{name}") for name in _SIGNED_STRING_FIELDS
    }
    values["user_groups"] = f"'[' || {groups} || ']'"
    fields = ", ".join(f"""'"{name}": ' || {value}""" for name, value in values.items())
    return F.expr(f"CAST('{{' || concat_ws(', ', {fields}) || '}}' AS BINARY)")


def _hmac_sha256(spark: SparkSession, key: bytes, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA256 (RFC 2104) of ``message``.

    The padded keys are passed as data in a single-row relation. As literals, they would appear in
    query plans and leak into event logs and error messages.
    """
    if not key:
        raise ConfigurationError("the signing key is empty")
    block_size = hashlib.sha256().block_size
    if len(key) > block_size:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(block_size, b"\0")
    pads = {
        "inner": bytes(b ^ 0x36 for b in padded_key),
        "outer": bytes(b ^ 0x5C for b in padded_key),
    }
    keys = create_literal_df(
        spark, [(pads,)], "keys STRUCT<inner: BINARY, outer: BINARY>"
    ).scalar()
    inner_digest = F.unhex(F.sha2(F.concat(keys["inner"], message), 256))
    return F.sha2(F.concat(keys["outer"], inner_digest), 256)


def _parse_iso_timestamp(text: str) -> str:
    extended = (
        f"regexp_replace({text}, r'{_ISO_TIMESTAMP_PATTERN}', '$1-$2-$3 $4:$5:$6.$7$8')"
    )
    normalized = f"replace({extended}, ':.', ':00.')"
    return f"CASE WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN try_cast({normalized} AS TIMESTAMP) END"
