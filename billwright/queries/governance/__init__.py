"""Governance queries for tags, access policies and call log audits."""

from pyspark.sql import DataFrame, SparkSession

from billwright.config.personas import load_personas
from billwright.operators import access, tags
from billwright.operators.tariff import PII_COLUMNS
from billwright.plans import governance
from billwright.queries.settings import (
    RUN_TIME,
    build_audited_warehouse,
    get_derived_tables,
)
from billwright.sources.inputs import Inputs
from billwright.sources.tables import create_scratch_warehouse


def apply_governance_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard tags and return the stored export of all governance tags."""
    asset_tags = Inputs(spark, data_dir).read("asset_tags")
    return governance.run_tagging(create_scratch_warehouse(spark), asset_tags, RUN_TIME)


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables that are missing a required governance tag."""
    return tags.find_tables_missing_tags(Inputs(spark, data_dir).read("asset_tags"))


def governed_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the PII-free customer view, or no rows if no tag requires the view."""
    tables = get_derived_tables(spark, data_dir)
    pii_table = governance.PiiTable(
        ("corp", "billing", "subscribers"), tables.customers, PII_COLUMNS
    )
    views = governance.publish_governed_views(
        create_scratch_warehouse(spark), tables.inputs.read("asset_tags"), [pii_table]
    )
    return views.get(pii_table.view_name, tables.customers.drop(*PII_COLUMNS).limit(0))


def resolve_asset_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's effective access policy."""
    return access.resolve_policies(Inputs(spark, data_dir).read("asset_tags"))


def verify_identity_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each logged call's signed identity is present, intact, authentic and unexpired."""
    return get_derived_tables(spark, data_dir).verified_calls.select(
        "call_id",
        "status",
        "identity.user_email",
        "identity.persona",
        "identity.request_id",
    )


def audit_asset_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each logged call against the policy of the table it accessed."""
    tables = get_derived_tables(spark, data_dir)
    asset_tags = tables.inputs.read("asset_tags")
    calls = tables.inputs.read("assistant_calls")
    return access.audit_asset_access(tables.verified_calls, asset_tags, profile=calls)


def audit_persona_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each logged call against the user's groups and their persona's allowed tools."""
    return access.audit_entitlements(
        get_derived_tables(spark, data_dir).verified_calls, load_personas()
    )


def review_assistant_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize calls, audited writes and policy-violating writes per assistant session."""
    tables = get_derived_tables(spark, data_dir)
    calls = tables.inputs.read("assistant_calls")
    asset_tags = tables.inputs.read("asset_tags")
    audit_log = build_audited_warehouse(spark, data_dir).read("write_audit")
    return governance.review_sessions(
        calls, asset_tags, audit_log, tables.signing_key, load_personas()
    )
