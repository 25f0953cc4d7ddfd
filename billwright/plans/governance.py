"""Tag assets, audit logged calls and publish PII-redacted views."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from billwright.config.personas import PersonaRules
from billwright.functions.columns import quoted
from billwright.operators import access, commands, sessions, tags
from billwright.operators.identity import verify_calls
from billwright.session import run_concurrently
from billwright.sources.inputs import Inputs
from billwright.sources.schemas import INPUT_SCHEMAS, create_literal_df
from billwright.sources.scratch import materialize
from billwright.sources.tables import Warehouse

log = logging.getLogger(__name__)

# Tags applied to views whose PII columns have been dropped.
GOVERNED_VIEW_TAGS = {
    "gov.identity.mode": "required",
    "gov.pii.level": "none",
    "gov.projection.policy": "redacted",
}
_ASSET_SCHEMA = "catalog_name STRING, schema_name STRING, table_name STRING"


@dataclass(frozen=True)
class PiiTable:
    """A table's (catalog, schema, name) identifier, data and PII columns."""

    asset: tuple[str, str, str]
    rows: DataFrame
    columns: Sequence[str]

    @property
    def view_name(self) -> str:
        """The name of the table's governed view."""
        return "_".join([*self.asset, "governed"])


def run_tagging(
    warehouse: Warehouse,
    asset_tags: DataFrame,
    as_of: datetime,
    rules: Sequence[tags.TagRule] = tags.STANDARD_RULES,
    export_schema: str | None = None,
) -> DataFrame:
    """Apply the tag rules and store ``asset_tags``, then overwrite and return ``tag_export``."""
    stored_tags = warehouse.store("asset_tags", tags.apply_tags(asset_tags, rules))
    return warehouse.store(
        "tag_export", tags.export_tags(stored_tags, as_of, export_schema)
    )


def run_call_audit(
    inputs: Inputs, warehouse: Warehouse, signing_key: bytes, personas: PersonaRules
) -> None:
    """Verify each logged call once, then overwrite ``access_audit`` and ``entitlement_audit``."""
    inputs.require("assistant_calls", "asset_tags")
    verified_calls = materialize(
        verify_calls(inputs.read("assistant_calls"), signing_key)
    )
    access_audit = access.audit_asset_access(verified_calls, inputs.read("asset_tags"))
    entitlement_audit = access.audit_entitlements(verified_calls, personas)
    run_concurrently(
        inputs.spark,
        lambda: warehouse.table("access_audit").replace(access_audit),
        lambda: warehouse.table("entitlement_audit").replace(entitlement_audit),
    )


def review_sessions(
    calls: DataFrame,
    asset_tags: DataFrame,
    audit_log: DataFrame,
    signing_key: bytes,
    personas: PersonaRules,
) -> DataFrame:
    """Trace each write in ``audit_log`` to its session in ``calls``.

    A call is denied unless both the policies in ``asset_tags`` and the persona rules allow it. No
    tables are modified. See :func:`billwright.operators.sessions.review_sessions` for the output.
    """
    verified_calls = materialize(verify_calls(calls, signing_key))
    audits = (
        access.audit_asset_access(verified_calls, asset_tags),
        access.audit_entitlements(verified_calls, personas),
    )
    confirmed_commands = commands.get_confirmed_commands(
        commands.resolve_verified_commands(verified_calls)
    )
    operations = sessions.get_audited_operations(audit_log, confirmed_commands)
    session_calls = materialize(sessions.build_session_calls(verified_calls, *audits))
    return sessions.review_sessions(session_calls, operations)


def publish_governed_views(
    warehouse: Warehouse, asset_tags: DataFrame, pii_tables: Sequence[PiiTable]
) -> dict[str, DataFrame]:
    """Publish a view without PII columns for each configured table tagged for redaction.

    Upserts the views' tags into ``asset_tags`` and stores the result. Records the outcome for every
    table that requires redaction in ``governed_views``. Returns the published views keyed by name.
    """
    spark = warehouse.spark
    tables_to_redact = tags.find_tables_to_redact(asset_tags)
    # Collect only configured tables to the driver, regardless of how many require redaction.
    configured_assets = create_literal_df(
        spark, (table.asset for table in pii_tables), _ASSET_SCHEMA
    )
    matched_assets = set(
        map(
            tuple,
            tables_to_redact.join(
                configured_assets, list(tags.ASSET_KEY), "left_semi"
            ).collect(),
        )
    )

    views, outcomes, view_tags = {}, [], []
    for table in (table for table in pii_tables if table.asset in matched_assets):
        redacted_df = table.rows.drop(*table.columns)
        if not redacted_df.columns:
            outcomes.append((*table.asset, None, "skipped: no column would remain"))
        elif table.columns:
            redacted_df.createOrReplaceTempView(quoted(table.view_name))
            views[table.view_name] = redacted_df
            outcomes.append((*table.asset, table.view_name, "created"))
            view_asset = (*table.asset[:2], table.view_name)
            view_tags += [
                (*view_asset, name, value) for name, value in GOVERNED_VIEW_TAGS.items()
            ]

    view_tags_df = create_literal_df(spark, view_tags, INPUT_SCHEMAS["asset_tags"])
    merged_tags = asset_tags.join(
        view_tags_df, [*tags.ASSET_KEY, "tag_name"], "left_anti"
    ).unionByName(view_tags_df)
    outcomes_df = create_literal_df(
        spark, outcomes, f"{_ASSET_SCHEMA}, view_name STRING, outcome STRING"
    )
    report = tables_to_redact.join(outcomes_df, list(tags.ASSET_KEY), "left").fillna(
        {"outcome": "skipped: no personal columns are configured"}
    )
    # Overwrite the asset_tags table last, because the input DataFrame may read from it.
    candidate_count = warehouse.table("governed_views").replace(report)
    warehouse.table("asset_tags").replace(merged_tags)
    log.info(
        "Created the views %s and skipped %d tables",
        list(views),
        candidate_count - len(views),
    )
    return views
