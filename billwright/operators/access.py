"""Audit logged calls against table policies and persona entitlements.

Calls are evaluated after the fact. This module does not enforce access control.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.config.personas import PersonaRules
from billwright.functions.columns import aliased_columns
from billwright.functions.text import strip
from billwright.operators.joins import lookup_join
from billwright.operators.tags import ASSET_KEY, IS_GOVERNANCE_TAG, IS_TABLE

# Maps each policy setting to its (tag name, default value).
POLICY_SETTINGS = {
    "identity_mode": ("gov.identity.mode", "none"),
    "pii_level": ("gov.pii.level", "none"),
    "audit_required": ("gov.audit.required", "false"),
    "allowed_personas": ("gov.allowed.personas", ""),
    "projection_policy": ("gov.projection.policy", "full"),
    "write_policy": ("gov.write.policy", "user_confirmed"),
    "data_classification": ("gov.data.classification", "internal"),
}
# Taggable levels and their key columns, most specific first.
_POLICY_LEVELS = {"table": ASSET_KEY, "schema": ASSET_KEY[:2], "catalog": ASSET_KEY[:1]}


def with_policy(
    assets: DataFrame, tag_listing: DataFrame, *, profile: DataFrame | None = None
) -> DataFrame:
    """Add the effective policy for each row's table and the ``policy_level`` that defines it.

    The most specific level with any governance tag supplies the whole policy; levels are never
    merged. ``profile`` is a cheap DataFrame with the same key distribution, used to detect skew.
    """
    setting_exprs = ", ".join(
        f"max(IF(tag_name = '{tag}', tag_value, NULL)) AS {name}"
        for name, (tag, _) in POLICY_SETTINGS.items()
    )
    governance_tags = tag_listing.filter(f"{IS_GOVERNANCE_TAG} AND tag_value != ''")
    resolved = assets
    for level, keys in _POLICY_LEVELS.items():
        level_filter = " AND ".join(
            f"{key} IS {'NOT ' if key in keys else ''}NULL" for key in ASSET_KEY
        )
        policies = (
            governance_tags.filter(level_filter)
            .groupBy(*keys)
            .agg(
                F.expr(f"struct('{level}' AS level, {setting_exprs}) AS {level}_policy")
            )
        )
        resolved = lookup_join(
            resolved,
            policies,
            keys,
            "left",
            profile=assets if profile is None else profile,
        )

    policy_expr = (
        f"coalesce({', '.join(f'{level}_policy' for level in _POLICY_LEVELS)})"
    )
    value_exprs = {
        name: f"coalesce({policy_expr}.{name}, '{default}')"
        for name, (_, default) in POLICY_SETTINGS.items()
    }
    value_exprs["audit_required"] += r" RLIKE r'(?i)\Atrue\z'"
    personas_expr = f"transform(split({value_exprs['allowed_personas']}, ','), name -> {strip('name')})"
    value_exprs["allowed_personas"] = f"array_remove({personas_expr}, '')"
    return resolved.select(
        *assets.columns,
        *aliased_columns(
            policy_level=f"coalesce({policy_expr}.level, 'default')", **value_exprs
        ),
    )


def resolve_policies(tag_listing: DataFrame) -> DataFrame:
    """Return the effective policy for each listed table, with comma-separated personas."""
    tables = tag_listing.filter(IS_TABLE).select(*ASSET_KEY)
    return with_policy(tables.distinct(), tag_listing, profile=tables).withColumn(
        "allowed_personas", F.array_join("allowed_personas", ",")
    )


def audit_asset_access(
    verified_calls: DataFrame,
    tag_listing: DataFrame,
    *,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return a ``decision`` for each verified call, based on the accessed table's policy."""
    decision_expr = """
        CASE WHEN identity IS NULL AND identity_mode = 'required' THEN 'DENY_IDENTITY'
             WHEN identity IS NULL AND tool_name = 'confirm' THEN 'DENY_WRITE'
             WHEN size(allowed_personas) > 0
                 AND NOT array_contains(allowed_personas, identity.persona) THEN 'DENY_PERSONA'
             ELSE 'ALLOW' END
    """
    return with_policy(verified_calls, tag_listing, profile=profile).selectExpr(
        "call_id",
        "identity.user_email",
        "identity_mode",
        "audit_required",
        f"{decision_expr} AS decision",
    )


def audit_entitlements(verified_calls: DataFrame, rules: PersonaRules) -> DataFrame:
    """Resolve each verified call's effective persona and check whether it may use the tool.

    A user in none of the requested persona's required groups falls back to the default persona.
    An unknown persona has no entitlements.
    """
    groups = {name: persona.groups for name, persona in rules.personas.items()}
    tools = {name: persona.tools for name, persona in rules.personas.items()}
    is_downgraded = (
        "size(needed) > 0 AND arrays_overlap(needed, identity.user_groups) IS NOT TRUE"
    )
    persona_expr = (
        "CASE WHEN downgraded THEN fallback WHEN needed IS NOT NULL THEN requested END"
    )
    decision_expr = """
        CASE WHEN effective_persona IS NULL THEN 'UNKNOWN_PERSONA'
             WHEN array_contains(tools, tool_name) THEN 'ALLOW'
             ELSE 'DENY_TOOL' END
    """
    fallback = F.lit(rules.default)
    return (
        verified_calls.withColumns(
            {"fallback": fallback, "requested": F.coalesce("persona", fallback)}
        )
        .withColumn("needed", _lookup_persona_list(groups, "requested"))
        .select(
            "*",
            *aliased_columns(
                downgraded=f"({is_downgraded}) IS TRUE", effective_persona=persona_expr
            ),
        )
        .withColumn("tools", _lookup_persona_list(tools, "effective_persona"))
        .select(
            "call_id",
            "effective_persona",
            "downgraded",
            *aliased_columns(decision=decision_expr),
        )
    )


def _lookup_persona_list(
    values_by_persona: Mapping[str, Sequence[str]], persona_col: str
) -> Column:
    """Look up the list configured for the persona in ``persona_col``, or null if it is unknown."""
    persona_map = F.from_json(
        F.lit(json.dumps(values_by_persona)), "MAP<STRING, ARRAY<STRING>>"
    )
    return F.try_element_at(persona_map, persona_col)
