"""Tests for tagging, access policies, governed views and call auditing."""

import json

import pytest

from billwright.config.personas import load_personas
from billwright.errors import ConfigurationError
from billwright.operators import access, tags
from billwright.operators.identity import verify_calls
from billwright.operators.tags import TagRule
from billwright.plans import governance
from billwright.plans.governance import PiiTable
from tests.building import KEY, NOW, make_call, make_df, values


def make_tags_df(spark, *rows):
    """Build an asset_tags DataFrame from (qualified name, tag name, tag value) tuples."""
    asset_tags = [((*name.split("."), None, None)[:3], tag) for name, *tag in rows]
    return make_df(spark, "asset_tags", [(*asset, *tag) for asset, tag in asset_tags])


def verified(spark, calls):
    return verify_calls(make_df(spark, "assistant_calls", calls), KEY)


def test_later_rules_take_precedence_and_unrelated_tags_are_preserved(spark, warehouse):
    initial_df = make_tags_df(
        spark,
        ("c.s", "gov.x", "of the schema"),
        ("c.s.a", None, None),
        ("c.s.b", "gov.x", "zzz"),
        ("c.s.b", "owner", None),
        ("c.s.b", "owner", "team"),
        ("c.other.b", None, None),
    )
    rules = [
        TagRule({"gov.x": "2"}, schema="s"),
        TagRule({"gov.x": "1"}, "c", "s", ["b"]),
    ]
    export_df = governance.run_tagging(warehouse, initial_df, NOW, rules)
    exported_rows = values(export_df, "table_name", "tag_value", "exported_at")
    assert exported_rows == [("a", "2", NOW), ("b", "1", NOW)]
    updated_df = warehouse.read("asset_tags")
    assert values(updated_df) == values(tags.apply_tags(updated_df, rules))
    assert values(updated_df.drop("catalog_name")) == [
        ("other", "b", None, None),
        ("s", None, "gov.x", "of the schema"),
        ("s", "a", "gov.x", "2"),
        ("s", "b", "gov.x", "1"),
        ("s", "b", "owner", "team"),
    ]
    assert tags.export_tags(updated_df, NOW, schema="other").isEmpty()


def test_tag_coverage_ignores_values_and_inheritance(spark):
    rows = [("c.s.full", name, None) for name in tags.REQUIRED_TAGS]
    rows += [("c.s.part", "gov.pii.level", ""), ("c.s.bare", "GOV.pii.level", "low")]
    coverage_df = tags.find_tables_missing_tags(
        make_tags_df(spark, *rows, ("c.s", "gov.identity.mode", "none"))
    )
    assert values(coverage_df, "table_name", "missing_tags", "existing_tags") == [
        ("bare", "gov.identity.mode, gov.pii.level, gov.audit.required", "none"),
        ("part", "gov.identity.mode, gov.audit.required", "gov.pii.level"),
    ]


def test_policy_resolves_entirely_from_most_specific_level(spark, either_join):
    tags_df = make_tags_df(
        spark,
        ("c", "gov.audit.required", "TRUE"),
        ("c.s", "gov.identity.mode", "required"),
        ("c.s.own", "gov.allowed.personas", "\tb , ,a,"),
        ("c.s.blank", "gov.pii.level", ""),
        ("c.t.far", None, None),
        ("d.s.own", "owner", "team"),
    )
    columns = (
        "policy_level",
        "table_name",
        "identity_mode",
        "audit_required",
        "allowed_personas",
    )
    assert values(access.resolve_policies(tags_df), *columns) == [
        ("catalog", "far", "none", True, ""),
        ("default", "own", "none", False, ""),
        ("schema", "blank", "required", False, ""),
        ("table", "own", "none", False, "b,a"),
    ]


def test_audit_returns_each_access_decision(spark):
    def make_asset_call(call_id, schema_name, tool_name="customer", **overrides):
        asset = {
            "catalog_name": "c",
            "schema_name": schema_name,
            "table_name": "unlisted",
        }
        return make_call(call_id, tool_name, **asset, **overrides)

    tags_df = make_tags_df(
        spark,
        ("c.strict", "gov.identity.mode", "required"),
        ("c.board", "gov.allowed.personas", "executive"),
    )
    calls = [
        make_asset_call(1, "strict", "confirm", request_context=None),
        make_asset_call(2, None, "confirm", request_context=None),
        make_asset_call(3, "board", persona="executive"),
        make_asset_call(4, "board", request_context=None),
        make_asset_call(5, "strict", "confirm"),
    ]
    audit_df = access.audit_asset_access(verified(spark, calls), tags_df)
    expected = ["DENY_IDENTITY", "DENY_WRITE", "DENY_PERSONA", "ALLOW", "ALLOW"]
    assert values(audit_df, "call_id", "decision") == list(enumerate(expected, start=1))


def test_rejects_default_persona_with_group_restrictions(tmp_path):
    path = tmp_path / "personas.toml"
    path.write_text(
        'default = "admin"\n[personas.admin]\ngroups = ["root"]\ntools = []'
    )
    with pytest.raises(ConfigurationError):
        load_personas(path)


def test_governed_views_require_matching_tags_and_non_pii_columns(spark, warehouse):
    required_tags = [("gov.identity.mode", "required"), ("gov.pii.level", "high")]
    rows = [
        (f"c.s.{name}", *tag)
        for name in ("people", "names", "unknown")
        for tag in required_tags
    ]
    tags_df = make_tags_df(
        spark, *rows, ("c.s.mild", *required_tags[0]), ("c.s", *required_tags[1])
    )
    people_df = make_df(spark, "id INT, name STRING", [(1, "Kim")])
    pii_tables = [
        PiiTable(("c", "s", "people"), people_df, ["NAME"]),
        PiiTable(("c", "s", "names"), people_df.select("name"), ["name"]),
        PiiTable(("c", "s", "mild"), people_df, ["name"]),
    ]
    views = governance.publish_governed_views(warehouse, tags_df, pii_tables)

    assert list(views) == ["c_s_people_governed"]
    assert spark.table("c_s_people_governed").columns == ["id"]
    view_tags_df = warehouse.read("asset_tags").filter(
        "table_name = 'c_s_people_governed'"
    )
    assert (
        dict(values(view_tags_df, "tag_name", "tag_value"))
        == governance.GOVERNED_VIEW_TAGS
    )
    assert values(warehouse.read("governed_views"), "table_name", "outcome") == [
        ("names", "skipped: no column would remain"),
        ("people", "created"),
        ("unknown", "skipped: no personal columns are configured"),
    ]
