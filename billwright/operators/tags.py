"""Governance tags on the tables, schemas and catalogs of a data catalog.

The catalog listing has one row per object and tag. Schema rows have a null ``table_name``, catalog
rows also have a null ``schema_name``, and an untagged table has one row with a null ``tag_name``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.functions.columns import aliased_columns
from billwright.functions.dates import timestamp_literal

ASSET_KEY = ("catalog_name", "schema_name", "table_name")
IS_TABLE = " AND ".join(f"{name} IS NOT NULL" for name in ASSET_KEY)
IS_GOVERNANCE_TAG = "startswith(tag_name, 'gov.')"
REQUIRED_TAGS = ("gov.identity.mode", "gov.pii.level", "gov.audit.required")


@dataclass(frozen=True)
class TagRule:
    """Tags to set on all tables, optionally filtered by catalog, schema or table name."""

    tags: Mapping[str, str]
    catalog: str | None = None
    schema: str | None = None
    tables: Sequence[str] | None = None

    def applies(self) -> Column:
        """Return a predicate matching the listing rows of tables in this rule's scope."""
        condition = F.expr(IS_TABLE)
        if self.catalog is not None:
            condition &= F.col("catalog_name") == self.catalog
        if self.schema is not None:
            condition &= F.col("schema_name") == self.schema
        if self.tables is not None:
            condition &= F.col("table_name").isin(list(self.tables))
        return condition


# Defaults for all tables, followed by overrides for PII tables and writable tables.
STANDARD_RULES = (
    TagRule(
        {
            "gov.identity.mode": "preferred",
            "gov.pii.level": "none",
            "gov.audit.required": "true",
            "gov.data.classification": "internal",
        }
    ),
    TagRule(
        {
            "gov.identity.mode": "required",
            "gov.pii.level": "high",
            "gov.projection.policy": "redacted",
            "gov.data.classification": "confidential",
        },
        tables=["subscribers"],
    ),
    TagRule(
        {"gov.identity.mode": "required", "gov.write.policy": "user_confirmed"},
        tables=["disputes", "anomalies"],
    ),
)


def apply_tags(
    listing: DataFrame, rules: Sequence[TagRule] = STANDARD_RULES
) -> DataFrame:
    """Apply tag rules to the listing in one pass and one shuffle. Later rules take precedence.

    If a table's tag is listed with several values, the maximum is kept. Schema and catalog rows
    pass through unchanged.
    """
    rules = [rule for rule in rules if rule.tags]
    matches_any_rule = reduce(or_, (rule.applies() for rule in rules), F.lit(False))
    # Keep an untagged table's placeholder row only if no rule tags the table.
    should_keep = F.col("tag_name").isNotNull() | ~matches_any_rule
    candidates = [
        F.array(
            F.when(should_keep, F.expr("struct(0 AS precedence, tag_name, tag_value)"))
        )
    ]
    for precedence, rule in enumerate(rules, start=1):
        rule_tags = F.arrays_zip(
            F.lit([precedence] * len(rule.tags)).alias("precedence"),
            F.lit(list(rule.tags)).alias("tag_name"),
            F.lit(list(rule.tags.values())).alias("tag_value"),
        )
        candidates.append(F.when(rule.applies(), rule_tags).otherwise(F.array()))
    table_tags = (
        listing.filter(IS_TABLE)
        .select(*ASSET_KEY, F.inline(F.concat(*candidates)))
        .filter("precedence IS NOT NULL")
        .groupBy(*ASSET_KEY, "tag_name")
        .agg(*aliased_columns(tag_value="max(struct(precedence, tag_value)).tag_value"))
    )
    return table_tags.unionByName(listing.filter(f"NOT ({IS_TABLE})"))


def export_tags(
    listing: DataFrame, as_of: datetime, schema: str | None = None
) -> DataFrame:
    """Return a timestamped snapshot of table-level governance tags, optionally for one schema."""
    tags = listing.filter(f"{IS_TABLE} AND {IS_GOVERNANCE_TAG}")
    if schema is not None:
        tags = tags.filter(F.col("schema_name") == schema)
    return tags.select(
        *ASSET_KEY,
        "tag_name",
        "tag_value",
        *aliased_columns(exported_at=timestamp_literal(as_of)),
    )


def find_tables_missing_tags(
    listing: DataFrame, required_tags: Sequence[str] = REQUIRED_TAGS
) -> DataFrame:
    """Return tables that lack a required table-level tag, with their missing and existing tags."""
    existing_tags_expr = (
        f"sort_array(collect_set(IF({IS_GOVERNANCE_TAG}, tag_name, NULL)))"
    )
    return (
        listing.filter(IS_TABLE)
        .groupBy(*ASSET_KEY)
        .agg(*aliased_columns(present=existing_tags_expr))
        .withColumn("missing", F.array_except(F.lit(list(required_tags)), "present"))
        .filter("size(missing) > 0")
        .selectExpr(
            *ASSET_KEY,
            "array_join(missing, ', ') AS missing_tags",
            "IF(size(present) = 0, 'none', array_join(present, ', ')) AS existing_tags",
        )
    )


def find_tables_to_redact(listing: DataFrame) -> DataFrame:
    """Return tables whose table-level tags both require an identity and declare a high PII level."""
    requires_identity = "tag_name = 'gov.identity.mode' AND tag_value = 'required'"
    is_high_pii = "tag_name = 'gov.pii.level' AND tag_value = 'high'"
    return (
        listing.filter(f"{IS_TABLE} AND ({requires_identity} OR {is_high_pii})")
        .groupBy(*ASSET_KEY)
        .agg(
            *aliased_columns(
                qualifies=f"bool_or({requires_identity}) AND bool_or({is_high_pii})"
            )
        )
        .filter("qualifies")
        .drop("qualifies")
    )
