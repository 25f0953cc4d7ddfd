"""Tests for industry mappings and validation of published views."""

from dataclasses import replace
from datetime import date

import pytest

from billwright.config.mappings import load_industry
from billwright.errors import ConfigurationError
from billwright.operators import canonical
from billwright.plans import domains
from billwright.plans.domains import ViewCheck
from tests.building import (
    INVOICE_SCHEMA,
    at,
    make_event,
    make_df,
    make_invoice,
    plan,
    subscriber,
    values,
)

# Synthetic source tables for a SaaS vendor and an electric utility, as (schema, rows).
SOURCES = {
    "workspace_statements": (
        """org_no STRING, cycle STRING, edition_title STRING, edition_amount INT,
        extra_requests_amount INT, extra_disk_amount INT, extra_members_amount INT,
        add_ons_amount INT, consulting_amount INT, helpdesk_amount INT, amount_due INT""",
        [("7", "2025-01", "Team", 50, None, 4, 0, None, None, -1, 53)],
    ),
    "organisations": (
        """org_no STRING, legal_name STRING, contract_ref STRING, workspace_ref STRING,
        edition_no STRING, signed_on STRING""",
        [
            ("7", "Seven Ltd", "C-7", "W-7", "2", "2024-12-01"),
            ("8", None, None, None, "9", None),
        ],
    ),
    "editions": (
        """edition_no STRING, edition_slug STRING, edition_title STRING, minimum_cycles INT,
        cycle_price INT, request_quota INT, disk_quota STRING, extra_request_price DOUBLE,
        add_on_price DOUBLE, consulting_price DOUBLE""",
        [("2", "team", "Team", 12, 50, 1000, "5 GB", 0.002, 3, 90)],
    ),
    "workspace_activity": (
        """workspace_ref STRING, activity_kind STRING, requests INT, disk_bytes BIGINT,
        happened_at TIMESTAMP, signed_on STRING""",
        [("W-7", "sync", 30, None, at("2025-01-02"), "2024-12-01")] * 2,
    ),
    "supply_bills": (
        """household_no STRING, supply_month STRING, offer_title STRING, standing_cost INT,
        consumption_cost INT, peak_load_cost INT, fuel_index_cost INT, grid_cost INT,
        levy_cost INT, arrears_cost INT, payable INT""",
        [("3", "2025-01", "Night", None, 31, None, None, None, None, None, 31)],
    ),
    "households": (
        """household_no STRING, bill_payer STRING, payment_ref STRING, supply_point BIGINT,
        offer_no INT, moved_in_on STRING""",
        [("3", "Kim", "P-3", 33, 1, "2020-02-29")],
    ),
    "supply_offers": (
        """offer_no INT, offer_ref STRING, offer_title STRING, fixed_for_months INT,
        standing_price INT, off_peak_hours STRING, included_units INT, unit_price DOUBLE,
        peak_load_price DOUBLE""",
        [(1, "N1", "Night", 24, 0, "22-06", 0, 0.31, 2)],
    ),
    "supply_intervals": (
        """supply_point BIGINT, register STRING, units_drawn DOUBLE, highest_load DOUBLE,
        interval_end TIMESTAMP, moved_in_on STRING""",
        [(33, "night", 100.005, 2.5, at("2025-01-02"), "2020-02-29")],
    ),
}


@pytest.fixture
def sources(spark):
    return {
        table: make_df(spark, schema, rows) for table, (schema, rows) in SOURCES.items()
    }


@pytest.mark.parametrize("name", ["telecom", "saas", "utility"])
def test_every_industry_maps_to_canonical_billing_summary(spark, name):
    industry = load_industry(name)
    mapping = industry.billing_summary
    string_columns = [mapping.customer_id, mapping.event_month, mapping.plan_name]
    amount_columns = [
        mapping.base_charge,
        *mapping.charge_categories,
        mapping.total_charges,
    ]
    schema = ", ".join(
        [
            *(f"{c} STRING" for c in string_columns),
            *(f"{c} DOUBLE" for c in amount_columns),
        ]
    )
    source_df = make_df(
        spark, schema, [("7", "2025-01", "Gold", 10, 1, None, 3, 4, 5, 6, 29)]
    )

    summary_df = domains.build_canonical_view(
        spark, "billing_summary", industry, {mapping.table: source_df}
    )
    assert values(summary_df) == [
        (
            7,
            "2025-01",
            "10.00",
            "1.00",
            "0.00",
            "3.00",
            "4.00",
            "5.00",
            "6.00",
            "29.00",
            "Gold",
        )
    ]
    assert (
        summary_df.dtypes
        == domains.build_canonical_view(spark, "billing_summary", industry, {}).dtypes
    )


def test_missing_sources_produce_valid_empty_views(spark):
    results_df = domains.publish_and_validate(spark, load_industry("utility"), {})
    assert values(results_df, "row_count", "passed") == [(0, True)] * 4


def test_rejects_invalid_mappings():
    mapping = load_industry("saas").billing_summary
    with pytest.raises(ConfigurationError, match="exactly 6"):
        replace(mapping, charge_categories=mapping.charge_categories[:5])
    with pytest.raises(ConfigurationError, match="label"):
        replace(mapping, charge_labels=[*mapping.charge_labels[:5], ""])
    with pytest.raises(ConfigurationError):
        load_industry("railways")


def test_second_premium_rate_is_optional(spark):
    mapping = replace(load_industry("telecom").service_catalog, premium_rate_2=None)
    catalog_df = canonical.service_catalog(
        make_df(spark, "billing_plans", [plan()]), mapping
    )
    assert values(
        catalog_df, "feature_1_label", "premium_rate_1", "premium_rate_2"
    ) == [("Calls & Text", "0.0500", None)]


def test_unreadable_view_fails_without_aborting_validation(spark):
    spark.range(3).selectExpr("id", "id AS Email").createOrReplaceTempView("leaky")
    spark.range(3).filter("assert_true(id > 5) IS NULL").createOrReplaceTempView(
        "broken"
    )
    checks = [
        ViewCheck(view, ["id"], ["email"]) for view in ("absent", "broken", "leaky")
    ]
    assert values(domains.check_views(spark, checks)) == [
        ("absent", None, "id", "", False),
        ("broken", None, "", "", False),
        ("leaky", 3, "", "email", False),
    ]


def test_saas_and_utility_onboarding_share_canonical_views(spark, sources):
    assert values(domains.onboard(spark, load_industry("saas"), sources)) == [
        (
            "saas",
            7,
            "C-7",
            "W-7",
            2,
            date(2024, 12, 1),
            "Team",
            "50.00",
            "0.0020",
            "90.0000",
        )
        + (1, "53.00", 2, "60.00", 0),
        ("saas", 8, None, None, 9, *[None] * 5, 0, "0.00", 0, "0.00", 0),
    ]
    del sources["supply_bills"]
    assert values(domains.onboard(spark, load_industry("utility"), sources)) == [
        (
            "utility",
            3,
            "P-3",
            "33",
            1,
            date(2020, 2, 29),
            "Night",
            "0.00",
            "0.3100",
            None,
        )
        + (0, "0.00", 1, "100.01", 2.5)
    ]
    metadata = spark.table("canonical_industry").first()
    assert (metadata.industry, metadata.charge_labels[2]) == (
        "utility",
        "Fuel Adjustment",
    )
    assert (
        metadata.source_rows["supply_bills"],
        metadata.source_rows["households"],
    ) == (None, 1)


def test_builds_labelled_line_items_for_base_charge_and_nonzero_categories(
    spark, sources
):
    industries = [load_industry("saas"), load_industry("utility")]
    summary_df = domains.publish_combined_view(
        spark, "billing_summary", industries, sources
    )
    line_items_df = canonical.build_invoice_line_items(summary_df, industries)
    assert values(
        line_items_df, "customer_id", "charge_category", "charge_label", "amount_usd"
    ) == [
        (3, 0, "Base Charge", "0.00"),
        (3, 1, "Energy Usage (kWh)", "31.00"),
        (7, 0, "Base Charge", "50.00"),
        (7, 2, "Storage Overage", "4.00"),
        (7, 6, "Premium Support", "-1.00"),
    ]


def test_missing_column_and_invalid_cast_fail_only_affected_views(spark, sources):
    saas = load_industry("saas")
    assert (
        values(domains.publish_and_validate(spark, saas, sources), "passed")
        == [True] * 4
    )
    sources["editions"] = sources["editions"].drop("cycle_price")
    sources["organisations"] = sources["organisations"].replace("8", "A-8")
    results_df = domains.publish_and_validate(spark, saas, sources)
    assert values(results_df, "view_name", "row_count", "passed") == [
        ("canonical_billing_events", 2, True),
        ("canonical_billing_summary", 1, True),
        ("canonical_customer_profile", None, False),
        ("canonical_service_catalog", None, False),
    ]


def test_maps_telecom_customer_profile_and_billing_events(spark):
    telecom = load_industry("telecom")
    contract_start = date(2024, 1, 1)
    subscribers = [subscriber(), subscriber(2, device_id=None, plan=None)]
    customers_df = make_df(spark, "subscribers", subscribers)
    assert values(
        canonical.customer_profile(customers_df, telecom.customer_profile)
    ) == [
        (1, "Customer 1", "5550001", "101", 1, contract_start),
        (2, "Customer 2", "5550002", None, None, contract_start),
    ]
    rows = [
        make_event(minutes="-1.25", bytes_transferred=None),
        make_event(None, minutes=None, bytes_transferred=9),
    ]
    usage_df = make_df(spark, "usage_events", rows).join(customers_df, "device_id")
    assert values(canonical.billing_events(usage_df, telecom.billing_events)) == [
        ("101", None, 0, 9, at("2025-01-15"), contract_start),
        ("101", "texts_local", -1.25, 0, at("2025-01-15"), contract_start),
    ]


def test_charge_incidence_counts_distinct_accounts_with_positive_charges(spark):
    rows = [
        *[make_invoice(1, roaming_data_charges="0.01")] * 2,
        make_invoice(2, roaming_data_charges=-1, international_text_charges=5),
        make_invoice(3),
    ]
    mapping = load_industry("telecom").billing_summary
    summary_df = canonical.billing_summary(
        make_df(spark, INVOICE_SCHEMA, rows), mapping
    )
    assert values(canonical.compute_charge_incidence(summary_df)) == [
        ("2025-01", "Plan 1", category, 3, int(category in (2, 6)))
        for category in range(1, 7)
    ]
