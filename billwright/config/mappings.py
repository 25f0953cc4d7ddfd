"""Mappings from an industry's source tables and columns to the four canonical views."""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from billwright.config import read_toml
from billwright.errors import ConfigurationError

CHARGE_CATEGORIES = 6


@dataclass(frozen=True)
class SummaryMapping:
    """Column mapping for the invoice table. The labels name the charge categories on a bill."""

    table: str
    customer_id: str
    event_month: str
    base_charge: str
    charge_categories: Sequence[str]
    charge_labels: Sequence[str]
    total_charges: str
    plan_name: str

    def __post_init__(self) -> None:
        if len(self.charge_categories) != CHARGE_CATEGORIES:
            raise ConfigurationError(
                f"{self.table} maps {len(self.charge_categories)} charge categories, "
                f"but exactly {CHARGE_CATEGORIES} are needed"
            )
        if len(self.charge_labels) != CHARGE_CATEGORIES or not all(self.charge_labels):
            raise ConfigurationError(
                f"{self.table} needs one label for each charge category"
            )


@dataclass(frozen=True)
class ProfileMapping:
    """Column mapping for the customer table."""

    table: str
    customer_id: str
    customer_name: str
    account_identifier: str
    product_identifier: str
    plan_key: str
    subscription_start_date: str


@dataclass(frozen=True)
class CatalogMapping:
    """Column mapping for the price plan table. The two labels are display text, not columns."""

    table: str
    plan_key: str
    plan_id: str
    plan_name: str
    contract_months: str
    base_monthly_charge: str
    feature_1_label: str
    feature_1_value: str
    feature_2_label: str
    feature_2_value: str
    overage_rate: str
    premium_rate_1: str
    premium_rate_2: str | None = None


@dataclass(frozen=True)
class EventsMapping:
    """Column mapping for the usage table."""

    table: str
    product_identifier: str
    event_category: str
    usage_quantity: str
    data_quantity: str
    event_ts: str
    subscription_start: str


@dataclass(frozen=True)
class Industry:
    """An industry's mappings for the four canonical views."""

    name: str
    billing_summary: SummaryMapping
    customer_profile: ProfileMapping
    service_catalog: CatalogMapping
    billing_events: EventsMapping


def load_industry(name_or_path: str | Path) -> Industry:
    """Load a packaged mapping (``telecom``, ``saas`` or ``utility``) or a custom ``.toml`` file."""
    path = Path(name_or_path)
    settings = read_toml(
        path if path.suffix == ".toml" else None, f"industries/{path.name}.toml"
    )
    try:
        return Industry(
            path.stem,
            SummaryMapping(**settings["billing_summary"]),
            ProfileMapping(**settings["customer_profile"]),
            CatalogMapping(**settings["service_catalog"]),
            EventsMapping(**settings["billing_events"]),
        )
    except (KeyError, TypeError) as error:
        raise ConfigurationError(
            f"the mapping {path.stem} is incomplete: {error}"
        ) from error
