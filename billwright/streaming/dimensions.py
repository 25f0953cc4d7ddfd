"""Customer and plan dimensions that are refreshed while a stream runs."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame

from billwright.operators import estimates, tariff
from billwright.sources import files
from billwright.sources.inputs import Inputs
from billwright.sources.scratch import materialize_step
from billwright.sources.tables import Warehouse

# Returns the current snapshot of a dimension table. Called for every micro-batch.
DimensionLoader = Callable[[], DataFrame]


def make_customers_loader(inputs: Inputs) -> DimensionLoader:
    """Return a loader for the device-to-customer mapping."""

    def load_customers() -> DataFrame:
        return tariff.build_customer_master(inputs.read("subscribers")).select(
            "device_id", "customer_id"
        )

    inputs.require_columns("subscribers")
    return _cache_until_changed(inputs, ["subscribers"], load_customers)


def make_terms_loader(inputs: Inputs) -> DimensionLoader:
    """Return a loader for customer devices and plan terms from the subscriber and tariff inputs."""

    def load_terms() -> DataFrame:
        customers_df = tariff.build_customer_master(inputs.read("subscribers"))
        return _join_plan_terms(
            customers_df, tariff.filter_valid_plans(inputs.read("billing_plans"))
        )

    inputs.require_columns("subscribers", "billing_plans")
    return _cache_until_changed(inputs, ["subscribers", "billing_plans"], load_terms)


def stored_terms(warehouse: Warehouse) -> DimensionLoader:
    """Return a loader for customer devices and plan terms from ``customers`` and ``plans``."""

    def load_terms() -> DataFrame:
        return _join_plan_terms(warehouse.read("customers"), warehouse.read("plans"))

    return _cache_until_changed(warehouse, ["customers", "plans"], load_terms)


def _join_plan_terms(customers_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    pricing_df = tariff.join_customer_pricing(
        customers_df, plans_df, keep_unpriced=True
    )
    return pricing_df.select("device_id", "customer_id", *estimates.PLAN_TERMS)


def _cache_until_changed(
    source: Inputs | Warehouse, tables: Sequence[str], loader: DimensionLoader
) -> DimensionLoader:
    """Cache the result of ``loader`` in scratch storage until any file in ``tables`` changes."""
    lock, cached_fingerprint, cached_df = Lock(), None, None

    def load_cached() -> DataFrame:
        nonlocal cached_fingerprint, cached_df
        with lock:
            if (
                fingerprint := files.fingerprint_files(
                    source.spark, *map(source.path, tables)
                )
            ) != cached_fingerprint:
                cached_fingerprint, cached_df = fingerprint, materialize_step(
                    source.spark, loader
                )
            return cached_df

    return load_cached
