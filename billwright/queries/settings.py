"""Settings and shared setup helpers for the predefined queries."""

import os
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from billwright.config import SIGNING_KEY_VARIABLE
from billwright.plans import writeback
from billwright.plans.derived import DerivedTables
from billwright.session import run_concurrently
from billwright.sources.inputs import Inputs
from billwright.sources.tables import Warehouse, create_scratch_warehouse

# End time of the sample data.
RUN_TIME = datetime(2025, 6, 30, 18, tzinfo=UTC)
# Arrival-time cutoff that splits usage into two deliveries for the incremental billing queries.
FIRST_DELIVERY_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)

# Dummy key used to sign the sample call log. Not a real secret.
_SAMPLE_SIGNING_KEY = "invented-test-key"


def get_derived_tables(
    spark: SparkSession, data_dir: str, rate_once: bool = False
) -> DerivedTables:
    """Return the lazily evaluated tables derived from ``data_dir``."""
    signing_key = os.environ.get(SIGNING_KEY_VARIABLE, _SAMPLE_SIGNING_KEY)
    return DerivedTables(
        Inputs(spark, data_dir), RUN_TIME, signing_key.encode(), rate_once
    )


def build_audited_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a scratch warehouse with anomalies, disputes and audit log after all confirmed writes."""
    tables = get_derived_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    run_concurrently(
        spark,
        lambda: warehouse.table("anomalies").replace(tables.anomalies),
        lambda: writeback.import_disputes(warehouse, tables.inputs.read("disputes")),
    )
    writeback.apply_audited_commands(warehouse, tables.commands)
    return warehouse
