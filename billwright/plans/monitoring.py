"""Store anomalies and dispatch alerts for them."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from billwright.operators import alerts, anomalies, lookups, reports
from billwright.operators.anomalies import Thresholds
from billwright.sources.schemas import add_missing_columns
from billwright.sources.scratch import materialize
from billwright.sources.tables import Warehouse

log = logging.getLogger(__name__)


def replace_anomalies(
    warehouse: Warehouse, detected_anomalies: DataFrame
) -> dict[str, int]:
    """Overwrite ``anomalies``, discarding existing acknowledgements, and return counts by type."""
    stored_anomalies = warehouse.store("anomalies", detected_anomalies)
    counts = dict(reports.count_anomalies_by_type(stored_anomalies).collect())
    log.info("Anomalies per type: %s", counts)
    return counts


def refresh_anomalies(warehouse: Warehouse, detected_anomalies: DataFrame) -> DataFrame:
    """Merge new scores into ``anomalies``, preserving existing acknowledgements.

    Returns the merged rows with their ``merge_state``. That column is not persisted, which keeps
    the merge idempotent.
    """
    table = warehouse.table("anomalies")
    table.create(
        add_missing_columns(
            detected_anomalies, anomalies.REVIEW_SCHEMA
        ).schema.toNullable()
    )
    merged_anomalies = materialize(
        anomalies.refresh_anomalies(table.read(), detected_anomalies)
    )
    log.info("Stored %d anomalies", table.replace(merged_anomalies.drop("merge_state")))
    return merged_anomalies


def score_invoices(
    warehouse: Warehouse, as_of: datetime, thresholds: Thresholds = Thresholds()
) -> None:
    """Score the stored invoices and merge the results into ``anomalies``."""
    detected_anomalies = anomalies.detect_anomalies(
        warehouse.read("monthly_invoices"), as_of, thresholds
    )
    refresh_anomalies(warehouse, detected_anomalies)


def dispatch_alerts(warehouse: Warehouse, as_of: datetime) -> dict[str, int]:
    """Append a row to ``alerts`` for each stored anomaly without a delivered alert.

    Returns the number of alerts sent in the last hour, by anomaly type.
    """
    table = warehouse.table("alerts")
    table.create(alerts.ALERT_SCHEMA)
    unalerted_anomalies = alerts.get_unalerted_anomalies(
        warehouse.read("anomalies"), table.read()
    )
    sent_count = table.append(alerts.build_alerts(unalerted_anomalies, as_of))
    last_hour_counts = dict(alerts.count_recent_alerts(table.read(), as_of).collect())
    log.info("Sent %d alerts; in the last hour: %s", sent_count, last_hour_counts)
    return last_hour_counts


def publish_monitoring_summary(
    detected_anomalies: DataFrame, alert_log: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Publish the ``monitoring_summary`` view, register its SQL lookup and return the summary."""
    summary = alerts.monitoring_summary(detected_anomalies, alert_log)
    summary.createOrReplaceTempView("monitoring_summary")
    lookups.MONITORING_STATUS.register(summary, as_of)
    return summary
