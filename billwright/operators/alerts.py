"""Generate anomaly alerts and report alert coverage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from billwright.functions.columns import aliased_columns, order_columns
from billwright.functions.dates import to_utc, timestamp_literal, format_utc_timestamp
from billwright.operators.relational import with_grand_total

ALERT_SCHEMA = """
    alert_id STRING NOT NULL, anomaly_id STRING NOT NULL, customer_id BIGINT, event_month STRING,
    anomaly_type STRING, severity STRING, alert_channel STRING, alert_sent_ts TIMESTAMP,
    alert_content STRING, recipient STRING, was_delivered BOOLEAN, delivery_error STRING
"""
SEVERITY_EXPR = """
    CASE WHEN total_charges > 200 THEN 'CRITICAL'
         WHEN total_charges > 100 THEN 'HIGH'
         ELSE 'MEDIUM' END
"""
# Written as SQL so it can also define a view over the anomalies and alerts tables.
MONITORING_SUMMARY_SQL = """
    SELECT event_month, anomaly_type, count(*) AS total_anomalies,
           count(deliveries) AS alerted_count, count_if(deliveries IS NULL) AS pending_alert_count,
           max(detected_at) AS last_detection_ts, max(last_sent) AS last_alert_ts
    FROM (
        SELECT anomaly_id, event_month, anomaly_type, max(detected_at) AS detected_at
        FROM {anomalies} GROUP BY anomaly_id, event_month, anomaly_type
    )
    LEFT JOIN (
        SELECT anomaly_id, count(*) AS deliveries, max(alert_sent_ts) AS last_sent
        FROM {alerts} WHERE was_delivered GROUP BY anomaly_id
    ) USING (anomaly_id)
    GROUP BY event_month, anomaly_type
"""


def get_unalerted_anomalies(anomalies: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return anomalies with no delivered alert, so that failed deliveries are retried."""
    alerted_ids = alerts.filter("was_delivered").select("anomaly_id").distinct()
    return anomalies.join(alerted_ids, "anomaly_id", "left_anti")


def build_alerts(anomalies: DataFrame, sent_at: datetime) -> DataFrame:
    """Build one dashboard alert per anomaly. Alert IDs are deterministic across task retries."""
    content_expr = f"""
        concat(
            'Customer ', customer_id, ' has a ', anomaly_type, ' in ', event_month, '. ',
            anomaly_detail, '. Detected ', {format_utc_timestamp("detected_at")}, ' UTC as ', anomaly_id, '.'
        )
    """
    sent_at_expr = timestamp_literal(sent_at)
    return anomalies.selectExpr(
        f"sha2(concat(anomaly_id, '@', unix_micros({sent_at_expr})), 256) AS alert_id",
        "anomaly_id",
        "customer_id",
        "event_month",
        "anomaly_type",
        f"{SEVERITY_EXPR} AS severity",
        "'dashboard' AS alert_channel",
        f"{sent_at_expr} AS alert_sent_ts",
        f"{content_expr} AS alert_content",
        "'system' AS recipient",
        "true AS was_delivered",
    )


def monitoring_summary(anomalies: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count alerted and pending anomalies by month and anomaly type."""
    return anomalies.sparkSession.sql(
        MONITORING_SUMMARY_SQL, anomalies=anomalies, alerts=alerts
    )


def count_recent_alerts(
    alerts: DataFrame, as_of: datetime, hours: float = 1
) -> DataFrame:
    """Count alerts sent in the last ``hours`` by anomaly type, sorted by descending count."""
    return (
        alerts.filter(_sent_within(hours, as_of))
        .groupBy("anomaly_type")
        .agg(*aliased_columns(alert_count="count(*)"))
        .orderBy(*order_columns(["-alert_count", "anomaly_type"]))
    )


def compute_alert_coverage(
    anomalies: DataFrame, alerts: DataFrame, as_of: datetime
) -> DataFrame:
    """Count alerted and pending anomalies and the last hour's alerts, by type and overall."""
    delivery_stats = alerts.groupBy("anomaly_id").agg(
        *aliased_columns(
            delivered="bool_or(was_delivered)",
            recent=f"count_if({_sent_within(1, as_of)})",
        )
    )
    counts_by_type = (
        anomalies.join(delivery_stats, "anomaly_id", "left")
        .groupBy("anomaly_type")
        .agg(
            *aliased_columns(
                total_anomalies="count(*)",
                alerted_count="count_if(delivered)",
                pending_count="count_if(delivered IS NOT TRUE)",
                alerts_last_hour="coalesce(sum(recent), 0)",
            )
        )
    )
    return with_grand_total(counts_by_type, "anomaly_type", "type").drop("row_scope")


def _sent_within(hours: float, as_of: datetime) -> str:
    return (
        f"alert_sent_ts >= {timestamp_literal(to_utc(as_of) - timedelta(hours=hours))}"
    )
