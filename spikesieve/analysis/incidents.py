"""Group alerts into incidents when they are close in time and share a machine or lot."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from spikesieve.functions.times import time_bucket
from spikesieve.operators.components import connected_components
from spikesieve.operators.sessions import assign_session_numbers
from spikesieve.scratch import materialize


def group_alerts(
    facts: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Assign each fact with true anomalies to an incident, identified by its minimum ``metric_pk``.

    Alerts at most ``max_gap`` apart are linked if they share a machine or a lot, and links are
    transitive. To avoid a pairwise join, alerts are sessionized by machine and by lot. Each alert
    is then a single edge between its two sessions, and incidents are the connected components.
    """
    timestamp = col("window_timestamp")
    alerts = facts.filter(col("is_true_anomaly_triggered") > 0).select(
        "metric_pk",
        "machine_id",
        "lot_id",
        timestamp,
        time_bucket(timestamp, max_gap).alias("cell"),
    )
    sessionized = alerts
    for key, node_col in (("machine_id", "node"), ("lot_id", "lot_node")):
        sessionized = sessionized.join(
            _sessionize_alerts(alerts, key, max_gap, node_col), [key, "cell"], "left"
        )
    sessionized = materialize(sessionized, "alerts")

    components = connected_components(sessionized.select("node", "lot_node").dropna())
    incident_alerts = sessionized.join(components, "node", "left").withColumn(
        "incident_id", coalesce("component", "node")
    )
    incidents = incident_alerts.groupBy("incident_id").agg(
        count("*").alias("alerts"),
        count_distinct("machine_id").alias("machines"),
        F.min(timestamp).alias("started_at"),
        F.max(timestamp).alias("ended_at"),
    )
    return incident_alerts.join(incidents, "incident_id").select(
        "metric_pk", *incidents.columns
    )


def _sessionize_alerts(
    alerts: DataFrame, key: str, max_gap: timedelta, output_col: str
) -> DataFrame:
    """Map each (key, time bucket) pair to the minimum ``metric_pk`` in its session."""
    buckets = (
        alerts.filter(col(key).isNotNull())
        .groupBy(key, "cell")
        .agg(
            F.min("window_timestamp").alias("started_at"),
            F.max("window_timestamp").alias("ended_at"),
            F.min("metric_pk").alias("smallest"),
        )
    )
    session_id = F.min("smallest").over(Window.partitionBy(key, "session_no"))
    return assign_session_numbers(buckets, [key], max_gap).select(
        key, "cell", session_id.alias(output_col)
    )
