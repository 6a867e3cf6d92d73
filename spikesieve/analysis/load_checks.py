"""Post-load validation in plain SQL, referencing the landing and fact tables by name."""

from pyspark.sql import DataFrame, SparkSession

LANDING_NAME = "landing"
FACTS_NAME = "facts"

# Compute the mean in integer millivolts, rounding half away from zero, to avoid double rounding.
MACHINE_CHECK_SQL = """
WITH both_tables AS (
    SELECT machine_id, 0 AS landed, total_raw_points, is_noise_intercepted,
        is_true_anomaly_triggered, is_fn_suspect_flagged, bigint(avg_voltage * 1000) AS millivolts
    FROM IDENTIFIER(:facts)
    UNION ALL
    SELECT machine_id, 1, 0, 0, 0, 0, NULL FROM IDENTIFIER(:landing)
)
SELECT machine_id,
    count_if(landed = 1) AS landed_rows,
    count_if(landed = 0) AS fact_rows,
    count_if(is_true_anomaly_triggered > 0) AS alert_rows,
    count_if(is_noise_intercepted > 0) AS noise_rows,
    sum(total_raw_points) AS total_raw_points,
    sum(is_noise_intercepted) AS noise_intercepted,
    sum(is_true_anomaly_triggered) AS true_anomaly_triggered,
    sum(is_fn_suspect_flagged) AS fn_suspect_flagged,
    CAST(
        bigint(sign(sum(millivolts)))
        * ((2 * abs(sum(millivolts)) + count(millivolts)) DIV nullif(2 * count(millivolts), 0))
        * 0.001 AS DECIMAL(8, 3)) AS avg_clean_voltage
FROM both_tables
GROUP BY machine_id
"""


def check_machines(
    spark: SparkSession, landing_table: str = LANDING_NAME, fact_table: str = FACTS_NAME
) -> DataFrame:
    """Return landing and fact row counts, flag totals and mean clean voltage per machine."""
    return spark.sql(MACHINE_CHECK_SQL, {"landing": landing_table, "facts": fact_table})
