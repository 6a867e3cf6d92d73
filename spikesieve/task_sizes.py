"""Task sizing for steps that sort, group or write full rows.

Logs are about twenty times larger in memory than in Parquet, so file split size is a poor estimate
of a task's memory use. Steps that hold full rows are therefore partitioned by row count.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, when

from spikesieve.functions.columns import total

TASK_ROWS_SETTING = "spark.spikesieve.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Rows sampled per task. A key with at least a quarter of this many samples is considered skewed.
SAMPLES_PER_TASK = 200


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_task_count(spark: SparkSession, row_count: float) -> int:
    """Return the number of tasks needed for ``row_count`` rows (at least one)."""
    return max(ceil(row_count / get_rows_per_task(spark)), 1)


def estimate_count_and_skew(df: DataFrame, group_key: Column) -> tuple[float, list]:
    """Use a sample to estimate the row count and find skewed keys that would overload a task."""
    fraction = min(SAMPLES_PER_TASK / get_rows_per_task(df.sparkSession), 1.0)
    counts_df = df.sample(fraction, seed=0).groupBy(group_key.alias("group")).count()
    # This threshold yields at most four skewed keys per task.
    skewed_key = when(col("count") >= SAMPLES_PER_TASK // 4, col("group"))
    sample_count, skewed_keys = counts_df.agg(
        total("count"), collect_list(skewed_key)
    ).first()
    return sample_count / fraction, skewed_keys
