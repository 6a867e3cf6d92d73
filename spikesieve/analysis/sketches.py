"""Approximate aggregations using mergeable sketches, trading exactness for a single cheap pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from spikesieve.functions.columns import total
from spikesieve.schemas import MEASURES

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def estimate_quantiles(readings: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute approximate quantiles per machine and measure, to within ``rank_error``."""
    estimates = percentile_approx(
        "value", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        readings.unpivot(["machine_id"], list(MEASURES), "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("machine_id", "measure")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def estimate_distinct_units(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct units per machine and day. Null keys mark subtotals and the grand total.

    One HyperLogLog sketch is built per machine and day, and these are merged to compute the
    totals. The default precision gives a standard error of 0.8%.
    """
    unit_hash = when(isnotnull("wafer_id_unit_id"), xxhash64("wafer_id_unit_id"))
    cube = (
        readings.groupBy(
            "machine_id", col("measured_at").cast("date").alias("work_date")
        )
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(unit_hash, precision_bits).alias("sketch"),
        )
        .cube("machine_id", "work_date")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("units"),
        )
    )
    # A cube over empty input has no rows, so add a zero row to guarantee a grand total.
    zero_row = readings.sparkSession.range(1).select(lit(0).alias("readings"))
    return (
        cube.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("machine_id", "work_date")
        .agg(total("readings").alias("readings"), total("units").alias("units"))
    )
