"""Baseline models of healthy equipment, used for outlier detection.

Each model needs only summary statistics per machine or channel, so fitting takes one aggregation.
"""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    covar_samp,
    greatest,
    lit,
    sqrt,
    stddev,
    try_divide,
    var_pop,
)

from spikesieve.functions.columns import all_of, with_pushdown_barrier
from spikesieve.rules import NORMAL, PASS, DEFAULT_RULES, FlagRules
from spikesieve.schemas import MEASURES, READING_KEYS, SERIES_KEYS
from spikesieve.scratch import materialize

MIN_TRAINING_READINGS = 30

# Squared distance with the same tail probability as three sigma, for three independent normal
# measures (chi-squared with 3 degrees of freedom).
THREE_SIGMA_DISTANCE = 14.16
MIN_DETERMINANT = 1e-6

# Tolerance in degrees for residuals caused by rounding error when the regression fits exactly.
_ROUNDING_MARGIN = 1e-9


def _is_healthy() -> Column:
    return (col("anomaly_type") == NORMAL) & (col("pass_fail") == PASS)


def _is_trainable(*measures: str) -> Column:
    has_variance = all_of(F.min(name) < F.max(name) for name in measures)
    return has_variance & (count("*") >= MIN_TRAINING_READINGS)


def fit_temperature_regressions(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Regress temperature on current per machine using healthy rows, and count all hot outliers."""
    complete_df = readings.dropna(subset=["current_amps", "temperature"])
    current = col("current_amps")
    temperature = col("temperature")
    covariance = covar_pop(current, temperature)
    slope = try_divide(covariance, var_pop(current))
    residual_variance = greatest(var_pop(temperature) - slope * covariance, lit(0.0))
    regressions_df = (
        complete_df.filter(_is_healthy())
        .groupBy("machine_id")
        .agg(
            _is_trainable("current_amps").alias("learnable"),
            count("*").alias("training_readings"),
            (avg(temperature) - slope * avg(current)).alias("intercept"),
            slope.alias("slope"),
            sqrt(residual_variance).alias("rmse"),
        )
        .filter("learnable")
        .drop("learnable")
    )
    residual = temperature - col("intercept") - col("slope") * current
    is_hot = residual > greatest(col("rmse") * sigmas, lit(_ROUNDING_MARGIN))
    return (
        complete_df.join(materialize(regressions_df, "lines"), "machine_id")
        .groupBy(*regressions_df.columns)
        .agg(count_if(is_hot).alias("hot_readings"))
    )


def find_multivariate_outliers(
    readings: DataFrame,
    rules: FlagRules = DEFAULT_RULES,
    threshold: float = THREE_SIGMA_DISTANCE,
) -> DataFrame:
    """Return readings within the voltage limit that are joint outliers across the three measures.

    ``t_squared`` is the squared Mahalanobis distance from the channel's healthy readings.
    """
    complete_df = readings.dropna(subset=list(MEASURES))
    z_scores = [(col(n) - col(f"mean_{n}")) * col(f"scale_{n}") for n in MEASURES]
    axes = range(len(MEASURES))
    squared_distance = sum(
        col(f"weight_{i}{j}") * col(f"z{i}") * col(f"z{j}")
        for i, j in combinations_with_replacement(axes, 2)
    )
    return (
        complete_df.filter(col("voltage") <= rules.voltage_limit)
        .join(
            materialize(
                _fit_mahalanobis_params(complete_df.filter(_is_healthy())), "spreads"
            ),
            list(SERIES_KEYS),
        )
        .withColumns({f"z{i}": z_scores[i] for i in axes})
        .select(
            *READING_KEYS, with_pushdown_barrier(squared_distance).alias("t_squared")
        )
        .filter(col("t_squared") > threshold)
    )


def _fit_mahalanobis_params(healthy_df: DataFrame) -> DataFrame:
    """Compute each channel's standardisation parameters and Mahalanobis weights.

    The weights come from the inverse correlation matrix: its adjugate divided by its determinant.
    """
    correlations = (
        try_divide(covar_samp(a, b), stddev(a) * stddev(b)).alias(f"r{i}{j}")
        for (i, a), (j, b) in combinations(enumerate(MEASURES), 2)
    )
    r01 = col("r01")
    r02 = col("r02")
    r12 = col("r12")
    determinant = 1 + 2 * r01 * r02 * r12 - r01 * r01 - r02 * r02 - r12 * r12
    adjugate = {
        "weight_00": 1 - r12 * r12,
        "weight_11": 1 - r02 * r02,
        "weight_22": 1 - r01 * r01,
        "weight_01": 2 * (r02 * r12 - r01),
        "weight_02": 2 * (r01 * r12 - r02),
        "weight_12": 2 * (r01 * r02 - r12),
    }
    return (
        healthy_df.groupBy(*SERIES_KEYS)
        .agg(
            _is_trainable(*MEASURES).alias("learnable"),
            *(avg(name).alias(f"mean_{name}") for name in MEASURES),
            *(
                try_divide(lit(1), stddev(name)).alias(f"scale_{name}")
                for name in MEASURES
            ),
            *correlations,
        )
        .filter(col("learnable") & (determinant >= MIN_DETERMINANT))
        .withColumns({name: entry / determinant for name, entry in adjugate.items()})
    )
