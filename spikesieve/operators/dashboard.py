"""Dashboard datasets computed from minute facts.

A *view* is a saved combination of the machine and lot filters. A null filter means "all".
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from spikesieve.functions.columns import all_of, total, integer_divide
from spikesieve.functions.times import MINUTE, elapsed
from spikesieve.rules import DEFAULT_COSTS, CostModel
from spikesieve.schemas import FACT_COUNTS, FACT_GRAIN, FACT_MEASURES, FACT_ORDER

FILTERS = ("machine_id", "lot_id")
DISPLAY_COLUMNS = (*FACT_GRAIN, *FACT_MEASURES, *FACT_COUNTS)
CHART_POINTS = 500


def select_facts(
    facts: DataFrame, machine_id: str | None = None, lot_id: str | None = None
) -> DataFrame:
    """Filter facts by machine and lot. The predicates are pushed down to the Parquet scan."""
    for name, value in zip(FILTERS, (machine_id, lot_id)):
        if value is not None:
            facts = facts.filter(col(name) == value)
    return facts


def explode_by_view(df: DataFrame, views: DataFrame) -> DataFrame:
    """Return one copy of each row per matching view, tagged with its ``view_id``.

    Each row is exploded into the filter combinations it matches (at most four), which allows a
    hash join instead of comparing every row with every view.
    """
    exploded = df
    for name in FILTERS:
        no_filter = lit(None).cast("string")
        options = when(isnull(name), array(no_filter)).otherwise(array(no_filter, name))
        exploded = exploded.withColumn(f"offered_{name}", explode(options))
    view_keys = views.select(
        "view_id", *(col(name).alias(f"chosen_{name}") for name in FILTERS)
    )
    join_condition = all_of(
        equal_null(f"offered_{name}", f"chosen_{name}") for name in FILTERS
    )
    return exploded.join(view_keys, join_condition).select("view_id", *df.columns)


def list_filter_options(facts: DataFrame) -> DataFrame:
    """Return the distinct values of each filter, as ``field`` and ``option_value``."""
    return facts.unpivot([], list(FILTERS), "field", "option_value").distinct()


def _additive_metrics() -> dict[str, Column]:
    """Return the per-fact expression to sum for each additive metric."""
    return {
        "fact_rows": lit(1),
        "noise_total": col("is_noise_intercepted"),
        "anomaly_total": col("is_true_anomaly_triggered"),
        "suspect_total": col("is_fn_suspect_flagged"),
        "alert_rows": (col("is_true_anomaly_triggered") > 0).cast("int"),
        "suspect_rows": (col("is_fn_suspect_flagged") > 0).cast("int"),
    }


def aggregate_metric_deltas(changes: DataFrame, *keys: str) -> DataFrame:
    """Return metric deltas: the sums of the ``new`` facts and negated sums of the ``old`` ones."""
    new, old = (
        changes.filter(isnotnull(side)).select(f"{side}.*") for side in ("new", "old")
    )
    negated = {name: -col(name) for name in _additive_metrics()}
    return aggregate_metrics(new, *keys).union(
        aggregate_metrics(old, *keys).withColumns(negated)
    )


def aggregate_metrics(
    facts: DataFrame, *keys: str, **extra_metrics: Column
) -> DataFrame:
    """Sum the additive metrics and any ``extra_metrics`` per group. Supports streaming input."""
    metrics = extra_metrics | _additive_metrics()
    return facts.groupBy(*keys).agg(
        *(total(expr).alias(name) for name, expr in metrics.items())
    )


def _metric_sums(*extra_cols: str) -> list[Column]:
    return [total(name).alias(name) for name in (*_additive_metrics(), *extra_cols)]


def with_kpis(totals: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    """Add the noise rate and estimated savings to aggregated metrics.

    The rate divides noise readings by fact rows, not by total readings, so it may exceed 100.
    """
    metrics = _additive_metrics()
    noise = col("noise_total")
    return totals.select(
        *(name for name in totals.columns if name not in metrics),
        "fact_rows",
        "noise_total",
        "anomaly_total",
        "suspect_total",
        zeroifnull(try_divide(noise * 100.0, "fact_rows")).alias("noise_rate_pct"),
        (noise * costs.saving_per_noise).cast("long").alias("estimated_savings"),
        "alert_rows",
        "suspect_rows",
    )


def aggregate_view_kpis(
    totals: DataFrame,
    views: DataFrame,
    costs: CostModel = DEFAULT_COSTS,
    *extra_cols: str,
) -> DataFrame:
    """Roll up metrics and ``extra_cols`` into KPIs per ``view_id``. Empty views get zeros."""
    padded = totals.unionByName(views.select("view_id"), allowMissingColumns=True)
    return with_kpis(padded.groupBy("view_id").agg(*_metric_sums(*extra_cols)), costs)


def compute_view_kpis(
    facts: DataFrame, views: DataFrame, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Compute KPIs per view. Facts are pre-aggregated before the join to the views."""
    return aggregate_view_kpis(
        explode_by_view(aggregate_metrics(facts, *FILTERS), views), views, costs
    )


def compute_machine_kpis(
    facts: DataFrame, costs: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Compute KPIs and the reading count per machine."""
    totals = aggregate_metrics(
        facts, "machine_id", total_raw_points=col("total_raw_points")
    )
    return with_kpis(totals, costs)


def compute_kpi_cube(facts: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    """Compute KPIs per machine and lot, including subtotals and the grand total."""
    levels = ("all_machines", "all_lots")
    cube = (
        aggregate_metrics(facts, *FILTERS)
        .cube(*FILTERS)
        .agg(
            *((grouping(f) == 1).alias(n) for f, n in zip(FILTERS, levels)),
            *_metric_sums(),
        )
    )
    # A cube over empty input has no rows, but the dashboard always needs the unfiltered total.
    grand_total = facts.sparkSession.range(1).select(
        *(lit(True).alias(n) for n in levels)
    )
    padded = cube.unionByName(grand_total, allowMissingColumns=True)
    return with_kpis(padded.groupBy(*levels, *FILTERS).agg(*_metric_sums()), costs)


def get_trend_points(facts: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's filtered mean and raw peak voltage in long format, oldest first."""
    id_cols = ["view_id", "metric_pk", "window_timestamp"]
    return (
        explode_by_view(facts, views)
        .unpivot(id_cols, ["avg_voltage", "max_voltage"], "variable", "value")
        .orderBy("view_id", *FACT_ORDER)
    )


def compute_trend_envelope(
    facts: DataFrame, views: DataFrame, points: int = CHART_POINTS
) -> DataFrame:
    """Downsample each view's trend to the min and max of at most ``points`` equal time buckets."""
    minutes = (
        explode_by_view(facts, views)
        .groupBy("view_id", "window_timestamp")
        .agg(
            count("*").alias("fact_rows"),
            F.min("avg_voltage").alias("low_mean"),
            F.max("avg_voltage").alias("high_mean"),
            F.max("max_voltage").alias("peak_voltage"),
        )
    )
    # There is one row per minute, so the time range bounds the size of each window partition.
    view_window = Window.partitionBy("view_id")
    time = col("window_timestamp")
    start = F.min(time).over(view_window)
    span = elapsed(start, F.max(time).over(view_window), MINUTE) + 1
    return (
        minutes.withColumn(
            "bucket_no", integer_divide(elapsed(start, time, MINUTE) * points, span)
        )
        .groupBy("view_id", col("bucket_no").cast("int").alias("bucket_no"))
        .agg(
            F.min(time).alias("started_at"),
            F.max(time).alias("ended_at"),
            F.sum("fact_rows").alias("fact_rows"),
            F.min("low_mean").alias("low_mean"),
            F.max("high_mean").alias("high_mean"),
            F.max("peak_voltage").alias("peak_voltage"),
        )
    )


def list_alerts(facts: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's facts that contain true anomalies."""
    return explode_by_view(
        facts.filter(col("is_true_anomaly_triggered") > 0), views
    ).select(
        "view_id",
        "metric_pk",
        "window_timestamp",
        "machine_id",
        "test_station",
        "channel_id",
        "is_true_anomaly_triggered",
        "avg_temperature",
    )


def list_suspects(facts: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's facts that contain suspected false negatives."""
    return explode_by_view(
        facts.filter(col("is_fn_suspect_flagged") > 0), views
    ).select(
        "view_id",
        "metric_pk",
        "window_timestamp",
        "machine_id",
        "channel_id",
        "lot_id",
        "avg_voltage",
        "avg_temperature",
        "is_fn_suspect_flagged",
    )


def build_page_sections(facts: DataFrame) -> dict[str, DataFrame]:
    """Build the full ``trend``, ``alert`` and ``suspect`` sections from filtered facts.

    All are sorted oldest first. ``flagged_readings`` holds the anomaly count in ``alert`` and the
    suspect count in ``suspect``.
    """
    columns = (
        "metric_pk",
        *FACT_GRAIN,
        "avg_voltage",
        "max_voltage",
        "avg_temperature",
    )
    sections = {
        "trend": facts.select(
            *columns, lit(None).cast("long").alias("flagged_readings")
        )
    }
    count_cols = {
        "alert": "is_true_anomaly_triggered",
        "suspect": "is_fn_suspect_flagged",
    }
    for name, count_col in count_cols.items():
        flagged = facts.filter(col(count_col) > 0)
        sections[name] = flagged.select(
            *columns, col(count_col).alias("flagged_readings")
        )
    return {name: df.orderBy(*FACT_ORDER) for name, df in sections.items()}
