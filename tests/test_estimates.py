"""Tests that compare sketches and samples with exact counts."""

from collections import Counter

from pyspark.sql.functions import col, explode, lit, sequence, when

from spikesieve.analysis.evaluation import draw_audit_sample
from spikesieve.analysis.sketches import estimate_distinct_units
from spikesieve.queries.production import approx_distinct_units
from spikesieve.queries.readings import approx_signal_quantiles, review_sample
from tests.builders import make_log, make_readings_df, make_series
from tests.comparison import assert_same_rows


def test_distinct_estimate_handles_high_cardinality_and_null_ids(spark):
    readings_df = make_readings_df(spark, [make_log(), make_log(machine_id="untraced")])
    exploded_df = readings_df.withColumn(
        "number", explode(sequence(lit(1), lit(300_000)))
    )
    unit_id = when(col("machine_id") == "M1", col("number").cast("string"))
    estimates_df = estimate_distinct_units(
        exploded_df.withColumn("wafer_id_unit_id", unit_id)
    )

    unit_counts = dict(estimates_df.select("machine_id", "units").collect())
    assert unit_counts["untraced"] == 0
    assert abs(unit_counts["M1"] - 300_000) < 15_000


def test_sample_is_uniform_and_independent_of_order_and_chunking(spark, request):
    rows = [
        row for n in range(100) for row in make_series([5.0] * 60, machine_id=f"M{n}")
    ]
    sample = draw_audit_sample(make_readings_df(spark, rows)).toArrow()

    first_id = rows[0]["log_id"]
    bucket_counts = Counter(
        (log_id - first_id) % 60 // 20 for log_id in sample["log_id"].to_pylist()
    )
    assert all(abs(bucket_counts[bucket] - 2000 / 3) < 80 for bucket in range(3))

    request.getfixturevalue("tiny_chunks")
    assert_same_rows(draw_audit_sample(make_readings_df(spark, rows[::-1])), sample)
