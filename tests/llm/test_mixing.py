"""Tests for mixing sources according to target weights."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, when

from spikesieve.llm.mixing import MixConfig, mix_sources, plan_mix
from spikesieve.llm.queries import source_mix
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        remaining = Fraction(3, 2) * sum(source_sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            del weights[name]


def test_edge_case_targets_match_reference(spark):
    rows = [
        (1, "a b\tc\u00a0d\x0be", "Z"),
        (1, "a b\tc\u00a0d\x0be", "Z"),
        (None, "x " * 30, "a"),
        (3, None, "é"),
        (4, "", "é"),
        (5, "w " * 100_000, "\uffff"),
        (6, "y " * 90_000, "😀"),
        (7, " z ", None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "size", "target", "epoch", "_quota"
    )
    source_sizes = {"Z": 8, "a": 30, "é": 0, "\uffff": 100_000, "😀": 90_000, None: 1}
    plan_rows = plan_mix(docs_df).collect()
    assert len(plan_rows) == len(rows)
    assert {row.source: row.source_size for row in plan_rows} == source_sizes
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        reference_targets(source_sizes)
    )

    mixed_rows = mix_sources(docs_df).select("doc_id", "epoch", "_quota").collect()
    expected = (
        (row.doc_id, epoch, "extra") for row in plan_rows for epoch in range(row.copies)
    )
    assert Counter(map(tuple, mixed_rows)) == Counter(expected)
    assert mix_sources(docs_df.limit(0)).collect() == []


def test_downsamples_large_source_and_upsamples_rare_source_regardless_of_partitioning(
    spark,
):
    source = when(col("id") < 18_000, "hot").when(col("id") < 20_000, "rare")
    docs_df = spark.range(21_000).select(
        col("id").alias("doc_id"), source.alias("source")
    )
    docs_df = docs_df.withColumn("text", lit("made up"))
    config = MixConfig({"hot": 2, "rare": 1}, volume=1, max_epochs=4)
    plan_pdf = plan_mix(docs_df, config, lit(1)).toPandas().sort_values("doc_id")
    copies = plan_pdf.fillna({"source": "unnamed"}).groupby("source")["copies"]
    assert copies.agg(set).to_dict() == {"hot": {0, 1}, "rare": {3, 4}, "unnamed": {0}}
    assert copies.sum().to_dict() == pytest.approx(
        {"hot": 14e3, "rare": 7e3, "unnamed": 0}, 0.02
    )
    repartitioned_pdf = (
        plan_mix(docs_df.repartition(7), config, lit(1))
        .toPandas()
        .sort_values("doc_id")
    )
    assert repartitioned_pdf["copies"].tolist() == plan_pdf["copies"].tolist()


@pytest.mark.parametrize(
    "wrong", [{"weights": ()}, {"weights": {"a": -1}}, {"volume": math.nan}]
)
def test_rejects_invalid_mix_config(wrong):
    with pytest.raises(ValueError):
        MixConfig(**wrong)


def test_query_samples_each_document_at_its_source_rate(spark, floor_dir, documents):
    doc_sizes = {
        d["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or ""))
        for d in documents
    }
    source_sizes = Counter()
    for doc in documents:
        source_sizes[doc["source"]] += doc_sizes[doc["doc_id"]]
    targets = reference_targets(source_sizes)
    actual = source_mix(spark, floor_dir).collect()
    assert {row.doc_id: row.size for row in actual} == doc_sizes
    for row in actual:
        rate = targets[row.source] / source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (row.size * math.floor(rate), row.size * math.ceil(rate))
    assert sum(row.taken for row in actual) == pytest.approx(
        1.5 * source_sizes.total(), 0.05
    )
