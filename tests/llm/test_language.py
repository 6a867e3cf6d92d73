"""Tests for language identification, using synthetic words that mimic each language."""

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from spikesieve.llm.language import (
    FusionConfig,
    build_evidence,
    identify_languages,
    build_page_evidence,
)
from spikesieve.llm.queries import corpus_languages, read_corpus
from spikesieve.llm.trigrams import TrigramModel, fit_trigram_model
from spikesieve.llm.urls import extract_registered_domain, extract_hostname
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)

EVIDENCE_SCHEMA = "name string, known struct<likelihoods: array<double>, host: string, declared: string>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(300, seed, language), language)
        for language in SYLLABLES
        for seed in range(9)
    ]
    rows += [(None, "en"), (generate_text(50, 0), None)]
    return fit_trigram_model(spark.createDataFrame(rows, "text string, lang string"))


def test_posteriors_match_hand_computed_values(spark):
    german = [99.0, 1.0]
    french = [1.0, 99.0]
    ambiguous = [1.0, 1.0]
    data = [("", (german, "a.site.com", None))] * 6 + [
        ("", (french, "other.com", None))
    ] * 6
    data += [
        ("host", (ambiguous, "a.site.com", None)),
        ("domain", (ambiguous, "new.other.com", None)),
        ("suffix", (ambiguous, "lone.fr", None)),
        ("markup", (ambiguous, "lone.de", "fr")),
        ("tie", (ambiguous, None, "xx")),
        ("noise", ([-3.0, -1.0], "a.site.com", "de")),
    ]
    stub_model = TrigramModel(("de", "fr"), np.empty((2, 0)))
    config = FusionConfig(markup_odds=20, suffix_odds=4, smoothing=2)
    data = spark.createDataFrame(data, EVIDENCE_SCHEMA)
    predictions_df = identify_languages(data, stub_model, col("known"), config).where(
        "name != ''"
    )
    assert {
        r.name: (r.language, r.confidence, r.accepted) for r in predictions_df.collect()
    } == {
        "host": ("de", pytest.approx(7 / 8), True),
        "domain": ("fr", pytest.approx(7 / 8), True),
        "suffix": ("fr", pytest.approx(4 / 5), True),
        "markup": ("fr", pytest.approx(20 / 24), True),
        "tie": ("de", 0.5, False),
        "noise": (None, 0.0, False),
    }


def test_visible_text_outweighs_wrong_markup(spark, model):
    script = f"<script>{generate_text(900, 1, 'de')}</script><!-- {generate_text(900, 2, 'de')} -->"
    html = f"<HTML class=x LANG='de-AT'>{script}<p title='ein'>{generate_text(40, 30, 'fr')}&nbsp;</p>"
    rows = [("https://ada@www.shop.de:8080/", html), (None, None), ("x", "<html><p")]
    pages_df = spark.createDataFrame(rows, "url string, html string")
    predictions_df = identify_languages(
        pages_df.withColumn("k", build_page_evidence(model)), model, col("k")
    )
    actual = {
        row.url: (row.k.host, row.k.declared, row.language)
        for row in predictions_df.collect()
    }
    assert actual == {
        rows[0][0]: ("www.shop.de", "de", "fr"),
        None: (None,) * 3,
        "x": (None,) * 3,
    }


def test_extracts_registered_domain_from_host(spark):
    cases = {
        "a.b.shop.com": "shop.com",
        "www.shop.co.uk.": "shop.co.uk",
        "local": "local",
    }
    hosts_df = spark.createDataFrame([(host,) for host in cases], "host string")
    domain = extract_registered_domain(extract_hostname(concat(lit("http://"), "host")))
    assert dict(hosts_df.select("host", domain).collect()) == cases


def test_rejects_edge_case_texts_and_scores_long_texts_in_full(spark, model):
    long_text = generate_text(60_000, 1) + " " + generate_text(200_000, 2, "fr")
    expected = dict.fromkeys([None, "", " 123 ... ", "日本語のテキストです", "😀😀😀"])
    expected |= {long_text: "fr", generate_text(30, 50, "de").upper(): "de"}
    texts = [*expected, *expected]
    df = make_texts_df(spark, texts, [None] * len(texts))
    df = with_conflicting_columns(
        df, "language", "accepted", "host", "_host", "_own", "votes"
    )
    actual = identify_languages(df, model, build_evidence(model, col("text"))).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert (row.language, row.accepted) == (
            expected[row.text],
            bool(expected[row.text]),
        )
        assert row.host == row["_host"] == row["_own"] == "extra"
    assert (
        identify_languages(
            df.limit(0), model, build_evidence(model, col("text"))
        ).collect()
        == []
    )


def test_model_trained_without_labels_accepts_nothing(spark):
    df = spark.createDataFrame([("some words", None)], "text string, lang string")
    empty_model = fit_trigram_model(df)
    (row,) = identify_languages(
        df, empty_model, build_evidence(empty_model, col("text"))
    ).collect()
    assert (row.language, row.confidence, row.accepted) == (None, 0, False)


def test_held_out_documents_are_identified(spark, floor_dir):
    docs_df = read_corpus(spark, floor_dir)
    fitted_model = fit_trigram_model(
        docs_df.where("doc_id % 2 = 0"), sample_per_language=40
    )
    evidence = build_evidence(fitted_model, col("text"), col("source"))
    result_pdf = identify_languages(
        docs_df.where("doc_id % 2 = 1"), fitted_model, evidence
    ).toPandas()
    assert (
        result_pdf["accepted"] & (result_pdf["language"] == result_pdf["lang"])
    ).mean() > 0.97


def test_query_covers_documents_and_pages(spark, floor_dir, documents):
    result_pdf = corpus_languages(spark, floor_dir).toPandas()
    assert sorted(result_pdf["doc_id"].dropna()) == [doc["doc_id"] for doc in documents]
    pages_pdf = result_pdf[result_pdf["page_id"].notna()]
    assert len(pages_pdf) == read_corpus(spark, floor_dir, "pages").count()
    assert (pages_pdf["language"] == pages_pdf["declared"]).mean() > 0.9
