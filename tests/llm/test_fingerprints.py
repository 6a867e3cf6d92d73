"""Tests for Lempel-Ziv phrase fingerprints."""

import pytest
from xxhash import xxh32_intdigest

from spikesieve.llm.fingerprints import (
    SIGNATURE_SIZE,
    estimate_jaccard,
    extract_lz_phrases,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)


def test_extracts_shortest_unseen_phrases():
    assert extract_lz_phrases("abababaab") == {"a", "b", "ab", "aba"}
    assert extract_lz_phrases("😀😀😀é") == {"😀", "😀😀", "é"}
    assert extract_lz_phrases("") == set()


def test_edge_case_fingerprints_keep_smallest_hashes_of_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        generate_text(250_000, 1),
        generate_text(50, 2),
    ]
    df = make_texts_df(spark, texts, [None] * len(texts)).coalesce(1)
    df = with_conflicting_columns(df, "fingerprint", "_fingerprints")
    actual = with_fingerprints(df).collect()
    assert [row.text for row in actual] == texts
    for row in actual:
        hashes = {
            xxh32_intdigest(phrase.encode()) >> 1
            for phrase in extract_lz_phrases(row.text or "")
        }
        assert row.fingerprint == sorted(hashes)[:SIGNATURE_SIZE]
        assert row["_fingerprints"] == "extra"
    assert with_fingerprints(df.limit(0)).collect() == []


def test_jaccard_estimate_approximates_phrase_set_overlap(spark):
    text = generate_text(2000, 1)
    others = [
        text,
        text[:9000] + generate_text(500, 2),
        generate_text(2000, 3),
        generate_text(2000, 4, "fr"),
    ]
    pairs = [(text, other) for other in others] + [
        ("abab", "abba"),
        ("a", ""),
        (None, ""),
    ]
    df = spark.createDataFrame(pairs, "first string, second string")
    df = with_fingerprints(df, {"a": "first", "b": "second"})
    estimates = [value for (value,) in df.select(estimate_jaccard("a", "b")).collect()]

    phrases = extract_lz_phrases(text)
    exact = [
        len(phrases & extract_lz_phrases(other))
        / len(phrases | extract_lz_phrases(other))
        for other in others
    ]
    assert estimates[:4] == pytest.approx(exact, abs=0.13)
    assert 1 == estimates[0] > estimates[1] > estimates[2] > estimates[3]
    assert estimates[4:] == [0.5, 0, 1]
