"""Tests for the pipeline stages from documents to token ids. The test credential is fake."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from spikesieve.llm.queries import PIECE_MODEL
from spikesieve.llm.texts import get_tokenizer_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def corpus():
    languages = list(SYLLABLES) * 10
    rows = [
        (n, generate_text(120, n, lang), lang, f"s{n % 4}")
        for n, lang in enumerate(languages)
    ]
    rows += [
        (
            30,
            f"{generate_text(60, 30)} password=MadeUpValue123 {generate_text(60, 31)}",
            "en",
            "s0",
        ),
        (31, generate_text(120, 32, "fr"), None, None),
        (None, generate_text(120, 33), "en", "s0"),
        rows[0],
        (40, rows[1][1], "de", "s3"),
        (41, rows[2][1] + " eau", "fr", "s3"),
        (50, None, "en", "s0"),
        (51, "", "en", "s0"),
        (52, "1234 5678 ###", None, "s1"),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, tmp_path, corpus):
    docs_df = spark.createDataFrame(corpus, DOCUMENT_SCHEMA)
    outputs = {}
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        conflicting_df = with_conflicting_columns(
            docs_df, "language", "accepted", "spans", "copies", "ids"
        )
        stage(spark, conflicting_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert id_counts["language_id"] == Counter([*range(32), None, 0, 40, 41])
    assert (
        id_counts["near_duplicates"]
        == id_counts["secret_scan"]
        == Counter([*range(32), None])
    )
    masked = {row.doc_id: row for row in outputs["secret_scan"]}
    assert [tuple(masked[n]) for n in range(30)] == corpus[:30]
    assert masked[30].text == corpus[30][1].replace("MadeUpValue123", "[REDACTED]")
    assert masked[30].n_chars == len(masked[30].text) and masked[31].lang == "fr"
    assert (
        id_counts["source_mix"][30] == 2 and max(id_counts["source_mix"].values()) == 2
    )

    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    assert id_counts["sentence_pieces"] == id_counts["source_mix"]
    assert all(
        tokenizer.decode(r.ids) == masked[r.doc_id].text
        for r in outputs["sentence_pieces"]
    )
    end_to_end_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(end_to_end_rows, key=repr) == sorted(
        outputs["sentence_pieces"], key=repr
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, name):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, "").collect() == []


def test_unlabelled_corpus_passes_through_language_filter(spark, corpus, caplog):
    unlabelled = [row for row in corpus if row[2] is None]
    docs_df = spark.createDataFrame(unlabelled, DOCUMENT_SCHEMA)
    results = corpus_pipeline.keep_identified(spark, docs_df, "").collect()
    assert list(map(tuple, results)) == unlabelled
    assert "no document has a language label" in caplog.text
