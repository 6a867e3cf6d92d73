"""Tests for shared-prefix Viterbi, checked against brute force and the SentencePiece library."""

from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from spikesieve.llm import sentence_pieces, texts, viterbi
from spikesieve.llm.queries import PIECE_MODEL, piece_ids
from spikesieve.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    read_model,
)
from spikesieve.llm.viterbi import split_words, unigram_step
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)

SCORES = {
    "a": -2.0,
    "b": -2.5,
    "ab": -3.0,
    "ba": -4.75,
    "aab": -4.5,
    "bab": -5.25,
    "bb": -6.0,
}


@pytest.fixture(scope="module")
def model_path():
    return texts.get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(read_model(model_path))


@settings(deadline=None)
@given(st.sets(st.text("ab", min_size=1, max_size=8), max_size=12))
def test_unigram_segmentation_is_optimal(words):
    def score(pieces):
        return sum(SCORES.get(piece, -1e9) for piece in pieces)

    for word, pieces in split_words(words, unigram_step(SCORES)):
        split_points = range(1, len(word))
        segmentations = (
            (0, *subset, len(word))
            for n in range(len(word))
            for subset in combinations(split_points, n)
        )
        assert "".join(pieces) == word
        assert score(pieces) == max(
            score(word[a:b] for a, b in pairwise(bounds)) for bounds in segmentations
        )


def test_each_prefix_is_scored_once():
    words = ["abab", "b", "aba", "abba", "ab", "bab"]
    scored_prefixes = []

    def spy_step(path, word, end):
        scored_prefixes.append(word[:end])
        return unigram_step(SCORES)(path, word, end)

    assert len(list(split_words(words, spy_step))) == len(words)
    assert scored_prefixes == sorted(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


@settings(deadline=None, max_examples=300)
@given(batch=st.lists(st.text() | st.text("ae tnh\n-=▁"), min_size=1, max_size=5))
def test_token_ids_match_sentencepiece_for_arbitrary_text(codec, library, batch):
    ids = codec.encode(pa.array(batch))
    assert ids.to_pylist() == library.encode(batch, num_threads=1)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in batch]


def test_cache_eviction_does_not_change_token_ids(model_path, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(viterbi, "_REMEMBERED_PAIRS", 50)
    small_cache_codec = PieceCodec(read_model(model_path))
    for text in (generate_text(200, seed) for seed in range(4)):
        assert small_cache_codec.encode(pa.array([text])).to_pylist() == [
            library.encode(text)
        ]


def test_unigram_model_token_ids_match_sentencepiece(model_path, tmp_path):
    # Use the public vocabulary with synthetic log probabilities.
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_path).read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -(4 + piece_id * 7919 % 64 / 8)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    batch = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(300, 1),
        generate_text(300, 2, "fr"),
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(batch, num_threads=1)
    assert PieceCodec(read_model(path)).encode(pa.array(batch)).to_pylist() == expected

    model.trainer_spec.byte_fallback = False
    path.write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="byte fallback"):
        read_model(path)


def test_edge_case_rows_round_trip(spark, model_path, library):
    batch = [*EDGE_CASE_TEXTS, "same", "same", "a▁mark", generate_text(200_000, 1)]
    df = with_conflicting_columns(
        make_texts_df(spark, batch, [None] * len(batch)), "ids", "_encoded"
    )
    results = decode_pieces(
        encode_pieces(df, model_path), model_path, text="back"
    ).collect()
    assert [row.text for row in results] == batch
    for row in results:
        assert row.ids == library.encode(row.text or "") and row.n_tokens == len(
            row.ids
        )
        assert (
            row.round_trip == (row.back == (row.text or "")) == (row.text != "a▁mark")
        )
        assert row["_encoded"] == "extra"
    assert encode_pieces(df.limit(0), model_path).collect() == []


def test_decodes_null_special_and_invalid_token_ids(spark, model_path, library):
    word_ids = library.encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [None, -1, 0, 32000],
        [library.piece_to_id("<0xC3>")],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [row.text for row in decode_pieces(df, model_path).collect()]
    assert decoded == ["", "", "word", "\ufffd" * 4, "\ufffd"]


def test_query_encodes_every_document(spark, floor_dir, documents, library):
    results = piece_ids(spark, floor_dir).toArrow().sort_by("doc_id")
    assert results["ids"].to_pylist() == library.encode(
        [doc["text"] or "" for doc in documents]
    )
    assert all(results["round_trip"].to_pylist())
