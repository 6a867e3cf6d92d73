"""Tests for binary token files and their perfect hash index."""

import json
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spikesieve import session
from spikesieve.llm.byte_pairs import BlockTokenizer
from spikesieve.llm.hashing import mix64
from spikesieve.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from spikesieve.llm.queries import BYTE_PAIR_MODEL, stored_token_ids
from spikesieve.llm.texts import get_tokenizer_path
from spikesieve.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(BYTE_PAIR_MODEL)


@pytest.fixture(scope="module")
def encode(vocabulary):
    reference_tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module", params=[BYTE_PAIR_MODEL, "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return BlockTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("keys", [1, 2, 3, 4, 7, 64, 30_000])
def test_perfect_hash_assigns_each_key_a_unique_slot(keys):
    fingerprints = mix64(np.arange(keys, dtype=np.uint64))
    pilots = find_pilots(fingerprints)
    slots = compute_slots(
        fingerprints, pilots[compute_buckets(fingerprints, keys)], keys
    )
    assert sorted(slots) == list(range(keys))


@settings(deadline=None, max_examples=300)
@given(
    batch=st.lists(
        st.text()
        | st.lists(
            st.sampled_from([*WHITESPACE_CHARS, *"as'1.é語", "<|endoftext|>"])
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, batch):
    block_tokenizer, reference_tokenizer = tokenizers
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in batch
    ]
    assert block_tokenizer.encode(pa.array(batch)).to_pylist() == expected


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_via_raw_files_and_key_lookup(
    spark, tmp_path, vocabulary, encode, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(60_000, 1),
        *(generate_text(20, seed) for seed in range(200)),
    ]
    doc_ids = [-(2**63), *range(-50, 7 * (len(texts) - 2) - 50, 7), 2**63 - 1]
    rows = [*zip(doc_ids, texts), (doc_ids[-1], texts[-1]), (None, "no key")]
    df = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    df = with_conflicting_columns(df, "content", "origin", "shard", "offset")
    store_dir = tmp_path / "a store"
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(df, str(store_dir), vocabulary, end_id)
    (store_dir / "ids" / "000000-left-by-a-lost-executor.bin").write_bytes(b"junk")

    expected = [[*encode(text), end_id] for _, text in rows]
    manifest = json.loads((store_dir / "manifest.json").read_text())
    shards = [
        np.fromfile(store_dir / file, manifest["id_type"])
        for _, file, _ in manifest["shards"]
    ]
    assert len(shards) > 1
    assert np.concatenate(shards).tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]

    store = TokenStore(str(store_dir))
    assert [store.get(key).tolist() for key in doc_ids] == expected[: len(doc_ids)]
    assert all(store.get(key) is None for key in range(-49, 1000, 7))
    lookup_keys = [*doc_ids[::3], *doc_ids[:20], 1, None]
    fetched = sorted(
        store.fetch(
            make_texts_df(spark, [""] * len(lookup_keys), lookup_keys)
        ).collect()
    )
    offsets = accumulate(map(len, expected), initial=0)
    assert list(map(tuple, fetched)) == [
        (key, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for key, offset, token_ids in zip(doc_ids, offsets, expected)
        if key in lookup_keys
    ]
    with pytest.raises(ValueError, match="not empty"):
        write_token_store(df, str(store_dir), vocabulary, end_id)


def test_empty_input_creates_empty_store(spark, tmp_path, vocabulary):
    store = write_token_store(make_texts_df(spark, []), str(tmp_path), vocabulary, 2)
    assert store.get(0) is None
    assert store.fetch(make_texts_df(spark, ["unknown"])).collect() == []


def test_query_reads_every_document_back(spark, floor_dir, documents, encode):
    token_arrays = [np.array([*encode(doc["text"]), 2], "<u4") for doc in documents]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc["doc_id"], offset, len(ids), crc32(ids))
        for doc, offset, ids in zip(documents, offsets, token_arrays)
    ]
    assert sorted(map(tuple, stored_token_ids(spark, floor_dir).collect())) == expected
