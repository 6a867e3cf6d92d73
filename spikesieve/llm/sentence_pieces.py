"""Encode text to SentencePiece token ids and decode it again, without a shuffle.

Each task finds the word boundaries in a block of texts, segments the distinct uncached words with
shared-prefix Viterbi, and gathers the ids. The ids match those of the SentencePiece library, which
is used only to read the model and to normalise text.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from spikesieve.llm.frames import WorkerSingleton, unique_column_name, whole_text
from spikesieve.llm.texts import (
    BLOCK_BYTES,
    WordwiseEncoder,
    as_list,
    iter_blocks,
    flatten_bytes,
)
from spikesieve.llm.viterbi import merge_step, split_words, unigram_step

# The symbol SentencePiece uses to represent a space.
WORD_BOUNDARY_MARKER = "▁"

_REMEMBERED_WORDS = 450_000


def encode_pieces(rows: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Tokenize each text, adding the columns ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text. This holds unless
    normalisation changes the text or it contains U+2581, which SentencePiece treats as a space.

    Null and empty texts have no ids. Each row is encoded independently and in full, so duplicates
    are preserved. The model must be a local unigram or BPE model file with byte fallback.
    """
    codec = WorkerSingleton(rows.sparkSession, PieceCodec, read_model(model_path))

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_blocks(batches, 2 * BLOCK_BYTES):
            ids = codec.get().encode(texts)
            is_lossless = pc.equal(codec.get().decode(ids), texts)
            yield pa.StructArray.from_arrays([ids, is_lossless], ["ids", "round_trip"])

    encoded_col = unique_column_name(rows, "encoded")
    ids = col(encoded_col)["ids"]
    round_trip = col(encoded_col)["round_trip"]
    output_columns = {
        "ids": ids,
        "n_tokens": size(ids).cast("long"),
        "round_trip": round_trip,
    }
    return (
        rows.withColumn(encoded_col, encode(whole_text(text)))
        .withColumns(output_columns)
        .drop(encoded_col)
    )


def decode_pieces(
    rows: DataFrame, model_path: str, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode each array of token ids into a text column.

    A null array decodes to an empty string, and control ids are skipped. Null, unknown and
    out-of-range ids decode to U+FFFD, as do invalid UTF-8 byte sequences.
    """
    codec = WorkerSingleton(rows.sparkSession, PieceCodec, read_model(model_path))

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.get().decode(id_lists)

    return rows.withColumn(text, decode(ids))


def read_model(path: str) -> dict:
    """Read a model file into plain values that can be sent to the executors.

    Raises:
        ValueError: If the model cannot be applied word by word and without losing characters.
    """
    serialized = Path(path).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
    spec = model.trainer_spec
    piece_types = model.SentencePiece
    if spec.model_type not in (spec.UNIGRAM, spec.BPE) or not spec.byte_fallback:
        raise ValueError(f"{path} is no unigram or BPE model with byte fallback")

    scores, ids, byte_ids, surfaces = {}, {}, {}, []
    for token_id, entry in enumerate(model.pieces):
        if entry.type in (
            piece_types.USER_DEFINED,
            piece_types.UNUSED,
        ) or WORD_BOUNDARY_MARKER in entry.piece.lstrip(WORD_BOUNDARY_MARKER):
            raise ValueError(
                f"piece {entry.piece!r} is user-defined, unused or spans words"
            )
        if entry.type == piece_types.NORMAL:
            scores[entry.piece], ids[entry.piece] = entry.score, token_id
            surfaces.append(entry.piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
        elif entry.type == piece_types.BYTE:
            byte_ids[byte_value := int(entry.piece[1:-1], 16)] = token_id
            surfaces.append(bytes([byte_value]))
        else:
            surfaces.append(b"" if entry.type == piece_types.CONTROL else "�".encode())
    return {
        "serialized": serialized,
        "merges": spec.model_type == spec.BPE,
        "prefix": b" " if model.normalizer_spec.add_dummy_prefix else b"",
        "scores": scores,
        "ids": ids,
        "byte_ids": byte_ids,
        "surfaces": surfaces,
    }


class PieceCodec:
    """Encodes and decodes blocks of texts with a model from ``read_model``."""

    def __init__(self, model: dict) -> None:
        self._processor = SentencePieceProcessor(model_proto=model["serialized"])
        self._step = (merge_step if model["merges"] else unigram_step)(model["scores"])
        self._ids = model["ids"]
        self._byte_ids = model["byte_ids"]
        self._prefix = model["prefix"]
        self._surfaces = pa.array(model["surfaces"], pa.large_binary())
        self._words = WordwiseEncoder(self._encode_words, _REMEMBERED_WORDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each run of boundary markers starts a new word."""
        normalised = pa.array(
            map(self._processor.normalize, as_list(texts)), pa.large_string()
        )
        data, offsets = flatten_bytes(normalised)
        byte0, byte1, byte2 = WORD_BOUNDARY_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        return self._words.encode(
            data, offsets, marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        ends = offsets[np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        texts = (
            part.tobytes().removeprefix(self._prefix)
            for part in np.split(data, ends)[:-1]
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        for word, pieces in split_words(words, self._step):
            ids = list(map(self._ids.get, pieces))
            if None in ids:
                ids = [
                    token_id for piece in pieces for token_id in self._spelled(piece)
                ]
            yield word, ids

    def _spelled(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        return [self._byte_ids[byte_value] for byte_value in piece.encode()]
