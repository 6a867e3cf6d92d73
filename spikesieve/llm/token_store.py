"""Token ids stored as raw binary files, with an index for constant-time document lookup.

A store is a directory containing:

``ids/``
    Shards of raw little-endian ids, 16-bit if the vocabulary fits and 32-bit otherwise. In manifest
    order they contain all documents sorted by ``doc_id``, and they can be memory-mapped.
``index/``
    Sections of a minimal perfect hash: the pilots, then one record per key with its fingerprint,
    shard, length and offset. The fingerprint is a bijective hash of the key, so lookups have no
    false positives.
``documents/``
    The same document locations as a Parquet table, for listing.
``manifest.json``
    The files and their sizes, written last. Each task attempt writes to a unique file name and only
    attempts that Spark accepted are listed, so executor loss cannot corrupt the store.
"""

import json
import math
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from spikesieve.llm.byte_pairs import BlockTokenizer
from spikesieve.llm.frames import WorkerSingleton, whole_text
from spikesieve.llm.hashing import mix64
from spikesieve.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from spikesieve.llm.texts import BLOCK_BYTES, iter_block_slices
from spikesieve.sources.files import Location

SECTION_KEYS = 1 << 20

_MANIFEST = "manifest.json"
_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4"), ("offset", "<i8")]
)
_LOCATION_SCHEMA = "doc_id long, fingerprint long, shard int, n_tokens int, offset long"
_LISTING_SCHEMA = f"{_LOCATION_SCHEMA}, file string"
_ID_BATCH_SIZE = 1 << 20


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, eos_id: int
) -> "TokenStore":
    """Tokenize each row's full ``text``, append ``eos_id``, and write a store to a new directory.

    Null text is treated as empty and yields only the EOS id. Every row is written. Rows with the
    same ``doc_id`` are ordered by a hash of their text, and the index points to the first; rows
    with a null id sort last and are not indexed. Other columns are ignored. Empty input produces an
    empty store. There are at most as many shards as shuffle partitions.

    Args:
        tokenizer_path: Local path to a JSON file in the ``tokenizers`` library format.
    """
    spark = docs.sparkSession
    store_dir = Location(spark, path)
    if store_dir.is_file() or store_dir.matching("*"):
        raise ValueError(f"{store_dir.path} is not empty")
    for subdir in ("ids", "index"):
        store_dir.make(subdir)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(BlockTokenizer(tokenizer_json).largest_id(), eos_id) < 1 << 16
        else "<u4"
    )

    locations = _write_shards(docs, store_dir.path, tokenizer_json, eos_id, id_type)
    locations.write.parquet(f"{store_dir.path}/documents")
    listing = spark.read.schema(_LISTING_SCHEMA).parquet(f"{store_dir.path}/documents")
    shards = (
        listing.groupBy("shard", "file").agg(F.sum("n_tokens"), F.count("*")).collect()
    )
    shards.sort()
    n_sections = max(
        1, len(shards), math.ceil(sum(n_docs for *_, n_docs in shards) / SECTION_KEYS)
    )
    manifest = {
        "id_type": id_type,
        "end_id": eos_id,
        "shards": [
            [shard_id, file, n_tokens] for shard_id, file, n_tokens, _ in shards
        ],
        "section_count": n_sections,
        "sections": sorted(_write_index(listing, store_dir.path, n_sections).collect()),
    }
    store_dir.write_text(_MANIFEST, json.dumps(manifest))
    return TokenStore(store_dir.path)


class TokenStore:
    """Reader for an existing token store. Opening it reads only the manifest."""

    def __init__(self, path: str) -> None:
        self.path = path
        with _open(f"{path}/{_MANIFEST}") as file:
            manifest = json.loads(file.read())
        shards = manifest["shards"]
        starts = accumulate((n_tokens for *_, n_tokens in shards), initial=0)
        self._id_type = np.dtype(manifest["id_type"])
        self._shards = {
            shard: (file, start) for (shard, file, _), start in zip(shards, starts)
        }
        self._section_count = manifest["section_count"]
        self._sections = {
            section: (file, n_keys) for section, file, n_keys in manifest["sections"]
        }

    def documents(self, spark: SparkSession) -> DataFrame:
        """List ``doc_id``, ``file``, ``offset`` and ``n_tokens`` of every written row."""
        listing = spark.read.schema(_LISTING_SCHEMA).parquet(f"{self.path}/documents")
        return listing.select("doc_id", "file", "offset", "n_tokens")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None``, using three small reads and no Spark job."""
        fingerprint = _fingerprints(np.array([doc_id], np.int64))
        filename, n_keys = self._sections.get(
            int(fingerprint[0]) % self._section_count, ("", 0)
        )
        if not n_keys:
            return None
        unsigned = fingerprint.view(np.uint64)
        with _open(f"{self.path}/{filename}") as file:
            pilot = _read_array(
                file, PILOT_TYPE, compute_buckets(unsigned, n_keys)[0], 1
            )
            slot = compute_slots(unsigned, pilot, n_keys)[0]
            (record,) = _read_array(
                file, _RECORD_DTYPE, slot, 1, skip=bucket_count(n_keys) * pilot.itemsize
            )
        if record["fingerprint"] != fingerprint[0]:
            return None
        with _open(f"{self.path}/{self._shards[record['shard']][0]}") as file:
            return _read_array(
                file, self._id_type, record["offset"], record["n_tokens"]
            )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id`` of ``keys`` in the index and read its token ids.

        Returns:
            One row per matched key: ``doc_id``, ``start`` (the document's global token offset),
            ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers in a binary value.
        """

        @arrow_udf("long")
        def fingerprint(doc_ids: pa.Array) -> pa.Array:
            return pa.array(_fingerprints(doc_ids.to_numpy()))

        keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        keys = keys.withColumn(
            "section", pmod(fingerprint("doc_id"), lit(self._section_count))
        )
        locations = keys.groupBy("section").applyInArrow(
            lambda group: self._locate(group), _LOCATION_SCHEMA
        )
        locations = locations.repartitionById(max(self._shards, default=0) + 1, "shard")
        return locations.sortWithinPartitions("offset").mapInArrow(
            lambda batches: chain.from_iterable(map(self._payloads, batches)),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _locate(self, lookup_keys: pa.Table) -> pa.Table:
        """Look up keys that belong to one index section. Reads the entire section."""
        doc_ids = lookup_keys["doc_id"].to_numpy()
        filename, n_keys = self._sections.get(
            lookup_keys["section"][0].as_py(), ("", 0)
        )
        if not n_keys:
            return pa.table(
                {
                    "doc_id": doc_ids[:0],
                    **_records_to_columns(np.empty(0, _RECORD_DTYPE)),
                }
            )
        with _open(f"{self.path}/{filename}") as file:
            pilots = _read_array(file, PILOT_TYPE, 0, bucket_count(n_keys))
            records = _read_array(file, _RECORD_DTYPE, 0, n_keys, skip=pilots.nbytes)
        fingerprints = _fingerprints(doc_ids)
        records = records[_lookup_slots(fingerprints, pilots, n_keys)]
        candidates = pa.table({"doc_id": doc_ids, **_records_to_columns(records)})
        return candidates.filter(records["fingerprint"] == fingerprints)

    def _payloads(self, locations: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Read token ids at offset-sorted locations in one shard, coalescing adjacent reads."""
        filename, shard_start = self._shards[locations["shard"][0].as_py()]
        starts, lengths = (
            locations[c].to_numpy().astype(np.int64) for c in ("offset", "n_tokens")
        )
        ends = starts + lengths
        is_boundary = (starts[1:] != ends[:-1]) | (
            np.diff(starts // _ID_BATCH_SIZE) != 0
        )
        with _open(f"{self.path}/{filename}") as file:
            for run in np.split(
                np.arange(len(starts)), np.flatnonzero(is_boundary) + 1
            ):
                token_ids = _read_array(
                    file, self._id_type, starts[run[0]], lengths[run].sum()
                ).astype("<u4")
                ids_per_doc = np.split(token_ids, np.cumsum(lengths[run])[:-1])
                yield pa.record_batch(
                    {
                        "doc_id": locations["doc_id"].take(run),
                        "start": shard_start + starts[run],
                        "n_tokens": lengths[run],
                        "ids": pa.array(
                            [ids.tobytes() for ids in ids_per_doc], pa.binary()
                        ),
                    }
                )


def _write_shards(
    docs: DataFrame, path: str, tokenizer_json: str, eos_id: int, id_type: str
) -> DataFrame:
    """Write one shard per ``doc_id`` range partition and return each document's location."""
    tokenizer = WorkerSingleton(docs.sparkSession, BlockTokenizer, tokenizer_json)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            b[rows]
            for b in batches
            for rows in iter_block_slices(b["text"], 4 * BLOCK_BYTES)
        )
        if (first_block := next(blocks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        filename = f"ids/{shard:06d}-{uuid4().hex}.bin"
        with _open_output_stream(f"{path}/{filename}") as file:
            for block in chain([first_block], blocks):
                tokens = tokenizer.get().encode(block["text"])
                offsets = tokens.offsets.to_numpy().astype(np.int64)
                file.write(
                    np.insert(
                        tokens.values.to_numpy().astype(id_type), offsets[1:], eos_id
                    )
                )
                offsets += tokens_written + np.arange(len(offsets))
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "fingerprint": _fingerprints(
                            block["doc_id"].fill_null(0).to_numpy()
                        ),
                        "shard": np.full(len(block), shard, np.int32),
                        "n_tokens": np.diff(offsets).astype(np.int32),
                        "offset": offsets[:-1],
                        "file": pa.repeat(filename, len(block)),
                    }
                )

    # The last two sort keys spread a skewed id, or many duplicates of one row, across shards.
    df = docs.select(
        col("doc_id").cast("long"),
        "text",
        xxhash64("text").alias("content"),
        spark_partition_id().alias("origin"),
    )
    df = df.orderBy(asc_nulls_last("doc_id"), "content", "origin")
    return df.select("doc_id", whole_text("text").alias("text")).mapInArrow(
        write_shard, _LISTING_SCHEMA
    )


def _write_index(listing: DataFrame, path: str, n_sections: int) -> DataFrame:
    """Write the index sections and return the number, file and key count of each."""

    def write_section(locations: pa.Table) -> pa.Table:
        section = locations["section"][0].as_py()
        n_keys = len(locations)
        fingerprints = locations["fingerprint"].to_numpy()
        pilots = find_pilots(fingerprints.view(np.uint64))
        slots = _lookup_slots(fingerprints, pilots, n_keys)
        records = np.empty(n_keys, _RECORD_DTYPE)
        for field in _RECORD_DTYPE.names:
            records[field][slots] = locations[field].to_numpy()
        filename = f"index/{section:06d}-{uuid4().hex}.bin"
        with _open_output_stream(f"{path}/{filename}") as file:
            file.write(pilots.tobytes() + records.tobytes())
        return pa.table({"section": [section], "file": [filename], "keys": [n_keys]})

    first = F.min(struct("shard", "offset", "n_tokens")).alias("first")
    locations = (
        listing.filter(col("doc_id").isNotNull()).groupBy("fingerprint").agg(first)
    )
    section = pmod("fingerprint", lit(n_sections)).alias("section")
    by_section = locations.select(section, "fingerprint", "first.*").groupBy("section")
    return by_section.applyInArrow(
        write_section, "section long, file string, keys long"
    )


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return mix64(keys.view(np.uint64)).view(np.int64)


def _lookup_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    unsigned = fingerprints.view(np.uint64)
    return compute_slots(unsigned, pilots[compute_buckets(unsigned, n_keys)], n_keys)


def _records_to_columns(records: np.ndarray) -> dict[str, np.ndarray]:
    return {
        field: np.ascontiguousarray(records[field]) for field in _RECORD_DTYPE.names
    }


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to a PyArrow filesystem and path."""
    if ":/" not in path:
        return FileSystem.from_uri(Path(path).absolute().as_uri())
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _open(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_file_system(path)
    return fs.open_input_file(fs_path)


def _open_output_stream(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_file_system(path)
    return fs.open_output_stream(fs_path)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    """Read ``count`` items from index ``start`` of an array stored at byte offset ``skip``."""
    data = file.read_at(int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize)
    return np.frombuffer(data, dtype)
