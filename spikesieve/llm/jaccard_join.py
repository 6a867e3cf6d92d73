"""Self-join documents on the Jaccard similarity of their word shingles, using MinHash LSH.

1. Documents with identical shingle sets are deduplicated into one *node*, however many there are.
2. Nodes that share a MinHash band share a bucket. Each node takes its largest bucket as its
   *primary bucket*, and is replicated to the larger primary buckets of its candidates. Every
   candidate pair is therefore compared in exactly one primary bucket, and a text is shuffled once
   per primary bucket rather than once per band or candidate.
3. In a hot bucket, every node is first compared with one central *pivot*. Nodes close to it form a
   *core*, whose members are known to be linked, so large near-duplicate groups take linear time.
4. A hot bucket is then split into *sub-buckets*, as in step 2, but keyed on a few shingles that the
   pivot lacks. This separates texts that share only boilerplate, so they take linear time too.
5. Each bucket or sub-bucket is split into parts of bounded size. Two parts that still need to be
   compared form a *tile*.
6. Within a tile, candidates are pruned as soon as their MinHash values make the threshold
   unlikely, and the rest are verified exactly. A tile emits link counts and a spanning forest,
   so pairs are never shuffled.

In column and constant names, ``home`` is a primary bucket, ``room`` is a sub-bucket, ``stay`` is
the assignment of a node to a ``host`` bucket, and ``visits`` flags that assignment as a replica.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from spikesieve.functions.columns import holds, total
from spikesieve.llm.frames import unique_column_name, whole_text
from spikesieve.llm.shingles import (
    VALUE_TYPE,
    SimilarityConfig,
    find_band_matches,
    compute_jaccard,
    compute_pivot_profiles,
    prune_candidate_pairs,
    build_shingle_sets,
    compute_minhash_signatures,
)
from spikesieve.llm.texts import iter_blocks, flatten_bytes
from spikesieve.operators.components import connected_components
from spikesieve.operators.joins import join_summary
from spikesieve.scratch import Workspace, materialize

# Target sizes for a part of a bucket. They affect the tile layout but never the results.
MIN_PART_ROWS = 128
MAX_PART_ROWS = 1024
MAX_PART_BYTES = 4 << 20

# A hot bucket is merged into a larger one that is primary for at least this fraction of its nodes.
_MERGE_FRACTION = 1 / 64
# Bit flags for a part's type. Two parts that share a flag do not need to be compared.
_IN_CORE, _VISITS_HOME, _VISITS_ROOM = 1, 2, 4
_PART_TYPES = 8

_TILE_KEYS = ("host", "low", "high")
# Converts a tile, its matching row index pairs and their similarities into output rows.
_TileReporter = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``links`` for every row of ``docs``.

    A cluster is a connected component of linked documents; ``class_id`` is its smallest ``doc_id``.
    ``links`` counts the other rows that meet the threshold with this one, including exact duplicates.

    A text shorter than one shingle links only to its duplicates, and null, empty and blank texts
    are duplicates of each other. IDs are only labels: rows with a null or duplicate ID are compared
    like any others, and nulls sort last. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        sketches, nodes = _deduplicate_shingle_sets(docs, similarity, workspace)
        # By the triangle inequality, texts within half the maximum distance of a pivot are linked.
        core_threshold = (1 + similarity.threshold) / 2 + 1e-12
        nodes = workspace.table(
            _with_components(docs, nodes, similarity, core_threshold, workspace),
            "classified",
        )
        clusters = nodes.groupBy("component").agg(
            F.min("first.doc_id").alias("class_id")
        )
        clustered = sketches.join(join_summary(nodes, clusters, "component"), "digest")
        return materialize(clustered.select("doc_id", "class_id", "links"), "classes")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster of ``cluster_near_duplicates``.

    The row with the smallest ``doc_id`` is kept. Ties are broken by row content.
    """
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "turn")
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        _, nodes = _deduplicate_shingle_sets(docs, similarity, workspace)
        nodes = _with_components(
            docs, nodes, similarity, similarity.threshold, workspace
        )
        clusters = nodes.groupBy("component").agg(F.min("first")["key"].alias(key_col))
        canonical_keys = materialize(clusters.select(key_col), "keepers")
    tiebreak_cols = (docs[i] for i, name in enumerate(docs.columns) if name != "text")
    dedup_window = Window.partitionBy(key_col).orderBy(to_json(struct(*tiebreak_cols)))
    keyed = docs.withColumn(key_col, _row_key()).withColumn(
        row_num_col, row_number().over(dedup_window)
    )
    return (
        keyed.filter(col(row_num_col) == 1)
        .join(canonical_keys, key_col, "semi")
        .drop(key_col, row_num_col)
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each linked pair of distinct texts: ``doc_id``, a larger ``other_id`` and ``jaccard``.

    Exact duplicates are represented by the row with the smallest ID.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        _, nodes = _deduplicate_shingle_sets(docs, similarity, workspace)
        null_core = lit(None).cast("struct<count: long, pivot: long>").alias("core")
        assignments = _assign_candidate_buckets(docs, nodes, similarity, workspace)
        assignments = _split_hot_buckets(
            assignments,
            _build_pivot_profiles(assignments, similarity, workspace),
            workspace,
        )
        tiles = _assign_tiles(assignments, nodes.select("node", null_core).limit(0))
        id_type = docs.schema["doc_id"].dataType.simpleString()
        pairs = _compare(
            tiles, similarity, _list_pairs, f"a {id_type}, b {id_type}, jaccard double"
        )
        sorted_ids = array_sort(array("a", "b"))
        pairs = pairs.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        )
        return materialize(pairs, "pairs")


def _row_key() -> Column:
    """Return a 128-bit hash of ID and text, usable as a row key even if IDs are not unique."""
    id_string = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(md5(concat_ws("\0", id_string, "text")))


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the ``digest`` of each row's shingle set, and one node with a unique ID per digest."""

    @arrow_udf("digest binary, signature binary")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        digests, signatures = [], []
        for block in iter_blocks([texts]):
            shingle_sets = build_shingle_sets(block, similarity.words)
            digests += map(xxh3_128_digest, shingle_sets)
            signatures += (
                row.tobytes()
                for row in compute_minhash_signatures(shingle_sets, similarity.values)
            )
        fields = [pa.array(values, pa.binary()) for values in (digests, signatures)]
        return pa.StructArray.from_arrays(fields, ["digest", "signature"])

    text_bytes = coalesce(octet_length("text"), lit(0)).alias("bytes")
    sketches = docs.select(
        "doc_id",
        _row_key().alias("key"),
        text_bytes,
        compute_sketches(whole_text("text")).alias("sketch"),
    )
    sketches = workspace.table(
        sketches.select("doc_id", "key", "bytes", "sketch.*"), "sketches"
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "bytes")
    nodes = sketches.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min(sort_key).alias("first"),
        first("signature").alias("signature"),
    )
    return sketches, workspace.table(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def _with_components(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    core_threshold: float,
    workspace: Workspace,
) -> DataFrame:
    """Add each node's ``component`` and ``links``, counting all pairs within a core as linked."""
    assignments = _assign_candidate_buckets(docs, nodes, similarity, workspace)
    profiles = _build_pivot_profiles(assignments, similarity, workspace)
    near_pivot = profiles.filter(col("likeness") >= core_threshold)
    cores = workspace.table(
        near_pivot.groupBy("node", "copies").agg(F.max("core").alias("core")), "cores"
    )
    tiles = _assign_tiles(
        _split_hot_buckets(assignments, profiles, workspace),
        cores.select("node", "core"),
    )
    edges = _compare(
        tiles, similarity, _summarize_links, "node long, root long, links long"
    )

    core_edges = cores.select("node", "copies", col("core.pivot").alias("root"))
    core_sizes = core_edges.groupBy("root").agg(F.sum("copies").alias("size"))
    core_edges = join_summary(core_edges, core_sizes, "root").selectExpr(
        "node", "root", "size - copies"
    )
    edges = workspace.table(edges.union(core_edges), "forests")

    components = connected_components(edges.select("node", "root"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("partners"))
    joined = nodes.join(components, "node", "left").join(link_counts, "node", "left")
    return joined.select(
        "digest",
        "first",
        coalesce("component", "node").alias("component"),
        (col("copies") - 1 + coalesce("partners", lit(0))).alias("links"),
    )


def _assign_candidate_buckets(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per node and ``host`` bucket, primary or replica, with the node's text."""
    band_bytes = similarity.band_size * VALUE_TYPE.itemsize
    band_hashes = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    )
    members = nodes.select("node", explode(array(*band_hashes)).alias("bucket"))
    members = _merge_hot_buckets(
        workspace.table(_with_primary_bucket(members), "members"), workspace
    )
    node_details = nodes.select("node", "copies", "signature", "first.*")
    texts = docs.select(_row_key().alias("key"), "text").dropDuplicates(["key"])
    assignments = (
        _route_to_buckets(members, _VISITS_HOME)
        .join(node_details, "node")
        .join(texts, "key")
    )
    assignments = assignments.withColumns(
        {"stay": monotonically_increasing_id(), "text": whole_text("text")}
    )
    return workspace.table(assignments, "stays")


def _with_primary_bucket(members: DataFrame) -> DataFrame:
    """Drop single-node buckets and add each node's primary bucket as ``home``."""
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    node_window = Window.partitionBy("node")
    return join_summary(members, shared_buckets, "bucket").select(
        "*",
        F.max(struct("count", "bucket")).over(node_window).alias("home"),
        F.sum("count").over(node_window).alias("centrality"),
    )


def _merge_hot_buckets(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Merge overlapping hot primary buckets. Any choice of primary buckets finds the same links.

    Boilerplate creates a hot bucket in every band, and its texts would otherwise be sent to each.
    """
    overlaps = (
        members.filter(col("count") > MIN_PART_ROWS)
        .select(col("home").alias("larger"), struct("count", "bucket").alias("home"))
        .groupBy("home", "larger")
        .count()
        .filter(col("count") >= _MERGE_FRACTION * col("home.count"))
    )
    merge_targets = workspace.table(
        overlaps.groupBy("home").agg(F.max("larger").alias("larger")), "moves"
    )
    return members.join(merge_targets, "home", "left").withColumn(
        "home", coalesce("larger", "home")
    )


def _route_to_buckets(members: DataFrame, replica_flag: int) -> DataFrame:
    """Route each node to ``host`` buckets: its own primary and its candidates' larger primaries."""
    primary_bucket = col("home")
    target_bucket = col("host")
    targets = members.select("bucket", primary_bucket.alias("host")).distinct()
    assignments = join_summary(members, targets, "bucket").filter(
        target_bucket >= primary_bucket
    )
    flags = (
        when(target_bucket == primary_bucket, 0).otherwise(replica_flag).alias("visits")
    )
    return assignments.select(
        "node", "centrality", target_bucket["bucket"].alias("host"), flags
    ).distinct()


def _build_pivot_profiles(
    assignments: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Apply ``compute_pivot_profiles`` to hot bucket assignments and add the pivot's ``core``."""

    @arrow_udf("likeness double, clues array<long>")
    def compare_to_pivot(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        return compute_pivot_profiles(texts, pivots, similarity)

    most_central = F.max(struct("centrality", "node"))["node"]
    buckets = assignments.groupBy("host").agg(
        count("*").alias("count"), most_central.alias("node")
    )
    hot_buckets = buckets.filter(col("count") > MIN_PART_ROWS).join(
        assignments, ["host", "node"]
    )
    core = struct("count", col("node").alias("pivot")).alias("core")
    pivots = hot_buckets.select("host", core, col("text").alias("pivot_text"))
    profiles = assignments.join(pivots, "host").withColumn(
        "profile", compare_to_pivot("text", "pivot_text")
    )
    profiles = profiles.select("stay", "host", "node", "copies", "core", "profile.*")
    return workspace.table(profiles, "profiles")


def _split_hot_buckets(
    assignments: DataFrame, profiles: DataFrame, workspace: Workspace
) -> DataFrame:
    """Reassign the nodes of hot buckets to sub-buckets, using ``clues`` as blocking keys."""
    if profiles.isEmpty():
        return assignments
    blocking_keys = profiles.select("stay", "host", explode("clues").alias("clue"))
    members = blocking_keys.select(
        col("stay").alias("node"), xxhash64("host", "clue").alias("bucket")
    )
    sub_buckets = _route_to_buckets(
        workspace.table(_with_primary_bucket(members), "clues"), _VISITS_ROOM
    )
    sub_buckets = sub_buckets.select(
        col("node").alias("stay"), struct("host", "visits").alias("room")
    )
    sub_buckets = profiles.select("stay", lit(True).alias("crowded")).join(
        sub_buckets, "stay", "left"
    )
    return (
        assignments.join(workspace.table(sub_buckets, "rooms"), "stay", "left")
        .filter(col("crowded").isNull() | col("room").isNotNull())
        .withColumn("host", coalesce("room.host", "host"))
        .withColumn("visits", col("visits") + coalesce("room.visits", lit(0)))
    )


def _assign_tiles(assignments: DataFrame, cores: DataFrame) -> DataFrame:
    """Replicate each node to the tiles (``host``, ``low``, ``high``) that compare its part.

    The lowest three bits of a part ID encode its type (``sort``): whether it holds bucket replicas,
    sub-bucket replicas, and members of the bucket's largest core.
    """
    shuffle_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    part_type = col("sort")
    core = col("core")
    type_ids = range(_PART_TYPES)

    def count_parts(type_id: int) -> Column:
        """Return a part count that gives every task a tile, raised only to meet memory limits."""
        num_rows, num_bytes = (
            total(when(part_type == type_id, col(name))) for name in ("rows", "bytes")
        )
        target_parts = least(
            num_rows / MIN_PART_ROWS, lit(math.sqrt(2 * shuffle_partitions))
        )
        return ceil(
            greatest(target_parts, num_rows / MAX_PART_ROWS, num_bytes / MAX_PART_BYTES)
        )

    def get_parts_to_compare(type_id: int) -> Column:
        needs_comparison = (part_type.bitwiseAND(type_id) == 0) & (
            col("parts")[type_id] > 0
        )
        upper_bound = _PART_TYPES * col("parts")[type_id] - 1
        return when(
            needs_comparison, sequence(lit(type_id), upper_bound, lit(_PART_TYPES))
        )

    part_type_expr = col("visits") + _IN_CORE * holds(core == col("largest")).cast(
        "int"
    )
    assignments = assignments.join(cores, "node", "left")
    layouts = (
        assignments.groupBy("host", "visits", "core")
        .agg(count("*").alias("rows"), F.sum("bytes").alias("bytes"))
        .withColumn("largest", F.max(core).over(Window.partitionBy("host")))
        .withColumn("sort", part_type_expr)
        .groupBy("host", "largest")
        .agg(array(*map(count_parts, type_ids)).alias("parts"))
    )
    return (
        join_summary(assignments, layouts, "host")
        .withColumn("sort", part_type_expr)
        .withColumn(
            "part",
            _PART_TYPES * pmod(xxhash64("key"), col("parts")[part_type]) + part_type,
        )
        .withColumn(
            "other",
            explode(
                flatten(array_compact(array(*map(get_parts_to_compare, type_ids))))
            ),
        )
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .withColumn("core", coalesce("core.pivot", bitwise_not("node")))
        .select(
            *_TILE_KEYS, "part", "node", "core", "doc_id", "copies", "signature", "text"
        )
    )


def _compare(
    tiles: DataFrame, similarity: SimilarityConfig, report: _TileReporter, schema: str
) -> DataFrame:
    pruning_thresholds = similarity.hurdles()

    def compare_tile(tile: pa.Table) -> pa.Table:
        parts = tile["part"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(parts == low)
        right = np.flatnonzero(parts == high)
        signature_bytes, _ = flatten_bytes(tile["signature"].combine_chunks())
        signatures = signature_bytes.view(VALUE_TYPE).reshape(len(tile), -1)
        is_candidate = find_band_matches(
            signatures[left], signatures[right], similarity.bands
        )
        cores = tile["core"].to_numpy()
        is_candidate &= cores[left, None] != cores[right]
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if low == high else is_candidate
        )
        pairs = prune_candidate_pairs(
            np.column_stack([left[rows], right[columns]]),
            signatures,
            pruning_thresholds,
        )
        scores = compute_jaccard(pairs, tile["text"].combine_chunks(), similarity.words)
        is_match = scores >= similarity.threshold
        return report(tile, pairs[is_match], scores[is_match])

    # Repartition explicitly, or Spark would reuse the partitioning by host and colocate its tiles.
    return (
        tiles.repartition(*_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(compare_tile, schema)
    )


def _list_pairs(tile: pa.Table, pairs: np.ndarray, scores: np.ndarray) -> pa.Table:
    ids = tile["doc_id"]
    return pa.table(
        {"a": ids.take(pairs[:, 0]), "b": ids.take(pairs[:, 1]), "jaccard": scores}
    )


def _summarize_links(tile: pa.Table, pairs: np.ndarray, _: np.ndarray) -> pa.Table:
    """For each linked node, count its linked documents and find the smallest reachable node ID."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src, dst = pairs.T.ravel(), pairs.T[::-1].ravel()
    links = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    roots = nodes.copy()
    while (roots[src] != (neighbour_roots := roots[dst])).any():
        np.minimum.at(roots, src, neighbour_roots)
    return pa.table({"node": nodes, "root": roots, "links": links}).filter(links > 0)
