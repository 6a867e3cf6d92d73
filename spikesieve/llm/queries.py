"""Corpus queries that run each operator on a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from spikesieve.llm.frames import repartition_small_input
from spikesieve.llm.jaccard_join import cluster_near_duplicates
from spikesieve.llm.language import (
    build_evidence,
    identify_languages,
    build_page_evidence,
)
from spikesieve.llm.mixing import plan_mix
from spikesieve.llm.neighbours import build_index, find_nearest_neighbours
from spikesieve.llm.secret_scan import STRONG_KINDS, find_secrets
from spikesieve.llm.sentence_pieces import encode_pieces
from spikesieve.llm.sharding import shuffle_into_shards
from spikesieve.llm.texts import get_tokenizer_path
from spikesieve.llm.token_store import write_token_store
from spikesieve.llm.trigrams import fit_trigram_model
from spikesieve.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from spikesieve.scratch import materialize, create_scratch_folder
from spikesieve.sources.tables import table_path

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUERY_ID_INTERVAL = 100


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Mark each page as allowed or blocked, based on its matching URL rule or a blocked alias."""
    pages_df = read_corpus(spark, data_dir, "pages")
    return apply_url_rules(pages_df, build_rule_table(spark, URL_RULES), redirects_df)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece, and check that decoding restores it."""
    encoded_df = encode_pieces(
        repartition_small_input(read_corpus(spark, data_dir)),
        get_tokenizer_path(PIECE_MODEL),
    )
    return encoded_df.select("doc_id", "n_tokens", "round_trip", "ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the default data mix, including repeats."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan_df = plan_mix(read_corpus(spark, data_dir))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's strong findings, and list all of its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    return find_secrets(docs_df, whole_assignments=True).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(serialize_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into equal-sized shards, and checksum each text after the shuffle."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(read_corpus(spark, data_dir), SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of matches."""
    return cluster_near_duplicates(
        repartition_small_input(read_corpus(spark, data_dir))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the ten nearest neighbours for each id divisible by 100."""
    vectors_df = read_corpus(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_ID_INTERVAL == 0)
    return find_nearest_neighbours(build_index(vectors_df), queries_df)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each back through the index."""
    docs_df = read_corpus(spark, data_dir)
    store_dir = create_scratch_folder(spark, "tokens")
    store = write_token_store(
        docs_df, store_dir, get_tokenizer_path(BYTE_PAIR_MODEL), END_ID
    )
    fetched_df = store.fetch(store.documents(spark))
    return fetched_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page; a row has ``doc_id`` or ``page_id`` set.

    Document labels are used only to train the model. A document's source is used as its host.
    """
    docs_df = repartition_small_input(read_corpus(spark, data_dir))
    pages_df = read_corpus(spark, data_dir, "pages")
    model = fit_trigram_model(docs_df)
    doc_evidence_df = docs_df.select(
        "doc_id", build_evidence(model, col("text"), col("source")).alias("known")
    )
    page_evidence_df = pages_df.select(
        "page_id", build_page_evidence(model).alias("known")
    )
    evidence_df = materialize(
        doc_evidence_df.unionByName(page_evidence_df, allowMissingColumns=True),
        "evidence",
    )
    return identify_languages(evidence_df, model, col("known")).select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        "accepted",
        "known.declared",
        "known.host",
    )
