"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the columns of the documents table; other columns are dropped. Handling of
nulls, duplicates and ties is documented on the operator each stage calls. Empty input produces
empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from spikesieve.llm.frames import repartition_small_input
from spikesieve.llm.jaccard_join import drop_near_duplicates
from spikesieve.llm.language import build_evidence, identify_languages
from spikesieve.llm.mixing import mix_sources
from spikesieve.llm.queries import PIECE_MODEL, read_corpus
from spikesieve.llm.secret_scan import mask_secrets
from spikesieve.llm.sentence_pieces import encode_pieces
from spikesieve.llm.texts import get_tokenizer_path
from spikesieve.llm.trigrams import fit_trigram_model
from spikesieve.scratch import Workspace

logger = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is confidently identified and set ``lang`` to that language.

    The model is fitted on the documents' existing labels. If no document has a label, a warning is
    logged and all documents pass through unchanged.
    """
    model = fit_trigram_model(docs)
    if not model.languages:
        logger.warning("no document has a language label, so none is rejected")
        return docs.select(*DOCUMENT_COLUMNS)
    predictions = identify_languages(
        docs, model, build_evidence(model, col("text"), col("source"))
    )
    return (
        predictions.filter("accepted")
        .withColumn("lang", col("language"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and their linked parts. No documents are dropped."""
    length = when(size("spans") > 0, F.length("text")).otherwise(col("n_chars"))
    masked = mask_secrets(docs.select(*DOCUMENT_COLUMNS))
    return masked.withColumn("n_chars", length).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to the default source mix. Copies keep their id."""
    return mix_sources(docs).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and check that they decode back to its text."""
    encoded = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "round_trip", "ids")


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", mask_credentials),
    ("source_mix", mix_to_weights),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as a table."""
    workspace = Workspace(spark, "corpus")
    docs = repartition_small_input(read_corpus(spark, sf_dir))
    previous_table = None
    for name, stage in STAGES:
        docs = workspace.table(stage(spark, docs, sf_dir), name)
        if previous_table:
            workspace.drop(previous_table)
        previous_table = name
    return docs
