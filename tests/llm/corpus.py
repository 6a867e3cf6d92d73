"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an re on at nd ing".split(),
    "de": "sch ein ung ch ge keit tz pf ü ö".split(),
    "fr": "eau ou ai é è que ment ç aux elle".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces   and\ttabs \n\n lines\r\n ",
    "naïve café 日本語のテキスト 😀😀 é\u0301 \u00a0 \u2003 \u3000 x",
    "nul\0inside \ufeff \ufffd <s> </s> <0x41> it's we'll 1234567",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" + " " * 40 + "-" * 70,
    "unbroken" * 3000,
]


def words(num_words: int, seed: int, language: str = "en") -> list[str]:
    """Generate random words from the syllables of a language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, language: str = "en") -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(words(num_words, seed, language))


def make_texts_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, numbered from 0 unless ids are given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns({name: lit("extra") for name in names})
