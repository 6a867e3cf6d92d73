"""Language identification that combines evidence from the text, its markup and its URL.

The posterior of a language is the product of four terms:

* the likelihood of the text under a trigram model;
* the likelihood of the language that the markup declares;
* the likelihood of the host's country-code TLD;
* a prior from the host's other texts, smoothed towards the other hosts in its domain, which are in
  turn smoothed towards the whole corpus.

The text likelihood dominates for long texts. The other terms resolve short and ambiguous ones.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    ln,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from spikesieve.functions.columns import with_pushdown_barrier, holds
from spikesieve.llm.frames import unique_column_name
from spikesieve.llm.markup import declared_language, visible_text
from spikesieve.llm.trigrams import TrigramModel
from spikesieve.llm.urls import extract_registered_domain, extract_hostname, extract_tld
from spikesieve.operators.joins import join_summary
from spikesieve.scratch import materialize

# Country-code TLDs that have one dominant language, keyed by that language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}


@dataclass(frozen=True)
class FusionConfig:
    """Weights for each kind of evidence, and the acceptance threshold.

    Attributes:
        markup_odds: Likelihood ratio in favour of the language that a page declares.
        suffix_odds: Likelihood ratio in favour of the language of the page's country-code TLD.
        smoothing: Weight of the parent distribution for a host or domain, as a pseudocount of texts.
        min_confidence: Minimum posterior probability for a text to be accepted.
    """

    markup_odds: float = 20.0
    suffix_odds: float = 5.0
    smoothing: float = 10.0
    min_confidence: float = 0.65

    def __post_init__(self) -> None:
        if min(self.markup_odds, self.suffix_odds, self.smoothing) <= 0:
            raise ValueError("odds and smoothing must be positive")


def build_evidence(
    model: TrigramModel,
    text: Column,
    host: Column | None = None,
    declared: Column | None = None,
) -> Column:
    """Build the evidence struct for a text. A null host or declared language adds no evidence."""
    return struct(
        model.log_likelihoods(text).alias("likelihoods"),
        lit(host).cast("string").alias("host"),
        lit(declared).cast("string").alias("declared"),
    )


def build_page_evidence(
    model: TrigramModel, url_col: str = "url", html_col: str = "html"
) -> Column:
    """Apply ``build_evidence`` to a raw web page."""
    markup = col(html_col)
    return build_evidence(
        model,
        visible_text(markup),
        extract_hostname(col(url_col)),
        declared_language(markup),
    )


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    evidence: Column,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Add each row's most likely ``language``, its posterior ``confidence``, and ``accepted``.

    A text that fits no language better than noise (e.g. null, empty, without letters or in an
    unknown script) gets a null language and confidence 0, and does not contribute to the priors.
    The same applies to every text if the model has no languages. Ties are broken by language name.
    Duplicate rows each count and get identical results. No key column is required.

    Args:
        evidence: The result of ``build_evidence``. It is evaluated once for the priors and once for
            the result, so consider materializing it first if the texts are not needed afterwards.
    """
    if not model.languages:
        defaults = {"language": lit(None).cast("string"), "confidence": lit(0.0)}
        return df.withColumns(defaults | {"accepted": lit(False)})
    evidence_col, host_col, stats_col, scores_col = (
        unique_column_name(df, name) for name in ("own", "host", "tally", "odds")
    )
    df = df.withColumn(evidence_col, with_pushdown_barrier(evidence))
    df = df.withColumn(host_col, coalesce(col(evidence_col)["host"], lit("")))
    log_likelihoods = col(evidence_col)["likelihoods"]
    votes = df.select(
        col(host_col).alias("host"), _soft_votes(log_likelihoods).alias("votes")
    )
    host_stats = _aggregate_host_votes(votes, len(model.languages), config.smoothing)
    host_stats = host_stats.select(
        col("host").alias(host_col), struct("votes", "wider").alias(stats_col)
    )

    metadata_scores = array(
        *(
            _metadata_log_likelihood(col(evidence_col), language, config)
            for language in model.languages
        )
    )
    leave_one_out_votes = _subtract_clamped(
        col(stats_col)["votes"], _soft_votes(log_likelihoods)
    )
    log_prior = transform(
        _dirichlet_smooth(
            leave_one_out_votes, col(stats_col)["wider"], config.smoothing
        ),
        ln,
    )

    confidence = when(
        _has_language_signal(log_likelihoods), array_max(_softmax(col(scores_col)))
    )
    best_position = array_position(scores_col, array_max(scores_col)).cast("int")
    output_cols = {
        "language": when(
            _has_language_signal(log_likelihoods),
            lit(list(model.languages))[best_position - 1],
        ),
        "confidence": coalesce(confidence, lit(0.0)),
        "accepted": holds(confidence >= config.min_confidence),
    }
    return (
        df.join(host_stats, host_col, "left")
        .withColumn(
            scores_col,
            with_pushdown_barrier(
                _plus(_plus(log_likelihoods, metadata_scores), log_prior)
            ),
        )
        .withColumns(output_cols)
        .drop(evidence_col, host_col, stats_col, scores_col)
    )


def _metadata_log_likelihood(
    evidence: Column, language: str, config: FusionConfig
) -> Column:
    """Return the log likelihood of the markup and TLD under one language, up to a constant."""
    is_declared = holds(evidence["declared"] == language).cast("int")
    tld_matches = holds(
        extract_tld(evidence["host"]).isin(list(COUNTRY_SUFFIXES.get(language, ())))
    )
    tld_score = tld_matches.cast("int") * math.log(config.suffix_odds)
    return is_declared * math.log(config.markup_odds) + tld_score


def _aggregate_host_votes(
    votes: DataFrame, num_languages: int, smoothing: float
) -> DataFrame:
    """Sum ``votes`` per ``host`` and add the parent distribution (``wider``) used for smoothing.

    Texts without a host are grouped under the empty string and use only the corpus-level prior.
    """
    vote_sums = array(*(F.sum(col("votes")[i]) for i in range(num_languages)))
    hosts = votes.groupBy("host").agg(vote_sums.alias("votes"))
    hosts = materialize(
        hosts.withColumn("domain", extract_registered_domain(col("host"))), "hosts"
    )
    counts = [(count or 0) + 1 for count in hosts.agg(vote_sums).first()[0]]
    corpus_prior = lit([count / sum(counts) for count in counts])

    domains = hosts.groupBy("domain").agg(vote_sums.alias("domain_votes"))
    other_host_votes = _subtract_clamped(col("domain_votes"), col("votes"))
    has_host = (col("host") != "").cast("int")
    host_stats = join_summary(hosts, domains, "domain").select(
        "host",
        transform("votes", lambda vote: vote * has_host).alias("votes"),
        _dirichlet_smooth(other_host_votes, corpus_prior, smoothing).alias("wider"),
    )
    return materialize(host_stats, "tallies")


def _has_language_signal(log_likelihoods: Column) -> Column:
    return array_max(log_likelihoods) > 0


def _soft_votes(log_likelihoods: Column) -> Column:
    """Return language probabilities from the text alone, or zeros if it has no language signal."""
    zeros = array_repeat(lit(0.0), size(log_likelihoods))
    return when(
        _has_language_signal(log_likelihoods), _softmax(log_likelihoods)
    ).otherwise(zeros)


def _dirichlet_smooth(votes: Column, prior_mean: Column, smoothing: float) -> Column:
    """Return the mean of a Dirichlet posterior whose prior is centred on ``prior_mean``."""
    return _normalize(
        zip_with(votes, prior_mean, lambda count, prob: count + smoothing * prob)
    )


def _plus(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def _subtract_clamped(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: greatest(a - b, lit(0.0)))


def _softmax(logits: Column) -> Column:
    return _normalize(transform(logits, lambda value: exp(value - array_max(logits))))


def _normalize(weights: Column) -> Column:
    def divide_by_total(total_weight: Column) -> Column:
        return transform(weights, lambda weight: weight / total_weight)

    return aggregate(weights, lit(0.0), lambda acc, x: acc + x, divide_by_total)
