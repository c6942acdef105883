"""Identify the language of web pages by applying Bayes' rule to four signals.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from a byte trigram model. The other terms are estimated from the crawl itself, using
each page's text probabilities as soft votes. The reliability of a declared language is estimated from the votes
of the pages that declare it. The host prior uses the votes of the host's other pages with hierarchical smoothing:
host towards domain, domain towards TLD, and TLD towards the whole crawl and the main language of the TLD's
country. Long text therefore dominates the posterior, while short or missing text defers to the other signals.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from nestegg.llm.columns import let, text_bytes, text_or_empty
from nestegg.llm.ngrams import HASH_MULTIPLIER, ngram_hashes
from nestegg.llm.tasks import map_rows, with_row_results
from nestegg.llm.url_filter import url_host
from nestegg.operators.frames import alias_columns, all_not_null
from nestegg.operators.joins import lookup_join
from nestegg.session import materialize, configure_session

BUCKET_BITS = 16
# Together with BUCKET_BITS, this caps the model size at 64 MB.
MAX_LANGUAGES = 256
UNDETERMINED = "und"
# Smoothing weight of the trigram distribution pooled over all languages, so no trigram has zero probability.
POOLED_SHARE = 0.05
# Pseudocount: the weight, in votes, of a parent group's prior when smoothing a child group.
PRIOR_VOTES = 5.0
# Prior assumptions, updated by the observed votes: the accuracy of a declared language, and the fraction of
# pages under a country-code TLD that use that country's language.
DECLARED_LANGUAGE_WEIGHT = 0.8
TLD_WEIGHT = 0.7
# Main language for each country-code TLD.
TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "ng": "en",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "uk": "en",
    "us": "en",
}

# Unclosed elements and comments match to the end of the input, which keeps matching linear in time.
HTML_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class TextModel:
    """A hashed byte trigram model, with log probabilities stored as ``log_chances[bucket, language]``."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray | None:
        """Return the log-likelihood for each language, or None if the text has no letters.

        Scores are divided by three because each byte appears in three trigrams but should count only once.
        """
        buckets, counts = np.unique(_trigram_buckets(text), return_counts=True)
        return counts @ self.log_chances[buckets] / 3 if len(buckets) else None


def train_text_model(labelled_docs: DataFrame) -> TextModel:
    """Train a model from trigram counts of ``text`` per ``lang``, skipping nulls and counting duplicate rows.

    With no training rows, the model's only language is ``UNDETERMINED``.
    """
    examples = labelled_docs.filter(all_not_null("lang", "text")).select(
        "lang", text_bytes()
    )
    languages = sorted(
        lang for (lang,) in examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model can hold {MAX_LANGUAGES} languages")

    def count_trigrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
        for lang, text in rows:
            np.add.at(counts[languages.index(lang)], _trigram_buckets(text), 1)
        return (
            (bucket, lang_index, lang_counts[bucket])
            for lang_index, lang_counts in counts.items()
            for bucket in lang_counts.nonzero()[0].tolist()
        )

    partial_counts = map_rows(
        examples, count_trigrams, "bucket int, language int, count bigint"
    )
    buckets, lang_indices, totals = (
        partial_counts.groupBy("bucket", "language").sum("count").toArrow().columns
    )
    counts = np.zeros((2**BUCKET_BITS, len(languages)))
    counts[buckets.to_numpy(), lang_indices.to_numpy()] = totals.to_numpy()
    lang_probs = counts / np.maximum(counts.sum(axis=0), 1)
    pooled_probs = (lang_probs.mean(axis=1, keepdims=True) + 1 / len(counts)) / 2
    return TextModel(
        tuple(languages),
        np.log((1 - POOLED_SHARE) * lang_probs + POOLED_SHARE * pooled_probs).astype(
            np.float32
        ),
    )


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Predict the language of each (page_id, url, html) row.

    Returns ``page_id``, ``host``, ``declared_lang``, ``text_lang``, ``lang`` and ``confidence``. ``text_lang`` is
    the text-only prediction and ``confidence`` is the posterior probability of ``lang``.

    Missing signals are skipped: a page with null or empty HTML has a null ``text_lang`` and casts no vote, and a
    page without a host uses the crawl-wide prior. Declared languages unknown to the model are ignored. Ties are
    broken alphabetically. Text is never truncated, duplicate rows each vote and get a result, and other columns
    are ignored.
    """
    languages = model.languages
    signals = materialize(_extract_language_signals(pages, model), "evidence")
    vote_sum = _sum_votes(len(languages))
    crawl_votes = np.array(signals.agg(vote_sum).first()[0]) + 1
    crawl_prior = lit((crawl_votes / crawl_votes.sum()).tolist())

    host_priors = materialize(
        _compute_host_priors(signals, languages, crawl_prior), "hosts"
    )
    declaration_likelihoods = materialize(
        _estimate_declaration_likelihoods(signals, languages), "declarations"
    )
    joined = lookup_join(
        lookup_join(signals, host_priors, "host"),
        declaration_likelihoods,
        "declared_lang",
    )
    prior = coalesce(
        _leave_one_out_prior(col("host_votes"), col("votes"), col("domain_prior")),
        crawl_prior,
    )
    uniform = lit([1.0] * len(languages))
    likelihoods = (
        coalesce("text_chances", uniform),
        coalesce("declared_chances", uniform),
    )
    posterior = _normalise_weights(
        _elementwise_product(prior, _elementwise_product(*likelihoods))
    )
    return joined.withColumn("posterior", posterior).select(
        "page_id",
        "host",
        "declared_lang",
        _most_likely_language(col("text_chances"), languages).alias("text_lang"),
        _most_likely_language(col("posterior"), languages).alias("lang"),
        array_max("posterior").alias("confidence"),
    )


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    broadcast_model = configure_session(pages.sparkSession).sparkContext.broadcast(
        model
    )

    def predict_probabilities(text: bytes) -> tuple:
        scores = broadcast_model.value.log_likelihoods(text)
        return (
            None if scores is None else np.exp(scores - np.logaddexp.reduce(scores)),
        )

    html = text_or_empty("html")
    declared_lang = lower(
        coalesce(
            *(
                nullif(regexp_extract(html, pattern, 1), lit(""))
                for pattern in LANGUAGE_DECLARATION_PATTERNS
            )
        )
    )
    host = nullif(
        regexp_replace(url_host(text_or_empty("url")), r"^.*@|\.?(?::\d*)?$", ""),
        lit(""),
    )
    plain_text = regexp_replace(html, HTML_BOILERPLATE_PATTERN, " ")
    extracted = pages.select(
        "page_id",
        *alias_columns(host=host, declared_lang=declared_lang, text=plain_text),
    )
    scored = with_row_results(
        extracted, predict_probabilities, text_bytes(), "text_chances array<double>"
    ).drop("text")
    return scored.withColumn(
        "votes", coalesce("text_chances", lit([0.0] * len(model.languages)))
    )


def _compute_host_priors(
    signals: DataFrame, languages: Sequence[str], crawl_prior: Column
) -> DataFrame:
    """Return each host's vote totals and its leave-one-out prior from the rest of its domain and TLD."""
    vote_sum = _sum_votes(len(languages))
    domain_columns = {
        "domain": substring_index("host", ".", -2),
        "suffix": substring_index("host", ".", -1),
    }
    hosts = materialize(
        signals.filter(all_not_null("host"))
        .groupBy("host")
        .agg(vote_sum)
        .withColumns(domain_columns),
        "hosts",
    )
    domains = hosts.groupBy("suffix", "domain").agg(vote_sum.alias("domain_votes"))
    suffixes = materialize(
        hosts.groupBy("suffix").agg(vote_sum.alias("suffix_votes")), "suffixes"
    )

    tld_lang = map_from_arrays(
        lit(list(TLD_LANGUAGES)), lit(list(TLD_LANGUAGES.values()))
    )[col("suffix")]
    tld_weights = transform(
        lit(list(languages)),
        lambda lang: when(lang == tld_lang, TLD_WEIGHT).otherwise(0.0),
    )
    base_prior = _normalise_weights(
        zip_with(
            crawl_prior,
            tld_weights,
            lambda prob, weight: (1 - TLD_WEIGHT) * prob + weight,
        )
    )
    suffix_prior = _leave_one_out_prior(
        col("suffix_votes"), col("domain_votes"), base_prior
    )
    domains = lookup_join(domains, suffixes, "suffix").select(
        "domain", "domain_votes", suffix_prior.alias("suffix_prior")
    )
    domain_prior = _leave_one_out_prior(
        col("domain_votes"), col("votes"), col("suffix_prior")
    )
    joined = lookup_join(hosts, materialize(domains, "domains"), "domain")
    return joined.select(
        "host", *alias_columns(host_votes=col("votes"), domain_prior=domain_prior)
    )


def _estimate_declaration_likelihoods(
    signals: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Estimate P(declared language | true language) among pages that declare a known language."""
    vote_sum = _sum_votes(len(languages))
    votes_by_declaration = (
        signals.filter(col("declared_lang").isin(*languages))
        .groupBy("declared_lang")
        .agg(vote_sum)
    )
    lang_totals = votes_by_declaration.agg(vote_sum).first()[0]
    mismatch_prob = (1 - DECLARED_LANGUAGE_WEIGHT) / max(len(languages) - 1, 1)

    def estimate_likelihood(lang_index: int) -> Column:
        prior = when(
            col("declared_lang") == languages[lang_index], DECLARED_LANGUAGE_WEIGHT
        ).otherwise(mismatch_prob)
        return (col("votes")[lang_index] + PRIOR_VOTES * prior) / (
            lang_totals[lang_index] + PRIOR_VOTES
        )

    return votes_by_declaration.select(
        "declared_lang",
        array(*map(estimate_likelihood, range(len(languages)))).alias(
            "declared_chances"
        ),
    )


def _sum_votes(n_languages: int) -> Column:
    sums = (
        coalesce(F.sum(col("votes")[lang_index]), lit(0.0))
        for lang_index in range(n_languages)
    )
    return array(*sums).alias("votes")


def _leave_one_out_prior(
    group_votes: Column, member_votes: Column, parent_prior: Column
) -> Column:
    """Compute a group member's smoothed prior, excluding its own votes to avoid double counting."""
    other_votes = zip_with(
        group_votes,
        member_votes,
        lambda group, member: greatest(group - member, lit(0.0)),
    )
    return _normalise_weights(
        zip_with(
            other_votes, parent_prior, lambda votes, prior: votes + PRIOR_VOTES * prior
        )
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _most_likely_language(probs: Column, languages: Sequence[str]) -> Column:
    return get(
        lit(list(languages)), array_position(probs, array_max(probs)).cast("int") - 1
    )


def _trigram_buckets(text: bytes) -> np.ndarray:
    normalised = b" " + b" ".join(text.translate(_NORMALISATION_TABLE).split()) + b" "
    trigrams = ngram_hashes(np.frombuffer(normalised, np.uint8).astype(np.uint64), 3)
    trigrams *= HASH_MULTIPLIER
    trigrams >>= 64 - BUCKET_BITS
    return trigrams.view(np.int64)
