"""Rule-based quality filtering that also rejects every document from hosts with a high failure rate.

Each host's failure rate is shrunk towards a beta prior fitted across all hosts, so a host is not
rejected for 2 failing pages out of 2, but is for 2,000 out of 3,000.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
    var_pop,
)

from stallsight.llm.corpus import deduplicate_by_id, with_struct_fields
from stallsight.llm.words import (
    TokenizedTexts,
    compute_text_metrics,
    find_run_starts,
    sum_runs,
)
from stallsight.operators.joins import lookup_join
from stallsight.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"

_TEXT_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
# Lower and upper bounds on the prior strength, as an equivalent number of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 5.0, 1_000.0


@dataclass(frozen=True)
class FilterThresholds:
    """Per-document quality thresholds, and the failure rate above which a host is rejected."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    mean_word_length: tuple[float, float] = (3.0, 12.0)
    max_dup_lines: int = 10
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Flag documents that are too short or too repetitive. These are dropped regardless of host."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        """Flag documents that fail a base rule or a soft rule. Soft rules only affect the host's failure rate."""
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | ~col("word_chars").between(min_length * n_words, max_length * n_words)
            | (col("n_dup_lines") > self.max_dup_lines)
        )


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.`` or ``m.``, or null if it cannot be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def evaluate_documents(
    documents: DataFrame,
    host: Column | str = "source",
    thresholds: FilterThresholds = FilterThresholds(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``host``, text metrics, ``base_failed``, ``host_failure_rate`` and ``kept``.

    A document is kept if it passes the base rules and its host is not rejected. ``host`` is a column or an
    expression such as ``extract_domain("url")``. With a null host, the rate is null and only the base rules apply.
    Null and empty texts get 0 for every metric and fail. Empty input returns no rows.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    No other input columns are returned, so texts are read once and never shuffled.
    """
    host = col(host) if isinstance(host, str) else host
    texts = deduplicate_by_id(documents).select(
        "doc_id", host.cast("string").alias("host"), "text"
    )
    metrics_df = materialize(with_text_metrics(texts).drop("text"))
    host_results_df = evaluate_hosts(metrics_df, thresholds).select(
        "host", "host_failure_rate", "rejected"
    )
    return lookup_join(metrics_df, host_results_df, ["host"], "left").select(
        *metrics_df.columns,
        thresholds.base_failed().alias("base_failed"),
        "host_failure_rate",
        (~thresholds.base_failed() & ~coalesce("rejected", lit(False))).alias("kept"),
    )


def evaluate_hosts(
    metrics_df: DataFrame, thresholds: FilterThresholds = FilterThresholds()
) -> DataFrame:
    """Return ``documents`` and ``failures`` counts, the smoothed ``host_failure_rate`` and ``rejected`` per ``host``."""
    by_host = metrics_df.filter(col("host").isNotNull()).groupBy("host")
    host_counts_df = materialize(
        by_host.agg(
            count("*").alias("documents"),
            count_if(thresholds.any_failed()).alias("failures"),
        )
    )
    prior_mean, prior_strength = fit_beta_prior(host_counts_df)
    rate = (col("failures") + prior_mean * prior_strength) / (
        col("documents") + prior_strength
    )
    return host_counts_df.withColumns(
        {"host_failure_rate": rate, "rejected": rate > thresholds.max_host_failure_rate}
    )


def fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of the prior on host failure rates by the method of moments.

    Hosts are weighted equally regardless of size. Variance beyond binomial noise is attributed to host differences.
    """
    rate = col("failures") / col("documents")
    mean, variance, noise = host_counts_df.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    if not variance or noise == 1:
        return mean or 0.0, _STRONGEST_PRIOR
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return mean, max(
        1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR
    )


def with_text_metrics(documents: DataFrame) -> DataFrame:
    """Add the text metric columns used by the quality rules.

    These are ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``; ``n_dup_lines``,
    the number of non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the number of words
    covered by a trigram that occurs more than once in the text.
    """
    return with_struct_fields(
        documents, compute_text_metrics(_compute_text_metrics, _TEXT_METRICS_SCHEMA)
    )


def _compute_text_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()

    lines = TokenizedTexts.from_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    is_duplicate = np.ones(len(lines.codes), dtype=bool)
    is_duplicate[
        find_run_starts(np.sort(lines.rows * len(lines.vocabulary) + lines.codes))
    ] = False
    return [
        words.counts,
        sum_runs(word_lengths[words.codes], words.offsets),
        sum_runs(symbol_counts[words.codes], words.offsets),
        sum_runs(is_duplicate, lines.offsets),
        sum_runs(_repeated_trigram_mask(words), words.offsets),
    ]


def _repeated_trigram_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag words in repeated trigrams, extending prefixes one word at a time and pruning those unique in their text."""
    prefix_ids, starts = words.windows(3)
    for offset in range(3):
        prefix_ids = (
            pa.array(prefix_ids * len(words.vocabulary) + words.codes[starts + offset])
            .dictionary_encode()
            .indices
        )
        prefix_ids = prefix_ids.to_numpy().astype(np.int64)
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        prefix_ids = prefix_ids[is_repeated]
        starts = starts[is_repeated]
    mask = np.zeros(len(words.codes), dtype=bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
