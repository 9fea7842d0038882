"""Detect toxic passages as maximal-scoring segments over token log-odds.

1. Terms (tokens and their stems) are counted per class in Spark. Each term's log-odds are estimated under a
   mixture of Dirichlet priors, then shifted down by a constant so that clean text has a negative mean.
2. The Ruzzo-Tompa algorithm (1999) finds all maximal-scoring segments of a text in linear time.
3. In clean text, segment scores follow an extreme value distribution (Karlin and Altschul, 1990). It is fitted
   to clean texts and used to select significant segments and aggregate them into document-level features.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from stallsight.functions.arrays import index_of
from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.llm.corpus import with_struct_fields
from stallsight.llm.supervision import NUM_FOLDS, Calibration, sample_labelled_documents
from stallsight.llm.words import (
    TokenizedTexts,
    blocks,
    lengths_to_offsets,
    compute_text_metrics,
    find_run_starts,
    sum_runs,
)
from stallsight.workspace import materialize

# Prefixes of these lengths serve as stems, covering word forms missing from the training data.
STEM_LENGTHS = (3, 4, 6)
# Subtracted from all log-odds. It outweighs mild language or topic bias, and a dozen neutral tokens end a passage.
SCORE_SHIFT = 0.5
# Mixture weight and pseudo-count of each prior; both are centred on the overall class ratio of tokens.
# The strong prior keeps nearly every token close to that ratio, and the weak one lets a few deviate freely.
PRIORS = ((0.9999, 2000.0), (0.0001, 1.0))

# Added to each text's word count to smooth the score density, so that one term cannot dominate a short text.
_PADDING_WORDS = 50
_COUNT_COLUMNS = [
    f"{class_name}_{fold}"
    for class_name in ("clean", "toxic")
    for fold in range(NUM_FOLDS)
]
_RESULT_SCHEMA = "score double, passages array<struct<start: bigint, stop: bigint, score: double, p_value: double>>"


@dataclass(frozen=True)
class Segments:
    """Segments of a batch of texts, as word indices. Text ``i``'s segments are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    scores: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Terms (``cues``) and their log-odds. Stems are suffixed with a space and their prefix length."""

    cues: pa.Array
    log_odds: np.ndarray

    @classmethod
    def from_counts(
        cls,
        terms: pa.Array,
        clean_counts: np.ndarray,
        toxic_counts: np.ndarray,
        toxic_fraction: float,
    ) -> Lexicon:
        """Estimate each term's log-odds by averaging over the priors, weighted by their posterior probabilities."""
        log_odds, log_joint = [], []
        for weight, concentration in PRIORS:
            alpha_toxic = concentration * toxic_fraction
            alpha_clean = concentration * (1 - toxic_fraction)
            log_odds.append(
                np.log1p(toxic_counts / alpha_toxic)
                - np.log1p(clean_counts / alpha_clean)
            )
            log_numerator = _log_rising_factorial(
                alpha_toxic, toxic_counts
            ) + _log_rising_factorial(alpha_clean, clean_counts)
            log_joint.append(
                np.log(weight)
                + log_numerator
                - _log_rising_factorial(concentration, toxic_counts + clean_counts)
            )
        posteriors = np.exp(log_joint - np.logaddexp.reduce(log_joint))
        return cls(terms, (posteriors * log_odds).sum(axis=0).astype(np.float32))

    def segments(self, words: TokenizedTexts) -> Segments:
        """Find each text's maximal segments. A token takes the largest-magnitude log-odds of its terms, or 0 if none match."""
        term_indices = index_of(
            pa.concat_arrays(_extract_terms(words.vocabulary)), self.cues
        )
        term_log_odds = np.append(self.log_odds, 0.0)[term_indices].reshape(
            1 + len(STEM_LENGTHS), len(words.vocabulary)
        )
        vocab_scores = (
            np.abs(term_log_odds).argmax(axis=0).choose(term_log_odds) - SCORE_SHIFT
        )
        scores = vocab_scores[words.codes]
        all_segments = []
        counts = np.zeros(len(words.counts), np.int64)
        for row in np.flatnonzero(sum_runs(scores > 0, words.offsets)):
            row_segments = find_maximal_segments(
                scores[words.offsets[row] : words.offsets[row + 1]]
            )
            counts[row] = len(row_segments)
            all_segments += row_segments
        starts, stops, segment_scores = (
            np.array(all_segments, np.float64).reshape(-1, 3).T
        )
        return Segments(
            starts.astype(np.int64),
            stops.astype(np.int64),
            segment_scores,
            lengths_to_offsets(counts),
        )


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model: a clean text of ``n`` words averages ``rate * n * exp(-decay * s)`` segments scoring at least ``s``."""

    rate: float
    decay: float
    significance: float

    @classmethod
    def fit(
        cls, clean_scores: np.ndarray, num_clean_words: int, significance: float
    ) -> ExtremeValueDistribution:
        """Fit by maximum likelihood, adding one pseudo-segment of score 1 because exact log-odds have decay 1."""
        num_segments = len(clean_scores) + 1
        return cls(
            num_segments / (num_clean_words + 1),
            num_segments / (clean_scores.sum() + 1),
            significance,
        )

    def judge(
        self, scores: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a p-value for each segment and a feature vector for each text.

        The features are the summed normalised score of the significant segments, the score per 100 words,
        whether the text has a segment and, if so, its length. They distinguish an isolated toxic term in a
        long text from toxicity throughout it.
        """
        normalised_scores = self.decay * scores - np.log(
            self.rate * np.repeat(lengths, np.diff(offsets))
        )
        p_values = -np.expm1(-np.exp(-normalised_scores))
        total = sum_runs(
            np.where(p_values <= self.significance, normalised_scores.clip(0), 0.0),
            offsets,
        )
        density = 100 * sum_runs(scores, offsets) / (lengths + _PADDING_WORDS)
        has_segment = np.diff(offsets) > 0
        return p_values, np.log1p(
            np.column_stack([total, density, has_segment, has_segment * lengths])
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: ExtremeValueDistribution
    calibration: Calibration


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 30_000,
    significance: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a toxicity model on the full text of up to ``max_rows`` sampled labelled documents.

    A passage is significant if the probability that a clean text of the same length contains one scoring
    as high is at most ``significance``. If there are no valid labels, every text gets the same low score.
    """
    sample = sample_labelled_documents(documents, labels, label_col, max_rows, seed)
    *fold_lexicons, lexicon = _fit_lexicons(sample)

    def score_out_of_fold(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for fold, fold_lexicon in enumerate(fold_lexicons):
                held_out = block.filter(pc.equal(block["fold"], fold))
                words = TokenizedTexts.of(held_out["text"])
                segments = fold_lexicon.segments(words)
                scores = pa.ListArray.from_arrays(segments.offsets, segments.scores)
                yield pa.record_batch(
                    [held_out["doc_id"], held_out["label"], words.counts, scores],
                    column_names,
                )

    column_names = ["doc_id", "label", "n_words", "scores"]
    scored = sample.mapInArrow(
        score_out_of_fold,
        "doc_id bigint, label int, n_words bigint, scores array<double>",
    )
    scored = scored.toArrow().sort_by("doc_id")
    y_true = scored["label"].to_numpy()
    lengths = scored["n_words"].to_numpy()
    counts = pc.list_value_length(scored["scores"]).to_numpy()
    scores = pc.list_flatten(scored["scores"]).to_numpy()
    distribution = ExtremeValueDistribution.fit(
        scores[np.repeat(y_true, counts) == 0], lengths[y_true == 0].sum(), significance
    )
    _, features = distribution.judge(scores, lengths_to_offsets(counts), lengths)
    return ToxicityModel(
        lexicon, distribution, Calibration.fit(features, y_true, default=0.1)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its significant ``passages``.

    Each passage has ``start`` and ``stop`` (word indices, ``stop`` exclusive), a ``score`` (its summed
    log-odds) and a ``p_value``. Every row, including duplicates, is scored independently on its full text.
    Null and empty texts get the same score as any text with no segments. Empty input returns no rows.
    Existing columns with the same names as the output columns are overwritten.
    """

    def score_texts(texts: pa.Array) -> list:
        words = TokenizedTexts.of(texts)
        segments = model.lexicon.segments(words)
        p_values, features = model.law.judge(
            segments.scores, segments.offsets, words.counts
        )
        is_significant = p_values <= model.law.significance
        fields = [
            values[is_significant]
            for values in (segments.starts, segments.stops, segments.scores, p_values)
        ]
        passages = pa.StructArray.from_arrays(
            fields, ["start", "stop", "score", "p_value"]
        )
        return [
            model.calibration(features),
            pa.ListArray.from_arrays(
                lengths_to_offsets(is_significant)[segments.offsets], passages
            ),
        ]

    return with_struct_fields(
        documents,
        compute_text_metrics(score_texts, _RESULT_SCHEMA, make_valid_utf8("text")),
    )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, stop, score)`` for all maximal-scoring segments in linear time (Ruzzo-Tompa).

    Each candidate stores its bounds in the prefix sums and a link to the nearest earlier candidate that starts
    at a lower sum. If a new candidate also ends at a higher sum, it is merged with that one and all in between.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates: list[tuple[int, int, int]] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start, stop, prev_index = position, position + 1, len(candidates) - 1
        while prev_index >= 0:
            prev_start, prev_stop, prev_link = candidates[prev_index]
            if prefix_sums[prev_start] < prefix_sums[start]:
                if prefix_sums[prev_stop] >= prefix_sums[stop]:
                    break
                start = prev_start
                del candidates[prev_index:]
            prev_index = prev_link
        candidates.append((start, stop, prev_index))
    return [
        (start, stop, prefix_sums[stop] - prefix_sums[start])
        for start, stop, _ in candidates
    ]


def _log_rising_factorial(start: float, counts: np.ndarray) -> np.ndarray:
    """Return ``log(start * (start + 1) * ... * (start + n - 1))`` for each ``n`` in ``counts``."""
    return np.append(0, np.log(start + np.arange(counts.max(initial=0))).cumsum())[
        counts
    ]


def _extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words lowercased and stripped of surrounding punctuation, plus an array of stems per stem length."""
    tokens = pc.utf8_lower(
        pc.ascii_trim(vocabulary.cast(pa.string()), string.punctuation)
    )
    stems = {
        str(length): pc.utf8_slice_codeunits(tokens, 0, length)
        for length in STEM_LENGTHS
    }
    return [
        tokens,
        *(
            pc.binary_join_element_wise(stem, length, " ")
            for length, stem in stems.items()
        ),
    ]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms by class and fold. A word counts once per text, so repetition in one text cannot inflate its score."""
    for block in blocks(batches):
        words = TokenizedTexts.of(block["text"])
        vocab_size = len(words.vocabulary)
        if not vocab_size:
            continue
        row_word_keys = np.sort(words.rows * vocab_size + words.codes)
        rows, codes = np.divmod(
            row_word_keys[find_run_starts(row_word_keys)], vocab_size
        )
        column_indices = (
            block["label"].to_numpy() * NUM_FOLDS + block["fold"].to_numpy()
        ).astype(np.int64)
        counts = np.bincount(
            column_indices[rows] * vocab_size + codes,
            minlength=len(_COUNT_COLUMNS) * vocab_size,
        ).reshape(-1, vocab_size)
        for terms in _extract_terms(words.vocabulary):
            groups = pa.table([terms, *counts], ["cue", *_COUNT_COLUMNS]).group_by(
                "cue", use_threads=False
            )
            term_counts = groups.aggregate([(name, "sum") for name in _COUNT_COLUMNS])
            yield from term_counts.rename_columns(["cue", *_COUNT_COLUMNS]).to_batches()


def _fit_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Fit one lexicon per fold with that fold held out, followed by one on the full sample.

    Terms that occur only once are uninformative under the priors and are treated as unseen.
    """
    partial_counts = sample.mapInArrow(
        _count_terms,
        ", ".join(["cue string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]),
    )
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS]
    counts = materialize(partial_counts.groupBy("cue").agg(*sum_exprs))
    totals = np.array(counts.agg(*sum_exprs).first()).reshape(2, NUM_FOLDS) + 1

    repeated_terms = counts.filter(sum(map(col, _COUNT_COLUMNS)) > 1).select(
        "cue", *(col(name).cast("int") for name in _COUNT_COLUMNS)
    )
    repeated_terms = repeated_terms.toArrow()
    terms = repeated_terms["cue"].cast(pa.string()).combine_chunks()
    fold_counts = np.array(
        [repeated_terms[name].to_numpy() for name in _COUNT_COLUMNS]
    ).reshape(2, NUM_FOLDS, len(terms))

    lexicons = []
    for held_out_fold in range(NUM_FOLDS + 1):
        train_mask = np.arange(NUM_FOLDS) != held_out_fold
        toxic_fraction = totals[1, train_mask].sum() / totals[:, train_mask].sum()
        lexicons.append(
            Lexicon.from_counts(
                terms, *fold_counts[:, train_mask].sum(axis=1), toxic_fraction
            )
        )
    return lexicons
