"""Compression-based quality classifier: a text compresses better with a dictionary trained on similar texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from stallsight.functions.arrays import from_matrix
from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.llm.corpus import with_struct_fields
from stallsight.llm.supervision import NUM_FOLDS, Calibration, sample_labelled_documents
from stallsight.llm.words import blocks, compute_text_metrics

_COMPRESSION_LEVEL = 3
# Segment size (k) and d-mer size (d) for the trainer, which selects segments by the d-mers they cover.
_SEGMENT_BYTES, _MATCH_BYTES = 64, 6
# Target chunk size. Texts are chunked because a dictionary only helps until the compressor builds up its own history.
_CHUNK_BYTES = 2048
# Smoothing term added to the text length so that a one-byte difference cannot decide the class of a short text.
_PADDING_BYTES = 200
# Minimum evidence to classify a text as good, as a fraction of the median evidence of good texts.
_MIN_EVIDENCE = 0.05


@dataclass(frozen=True)
class CompressionDictionaries:
    """A pair of zstandard dictionaries, one trained on bad text and one on good text."""

    bad: bytes
    good: bytes

    @classmethod
    def train(cls, sample: pa.Table, dictionary_bytes: int) -> CompressionDictionaries:
        """Train one dictionary per ``label`` on all chunks of the ``text`` column."""
        texts_by_label = (
            _texts_to_bytes(sample.filter(pc.field("label") == label)["text"])
            for label in (0, 1)
        )
        return cls(
            *(
                _train_dictionary(
                    [chunk for text in texts for chunk in chunks(text)],
                    dictionary_bytes,
                )
                for texts in texts_by_label
            )
        )

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return two features per text: the size difference and the compression ratio with the good dictionary.

        The size difference is the number of bytes the good dictionary saves over the bad one, per input byte.
        """
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (self.bad, self.good)
        )
        features = np.empty((len(texts), 2))
        for row, content in zip(features, _texts_to_bytes(texts)):
            bytes_saved = sum(
                len(compress_bad(chunk)) - len(compress_good(chunk))
                for chunk in chunks(content)
            )
            row[:] = bytes_saved / (len(content) + _PADDING_BYTES), len(
                compress_good(content)
            ) / max(len(content), 1)
        return features


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. ``usual_ratio`` is the median compression ratio of good texts."""

    dictionaries: CompressionDictionaries
    usual_ratio: float
    calibration: Calibration


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 8_000,
    dictionary_bytes: int = 4_096,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit the classifier on the full texts of at most ``max_rows`` sampled labelled documents. Label 1 means good.

    Small dictionaries work best: they capture class-specific patterns and have no room for shared boilerplate.
    If there are no usable labels, the model gives every text the same high score.
    """
    sample_df = sample_labelled_documents(documents, labels, label_col, max_rows, seed)
    sample_table = sample_df.toArrow().sort_by("doc_id")
    *fold_dictionaries, dictionaries = (
        CompressionDictionaries.train(
            sample_table.filter(pc.field("fold") != fold), dictionary_bytes
        )
        for fold in range(NUM_FOLDS + 1)
    )

    def compute_out_of_fold_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for fold, fold_model in enumerate(fold_dictionaries):
                held_out = block.filter(pc.equal(block["fold"], fold))
                features = from_matrix(fold_model.measure(held_out["text"]))
                yield held_out.select(["doc_id", "label"]).append_column(
                    "values", features
                )

    out_of_fold = sample_df.mapInArrow(
        compute_out_of_fold_features, "doc_id bigint, label int, values array<double>"
    )
    out_of_fold = out_of_fold.toArrow().sort_by("doc_id")
    features = pc.list_flatten(out_of_fold["values"]).to_numpy().reshape(-1, 2)
    y_true = out_of_fold["label"].to_numpy()
    median_ratio = float(np.median(features[y_true == 1, 1])) if y_true.any() else 1.0
    return QualityModel(
        dictionaries,
        median_ratio,
        _fit_calibration(_compute_evidence(features, median_ratio), y_true),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is good, and the underlying ``size_difference``.

    Each row, including duplicates, is scored independently on its full text. A text that compresses equally well
    with both dictionaries, such as a null, empty or random one, scores below 0.5 provided the model has learned
    a signal. Empty input returns no rows. Existing columns with the output names are overwritten.
    """

    def score_batch(texts: pa.Array) -> list:
        features = model.dictionaries.measure(texts)
        return [
            model.calibration(_compute_evidence(features, model.usual_ratio)),
            features[:, 0],
        ]

    return with_struct_fields(
        documents,
        compute_text_metrics(score_batch, "score double, size_difference double"),
    )


def chunks(content: bytes) -> list[bytes]:
    """Split a text into near-equal chunks of about ``_CHUNK_BYTES`` bytes."""
    num_chunks = max(round(len(content) / _CHUNK_BYTES), 1)
    return [
        content[start:stop]
        for start, stop in pairwise(
            len(content) * i // num_chunks for i in range(num_chunks + 1)
        )
    ]


def _compute_evidence(features: np.ndarray, median_ratio: float) -> np.ndarray:
    """Return the size difference, down-weighted for highly compressible texts, whose repeats would be counted again."""
    return features[:, :1] * np.minimum(features[:, 1:] / median_ratio, 1) ** 2


def _fit_calibration(evidence: np.ndarray, y_true: np.ndarray) -> Calibration:
    calibration = Calibration.fit(evidence, y_true, default=0.9)
    if calibration.weights[0] <= 0:
        return calibration
    min_evidence = _MIN_EVIDENCE * np.median(evidence[y_true == 1])
    return (
        replace(
            calibration,
            bias=min(calibration.bias, -calibration.weights[0] * min_evidence),
        )
        if min_evidence > 0
        else calibration
    )


def _texts_to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def _train_dictionary(samples: list[bytes], dictionary_bytes: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes,
            samples,
            k=_SEGMENT_BYTES,
            d=_MATCH_BYTES,
            level=_COMPRESSION_LEVEL,
        )
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw-content dictionary.
        return b"\n".join(samples)[:dictionary_bytes]
    return dictionary.as_bytes()
