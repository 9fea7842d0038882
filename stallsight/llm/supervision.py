"""Shared classifier utilities: bounded sampling of labelled documents and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    split,
    transform,
    xxhash64,
)

from stallsight.llm.corpus import WHITESPACE_PATTERN
from stallsight.llm.expressions import draw
from stallsight.operators.ranking import top_k
from stallsight.workspace import materialize

# Calibration uses out-of-fold predictions, so each sampled text is scored as if it were unseen.
NUM_FOLDS = 4

_SKETCH_WORDS = 4
_L2_PENALTY = 0.1
_MAX_NEWTON_STEPS = 100


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Randomly sample up to ``max_rows`` labelled documents: ``doc_id``, ``text``, ``label`` (0 or 1) and ``fold``.

    Labels other than 0 and 1 are ignored, and 1 takes precedence if a document has both. Near-duplicate
    texts are deduplicated within each label, since they would otherwise count as independent observations.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = materialize(
        valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    )
    random_key = draw(seed, "doc_id")
    # Downsample first so the task that takes the final sample only receives about 2 * max_rows rows.
    candidates = valid_labels.filter(
        random_key < 2 * max_rows / max(valid_labels.count(), 1)
    )
    sampled_labels = broadcast(candidates.orderBy(random_key, "doc_id").limit(max_rows))

    texts = documents.select(
        "doc_id", coalesce(make_valid_utf8("text"), lit("")).alias("text")
    )
    word_hashes = array_distinct(
        transform(split("text", WHITESPACE_PATTERN), lambda word: xxhash64(word))
    )
    sketch = xxhash64(F.slice(sort_array(word_hashes), 1, _SKETCH_WORDS))
    deduplicated = top_k(
        texts.join(sampled_labels, "doc_id").withColumn("sketch", sketch),
        ["sketch", "label"],
        texts.columns,
        1,
    )
    fold = pmod("sketch", lit(NUM_FOLDS)).cast("int")
    return materialize(
        deduplicated.select("doc_id", "text", "label", fold.alias("fold"))
    )


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration over a few features (Platt scaling). Inputs are clipped to the training range, ``limits``."""

    weights: np.ndarray
    bias: float
    limits: tuple = (-np.inf, np.inf)

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, default: float
    ) -> Calibration:
        """Fit by Newton's method. If either class is missing, predict the label mean smoothed towards ``default``."""
        if len(np.unique(labels)) < 2:
            base_rate = (labels.sum() + default) / (len(labels) + 1)
            return cls(
                np.zeros(features.shape[1]), float(np.log(base_rate / (1 - base_rate)))
            )
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 1e-6)
        design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        weights = np.zeros(design.shape[1])
        for _ in range(_MAX_NEWTON_STEPS):
            probs = _sigmoid(design @ weights)
            hessian = (
                design.T * (probs * (1 - probs))
            ) @ design + _L2_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design.T @ (probs - labels) + _L2_PENALTY * weights
            )
            weights -= step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                break
        coefficients = weights[:-1] / std
        return cls(
            coefficients,
            float(weights[-1] - coefficients @ mean),
            (features.min(axis=0), features.max(axis=0)),
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(features.clip(*self.limits) @ self.weights + self.bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
