"""Tests for training: gradients, held-out performance, run directories and resuming runs."""

import math
import re
from pathlib import Path

import numpy as np
import pytest

from stallsight.operators.classifiers import fit_head
from stallsight.plans.datasets_sql import STRATIFIED_SPLIT_SQL, UNIFORM_SPLIT_SQL
from stallsight.plans.site_sql import CATEGORY_LABELS_SQL, VECTOR_INDEX_SQL
from stallsight.workspace import create_local_df
from tests.support import to_matrix, records, run_sql, tuples


def load_split_embeddings(
    data_dir: str, split_sql: str, split: str
) -> tuple[np.ndarray, np.ndarray]:
    rows = run_sql(
        data_dir,
        f"FROM ({split_sql}) JOIN ({VECTOR_INDEX_SQL}) USING (image_id) WHERE split = '{split}'",
    )
    return np.maximum(to_matrix(rows, "embedding"), 0), np.array(
        [row["label"] for row in rows]
    )


def mean_cross_entropy(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(
        np.mean(
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(len(labels)), labels]
        )
    )


def get_single_run_dir(output_dir: str) -> Path:
    (run_dir,) = (Path(output_dir) / "model_evaluation").iterdir()
    assert re.match(r"model_\d{8}-\d{6}", run_dir.name)
    return run_dir


def make_toy_samples(spark, holdout_label_shift: int = 0, outlier: float = 0.0):
    splits = ["train", "train", "train", "val", "test"]
    rows = [
        (
            splits[i % 5],
            (i + holdout_label_shift * (i % 5 > 2)) % 2,
            [i % 2, 1 - i % 2, i % 47 / 47 or outlier],
        )
        for i in range(200)
    ]
    return create_local_df(
        spark, rows, "split string, label int, embedding array<float>"
    )


def test_fit_head_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not converged"):
        fit_head(make_toy_samples(spark), max_iterations=1)
