"""Vector compression using product quantisation (Jégou, Douze and Schmid, 2011).

Vectors are first reduced with PCA. The retained components are assigned to subspaces so that variance is roughly
balanced across them. A code has one byte per subspace: the index of the nearest of its 256 centroids.
"""

from __future__ import annotations

import io
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from stallsight.functions.arrays import ArrowColumn, from_matrix, to_matrix
from stallsight.functions.clusters import fit_kmeans
from stallsight.functions.code_scan import to_code_matrix, decode_codes
from stallsight.functions.networks import LinearLayer
from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.functions.vectors import EMBEDDING_LENGTH
from stallsight.operators.cells import sample_distinct_vectors
from stallsight.sources import files
from stallsight.sources.sinks import current_version_path, new_version

NUM_CENTROIDS = 256
# Minimum ratio of a float vector's size to the size of its code.
MIN_COMPRESSION_RATIO = 16
SAMPLE_ROWS = 8192
RETAINED_VARIANCE = 0.95

_QUANTIZER_FILE = "quantizer.npz"
_MIN_DIMS_PER_SUBSPACE = 2


@dataclass(frozen=True)
class ProductQuantizer:
    """A fitted quantiser: the ``mean``, principal ``directions`` as rows, and ``centroids[subspace, code, dim]``."""

    mean: np.ndarray
    directions: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(
        cls,
        index: DataFrame,
        retained_variance: float = RETAINED_VARIANCE,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = DEFAULT_SEED,
    ) -> ProductQuantizer:
        """Fit on about ``sample_rows`` distinct embeddings. A higher ``retained_variance`` produces longer codes."""
        embeddings = (
            sample_distinct_vectors(index, sample_rows, seed)
            .toArrow()
            .sort_by("draw")["embedding"]
        )
        sample = (
            to_matrix(embeddings).astype(np.float64)
            if len(embeddings)
            else np.zeros((1, EMBEDDING_LENGTH))
        )
        mean, dim = sample.mean(axis=0), sample.shape[1]
        sample -= mean
        eigenvalues, eigenvectors = np.linalg.eigh(sample.T @ sample)
        num_components = min(
            np.count_nonzero(
                eigenvalues[::-1].cumsum() < retained_variance * eigenvalues.sum()
            )
            + 1,
            dim,
        )
        num_subspaces = min(
            math.ceil(num_components / _MIN_DIMS_PER_SUBSPACE),
            max(4 * dim // MIN_COMPRESSION_RATIO, 1),
        )

        allocation = np.arange(
            math.ceil(num_components / num_subspaces) * num_subspaces
        ).reshape(-1, num_subspaces)
        allocation[1::2] = allocation[1::2, ::-1]
        directions = np.vstack([eigenvectors.T[::-1], np.zeros((num_subspaces, dim))])[
            allocation.T.ravel()
        ]
        codebooks = (
            fit_kmeans(subspace, NUM_CENTROIDS)[0]
            for subspace in np.hsplit(sample @ directions.T, num_subspaces)
        )
        return cls(
            mean,
            directions,
            np.stack(
                [
                    np.resize(codebook, (NUM_CENTROIDS, len(allocation)))
                    for codebook in codebooks
                ]
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the quantiser. Its size depends only on the vector dimension."""
        content = io.BytesIO()
        np.savez(content, **asdict(self))
        with new_version(spark, path) as folder:
            files.write_bytes(spark, f"{folder}/{_QUANTIZER_FILE}", content.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProductQuantizer:
        """Load a quantiser written by ``save``."""
        return cls(
            **np.load(
                io.BytesIO(
                    files.read_bytes(
                        spark, f"{current_version_path(spark, path)}/{_QUANTIZER_FILE}"
                    )
                )
            )
        )

    def encode(self, vector: Column | str) -> Column:
        """Encode a vector as bytes. Identical vectors produce identical codes."""

        @arrow_udf("binary")
        def encode_batch(vectors: pa.Array) -> pa.Array:
            subspaces = np.hsplit(self.turned(vectors), len(self.centroids))
            codes = np.column_stack(
                [
                    _find_nearest_centroids(subspace, codebook)
                    for subspace, codebook in zip(subspaces, self.centroids)
                ]
            )
            return pa.array(
                codes.astype(np.uint8).view(f"V{codes.shape[1]}").ravel().tolist(),
                pa.binary(),
            )

        return encode_batch(vector)

    def restore(self, code: Column | str) -> Column:
        """Reconstruct an approximate vector from its code."""
        float32_max = np.finfo(np.float32).max

        @arrow_udf("array<float>")
        def restore_batch(codes: pa.Array) -> pa.Array:
            vectors = LinearLayer(self.directions.T, self.mean).apply_repeatably(
                self.coordinates(codes)
            )
            return from_matrix(
                vectors.clip(-float32_max, float32_max).astype(np.float32)
            )

        return restore_batch(code)

    def project(self, vector: Column | str) -> Column:
        """Project a vector into PCA space, where code ``coordinates`` rank by distance as their restored vectors do."""

        @arrow_udf("array<double>")
        def project_batch(vectors: pa.Array) -> pa.Array:
            return from_matrix(self.turned(vectors))

        return project_batch(vector)

    def coordinates(self, codes: ArrowColumn) -> np.ndarray:
        """Decode an Arrow column of codes into PCA coordinates within a task."""
        return decode_codes(to_code_matrix(codes, len(self.centroids)), self.centroids)

    def turned(self, vectors: ArrowColumn) -> np.ndarray:
        """Project an Arrow column of vectors into PCA space: the task-local equivalent of ``project``."""
        return LinearLayer(
            self.directions, -self.directions @ self.mean
        ).apply_repeatably(to_matrix(vectors))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid.

    Avoids a matrix product, whose rounding depends on a row's position in the batch and could give
    identical vectors different codes.
    """
    return sum(
        np.square(np.subtract.outer(x, c)) for x, c in zip(points.T, centroids.T)
    ).argmin(axis=1)
