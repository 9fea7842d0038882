"""Unsupervised dense text embeddings using latent semantic analysis (LSA).

Tokens that occur in the same listings get similar vectors. The top singular vectors of the
TF-IDF matrix are computed by randomised subspace iteration (Halko, Martinsson and Tropp, 2011).
The model is a table with one row per distinct token. Texts are joined to it in blocks, and each block is aggregated
within its task, so a token's vector is shuffled once per block that uses it rather than once per occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    explode,
    lit,
    log,
    sequence,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallsight.functions.arrays import (
    from_matrix,
    index_of,
    sum_by_group,
    to_matrix,
    explode_lists,
)
from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.operators import joins
from stallsight.operators.aggregates import compute_gram_matrix, merge_partial_sums
from stallsight.operators.tiles import block_id_for, reduce_tiles, broadcast_search
from stallsight.sources.sinks import read_output, write_table
from stallsight.workspace import (
    SizedDataFrame,
    materialize,
    measured,
    materialize_with_stats,
)

TEXT_VECTOR_LENGTH = 96
# Size of the tokens in one text block. Even if all tokens are distinct, their vectors take about 100 MB.
BLOCK_BYTES = 6 << 20

_NUM_PASSES = 3
_SCHEMA = "token string, idf double, vector array<float>"


@dataclass(frozen=True)
class TextModel:
    """LSA model holding the inverse document frequency (``idf``) and ``vector`` of each training ``token``."""

    words: SizedDataFrame

    @classmethod
    def fit(cls, documents: DataFrame, key: str, seed: int = DEFAULT_SEED) -> TextModel:
        """Fit the model on the ``tokens`` column of materialised documents."""
        texts = measured(documents.select(key, "tokens"))
        doc_tokens = texts.frame.select(
            explode(array_distinct("tokens")).alias("token")
        )
        dims = sequence(lit(1), lit(TEXT_VECTOR_LENGTH))
        random_vector = transform(
            dims, lambda dim: (F.hash(lit(seed), "token", dim) / 2**31).cast("float")
        )
        idf = log((texts.rows + 1) / F.count("*")).alias("idf")
        vocabulary = materialize_with_stats(
            doc_tokens.groupBy("token").agg(idf).withColumn("vector", random_vector)
        )
        blocks = _TextBlocks.of(texts, key, vocabulary)
        for _ in range(_NUM_PASSES):
            partials = blocks.meet(
                vocabulary,
                _project_onto_words,
                "token string, idf double, total array<float>",
            )
            totals = materialize(
                merge_partial_sums(partials, ["token", "idf"]).withColumnRenamed(
                    "total", "vector"
                )
            )
            vocabulary = replace(vocabulary, frame=_orthonormalize(totals))
        return cls(vocabulary)

    def embed_known(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``key`` and a unit-length ``vector`` for rows with at least one in-vocabulary token."""
        return (
            self._embedded(df.select(key, "tokens"), key)
            .where("is_known")
            .select(key, "vector")
        )

    def embed(self, df: DataFrame, key: str) -> DataFrame:
        """Add a ``vector`` column embedding each row's ``tokens``; it is zero if all are out of vocabulary.

        Tokens are summed in sorted order, so equal bags of words produce bitwise-identical vectors.
        """
        return self._embedded(df, key).drop("is_known")

    def _embedded(self, df: DataFrame, key: str) -> DataFrame:
        schema = f"{df.schema.toDDL()}, vector array<float>, is_known boolean"
        return _TextBlocks.of(df, key, self.words).meet(
            self.words, _embed_texts, schema
        )

    def save(self, path: str) -> None:
        """Write the model as a table with one row per token."""
        write_table(self.words.frame, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        """Load a model written by ``save``."""
        return cls(measured(read_output(spark, path, _SCHEMA)))


class _TfIdfMatrix(NamedTuple):
    """Sparse text-by-token TF-IDF matrix in coordinate (COO) format, with L2-normalised rows."""

    texts: pa.Table
    words: pa.Table
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table, model: pa.Table) -> _TfIdfMatrix:
        rows, tokens = explode_lists(texts["tokens"])
        model_indices = index_of(tokens.unique().sort(), model["token"])
        vocabulary = model.take(model_indices[model_indices >= 0])
        columns = index_of(tokens, vocabulary["token"])
        num_columns = max(vocabulary.num_rows, 1)
        flat_indices, term_counts = np.unique(
            (rows * num_columns + columns)[columns >= 0], return_counts=True
        )
        rows, columns = np.divmod(flat_indices, num_columns)
        weights = (1 + np.log(term_counts)) * vocabulary["idf"].to_numpy()[columns]
        return cls(
            texts,
            vocabulary,
            rows,
            columns,
            weights / np.sqrt(np.bincount(rows, weights * weights))[rows],
        )

    def text_vectors(self) -> np.ndarray:
        vectors = (
            explode_lists(self.words["vector"])[1]
            .to_numpy()
            .reshape(-1, TEXT_VECTOR_LENGTH)
        )
        return self._product(self.rows, self.texts.num_rows, self.columns, vectors)

    def word_vectors(self, text_vectors: np.ndarray) -> np.ndarray:
        return self._product(self.columns, self.words.num_rows, self.rows, text_vectors)

    def _product(
        self,
        targets: np.ndarray,
        num_targets: int,
        sources: np.ndarray,
        vectors: np.ndarray,
    ) -> np.ndarray:
        return sum_by_group(
            targets,
            (self.weights * component[sources] for component in vectors.T.copy()),
            num_targets,
        )


class _TextBlocks(NamedTuple):
    """Texts split into blocks. ``needs`` holds the distinct tokens per ``tile``, or None if the model is broadcast."""

    texts: DataFrame
    needs: DataFrame | None = None
    count: int = 1

    @classmethod
    def of(
        cls, texts: DataFrame | SizedDataFrame, key: str, vocabulary: SizedDataFrame
    ) -> _TextBlocks:
        if vocabulary.size <= joins.BROADCAST_BYTES:
            return cls(texts.frame if isinstance(texts, SizedDataFrame) else texts)
        texts = materialize_with_stats(texts)
        num_blocks = max(math.ceil(texts.size / BLOCK_BYTES), 1)
        tiled = texts.frame.withColumn("tile", block_id_for(key, num_blocks))
        return cls(
            tiled,
            materialize(
                tiled.select("tile", explode("tokens").alias("token")).distinct()
            ),
            num_blocks,
        )

    def meet(
        self,
        vocabulary: SizedDataFrame,
        block_fn: Callable[[_TfIdfMatrix], list],
        schema: str,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block's TF-IDF matrix and return its output columns as a DataFrame."""
        output_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(output_schema)
        input_columns = self.texts.drop("tile").columns

        def run_block(texts: pa.Table, model: pa.Table) -> pa.Table:
            return pa.table(
                block_fn(_TfIdfMatrix.of(texts.select(input_columns), model)),
                schema=arrow_schema,
            )

        if self.needs is None:
            return broadcast_search(
                vocabulary,
                self.texts,
                lambda model, texts: run_block(texts, model),
                output_schema,
            )
        tile_vocabulary = joins.shuffle_join(self.needs, vocabulary.frame, ["token"])
        return reduce_tiles(
            self.texts,
            tile_vocabulary,
            self.count,
            run_block,
            output_schema,
            outer=True,
        )


def _project_onto_words(matrix: _TfIdfMatrix) -> list:
    partial_sums = matrix.word_vectors(matrix.text_vectors())
    return [
        matrix.words["token"],
        matrix.words["idf"],
        from_matrix(partial_sums.astype(np.float32)),
    ]


def _embed_texts(matrix: _TfIdfMatrix) -> list:
    vectors = matrix.text_vectors()
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    is_known = np.bincount(matrix.rows, minlength=len(vectors)) > 0
    return [
        *matrix.texts.columns,
        from_matrix((vectors / np.where(norms > 0, norms, 1)).astype(np.float32)),
        is_known,
    ]


def _orthonormalize(df: DataFrame) -> DataFrame:
    """Orthonormalise the vector matrix's columns, ordering them by descending eigenvalue and zeroing dependent ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_gram_matrix(df, "vector", TEXT_VECTOR_LENGTH)
    )
    is_independent = eigenvalues > 1e-10 * eigenvalues.max()
    projection = (
        eigenvectors
        * is_independent
        / np.sqrt(np.where(is_independent, eigenvalues, 1))
    )[:, ::-1]

    @arrow_udf("array<float>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        return from_matrix((to_matrix(vectors) @ projection).astype(np.float32))

    return df.withColumn("vector", project_vectors("vector"))
