"""Flat vector index with one valid vector per image."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, concat, lit

from stallsight.functions.text import plain_image_id
from stallsight.functions.vectors import EMBEDDING_LENGTH, vector_validation_error
from stallsight.operators.aggregates import mean_vectors
from stallsight.operators.joins import shuffle_join
from stallsight.operators.ranking import keep_latest
from stallsight.operators.search import (
    DEFAULT_NUM_NEIGHBORS,
    as_items,
    as_queries,
    find_top_matches,
    rename_match_ids,
)
from stallsight.workspace import SizedDataFrame, materialize_with_stats


def validate_vectors(
    df: DataFrame, vector_col: str, length: int = EMBEDDING_LENGTH
) -> DataFrame:
    """Add a ``reason`` column with the vector's validation error, or null if it is valid for search."""
    return df.withColumn("reason", vector_validation_error(col(vector_col), length))


def get_latest_vectors(
    image_embeddings: DataFrame, length: int = EMBEDDING_LENGTH
) -> DataFrame:
    """Select and validate each image's latest vector, with no fallback to an earlier one if it is invalid."""
    vectors = image_embeddings.select(
        plain_image_id(col("image_key")).alias("image_id"), "row_pos", "embedding"
    )
    return validate_vectors(
        keep_latest(vectors, ["image_id"], ["row_pos"]), "embedding", length
    )


def attach_vectors(
    samples: DataFrame, index: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each sample's ``embedding`` from the index."""
    return shuffle_join(
        samples, index.select("image_id", "embedding"), ["image_id"], how
    )


def listing_vectors(samples: DataFrame, index: DataFrame) -> DataFrame:
    """Return each listing's ``label``, count of ``images`` with a vector, and mean image vector as ``embedding``."""
    vectors = attach_vectors(samples.select("image_id", "product_id", "label"), index)
    means = mean_vectors(vectors, ["product_id", "label"], "embedding")
    return means.withColumnsRenamed({"members": "images", "mean": "embedding"})


def find_similar_listings(
    vectors: DataFrame | SizedDataFrame, k: int = DEFAULT_NUM_NEIGHBORS
) -> DataFrame:
    """Find each listing's ``k`` nearest neighbours, excluding itself, and flag those with the same label."""
    vectors = materialize_with_stats(vectors)
    owner = col("product_id").alias("owner")
    queries = as_queries(vectors, "product_id", "embedding", owner, "label")
    items = as_items(
        vectors, "product_id", "embedding", owner, col("label").alias("similar_label")
    )
    matches = find_top_matches(queries, items, k, decimals=6)
    matches = matches.withColumn("same_label", col("label") == col("similar_label"))
    return rename_match_ids(
        matches, "product_id", "similar_id", "distance", "same_label"
    )


def fuse_vectors(
    text_vectors: DataFrame, image_vectors: DataFrame, length: int = EMBEDDING_LENGTH
) -> DataFrame:
    """Replace ``text_vector`` with ``fused``: the image vector (zeros if missing) concatenated with the text vector."""
    images = image_vectors.select(
        "product_id", col("embedding").cast("array<float>").alias("image_vector")
    )
    zeros = array_repeat(lit(0.0).cast("float"), length)
    return shuffle_join(text_vectors, images, ["product_id"], "left").select(
        *text_vectors.drop("text_vector").columns,
        col("image_vector").isNotNull().alias("has_image"),
        concat(coalesce("image_vector", zeros), "text_vector").alias("fused"),
    )
