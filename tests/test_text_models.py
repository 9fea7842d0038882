"""Tests for learned text embeddings and the searches and classifiers that use them."""

from collections import Counter

import numpy as np
import pytest
import regex

from stallsight.operators.text_model import TextModel
from stallsight.plans import text
from stallsight.plans.site_sql import LABELLED_LISTINGS_SQL, LISTING_VECTORS_SQL
from stallsight.sources.sinks import current_version_path, output_exists, read_output
from stallsight.workspace import create_local_df
from tests.support import index_by_key, load, to_matrix, records, run_sql


def words(value: str | None) -> list[str]:
    return [word.lower() for word in regex.findall(r"[\p{L}\p{N}]+", value or "")]


@pytest.fixture(scope="module")
def listings(small_dir) -> dict[str, dict]:
    rows = sorted(
        run_sql(small_dir, LABELLED_LISTINGS_SQL), key=lambda row: row["product_id"]
    )
    return {
        row["product_id"]: {
            **row,
            "tokens": words(f"{row['product_name']} {row['product_description']}"),
        }
        for row in rows
    }


def test_text_embedding_nearest_neighbors_mostly_share_label(
    spark, small_dir, listings, out
):
    results = index_by_key(
        text.text_embeddings_learn(spark, small_dir, out), "product_id"
    )
    vocabulary = index_by_key(read_output(spark, f"{out}/text_model"), "token")
    assert set(vocabulary) == {
        word for row in listings.values() for word in row["tokens"]
    }
    assert {product_id: row["token_count"] for product_id, row in results.items()} == {
        product_id: len(row["tokens"]) for product_id, row in listings.items()
    }
    vectors = to_matrix(results.values(), "embedding")
    labels = np.array([listings[product_id]["label"] for product_id in results])
    similarities = vectors @ vectors.T
    np.testing.assert_allclose(
        similarities.diagonal(),
        [row["token_count"] > 0 for row in results.values()],
        atol=1e-5,
    )
    np.fill_diagonal(similarities, -2)
    assert (labels[similarities.argmax(axis=1)] == labels).mean() >= 0.5


def test_learned_search_returns_nearest_listings_under_saved_model(
    spark, small_dir, listings, out
):
    results = index_by_key(
        text.text_search_learned(spark, small_dir, out), "request_id", "rank"
    )
    doc_freq = Counter(word for row in listings.values() for word in set(row["tokens"]))
    query_tokens = {
        row["request_id"]: words(row["query_text"])
        for row in load(small_dir, "search_requests").to_pylist()
        if row["endpoint"] == "text_search"
    }
    queries = {
        request_id: known_tokens
        for request_id, tokens in query_tokens.items()
        if (known_tokens := [word for word in tokens if word in doc_freq])
    }
    assert set(results) == {
        (request_id, rank) for request_id in queries for rank in range(1, 6)
    }

    def embed(token_lists) -> np.ndarray:
        tokens_df = create_local_df(
            spark, enumerate(token_lists), "place int, tokens array<string>"
        )
        embeddings_df = TextModel.load(spark, f"{out}/text_model").embed(
            tokens_df, "place"
        )
        return to_matrix(records(embeddings_df.orderBy("place")), "vector")

    scores = (
        embed(queries.values()) @ embed(row["tokens"] for row in listings.values()).T
    )
    np.testing.assert_allclose(
        [
            [results[request_id, rank]["score"] for rank in range(1, 6)]
            for request_id in queries
        ],
        -np.sort(-scores)[:, :5],
        atol=1e-6,
    )
    frequent_term_results = [
        row
        for (request_id, _), row in results.items()
        if max(doc_freq[word] for word in queries[request_id]) >= 5
    ]
    shared_tokens = [
        set(queries[row["request_id"]]) & set(listings[row["product_id"]]["tokens"])
        for row in frequent_term_results
    ]
    assert np.mean([bool(tokens) for tokens in shared_tokens]) >= 0.5


def test_fused_embeddings_concatenate_image_and_text_vectors(
    spark, small_dir, listings, out
):
    results = index_by_key(text.fused_embeddings(spark, small_dir, out), "product_id")
    image_rows = index_by_key(run_sql(small_dir, LISTING_VECTORS_SQL), "product_id")
    text_rows = index_by_key(text.text_embeddings_learn(spark, small_dir), "product_id")
    assert set(results) == set(listings) > set(image_rows) and output_exists(
        spark, f"{out}/fused_vectors"
    )
    for product_id, row in results.items():
        assert (row["label"], row["has_image"]) == (
            listings[product_id]["label"],
            product_id in image_rows,
        )
        np.testing.assert_allclose(
            row["image_vector"],
            (
                image_rows[product_id]["embedding"]
                if product_id in image_rows
                else np.zeros(1000)
            ),
            atol=1e-6,
        )
        np.testing.assert_allclose(
            row["text_vector"], text_rows[product_id]["embedding"], atol=1e-4
        )
        assert row["fused"] == row["image_vector"] + row["text_vector"]


def test_fusion_classifier_on_held_out_listings(spark, small_dir, out):
    predictions = index_by_key(
        text.fusion_classifier(spark, small_dir, out), "product_id"
    )
    is_held_out = "md5('42:' || product_id)[1] IN ('0', '1', '2', '3')"
    held_out = run_sql(
        small_dir,
        f"SELECT product_id, label FROM ({LISTING_VECTORS_SQL}) WHERE {is_held_out}",
    )
    assert {product_id: row["label"] for product_id, row in predictions.items()} == {
        row["product_id"]: row["label"] for row in held_out
    }
    assert all(0 < row["confidence"] <= 1 for row in predictions.values())
    assert (
        np.mean(
            [row["predicted_label"] == row["label"] for row in predictions.values()]
        )
        >= 0.6
    )
    assert output_exists(
        spark, current_version_path(spark, f"{out}/fusion_model") + "/decoder"
    )
