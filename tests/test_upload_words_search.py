"""Tests for combined image and text search against a brute-force comparison of every upload with every image."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stallsight.operators import joins, tiles
from stallsight.plans import text
from stallsight.plans.site_sql import LABELLED_LISTINGS_SQL, TRAINING_SET_SQL
from stallsight.workspace import materialize_partitioned
from tests.picture_files import (
    compute_grid_features,
    center_crop_square,
    decode_readable_images,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    load,
    run_sql,
    load_saved_layer,
)
from tests.test_streams import get_endpoint_requests
from tests.test_text_models import words


def compute_expected_answers(data_dir: str) -> list[dict]:
    weights, bias = load_saved_layer(data_dir, "features")
    listings = run_sql(data_dir, LABELLED_LISTINGS_SQL)
    listing_tokens = {
        row["product_id"]: words(f"{row['product_name']} {row['product_description']}")
        for row in listings
    }
    doc_freq = Counter(
        word for tokens in listing_tokens.values() for word in set(tokens)
    )

    def compute_unit_embedding(pixels: np.ndarray) -> np.ndarray:
        vector = weights @ compute_grid_features(pixels) + bias
        return vector / np.linalg.norm(vector)

    def compute_tfidf(tokens: list[str]) -> dict[str, float]:
        term_freq = Counter(word for word in tokens if word in doc_freq)
        tfidf = {
            word: count * math.log((len(listing_tokens) + 1) / (doc_freq[word] + 1))
            for word, count in term_freq.items()
        }
        return {
            word: weight / (math.hypot(*tfidf.values()) or 1)
            for word, weight in tfidf.items()
        }

    images = decode_readable_images(
        load(data_dir, "image_files").to_pylist(), "file_name", "content"
    )
    embeddings_by_product = defaultdict(dict)
    for row in run_sql(data_dir, TRAINING_SET_SQL):
        if f"{row['image_id']}.jpg" in images:
            embeddings_by_product[row["product_id"]][row["image_id"]] = (
                compute_unit_embedding(images[f"{row['image_id']}.jpg"])
            )
    listing_tfidf = {
        product_id: compute_tfidf(listing_tokens[product_id])
        for product_id in embeddings_by_product
    }

    requests = index_by_key(
        get_endpoint_requests(data_dir, "similar_images"), "request_id"
    )
    expected = []
    for request_id, pixels in decode_readable_images(
        requests.values(), "request_id", "image"
    ).items():
        query_embedding, query_tfidf, candidates = (
            compute_unit_embedding(center_crop_square(pixels)),
            compute_tfidf(words(requests[request_id]["query_text"])),
            [],
        )
        for product_id, embeddings in embeddings_by_product.items():
            best_image_id = min(
                embeddings,
                key=lambda image_id: (
                    -round(embeddings[image_id] @ query_embedding, 6),
                    image_id,
                ),
            )
            image_score = float(embeddings[best_image_id] @ query_embedding)
            text_score = sum(
                (
                    weight * listing_tfidf[product_id].get(word, 0)
                    for word, weight in query_tfidf.items()
                ),
                0.0,
            )
            scores = {
                "image_score": image_score,
                "text_score": text_score,
                "score": (image_score + text_score) / 2,
            }
            candidates.append(
                {"product_id": product_id, "image_id": best_image_id, **scores}
            )
        candidates.sort(key=lambda row: (-round(row["score"], 6), row["product_id"]))
        expected += [
            {"request_id": request_id, "rank": rank, **row}
            for rank, row in enumerate(candidates[:5], 1)
        ]
    return expected


def get_shuffle_columns(plan) -> list[set[str]]:
    """Return the column names of each shuffle in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_columns(plan.executedPlan())
    node_shuffles = (
        [set(plan.schema().fieldNames())] if plan.nodeName() == "Exchange" else []
    )
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return node_shuffles + [
        columns for child in children for columns in get_shuffle_columns(child)
    ]


def collect_search_shuffles(spark, data_dir: str, monkeypatch) -> list[set[str]]:
    df_class, shuffles = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        shuffles.extend(get_shuffle_columns(df._jdf.queryExecution().executedPlan()))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    assert_same_rows(
        text.upload_words_search(spark, data_dir).checkpoint(),
        compute_expected_answers(data_dir),
        1e-6,
    )
    return shuffles


def test_search_shuffles_top_matches_once_without_reshuffling_uploads_or_terms(
    spark, tiny_dir, monkeypatch
):
    shuffles = collect_search_shuffles(spark, tiny_dir, monkeypatch)
    match_shuffles = [columns for columns in shuffles if "image_score" in columns]
    assert len(match_shuffles) == 1 and "item_id" not in match_shuffles[0]
    # After embedding, uploads are shuffled only for deduplication.
    assert (
        sum(
            "request_id" in columns and "content" not in columns for columns in shuffles
        )
        == 1
    )
    # ``buf`` is Spark's partial aggregation buffer for collecting a listing's terms.
    assert {"product_id", "buf"} not in shuffles


def test_search_over_many_images_shuffles_embeddings_once(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 4)
    shuffles = collect_search_shuffles(spark, tiny_dir, monkeypatch)
    assert (
        sum(
            "image_id" in columns and bool({"embedding", "vector"} & columns)
            for columns in shuffles
        )
        == 1
    )


@pytest.mark.parametrize("chosen", [None, "true"])
def test_materialize_partitioned_preserves_session_aqe_setting(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.adaptive.enabled", chosen)
    counts_df = (
        materialize_partitioned(session.range(20).repartition("id"))
        .groupBy("id")
        .count()
    )
    assert (
        get_shuffle_columns(counts_df._jdf.queryExecution().executedPlan()) == []
        and counts_df.count() == 20
    )
    assert session.conf.get("spark.sql.adaptive.enabled", None) == chosen
