"""Integration tests that each stage can consume the previous stage's output, using synthetic exports and images."""

from collections import Counter
from hashlib import md5

import numpy as np
import pytest
from stallsight.plans import datasets, imports, pictures, ranking, search
from stallsight.plans.ranking_sql import IMPRESSION_FEATURES_SQL
from stallsight.plans.site_sql import LABELLED_LISTINGS_SQL, TRAINING_SET_SQL
from stallsight.sources.csv_exports import IMAGE_HEADERS, PRODUCT_HEADERS
from stallsight.sources.sinks import read_output
from stallsight.sources.tables import SCHEMAS
from tests.picture_files import png
from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    load,
    records,
    run_sql,
    tuples,
    write_tables,
)
from tests.test_file_imports import HEADER, expected_records, load_files_by_kind


def make_grey_png(level: int) -> bytes:
    return png(np.full((4, 8, 3), level, np.uint8))


@pytest.fixture
def picture_folder(tmp_path) -> str:
    folder = tmp_path / "pictures"
    folder.mkdir()
    for i in range(10):
        (folder / f"i{i}.jpg").write_bytes(
            make_grey_png(25 * i) if i < 9 else b"cut off"
        )
    return str(folder)


def test_csv_and_image_ingestion_to_knn_search_end_to_end(
    spark, tiny_dir, tmp_path, picture_folder, out
):
    products_csv = tmp_path / "Products.csv"
    images_csv = tmp_path / "Images.csv"
    products_csv.write_text(
        HEADER
        + "".join(
            f"p{n},lamp,{'Dark' if n < 4 else 'Light'},lamp,£5,York\n"
            for n in range(11)
        )
    )
    images_csv.write_text(
        "id,product_id\n" + "".join(f"i{n},p{n}\n" for n in range(11))
    )
    uploads = [
        (n, timestamp_at(0), None, "similar_images", None, image, None)
        for n, image in enumerate([make_grey_png(80), None])
    ]
    data_dir = write_tables(
        tmp_path / "site",
        model_weights=load(tiny_dir, "model_weights"),
        search_requests=uploads * 2,
    )

    imports.exports_to_training_run(spark, "", out, str(products_csv), str(images_csv))
    assert datasets.split_uniform(spark, out).count() == 11
    neighbours_df = search.catalogue_to_search_run(
        spark, data_dir, out, picture_folder, reuse=out
    )
    assert tuples(neighbours_df.drop("distance")) == [
        (0, rank, f"i{n}", f"p{n}", int(n >= 4))
        for rank, n in enumerate([3, 4, 2, 5, 1], 1)
    ]
    skipped = tuples(read_output(spark, f"{out}/skipped_samples"), "image_id", "reason")
    assert skipped == [("i10", "missing"), ("i9", "unreadable")]
    assert tuples(read_output(spark, f"{out}/unreadable_uploads")) == [
        (1, "unreadable")
    ]
    assert tuples(
        search.knn_first_image(spark, data_dir, k=2, reuse=out), "rank", "image_id"
    ) == [(1, "i0"), (2, "i1")]


def test_training_set_from_exports_matches_sql_over_ordered_records(
    spark, small_dir, tmp_path
):
    def build_table_rows(kind: str, headers: dict) -> list[tuple]:
        rows = expected_records(load_files_by_kind(small_dir, kind), headers)
        return [
            (position, *(row[name] for name in headers))
            for position, row in enumerate(rows)
        ]

    tables_dir = write_tables(
        tmp_path,
        products=build_table_rows("products_csv", PRODUCT_HEADERS),
        product_images=build_table_rows("images_csv", IMAGE_HEADERS),
    )
    expected = run_sql(
        tables_dir,
        "SELECT image_id, product_id, root_category, label, price, sample_pos "
        f"FROM ({TRAINING_SET_SQL}) JOIN ({LABELLED_LISTINGS_SQL}) USING (product_id, label)",
    )
    assert expected
    assert_same_rows(imports.exports_to_training_run(spark, small_dir), expected)


def test_reranked_listings_match_impression_features_and_are_sorted_by_score(
    spark, small_dir, tmp_path
):
    rows = records(
        ranking.search_rerank_run(spark, small_dir).orderBy("request_id", "rank")
    )
    assert set(Counter(row["request_id"] for row in rows).values()) == {20}
    assert rows == sorted(
        rows, key=lambda row: (row["request_id"], -row["score"], row["retrieval_rank"])
    )

    tables = {name: load(small_dir, name) for name in SCHEMAS}
    tables["search_impressions"] = [
        (row["request_id"], row["retrieval_rank"], row["product_id"], None)
        for row in rows
    ]
    impression_features = index_by_key(
        run_sql(write_tables(tmp_path, **tables), IMPRESSION_FEATURES_SQL),
        "request_id",
        "product_id",
    )
    for feature in ("text_overlap", "popularity", "affinity"):
        values = [row[feature] for row in rows]
        assert values == pytest.approx(
            [
                impression_features[row["request_id"], row["product_id"]][feature]
                for row in rows
            ]
        )
        assert (
            feature == "popularity"
            or np.corrcoef(values, [row["score"] for row in rows])[0, 1] > 0
        )
