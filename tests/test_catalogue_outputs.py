"""Tests for the outputs and parameters of the catalogue and training-set jobs."""

import csv
import io
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, least, lit

from stallsight.operators.products import clean_products, standardize_listings
from stallsight.operators.splits import apportion, stratified_split, uniform_split
from stallsight.plans import catalogue, datasets, imports
from stallsight.sources.sinks import current_version_path, read_output
from tests.support import records, read_part_files, tuples, write_tables


def read_csv_rows(directory: str, header: list[str]) -> list[tuple]:
    parts = [
        list(csv.reader(io.StringIO(content, newline="")))
        for content in read_part_files(directory)
    ]
    assert parts and all(part[0] == header for part in parts)
    return [tuple(row) for part in parts for row in part[1:]]


def read_training_rows(spark, path: str, subfolder: str = "") -> list[tuple]:
    return [
        (image or None, int(label))
        for image, label in read_csv_rows(
            f"{current_version_path(spark, path)}/{subfolder}", ["Image", "labels"]
        )
    ]


def test_cleaned_products_round_trip_and_are_reused_by_label_encoder(
    spark, small_dir, tiny_dir, out
):
    catalogue.products_clean(spark, tiny_dir, out)
    cleaned_df = catalogue.products_clean(spark, small_dir, out)
    assert (
        tuples(read_output(spark, f"{out}/cleaned_products"))
        == tuples(cleaned_df)
        == tuples(clean_products(cleaned_df))
    )
    export_dir = current_version_path(spark, f"{out}/cleaned_products_csv")
    assert [
        (*row[:4], float(row[4]), row[5])
        for row in read_csv_rows(export_dir, cleaned_df.columns[1:])
    ] == [row[1:] for row in tuples(cleaned_df)]
    reimported_df = clean_products(
        imports.products_csv_read(spark, "", folder=export_dir)
    )
    assert tuples(reimported_df, *cleaned_df.columns[1:]) == tuples(
        cleaned_df, *cleaned_df.columns[1:]
    )
    assert tuples(catalogue.label_encoder(spark, "", reuse=out)) == tuples(
        catalogue.label_encoder(spark, small_dir)
    )


def test_cleans_export_without_price_column(spark, tmp_path):
    products = pa.table(
        {
            "row_pos": [0, 1, 2],
            "Unnamed: 0": [None, 1, 2],
            "id": [7, 8, None],
            "category": ["a", "NULL", "b"],
        }
    )
    assert records(
        catalogue.products_clean(spark, write_tables(tmp_path, products=products))
    ) == [{"row_pos": 0, "id": "7", "category": "a"}]


def test_drops_rows_with_missing_values_in_extra_columns(spark, tmp_path):
    products = pa.table(
        {
            "row_pos": [0, 1, 2],
            "id": list("abc"),
            "seller": ["x", "N/A", "y"],
            "views": [1, 2, None],
        }
    )
    assert tuples(
        catalogue.products_clean(spark, write_tables(tmp_path, products=products))
    ) == [(0, "a", "x", 1)]


def test_unicode_capitalization_is_idempotent(spark, tmp_path):
    locations = ["ǆep ßa, ﬁELD ΩΣ İZMIR", "Ǆep Ssa, Field Ως İzmir"]
    data_dir = write_tables(
        tmp_path,
        products=[
            (n, str(n), "n", "c", "d", "1", location)
            for n, location in enumerate(locations)
        ],
    )
    assert (
        tuples(catalogue.listings_standardize(spark, data_dir), "location")
        == [(locations[1],)] * 2
    )


def test_standardize_listings_is_idempotent(spark, awkward_dir):
    standardized_df = catalogue.listings_standardize(spark, awkward_dir)
    assert tuples(
        standardize_listings(
            standardized_df.withColumn("category", array_join("category_path", "/"))
        )
    ) == tuples(standardized_df)


def test_legacy_merge_joins_on_image_id(spark, tmp_path):
    products = [(0, "a", "n", "c", "d", "1", "l"), (1, "b", "n", "c", "d", "1", "l")]
    data_dir = write_tables(
        tmp_path, products=products, product_images=[(5, "a", "b"), (6, "x", "a")]
    )
    merged_df = catalogue.products_images_merge_legacy(spark, data_dir)
    assert tuples(merged_df, "product_id", "image_row_pos") == [("a", 5), ("b", None)]


def test_inspection_requires_saved_training_set_and_reports_classes(
    spark, tiny_dir, out, capsys
):
    with pytest.raises(FileNotFoundError, match="training_set"):
        datasets.summarize_training_set(spark, out)
    (summary,) = records(datasets.dataset_inspect(spark, tiny_dir, out, index=2))
    report = capsys.readouterr().err
    assert summary["image_2"] == summary["first_images"][2]
    for label, root_category in tuples(read_output(spark, f"{out}/decoder")):
        assert (
            f"{label}: {root_category!r}" in report
            and f"{root_category!r}: {label}" in report
        )


@settings(derandomize=True, database=None)
@given(sizes=st.lists(st.integers(0, 10**15), max_size=8), share=st.fractions(0, 1))
def test_apportion_is_proportional_and_sums_to_total(sizes, share):
    total = int(sum(sizes) * share)
    quotas = apportion(total, sizes)
    assert sum(quotas) == total
    assert all(
        quota <= size and abs(quota * sum(sizes) - total * size) <= sum(sizes)
        for quota, size in zip(quotas, sizes)
    )


def test_splits_have_expected_sizes_and_are_independent_of_partitioning(spark):
    samples_df = spark.range(90).select(
        col("id").cast("string").alias("image_id"),
        least("id", lit(2)).cast("int").alias("label"),
    )
    for split_fn, sizes in (
        (uniform_split, (62, 13, 15)),
        (stratified_split, (54, 18, 18)),
    ):
        rows = tuples(split_fn(samples_df))
        assert Counter(row[2] for row in rows) == dict(
            zip(("train", "val", "test"), sizes)
        )
        assert (
            tuples(split_fn(samples_df.repartition(7)))
            == rows
            != tuples(split_fn(samples_df, seed=1))
        )


def test_outputs_are_partitioned_by_split(spark, tiny_dir, out):
    split_rows = tuples(datasets.split_stratified(spark, tiny_dir, out))
    datasets.multimodal_dataset(spark, tiny_dir, out)
    for name in ("train", "val", "test"):
        expected = [row[:2] for row in split_rows if row[2] == name]
        assert (
            sorted(read_training_rows(spark, f"{out}/splits_csv", f"split={name}"))
            == expected
        )
        partition_df = spark.read.parquet(
            current_version_path(spark, f"{out}/multimodal_dataset") + f"/split={name}"
        )
        assert tuples(partition_df, "image_id", "label") == expected


def test_batch_size_and_epochs_are_configurable(spark, tiny_dir):
    rows = records(
        datasets.minibatch_assign(spark, tiny_dir, epochs=3, batch_size=4, seed=5)
    )
    sizes = Counter((row["epoch"], row["split"], row["batch_no"]) for row in rows)
    assert {row["epoch"] for row in rows} == {1, 2, 3} and max(sizes.values()) == 4
    assert all(
        row["batch_size"] == sizes[row["epoch"], row["split"], row["batch_no"]]
        for row in rows
    )
