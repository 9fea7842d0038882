"""Jobs that clean, label and profile the product catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallsight.functions.text import file_stem
from stallsight.operators.pictures import is_cleanable
from stallsight.operators.products import (
    clean_products,
    get_rejected_products,
    standardize_listings,
    summarize_category_tree,
)
from stallsight.operators.samples import audit_coverage, merge_images
from stallsight.plans.site import Site
from stallsight.sources.sinks import write_csv, write_table
from stallsight.workspace import resolve_output_folder

_LISTING_COLUMNS = (
    "product_name",
    "category",
    "product_description",
    "price",
    "location",
)


def products_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop incomplete product rows and parse price strings into numbers.

    Writes the ``cleaned_products`` table and the ``cleaned_products_csv`` export, the latter in source row order.
    """
    out = resolve_output_folder(spark, out_dir)
    cleaned = write_table(
        clean_products(Site(spark, data_dir).table_as_found("products")),
        f"{out}/cleaned_products",
    )
    write_csv(cleaned.orderBy("row_pos").drop("row_pos"), f"{out}/cleaned_products_csv")
    return cleaned


def product_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product rows dropped during cleaning, with the rejection reason."""
    rejected = get_rejected_products(Site(spark, data_dir).table("products"))
    return rejected.select(
        "row_pos", "id", col("price").alias("raw_price"), "reason", "missing_columns"
    )


def label_encoder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Label-encode the root categories in order of first appearance and save the mapping as ``decoder``."""
    encoder = Site(spark, data_dir, reuse).encoder
    encoder.save(f"{resolve_output_folder(spark, out_dir)}/decoder")
    return encoder.table.select(
        "root_category",
        "label",
        col("first_seen").alias("first_row_pos"),
        col("occurrences").alias("product_rows"),
    )


def labelled_listings(
    spark: SparkSession, data_dir: str, reuse: str | None = None
) -> DataFrame:
    """Return the latest version of each cleaned listing with its root category and class label."""
    return Site(spark, data_dir, reuse).labelled_listings.select(
        "product_id", "row_pos", *_LISTING_COLUMNS, "root_category", "label"
    )


def products_images_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join cleaned product rows to their image rows, keeping products without images."""
    return _merged(Site(spark, data_dir), on="product_id")


def products_images_merge_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy labelling join, which matched a product's id against the image's own id."""
    return _merged(Site(spark, data_dir), on="id")


def _merged(site: Site, on: str) -> DataFrame:
    products = site.encoder.encode(site.products).select(
        "row_pos", "id", "product_name", "label"
    )
    joined = merge_images(products, site.table("product_images"), on)
    return joined.select(
        "product_row_pos",
        "image_row_pos",
        "product_id",
        "product_name",
        "label",
        "image_id",
    )


def listings_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the category paths, locations and prices of all listings."""
    return standardize_listings(Site(spark, data_dir).listings)


def category_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing and training image counts and the min, median and max price for each category tree node."""
    site = Site(spark, data_dir)
    return summarize_category_tree(standardize_listings(site.listings), site.samples)


def catalogue_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count image ids by whether they have an image row, a listing, an image file and a vector."""
    site = Site(spark, data_dir)
    name = col("file_name")
    return audit_coverage(
        has_row=site.table("product_images").select(col("id").alias("image_id")),
        has_listing=site.samples,
        has_file=site.table("image_files")
        .filter(is_cleanable(name))
        .select(file_stem(name).alias("image_id")),
        has_vector=site.index,
    )
