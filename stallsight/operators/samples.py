"""Join images to products and validate the resulting training set."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from stallsight.functions.seeded import DEFAULT_SEED, shuffle_key
from stallsight.operators.joins import skewed_left_join, lookup_join
from stallsight.operators.ranking import keep_latest, number_rows
from stallsight.workspace import SizedDataFrame

# Samples are ordered by the listing's row position in the export, then by the image's.
SAMPLE_ORDER = ("product_row_pos", "image_row_pos")


def label_images(
    product_images: DataFrame, listings: DataFrame | SizedDataFrame
) -> DataFrame:
    """Keep the latest row per image and label it from ``listings``, dropping unmatched images."""
    images = product_images.filter(col("id").isNotNull()).select(
        col("id").alias("image_id"), "product_id", col("row_pos").alias("image_row_pos")
    )
    labels = listings.select(
        "product_id", "label", col("row_pos").alias("product_row_pos")
    )
    return lookup_join(
        keep_latest(images, ["image_id"], ["image_row_pos"]), labels, ["product_id"]
    )


def number_samples(samples: DataFrame) -> DataFrame:
    """Add ``sample_pos``, the 0-based position of each sample."""
    return number_rows(samples, SAMPLE_ORDER, "sample_pos")


def merge_images(
    products: DataFrame, product_images: DataFrame, on: str = "product_id"
) -> DataFrame:
    """Left join products to images, matching the product id to the image's ``on`` column."""
    left = products.withColumnsRenamed(
        {"row_pos": "product_row_pos", "id": "product_id"}
    )
    right = product_images.filter(col(on).isNotNull()).select(
        col(on).alias("product_id"),
        col("row_pos").alias("image_row_pos"),
        col("id").alias("image_id"),
    )
    return skewed_left_join(left, right, "product_id")


def get_middle_column(df: DataFrame) -> str:
    """Return the name of the middle column, the source of image ids in the legacy training file."""
    return df.columns[len(df.columns) // 2]


def align_by_position(
    products: DataFrame, product_images: DataFrame, id_col: str | None = None
) -> DataFrame:
    """Rebuild the legacy training file, which assigned sample ``n`` the id from the ``n``-th image row.

    Products were joined on the image's own id and the matched id was then discarded, so most images
    are mislabeled. Use this to audit old models, never to train new ones.
    """
    samples = number_samples(
        merge_images(products, product_images, on="id").drop("image_id")
    )
    image_ids = product_images.select(
        "row_pos", col(id_col or get_middle_column(product_images)).alias("image_id")
    )
    return samples.join(
        number_rows(image_ids, ["row_pos"], "sample_pos").drop("row_pos"),
        "sample_pos",
        "left",
    )


def to_training_format(samples: DataFrame, *extra_cols: str) -> DataFrame:
    """Select and rename sample columns to match the training CSV headers."""
    return samples.select(
        col("image_id").alias("Image"), col("label").alias("labels"), *extra_cols
    )


def inspect_samples(
    samples: DataFrame, index: int, head_size: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Summarize numbered samples in one row: counts, the first images, the sample at ``index`` and a random sample."""
    position = col("sample_pos")
    random_key = shuffle_key(seed, lit("preview"), "image_id")
    head = sort_array(
        collect_list(when(position < head_size, struct("sample_pos", "image_id")))
    )
    return samples.agg(
        count("*").alias("samples"),
        count_distinct("label").alias("classes_with_samples"),
        head["image_id"].alias("first_images"),
        F.max(when(position == index, col("image_id"))).alias(f"image_{index}"),
        F.max(when(position == index, col("label"))).alias(f"label_{index}"),
        min_by("image_id", random_key).alias("preview_image"),
        min_by("label", random_key).alias("preview_label"),
    )


def image_file_name(image_id: Column) -> Column:
    """Return the expected file name for an image id."""
    return concat(image_id, lit(".jpg"))


def find_missing_images(
    samples: DataFrame, checked_files: DataFrame, image_dir: str
) -> DataFrame:
    """Return samples with no valid cleaned image, given the ``stem`` and ``status`` of every cleanable file."""
    has_expected_name = col("file_name") == image_file_name(col("stem"))
    statuses = checked_files.groupBy(col("stem").alias("image_id")).agg(
        coalesce(
            F.max(when(has_expected_name, col("status"))), lit("other_extension")
        ).alias("reason")
    )
    missing = (
        samples.join(statuses, "image_id", "left")
        .fillna("no_file", "reason")
        .filter(col("reason") != "ok")
    )
    path = concat(lit(f"{image_dir.rstrip('/')}/"), image_file_name(col("image_id")))
    return missing.select("image_id", "label", path.alias("expected_path"), "reason")


def audit_coverage(**sources: DataFrame) -> DataFrame:
    """Count image ids by which ``sources`` contain them, using one shuffle instead of outer joins."""
    tagged = (
        df.select("image_id", lit(name).alias("source")) for name, df in sources.items()
    )
    unioned = reduce(lambda acc, df: acc.union(df), tagged).dropna()
    flags = unioned.groupBy("image_id").agg(
        *(bool_or(col("source") == name).alias(name) for name in sources)
    )
    return flags.groupBy(*sources).agg(
        count("*").alias("images"), F.min("image_id").alias("example_id")
    )
