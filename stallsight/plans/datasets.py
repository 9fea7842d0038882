"""Jobs that build, check, split and batch the training set."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.functions.text import tokens
from stallsight.operators.joins import lookup_join
from stallsight.operators.labels import LabelEncoder
from stallsight.operators.samples import (
    align_by_position,
    to_training_format,
    inspect_samples,
    number_samples,
)
from stallsight.operators.splits import (
    BATCH_SIZE,
    assign_batches,
    profile_split,
    stratified_split,
    uniform_split,
)
from stallsight.operators.vector_index import attach_vectors
from stallsight.plans.site import Site
from stallsight.sources.sinks import (
    current_version_path,
    read_output,
    write_csv,
    write_table,
)
from stallsight.workspace import materialize, resolve_output_folder

TRAINING_SET_SCHEMA = "image_id string, product_id string, label int, sample_pos bigint"


def write_training_set(site: Site, out: str) -> None:
    """Write ``decoder``, the ``training_csv`` export and, last, the ``training_set`` table."""
    samples = number_samples(site.samples).select(
        "image_id", "product_id", "label", "sample_pos"
    )
    site.encoder.save(f"{out}/decoder")
    write_csv(to_training_format(samples), f"{out}/training_csv")
    write_table(samples, f"{out}/training_set")


def load_training_set(spark: SparkSession, out: str) -> DataFrame:
    """Load the saved training set. Raises ``FileNotFoundError`` if it does not exist."""
    return read_output(spark, f"{out}/training_set", TRAINING_SET_SCHEMA)


def write_splits(split_samples: DataFrame, out: str) -> None:
    """Export the train, validation and test sets to ``splits_csv``, partitioned by split."""
    write_csv(
        to_training_format(split_samples, "split"), f"{out}/splits_csv", ["split"]
    )


def load_splits(spark: SparkSession, out: str) -> DataFrame:
    """Load ``image_id``, ``label`` and ``split`` from the CSV files exported by ``write_splits``."""
    folder = current_version_path(spark, f"{out}/splits_csv")
    schema = "Image string, labels int, split string"
    return spark.read.csv(folder, schema, header=True, escape='"', multiLine=True).toDF(
        "image_id", "label", "split"
    )


def training_set_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Label each image with the class of its listing's root category.

    Writes ``training_set``, its ``training_csv`` export and the ``decoder``.
    """
    out = resolve_output_folder(spark, out_dir)
    write_training_set(Site(spark, data_dir, reuse), out)
    return load_training_set(spark, out)


def _build_positional_samples(site: Site) -> DataFrame:
    products = site.encoder.encode(site.product_roots).drop("root_category")
    aligned = align_by_position(products, site.table("product_images"))
    return aligned.select(
        "sample_pos",
        "image_id",
        "label",
        "product_id",
        col("image_row_pos").alias("matched_row_pos"),
    )


def training_set_positional(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reproduce the legacy training file, whose image ids were joined by row position, as ``legacy_training_csv``."""
    samples = materialize(
        _build_positional_samples(Site(spark, data_dir)).orderBy("sample_pos")
    )
    write_csv(
        to_training_format(samples),
        f"{resolve_output_folder(spark, out_dir)}/legacy_training_csv",
    )
    return samples


def positional_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare legacy training labels with the ground truth, counting matches, mismatches and unknowns per class."""
    site = Site(spark, data_dir)
    true_labels = site.samples.select("image_id", col("label").alias("true_label"))
    joined = lookup_join(
        _build_positional_samples(site).select("sample_pos", "image_id", "label"),
        true_labels,
        ["image_id"],
        "left",
    )
    counts = joined.groupBy("label").agg(
        count("*").alias("samples"),
        count_if(col("label") == col("true_label")).alias("right_label"),
        count_if(col("label") != col("true_label")).alias("wrong_label"),
        count_if(col("true_label").isNull()).alias("unknown_image"),
    )
    return site.encoder.decode(counts).select(
        "label", "root_category", *counts.columns[1:]
    )


def dataset_inspect(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index: int = 111,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build and write the training set, return a one-row summary of the output, and print every class to stderr."""
    out = resolve_output_folder(spark, out_dir)
    write_training_set(Site(spark, data_dir), out)
    return summarize_training_set(spark, out, index, seed)


def summarize_training_set(
    spark: SparkSession, out: str, index: int = 111, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a one-row summary of the training set in ``out``.

    Includes the sample and class counts, the first samples, the sample at ``index`` and a random sample.
    """
    summary = inspect_samples(load_training_set(spark, out), index, seed=seed)
    encoder = LabelEncoder.load(spark, f"{out}/decoder")
    for label, root_category in encoder.table.orderBy("label").toLocalIterator():
        print(
            f"encoder {root_category!r}: {label}, decoder {label}: {root_category!r}",
            file=sys.stderr,
        )
    return summary.select(
        "samples",
        lit(encoder.classes).cast("bigint").alias("classes"),
        *summary.columns[1:],
    )


def split_stratified(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the training set exactly 60/20/20, stratified by label, and export the splits as ``splits_csv``."""
    split_samples = stratified_split(
        Site(spark, data_dir).samples.select("image_id", "label"), seed
    )
    write_splits(split_samples, resolve_output_folder(spark, out_dir))
    return split_samples


def split_uniform(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the training set exactly 70/15/15, without stratification."""
    return uniform_split(
        Site(spark, data_dir).samples.select("image_id", "label"), seed
    )


def split_profile(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the train, validation and test class distributions of the stratified and uniform splits."""
    site = Site(spark, data_dir)
    samples = materialize(site.image_labels)
    stratified = profile_split(stratified_split(samples, seed)).withColumn(
        "policy", lit("stratified")
    )
    uniform = profile_split(uniform_split(samples, seed)).withColumn(
        "policy", lit("uniform")
    )
    return site.encoder.decode(stratified.union(uniform)).select(
        "policy",
        "split",
        "label",
        "root_category",
        "samples",
        "share_of_label",
        "share_of_split",
    )


def minibatch_assign(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 2,
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each sample of the stratified split a mini-batch and a position within it for every epoch."""
    split_samples = stratified_split(
        Site(spark, data_dir).samples.drop("product_id"), seed
    )
    return assign_batches(split_samples, epochs, batch_size, seed)


def multimodal_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Store each sample's vector, listing text, label and split as ``multimodal_dataset``, partitioned by split."""
    site = Site(spark, data_dir)
    texts = site.listings.select(
        "product_id", "product_name", "price", "product_description"
    )
    enriched = attach_vectors(
        lookup_join(stratified_split(site.samples, seed), texts, ["product_id"]),
        site.index,
        "left",
    )
    dataset = enriched.withColumn("tokens", tokens(col("product_description"))).select(
        "image_id",
        "product_id",
        "label",
        "split",
        "product_name",
        "price",
        "tokens",
        "embedding",
    )
    return write_table(
        dataset,
        f"{resolve_output_folder(spark, out_dir)}/multimodal_dataset",
        ["split"],
    )
