"""Jobs that process uploaded images.

Each job reads the ``image_files`` table, or the files in ``folder`` if one is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from stallsight.functions.pixels import CROP_SIZE, IMAGE_SIZE
from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.functions.text import file_stem
from stallsight.operators import pictures
from stallsight.operators.embedding import ImageModel, classify, embed_images
from stallsight.operators.samples import find_missing_images, image_file_name
from stallsight.plans.site import CLEANED_IMAGES, Site
from stallsight.sources.embedding_files import write_embedding_files
from stallsight.sources.folders import (
    is_valid_file_name,
    read_image_folder,
    write_folder,
)
from stallsight.sources.sinks import read_output, write_table
from stallsight.sources.weights import read_layer
from stallsight.workspace import (
    SizedDataFrame,
    materialize,
    resolve_output_folder,
    materialize_with_stats,
)


def image_folder_listing(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the image folder and flag files eligible for cleaning and inspection, based on file name only."""
    site = Site(spark, data_dir)
    return pictures.list_folder(
        site.table("image_files") if folder is None else site.picture_files(folder)
    )


def image_decode_rgb(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Decode every file to RGB, regardless of file name, and flag those that are not readable images."""
    metadata = pictures.describe_images(
        Site(spark, data_dir).picture_files(folder).select("file_name", "content")
    )
    return metadata.select(
        "file_name",
        col("error").isNull().alias("readable"),
        "mode",
        "width",
        "height",
        "rgb_md5",
    )


def image_folder_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    size: int = IMAGE_SIZE,
) -> DataFrame:
    """Letterbox uploads into square RGB images, preserving aspect ratio and padding with black.

    ``cleaned_images`` stores each image as PNG ``content`` under its original ``file_name``. Files that
    fail have null content there and are listed with their error in ``skipped_images``.
    """
    out = resolve_output_folder(spark, out_dir)
    files = (
        Site(spark, data_dir)
        .picture_files(folder)
        .filter(pictures.is_cleanable(col("file_name")))
    )
    cleaned = write_table(pictures.letterbox(files, size), f"{out}/{CLEANED_IMAGES}")
    write_table(
        pictures.select_unreadable(cleaned, "file_name", "status"),
        f"{out}/skipped_images",
    )
    return cleaned.select(
        "file_name",
        "status",
        "new_width",
        "new_height",
        "pad_left",
        "pad_top",
        "channel_means",
        "diagonal",
    )


def cleaned_folder_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    size: int = IMAGE_SIZE,
    cleaned: str | None = None,
) -> DataFrame:
    """Export cleaned images as files for external tools, then read them back and return a per-file summary.

    File names are preserved, and the extension determines the format (JPEG, PNG, BMP or GIF). Images are written
    to ``files`` in the current version of ``cleaned_folder``, which other jobs accept as ``folder``. Skipped files
    are listed in ``unexported_images``. Runs ``image_folder_clean`` first and writes its outputs, unless
    ``cleaned`` points to the output of a previous run.
    """
    out = resolve_output_folder(spark, out_dir)
    if cleaned is None:
        image_folder_clean(spark, data_dir, out, folder, size)
    file_name_error = when(
        ~is_valid_file_name(col("file_name")), "no file can have this name"
    )
    images = read_output(spark, f"{cleaned or out}/{CLEANED_IMAGES}").select(
        "file_name", "content", "error"
    )
    images = images.withColumn("error", coalesce("error", file_name_error))
    write_table(
        pictures.select_unreadable(images, "file_name"), f"{out}/unexported_images"
    )
    export_dir = write_folder(
        pictures.convert_to_extension_format(pictures.filter_readable(images)),
        f"{out}/cleaned_folder",
    )
    return pictures.summarize_files(
        read_image_folder(spark, export_dir).drop("modified_at")
    ).drop("error")


def missing_images(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    size: int = IMAGE_SIZE,
) -> DataFrame:
    """List the samples that would have no cleaned image at training time, with the reason for each."""
    site = Site(spark, data_dir)
    file_name = col("file_name")
    cleanable = site.picture_files(folder).filter(pictures.is_cleanable(file_name))
    files = cleanable.select(file_name, file_stem(file_name).alias("stem"), "content")
    return find_missing_images(
        site.samples, pictures.check_letterbox(files, size), CLEANED_IMAGES
    )


def image_tensor_prepare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    size: int = IMAGE_SIZE,
    with_values: bool = False,
) -> DataFrame:
    """Resize and normalise each image for model input, without preserving aspect ratio.

    ``with_values`` includes the full ``tensor`` in the output. Unreadable files are listed in ``unopened_images``.
    """
    files = (
        Site(spark, data_dir)
        .picture_files(folder)
        .filter(pictures.is_inspectable(col("file_name")))
    )
    files = files.select("file_name", "content")
    tensors = pictures.prepare_tensors(files, size, with_values)
    # Full tensors are too large to materialize, so in that case decode the files again to find the unreadable ones.
    decoded = pictures.describe_images(files) if with_values else materialize(tensors)
    write_table(
        pictures.select_unreadable(decoded, "file_name"),
        f"{resolve_output_folder(spark, out_dir)}/unopened_images",
    )
    return pictures.filter_readable(tensors if with_values else decoded)


def image_center_crop(
    spark: SparkSession,
    data_dir: str,
    size: int = IMAGE_SIZE,
    crop: int = CROP_SIZE,
    with_pixels: bool = False,
) -> DataFrame:
    """Resize the shorter side of each uploaded query image to ``size`` and apply a center crop.

    ``with_pixels`` includes the cropped image as PNG ``content``.
    """
    crops = Site(spark, data_dir).map_uploads(
        lambda uploads: pictures.center_crop(uploads, size, crop, with_pixels)
    )
    return pictures.filter_readable(crops)


def image_augment(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    epochs: int = 2,
    seed: int = DEFAULT_SEED,
    for_training: bool = False,
) -> DataFrame:
    """Augment each training image once per epoch with a reproducible random flip and small rotation.

    ``for_training`` includes each augmented image's ``label`` and PNG ``content``.
    """
    site = Site(spark, data_dir)
    augmented = pictures.map_sample_images(
        site.image_labels,
        site.picture_files(folder),
        lambda files: pictures.augment(files, epochs, seed, for_training),
    )
    extra_cols = ("label", "content") if for_training else ()
    return augmented.select(
        "image_id",
        "epoch",
        "width",
        "height",
        "flipped",
        "angle",
        "quadrant_means",
        *extra_cols,
    )


def image_channel_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute per-channel statistics over all training images, for checking the normalisation constants."""
    site = Site(spark, data_dir)
    channel_sums = pictures.filter_readable(
        pictures.sum_channels(site.picture_files(folder).select("file_name", "content"))
    )
    sample_file_names = site.samples.select(
        image_file_name(col("image_id")).alias("file_name")
    )
    return pictures.compute_channel_statistics(
        channel_sums.join(sample_file_names, "file_name", "semi")
    )


def embed_samples(
    samples: DataFrame | SizedDataFrame, files: DataFrame, model: ImageModel
) -> DataFrame:
    """Return the samples that have an image file, each with its ``embedding``, or an ``error`` on failure."""
    return pictures.map_sample_images(
        samples, files, lambda matched_files: embed_images(matched_files, model)
    )


def write_skipped_samples(
    samples: SizedDataFrame, processed: DataFrame, out: str
) -> None:
    """Write the samples whose image file was missing or unreadable during processing to ``skipped_samples``."""
    statuses = processed.select("image_id", lit("unreadable").alias("reason"), "error")
    joined = (
        samples.frame.select("image_id")
        .join(statuses, "image_id", "left")
        .fillna("missing", "reason")
    )
    write_table(
        joined.filter((col("reason") == "missing") | col("error").isNotNull()),
        f"{out}/skipped_samples",
    )


def write_embeddings(
    samples: DataFrame,
    files: DataFrame,
    model: ImageModel,
    out: str,
    table_name: str = "embeddings",
) -> DataFrame:
    """Write the samples' image embeddings to ``table_name`` and list failed samples in ``skipped_samples``."""
    samples = materialize_with_stats(samples)
    embedded = materialize(embed_samples(samples, files, model))
    write_skipped_samples(samples, embedded, out)
    vectors = pictures.filter_readable(embedded)
    write_embedding_files(vectors, f"{out}/embeddings_json")
    return write_table(vectors, f"{out}/{table_name}")


def image_embeddings_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    model: ImageModel | None = None,
    cleaned: str | None = None,
    weights: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Extract an embedding for each training image using the saved model without its head, or ``model`` if given.

    Writes ``embeddings``, which search jobs can load as their index via ``reuse``, and the ``embeddings_json``
    export. Missing or unreadable images are listed in ``skipped_samples``.
    """
    site = Site(spark, data_dir, reuse, weights=weights)
    files = site.picture_files(folder, cleaned)
    model = site.image_model(model)
    return write_embeddings(
        site.samples.select("image_id"),
        files,
        model,
        resolve_output_folder(spark, out_dir),
    )


def picture_class_scores(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cleaned: str | None = None,
    weights: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Compute class scores for each training image using the saved model, including its classification head."""
    site = Site(spark, data_dir, reuse, weights=weights)
    model = site.image_model()
    head = read_layer(site.table("model_weights"), "head", inputs=model.length)
    embedded = pictures.filter_readable(
        embed_samples(site.image_labels, site.picture_files(folder, cleaned), model)
    )
    return classify(embedded, head).select(
        "image_id", "label", "scores", "predicted_label", "confidence"
    )
