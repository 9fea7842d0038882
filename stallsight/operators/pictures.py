"""DataFrame operators for image files. Files are decoded in the stage that reads them, and only results are joined."""

from collections.abc import Callable, Iterator, Sequence
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    replace,
    sequence,
    sqrt,
    startswith,
    struct,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallsight.functions import jvm
from stallsight.functions.codecs import (
    DecodedImage,
    ImageDecodeError,
    decode,
    encode_png,
)
from stallsight.functions.pixels import (
    CHANNEL_MEANS,
    CHANNEL_STDS,
    CHANNELS,
    CROP_SIZE,
    IMAGE_SIZE,
    Resizer,
    bilinear,
    channel_means,
    channel_sums,
    crop_geometry,
    flip_and_rotate,
    green_diagonal,
    lanczos,
    letterbox_geometry,
    quadrant_means,
    to_tensor,
)
from stallsight.functions.seeded import DEFAULT_SEED, uniform
from stallsight.functions.text import file_extension, file_stem
from stallsight.operators import joins
from stallsight.operators.samples import image_file_name
from stallsight.workspace import SizedDataFrame, materialize_with_stats

# File extensions accepted by the cleaning and inspection jobs.
CLEANABLE_EXTENSIONS = ("png", "jpg", "jpeg", "bmp", "gif")
INSPECTABLE_EXTENSIONS = ("png", "jpg", "jpeg", "bmp", "tiff")

# Magic bytes that identify each file format.
FORMAT_SIGNATURES = {
    "JPEG": b"\xff\xd8\xff",
    "PNG": b"\x89PNG",
    "BMP": b"BM",
    "GIF": b"GIF8",
}

FLIP_PROBABILITY = 0.5
MAX_ROTATION_DEGREES = 10.0

# Matches the hex-encoded header of a non-interlaced PNG with 8 bits per sample, or of an uncompressed 24-bit BMP.
_PLAIN_PNG_OR_BMP_PATTERN = (
    "^(89504E47.{40}08.{6}00|424D.{52}180000000000|424D.{24}0C000000.{12}1800)"
)
_IMAGES_PER_BATCH = 128
_GEOMETRY_SCHEMA = "new_width int, new_height int, pad_left int, pad_top int"


def map_images(
    files: DataFrame,
    image_fn: Callable[..., object],
    fields: str,
    arg_columns: Sequence[str] = (),
    together: Callable[[list], Sequence] | None = None,
) -> DataFrame:
    """Decode ``content`` and replace it with ``fields`` computed from the image, plus an ``error`` column.

    Rows that fail to decode are kept, with null fields and the reason in ``error``.

    Args:
        files: rows with file bytes in ``content``; other columns are passed through.
        image_fn: maps a decoded image, followed by the row's ``arg_columns`` values, to a tuple of field values.
        fields: DDL schema of the new columns.
        arg_columns: columns whose values are passed to ``image_fn``.
        together: if given, converts a batch of ``image_fn`` results into one column per field.
    """
    passthrough = [name for name in files.columns if name != "content"]
    schema = StructType(
        [
            *(files.schema[name] for name in passthrough),
            *StructType.fromDDL(f"{fields}, error string"),
        ]
    )
    field_types = to_arrow_schema(schema).types[len(passthrough) : -1]
    names = schema.names

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        results, result_indices, errors = [], [], []
        for content, *values in zip(
            *(batch[name].to_pylist() for name in ("content", *arg_columns))
        ):
            try:
                image = decode(content)
            except ImageDecodeError as error:
                result_indices.append(None)
                errors.append(str(error))
            else:
                result_indices.append(len(results))
                errors.append(None)
                results.append(image_fn(image, *values))
        columns = (
            (together or _rows_to_columns)(results)
            if results
            else [[]] * len(field_types)
        )
        take_indices = pa.array(result_indices, pa.int32())
        arrays = [
            pa.array(column, dtype).take(take_indices)
            for column, dtype in zip(columns, field_types, strict=True)
        ]
        return pa.record_batch(
            [
                *(batch[name] for name in passthrough),
                *arrays,
                pa.array(errors, pa.string()),
            ],
            names=names,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _IMAGES_PER_BATCH):
                yield process_batch(batch.slice(start, _IMAGES_PER_BATCH))

    content = col("content")
    needs_jvm = (octet_length(content) > 0) & ~F.hex(substring(content, 1, 34)).rlike(
        _PLAIN_PNG_OR_BMP_PATTERN
    )
    decodable = when(
        needs_jvm, jvm.decode_image(files.sparkSession, content)
    ).otherwise(content)
    return files.withColumn("content", decodable).mapInArrow(process_partition, schema)


def _rows_to_columns(rows: list[tuple]) -> list[tuple]:
    return list(zip(*rows))


def filter_readable(results: DataFrame) -> DataFrame:
    """Return the rows of an image operator's output that decoded successfully."""
    return results.where(col("error").isNull()).drop("error")


def select_unreadable(results: DataFrame, *id_columns: Column | str) -> DataFrame:
    """Select ``id_columns`` and ``error`` for the rows that failed to decode."""
    return results.where(col("error").isNotNull()).select(*id_columns, "error")


def is_cleanable(name: Column) -> Column:
    """Check whether the cleaning job accepts a file, based only on its name."""
    return ~name.startswith(".") & _has_extension(name, CLEANABLE_EXTENSIONS)


def is_inspectable(name: Column) -> Column:
    """Check whether the inspection job accepts a file, based only on its name. Hidden files are included."""
    return _has_extension(name, INSPECTABLE_EXTENSIONS)


def _has_extension(name: Column, extensions: Sequence[str]) -> Column:
    return name.rlike(r"(?i)\.(?:{})\z".format("|".join(extensions)))


def list_folder(files: DataFrame) -> DataFrame:
    """List each file's name parts, size and eligibility. ``is_first`` flags the first inspectable file by name."""
    name = col("file_name")
    first_inspectable = files.where(is_inspectable(name)).select(F.min(name)).scalar()
    return files.select(
        name,
        file_stem(name).alias("stem"),
        file_extension(name).alias("extension"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        is_cleanable(name).alias("cleanable"),
        is_inspectable(name).alias("inspectable"),
        name.eqNullSafe(first_inspectable).alias("is_first"),
    )


def map_sample_images(
    samples: DataFrame | SizedDataFrame,
    files: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply an image ``operator`` to each sample's file. Samples without a file are dropped.

    A small enough sample table is broadcast. Otherwise a Bloom filter selects the candidate files,
    which are processed without shuffling their content, and the results are joined to the samples.
    """
    samples = materialize_with_stats(samples)
    image_id = file_stem(col("file_name"))
    images = files.where(col("file_name") == image_file_name(image_id)).select(
        image_id.alias("image_id"), "content"
    )
    if samples.size <= joins.BROADCAST_BYTES:
        return operator(images.join(broadcast(samples.frame), "image_id"))
    return joins.shuffle_join(
        samples.frame,
        operator(joins.bloom_prefilter(images, samples, "image_id")),
        ["image_id"],
    )


def describe_images(files: DataFrame) -> DataFrame:
    """Decode to RGB and add the stored colour ``mode``, the size and the MD5 of the RGB bytes."""

    def describe(image: DecodedImage) -> tuple:
        return (
            image.mode,
            *image.size,
            md5(image.pixels, usedforsecurity=False).hexdigest(),
        )

    return map_images(
        files, describe, "mode string, width int, height int, rgb_md5 string"
    )


def _with_letterbox_status(letterboxed: DataFrame) -> DataFrame:
    is_zero_size = least("new_width", "new_height") == 0
    status = (
        when(col("error").isNotNull(), "unreadable")
        .when(is_zero_size, "zero_size")
        .otherwise("ok")
    )
    error = when(is_zero_size, "one side shrinks to no pixels").otherwise(col("error"))
    return letterboxed.withColumns({"status": status, "error": error})


def check_letterbox(files: DataFrame, size: int = IMAGE_SIZE) -> DataFrame:
    """Compute the geometry and ``status`` that ``letterbox`` would return, without resampling."""

    def compute_geometry(image: DecodedImage) -> tuple:
        return letterbox_geometry(*image.size, size)

    return _with_letterbox_status(map_images(files, compute_geometry, _GEOMETRY_SCHEMA))


def letterbox(files: DataFrame, size: int = IMAGE_SIZE) -> DataFrame:
    """Resize each image, preserving aspect ratio, centre it on a black square and store it as PNG ``content``.

    ``status`` is ``ok``, ``unreadable``, or ``zero_size`` if one side would shrink to zero pixels.
    """
    resize = Resizer(lanczos)

    def resize_and_pad(image: DecodedImage) -> tuple:
        geometry = width, height, left, top = letterbox_geometry(*image.size, size)
        if not width or not height:
            return *geometry, None, None, None
        canvas = np.zeros((size, size, 3), dtype=np.uint8)
        canvas[top : top + height, left : left + width] = resize(
            image.pixels, width, height
        )
        return (
            *geometry,
            channel_means(canvas),
            green_diagonal(canvas),
            encode_png(canvas),
        )

    fields = f"{_GEOMETRY_SCHEMA}, channel_means array<double>, diagonal array<int>, content binary"
    return _with_letterbox_status(map_images(files, resize_and_pad, fields))


def convert_to_extension_format(cleaned: DataFrame) -> DataFrame:
    """Convert PNG ``content`` to the format indicated by the ``file_name`` extension."""
    target_format = replace(
        upper(file_extension(col("file_name"))), lit("JPG"), lit("JPEG")
    )
    converted = jvm.convert_image(cleaned.sparkSession, col("content"), target_format)
    return cleaned.withColumn(
        "content", when(target_format == "PNG", col("content")).otherwise(converted)
    )


def summarize_files(files: DataFrame) -> DataFrame:
    """Add each file's ``format`` (detected from magic bytes), size in bytes, image dimensions and colour summary."""

    def summarize(image: DecodedImage) -> tuple:
        return *image.size, channel_means(image.pixels), green_diagonal(image.pixels)

    content = col("content")
    formats = (
        when(startswith(content, lit(signature)), name)
        for name, signature in FORMAT_SIGNATURES.items()
    )
    with_metadata = files.withColumns(
        {
            "format": coalesce(*formats),
            "size_bytes": octet_length(content).cast("bigint"),
        }
    )
    return map_images(
        with_metadata,
        summarize,
        "width int, height int, channel_means array<double>, diagonal array<int>",
    )


def prepare_tensors(
    files: DataFrame, size: int = IMAGE_SIZE, with_values: bool = False
) -> DataFrame:
    """Resize each image to a normalised square tensor, ignoring aspect ratio, and add its ``shape`` and a summary.

    ``with_values`` also adds the full flattened channel-first ``tensor``, for use as model input.
    """
    resize = Resizer(bilinear)

    def prepare_tensor(image: DecodedImage) -> tuple:
        tensor = to_tensor(resize(image.pixels, size, size))
        means = tensor.mean(axis=(1, 2))
        diagonal = tensor[1].diagonal()
        summary = (
            [1, *tensor.shape],
            means.astype(np.float64),
            diagonal.astype(np.float64),
        )
        return (*summary, tensor.ravel()) if with_values else summary

    fields = "shape array<int>, channel_means array<double>, diagonal array<double>"
    return map_images(
        files,
        prepare_tensor,
        f"{fields}, tensor array<float>" if with_values else fields,
    )


def center_crop(
    files: DataFrame,
    size: int = IMAGE_SIZE,
    crop_size: int = CROP_SIZE,
    with_pixels: bool = False,
) -> DataFrame:
    """Resize the shorter side to ``size`` and take a square centre crop of side ``crop_size``.

    Only the cropped region is resampled, so an extreme aspect ratio costs no more than a square image.
    ``with_pixels`` also adds the cropped image as PNG ``content``.
    """
    if not 0 < crop_size <= size:
        raise ValueError("the crop must fit inside the scaled picture")
    resize = Resizer(bilinear)

    def crop_image(image: DecodedImage) -> tuple:
        geometry = width, height, left, top = crop_geometry(
            *image.size, size, crop_size
        )
        pixels = resize(
            image.pixels,
            width,
            height,
            range(left, left + crop_size),
            range(top, top + crop_size),
        )
        summary = *geometry, channel_means(pixels), green_diagonal(pixels)
        return (*summary, encode_png(pixels)) if with_pixels else summary

    fields = (
        "resized_width int, resized_height int, crop_left int, crop_top int, "
        "channel_means array<double>, diagonal array<int>"
    )
    return map_images(
        files, crop_image, f"{fields}, content binary" if with_pixels else fields
    )


def random_augmentation_params(num_epochs: int, seed: int = DEFAULT_SEED) -> Column:
    """Generate ``flipped`` and ``angle`` for each ``epoch``, determined only by seed, epoch and ``image_id``."""
    if num_epochs < 1:
        raise ValueError("epochs must be at least 1")

    def sample_params(epoch: Column) -> Column:
        flip_rand, angle_rand = (
            uniform(seed, lit(salt), epoch, "image_id") for salt in ("flip", "turn")
        )
        angle = (2 * angle_rand - 1) * MAX_ROTATION_DEGREES
        return struct(
            epoch.alias("epoch"),
            (flip_rand < FLIP_PROBABILITY).alias("flipped"),
            angle.alias("angle"),
        )

    return transform(sequence(lit(1), lit(num_epochs)), sample_params)


def augment(
    samples: DataFrame,
    num_epochs: int,
    seed: int = DEFAULT_SEED,
    with_pixels: bool = False,
) -> DataFrame:
    """Generate one randomly flipped and rotated variant per epoch of each readable image, decoding it only once.

    ``with_pixels`` also adds the augmented image as PNG ``content``.
    """

    def apply_augmentation(image: DecodedImage, params: dict) -> dict:
        pixels = flip_and_rotate(image.pixels, params["flipped"], params["angle"])
        content = encode_png(pixels) if with_pixels else None
        return {**params, "quadrant_means": quadrant_means(pixels), "content": content}

    def generate_variants(image: DecodedImage, epoch_params: list[dict]) -> tuple:
        return *image.size, [
            apply_augmentation(image, params) for params in epoch_params
        ]

    fields = (
        "width int, height int, "
        "copies array<struct<epoch int, flipped boolean, angle double, quadrant_means array<double>, content binary>>"
    )
    with_params = samples.withColumn(
        "draws", random_augmentation_params(num_epochs, seed)
    )
    augmented = filter_readable(
        map_images(with_params, generate_variants, fields, ["draws"])
    )
    exploded = augmented.select("*", inline("copies")).drop("draws", "copies")
    return exploded if with_pixels else exploded.drop("content")


def sum_channels(files: DataFrame) -> DataFrame:
    """Add each image's number of ``pixels`` and its exact per-channel ``sums`` and sums of ``squares``."""

    def compute_sums(image: DecodedImage) -> tuple:
        pixels = image.pixels
        return (
            pixels.size // 3,
            channel_sums(pixels),
            channel_sums(np.square(pixels, dtype=np.uint16)),
        )

    return map_images(
        files, compute_sums, "pixels bigint, sums array<bigint>, squares array<bigint>"
    )


def compute_channel_statistics(image_sums: DataFrame) -> DataFrame:
    """Compute the per-channel mean and standard deviation over all pixels, before and after normalisation."""
    channels = (
        struct(
            lit(name).alias("channel"),
            lit(mean).alias("centre"),
            lit(std).alias("scale"),
            # Use decimals because sums over a whole catalogue overflow 64 bits.
            *(
                col(sum_column)[index].cast("decimal(28)").alias(sum_column)
                for sum_column in ("sums", "squares")
            ),
        )
        for index, (name, mean, std) in enumerate(
            zip(CHANNELS, CHANNEL_MEANS, CHANNEL_STDS)
        )
    )
    totals = (
        image_sums.select("pixels", inline(array(*channels)))
        .groupBy("channel", "centre", "scale")
        .agg(
            count("*").alias("pictures"),
            F.sum("pixels").alias("pixels"),
            (F.sum("sums").cast("double") / F.sum("pixels")).alias("level"),
            (F.sum("squares").cast("double") / F.sum("pixels")).alias("square"),
        )
    )
    mean = col("level") / 255
    std = sqrt(greatest(col("square") - col("level") * col("level"), lit(0.0))) / 255
    return totals.select(
        "channel",
        "pictures",
        "pixels",
        mean.alias("mean_value"),
        std.alias("std_value"),
        ((mean - col("centre")) / col("scale")).alias("normalized_mean"),
        (std / col("scale")).alias("normalized_std"),
    )
