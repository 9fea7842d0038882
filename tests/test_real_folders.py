"""Tests for JPEG and GIF support and folder I/O on any file system. All images and corrupt files are synthetic."""

import os
from hashlib import md5
from pathlib import Path

import numpy as np
import pytest

from stallsight.operators.pictures import describe_images
from stallsight.plans import imports, pictures, search
from stallsight.sources.sinks import current_version_path, read_output
from stallsight.workspace import create_local_df
from tests.picture_files import bmp, make_noise_image, png
from tests.support import timestamp_at, index_by_key, load, tuples, vector, write_tables


def make_patch_image(seed: int) -> np.ndarray:
    """Generate an image of solid-colour patches, which lossy formats preserve well."""
    return make_noise_image(3, 2, seed=seed).repeat(24, axis=0).repeat(24, axis=1)


def encode_image(spark, pixels: np.ndarray, image_format: str) -> bytes:
    jvm = spark.sparkContext._jvm
    output_stream = jvm.java.io.ByteArrayOutputStream()
    input_stream = jvm.java.io.ByteArrayInputStream(png(pixels))
    assert jvm.javax.imageio.ImageIO.write(
        jvm.javax.imageio.ImageIO.read(input_stream), image_format, output_stream
    )
    return bytes(output_stream.toByteArray())


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount the test's temporary directory at a ViewFS URI that only Hadoop can resolve."""
    mount_table = md5(bytes(tmp_path)).hexdigest()
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./top", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/top"


def test_decoding_other_formats_matches_spark_image_source_and_rejects_corrupt_files(
    spark, tmp_path
):
    files = {
        fmt: encode_image(spark, make_patch_image(1), fmt)
        for fmt in ("jpeg", "gif", "tiff")
    }
    files["grey"] = encode_image(spark, make_patch_image(1)[:, :, :1], "jpeg")
    corrupt_files = {f"cut_{name}": content[:-60] for name, content in files.items()}
    corrupt_files |= {
        "zeros": bytes([0, 0, 8, 1, 0]),
        "raw": b"RAWRGB \0\0\0\1\0\0\0\1abc",
        "start": b"\xff\xd8\xff",
    }
    files_df = create_local_df(
        spark, (files | corrupt_files).items(), "name string, content binary"
    )
    actual = index_by_key(describe_images(files_df), "name")

    assert {name for name, row in actual.items() if row["error"]} == set(corrupt_files)
    assert [actual[name]["mode"] for name in files] == ["RGB", "P", "RGB", "L"]
    assert (
        actual["gif"]["rgb_md5"]
        == actual["tiff"]["rgb_md5"]
        == md5(make_patch_image(1)).hexdigest()
    )
    for name in "jpeg", "grey":
        (tmp_path / name).write_bytes(files[name])
        image = spark.read.format("image").load(str(tmp_path / name)).first().image
        pixels = np.frombuffer(image.data, np.uint8).reshape(48, 72, -1)[:, :, ::-1]
        assert (
            actual[name]["rgb_md5"]
            == md5(np.broadcast_to(pixels, (48, 72, 3)).tobytes()).hexdigest()
        )


def test_jpeg_and_gif_folder_is_cleaned_embedded_and_searched(
    spark, tiny_dir, tmp_path, out, mounted
):
    image_formats = {"a": "jpeg", "_b": "jpeg", "c": "gif", "d": "jpeg"}
    (tmp_path / "uploads").mkdir()
    for seed, (image_id, fmt) in enumerate(image_formats.items()):
        (tmp_path / "uploads" / f"{image_id}.jpg").write_bytes(
            encode_image(spark, make_patch_image(seed), fmt)
        )
    uploads = [
        encode_image(spark, make_patch_image(seed), "gif" if seed % 2 else "jpeg")
        for seed in range(4)
    ]
    data_dir = write_tables(
        tmp_path / "site",
        products=[(0, "p", "sofa", "Home", "sofa", "1", "town")],
        product_images=[(i, image_id, "p") for i, image_id in enumerate(image_formats)],
        model_weights=load(tiny_dir, "model_weights"),
        search_requests=[
            (i, timestamp_at(0), None, "similar_images", None, upload, None)
            for i, upload in enumerate(uploads)
        ],
    )
    result_df = search.catalogue_to_search_run(
        spark, data_dir, out, folder=f"{mounted}/uploads", k=1
    )
    assert tuples(result_df, "request_id", "image_id") == list(enumerate(image_formats))


def test_cleaned_image_export_format_matches_file_extension(spark, tmp_path, out):
    formats = {
        "a.jpg": "JPEG",
        "_b.JPEG": "JPEG",
        "é c.gif": "GIF",
        "d%20#?[*].png": "PNG",
        "12:30.Bmp": "BMP",
    }
    formats["n" * 251 + ".png"] = "PNG"
    uploads = [
        (name, timestamp_at(0), bmp(make_patch_image(seed)))
        for seed, name in enumerate([*formats, "x/y.png", "é" * 126 + ".png"])
    ]
    data_dir = write_tables(
        tmp_path / "site", image_files=[*uploads, ("broken.jpg", timestamp_at(0), b"?")]
    )
    pictures.cleaned_folder_export(spark, data_dir, out)
    exported = index_by_key(
        pictures.cleaned_folder_export(spark, data_dir, out, cleaned=out), "file_name"
    )

    folder = Path(current_version_path(spark, f"{out}/cleaned_folder"), "files")
    assert sorted(os.listdir(folder)) == sorted(exported) == sorted(formats)
    assert len(tuples(read_output(spark, f"{out}/unexported_images"))) == 3
    for name, cleaned_row in index_by_key(
        read_output(spark, f"{out}/cleaned_images"), "file_name"
    ).items():
        if row := exported.get(name):
            is_lossy = formats[name] in ("JPEG", "GIF")
            assert (row["format"], row["width"], row["height"]) == (
                formats[name],
                256,
                256,
            )
            assert row["size_bytes"] == (folder / name).stat().st_size
            assert row["channel_means"] == pytest.approx(
                cleaned_row["channel_means"], abs=2 * is_lossy
            )
            assert (
                np.abs(np.subtract(row["diagonal"], cleaned_row["diagonal"])).mean()
                <= 5 * is_lossy
            )


def test_hadoop_file_system_io_handles_hidden_and_empty_files(spark, tmp_path, mounted):
    (tmp_path / "in" / "_more").mkdir(parents=True)
    for name in "a.csv", "_b.csv", "_more/c.csv":
        (tmp_path / "in" / name).write_text(f"id,product_id\n{name},p\n")
    for name in "empty.csv", "_SUCCESS":
        (tmp_path / "in" / name).touch()
    files_df = pictures.image_folder_listing(spark, "-", f"{mounted}/in")
    assert tuples(files_df, "file_name", "size_bytes") == [
        ("_b.csv", 23),
        ("a.csv", 22),
        ("empty.csv", 0),
    ]
    images_df = imports.images_csv_read(spark, "-", folder=f"{mounted}/in")
    assert tuples(images_df, "image_id") == [("_b.csv",), ("_more/c.csv",), ("a.csv",)]
    data_dir = write_tables(
        tmp_path / "site",
        image_embeddings=[(2, "a", vector(1.0)), (1, "b", vector(2.0))],
    )
    embeddings_df = imports.embeddings_file_roundtrip(spark, data_dir, f"{mounted}/out")
    assert tuples(embeddings_df) == [("a", 1, vector(1.0)), ("b", 0, vector(2.0))]
