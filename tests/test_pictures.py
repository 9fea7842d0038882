"""Tests for image decoding, cleaning, preprocessing and embedding. The corrupt files are synthetic."""

import json
import struct
import zlib
from hashlib import md5

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallsight.functions.codecs import ImageDecodeError, decode, encode_png
from stallsight.functions.pixels import flip_and_rotate
from stallsight.operators.embedding import OnnxModel
from stallsight.plans import imports, pictures, search
from stallsight.plans.site_sql import TRAINING_SET_SQL, VECTOR_INDEX_SQL
from stallsight.sources.sinks import current_version_path, read_output
from tests import picture_files as slow
from tests.picture_files import (
    MEANS,
    STDS,
    bmp,
    chunk,
    make_noise_image,
    png,
    decode_readable_images,
)
from tests.support import (
    all_distances,
    assert_same_rows,
    timestamp_at,
    index_by_key,
    load,
    to_matrix,
    run_sql,
    load_saved_layer,
    read_part_files,
    tuples,
    write_tables,
)

IMAGES = {
    "dot": make_noise_image(1, 1),
    "odd": make_noise_image(49, 20),
    "tall": make_noise_image(9, 31),
    "large": make_noise_image(300, 270),
    "strip": make_noise_image(600, 2),
    "half": make_noise_image(257, 256),
}
IMAGES["plain"] = np.full((7, 5, 3), (10, 200, 255), dtype=np.uint8)
OTHER_FILES = {
    "cut.jpg": png(make_noise_image(4, 4))[:-1],
    "null.jpg": None,
    "upper.JPG": png(make_noise_image(2, 2)),
    ".hidden.png": png(make_noise_image(2, 2)),
    "_kept.gif": bmp(make_noise_image(2, 2)),
    "scan.tiff": b"",
}


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory, tiny_dir) -> str:
    contents = {
        f"{name}.jpg": bmp(pixels) for name, pixels in IMAGES.items()
    } | OTHER_FILES
    requests = [
        (i, timestamp_at(0), None, "similar_images", None, content, None)
        for i, content in enumerate(contents.values())
    ]
    return write_tables(
        tmp_path_factory.mktemp("pictures"),
        products=[(0, "p", "name", "Root", "text", "1", "town")],
        product_images=[
            (i, image_id, "p")
            for i, image_id in enumerate(
                [*IMAGES, "cut", "null", "upper", "scan", ".hidden"]
            )
        ],
        image_files=[
            (name, timestamp_at(0), content) for name, content in contents.items()
        ],
        search_requests=requests[:9] * 2,
        model_weights=load(tiny_dir, "model_weights"),
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    width=st.integers(1, 12),
    height=st.integers(1, 12),
    samples=st.integers(1, 4),
    filters=st.lists(st.integers(0, 4), min_size=1, max_size=5),
    coarse=st.booleans(),
)
def test_decodes_png_with_any_row_filters(width, height, samples, filters, coarse):
    pixels = make_noise_image(width, height, samples) // (64 if coarse else 1)
    image = decode(png(pixels, filters))
    assert image.mode == ["L", "LA", "RGB", "RGBA"][samples - 1]
    np.testing.assert_array_equal(
        image.pixels, pixels[:, :, [0, 1, 2] if samples > 2 else [0, 0, 0]]
    )
    np.testing.assert_array_equal(decode(encode_png(image.pixels)).pixels, image.pixels)


def test_decodes_palette_png_and_bmp():
    palette = make_noise_image(5, 1)[0]
    indices = make_noise_image(6, 4, 1) % 5
    np.testing.assert_array_equal(
        decode(png(indices, [1, 4], palette)).pixels, palette[indices[:, :, 0]]
    )
    for width in range(1, 6):
        for top_down in (False, True):
            np.testing.assert_array_equal(
                decode(bmp(make_noise_image(width, 3), top_down)).pixels,
                make_noise_image(width, 3),
            )


@pytest.mark.parametrize(
    "content",
    [png(make_noise_image(3, 3), [4]), bmp(make_noise_image(3, 3))],
    ids=["png", "bmp"],
)
def test_corrupt_input_raises_only_image_decode_error(content):
    for offset in range(len(content)):
        with pytest.raises(ImageDecodeError):
            decode(content[:offset])
        for value in (0, 128, 255):
            try:
                assert (
                    decode(
                        content[:offset] + bytes([value]) + content[offset + 1 :]
                    ).pixels.shape[2]
                    == 3
                )
            except ImageDecodeError:
                pass


def test_decodes_very_large_valid_image():
    side, compressor = 16_385, zlib.compressobj(1)
    data = (
        b"".join(compressor.compress(bytes(1 + side)) for _ in range(side))
        + compressor.flush()
    )
    header = chunk(b"IHDR", struct.pack(">IIBBBBB", side, side, 8, 0, 0, 0, 0))
    assert decode(
        b"\x89PNG\r\n\x1a\n" + header + chunk(b"IDAT", data) + chunk(b"IEND", b"")
    ).size == (side, side)


def test_rejects_implausible_header_dimensions():
    header = chunk(b"IHDR", struct.pack(">IIBBBBB", 2**31, 2**31, 8, 6, 0, 0, 0))
    with pytest.raises(ImageDecodeError, match="implausible"):
        decode(b"\x89PNG\r\n\x1a\n" + header + chunk(b"IEND", b""))


def test_decoded_sample_files_match_jvm_decoder(spark, small_dir, tmp_path):
    decoded = index_by_key(pictures.image_decode_rgb(spark, small_dir), "file_name")
    files = load(small_dir, "image_files").to_pylist()
    assert len(decoded) == len(files)
    assert {row["mode"] for row in decoded.values()} == {
        "RGB",
        "RGBA",
        "L",
        "LA",
        "P",
        None,
    }
    for i, row in enumerate(files):
        (tmp_path / str(i)).write_bytes(row["content"] or b"?")
    for image in (
        spark.read.format("image").load(str(tmp_path)).select("image.*").collect()
    ):
        actual = decoded[files[int(image.origin.rsplit("/", 1)[1])]["file_name"]]
        assert (actual["width"] or -1, actual["height"] or -1) == (
            image.width,
            image.height,
        )
        # The JVM applies a gamma curve to greyscale images with alpha.
        if actual["readable"] and actual["mode"] != "LA":
            jvm_pixels = np.frombuffer(image.data, np.uint8).reshape(
                image.height, image.width, -1
            )
            rgb = jvm_pixels[:, :, [2, 1, 0] if image.nChannels > 1 else [0, 0, 0]]
            assert actual["rgb_md5"] == md5(rgb.tobytes()).hexdigest()


def test_cleaning_letterboxes_images_and_reports_skipped_files(spark, site, out):
    pictures.image_folder_clean(spark, site, out, size=16)
    thumbnails = index_by_key(read_output(spark, f"{out}/cleaned_images"), "file_name")
    assert decode(thumbnails["odd.jpg"]["content"]).size == (16, 16)
    actual = index_by_key(pictures.image_folder_clean(spark, site, out), "file_name")
    stored = index_by_key(read_output(spark, f"{out}/cleaned_images"), "file_name")
    assert (
        set(actual)
        == set(stored)
        == {f"{name}.jpg" for name in IMAGES}
        | {"cut.jpg", "null.jpg", "upper.JPG", "_kept.gif"}
    )

    geometries = {
        "dot": (256, 256, 0, 0),
        "odd": (255, 104, 0, 76),
        "tall": (74, 256, 91, 0),
        "large": (256, 230, 0, 13),
    }
    for name, (width, height, left, top) in geometries.items():
        row = actual[f"{name}.jpg"]
        assert list(row.values())[1:6] == ["ok", width, height, left, top]
        canvas = np.zeros((256, 256, 3))
        canvas[top : top + height, left : left + width] = slow.resize_pixels(
            IMAGES[name], width, height, slow.lanczos_weight, rounded=True
        )
        np.testing.assert_allclose(
            decode(stored[f"{name}.jpg"]["content"]).pixels, canvas, atol=2
        )
        np.testing.assert_allclose(
            row["channel_means"], canvas.mean(axis=(0, 1)), atol=0.01
        )
        np.testing.assert_allclose(row["diagonal"], canvas[:, :, 1].diagonal(), atol=1)
    assert list(actual["strip.jpg"].values())[1:] == [
        "zero_size",
        256,
        0,
        0,
        128,
        None,
        None,
    ]
    assert list(actual["cut.jpg"].values())[1:] == ["unreadable"] + [None] * 6
    skipped = tuples(
        read_output(spark, f"{out}/skipped_images").dropna(), "file_name", "status"
    )
    assert skipped == [
        ("cut.jpg", "unreadable"),
        ("null.jpg", "unreadable"),
        ("strip.jpg", "zero_size"),
    ]


def test_missing_images(spark, site):
    reasons = {
        ".hidden": "no_file",
        "cut": "unreadable",
        "null": "unreadable",
        "scan": "no_file",
        "strip": "zero_size",
        "upper": "other_extension",
    }
    assert tuples(pictures.missing_images(spark, site)) == [
        (image_id, 0, f"cleaned_images/{image_id}.jpg", reason)
        for image_id, reason in reasons.items()
    ]


@pytest.mark.parametrize(("size", "with_values"), [(256, False), (224, True)])
def test_tensors_are_resized_and_normalized(spark, site, out, size, with_values):
    actual = index_by_key(
        pictures.image_tensor_prepare(
            spark, site, out, size=size, with_values=with_values
        ),
        "file_name",
    )
    assert set(actual) == {f"{name}.jpg" for name in IMAGES} | {
        "upper.JPG",
        ".hidden.png",
    }
    for name, pixels in IMAGES.items():
        resized = slow.resize_pixels(
            pixels, size, size, slow.triangle_weight, rounded=False
        )
        row = actual[f"{name}.jpg"]
        expected = (resized / 255 - MEANS) / STDS
        assert row["shape"] == [1, 3, size, size]
        np.testing.assert_allclose(
            row["channel_means"], expected.mean(axis=(0, 1)), atol=0.01
        )
        np.testing.assert_allclose(
            row["diagonal"], expected[:, :, 1].diagonal(), atol=0.02
        )
        if with_values:
            np.testing.assert_allclose(
                row["tensor"], expected.transpose(2, 0, 1).ravel(), atol=0.02
            )
    assert len(set(actual["plain.jpg"]["diagonal"])) == 1
    assert tuples(read_output(spark, f"{out}/unopened_images"), "file_name") == [
        ("cut.jpg",),
        ("null.jpg",),
        ("scan.tiff",),
    ]


def test_center_crop(spark, site):
    actual = index_by_key(
        pictures.image_center_crop(spark, site, with_pixels=True), "request_id"
    )
    assert set(actual) == set(range(len(IMAGES)))
    geometries = [
        (256, 256, 16, 16),
        (627, 256, 202, 16),
        (256, 881, 16, 328),
        (284, 256, 30, 16),
        (76800, 256, 38288, 16),
        (257, 256, 16, 16),
    ]
    assert [
        tuple(actual[request_id].values())[1:5] for request_id in range(6)
    ] == geometries
    for request_id, pixels in enumerate(list(IMAGES.values())[:4]):
        width, height, left, top = geometries[request_id]
        crop = slow.resize_pixels(
            pixels, width, height, slow.triangle_weight, rounded=False
        )[top : top + 224, left : left + 224]
        np.testing.assert_allclose(
            decode(actual[request_id]["content"]).pixels, crop, atol=1
        )
        np.testing.assert_allclose(
            actual[request_id]["channel_means"], crop.mean(axis=(0, 1)), atol=0.3
        )
        np.testing.assert_allclose(
            actual[request_id]["diagonal"], crop[:, :, 1].diagonal(), atol=1
        )


def test_positive_angle_rotates_counter_clockwise():
    np.testing.assert_array_equal(
        flip_and_rotate(make_noise_image(5, 5), False, 90),
        np.rot90(make_noise_image(5, 5)),
    )


def test_augmented_images_match_reference(spark, site):
    actual = index_by_key(
        pictures.image_augment(spark, site, for_training=True), "image_id", "epoch"
    )
    assert set(actual) == {(name, epoch) for name in IMAGES for epoch in (1, 2)}
    for (name, _), row in actual.items():
        expected = slow.turned(IMAGES[name], row["flipped"], row["angle"])
        np.testing.assert_array_equal(decode(row["content"]).pixels, expected)
        quadrants = [
            part
            for half in np.split(expected, [row["height"] // 2])
            for part in np.split(half, [row["width"] // 2], axis=1)
        ]
        np.testing.assert_allclose(
            row["quadrant_means"],
            [part.mean() if part.size else 0 for part in quadrants],
        )


def test_augmentation_sampling_is_uniform_and_reproducible(spark, small_dir):
    samples, same_seed_samples, other_seed_samples = (
        tuples(
            pictures.image_augment(spark, small_dir, seed=seed),
            "image_id",
            "epoch",
            "flipped",
            "angle",
        )
        for seed in (1, 1, 2)
    )
    flips, angles = np.array([row[2:] for row in samples], dtype=float).T
    assert samples == same_seed_samples != other_seed_samples
    assert (
        flips.mean() == pytest.approx(0.5, abs=0.06)
        and abs(np.corrcoef(flips, angles)[0, 1]) < 0.12
    )
    np.testing.assert_allclose(
        np.quantile(angles, [0, 0.25, 0.5, 0.75, 1]), [-10, -5, 0, 5, 10], atol=1
    )


def test_channel_statistics(spark, site):
    values = np.concatenate([pixels.reshape(-1, 3) for pixels in IMAGES.values()]) / 255
    normalized = (values - MEANS) / STDS
    expected = [
        {
            "channel": name,
            "pictures": len(IMAGES),
            "pixels": len(values),
            "mean_value": values[:, index].mean(),
            "std_value": values[:, index].std(),
            "normalized_mean": normalized[:, index].mean(),
            "normalized_std": normalized[:, index].std(),
        }
        for index, name in enumerate(["red", "green", "blue"])
    ]
    assert_same_rows(pictures.image_channel_stats(spark, site), expected)


def test_folder_input_includes_hidden_and_empty_files(spark, tmp_path):
    contents = {
        "a b é%20.PNG": png(make_noise_image(2, 3)),
        "_under.jpg": png(make_noise_image(2, 3)),
        ".dot.png": png(make_noise_image(2, 3)),
        "empty.jpg": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    listed = tuples(
        pictures.image_folder_listing(spark, "", str(tmp_path)),
        "file_name",
        "size_bytes",
        "cleanable",
        "is_first",
    )
    assert listed == sorted(
        (name, len(content), name[0] != ".", name[0] == ".")
        for name, content in contents.items()
    )
    cleaned = tuples(
        pictures.image_folder_clean(spark, "", folder=str(tmp_path)),
        "file_name",
        "status",
    )
    assert cleaned == [
        ("_under.jpg", "ok"),
        ("a b é%20.PNG", "ok"),
        ("empty.jpg", "unreadable"),
    ]


def test_embedding_extraction_and_json_round_trip(spark, site, out):
    weights, bias = load_saved_layer(site, "features")
    expected = [
        {
            "image_id": name,
            "embedding": (weights @ slow.compute_grid_features(pixels) + bias).tolist(),
        }
        for name, pixels in IMAGES.items()
    ]
    for _ in range(2):
        result_df = pictures.image_embeddings_extract(spark, site, out)
    assert_same_rows(read_output(spark, f"{out}/embeddings"), expected, 1e-5)
    json_dir = current_version_path(spark, f"{out}/embeddings_json")
    assert sorted(
        key for content in read_part_files(json_dir) for key in json.loads(content)
    ) == sorted(IMAGES)
    assert tuples(
        imports.embeddings_json_import(spark, "", folder=json_dir),
        "image_id",
        "embedding",
    ) == tuples(result_df)
    skipped = tuples(read_output(spark, f"{out}/skipped_samples"), "image_id", "reason")
    assert skipped == [
        (".hidden", "missing"),
        ("cut", "unreadable"),
        ("null", "unreadable"),
        ("scan", "missing"),
        ("upper", "missing"),
    ]


def test_image_class_scores(spark, tiny_dir):
    (feature_weights, feature_bias), (head_weights, head_bias) = load_saved_layer(
        tiny_dir, "features"
    ), load_saved_layer(tiny_dir, "head")
    images = decode_readable_images(
        load(tiny_dir, "image_files").to_pylist(), "file_name", "content"
    )
    actual = index_by_key(pictures.picture_class_scores(spark, tiny_dir), "image_id")
    assert set(actual) == {
        row["image_id"]
        for row in run_sql(tiny_dir, TRAINING_SET_SQL)
        if f"{row['image_id']}.jpg" in images
    }
    for image_id, row in actual.items():
        scores = (
            head_weights
            @ np.maximum(
                feature_weights @ slow.compute_grid_features(images[f"{image_id}.jpg"])
                + feature_bias,
                0,
            )
            + head_bias
        )
        np.testing.assert_allclose(row["scores"], scores, atol=1e-5)
        assert row["predicted_label"] == scores.argmax()


def brute_force_neighbors(
    data_dir: str, key_col: str, query_images: dict
) -> list[dict]:
    weights, bias = load_saved_layer(data_dir, "features")
    index = sorted(run_sql(data_dir, VECTOR_INDEX_SQL), key=lambda row: row["image_id"])
    queries = np.float32(
        [
            weights @ slow.compute_grid_features(slow.center_crop_square(pixels)) + bias
            for pixels in query_images.values()
        ]
    )
    return [
        {
            key_col: query_id,
            "rank": rank,
            "image_id": index[position]["image_id"],
            "distance": distances[position],
        }
        for query_id, distances in zip(
            query_images, all_distances(queries, to_matrix(index, "embedding"))
        )
        for rank, position in enumerate(np.argsort(distances, kind="stable")[:5], 1)
    ]


def test_image_search_matches_brute_force(spark, small_dir, out):
    requests = [
        row
        for row in load(small_dir, "search_requests").to_pylist()
        if row["endpoint"] == "similar_images"
    ]
    uploads = decode_readable_images(requests, "request_id", "image")
    expected = brute_force_neighbors(small_dir, "request_id", uploads)
    assert_same_rows(search.similar_images_search(spark, small_dir, out), expected)
    rejected = index_by_key(
        read_output(spark, f"{out}/unreadable_uploads"), "request_id"
    )
    assert set(rejected) == {row["request_id"] for row in requests} - set(uploads)


def test_folder_image_search_matches_brute_force(spark, awkward_dir):
    images = decode_readable_images(
        load(awkward_dir, "image_files").to_pylist(), "file_name", "content"
    )
    expected = brute_force_neighbors(awkward_dir, "file_name", images)
    assert_same_rows(search.folder_images_search(spark, awkward_dir), expected)


def make_mean_colour_onnx_model() -> bytes:
    """Build an ONNX model with a single pooling node by encoding its protobuf fields directly."""

    def encode_field(number: int, value: bytes | int) -> bytes:
        return (
            bytes([number << 3, value])
            if isinstance(value, int)
            else bytes([number << 3 | 2, len(value)]) + value
        )

    def encode_float_tensor(name: bytes) -> bytes:
        return encode_field(1, name) + encode_field(
            2, encode_field(1, encode_field(1, 1))
        )

    node = (
        encode_field(1, b"pictures")
        + encode_field(2, b"means")
        + encode_field(4, b"GlobalAveragePool")
    )
    graph = (
        encode_field(1, node)
        + encode_field(2, b"net")
        + encode_field(11, encode_float_tensor(b"pictures"))
        + encode_field(12, encode_float_tensor(b"means"))
    )
    return (
        encode_field(1, 8)
        + encode_field(7, graph)
        + encode_field(8, encode_field(2, 13))
    )


def test_custom_onnx_model(spark, site, tmp_path):
    (tmp_path / "net.onnx").write_bytes(make_mean_colour_onnx_model())
    model = OnnxModel(spark, str(tmp_path / "net.onnx"), length=3, size=32)
    actual = index_by_key(
        pictures.image_embeddings_extract(spark, site, model=model), "image_id"
    )
    np.testing.assert_allclose(
        actual["plain"]["embedding"],
        (IMAGES["plain"][0, 0] / 255 - MEANS) / STDS,
        atol=1e-4,
    )
    with pytest.raises(ValueError, match="gives 3 values"):
        search.similar_images_search(spark, site, model=model)


@pytest.mark.parametrize(
    ("units", "message"),
    [
        ([], "numbered"),
        ([(0, [0.0] * 48), (2, [0.0] * 48)], "numbered"),
        ([(0, [0.0] * 47)], "47 inputs"),
        ([(0, [float("nan")] * 48)], "finite"),
    ],
)
def test_rejects_malformed_weights(spark, tmp_path, units, message):
    data_dir = write_tables(
        tmp_path,
        model_weights=[
            (f"features.{unit}", "features", unit, 0.0, weights)
            for unit, weights in units
        ],
    )
    with pytest.raises(ValueError, match=message):
        pictures.image_embeddings_extract(spark, data_dir)
