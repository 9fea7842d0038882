"""Tests for the pre-trained convolutional backbone and the head trained on top of it."""

from itertools import product

import numpy as np
import pytest

from stallsight.operators.embedding import BACKBONE_BLOCKS, Backbone
from stallsight.plans.site import Site
from tests.picture_files import make_noise_image, png
from tests.support import timestamp_at, load, records


def naive_conv_relu(
    feature_maps: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    channels, size, _ = feature_maps.shape
    result = np.tile(bias.astype(np.float64)[:, None, None], (1, size // 2, size // 2))
    for y, x, channel, i, j in product(
        range(size // 2), range(size // 2), range(channels), range(3), range(3)
    ):
        row, column = 2 * y + i - 1, 2 * x + j - 1
        if 0 <= row < size and 0 <= column < size:
            result[:, y, x] += (
                weights[:, 9 * channel + 3 * i + j] * feature_maps[channel, row, column]
            )
    return np.maximum(result, 0)


def test_embeddings_match_naive_convolution(spark, tiny_dir):
    backbone = Backbone.load(Site(spark, tiny_dir).table("backbone_weights"))
    inputs = np.stack(
        [
            backbone.prepare(make_noise_image(width, height))
            for width, height in ((50, 37), (1, 1), (600, 2))
        ]
    )
    for feature_maps, embedding in zip(inputs, backbone.forward(inputs)):
        for name in BACKBONE_BLOCKS:
            feature_maps = naive_conv_relu(feature_maps, *backbone.layers[name])
        weights, bias = backbone.layers["features"]
        assert embedding == pytest.approx(
            weights @ feature_maps.mean(axis=(1, 2)) + bias, abs=1e-6
        )


def test_load_rejects_backbone_with_missing_block(spark, tiny_dir):
    with pytest.raises(ValueError, match="block2"):
        Backbone.load(
            Site(spark, tiny_dir).table("backbone_weights").filter("layer <> 'block2'")
        )


def make_striped_image(seed: int) -> bytes:
    """Return a PNG of noisy stripes (vertical for even seeds, horizontal for odd), indistinguishable by mean colour."""
    pixels = (
        make_noise_image(32, 32, seed=seed) // 4
        + (np.arange(32, dtype=np.uint8) // 2 % 2 * 160)[None, :, None]
    )
    return png(pixels.transpose(1, 0, 2) if seed % 2 else pixels)
