"""Tests that preprocessing an image once for multiple augmentations leaves the model inputs unchanged."""

import numpy as np
import pytest

from stallsight.functions.pixels import (
    flip_and_rotate,
    adaptive_avg_pool,
    make_augmented_grid_fn,
)


@pytest.mark.parametrize("shape", [(256, 256), (300, 7), (1, 1)])
def test_augmented_grid_matches_pooling_after_flip_and_rotate(shape):
    pixels = np.random.default_rng(0).integers(200, 256, (*shape, 3), dtype=np.uint8)
    grid_fn = make_augmented_grid_fn(pixels, 4)
    np.testing.assert_array_equal(
        grid_fn(True, 0.0), adaptive_avg_pool(pixels[:, ::-1], 4)
    )
    for flipped, angle in ((False, 0.0), (True, 9.7), (False, -3.1)):
        np.testing.assert_array_equal(
            grid_fn(flipped, angle),
            adaptive_avg_pool(flip_and_rotate(pixels, flipped, angle), 4),
        )
