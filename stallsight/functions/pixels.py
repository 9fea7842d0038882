"""Geometric transforms and colour statistics for a single RGB image, stored as ``(height, width, 3)`` uint8."""

import math
from collections.abc import Callable

import numpy as np

CHANNELS = ("red", "green", "blue")
# Per-channel mean and standard deviation that the image models were trained with.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

# Side lengths of a cleaned image and of the centre crop taken from a query image of that size.
IMAGE_SIZE = 256
CROP_SIZE = 224

# Maximum radius of any resampling filter, in pixels.
_FILTER_SUPPORT = 3
_BAND_SIZE = 32
_WEIGHT_CACHE_SIZE = 512


def lanczos(offsets: np.ndarray) -> np.ndarray:
    """Evaluate the three-lobe Lanczos filter."""
    weights = np.zeros_like(offsets)
    in_support = np.abs(offsets) < 3
    weights[in_support] = np.sinc(offsets[in_support]) * np.sinc(
        offsets[in_support] / 3
    )
    return weights


def bilinear(offsets: np.ndarray) -> np.ndarray:
    """Evaluate the bilinear (triangle) filter."""
    return np.maximum(1 - np.abs(offsets), 0)


class Resizer:
    """Resamples images with a given filter using matrix products. Weights are cached across images."""

    def __init__(self, kernel: Callable[[np.ndarray], np.ndarray]):
        self._kernel = kernel
        self._kept: dict[tuple, list[tuple[slice, np.ndarray]]] = {}

    def __call__(
        self,
        pixels: np.ndarray,
        width: int,
        height: int,
        columns: range | None = None,
        rows: range | None = None,
    ) -> np.ndarray:
        """Resize to ``width`` by ``height``. If ``columns`` or ``rows`` are given, compute only that region."""
        width_resized = self._resample(
            _transpose_image(pixels), width, columns or range(width)
        )
        return self._resample(
            _transpose_image(width_resized), height, rows or range(height)
        )

    def _resample(
        self, pixels: np.ndarray, target_size: int, output_range: range
    ) -> np.ndarray:
        """Resample the first axis to ``target_size``, rounding and clipping to uint8."""
        cache_key = (len(pixels), target_size, output_range)
        if cache_key not in self._kept:
            if len(self._kept) >= _WEIGHT_CACHE_SIZE:
                self._kept.clear()
            # When downsampling, each output band depends on only a small part of the source.
            band_size = _BAND_SIZE if len(pixels) > target_size else len(output_range)
            bands = (
                output_range[start : start + band_size]
                for start in range(0, len(output_range), band_size)
            )
            self._kept[cache_key] = [
                self._weights(len(pixels), target_size, band) for band in bands
            ]
        scanlines = pixels.reshape(len(pixels), -1)
        output_bands = [
            _to_uint8(weights @ scanlines[span].astype(np.float32))
            for span, weights in self._kept[cache_key]
        ]
        return np.concatenate(output_bands).reshape(len(output_range), -1, 3)

    def _weights(
        self, source_size: int, target_size: int, band: range
    ) -> tuple[slice, np.ndarray]:
        scale = source_size / target_size
        filter_scale = max(scale, 1.0)
        centers = (np.arange(band.start, band.stop) + 0.5) * scale
        support = _FILTER_SUPPORT * filter_scale
        span = slice(
            max(0, int(centers[0] - support)),
            min(source_size, math.ceil(centers[-1] + support)),
        )
        weights = self._kernel(
            (np.arange(span.start, span.stop) + 0.5 - centers[:, None]) / filter_scale
        )
        return span, (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)


def _transpose_image(pixels: np.ndarray) -> np.ndarray:
    """Transpose rows and columns one channel at a time, which is faster than copying three-byte pixels."""
    transposed = np.empty((pixels.shape[1], pixels.shape[0], 3), dtype=np.uint8)
    for channel in range(3):
        transposed[:, :, channel] = pixels[:, :, channel].T
    return transposed


def _to_uint8(values: np.ndarray) -> np.ndarray:
    values += 0.5
    return values.clip(0, 255, out=values).astype(np.uint8)


def letterbox_geometry(width: int, height: int, size: int) -> tuple[int, int, int, int]:
    """Return the width and height scaled to fit a square of ``size``, plus the left and top padding."""
    scale = size / max(width, height)
    new_width = int(width * scale)
    new_height = int(height * scale)
    return new_width, new_height, (size - new_width) // 2, (size - new_height) // 2


def crop_geometry(
    width: int, height: int, size: int, crop_size: int
) -> tuple[int, int, int, int]:
    """Return the width and height after scaling the shorter side to ``size``, plus the centre crop offsets."""
    shorter_side = min(width, height)
    new_width = size * width // shorter_side
    new_height = size * height // shorter_side
    return (
        new_width,
        new_height,
        round((new_width - crop_size) / 2),
        round((new_height - crop_size) / 2),
    )


def center_crop_square(pixels: np.ndarray) -> np.ndarray:
    """Return the region of the image covered by the centre crop, without resampling."""
    height, width, _ = pixels.shape
    side = math.ceil(min(width, height) * CROP_SIZE / IMAGE_SIZE)
    left = (width - side) // 2
    top = (height - side) // 2
    return pixels[top : top + side, left : left + side]


def flip_and_rotate(pixels: np.ndarray, flip: bool, angle: float) -> np.ndarray:
    """Optionally flip horizontally, then rotate counter-clockwise by ``angle`` degrees, filling corners with black."""
    return _pad_and_flatten(pixels, 3).take(
        _compute_source_indices(*pixels.shape[:2], flip, angle), axis=0
    )


def make_augmented_grid_fn(
    pixels: np.ndarray, grid_size: int
) -> Callable[[bool, float], np.ndarray]:
    """Return a reusable function that applies ``flip_and_rotate`` and then ``adaptive_avg_pool`` to the image.

    Padding to four channels packs each pixel into one uint32, which is much faster to copy than three bytes.
    """
    (height, width, _), packed_pixels = (
        pixels.shape,
        _pad_and_flatten(pixels, 4).view(np.uint32).ravel(),
    )

    def augment_and_pool(flip: bool, angle: float) -> np.ndarray:
        augmented = packed_pixels.take(
            _compute_source_indices(height, width, flip, angle)
        )
        return adaptive_avg_pool(
            augmented.view(np.uint8).reshape(height, width, 4), grid_size
        )

    return augment_and_pool


def _pad_and_flatten(pixels: np.ndarray, num_channels: int) -> np.ndarray:
    """Pad the image with a one-pixel black border and flatten it to one pixel per row."""
    padded = np.zeros(
        (pixels.shape[0] + 2, pixels.shape[1] + 2, num_channels), dtype=np.uint8
    )
    for channel in range(3):
        padded[1:-1, 1:-1, channel] = pixels[:, :, channel]
    return padded.reshape(-1, num_channels)


def _compute_source_indices(
    height: int, width: int, flip: bool, angle: float
) -> np.ndarray:
    """Map each pixel of the flipped and rotated image to its flat index in the padded source image."""
    cos = math.cos(math.radians(angle))
    sin = math.sin(math.radians(angle))
    x = np.arange(width) + 0.5 - width / 2
    y = np.arange(height)[:, None] + 0.5 - height / 2
    columns, rows = np.empty(
        (2, height, width), np.int32 if (height + 2) * (width + 2) < 2**31 else np.int64
    )
    np.add(cos * x, width / 2 + 1 - sin * y, out=columns, casting="unsafe").clip(
        0, width + 1, out=columns
    )
    np.add(sin * x, height / 2 + 1 + cos * y, out=rows, casting="unsafe").clip(
        0, height + 1, out=rows
    )
    rows *= width + 2
    rows += width + 1 - columns if flip else columns
    return rows


def normalize(channels: np.ndarray) -> np.ndarray:
    """Scale channel-first pixel values to [0, 1] and standardise each channel, in place."""
    for channel, mean, std in zip(channels, CHANNEL_MEANS, CHANNEL_STDS):
        channel -= 255 * mean
        channel /= 255 * std
    return channels


def to_tensor(pixels: np.ndarray) -> np.ndarray:
    """Convert an image to the normalised ``(3, height, width)`` float32 tensor that image models expect."""
    return normalize(pixels.transpose(2, 0, 1).astype(np.float32, order="C"))


def adaptive_avg_pool(pixels: np.ndarray, grid_size: int) -> np.ndarray:
    """Average-pool to a square grid and return the normalised values, flattened channel first. Cells may overlap."""
    height, width, _ = pixels.shape
    sum_dtype = np.min_scalar_type(255 * height)
    band_sums = np.stack(
        [
            pixels[span].sum(axis=0, dtype=sum_dtype)
            for span in _pooling_slices(height, grid_size)
        ]
    ).astype(np.int64)
    cell_sums = np.stack(
        [
            band_sums[:, span, :3].sum(axis=1)
            for span in _pooling_slices(width, grid_size)
        ],
        axis=1,
    )
    heights, widths = (
        [span.stop - span.start for span in _pooling_slices(size, grid_size)]
        for size in (height, width)
    )
    return normalize(cell_sums.transpose(2, 0, 1) / np.outer(heights, widths)).ravel()


def _pooling_slices(input_size: int, grid_size: int) -> list[slice]:
    return [
        slice(cell * input_size // grid_size, -(-(cell + 1) * input_size // grid_size))
        for cell in range(grid_size)
    ]


def channel_sums(values: np.ndarray) -> np.ndarray:
    """Return the sum of each channel."""
    return values.sum(axis=0, dtype=np.int64).sum(axis=0)


def channel_means(pixels: np.ndarray) -> np.ndarray:
    """Return the mean intensity of each channel."""
    return channel_sums(pixels) / (pixels.size // 3)


def green_diagonal(pixels: np.ndarray) -> np.ndarray:
    """Return the main diagonal of the green channel, as a cheap fingerprint of a square image."""
    return pixels[:, :, 1].diagonal().astype(np.int32)


def quadrant_means(pixels: np.ndarray) -> list[float]:
    """Return the mean intensity of the top-left, top-right, bottom-left and bottom-right quadrants (0 if empty)."""
    mid_row = pixels.shape[0] // 2
    mid_column = pixels.shape[1] // 2
    quadrants = (
        pixels[:mid_row, :mid_column],
        pixels[:mid_row, mid_column:],
        pixels[mid_row:, :mid_column],
        pixels[mid_row:, mid_column:],
    )
    return [int(quadrant.sum()) / max(quadrant.size, 1) for quadrant in quadrants]
