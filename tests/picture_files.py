"""Image encoders and naive reference implementations of the image operations, independent of the library's."""

import math
import struct
import zlib
from collections.abc import Sequence

import numpy as np

from stallsight.functions.codecs import ImageDecodeError, decode

MEANS = np.array([0.485, 0.456, 0.406])
STDS = np.array([0.229, 0.224, 0.225])


def make_noise_image(
    width: int, height: int, channels: int = 3, seed: int = 0
) -> np.ndarray:
    return np.random.default_rng([seed, width, height]).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png(
    values: np.ndarray, filters: Sequence[int] = (0,), palette: np.ndarray | None = None
) -> bytes:
    height, width, channels = values.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    data = bytearray()
    prev_row = [0] * (width * channels)
    for row_index, row in enumerate(values.reshape(height, -1).tolist()):
        filter_type = filters[row_index % len(filters)]
        data.append(filter_type)
        for i, value in enumerate(row):
            left, upper_left = (
                (row[i - channels], prev_row[i - channels]) if i >= channels else (0, 0)
            )
            estimate = left + prev_row[i] - upper_left
            paeth = min(
                (left, prev_row[i], upper_left),
                key=lambda neighbour: abs(estimate - neighbour),
            )
            data.append(
                (
                    value
                    - (0, left, prev_row[i], (left + prev_row[i]) // 2, paeth)[
                        filter_type
                    ]
                )
                % 256
            )
        prev_row = row
    compressed = zlib.compress(data)
    chunks = [
        chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0))
    ]
    chunks += [chunk(b"PLTE", palette.tobytes())] if palette is not None else []
    chunks += [
        chunk(b"tEXt", b"note\0test"),
        chunk(b"IDAT", compressed[:5]),
        chunk(b"IDAT", compressed[5:]),
        chunk(b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunks)


def bmp(pixels: np.ndarray, top_down: bool = False) -> bytes:
    height, width, _ = pixels.shape
    body = b"".join(
        row[:, ::-1].tobytes() + bytes(-3 * width % 4)
        for row in (pixels if top_down else pixels[::-1])
    )
    header = struct.pack(
        "<IiiHHIIiiII",
        40,
        width,
        -height if top_down else height,
        1,
        24,
        0,
        len(body),
        0,
        0,
        0,
        0,
    )
    return b"BM" + struct.pack("<IHHI", 54 + len(body), 0, 0, 54) + header + body


def lanczos_weight(offset: float) -> float:
    if offset == 0 or abs(offset) >= 3:
        return float(offset == 0)
    return (
        3
        * math.sin(math.pi * offset)
        * math.sin(math.pi * offset / 3)
        / (math.pi * offset) ** 2
    )


def triangle_weight(offset: float) -> float:
    return max(0.0, 1 - abs(offset))


def resize_pixels(
    pixels: np.ndarray, width: int, height: int, kernel, rounded: bool
) -> np.ndarray:
    def resample_rows(values: np.ndarray, size: int) -> np.ndarray:
        scale, resampled = len(values) / size, []
        for target in range(size):
            weights = [
                kernel((source + 0.5 - (target + 0.5) * scale) / max(scale, 1))
                for source in range(len(values))
            ]
            resampled.append(np.tensordot(weights, values, 1) / sum(weights))
        return (
            np.clip(np.floor(np.array(resampled) + 0.5), 0, 255)
            if rounded
            else np.array(resampled)
        )

    return resample_rows(
        resample_rows(pixels.astype(float).swapaxes(0, 1), width).swapaxes(0, 1), height
    )


def turned(pixels: np.ndarray, flipped: bool, angle: float) -> np.ndarray:
    height, width, _ = pixels.shape
    source = pixels[:, ::-1] if flipped else pixels
    result = np.zeros_like(pixels)
    inverse_rotation = complex(
        math.cos(math.radians(angle)), -math.sin(math.radians(angle))
    )
    for row, column in np.ndindex(height, width):
        source_point = (
            complex(column + 0.5 - width / 2, height / 2 - row - 0.5) * inverse_rotation
        )
        x = math.floor(width / 2 + source_point.real)
        y = math.floor(height / 2 - source_point.imag)
        if 0 <= x < width and 0 <= y < height:
            result[row, column] = source[y, x]
    return result


def compute_grid_features(pixels: np.ndarray) -> np.ndarray:
    def cell_slice(index: int, size: int) -> slice:
        return slice(math.floor(index * size / 4), math.ceil((index + 1) * size / 4))

    height, width, _ = pixels.shape
    return np.array(
        [
            (
                pixels[
                    cell_slice(row, height), cell_slice(column, width), channel
                ].mean()
                / 255
                - MEANS[channel]
            )
            / STDS[channel]
            for channel, row, column in np.ndindex(3, 4, 4)
        ]
    )


def center_crop_square(pixels: np.ndarray) -> np.ndarray:
    height, width, _ = pixels.shape
    crop_size = -(-min(height, width) * 7 // 8)
    return pixels[(height - crop_size) // 2 :, (width - crop_size) // 2 :][
        :crop_size, :crop_size
    ]


def decode_readable_images(rows, key_column: str, content_column: str) -> dict:
    pixels_by_key = {}
    for row in rows:
        try:
            pixels_by_key[row[key_column]] = decode(row[content_column]).pixels
        except ImageDecodeError:
            pass
    return pixels_by_key
