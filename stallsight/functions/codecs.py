"""Decode image bytes to RGB pixels, and encode RGB pixels as PNG.

The two lossless upload formats, PNG and BMP, are decoded here. All others, such as JPEG and GIF, are decoded
by the JVM and arrive as raw pixels; see ``jvm.decode_image``.
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np

# Upper bound on the compression ratio of a deflate stream.
_MAX_COMPRESSION_RATIO = 1032

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Maps each PNG colour type to its mode and number of channels.
_PNG_COLOUR_TYPES = {
    0: ("L", 1),
    2: ("RGB", 3),
    3: ("P", 1),
    4: ("LA", 2),
    6: ("RGBA", 4),
}
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4
_RAW_HEADER = ">3s4sII"


class ImageDecodeError(ValueError):
    """Raised when the bytes cannot be decoded as a complete image."""


class DecodedImage(NamedTuple):
    """RGB pixels as a ``(height, width, 3)`` byte array, and the colour mode of the source image."""

    pixels: np.ndarray
    mode: str

    @property
    def size(self) -> tuple[int, int]:
        """The image size as ``(width, height)``."""
        return self.pixels.shape[1], self.pixels.shape[0]


def decode(content: bytes | None) -> DecodedImage:
    """Decode an image, detecting the format from its content. Greyscale is expanded to RGB and alpha is dropped."""
    if not content:
        raise ImageDecodeError("no content")
    image = None
    try:
        if content.startswith(_PNG_SIGNATURE):
            image = _decode_png(content)
        elif content.startswith(b"BM"):
            image = _decode_bmp(content)
        elif content.startswith(b"RAW") and len(content) > struct.calcsize(_RAW_HEADER):
            _, mode, width, height = struct.unpack_from(_RAW_HEADER, content)
            pixels = np.frombuffer(
                content, np.uint8, offset=struct.calcsize(_RAW_HEADER)
            )
            image = DecodedImage(
                pixels.reshape(height, width, 3), mode.decode().strip()
            )
    except struct.error as error:
        raise ImageDecodeError("the file is cut off") from error
    except zlib.error as error:
        raise ImageDecodeError(f"damaged pixel data: {error}") from error
    if image is None:
        raise ImageDecodeError("no complete PNG, BMP, JPEG, GIF or TIFF picture")
    return image


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode RGB pixels as a lossless PNG, trading a few percent of compression for speed."""
    height, width, _ = pixels.shape
    rows = pixels.reshape(height, -1)
    scanlines = np.full((height, 1 + 3 * width), _UP, dtype=np.uint8)
    scanlines[0, 1:] = rows[0]
    np.subtract(rows[1:], rows[:-1], out=scanlines[1:, 1:])
    compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0),
        b"IDAT" + compressor.compress(scanlines) + compressor.flush(),
        b"IEND",
    )
    return _PNG_SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def _validate_dimensions(width: int, height: int, max_pixels: int) -> None:
    """Reject untrusted header dimensions that are non-positive or imply more pixels than the file could hold."""
    if width < 1 or height < 1 or width * height > max_pixels:
        raise ImageDecodeError(f"implausible size {width}×{height}")


def _read_png_chunks(content: bytes) -> dict[bytes, bytes]:
    chunks: dict[bytes, list[bytes]] = {}
    start = len(_PNG_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        (checksum,) = struct.unpack_from(">I", content, end)
        if chunk_type[:1].isupper() and checksum != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ImageDecodeError("wrong checksum")
        chunks.setdefault(chunk_type, []).append(content[start + 8 : end])
        start = end + 4
    return {chunk_type: b"".join(parts) for chunk_type, parts in chunks.items()}


def _decode_png(content: bytes) -> DecodedImage | None:
    chunks = _read_png_chunks(content)
    width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks.get(b"IHDR", b"")
    )
    if bit_depth != 8 or interlaced or colour_type not in _PNG_COLOUR_TYPES:
        return None
    _validate_dimensions(width, height, _MAX_COMPRESSION_RATIO * len(content))
    mode, channels = _PNG_COLOUR_TYPES[colour_type]
    expected_size = height * (1 + width * channels)
    data = zlib.decompressobj().decompress(chunks.get(b"IDAT", b""), expected_size)
    if len(data) < expected_size:
        raise ImageDecodeError("the pixel data is cut off")
    scanlines = np.frombuffer(data, np.uint8).reshape(height, -1)
    pixels = _unfilter(
        scanlines[:, 0], scanlines[:, 1:].reshape(height, width, channels)
    )
    if mode == "P":
        if b"PLTE" not in chunks:
            raise ImageDecodeError("the palette is missing")
        palette = np.frombuffer(
            chunks[b"PLTE"].ljust(768, b"\0"), np.uint8, 768
        ).reshape(256, 3)
        return DecodedImage(palette.take(pixels[:, :, 0], axis=0), mode)
    rgb = pixels[:, :, :3] if channels >= 3 else pixels[:, :, :1].repeat(3, axis=2)
    return DecodedImage(np.ascontiguousarray(rgb), mode)


def _unfilter(filters: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    max_filter = filters.max()
    if max_filter > _PAETH:
        raise ImageDecodeError("unknown row filter")
    if max_filter > _UP:
        return _unfilter_by_diagonals(filters, deltas)
    pixels = deltas.copy()
    uses_sub_filter = filters == _SUB
    pixels[uses_sub_filter] = deltas[uses_sub_filter].cumsum(axis=1, dtype=np.uint8)
    for prev_row in np.flatnonzero(filters[1:] == _UP):
        pixels[prev_row + 1] += pixels[prev_row]
    return pixels


def _unfilter_by_diagonals(filters: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Reverse the PNG row filters one anti-diagonal at a time.

    A pixel depends only on its left, upper and upper-left neighbours, so each anti-diagonal can be vectorised.
    """
    height, width, channels = deltas.shape
    padded = np.zeros((height + 1, width + 1, channels), dtype=np.int16)
    padded[1:, 1:] = deltas
    flat = padded.reshape(-1, channels)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        start, stop = top * width + diagonal, (bottom - 1) * width + diagonal + 1
        up_left, up, left, current = (
            flat[start + shift : stop + shift : width]
            for shift in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(dist_up <= dist_up_left, up, up_left)
        paeth = np.where(dist_left <= np.minimum(dist_up, dist_up_left), left, paeth)
        current += filters[top:bottom, None].choose(
            (0, left, up, (left + up) >> 1, paeth)
        )
        current &= 255
    return padded[1:, 1:].astype(np.uint8)


def _decode_bmp(content: bytes) -> DecodedImage | None:
    pixel_offset, header_size = struct.unpack_from("<II", content, 10)
    if header_size == 12:
        (width, height, _, bit_depth), compression = (
            struct.unpack_from("<HHHH", content, 18),
            0,
        )
    else:
        width, height, _, bit_depth, compression = struct.unpack_from(
            "<iiHHI", content, 18
        )
    if bit_depth != 24 or compression:
        return None
    _validate_dimensions(width, abs(height), len(content))
    stride = (3 * width + 3) // 4 * 4
    if len(content) < pixel_offset + stride * abs(height):
        raise ImageDecodeError("the pixel data is cut off")
    scanlines = np.frombuffer(
        content, np.uint8, stride * abs(height), pixel_offset
    ).reshape(-1, stride)
    top_down = scanlines[::-1] if height > 0 else scanlines
    return DecodedImage(
        np.ascontiguousarray(
            top_down[:, : 3 * width].reshape(-1, width, 3)[:, :, ::-1]
        ),
        "RGB",
    )
