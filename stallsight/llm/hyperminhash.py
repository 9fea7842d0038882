"""HyperMinHash sketches (Yu and Weber, 2017) for the shingle sets of a batch of texts.

The top bits of a shingle's hash select one of 256 buckets. Each bucket stores its minimum hash as a
16-bit register: the leading-zero count and the ten bits that follow the first set bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stallsight.llm.words import (
    HASH_BASE,
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
    hash_spans,
)

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS
EMPTY_REGISTER = 0

# Probability that two different minimum hashes produce the same register, for sets of equal size.
_COLLISION_PROBABILITY = 0.169919 / (1 << MANTISSA_BITS)
_FLOAT_BITS = 53


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes for a batch of texts. Hashes for text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build ASCII-lowercased word shingles. A text under ``shingle_size`` words has one, or none if it has no words."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        counts = np.maximum(
            words.counts - shingle_size + 1, np.minimum(words.counts, 1)
        )
        starts = concat_ranges(words.offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        stops = starts + np.repeat(np.minimum(words.counts, shingle_size), counts)
        hashes = splitmix64(hash_spans(words.hashes(), starts, stops))
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        distinct_indices = find_run_starts(
            np.repeat(np.arange(len(counts)), counts), hashes
        )
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes | None]:
        """Return a 128-bit digest of each shingle set, or None for an empty set."""
        sets = np.split(self.hashes, self.offsets[1:-1])
        return [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
        ]

    def registers(self) -> np.ndarray:
        """Return the sketches as a matrix with one row of registers per text."""
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        register_indices = rows * BUCKETS + (self.hashes >> (64 - BUCKET_BITS)).astype(
            np.int64
        )
        min_indices = find_run_starts(register_indices)
        remaining_bits = (self.hashes[min_indices] << BUCKET_BITS) >> (
            64 - _FLOAT_BITS
        ) | 1
        fraction, bit_length = np.frexp(remaining_bits.astype(np.float64))
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        registers = np.full(len(self.sizes) * BUCKETS, EMPTY_REGISTER, np.uint16)
        registers[register_indices[min_indices]] = (
            _FLOAT_BITS - bit_length + 1
        ) << MANTISSA_BITS | mantissa
        return registers.reshape(-1, BUCKETS)


def choose_band_width(threshold: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band width that meets ``max_false_negative_rate`` for pairs at similarity ``threshold``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= max_false_negative_rate
        ),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Return one 64-bit LSH key for each sketch and each band of ``band_width`` registers."""
    num_bands = BUCKETS // band_width
    banded = _densify(registers)[:, : num_bands * band_width].reshape(
        len(registers), band_width, num_bands
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * np.uint64(HASH_BASE)
    for position in range(band_width):
        keys = splitmix64(keys + banded[:, position])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its random probe sequence (Shrivastava, 2017).

    Without densification, all short texts would collide on their empty bands.
    """
    probe_sequences = np.argsort(
        splitmix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(
            BUCKETS, BUCKETS
        ),
        axis=0,
    )
    densified = registers.copy()
    rows, buckets = np.nonzero(
        (registers == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
    )
    for probe in probe_sequences:
        densified[rows, buckets] = probed_values = registers[rows, probe[buckets]]
        rows = rows[probed_values == EMPTY_REGISTER]
        buckets = buckets[probed_values == EMPTY_REGISTER]
    return densified


def estimate_jaccard(
    sketch: np.ndarray,
    other_sketches: np.ndarray,
    set_size: int,
    other_set_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of a non-empty sketch to each other sketch, and the bucket counts used.

    The expected number of accidental register collisions is subtracted from the number of matches.
    """
    is_filled = sketch != EMPTY_REGISTER
    used_buckets = BUCKETS - np.count_nonzero(
        other_sketches[:, ~is_filled] == EMPTY_REGISTER, axis=1
    )
    other_registers = other_sketches[:, is_filled]
    matches = np.count_nonzero(other_registers == sketch[is_filled], axis=1)
    collision_prob = (
        _COLLISION_PROBABILITY
        * 4.0
        * set_size
        * other_set_sizes
        / (set_size + other_set_sizes) ** 2.0
    )
    expected_collisions = (
        (np.count_nonzero(other_registers, axis=1) - matches)
        * collision_prob
        / (1 - collision_prob)
    )
    return (matches - expected_collisions) / used_buckets, used_buckets
