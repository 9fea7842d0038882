"""Hamming search planning based on the generalised pigeonhole principle (Qin et al., 2018).

Fingerprints are split into ``m`` parts, each with a threshold of at least -1, such that the thresholds sum to
``radius - m + 1``. Any two fingerprints within the radius are then within the threshold in at least one part.
Every valid allocation finds the same neighbours, so each fingerprint uses the one with the lowest estimated cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FINGERPRINT_BITS = 64
# Bits per part in the histogram used to detect skew, independent of corpus size.
CELL_BITS = 14
# Shuffling one probe takes about as long as comparing this many candidates.
PROBE_COST = 50

_NOISE_DEVIATIONS = 4


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 0s and 1s, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


@dataclass(frozen=True)
class BitPartitioning:
    """Assignment of fingerprint bit positions to parts."""

    parts: list[list[int]]

    @classmethod
    def fit(
        cls, cooccurrences: np.ndarray, num_fingerprints: int, radius: int
    ) -> BitPartitioning:
        """Group correlated bits into parts. ``cooccurrences[i, j]`` counts the fingerprints with bits i and j set.

        This concentrates skew in a few parts, which a fingerprint can skip, and keeps the other parts selective.
        """
        correlation = (
            4 * cooccurrences
            - 2 * np.add.outer(cooccurrences.diagonal(), cooccurrences.diagonal())
            + num_fingerprints
        ) / max(num_fingerprints, 1)
        # The correlation is uncentred so that near-constant bits, which are just as uninformative, count as correlated.
        affinity = np.square(correlation) - np.eye(FINGERPRINT_BITS)
        unassigned = list(range(FINGERPRINT_BITS))
        parts = []
        for width in _choose_part_widths(num_fingerprints, radius):
            part = []
            for _ in range(width):
                part.append(
                    unassigned.pop(
                        int(
                            affinity[np.ix_(unassigned, part or unassigned)]
                            .sum(axis=1)
                            .argmax()
                        )
                    )
                )
            parts.append(part)
        return cls(parts)

    def values(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each part's bits as an integer, indexed by part and fingerprint."""
        bits = unpack_bits(fingerprints)
        return np.stack(
            [bits[:, part] @ (1 << np.arange(len(part))) for part in self.parts]
        )

    def costs(self, histograms: np.ndarray, radius: int) -> np.ndarray:
        """Return probe cost plus estimated candidate count, indexed by part, threshold (from -1) and cell.

        A probe is assumed to match a uniform share of all fingerprints, plus its cell's significant excess over the mean.
        """
        costs = np.zeros((len(self.parts), radius + 2, 1 << CELL_BITS))
        all_cells = np.arange(1 << CELL_BITS)
        for part_costs, part, histogram in zip(costs, self.parts, histograms):
            mean_count = histogram.sum() / 2 ** min(len(part), CELL_BITS)
            excess_counts = np.maximum(
                histogram - mean_count - _NOISE_DEVIATIONS * math.sqrt(mean_count), 0
            )
            cost_per_probe = (
                PROBE_COST + histogram.sum() / 2 ** len(part) + excess_counts
            )
            # Row t + 1 sums the cost of probes with exactly t flips among the bits processed so far.
            part_costs[1] = cost_per_probe
            for flip_mask in to_histogram_cell(1 << np.arange(len(part))):
                part_costs[2:] += part_costs[1:-1, all_cells ^ flip_mask]
        return costs.cumsum(axis=1).astype(np.float32)


def to_histogram_cell(values: np.ndarray) -> np.ndarray:
    """XOR-fold part values into histogram cell indices. Flipping one bit of a value flips one bit of its index."""
    return (
        np.bitwise_xor.reduce(
            [values >> shift for shift in range(0, FINGERPRINT_BITS // 2, CELL_BITS)]
        )
        & (1 << CELL_BITS) - 1
    )


def bit_flip_masks(width: int, num_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``num_flips`` bits set."""
    return np.array(
        [
            sum(1 << bit for bit in positions)
            for positions in combinations(range(width), num_flips)
        ],
        np.int64,
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by part and fingerprint.

    ``costs`` is indexed by part, threshold and fingerprint. A part with threshold ``t`` uses ``t + 1`` units of
    a budget of ``radius + 1``. Dynamic programming finds the minimum cost of each budget over the parts
    processed so far, and backtracking recovers the allocation.
    """
    _, num_thresholds, num_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        candidate_costs = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        backpointers.append(
            np.stack([candidates.argmin(axis=0) for candidates in candidate_costs])
        )
        min_costs = np.stack([candidates.min(axis=0) for candidates in candidate_costs])
    remaining = np.full(num_fingerprints, num_thresholds - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.insert(0, backpointer[remaining, np.arange(num_fingerprints)])
        remaining = remaining - allocations[0]
    return np.stack([remaining, *allocations]) - 1


def _choose_part_widths(num_fingerprints: int, radius: int) -> list[int]:
    """Return the cheapest near-equal part widths for uniform fingerprints. Larger inputs get fewer, wider parts."""

    def split_evenly(total: int, num_parts: int) -> list[int]:
        return [(total + i) // num_parts for i in range(num_parts)]

    def estimate_cost(num_parts: int) -> float:
        return sum(
            math.comb(width, num_flips) * (PROBE_COST + num_fingerprints / 2**width)
            for width, budget in zip(
                split_evenly(FINGERPRINT_BITS, num_parts),
                split_evenly(radius + 1, num_parts),
            )
            for num_flips in range(budget)
        )

    return split_evenly(
        FINGERPRINT_BITS, min(range(2, max(radius, 1) + 2), key=estimate_cost)
    )
