"""Pack document pieces into as few training sequences as possible using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram,
whose size depends on the capacity rather than the corpus. Spark ranks the pieces within each length
and joins them to the plan. The packing is global and independent of the input partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.llm.expressions import draw
from stallsight.llm.ranks import rank_by_fraction
from stallsight.workspace import create_local_df, materialize

_KEY_COLUMNS = ["doc_id", "piece"]
_SLOTS_SCHEMA = "length bigint, first_rank bigint, repeats bigint, first_sequence bigint, offset bigint"


def pack_pieces(
    pieces: DataFrame, capacity: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each piece's ``sequence_id`` (consecutive from 0) and its ``offset`` in that sequence.

    ``pieces`` has one row per ``doc_id`` and ``piece``, with a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. The seed breaks ties between pieces of equal length. Empty input returns no
    rows, and existing output columns are overwritten.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    piece_lengths = materialize(pieces.select(*_KEY_COLUMNS, "length"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = create_local_df(
        pieces.sparkSession, _plan_slots(histogram, capacity), _SLOTS_SCHEMA
    )
    ranked = rank_by_fraction(
        piece_lengths,
        ["length"],
        draw(seed, *_KEY_COLUMNS),
        _KEY_COLUMNS,
        sum(histogram.values()),
    )
    repeat_index = col("rank") - col("first_rank")
    assignments = ranked.join(broadcast(slots), "length").filter(
        (repeat_index >= 0) & (repeat_index < col("repeats"))
    )
    return pieces.join(
        assignments.select(
            *_KEY_COLUMNS,
            (col("first_sequence") + repeat_index).alias("sequence_id"),
            "offset",
        ),
        _KEY_COLUMNS,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids",
                lit(b""),
                lambda acc, token_ids: concat(acc, token_ids),
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield packing patterns: the piece lengths in a bin, and the number of bins that use that pattern.

    Each bin takes the longest remaining piece plus the combination that leaves the least slack (Fleszar and
    Hindi, 2002). The pattern is repeated until one of its lengths has too few pieces left for another
    bin, so the number of iterations does not grow with the piece counts.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        lengths = [longest, *solve_subset_sum(remaining, capacity - longest)]
        remaining[longest] += 1
        counts_per_bin = Counter(lengths)
        repeats = min(
            remaining[length] // count for length, count in counts_per_bin.items()
        )
        for length, count in counts_per_bin.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield lengths, repeats


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> list[int]:
    """Return the lengths from ``length_counts`` with the largest sum up to ``capacity``, using a bitset DP.

    Bit ``s`` is set if a subset of the pieces considered so far sums to ``s``. The search stops at the first
    exact fit, so ordering ``length_counts`` longest first saves the short pieces for later bins.
    """
    reachable_sums = 1
    mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        if reachable_sums >> capacity:
            break
        if length <= capacity:
            for _ in range(min(count, capacity // length)):
                history.append((length, reachable_sums))
                reachable_sums = (reachable_sums | reachable_sums << length) & mask
    selected = []
    remaining_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> remaining_sum & 1:
            selected.append(length)
            remaining_sum -= length
    return selected[::-1]


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield a row per slot in each packing pattern, mapping a range of ranks of that length to sequence ids."""
    next_rank, first_sequence = Counter(), 0
    for lengths, repeats in plan_bins(histogram, capacity):
        offset = 0
        for length in lengths:
            yield length, next_rank[length], repeats, first_sequence, offset
            next_rank[length] += repeats
            offset += length
        first_sequence += repeats
