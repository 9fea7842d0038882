"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints.

1. Fingerprint every text in one pass and deduplicate by fingerprint, keeping the smallest id.
2. Compute two fixed-size summaries of the distinct fingerprints, which identify correlated bits and
   the hot values of each part.
3. Index every fingerprint under each of its parts, and probe the index with per-fingerprint thresholds
   that avoid hot keys. The search is exact regardless of the cost estimates; see ``pigeonhole``.
4. Verify candidates with a join over bounded-size tiles, and emit only a spanning forest of the edges.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stallsight.llm.components import connected_components, replace_with_roots
from stallsight.llm.corpus import deduplicate_by_id
from stallsight.llm.pigeonhole import (
    FINGERPRINT_BITS,
    CELL_BITS,
    BitPartitioning,
    allocate_thresholds,
    unpack_bits,
    to_histogram_cell,
    bit_flip_masks,
)
from stallsight.llm.words import TokenizedTexts, compute_text_metrics, concat_ranges
from stallsight.operators.aggregates import sum_over_partitions
from stallsight.operators.joins import lookup_join, shuffle_join
from stallsight.workspace import SizedDataFrame, materialize, materialize_with_stats

SHINGLE_SEED = 42
# Approximate maximum number of rows on each side of a join tile (probes and indexed fingerprints).
TILE_ROWS = 1024

_HASH_BATCH_SIZE = 1 << 18
_PROBE_BATCH_SIZE = 1 << 20
_INDEX_ENTRY_SCHEMA = (
    "key bigint, node bigint, fingerprint bigint, filed boolean, probing boolean"
)


def find_simhash_groups(
    documents: DataFrame, radius: int = 2, shingle_words: int = 5
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint``, ``component_id`` (smallest connected id) and ``kept``.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Null texts and texts with no
    words have fingerprint 0 and so form one group. Rows with a null id are dropped, and duplicate ids are resolved
    by keeping the row with the greatest text. Empty input returns no rows; other columns are ignored.
    """
    doc_id = col("doc_id").cast("bigint")
    fingerprints = materialize(
        deduplicate_by_id(documents).select(
            doc_id, simhash("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize_with_stats(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )
    representatives = distinct_fingerprints.frame.filter(col("copies") > 1).select(
        "fingerprint", "node"
    )
    groups = lookup_join(fingerprints, representatives, ["fingerprint"], "left")
    groups = groups.select(
        "doc_id", "fingerprint", coalesce("node", "doc_id").alias("component_id")
    )
    groups = replace_with_roots(
        groups,
        "component_id",
        connected_components(find_hamming_edges(distinct_fingerprints, radius)),
    )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def drop_simhash_duplicates(
    documents: DataFrame, radius: int = 2, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_simhash_groups``, with all columns unchanged."""
    documents = deduplicate_by_id(documents)
    duplicate_ids = (
        find_simhash_groups(documents, radius, shingle_words)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return documents.join(duplicate_ids, "doc_id", "anti")


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, a shingle's words are joined by a single space, and repeated shingles count
    once per occurrence. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    return compute_text_metrics(
        lambda texts: [_compute_fingerprints(texts, shingle_words)], "bits bigint", text
    )["bits"]


def find_hamming_edges(distinct_fingerprints: SizedDataFrame, radius: int) -> DataFrame:
    """Return edges that connect, directly or transitively, any two nodes with fingerprints within ``radius`` bits."""
    if not 0 <= radius < FINGERPRINT_BITS // 2:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    fingerprints = distinct_fingerprints.frame.select("node", "fingerprint")
    partitioning = BitPartitioning.fit(
        _count_bit_cooccurrences(fingerprints), distinct_fingerprints.rows, radius
    )
    costs = partitioning.costs(_compute_histograms(fingerprints, partitioning), radius)
    entries = materialize(
        fingerprints.mapInArrow(
            lambda batches: _generate_index_entries(batches, partitioning, costs),
            _INDEX_ENTRY_SCHEMA,
        )
    )

    block_counts = [
        ceil(count_if(side) / TILE_ROWS).alias(f"{side}_blocks")
        for side in ("filed", "probing")
    ]
    hot_keys = (
        entries.groupBy("key")
        .agg(*block_counts)
        .filter(greatest("filed_blocks", "probing_blocks") > 1)
    )
    entries = lookup_join(entries, hot_keys, ["key"], "left").fillna(
        1, ["filed_blocks", "probing_blocks"]
    )
    indexed = _replicate_to_tiles(entries, "filed", "probing").withColumnsRenamed(
        {"node": "root", "fingerprint": "other"}
    )
    candidates = shuffle_join(
        _replicate_to_tiles(entries, "probing", "filed"),
        indexed,
        ["key", "filed_block", "probing_block"],
    )
    is_edge = (col("root") < col("node")) & (
        bit_count(col("fingerprint").bitwiseXOR(col("other"))) <= radius
    )
    return (
        candidates.filter(is_edge)
        .select("node", "root")
        .mapInArrow(_reduce_to_spanning_forests, "node bigint, root bigint")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    word_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    vocabulary = words.vocabulary.cast(pa.large_binary())
    separator = pa.scalar(b" ", pa.large_binary())
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays(
            [0, len(words.codes)], vocabulary.take(words.codes)
        ),
        separator,
    )
    buffer = joined[0].as_py()
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(vocabulary).to_numpy()[words.codes] + 1)
    )
    begins = byte_offsets[word_starts]
    ends = (
        byte_offsets[
            word_starts + np.minimum(words.counts, shingle_words)[text_indices]
        ]
        - 1
    )

    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS))
    byte_to_bits = unpack_bits(np.arange(256))[:, :8].astype(np.float64)
    for start in range(0, len(text_indices), _HASH_BATCH_SIZE):
        batch_slice = slice(start, start + _HASH_BATCH_SIZE)
        shingles = [
            buffer[begin:end]
            for begin, end in zip(
                begins[batch_slice].tolist(), ends[batch_slice].tolist()
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
            "<u8",
            len(shingles),
        )
        # Counting byte values takes 8 steps per hash, versus 64 for counting individual bits.
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                text_indices[batch_slice] * 256 + byte_values,
                minlength=256 * len(texts),
            ).reshape(-1, 256)
            bit_counts[:, 8 * byte_index : 8 * byte_index + 8] += (
                byte_counts @ byte_to_bits
            )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _count_bit_cooccurrences(df: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        bit_matrices = (
            unpack_bits(batch["fingerprint"].to_numpy()).astype(np.float64)
            for batch in batches
        )
        return sum(
            (bits.T @ bits for bits in bit_matrices),
            np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS)),
        ).ravel()

    return sum_over_partitions(
        df,
        df.rdd.getNumPartitions(),
        FINGERPRINT_BITS * FINGERPRINT_BITS,
        count_partition,
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)


def _compute_histograms(df: DataFrame, partitioning: BitPartitioning) -> np.ndarray:
    histograms = np.zeros((len(partitioning.parts), 1 << CELL_BITS))
    part_offsets = np.arange(len(partitioning.parts))[:, None] << CELL_BITS

    def count_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = part_offsets + to_histogram_cell(
                partitioning.values(batch["fingerprint"].to_numpy())
            )
            yield pa.record_batch(
                list(np.unique(cells, return_counts=True)), ["cell", "members"]
            )

    cell_counts = (
        df.mapInArrow(count_cells, "cell bigint, members bigint")
        .groupBy("cell")
        .sum("members")
        .toArrow()
    )
    histograms.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return histograms


def _generate_index_entries(
    batches: Iterable[pa.RecordBatch], partitioning: BitPartitioning, costs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint under the join ``key`` of each of its parts and under every other key it probes."""
    for batch in batches:
        part_values = partitioning.values(batch["fingerprint"].to_numpy())
        thresholds = allocate_thresholds(
            np.stack(
                [
                    part_costs[:, cells]
                    for part_costs, cells in zip(costs, to_histogram_cell(part_values))
                ]
            )
        )
        for part_index, part in enumerate(partitioning.parts):
            for num_flips in range(thresholds[part_index].max(initial=0) + 1):
                masks = bit_flip_masks(len(part), num_flips)
                is_probing = thresholds[part_index] >= num_flips
                selected = np.flatnonzero(is_probing | (num_flips == 0))
                for chunk in np.array_split(
                    selected, len(selected) * len(masks) // _PROBE_BATCH_SIZE + 1
                ):
                    row_indices = np.repeat(chunk, len(masks))
                    yield pa.record_batch(
                        {
                            "key": (
                                part_values[part_index, chunk, None] ^ masks
                            ).ravel()
                            * FINGERPRINT_BITS
                            + part_index,
                            "node": batch["node"].take(row_indices),
                            "fingerprint": batch["fingerprint"].take(row_indices),
                            "filed": np.full(len(row_indices), num_flips == 0),
                            "probing": is_probing[row_indices],
                        }
                    )


def _replicate_to_tiles(entries: DataFrame, side: str, other_side: str) -> DataFrame:
    """Salt the entries of one join ``side`` into their key's blocks and replicate them to each block of ``other_side``."""
    salt = pmod(xxhash64("node"), col(f"{side}_blocks")).alias(f"{side}_block")
    other_salts = explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
        f"{other_side}_block"
    )
    side_entries = entries.filter(col(side) & (col(f"{other_side}_blocks") > 0))
    return side_entries.select("key", "node", "fingerprint", salt, other_salts)


def _reduce_to_spanning_forests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to one edge per non-root node, pointing to the smallest node of its component in that batch."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [batch["node"].to_numpy(), batch["root"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
        )
