"""Group near-duplicate documents using HyperMinHash LSH banding and exact Jaccard verification.

1. Sketch every text in one pass. Of documents with identical shingle sets, only the smallest id proceeds.
2. Assign each band key shared by several sketches to its smallest document id (``hub``). Merge overlapping
   hubs into a candidate group (``neighbourhood``), so a document joins few groups however many bands it shares.
   Every candidate pair then lies within some group, and pairs are never materialized as rows.
3. Process each candidate group as a tile, the unit of pairwise comparison. Only pairs that are not yet
   connected are estimated and then verified on the full sets. A tile emits at most one edge per document.
4. Split oversized groups into blocks and first compare adjacent blocks in a ring. This has linear cost
   and connects most of the group.
5. Count the shingles each component shares with any other to prune, exactly and at linear cost, documents
   that are candidates only because of boilerplate. Of the rest, only those outside a hub's largest
   component (``bulk``) are compared with all of the hub's other blocks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from stallsight.functions.arrays import to_contiguous_array, from_matrix
from stallsight.llm.components import connected_components, replace_with_roots
from stallsight.llm.corpus import deduplicate_by_id
from stallsight.llm.hyperminhash import (
    BUCKETS,
    ShingleSets,
    compute_band_keys,
    choose_band_width,
    estimate_jaccard,
)
from stallsight.llm.words import (
    blocks,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    sum_runs,
)
from stallsight.operators.joins import lookup_join
from stallsight.workspace import SizedDataFrame, materialize, materialize_with_stats

# Target weight of a block. A tile holds one or two blocks.
BLOCK_WEIGHT = 4 << 20
# Overhead added to each document's byte size to get its weight; this also bounds the documents per block.
DOCUMENT_WEIGHT = 4 << 10

# A ring of up to this many blocks already compares every pair of blocks.
_MAX_FULLY_CONNECTED_RING = 3
# A pair is verified unless its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5
_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, weight bigint, digest binary, registers binary, bands array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    ``miss_chance`` is the banding false-negative rate at the threshold; it is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 3e-6

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so floating-point rounding cannot affect pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicate_groups(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` per document.

    Words are compared after lowercasing A-Z. A text shorter than a shingle counts as one shingle; a null or
    wordless text has none, is never linked and is kept. Rows with a null id are dropped, and duplicate ids
    resolve to the row with the greatest text. Empty input returns no rows; other columns are ignored.
    """
    texts = deduplicate_by_id(documents).select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(
        texts.mapInArrow(
            lambda batches: _sketch_documents(batches, likeness), _SKETCH_SCHEMA
        )
    )
    representatives = materialize_with_stats(
        sketches.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("component_id"))
    )
    groups = lookup_join(
        sketches.select("doc_id", "n_shingles", "digest"),
        representatives,
        ["digest"],
        "left",
    )
    groups = groups.select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )

    representative_ids = representatives.select(col("component_id").alias("doc_id"))
    members = _build_candidate_groups(
        lookup_join(
            sketches.select("doc_id", "weight", "bands"),
            representative_ids,
            ["doc_id"],
            "semi",
        )
    )

    roots = connected_components(
        _verified_links(_assign_ring_tiles(members), sketches, texts, likeness)
    )
    groups = replace_with_roots(groups, "component_id", roots)

    unresolved = _find_unresolved_groups(members, roots)
    if not unresolved.isEmpty():
        texts = materialize(
            lookup_join(
                texts, unresolved.select("doc_id").distinct(), ["doc_id"], "semi"
            )
        )
        tile_assignments = _across_bulk(
            _filter_by_overlap_bound(unresolved, sketches, texts, likeness)
        )
        roots = connected_components(
            _verified_links(tile_assignments, sketches, texts, likeness)
        )
        groups = replace_with_roots(groups, "component_id", roots)
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    documents = deduplicate_by_id(documents)
    duplicate_ids = (
        find_near_duplicate_groups(documents, likeness)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return lookup_join(documents, duplicate_ids, ["doc_id"], "anti")


def _sketch_documents(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    band_width = choose_band_width(likeness.threshold, likeness.miss_chance)
    for block in blocks(batches):
        shingle_sets = ShingleSets.of(block["text"], likeness.shingle_words)
        registers = shingle_sets.registers()
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "weight": pc.binary_length(block["text"])
                .fill_null(0)
                .to_numpy()
                .astype(np.int64)
                + DOCUMENT_WEIGHT,
                "digest": pa.array(shingle_sets.digests(), pa.binary()),
                "registers": [row.tobytes() for row in registers],
                "bands": from_matrix(compute_band_keys(registers, band_width)),
            }
        )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return a row per ``hub`` and member, with ``weight``, initial ``component_id``, ``neighbourhood`` and ``blocks``."""
    bands = sketches.select("doc_id", "weight", explode("bands").alias("band"))
    band_id_ranges = bands.groupBy("band").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    band_hubs = band_id_ranges.filter(col("hub") < col("last")).drop("last")
    document_hubs = (
        lookup_join(bands, band_hubs, ["band"])
        .groupBy("doc_id", "weight")
        .agg(collect_set("hub").alias("hubs"))
    )
    members = materialize(document_hubs).select(
        "*", array_min("hubs").alias("first_hub"), explode("hubs").alias("hub")
    )
    hub_groups = members.groupBy("hub").agg(F.min("first_hub").alias("neighbourhood"))
    members = lookup_join(members.drop("hubs", "first_hub"), hub_groups, ["hub"])
    block_counts = (
        members.drop("hub")
        .distinct()
        .groupBy("neighbourhood")
        .agg(_num_blocks(F.sum("weight")).alias("blocks"))
    )
    return lookup_join(members, block_counts, ["neighbourhood"]).withColumn(
        "component_id", col("doc_id")
    )


def _assign_ring_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to the tiles that pair its block with the previous and next blocks in the ring."""
    members = members.drop("hub").withColumnRenamed("neighbourhood", "hub").distinct()
    num_blocks = col("blocks")
    block = _random_block(num_blocks)
    return _assign_tiles(
        members,
        block,
        array_distinct(array(pmod(block - 1, num_blocks), pmod(block + 1, num_blocks))),
    )


def _find_unresolved_groups(members: DataFrame, roots: SizedDataFrame) -> DataFrame:
    """Return the members of hubs that still have multiple components and whose ring skipped some block pairs."""
    oversized = members.filter(col("blocks") > _MAX_FULLY_CONNECTED_RING)
    if oversized.isEmpty():
        return oversized.limit(0)
    oversized = replace_with_roots(oversized, "component_id", roots)
    hubs = oversized.groupBy("hub").agg(
        (F.min("component_id") < F.max("component_id")).alias("divided")
    )
    return materialize(
        lookup_join(oversized, hubs.filter("divided").select("hub"), ["hub"], "semi")
    )


def _filter_by_overlap_bound(
    unresolved: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Keep the ``unresolved`` members that share enough shingles to link to another component of their hub.

    The number of shingles a component shares with all others is an upper bound on any pairwise intersection. A link
    needs at least ``threshold`` times the document's size, and ``threshold / (1 + threshold)`` times the sum of both sizes.
    """
    components = materialize_with_stats(
        unresolved.select("doc_id", "component_id").distinct()
    )
    overlaps = _count_shared_shingles(
        lookup_join(texts, components, ["doc_id"]), likeness.shingle_words
    )
    sizes = lookup_join(sketches.select("doc_id", "n_shingles"), components, ["doc_id"])
    (numerator, denominator), size, shared = (
        likeness.ratio.as_integer_ratio(),
        col("n_shingles"),
        col("shared"),
    )
    candidates = lookup_join(sizes, overlaps, ["component_id"]).filter(
        denominator * shared >= numerator * size
    )

    members = lookup_join(unresolved, candidates.drop("component_id"), ["doc_id"])
    members = lookup_join(
        members, members.groupBy("hub").agg(F.min(size).alias("smallest")), ["hub"]
    )
    return members.filter(
        (numerator + denominator) * shared >= numerator * (size + col("smallest"))
    ).select(*unresolved.columns)


def _count_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Count, per ``component_id``, the distinct shingles that are ``shared`` with another component."""

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingle_sets = ShingleSets.of(block["text"], width)
            component_ids = np.repeat(
                block["component_id"].to_numpy(), shingle_sets.sizes
            )
            order = np.lexsort((shingle_sets.hashes, component_ids))
            unique_indices = order[
                find_run_starts(component_ids[order], shingle_sets.hashes[order])
            ]
            yield pa.record_batch(
                {
                    "component_id": component_ids[unique_indices],
                    "shingle": shingle_sets.hashes[unique_indices].view(np.int64),
                }
            )

    component_shingles = texts.mapInArrow(
        extract_shingles, "component_id bigint, shingle bigint"
    ).distinct()
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("component_id").alias("component_id")
    )
    # Subtract each component's exclusive shingles from its total to avoid a skewed join on boilerplate shingles.
    exclusive_shingles = shingle_counts.filter(col("holders") == 1).select(
        "component_id", lit(-1).alias("shared")
    )
    deltas = component_shingles.select("component_id", lit(1).alias("shared")).union(
        exclusive_shingles
    )
    return deltas.groupBy("component_id").agg(F.sum("shared").alias("shared"))


def _across_bulk(members: DataFrame) -> DataFrame:
    """Assign tiles covering all of a hub's pairs except those within its largest component by weight."""
    components = members.groupBy("hub", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    block_layout = components.groupBy("hub").agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("bulk"),
        _num_blocks(F.max("weight")).alias("inner"),
        _num_blocks(F.sum("weight") - F.max("weight")).alias("outer"),
    )
    inner_blocks = col("inner")
    outer_blocks = col("outer")
    in_largest_component = col("component_id") == col("bulk")
    block = when(
        in_largest_component, outer_blocks + _random_block(inner_blocks)
    ).otherwise(_random_block(outer_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_largest_component, outer_blocks).otherwise(outer_blocks + inner_blocks)
        - 1,
    )
    return _assign_tiles(
        lookup_join(members, block_layout.filter(outer_blocks > 0), ["hub"]),
        block,
        paired_blocks,
    )


def _num_blocks(weight: Column) -> Column:
    return ceil(weight / BLOCK_WEIGHT)


def _random_block(count: Column) -> Column:
    return pmod(xxhash64("hub", "doc_id"), count)


def _assign_tiles(
    members: DataFrame, block: Column, paired_blocks: Column
) -> DataFrame:
    """Collect each document's ``tiles`` across all its hubs, one per pairing of ``block`` with ``paired_blocks``."""
    tiles = transform(
        paired_blocks,
        lambda other: xxhash64("hub", least(block, other), greatest(block, other)),
    )
    return members.groupBy("doc_id", "component_id").agg(
        flatten(collect_list(tiles)).alias("tiles")
    )


def _verified_links(
    placed: DataFrame, sketches: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    placed = materialize_with_stats(placed)
    candidates = lookup_join(sketches.select("doc_id", "registers"), placed, ["doc_id"])
    candidate_texts = lookup_join(texts, placed.select("doc_id"), ["doc_id"], "semi")
    tile = explode("tiles").alias("tile")
    tile_rows = candidate_texts.join(candidates.hint("merge"), "doc_id").select(
        tile, "component_id", "registers", "text"
    )
    return tile_rows.groupBy("tile").applyInArrow(
        lambda rows: _link_tile(rows, likeness), "node bigint, root bigint"
    )


def _link_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return edges from each component in the tile to the smallest component id it connects to, omitting self-loops."""
    shingle_sets = ShingleSets.of(
        to_contiguous_array(tile["text"]), likeness.shingle_words
    )
    unique_hashes, codes = np.unique(shingle_sets.hashes, return_inverse=True)
    sizes = shingle_sets.sizes
    in_current_row = np.zeros(len(unique_hashes), dtype=bool)
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint16
    ).reshape(-1, BUCKETS)
    threshold = likeness.threshold
    ratio = likeness.ratio

    initial_ids = tile["component_id"].to_numpy()
    component_ids = initial_ids.copy()
    for row in range(len(component_ids) - 1):
        candidates = (
            row + 1 + np.flatnonzero(component_ids[row + 1 :] != component_ids[row])
        )
        if not len(candidates):
            continue
        estimates, buckets = estimate_jaccard(
            registers[row], registers[candidates], sizes[row], sizes[candidates]
        )
        candidates = candidates[
            estimates
            + _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / buckets)
            >= threshold
        ]

        row_codes = codes[shingle_sets.offsets[row] : shingle_sets.offsets[row + 1]]
        in_current_row[row_codes] = True
        intersection_sizes = sum_runs(
            in_current_row[
                codes[
                    concat_ranges(shingle_sets.offsets[candidates], sizes[candidates])
                ]
            ],
            lengths_to_offsets(sizes[candidates]),
        )
        in_current_row[row_codes] = False
        matches = candidates[
            intersection_sizes * ratio.denominator
            >= (sizes[row] + sizes[candidates] - intersection_sizes) * ratio.numerator
        ]
        if len(matches):
            ids_to_merge = component_ids[np.append(matches, row)]
            component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    return pa.table(
        {
            "node": initial_ids[component_ids != initial_ids],
            "root": component_ids[component_ids != initial_ids],
        }
    )
