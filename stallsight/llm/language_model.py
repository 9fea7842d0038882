"""Pseudo-likelihood scoring with a small network that predicts each word from its left and right context.

A word's probability is its class probability, predicted by the network, times its count-based probability within
the class (Goodman, 2001). This keeps training on the full corpus affordable. Every word, however rare, is assigned a
class by its shape and an input embedding by hashing within that class. Each class reserves probability mass for unseen
words, using the Witten and Bell (1991) estimate, and distributes it by spelling, so every text has a valid score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.llm.corpus import temp_column_name, with_struct_fields
from stallsight.llm.window_network import NUM_CLASSES, CONTEXT_RADIUS, WindowNetwork
from stallsight.llm.words import (
    TokenizedTexts,
    blocks,
    to_byte_buffer,
    from_byte_buffer,
    hash_values,
    lengths_to_offsets,
    compute_text_metrics,
    concat_ranges,
    sum_runs,
)
from stallsight.operators.aggregates import sum_over_partitions
from stallsight.operators.joins import shuffle_join
from stallsight.workspace import materialize, create_scratch_folder

# Each training round uses this many times as many shards as the previous round.
ROUND_GROWTH_FACTOR = 4

_NUM_WORD_SHAPES = 1 << 18
_SHORT_WORD_BYTES = 3
_CHUNK_WORDS = 1024
_SHARDS_PER_TASK = 16
# Weights are quantized to multiples of this before averaging, so their sum is exact in any order.
_WEIGHT_STEP = 2.0**-20


@dataclass(frozen=True)
class WordClasses:
    """Shape-to-class map (``of_shape``) with per-class token counts (``uses``), unseen mass (``novelties``) and ``slots``."""

    of_shape: np.ndarray
    uses: np.ndarray
    novelties: np.ndarray
    slots: int

    @classmethod
    def from_counts(cls, counts_df: DataFrame, slots: int) -> WordClasses:
        """Bin consecutive word shapes into classes of roughly equal token frequency."""
        shape_totals = (
            counts_df.groupBy("shape").agg(F.sum("uses"), F.count("*")).toArrow()
        )
        token_counts, type_counts = (
            np.bincount(shape_totals[0].to_numpy(), column.to_numpy(), _NUM_WORD_SHAPES)
            for column in shape_totals.columns[1:]
        )
        weights = np.minimum(token_counts, token_counts.sum() / NUM_CLASSES)
        shape_to_class = (
            (weights.cumsum() - weights / 2) / max(weights.sum(), 1e-9) * NUM_CLASSES
        ).clip(max=NUM_CLASSES - 1)
        shape_to_class = shape_to_class.astype(np.uint8)
        # Witten-Bell: count one novel event per distinct word, plus one for the next unseen word.
        return cls(
            shape_to_class,
            np.bincount(shape_to_class, token_counts, NUM_CLASSES),
            np.bincount(shape_to_class, type_counts, NUM_CLASSES) + 1,
            slots,
        )

    def line(
        self, words: TokenizedTexts, shapes: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all input ids as one sequence, with padding around each text, and each word's position in it."""
        input_ids = (
            self.of_shape[shapes].astype(np.int64) * self.slots + keys % self.slots
        )
        positions = np.arange(len(words.codes)) + CONTEXT_RADIUS * (words.rows + 1)
        sequence = np.full(
            len(words.codes) + CONTEXT_RADIUS * len(words.offsets),
            NUM_CLASSES * self.slots,
            "<u2",
        )
        sequence[positions] = input_ids[words.codes]
        return sequence, positions

    def examples(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context input ids and the target class for each position."""
        contexts = np.stack(
            [
                sequence[positions + offset]
                for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
                if offset
            ],
            axis=1,
        )
        return contexts, sequence[positions] // self.slots

    def log_shares(
        self, shapes: np.ndarray, lengths: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        """Return each word's log-probability within its class, given its shape, byte length and corpus count."""
        classes = self.of_shape[shapes]
        log_unseen_mass = np.log(self.novelties[classes]) - (lengths + 1) * math.log(
            256
        )
        log_counts = np.where(counts > 0, np.log(np.maximum(counts, 1)), -np.inf)
        return (
            np.logaddexp(log_counts, log_unseen_mass)
            - np.log(self.uses + self.novelties)[classes]
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A fitted model. ``common`` and ``rare`` map a word's hashed ``key`` to its log-probability ``gain`` over being unseen."""

    classes: WordClasses
    common: Broadcast[tuple[np.ndarray, np.ndarray]]
    rare: DataFrame | None
    network: WindowNetwork


def fit_masked_model(
    documents: DataFrame,
    slots: int = 64,
    words_per_shard: int = 400_000,
    max_broadcast_words: int = 1_000_000,
    seed: int = DEFAULT_SEED,
) -> MaskedLanguageModel:
    """Count the words in the corpus and train for one epoch. Training is skipped if the corpus has no words.

    Texts are chunked and hash-partitioned into shards of about ``words_per_shard`` words. Each round trains one network
    replica per shard on a subset of the shards and averages the replicas (McDonald et al., 2010), so the model is
    bit-identical regardless of input storage or partitioning. ``slots`` is the number of input hash buckets per class.
    At most ``max_broadcast_words`` word counts are broadcast and the rest are joined, which does not affect scores.
    """
    if not 0 < slots < (1 << 16) // NUM_CLASSES:
        raise ValueError(f"a class takes 1 to {(1 << 16) // NUM_CLASSES - 1} slots")
    texts_df = documents.select(
        xxhash64("doc_id").alias("origin"), make_valid_utf8("text").alias("text")
    )
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_words, "key bigint, shape int, length int, uses bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("key", "shape", "length").agg(
            F.sum("uses").alias("uses")
        )
    )
    classes = WordClasses.from_counts(counts_df, slots)
    network = _train_network(
        texts_df, classes, math.ceil(classes.uses.sum() / words_per_shard), seed
    )
    return MaskedLanguageModel(
        classes, *_compute_word_gains(counts_df, classes, max_broadcast_words), network
    )


def score_pseudo_likelihood(
    documents: DataFrame, model: MaskedLanguageModel, drop: Sequence[str] = ()
) -> DataFrame:
    """Add each text's summed conditional ``log_likelihood``, its ``n_tokens``, and the means per token and per byte.

    Every row, including duplicates, is scored independently on its full text. Scores are finite and agree to five
    digits under any partitioning. Null or empty text gets a log-likelihood of 0 and null means. Existing columns with
    the output names are replaced, and empty input returns no rows. Rows are materialized before the rare-word join,
    so use ``drop`` to list columns that are not needed afterwards, especially ``text``.
    """
    classes = model.classes
    common = model.common
    network = model.network
    rare_col = f"rare{temp_column_name(documents)}"

    def score_batch(texts: pa.Array) -> list:
        words, (common_keys, gains) = TokenizedTexts.of(texts), common.value
        keys, shapes, lengths = _extract_word_features(words.vocabulary)
        # Look up keys in sorted order for CPU cache locality.
        order = keys.argsort()
        positions = np.empty(len(keys), np.intp)
        positions[order] = common_keys.searchsorted(keys[order])
        is_rare = common_keys[positions] != keys
        word_log_probs = classes.log_shares(shapes, lengths, 0) + np.where(
            is_rare, 0, gains[positions]
        )
        class_log_probs = network.log_chances(
            *classes.examples(*classes.line(words, shapes, keys))
        )
        is_rare_token = is_rare[words.codes]
        rare_keys = pa.ListArray.from_arrays(
            lengths_to_offsets(is_rare_token)[words.offsets],
            keys[words.codes[is_rare_token]],
        )
        byte_counts = sum_runs(lengths[words.codes] + 1, words.offsets)
        rare_struct = pa.StructArray.from_arrays(
            [rare_keys, byte_counts], ["keys", "bytes"]
        )
        return [
            sum_runs(class_log_probs + word_log_probs[words.codes], words.offsets),
            words.counts,
            rare_struct,
        ]

    schema = f"log_likelihood double, n_tokens bigint, {rare_col} struct<keys: array<bigint>, bytes: bigint>"
    scored_df = with_struct_fields(
        documents, compute_text_metrics(score_batch, schema, make_valid_utf8("text"))
    ).drop(*drop)
    if model.rare is not None:
        scored_df = _add_rare_word_gains(scored_df, rare_col, model.rare)
    denominators = {
        "log_prob_per_token": "n_tokens",
        "log_prob_per_byte": f"{rare_col}.bytes",
    }
    return scored_df.withColumns(
        {
            name: try_divide("log_likelihood", size_col)
            for name, size_col in denominators.items()
        }
    ).drop(rare_col)


def _add_rare_word_gains(
    scored_df: DataFrame, rare_col: str, rare_words_df: DataFrame
) -> DataFrame:
    """Add the gains of the keys in ``rare_col`` to ``log_likelihood``. The words are rare, so the join has no hot keys."""
    row_id_col = f"row{rare_col}"
    gain_col = f"gain{rare_col}"
    scored_df = materialize(
        scored_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    rare_tokens_df = scored_df.select(
        row_id_col, explode(f"{rare_col}.keys").alias("key")
    )
    gains_df = (
        shuffle_join(rare_tokens_df, rare_words_df, ["key"])
        .groupBy(row_id_col)
        .agg(F.sum("gain").alias(gain_col))
    )
    joined_df = scored_df.withColumn(rare_col, col(rare_col).dropFields("keys")).join(
        gains_df, row_id_col, "left"
    )
    return joined_df.withColumn(
        "log_likelihood", col("log_likelihood") + coalesce(gain_col, lit(0.0))
    ).drop(row_id_col, gain_col)


def _extract_word_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed key, shape and byte length of each word.

    A shape encodes whether the word is capitalized, its last two bytes and whether it is short. Suffixes capture
    punctuation, inflection and language, which are the features that context predicts best.
    """
    content, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets)
    last_byte = content[offsets[1:] - 1].astype(np.int32)
    second_last_byte = np.where(
        lengths > 1, content[np.maximum(offsets[1:] - 2, 0)], 0
    ).astype(np.int32)
    is_capitalized = pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1)).to_numpy(
        zero_copy_only=False
    )
    shapes = (
        is_capitalized << 17
        | last_byte << 9
        | second_last_byte << 1
        | (lengths <= _SHORT_WORD_BYTES)
    )
    return (
        hash_values(words).view(np.int64),
        shapes.astype(np.int32),
        lengths.astype(np.int32),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, 16 << 20):
        words = TokenizedTexts.of(block["text"])
        keys, shapes, lengths = _extract_word_features(words.vocabulary)
        yield pa.record_batch(
            {
                "key": keys,
                "shape": shapes,
                "length": lengths,
                "uses": np.bincount(words.codes),
            }
        )


def _compute_word_gains(
    counts_df: DataFrame, classes: WordClasses, max_broadcast_words: int
) -> tuple[Broadcast, DataFrame | None]:
    """Return a broadcast of sorted keys and gains for the top frequency bins that fit, and a DataFrame of the rest."""

    @arrow_udf("double")
    def compute_gain(*columns: pa.Array) -> pa.Array:
        shapes, lengths, counts = (column.to_numpy() for column in columns)
        return pa.array(
            classes.log_shares(shapes, lengths, counts)
            - classes.log_shares(shapes, lengths, 0)
        )

    frequency_bin = floor(4 * log2("uses"))
    is_common = lit(False)
    num_words = 0
    for min_bin, count in sorted(
        counts_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        num_words += count
        is_common = (
            frequency_bin >= min_bin if num_words <= max_broadcast_words else is_common
        )
    columns = "key", compute_gain("shape", "length", "uses").alias("gain")
    common = counts_df.filter(is_common).select(*columns).toArrow().sort_by("key")
    # Append a zero-gain sentinel so lookups stay in bounds, even when there are no common words.
    lookup_table = np.append(
        common["key"].to_numpy(), np.iinfo(np.int64).max
    ), np.append(common["gain"].to_numpy(), 0)
    rare_df = (
        counts_df.filter(~is_common).select(*columns)
        if num_words > max_broadcast_words
        else None
    )
    return counts_df.sparkSession.sparkContext.broadcast(lookup_table), rare_df


def _train_network(
    texts_df: DataFrame, classes: WordClasses, num_shards: int, seed: int
) -> WindowNetwork:
    """Write the encoded texts once, partitioned by training round, then run each round."""
    spark = texts_df.sparkSession
    network = WindowNetwork.random(NUM_CLASSES + 1, classes.slots, seed)
    round_offsets = [0]
    while round_offsets[-1] < num_shards:
        round_offsets.append(
            min(ROUND_GROWTH_FACTOR * round_offsets[-1] + 1, num_shards)
        )
    if not num_shards:
        return network
    chunks_df = texts_df.mapInArrow(
        lambda batches: _chunk_inputs(batches, classes),
        "origin bigint, number bigint, inputs binary",
    )
    chunks_df = chunks_df.select(
        xxhash64(lit(seed), *chunks_df.columns).alias("draw"), "inputs"
    )
    chunks_df = chunks_df.withColumn("shard", pmod("draw", lit(num_shards)))
    chunks_df = chunks_df.withColumn(
        "round",
        sum((col("shard") >= offset).cast("int") for offset in round_offsets[1:]),
    )
    chunks_path = f"{create_scratch_folder(spark)}/pieces"
    num_rounds = len(round_offsets) - 1
    chunks_df.write.partitionBy("round").parquet(chunks_path)

    for round_index, shard_count in enumerate(np.diff(round_offsets).tolist()):
        round_df = (
            spark.read.schema(chunks_df.schema)
            .parquet(chunks_path)
            .filter(col("round") == round_index)
        )
        num_tasks = max(
            math.ceil(shard_count / _SHARDS_PER_TASK),
            min(shard_count, spark.sparkContext.defaultParallelism),
        )
        lr_scales = 1 - round_index / num_rounds, 1 - (round_index + 1) / num_rounds
        network = _train_and_average(
            round_df.withColumn("shard", col("shard").cast("int")),
            num_tasks,
            classes,
            network,
            lr_scales,
        )
    return network


def _chunk_inputs(
    batches: Iterable[pa.RecordBatch], classes: WordClasses
) -> Iterator[pa.RecordBatch]:
    """Split each text's input ids into chunks, including the context before and after each chunk."""
    for block in blocks(batches):
        words = TokenizedTexts.of(block["text"])
        keys, shapes, _ = _extract_word_features(words.vocabulary)
        (sequence, positions), chunk_counts = classes.line(words, shapes, keys), -(
            -words.counts // _CHUNK_WORDS
        )
        rows = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = (
            np.minimum(words.counts[rows] - chunk_indices * _CHUNK_WORDS, _CHUNK_WORDS)
            + 2 * CONTEXT_RADIUS
        )
        input_ids = sequence[
            concat_ranges(
                positions[words.offsets[rows] + chunk_indices * _CHUNK_WORDS]
                - CONTEXT_RADIUS,
                lengths,
            )
        ]
        packed = from_byte_buffer(
            input_ids.view(np.uint8), 2 * lengths_to_offsets(lengths)
        ).cast(pa.binary())
        yield pa.record_batch(
            {
                "origin": block["origin"].take(rows),
                "number": chunk_indices,
                "inputs": packed,
            }
        )


def _train_and_average(
    chunks_df: DataFrame,
    num_tasks: int,
    classes: WordClasses,
    network: WindowNetwork,
    lr_scales: Sequence[float],
) -> WindowNetwork:
    def train_shard(shard: pa.Table) -> pa.Table:
        content, offsets = to_byte_buffer(
            shard.sort_by("draw")["inputs"].combine_chunks()
        )
        positions = concat_ranges(
            offsets[:-1] // 2 + CONTEXT_RADIUS,
            np.diff(offsets) // 2 - 2 * CONTEXT_RADIUS,
        )
        replica = network.trained(
            *classes.examples(content.view("<u2"), positions),
            lr_scales,
            shard["shard"][0].as_py(),
        )
        return pa.table({"steps": [np.rint(replica.weights / _WEIGHT_STEP).tobytes()]})

    def sum_weights(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        replica_weights = (
            np.frombuffer(packed.as_buffer(), np.float32)
            for batch in batches
            for packed in batch["steps"]
        )
        return sum(
            (np.append(weights, 1) for weights in replica_weights),
            np.zeros(len(network.weights) + 1),
        )

    replicas_df = (
        chunks_df.repartitionById(num_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "steps binary")
    )
    sums = sum_over_partitions(
        replicas_df, num_tasks, len(network.weights) + 1, sum_weights
    )
    return (
        WindowNetwork((sums[:-1] * _WEIGHT_STEP / sums[-1]).astype(np.float32))
        if sums[-1]
        else network
    )
