"""Filter interaction audit: count the rows each filter removes at every step of every ordering, in a single pass.

Documents are aggregated by part and *mask*, a bitmask of the filters they fail. The rows that pass a subset of
filters do not depend on filter order, so all subsets are enumerated in Gray code order, toggling one filter at a
time. Each mask tracks how many active filters it fails and counts as surviving while that number is zero. Any
step of any ordering is then the difference between two precomputed subsets.
"""

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    unhex,
    when,
)

from stallsight.llm.corpus import deduplicate_by_id, with_struct_fields
from stallsight.llm.words import (
    TokenizedTexts,
    to_byte_buffer,
    compute_text_metrics,
    find_run_starts,
    sum_runs,
)
from stallsight.operators.joins import lookup_join
from stallsight.workspace import materialize

# Each part's report has one row per step of every permutation: 322,560 rows at this limit.
MAX_FILTERS = 8

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"
# Maps each filter's letter in ``filter_order`` to its column in ``evaluate_standard_filters``.
STANDARD_FILTERS = {
    "A": "too_short",
    "B": "repetitive",
    "C": "shouting",
    "D": "has_symbols",
    "E": "is_copy",
}

_TEXT_FAILURES_SCHEMA = (
    "too_short boolean, repetitive boolean, shouting boolean, has_symbols boolean"
)


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with its ``filter`` and row counts.

    ``fail_conditions`` maps a letter to the condition under which a row fails that filter. Counts are per part and
    include zeros: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it, but were removed earlier) and
    ``unique_fails`` (fail only this filter). ``shapley`` is the filter's removals summed over all orderings, i.e.
    its Shapley value times the number of orderings. Each entry in ``loss_conditions`` adds a column counting the
    removed rows that match it.

    Duplicate rows are counted. A null condition is treated as false, and a null part as the empty string.
    Empty input returns no rows. Input columns are not passed through, so column names cannot collide.
    """
    letters = list(fail_conditions)
    loss_conditions = loss_conditions or {}
    if not 0 < len(letters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in letters
    ):
        raise ValueError(f"name 1 to {MAX_FILTERS} filters, each by one character")
    mask = sum(
        when(failed, 1 << bit).otherwise(0)
        for bit, failed in enumerate(fail_conditions.values())
    )
    counts = array(count("*"), *map(count_if, loss_conditions.values()))
    mask_counts_df = (
        df.groupBy(coalesce(part.cast("string"), lit("")), mask)
        .agg(counts)
        .toDF("part", "mask", "tallies")
    )
    loss_names = list(loss_conditions)

    def build_report(group: pa.Table) -> pa.Table:
        survivors = count_survivors_by_subset(
            group["mask"].to_numpy(),
            np.array(group["tallies"].to_pylist()),
            len(letters),
        )
        steps = _build_steps_table(survivors, letters, loss_names)
        return steps.add_column(0, "part", pa.repeat(group["part"][0], steps.num_rows))

    count_cols = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_names,
        "shapley",
    ]
    schema = ", ".join(
        [
            "part string, filter_order string, step int",
            *(f"`{name}` bigint" for name in count_cols),
        ]
    )
    return mask_counts_df.groupBy("part").applyInArrow(
        build_report, f"{schema}, filter string"
    )


def count_survivors_by_subset(
    masks: np.ndarray, counts: np.ndarray, num_filters: int
) -> np.ndarray:
    """For each filter subset, indexed by bitmask, sum the ``counts`` of the masks that pass all its filters."""
    active_failures = np.zeros(len(masks), np.int64)
    running_total = counts.sum(axis=0)
    survivors = np.tile(running_total, (1 << num_filters, 1))
    subset = 0
    for step in range(1, 1 << num_filters):
        toggled_bit = step & -step
        subset ^= toggled_bit
        failing = (masks & toggled_bit) != 0
        if subset & toggled_bit:
            running_total = running_total - counts[
                failing & (active_failures == 0)
            ].sum(axis=0)
            active_failures += failing
        else:
            active_failures -= failing
            running_total = running_total + counts[
                failing & (active_failures == 0)
            ].sum(axis=0)
        survivors[subset] = running_total
    return survivors


def evaluate_standard_filters(
    documents: DataFrame, part_col: str = "source"
) -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and a failure flag for each of the ``STANDARD_FILTERS``.

    The filters flag documents with under 200 words, under 50% distinct words, over 2% uppercase A-Z characters,
    any of the ``SYMBOLS``, or the same text as a document with a smaller id in any part. Null text is treated as
    empty: it is too short, and a duplicate of any earlier empty text. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the greatest text.
    """
    texts = deduplicate_by_id(documents).select(
        "doc_id", col(part_col).alias("part"), coalesce("text", lit("")).alias("text")
    )
    flagged_df = with_struct_fields(
        texts, compute_text_metrics(_evaluate_text_filters, _TEXT_FAILURES_SCHEMA)
    )
    flagged_df = materialize(
        flagged_df.withColumn("digest", unhex(sha2("text", 256))).drop("text")
    )
    digest_stats_df = flagged_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    joined_df = lookup_join(
        flagged_df,
        digest_stats_df.filter(col("copies") > 1).drop("copies"),
        ["digest"],
        "left",
    )
    return joined_df.withColumn(
        "is_copy", col("doc_id") > coalesce("first_id", "doc_id")
    ).drop("digest", "first_id")


def audit_standard_filters(
    documents: DataFrame, labels: DataFrame, part_col: str = "source"
) -> DataFrame:
    """Run ``audit_filters`` on the standard filters, adding ``good_lost`` and ``toxic_lost`` counts from ``labels``.

    A document is good if any of its label rows has ``quality`` = 1, and toxic if any has ``toxic`` = 1.
    """
    doc_labels_df = labels.groupBy("doc_id").agg(
        *(bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    return audit_filters(
        evaluate_standard_filters(documents, part_col).join(
            doc_labels_df, "doc_id", "left"
        ),
        {letter: col(name) for letter, name in STANDARD_FILTERS.items()},
        col("part"),
        {"good_lost": col("quality"), "toxic_lost": col("toxic")},
    )


def _build_steps_table(
    survivors: np.ndarray, letters: list[str], loss_names: list[str]
) -> pa.Table:
    orders = np.array(list(permutations(range(len(letters)))))
    filter_indices = orders.ravel()
    applied_masks = (1 << orders).cumsum(axis=1).ravel()
    filter_bits = 1 << filter_indices
    full_mask = len(survivors) - 1
    remaining, (removed, *loss_counts) = (
        survivors[:, 0],
        (survivors[applied_masks ^ filter_bits] - survivors[applied_masks]).T,
    )
    shapley = np.zeros(len(letters), np.int64)
    np.add.at(shapley, filter_indices, removed)
    return pa.table(
        {
            "filter_order": np.repeat(
                ["".join(order) for order in permutations(letters)], len(letters)
            ),
            "step": np.bitwise_count(applied_masks).astype(np.int32),
            "kept": remaining[applied_masks],
            "removed": removed,
            "redundant": remaining[0] - remaining[filter_bits] - removed,
            "unique_fails": remaining[full_mask ^ filter_bits] - remaining[full_mask],
            **dict(zip(loss_names, loss_counts)),
            "shapley": shapley[filter_indices],
            "filter": np.array(letters)[filter_indices],
        }
    )


def _evaluate_text_filters(texts: pa.Array) -> list[np.ndarray]:
    words, (content, offsets) = TokenizedTexts.of(texts), to_byte_buffer(texts)
    vocab_size = max(len(words.vocabulary), 1)
    row_word_keys = np.sort(words.rows * vocab_size + words.codes)
    distinct_counts = np.bincount(
        row_word_keys[find_run_starts(row_word_keys)] // vocab_size,
        minlength=len(texts),
    )
    # In UTF-8, every byte except a continuation byte (10xxxxxx) starts a character.
    char_counts = sum_runs(content & 0xC0 != 0x80, offsets)
    uppercase_counts = sum_runs((content >= ord("A")) & (content <= ord("Z")), offsets)
    symbol_counts = sum_runs(
        np.logical_or.reduce([content == symbol for symbol in SYMBOLS]), offsets
    )
    return [
        words.counts < MIN_WORDS,
        100 * distinct_counts < MIN_DISTINCT_PERCENT * words.counts,
        100 * uppercase_counts > MAX_CAPITAL_PERCENT * char_counts,
        symbol_counts > 0,
    ]
