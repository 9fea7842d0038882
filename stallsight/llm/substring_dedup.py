"""Substring deduplication using Rabin-Karp hashes of word windows.

Removes passages that already occur in an earlier document. Identical windows must land in the same
partition, so they are shuffled by their anchor: the minimum hash over all sub-windows a third of the
window's length (a minimiser). Adjacent windows usually share an anchor and are grouped into runs, which
reduces the number of shuffled rows about 20x. A window's own 64-bit hash is only compared within a batch,
so the false positive rate stays near 1e-14 per window regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stallsight.functions.arrays import index_of, explode_lists
from stallsight.llm.corpus import (
    deduplicate_by_id,
    temp_column_name,
    with_struct_fields,
    join_results,
)
from stallsight.llm.words import (
    TokenizedTexts,
    blocks,
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    hash_spans,
)

# An anchor is a hot key if it has at least HOT_ANCHOR_RUNS runs in a 1/SHARES sample. This only affects partitioning.
HOT_ANCHOR_RUNS, SHARES = 16, 16
MAX_HOT_ANCHORS = 200_000

_ANCHOR_HASH_BASE = 0xD1342543DE82EF95
_RUN_SCHEMA = "anchor bigint, doc_id bigint, start int, windows int, hashes binary"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>"


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Replaces ``text`` with the remaining text, preserving its whitespace and line breaks. Adds
    ``n_words``, ``n_removed`` and ``removed``: the maximal spans of removed word indices, with
    ``stop`` exclusive. Windows are matched against the original input, and repeats confined to one
    document are kept. Null, empty and short texts are returned unchanged. Empty input returns no rows.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    Existing columns with the same names as the output columns are overwritten.
    """
    documents = deduplicate_by_id(documents)
    runs_col = temp_column_name(documents)
    runs_by_document = (
        find_repeated_runs(documents, window).repartition("doc_id").groupBy("doc_id")
    )
    with_runs = join_results(
        documents,
        runs_by_document.agg(collect_list(struct("start", "windows")).alias(runs_col)),
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def deduplicate_batch(texts, duplicate_runs):
        text_blocks = blocks([pa.record_batch({"text": texts, "runs": duplicate_runs})])
        return pa.array(
            (
                row
                for block in text_blocks
                for row in _remove_duplicate_spans(block, window)
            ),
            arrow_type,
            size=len(texts),
        )

    return with_struct_fields(
        with_runs,
        arrow_udf(deduplicate_batch, schema)(make_valid_utf8("text"), runs_col),
    ).drop(runs_col)


def find_repeated_runs(documents: DataFrame, window: int) -> DataFrame:
    """Return runs of windows that also occur under a smaller id: ``doc_id``, ``start`` and ``windows`` (run length).

    If a window occurs several times in a document, only its first occurrence is guaranteed to be returned.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    runs = texts.mapInArrow(
        partial(_emit_window_runs, window=window, hot=_find_hot_anchors(texts, window)),
        _RUN_SCHEMA,
    )
    sorted_runs = runs.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return sorted_runs.mapInArrow(
        _find_duplicate_runs, "doc_id bigint, start bigint, windows bigint"
    )


def _find_hot_anchors(texts: DataFrame, window: int) -> np.ndarray:
    """Find boilerplate anchors shared by enough distinct windows to cause partition skew."""
    sample = texts.where(pmod(xxhash64("doc_id"), lit(SHARES)) == 0)
    counts = (
        sample.mapInArrow(
            partial(_emit_window_runs, window=window, hot=np.empty(0, np.int64)),
            _RUN_SCHEMA,
        )
        .groupBy("anchor")
        .count()
    )
    hot = (
        counts.where(col("count") >= HOT_ANCHOR_RUNS)
        .orderBy(desc("count"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    return hot.toArrow()["anchor"].to_numpy()


def _emit_window_runs(
    batches: Iterable[pa.RecordBatch], window: int, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share an anchor.

    Windows with a ``hot`` anchor are keyed by their own hash instead. Each hash is emitted once per block,
    so a very common passage cannot skew a partition. A window that occurs in an earlier document of the
    same block is already a known duplicate, so it is emitted without a hash and keyed by ``doc_id``.
    """
    for block in blocks(batches):
        block = block.sort_by("doc_id")
        words = TokenizedTexts.of(block["text"])
        rows, starts = words.windows(window)
        word_hashes = words.hashes()
        hashes = hash_spans(word_hashes, starts, starts + window).view(np.int64)
        first_indices = _first_occurrence_indices(hashes)
        is_duplicate = rows[first_indices] < rows
        emit_mask = is_duplicate | (first_indices == np.arange(len(first_indices)))
        rows = rows[emit_mask]
        starts = starts[emit_mask]
        hashes = hashes[emit_mask]
        is_duplicate = is_duplicate[emit_mask]

        anchors = _compute_anchors(word_hashes, window)[starts]
        doc_ids = block["doc_id"].to_numpy()[rows]
        is_hot = index_of(pa.array(anchors), pa.array(hot)) >= 0
        anchors = np.where(is_duplicate, doc_ids, np.where(is_hot, hashes, anchors))
        run_starts = find_run_starts(
            rows, starts - np.arange(len(starts)), anchors, is_duplicate
        )
        lengths = np.diff(run_starts, append=len(rows))
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts],
                "doc_id": doc_ids[run_starts],
                "start": (starts[run_starts] - words.offsets[rows[run_starts]]).astype(
                    np.int32
                ),
                "windows": lengths.astype(np.int32),
                "hashes": from_byte_buffer(
                    hashes[~is_duplicate],
                    8 * lengths_to_offsets(lengths * ~is_duplicate[run_starts]),
                ).cast(pa.binary()),
            }
        )


def _compute_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum sub-window hash of the window at each word, computing the sliding minimum by doubling."""
    subwindow = max(window // 3, 1)
    starts = np.arange(len(word_hashes) - subwindow + 1)
    min_hashes = hash_spans(
        word_hashes, starts, starts + subwindow, _ANCHOR_HASH_BASE
    ).view(np.int64)
    covered = subwindow
    while covered < window:
        step = min(covered - subwindow + 1, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _find_duplicate_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find duplicates in runs sorted by anchor and id. Only the last anchor's windows carry over to the next batch."""
    carry_hashes = carry_ids = carry_anchors = np.empty(0, np.int64)
    for batch in filter(len, batches):
        lengths, (content, offsets) = batch["windows"].to_numpy(), to_byte_buffer(
            batch["hashes"]
        )
        doc_ids, anchors = (
            np.repeat(batch[name].to_numpy(), lengths) for name in ("doc_id", "anchor")
        )
        is_duplicate = np.repeat(np.diff(offsets) == 0, lengths)
        hashes = np.concatenate([carry_hashes, content.view(np.int64)])
        candidate_ids = np.append(carry_ids, doc_ids[~is_duplicate])
        candidate_anchors = np.append(carry_anchors, anchors[~is_duplicate])
        seen_earlier = candidate_ids[_first_occurrence_indices(hashes)] < candidate_ids
        is_duplicate[~is_duplicate] = seen_earlier[len(carry_ids) :]
        carry_mask = ~seen_earlier & (candidate_anchors == anchors[-1])
        carry_hashes = hashes[carry_mask]
        carry_ids = candidate_ids[carry_mask]
        carry_anchors = candidate_anchors[carry_mask]

        doc_ids = doc_ids[is_duplicate]
        starts = concat_ranges(batch["start"].to_numpy(), lengths)[is_duplicate]
        run_starts = find_run_starts(doc_ids, starts - np.arange(len(starts)))
        window_counts = np.diff(run_starts, append=len(starts))
        yield pa.record_batch(
            {
                "doc_id": doc_ids[run_starts],
                "start": starts[run_starts],
                "windows": window_counts,
            }
        )


def _first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each hash."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return find_run_starts(np.maximum.accumulate(codes))[codes]


def _remove_duplicate_spans(block: pa.RecordBatch, window: int) -> Iterator[tuple]:
    """Remove from each document every occurrence of the windows listed in its ``runs``."""
    words = TokenizedTexts.of(pc.if_else(block["runs"].is_valid(), block["text"], ""))
    rows, starts = words.windows(window)
    window_offsets = np.searchsorted(rows, np.arange(block.num_rows + 1))
    parent_rows, runs = explode_lists(block["runs"])
    is_flagged = np.zeros(len(rows), dtype=bool)
    is_flagged[
        concat_ranges(
            window_offsets[parent_rows] + runs.field("start").to_numpy(),
            runs.field("windows").to_numpy(),
        )
    ] = True
    is_duplicate = is_flagged[
        _first_occurrence_indices(
            hash_spans(words.hashes(), starts, starts + window).view(np.int64) ^ rows
        )
    ]
    for text, start, stop in zip(
        block["text"].cast(pa.large_binary()), window_offsets, window_offsets[1:]
    ):
        yield _cut(text.as_py(), np.flatnonzero(is_duplicate[start:stop]), window)


def _cut(text: bytes | None, starts: np.ndarray, window: int) -> tuple:
    """Merge the windows at ``starts`` (sorted ascending) into maximal spans and remove them from ``text``."""
    content = np.frombuffer(text or b"", np.uint8)
    is_word_start = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    is_word_start[1:] &= ~is_word_start[:-1]
    if not len(starts):
        return text, np.count_nonzero(is_word_start), 0, []

    gaps = np.flatnonzero(np.diff(starts) > window)
    spans = np.stack(
        [starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + window], axis=1
    )
    word_starts = np.append(np.flatnonzero(is_word_start), len(text))
    boundaries = [0, *word_starts[spans.ravel()], len(text)]
    remaining_text = b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text,
        len(word_starts) - 1,
        int(np.diff(spans).sum()),
        list(map(tuple, spans.tolist())),
    )
