"""Benchmark contamination detection with SimHash, using only DataFrame operations.

Windows. Items are bucketed into size classes. Each class splits text into blocks and treats every four
consecutive blocks as a window, using the largest block size for which any copy of its items contains
a full window. Items are fingerprinted from both ends at every offset within a block, so the first and
last full windows of a verbatim copy are at Hamming distance 0 regardless of its position. An edit in
the middle can change both, so an item is also indexed by all its windows of the next smaller class, at
half the radius. An item too short for any class is a single shingle, whose hash is its fingerprint.

Lookup. Each 60-bit fingerprint is split into ``radius // 2 + 1`` parts. Two fingerprints within the
radius differ by at most one bit in some part, and the index stores each part of an item's window both
unchanged and with each bit flipped (multi-index hashing, Norouzi et al., 2012). An equi-join therefore
finds all such pairs.

Verification. Hits identify candidate spans of words. Every passage in a span is compared exactly with
whole items using word shingles, down-weighting those common to many items, such as a shared prompt.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    lower,
    pmod,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from stallsight.llm.corpus import deduplicate_by_id, join_results
from stallsight.llm.expressions import indices
from stallsight.operators.joins import lookup_join
from stallsight.workspace import SizedDataFrame, materialize, materialize_with_stats

FINGERPRINT_BITS = 60
WINDOW_BLOCKS = 4
# Words per block for each size class. Votes are summed pairwise, so window lengths must be powers of two.
BLOCK_SIZES = (1, 2, 4, 8)
# Words of up to this many bytes are so common that they would make all windows similar, so they are hashed as bigrams.
SHORT_WORD_BYTES = 4

# Scripts written without spaces. The leading range is only an optimization: most characters skip the script lookups.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"
# The weight of a shingle unique to one item. Integer weights make sums independent of summation order.
_WEIGHT_SCALE = 10**9
_PUNCTUATION_PATTERN = r"[^a-z \p{L}\p{M}\p{N}]+ ?"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for treating a passage as a leak of a benchmark item.

    The passage must be at most ``stretch`` times the item's length and contain a weighted fraction of at least
    ``threshold`` of the item's shingles of ``shingle_words`` words. It is a candidate if one of its windows is within
    Hamming distance ``radius`` of an item's, or a smaller window is within half of that. At most about
    ``max_index_rows`` index rows are broadcast at once, roughly 800 per item. A larger index is joined against the
    materialized fingerprints in multiple passes.
    """

    radius: int = 9
    shingle_words: int = 5
    threshold: float = 0.8
    stretch: int = 2
    max_index_rows: int = 2_000_000

    def parts(self) -> list[tuple[int, int]]:
        """Return the bit offset and width of each part of a fingerprint."""
        num_parts = self.radius // 2 + 1
        boundaries = [FINGERPRINT_BITS * i // num_parts for i in range(num_parts + 1)]
        return [(low, high - low) for low, high in zip(boundaries, boundaries[1:])]


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best passage's ``similarity`` and matching ``first_word`` for each leaked (``doc_id``, ``item_id``).

    Words are lowercased runs of letters and digits, so matching ignores case and punctuation. In scripts without
    spaces, each character is a word. Items of ``benchmark`` (``item_id``, ``text``) of any length are searched,
    except those returned by ``find_unsearchable_items``. Ties go to the earliest passage. Null and empty
    documents never match. ``doc_id`` must be unique.
    """
    items = benchmark.select("item_id", _words(col("text")).alias("words")).distinct()
    items = items.withColumns(
        {"item": xxhash64("item_id", "words"), "length": array_size("words")}
    )
    items = materialize(items.filter(col("length") > 0))
    max_passage_length = F.max(col("length") * config.stretch).alias("reach")
    item_windows = build_item_windows(items, config.radius).groupBy(
        "block", "fingerprint"
    )
    item_windows = materialize(
        item_windows.agg(F.max("radius").alias("radius"), max_passage_length)
    )
    index_rows, size_classes = (
        _build_window_index(item_windows, config)
        .agg(count("*"), sort_array(collect_set("block")))
        .first()
    )

    num_passes = max(math.ceil(index_rows / config.max_index_rows), 1)
    windows = build_document_windows(documents, size_classes or BLOCK_SIZES[-1:])
    windows = materialize(windows) if num_passes > 1 else windows
    spans_by_pass = []
    for pass_index in range(num_passes):
        hits = find_similar_windows(
            windows,
            item_windows.filter(pmod("fingerprint", lit(num_passes)) == pass_index),
            config,
        )
        spans = hits.selectExpr(
            "doc_id", "greatest(start - reach, 0) as begin", "start + reach as stop"
        )
        spans_by_pass.append(materialize(_merge_spans(spans)))
    candidate_spans = _merge_spans(reduce(lambda acc, df: acc.union(df), spans_by_pass))

    candidates = lookup_join(
        documents.select("doc_id", "text"), candidate_spans, ["doc_id"]
    )
    leaks = _score_passages(candidates, build_item_shingles(items, config)).filter(
        col("similarity") >= config.threshold
    )
    sort_key = struct("similarity", (-col("first_word")).alias("earliness"))
    best_matches = leaks.groupBy("doc_id", "item_id").agg(F.max(sort_key).alias("best"))
    return best_matches.select(
        "doc_id",
        "item_id",
        "best.similarity",
        (-col("best.earliness")).alias("first_word"),
    )


def find_unsearchable_items(benchmark: DataFrame) -> DataFrame:
    """Return the benchmark items that are skipped because they contain no letters or digits."""
    return benchmark.filter(array_size(_words(col("text"))) == 0)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``leaked_items`` and their maximum ``similarity`` (empty and 0 if clean).

    Rows with a null id are dropped, and among duplicate ids the row whose text sorts last is kept. Existing columns with
    the result names are overwritten. Empty input returns no rows, and an empty benchmark marks all documents clean.
    """
    documents = deduplicate_by_id(documents)
    summary = (
        find_leaks(documents, benchmark, config)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("item_id")).alias("leaked_items"),
            F.max("similarity").alias("similarity"),
        )
    )
    return join_results(documents, summary).withColumns(
        {
            "contaminated": col("similarity").isNotNull(),
            "leaked_items": coalesce("leaked_items", array()),
            "similarity": coalesce("similarity", lit(0.0)),
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the uncontaminated documents with all their columns, deduplicated as in ``flag_contaminated``."""
    documents = deduplicate_by_id(documents)
    return documents.join(
        find_leaks(documents, benchmark, config).select("doc_id"), "doc_id", "anti"
    )


def build_document_windows(
    documents: DataFrame, size_classes: Sequence[int]
) -> DataFrame:
    """Return the ``doc_id``, size class (``block``), ``start`` and ``fingerprint`` of each window in each class.

    A size class is one of ``BLOCK_SIZES`` or, for items too short for those, ``max(BLOCK_SIZES)`` plus the item length.
    """
    tokenized = documents.select("doc_id", _words(col("text")).alias("words"))
    window_dfs = []
    if block_sizes := [block for block in size_classes if block in BLOCK_SIZES]:
        windows = [
            (offset, WINDOW_BLOCKS * size)
            for size in block_sizes
            for offset in range(0, max(block_sizes), size)
        ]
        window_dfs.append(
            _fingerprint_windows(tokenized, windows, max(block_sizes), "doc_id")
        )
    if short_lengths := [
        block - max(BLOCK_SIZES) for block in size_classes if block not in BLOCK_SIZES
    ]:
        shingles = _explode_shingles(
            tokenized.withColumn("width", explode(lit(short_lengths)))
        )
        window_dfs.append(
            shingles.select("doc_id", "start", *_single_shingle_columns())
        )
    return reduce(lambda acc, df: acc.unionByName(df), window_dfs)


def build_item_windows(items: DataFrame, radius: int) -> DataFrame:
    """Return the item ``length``, size class (``block``), ``radius`` and ``fingerprint`` of each item window."""
    length = col("length")
    short_items = _explode_shingles(
        items.filter(length <= WINDOW_BLOCKS).withColumn("width", length)
    )
    block_size = greatest(
        *(when(length >= (WINDOW_BLOCKS + 1) * size, size) for size in BLOCK_SIZES)
    )
    items = items.filter(length > WINDOW_BLOCKS).withColumn("block", block_size)
    width = WINDOW_BLOCKS * col("block") + 1
    start_offsets = indices(col("block"))
    end_offsets = transform(
        start_offsets, lambda offset: col("length") - width - offset
    )
    boundary_offsets = explode(array_union(start_offsets, end_offsets)).alias("offset")
    boundary_windows = items.select("*", boundary_offsets, lit(radius).alias("radius"))
    # Don't halve to one-word blocks: that doubles the work per document, for items too short to still match once edited.
    half_block_items = items.withColumn(
        "block", F.expr("if(block > 2, shiftright(block, 1), block)")
    )
    all_offsets = explode(indices(col("length") - width + 1)).alias("offset")
    windows = boundary_windows.unionByName(
        half_block_items.select("*", all_offsets, lit(radius // 2).alias("radius"))
    )
    sliced_windows = windows.withColumns(
        {"words": F.slice("words", col("offset") + 1, width), "own": col("block")}
    )
    prefix_windows = [(0, WINDOW_BLOCKS * size) for size in BLOCK_SIZES]
    fingerprints = _fingerprint_windows(
        sliced_windows,
        prefix_windows,
        2 * prefix_windows[-1][1],
        "length",
        "radius",
        "own",
    ).filter("block = own")
    short_fingerprints = short_items.select(
        "length", lit(0).alias("radius"), *_single_shingle_columns()
    )
    return fingerprints.drop("own", "start").unionByName(short_fingerprints)


def _words(text: Column) -> Column:
    normalized = regexp_replace(
        lower(coalesce(text, lit(""))), _PUNCTUATION_PATTERN, " "
    )
    return array_remove(
        split(regexp_replace(normalized, _UNSPACED_SCRIPT_PATTERN, " $0 "), " "), ""
    )


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into n-grams of ``width`` words, each with its ``start`` and hashed ``shingle``."""
    exploded = df.withColumn(
        "start", explode(indices(array_size("words") - col("width") + 1))
    )
    return exploded.withColumn(
        "shingle", xxhash64(F.slice("words", col("start") + 1, "width"))
    ).drop("words")


def _single_shingle_columns() -> list[Column]:
    fingerprint = col("shingle").bitwiseAND((1 << FINGERPRINT_BITS) - 1)
    return [
        (col("width") + max(BLOCK_SIZES)).alias("block"),
        fingerprint.alias("fingerprint"),
    ]


def _fingerprint_windows(
    tokenized: DataFrame,
    windows: list[tuple[int, int]],
    stride: int,
    *passthrough_cols: str,
) -> DataFrame:
    """Return the ``block`` size, ``start`` and SimHash (bitwise majority of hashes) of each full window of ``words``.

    One row per ``stride`` words computes all ``windows``, given as (offset, length). Vote counts are bit-sliced: each
    binary digit of a count is a column with one bit per hash bit. A range's count is the sum of those of its halves.
    """
    hash_sql = f"(word, next) -> xxhash64(word, if(octet_length(word) <= {SHORT_WORD_BYTES}, next, null))"
    df = tokenized.selectExpr(
        *passthrough_cols,
        f"zip_with(words, slice(words, 2, size(words)), {hash_sql}) as hashes",
    )
    df = df.selectExpr(
        "*",
        "size(hashes) as end",
        f"explode(sequence(0, size(hashes), {stride})) as base",
    )
    retained_cols = [*passthrough_cols, "base", "end"]
    max_length = max(length for _, length in windows)
    initial_counts = (
        f"coalesce(get(hashes, base + {pos}), 0) as {_vote_count_columns(pos, 1)[0]}"
        for pos in range(max_length)
    )
    df = df.selectExpr(*retained_cols, *initial_counts)

    for width in (2**level for level in range(1, max_length.bit_length())):
        range_starts = {
            pos
            for offset, length in windows
            if length >= width
            for pos in range(offset, offset + length, width)
        }
        count_exprs = (
            digit
            for offset in sorted(range_starts)
            for digit in _merge_vote_counts_sql(offset, width)
        )
        fingerprint_exprs = {
            f"print{offset}_{width}": _majority_vote_sql(offset, width)
            for offset, length in windows
            if length == width
        }
        df = (_split_codegen_method(df) if width in (2, 8) else df).selectExpr(
            *retained_cols, *count_exprs
        )
        df = df.selectExpr(
            "*", *(f"{expr} as {name}" for name, expr in fingerprint_exprs.items())
        )
        retained_cols = [*retained_cols, *fingerprint_exprs]

    structs_sql = ", ".join(
        f"struct({length // WINDOW_BLOCKS} as block, base + {offset} as start, print{offset}_{length} as fingerprint)"
        for offset, length in windows
    )
    exploded = _split_codegen_method(df.select(*retained_cols)).selectExpr(
        "*", f"inline(array({structs_sql}))"
    )
    return exploded.filter(f"start + {WINDOW_BLOCKS} * block <= end").select(
        *passthrough_cols, "block", "start", "fingerprint"
    )


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Insert a no-op generator so Spark splits its generated method, as the JVM does not JIT-compile huge methods."""
    return df.selectExpr("inline(array(struct(*)))")


def _vote_count_columns(offset: int, width: int) -> list[str]:
    """Return the names of the vote count columns for a range of words, least significant digit first."""
    return [f"count{offset}_{width}_{digit}" for digit in range(width.bit_length())]


def _merge_vote_counts_sql(offset: int, width: int) -> list[str]:
    left = _vote_count_columns(offset, width // 2)
    right = _vote_count_columns(offset + width // 2, width // 2)
    digits, carry = [f"{left[0]} ^ {right[0]}"], f"({left[0]} & {right[0]})"
    for left_digit, right_digit in zip(left[1:], right[1:]):
        digits.append(f"({left_digit} ^ {right_digit}) ^ {carry}")
        carry = f"(({left_digit} & {right_digit}) | (({left_digit} ^ {right_digit}) & {carry}))"
    return [
        f"{digit} as {name}"
        for digit, name in zip([*digits, carry], _vote_count_columns(offset, width))
    ]


def _majority_vote_sql(offset: int, width: int) -> str:
    *low_digits, half_digit, top_digit = _vote_count_columns(offset, width)
    return f"({top_digit} | ({half_digit} & ({' | '.join(low_digits)}))) & {(1 << FINGERPRINT_BITS) - 1}"


def _build_lookup_keys(config: MatchConfig, flips: bool) -> Column:
    """Explode a fingerprint into join keys of size class, part index and part bits. ``flips`` adds all one-bit flips.

    The keys are dense integers, which lets Spark use an array-backed lookup.
    """
    parts = config.parts()
    class_prefix = (
        f"shiftleft(bigint(block), {min(parts[-1][1], FINGERPRINT_BITS // 2)})"
    )
    keys = [
        f"({class_prefix} ^ (shiftright(fingerprint, {offset}) & {(1 << width) - 1}) ^ {mask}) * {len(parts)} + {part_index}"
        for part_index, (offset, width) in enumerate(parts)
        for mask in [0, *(1 << bit for bit in range(width if flips else 0))]
    ]
    return explode(F.expr(f"array({', '.join(keys)})")).alias("key")


def _build_window_index(item_windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Index each window by its keys. A radius below the part count needs no bit flips, as some part matches exactly."""
    needs_flips = col("radius") >= len(config.parts())
    flipped = item_windows.filter(needs_flips).select(
        "*", _build_lookup_keys(config, flips=True)
    )
    return flipped.union(
        item_windows.filter(~needs_flips).select(
            "*", _build_lookup_keys(config, flips=False)
        )
    )


def find_similar_windows(
    document_windows: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each pair of same-class document and item windows within the item window's ``radius``, exactly once."""
    index = (
        _build_window_index(item_windows, config)
        .withColumnRenamed("fingerprint", "item_fingerprint")
        .drop("block")
    )
    # Sorting makes each key's entries contiguous in executor memory, which makes probing much faster.
    index = materialize(index.orderBy("key"))
    probes = document_windows.select("*", _build_lookup_keys(config, flips=False))
    xor_sql = "fingerprint ^ item_fingerprint"
    parts = config.parts()
    first_matching_part = " ".join(
        f"when bit_count(shiftright({xor_sql}, {offset}) & {(1 << width) - 1}) <= radius div {len(parts)} then {part_index}"
        for part_index, (offset, width) in enumerate(parts)
    )
    is_match = f"bit_count({xor_sql}) <= radius and key % {len(parts)} = case {first_matching_part} end"
    return probes.join(broadcast(index), "key").filter(is_match)


def build_item_shingles(items: DataFrame, config: MatchConfig) -> SizedDataFrame:
    """Return each distinct (``item``, ``shingle``) with its ``weight``, the item ``total`` and ``starts`` per passage.

    ``telltale`` marks the highest-weight shingles for prefix filtering: a passage needs one to reach the threshold.
    """
    shingles = _explode_shingles(
        items.withColumn("width", least("length", lit(config.shingle_words)))
    )
    num_starts = (col("length") * config.stretch - col("width") + 1).alias("starts")
    shingles = shingles.select(
        "item", "item_id", "width", num_starts, "shingle"
    ).distinct()
    weights = shingles.groupBy("shingle").agg(
        ceil(_WEIGHT_SCALE / sqrt(count("*"))).alias("weight")
    )
    by_item = Window.partitionBy("item")
    preceding_weight = F.sum("weight").over(
        by_item.orderBy(desc("weight"), "shingle")
    ) - col("weight")
    weighted = shingles.join(weights, "shingle").withColumn(
        "total", F.sum("weight").over(by_item)
    )
    return materialize_with_stats(
        weighted.withColumn(
            "telltale",
            _weight_fraction(col("total") - preceding_weight) >= config.threshold,
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        F.min("begin").alias("begin"), F.max("stop").alias("stop")
    )


def _weight_fraction(weight: Column) -> Column:
    return F.round(weight / col("total"), 9)


def _score_passages(candidates: DataFrame, item_shingles: SizedDataFrame) -> DataFrame:
    """Compute the ``similarity`` of each passage between ``begin`` and ``stop`` that has a match at its ``first_word``.

    This is a sweep line: a match counts once the sliding passage contains it and no earlier copy of its shingle,
    until the passage starts past it. A running sum over these entry and exit events scores all passages at once.
    """
    widths = [
        width for (width,) in item_shingles.frame.select("width").distinct().collect()
    ] or [1]
    words = F.slice(
        _words(col("text")), col("begin") + 1, col("stop") - col("begin")
    ).alias("words")
    doc_shingles = _explode_shingles(
        candidates.select("doc_id", "begin", words).withColumn(
            "width", explode(lit(widths))
        )
    )
    doc_shingles = doc_shingles.select(
        "doc_id", "shingle", (col("begin") + col("start")).alias("place")
    )
    matches = materialize(
        lookup_join(doc_shingles, item_shingles.select("shingle"), ["shingle"], "semi")
    )
    prefix_shingles = replace(
        item_shingles,
        frame=item_shingles.frame.filter("telltale").select("shingle", "item"),
    )
    candidate_pairs = (
        lookup_join(matches, prefix_shingles, ["shingle"])
        .select("doc_id", "item")
        .distinct()
    )
    shared_shingles = (
        lookup_join(candidate_pairs, item_shingles, ["item"])
        .join(matches, ["doc_id", "shingle"])
        .repartition("doc_id", "item")
    )

    position, weight = col("place"), col("weight")
    previous_position = lag(position).over(
        Window.partitionBy("doc_id", "item", "shingle").orderBy(position)
    )
    shared_shingles = shared_shingles.withColumn(
        "entry", greatest(previous_position, position - col("starts")) + 1
    )
    events = shared_shingles.select(
        "*", stack(lit(2), "entry", weight, position, -weight).alias("moment", "change")
    )
    sweep_window = Window.partitionBy("doc_id", "item").orderBy(
        "moment", desc("change")
    )
    similarity = _weight_fraction(F.sum("change").over(sweep_window) + weight).alias(
        "similarity"
    )
    scored = events.select(
        "doc_id", "item_id", position.alias("first_word"), "change", similarity
    )
    return scored.filter(col("change") < 0)
