"""Read large text files in parallel by byte range, and concatenate part files into a single file.

Whether a byte is inside quotes depends on all preceding bytes, so the first pass scans each byte range once per
possible initial parser state. Chaining these small results from the start of the file resolves each range's actual
state and its first safe split offset. A second pass reads the data between consecutive split offsets.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallsight.functions import jvm
from stallsight.operators.joins import lookup_join
from stallsight.operators.tiles import MAX_TASKS
from stallsight.sources import files as storage
from stallsight.workspace import create_local_df

RANGE_BYTES = 4 << 20
# Spans with no split point, such as everything after an unclosed quote, are not read if they exceed this size.
MAX_PART_BYTES = 256 << 20

# Prefixes that put a CSV parser in each state: at field start, in an unquoted field (quotes are data), in quotes.
_CSV_STATE_PREFIXES = (b",", b"x", b',"')
_CSV_QUOTES_PATTERN = rb'(?<=[,\n])"(?:[^"]++|"")*+"|(?<![,\n])"'
_CSV_LINE_PATTERN = re.compile(rb'(?:[^"\n]++|%b)*+\n' % _CSV_QUOTES_PATTERN)
_CSV_BALANCED_QUOTES_PATTERN = re.compile(rb'(?:[^"]++|%b)*+' % _CSV_QUOTES_PATTERN)


class ScanResult(NamedTuple):
    """A range's final ``state``, net ``nesting`` change, first split offset (``cut``) and relative depth there."""

    state: int
    nesting: int = 0
    cut: int = -1
    cut_nesting: int = 0


class FileSyntax(NamedTuple):
    """A file format's ``scan`` function, number of parser ``states``, and the nesting depth where splits are safe."""

    scan: Callable[[bytes, int], ScanResult]
    states: int
    cut_nesting: int


def _scan_csv(content: bytes, state: int) -> ScanResult:
    """Scan a CSV byte range for a split point after the first unquoted newline."""
    text = _CSV_STATE_PREFIXES[state] + content
    line_match = _CSV_LINE_PATTERN.match(text)
    end_state = (
        2
        if not _CSV_BALANCED_QUOTES_PATTERN.fullmatch(text)
        else 1 if _CSV_BALANCED_QUOTES_PATTERN.fullmatch(text + b'"') else 0
    )
    return ScanResult(
        end_state,
        cut=line_match.end() - len(_CSV_STATE_PREFIXES[state]) if line_match else -1,
    )


def _scan_json(content: bytes, state: int) -> ScanResult:
    """Scan a JSON byte range for a split point before the first outermost comma.

    The parser states are 0 (outside a string), 1 (inside a string) and 2 (after a backslash).
    """
    masked = re.sub(rb"(?s)\\.", b"__", b"_" + content[1:] if state == 2 else content)
    byte_values = np.frombuffer(masked, np.uint8)
    offsets = np.flatnonzero(np.isin(np.arange(256), list(b'",[]{}'))[byte_values])
    tokens = byte_values[offsets]
    in_string = np.cumsum(np.append(state > 0, tokens == ord('"'))) % 2 == 1
    offsets = offsets[~in_string[1:]]
    tokens = tokens[~in_string[1:]]
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int32) - np.isin(
        tokens, list(b"]}")
    )
    result = ScanResult(
        int(in_string[-1]) * (1 + masked.endswith(b"\\")), int(depth_deltas.sum())
    )
    comma_offsets = offsets[tokens == ord(",")]
    comma_depths = depth_deltas.cumsum()[tokens == ord(",")]
    return (
        result._replace(
            cut=int(comma_offsets[comma_depths.argmin()]),
            cut_nesting=int(comma_depths.min()),
        )
        if len(comma_offsets)
        else result
    )


CSV = FileSyntax(_scan_csv, states=len(_CSV_STATE_PREFIXES), cut_nesting=0)
JSON = FileSyntax(_scan_json, states=3, cut_nesting=1)


def find_split_offsets(
    scans: Iterable[tuple[int, Sequence[Sequence[int]]]], syntax: FileSyntax
) -> list[int]:
    """Return each part's start offset, given ordered pairs of range offset and scan results per initial state."""
    split_offsets, state, depth = [0], 0, 0
    for start, results_by_state in scans:
        result = ScanResult(*results_by_state[state])
        if (
            start
            and result.cut >= 0
            and depth + result.cut_nesting == syntax.cut_nesting
        ):
            split_offsets.append(start + result.cut)
        state = result.state
        depth = depth + result.nesting
    return split_offsets


def read_in_parts(files: DataFrame, syntax: FileSyntax) -> DataFrame | None:
    """Read the files with ``unread_bytes`` into rows of zero-based ``part``, ``is_last`` and ``text``.

    Returns None if there are no such files. ``text`` is null for parts larger than ``MAX_PART_BYTES``.
    """
    if "unread_bytes" not in files.columns:
        return None
    spark = files.sparkSession
    size = col("unread_bytes")
    start = col("start")
    path = col("file_path")
    files = files.where(size.isNotNull()).select(path, "modified_at", size)
    num_tasks = min(
        files.agg(F.sum(ceil(size / RANGE_BYTES))).first()[0] or 0, MAX_TASKS
    )
    if not num_tasks:
        return None

    @arrow_udf("array<array<bigint>>")
    def scan_ranges(contents: pa.Array, offsets: pa.Array) -> pa.Array:
        results = []
        for content, offset in zip(contents.to_pylist(), offsets.to_pylist()):
            content = (
                content
                if offset
                else content.removeprefix(BOM_UTF8).rjust(len(content), b"\n")
            )
            results.append(
                [list(syntax.scan(content, state)) for state in range(syntax.states)]
            )
        return pa.array(results, pa.list_(pa.list_(pa.int64())))

    def compute_splits(file_scans: pa.Table) -> pa.Table:
        split_offsets = find_split_offsets(
            sorted(
                zip(file_scans["start"].to_pylist(), file_scans["scans"].to_pylist())
            ),
            syntax,
        )
        part_bounds = {
            "part": np.arange(len(split_offsets)),
            "start": split_offsets,
            "stop": [*split_offsets[1:], file_scans["unread_bytes"][0].as_py()],
        }
        file_metadata = {
            name: file_scans[name][: len(split_offsets)]
            for name in ("file_path", "modified_at", "unread_bytes")
        }
        return pa.table(file_metadata | part_bounds, to_arrow_schema(schema))

    ranges = files.withColumn(
        "start", explode(sequence(lit(0), size - 1, lit(RANGE_BYTES)))
    )
    content = jvm.read_range(spark, path, start, least(size - start, lit(RANGE_BYTES)))
    scanned = ranges.repartition(num_tasks).withColumn(
        "scans", scan_ranges(content, start)
    )
    schema = StructType(
        [*files.schema, *StructType.fromDDL("part bigint, start bigint, stop bigint")]
    ).toNullable()
    parts = (
        scanned.groupBy(path)
        .applyInArrow(compute_splits, schema)
        .repartition(num_tasks)
    )
    length = col("stop") - start
    text = when(
        length <= MAX_PART_BYTES,
        jvm.read_range(spark, path, start, length).cast("string"),
    )
    is_last = (col("stop") == size).alias("is_last")
    return parts.select(
        path,
        "modified_at",
        "part",
        is_last,
        explode(array(make_valid_utf8(text))).alias("text"),
    )


def assign_record_offsets(
    parts: DataFrame, record_count: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the parts of valid files with their ``first_record`` offset, and the invalid files with their ``reason``.

    ``parts`` should already be materialized.
    """
    file_window = Window.partitionBy("file_path")
    part_counts = parts.select(
        "file_path", "part", "reason", record_count.alias("records")
    )
    record_offset = F.sum("records").over(file_window.orderBy("part")) - col("records")
    part_offsets = part_counts.select(
        "file_path",
        "part",
        record_offset.alias("first_record"),
        F.max("reason").over(file_window).alias("flaw"),
    )
    valid_parts = lookup_join(
        parts,
        part_offsets.where(col("flaw").isNull()).drop("flaw"),
        ["file_path", "part"],
    )
    return valid_parts, part_counts.dropna(subset="reason").groupBy("file_path").agg(
        F.max("reason").alias("reason")
    )


def concatenate_files(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Concatenate ``sources`` into ``target``, streaming through a buffer to bound memory use.

    On a mounted file system, one task per source copies it to its offset. Other file systems allow only one writer.
    """
    sources, target = [
        storage.qualify_path(spark, source) for source in sources
    ], storage.qualify_path(spark, target)
    copy_tasks = [(sources, None)]
    if target.startswith("file:"):
        offsets = accumulate(
            (storage.size(spark, quote(source)) for source in sources), initial=0
        )
        copy_tasks = zip(([source] for source in sources), offsets)
    tasks_df = create_local_df(
        spark, copy_tasks, "sources array<string>, offset bigint"
    ).repartition(len(sources))
    tasks_df.agg(
        F.sum(jvm.copy_files(spark, col("sources"), target, col("offset")))
    ).collect()
