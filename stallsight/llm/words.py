"""Whole-column word splitting and hashing, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stallsight.functions.arrays import lengths_to_offsets, concat_ranges

# Tasks work on about this much text at a time, which bounds their memory.
BLOCK_BYTES = 2 << 20

# Any odd number can be the base of a polynomial hash modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, one after another. Text ``i`` owns ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts at ASCII blanks. A null text has no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> TokenizedTexts:
        """Take texts that are split already, without the parts that are empty or blank."""
        encoded = lists.flatten().dictionary_encode()
        filled = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
        if filled.all():
            return cls(encoded.dictionary, codes, offsets)
        kept = filled[codes]
        return cls(
            encoded.dictionary.filter(filled),
            lengths_to_offsets(filled)[codes[kept]],
            lengths_to_offsets(kept)[offsets],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_values(self.vocabulary)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For every run of ``width`` words inside one text: that text's number, and the run's start in ``codes``."""
        per_text = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(per_text)), per_text), concat_ranges(
            self.offsets[:-1], per_text
        )


def hash_values(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each value of a string or binary column."""
    spellings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column in a row, and the offsets of its values there."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``bytes_of``: a binary column over ``content``, without a copy."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each of the runs that ``offsets`` cut all ``values`` into; 0 for an empty run."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of rows that are equal in all ``columns`` begins."""
    begins = np.ones(len(columns[0]), dtype=bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(begins)


def hash_spans(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int = HASH_BASE
) -> np.ndarray:
    """The Rabin-Karp hash, modulo 2**64, of each span of ``values``, in constant time per span.

    Rolling the hash along is the same as subtracting two prefix sums of the polynomial's terms
    and dividing out the power of the base at which the span starts.
    """
    prefixes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefixes[1:])
    return (prefixes[stops] - prefixes[starts]) * _powers(
        pow(base, -1, 1 << 64), len(values)
    )[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map after which every bit depends on all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``text`` has about ``limit`` bytes together. No text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
        for start, stop in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, stop - start)


def compute_text_metrics(
    measure: Callable[[pa.Array], list], fields: str, text: Column | str = "text"
) -> Column:
    """A struct column with the ``fields`` whose arrays ``measure`` returns for a block of texts."""
    schema = StructType.fromDDL(fields)
    kind = to_arrow_type(schema)

    def measure_batch(texts):
        parts = [pa.array([], kind)]
        for block in blocks([pa.record_batch({"text": texts})]):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(measure(block["text"]), kind)
            ]
            parts.append(pa.StructArray.from_arrays(columns, type=kind))
        return pa.concat_arrays(parts)

    return arrow_udf(measure_batch, schema)(text)
