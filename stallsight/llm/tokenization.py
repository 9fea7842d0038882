"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from stallsight.llm.corpus import deduplicate_by_id
from stallsight.llm.words import (
    blocks,
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_BLOCK_BYTES = 1 << 20
_BLOCKS_PER_BATCH = 20
_CHUNKS_PER_CALL = 50_000
_LONG_CHUNK_BYTES = 256
# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Texts are always split between these two characters, so no chunk can contain the separator.
_SEPARATOR = "\nx"

_BLANK = 1
_SPACE = 2
_LETTER = 3
_WIDE_LETTER = 4
_STOP = 5
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[0x09:0x0E] = _BLANK
_BYTE_KINDS[0x20] = _SPACE
_BYTE_KINDS[[byte for byte in range(128) if chr(byte).isalnum()]] = _LETTER
# UTF-8 lead bytes of non-ASCII characters, excluding those that can start a Unicode whitespace character.
_BYTE_KINDS[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _WIDE_LETTER
_BYTE_KINDS[list(b".,;:!?")] = _STOP


def tokenize_into_pieces(
    documents: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``token_ids``.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields only
    ``end_id``. Documents longer than ``capacity`` tokens are split: the first piece holds the remainder and
    the rest are full. ``start`` is the piece's token offset in the document, and ``token_ids`` holds
    little-endian 32-bit integers. ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine
    and defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. Empty input returns no rows.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    encoder = ChunkEncoder(tokenizer_json)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_group in batched(blocks(batches, _BLOCK_BYTES), _BLOCKS_PER_BATCH):
            for block, (ids, offsets) in zip(
                block_group, encoder.encode([block["text"] for block in block_group])
            ):
                yield _build_piece_batch(
                    block["doc_id"],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    capacity,
                )
            pa.default_memory_pool().release_unused()

    text = coalesce(make_valid_utf8("text"), lit("")).alias("text")
    return (
        deduplicate_by_id(documents)
        .select(col("doc_id").cast("bigint"), text)
        .mapInArrow(tokenize, _PIECE_SCHEMA)
    )


class ChunkEncoder:
    """Produces the same ids as a ``tokenizers`` definition while encoding each distinct chunk once per batch.

    For a plain byte-level BPE tokenizer, texts are split only at guaranteed pre-tokenization boundaries, so
    most chunks are single words. These are encoded by ``tiktoken`` with the same vocabulary. For any other
    tokenizer, each text is a single chunk.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._ranks = _extract_byte_level_ranks(json.loads(tokenizer_json))

    def encode(
        self, columns: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each column of non-null texts."""
        chunks, offsets_by_column = zip(*map(self._cut, columns))
        encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        ids_by_chunk = self._ids_of(encoded.dictionary)
        for start, chunk_offsets in zip(
            lengths_to_offsets(list(map(len, chunks))), offsets_by_column
        ):
            ids, offsets = to_byte_buffer(
                ids_by_chunk.take(encoded.indices.slice(start, chunk_offsets[-1]))
            )
            yield ids.view(TOKEN_ID_DTYPE), offsets[
                chunk_offsets
            ] // TOKEN_ID_DTYPE.itemsize

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks, returning the flattened chunks and per-text offsets into them."""
        content, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(content) + 1, dtype=bool)
        is_boundary[text_offsets] = True
        if self._ranks:
            byte_kinds = np.frombuffer(
                content.tobytes().translate(_BYTE_KINDS), np.uint8
            )
            before, after = byte_kinds[:-1], byte_kinds[1:]
            word_follows = (
                (after == _LETTER) | (after == _WIDE_LETTER)
            ) & ~is_boundary[1:-1]
            is_boundary[:-2] |= ((before == _SPACE) | (before == _BLANK)) & word_follows
            is_boundary[1:-1] |= ((before == _BLANK) & word_follows) | (
                (before == _LETTER) & (after == _STOP)
            )
        boundaries = np.flatnonzero(is_boundary)
        return from_byte_buffer(content, boundaries).cast(pa.binary()).view(
            pa.string()
        ), np.searchsorted(boundaries, text_offsets)

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's ids as bytes, falling back to ``tokenizers`` for long chunks and possible special tokens."""
        if not self._ranks or not len(chunks):
            return self._one_by_one(chunks)
        needs_fallback = pc.or_(
            pc.greater(pc.binary_length(chunks), _LONG_CHUNK_BYTES),
            pc.match_substring(chunks, "<|"),
        )
        bulk_chunks = pc.if_else(needs_fallback, "", chunks)
        parts = [
            self._together(bulk_chunks.slice(start, _CHUNKS_PER_CALL))
            for start in range(0, len(bulk_chunks), _CHUNKS_PER_CALL)
        ]
        return pc.replace_with_mask(
            pa.concat_arrays(parts),
            needs_fallback,
            self._one_by_one(chunks.filter(needs_fallback)),
        )

    def _one_by_one(self, chunks: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(chunk.as_py(), add_special_tokens=False)
            for chunk in chunks
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.large_binary(),
        )

    def _together(self, chunks: pa.Array) -> pa.Array:
        joined = (
            to_byte_buffer(pc.binary_join_element_wise(chunks, "", _SEPARATOR))[0]
            .tobytes()
            .decode()
        )
        ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        is_separator = ids == self._merger.max_token_value
        ends = np.flatnonzero(is_separator) - np.arange(len(chunks))
        return from_byte_buffer(
            ids[~is_separator].astype(TOKEN_ID_DTYPE),
            np.append(0, ends) * TOKEN_ID_DTYPE.itemsize,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special_tokens = {_SEPARATOR: max(self._ranks.values()) + 1}
        return tiktoken.Encoding(
            "bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )


def _extract_byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or "merges" not in model
        or any(model.get(name) for name in unsupported_options)
    ):
        return None
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
    ):
        return None
    for token in config["added_tokens"]:
        if (
            not re.fullmatch(r"<\|\w+\|>", token["content"])
            or token["lstrip"]
            or token["rstrip"]
        ):
            return None
    merged_ids = (
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    )
    if any(prev_id >= next_id for prev_id, next_id in pairwise(merged_ids)):
        return None
    # The vocabulary maps printable non-space bytes to themselves and all other bytes to code points from 256 up.
    code_points = count(256)
    byte_decoder = {
        byte if chr(byte).isprintable() and byte != 0x20 else next(code_points): byte
        for byte in range(256)
    }
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
    }


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    rows = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stops = doc_lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
    starts = np.maximum(stops - capacity, 0)
    token_ids = from_byte_buffer(
        ids, lengths_to_offsets(stops - starts) * TOKEN_ID_DTYPE.itemsize
    )
    columns = [
        doc_ids.take(rows),
        piece_indices.astype(np.int32),
        starts,
        stops - starts,
        token_ids.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])
