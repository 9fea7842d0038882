"""Parse CSV exports, stored as one file per table row, into records numbered in file order.

Spark's CSV source is unsuitable here: each file has its own header, carriage returns are
data, and a malformed file must be rejected entirely. Parsing uses built-in regex functions
instead. Small files need no shuffle; large files are first split into chunks and repartitioned.
Large files in a folder are read in byte ranges and never fully loaded into memory.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    inline,
    lit,
    ltrim,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    when,
)

from stallsight.functions.text import null_if_missing, parse_label
from stallsight.operators.joins import lookup_join
from stallsight.sources import ranges
from stallsight.workspace import materialize, materialize_with_stats

# Maps each output column to its source header name or position.
ColumnMapping = Mapping[str, str | int]

PRODUCT_HEADERS = {
    name: name
    for name in (
        "id",
        "product_name",
        "category",
        "product_description",
        "price",
        "location",
    )
}
IMAGE_HEADERS = {"image_id": "id", "product_id": "product_id"}
TRAINING_HEADERS = {"image_id": "Image", "label": "labels"}
TRAINING_POSITIONS = {"image_id": 0, "label": 1}

LARGE_FILE_BYTES = 8 << 20
RECORDS_PER_PART = 5000

# Only a leading quote starts a quoted field. Possessive quantifiers keep matching linear and avoid stack overflows.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,\n]*+'
_RECORD_PATTERN = rf"\n*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?=\n|\z)"
_BALANCED_QUOTES_PATTERN = rf"\A{_FIELD_PATTERN}(?:[,\n]{_FIELD_PATTERN})*+\z"


class ImportResult(NamedTuple):
    """The ``records`` parsed from valid files, and the ``rejected`` files with their rejection reason."""

    records: DataFrame
    rejected: DataFrame


def read_product_exports(files: DataFrame) -> ImportResult:
    """Read product records as untrimmed strings, matching columns by header name."""
    return _read(files, PRODUCT_HEADERS, _cut)


def read_image_exports(files: DataFrame) -> ImportResult:
    """Read records that map an ``image_id`` to a ``product_id``."""
    return _read(files, IMAGE_HEADERS, _cut)


def read_training_exports(files: DataFrame, by_position: bool = False) -> ImportResult:
    """Read labelled samples, rejecting any file that has a missing or non-integer label.

    With ``by_position``, header names are ignored: the first column is the image ID and the second is the label.
    """
    records, rejected = _read(
        files,
        TRAINING_POSITIONS if by_position else TRAINING_HEADERS,
        _parse_labelled_files,
    )
    return ImportResult(
        records.withColumn("label", parse_label(col("label"))), rejected
    )


def _read(
    files: DataFrame,
    columns: ColumnMapping,
    cut: Callable[[DataFrame, ColumnMapping], DataFrame],
) -> ImportResult:
    is_large = octet_length("content") > LARGE_FILE_BYTES
    is_valid = col("reason").isNull()
    files = files.withColumn("text", ltrim("content", lit("\ufeff")))
    small_files = cut(
        files.filter(~is_large).withColumn("first_record", lit(0).cast("bigint")),
        columns,
    )
    accepted = small_files.filter(is_valid)
    rejected = small_files.filter(~is_valid).select("file_path", "reason")
    if not files.filter(is_large).isEmpty():
        parts = materialize(cut(_split_into_chunks(files.filter(is_large)), columns))
        invalid_files = materialize_with_stats(
            parts.filter(~is_valid)
            .groupBy("file_path")
            .agg(F.max("reason").alias("reason"))
        )
        accepted = accepted.unionByName(
            lookup_join(parts, invalid_files, ["file_path"], "anti")
        )
        rejected = rejected.unionByName(invalid_files.frame)
    if (parts := ranges.read_in_parts(files, ranges.CSV)) is not None:
        parts = cut(
            _prepend_headers(parts).withColumnRenamed("part", "first_record"), columns
        )
        parts = materialize(parts.withColumnRenamed("first_record", "part"))
        valid_parts, invalid_files = ranges.assign_record_offsets(
            parts, size("records")
        )
        accepted = accepted.unionByName(valid_parts.drop("part"))
        rejected = rejected.unionByName(invalid_files)
    return ImportResult(_records(accepted, columns), rejected)


def _prepend_headers(parts: DataFrame) -> DataFrame:
    """Prepend each file's header to its subsequent parts. An oversized part is treated as an unclosed quote."""
    text = when(col("part") == 0, ltrim("text", lit("\ufeff"))).otherwise(col("text"))
    parts = parts.withColumn("text", coalesce(text, lit('"')))
    first_records = parts.select(
        "file_path",
        "part",
        regexp_extract("text", rf"\A{_RECORD_PATTERN}", 1).alias("record"),
    )
    headers = (
        first_records.filter("record != ''")
        .groupBy("file_path")
        .agg(F.min(struct("part", "record")).alias("header"))
    )
    header = when(col("part") > col("header.part"), col("header.record"))
    return lookup_join(parts, headers, ["file_path"], "left").withColumn(
        "text", concat_ws("\n", header, "text")
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file into chunks that repeat its header. Everything after an unclosed quote goes in the last chunk."""
    text = col("text")
    chunk_pattern = lit(
        rf"\G(?:(?:{_RECORD_PATTERN}){{1,{RECORDS_PER_PART}}}+|(?s:.++))"
    )
    with_header = files.withColumn(
        "header", regexp_extract(text, rf"\A{_RECORD_PATTERN}", 1)
    )
    bodies = posexplode(regexp_extract_all(text, chunk_pattern, 0)).alias(
        "part", "body"
    )
    parts = with_header.select(
        "file_path", "modified_at", "header", bodies
    ).repartition("file_path", "part")
    # The first chunk already includes the header, so it holds one fewer data record.
    is_first = col("part") == 0
    return parts.withColumns(
        {
            "text": when(is_first, col("body")).otherwise(
                concat_ws("\n", "header", "body")
            ),
            "first_record": when(is_first, 0).otherwise(
                col("part").cast("bigint") * RECORDS_PER_PART - 1
            ),
        }
    )


def _cut(files: DataFrame, columns: ColumnMapping) -> DataFrame:
    """Parse each ``text`` into records of raw fields, with the mapped column positions and any rejection reason."""
    passthrough_cols = ("file_path", "modified_at", "first_record")
    lines = transform(
        regexp_extract_all("text", lit(rf"\G{_RECORD_PATTERN}"), 1), _fields
    )
    has_balanced_quotes = col("text").rlike(_BALANCED_QUOTES_PATTERN)
    # The generator makes Spark parse each text once, however often the result is referenced.
    parsed = files.select(
        *passthrough_cols,
        inline(
            array(struct(lines.alias("lines"), has_balanced_quotes.alias("closed")))
        ),
    )

    header = get("lines", 0)
    header_names = transform(
        header, lambda field: replace(_unquote(field), lit("\r"), lit(""))
    )
    has_extra_fields = exists("lines", lambda fields: size(fields) > size(header))
    positions = (
        (
            lit(source)
            if isinstance(source, int)
            else array_position(header_names, source) - 1
        )
        .cast("int")
        .alias(name)
        for name, source in columns.items()
    )
    return parsed.select(
        *passthrough_cols,
        F.slice("lines", 2, size("lines")).alias("records"),
        when(~col("closed"), "unclosed_quote")
        .when(has_extra_fields, "record_longer_than_header")
        .alias("reason"),
        *positions,
    )


def _parse_labelled_files(files: DataFrame, columns: ColumnMapping) -> DataFrame:
    has_invalid_label = exists(
        "records",
        lambda fields: parse_label(_unquote(get(fields, col("label")))).isNull(),
    )
    return _cut(files, columns).withColumn(
        "reason", coalesce("reason", when(has_invalid_label, "bad_label"))
    )


def _records(cut: DataFrame, columns: ColumnMapping) -> DataFrame:
    def extract_values(fields: Column) -> Column:
        return struct(
            *(_unquote(get(fields, col(name))).alias(name) for name in columns)
        )

    exploded = cut.select(
        "*", posexplode(transform("records", extract_values)).alias("place", "record")
    )
    return exploded.select(
        "file_path",
        "modified_at",
        (col("first_record") + col("place")).alias("record_no"),
        *(null_if_missing(col("record")[name]).alias(name) for name in columns),
    )


def _fields(record: Column) -> Column:
    return regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    pattern = rf"(?s)\A{_QUOTED_FIELD_PATTERN}(.*)"
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)
