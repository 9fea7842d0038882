"""Order-dependent operators that never sort a whole table, or a whole group, in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from stallsight.functions.vectors import array_literal
from stallsight.operators.joins import lookup_join
from stallsight.workspace import materialize

SortOrder = Sequence[Column | str]

# Number of low bits in ``monotonically_increasing_id`` that hold the row's index within its partition.
_LOCAL_BITS = 33


def top_k(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: SortOrder,
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per key, ranked from 1.

    Spark applies the limit before the shuffle too, so a hot key sends only ``k`` rows per task.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= k)


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values (last write wins)."""
    return top_k(df, keys, [desc(name) for name in order_by], 1, "_recency").drop(
        "_recency"
    )


def number_rows(df: DataFrame, order_by: SortOrder, index_column: str) -> DataFrame:
    """Assign consecutive row numbers starting at 0. ``order_by`` must define a total order with no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    row counts are collected, to compute each partition's starting offset.
    """
    indexed = materialize(
        with_partition_position(
            df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        )
    )
    offsets = accumulate(count_by_index(indexed, "_part"), initial=0)
    offset = get(array_literal(offsets, "bigint"), col("_part"))
    return indexed.select(
        *df.columns, (offset + col("_place_in_part")).alias(index_column)
    )


def with_partition_position(df: DataFrame) -> DataFrame:
    """Add the partition id ``_part`` and zero-based row index ``_place_in_part``. Stable only if materialised."""
    local_index = monotonically_increasing_id().bitwiseAND((1 << _LOCAL_BITS) - 1)
    return df.withColumns(
        {"_part": spark_partition_id(), "_place_in_part": local_index}
    )


def count_by_index(df: DataFrame, index_column: str) -> list[int]:
    """Collect row counts by a zero-based, low-cardinality ``index_column``, such as a partition, shard or cell id."""
    counts = dict(df.groupBy(index_column).count().collect())
    return [counts.get(index, 0) for index in range(max(counts, default=0) + 1)]


def number_rows_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    index_column: str,
    size_column: str,
) -> DataFrame:
    """Number rows from 0 within each group of non-null ``keys``, and add the group size as ``size_column``.

    Unlike a window over ``keys``, this distributes a large group across as many tasks as needed.
    """
    numbered = number_rows(df, [*keys, *order_by], index_column)
    groups = numbered.groupBy(*keys).agg(
        F.min(index_column).alias("_start"), count("*").alias(size_column)
    )
    return (
        lookup_join(numbered, groups, keys)
        .withColumn(index_column, col(index_column) - col("_start"))
        .drop("_start")
    )
