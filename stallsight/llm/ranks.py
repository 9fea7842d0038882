"""Consecutive row ranks within arbitrarily large groups, using only DataFrame operations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, row_number

_MIN_CELLS = 128


def rank_by_fraction(
    df: DataFrame,
    group_cols: Sequence[str],
    fraction: Column,
    tiebreak_cols: Sequence[str],
    total_rows: int,
) -> DataFrame:
    """Add ``group_size`` and each row's zero-based ``rank`` in its group, ordered by ``fraction``, then ``tiebreak_cols``.

    ``fraction`` must be uniformly distributed over [0, 1). That range is split into cells, rows are sorted
    only within a cell, and the cumulative count of the preceding cells is added as an offset. The number of
    cells scales with the square root of ``total_rows``, so both sorts stay small even if one group
    contains every row. ``df`` is scanned twice, and ``group_cols`` must not contain nulls.
    """
    num_cells = max(_MIN_CELLS, math.isqrt(total_rows) // 8)
    bucketed = df.withColumn("_fraction", fraction).withColumn(
        "_cell", floor(col("_fraction") * num_cells)
    )
    cell_keys = [*group_cols, "_cell"]
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_cell")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cell_offsets = (
        bucketed.groupBy(*cell_keys)
        .count()
        .select(
            *cell_keys,
            (F.sum("count").over(cumulative_window) - col("count")).alias("_start"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    rank_in_cell = (
        row_number().over(
            Window.partitionBy(*cell_keys).orderBy("_fraction", *tiebreak_cols)
        )
        - 1
    )
    return bucketed.join(cell_offsets, cell_keys).select(
        *df.columns, (col("_start") + rank_in_cell).alias("rank"), "group_size"
    )
