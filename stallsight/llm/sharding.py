"""Stratified sharding: shards have equal row counts and preserve the corpus's source distribution.

Rows are randomly ordered within their source and spaced evenly between 0 and 1. Sorting all rows
by this fractional rank interleaves the sources proportionally, so any contiguous range of rows,
including a shard or part of one, has the same source distribution as the corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.llm.corpus import deduplicate_by_id, join_results
from stallsight.llm.expressions import draw
from stallsight.llm.ranks import rank_by_fraction
from stallsight.sources.sinks import write_table
from stallsight.workspace import materialize


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    stratum_col: str = "source",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` within the shard, both numbered consecutively from 0.

    Shard row counts differ by at most one. The assignment depends only on ids, strata and the seed, so
    duplicate, empty and null texts get no special handling. Null is treated as a separate stratum.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the row with the greatest text.
    Only ids are ranked; the other columns are joined back at the end, and any with the output names are overwritten.
    Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    documents = deduplicate_by_id(documents)
    keys = documents.select("doc_id", xxhash64(stratum_col).alias("stratum"))
    total_rows = max(keys.count(), 1)

    stratum_ranks = rank_by_fraction(
        keys, ["stratum"], draw(seed, "doc_id"), ["doc_id"], total_rows
    )
    # Use a random offset per stratum; otherwise all single-row strata would cluster at the midpoint.
    fraction = (col("rank") + draw(seed, "stratum")) / col("group_size")
    fractional_ranks = materialize(
        stratum_ranks.select("doc_id", fraction.alias("fraction"))
    )
    global_ranks = rank_by_fraction(
        fractional_ranks, [], col("fraction"), ["doc_id"], total_rows
    )

    sharded = global_ranks.withColumn(
        "shard", expr(f"cast(rank * {num_shards} div {total_rows} as int)")
    )
    shard_start_rank = expr(
        f"(shard * {total_rows}L + {num_shards - 1}) div {num_shards}"
    )
    return join_results(
        documents,
        sharded.select(
            "doc_id", "shard", (col("rank") - shard_start_rank).alias("slot")
        ),
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one partition directory per shard. Reading its files in name order yields the rows in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(sorted_df, path, ["shard"])
