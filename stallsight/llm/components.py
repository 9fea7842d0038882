"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from stallsight.operators.joins import lookup_join
from stallsight.workspace import SizedDataFrame, materialize_with_stats


def connected_components(edges: DataFrame) -> SizedDataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. The roots themselves are omitted.

    The first two columns of ``edges`` are the endpoints. Each iteration attaches every node to its smallest
    neighbour, if that is smaller, and contracts the resulting trees. Two iterations at least halve the node
    count of a component. All joins are lookup joins, so a root with many nodes does not become a hot key.
    """
    edges = _deduplicate_edges(edges.select(edges.columns[:2]).toDF("node", "root"))
    roots = None
    while edges.rows:
        parents = _compress_paths(
            materialize_with_stats(
                edges.frame.groupBy("node").agg(F.min("root").alias("root"))
            )
        )
        roots = (
            parents
            if roots is None
            else materialize_with_stats(
                replace_with_roots(roots.frame, "root", parents).unionByName(
                    parents.frame
                )
            )
        )
        if parents.rows == edges.rows:
            break
        edges = _deduplicate_edges(
            replace_with_roots(
                replace_with_roots(edges.frame, "node", parents), "root", parents
            )
        )
    return roots or edges


def replace_with_roots(df: DataFrame, column: str, roots: SizedDataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    replaced = lookup_join(df, lookup, [column], "left").withColumn(
        column, coalesce("_root", column)
    )
    return replaced.select(*df.columns)


def _deduplicate_edges(edges: DataFrame) -> SizedDataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return materialize_with_stats(
        edges.filter(col("node") != col("root")).select(*endpoints).distinct()
    )


def _compress_paths(parents: SizedDataFrame) -> SizedDataFrame:
    """Apply pointer jumping until every node points directly to the root of its tree."""
    while not lookup_join(
        parents.frame, parents.select(col("node").alias("root")), ["root"], "semi"
    ).isEmpty():
        parents = materialize_with_stats(
            replace_with_roots(parents.frame, "root", parents)
        )
    return parents
