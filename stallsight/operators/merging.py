"""Change detection for upserts into a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from stallsight.operators.joins import shuffle_join
from stallsight.operators.ranking import keep_latest


def get_effective_changes(
    target: DataFrame, changes: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest change per key if it is newer than the target row, with an ``action`` of inserted or updated.

    Target rows retain the ``version_cols`` of the change that wrote them, or null if there was none. This
    makes the merge idempotent and independent of delivery order.
    """
    target_versions = target.select(key, struct(*version_cols).alias("_stored"))
    joined = shuffle_join(
        keep_latest(changes, [key], version_cols), target_versions, [key], "left"
    )
    is_new = col("_stored").isNull()
    upserts = joined.filter(is_new | (struct(*version_cols) > col("_stored")))
    return upserts.withColumn(
        "action", when(is_new, "inserted").otherwise("updated")
    ).drop("_stored")
