"""Exact top-k listing search, scored by each listing's best-matching image and its text terms.

Tiles are partitioned by image rather than by listing, so listings with many images do not cause task skew. Results
remain exact because a listing in a query's global top k is also in the top k of the tile holding its best image.
"""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws

from stallsight.functions.arrays import top_k_per_key
from stallsight.functions.measures import BestPictureAndWords
from stallsight.operators.ranking import top_k
from stallsight.operators.search import (
    DEFAULT_NUM_NEIGHBORS,
    TileSearch,
    search_all_blocks,
)
from stallsight.operators.stored_vectors import StoredVectors
from stallsight.operators.tiles import should_broadcast_side
from stallsight.workspace import materialize_with_stats

_LISTING_KEYS = ["query_id", "product_id"]


def find_top_listings(
    queries: DataFrame, images: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS
) -> DataFrame:
    """Return the top ``k`` listings per ``query_id``, with ``product_id``, closest ``image_id``, scores and ``rank``.

    Both inputs need ``vector`` and ``terms`` columns; images use their listing's terms. Ties are broken by ascending id.
    """
    items = _with_item_id(images)
    search = _ListingSearch.between(
        queries, items, k, BestPictureAndWords, BestPictureAndWords.decimals
    )
    sized_queries = materialize_with_stats(queries)
    corpus = (
        items
        if should_broadcast_side(sized_queries, math.inf)
        else StoredVectors.of(materialize_with_stats(items), "item_id")
    )
    return search.merge(search_all_blocks(sized_queries, corpus, search)).drop(
        "item_id"
    )


def _with_item_id(images: DataFrame) -> DataFrame:
    """Add a composite ``item_id``, hex-encoded so it sorts by listing and then image for any characters in the ids."""
    return images.withColumn(
        "item_id", concat_ws(" ", F.hex("product_id"), F.hex("image_id"))
    )


class _ListingSearch(TileSearch):
    """Tile search that deduplicates listings across tiles, keeping the closest image per query and listing."""

    def shrink(self, candidates: pa.Table) -> pa.Table:
        rounded = candidates.append_column(
            "closeness", pc.round(candidates["image_score"], self.decimals)
        )
        closest = top_k_per_key(
            rounded,
            _LISTING_KEYS,
            [("closeness", "descending"), ("item_id", "ascending")],
            1,
        )
        return super().shrink(closest.drop_columns("closeness"))

    def best(self, candidates: DataFrame) -> DataFrame:
        # Each task emits at most k candidates per query. Both rankings share one shuffle, which omits the long item_id.
        by_query = _with_item_id(candidates.drop("item_id").repartition("query_id"))
        closest = top_k(
            by_query,
            _LISTING_KEYS,
            [F.round("image_score", self.decimals).desc(), "item_id"],
            1,
        )
        return super().best(closest.drop("rank"))
