import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stallsight.llm import queries, rtree
from stallsight.llm.hard_negatives import mine_hard_negatives
from stallsight.llm.queries_sql import HARD_NEGATIVES_SQL
from stallsight.workspace import create_local_df
from tests.llm.samples import run_sql
from tests.support import assert_same_rows, tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label string"


def brute_force_hard_negatives(
    rows: list[tuple], anchors: set[int], k: int
) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * value) for value in vector]
        for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in anchors:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[anchor], vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            set(scores) - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked if labels[vec_id] == labels[anchor]
        ][:k]:
            candidates = [
                vec_id
                for vec_id in ranked
                if 80 * scores[positive]
                <= 100 * scores[vec_id]
                <= 100 * scores[positive]
            ]
            for rank, negative in enumerate(
                [vec_id for vec_id in candidates if labels[vec_id] != labels[anchor]][
                    :k
                ],
                1,
            ):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


@pytest.mark.parametrize("queries_per_walk", [1, 4, 128])
@pytest.mark.parametrize("length", [2, 3, 40])
def test_rtree_matches_full_scan_and_prunes_in_low_dimensions(
    monkeypatch, length, queries_per_walk
):
    monkeypatch.setattr(rtree, "LEAF_ROWS", 8)
    monkeypatch.setattr(rtree, "QUERIES_PER_WALK", queries_per_walk)
    rng = np.random.default_rng(length)
    vectors = rng.integers(-30, 30, (6000, length)).astype(float)
    ids = rng.permutation(6000)
    tree = rtree.RTree(vectors, ids, ids % 3)
    score_ranges = [(rtree.EMPTY_SCORE, -rtree.EMPTY_SCORE), (500, 620), (5, 4)]
    results = tree.search(
        vectors[:20], np.array([score_ranges] * 20), 4, barred_kinds=np.ones(20)
    )
    for query, scores, result_ids in zip(vectors, *results):
        ranked = sorted(
            (-score, row_id)
            for score, row_id in zip(vectors @ query, ids)
            if row_id % 3 != 1
        )
        expected = [
            [(row_id, -cost) for cost, row_id in ranked if low <= -cost <= high][:4]
            for low, high in score_ranges
        ]
        assert [
            [row for row in zip(*hits) if row[1] > rtree.EMPTY_SCORE]
            for hits in zip(result_ids, scores)
        ] == expected
    assert length > 3 or tree.scored < 20 * len(ids) / 3


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, HARD_NEGATIVES_SQL)
    assert expected
    assert_same_rows(queries.hard_negatives(spark, medium_dir), expected)


def test_empty_input_returns_no_rows(spark):
    result_df = mine_hard_negatives(
        create_local_df(spark, [], VECTORS_SCHEMA), lit(True)
    )
    assert result_df.collect() == [] and result_df.columns[:3] == [
        "anchor_id",
        "positive_id",
        "rank",
    ]
