"""Tests for position bias estimation and the ranker trained on debiased clicks. All clicks are simulated."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest

from stallsight.operators.debiasing import compare_rankings, estimate_slot_propensities
from stallsight.plans import ranking
from stallsight.sources.sinks import read_output
from stallsight.sources.tables import SCHEMAS
from stallsight.workspace import create_local_df
from tests.support import index_by_key, load, records, run_sql, tuples, write_tables
from tests.test_learned_rankings import RECENT_REQUESTS_SQL


def test_recovers_position_bias_when_relevance_correlates_with_rank(spark):
    rng = np.random.default_rng(0)
    true_propensities = 1 / np.arange(1, 6) ** 0.7
    relevance = np.linspace(0.9, 0.1, 30)
    pages = np.argsort(np.arange(30) + rng.normal(0, 12, (20_000, 30)), axis=1)[:, ::6]
    clicks = rng.random(pages.shape) < relevance[pages] * true_propensities
    rows = zip(
        np.tile(np.arange(1, 6), len(pages)).tolist(),
        map(str, pages.ravel()),
        clicks.ravel().tolist(),
    )
    propensities_df = estimate_slot_propensities(
        create_local_df(spark, rows, "slot int, product_id string, clicked boolean")
    )
    np.testing.assert_allclose(
        [propensity for _, propensity in tuples(propensities_df, "slot", "propensity")],
        true_propensities,
        rtol=0.06,
    )
    assert clicks[:, -1].mean() / clicks[:, 0].mean() < 0.6 * true_propensities[-1]


def test_reranked_order_and_ndcg_match_hand_computed_values(spark):
    page = [
        (1, None, None),
        (2, False, 0.5),
        (3, True, None),
        (4, False, 0.5),
        (7, True, 0.9),
    ]
    rows = [(1, "e", *result) for result in page] + [(2, "e", 1, False, 1.0)]
    scored_df = create_local_df(
        spark,
        rows,
        "request_id int, endpoint string, slot int, clicked boolean, score double",
    )
    ideal_dcg = 1 + 1 / math.log2(3)
    expected = (
        1,
        "e",
        [7, 2, 4, 1, 3],
        pytest.approx(0.5 / ideal_dcg),
        pytest.approx((1 + 1 / math.log2(6)) / ideal_dcg),
    )
    assert tuples(compare_rankings(scored_df)) == [expected]


def test_reranking_improves_ndcg_on_held_out_searches(spark, medium_dir, out):
    pages = records(ranking.rerank_debiased_run(spark, medium_dir, out))
    logged_pages = run_sql(
        medium_dir,
        "SELECT request_id, list_sort(list(DISTINCT slot)) AS slots FROM search_impressions "
        f"WHERE request_id IN ({RECENT_REQUESTS_SQL}) GROUP BY ALL HAVING bool_or(clicked)",
    )
    assert sorted(
        (page["request_id"], sorted(page["new_order"])) for page in pages
    ) == sorted(tuple(row.values()) for row in logged_pages)
    assert (
        len(pages) >= 200
        and np.mean([page["new_ndcg"] - page["shown_ndcg"] for page in pages]) >= 0.1
    )

    ndcg_by_endpoint = defaultdict(list)
    for page in pages:
        ndcg_by_endpoint[page["endpoint"]].append(
            (page["shown_ndcg"], page["new_ndcg"])
        )
    report = index_by_key(read_output(spark, f"{out}/ranking_report"), "endpoint")
    assert report.keys() == ndcg_by_endpoint.keys()
    for endpoint, row in report.items():
        np.testing.assert_allclose(
            [row["shown_ndcg"], row["new_ndcg"]],
            np.mean(ndcg_by_endpoint[endpoint], axis=0),
        )


def test_held_out_clicks_do_not_leak_and_saved_ranker_needs_no_training_clicks(
    spark, awkward_dir, tmp_path, out
):
    tables = {name: load(awkward_dir, name) for name in SCHEMAS}
    recent_ids = {
        row["request_id"] for row in run_sql(awkward_dir, RECENT_REQUESTS_SQL)
    }
    impressions = tables.pop("search_impressions")
    is_recent = [
        request_id in recent_ids for request_id in impressions["request_id"].to_pylist()
    ]
    baseline = tuples(ranking.rerank_debiased_run(spark, awkward_dir, out))

    modified_impressions = impressions.set_column(
        3, "clicked", pc.if_else(is_recent, True, impressions["clicked"])
    )
    modified_dir = write_tables(
        tmp_path / "changed", search_impressions=modified_impressions, **tables
    )
    order_by_request = dict(
        tuples(
            ranking.rerank_debiased_run(spark, modified_dir), "request_id", "new_order"
        )
    )
    assert baseline and all(
        order_by_request[request_id] == order for request_id, _, order, *_ in baseline
    )
    recent_only_dir = write_tables(
        tmp_path / "recent", search_impressions=impressions.filter(is_recent), **tables
    )
    assert (
        tuples(ranking.rerank_debiased_run(spark, recent_only_dir, trained=out))
        == baseline
    )
