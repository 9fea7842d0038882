"""Tests for the click model, collaborative filtering and reach estimation."""

from collections import defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest
from stallsight.operators.rerank import ClickModel
from stallsight.plans import ranking
from stallsight.plans.ranking_sql import IMPRESSION_FEATURES_SQL
from stallsight.plans.site_sql import LABELLED_LISTINGS_SQL
from stallsight.sources.tables import SCHEMAS
from stallsight.workspace import create_local_df
from tests.support import load, records, run_sql, tuples, write_tables

RECENT_REQUESTS_SQL = "SELECT request_id FROM search_requests QUALIFY requested_at > max(requested_at) OVER () - INTERVAL 336 HOURS"


def group_ranked_rows(rows: list[dict], key_col: str, rank_col: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[rank_col]):
        groups[row[key_col]].append(row)
    assert all(
        [row[rank_col] for row in group] == list(range(1, len(group) + 1))
        for group in groups.values()
    )
    return groups


@pytest.mark.parametrize("learner", ["logistic", "trees"])
def test_click_model_reranks_recent_searches(spark, small_dir, out, learner):
    scored = records(ranking.rerank_model(spark, small_dir, out, learner))
    features = run_sql(
        small_dir,
        f"FROM ({IMPRESSION_FEATURES_SQL}) WHERE request_id IN ({RECENT_REQUESTS_SQL})",
    )
    for page in group_ranked_rows(scored, "request_id", "new_rank").values():
        assert page == sorted(page, key=lambda row: (-row["score"], row["slot"]))
    clicked_scores, unclicked_scores = (
        np.array([row["score"] for row in scored if row["clicked"] is outcome])
        for outcome in (True, False)
    )
    assert (
        len(clicked_scores) >= 50
        and (np.sign(clicked_scores[:, None] - unclicked_scores).mean() + 1) / 2 >= 0.63
    )

    schema = (
        "request_id bigint, slot int, product_id string, clicked boolean, "
        "text_overlap double, distance double, popularity bigint, affinity double"
    )
    rescored_df = ClickModel.load(spark, f"{out}/click_model").score(
        create_local_df(spark, (row.values() for row in features), schema)
    )
    assert tuples(rescored_df, "request_id", "slot", "score") == sorted(
        (row["request_id"], row["slot"], row["score"]) for row in scored
    )


def test_held_out_clicks_do_not_leak_into_model(spark, awkward_dir, tmp_path):
    tables = {name: load(awkward_dir, name) for name in SCHEMAS}
    recent_ids = {
        row["request_id"] for row in run_sql(awkward_dir, RECENT_REQUESTS_SQL)
    }
    impressions = tables["search_impressions"]
    is_recent = [
        request_id in recent_ids for request_id in impressions["request_id"].to_pylist()
    ]
    tables["search_impressions"] = impressions.set_column(
        3, "clicked", pc.if_else(is_recent, True, impressions["clicked"])
    )
    before, after = (
        tuples(ranking.rerank_model(spark, data_dir), "request_id", "slot", "score")
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert before and before == after


def assert_valid_recommendations(recommendations: list[dict], data_dir: str) -> None:
    join_sql = f"interactions JOIN ({LABELLED_LISTINGS_SQL}) USING (product_id)"
    interactions = run_sql(
        data_dir,
        f"SELECT user_id, product_id FROM {join_sql} WHERE user_id IS NOT NULL",
    )
    seen_by_user = defaultdict(set)
    candidates = {row["product_id"] for row in interactions}
    for row in interactions:
        seen_by_user[row["user_id"]].add(row["product_id"])
    recs_by_user = group_ranked_rows(recommendations, "user_id", "rank")
    assert set(recs_by_user) <= set(seen_by_user)
    for user, seen in seen_by_user.items():
        recommended = {row["product_id"] for row in recs_by_user[user]}
        assert recommended <= candidates - seen and len(recommended) == len(
            recs_by_user[user]
        ) == min(5, len(candidates - seen))
        assert recs_by_user[user] == sorted(
            recs_by_user[user], key=lambda row: (-row["score"], row["product_id"])
        )
