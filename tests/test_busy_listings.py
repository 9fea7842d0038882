"""Tests for features of retrieved listings when events are skewed towards a hot listing or user key."""

from stallsight.operators import joins
from stallsight.operators.ranking import top_k
from stallsight.operators.rerank import ListingActivity
from stallsight.sources.tables import SCHEMAS
from stallsight.workspace import create_local_df, materialize
from tests.support import timestamp_at, tuples


def test_hot_key_features_when_slot_is_a_computed_rank(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 8)
    listing_rows = [("busy", 1, 0, "red lamp"), ("quiet", 2, 1, "blue mug")]
    listings_df = create_local_df(
        spark,
        listing_rows,
        "product_id string, row_pos bigint, label int, product_name string",
    )
    event_rows = [
        (
            hour,
            timestamp_at(hour),
            timestamp_at(hour),
            7,
            "busy" if hour % 10 else "quiet",
            "view",
        )
        for hour in range(40)
    ]
    activity = ListingActivity.of(
        listings_df, create_local_df(spark, event_rows, SCHEMAS["interactions"])
    )
    request_rows = [
        (1, timestamp_at(20), 7, "text_search", "lamp", None, None),
        (2, timestamp_at(30), None, "text_search", "mug", None, None),
    ]
    requests_df = create_local_df(spark, request_rows, SCHEMAS["search_requests"])
    candidates_df = requests_df.selectExpr(
        "request_id", "explode(array('busy', 'quiet')) as product_id"
    )
    results_df = materialize(
        top_k(candidates_df, ["request_id"], ["product_id"], 2, "slot")
    )
    assert tuples(
        activity.describe(results_df, requests_df),
        "request_id",
        "slot",
        "popularity",
        "affinity",
    ) == [
        (1, 1, 18, 0.9),
        (1, 2, 2, 0.1),
        (2, 1, 27, 0.0),
        (2, 2, 3, 0.0),
    ]
