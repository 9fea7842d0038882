"""Tests for ALS fold-in from a stored model, for new users and for IDs with too many ratings for one task."""

import numpy as np
import pytest

from stallsight.operators import tastes
from stallsight.operators.tastes import LatentFactorModel
from stallsight.plans.site_sql import LABELLED_LISTINGS_SQL
from stallsight.workspace import create_local_df, materialize_with_stats
from tests.support import timestamp_at, records, run_sql, tuples

USERS, LISTINGS = 60, 40


@pytest.fixture(scope="module")
def events() -> np.ndarray:
    """Return a user-by-listing matrix of interaction counts.

    User 0 interacts with every listing, every user with listing 0, and user 1 with listing 0 only.
    """
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 5, (USERS, LISTINGS)) * (
        rng.random((USERS, LISTINGS)) < 0.15
    )
    counts[1], counts[0], counts[:, 0] = 0, 2, 3
    return counts


def make_interaction_counts(spark, counts: np.ndarray):
    rows = (
        (int(user), f"{listing:02d}", int(counts[user, listing]), 0)
        for user, listing in np.argwhere(counts)
    )
    return create_local_df(
        spark, rows, "user_id bigint, product_id string, events bigint, wants bigint"
    )


def solve_user_factors(counts: np.ndarray, model: LatentFactorModel) -> np.ndarray:
    listing_factors = np.array([factors for _, factors in tuples(model.listings)])

    def solve(user_counts: np.ndarray) -> np.ndarray:
        weighted = listing_factors.T * (1 + 2 * np.log1p(user_counts))
        ridge = model.penalty * np.count_nonzero(user_counts)
        return np.linalg.solve(
            weighted @ listing_factors + ridge * np.eye(model.rank),
            weighted @ (user_counts > 0),
        )

    return np.array([solve(user_counts) for user_counts in counts])


def compute_als_loss(counts: np.ndarray, model: LatentFactorModel) -> float:
    user_factors, listing_factors = (
        np.array([factors for _, factors in tuples(df)])
        for df in (model.users, model.listings)
    )
    return (
        (1 + 2 * np.log1p(counts))
        * np.square((counts > 0) - user_factors @ listing_factors.T)
    ).sum()


def test_fit_uses_all_ratings_for_ids_exceeding_block_size(spark, events, monkeypatch):
    baseline_model = LatentFactorModel.fit(
        materialize_with_stats(make_interaction_counts(spark, events)), rank=4
    )
    monkeypatch.setattr(tastes, "RATINGS_PER_BLOCK", LISTINGS - 1)
    model = LatentFactorModel.fit(
        materialize_with_stats(make_interaction_counts(spark, events)), rank=4
    )
    np.testing.assert_allclose(
        [factors for _, factors in tuples(model.users)],
        solve_user_factors(events, model),
        atol=1e-5,
    )
    assert compute_als_loss(events, model) <= 1.05 * compute_als_loss(
        events, baseline_model
    )
