"""Per-query top-k selection within one tile: prune on lower bounds, then score the remaining candidates exactly."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from stallsight.functions.arrays import top_k_per_row
from stallsight.functions.measures import Measure

# Masks excluded pairs in place by setting their lower bounds to infinity, for a slice of queries.
ExclusionFn = Callable[[np.ndarray, slice], None]

_SCREENING_BATCH_PAIRS = 1 << 21
_SCREENING_BATCH_QUERIES = 1024
# Computing one exact cost takes about as long as screening this many pairs with tighter bounds.
_PAIRS_PER_EXACT_EVAL = 100
_BASE_CANDIDATES_PER_QUERY = 16


class ScoredPairs(NamedTuple):
    """Pairs of query ``rows`` and item ``columns``. The rows of ``values`` hold the cost and the measure's outputs."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def empty_pairs(measure_cls: type[Measure]) -> ScoredPairs:
    """Return an empty result shaped for the measure's outputs."""
    return ScoredPairs(
        np.empty(0, dtype=np.intp),
        np.empty(0, dtype=np.intp),
        np.empty((1 + len(measure_cls.outputs), 0)),
    )


def merge_top_k(partial_results: Sequence[ScoredPairs], k: int) -> ScoredPairs:
    """Merge results into each query's ``k`` lowest-cost pairs, best first, breaking ties by the lower column."""
    rows, columns, values = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*partial_results)
    )
    top_indices = top_k_per_row(rows, values[0], columns, k)
    return ScoredPairs(rows[top_indices], columns[top_indices], values[:, top_indices])


def find_nearest_pairs(
    measure: Measure,
    num_queries: int,
    k: int,
    decimals: int | None = None,
    exclusion_fn: ExclusionFn | None = None,
    ceilings: np.ndarray | None = None,
) -> ScoredPairs:
    """Return each query's ``k`` lowest-cost items, best first. Costs tie if equal when rounded to ``decimals``.

    Items whose cost is at or above the query's entry in ``ceilings`` may be omitted.
    """
    ceilings = np.full(num_queries, measure.ceiling) if ceilings is None else ceilings
    batch_size = max(
        1, min(_SCREENING_BATCH_PAIRS // len(measure.costly), _SCREENING_BATCH_QUERIES)
    )

    def search_batch(rows: slice) -> ScoredPairs:
        if (ceilings[rows] < measure.ceiling).all():
            if (
                pairs := _find_pairs_below_cutoffs(
                    measure, rows, decimals, exclusion_fn, ceilings[rows]
                )
            ) is not None:
                return pairs
        return _find_nearest_in_slice(
            measure, rows, k, decimals, exclusion_fn, ceilings[rows]
        )

    return merge_top_k(
        [
            search_batch(slice(start, min(start + batch_size, num_queries)))
            for start in range(0, num_queries, batch_size)
        ],
        k,
    )


def _candidate_budget(lower_bounds: np.ndarray) -> int:
    return (
        lower_bounds.size // _PAIRS_PER_EXACT_EVAL
        + _BASE_CANDIDATES_PER_QUERY * len(lower_bounds)
    )


def _find_pairs_below_cutoffs(
    measure: Measure,
    query_slice: slice,
    decimals: int | None,
    exclusion_fn: ExclusionFn | None,
    ceilings: np.ndarray,
) -> ScoredPairs | None:
    """Return all pairs below their query's ceiling in one screening pass, or None if there are too many candidates."""
    lower_bounds, exact_cost_fn = measure.glance(query_slice)
    if exclusion_fn:
        exclusion_fn(lower_bounds, query_slice)
    with np.errstate(over="ignore"):
        thresholds = np.nextafter(ceilings.astype(lower_bounds.dtype), np.inf)
    # The more items a query has been compared with, the less likely a new block is to contain a candidate for it.
    active_rows = np.flatnonzero(~(lower_bounds.min(axis=1) >= thresholds))
    if not len(active_rows):
        return empty_pairs(type(measure))
    has_few_active = 2 * len(active_rows) < len(lower_bounds)
    is_candidate = (
        lower_bounds[active_rows] < thresholds[active_rows, None]
        if has_few_active
        else (lower_bounds < thresholds[:, None])[active_rows]
    )
    if np.count_nonzero(is_candidate) > _candidate_budget(lower_bounds):
        return None
    rows, columns = np.divmod(np.flatnonzero(is_candidate), lower_bounds.shape[1])
    rows = active_rows[rows]
    values = exact_cost_fn(rows, columns)
    is_match = values[0] < ceilings[rows]
    values[0] = values[0] if decimals is None else values[0].round(decimals)
    return ScoredPairs(
        rows[is_match] + query_slice.start, columns[is_match], values[:, is_match]
    )


def _find_nearest_in_slice(
    measure: Measure,
    query_slice: slice,
    k: int,
    decimals: int | None,
    exclusion_fn: ExclusionFn | None,
    ceilings: np.ndarray,
) -> ScoredPairs:
    """Seed the top ``k`` from the lowest bounds, then evaluate every candidate whose bound could displace one."""

    def round_costs(costs: np.ndarray) -> np.ndarray:
        return costs if decimals is None else costs.round(decimals)

    def can_enter_top_k(costs: np.ndarray) -> np.ndarray:
        costs = round_costs(costs.astype(np.float64))
        thresholds = round_costs(max_costs)[candidate_rows]
        return (costs < thresholds) | (
            (costs == thresholds) & (candidate_columns < max_columns[candidate_rows])
        )

    while True:
        lower_bounds, exact_cost_fn = measure.screen(query_slice)
        if exclusion_fn:
            exclusion_fn(lower_bounds, query_slice)
        rows, columns = _pop_k_smallest(lower_bounds, k, ceilings)
        values = exact_cost_fn(rows, columns)
        max_costs, max_columns = np.full(len(lower_bounds), -np.inf), np.zeros(
            len(lower_bounds), dtype=np.intp
        )
        np.maximum.at(max_costs, rows, values[0])
        np.maximum.at(max_columns, rows, columns)

        cutoffs = np.minimum(
            max_costs if decimals is None else max_costs + 10.0**-decimals, ceilings
        )
        candidate_indices = np.flatnonzero(
            lower_bounds
            <= np.nextafter(cutoffs.astype(lower_bounds.dtype), np.inf)[:, None]
        )
        candidate_rows, candidate_columns = np.divmod(
            candidate_indices, lower_bounds.shape[1]
        )
        is_viable = can_enter_top_k(lower_bounds.ravel()[candidate_indices])
        candidate_rows, candidate_columns = (
            candidate_rows[is_viable],
            candidate_columns[is_viable],
        )
        if (
            np.count_nonzero(measure.costly[candidate_columns])
            <= _candidate_budget(lower_bounds)
            or not measure.sharpen()
        ):
            break

    candidate_values = exact_cost_fn(candidate_rows, candidate_columns)
    is_accepted = can_enter_top_k(candidate_values[0])
    values[0], candidate_values[0] = round_costs(values[0]), round_costs(
        candidate_values[0]
    )
    accepted_pairs = ScoredPairs(
        candidate_rows[is_accepted] + query_slice.start,
        candidate_columns[is_accepted],
        candidate_values[:, is_accepted],
    )
    return merge_top_k(
        [ScoredPairs(rows + query_slice.start, columns, values), accepted_pairs], k
    )


def _pop_k_smallest(
    lower_bounds: np.ndarray, k: int, ceilings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Set each row's ``k`` smallest entries to infinity in place, returning the indices of those below its ceiling."""
    all_rows = np.arange(len(lower_bounds))
    rows, columns = [], []
    for _ in range(min(k, lower_bounds.shape[1])):
        min_columns = lower_bounds.argmin(axis=1)
        is_below_ceiling = lower_bounds[all_rows, min_columns] < ceilings
        lower_bounds[all_rows, min_columns] = np.inf
        rows.append(all_rows[is_below_ceiling])
        columns.append(min_columns[is_below_ceiling])
    return np.concatenate(rows), np.concatenate(columns)
