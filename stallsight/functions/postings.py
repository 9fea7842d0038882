"""The posting lists of one shard of listings, and exact top-k scoring over them, for use inside tasks.

Scoring is MaxScore (Turtle and Flood, 1995) with block-max bounds (Ding and Suel, 2011). Each list knows its highest
weight within every block of listings, which bounds what the words not yet looked at can add to any listing there.
Short queries take these steps together, so that a shard costs each of them only the postings that it opens.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from stallsight.functions.arrays import (
    ArrowColumn,
    to_contiguous_array,
    top_k_per_row,
    lengths_to_offsets,
    group_indices_by_value,
    concat_ranges,
)

POSTING_BLOCK_SIZE = 32
POSTING_LIST_SCHEMA = "struct<token: string, listings: array<int>, weights: array<double>, blocks: array<int>, maxima: array<double>>"
# Looking up every word for every candidate pays only while the words are few.
SHORT_QUERY_WORDS = 8
# Short queries open about this many postings at once.
POSTING_BATCH_SIZE = 1 << 15

# Finding one listing in a list takes about as long as adding up this many of its postings.
_LOOKUP_COST = 16


def build_posting_lists(
    tokens: ArrowColumn, listings: np.ndarray, weights: np.ndarray
) -> pa.StructArray:
    """One list per token, from postings sorted by token and listing. Each listing's weights are scaled to length 1."""
    words = to_contiguous_array(tokens).dictionary_encode()
    numbers = words.indices.to_numpy()
    blocks = listings // POSTING_BLOCK_SIZE
    weights = weights / np.sqrt(np.bincount(listings, weights * weights))[listings]
    firsts = np.flatnonzero(np.diff(numbers, prepend=-1) | np.diff(blocks, prepend=-1))
    per_posting = lengths_to_offsets(np.bincount(numbers))
    per_block = lengths_to_offsets(np.bincount(numbers[firsts]))
    fields = {
        "token": words.dictionary,
        "listings": pa.ListArray.from_arrays(per_posting, listings),
        "weights": pa.ListArray.from_arrays(per_posting, weights),
        "blocks": pa.ListArray.from_arrays(per_block, blocks[firsts]),
        "maxima": pa.ListArray.from_arrays(
            per_block, np.maximum.reduceat(weights, firsts)
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


class Hits(NamedTuple):
    """Query ``rows`` and ``listings`` that share a word, with their ``scores``."""

    rows: np.ndarray = np.empty(0, np.intp)
    listings: np.ndarray = np.empty(0, np.intp)
    scores: np.ndarray = np.empty(0)

    @classmethod
    def joined(cls, *parts: Self) -> Self:
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, which: np.ndarray) -> Self:
        return Hits(*(field[which] for field in self))

    def reaching(self, bars: np.ndarray) -> Self:
        """The hits that score at least their query's bar."""
        return self.take(np.flatnonzero(self.scores >= bars[self.rows]))

    def assured(self, k: int, queries: int) -> np.ndarray:
        """For hits sorted by query, a score that ``k`` of each query's reach: the lowest maximum of ``k`` runs."""
        counts = np.bincount(self.rows, minlength=queries)
        assured = np.full(queries, -np.inf)
        has_enough = counts >= k
        cuts = (
            lengths_to_offsets(counts[has_enough])[:-1, None]
            + counts[has_enough, None] * np.arange(k) // k
        )
        maxima = np.maximum.reduceat(self.scores[has_enough[self.rows]], cuts.ravel())
        assured[has_enough] = maxima.reshape(-1, k).min(axis=1)
        return assured

    def leading(self, k: int, decimals: int) -> Self:
        """Each query's ``k`` best hits, in the order of the queries."""
        return self.take(
            top_k_per_row(self.rows, -self.scores.round(decimals), self.listings, k)
        )


class PostingListScorer:
    """Searches the ``posting_lists`` of so many listings. ``opened`` counts the postings that became candidates."""

    def __init__(self, lists: pa.StructArray, listings: int):
        self._listings = listings
        self._blocks = listings // POSTING_BLOCK_SIZE + 1
        fields = (
            lists.field(name) for name in ("listings", "weights", "blocks", "maxima")
        )
        self._fields = [
            (
                lengths_to_offsets(field.value_lengths().to_numpy()),
                field.flatten().to_numpy(),
            )
            for field in fields
        ]
        (self._starts, self._holders), (_, self._weights), _, (block_starts, maxima) = (
            self._fields
        )
        self._lengths = np.diff(self._starts)
        self._highest = np.maximum.reduceat(maxima, block_starts[:-1])
        # Postings are sorted by word and listing, so a binary search finds any cell of the words × listings matrix.
        self._first_cells = (np.arange(len(lists)) * listings).astype(
            np.min_scalar_type(len(lists) * listings)
        )
        self._cells = self._first_cells.repeat(self._lengths)
        np.add(self._cells, self._holders, out=self._cells, casting="unsafe")
        self.opened = 0

    def best_of_all(
        self,
        rows: np.ndarray,
        words: np.ndarray,
        weights: np.ndarray,
        k: int,
        decimals: int,
        least: np.ndarray,
    ) -> Hits:
        """What ``best`` gives for many queries. Their terms are sorted by query ``rows``, which index ``least``."""
        counts, found = np.bincount(rows), [Hits()]
        starts = lengths_to_offsets(counts)
        for count, askers in group_indices_by_value(counts).items():
            terms = starts[askers, None] + np.arange(count)
            if count <= SHORT_QUERY_WORDS:
                hits = self._best_together(
                    words[terms], weights[terms], k, decimals, least[askers]
                )
                found.append(hits._replace(rows=askers[hits.rows]))
            else:
                for row, own in zip(askers, terms):
                    listings, scores = self.best(
                        words[own], weights[own], k, decimals, least[row]
                    )
                    found.append(Hits(np.full(len(listings), row), listings, scores))
        return Hits.joined(*found)

    def best(
        self,
        words: np.ndarray,
        weights: np.ndarray,
        k: int,
        decimals: int,
        least: float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best listings and their scores for a query's list numbers and weights, heaviest word first.

        Scores that agree to ``decimals`` are ties, which the smaller listing wins. Listings that cannot tie with
        the score ``least`` may be left out.
        """
        lists = [
            [values[starts[word] : starts[word + 1]] for starts, values in self._fields]
            for word in words
        ]
        to_come = np.zeros(self._blocks)
        for weight, (_, _, blocks, maxima) in zip(weights, lists):
            np.add.at(to_come, blocks, weight * maxima)

        totals = np.zeros(self._listings)
        bar = least - _tie_tolerance(decimals)
        essential = 0
        while essential < len(words) and to_come.max() >= bar:
            weight, (holders, their_weights, blocks, maxima) = (
                weights[essential],
                lists[essential],
            )
            np.add.at(totals, holders, weight * their_weights)
            np.subtract.at(to_come, blocks, weight * maxima)
            bar = _update_score_threshold(bar, totals.take(holders), k, decimals)
            essential = essential + 1
            self.opened += len(holders)

        hopes = totals + to_come.repeat(POSTING_BLOCK_SIZE)[: self._listings]
        found = np.flatnonzero((totals > 0) & (hopes >= bar))
        for word, weight, (holders, their_weights, _, _) in islice(
            zip(words, weights, lists), essential, None
        ):
            if _LOOKUP_COST * len(found) < len(holders):
                totals[found] += weight * self._weight_in(found, word)
            else:
                np.add.at(totals, holders, weight * their_weights)
        found = found[
            totals[found] >= _update_score_threshold(bar, totals[found], k, decimals)
        ]
        scores = totals[found]
        winners = np.lexsort((found, -scores.round(decimals)))[:k]
        return found[winners], np.minimum(scores[winners], 1)

    def _best_together(
        self,
        words: np.ndarray,
        weights: np.ndarray,
        k: int,
        decimals: int,
        least: np.ndarray,
    ) -> Hits:
        """For equally long queries, one per row. A listing is scored under the heaviest word that it shares."""
        (queries, count), best, bars = (
            words.shape,
            Hits(),
            least - _tie_tolerance(decimals),
        )
        to_come = (weights * self._highest[words])[:, ::-1].cumsum(axis=1)[:, ::-1]
        for first in range(count):
            found = [best]
            for hits in self._open(
                np.flatnonzero(to_come[:, first] >= bars),
                words[:, first],
                weights[:, first],
            ):
                for later in range(first + 1, count):
                    hits = hits.reaching(bars - to_come[:, later])
                    gains = weights[hits.rows, later] * self._weight_in(
                        hits.listings, words[hits.rows, later]
                    )
                    hits = hits._replace(scores=hits.scores + gains)
                hits = hits.reaching(bars)
                for earlier in range(first):
                    hits = hits.take(
                        self._weight_in(hits.listings, words[hits.rows, earlier]) == 0
                    )
                found.append(
                    hits.reaching(
                        hits.assured(k, queries) - _tie_tolerance(decimals)
                    ).leading(k, decimals)
                )
            best = Hits.joined(*found).leading(k, decimals)
            bars = np.maximum(bars, best.assured(k, queries) - _tie_tolerance(decimals))
        return best._replace(scores=np.minimum(best.scores, 1))

    def _open(
        self, askers: np.ndarray, words: np.ndarray, weights: np.ndarray
    ) -> Iterator[Hits]:
        """The listings that hold each asker's word, scored by that word alone, for a few askers at a time."""
        for some in group_indices_by_value(
            self._lengths[words[askers]].cumsum() // POSTING_BATCH_SIZE
        ).values():
            rows = askers[some]
            lengths = self._lengths[words[rows]]
            postings = concat_ranges(self._starts[words[rows]], lengths)
            self.opened += len(postings)
            rows = rows.repeat(lengths)
            yield Hits(
                rows, self._holders[postings], weights[rows] * self._weights[postings]
            )

    def _weight_in(self, listings: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The weight of each word in its listing, 0 where the listing lacks it."""
        wanted = (self._first_cells[words] + listings).astype(self._cells.dtype)
        places = np.minimum(self._cells.searchsorted(wanted), len(self._cells) - 1)
        return np.where(self._cells[places] == wanted, self._weights[places], 0)


def _update_score_threshold(
    bar: float, scores: np.ndarray, k: int, decimals: int
) -> float:
    """The ``bar``, or the least that can tie with the best ``k`` of the ``scores`` if that is more."""
    ahead = scores[scores > bar]
    return (
        max(bar, np.partition(ahead, -k)[-k] - _tie_tolerance(decimals))
        if len(ahead) >= k
        else bar
    )


def _tie_tolerance(decimals: int) -> float:
    """Scores that lie further apart than this are no ties."""
    return 2 * 10.0**-decimals
