"""A BM25 inverted index that retrieves all entries above a threshold with block-max WAND.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011).
Blocks are ranges of entry ids shared by all posting lists. Cursor updates are vectorized across
thousands of queries, because a Python loop per query would be too slow at corpus scale.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from domewatch.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
    iter_chunk_bounds,
    segment_sums,
    value_counts,
)

K1, B = 1.2, 0.75
ENTRIES_PER_BLOCK = 8

# Block pruning assumes that every query contains each entry's most frequent terms, up to this
# fraction of its score. This avoids scanning their long posting lists when selecting blocks.
_ASSUMED_SCORE_RATIO = 0.15
_CURSORS_AT_A_TIME = 250_000
_ROUNDING_TOLERANCE = 1e-7

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class Bm25Index:
    """Inverted index over entries, each an array of term ids below ``n_terms``.

    A score is an entry's BM25 for a query's distinct terms, normalized by the entry's maximum
    possible score, so one threshold works for entries of any length.
    """

    def __init__(self, entries: Sequence[np.ndarray], n_terms: int):
        self.n_entries = len(entries)
        self.n_blocks = self.n_entries // ENTRIES_PER_BLOCK + 1
        lengths = np.array([len(entry) for entry in entries])
        entry_ids = np.repeat(np.arange(self.n_entries), lengths)
        self.postings, term_freqs = value_counts(
            self._posting(np.concatenate(entries), entry_ids)
        )
        terms, self.owners = np.divmod(self.postings, self.n_entries + 1)

        doc_freqs = np.bincount(terms)[terms]
        idf = np.log1p((self.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        saturation = K1 * (1 - B + B * lengths[self.owners] / lengths.mean())
        weights = idf * term_freqs * (K1 + 1) / (term_freqs + saturation)
        self.weights = weights / np.bincount(self.owners, weights)[self.owners]

        list_keys = terms * self.n_blocks + self.owners // ENTRIES_PER_BLOCK
        self.lists, sizes = value_counts(list_keys)
        self.list_offsets = sizes_to_offsets(sizes)
        self.block_max = np.maximum.reduceat(self.weights, self.list_offsets[:-1])

        order = np.lexsort((-doc_freqs, self.owners))
        is_essential = np.empty(len(order), bool)
        is_essential[order] = (
            _grouped_cumsum(self.weights[order], self.owners[order])
            > _ASSUMED_SCORE_RATIO
        )
        essential_max = np.maximum.reduceat(
            self.weights * is_essential, self.list_offsets[:-1]
        )
        essential_terms, self.telling_blocks = np.divmod(
            self.lists[essential_max > 0], self.n_blocks
        )
        self.telling_max = essential_max[essential_max > 0]
        self.telling_offsets = np.searchsorted(essential_terms, np.arange(n_terms + 1))

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield ``(query, entry, score)`` arrays for all scores of at least ``threshold``.

        Query ``i`` consists of the distinct terms in ``terms[offsets[i] : offsets[i + 1]]``.
        """
        if threshold <= _ASSUMED_SCORE_RATIO:
            raise ValueError(f"threshold must be above {_ASSUMED_SCORE_RATIO}")
        sizes = np.diff(offsets)
        n_lists = segment_sums(np.diff(self.telling_offsets)[terms], offsets)
        for start, stop in iter_chunk_bounds(
            n_lists + self.n_blocks, _CURSORS_AT_A_TIME
        ):
            term_query_ids = np.repeat(np.arange(stop - start), sizes[start:stop])
            chunk_terms = terms[offsets[start] : offsets[stop]]
            queries, blocks = self._live_blocks(term_query_ids, chunk_terms, threshold)
            queries += start
            for first, last in iter_chunk_bounds(sizes[queries], _CURSORS_AT_A_TIME):
                candidate_queries = queries[first:last]
                candidate_ids = np.repeat(
                    np.arange(first, last), sizes[candidate_queries]
                )
                query_terms = terms[
                    concat_ranges(offsets[candidate_queries], sizes[candidate_queries])
                ]
                for candidate, entry, score in self._wand(
                    candidate_ids, query_terms, blocks[candidate_ids], threshold
                ):
                    yield queries[candidate], entry, score

    def _posting(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return terms.astype(np.int64) * (self.n_entries + 1) + entries

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``(query, block)`` candidates whose score upper bound reaches the threshold."""
        n_lists = self.telling_offsets[terms + 1] - self.telling_offsets[terms]
        list_indices = concat_ranges(self.telling_offsets[terms], n_lists)
        candidate_keys = (
            np.repeat(queries * self.n_blocks, n_lists)
            + self.telling_blocks[list_indices]
        )
        upper_bounds = (
            np.bincount(candidate_keys, self.telling_max[list_indices])
            + _ASSUMED_SCORE_RATIO
        )
        return np.divmod(
            np.flatnonzero(upper_bounds >= threshold - _ROUNDING_TOLERANCE),
            self.n_blocks,
        )

    def _wand(
        self,
        candidate_ids: np.ndarray,
        terms: np.ndarray,
        blocks: np.ndarray,
        threshold: float,
    ) -> Iterator[Hits]:
        """Run WAND on each ``(query, block)`` candidate, with one cursor per query term.

        The pivot is the first entry at which the cursors' cumulative block maxima reach the
        threshold. It is scored once all those cursors point to it; until then they skip ahead to it.
        """
        list_keys = terms.astype(np.int64) * self.n_blocks + blocks
        list_indices = np.minimum(
            np.searchsorted(self.lists, list_keys), len(self.lists) - 1
        )
        positions = self.list_offsets[list_indices]
        is_active = self.lists[list_indices] == list_keys
        while is_active.any():
            cursors = np.flatnonzero(is_active)
            cursors = cursors[
                np.lexsort((self.owners[positions[cursors]], candidate_ids[cursors]))
            ]
            candidate_ids = candidate_ids[cursors]
            list_indices = list_indices[cursors]
            positions = positions[cursors]
            entries = self.owners[positions]
            is_first = mark_run_starts(candidate_ids)
            group_starts = np.flatnonzero(is_first)
            group_ids = np.cumsum(is_first) - 1

            meets_threshold = (
                _grouped_cumsum(self.block_max[list_indices], candidate_ids)
                >= threshold - _ROUNDING_TOLERANCE
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entries, self.n_entries), group_starts
            )
            is_aligned = pivots == entries[group_starts]
            scores = np.add.reduceat(
                self.weights[positions] * (entries == pivots[group_ids]), group_starts
            )
            is_hit = is_aligned & (scores >= threshold - _ROUNDING_TOLERANCE)
            yield candidate_ids[group_starts][is_hit], pivots[is_hit], np.minimum(
                scores[is_hit], 1
            )

            targets = np.maximum(entries, (pivots + is_aligned)[group_ids])
            next_postings = self._posting(
                self.lists[list_indices] // self.n_blocks, targets
            )
            positions = np.searchsorted(self.postings, next_postings)
            is_active = positions < self.list_offsets[list_indices + 1]


def _grouped_cumsum(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Compute cumulative sums that reset at each group boundary."""
    totals = np.cumsum(values)
    is_first = mark_run_starts(groups)
    return totals - (totals - values)[is_first][np.cumsum(is_first) - 1]
