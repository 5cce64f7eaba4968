"""Block-max WAND retrieval (Ding and Suel, SIGIR 2011), vectorized over a batch of queries.

Index entries are split into blocks of eight, and the index stores each term's maximum impact in
every block where it occurs. A query skips blocks where these maxima sum to less than the threshold.
In the remaining blocks it keeps a cursor on each term's postings. The pivot is the first entry
where the summed maxima of the cursors at or before it reach the threshold. Cursors advance to the
pivot, and only pivots are scored. Each step is vectorized across queries and blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from riskweave.llm import ragged

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

# A term's postings within a block are stored as a one-byte bitmask.
_BLOCK_SIZE = 8
_LOW_BIT_MASKS = np.array([2**slot - 1 for slot in range(_BLOCK_SIZE + 1)], np.uint8)
_CURSORS_PER_BATCH = 2**17
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index whose posting lists have one segment per block containing the term."""

    terms: pd.Index
    list_offsets: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    masks: np.ndarray
    first_postings: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> BlockMaxIndex:
        """Build an index from one or more distinct postings. Entry IDs are zero-based."""
        order = np.lexsort((entries, terms))
        terms = terms[order]
        entries = entries[order]
        impacts = impacts[order]
        segment_starts = np.flatnonzero(
            ragged.run_start_mask(terms) | ragged.run_start_mask(entries // _BLOCK_SIZE)
        )
        list_starts, list_lengths = ragged.find_runs(
            ragged.run_start_mask(terms[segment_starts])
        )
        return cls(
            terms=pd.Index(terms[segment_starts[list_starts]]),
            list_offsets=ragged.lengths_to_offsets(list_lengths),
            blocks=entries[segment_starts] // _BLOCK_SIZE,
            maxima=np.maximum.reduceat(impacts, segment_starts),
            masks=np.add.reduceat(1 << entries % _BLOCK_SIZE, segment_starts).astype(
                np.uint8
            ),
            first_postings=segment_starts,
            impacts=impacts,
        )

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Matches:
        """Return the query IDs, entry IDs and scores of all matches scoring at least `threshold`.

        The score is the sum of the impacts of the terms shared by the query and the entry.

        Args:
            query_ids: The ID of the query that each term belongs to.
        """
        term_ids = self.terms.get_indexer(terms)
        query_term_pairs = ragged.sorted_distinct(
            (query_ids << 32 | term_ids)[term_ids >= 0]
        )
        query_ids = query_term_pairs >> 32
        term_ids = query_term_pairs & 2**32 - 1
        query_starts, n_terms = ragged.find_runs(ragged.run_start_mask(query_ids))
        bounds = ragged.lengths_to_offsets(n_terms)
        n_blocks = self.blocks.max() + 1
        list_starts = self.list_offsets[term_ids]
        list_lengths = self.list_offsets[term_ids + 1] - list_starts
        n_cursors = np.diff(ragged.lengths_to_offsets(list_lengths)[bounds])

        matches = [(query_ids[:0], query_ids[:0], self.impacts[:0])]
        for chunk in ragged.chunk_slices(n_cursors + n_blocks, _CURSORS_PER_BATCH):
            term_slice = slice(bounds[chunk.start], bounds[chunk.stop])
            segments = ragged.concat_ranges(
                list_starts[term_slice], list_lengths[term_slice]
            )
            search_ids = (
                ragged.segment_ids(n_cursors[chunk]) * n_blocks + self.blocks[segments]
            )
            for matched_ids, slots, scores in self._walk(
                search_ids, segments, threshold - _ROUNDING_TOLERANCE
            ):
                query_idx, block_idx = np.divmod(matched_ids, n_blocks)
                matches.append(
                    (
                        query_ids[query_starts[chunk][query_idx]],
                        block_idx * _BLOCK_SIZE + slots,
                        scores,
                    )
                )
        return tuple(np.concatenate(column) for column in zip(*matches, strict=True))

    def _walk(
        self, search_ids: np.ndarray, segments: np.ndarray, threshold: float
    ) -> Iterator[Matches]:
        """Advance cursors through successive pivots, yielding those that reach the threshold.

        Each cursor scans one segment and belongs to one search, which is a (query, block) pair.
        """
        is_active = np.bincount(search_ids, self.maxima[segments]) >= threshold
        original_ids = np.arange(len(is_active))
        remaining_bits = self.masks[segments]
        while is_active.any():
            active_cursors = np.flatnonzero(
                is_active[search_ids] & (remaining_bits != 0)
            )
            search_ids = (np.cumsum(is_active) - 1)[search_ids[active_cursors]]
            original_ids = original_ids[is_active]
            segments = segments[active_cursors]
            remaining_bits = remaining_bits[active_cursors]

            slots = np.bitwise_count((remaining_bits & -remaining_bits) - 1)
            bounds = np.bincount(
                search_ids * _BLOCK_SIZE + slots,
                self.maxima[segments],
                len(original_ids) * _BLOCK_SIZE,
            )
            pivots = (bounds.reshape(-1, _BLOCK_SIZE).cumsum(axis=1) < threshold).sum(
                axis=1
            )
            is_active = pivots < _BLOCK_SIZE

            skipped_bits = _LOW_BIT_MASKS[pivots][search_ids]
            pivot_cursors = np.flatnonzero(remaining_bits & skipped_bits + 1)
            pivot_segments = segments[pivot_cursors]
            posting_offsets = np.bitwise_count(
                self.masks[pivot_segments] & skipped_bits[pivot_cursors]
            )
            impacts = self.impacts[
                self.first_postings[pivot_segments] + posting_offsets
            ]
            scores = np.bincount(search_ids[pivot_cursors], impacts, len(original_ids))
            yield original_ids[scores >= threshold], pivots[
                scores >= threshold
            ], scores[scores >= threshold]
            remaining_bits = remaining_bits & ~(skipped_bits << 1 | 1)
