"""Exact substring deduplication across a corpus using a distributed suffix sort.

Suffixes are sorted by their first `threshold` bytes (the window) with a most-significant-digit
(MSD) radix sort. Within each group of identical windows, every occurrence except the earliest is
a duplicate.

The Spark shuffle performs the pass on the leading digit. That digit is the window's minimizer: the
smallest hash among its substrings of a fixed length (anchors). Identical windows share a minimizer,
as do dozens of adjacent suffixes, so each run of suffixes is shuffled as a single slice of text.
Singleton buckets need no sorting, so their text is excluded from this shuffle. Tasks then sort the
remaining buckets by the window bytes.

Skewed buckets are salted into sub-buckets. The earliest occurrences from each sub-bucket are
compared in another pass with a longer anchor, eventually using the whole window as the anchor.
Hashes are only used for partitioning, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm import ragged
from riskweave.llm.corpus import (
    DOCUMENT_KEY,
    attach,
    select_keyed_documents,
    chunked_text_udf,
    sanitize_text,
    with_struct_fields,
)
from riskweave.operators.columns import union_all
from riskweave.storage import Materializer, scratch_tables

_PIECE_SCHEMA = "doc_id long, variant int, start int, bytes binary"
_SPANS_TYPE = "array<struct<start: int, end: int>>"

# A digit and its group ID are packed into one 64-bit sort key.
_DIGIT_BYTES = 5
_MAX_SUFFIXES_PER_RUN = 512
# Positions hashed and bytes sorted per block. Both are sized to fit in the CPU cache.
_SCAN_BLOCK = 2**15
_SORT_BLOCK = 2**18


def remove_duplicate_substrings(
    docs: DataFrame, threshold: int = 100, bucket_size: int = 1024
) -> DataFrame:
    """Remove every byte covered by a `threshold`-byte substring that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings never cross document
    boundaries, may overlap, and are matched against the original input. Texts shorter than the
    threshold are unchanged. Duplicate rows count as one document and are not deduplicated against
    each other. See `corpus` for other edge cases.

    Args:
        bucket_size: Number of suffix runs sharing a leading digit above which the bucket is salted.

    Returns:
        The documents with `removed_spans` (maximal removed ranges, as UTF-8 byte offsets) and
        `kept_bytes`. A span boundary may split a character; use `make_valid_utf8` to convert
        `kept_bytes` to text.
    """
    if threshold < 1 or bucket_size < 4:
        raise ValueError("threshold must be at least 1 and bucket_size at least 4")
    pieces = select_keyed_documents(docs).selectExpr(
        *DOCUMENT_KEY, "0 AS start", "binary(text) AS bytes"
    )
    anchor_lengths = chain(
        [max(threshold // 3, 1), threshold - threshold // 5], repeat(threshold)
    )
    with scratch_tables(docs.sparkSession) as materialize:
        duplicates = []
        for anchor_length in anchor_lengths:
            pass_result = _RadixPass(threshold, anchor_length, bucket_size).run(
                pieces, materialize
            )
            duplicates.append(pass_result.where("repeated"))
            pieces = pass_result.where("NOT repeated").select(
                *DOCUMENT_KEY, "start", "bytes"
            )
            if pieces.isEmpty():
                break
        spans = F.collect_set(F.struct("start", "end")).alias("removed_spans")
        docs_with_spans = attach(
            docs, union_all(duplicates).groupBy(*DOCUMENT_KEY).agg(spans)
        )
    remove_spans_udf = chunked_text_udf(
        _remove_spans, f"removed_spans {_SPANS_TYPE}, kept_bytes binary"
    )
    return with_struct_fields(
        docs_with_spans, remove_spans_udf(sanitize_text(), "removed_spans")
    )


class _SuffixRuns(NamedTuple):
    """Runs of adjacent suffixes that share a leading digit."""

    piece: np.ndarray
    first: np.ndarray
    n_suffixes: np.ndarray
    digit: np.ndarray
    # Two windows in the same run can only be equal if the anchor occurs more than once.
    anchor_recurs: np.ndarray


@dataclass(frozen=True)
class _RadixPass:
    """One shuffle on the leading digit, followed by a local radix sort on the window bytes."""

    threshold: int
    anchor: int
    bucket_size: int

    def run(self, pieces: DataFrame, materialize: Materializer) -> DataFrame:
        """Return duplicate spans (flagged `repeated`) and the text pieces that need another pass."""
        pieces = pieces.withColumn(
            "piece", F.expr("doc_id ^ shiftleft(bigint(start), 32)")
        )
        with scratch_tables(pieces.sparkSession) as materialize_temp:
            piece_bytes = pieces.select("piece", "bytes")
            digits = materialize_temp(
                piece_bytes.mapInArrow(self._list_digits, "piece long, digit long")
            )
            shared_digits = materialize_temp(
                digits.groupBy("digit")
                .count()
                .where("count > 1")
                .selectExpr("digit", f"ceil(count / {self.bucket_size}) AS n_parts")
            )
            shared_agg = F.collect_set(F.struct("digit", "n_parts")).alias("shared")
            candidates = materialize(
                digits.join(shared_digits, "digit").groupBy("piece").agg(shared_agg)
            )
        return materialize(
            pieces.join(candidates, "piece")
            .mapInArrow(self._deal, f"{_PIECE_SCHEMA}, bucket long, is_part boolean")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(self._sort, f"{_PIECE_SCHEMA}, end int, repeated boolean")
        )

    def _list_digits(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_bytes(batches, "bytes"):
            runs = self._stretches(*ragged.flat_bytes(batch["bytes"]))
            rows = ragged.segment_ids(1 + runs.anchor_recurs)
            pieces = batch["piece"].take(runs.piece[rows])
            yield pa.record_batch({"piece": pieces, "digit": runs.digit[rows]})

    def _deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each suffix run that has a shared digit, with its text and salted bucket key."""
        for batch in ragged.split_batches_by_bytes(batches, "bytes"):
            data, offsets = ragged.flat_bytes(batch["bytes"])
            runs = self._stretches(data, offsets)
            digits, n_parts = (
                field.to_numpy() for field in batch["shared"].flatten().flatten()
            )
            digits, unique_idx = np.unique(digits, return_index=True)
            match_idx = pd.Index(digits).get_indexer(runs.digit)
            piece_idx, run_starts, n_suffixes, digit, _ = (
                values[match_idx >= 0] for values in runs
            )
            n_parts = n_parts[unique_idx[match_idx[match_idx >= 0]]]

            doc_ids, variants, starts = (
                batch[c].to_numpy()[piece_idx] for c in [*DOCUMENT_KEY, "start"]
            )
            starts = starts + run_starts - offsets[piece_idx]
            salt = pd.util.hash_array(doc_ids ^ starts << 32).view(np.int64) % n_parts
            sizes = n_suffixes + self.threshold - 1
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "variant": variants,
                    "start": starts.astype(np.int32),
                    "bytes": ragged.binary_array(
                        data[ragged.concat_ranges(run_starts, sizes)], sizes
                    ),
                    "bucket": digit + salt,
                    "is_part": n_parts > 1,
                }
            )

    def _stretches(self, data: np.ndarray, offsets: np.ndarray) -> _SuffixRuns:
        windows_per_piece = np.maximum(np.diff(offsets) - self.threshold + 1, 0)
        n_splits = -(-windows_per_piece // _MAX_SUFFIXES_PER_RUN)
        splits = np.repeat(
            offsets[:-1], n_splits
        ) + _MAX_SUFFIXES_PER_RUN * ragged.concat_ranges(0, n_splits)
        n_positions = max(len(data) - self.threshold + 1, 0)
        is_run_start, is_recurrence = np.zeros((2, len(data) + 1), bool)
        is_run_start[splits] = is_run_start[offsets[:-1] + windows_per_piece] = True

        digits = [np.zeros(0, np.uint64)]
        for block_start in range(0, n_positions, _SCAN_BLOCK):
            hashes = self._anchor_hashes(
                data[block_start : block_start + _SCAN_BLOCK + self.threshold]
            )
            minimizers = _sliding_minimum(hashes, self.threshold - self.anchor + 1)
            block = slice(block_start, block_start + len(minimizers))
            is_run_start[block][1:] |= minimizers[1:] != minimizers[:-1]
            is_recurrence[block] = (
                hashes[-len(minimizers) :] == minimizers
            ) & ~is_run_start[block]
            digits.append(minimizers[:_SCAN_BLOCK][is_run_start[block][:_SCAN_BLOCK]])

        run_starts, n_suffixes = ragged.find_runs(is_run_start[:n_positions])
        piece_idx = np.searchsorted(offsets, run_starts, "right") - 1
        anchor_recurs = np.zeros(len(run_starts), bool)
        anchor_recurs[
            np.searchsorted(run_starts, np.flatnonzero(is_recurrence)) - 1
        ] = True
        run_fields = (
            piece_idx,
            run_starts,
            n_suffixes,
            np.concatenate(digits).view(np.int64),
            anchor_recurs,
        )
        within_piece = run_starts < offsets[piece_idx] + windows_per_piece[piece_idx]
        return _SuffixRuns(*(values[within_piece] for values in run_fields))

    @cached_property
    def _powers(self) -> list[np.ndarray]:
        """Powers of an odd base and of its inverse, modulo 2 ** 64."""
        base = 0x9E3779B97F4A7C15
        return [
            np.cumprod(np.full(_SCAN_BLOCK + self.threshold + 1, factor, np.uint64))
            for factor in (base, pow(base, -1, 2**64))
        ]

    def _anchor_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash of the `anchor` bytes at each position."""
        powers, inverses = self._powers
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[1 : len(data) + 1], out=sums[1:])
        return (sums[self.anchor :] - sums[: -self.anchor]) * inverses[
            : len(sums) - self.anchor
        ]

    def _sort(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_key(batches, "bucket"):
            starts, sizes = ragged.find_runs(
                ragged.run_start_mask(batch["bucket"].to_numpy())
            )
            bounds = ragged.lengths_to_offsets(sizes)
            n_bytes = np.add.reduceat(ragged.byte_lengths(batch["bytes"]), starts)
            for buckets in ragged.chunk_slices(n_bytes, _SORT_BLOCK):
                yield self._sort_buckets(
                    batch[bounds[buckets.start] : bounds[buckets.stop]]
                )

    def _sort_buckets(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = ragged.flat_bytes(batch["bytes"])
        n_suffixes = np.diff(offsets) - self.threshold + 1
        row_idx = ragged.segment_ids(n_suffixes)
        offset_in_row = ragged.concat_ranges(0, n_suffixes)
        positions = offsets[row_idx] + offset_in_row
        starts = batch["start"].to_numpy()[row_idx] + offset_in_row
        is_bucket_start = ragged.run_start_mask(batch["bucket"].to_numpy()[row_idx])
        match_idx, is_group_start = group_equal_windows(
            data, positions, is_bucket_start, self.threshold
        )

        _, doc_rank = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
        order_key = doc_rank[row_idx[match_idx]] << 32 | starts[match_idx]
        group_starts, group_sizes = ragged.find_runs(is_group_start)
        is_duplicate = np.zeros(len(positions), bool)
        is_duplicate[match_idx] = order_key > np.repeat(
            np.minimum.reduceat(order_key, group_starts), group_sizes
        )

        run_starts, run_lengths = ragged.find_runs(
            ragged.run_start_mask(is_duplicate) | (offset_in_row == 0)
        )
        should_emit = (
            is_duplicate[run_starts] | np.asarray(batch["is_part"])[row_idx[run_starts]]
        )
        run_starts, sizes = (
            run_starts[should_emit],
            run_lengths[should_emit] + self.threshold - 1,
        )
        out_sizes = np.where(is_duplicate[run_starts], 0, sizes)
        return pa.record_batch(
            {
                **{
                    column: batch[column].take(row_idx[run_starts])
                    for column in DOCUMENT_KEY
                },
                "start": starts[run_starts].astype(np.int32),
                "bytes": ragged.binary_array(
                    data[ragged.concat_ranges(positions[run_starts], out_sizes)],
                    out_sizes,
                ),
                "end": (starts[run_starts] + sizes).astype(np.int32),
                "repeated": is_duplicate[run_starts],
            }
        )


def group_equal_windows(
    data: np.ndarray, positions: np.ndarray, is_group_start: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort the suffixes within each input group by their first `threshold` bytes.

    Each pass sorts and splits the groups whose suffixes differ in the next digit, then drops
    singleton groups.

    Returns:
        Indices of the suffixes that share a window with another suffix, in sort order, and a mask
        marking the start of each group.
    """
    width = min(_DIGIT_BYTES, threshold)
    digit_at = (ragged.uint64_windows(data, ">") >> (64 - 8 * width)).view(np.int64)
    order = np.arange(len(positions))
    is_group_start = is_group_start.copy()
    active_positions = positions
    for depth in [*range(0, threshold - width, width), threshold - width]:
        digits = digit_at[depth:].take(active_positions)
        mismatches = np.flatnonzero(ragged.run_start_mask(digits) & ~is_group_start)
        if len(mismatches):
            starts, sizes = ragged.find_runs(is_group_start)
            groups_to_split = np.searchsorted(starts, mismatches) - 1
            groups_to_split = groups_to_split[ragged.run_start_mask(groups_to_split)]
            members = ragged.concat_ranges(
                starts[groups_to_split], sizes[groups_to_split]
            )
            keys = (
                ragged.segment_ids(sizes[groups_to_split]) << 8 * width
                | digits[members]
            )
            key_order = np.argsort(keys)
            order[members] = order[members][key_order]
            is_group_start[members] = ragged.run_start_mask(keys[key_order])
        has_match = ~(is_group_start & np.roll(is_group_start, -1))
        order = order[has_match]
        is_group_start = is_group_start[has_match]
        active_positions = positions.take(order)
    return order, is_group_start


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered += shift
    return values


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Merge overlapping or adjacent spans and remove them from each text."""
    data, offsets = ragged.flat_bytes(texts)
    text_idx = ragged.segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        offsets[text_idx] + field.to_numpy() for field in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    run_starts, run_lengths = ragged.find_runs(
        ragged.run_start_mask(text_idx) | (starts > np.roll(ends, 1))
    )
    text_idx, starts, ends = (
        text_idx[run_starts],
        starts[run_starts],
        ends[run_starts + run_lengths - 1],
    )

    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    n_removed = np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64)
    merged_spans = ragged.struct_array(
        start=(starts - offsets[text_idx]).astype(np.int32),
        end=(ends - offsets[text_idx]).astype(np.int32),
    )
    return ragged.struct_array(
        removed_spans=ragged.list_array(
            merged_spans, np.bincount(text_idx, minlength=len(texts))
        ),
        kept_bytes=ragged.binary_array(kept_bytes, np.diff(offsets) - n_removed),
    )
