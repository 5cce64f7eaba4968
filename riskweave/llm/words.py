"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from riskweave.llm.ragged import (
    uint64_windows,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)

LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _FIRST_FACTOR
    values = (values ^ values >> 27) * _SECOND_FACTOR
    return values ^ values >> 31


def character_classes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return each UTF-8 byte's character class, calling `classify` once per distinct character."""
    ascii_table = bytes(classify(chr(code_point)) for code_point in range(128)).ljust(
        256
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    codes, uniques = pd.factorize(code_points)
    characters = [chr(code_point) for code_point in uniques]
    sizes = np.array([len(character.encode()) for character in characters], np.int64)
    classes[non_ascii] = np.repeat(
        np.array([*map(classify, characters)], np.uint8)[codes], sizes[codes]
    )
    return classes


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in a batch of texts."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of_letters(cls, texts: pa.Array) -> WordSpans:
        """Lowercase the texts and tokenize them into runs of Unicode letters, marks and digits."""
        data, offsets = flat_bytes(pc.utf8_lower(texts))
        classes = character_classes(data, lambda c: unicodedata.category(c)[0] in "LMN")
        return cls._of_runs(data, offsets, classes.view(bool))

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Lowercase ASCII letters and split the texts on ASCII whitespace."""
        data, offsets = flat_bytes(pc.ascii_lower(texts))
        return cls._of_runs(
            data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def _of_runs(
        cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
    ) -> WordSpans:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            offsets,
            starts,
            ends - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = uint64_windows(self.data)
        prefixes = windows[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(prefixes + self.lengths.view(np.uint64) * _STEP)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        masks = LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - block_offsets, 8)]
        block_hashes = mix64(windows[self.starts[word_idx] + block_offsets] & masks)
        np.add.at(hashes, word_idx, mix64(block_hashes + block_offsets.view(np.uint64)))
        return hashes

    def character_offsets(
        self, positions: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in `data` to character offsets within their texts."""
        continuation_idx = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_offsets[text_idx]
        n_continuation = np.searchsorted(continuation_idx, positions) - np.searchsorted(
            continuation_idx, text_starts
        )
        return positions - text_starts - n_continuation


def shingle_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `shingle_size` words and the shingle count per text.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    padded_lengths = np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    hashes = np.zeros(offsets[-1], np.uint64)
    # Hash in reverse order: padding hashes to 0, so a padded shingle matches its unpadded form.
    for shift in reversed(range(shingle_size)):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    return hashes[concat_ranges(offsets[:-1], counts)], counts
