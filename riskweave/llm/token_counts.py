"""Token counting for byte-level BPE tokenizers, with merges vectorized across each batch.

Each task splits its texts into pre-tokens, deduplicates them and stores them as one ragged array of
symbols. In each iteration, every sequence merges all occurrences of its lowest-ranked pair at once.
A sequence with no mergeable pair is removed from the array, and its remaining symbols are its
tokens. No shuffle is needed, and only the merge table is sent to the tasks.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from riskweave.llm import ragged
from riskweave.llm.corpus import chunked_text_udf, sanitize_text, with_struct_fields
from riskweave.llm.words import LOW_BYTE_MASKS, character_classes

_LETTER, _NUMBER, _SYMBOL, _SPACE = range(4)
# English contraction suffixes that the byte-level pre-tokenizer keeps with their apostrophe.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Larger batches have a higher share of duplicate pre-tokens, which only need to be merged once.
_BATCH_BYTES = 4 * 2**20


def count_tokens(docs: DataFrame, tokenizer: BytePairCounter) -> DataFrame:
    """Add an `n_tokens` column, which is 0 for null or empty text.

    Rows are counted independently, so IDs may be null or duplicated. See `corpus` for other edge
    cases.
    """
    count_udf = chunked_text_udf(
        lambda texts: ragged.struct_array(n_tokens=tokenizer.count(texts)),
        "struct<n_tokens: long>",
        _BATCH_BYTES,
    )
    return with_struct_fields(docs, count_udf(sanitize_text()))


@dataclass(frozen=True)
class BytePairCounter:
    """Token counter backed by a BPE merge table.

    Symbols below 256 are raw bytes; the merge with rank r produces symbol 256 + r.
    """

    pairs_by_rank: pd.Index
    special_strings: tuple[str, ...]

    @classmethod
    def load(cls, path: str | Path) -> BytePairCounter:
        """Load a `tokenizers` JSON file. Raise `ValueError` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_bpe(config)
        vocab = {character: byte for byte, character in enumerate(_byte_alphabet())}
        pairs = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            # Merging all occurrences at once is only correct if a new pair never takes priority
            # over the merge that created it.
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    f"merge {merge!r} does not make a new symbol from earlier ones"
                )
            pairs.append(vocab[left] << 32 | vocab[right])
            vocab[left + right] = len(vocab)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        return cls(pd.Index(pairs, np.int64), tuple(reversed(special_tokens)))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text. Special tokens in the text count as one each; none are added."""
        n_segments = np.ones(len(texts), np.int64)
        if self.special_strings:
            segments = pc.split_pattern_regex(
                texts, "|".join(map(re.escape, self.special_strings))
            )
            texts = segments.flatten()
            n_segments = segments.value_lengths().to_numpy()
        data, offsets = ragged.flat_bytes(texts)
        starts, lengths = ragged.find_runs(_pre_token_starts(data, offsets))
        pre_tokens = ragged.binary_array(data, lengths).dictionary_encode()
        counts = self._surviving_symbols(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        text_bounds = np.searchsorted(
            starts, offsets[ragged.lengths_to_offsets(n_segments)]
        )
        return np.diff(ragged.lengths_to_offsets(counts)[text_bounds]) + n_segments - 1

    def _surviving_symbols(self, sequences: pa.Array) -> np.ndarray:
        data, offsets = ragged.flat_bytes(sequences)
        symbols = data.astype(np.int64)
        lengths = np.diff(offsets)
        token_counts = lengths.copy()
        active_idx = np.arange(len(lengths))
        no_merge_rank = len(self.pairs_by_rank)
        ranks = np.zeros(len(symbols), np.int32)
        stale_idx = np.arange(len(symbols) - 1)
        while len(active_idx):
            new_ranks = self.pairs_by_rank.get_indexer(
                symbols[stale_idx] << 32 | symbols[stale_idx + 1]
            )
            ranks[stale_idx] = np.where(new_ranks < 0, no_merge_rank, new_ranks)
            offsets = ragged.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = no_merge_rank
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < no_merge_rank
            keep_mask = np.repeat(can_merge, lengths)
            left_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[left_idx] = 256 + ranks[left_idx]
            ranks[left_idx], keep_mask[left_idx + 1] = -1, False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            lengths = (lengths - np.diff(np.searchsorted(left_idx, offsets)))[can_merge]
            active_idx = active_idx[can_merge]
            token_counts[active_idx] = lengths
            stale_idx = np.flatnonzero((ranks[:-1] < 0) | (ranks[1:] < 0))
        return token_counts


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in `aaaa`), from the left."""
    _, lengths = ragged.find_runs(np.diff(pair_starts, prepend=-2) != 1)
    return pair_starts[ragged.concat_ranges(0, lengths) % 2 == 0]


def _pre_token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first byte of each pre-token.

    A pre-token is a contraction or a run of letters, numbers, symbols or whitespace. When other
    text follows a whitespace run, the run's last character is split off. If that character is a
    plain space, it becomes the prefix of the next pre-token.
    """
    classes = character_classes(data, _classify_character)
    is_boundary = np.zeros(len(data) + 4, bool)
    is_boundary[offsets] = True
    is_start = is_boundary.copy()
    is_start[: len(data)] |= ragged.run_start_mask(classes)

    is_space = classes == _SPACE
    last_space = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(data)]
    )
    is_start[last_space[data[last_space] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[: len(data)])
    lookahead = ragged.uint64_windows(data)[apostrophes]
    for suffix in _CONTRACTIONS:
        matches = apostrophes[
            lookahead & LOW_BYTE_MASKS[len(suffix)] == int.from_bytes(suffix, "little")
        ]
        matches = matches[
            ~is_boundary[matches + 1] & ~is_boundary[matches + len(suffix) - 1]
        ]
        is_start[matches + 1], is_start[matches + len(suffix)] = False, True
    return is_start[: len(data)]


def _classify_character(character: str) -> int:
    """Classify a character by probing `tokenizers`, whose Unicode tables differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping used in tokenizer files.

    Visible Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
    """
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normaliser, prefix or suffix is supported"
        )
