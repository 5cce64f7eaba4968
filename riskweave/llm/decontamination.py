"""Detect benchmark contamination in training documents with BM25 retrieval and n-gram verification.

The questions and answers of the test items are split into short entries and indexed. Each document
is split into passages that overlap by one entry length, and each passage queries the index for all
entries above a score threshold. Each candidate item is then verified by the n-gram overlap of its
question, its answer and their concatenation with the document. A verbatim excerpt may cover too
little of any entry to be retrieved, so long n-grams of each item are also looked up directly. All
steps ignore case, punctuation and whitespace.

The index is shipped to the executors, so the documents are not shuffled. A benchmark above a size
limit is sharded, with one scan per shard. BM25 statistics always cover the whole benchmark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm import ragged
from riskweave.llm.corpus import (
    DOCUMENT_KEY,
    attach,
    select_keyed_documents,
    sanitize_text,
)
from riskweave.llm.wand import BlockMaxIndex
from riskweave.llm.words import WordSpans, shingle_hashes
from riskweave.operators.columns import union_all
from riskweave.storage import Materializer, scratch_tables

_ITEM_FIELDS = ("question", "answer")
_ENTRY_WORDS, _PASSAGE_STRIDE = 32, 64
# BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75

_LEAK_SCHEMA = """doc_id long, variant int, item_id long,
    bm25_score double, question_overlap double, answer_overlap double"""


def build_continuation_items(passages: DataFrame) -> DataFrame:
    """Build items from `item_id` and `text` by splitting the text into question/answer halves."""
    words = F.regexp_extract_all(sanitize_text(), F.lit(r"\S+"), F.lit(0))
    return passages.select("item_id", words.alias("words")).selectExpr(
        "item_id",
        "array_join(slice(words, 1, (size(words) + 1) div 2), ' ') AS question",
        "array_join(slice(words, (size(words) + 1) div 2 + 1, size(words)), ' ') AS answer",
    )


@dataclass(frozen=True)
class ContaminationDetector:
    """Detects documents that contain benchmark test items.

    Items are a table of `item_id`, `question` and `answer`. A null question or answer is treated as
    empty and has no overlap. Items are deduplicated, and an empty item table yields no leaks.

    Attributes:
        min_score: Minimum BM25 score for retrieving an entry, as a fraction of the entry's score
            against its own text.
        ngram_words: Length in words of the n-grams used for verification.
        min_overlap: Minimum fraction of n-grams that must be found for a question, an answer or a
            whole item to match.
        min_words: Minimum total word count of the matched fields. A short answer is thus not a
            leak without its question, and an item too short to be distinctive is never flagged.
        shard_bytes: Average bytes of item text per index shard.
        min_run: A match of this many consecutive words, and at least `min_words`, anywhere in an
            item is a leak. The match may span the boundary between question and answer.
    """

    min_score: float = 0.6
    ngram_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 8
    shard_bytes: int = 8 * 2**20
    min_run: int = 13

    def find_leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per document and leaked item, with `bm25_score` and per-field overlaps.

        The score is null if the item was found only by exact n-gram lookup.
        """
        fields = (sanitize_text(field).alias(field) for field in _ITEM_FIELDS)
        items = items.select(F.col("item_id").cast("long"), *fields).distinct()
        leaks = [docs.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)]
        with scratch_tables(docs.sparkSession) as store:
            items = store(items.withColumn("item", F.xxhash64(*items.columns)))
            (n_bytes,) = items.selectExpr(
                "sum(octet_length(question || answer))"
            ).first()
            n_shards = (n_bytes or 0) // self.shard_bytes + 1
            postings = store(self._bm25_postings(items, store))
            for shard_id in range(n_shards):
                in_shard = F.pmod("item", F.lit(n_shards)) == shard_id
                if len(shard_postings := postings.where(in_shard).toArrow()):
                    shard = _Shard(
                        self, items.where(in_shard).toArrow(), shard_postings
                    )
                    leaks.append(
                        select_keyed_documents(docs).mapInArrow(
                            shard.scan, _LEAK_SCHEMA
                        )
                    )
        return union_all(leaks)

    def mark_leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Flag the documents that contain a test item.

        Null or empty texts are never flagged. See `corpus` for other edge cases.

        Returns:
            The documents with `contaminated`, `n_items`, and the `find_leaks` columns of the item
            with the highest overlap, or nulls. Ties go to the larger `item_id`.
        """
        detail_cols = ["item_id", "bm25_score", "question_overlap", "answer_overlap"]
        overlap = F.expr("coalesce(question_overlap, 0) + coalesce(answer_overlap, 0)")
        doc_leaks = (
            self.find_leaks(docs, items)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.size(F.collect_set(F.struct("item_id")))
                .cast("long")
                .alias("n_items"),
                F.max(F.struct(overlap, *detail_cols)).alias("best"),
            )
            .select(
                *DOCUMENT_KEY, "n_items", *(f"best.{column}" for column in detail_cols)
            )
        )
        return attach(docs, doc_leaks, rare=True).withColumns(
            {
                "n_items": F.coalesce("n_items", F.lit(0)),
                "contaminated": F.isnotnull("n_items"),
            }
        )

    def _bm25_postings(self, items: DataFrame, store: Materializer) -> DataFrame:
        """Build one posting per entry and term, with `impact` normalised to sum to 1 per entry."""
        terms = items.mapInArrow(
            self._entry_terms, "item long, entry long, length long, term long"
        )
        term_freqs = store(
            terms.groupBy(*terms.columns).agg(F.count("*").alias("frequency"))
        )
        entries = term_freqs.select("item", "entry", "length").distinct()
        n_entries, mean_length = entries.agg(F.count("*"), F.avg("length")).first()
        doc_freqs = store(
            term_freqs.groupBy("term").agg(F.count("*").alias("n_entries"))
        )
        idf = F.log1p(
            (n_entries - F.col("n_entries") + 0.5) / (F.col("n_entries") + 0.5)
        )
        length_norm = _K1 * (1 - _B + _B * F.col("length") / F.lit(mean_length))
        weight = (
            idf * F.col("frequency") * (_K1 + 1) / (F.col("frequency") + length_norm)
        )
        self_score = F.sum(weight).over(Window.partitionBy("item", "entry"))
        return term_freqs.join(doc_freqs, "term").select(
            "item", "entry", "term", (weight / self_score).alias("impact")
        )

    def _entry_terms(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split each field into equal-length entries and yield their terms.

        Fields under half of `min_words` are skipped, as a leak's longer field is enough to find it.
        """
        for batch in batches:
            for field_index, field in enumerate(_ITEM_FIELDS):
                words = WordSpans.of_letters(batch[field])
                row = ragged.segment_ids(words.per_text)
                n_words = words.per_text[row]
                entry = (
                    ragged.concat_ranges(0, words.per_text)
                    * -(-n_words // _ENTRY_WORDS)
                    // n_words
                )
                _, lengths = ragged.find_runs(
                    ragged.run_start_mask(row) | ragged.run_start_mask(entry)
                )
                yield pa.record_batch(
                    {
                        "item": batch["item"].take(row),
                        "entry": entry * len(_ITEM_FIELDS) + field_index,
                        "length": np.repeat(lengths, lengths),
                        "term": words.hashes().view(np.int64),
                    }
                ).filter(len(_ITEM_FIELDS) * n_words >= self.min_words)


class _Shard:
    """An in-memory shard of benchmark items and their indexes, used by each task."""

    def __init__(
        self, detector: ContaminationDetector, items: pa.Table, postings: pa.Table
    ) -> None:
        items = items.sort_by("item")
        self._search = detector
        self._item_ids = items["item_id"].combine_chunks()
        fields = [
            WordSpans.of_letters(items[field].combine_chunks())
            for field in _ITEM_FIELDS
        ]
        spans = [
            (words.hashes(), ragged.lengths_to_offsets(words.per_text))
            for words in fields
        ]
        item_rows = np.concatenate(
            [ragged.segment_ids(words.per_text) for words in fields]
        )
        item_words = np.concatenate([words for words, _ in spans])[
            item_rows.argsort(kind="stable")
        ]
        item_lengths = sum(words.per_text for words in fields)
        self._spans = [*spans, (item_words, ragged.lengths_to_offsets(item_lengths))]
        self._runs = _NgramIndex(
            item_words, item_lengths, max(detector.min_run, detector.min_words, 1)
        )
        item, entry, term, impact = (column.to_numpy() for column in postings.columns)
        row = np.searchsorted(items["item"].to_numpy(), item)
        entries, entry = np.unique(row << 32 | entry, return_inverse=True)
        self._item_of_entry = entries >> 32
        self._index = BlockMaxIndex.of(term, entry, impact)

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan batches of documents and yield the verified leaks."""
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            words = WordSpans.of_letters(batch["text"])
            hashes = words.hashes()
            offsets = ragged.lengths_to_offsets(words.per_text)
            rows, items, scores, has_exact_match = self._retrieve(
                hashes, words.per_text
            )
            overlaps = np.zeros((len(rows), len(self._spans)))
            for start, count in zip(
                *ragged.find_runs(ragged.run_start_mask(rows)), strict=True
            ):
                text = hashes[offsets[rows[start]] : offsets[rows[start] + 1]]
                overlaps[start : start + count] = self._overlaps(
                    text, items[start : start + count]
                )
            n_words = np.column_stack(
                [ends[items + 1] - ends[items] for _, ends in self._spans]
            )
            n_matched = self._words_present(overlaps, n_words)
            yield pa.record_batch(
                {
                    **{column: batch[column].take(rows) for column in DOCUMENT_KEY},
                    "item_id": self._item_ids.take(items),
                    "bm25_score": pa.array(scores, mask=np.isnan(scores)),
                    "question_overlap": pa.array(
                        overlaps[:, 0], mask=n_words[:, 0] == 0
                    ),
                    "answer_overlap": pa.array(overlaps[:, 1], mask=n_words[:, 1] == 0),
                }
            ).filter(has_exact_match | (n_matched >= max(self._search.min_words, 1)))

    def _words_present(self, overlaps: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Count the words in matched fields or found in a whole-item match, whichever is larger."""
        is_match = overlaps >= self._search.min_overlap
        n_ngrams = np.maximum(n_words[:, -1] - self._search.ngram_words + 1, 1)
        n_found = n_words[:, -1] - np.rint((1 - overlaps[:, -1]) * n_ngrams)
        return np.maximum(
            (n_words * is_match)[:, :-1].sum(axis=1), n_found * is_match[:, -1]
        )

    def _retrieve(
        self, words: np.ndarray, text_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Retrieve candidate (text, item) pairs, sorted by text.

        Returns:
            Text indices, item indices, best passage scores (or NaN) and exact n-gram match flags.
        """
        offsets = ragged.lengths_to_offsets(text_lengths)
        n_passages = np.maximum(-(-(text_lengths - _ENTRY_WORDS) // _PASSAGE_STRIDE), 1)
        text_idx = ragged.segment_ids(n_passages)
        starts = offsets[text_idx] + _PASSAGE_STRIDE * ragged.concat_ranges(
            0, n_passages
        )
        lengths = np.minimum(
            offsets[text_idx + 1] - starts, _PASSAGE_STRIDE + _ENTRY_WORDS
        )
        terms = words[ragged.concat_ranges(starts, lengths)].view(np.int64)
        passage, entry, score = self._index.search(
            ragged.segment_ids(lengths), terms, self._search.min_score
        )
        bm25_pairs = text_idx[passage] << 32 | self._item_of_entry[entry]
        exact_pairs = self._runs.search(words, text_lengths)
        pairs = np.union1d(bm25_pairs, exact_pairs)
        best_scores = np.full(len(pairs), np.nan)
        np.fmax.at(best_scores, np.searchsorted(pairs, bm25_pairs), score)
        return (
            pairs >> 32,
            pairs & 2**32 - 1,
            best_scores.round(9),
            np.isin(pairs, exact_pairs),
        )

    def _overlaps(self, text: np.ndarray, items: np.ndarray) -> list[list[float]]:
        """Return the fraction of n-grams found in the text per question, answer and whole item."""
        ngram_cache: dict[int, np.ndarray] = {}

        def compute_overlap(item_words: np.ndarray) -> float:
            size = min(self._search.ngram_words, len(item_words))
            if size == 0:
                return 0.0
            if size not in ngram_cache:
                ngram_cache[size] = np.sort(_ngram_hashes(text, size))
            ngrams = ngram_cache[size]
            queries = _ngram_hashes(item_words, size)
            return np.mean(
                ngrams.take(np.searchsorted(ngrams, queries), mode="clip") == queries
            )

        return [
            [
                compute_overlap(words[bounds[item] : bounds[item + 1]])
                for words, bounds in self._spans
            ]
            for item in items
        ]


class _NgramIndex:
    """An inverted index from n-grams of `size` words to the items that contain them."""

    def __init__(self, words: np.ndarray, item_lengths: np.ndarray, size: int) -> None:
        hashes, counts = shingle_hashes(words, item_lengths, size)
        ngrams = pd.DataFrame({"run": hashes, "item": ragged.segment_ids(counts)})
        ngrams = (
            ngrams[np.repeat(item_lengths >= size, counts)]
            .drop_duplicates()
            .sort_values("run")
        )
        hashes = ngrams["run"].to_numpy()
        self._items = ngrams["item"].to_numpy()
        self._size = size
        self._starts, self._n_items = ragged.find_runs(ragged.run_start_mask(hashes))
        self._runs = pd.Index(hashes[self._starts])

    def search(self, words: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
        """Return the (text, item) pairs that share an n-gram, packed as `text << 32 | item`."""
        hashes, counts = shingle_hashes(words, text_lengths, self._size)
        ngram = self._runs.get_indexer(hashes)
        hits = ragged.sorted_distinct(
            ragged.segment_ids(counts)[ngram >= 0] << 32 | ngram[ngram >= 0]
        )
        text_idx, ngram = hits >> 32, hits & 2**32 - 1
        items = self._items[
            ragged.concat_ranges(self._starts[ngram], self._n_items[ngram])
        ]
        return ragged.sorted_distinct(
            np.repeat(text_idx, self._n_items[ngram]) << 32 | items
        )


def _ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    return shingle_hashes(words, np.array([len(words)]), size)[0]
