"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

Labels are document-level, so token labels are derived by weak supervision. Spark first computes the
document frequency of each word and word prefix in toxic and clean documents. Those that occur
mostly in toxic documents are cues, and a token with a strong cue in a toxic document is labelled
toxic. The CRF is trained on these token labels. Its features are leave-one-out cue statistics that
exclude the token's own document, so it learns how reliable a cue is on unseen text.

Scoring runs forward-backward over whole texts, without a shuffle. Runs of high-probability tokens
form the toxic spans. The sum and density of the marginals are calibrated into the document score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm import ragged
from riskweave.llm.chain_crf import ChainCrf
from riskweave.llm.corpus import (
    select_keyed_documents,
    chunked_text_udf,
    sanitize_text,
    with_struct_fields,
)
from riskweave.llm.words import LOW_BYTE_MASKS, WordSpans, mix64
from riskweave.storage import scratch_tables

# Byte lengths of the word prefixes used to approximate stems.
_STEM_BYTES = (4, 5, 6, 7)
# Minimum evidence for a word or stem to count as a cue (weak) and to label a token toxic (strong).
_WEAK_CUE, _STRONG_CUE = 0.15, 0.35
_CONFIDENCE_Z_SCORE = 2.0
# Added to the token count so that a single word cannot make a very short text fully toxic.
_DENSITY_SMOOTHING = 20

_SCORE_SCHEMA = (
    "score double, toxic_spans array<struct<start: int, end: int, probability: double>>"
)


@dataclass(frozen=True)
class CueLexicon:
    """Hashed words and stems with their toxic and total document frequencies."""

    keys: pd.Index
    n_toxic: np.ndarray
    n_documents: np.ndarray
    base_rate: float

    def evidence(
        self, keys: np.ndarray, held_out_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return an evidence score from 0 to 1 for each token's keys.

        Args:
            held_out_labels: For training tokens, the label of each token's document. That document
                is excluded from the counts (leave-one-out).
        """
        cue_idx = self.keys.get_indexer(keys.ravel()).reshape(keys.shape)
        rows, cols = np.nonzero(cue_idx >= 0)
        n_toxic = self.n_toxic[cue_idx[rows, cols]]
        n_documents = self.n_documents[cue_idx[rows, cols]]
        if held_out_labels is not None:
            n_toxic = n_toxic - held_out_labels[rows]
            n_documents = n_documents - 1
        scores = _wilson_evidence(n_toxic, n_documents, self.base_rate)
        evidence = np.zeros(keys.shape, np.float32)
        evidence[rows, cols] = np.where(
            (scores >= _WEAK_CUE) & (n_toxic > 1), scores, 0
        )
        return evidence


@dataclass(frozen=True)
class ToxicityModel:
    """A cue lexicon, a CRF token tagger and calibration weights for the tagger's marginals."""

    cues: CueLexicon
    tagger: ChainCrf
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_cues: int = 500_000,
        max_tagged_bytes: int = 4 * 2**20,
    ) -> ToxicityModel:
        """Train on documents joined by `doc_id` to the binary `toxic` column of `labels`.

        Features come from the text only. Null labels are ignored. Identical texts are deduplicated,
        and conflicting labels resolve to 1. Unless both classes are present there are no cues, and
        every text gets the same score: close to the only class, or 0.5 if there are no examples.

        Args:
            max_examples: Maximum number of labels, sampled by ID hash, used for cue counts.
            max_cues: Maximum number of cues to keep, strongest first.
            max_tagged_bytes: Byte limit for the subsample of whole texts used to fit the CRF and
                the calibration. This is the only text collected to the driver.
        """
        with scratch_tables(docs.sparkSession) as materialize:
            sampled_labels = (
                labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
                .groupBy("doc_id")
                .agg(F.max(F.col("toxic").cast("boolean")).cast("long").alias("toxic"))
                .withColumn("lot", F.xxhash64("doc_id"))
                .orderBy("lot")
                .limit(max_examples)
            )
            # Deduplicate by text, or every word of a duplicated toxic text would look like a cue.
            by_text = (
                select_keyed_documents(docs)
                .join(F.broadcast(sampled_labels), "doc_id")
                .groupBy("text")
            )
            examples = materialize(
                by_text.agg(F.max("toxic").alias("toxic"), F.min("lot").alias("lot"))
            )
            cues = _select_cues(materialize(_count_keys(examples)), max_cues)
            train_set = _sample_within_byte_limit(examples, max_tagged_bytes)

        words = WordSpans.of_letters(train_set["text"].combine_chunks())
        doc_labels = train_set["toxic"].to_numpy()
        word_types, keys = _word_types(words)
        doc_idx = ragged.segment_ids(words.per_text)
        has_strong_cue = cues.evidence(keys).max(axis=1) >= _STRONG_CUE
        features = _token_features(cues.evidence(keys[word_types], doc_labels[doc_idx]))
        is_doc_start = ragged.run_start_mask(doc_idx)
        tagger = ChainCrf.fit(
            features,
            has_strong_cue[word_types] & (doc_labels[doc_idx] == 1),
            is_doc_start,
        )

        marginals = tagger.posterior(features @ tagger.weights, is_doc_start).marginals
        doc_features = _document_features(
            marginals * features[:, 1], word_types, words.per_text
        )
        return cls(
            cues,
            tagger,
            ChainCrf.fit(
                doc_features, doc_labels, np.ones(len(doc_labels), bool)
            ).weights,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row using only its text, so IDs may be null or duplicated.

        Null or empty text gets the same score as any text without cues. See `corpus` for other
        edge cases.

        Returns:
            The documents with `score` (0 to 1) and `toxic_spans`. Each span has `start` and `end`
            code point offsets and the maximum `probability` among its tokens.
        """
        return with_struct_fields(
            docs, chunked_text_udf(self._score, _SCORE_SCHEMA)(sanitize_text())
        )

    def _score(self, texts: pa.Array) -> pa.StructArray:
        words = WordSpans.of_letters(texts)
        word_types, keys = _word_types(words)
        evidence = self.cues.evidence(keys)
        doc_idx = ragged.segment_ids(words.per_text)
        is_doc_start = ragged.run_start_mask(doc_idx)
        token_scores = (_token_features(evidence) @ self.tagger.weights)[word_types]
        marginals = self.tagger.posterior(token_scores, is_doc_start).marginals
        has_cue = evidence.any(axis=1)[word_types]
        doc_features = _document_features(
            marginals * has_cue, word_types, words.per_text
        )

        first, n_tokens = ragged.find_runs(
            is_doc_start | ragged.run_start_mask(marginals > 0.5)
        )
        max_prob = np.maximum.reduceat(marginals, first)
        first, last, max_prob = (
            first[max_prob > 0.5],
            (first + n_tokens - 1)[max_prob > 0.5],
            max_prob[max_prob > 0.5],
        )
        start, end = (
            words.character_offsets(position, doc_idx[first]).astype(np.int32)
            for position in (
                words.starts[first],
                words.starts[last] + words.lengths[last],
            )
        )
        return ragged.struct_array(
            score=(1 + np.tanh(doc_features @ self.calibration / 2)) / 2,
            toxic_spans=ragged.list_array(
                ragged.struct_array(start=start, end=end, probability=max_prob),
                np.bincount(doc_idx[first], minlength=len(texts)),
            ),
        )


def _wilson_evidence(
    n_toxic: Column | np.ndarray, n_documents: Column | np.ndarray, base_rate: float
) -> Column | np.ndarray:
    """Return the Wilson lower bound of the toxic rate, rescaled so [base_rate, 1] maps to [0, 1]."""
    z = _CONFIDENCE_Z_SCORE
    margin = z * (n_toxic * (n_documents - n_toxic) / n_documents + z * z / 4) ** 0.5
    return ((n_toxic + z * z / 2 - margin) / (n_documents + z * z) - base_rate) / (
        1 - base_rate
    )


def _word_types(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's vocabulary index, and the word and stem hash keys per distinct word."""
    word_types, hashes = pd.factorize(words.hashes())
    example_idx = np.zeros(len(hashes), np.int64)
    example_idx[word_types] = np.arange(len(word_types))
    prefixes = ragged.uint64_windows(words.data)[words.starts[example_idx]]
    stems = [
        mix64(
            prefixes & LOW_BYTE_MASKS[np.minimum(words.lengths[example_idx], size)]
            | size << 56
        )
        for size in _STEM_BYTES
    ]
    return word_types, np.column_stack([hashes, *stems]).view(np.int64)


def _token_features(evidence: np.ndarray) -> np.ndarray:
    max_evidence = evidence.max(axis=1)
    return np.column_stack(
        [np.ones(len(evidence)), max_evidence > 0, max_evidence, evidence]
    )


def _document_features(
    marginals: np.ndarray, word_types: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Return an intercept and the log1p of the expected count and percentage of toxic tokens.

    Repeated occurrences of a low-confidence word are not independent evidence, so they are
    discounted: the lower the marginal, the closer they are to counting as a single occurrence.
    """
    nonzero_idx = np.flatnonzero(marginals)
    doc_idx = ragged.segment_ids(token_counts)[nonzero_idx]
    marginals = marginals[nonzero_idx]
    doc_word_ids, _ = pd.factorize(doc_idx << 32 | word_types[nonzero_idx])
    discount = np.bincount(doc_word_ids)[doc_word_ids] ** (marginals - 1)
    expected_count = np.bincount(doc_idx, marginals * discount, len(token_counts))
    percentage = 100 * expected_count / (token_counts + _DENSITY_SMOOTHING)
    return np.column_stack(
        [np.ones(len(token_counts)), np.log1p(expected_count), np.log1p(percentage)]
    )


def _count_keys(examples: DataFrame) -> DataFrame:
    """Compute the document frequencies `n_toxic` and `n_documents` for each word and stem."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_bytes(batches, "text", 2 * 2**20):
            words = WordSpans.of_letters(batch["text"])
            word_types, keys = _word_types(words)
            codes, distinct_keys = pd.factorize(keys.ravel())
            doc_idx = ragged.segment_ids(words.per_text)
            codes = codes.reshape(keys.shape)[word_types]
            doc_key_pairs = ragged.sorted_distinct(
                (doc_idx[:, None] << 32 | codes).ravel()
            )
            key_idx = doc_key_pairs & 2**32 - 1
            is_toxic = batch["toxic"].to_numpy()[doc_key_pairs >> 32] == 1
            n_toxic = np.bincount(key_idx[is_toxic], minlength=len(distinct_keys))
            yield pa.record_batch(
                {"key": distinct_keys, "toxic": n_toxic, "all": np.bincount(key_idx)}
            )

    counts = examples.mapInArrow(
        count_partition, "key long, toxic long, all long"
    ).groupBy("key")
    return counts.agg(
        F.sum("toxic").alias("n_toxic"), F.sum("all").alias("n_documents")
    )


def _select_cues(counts: DataFrame, max_cues: int) -> CueLexicon:
    base_rate = (
        counts.selectExpr("(sum(n_toxic) + 1) / (sum(n_documents) + 2)").first()[0]
        or 0.0
    )
    evidence = _wilson_evidence(F.col("n_toxic"), F.col("n_documents"), base_rate)
    top_cues = (
        counts.where((F.col("n_toxic") > 1) & (evidence >= _WEAK_CUE))
        .orderBy(evidence.desc(), "key")
        .limit(max_cues)
    )
    keys, n_toxic, n_documents = (
        column.to_numpy() for column in top_cues.toArrow().columns
    )
    return CueLexicon(pd.Index(keys), n_toxic, n_documents, base_rate)


def _sample_within_byte_limit(examples: DataFrame, max_bytes: int) -> pa.Table:
    """Collect up to `max_bytes` of examples in ascending order of the sampling hash (`lot`)."""
    sample = examples.where(F.octet_length("text") <= max_bytes // 4)
    sizes = (
        sample.groupBy("lot")
        .agg(F.sum(F.octet_length("text")))
        .toArrow()
        .sort_by("lot")
    )
    hashes, n_bytes = (column.to_numpy() for column in sizes.columns)
    for cutoff in hashes[np.cumsum(n_bytes) > max_bytes][:1]:
        sample = sample.where(F.col("lot") < int(cutoff))
    return sample.toArrow().sort_by([("lot", "ascending"), ("text", "ascending")])
