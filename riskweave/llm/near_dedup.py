"""Near-duplicate detection using an LSH forest over MinHash signatures.

A signature has one byte (label) per hash function. Each tree rotates the signature by a different
offset and sorts documents by the resulting path, so similar documents are adjacent and share a long
prefix. Identical shingle sets are deduplicated before indexing.

1. Each document is compared with the neighbours that share its longest prefixes. This connects a
   duplicate cluster of any size with only a few comparisons per member.
2. Subtrees that still span several components are compared exhaustively, at an adaptive depth.
   Oversized subtrees are split on longer prefixes until few members lie outside the largest
   component, and only those are compared with all others. At maximum depth, all remaining subtrees
   are compared regardless of size.
3. Longer prefixes separate some similar pairs, so they are only used to merge components early. Any
   member still outside the largest component of an oversized subtree is then compared with all its
   members. This takes quadratic time when many documents are similar but below the threshold.

Comparisons run in blocks of bounded size, each returning only a spanning forest of its edges. Every
edge is verified on the full shingle sets, so there are no false positives. A pair with similarity
0.8 shares a subtree in at least one tree with probability 0.9999.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm import ragged
from riskweave.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from riskweave.llm.corpus import DOCUMENT_KEY, attach, select_keyed_documents
from riskweave.llm.words import WordSpans, mix64, shingle_hashes
from riskweave.operators.columns import union_all
from riskweave.storage import Materializer, scratch_tables

_N_TREES, _TOP_DEPTH = 32, 6
_N_LABELS = _N_TREES * _TOP_DEPTH
_DEPTHS = [_TOP_DEPTH * 2**level for level in range(_N_TREES.bit_length())]
_FIRST_NEIGHBOURS = 3
# Subtree members sorted per window partition. Larger subtrees are salted into several partitions.
_SKETCH_SIZE = 256
# Bits per label in a sketch, stored as bit planes so that Spark compares 64 labels at a time.
_SKETCH_BITS = 4
_SKETCH_DEVIATIONS = 4.5
# A document uses one slot of block capacity (counted in `places`) per this many shingles.
_SHINGLES_PER_BLOCK = 512
_SHINGLES_PER_MATMUL = 4096

_SIGNATURE_SCHEMA = """doc_id long, variant int, n_shingles long,
    set_digest binary, signature binary, sketch array<long>"""
_MEMBER_COLUMNS = (
    "subtree",
    "tree",
    "doc_id",
    "n_shingles",
    "signature",
    "sketch",
    "component",
)


@dataclass(frozen=True)
class LshForest:
    """Near-duplicate detector based on the Jaccard similarity of word shingles.

    Text is split on ASCII whitespace and only A-Z is lowercased. Each document is represented by
    its set of shingles. A document shorter than `shingle_words` forms a single shingle. A document
    without words, such as a null or empty text, has an empty set and matches nothing.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two documents to match.
        region_size: Maximum members outside a subtree's largest component before it is oversized.
            A block has about twice as many slots. This only partitions the work; no pair is skipped.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    region_size: int = 512

    def mark_copies(self, docs: DataFrame) -> DataFrame:
        """Cluster near duplicates into connected components and flag all but the first of each.

        Rows with the same id belong to the same component. Rows with a null id have no `n_shingles`
        or component and are kept. See `corpus` for other edge cases.

        Returns:
            The documents with `n_shingles`, `component_id` (the smallest id in the component) and
            `kept`.
        """
        with scratch_tables(docs.sparkSession) as materialize:
            texts = select_keyed_documents(docs)
            signatures = materialize(texts.mapInArrow(self._sign, _SIGNATURE_SCHEMA))
            shingle_sets = materialize(
                signatures.filter("n_shingles > 0")
                .groupBy("set_digest", "n_shingles", "signature", "sketch")
                .agg(F.min("doc_id").alias("doc_id"))
            )
            components = self._connect(
                _build_forest(shingle_sets, materialize), texts, materialize
            )
            set_components = materialize(
                _with_components(
                    shingle_sets.select("set_digest", "doc_id"), components
                )
            )
            max_shingles = F.max("n_shingles")
            min_component = F.min("component")
            doc_components = (
                signatures.join(set_components.drop("doc_id"), "set_digest", "left")
                .groupBy(*DOCUMENT_KEY)
                .agg(
                    max_shingles.alias("n_shingles"),
                    min_component.alias("component_id"),
                )
            )
            annotated_docs = attach(docs, doc_components)
        component = F.coalesce("component_id", F.col("doc_id").cast("long"))
        return annotated_docs.withColumns(
            {"component_id": component, "kept": component.eqNullSafe(F.col("doc_id"))}
        )

    def _connect(
        self, members: DataFrame, texts: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Compute connected components for documents that share a subtree with another document."""
        candidate_ids = members.select("doc_id").distinct().hint("merge")
        texts = materialize(
            texts.join(candidate_ids, "doc_id", "left_semi").drop("variant").distinct()
        )
        initial_components = connected_components(
            self._link(self._prefix_neighbours(members), texts), materialize
        )
        mixed_members = _filter_to_mixed_subtrees(
            _with_components(members, initial_components), materialize
        )
        merged_components = self._merge(
            initial_components,
            self._uncrowded_regions(mixed_members, materialize),
            texts,
            materialize,
        )
        oversized = mixed_members.filter(self._is_crowded()).drop("component")
        if oversized.isEmpty():
            return merged_components
        remaining = _filter_to_mixed_subtrees(
            _with_components(oversized, merged_components), materialize
        )
        return self._merge(merged_components, remaining, texts, materialize)

    def _merge(
        self,
        components: DataFrame,
        regions: DataFrame,
        texts: DataFrame,
        materialize: Materializer,
    ) -> DataFrame:
        """Merge components by comparing members outside a region's largest one with all members."""
        blocks = materialize(self._region_blocks(regions))
        if blocks.isEmpty():
            return components
        return connected_components(
            components.union(self._link(blocks, texts)), materialize
        )

    def _prefix_neighbours(self, members: DataFrame) -> DataFrame:
        """Build a block for each document and its top predecessors by common prefix length."""
        salt = F.pmod(
            F.xxhash64("doc_id", "tree"), F.ceil(F.col("n_members") / _SKETCH_SIZE)
        )
        path_window = Window.partitionBy("subtree", salt).orderBy("one.path", "doc_id")
        common_prefix = F.greatest(
            *(
                F.when(_prefix("one.path", d) == _prefix("other.path", d), d)
                for d in _DEPTHS
            )
        )
        rank_window = Window.partitionBy("one").orderBy(
            F.desc("prefix"), F.xxhash64("one", "other")
        )
        return (
            members.withColumn(
                "one", F.struct("doc_id", "n_shingles", "sketch", _rotated_signature())
            )
            .select("one", F.lag("one").over(path_window).alias("other"))
            .filter(self._could_be_similar())
            .groupBy(
                *(F.struct(f"{side}.doc_id").alias(side) for side in ("one", "other"))
            )
            .agg(F.max(common_prefix).alias("prefix"))
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= _FIRST_NEIGHBOURS)
            .groupBy("one")
            .agg(
                F.array_append(
                    F.collect_list("other.doc_id"), F.col("one.doc_id")
                ).alias("ids")
            )
            .select("ids")
        )

    def _is_crowded(self) -> Column:
        return F.col("n_strangers") > self.region_size

    def _uncrowded_regions(
        self, mixed_members: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return members of multi-component subtrees at the first depth that is not oversized."""
        regions = []
        for depth in _DEPTHS[1:]:
            oversized = mixed_members.filter(self._is_crowded()).select(
                *_MEMBER_COLUMNS
            )
            if oversized.isEmpty():
                break
            regions.append(mixed_members.filter(~self._is_crowded()))
            subtree = F.xxhash64("tree", _prefix(_rotated_signature(), depth))
            mixed_members = _filter_to_mixed_subtrees(
                oversized.withColumn("subtree", subtree), materialize
            )
        return union_all([*regions, mixed_members])

    def _region_blocks(self, regions: DataFrame) -> DataFrame:
        """Build blocks of members with a candidate match in another component of their region."""
        member_struct = F.struct("doc_id", "n_shingles", "sketch", "component").alias(
            "one"
        )
        block_members = regions.select(
            F.explode(self._seats()).alias("block"), member_struct
        )
        join_condition = F.expr(
            "block = same_block AND one.component != other.component"
        )
        other_members = block_members.toDF("same_block", "other").hint("merge")
        return (
            block_members.join(
                other_members, join_condition & self._could_be_similar(), "left_semi"
            )
            .groupBy("block")
            .agg(F.collect_set("one.doc_id").alias("ids"))
            .select("ids")
        )

    def _seats(self) -> Column:
        """Return a member's block ids.

        Each block pairs a hash bucket of the region's members with a hash bucket of its minority
        members, which are those outside the largest component.
        """
        n_buckets = F.ceil(F.col("places") / self.region_size)
        n_minority_buckets = F.ceil(F.col("stranger_places") / self.region_size)
        bucket, minority_bucket = (
            F.pmod(F.xxhash64("doc_id"), n) for n in (n_buckets, n_minority_buckets)
        )
        member_blocks = F.transform(
            F.sequence(F.lit(0), n_minority_buckets - 1),
            lambda i: F.xxhash64("subtree", bucket, i),
        )
        minority_blocks = F.transform(
            F.sequence(F.lit(0), n_buckets - 1),
            lambda i: F.xxhash64("subtree", i, minority_bucket),
        )
        is_minority = F.col("component") != F.col("largest")
        return F.when(
            is_minority, F.array_union(member_blocks, minority_blocks)
        ).otherwise(member_blocks)

    def _could_be_similar(self) -> Column:
        """Prefilter the pair `one` and `other` by set size ratio and sketch Hamming distance."""
        mismatch_prob = (1 - self.threshold) * (1 - 2**-_SKETCH_BITS)
        expected_distance = _N_LABELS * mismatch_prob
        max_distance = expected_distance + _SKETCH_DEVIATIONS * math.sqrt(
            expected_distance * (1 - mismatch_prob)
        )
        n_words = _N_LABELS // 64
        planes_by_word = (
            range(word, _SKETCH_BITS * n_words, n_words) for word in range(n_words)
        )
        distance_sql = " + ".join(
            f"bit_count({' | '.join(f'(one.sketch[{i}] ^ other.sketch[{i}])' for i in planes)})"
            for planes in planes_by_word
        )
        size_columns = ("one.n_shingles", "other.n_shingles")
        has_similar_size = F.least(*size_columns) >= F.floor(
            F.greatest(*size_columns) * self.threshold
        )
        return has_similar_size & (F.expr(distance_sql) <= math.ceil(max_distance))

    def _link(self, blocks: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges verified by exact Jaccard similarity within each distinct list of `ids`."""
        blocks = blocks.select(F.sort_array("ids").alias("ids")).distinct()
        keyed_blocks = blocks.withColumn("block", F.xxhash64("ids"))
        block_members = keyed_blocks.select("block", F.explode("ids").alias("doc_id"))
        texts_by_block = block_members.join(texts, "doc_id").groupBy("block")
        return texts_by_block.applyInArrow(
            lambda block: self._compare(block), EDGE_SCHEMA
        )

    def _compare(self, block: pa.Table) -> pa.Table:
        shingle_ids: dict[tuple[bytes, ...], int] = {}
        shingle_sets = [
            [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in self._shingles(text)
            ]
            for text in block["text"].cast(pa.binary()).to_pylist()
        ]
        sizes = np.array([*map(len, shingle_sets)])
        intersections = _intersection_sizes(shingle_sets)
        numerator, denominator = (
            Fraction(str(self.threshold)).limit_denominator().as_integer_ratio()
        )
        is_match = denominator * intersections >= numerator * np.maximum(
            sizes[:, None] + sizes - intersections, 1
        )
        endpoints = block["doc_id"].to_numpy()[np.argwhere(np.triu(is_match, 1)).T]
        return pa.Table.from_batches([contract_edges(*endpoints)])

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def _sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = (
            mix64(np.arange(1, _N_LABELS + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        for batch in ragged.split_batches_by_bytes(batches, "text"):
            words = WordSpans.between_spaces(batch["text"])
            hashes, counts = shingle_hashes(
                words.hashes(), words.per_text, self.shingle_words
            )
            shingle_sets = [
                ragged.sorted_distinct(s)
                for s in np.split(hashes, np.cumsum(counts)[:-1])
            ]
            min_hashes = np.array(
                [_min_hashes(shingles, multipliers) for shingles in shingle_sets]
            )
            labels = (min_hashes * multipliers >> 24).astype(np.uint8)
            planes = np.hstack(
                [np.packbits(labels >> bit & 1, 1) for bit in range(_SKETCH_BITS)]
            )
            yield pa.record_batch(
                {
                    **{column: batch[column] for column in DOCUMENT_KEY},
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": [row.tobytes() for row in labels],
                    "sketch": list(planes.view(np.int64)),
                }
            )


def _intersection_sizes(sets: list[list[int]]) -> np.ndarray:
    """Compute pairwise intersection sizes via incidence matrix products (off-diagonal only)."""
    elements = np.fromiter(chain(*sets), np.int64)
    set_ids = ragged.segment_ids(np.array([*map(len, sets)]))
    is_shared = np.bincount(elements) > 1
    rows = set_ids[is_shared[elements]]
    columns = np.cumsum(is_shared)[elements[is_shared[elements]]]
    chunk_ids, columns = np.divmod(columns, _SHINGLES_PER_MATMUL)
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(sets), columns[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes


def _min_hashes(
    shingles: np.ndarray, multipliers: np.ndarray, chunk_size: int = 1024
) -> np.ndarray:
    """Compute a set's MinHash values, using multiplication modulo 2 ** 32 for each permutation."""
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), chunk_size):
        permuted = (
            shingles[start : start + chunk_size, None].astype(np.uint32) * multipliers
        )
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return min_hashes


def _rotated_signature() -> Column:
    """Rotate the signature so that it starts at the first label of its `tree`."""
    start = F.col("tree") * _TOP_DEPTH + 1
    return F.substring(F.concat("signature", "signature"), start, _N_LABELS).alias(
        "path"
    )


def _prefix(path: Column | str, depth: int) -> Column:
    return F.substring(path, 1, depth)


def _build_forest(shingle_sets: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one row per shingle set and tree where its shortest prefix matches another set's."""
    top_labels = F.substring("signature", F.col("tree") * _TOP_DEPTH + 1, _TOP_DEPTH)
    subtree = F.xxhash64("tree", top_labels)
    trees = F.explode(F.sequence(F.lit(0), F.lit(_N_TREES - 1)))
    members = shingle_sets.withColumn("tree", trees).select(
        "doc_id", "tree", subtree.alias("subtree")
    )
    subtree_sizes = members.groupBy("subtree").agg(F.count("*").alias("n_members"))
    return materialize(
        members.join(materialize(subtree_sizes.filter("n_members > 1")), "subtree")
        .join(shingle_sets.drop("set_digest"), "doc_id")
        .filter(F.col("subtree") == subtree)
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _filter_to_mixed_subtrees(
    members: DataFrame, materialize: Materializer
) -> DataFrame:
    """Keep members of the subtrees from `_find_mixed_subtrees` and add their subtree's counts."""
    return materialize(
        members.select(*_MEMBER_COLUMNS).join(
            materialize(_find_mixed_subtrees(members)), "subtree"
        )
    )


def _find_mixed_subtrees(members: DataFrame) -> DataFrame:
    """Find subtrees with several components. `n_strangers` counts members outside the `largest`."""
    n_slots = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_BLOCK)).alias("places")
    largest = F.max(F.struct("count", "component", "places"))
    return (
        members.groupBy("subtree", "component")
        .agg(F.count("*").alias("count"), n_slots)
        .groupBy("subtree")
        .agg(
            largest["component"].alias("largest"),
            (F.sum("count") - largest["count"]).alias("n_strangers"),
            (F.sum("places") - largest["places"]).alias("stranger_places"),
            F.sum("places").alias("places"),
        )
        .filter("n_strangers > 0")
    )
