"""Exact deduplication of texts using an extendible hash index on shared storage.

The leading bits of a text's key select a directory slot, which points to a bucket covering a range
of keys. An overflowing bucket is split on its next bit, and the directory doubles when a split
exceeds its global depth. Each bucket is processed by one task, which chains texts that share a key
and compares their bytes, so a hash collision never merges different texts.

Duplicates within an input batch are first combined into one entry (a map-side combine). Bucket
tasks see only these entries, so even a text that makes up a third of the corpus does not skew them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskweave.llm import ragged
from riskweave.llm.corpus import (
    stashed_name,
    restore_columns,
    stash_columns,
    chunked_text_udf,
    sanitize_text,
    with_struct_fields,
)
from riskweave.operators.joins import join_lookup
from riskweave.storage import (
    checkpoint_columnar,
    join_path,
    scratch_folder,
    scratch_tables,
    write_parquet,
)

_KEY_BITS = 63
_COMBINE_BUFFER_BYTES = 32 * 2**20
# Sentinel row id for texts loaded from an existing index.
_INDEXED_ENTRY = -1
_COMBINED_SCHEMA = "key long, entry long, copies long, n_bytes long, text_sha256 string"
_BUCKET_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.string(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "kept_entry": pa.int64(),
        "entries": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class HashDirectory:
    """An extendible hash directory with a local depth per slot. A bucket's id is its first slot."""

    local_depths: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))

    @property
    def global_depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket id of each slot."""
        unused_bits = self.global_depth - self.local_depths
        return np.arange(len(unused_bits)) >> unused_bits << unused_bits

    def slot(self) -> Column:
        """Return the directory slot for the `key` column."""
        return F.shiftright("key", _KEY_BITS - self.global_depth).alias("slot")

    def split(self, n_splits: np.ndarray) -> HashDirectory:
        """Split each slot's bucket `n_splits` times, doubling the directory as needed."""
        depths = self.local_depths + n_splits
        return HashDirectory(
            np.repeat(depths, 2 ** max(depths.max() - self.global_depth, 0))
        )

    def grown_for(self, loads: DataFrame, capacity: int) -> HashDirectory:
        """Split buckets until none exceeds `capacity`, given the `load` of each `key`."""
        totals = loads.groupBy(self.slot()).sum("load").toArrow()
        slots, slot_loads = (column.to_numpy() for column in totals.columns)
        buckets = self.buckets
        load_factor = (
            np.bincount(buckets[slots], slot_loads, len(buckets))[buckets] / capacity
        )
        n_splits = np.ceil(np.log2(np.maximum(load_factor, 1))).astype(np.int64)
        return (
            self.split(n_splits).grown_for(loads, capacity) if n_splits.any() else self
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the directory as a DataFrame of `slot`, `bucket` and `local_depth`."""
        slots = np.arange(len(self.local_depths))
        columns = {
            "slot": slots,
            "bucket": self.buckets,
            "local_depth": self.local_depths,
        }
        return spark.createDataFrame(pa.table(columns))


@dataclass(frozen=True)
class HashIndex:
    """A hash index for finding exact duplicates among normalised texts.

    Attributes:
        normalise: Normalises an Arrow array of texts before comparison. Must be idempotent.
            Defaults to ASCII lowercasing.
        bucket_bytes: Maximum bytes of distinct text per bucket, and so per task. The directory has
            two to four slots per full bucket, so raise this for hundreds of terabytes.
        key_bits: Number of leading SHA-256 bits used as the key. Fewer bits give longer chains.
    """

    normalise: Callable[[pa.Array], pa.Array] = field(
        default=lambda texts: pc.ascii_lower(texts)
    )
    bucket_bytes: int = 8 * 2**20
    key_bits: int = _KEY_BITS

    def mark_copies(
        self, docs: DataFrame, index_path: str | None = None, earlier: str | None = None
    ) -> DataFrame:
        """Index the documents, and flag all but one row per group of equal texts as duplicates.

        The row with the largest `doc_id` is kept, with null ids ranked lowest. Identical rows are
        treated like any other duplicates: exactly one is kept. Null and empty texts compare equal.
        See `corpus` for other edge cases.

        Args:
            index_path: A new directory to write the index to. If omitted, the index is discarded.
            earlier: Path of an existing index to start from, which is not modified. Its documents
                count towards group sizes and take priority, so no new duplicate of them is kept.

        Returns:
            The documents with `keep_id`, `group_size`, `kept` and the `text_sha256` of the
            normalised text.
        """
        spark = docs.sparkSession
        text = sanitize_text(stashed_name("text")).alias("text")
        doc_id = F.col(stashed_name("doc_id")).cast("long")
        combine = chunked_text_udf(
            self._combine, _COMBINED_SCHEMA, _COMBINE_BUFFER_BYTES
        )
        numbered = stash_columns(docs, row=F.monotonically_increasing_id())

        with scratch_tables(spark) as store, scratch_folder(spark) as temp_path:
            rows = checkpoint_columnar(
                with_struct_fields(numbered, combine(text, doc_id, "row"))
            )
            entries = rows.where("row = entry").select(
                "key", "entry", "copies", "n_bytes", doc_id.alias("doc_id"), text
            )
            directory = HashDirectory()
            if earlier is not None:
                directory, existing_entries = _read_index(spark, earlier)
                entries = entries.unionByName(existing_entries)
            # Cap each key's load below the bucket capacity, or splitting would never terminate.
            load = F.least(F.max("n_bytes") + 64, F.lit(self.bucket_bytes // 4)).alias(
                "load"
            )
            loads = store(entries.groupBy("key").agg(load))
            directory = directory.grown_for(loads, self.bucket_bytes)
            buckets = self._write(entries, directory, index_path or temp_path)
            merged = checkpoint_columnar(
                buckets.where("size(entries) > 1").selectExpr(
                    "explode(entries) AS entry", "kept_entry", "keep_id", "group_size"
                )
            )
            batch_local = rows.where("row = entry AND copies > 1").join(
                merged, "entry", "left_anti"
            )
            groups = checkpoint_columnar(
                merged.union(batch_local.select("entry", "row", doc_id, "copies"))
            )
        return restore_columns(
            rows.join(groups.hint("merge"), "entry", "left"),
            keep_id=F.when(F.isnull("kept_entry"), doc_id).otherwise(F.col("keep_id")),
            group_size=F.coalesce("group_size", "copies"),
            kept=F.col("row") == F.coalesce("kept_entry", "entry"),
            text_sha256=F.col("text_sha256"),
        )

    def _combine(
        self, texts: pa.Array, doc_ids: pa.Array, row_ids: pa.Array
    ) -> pa.StructArray:
        """Map each row to its entry: the row id with the largest `doc_id` per text in the batch."""
        encoded = self.normalise(texts).cast(pa.binary()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        counts = np.bincount(codes)
        id_order = pc.array_sort_indices(doc_ids, null_placement="at_start").to_numpy()
        keep_indices = id_order[np.argsort(codes[id_order], kind="stable")][
            np.cumsum(counts) - 1
        ]
        digests = [
            hashlib.sha256(value.as_buffer()).hexdigest()
            for value in encoded.dictionary
        ]
        unused_bits = _KEY_BITS - self.key_bits
        return ragged.struct_array(
            key=pa.array(
                [int(d, 16) >> 256 - self.key_bits << unused_bits for d in digests]
            ),
            entry=row_ids.take(keep_indices),
            copies=counts,
            n_bytes=ragged.byte_lengths(encoded.dictionary),
            text_sha256=pa.array(digests),
        ).take(codes)

    def _write(
        self, entries: DataFrame, directory: HashDirectory, index_path: str
    ) -> DataFrame:
        """Deduplicate the entries per bucket, and write the directory and buckets to Parquet."""

        def dedup_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chains: dict[int, list[_DuplicateGroup]] = defaultdict(list)
            for batch in batches:
                columns = [
                    batch[name].to_pylist()
                    for name in ("key", "entry", "doc_id", "copies")
                ]
                normalised_texts = (
                    self.normalise(batch["text"]).cast(pa.binary()).to_pylist()
                )
                for text, key, *entry in zip(normalised_texts, *columns, strict=True):
                    group = next((g for g in chains[key] if g.text == text), None)
                    if group is None:
                        chains[key].append(group := _DuplicateGroup(key, text))
                    group.add(*entry)
            groups = [group.as_row() for key in sorted(chains) for group in chains[key]]
            yield pa.RecordBatch.from_pylist(groups, _BUCKET_SCHEMA)

        slots = directory.as_table(entries.sparkSession)
        slots = write_parquet(slots, join_path(index_path, "directory")).drop(
            "local_depth"
        )
        bucketed = join_lookup(
            entries.select("*", directory.slot()), slots, ["slot"], "inner"
        )
        deduped = bucketed.groupBy("bucket").applyInArrow(
            dedup_bucket, from_arrow_schema(_BUCKET_SCHEMA)
        )
        return write_parquet(deduped, join_path(index_path, "buckets"))


@dataclass
class _DuplicateGroup:
    """A distinct text and its entries, stored as one element of a collision chain."""

    key: int
    text: bytes
    size: int = 0
    doc_ids: dict[int, int | None] = field(default_factory=dict)

    def add(self, entry: int, doc_id: int | None, count: int) -> None:
        self.doc_ids[entry] = doc_id
        self.size += count

    def as_row(self) -> dict:
        ids = self.doc_ids
        kept_entry = max(
            ids, key=lambda e: (e == _INDEXED_ENTRY, ids[e] is not None, ids[e] or 0, e)
        )
        values = (
            self.key,
            self.text,
            ids[kept_entry],
            self.size,
            kept_entry,
            list(ids),
        )
        return dict(zip(_BUCKET_SCHEMA.names, values, strict=True))


def _read_index(
    spark: SparkSession, index_path: str
) -> tuple[HashDirectory, DataFrame]:
    """Read a stored index and return its directory and its texts as entries."""
    slots = (
        spark.read.parquet(join_path(index_path, "directory")).toArrow().sort_by("slot")
    )
    entries = spark.read.parquet(join_path(index_path, "buckets")).selectExpr(
        "key",
        f"{_INDEXED_ENTRY}L AS entry",
        "group_size AS copies",
        "octet_length(text) AS n_bytes",
        "keep_id AS doc_id",
        "text",
    )
    return HashDirectory(slots["local_depth"].to_numpy()), entries
