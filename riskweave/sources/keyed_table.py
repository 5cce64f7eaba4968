"""A Parquet table with one row per key that supports idempotent upserts."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.functions.sql import quote_identifier
from riskweave.operators.history import LATEST, history_slice
from riskweave.operators.ordering import ROW_NUMBER
from riskweave.storage import (
    join_path,
    glob_paths,
    read_json,
    encode_file_name,
    write_json,
)

_COMMIT, _BUCKET = "_commit", "_bucket"
_LAYOUT, _MARKER = "_layout.json", "_COMMITTED"
_CHANGE, _SNAPSHOT = "change", "snapshot"


class _Manifest(NamedTuple):
    """Table metadata as of a commit. `parts` maps each bucket to its active commit folders."""

    n_buckets: int
    schema: dict[str, Any]
    parts: dict[str, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table that supports upserts by key.

    An upsert writes only the changed rows, to a new commit folder that becomes visible once its
    commit marker is written. Commits are therefore atomic, even if the writer is interrupted.
    Nothing is overwritten or deleted. Rows are hash-partitioned into buckets by key, so lookups
    read only the matching buckets, and only frequently updated buckets are compacted.

    Attributes:
        precedence: Ordering columns for deduplication. The row with the highest values is kept
            for each key, regardless of write order. Ties go to the latest commit.
        compact_after: Number of parts in a bucket that triggers compaction, to keep reads fast.
        n_buckets: Bucket count, used only when creating the table. Defaults to the number of
            shuffle partitions.
    """

    spark: SparkSession
    folder: str
    key: str
    precedence: Sequence[str] = ()
    compact_after: int = 16
    n_buckets: int | None = None

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def has_applied(self, change_id: str) -> bool:
        """Return whether a change with this ID has been committed."""
        return any(
            name.split("-", 3)[3] == encode_file_name(change_id)
            for name in self._commits()
        )

    def upsert(self, df: DataFrame, change_id: str = "") -> None:
        """Upsert rows with unique keys. A non-empty `change_id` is applied only once."""
        if change_id and self.has_applied(change_id):
            return
        self._commit(df, _CHANGE, change_id)
        self.compact(self.compact_after)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by `only`, a DataFrame of distinct keys."""
        manifest = self._layout()
        if only is None:
            return self._read(manifest, manifest.parts)
        key_buckets = {
            str(row[0])
            for row in only.select(self._bucket(manifest)).distinct().collect()
        }
        return self._read(manifest, key_buckets & manifest.parts.keys(), only)

    def compact(self, min_parts: int = 2) -> None:
        """Compact buckets with at least `min_parts` parts. The default makes reads shuffle-free."""
        manifest = self._layout()
        if buckets_to_compact := [
            bucket
            for bucket, parts in manifest.parts.items()
            if len(parts) >= min_parts
        ]:
            self._commit(self._read(manifest, buckets_to_compact), _SNAPSHOT, "")

    def superseded_paths(self) -> list[str]:
        """Return the commit folders superseded by compaction, for a retention job to remove.

        Folder names record the applied change IDs, so retain any whose change could be replayed.
        """
        active_commits = {
            name for parts in self._layout().parts.values() for name in parts
        }
        return [
            join_path(self.folder, name)
            for name in self._commits()[:-1]
            if name not in active_commits
        ]

    def _read(
        self, manifest: _Manifest, buckets: Iterable[str], only: DataFrame | None = None
    ) -> DataFrame:
        parts = {f"{_BUCKET}={bucket}": manifest.parts[bucket] for bucket in buckets}
        paths = [
            join_path(self.folder, name, bucket)
            for bucket in parts
            for name in parts[bucket]
        ]
        df = self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )
        if only is not None:
            df = df.join(only, df[self.key] == only[self.key], "left_semi")
        if len(paths) > len(parts):
            df = history_slice(
                df, self.key, [*self.precedence, _COMMIT], 1, LATEST
            ).drop(ROW_NUMBER)
        return df.drop(_COMMIT)

    def _commit(self, df: DataFrame, commit_type: str, change_id: str) -> None:
        commits = self._commits()
        version = int(commits[-1].partition("-")[0]) + 1 if commits else 1
        commit_name = f"{version:010d}-{uuid.uuid4().hex[:8]}-{commit_type}-{encode_file_name(change_id)}"
        path = join_path(self.folder, commit_name)
        df = df.withColumn(_COMMIT, F.lit(version))
        n_buckets = self.n_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        manifest = (
            self._layout()
            if commits
            else _Manifest(n_buckets, df.schema.jsonValue(), {})
        )

        # Buckets use the same hash as Spark's partitioner, so each task writes exactly one bucket.
        partitioned_df = df.repartition(manifest.n_buckets, quote_identifier(self.key))
        partitioned_df.withColumn(_BUCKET, self._bucket(manifest)).write.partitionBy(
            _BUCKET
        ).parquet(path)
        for bucket_path in glob_paths(self.spark, join_path(path, f"{_BUCKET}=*")):
            bucket = bucket_path.rpartition("=")[2]
            previous_parts = (
                [] if commit_type == _SNAPSHOT else manifest.parts.get(bucket, [])
            )
            manifest.parts[bucket] = [*previous_parts, commit_name]
        write_json(self.spark, join_path(path, _LAYOUT), manifest._asdict())
        write_json(self.spark, join_path(path, _MARKER), True)

    def _bucket(self, manifest: _Manifest) -> Column:
        key = F.col(quote_identifier(self.key)).cast(
            StructType.fromJson(manifest.schema)[self.key].dataType
        )
        return F.pmod(F.hash(key), F.lit(manifest.n_buckets))

    def _commits(self) -> list[str]:
        """Return the folder names of completed commits, oldest first."""
        markers = glob_paths(self.spark, join_path(self.folder, "*", _MARKER))
        return [marker.split("/")[-2] for marker in markers]

    def _layout(self) -> _Manifest:
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return _Manifest(
            **read_json(self.spark, join_path(self.folder, commits[-1], _LAYOUT))
        )
