"""Equi-joins of feature blocks, cohorts and lookup tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from riskweave.functions.scalar import INFINITY
from riskweave.functions.sql import quote_identifier
from riskweave.operators.rows import drop_null_keys
from riskweave.storage import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20

# Rows sampled per shuffle partition to detect hot keys.
_SAMPLE_ROWS_PER_PARTITION = 1000


def join_features(
    entities_df: DataFrame, blocks: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join feature blocks that have one row per key.

    Entities missing from a block get nulls in all of its columns, including counts. Blocks produced
    directly by a `groupBy(key)` are already partitioned by the join key and are not shuffled again.
    """
    return reduce(lambda acc, block: acc.join(block, key, "left"), blocks, entities_df)


def restrict_to_cohort(df: DataFrame, cohort_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in the cohort. Duplicate cohort keys do not duplicate rows."""
    cohort_keys_df = drop_null_keys(
        cohort_df.select(quote_identifier(key)), [key]
    ).distinct()
    return join_lookup(df, cohort_keys_df, [key], "left_semi")


@dataclass(frozen=True)
class LookupTable:
    """A materialised, size-checked table with unique keys, for joining to large, skewed tables."""

    rows: DataFrame
    keys: Sequence[str]
    fits_broadcast: bool
    has_null_keys: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> LookupTable:
        """Checkpoint `df`, estimate its size and check for null keys."""
        df = checkpoint(df)
        key_is_null = " OR ".join(f"{quote_identifier(key)} IS NULL" for key in keys)
        agg_exprs = [
            f"coalesce(sum({_row_bytes(df)}), 0)",
            f"count_if({key_is_null}) > 0",
        ]
        size_bytes, has_null_keys = df.selectExpr(*agg_exprs).first()
        return cls(df, keys, size_bytes <= max_broadcast_bytes, has_null_keys)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to the lookup table with null-safe key matching.

        A small lookup table is broadcast. Otherwise both sides are shuffled, and hot keys are
        salted across all partitions.

        Args:
            how: `inner`, `left`, `left_semi` or `left_anti`.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be joined with {how!r}")
        if self.fits_broadcast:
            return self._join(df, F.broadcast(self.rows), self.keys, how)

        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_hashes = _hot_key_hashes(df, self.keys, n_partitions)
        is_hot = F.xxhash64(*map(quote_identifier, self.keys)).isin(hot_hashes)
        # Salt by input partition id, which spreads identical rows and is stable across retries.
        salt = F.when(is_hot, F.spark_partition_id() % n_partitions).otherwise(0)
        salt_values = F.sequence(
            F.lit(0), F.when(is_hot, n_partitions - 1).otherwise(0)
        )
        return self._join(
            df.withColumn("_salt", salt),
            self.rows.withColumn("_salt", F.explode(salt_values)).hint("merge"),
            [*self.keys, "_salt"],
            how,
        ).drop("_salt")

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        # Null-safe equality doubles the join key, so use it only if the lookup has null keys.
        equality_op = "<=>" if self.has_null_keys else "="
        key_aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
        condition = " AND ".join(
            f"{quote_identifier(key)} {equality_op} {alias}"
            for key, alias in key_aliases.items()
        )
        joined_df = df.join(
            lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
        )
        return joined_df.drop(*key_aliases.values())


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed table to a lookup with unique keys. See `LookupTable.join`."""
    return LookupTable.of(lookup_df, keys).join(df, how)


def _row_bytes(df: DataFrame) -> str:
    """Build an expression for a row's in-memory size, or infinity if a type's size is unknown."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        column = quote_identifier(field.name)
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({column}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(f"8L * coalesce(array_size({column}), 0)")
        elif not isinstance(data_type, AtomicType):
            return INFINITY
    return " + ".join(size_exprs)


def _hot_key_hashes(df: DataFrame, keys: Sequence[str], n_partitions: int) -> list[int]:
    """Return hashes of keys estimated to fill over half a partition, at most `2 * n_partitions`."""
    hashes_df = df.select(F.xxhash64(*map(quote_identifier, keys)).alias("key_hash"))
    n_rows = hashes_df.count()
    n_sampled = min(n_rows, n_partitions * _SAMPLE_ROWS_PER_PARTITION)
    counts_df = (
        hashes_df.sample(n_sampled / max(n_rows, 1), seed=0).groupBy("key_hash").count()
    )
    hot_keys_df = counts_df.filter(F.col("count") > n_sampled / (2 * n_partitions))
    return [row.key_hash for row in hot_keys_df.collect()]
