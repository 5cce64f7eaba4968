"""Declarative feature blocks: clean a table, label-encode text, derive columns and aggregate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from riskweave.functions.statistics import SUMMARY_STATISTICS
from riskweave.operators.aggregate import aggregate, feature_expressions, two_hop_rollup
from riskweave.operators.cleaning import CleaningRules, clean
from riskweave.operators.columns import numeric_columns, with_expressions
from riskweave.operators.encoding import label_encode
from riskweave.operators.history import SliceSpec, slice_statistics
from riskweave.operators.joins import join_features


@dataclass(frozen=True)
class Preparation:
    """Row-level preprocessing for a table.

    Attributes:
        cleaning: Rules for which values to set to null.
        derived: Derived columns as SQL expressions, in steps. A step can reference earlier ones.
        code_text: Whether to label-encode text columns. Unencoded text gets no statistics.
    """

    cleaning: CleaningRules = field(default_factory=CleaningRules)
    derived: Sequence[Mapping[str, str]] = ()
    code_text: bool = True

    def apply(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Apply the preprocessing steps. Key columns are never encoded, even if they are text."""
        df = clean(df, self.cleaning)
        if self.code_text:
            df = label_encode(df, exclude=keys)
        for step in self.derived:
            df = with_expressions(df, step)
        return df


@dataclass(frozen=True)
class HistoryBlock:
    """Specification of the features aggregated from one history table, one row per key.

    Attributes:
        table: Name of the history table.
        key: The column to group by.
        prefix: Prefix for every feature name.
        preparation: Cleaning, encoding and derived columns.
        statistics: Computed for every numeric column except the key and the excluded columns.
        exclude: Columns that are not features.
        count_rows: Whether to add `<prefix>_count`.
        slices: Additional statistics over the first or last rows of each key's history.
        detail: A block over a finer-grained table, whose key identifies one row of this table. Its
            features are averaged over this block's key.
    """

    table: str
    key: str
    prefix: str
    preparation: Preparation = field(default_factory=Preparation)
    statistics: Sequence[str] = SUMMARY_STATISTICS
    exclude: Sequence[str] = ()
    count_rows: bool = False
    slices: SliceSpec | None = None
    detail: HistoryBlock | None = None

    @property
    def table_names(self) -> list[str]:
        """The tables that the block reads."""
        return [self.table, *(self.detail.table_names if self.detail else [])]

    def prepare(self, history_df: DataFrame) -> DataFrame:
        """Preprocess the block's table for aggregation."""
        keys = [self.key, self.detail.key] if self.detail else [self.key]
        return self.preparation.apply(history_df, keys)

    def measured_columns(self, prepared_df: DataFrame) -> list[str]:
        """Return the numeric columns to compute statistics for."""
        return numeric_columns(prepared_df, exclude={self.key, *self.exclude})

    def aggregates(self, prepared_df: DataFrame) -> dict[str, str]:
        """Build the named aggregate expressions for the full-history features."""
        spec = dict.fromkeys(self.measured_columns(prepared_df), self.statistics)
        return feature_expressions(prepared_df, spec, self.prefix, self.count_rows)


def aggregate_block(block: HistoryBlock, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a block's features, one row per key."""
    history_features, *slice_features = aggregate_block_parts(block, tables)
    return join_features(history_features, slice_features, block.key)


def aggregate_block_parts(
    block: HistoryBlock, tables: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Compute a block's full-history features and any slice features as separate DataFrames.

    Both branches end up partitioned by the same key. A shared window would save a scan of a few
    columns, but would send every row of a hot key to one task.
    """
    prepared_df = block.prepare(tables[block.table])
    if block.detail is None:
        history_features = aggregate(
            prepared_df, [block.key], block.aggregates(prepared_df)
        )
    else:
        detail_features = aggregate_block(block.detail, tables)
        history_features = two_hop_rollup(
            prepared_df,
            detail_features,
            block.key,
            block.detail.key,
            block.aggregates(prepared_df),
        )
    if block.slices is None:
        return [history_features]
    return [
        history_features,
        slice_statistics(prepared_df, block.key, block.slices, block.prefix),
    ]
