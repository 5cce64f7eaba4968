"""Very wide tables with their numeric columns packed into a single array column.

Spark generates and runs code for every column at every join, sort and projection. With hundreds of
columns, that overhead is several times the cost of the joins themselves, whereas an array is
copied as one block of memory.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from riskweave.functions.sql import alias_expressions, array_of, quote_identifier
from riskweave.operators.columns import (
    VALUES,
    explode_values,
    map_positions_to_names,
    numeric_columns,
    pack_values,
)
from riskweave.operators.joins import join_features
from riskweave.storage import checkpoint


@dataclass(frozen=True)
class PackedTable:
    """A table that stores some of its columns as elements of the array column `values`.

    Attributes:
        rows: The DataFrame holding the array and the unpacked columns.
        packed: The name and original type of each array element.
        columns: The names of all columns, in table order.
        blocks: The columns of each block, if the table was assembled from named blocks.
    """

    rows: DataFrame
    packed: Sequence[StructField]
    columns: Sequence[str]
    blocks: Mapping[str, Sequence[str]] | None = None

    @classmethod
    def of(cls, df: DataFrame, exclude: Collection[str]) -> PackedTable:
        """Pack all numeric columns not in `exclude`. Exclude ids, as packing casts to double."""
        packed_columns = numeric_columns(df, exclude=exclude)
        packed_df = pack_values(
            df, packed_columns, keep=[c for c in df.columns if c not in packed_columns]
        )
        return cls(
            packed_df,
            [field for field in df.schema if field.name in packed_columns],
            df.columns,
        )

    def attach(self, blocks: Sequence[PackedTable], key: str) -> PackedTable:
        """Left-join blocks that have one row per join key and no other unpacked column.

        Spark's size estimate assumes one element per array, so it could broadcast a block hundreds
        of times larger than estimated. Sort-merge joins are forced to prevent that.
        """
        blocks_by_alias = {
            f"_block_{index}": block for index, block in enumerate(blocks)
        }
        block_dfs = [
            block.rows.withColumnRenamed(VALUES, alias).hint("merge")
            for alias, block in blocks_by_alias.items()
        ]
        padded_arrays = [
            f"coalesce({alias}, array_repeat(double(NULL), {len(block.packed)}))"
            for alias, block in blocks_by_alias.items()
        ]
        joined_df = join_features(self.rows, block_dfs, key).selectExpr(
            *(
                quote_identifier(column)
                for column in self.rows.columns
                if column != VALUES
            ),
            f"concat({', '.join([VALUES, *padded_arrays])}) AS {VALUES}",
        )
        new_fields = [field for block in blocks for field in block.packed]
        return PackedTable(
            joined_df,
            [*self.packed, *new_fields],
            [*self.columns, *(f.name for f in new_fields)],
        )

    def stored(self) -> PackedTable:
        """Return a checkpointed copy of the table, so it is computed only once."""
        return replace(self, rows=checkpoint(self.rows))

    def unpack(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Unpack all or selected columns into a wide DataFrame with their original types."""
        element_exprs = {
            field.name: f"CAST(get({VALUES}, {position}) AS {field.dataType.simpleString()})"
            for position, field in enumerate(self.packed)
        }
        selected = self.columns if columns is None else columns
        return self.rows.selectExpr(
            *alias_expressions(
                {c: element_exprs.get(c, quote_identifier(c)) for c in selected}
            )
        )

    def cells(self, keys: Sequence[str]) -> DataFrame:
        """Unpivot the packed columns into rows of unpacked `keys`, `column_name` and `value`."""
        return map_positions_to_names(
            explode_values(self.rows, keys), [f.name for f in self.packed]
        )

    def null_counts(self) -> tuple[int, dict[str, int]]:
        """Compute the row count and each column's null count in a single pass."""
        unpacked_columns = [column for column in self.rows.columns if column != VALUES]
        names = [*(field.name for field in self.packed), *unpacked_columns]
        # Append an always-null sentinel element, whose null count is the row count.
        null_markers = array_of(
            [
                *(
                    f"IF({quote_identifier(c)} IS NULL, NULL, 0D)"
                    for c in unpacked_columns
                ),
                "double(NULL)",
            ]
        )
        exploded_df = explode_values(
            self.rows.selectExpr(f"{VALUES} || {null_markers} AS {VALUES}")
        )
        counts = dict(
            exploded_df.filter("value IS NULL").groupBy("position").count().collect()
        )
        return counts.get(len(names), 0), {
            name: counts.get(i, 0) for i, name in enumerate(names)
        }
