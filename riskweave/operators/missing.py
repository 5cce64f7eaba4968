"""Drop sparse columns and impute missing values.

Operators that need statistics run a single aggregation, which yields one value per column, and
then apply the result as a plain projection.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.scalar import finite_or, is_infinite, nan_to_null
from riskweave.functions.sql import literal, literal_array, quote_identifier
from riskweave.operators.aggregate import aggregate
from riskweave.operators.columns import (
    unpivot_by_position,
    numeric_columns,
    project_columns,
    with_expressions,
)
from riskweave.operators.profile import profile_missing
from riskweave.storage import read_json, write_json

MAX_MISSING_SHARE = 0.9


def sparse_columns(
    df: DataFrame, threshold: float = MAX_MISSING_SHARE, protect: Collection[str] = ()
) -> DataFrame:
    """Return each column's `missing_share`, flagged as `dropped` if it exceeds the threshold."""
    shares = profile_missing(df).selectExpr(
        "column_name",
        "n_rows",
        "n_missing",
        "try_divide(n_missing, n_rows) AS missing_share",
    )
    return shares.selectExpr(
        "*", f"{_is_dropped('missing_share', threshold, protect)} AS dropped"
    )


def sparse_in_either(
    train: DataFrame,
    test: DataFrame,
    threshold: float = MAX_MISSING_SHARE,
    protect: Collection[str] = (),
) -> DataFrame:
    """Return the missing shares, `train_share` and `test_share`, of the common columns.

    A column is flagged as `dropped` if either share exceeds the threshold.
    """
    train_shares, test_shares = (
        profile_missing(df).selectExpr(
            "column_name", f"try_divide(n_missing, n_rows) AS {name}"
        )
        for df, name in ((train, "train_share"), (test, "test_share"))
    )
    dropped_expr = _is_dropped("greatest(train_share, test_share)", threshold, protect)
    return train_shares.join(test_shares, "column_name").selectExpr(
        "*", f"{dropped_expr} AS dropped"
    )


def get_dropped_columns(sparsity_df: DataFrame) -> list[str]:
    """Return the columns that `sparse_columns` or `sparse_in_either` flagged as dropped."""
    return sorted(row.column_name for row in sparsity_df.collect() if row.dropped)


def drop_sparse_columns(
    df: DataFrame, threshold: float = MAX_MISSING_SHARE, protect: Collection[str] = ()
) -> DataFrame:
    """Drop unprotected columns whose missing share is strictly above the threshold."""
    return df.drop(*get_dropped_columns(sparse_columns(df, threshold, protect)))


def drop_sparse_in_either(
    train: DataFrame,
    test: DataFrame,
    threshold: float = MAX_MISSING_SHARE,
    protect: Collection[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Drop unprotected columns from both splits if they are too sparse in either."""
    dropped_columns = get_dropped_columns(
        sparse_in_either(train, test, threshold, protect)
    )
    return train.drop(*dropped_columns), test.drop(*dropped_columns)


def fill_constant(
    df: DataFrame, value: float = 0.0, exclude: Collection[str] = ()
) -> DataFrame:
    """Cast numeric columns to double and fill nulls and NaN, preserving infinities."""
    fill_exprs = {
        column: f"coalesce({nan_to_null(quote_identifier(column))}, {literal(value)})"
        for column in numeric_columns(df, exclude)
    }
    return with_expressions(df, fill_exprs)


def replace_infinite(
    df: DataFrame, value: float = 0.0, exclude: Collection[str] = ()
) -> DataFrame:
    """Cast numeric columns to double and replace infinities, preserving nulls."""
    replace_exprs = {
        column: f"IF({is_infinite(quote_identifier(column))}, {literal(value)}, double({quote_identifier(column)}))"
        for column in numeric_columns(df, exclude)
    }
    return with_expressions(df, replace_exprs)


def fill_non_finite(
    df: DataFrame, value: float = 0.0, exclude: Collection[str] = ()
) -> DataFrame:
    """Combine `fill_constant` and `replace_infinite` in a single projection."""
    columns = numeric_columns(df, exclude)
    return with_expressions(
        df, {c: finite_or(quote_identifier(c), literal(value)) for c in columns}
    )


def finite_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column's finite values, or None if it has none."""
    unpivoted_df = unpivot_by_position(df, [], columns)
    means = dict(
        aggregate(
            unpivoted_df, ["position"], {"mean": f"avg({finite_or('value')})"}
        ).collect()
    )
    return {column: means.get(position) for position, column in enumerate(columns)}


def fill_column_mean(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Fill each numeric column's nulls and NaN with the mean of its finite values.

    Text columns and infinities are left unchanged.
    """
    fill_exprs = {
        column: f"coalesce({nan_to_null(quote_identifier(column))}, {literal(mean)})"
        for column, mean in finite_means(df, numeric_columns(df, exclude)).items()
    }
    return with_expressions(df, fill_exprs)


@dataclass(frozen=True)
class MeanImputer:
    """Imputes training and new data with column means fitted on the training set."""

    means: Mapping[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame, exclude: Collection[str] = ()) -> MeanImputer:
        """Compute the mean of the finite values in every numeric column that is not excluded."""
        return cls(finite_means(train, numeric_columns(train, exclude)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MeanImputer:
        """Load an imputer written by `save`."""
        means = read_json(spark, path)
        if means is None:
            raise FileNotFoundError(f"{path} holds no means")
        return cls(means)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the means as a JSON file."""
        write_json(spark, path, dict(self.means))

    @property
    def dropped(self) -> list[str]:
        """Columns that had no finite training value."""
        return [column for column, mean in self.means.items() if mean is None]

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute nulls, NaN and infinities, and drop the columns that have no mean."""
        fill_exprs = {
            column: finite_or(quote_identifier(column), literal(mean))
            for column, mean in self.means.items()
            if mean is not None
        }
        return with_expressions(project_columns(df, drop=self.dropped), fill_exprs)


def _is_dropped(share_expr: str, threshold: float, protect: Collection[str]) -> str:
    is_protected = f"array_contains({literal_array(protect)}, column_name)"
    return (
        f"coalesce({share_expr} > {literal(threshold)}, false) AND NOT {is_protected}"
    )
