"""Imputers that convert raw features into the finite vectors MLlib requires.

Model inputs have an `id`, a binary `label` and the raw features packed into a single `values`
array, so query plans do not grow with the number of features. An imputer converts `values` into
the `features` vector.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalar import finite_or, is_finite
from riskweave.functions.sql import json_literal
from riskweave.operators.aggregate import aggregate
from riskweave.operators.columns import VALUES, explode_values

ID, LABEL, FEATURES = "id", "label", "features"

Imputer = Callable[[DataFrame], DataFrame]

# Larger than any realistic value, but small enough for trees to compute midpoints without overflow.
_EXTREME_VALUE = 1e300


def impute_zeros(df: DataFrame) -> DataFrame:
    """Add `features`, replacing missing and infinite values with 0."""
    return _with_vector(df, f"transform({VALUES}, x -> {finite_or('x', '0D')})")


def impute_extremes(df: DataFrame) -> DataFrame:
    """Add `features` for tree models, encoding missing and infinite values as distinct sentinels.

    Infinities are clipped to extreme finite values and missing values sort below all others, so a
    split can isolate either.
    """
    imputed = f"IF(x IS NULL OR isnan(x), {-2 * _EXTREME_VALUE}D, least(greatest(x, {-_EXTREME_VALUE}D), {_EXTREME_VALUE}D))"
    return _with_vector(df, f"transform({VALUES}, x -> {imputed})")


# Saved models refer to imputers by these names.
IMPUTERS = {"zero": impute_zeros, "extreme": impute_extremes}


def apply_imputer(df: DataFrame, imputer: Imputer | None) -> DataFrame:
    """Replace `values` with imputed `features`, or return `df` unchanged if `imputer` is None."""
    return df if imputer is None else imputer(df).drop(VALUES)


class MeanImputer(Estimator):
    """Learns each feature's finite mean. As a `Pipeline` stage, it sees only the training rows."""

    def _fit(self, dataset: DataFrame) -> MeanImputerModel:
        exploded = explode_values(dataset)
        means = aggregate(
            exploded, ["position"], {"mean": f"avg({finite_or('value')})"}
        ).collect()
        model = MeanImputerModel()
        model.set(
            model.means,
            [row.mean for row in sorted(means, key=lambda row: row.position)],
        )
        return model


class MeanImputerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds `features`, mean-imputing missing and infinite values. Drops features with no mean."""

    means = Param(
        Params._dummy(), "means", "the mean of each feature, or None if it has none"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = self.getOrDefault(self.means)
        if all(mean is None for mean in means):
            return _with_vector(
                dataset, "array(0D)"
            )  # MLlib does not accept empty vectors.
        impute_lambda = (
            f"(x, mean) -> IF(mean IS NOT NULL AND {is_finite('x')}, x, mean)"
        )
        imputed = f"zip_with({VALUES}, {json_literal(means, 'array<double>')}, {impute_lambda})"
        return _with_vector(
            dataset, f"array_compact({imputed})" if None in means else imputed
        )


def _with_vector(df: DataFrame, array_expr: str) -> DataFrame:
    return df.withColumn(FEATURES, array_to_vector(F.expr(array_expr)))
