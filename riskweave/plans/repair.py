"""Compare the effect of zero and mean imputation on a linear model's scores."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from riskweave.concurrency import map_concurrently
from riskweave.models.classifiers import FittedModel, PenalisedLogistic, predict
from riskweave.models.inputs import (
    FEATURES,
    ID,
    LABEL,
    Imputer,
    MeanImputer,
    impute_zeros,
)
from riskweave.models.matrices import map_matrix
from riskweave.models.validation import lay_out
from riskweave.operators.columns import VALUES, pack_values
from riskweave.operators.missing import get_dropped_columns, sparse_in_either
from riskweave.operators.rows import SPLIT, split_train_test
from riskweave.plans.training import describe_fits
from riskweave.sources.feature_sets import NON_FEATURE_COLUMNS, FeatureSet
from riskweave.sources.schemas import APPLICANT_ID, TARGET
from riskweave.storage import checkpoint, write_report


def impute_and_score(
    feature_set: FeatureSet, output_folder: str, c: float = 1.0
) -> DataFrame:
    """Score every applicant with two logistic regressions, each fitted on the full training set.

    Features that are mostly null in either split are dropped. Remaining nulls and infinities are
    imputed with 0 for `score_zero_filled` and the training mean for `score_mean_filled`. The
    `repair` report lists the dropped columns and convergence diagnostics for both models.
    """
    train, test = feature_set.train, feature_set.test
    dropped = get_dropped_columns(
        sparse_in_either(train, test, protect=NON_FEATURE_COLUMNS)
    )
    features = [feature for feature in feature_set.features if feature not in dropped]

    combined_df = train.unionByName(test, allowMissingColumns=True)
    df = checkpoint(
        pack_values(combined_df, features, keep=[APPLICANT_ID, SPLIT, TARGET])
    )
    fit_df = split_train_test(df)[0].withColumnsRenamed(
        {APPLICANT_ID: ID, TARGET: LABEL}
    )
    fit_df = checkpoint(lay_out(fit_df, fit_df.count(), len(features)))

    mean_imputer = MeanImputer().fit(fit_df)
    means = zip(features, mean_imputer.getOrDefault(mean_imputer.means), strict=True)
    excluded = {
        "sparse": dropped,
        "without_mean": [name for name, mean in means if mean is None],
    }
    imputers = {
        "score_zero_filled": impute_zeros,
        "score_mean_filled": mean_imputer.transform,
    }

    def fit(imputer: Imputer) -> FittedModel:
        imputed_df = checkpoint(imputer(fit_df).drop(VALUES))
        _require_finite(imputed_df)
        return PenalisedLogistic(c).fit(imputed_df)

    models = map_concurrently(df.sparkSession, fit, imputers.values())
    write_report(
        df.sparkSession, output_folder, "repair", excluded | describe_fits(models)
    )
    for (name, imputer), model in zip(imputers.items(), models, strict=True):
        df = predict(model, imputer(df), name).drop(FEATURES)
    return df.drop(VALUES)


def _require_finite(rows: DataFrame) -> None:
    is_finite = map_matrix(
        lambda matrix: np.isfinite(matrix).all(axis=1),
        vector_to_array(FEATURES),
        "boolean",
    )
    n_invalid = rows.filter(~is_finite).count()
    if n_invalid:
        raise ValueError(f"{n_invalid} rows still have cells that are not finite")
