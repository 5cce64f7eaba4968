"""Cross-validate models from the catalog on feature sets."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskweave.concurrency import map_concurrently
from riskweave.models.boosting import BoostedTrees
from riskweave.models.catalog import ModelSpec, configure_model
from riskweave.models.classifiers import FittedModel, LogisticModel
from riskweave.models.inputs import Imputer, apply_imputer
from riskweave.models.validation import CrossValidation, Folds, cross_validate
from riskweave.operators.columns import pack_values
from riskweave.operators.folds import N_FOLDS
from riskweave.operators.rows import create_small_dataframe
from riskweave.operators.sampling import DEFAULT_SEED
from riskweave.plans.features import compute_feature_sets
from riskweave.sources.feature_sets import FeatureSet, load_feature_set
from riskweave.sources.predictions import PredictionFiles
from riskweave.sources.schemas import APPLICANT_ID, TARGET

# Each model already fits its folds concurrently. Extra models use idle capacity between stages.
MAX_CONCURRENT_MODELS = 3

_FIT_DETAILS = {
    BoostedTrees: {
        "best_rounds": "best_round",
        "stopped_by": "stopped_by",
        "train_aucs": "train_aucs",
        "valid_aucs": "aucs",
    },
    LogisticModel: {"passes": "n_passes", "loss_gaps": "loss_gap"},
}


@dataclass(frozen=True)
class TrainingData:
    """Model input from a feature set, read once and split into folds shared by all models."""

    folds: Folds
    test: DataFrame
    n_features: int

    @classmethod
    def of(cls, feature_set: FeatureSet, k: int = N_FOLDS) -> TrainingData:
        """Pack both splits with the same feature list and assign training rows to `k` folds."""
        features = feature_set.features
        train = pack_values(feature_set.train, features, keep=[APPLICANT_ID, TARGET])
        test = pack_values(feature_set.test, features, keep=[APPLICANT_ID])
        return cls(Folds.of(train, APPLICANT_ID, TARGET, k), test, len(features))

    def prepared(self, imputer: Imputer | None) -> TrainingData:
        """Apply the imputer to both splits and materialise the training rows for seeded models."""
        folds = self.folds.transformed(lambda df: apply_imputer(df, imputer)).laid_out(
            self.n_features
        )
        return TrainingData(folds, apply_imputer(self.test, imputer), self.n_features)


def cross_validate_models(
    feature_set: FeatureSet,
    specs: Mapping[str, ModelSpec],
    on_finished: Callable[[str, CrossValidation], None] = lambda name, result: None,
) -> dict[str, CrossValidation]:
    """Cross-validate models on the same folds, sharing one copy of the data per imputer."""
    spark = feature_set.train.sparkSession
    data = TrainingData.of(feature_set)
    imputers = list({spec.fill for spec in specs.values()})
    inputs = dict(
        zip(imputers, map_concurrently(spark, data.prepared, imputers), strict=True)
    )

    def train(name: str) -> CrossValidation:
        model_input = inputs[specs[name].fill]
        result = cross_validate(
            specs[name].classifier, model_input.folds, model_input.test
        )
        on_finished(name, result)
        return result

    return dict(
        zip(
            specs,
            map_concurrently(spark, train, specs, MAX_CONCURRENT_MODELS),
            strict=True,
        )
    )


def train_models(
    spark: SparkSession,
    folder: str,
    version: str,
    models: Sequence[str],
    settings: Mapping[str, Mapping[str, Any]] | None = None,
    seed: int = DEFAULT_SEED,
    on_finished: Callable[[str, CrossValidation], None] | None = None,
) -> dict[str, CrossValidation]:
    """Cross-validate models on a feature set in the folder, and write their predictions there.

    Args:
        models: Names from `riskweave.models.catalog.MODELS`.
        settings: Hyperparameter overrides, keyed by model name.
        on_finished: Called with a model's name and result as soon as its files are written.
    """
    specs = {
        name: configure_model(name, (settings or {}).get(name), seed) for name in models
    }

    def write_results(name: str, result: CrossValidation) -> None:
        files = PredictionFiles(folder, version, name)
        files.write_out_of_fold(result.out_of_fold)
        files.write_test(result.test)
        model_config = {"settings": asdict(specs[name].classifier)}
        files.write_report(spark, summarise_metrics(result) | model_config)
        if on_finished is not None:
            on_finished(name, result)

    return cross_validate_models(
        load_feature_set(spark, folder, version), specs, write_results
    )


def compare_feature_versions(
    tables: Mapping[str, DataFrame], versions: Sequence[str], spec: ModelSpec
) -> DataFrame:
    """Cross-validate one model on each version, returning `n_features`, `n_train` and pooled `auc`."""
    feature_sets = compute_feature_sets(tables, versions)
    spark = next(iter(tables.values())).sparkSession

    def evaluate_version(version: str) -> tuple[str, int, int, float | None]:
        feature_set, _ = feature_sets[version]
        folds = TrainingData.of(feature_set).prepared(spec.fill).folds
        result = cross_validate(spec.classifier, folds)
        return version, len(feature_set.features), folds.n_rows, result.auc

    return create_small_dataframe(
        spark,
        map_concurrently(spark, evaluate_version, versions, MAX_CONCURRENT_MODELS),
        "feature_version string, n_features int, n_train bigint, auc double",
    )


def summarise_metrics(result: CrossValidation) -> dict[str, Any]:
    """Return the pooled and per-fold ROC AUC, plus each fold's training diagnostics."""
    aucs = {"pooled_auc": result.auc, "fold_aucs": list(result.fold_aucs)}
    return aucs | describe_fits(result.models)


def describe_fits(models: Sequence[FittedModel]) -> dict[str, list]:
    """Return per-model diagnostics: early stopping for boosting, convergence for logistic models."""
    return {
        report_key: [
            getattr(model, field) if isinstance(model, model_type) else None
            for model in models
        ]
        for model_type, fields in _FIT_DETAILS.items()
        if any(isinstance(model, model_type) for model in models)
        for report_key, field in fields.items()
    }
