"""The interchange format for model predictions: two folders of CSV files with headers.

`predictions/<version>-<model>` holds the out-of-fold rows: ID, label and a score column named
after the model. `submissions/<version>-<model>` holds the test rows: ID and a `target` column
containing the score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskweave.concurrency import map_concurrently
from riskweave.functions.scalar import nan_to_null
from riskweave.functions.sql import quote_identifier
from riskweave.operators.metrics import SCORE, score_or_zero
from riskweave.operators.rows import filter_equals
from riskweave.sources.csv_files import scan_numbers, write_csv
from riskweave.sources.feature_sets import build_versioned_name
from riskweave.sources.schemas import APPLICANT_ID, MODEL, TARGET, VERSION
from riskweave.storage import (
    archive_existing_output,
    join_path,
    scratch_folder,
    write_report,
)

_EXPORT = "export"


@dataclass(frozen=True)
class PredictionFiles:
    """Prediction files for one model and feature version. Writes do not affect other models."""

    folder: str
    version: str
    model: str

    @property
    def out_of_fold_path(self) -> str:
        """The path to the out-of-fold predictions for the train split."""
        return join_path(
            self.folder, "predictions", build_versioned_name(self.version, self.model)
        )

    @property
    def test_path(self) -> str:
        """The path to the predictions for the test split."""
        return join_path(
            self.folder, "submissions", build_versioned_name(self.version, self.model)
        )

    def write_report(self, spark: SparkSession, report: dict[str, Any]) -> None:
        """Write the model's metrics and parameters."""
        write_report(
            spark, self.folder, build_versioned_name(self.version, self.model), report
        )

    def write_out_of_fold(self, scores_df: DataFrame) -> None:
        """Write the ID, label and `score`, filling missing scores with 0."""
        score_expr = f"{score_or_zero(SCORE)} AS {quote_identifier(self._score_header)}"
        _replace(
            scores_df.selectExpr(APPLICANT_ID, TARGET, score_expr),
            self.out_of_fold_path,
        )

    def write_test(self, scores_df: DataFrame) -> None:
        """Write the ID and `score`, leaving missing scores empty."""
        score_expr = f"{nan_to_null(SCORE)} AS {TARGET}"
        _replace(scores_df.selectExpr(APPLICANT_ID, score_expr), self.test_path)

    def read_out_of_fold(self, spark: SparkSession) -> DataFrame:
        """Read the train ID, label and `score`. Fails if the header belongs to another model."""
        header = [APPLICANT_ID, TARGET, self._score_header]
        df = scan_numbers(spark, self.out_of_fold_path, APPLICANT_ID, header)
        score_expr = f"{quote_identifier(self._score_header)} AS {SCORE}"
        return df.selectExpr(APPLICANT_ID, f"int({TARGET}) AS {TARGET}", score_expr)

    def read_test(self, spark: SparkSession) -> DataFrame:
        """Read the ID and `score` of the test rows."""
        df = scan_numbers(spark, self.test_path, APPLICANT_ID, [APPLICANT_ID, TARGET])
        return df.withColumnRenamed(TARGET, SCORE)

    @property
    def _score_header(self) -> str:
        """The model name on one line, suffixed if empty or colliding with the ID or label name."""
        name = " ".join(self.model.splitlines())
        return f"{name}_{SCORE}" if name.lower() in ("", APPLICANT_ID, TARGET) else name


def export_out_of_fold(scores_df: DataFrame, folder: str) -> list[PredictionFiles]:
    """Write out-of-fold prediction files for each version and model in the train scores."""
    return _export(scores_df, folder, PredictionFiles.write_out_of_fold)


def export_test(scores_df: DataFrame, folder: str) -> list[PredictionFiles]:
    """Write test prediction files for each version and model in the test scores."""
    return _export(scores_df, folder, PredictionFiles.write_test)


def _export(
    scores_df: DataFrame,
    folder: str,
    write_fn: Callable[[PredictionFiles, DataFrame], None],
) -> list[PredictionFiles]:
    """Export each version and model separately, since each model has its own header.

    Scores are staged as partitioned Parquet so that each write scans only its own partition.
    """
    spark = scores_df.sparkSession
    keyed_df = scores_df.withColumn(_EXPORT, F.xxhash64(VERSION, MODEL))
    with scratch_folder(spark) as path:
        keyed_df.write.partitionBy(_EXPORT).parquet(path)
        staged_df = spark.read.schema(keyed_df.schema).parquet(path)

        def export_model(model_key: Row) -> PredictionFiles:
            files = PredictionFiles(folder, model_key[VERSION], model_key[MODEL])
            df = staged_df
            for column, value in model_key.asDict().items():
                df = filter_equals(df, column, value)
            write_fn(files, df)
            return files

        models_df = staged_df.select(_EXPORT, VERSION, MODEL).distinct()
        return map_concurrently(spark, export_model, models_df.toLocalIterator())


def _replace(df: DataFrame, path: str) -> None:
    archive_existing_output(df.sparkSession, path)
    write_csv(df, path)
