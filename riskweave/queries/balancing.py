"""Nearest-neighbour search and synthetic oversampling of defaulters, using external ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.scalar import finite_or
from riskweave.functions.sql import array_of
from riskweave.operators import oversampling
from riskweave.operators.neighbours import nearest_neighbours
from riskweave.operators.rows import filter_equals
from riskweave.operators.sampling import DEFAULT_SEED
from riskweave.plans.recipes import EXTERNAL_SOURCES
from riskweave.sources.schemas import APPLICANT_ID, APPLICATION_TRAIN, TARGET
from riskweave.sources.tables import read_table


def minority_neighbours(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return each defaulter's `k` nearest neighbours among defaulters, by external ratings."""
    defaulters_df = filter_equals(_read_rating_vectors(spark, folder), TARGET, 1)
    return nearest_neighbours(defaulters_df, APPLICANT_ID, "ratings", k)


def oversample_minority(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate enough synthetic defaulters to balance the classes by interpolating neighbours."""
    vectors_df = _read_rating_vectors(spark, folder)
    synthetic_df = oversampling.oversample_minority(
        vectors_df, APPLICANT_ID, TARGET, "ratings", seed=seed
    )
    ratings = [
        f"ratings[{index}] AS {name}" for index, name in enumerate(EXTERNAL_SOURCES)
    ]
    return synthetic_df.selectExpr("base_id", "neighbour_id", "u", *ratings)


def _read_rating_vectors(spark: SparkSession, folder: str) -> DataFrame:
    ratings = array_of(finite_or(source, "0D") for source in EXTERNAL_SOURCES)
    train = read_table(spark, folder, APPLICATION_TRAIN)
    return train.selectExpr(APPLICANT_ID, TARGET, f"{ratings} AS ratings")
