"""Sample the raw tables, preserving referential integrity, for quick trial runs of any job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskweave.operators.joins import restrict_to_cohort
from riskweave.operators.sampling import DEFAULT_SEED, sample_cohort
from riskweave.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    BUREAU,
    BUREAU_BALANCES,
    CREDIT_ID,
)


def sample_raw_tables(
    tables: Mapping[str, DataFrame], size: int, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Filter the raw tables to `size` applicants sampled at random from train and test combined.

    Unlike a row limit on each table, this preserves every sampled applicant's full history,
    including the monthly balances of their bureau credits.
    """
    train, test = (
        tables[n].select(APPLICANT_ID) for n in (APPLICATION_TRAIN, APPLICATION_TEST)
    )
    names = [name for name, table in tables.items() if APPLICANT_ID in table.columns]
    applicants = train.union(test).distinct()
    _, sampled_dfs = sample_cohort(
        applicants, [tables[name] for name in names], APPLICANT_ID, size, seed
    )
    sample = dict(zip(names, sampled_dfs, strict=True))
    sample[BUREAU_BALANCES] = restrict_to_cohort(
        tables[BUREAU_BALANCES], sample[BUREAU], CREDIT_ID
    )
    return sample
