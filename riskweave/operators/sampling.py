"""Deterministic sampling. Results depend on the seed and keys, not on row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.sql import quote_identifier
from riskweave.operators.joins import LookupTable
from riskweave.operators.ordering import first_rows
from riskweave.storage import checkpoint

# Default seed for all sampling and models.
DEFAULT_SEED = 8675309


def uniform(seed: int, *values: str) -> str:
    """Build an expression that hashes the seed and values to a pseudorandom number in (0, 1].

    Unlike `rand`, it gives a row the same number when a task is retried.
    """
    return f"((shiftrightunsigned(xxhash64({seed}L, {', '.join(values)}), 11) + 1) / {2**53}D)"


def sample_entities(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample exactly `size` rows from a table with unique keys, or all rows if fewer.

    Selects the rows with the smallest random values. Rows are prefiltered by a threshold, so the
    top-k cost does not grow with the table, and a large sample stays distributed across tasks.
    The probability that fewer than `size` rows pass the filter is below 1e-20.
    """
    random_value = F.expr(uniform(seed, quote_identifier(key)))
    threshold = (2 * size + 100) / max(df.count(), 1)
    return first_rows(
        df.filter(random_value <= threshold),
        [random_value, F.col(quote_identifier(key))],
        size,
    )


def sample_cohort(
    entities: DataFrame,
    histories: Sequence[DataFrame],
    key: str,
    size: int,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, list[DataFrame]]:
    """Sample entities and return them with all of their rows from each history table."""
    sampled_df = checkpoint(sample_entities(entities, key, size, seed))
    sampled_keys = LookupTable.of(sampled_df.select(quote_identifier(key)), [key])
    return sampled_df, [
        sampled_keys.join(history, "left_semi") for history in histories
    ]


def sample_one_history(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return all rows of one key, sampled with probability proportional to its row count.

    Each key gets an exponential variate whose rate is its row count, and the smallest is selected.
    Hashing individual rows instead would give duplicate rows the weight of a single row.
    """
    key_counts = df.groupBy(quote_identifier(key)).agg(F.count("*").alias("_rows"))
    exponential_expr = f"-ln({uniform(seed, quote_identifier(key))}) / _rows"
    sampled_key = key_counts.selectExpr(
        f"min_by({quote_identifier(key)}, {exponential_expr})"
    ).first()[0]
    return df.filter(F.col(quote_identifier(key)).eqNullSafe(sampled_key))
