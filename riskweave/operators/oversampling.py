"""Synthetic minority oversampling (SMOTE: Chawla, Bowyer, Hall and Kegelmeyer, JAIR 2002)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskweave.functions.sql import quote_identifier
from riskweave.operators.aggregate import aggregate
from riskweave.operators.joins import join_lookup
from riskweave.operators.neighbours import nearest_neighbours
from riskweave.operators.ordering import ROW_NUMBER, sort_rows
from riskweave.operators.sampling import DEFAULT_SEED, uniform


def synthetic_points(
    minority_df: DataFrame,
    key: str,
    vector_column: str,
    count: int,
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate `count` points by interpolating between input points and their k nearest neighbours.

    Base points are assigned round-robin in a seeded random order, so their sample counts differ by
    at most one. The result is empty if there are fewer than two input points.

    Returns:
        `draw` (0-based), `base_id`, `neighbour_id`, the uniform weight `u`, and the array
        `base + u * (neighbour - base)` in the column named by `vector_column`.
    """
    points = minority_df.selectExpr(
        f"{quote_identifier(key)} AS base_id",
        f"{quote_identifier(vector_column)} AS base",
    )
    neighbours = nearest_neighbours(points, "base_id", "base", k)
    neighbour_ids = aggregate(
        neighbours, ["base_id"], {"ids": "sort_array(collect_list(neighbour_id))"}
    )
    with_sort_key = neighbour_ids.selectExpr("*", f"{uniform(seed, 'base_id')} AS turn")
    bases = sort_rows(with_sort_key, ["turn", "base_id"])

    # Generating the sample ids first distributes the work even if there are very few base points.
    sample_ids = minority_df.sparkSession.range(max(count, 0)).selectExpr(
        "id AS draw", f"id % {max(bases.count(), 1)} + 1 AS {ROW_NUMBER}"
    )
    pairs = sample_ids.join(bases, ROW_NUMBER).selectExpr(
        "draw",
        "base_id",
        f"element_at(ids, int(ceil({uniform(seed, 'draw', '1')} * size(ids)))) AS neighbour_id",
        f"{uniform(seed, 'draw', '2')} AS u",
    )
    with_base = join_lookup(pairs, points, ["base_id"])
    with_endpoints = join_lookup(
        with_base, points.toDF("neighbour_id", "neighbour"), ["neighbour_id"]
    )
    interpolation_expr = (
        "zip_with(base, neighbour, (start, end) -> start + u * (end - start))"
    )
    return with_endpoints.selectExpr(
        *pairs.columns, f"{interpolation_expr} AS {quote_identifier(vector_column)}"
    )


def oversample_minority(
    df: DataFrame,
    key: str,
    label: str,
    vector_column: str,
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate enough synthetic points of label 1 to balance label 0. See `synthetic_points`."""
    label = quote_identifier(label)
    n_synthetic = df.selectExpr(
        f"count_if({label} = 0) - count_if({label} = 1)"
    ).first()[0]
    return synthetic_points(
        df.filter(f"{label} = 1"), key, vector_column, n_synthetic, k, seed
    )
