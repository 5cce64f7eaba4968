"""Approximate k-nearest-neighbour search by Euclidean distance, using random projection trees.

Each tree partitions the points into equal-sized leaf cells by sorting them along successive random
directions. Points are compared only within a cell, and each point keeps its nearest candidates
across a fixed number of independent trees. Each point is therefore replicated a fixed number of
times and a task holds a cell of bounded size, regardless of the number of points or dimensions.
The trade-off is recall: a true neighbour is missed if every tree separates the pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.sql import quote_identifier
from riskweave.operators.history import history_slice
from riskweave.operators.ordering import ROW_NUMBER, sort_rows
from riskweave.shipping import register_module_by_value
from riskweave.storage import checkpoint

register_module_by_value(__name__)

POINTS_PER_CELL = 1024
N_PARTITION_TREES = 8

# Binary splits per sort: each sort divides a cell into 2**_SPLITS_PER_SORT parts.
_SPLITS_PER_SORT = 2
_DISTANCES_PER_STEP = 2**16
_PAIR_SCHEMA = "id bigint, neighbour_id bigint, distance double"


def nearest_neighbours(
    df: DataFrame,
    key: str,
    vector_column: str,
    k: int = 5,
    n_trees: int = N_PARTITION_TREES,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return one row per neighbour pair: the key, `neighbour_rank`, `neighbour_id` and `distance`.

    A point is never its own neighbour, but duplicate points are neighbours at distance 0. The
    result does not depend on row order or partitioning.

    Args:
        key: A column of unique integer ids.
        vector_column: An array column of finite doubles.
        n_trees: Number of random projection trees. More trees or larger cells improve recall.
    """
    points = checkpoint(
        df.selectExpr(
            f"bigint({quote_identifier(key)}) AS id",
            f"{quote_identifier(vector_column)} AS point",
        )
    )
    cell_assignments = _partition_points(points, n_trees, max(points_per_cell, 8 * k))
    points_by_cell = (
        points.hint("merge").join(cell_assignments, "id").groupBy("cutting", "cell")
    )
    candidates = points_by_cell.applyInArrow(
        lambda cell: _nearest_in_cell(cell, k), _PAIR_SCHEMA
    )
    pairs = candidates.groupBy("id", "neighbour_id").agg(
        F.min("distance").alias("distance")
    )
    return history_slice(pairs, "id", ["distance", "neighbour_id"], k).selectExpr(
        f"id AS {quote_identifier(key)}",
        f"{ROW_NUMBER} AS neighbour_rank",
        "neighbour_id",
        "distance",
    )


def _partition_points(
    points: DataFrame, n_trees: int, points_per_cell: int
) -> DataFrame:
    """Assign each `id` to a `cell` in each tree (`cutting`), sorting only the projections."""
    n_points = points.count()
    tree_depth = math.ceil(math.log2(max(n_points / points_per_cell, 1)))
    n_sorts = math.ceil(tree_depth / _SPLITS_PER_SORT)

    def project(vectors):
        matrix = _to_matrix(vectors)
        directions = np.random.default_rng(0).normal(
            size=(n_sorts * n_trees, matrix.shape[1])
        )
        # Unlike matmul, einsum gives bit-identical results for a row regardless of its batch.
        return pa.array(
            list(np.einsum("ij,kj->ik", matrix, directions)), pa.list_(pa.float64())
        )

    projected = points.select(
        "id", F.arrow_udf(project, "array<double>")("point").alias("along")
    )
    replicated = projected.selectExpr(
        "*", f"explode(sequence(0, {n_trees - 1})) AS cutting"
    )
    assignments = replicated.selectExpr(
        "id",
        "cutting",
        "0L AS cell",
        f"slice(along, cutting * {n_sorts} + 1, {n_sorts}) AS along",
    )
    for level in range(n_sorts):
        with_sort_keys = assignments.selectExpr(
            "*", f"along[{level}] AS height", "xxhash64(id, cutting) AS tie"
        )
        n_cells = 2 ** min((level + 1) * _SPLITS_PER_SORT, tree_depth)
        # If one axis dominates, all directions sort alike, so offset each tree's first splits.
        offset = "0" if level else f"pmod(xxhash64(cutting), {n_points})"
        rank = f"CAST(({ROW_NUMBER} - 1 + {offset}) % {n_points} AS decimal(20))"
        assignments = sort_rows(
            with_sort_keys, ["cutting", "cell", "height", "tie"]
        ).selectExpr(
            "id", "cutting", f"{rank} * {n_cells} div {n_points} AS cell", "along"
        )
    return assignments.drop("along")


def _nearest_in_cell(cell: pa.Table, k: int) -> pa.Table:
    """Find each point's k nearest other points within a cell. Ties go to the smaller id."""
    cell = cell.sort_by("id")
    ids = cell["id"].to_numpy()
    points = _to_matrix(cell["point"].combine_chunks())
    ref_idx = _limit_duplicates(points, k + 1)
    batches = []
    for query_idx, candidate_idx in _candidate_pairs(points, points[ref_idx], k + 1):
        query_idx, neighbour_idx = (
            query_idx[query_idx != ref_idx[candidate_idx]],
            ref_idx[candidate_idx][query_idx != ref_idx[candidate_idx]],
        )
        distances = np.linalg.norm(points[query_idx] - points[neighbour_idx], axis=1)
        nearest = np.lexsort((distances, query_idx))[_index_within_run(query_idx) < k]
        batches.append(
            (ids[query_idx[nearest]], ids[neighbour_idx[nearest]], distances[nearest])
        )
    candidate_idx = [np.concatenate(column) for column in zip(*batches, strict=True)]
    return pa.table(candidate_idx, names=["id", "neighbour_id", "distance"])


def _candidate_pairs(
    queries: np.ndarray, references: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, reference) indices that include each query's k nearest references.

    Matrix multiplication estimates the squared distances quickly but loses precision, so every
    reference that could be among the nearest within the error bound is kept as a candidate.
    """
    centre = np.median(references, axis=0)
    queries = queries - centre
    references = references - centre
    reference_sq_norms = np.einsum("ij,ij->i", references, references)
    relative_error = 4 * (references.shape[1] + 2) * np.finfo(float).eps
    batch_size = max(_DISTANCES_PER_STEP // len(references), 1)
    kth = min(k, len(references)) - 1
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        sq_norms = np.einsum("ij,ij->i", batch, batch)[:, None] + reference_sq_norms
        estimates = sq_norms - 2 * batch @ references.T
        errors = relative_error * sq_norms
        upper_bounds = np.partition(estimates + errors, kth, axis=1)[:, kth, None]
        query_idx, ref_idx = np.nonzero(~(estimates - errors > upper_bounds))
        yield start + query_idx, ref_idx


def _limit_duplicates(points: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the row indices of the first `max_copies` occurrences of each point.

    Later duplicates always lose the tie-break, so they can be skipped.
    """
    as_bytes = np.ascontiguousarray(points).view(f"V{points[0].nbytes}").ravel()
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    sorted_idx = np.argsort(group_ids, kind="stable")
    return np.sort(sorted_idx[_index_within_run(group_ids[sorted_idx]) < max_copies])


def _index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _to_matrix(points: pa.ListArray) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)
