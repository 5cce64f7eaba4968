"""Vectorised operations on wide array columns, using Arrow batches and NumPy.

Spark interprets `zip_with` and `aggregate` lambdas once per element. With hundreds of features,
that is much slower than passing the rows to NumPy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.shipping import register_module_by_value

register_module_by_value(__name__)


def as_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Stack equal-length arrays as the rows of a matrix, converting nulls to NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def map_matrix(
    function: Callable[[np.ndarray], np.ndarray], arrays: Column, return_type: str
) -> Column:
    """Apply a matrix function as an Arrow UDF. It must return one scalar or array per row."""

    def map_batch(batch):
        result = function(as_matrix(batch))
        if result.ndim == 1:
            return pa.array(result)
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return F.arrow_udf(map_batch, return_type)(arrays)
