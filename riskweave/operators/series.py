"""User-defined aggregations over each key's ordered history.

Three forms are supported, from fastest to most general: a `NativeAggregate` built from Spark column
expressions, a `ChunkedAggregate` pair of pandas functions vectorised over a batch of keys, and a
plain function that takes one key's pandas Series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.api.typing import SeriesGroupBy
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.sql import quote_identifier
from riskweave.operators.ordering import sort_order
from riskweave.shipping import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class NativeAggregate:
    """An aggregation that runs natively in Spark, with map-side partial aggregation.

    Attributes:
        name: The suffix of the result columns.
        build: Builds the aggregate expression from the value column and the sort key,
            e.g. `F.max_by`.
    """

    name: str
    build: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class ChunkedAggregate:
    """A two-phase aggregation that processes an ordered series in contiguous chunks.

    This distributes a history of any length across many tasks. Chunks or keys missing from a
    phase's output become null.

    Attributes:
        name: The suffix of the result columns.
        summarise: Reduces values, indexed by chunk, to one numeric summary row per chunk.
        finish: Merges the ordered summary rows, indexed by key, into one number per key.
    """

    name: str
    summarise: Callable[[pd.Series], pd.DataFrame]
    finish: Callable[[pd.DataFrame], pd.Series]


PlainFunction = Callable[[pd.Series], float | None]
SeriesFunction = NativeAggregate | ChunkedAggregate | PlainFunction


def _group_by_index(values: pd.Series) -> SeriesGroupBy:
    return values.groupby(level=0)


def _group_finite_values(values: pd.Series) -> SeriesGroupBy:
    return _group_by_index(values[np.isfinite(values)])


def _summarise_increases(values: pd.Series) -> pd.DataFrame:
    chunks = _group_finite_values(values)
    return chunks.agg(["first", "last"]).assign(
        rise=_group_by_index(chunks.diff()).max()
    )


def _merge_largest_rise(stretches: pd.DataFrame) -> pd.Series:
    stretches = stretches.dropna(subset="first")
    boundary_diffs = stretches["first"] - _group_by_index(stretches["last"]).shift()
    return _group_by_index(np.fmax(stretches["rise"], boundary_diffs)).max()


# These three aggregates ignore non-finite values and return null if no values remain.
min_max_diff = ChunkedAggregate(
    "min_max_diff",
    lambda values: _group_finite_values(values).agg(["min", "max"]),
    lambda stretches: _group_by_index(stretches["max"]).max()
    - _group_by_index(stretches["min"]).min(),
)
last_minus_first = ChunkedAggregate(
    "last_minus_first",
    lambda values: _group_finite_values(values).agg(["first", "last"]),
    lambda stretches: _group_by_index(stretches["last"]).last()
    - _group_by_index(stretches["first"]).first(),
)
largest_rise = ChunkedAggregate(
    "largest_rise", _summarise_increases, _merge_largest_rise
)


def custom_aggregate(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    spec: Mapping[str, Sequence[SeriesFunction]],
    prefix: str,
) -> DataFrame:
    """Return one row per key, with a `<prefix>_<column>_<function name>` column per `spec` function.

    For Python functions, the table is range-partitioned on key and order, each task summarises its
    own chunks, and only the summaries are shuffled by key. A plain function has no partial
    aggregation, so a key's entire series must fit in one task's memory. Use `NativeAggregate` or
    `ChunkedAggregate` if a key may have hundreds of millions of rows.
    """
    calls = [
        (column, function)
        for column, functions in spec.items()
        for function in functions
    ]
    names = [
        f"{prefix}_{column}_{_get_function_name(function)}"
        for column, function in calls
    ]
    if len(set(names)) < len(names):
        raise ValueError(f"the functions of a column need different names, got {names}")
    calls_by_alias = {f"_{index}": call for index, call in enumerate(calls)}
    python_calls = {
        name: call
        for name, call in calls_by_alias.items()
        if not isinstance(call[1], NativeAggregate)
    }
    sort_key = F.struct(
        *(
            part
            for c in map(quote_identifier, order)
            for part in (F.isnull(c), F.col(c))
        )
    )
    native_exprs = [
        function.build(F.col(quote_identifier(column)), sort_key)
        .cast("double")
        .alias(name)
        for name, (column, function) in calls_by_alias.items()
        if name not in python_calls
    ]

    result_df = (
        _aggregate_in_python(df, key, order, python_calls)
        if python_calls or not native_exprs
        else None
    )
    if native_exprs:
        native_df = df.groupBy(F.col(quote_identifier(key)).alias("_group")).agg(
            *native_exprs
        )
        if result_df is None:
            result_df = native_df.withColumnRenamed("_group", "_key")
        else:
            result_df = result_df.join(native_df, F.expr("_key <=> _group"))
    return result_df.select("_key", *calls_by_alias).toDF(key, *names)


def _get_function_name(function: SeriesFunction) -> str:
    name = getattr(function, "name", None) or getattr(function, "__name__", "")
    if not name.isidentifier():
        raise ValueError(
            "a function needs a name, which becomes part of its column's name"
        )
    return name


def _aggregate_in_python(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    calls: Mapping[str, tuple[str, SeriesFunction]],
) -> DataFrame:
    key_field = f"_key {df.schema[key].dataType.simpleString()}"
    ordering = sort_order([key, *order])
    columns = map(
        quote_identifier, dict.fromkeys(column for column, _ in calls.values())
    )
    return (
        df.repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .selectExpr(
            f"{quote_identifier(key)} AS _key",
            "monotonically_increasing_id() AS _position",
            *(f"double({column}) AS {column}" for column in columns),
        )
        .mapInArrow(
            partial(_summarise_chunks, calls),
            ", ".join(
                [key_field, "_position bigint", *(f"{n} array<double>" for n in calls)]
            ),
        )
        .repartition("_key")
        .sortWithinPartitions("_key", "_position")
        .mapInArrow(
            partial(_merge_chunk_summaries, calls),
            ", ".join([key_field, *(f"{n} double" for n in calls)]),
        )
    )


def _summarise_chunks(
    calls: Mapping[str, tuple[str, SeriesFunction]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk (a run of equal keys within a batch) to one summary row."""
    for batch in batches:
        chunk_ids, starts = _key_runs(batch["_key"])
        chunks = batch.select(["_key", "_position"]).take(starts)
        for name, (column, function) in calls.items():
            values = batch[column].to_numpy(zero_copy_only=False)
            offsets = np.append(starts, len(values))
            if isinstance(function, ChunkedAggregate):
                summary_pdf = function.summarise(pd.Series(values, chunk_ids)).reindex(
                    range(len(starts))
                )
                values = summary_pdf.to_numpy(float).ravel()
                offsets = np.arange(len(starts) + 1) * len(summary_pdf.columns)
            summaries = pa.ListArray.from_arrays(offsets.astype(np.int32), values)
            chunks = chunks.append_column(name, summaries)
        yield chunks


def _merge_chunk_summaries(
    calls: Mapping[str, tuple[str, SeriesFunction]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each key's chunk summaries, which may span batches, into one result row."""
    for chunks in _rebatch_by_key(batches):
        keys = chunks["_key"].combine_chunks()
        key_ids, starts = _key_runs(keys)
        results = {"_key": keys.take(starts)}
        for name, (_, function) in calls.items():
            values = pc.list_flatten(chunks[name]).to_numpy()
            if isinstance(function, ChunkedAggregate):
                columns = function.summarise(pd.Series([0.0])).columns
                summary_pdf = pd.DataFrame(
                    values.reshape(len(key_ids), -1), key_ids, columns
                )
                aggregates = function.finish(summary_pdf).reindex(range(len(starts)))
            else:
                ends = np.cumsum(pc.list_value_length(chunks[name]).to_numpy())
                groups = np.split(values, ends[starts[1:] - 1])
                aggregates = [function(pd.Series(group, copy=True)) for group in groups]
            results[name] = pa.array(
                np.array(aggregates, dtype=float), from_pandas=True
            )
        yield pa.record_batch(results)


def _key_runs(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's run index and the start offset of each run. Keys must be sorted."""
    run_ids = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return run_ids, np.flatnonzero(np.diff(run_ids, prepend=-1))


def _rebatch_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = _key_runs(batch["_key"])[1][-1]
        if last_start or (buffer and buffer[-1]["_key"][-1] != batch["_key"][0]):
            yield pa.Table.from_batches([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
