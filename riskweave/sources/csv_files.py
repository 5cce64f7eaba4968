"""Read and write plain or compressed CSV files with headers, with full-scan type inference."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructType,
)

from riskweave.functions.sql import literal, quote_identifier
from riskweave.functions.text import is_integer, is_number, null_if_token
from riskweave.operators.columns import (
    FLOAT,
    INTEGER,
    TEXT,
    cast_ids,
    project_columns,
    with_expressions,
)
from riskweave.operators.joins import join_lookup
from riskweave.operators.profile import per_column
from riskweave.operators.rows import create_small_dataframe
from riskweave.storage import (
    checkpoint_columnar,
    concatenate_files,
    join_path,
    glob_paths,
    scratch_folder,
)

# Use a header row, escape quotes by doubling them, and preserve whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fail on records or headers that do not match the schema instead of producing null rows.
STRICT_READ_OPTIONS = {"mode": "FAILFAST", "enforceSchema": False}
# About 64 MB of numeric data, small enough for one task to sort in memory.
CELLS_PER_PARTITION = 2**23

_INFERRED_TYPES = {INTEGER: LongType(), FLOAT: DoubleType(), TEXT: StringType()}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write one CSV file per partition to a new folder, with headers and nulls as empty fields."""
    writer = df.write.options(**CSV_DIALECT).option("zlib.compress.level", "BEST_SPEED")
    writer.csv(path, compression=compression)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write a single new CSV file with a header, preserving partition order.

    Partitions are written in parallel, then the part files are concatenated.
    """
    spark = df.sparkSession
    with scratch_folder(spark) as folder:
        header_dir = join_path(folder, "header")
        records_dir = join_path(folder, "records")
        write_csv(df.limit(0), header_dir)
        df.write.options(**CSV_DIALECT | {"header": False, "maxRecordsPerFile": 0}).csv(
            records_dir
        )
        part_paths = [
            part_path
            for output_dir in (header_dir, records_dir)
            for part_path in sorted(
                glob_paths(spark, join_path(output_dir, "part-*")), key=len
            )
        ]
        concatenate_files(spark, part_paths, path)


def range_partition_and_sort(
    df: DataFrame, column: str, cells_per_partition: int = CELLS_PER_PARTITION
) -> DataFrame:
    """Range-partition and sort ascending, keeping partition size independent of table size."""
    n_partitions = max(math.ceil(df.count() * len(df.columns) / cells_per_partition), 1)
    return df.repartitionByRange(
        n_partitions, quote_identifier(column)
    ).sortWithinPartitions(quote_identifier(column))


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read plain or compressed CSV files with headers, parsing common null tokens as null.

    A value that cannot be cast to its column type fails the job. Use `csv_lines` to quarantine
    invalid lines instead.

    Args:
        schema: Declared types, matched case-insensitively to the header names. The types of all
            other columns are inferred in an extra pass.
        multiline: Whether quoted fields may contain line breaks, which prevents Spark from
            splitting files. By default this is detected in a quick parallel pass, unless the
            schema declares only numeric columns.
    """
    types = {field.name.lower(): field.dataType for field in schema or ()}
    if multiline is None:
        has_text = not types or StringType() in types.values()
        multiline = has_text and _has_quoted_line_breaks(spark, path)
    raw_df = spark.read.options(
        **CSV_DIALECT, **STRICT_READ_OPTIONS, multiLine=multiline
    ).csv(path)
    string_df = with_expressions(
        raw_df, {name: null_if_token(quote_identifier(name)) for name in raw_df.columns}
    )

    undeclared = [name for name in string_df.columns if name.lower() not in types]
    if undeclared:
        inferred = infer_column_types(
            project_columns(string_df, keep=undeclared)
        ).collect()
        types |= {
            row.column_name.lower(): _INFERRED_TYPES[row.kind] for row in inferred
        }
    return with_expressions(
        string_df,
        {n: _strict_cast_expr(n, types[n.lower()]) for n in string_df.columns},
    )


def add_row_numbers(scan_df: DataFrame, name: str) -> DataFrame:
    """Checkpoint a file scan and add 1-based row numbers, ordered by file path and position.

    Spark packs file splits into tasks by size, so rows are numbered within each split first.
    """
    block_columns = {
        "_file": F.col("_metadata.file_path"),
        "_start": F.col("_metadata.file_block_start"),
    }
    df = checkpoint_columnar(
        scan_df.withColumns(block_columns | {name: F.monotonically_increasing_id()})
    )
    block_stats = sorted(
        df.groupBy(*block_columns).agg(F.min(name), F.count("*")).collect()
    )
    if not block_stats:
        return df.drop(*block_columns)
    start_rows = accumulate((n_rows for *_, n_rows in block_stats), initial=1)
    offsets = [
        (*key, start - min_id)
        for (*key, min_id, _), start in zip(block_stats, start_rows)
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_file string, _start bigint, _shift bigint"
    )
    numbered_df = join_lookup(df, offsets_df, list(block_columns)).withColumn(
        name, df[name] + F.col("_shift")
    )
    return numbered_df.drop(*offsets_df.columns)


def scan_numbers(
    spark: SparkSession, path: str, key: str, header: Sequence[str] | None = None
) -> DataFrame:
    """Read numeric CSV files with headers, parsing the key as bigint and other columns as double.

    Keys may be written as `7.0` and infinities as `inf`. Every file must match `header`, which
    defaults to the header of the first file.
    """
    header = header or spark.read.options(**CSV_DIALECT).csv(path).columns
    schema = ", ".join(
        f"{quote_identifier(name)} {'string' if name == key else 'double'}"
        for name in header
    )
    reader = spark.read.options(**CSV_DIALECT, **STRICT_READ_OPTIONS)
    return cast_ids(
        reader.csv(path, schema, positiveInf="inf", negativeInf="-inf"), [key]
    )


def infer_column_types(string_df: DataFrame) -> DataFrame:
    """Infer the type of each string column from all of its values.

    Returns one row per column with `kind`, `n_null`, `n_integer`, `n_float` and `n_text`. A column
    is text if any value is non-numeric, otherwise float if any value is a float or null, and
    otherwise integer.
    """
    type_code_exprs = {
        name: f"""CASE WHEN {quote_identifier(name)} IS NULL THEN 0 WHEN {is_integer(quote_identifier(name))} THEN 1
            WHEN {is_number(quote_identifier(name))} THEN 2 ELSE 3 END"""
        for name in string_df.columns
    }
    counts_df = per_column(
        with_expressions(string_df, type_code_exprs),
        n_null=lambda column: f"count_if({quote_identifier(column.name)} = 0)",
        n_integer=lambda column: f"count_if({quote_identifier(column.name)} = 1)",
        n_float=lambda column: f"count_if({quote_identifier(column.name)} = 2)",
        n_text=lambda column: f"count_if({quote_identifier(column.name)} = 3)",
    )
    kind_expr = f"""CASE WHEN n_text > 0 THEN '{TEXT}' WHEN n_float + n_null > 0 THEN '{FLOAT}'
        ELSE '{INTEGER}' END"""
    return counts_df.selectExpr(
        "column_name",
        f"{kind_expr} AS kind",
        "n_null",
        "n_integer",
        "n_float",
        "n_text",
    )


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field, indicated by an odd quote count."""
    unquoted = F.replace("value", F.lit('"'), F.lit(""))
    n_quotes = F.octet_length("value") - F.octet_length(unquoted)
    return not spark.read.text(path).filter(n_quotes % 2 == 1).isEmpty()


def _strict_cast_expr(name: str, data_type: DataType) -> str:
    column = quote_identifier(name)
    type_name = data_type.simpleString()
    if data_type == StringType():
        return column
    cast_expr = f"try_cast({column} AS {type_name})"
    if isinstance(data_type, IntegralType):
        # Writers without nullable integers write 7 as 7.0 in columns that contain nulls.
        digits_expr = f"IF(endswith({column}, '.0'), left({column}, length({column}) - 2), {column})"
        cast_expr = f"try_cast({digits_expr} AS {type_name})"
    error_expr = (
        f"raise_error({literal(f'{name} is not of type {type_name}: ')} || {column})"
    )
    return f"IF({column} IS NULL, NULL, coalesce({cast_expr}, {error_expr}))"
