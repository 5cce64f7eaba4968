"""Batch and streaming I/O for named tables in a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskweave.concurrency import map_concurrently
from riskweave.operators.columns import project_columns
from riskweave.sources.csv_files import add_row_numbers, scan_csv
from riskweave.sources.schemas import (
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    ROW_ID,
    SCHEMAS,
)
from riskweave.storage import (
    archive_existing_output,
    checkpoint_columnar,
    find_path_case_insensitive,
    join_path,
)

_PARQUET = ".parquet"
_SUFFIXES = (_PARQUET, ".csv", ".csv.gz")


def resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Find the file or folder `<name>.parquet`, `<name>.csv` or `<name>.csv.gz`, ignoring case."""
    for suffix in _SUFFIXES:
        if path := find_path_case_insensitive(spark, folder, name + suffix):
            return path
    raise FileNotFoundError(
        f"{folder} has no table {name} ending in {' or '.join(_SUFFIXES)}"
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and lowercase its column names.

    CSV is parsed once and checkpointed as Parquet for the session. Column types come from the
    declared schema, or are inferred if undeclared. If a declared `row_id` column is missing from
    the input, rows are numbered from 1 in file order.
    """
    path = resolve_table_path(spark, folder, name)
    schema = SCHEMAS.get(name, StructType())
    is_parquet = path.lower().endswith(_PARQUET)
    df = spark.read.parquet(path) if is_parquet else scan_csv(spark, path, schema)
    df = project_columns(
        df, rename={c: c.lower() for c in df.columns if c != c.lower()}
    )
    if ROW_ID in schema.names and ROW_ID not in df.columns:
        return add_row_numbers(df, ROW_ID)
    return df if is_parquet else checkpoint_columnar(df)


def read_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read tables concurrently and return them keyed by name."""
    dfs = map_concurrently(spark, lambda name: read_table(spark, folder, name), names)
    return dict(zip(names, dfs, strict=True))


def read_applications(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the train and test application tables."""
    train_df, test_df = read_tables(
        spark, folder, [APPLICATION_TRAIN, APPLICATION_TEST]
    ).values()
    return train_df, test_df


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `<name>.parquet` and read it back, archiving any existing output first."""
    path = join_path(folder, name + _PARQUET)
    archive_existing_output(df.sparkSession, path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new files from `<name>.parquet` using the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a folder or glob. Braces form a glob that also matches a single file.
    return reader.parquet(join_path(folder, f"{{{name}}}{_PARQUET}"))
