"""The input and output contract for document operators, and their shared helpers.

A document table has an integer `doc_id` and a `text` column. Unless an operator states otherwise:

- It preserves all input rows and columns, and appends its results as new columns. An input column
  with the same name as a result is replaced. No other name is reserved.
- Null text is treated as empty. Texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Operators that compare documents identify them by id and text. Rows that match on both are one
  document and get the same result. Rows with a null id are excluded from comparisons.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.sql import quote_identifier
from riskweave.llm.ragged import byte_lengths, chunk_slices
from riskweave.operators.joins import join_lookup
from riskweave.sources.tables import read_table, resolve_table_path
from riskweave.storage import checkpoint_columnar, get_path_signature

# `variant` is a hash of the text. It distinguishes different texts that share an id.
DOCUMENT_KEY = ["doc_id", "variant"]

_PASSTHROUGH_PREFIX = "own:"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_TABLE_BYTES = 64 * 2**20


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning a single small file because Spark may not split it."""
    df = read_table(spark, data_dir, name)
    n_files, n_bytes, _ = get_path_signature(
        spark, resolve_table_path(spark, data_dir, name)
    )
    if n_files == 1 and n_bytes <= _SMALL_TABLE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch limit from 64 MB to 8 MB, unless the session sets it explicitly.

    The JVM and the Python worker each buffer a few batches per task, outside the executor heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `variant` and `text` for rows with a non-null id."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.hash(sanitize_text()).alias("variant"),
        sanitize_text().alias("text"),
    )


def attach(docs: DataFrame, results: DataFrame, rare: bool = False) -> DataFrame:
    """Left-join `results`, which must have at most one row per `DOCUMENT_KEY`, to the documents.

    Results grow with the corpus, so the default is a shuffle join regardless of size.

    Args:
        rare: Whether few documents have a result, even in a large corpus. If so, the results are
            measured and broadcast when small enough, which avoids shuffling the texts.
    """
    keyed = stash_columns(docs, doc_id=F.col("doc_id"), variant=F.hash(sanitize_text()))
    if rare:
        joined = join_lookup(keyed, results, DOCUMENT_KEY)
    else:
        joined = keyed.join(
            checkpoint_columnar(results).hint("merge"), DOCUMENT_KEY, "left"
        )
    return restore_columns(
        joined, **{c: F.col(c) for c in results.columns if c not in DOCUMENT_KEY}
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, even with a later filter."""
    limit_arrow_batch_size(df.sparkSession)
    fields = F.inline(F.array(struct_col))
    passthrough = df.drop(*df.select(fields).columns).columns
    return df.select(*map(quote_identifier, passthrough), fields)


def filter_documents(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents on an operator's results, returning the original columns unchanged."""
    passthrough = docs.drop("doc_id", "text").columns
    names = [
        _PASSTHROUGH_PREFIX + name if name in passthrough else name
        for name in docs.columns
    ]
    filtered = operator(docs.toDF(*names)).filter(condition)
    return filtered.select(*map(quote_identifier, names)).toDF(*docs.columns)


def stash_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Prefix all input columns to avoid name collisions, and add the given working columns."""
    stashed = (
        F.col(quote_identifier(name)).alias(_PASSTHROUGH_PREFIX + name)
        for name in docs.columns
    )
    return docs.select(
        *stashed, *(column.alias(name) for name, column in working_cols.items())
    )


def stashed_name(name: str) -> str:
    """Return the quoted name of an input column after `stash_columns`."""
    return quote_identifier(_PASSTHROUGH_PREFIX + name)


def restore_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Select the stashed columns under their original names, followed by the result columns."""
    names = (
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in rows.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    )
    return rows.select(
        *(
            F.col(stashed_name(name)).alias(name)
            for name in names
            if name.lower() not in results
        ),
        *(column.alias(name) for name, column in results.items()),
    )


def chunked_text_udf(
    func: Callable[..., pa.Array], data_type: str, chunk_bytes: int = 2**20
) -> Callable[..., Column]:
    """Build an Arrow UDF over texts and extra columns, in chunks of about `chunk_bytes` of text."""

    def apply_in_chunks(texts, *args):
        chunks = chunk_slices(byte_lengths(texts), chunk_bytes)
        return pa.concat_arrays(
            [func(*(a[chunk] for a in (texts, *args))) for chunk in chunks]
        )

    return F.arrow_udf(apply_in_chunks, data_type)
