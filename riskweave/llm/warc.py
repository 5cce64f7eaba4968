"""Write pages to WARC files and read WARC files back into complete payloads.

A large record is stored as a first segment plus continuation records, which may span files. The
reader groups segments by origin ID, sorts them by segment number and validates the total length.
Chunked transfer encoding is decoded only after reassembly, because a chunk can span segments.
Only segments are shuffled. Unsegmented records are decoded by the task that reads their file.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskweave.llm import warc_format
from riskweave.llm.ragged import split_batches_by_bytes
from riskweave.operators.joins import join_lookup
from riskweave.storage import checkpoint_columnar

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 4 * 2**20

# Maps each column to the WARC header field it is read from.
_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_SEGMENT_COLUMNS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_STRING_FIELDS = dict.fromkeys([*_COLUMNS, "error"], pa.string())
_SEGMENT_SCHEMA = pa.schema(
    _STRING_FIELDS
    | dict.fromkeys(_SEGMENT_COLUMNS, pa.string())
    | {"block": pa.binary()}
)
_RECORD_SCHEMA = pa.schema(
    _STRING_FIELDS | {"payload_digest": pa.string(), "payload": pa.binary()}
)


@dataclass(frozen=True)
class WarcWriter:
    """Writes pages to WARC archives with a configurable layout.

    Attributes:
        segment_bytes: Maximum block size per record. With `records_per_file`, it caps file size.
        chunk_bytes: Chunk size for HTTP chunked transfer encoding.
        min_revisit_bytes: Payloads smaller than this are not deduplicated.
    """

    segment_bytes: int = 2**14
    records_per_file: int = 2**13
    chunk_bytes: int = 2**12
    min_revisit_bytes: int = 0

    def write(
        self, pages: DataFrame, output_dir: str, captured_at: datetime | None = None
    ) -> None:
        """Write one record per row of `page_id`, `url` and `html` to a new directory.

        Identical payloads are deduplicated: the largest `page_id` becomes the response record and
        the rest become revisit records. Null HTML is written as an empty payload, a null URL as
        `about:blank`, and invalid URL characters are percent-encoded. A row with a null ID is
        always a response, and duplicate rows produce duplicate records. Other columns are ignored,
        and an empty DataFrame produces an empty archive.

        Output is in `.warc.gz` format, with one gzip member per record. Spark's writer commits the
        files, so they use Spark's file names and a failed task leaves no partial output.
        """
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        pages = pages.select(
            F.col("page_id").cast("long"),
            F.coalesce(F.col("url").cast("binary"), F.lit(b"about:blank")).alias("url"),
            F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
        ).withColumn("content", F.sha2("payload", 256))
        responses = (
            pages.where(F.length("payload") >= self.min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max("page_id").alias("response_id"),
                F.min("page_id").alias("first_id"),
            )
            .where("first_id < response_id")
            .drop("first_id")
        )
        joined = join_lookup(pages, responses, ["content"])
        members = joined.mapInArrow(partial(self._members, date), "member binary")
        writer = members.selectExpr("string(member)").write
        # The text writer appends a separator to each row, which restores the member's last byte.
        writer.option("maxRecordsPerFile", self.records_per_file).text(
            output_dir, "none", lineSep="\0"
        )

    def _members(
        self, date: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "payload"):
            records = chain.from_iterable(
                self._records(date, **page) for page in batch.to_pylist()
            )
            yield pa.record_batch(
                {"member": [_gzip_without_trailing_zero(record) for record in records]}
            )

    def _records(
        self,
        date: str,
        page_id: int | None,
        url: bytes,
        payload: bytes,
        content: str,
        response_id: int | None,
    ) -> Iterator[bytes]:
        is_revisit = None not in (page_id, response_id) and page_id != response_id
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": warc_format.record_id(page_id, content),
            "WARC-Date": date,
            "WARC-Target-URI": quote(url, _URL_PUNCTUATION),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
            "Content-Type": "application/http; msgtype=response",
        }
        if is_revisit:
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = warc_format.record_id(response_id, content)
        block = warc_format.build_http_response(
            None if is_revisit else payload, self.chunk_bytes
        )
        return warc_format.build_segmented_records(fields, block, self.segment_bytes)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of uncompressed or gzipped WARC files, reassembling segmented records.

    A task holds one raw file and one record in memory at a time, so both must be under 2 GB.
    Duplicate segments are dropped. Corrupt data does not fail the job: a record with a missing
    segment, invalid framing, or a length or digest mismatch gets an `error` and no payload. The
    unreadable remainder of a file becomes a single row with only `error` set.

    Returns:
        `record_id`, `record_type`, `page_id`, `url`, `date`, `content_type`, `stated_digest`,
        `refers_to_record` and `error`, plus `payload_digest` and `payload` (null for revisits).
    """
    files = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    schema = from_arrow_schema(_RECORD_SCHEMA)
    unsegmented = files.mapInArrow(_read_unsegmented_records, schema)
    segments = files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    records = unsegmented.union(
        _reassemble_segments(segments).mapInArrow(_decode_blocks, schema)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join the revisit records from `read_archives` to their responses to add payload metadata.

    Returns:
        All records, with `payload` replaced by `payload_bytes`. A revisit gets its response's size,
        digest and page ID (as `refers_to`), or an `error` if there is no valid response.
    """
    metadata = checkpoint_columnar(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = checkpoint_columnar(
        metadata.where("payload_digest IS NOT NULL")
        .selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
        )
        .dropDuplicates(["refers_to_record"])
    )
    unmatched_error = F.when(
        F.isnull("payload_digest"), "the revisited record is missing or damaged"
    )
    revisits = (
        metadata.where(is_revisit)
        .drop(*payload_cols)
        .join(responses, "refers_to_record", "left")
        .withColumn("error", F.coalesce("error", unmatched_error))
    )
    return metadata.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte.

    A gzip member ends with its uncompressed size, so if the last byte is nonzero, appending an
    empty member provides the zero.
    """
    compressed = gzip.compress(record, compresslevel=3, mtime=0)
    return (compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed)[
        :-1
    ]


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            try:
                for fields, block in warc_format.read_records(content.as_py()):
                    column_fields = (_COLUMNS | _SEGMENT_COLUMNS).items()
                    yield {
                        "block": block,
                        **{column: fields.get(name) for column, name in column_fields},
                    }
            except (
                warc_format.WarcError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                yield {"error": f"{path}: {error}"}


def _read_unsegmented_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (record for record in _parse_files(batches) if not record.get("number"))
    return _to_record_batches(map(_decode_record, records), _RECORD_SCHEMA)


def _read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (r for r in _parse_files(batches) if r.get("number")), _SEGMENT_SCHEMA
    )


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in split_batches_by_bytes(batches, "block")
        for record in batch.to_pylist()
    )
    return _to_record_batches(map(_decode_record, records), _RECORD_SCHEMA)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return one row per first segment, with the reassembled `block`.

    If the first segment is missing, the remaining segments produce a single row. Segments are
    deduplicated before the shuffle, so a record's block is held in memory only once.
    """
    segment_number = F.col("number").try_cast("int")
    records = segments.groupBy(F.coalesce("origin", "record_id").alias("origin")).agg(
        F.collect_list(F.when(segment_number == 1, F.struct(*_COLUMNS))).alias("heads"),
        F.sort_array(
            F.collect_set(F.struct(segment_number.alias("number"), "block"))
        ).alias("parts"),
        F.max(F.col("total_length").try_cast("long")).alias("total_length"),
    )
    is_complete = F.expr("transform(parts, p -> p.number) = sequence(1, size(parts))")
    block = F.expr("binary(array_join(transform(parts, p -> string(p.block)), ''))")
    error = (
        F.when(~is_complete, "segments are missing or differ")
        .when(F.isnull("total_length"), "the last segment is missing")
        .when(F.length("block") != F.col("total_length"), "the total length is wrong")
    )
    return (
        records.withColumn("block", block)
        .select("origin", "block", error.alias("error"), F.inline_outer("heads"))
        .withColumn("record_id", F.col("origin"))
    )


def _decode_record(record: dict) -> dict:
    """Return the record with its decoded payload and digest, or with an `error` if invalid."""
    if record.get("error") or record["record_type"] == "revisit":
        return record
    payload = record["block"]
    if record["record_type"] == "response" and "application/http" in (
        record["content_type"] or ""
    ):
        try:
            payload = warc_format.extract_http_payload(payload)
        except warc_format.WarcError as error:
            return record | {"error": str(error)}
    digest = warc_format.payload_digest(payload)
    algorithm, _, expected_digest = (
        (record["stated_digest"] or "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return record | {"error": "the payload does not have its stated digest"}
    return record | {"payload": payload, "payload_digest": digest}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += 512 + len(row.get("block", b""))
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
