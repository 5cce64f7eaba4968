"""Utilities for shared cluster storage, reliable checkpoints and small metadata files.

Paths go through Hadoop's file system API, so any scheme that Spark can write to works.
"""

from __future__ import annotations

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

ARCHIVE_FOLDER = "_archive"

Materializer = Callable[[DataFrame], DataFrame]

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COPY_BUFFER_BYTES = 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="riskweave-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def create_session_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    path = new_shared_path(spark, prefix)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def checkpoint_columnar(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet so that later reads benefit from column pruning."""
    return write_parquet(
        df, join_path(create_session_folder(df.sparkSession, "checkpoint"), "rows")
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it recursively on exit."""
    folder = new_shared_path(spark, "scratch")
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like `checkpoint_columnar` whose tables are deleted on exit.

    Within the context, each write also cleans up its shuffle files as soon as it finishes. A
    multi-step job therefore needs disk space for its largest step, not for all steps combined.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with scratch_folder(spark) as folder:
            yield lambda df: write_parquet(df, join_path(folder, uuid.uuid4().hex))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([folder.rstrip("/"), *segments])


def encode_file_name(text: str) -> str:
    """Encode text as a safe, non-hidden file name. Distinct inputs produce distinct names."""
    return re.sub(
        r"^[._]|[^A-Za-z0-9._-]", lambda match: f"~{match[0].encode().hex()}", text
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_path_case_insensitive(
    spark: SparkSession, folder: str, name: str
) -> str | None:
    """Return the path of the folder entry matching `name` case-insensitively, or None."""
    if exists(spark, join_path(folder, name)):
        return join_path(folder, name)
    pattern = re.sub(
        "[A-Za-z]", lambda match: f"[{match[0].lower()}{match[0].upper()}]", name
    )
    return next(iter(glob_paths(spark, join_path(folder, pattern))), None)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def archive_existing_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at `path` to a sibling `_archive` folder.

    This replaces Spark's overwrite mode, which deletes the existing output before the new write
    is known to have succeeded.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    parent, _, name = path.rstrip("/").rpartition("/")
    _, archive_path = _get_filesystem_and_path(
        spark, join_path(parent, ARCHIVE_FOLDER, f"{name}-{uuid.uuid4().hex}")
    )
    fs.mkdirs(archive_path.getParent())
    if not fs.rename(hadoop_path, archive_path):
        raise OSError(f"could not archive {path}")


def get_path_signature(spark: SparkSession, path: str) -> list[int] | None:
    """Return a table's file count, total size and modification time, or None if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    # Object stores have no folder timestamps, so use the _SUCCESS marker that Spark writes last.
    _, marker_path = _get_filesystem_and_path(spark, join_path(path, "_SUCCESS"))
    status = fs.getFileStatus(hadoop_path)
    if status.isDirectory() and fs.exists(marker_path):
        status = fs.getFileStatus(marker_path)
    modification_time = status.getModificationTime() if status.isFile() else 0
    return [summary.getFileCount(), summary.getLength(), modification_time]


def concatenate_files(spark: SparkSession, parts: Iterable[str], path: str) -> None:
    """Concatenate part files in order into a new file, using a fixed-size buffer."""
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for part in parts:
            part_fs, part_path = _get_filesystem_and_path(spark, part)
            with closing(part_fs.open(part_path)) as input_stream:
                copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()


def write_report(
    spark: SparkSession, folder: str, name: str, report: dict[str, Any]
) -> None:
    """Write a job report to `reports/<name>.json` and log its scalar values."""
    path = join_path(folder, "reports", f"{name}.json")
    write_json(spark, path, report)
    log.info(
        "%s: %s",
        path,
        {k: v for k, v in report.items() if not isinstance(v, list | dict)},
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, returning None if it is missing or invalid (e.g. a partial write)."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
