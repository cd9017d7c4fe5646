"""Filesystem utilities that work with any storage backend Spark can access."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from wagelens.errors import MissingInputError, UnsafeLocationError

# Partition column for tables written in streaming micro-batches.
BATCH_COLUMN = "batch_no"

# Spark's marker file for completed output, and the prefix of its data files.
_SUCCESS_MARKER = "_SUCCESS"
_DATA_PREFIX = "part-"
# The leading underscore hides staging and backup directories from Spark readers.
_STAGING_PREFIX = "_draft-"
_BACKUP_PREFIX = "_replaced-"
# Marker file that records a directory's output kind.
_KIND = "_KIND"
# On a local filesystem, Hadoop writes a checksum sidecar for each file and hides it from listings.
_CHECKSUM_GLOB = ".*.crc"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def on_disk(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for a location on a local or mounted filesystem, or None for other storage."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def batch_partition_path(table: str, batch_no: int) -> str:
    """Return a table's partition path for a streaming micro-batch."""
    return f"{table}/{BATCH_COLUMN}={batch_no}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    local_dir = on_disk(spark, path)
    if local_dir and os.path.isdir(local_dir):
        return sorted(
            name
            for name in os.listdir(local_dir)
            if not fnmatchcase(name, _CHECKSUM_GLOB)
        )
    fs, hadoop_path = get_fs_and_path(spark, path)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def read_metadata_file(spark: SparkSession, path: str) -> bytes:
    """Read an entire metadata file as bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise UnsafeLocationError(f"another job has just written {path}")


def get_output_kind(spark: SparkSession, path: str) -> str | None:
    """Return the output kind recorded in a directory's marker file, or None if there is no marker."""
    marker_path = f"{path}/{_KIND}"
    return (
        read_metadata_file(spark, marker_path).decode()
        if exists(spark, marker_path)
        else None
    )


def claim_output_dir(spark: SparkSession, path: str, kind: str) -> None:
    """Mark a new or empty directory with an output kind. Raise if the path contains any other kind of data."""
    existing_kind = get_output_kind(spark, path)
    if existing_kind is None and _is_claimable(spark, path):
        create_file_atomically(spark, f"{path}/{_KIND}", kind.encode())
    elif existing_kind != kind:
        raise UnsafeLocationError(
            f"{path} holds other data ({existing_kind or 'of unknown kind'}); choose another place"
        )


def require(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"no {what} at {path}")


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker, indicating a completed write."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains any entries visible to Spark readers."""
    return any(not name.startswith(("_", ".")) for name in children(spark, path))


def write_success_marker(spark: SparkSession, path: str) -> None:
    """Create a ``_SUCCESS`` marker for output written directly by tasks."""
    create_file_atomically(spark, f"{path}/{_SUCCESS_MARKER}", b"")


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return a table's size in bytes, file count and modification time, for detecting overwrites and appends."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getLength(),
        summary.getFileCount(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise if the source is at or under the output path, where it could be overwritten."""
    source_path, output_path = (
        qualify_path(spark, path) + "/" for path in (source, output)
    )
    if source_path.startswith(output_path):
        raise UnsafeLocationError(
            f"{output} holds the job's own input; choose another place"
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme and without a trailing slash."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory and move its contents into ``path`` if the block succeeds.

    Existing entries with the same names and old Spark part files move to a backup directory (see
    ``list_backup_dirs``). Only the staging directory is ever deleted. ``_SUCCESS`` is moved out first and in last.
    """
    fs, _ = get_fs_and_path(spark, path)
    staging_dir, backup_dir = (
        f"{path}/{prefix}{uuid.uuid4().hex}"
        for prefix in (_STAGING_PREFIX, _BACKUP_PREFIX)
    )
    try:
        yield staging_dir
        new_names = set(children(spark, staging_dir))
        old_names = [
            name
            for name in children(spark, path)
            if name in new_names or name.startswith(_DATA_PREFIX)
        ]
        _move(
            spark,
            sorted(old_names, key=lambda name: name != _SUCCESS_MARKER),
            path,
            backup_dir,
        )
        _move(
            spark,
            sorted(new_names, key=lambda name: name == _SUCCESS_MARKER),
            staging_dir,
            path,
        )
    finally:
        fs.delete(get_fs_and_path(spark, staging_dir)[1], True)


def list_backup_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the backup directories created by ``replacing``."""
    return [
        f"{path}/{name}"
        for name in children(spark, path)
        if name.startswith(_BACKUP_PREFIX)
    ]


def _move(spark: SparkSession, names: list[str], source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    if names:
        fs.mkdirs(target_path)
    local_source = on_disk(spark, source)
    local_target = on_disk(spark, target)
    for name in names:
        # Files must move with their checksum sidecars. Directories contain theirs, so they can skip the JVM calls.
        if local_source and local_target and os.path.isdir(f"{local_source}/{name}"):
            os.rename(f"{local_source}/{name}", f"{local_target}/{name}")
        elif not fs.rename(
            source_path.suffix(f"/{name}"), target_path.suffix(f"/{name}")
        ):
            raise UnsafeLocationError(
                f"could not move {name} from {source} to {target}"
            )


def _is_claimable(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing, empty, or only contains temp files from an interrupted claim."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(_KIND):
            return False
    return True
