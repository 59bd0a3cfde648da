"""File listing and I/O for small JSON documents on any Hadoop-compatible file system.

Tables are read and written by Spark. This module only handles metadata whose size is independent of
table size: checkpoints, summaries, commit markers and headers.
"""

import json
import re
import uuid
from collections.abc import Mapping
from datetime import date
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from wardgate.errors import MissingInputError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise `MissingInputError` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Input {path} is absent")
    return path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def exact_pattern(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to `size` bytes from the start of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, URL-encoded path without scheme or host, as it appears in the URLs of files under it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and host so that it resolves to the same location on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory under `parent` and register it for deletion on application exit."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by `make_temporary_folder` in this application. No-op for any other path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def to_json(value: Any, indent: int | None = None) -> str:
    """Serialize a value to JSON, formatting dates and times as ISO 8601 strings."""
    return json.dumps(value, indent=indent, ensure_ascii=False, default=_iso_format)


def _iso_format(value: date) -> str:
    return value.isoformat()


def write_document(spark: SparkSession, path: str, document: Mapping[str, Any]) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    content = (to_json(document, indent=2) + "\n").encode()
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def replace_document(
    spark: SparkSession, path: str, document: Mapping[str, Any]
) -> None:
    """Write a document to a temporary file and rename it, so that a crash cannot leave a partial write at `path`."""
    temp_path = f"{path}.draft"
    write_document(spark, temp_path, document)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    hadoop.FileUtil.rename(fs, hadoop_path, hadoop.Path(path), options)


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the JSON object stored at `path`, or None if the file is missing or corrupt.

    Any other failure is raised: a storage outage must not be mistaken for a missing document.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        document = json.loads(stream.readAllBytes())
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return None
        raise
    finally:
        stream.close()
    return document if isinstance(document, dict) else None
