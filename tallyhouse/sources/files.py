"""Helpers for small metadata files and directories on any Hadoop-compatible file system."""

import json
import re
import uuid
from functools import lru_cache
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


class ScratchFolder:
    """A randomly named temporary directory. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._path = f"{parent}/{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, path = _get_fs_and_path(self._spark, self._path)
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = _get_fs_and_path(self._spark, self._path)
        fs.deleteOnExit(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_children(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted paths in a directory, or an empty list if it doesn't exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(path))


def glob_relative(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    fs, path = _get_fs_and_path(spark, f"{_escape_glob(folder)}/{pattern}")
    matches = (
        status.getPath().toString().split("/") for status in fs.globStatus(path) or ()
    )
    return sorted("/".join(parts[-1 - pattern.count("/") :]) for parts in matches)


def uri_to_glob(uri: str) -> str:
    """Convert a URL-encoded URI to an escaped glob so Spark readers match only that file."""
    return _escape_glob(unquote(uri))


def move(spark: SparkSession, location: str, destination: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, location), _get_fs_and_path(
        spark, destination
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not move {location} to {destination}")


def write_json(spark: SparkSession, location: str, content: dict) -> None:
    """Create or overwrite a small JSON file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> dict | None:
    """Read a JSON file, returning None if it is missing or only partially written."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
