"""Utilities for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import bisect
import fnmatch
import json
import threading
import uuid
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. On file systems that allow it, this lock still
# serializes writers within one application.
_PUBLISHING = threading.Lock()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. PySpark has no public API for either."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` that match the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fnmatch.filter(
        (entry.getPath().getName() for entry in fs.listStatus(hadoop_path)), pattern
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class StagingFolders:
    """Allocates unique staging directories and tracks them so that cleanup deletes only its own."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def under(self, parent: str) -> str:
        """Allocate a staging directory path under ``parent`` for Spark to write to."""
        path = f"{parent}/{uuid.uuid4().hex}"
        self._made.append(path)
        return path

    def discard(self) -> None:
        """Delete all staging directories allocated by this instance."""
        while self._made:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, self._made.pop())
            fs.delete(hadoop_path, True)


@dataclass(frozen=True)
class Manifests:
    """A directory of versioned JSON manifests, where the highest version is current.

    Data is first written to new directories and becomes visible once a manifest references it. Manifests are
    committed with an atomic rename, so a job that fails at any point leaves the previous state intact.
    """

    spark: SparkSession
    folder: str

    def version(self) -> int:
        """Return the current manifest version, or 0 if there is none.

        Versions are contiguous, so a binary search avoids listing all the manifests of a long-running stream.
        """
        limit = 1
        while exists(self.spark, self._path(limit)):
            limit *= 2
        return bisect.bisect(
            range(1, limit),
            False,
            key=lambda version: not exists(self.spark, self._path(version)),
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read and parse the manifest for ``version``."""
        fs, manifest_path = _resolve_hadoop_path(self.spark, self._path(version))
        stream = fs.open(manifest_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, version: int, content: dict[str, Any]) -> None:
        """Commit ``content`` as ``version``. Raise ``FileExistsError`` if another writer committed it first."""
        fs, manifest_path = _resolve_hadoop_path(self.spark, self._path(version))
        _, temp_path = _resolve_hadoop_path(
            self.spark, f"{self.folder}/draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        with _PUBLISHING:
            if not fs.exists(manifest_path) and fs.rename(temp_path, manifest_path):
                return
        if fs.exists(manifest_path):
            raise FileExistsError(
                f"Another writer published {self._path(version)} first"
            )
        raise OSError(f"Could not publish {self._path(version)}")

    def _path(self, version: int) -> str:
        return f"{self.folder}/manifest-{version:08d}.json"
