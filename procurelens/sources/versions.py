"""Sets of tables that are replaced all at once.

Every write goes to a new numbered folder; an empty marker file, created last, makes
it the current one.  Readers take the newest marked folder, so a write that fails or
is stopped at any table changes nothing for them.  Older versions stay where they
are until somebody removes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PREFIX = "version-"
MARKER = "_COMPLETE"


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    jpath, fs = _file_system(spark, folder)
    if not fs.exists(jpath):
        return []
    names = [entry.getPath().getName() for entry in fs.listStatus(jpath)]
    return sorted(int(name[len(PREFIX):]) for name in names if name.startswith(PREFIX))


def _path(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/{PREFIX}{number:06d}"


def current_folder(spark: SparkSession, folder: str) -> str:
    """The folder of the newest complete version, or ``folder`` itself when it has none."""
    for number in reversed(_numbers(spark, folder)):
        marker, fs = _file_system(spark, f"{_path(folder, number)}/{MARKER}")
        if fs.exists(marker):
            return _path(folder, number)
    return folder


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """A new folder to write to, which becomes the current version if the block succeeds."""
    path = _path(folder, max(_numbers(spark, folder), default=0) + 1)
    yield path
    marker, fs = _file_system(spark, f"{path}/{MARKER}")
    fs.create(marker, False).close()
