"""Tables kept as numbered versions in one folder.

Each write adds a folder ``version=N`` and readers take the newest complete one. Nothing written
earlier is replaced, so a job that dies while writing leaves a version that all later jobs skip.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PREFIX = "version="


def _open(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether the file or folder exists, on any file system that Spark can reach."""
    path, fs = _open(spark, folder)
    return fs.exists(path)


def _numbers(spark: SparkSession, root: str) -> list[int]:
    path, fs = _open(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n[len(PREFIX):]) for n in names if n.startswith(PREFIX) and n[len(PREFIX):].isdigit())


def latest_version(spark: SparkSession, root: str, mark: str = "_SUCCESS") -> str | None:
    """Folder of the newest version that holds ``mark``, the file written last; None without one."""
    for number in reversed(_numbers(spark, root)):
        folder = f"{root.rstrip('/')}/{PREFIX}{number}"
        if folder_exists(spark, f"{folder}/{mark}"):
            return folder
    return None


def new_version(spark: SparkSession, root: str) -> str:
    """Folder for the next version, past every earlier one, unfinished ones included."""
    return f"{root.rstrip('/')}/{PREFIX}{max(_numbers(spark, root), default=0) + 1}"


def write_version(rows: DataFrame, root: str) -> DataFrame:
    """Write ``rows`` as the next version and return the table read back."""
    folder = new_version(rows.sparkSession, root)
    rows.write.mode("errorifexists").parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of a table."""
    folder = latest_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no complete version in {root}")
    return spark.read.parquet(folder)


def complete_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Folders of the batches written completely by :func:`write_batch`, by number."""
    path, fs = _open(spark, root)
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    found: dict[int, str] = {}
    for name in names:
        number = int(name.rpartition("_")[0])
        if number not in found and folder_exists(spark, f"{root}/{name}/_SUCCESS"):
            found[number] = f"{root}/{name}"
    return found


def write_batch(rows: DataFrame, root: str, number: int) -> None:
    """Write ``rows`` as batch ``number`` of a table; what a stopped attempt left stays aside and is never read."""
    rows.write.mode("errorifexists").parquet(f"{root}/{number}_{uuid.uuid4().hex}")
