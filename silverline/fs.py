"""Small file-system helpers over Hadoop's FileSystem API (works for any lake URI)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(name, size in bytes) of the plain files directly under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted((st.getPath().getName(), int(st.getLen()))
                  for st in fs.listStatus(hpath) if st.isFile())


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files directly under ``path``."""
    return sum(1 for name in list_names(spark, path)
               if name.endswith(".parquet") and not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """The whole content of a small text file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically: write a hidden sibling, then rename it.

    The target must not exist yet; nothing is ever overwritten or deleted.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), "." + hpath.getName() + ".tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise FileExistsError(path)


@contextmanager
def new_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Make a new folder for what the block writes, and remove it again if the block fails."""
    path = f"{parent.rstrip('/')}/{uuid.uuid4().hex}"
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)
    try:
        yield path
    except BaseException:
        fs.delete(hpath, True)
        raise
