"""File-system helpers that go through Hadoop's FileSystem, so any Spark path scheme works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, int, int]]:
    """Entries of a folder: (name, is_dir, length, modification time in ms); [] when missing."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        out.append((st.getPath().getName(), bool(st.isDirectory()), int(st.getLen()), int(st.getModificationTime())))
    return out


def qualified(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and its folders."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def open_path(path: str):
    """Open a file for binary reading, at any place, on an executor: local paths directly, other schemes via pyarrow.

    Hadoop's names for S3 stand for pyarrow's. A scheme that pyarrow does not
    know raises an error.
    """
    if "://" in path and not path.startswith("file:"):
        from pyarrow import fs as pafs

        scheme, rest = path.split("://", 1)
        filesystem, p = pafs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")
        return filesystem.open_input_file(p)
    local = path[len("file:"):] if path.startswith("file:") else path
    while local.startswith("//"):
        local = local[1:]
    return open(local, "rb")
