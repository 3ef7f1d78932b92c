"""File-system metadata through Hadoop's FileSystem API, so the same calls work
on local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def bytes_under(spark: SparkSession, path: str) -> int:
    """Bytes under a folder, from one metadata call."""
    fs, hpath = _fs_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all that it holds."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)



def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders right below a folder; none if it is missing."""
    fs, hpath = _fs_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file that appears as a whole or not at all."""
    fs, hpath = _fs_path(spark, path)
    draft = hpath.suffix(".draft")
    out = fs.create(draft, True)
    out.write(bytearray(data))
    out.close()
    fs.rename(draft, hpath)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """The content of a small file."""
    fs, hpath = _fs_path(spark, path)
    source = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(source)
    finally:
        source.close()
