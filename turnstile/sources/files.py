"""Small marker files on whatever file system Spark writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a glob pattern; none if its folder doesn't exist."""
    fs, path = _open(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def read_text(spark: SparkSession, path: str) -> str:
    fs, path = _open(spark, path)
    stream = fs.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a file that must not exist yet. It appears under its name only when it is complete."""
    fs, target = _open(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.draft")
    stream = fs.create(draft, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"{path} was written by another job")
