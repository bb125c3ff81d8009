"""Small file operations on the cluster file system (HDFS, S3A, local).

Commit markers and stream ids are tiny files that the driver reads and
writes directly, through the Hadoop FileSystem API that Spark already
ships, so they work on whatever storage ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if it already exists.

    The text is written under another name first, so a crash leaves either the whole
    file or none under ``path``.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    partial = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.partial")
    out = fs.create(partial, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(partial, p):
        raise FileExistsError(path)


def date_by_name(spark: SparkSession, folder: str) -> None:
    """Give the part files of ``folder`` modification times that increase in the order of their names.

    File streams read files in that order.  Object stores that fix the time of an upload ignore this.
    """
    fs, p = _fs(spark, folder)
    files = [s for s in fs.listStatus(p) if str(s.getPath().getName()).startswith("part-")]
    newest = max((s.getModificationTime() for s in files), default=0)
    names = sorted((str(s.getPath().getName()) for s in files), key=lambda name: (int(name.split("-")[1]), name))
    for i, name in enumerate(names):
        fs.setTimes(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, name), newest + i, -1)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())
