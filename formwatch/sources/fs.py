"""Small file-system operations through Hadoop's FileSystem API.

Going through the JVM's FileSystem keeps these helpers valid for every scheme
Spark can write to (local, HDFS, object stores), not just local paths.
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


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that readers see the old or the new content.

    The content goes to a uniquely named sibling first and is then renamed over
    the target, which is atomic on HDFS and local file systems.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        # FileSystem.rename does not replace an existing file; the FileContext
        # API does, in one step, with the OVERWRITE option.
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        gateway = spark.sparkContext._gateway
        options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = overwrite
        fc.rename(tmp, p, options)
    elif not fs.rename(tmp, p):
        raise OSError(f"could not commit {path}")


def data_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files below ``path`` (hidden and marker files excluded)."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    total = 0
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            total += status.getLen()
    return int(total)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
