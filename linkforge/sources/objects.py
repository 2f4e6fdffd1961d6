"""Files that executors write and read without Spark's own readers and writers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession, path: str) -> str:
    """The full address of a folder, which is created if it is missing.

    The path is resolved as Spark resolves it: without a scheme it lies on the
    cluster's default file system, and mounted folders become what they stand for.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    return files.resolvePath(folder).toString()


def open_folder(address: str):
    """File system (of pyarrow) and path of a folder named by ``shared_folder``.
    Local files are mapped into memory when they are read."""
    import pyarrow.fs as pafs

    scheme, _, rest = address.partition(":")
    if scheme == "file":
        return pafs.LocalFileSystem(use_mmap=True), "/" + rest.lstrip("/")
    if scheme == "dbfs":  # mounted on every node
        return pafs.LocalFileSystem(use_mmap=True), "/dbfs/" + rest.lstrip("/")
    return pafs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + ":" + rest)
