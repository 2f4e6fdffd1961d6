"""Session helpers: a tuned local session and the shared scratch folder.

Lineage is cut with reliable checkpoints or written tables in the folder the
cluster names in ``spark.checkpoint.dir``; a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "linkforge") -> SparkSession:
    """A session with AQE, skew-join handling and UTC time zone."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the Spark context or ``spark.checkpoint.dir``. Only a local
    session may fall back to a new folder of its own; a cluster session
    without a shared folder is a configuration error.

    From then on Spark deletes a checkpoint once no DataFrame reads it any more.
    """
    sc = spark.sparkContext
    sc._jsc.sc().conf().set("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.split("[")[0] == "local":
        configured = tempfile.mkdtemp(prefix="linkforge-ckpt-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")


class Scratch:
    """A new folder for tables that only this job reads, deleted at the end of a ``with`` block.

    Columns are compressed, so that wide rows take a fraction of the disk of a checkpoint. What is
    read later than the block must not depend on them."""

    def __init__(self, spark: SparkSession, purpose: str = "steps"):
        self.spark = spark
        self.folder = scratch_path(spark, purpose)

    def keep(self, rows: DataFrame) -> DataFrame:
        """The same rows, worked out once."""
        path = os.path.join(self.folder, uuid.uuid4().hex)
        # Most values are names, addresses and numbers of single people, for which dictionaries cost time and save nothing.
        rows.write.options(**{"compression": "zstd", "parquet.enable.dictionary": "false"}).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def delete(self, *below: str) -> None:
        """Delete the folder, or one below it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, *below))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self.delete()


def free_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints of finished steps now. It does so once their
    DataFrames are collected as garbage, which a driver with free memory may put off until disks are full.

    Python hands its objects back up to a second later, so the next call frees what was dropped just before this one."""
    gc.collect()
    spark._jvm.System.gc()
