"""Where jobs keep intermediate tables, and how outputs are written.

Intermediate tables go under the shared folder named by the session setting
``spark.checkpoint.dir``, so any executor can read them after another one is
lost. Only a local-mode session without that setting falls back to a fresh
local folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
#: Folders that this process made. Only these are ever removed.
_made: set[str] = set()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="sightline-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by all executors")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the storage root for one run of ``label``."""
    path = f"{storage_root(spark)}/sightline/{label}-{uuid.uuid4().hex}"
    note_made(path)
    return path


def note_made(path: str) -> None:
    """Remember that this process made all that is in ``path``."""
    _made.add(path)


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """``path`` as Spark's file systems know it, and the file system that it is in."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove ``path``, or what is in it, as far as this process made it. Everything else stays."""
    for made in [m for m in _made if m == path or m.startswith(f"{path}/")]:
        folder, system = hadoop_path(spark, made)
        system.delete(folder, True)
        _made.discard(made)


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` computed once and kept in shared storage until the block ends."""
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        remove_made(spark, path)


def materialize(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``df`` once to shared storage and return a scan of the written table.

    This cuts the lineage: later readers start from the files, not from a
    recomputation, and a lost executor does not lose the result.
    """
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_replacing(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing everything earlier in ``path``.

    The rows are computed and written to the storage root first, so a run that
    fails on the way there leaves the earlier output as it was, and ``df`` may
    read from ``path``. Only the copy that follows replaces it; if that stops
    part-way, run the job again. An empty ``df`` still writes a readable folder
    that carries the schema.
    """
    with staged(df, "output") as rows:
        rows.write.mode("overwrite").parquet(path)


def write_partitions_replacing(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Partitions of ``path`` that ``df`` has no rows for are left untouched.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))
