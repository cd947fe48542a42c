"""Output tables whose versions replace each other in one step.

A table's folder holds up to two versions and a small file that names the current one.
A new version is written in full beside the current one, and then the file is replaced
in one rename. A run that stops anywhere leaves the earlier version current and
complete, and no reader sees a mix. The version before stays for readers that have
begun with it, until the next write takes its place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sightline.sources.storage import hadoop_path, note_made

POINTER = "_current"
# Spark passes over names that begin with an underscore when it reads the folder around them.
VERSIONS = ("_versions/a", "_versions/b")


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of the table's current version, or None before its first one."""
    pointer, system = hadoop_path(spark, f"{path}/{POINTER}")
    if not system.exists(pointer):
        return None
    stream = system.open(pointer)
    try:
        return f"{path}/{spark._jvm.org.apache.commons.io.IOUtils.toString(stream, 'UTF-8')}"
    finally:
        stream.close()


def free_folder(spark: SparkSession, path: str) -> str:
    """The folder that the table's next version goes to."""
    return next(f"{path}/{v}" for v in VERSIONS if f"{path}/{v}" != current_folder(spark, path))


def make_current(spark: SparkSession, path: str, folder: str) -> None:
    """Name ``folder``, a complete version inside ``path``, as the current one."""
    files = spark._jvm.org.apache.hadoop.fs
    written, system = hadoop_path(spark, f"{path}/_{uuid.uuid4().hex}")
    stream = system.create(written)
    stream.write(bytearray(folder.removeprefix(f"{path}/").encode()))
    stream.close()
    rename = getattr(files, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = files.FileContext.getFileContext(system.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(system.makeQualified(written), system.makeQualified(hadoop_path(spark, f"{path}/{POINTER}")[0]), options)


def publish(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the table's new version and return it read back.

    ``df`` may read the current version. An empty ``df`` still writes its schema.
    """
    spark = df.sparkSession
    folder = free_folder(spark, path)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
    note_made(folder)
    make_current(spark, path, folder)
    return spark.read.parquet(folder)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``."""
    folder = current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"{path} has no published version")
    return spark.read.parquet(folder)
