"""Parquet inputs with schema checks done before any work starts.

Each reader opens the Parquet footer (no data is read), checks that the
required columns exist with usable types, and returns a projection of exactly
the columns the jobs use, so Catalyst prunes every other column at the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING = (T.FloatType, T.DoubleType)
TEXT = (T.StringType,)
TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


class SchemaError(ValueError):
    """An input table lacks a required column or holds it with the wrong type."""


@dataclass(frozen=True)
class Field:
    name: str
    accepted: tuple
    target: T.DataType
    required: bool


DETECTIONS_SCHEMA = (
    Field("detection_oid", INTEGRAL, T.LongType(), True),
    Field("geographical_location_oid", INTEGRAL, T.LongType(), True),
    Field("item_name", TEXT, T.StringType(), True),
    Field("detected_at", TIMESTAMPS, T.TimestampType(), False),
    Field("received_at", TIMESTAMPS, T.TimestampType(), False),
    Field("confidence", FLOATING, T.DoubleType(), False),
)

LOCATIONS_SCHEMA = (
    Field("geographical_location_oid", INTEGRAL, T.LongType(), True),
    Field("geographical_location", TEXT, T.StringType(), True),
    Field("load_seq", INTEGRAL, T.LongType(), False),
)

LOCATION_UPDATES_SCHEMA = (
    Field("change_seq", INTEGRAL, T.LongType(), True),
    Field("geographical_location_oid", INTEGRAL, T.LongType(), True),
    Field("geographical_location", TEXT, T.StringType(), True),
    Field("changed_at", TIMESTAMPS, T.TimestampType(), True),
)

REGION_TREE_SCHEMA = (
    Field("region_oid", INTEGRAL, T.LongType(), True),
    Field("region_name", TEXT, T.StringType(), True),
    Field("parent_region_oid", INTEGRAL, T.LongType(), True),
)

LOCATION_REGIONS_SCHEMA = (
    Field("geographical_location_oid", INTEGRAL, T.LongType(), True),
    Field("region_oid", INTEGRAL, T.LongType(), True),
)


def conform(df: DataFrame, fields: tuple[Field, ...], table: str) -> DataFrame:
    """Check ``df`` against ``fields`` and project it onto them.

    Narrower integers are widened to 64 bits and floats to doubles; a missing
    optional column becomes a typed NULL column; extra columns are dropped.
    Raises :class:`SchemaError` naming the column, before any job runs.
    """
    by_name = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in fields:
        actual = by_name.get(field.name)
        if actual is None:
            if field.required:
                raise SchemaError(f"{table}: required column '{field.name}' is missing")
            columns.append(F.lit(None).cast(field.target).alias(field.name))
            continue
        if not isinstance(actual, field.accepted):
            raise SchemaError(
                f"{table}: column '{field.name}' has type {actual.simpleString()}, "
                f"expected {field.target.simpleString()}"
            )
        column = F.col(field.name)
        if actual != field.target:
            column = column.cast(field.target)
        columns.append(column.alias(field.name))
    return df.select(*columns)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    """The detection log, validated and projected onto its six columns."""
    return conform(spark.read.parquet(path), DETECTIONS_SCHEMA, "detections")


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """The location dimension, validated.

    Without a ``load_seq`` column the load order is the file order: files by
    path, then rows by their position in the file, so a later row for an id
    replaces an earlier one just as a later load would.
    """
    raw = spark.read.parquet(path)
    if "load_seq" in raw.columns:
        return conform(raw, LOCATIONS_SCHEMA, "locations")
    return conform(with_file_order(raw, "load_seq"), LOCATIONS_SCHEMA, "locations")


def with_file_order(df: DataFrame, name: str) -> DataFrame:
    """Add a 64-bit column ``name`` that grows with (file path, row position in file).

    Files are numbered by sorting their distinct paths (one row per file, a
    small table that is broadcast); the number goes to the high bits and the
    row index within the file to the low 40 bits.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("__file"),
                        F.col("_metadata.row_index").alias("__row"))
    files = located.select("__file").distinct()
    numbered = files.select(
        "__file", (F.row_number().over(Window.orderBy("__file")) - 1).cast("long").alias("__file_number")
    )
    joined = located.join(F.broadcast(numbered), on="__file")
    order = F.shiftleft(F.col("__file_number"), 40) + F.col("__row")
    return joined.select(*df.columns, order.alias(name))


def read_location_updates(spark: SparkSession, path: str) -> DataFrame:
    """The location change feed, validated."""
    return conform(spark.read.parquet(path), LOCATION_UPDATES_SCHEMA, "location_updates")


def detections_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_detections(spark, table_path(tables_dir, "detections"))


def locations_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_locations(spark, table_path(tables_dir, "locations"))


def location_updates_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_location_updates(spark, table_path(tables_dir, "location_updates"))


def region_tree_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(tables_dir, "region_tree")), REGION_TREE_SCHEMA, "region_tree")


def location_regions_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(tables_dir, "location_regions")), LOCATION_REGIONS_SCHEMA, "location_regions")
