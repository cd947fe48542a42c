"""Incremental maintenance: merging deliveries instead of recomputing history.

The stored deduplicated table is partitioned by ``delivery``: each delivery's
merge writes exactly one partition, the ids it inserted, with Spark's dynamic
partition overwrite. Applying a delivery again recomputes the same partition
(its own earlier rows are excluded from the "already stored" side), and a
merge stopped part-way leaves either the old or the complete new partition,
so every id is stored once whatever happens.

Counts follow the same pattern: the counts of the rows a delivery inserted are
stored as that delivery's partition of the counts table, and the current
counts are their sum. Re-counting a delivery overwrites its own partition, so
no id is ever counted twice.

Every delivery adds files to both tables. :func:`compact` writes them anew as files of
even size, whatever the number of deliveries, and makes the new version current in one
step. Later merges add to that version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import (
    DETECTION_COLUMNS,
    ITEM,
    LOCATION_ID,
    LOCATION_NAME,
    SURVIVOR_ORDER,
    location_label,
    nulls_last_key,
)
from sightline.operators.aggregate import count_items
from sightline.operators.dedupe import dedupe_detections
from sightline.operators.lookup import lookup_location_names
from sightline.operators.ranking import RANK, top_items
from sightline.sources.storage import hadoop_path, note_made, remove_made, write_partitions_replacing, write_replacing
from sightline.sources.versions import current_folder, free_folder, make_current

DELIVERY = "delivery"
# Delivery ids are text: named here, Spark does not take them for numbers or dates.
STORED_SCHEMA = """detection_oid bigint, geographical_location_oid bigint, item_name string,
    detected_at timestamp, received_at timestamp, confidence double, first_delivery string, delivery string"""
COUNTS_SCHEMA = "geographical_location_oid bigint, item_name string, item_count bigint, last_delivery string, delivery string"
# The partition of compacted rows, whose own deliveries are in a column.
COMPACTED = "compacted"
# About how large the files of compacted detections are.
FILE_BYTES = 64 << 20


def _folder(spark: SparkSession, path: str) -> str:
    """Where the table's partitions lie: in its current version, or in ``path`` before it was ever compacted."""
    return current_folder(spark, path) or path


def _write_delivery(rows: DataFrame, path: str, delivery_id: str) -> None:
    if delivery_id == COMPACTED:
        raise ValueError(f"'{COMPACTED}' cannot be a delivery's id")
    folder = _folder(rows.sparkSession, path)
    write_partitions_replacing(rows.withColumn(DELIVERY, F.lit(delivery_id)), folder, [DELIVERY])
    note_made(f"{folder}/{DELIVERY}={delivery_id}")


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(_folder(spark, path))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def _best_unstored(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """The best copy of each id that ``stored`` lacks. Of stored rows only the id is read and shuffled."""
    copies = delivery.select("detection_oid", nulls_last_key(SURVIVOR_ORDER).alias("__copy"))
    rows = copies.unionByName(stored.select("detection_oid"), allowMissingColumns=True)
    per_id = rows.groupBy("detection_oid").agg(F.min("__copy").alias("__best"), F.bool_or(F.col("__copy").isNull()).alias("__stored"))
    return per_id.where(~F.col("__stored")).select("detection_oid", *[F.col(f"__best.{c}").alias(c) for c in SURVIVOR_ORDER])


def merge_new_detections(spark: SparkSession, table_path: str, delivery: DataFrame, delivery_id: str) -> DataFrame:
    """Insert-only merge of a delivery into the stored deduplicated detections.

    The delivery is deduplicated with the usual survivor order; only ids the
    table does not hold yet are inserted, so stored rows are
    never replaced, not even by conflicting later copies. Returns the stored table.
    """
    stored = _read_if_present(spark, table_path)
    if stored is None:
        best = dedupe_detections(delivery.select(*DETECTION_COLUMNS))
    else:
        best = _best_unstored(delivery, stored.where(F.col(DELIVERY) != F.lit(delivery_id)))
    _write_delivery(best, table_path, delivery_id)
    return stored_detections(spark, table_path)


def stored_detections(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored deduplicated detections, without the delivery column."""
    return spark.read.schema(STORED_SCHEMA).parquet(_folder(spark, table_path)).select(*DETECTION_COLUMNS)


def count_delivery(spark: SparkSession, table_path: str, counts_path: str, delivery_id: str) -> DataFrame:
    """Store the per-(location, item) counts of the ids one delivery inserted; return current counts."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(_folder(spark, table_path))
    inserted = stored.where(F.col(DELIVERY) == F.lit(delivery_id))
    _write_delivery(count_items(inserted.select(LOCATION_ID, ITEM)), counts_path, delivery_id)
    return current_counts(spark, counts_path)


def _latest(delivery: Column) -> Column:
    """The latest of several deliveries: the largest number, or without numbers the last text."""
    return F.max(F.struct(delivery.try_cast("bigint").alias("number"), delivery.alias("delivery")))["delivery"]


def counts_with_deliveries(spark: SparkSession, counts_path: str) -> DataFrame:
    """Counts of the whole stored table, with the ``last_delivery`` that added to each."""
    deltas = spark.read.schema(COUNTS_SCHEMA).parquet(_folder(spark, counts_path))
    return deltas.groupBy(LOCATION_ID, ITEM).agg(
        F.sum("item_count").cast("bigint").alias("item_count"),
        _latest(F.coalesce("last_delivery", DELIVERY)).alias("last_delivery"))


def current_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Counts of the whole stored table: the per-delivery counts summed."""
    return counts_with_deliveries(spark, counts_path).drop("last_delivery")


def _replace_compacted(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as the only partition of a new version, then drop what it replaces."""
    spark, before, after = rows.sparkSession, _folder(rows.sparkSession, path), free_folder(rows.sparkSession, path)
    rows.withColumn(DELIVERY, F.lit(COMPACTED)).write.mode("overwrite").partitionBy(DELIVERY).parquet(after)
    note_made(after)
    make_current(spark, path, after)
    if before == path:
        for version in (f"{path}/{DELIVERY}={d[0]}" for d in _partitions(spark, path)):
            remove_made(spark, version)
    else:
        remove_made(spark, before)


def _files_needed(spark: SparkSession, path: str) -> int:
    """How many files of ``FILE_BYTES`` the table's present files fill."""
    folder, system = hadoop_path(spark, _folder(spark, path))
    return -(-system.getContentSummary(folder).getLength() // FILE_BYTES) or 1


def _partitions(spark: SparkSession, path: str) -> list[tuple[str]]:
    """The deliveries that have a partition in ``path`` itself: one short row each."""
    try:
        rows = spark.read.schema(f"{DELIVERY} string").option("basePath", path).parquet(f"{path}/{DELIVERY}=*")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):  # nothing was stored before the first compaction
            return []
        raise
    return rows.select(DELIVERY).distinct().collect()


def compact(spark: SparkSession, table_path: str, counts_path: str) -> None:
    """Compact the stored detections and their counts, without changing what readers see.

    The detections come first and the counts are made from them, so a delivery that was
    merged but not yet counted is counted now. A compaction that stops leaves each table
    in its old or its new version, both complete; run it again before the next
    delivery. Replaced files that this process wrote are removed at once. Those of
    earlier processes stay: a replaced version until the next compaction writes over it,
    and the first partitions, from before the table had versions, until someone removes them.
    """
    stored = spark.read.schema(STORED_SCHEMA).parquet(_folder(spark, table_path))
    # Small files are read together and written as one, so no row is shuffled.
    _replace_compacted(stored.withColumn("first_delivery", F.coalesce("first_delivery", DELIVERY))
                       .coalesce(_files_needed(spark, table_path)), table_path)
    stored = spark.read.schema(STORED_SCHEMA).parquet(_folder(spark, table_path))
    # Counted by delivery first: the latest text is then sought among few rows, not by sorting all of them.
    by_delivery = stored.groupBy(LOCATION_ID, ITEM, "first_delivery").agg(F.count(F.lit(1)).alias("item_count"))
    # Rebalanced rows are written as files of Spark's advisory partition size.
    _replace_compacted(by_delivery.groupBy(LOCATION_ID, ITEM).agg(
        F.sum("item_count").alias("item_count"), _latest(F.col("first_delivery")).alias("last_delivery")).hint("rebalance"), counts_path)


def refresh_top_items(spark: SparkSession, counts_path: str, locations: DataFrame, output_path: str,
                      x: int = 10) -> DataFrame:
    """Rank the current counts, attach labels, overwrite the ranking output and read it back."""
    top = top_items(current_counts(spark, counts_path), x)
    named = lookup_location_names(top, locations)
    write_replacing(named.select(location_label().alias(LOCATION_NAME), RANK, ITEM), output_path)
    return spark.read.parquet(output_path)
