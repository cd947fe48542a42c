"""Streaming maintenance of the deduplicated detections and everything derived from them.

The stream itself keeps no state. For each micro-batch a ``foreachBatch`` sink

1. deduplicates the arriving rows, looks their ids up in the change log, and
   writes the ids whose best copy so far has just arrived as the log's partition
   ``batch=<id>``, each with the copy it replaces (the same survivor rule as the
   batch deduplication; no clock is involved),
2. applies that partition as signed changes to the counts per (location, item):
   +1 for a new best copy and -1 for a replaced one,
3. adds the same changes of on-time rows per (location, item, UTC hour) as a
   partition of the hourly counts, which readers sum,
4. republishes the current ranking and shortfall alerts from the counts.

There are nearly as many hours of items as detections, so a batch writes only the
hours that it changes. The far fewer counts per item live in two snapshot slots: batch ``b`` reads slot ``(b - 1) % 2``,
adds its changes and overwrites slot ``b % 2``, so a batch costs as much as
the current counts, not their history. Every write replaces exactly what its
batch id owns (a partition or a slot), and Spark replays an unfinished
batch with the same id and rows after a restart, so stops and
restarts neither lose nor double any id. Readers take the slot with the
larger batch id; while one slot is rewritten the other still holds the
previous batch's complete counts.

Each batch reads the change log once. The log and the hourly changes grow with
every improved or new id; :func:`compact_tables` reduces all but their last batch
to one row per id or hour while the stream is stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sightline.functions.columns import (
    DETECTION_COLUMNS,
    ITEM,
    LOCATION_ID,
    LOCATION_NAME,
    SURVIVOR_ORDER,
    location_label,
    nulls_last_key,
    seconds_between,
    shortfall_message,
    utc_hour,
)
from sightline.operators.coverage import location_coverage
from sightline.operators.dedupe import keep_first_per_key
from sightline.operators.lookup import lookup_location_names
from sightline.operators.ranking import RANK, top_items
from sightline.sources.storage import write_partitions_replacing, write_replacing
from sightline.sources.tables import DETECTIONS_SCHEMA, conform

BATCH = "batch"
REPLACED = "replaced"
SLOT = "slot"
ON_TIME_SECONDS = 2 * 3600.0

DETECTIONS_STRUCT = T.StructType([T.StructField(f.name, f.target, True) for f in DETECTIONS_SCHEMA])
COPY_STRUCT = T.StructType([DETECTIONS_STRUCT[c] for c in SURVIVOR_ORDER])
HOUR_KEYS = [LOCATION_ID, ITEM, "window_start"]
HOURLY_STRUCT = T.StructType([DETECTIONS_STRUCT[LOCATION_ID], DETECTIONS_STRUCT[ITEM], T.StructField("window_start", T.TimestampType()),
                              T.StructField("item_count", T.LongType()), T.StructField(BATCH, T.LongType())])
LOG_STRUCT = T.StructType([*DETECTIONS_STRUCT.fields, T.StructField(REPLACED, COPY_STRUCT), T.StructField(BATCH, T.LongType())])


def detection_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Detection Parquet files arriving in ``landing_path``, as a validated stream."""
    reader = spark.readStream.schema(DETECTIONS_STRUCT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(landing_path), DETECTIONS_SCHEMA, "detections")


def _first_by(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row of each key that is first by ``order``, NULLs last. Each task passes on one row per key."""
    window = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_last(c) for c in order])
    return rows.withColumn("__place", F.row_number().over(window)).where("__place = 1").drop("__place")


def improved_copies(arrived: DataFrame, logged: DataFrame) -> DataFrame:
    """The ids whose best copy is in ``arrived`` and not in ``logged``, with the ``replaced`` copy if there is one.

    Both tables may hold an id several times. Only ``arrived`` is deduplicated: the
    far longer ``logged`` is joined to it as it is, so most of its rows match nothing
    and are dropped before any copies are compared.
    """
    # NULL is an id like any other; as two plain columns it can be joined and grouped in one partitioning.
    keys = {"__id": F.coalesce("detection_oid", F.lit(0)), "__no_id": F.col("detection_oid").isNull()}
    earlier = [f"__old_{c}" for c in SURVIVOR_ORDER]
    best = _first_by(arrived.select("detection_oid", *SURVIVOR_ORDER).withColumns(keys), list(keys), SURVIVOR_ORDER)
    old = logged.withColumns(keys).select(*keys, *[F.col(c).alias(o) for c, o in zip(SURVIVOR_ORDER, earlier)], F.lit(True).alias("__known"))
    per_id = _first_by(best.join(old, list(keys), "left"), list(keys), earlier)
    known = F.col("__known").isNotNull()
    improved = per_id.where(~known | (nulls_last_key(SURVIVOR_ORDER) < nulls_last_key(earlier)))
    replaced = F.when(known, F.struct(*[F.col(o).alias(c) for c, o in zip(SURVIVOR_ORDER, earlier)]))
    return improved.select("detection_oid", *SURVIVOR_ORDER, replaced.alias(REPLACED))


@dataclass(frozen=True)
class DetectionTables:
    """Folders of the tables a detection stream maintains, all under one root."""

    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/detections_log"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def hourly_counts(self) -> str:
        return f"{self.root}/hourly_counts"

    @property
    def ranking(self) -> str:
        return f"{self.root}/ranking"

    @property
    def alerts(self) -> str:
        return f"{self.root}/shortfall_alerts"


def _signed_changes(log: DataFrame) -> DataFrame:
    """Rows of the change log as changes of the counts: +1 for each new copy, -1 for each replaced one."""
    new = log.select(*SURVIVOR_ORDER, F.lit(1).cast("bigint").alias("item_count"))
    old = log.where(F.col(REPLACED).isNotNull()).select(f"{REPLACED}.*", F.lit(-1).cast("bigint").alias("item_count"))
    return new.unionByName(old)


def _on_time(rows: DataFrame) -> DataFrame:
    delay = seconds_between("detected_at", "received_at")
    return rows.where(F.col("detected_at").isNotNull() & (delay <= F.lit(ON_TIME_SECONDS)))


class DetectionSink:
    """``foreachBatch`` sink that maintains :class:`DetectionTables`."""

    def __init__(self, tables: DetectionTables, locations: DataFrame, x: int = 10):
        self.tables = tables
        self.locations = locations
        self.x = x

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        tables = self.tables
        earlier = _log(spark, tables).where(F.col(BATCH) < batch_id) if batch_id > 0 else updates.where(F.lit(False))
        write_partitions_replacing(improved_copies(updates, earlier).withColumn(BATCH, F.lit(batch_id)), tables.log, [BATCH])
        changes = _signed_changes(_log(spark, tables).where(F.col(BATCH) == batch_id))
        counts = _advance(spark, tables.counts, changes, [LOCATION_ID, ITEM], batch_id)
        hours = _summed(_on_time(changes).withColumn("window_start", utc_hour("detected_at")), HOUR_KEYS)
        hours.write.mode("overwrite").parquet(f"{tables.hourly_counts}/{BATCH}={batch_id}")
        write_replacing(ranking_from_counts(counts, self.locations, self.x), tables.ranking)
        write_replacing(alerts_from_counts(counts, self.locations, self.x), tables.alerts)


def _log(spark: SparkSession, tables: DetectionTables) -> DataFrame:
    """The change log; its schema is given, since a log without rows has no files."""
    return spark.read.schema(LOG_STRUCT).parquet(tables.log)


def _hourly_changes(spark: SparkSession, tables: DetectionTables) -> DataFrame:
    """What each batch added to the hourly counts."""
    return spark.read.schema(HOURLY_STRUCT).parquet(tables.hourly_counts)


def _summed(changes: DataFrame, keys: list[str]) -> DataFrame:
    return changes.groupBy(*keys).agg(F.sum("item_count").cast("bigint").alias("item_count"))


def _slot(root: str, batch_id: int) -> str:
    return f"{root}/{SLOT}={batch_id % 2}"


def _advance(spark: SparkSession, root: str, changes: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
    """Write the counts after ``batch_id`` into its slot and return them read back.

    Counts that fell to zero stay as rows, so that a slot is never mistaken for
    an older one because it is empty; readers leave them out. A missing slot of
    the batch before is an error.
    """
    delta = changes.select(*keys, "item_count")
    if batch_id > 0:
        delta = delta.unionByName(spark.read.parquet(_slot(root, batch_id - 1)).select(*keys, "item_count"))
    # The slot is not read here, and the other one stays complete: no staged copy is needed.
    _summed(delta, keys).withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").parquet(_slot(root, batch_id))
    return spark.read.parquet(_slot(root, batch_id)).where("item_count > 0").select(*keys, "item_count")


def start_detection_stream(stream: DataFrame, tables: DetectionTables, locations: DataFrame,
                           checkpoint_path: str, x: int = 10, available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``tables`` from ``stream``; progress is kept at ``checkpoint_path``."""
    writer = (stream.writeStream
              .foreachBatch(DetectionSink(tables, locations, x))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_detections(spark: SparkSession, tables: DetectionTables) -> DataFrame:
    """The deduplicated table: for every id the best copy in the change log."""
    log = _log(spark, tables).select(*DETECTION_COLUMNS)
    return keep_first_per_key(log, "detection_oid", list(SURVIVOR_ORDER))


def current_counts(spark: SparkSession, tables: DetectionTables) -> DataFrame:
    """Per-(location, item) counts of the deduplicated table."""
    slots = spark.read.parquet(tables.counts)
    latest = slots.agg(F.max(BATCH)).scalar()
    return slots.where((F.col(BATCH) == latest) & (F.col("item_count") > 0)).select(LOCATION_ID, ITEM, "item_count")


def current_hourly_counts(spark: SparkSession, tables: DetectionTables) -> DataFrame:
    """Per-(location, item, UTC hour) counts of on-time deduplicated rows."""
    return _summed(_hourly_changes(spark, tables), HOUR_KEYS).where("item_count > 0")


def ranking_from_counts(counts: DataFrame, locations: DataFrame, x: int = 10) -> DataFrame:
    """The named top-``x`` ranking from per-(location, item) counts."""
    named = lookup_location_names(top_items(counts, x), locations)
    return named.select(location_label().alias(LOCATION_NAME), RANK, ITEM)


def alerts_from_counts(counts: DataFrame, locations: DataFrame, x: int = 10) -> DataFrame:
    """Locations below ``x`` distinct items, with the shortfall message."""
    coverage = location_coverage(counts, x).where(F.col("is_short"))
    named = lookup_location_names(coverage, locations)
    return named.select(LOCATION_ID, "distinct_items", shortfall_message(x).alias("message"))


def late_rows(stream: DataFrame, limit_seconds: float = ON_TIME_SECONDS) -> DataFrame:
    """Rows too late (or undated) for the hourly windows, with their delay in seconds."""
    delay = F.when(F.col("detected_at").isNotNull(), seconds_between("detected_at", "received_at"))
    late = F.col("detected_at").isNull() | (delay > F.lit(limit_seconds))
    return stream.where(late).select(*DETECTION_COLUMNS, delay.alias("delay_seconds"))


def start_late_quarantine(stream: DataFrame, path: str, checkpoint_path: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append late rows to a Parquet table; the file sink's commit log writes each row once."""
    writer = (late_rows(stream).writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COMPACTED_BATCH = -1


def compact_tables(spark: SparkSession, source: DetectionTables, target: DetectionTables) -> DetectionTables:
    """Copy a stopped stream's tables into ``target`` with the earlier changes reduced to one row per id or hour.

    Reduced changes are stored as batch ``-1``, an id no micro-batch uses, so
    look-ups of earlier versions still find every id. The last batch keeps its
    own partitions, since the stream may replay it. Both count
    slots are copied as they are. Restart the stream with ``target`` and the
    same checkpoint; ``source`` is left untouched.
    """
    log = _log(spark, source)
    last = log.agg(F.max(BATCH)).scalar()
    earlier = keep_first_per_key(log.where(F.col(BATCH) < last).select(*DETECTION_COLUMNS), "detection_oid", list(SURVIVOR_ORDER))
    compacted = earlier.withColumn(BATCH, F.lit(COMPACTED_BATCH).cast("long"))
    write_partitions_replacing(log.where(F.col(BATCH) == last).unionByName(compacted, allowMissingColumns=True), target.log, [BATCH])
    hourly = _hourly_changes(spark, source)
    last_hourly = hourly.agg(F.max(BATCH)).scalar()
    hours = _summed(hourly.where(F.col(BATCH) < last_hourly), HOUR_KEYS).withColumn(BATCH, F.lit(COMPACTED_BATCH).cast("long"))
    write_partitions_replacing(hourly.where(F.col(BATCH) == last_hourly).unionByName(hours), target.hourly_counts, [BATCH])
    spark.read.parquet(source.counts).write.mode("overwrite").partitionBy(SLOT).parquet(target.counts)
    for folder in ("ranking", "alerts"):
        write_replacing(spark.read.parquet(getattr(source, folder)), getattr(target, folder))
    return target
