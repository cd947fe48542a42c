"""Data-quality reports on the raw detection log and the location dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.columns import (
    DETECTION_COLUMNS,
    ITEM,
    LOCATION_ID,
    LOCATION_NAME,
    nulls_last_key,
    utc_instant,
)
from sightline.functions.text import fold_item_name
from sightline.operators.lookup import broadcast_if_small, collapse_locations

# Detection times before this UTC date come from reset device clocks.
EARLIEST_PLAUSIBLE_DETECTION = "2000-01-01"


def reject_reason() -> F.Column:
    """Why a raw detection row is unusable, or NULL for a clean row."""
    blank_item = F.col(ITEM).isNull() | F.col(ITEM).rlike(r"(?U)^\s*$")
    bad_confidence = F.col("confidence").isNotNull() & (
        (F.col("confidence") < F.lit(0.0)) | (F.col("confidence") > F.lit(1.0))
    )
    bad_detected_at = (
        F.col("detected_at").isNull()
        | (F.col("detected_at") < utc_instant(EARLIEST_PLAUSIBLE_DETECTION))
        | (F.col("detected_at") > F.col("received_at"))
    )
    return (F.when(F.col("detection_oid").isNull(), F.lit("null_detection_oid"))
            .when(F.col(LOCATION_ID).isNull(), F.lit("null_location"))
            .when(blank_item, F.lit("null_item"))
            .when(bad_confidence, F.lit("bad_confidence"))
            .when(bad_detected_at, F.lit("bad_detected_at")))


def tag_invalid_detections(detections: DataFrame) -> DataFrame:
    """Every input row, repeats kept, with ``reject_reason`` (NULL means clean)."""
    return detections.select(*DETECTION_COLUMNS, reject_reason().alias("reject_reason"))


def write_quarantine(detections: DataFrame, path: str) -> None:
    """Split the log in one pass into ``path/outcome=clean`` and ``path/outcome=quarantine``.

    Each row is written exactly once, to one of the two tables; quarantined
    rows keep their reason for review.
    """
    tagged = tag_invalid_detections(detections)
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    tagged.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Both tables of :func:`write_quarantine`, with ``outcome``; either may be empty."""
    columns = "detection_oid long, geographical_location_oid long, item_name string, detected_at timestamp, received_at timestamp"
    return spark.read.schema(f"{columns}, confidence double, reject_reason string, outcome string").parquet(path)


def duplicate_detection_report(detections: DataFrame) -> DataFrame:
    """Detection ids delivered more than once: copies, distinct rows, conflict flag, arrival span.

    Exact replays are combined first (one row per distinct whole row), so a
    hot id's replays shrink on the map side before they meet in one group.
    """
    whole_rows = detections.groupBy(*DETECTION_COLUMNS).agg(
        F.count(F.lit(1)).alias("__copies")
    )
    per_id = whole_rows.groupBy("detection_oid").agg(
        F.sum("__copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct(F.struct(LOCATION_ID, ITEM)).alias("__pairs"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "detection_oid", "copies", "distinct_rows", (F.col("__pairs") > 1).alias("is_conflicting"),
        "first_received", "last_received",
    )


def conflicting_detection_ids(detections: DataFrame) -> DataFrame:
    """Competing (location, item) versions of ids whose copies disagree, marking the survivor.

    Copies are first combined per (id, location, item) on the map side; the
    window per id then sees one row per distinct version, so even an id with
    millions of replays holds only its few versions in one task.
    """
    pairs = detections.groupBy("detection_oid", LOCATION_ID, ITEM).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_id = Window.partitionBy("detection_oid")
    flagged = pairs.select(
        "*",
        F.count(F.lit(1)).over(per_id).alias("__pairs"),
        F.min(nulls_last_key([LOCATION_ID, ITEM])).over(per_id).alias("__best"),
    ).where(F.col("__pairs") > 1)
    survivor = (F.col(LOCATION_ID).eqNullSafe(F.col(f"__best.{LOCATION_ID}"))
                & F.col(ITEM).eqNullSafe(F.col(f"__best.{ITEM}")))
    return flagged.select("detection_oid", LOCATION_ID, ITEM, "copies", survivor.alias("is_survivor"))


def unknown_location_report(deduped: DataFrame, locations: DataFrame, updates: DataFrame) -> DataFrame:
    """Location ids of deduplicated detections absent from the dimension, with traffic and pending adds."""
    per_location = deduped.groupBy(LOCATION_ID).agg(
        F.count(F.lit(1)).alias("detections"), F.min("received_at").alias("first_received")
    )
    known = broadcast_if_small(locations.select(LOCATION_ID).distinct())
    unknown = per_location.join(known, on=LOCATION_ID, how="left_anti")
    pending = broadcast_if_small(
        updates.select(LOCATION_ID).distinct().withColumn("in_updates", F.lit(True))
    )
    joined = unknown.join(pending, on=LOCATION_ID, how="left")
    return joined.select(
        LOCATION_ID, "detections", "first_received", F.coalesce("in_updates", F.lit(False)).alias("in_updates")
    )


def idle_locations(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Dimension ids that never occur in any detection row, with their current name."""
    seen = detections.select(LOCATION_ID).distinct()
    return collapse_locations(locations).join(seen, on=LOCATION_ID, how="left_anti").select(
        LOCATION_ID, LOCATION_NAME
    )


def location_dimension_issues(locations: DataFrame) -> DataFrame:
    """Dimension ids loaded more than once, with a NULL current name, or sharing their name."""
    loads = locations.groupBy(LOCATION_ID).agg(F.count(F.lit(1)).alias("load_rows"))
    current = collapse_locations(locations)
    name_users = current.where(F.col(LOCATION_NAME).isNotNull()).groupBy(LOCATION_NAME).agg(
        F.count(F.lit(1)).alias("__ids")
    )
    joined = loads.join(current, on=LOCATION_ID).join(name_users, on=LOCATION_NAME, how="left")
    flagged = joined.select(
        LOCATION_ID, "load_rows",
        F.col(LOCATION_NAME).isNull().alias("null_name"),
        F.coalesce(F.col("__ids") > 1, F.lit(False)).alias("shared_name"),
    )
    return flagged.where((F.col("load_rows") > 1) | F.col("null_name") | F.col("shared_name"))


def item_name_variants(counts: DataFrame) -> DataFrame:
    """Spellings that fold to the same name, with the deduplicated rows of each spelling.

    ``counts`` are per (location, item) counts; they are summed per spelling
    first, so folding runs once per distinct spelling.
    """
    spellings = counts.where(F.col(ITEM).isNotNull()).groupBy(ITEM).agg(
        F.sum("item_count").cast("bigint").alias("detections")
    )
    folded = spellings.withColumn("normalized_item", fold_item_name(ITEM))
    shared = folded.groupBy(F.col("normalized_item").alias("__folded")).agg(
        F.count(F.lit(1)).alias("__spellings")
    ).where(F.col("__spellings") > 1)
    joined = folded.join(shared, F.col("normalized_item") == F.col("__folded"), "inner")
    return joined.select("normalized_item", ITEM, "detections")
