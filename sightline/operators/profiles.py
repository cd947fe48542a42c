"""Descriptive reports over locations and items.

Each report aggregates with built-in functions only. Wherever a per-location
total is needed next to per-item rows, it is computed as its own (map-side
combined) aggregate and joined back, instead of a whole-location window that
would hold a hot location's items in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.columns import ITEM, LOCATION_ID, seconds_between, utc_date, utc_instant
from sightline.operators.ranking import RANK, rank_within, top_k_per_group


def _null_as_value(column: str) -> F.Column:
    """1 when the group has a NULL in ``column``, else 0; added to a distinct count
    it makes NULL count as one more value."""
    return F.max(F.when(F.col(column).isNull(), 1).otherwise(0))


def item_share_per_location(counts: DataFrame) -> DataFrame:
    """Each item's share of its location's deduplicated detections."""
    totals = counts.groupBy(F.col(LOCATION_ID).alias("__location")).agg(
        F.sum("item_count").cast("bigint").alias("location_total")
    )
    joined = counts.join(totals, F.col(LOCATION_ID).eqNullSafe(F.col("__location")), "inner")
    return joined.select(
        LOCATION_ID, ITEM, "item_count", "location_total",
        (F.col("item_count") / F.col("location_total")).alias("share"),
    )


def rare_items_per_location(counts: DataFrame, x: int = 10) -> DataFrame:
    """Each location's ``x`` least detected items, ranked from 1."""
    order = [F.col("item_count").asc(), F.col(ITEM).asc_nulls_last()]
    top = top_k_per_group(counts, LOCATION_ID, order, x, spread_by=[ITEM])
    return top.select(LOCATION_ID, ITEM, "item_count", RANK)


def global_top_items(counts: DataFrame, x: int = 10) -> DataFrame:
    """The ``x`` most detected items over all locations.

    Counts are summed per item first; the final ordering sees one row per item
    and keeps ``x`` of them with a global top-k (a per-task partial sort).
    """
    per_item = counts.groupBy(ITEM).agg(F.sum("item_count").cast("bigint").alias("item_count"))
    top = per_item.orderBy(F.col("item_count").desc(), F.col(ITEM).asc_nulls_last()).limit(max(x, 0))
    ranked = rank_within(top.withColumn("__all", F.lit(0)), "__all",
                         [F.col("item_count").desc(), F.col(ITEM).asc_nulls_last()])
    return ranked.select(RANK, ITEM, "item_count")


def top_locations_per_item(counts: DataFrame, x: int = 10) -> DataFrame:
    """For each item, the ``x`` locations where it is detected most, ranked from 1."""
    order = [F.col("item_count").desc(), F.col(LOCATION_ID).asc_nulls_last()]
    top = top_k_per_group(counts, ITEM, order, x, rank_col="location_rank", spread_by=[LOCATION_ID])
    return top.select(ITEM, "location_rank", LOCATION_ID, "item_count")


def first_and_last_sightings(deduped: DataFrame) -> DataFrame:
    """Per (location, item): count and earliest and latest non-NULL ``detected_at``."""
    return deduped.groupBy(LOCATION_ID, ITEM).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.min("detected_at").alias("first_seen"),
        F.max("detected_at").alias("last_seen"),
    )


def location_activity(deduped: DataFrame) -> DataFrame:
    """Per detected location: rows, distinct items, first and last sighting, active days.

    Rows are first reduced to one per (location, item, day), which keeps the
    distinct counts that follow small even for a hot location.
    """
    per_item_day = deduped.groupBy(
        LOCATION_ID, ITEM, utc_date("detected_at").alias("__day")
    ).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min("detected_at").alias("__first"),
        F.max("detected_at").alias("__last"),
    )
    return per_item_day.groupBy(LOCATION_ID).agg(
        F.sum("__rows").cast("bigint").alias("detections"),
        (F.countDistinct(ITEM) + _null_as_value(ITEM)).cast("bigint").alias("distinct_items"),
        F.min("__first").alias("first_seen"),
        F.max("__last").alias("last_seen"),
        F.countDistinct("__day").cast("bigint").alias("active_days"),
    )


def location_skew_report(detections: DataFrame, hot_share: float = 0.05) -> DataFrame:
    """Raw rows per location (repeats included), their share, and a hot flag.

    The grand total is a scalar subquery over the same aggregate, evaluated
    once and shared by every row.
    """
    per_location = detections.groupBy(LOCATION_ID).agg(F.count(F.lit(1)).alias("row_count"))
    total = per_location.agg(F.sum("row_count")).scalar()
    share = F.col("row_count") / total
    return per_location.select(
        LOCATION_ID, "row_count", share.alias("share"), (share >= F.lit(hot_share)).alias("is_hot")
    )


def detection_delay_stats(detections: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per location over all rows with a detection time: arrival delay min, max, mean, late rows."""
    dated = detections.where(F.col("detected_at").isNotNull())
    delay = seconds_between("detected_at", "received_at")
    return dated.withColumn("__delay", delay).groupBy(LOCATION_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("__delay").alias("min_delay"),
        F.max("__delay").alias("max_delay"),
        F.avg("__delay").alias("avg_delay"),
        F.count(F.when(F.col("__delay") > F.lit(late_seconds), 1)).alias("late_rows"),
    )


def late_detection_report(detections: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per (location, UTC arrival date): all rows, late rows and the largest delay."""
    delay = F.when(F.col("detected_at").isNotNull(), seconds_between("detected_at", "received_at"))
    rows = detections.select(LOCATION_ID, utc_date("received_at").alias("received_date"), delay.alias("__delay"))
    return rows.groupBy(LOCATION_ID, "received_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("__delay") > F.lit(late_seconds), 1)).alias("late_rows"),
        F.max("__delay").alias("max_delay_seconds"),
    )


def new_items_per_location(deduped: DataFrame, week_start: str, week_end: str) -> DataFrame:
    """Pairs first detected within [week_start, week_end), with their rows in that week."""
    start, end = utc_instant(week_start), utc_instant(week_end)
    in_week = (F.col("detected_at") >= start) & (F.col("detected_at") < end)
    per_pair = deduped.groupBy(LOCATION_ID, ITEM).agg(
        F.min("detected_at").alias("first_seen"),
        F.count(F.when(in_week, 1)).alias("detections_in_week"),
    )
    return per_pair.where((F.col("first_seen") >= start) & (F.col("first_seen") < end))


def rank_change_between_weeks(deduped: DataFrame, week_a: tuple[str, str], week_b: tuple[str, str],
                              x: int = 10) -> DataFrame:
    """Which items entered, left or stayed in each location's top ``x`` between two weeks."""

    def week_top(bounds: tuple[str, str], rank_col: str) -> DataFrame:
        start, end = utc_instant(bounds[0]), utc_instant(bounds[1])
        rows = deduped.where((F.col("detected_at") >= start) & (F.col("detected_at") < end))
        counts = rows.groupBy(LOCATION_ID, ITEM).agg(F.count(F.lit(1)).alias("item_count"))
        order = [F.col("item_count").desc(), F.col(ITEM).asc_nulls_last()]
        top = top_k_per_group(counts, LOCATION_ID, order, x, rank_col=rank_col, spread_by=[ITEM])
        return top.select(LOCATION_ID, ITEM, rank_col)

    a = week_top(week_a, "rank_a").select(
        F.col(LOCATION_ID).alias("__loc_a"), F.col(ITEM).alias("__item_a"), "rank_a"
    )
    b = week_top(week_b, "rank_b").select(
        F.col(LOCATION_ID).alias("__loc_b"), F.col(ITEM).alias("__item_b"), "rank_b"
    )
    keys = F.col("__loc_a").eqNullSafe(F.col("__loc_b")) & F.col("__item_a").eqNullSafe(F.col("__item_b"))
    in_a = F.col("rank_a").isNotNull()
    joined = a.join(b, keys, "full_outer").select(
        F.when(in_a, F.col("__loc_a")).otherwise(F.col("__loc_b")).alias(LOCATION_ID),
        F.when(in_a, F.col("__item_a")).otherwise(F.col("__item_b")).alias(ITEM),
        "rank_a", "rank_b",
    )
    status = (F.when(F.col("rank_a").isNotNull() & F.col("rank_b").isNotNull(), F.lit("stayed"))
              .when(F.col("rank_b").isNotNull(), F.lit("entered"))
              .otherwise(F.lit("left")))
    return joined.withColumn("status", status)


def location_hourly_profile(deduped: DataFrame) -> DataFrame:
    """Per location and UTC hour of day (0-23): deduplicated detections and their share of the location's.

    Shows when each camera site is busy; rows without a detection time are left out.
    """
    dated = deduped.where(F.col("detected_at").isNotNull())
    hour = F.pmod(F.floor(F.unix_micros("detected_at") / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    per_hour = dated.groupBy(LOCATION_ID, hour.alias("hour_of_day")).agg(F.count(F.lit(1)).alias("detections"))
    totals = per_hour.groupBy(F.col(LOCATION_ID).alias("__location")).agg(
        F.sum("detections").cast("bigint").alias("__total")
    )
    joined = per_hour.join(totals, F.col(LOCATION_ID).eqNullSafe(F.col("__location")), "inner")
    return joined.select(
        LOCATION_ID, "hour_of_day", "detections", (F.col("detections") / F.col("__total")).alias("share")
    )
