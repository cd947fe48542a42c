"""Counts over time: hourly and daily buckets and a seven-day rolling window.

Buckets are computed from epoch microseconds, so they are UTC buckets no
matter what the session time zone is. Rows with NULL ``detected_at`` are left
out of every time series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.columns import ITEM, LOCATION_ID, item_order, utc_date, utc_hour
from sightline.operators.ranking import top_k_per_group


def hourly_item_counts(deduped: DataFrame) -> DataFrame:
    """Rows per (location, item, UTC hour); hours without rows have no row."""
    dated = deduped.where(F.col("detected_at").isNotNull())
    return dated.groupBy(LOCATION_ID, ITEM, utc_hour("detected_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("item_count")
    )


def daily_item_counts(deduped: DataFrame) -> DataFrame:
    """Rows per (location, UTC detection date, item)."""
    dated = deduped.where(F.col("detected_at").isNotNull())
    return dated.groupBy(LOCATION_ID, utc_date("detected_at").alias("detection_date"), ITEM).agg(
        F.count(F.lit(1)).alias("item_count")
    )


def daily_top_items(deduped: DataFrame, x: int = 10) -> DataFrame:
    """Each (location, day)'s ``x`` most detected items, ranked from 1."""
    counts = daily_item_counts(deduped)
    top = top_k_per_group(counts, [LOCATION_ID, "detection_date"], item_order(), x, spread_by=[ITEM])
    return top.select(LOCATION_ID, "detection_date", "item_rank", ITEM, "item_count")


def rolling_item_counts(deduped: DataFrame, days: int = 7) -> DataFrame:
    """Per (location, item, day with rows): that day's count and the ``days``-day trailing sum.

    Rows are first reduced to one per (location, item, day), so the window
    partition of even the hottest pair holds at most one row per day.
    """
    daily = daily_item_counts(deduped).withColumnRenamed("detection_date", "day")
    day_number = F.unix_date(F.col("day"))
    trailing = (Window.partitionBy(LOCATION_ID, ITEM).orderBy(day_number)
                .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select(
        LOCATION_ID, ITEM, "day",
        F.col("item_count").alias("count_day"),
        F.sum("item_count").over(trailing).cast("bigint").alias(f"count_{days}d"),
    )
