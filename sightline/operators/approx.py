"""Approximate summaries with stated error bounds, all built-in sketch aggregates.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both combine on the map side, so their shuffles
carry one fixed-size sketch per group per map task whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.columns import ITEM, LOCATION_ID, seconds_between
from sightline.operators.aggregate import count_items
from sightline.operators.ranking import top_items

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates
# well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_items_per_location(detections: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL items per location id (NULL id being one location)."""
    return detections.groupBy(LOCATION_ID).agg(
        F.approx_count_distinct(ITEM, rsd).alias("estimated_items")
    )


def approx_distinct_locations_per_item(detections: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL location ids per item (NULL item being one item)."""
    return detections.groupBy(ITEM).agg(
        F.approx_count_distinct(LOCATION_ID, rsd).alias("estimated_locations")
    )


def approx_delay_quantiles(detections: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per location: rows with a detection time and approximate arrival-delay quantiles."""
    dated = detections.where(F.col("detected_at").isNotNull()).withColumn(
        "__delay", seconds_between("detected_at", "received_at")
    )
    summary = dated.groupBy(LOCATION_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("__delay", list(quantiles), accuracy).alias("__q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return summary.select(LOCATION_ID, "rows", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_items_per_location(pairs: DataFrame, x: int = 10) -> DataFrame:
    """Top ``x`` items per location with ``estimated_count`` inside the error budget.

    ``pairs`` holds one (location, item) row per deduplicated detection. The
    deduplication before this step is exact and is the dominant shuffle; once
    it is done, the map-side combined count per (location, item) ships at most
    one row per pair per map task, and the partial top-``x`` limit cuts each
    location before its final shuffle. The counts are therefore exact (zero
    error), which a sketch could not make cheaper here.
    """
    top = top_items(count_items(pairs), x)
    return top.select(LOCATION_ID, "item_rank", ITEM, F.col("item_count").alias("estimated_count"))
