"""How many distinct items each detected location has, and the shortfall report.

A location short of the top-X size still gets all its items ranked; these
reports make the shortfall visible. Locations without detections never appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.columns import LOCATION_ID, shortfall_message
from sightline.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, lookup_location_names


def location_coverage(counts: DataFrame, x: int) -> DataFrame:
    """Per location: distinct items (NULL counts as one) and whether fewer than ``x``."""
    coverage = counts.groupBy(LOCATION_ID).agg(F.count(F.lit(1)).alias("distinct_items"))
    return coverage.withColumn("is_short", F.col("distinct_items") < F.lit(x))


def filter_short_locations(coverage: DataFrame) -> DataFrame:
    """The locations flagged short."""
    return coverage.where(F.col("is_short"))


def shortfall_report(coverage: DataFrame, locations: DataFrame, x: int,
                     max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """One warning per location with fewer than ``x`` distinct items; none when ``x <= 0``."""
    if x <= 0:
        coverage = coverage.where(F.lit(False))
    short = filter_short_locations(coverage).select(LOCATION_ID, "distinct_items")
    named = lookup_location_names(short, locations, max_broadcast_rows)
    return named.select(LOCATION_ID, "distinct_items", shortfall_message(x).alias("message"))
