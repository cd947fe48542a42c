"""The daily ranking as a table partitioned by detection date.

A run recomputes some days from the full log and replaces just those date
partitions; days outside its range keep what earlier runs wrote. A recomputed
day without any rows left is replaced by one row of nulls, which readers skip.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import ITEM, LOCATION_ID
from sightline.operators.dedupe import surviving_columns
from sightline.operators.timeseries import daily_top_items
from sightline.sources.storage import staged, write_partitions_replacing


def daily_ranking(detections: DataFrame, x: int = 10, first_day: str | None = None,
                  last_day: str | None = None) -> DataFrame:
    """Daily top ``x`` per location, restricted to [first_day, last_day] when given.

    The day filter applies after deduplication, so which copy of an id
    survives never depends on the days being recomputed.
    """
    deduped = surviving_columns(detections, [LOCATION_ID, ITEM, "detected_at"])
    ranking = daily_top_items(deduped, x)
    return _between(ranking, first_day, last_day)


def _between(rows: DataFrame, first_day: str | None, last_day: str | None) -> DataFrame:
    if first_day is not None:
        rows = rows.where(F.col("detection_date") >= F.to_date(F.lit(first_day)))
    if last_day is not None:
        rows = rows.where(F.col("detection_date") <= F.to_date(F.lit(last_day)))
    return rows


def _stored_days(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("item_rank int, detection_date date").parquet(path).select("detection_date").distinct()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


def write_daily_ranking(spark: SparkSession, detections: DataFrame, path: str, x: int = 10,
                        first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Write the daily ranking partitioned by ``detection_date``, replacing only its days."""
    with staged(daily_ranking(detections, x, first_day, last_day), "daily-ranking") as ranking:
        stored = _stored_days(spark, path)
        if stored is not None:
            emptied = _between(stored, first_day, last_day).join(ranking, "detection_date", "left_anti")
            ranking = ranking.unionByName(emptied, allowMissingColumns=True)
        write_partitions_replacing(ranking, path, ["detection_date"])
    return spark.read.schema(ranking.schema).parquet(path).where("item_rank is not null").select(LOCATION_ID, "detection_date", "item_rank", ITEM, "item_count")
