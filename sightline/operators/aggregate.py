"""Counting deduplicated detections per (location, item).

Counts are 64-bit. Spark's hash aggregate combines on the map side, so a hot
location sends at most one row per item per map task into the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.columns import ITEM, LOCATION_ID


def count_items(deduped: DataFrame, keys: tuple[str, ...] = (LOCATION_ID, ITEM)) -> DataFrame:
    """Rows per distinct ``keys`` value; NULL is a value of its own in every key."""
    return deduped.groupBy(*keys).agg(F.count(F.lit(1)).alias("item_count"))


def count_items_salted(deduped: DataFrame, salts: int = 10,
                       keys: tuple[str, ...] = (LOCATION_ID, ITEM),
                       salt_source: str = "detection_oid") -> DataFrame:
    """The same counts as :func:`count_items`, computed in two stages.

    Stage one counts per (keys, salt), with the salt a hash of the detection
    id, so one hot (location, item) is spread over ``salts`` shuffle keys.
    Stage two sums the salted partial counts. Hashing the id, rather than
    drawing a random number, keeps every task retry routing rows the same way,
    so results never depend on ``salts``, retries or partitioning.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    salt = F.pmod(F.xxhash64(F.col(salt_source)), F.lit(salts)).alias("__salt")
    partial = deduped.groupBy(*keys, salt).agg(F.count(F.lit(1)).alias("__partial"))
    return partial.groupBy(*keys).agg(F.sum("__partial").cast("bigint").alias("item_count"))
