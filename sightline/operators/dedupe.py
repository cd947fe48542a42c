"""Deduplication of the detection log.

A detection may be delivered several times: exact replays, redeliveries with a
later ``received_at``, and conflicting versions. One whole row per detection id
survives: the copy that sorts first by :data:`SURVIVOR_ORDER` with NULLs last,
so the result never depends on input order, partitioning or retries.

The survivor is found with ``min`` over a NULLs-last sort key that holds the
whole row. Unlike a ``row_number`` window, ``min`` is combined on the map side,
so an id replayed millions of times (or the single NULL id) ships one row per
map task into the shuffle instead of all its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.columns import ITEM, LOCATION_ID, SURVIVOR_ORDER, nulls_last_key


def keep_first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per value of ``key`` (NULL being one value): the row first by ``order``.

    Columns of ``df`` not named in ``order`` are appended to the sort key, so
    the kept row is the same whole row on every run.
    """
    tail = [c for c in df.columns if c != key and c not in order]
    sort_columns = [*order, *tail]
    best = F.min(nulls_last_key(sort_columns)).alias("__best")
    kept = df.groupBy(key).agg(best)
    return kept.select(*[F.col(key) if c == key else F.col(f"__best.{c}").alias(c) for c in df.columns])


def dedupe_detections(detections: DataFrame, order: Sequence[str] = SURVIVOR_ORDER) -> DataFrame:
    """One whole row per ``detection_oid``; all NULL ids together count as one id."""
    return keep_first_per_key(detections, "detection_oid", order)


def surviving_columns(detections: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``detection_oid`` plus ``columns`` of each id's surviving row, reading no more than needed.

    The survivor is the minimum of the whole row under :data:`SURVIVOR_ORDER`,
    so its values in the first ``n`` order columns are the minimum over those
    ``n`` columns alone: later columns only break ties among copies that agree
    on the first ``n``. Asking for, say, location and item therefore shuffles
    three columns instead of six and gives the same values as a full dedupe.
    """
    wanted = set(columns)
    if not wanted <= set(SURVIVOR_ORDER):
        return dedupe_detections(detections).select("detection_oid", *columns)
    depth = max(SURVIVOR_ORDER.index(c) for c in wanted) + 1 if wanted else 0
    prefix = list(SURVIVOR_ORDER[:depth])
    kept = keep_first_per_key(detections.select("detection_oid", *prefix), "detection_oid", prefix)
    return kept.select("detection_oid", *columns)


def distinct_location_items(detections: DataFrame) -> DataFrame:
    """Every (location id, item) pair that occurs in any row, once.

    This is not a deduplication step for counting: counting its rows would give
    every pair a count of one.
    """
    return detections.select(LOCATION_ID, ITEM).distinct()
