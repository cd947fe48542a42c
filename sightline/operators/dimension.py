"""Keeping the location dimension current from its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.columns import ITEM, LOCATION_ID, LOCATION_NAME, location_label, utc_date
from sightline.operators.lookup import collapse_locations, latest_per_key, lookup_location_names


def upsert_locations(locations: DataFrame, updates: DataFrame) -> DataFrame:
    """The dimension after applying the change feed: one row per id of either table.

    An id with updates takes the name of its latest change (a NULL name clears
    it) and that change's time as ``updated_at``; other ids keep their
    last-loaded name with a NULL ``updated_at``. Redelivered changes are
    copies, so applying the feed again, or in another order, changes nothing.
    """
    latest = latest_per_key(updates, LOCATION_ID, "change_seq", [LOCATION_NAME, "changed_at"]).select(
        F.col(LOCATION_ID).alias("__uid"), F.col(LOCATION_NAME).alias("__uname"), "changed_at"
    )
    base = collapse_locations(locations).select(LOCATION_ID, LOCATION_NAME)
    merged = base.join(latest, base[LOCATION_ID] == latest["__uid"], "full_outer")
    has_update = F.col("__uid").isNotNull()
    return merged.select(
        F.coalesce(F.col("__uid"), F.col(LOCATION_ID)).alias(LOCATION_ID),
        F.when(has_update, F.col("__uname")).otherwise(F.col(LOCATION_NAME)).alias(LOCATION_NAME),
        F.when(has_update, F.col("changed_at")).alias("updated_at"),
    )


def location_name_history(locations: DataFrame, updates: DataFrame) -> DataFrame:
    """Validity intervals of every location name: the loaded version, then each change.

    The loaded version has NULL ``change_seq`` and ``valid_from``; each
    distinct change starts a version at its ``changed_at``; a version ends
    where the next begins, and only the last one is current. The window runs
    per location id over its few versions.
    """
    base = collapse_locations(locations).select(
        LOCATION_ID, F.lit(None).cast("bigint").alias("change_seq"), LOCATION_NAME,
        F.lit(None).cast("timestamp").alias("valid_from"),
    )
    changes = updates.select(
        LOCATION_ID, "change_seq", LOCATION_NAME, F.col("changed_at").alias("valid_from")
    ).distinct()
    versions = base.unionByName(changes)
    order = Window.partitionBy(LOCATION_ID).orderBy(F.col("change_seq").asc_nulls_first())
    return versions.select(
        LOCATION_ID, "change_seq", LOCATION_NAME, "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        F.lead("change_seq").over(order).isNull().alias("is_current"),
    )


def name_periods(updates: DataFrame) -> DataFrame:
    """From when until when each change named its location: the largest ``change_seq`` so far decides.

    A change that takes effect after one with a larger number therefore names nothing.
    Columns: location id, ``name``, ``valid_from`` and ``valid_to`` (NULL for the last one).
    """
    so_far = Window.partitionBy(LOCATION_ID).orderBy("changed_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.struct("change_seq", F.col(LOCATION_NAME).alias("name"))).over(so_far)
    states = updates.select(LOCATION_ID, F.col("changed_at").alias("valid_from"), latest.alias("latest")).distinct()
    return states.select(LOCATION_ID, "latest.name", "valid_from",
                         F.lead("valid_from").over(Window.partitionBy(LOCATION_ID).orderBy("valid_from")).alias("valid_to"))


def item_counts_by_name(deduped: DataFrame, locations: DataFrame, updates: DataFrame) -> DataFrame:
    """Item counts under the name that each location had when the item was detected.

    Before a location's first change its loaded name counts. The periods are dealt out to
    the days on which their locations have detections, so a detection is compared only
    with the periods of its own day and location. Detections without a time are left out.
    """
    rows = deduped.where(F.col("detected_at").isNotNull()).select(
        LOCATION_ID, ITEM, "detected_at", utc_date("detected_at").alias("day"))
    periods = name_periods(updates)
    days = rows.select(LOCATION_ID, "day").distinct()
    by_day = days.join(periods, LOCATION_ID).where(
        (utc_date("valid_from") <= F.col("day")) & (F.col("valid_to").isNull() | (utc_date("valid_to") >= F.col("day"))))
    then = by_day.select(F.col(LOCATION_ID).alias("of"), F.col("day").alias("on"), "name", "valid_from", "valid_to", F.lit(True).alias("renamed"))
    at = F.col("detected_at")
    matches = ((F.col(LOCATION_ID) == F.col("of")) & (F.col("day") == F.col("on")) & (at >= F.col("valid_from"))
               & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
    counts = rows.join(then, matches, "left").groupBy(LOCATION_ID, ITEM, "renamed", "name").agg(F.count(F.lit(1)).alias("n"))
    named = lookup_location_names(counts, locations)
    label = F.when(F.col("renamed"), F.col("name")).otherwise(location_label())
    return named.groupBy(LOCATION_ID, label.alias(LOCATION_NAME), ITEM).agg(F.sum("n").alias("item_count"))
