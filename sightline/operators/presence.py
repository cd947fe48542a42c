"""How items and locations are present over time: visits, items seen together, silences and trends.

Times are compared as whole microseconds. Series of any length are cut into time
slots that Spark spreads over tasks; what crosses a cut is put together from the few
rows that the slots leave at their edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.columns import ITEM, LOCATION_ID, utc_date, utc_instant

MICROS = 1_000_000


def _slot(time: str, seconds: int) -> Column:
    """The number of the slot of so many seconds, counted from 1970-01-01 UTC, that a time lies in."""
    return F.expr(f"cast(floor({time} / {seconds * MICROS}.0) as bigint)")


def item_visits(deduped: DataFrame, gap_seconds: int = 300, slot_seconds: int = 3600) -> DataFrame:
    """Join detections of an item at a location into visits.

    A detection up to ``gap_seconds`` after the one before belongs to the same visit.
    Visits are first found within slots. Only those so near to a slot's edge that they
    may go on beyond it, at most two per slot, are then joined across slots.
    """
    if slot_seconds <= gap_seconds:
        raise ValueError("slots must be longer than the gap")
    gap, slot = gap_seconds * MICROS, slot_seconds * MICROS
    key = [LOCATION_ID, ITEM]

    def numbered(rows: DataFrame, part: list[str], start: str, end: str) -> DataFrame:
        order = Window.partitionBy(*part).orderBy(start)
        new = (F.col(start) - F.lag(end).over(order) > gap).cast("long")
        return rows.withColumn("new", F.coalesce(new, F.lit(0))).withColumn("visit", F.sum("new").over(order))

    rows = deduped.where(F.col("detected_at").isNotNull()).select(*key, F.unix_micros("detected_at").alias("t"))
    parts = numbered(rows.withColumn("slot", _slot("t", slot_seconds)), [*key, "slot"], "t", "t").groupBy(*key, "slot", "visit").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("n"))
    ends_here = F.expr(f"start - slot * {slot} > {gap} and (slot + 1) * {slot} - end > {gap}")
    # Visits that end within their slot have a group of their own, by slot and number.
    parts = parts.withColumn("alone", F.when(ends_here, F.struct("slot", "visit"))).drop("slot", "visit")
    visits = numbered(parts, [*key, "alone"], "start", "end").groupBy(*key, "alone", "visit").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("detections"))
    return visits.select(*key, F.timestamp_micros("start").alias("visit_start"), F.timestamp_micros("end").alias("visit_end"), "detections")


def items_seen_together(deduped: DataFrame, slot_seconds: int = 300) -> DataFrame:
    """How often two items share a scene, and how far that exceeds chance.

    A scene is a location and a time slot with any detection; an item is in it once. The
    pairs of each scene are counted before they are shuffled. Every scene's list starts
    with an entry that stands for the scene itself (kind 0), so its pairs count the
    scenes of each item, and all scenes. ``lift`` is 1 for items that meet as often as
    independent ones would. Detections without a location or time are left out.
    """
    kind = F.when(F.col(ITEM).isNull(), 2).otherwise(1)
    scenes = (deduped.where(F.col(LOCATION_ID).isNotNull() & F.col("detected_at").isNotNull())
              .groupBy(LOCATION_ID, _slot("unix_micros(detected_at)", slot_seconds).alias("slot"))
              .agg(F.collect_set(F.struct(kind.alias("kind"), F.col(ITEM).alias("item"))).alias("items")))
    whole = F.array(F.struct(F.lit(0).alias("kind"), F.lit(None).cast("string").alias("item")))
    listed = scenes.select(F.concat(whole, F.sort_array("items")).alias("items"))
    firsts = listed.select("items", F.posexplode("items").alias("place", "a"))
    rest = F.expr("slice(items, if(place = 0, 1, place + 2), size(items))")
    counts = firsts.select("a", F.explode(rest).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("scenes"))
    single = counts.where("a.kind = 0")
    total = single.where("b.kind = 0").select(F.col("scenes").alias("all_scenes"))
    of_a, of_b = (single.select(F.col("b").alias(side), F.col("scenes").alias(f"scenes_{side}")) for side in "ab")
    # ``total`` has one row at most.
    pairs = counts.where("a.kind > 0").join(of_a, "a").join(of_b, "b").join(F.broadcast(total))
    lift = F.col("scenes").cast("double") * F.col("all_scenes") / (F.col("scenes_a").cast("double") * F.col("scenes_b"))
    return pairs.select(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"), F.col("scenes").alias("scenes_together"),
                        "scenes_a", "scenes_b", lift.alias("lift"))


def location_silences(deduped: DataFrame, first: str, end: str) -> DataFrame:
    """Each location's longest time without detections and its current one, within [``first``, ``end``) UTC.

    A silence runs from one detection to the next later one, or to ``end``; then
    ``silent_until`` is NULL. Of equally long ones the earliest counts. The expected
    detections are those that the location's mean rate gives for such a time. Days are
    searched on their own, then the nights between each location's days.
    """
    t = F.unix_micros("detected_at")
    bounds = [F.unix_micros(utc_instant(day)) for day in (first, end)]
    rows = (deduped.where(F.col(LOCATION_ID).isNotNull() & (t >= bounds[0]) & (t < bounds[1]))
            .select(LOCATION_ID, t.alias("t"), utc_date("detected_at").alias("day")))

    def silence(start: Column, until: Column) -> Column:
        return F.struct((until - start).alias("length"), (-start).alias("before"))

    within = Window.partitionBy(LOCATION_ID, "day").orderBy("t")
    days = rows.withColumn("next", F.lead("t").over(within)).groupBy(LOCATION_ID, "day").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("next").isNotNull(), silence(F.col("t"), F.col("next")))).alias("inside"))
    over_days = Window.partitionBy(LOCATION_ID).orderBy("day")
    until = F.coalesce(F.lead("first").over(over_days), bounds[1])
    found = days.withColumn("after", silence(F.col("last"), until)).groupBy(LOCATION_ID).agg(
        F.max(F.greatest("inside", "after")).alias("longest"), F.max("last").alias("last"), F.sum("n").alias("n"))
    period = bounds[1] - bounds[0]
    start, stop = -F.col("longest.before"), F.col("longest.length") - F.col("longest.before")
    return found.select(
        LOCATION_ID, F.timestamp_micros(start).alias("silent_from"), F.when(stop < bounds[1], F.timestamp_micros(stop)).alias("silent_until"),
        (F.col("n") * F.col("longest.length").cast("double") / period).alias("expected_in_longest"),
        F.timestamp_micros("last").alias("last_seen"),
        (F.col("n") * (bounds[1] - F.col("last")).cast("double") / period).alias("expected_since_last"))


def item_trend(deduped: DataFrame, first_day: str, days: int = 28) -> DataFrame:
    """The slope of an item's daily detections at a location, over ``days`` UTC days from ``first_day``.

    Least squares needs only the number of detections and the sum of their day numbers,
    both whole numbers, so the sign of the slope is exact and days without detections
    count as 0. Pairs without a detection in these days are left out.
    """
    day = F.datediff(utc_date("detected_at"), F.lit(first_day).cast("date"))
    sums = deduped.withColumn("day", day).where(F.col("day").between(0, days - 1)).groupBy(LOCATION_ID, ITEM).agg(
        F.count(F.lit(1)).alias("detections"), F.sum("day").alias("day_sum"))
    numbers = range(days)
    rise = F.col("day_sum") * days - F.col("detections") * sum(numbers)
    spread = days * sum(n * n for n in numbers) - sum(numbers) ** 2
    trend = F.when(rise > 0, "rising").when(rise < 0, "falling").otherwise("steady")
    slope = rise.cast("double") / float(spread) if spread else F.lit(0.0)
    return sums.select(LOCATION_ID, ITEM, "detections", slope.alias("slope"), trend.alias("trend"))
