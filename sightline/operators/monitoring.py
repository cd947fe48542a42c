"""Watching cameras: hours with unusual traffic, and detectors whose confidence has shifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.columns import LOCATION_ID, utc_instant

HOUR = 3_600_000_000
WEEK_HOURS = 168


def unusual_hours(deduped: DataFrame, first: str, weeks: int = 8, k: int = 3) -> DataFrame:
    """Hours in which a location reported far more or fewer detections than in the other weeks.

    The period is ``weeks`` weeks from ``first`` (UTC). An hour's ``expected`` detections are
    the mean of the same hour of the same weekday in the other weeks. It is unusual if it
    differs by at least ``k`` times the square root of ``expected`` + 1. Each location and hour
    of the week is one row of weekly counts, so hours without detections are judged too;
    the comparison is made in whole numbers. Detections without a location or time are left out.
    """
    if weeks < 2:
        raise ValueError("other weeks are needed to compare with")
    start = F.unix_micros(utc_instant(first))
    hour = F.floor((F.unix_micros("detected_at") - start) / F.lit(float(HOUR)))
    rows = deduped.where(F.col(LOCATION_ID).isNotNull()).select(LOCATION_ID, hour.alias("hour")).where(
        F.col("hour").between(0, weeks * WEEK_HOURS - 1))
    by_week = F.array(*(F.count(F.when(F.col("hour").between(w * WEEK_HOURS, (w + 1) * WEEK_HOURS - 1), 1)) for w in range(weeks)))
    slots = rows.groupBy(LOCATION_ID, F.pmod("hour", F.lit(WEEK_HOURS)).alias("of_week")).agg(
        F.count(F.lit(1)).alias("total"), by_week.alias("counts"))
    hours = slots.select(LOCATION_ID, "of_week", "total", F.posexplode("counts").alias("week", "detections"))
    others = F.col("total") - F.col("detections")
    # Both sides of the comparison, squared and freed of the division by the number of other weeks.
    difference = (F.col("detections") * (weeks - 1) - others).cast("decimal(18,0)")
    allowed = (others + (weeks - 1)).cast("decimal(18,0)") * (k * k * (weeks - 1))
    return hours.where(difference * difference >= allowed).select(
        LOCATION_ID, F.timestamp_micros(start + (F.col("week") * WEEK_HOURS + F.col("of_week")) * HOUR).alias("hour_start"),
        "detections", (others / F.lit(float(weeks - 1))).alias("expected"))


def confidence_drift(deduped: DataFrame, first: str, split: str, end: str, slots: int = 1000) -> DataFrame:
    """How far each location's confidence scores in [``split``, ``end``) differ from those in [``first``, ``split``).

    ``distance`` is the largest difference between the two shares of scores up to any
    value (Kolmogorov-Smirnov). ``has_drifted`` marks distances that chance alone exceeds in
    about one location in a hundred. Only scores from 0 to 1 count, and locations with
    scores in both periods; NULL is one location. Scores are summed up within ``slots``
    ranges of values, which continue each other, so a busy location is spread over tasks.
    """
    at, score = F.col("detected_at"), F.col("confidence")
    rows = deduped.where((at >= utc_instant(first)) & (at < utc_instant(end)) & score.between(0.0, 1.0))
    late = at >= utc_instant(split)
    # Adding 0.0 makes a negative zero equal to zero.
    values = rows.groupBy(LOCATION_ID, F.floor(score * slots).alias("slot"), (score + F.lit(0.0)).alias("value")).agg(
        F.count(F.when(~late, 1)).alias("before"), F.count(F.when(late, 1)).alias("after"))
    place = Window.partitionBy("of")
    earlier = place.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    sums = values.groupBy(F.col(LOCATION_ID).alias("of"), F.col("slot").alias("at")).agg(
        *(F.sum(c).alias(c) for c in ("before", "after")), *(F.sum(F.col("value") * F.col(c)).alias(f"{c}_score") for c in ("before", "after")))
    known = sums.select("of", "at", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_below") for c in ("before", "after")),
                        *(F.sum(c).over(place).alias(f"{c}_all") for c in ("before", "after")),
                        *(F.sum(f"{c}_score").over(place).alias(f"{c}_sum") for c in ("before", "after")))
    up_to = Window.partitionBy(LOCATION_ID, "slot").orderBy("value")
    counted = values.select(LOCATION_ID, "slot", *(F.sum(c).over(up_to).alias(c) for c in ("before", "after")))
    joined = counted.join(known.where("before_all > 0 and after_all > 0"),
                          F.col(LOCATION_ID).eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at")))
    shares = [(F.col(c) + F.col(f"{c}_below")) / F.col(f"{c}_all") for c in ("before", "after")]
    found = joined.groupBy(LOCATION_ID, "before_all", "after_all").agg(
        F.max(F.abs(shares[0] - shares[1])).alias("distance"), F.first("before_sum").alias("before_sum"), F.first("after_sum").alias("after_sum"))
    n, m = F.col("before_all"), F.col("after_all")
    return found.select(LOCATION_ID, n.alias("rows_before"), m.alias("rows_last_week"), (F.col("before_sum") / n).alias("mean_before"),
                        (F.col("after_sum") / m).alias("mean_last_week"), "distance",
                        (F.col("distance") > 1.63 * F.sqrt((n + m) / (n.cast("double") * m))).alias("has_drifted"))
