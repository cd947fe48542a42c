"""A log where one id holds a third of all rows and one location another third."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sightline.operators.dedupe import dedupe_detections
from sightline.plans.top_items import item_counts

DDL = ("detection_oid bigint, geographical_location_oid bigint, item_name string, "
       "detected_at timestamp, received_at timestamp, confidence double")
T = datetime(2026, 3, 2)


def skewed_log(spark):
    ids = spark.range(0, 30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("detection_oid"),
        F.when(F.col("id") % 3 == 1, F.lit(1)).otherwise(F.col("id") % 50).alias("geographical_location_oid"),
        F.concat(F.lit("item_"), (F.col("id") % 13).cast("string")).alias("item_name"),
        F.lit(T).alias("detected_at"),
        (F.lit(T) + F.make_interval(secs=F.col("id").cast("int"))).alias("received_at"),
        F.lit(0.5).alias("confidence"),
    )
    return ids.repartition(16)


def test_hot_id_and_hot_location(spark):
    log = skewed_log(spark)
    deduped = dedupe_detections(log)
    hot = deduped.where(F.col("detection_oid") == 7).collect()
    # Copies of id 7 come from every third row (plus row 7 itself, at location 1).
    expected_loc = min(i % 50 for i in range(0, 30_000, 3))
    expected_item = min(f"item_{i % 13}" for i in range(0, 30_000, 3) if i % 50 == expected_loc)
    assert [(r[1], r[2]) for r in hot] == [(expected_loc, expected_item)]
    assert deduped.count() == 20_000
    plain = Counter(tuple(r) for r in item_counts(log).collect())
    salted = Counter(tuple(r) for r in item_counts(log, salts=7).collect())
    assert plain == salted
    assert sum(n for _, _, n in plain) == 20_000


def test_hot_groups_stay_exact_against_a_small_brute_force(spark):
    rows = [(7, 1, "b", T, T + timedelta(seconds=i), 0.5) for i in range(500)]
    rows += [(7, 1, "a", T, T + timedelta(hours=1), 0.5), (8, 1, "b", T, T, 0.5)]
    out = dedupe_detections(spark.createDataFrame(rows, DDL).repartition(8))
    assert Counter((r[0], r[2], r[4]) for r in out.collect()) == Counter(
        {(7, "a", T + timedelta(hours=1)): 1, (8, "b", T): 1}
    )
