"""Time buckets, rolling windows and delays on small built logs with boundary cases."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from sightline.functions.columns import utc_date, utc_hour
from sightline.operators.profiles import detection_delay_stats, late_detection_report
from sightline.operators.ranking import rank_by_score
from sightline.operators.timeseries import hourly_item_counts, rolling_item_counts

DDL = ("detection_oid bigint, geographical_location_oid bigint, item_name string, "
       "detected_at timestamp, received_at timestamp, confidence double")
D0 = datetime(2026, 3, 2)


def log(spark, rows):
    return spark.createDataFrame(rows, DDL)


def test_utc_buckets_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 2, 23, 59, 59),), (datetime(1970, 1, 1),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        rows = df.select(utc_date("t").alias("d"), utc_hour("t").alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r["d"] for r in rows] == [date(2026, 3, 2), date(1970, 1, 1)]
    assert [r["h"] for r in rows] == [datetime(2026, 3, 2, 23), datetime(1970, 1, 1)]


def test_rolling_counts_skip_gaps_and_include_six_days_back(spark):
    days = [0, 0, 1, 6, 7, 20]
    rows = [(i, 1, "a", D0 + timedelta(days=d, hours=3), D0 + timedelta(days=d, hours=4), 0.5)
            for i, d in enumerate(days)]
    rows.append((99, 1, "a", None, D0, 0.5))  # undated rows are left out
    got = {r["day"]: (r["count_day"], r["count_7d"]) for r in rolling_item_counts(log(spark, rows)).collect()}
    assert got == {
        date(2026, 3, 2): (2, 2), date(2026, 3, 3): (1, 3), date(2026, 3, 8): (1, 4),
        date(2026, 3, 9): (1, 3), date(2026, 3, 22): (1, 1),
    }


def test_hourly_counts_put_boundaries_in_the_later_hour(spark):
    rows = [(1, 1, "a", D0 + timedelta(hours=1), D0 + timedelta(hours=1), 0.5),
            (2, 1, "a", D0 + timedelta(hours=1) - timedelta(microseconds=1), D0 + timedelta(hours=1), 0.5)]
    got = Counter(tuple(r) for r in hourly_item_counts(log(spark, rows)).collect())
    assert got == Counter({(1, "a", D0, 1): 1, (1, "a", D0 + timedelta(hours=1), 1): 1})


def test_delays_keep_sign_and_skip_undated_rows(spark):
    rows = [(1, 1, "a", D0 + timedelta(hours=2), D0, 0.5),              # clock ahead: -7200 s
            (2, 1, "a", D0, D0 + timedelta(hours=1, seconds=1), 0.5),   # late by one second
            (3, 1, "a", None, D0, 0.5)]
    stats = detection_delay_stats(log(spark, rows)).first()
    assert (stats["rows"], stats["min_delay"], stats["max_delay"], stats["late_rows"]) == (2, -7200.0, 3601.0, 1)
    daily = late_detection_report(log(spark, rows)).collect()
    assert [(r["total_rows"], r["late_rows"], r["max_delay_seconds"]) for r in daily] == [(3, 1, 3601.0)]


def test_recency_ranks_undated_items_last(spark):
    rows = [(1, 1, "a", None, D0, 0.5), (2, 1, "b", D0, D0, 0.5), (3, 1, "c", D0 - timedelta(days=1), D0, 0.5)]
    top = rank_by_score(log(spark, rows), F.max("detected_at"), 3, score_col="last_seen")
    assert [r["item_name"] for r in top.orderBy("item_rank").collect()] == ["b", "c", "a"]
