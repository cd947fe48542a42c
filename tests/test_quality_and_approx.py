"""Quarantine rules, name folding, dimension upkeep and the error bounds of the approximate queries."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from sightline.functions.text import fold_text
from sightline.operators.dimension import location_name_history, upsert_locations
from sightline.operators.quality import tag_invalid_detections, write_quarantine
from sightline.plans import batch
from sightline.plans.expected import expected_sql

DDL = ("detection_oid bigint, geographical_location_oid bigint, item_name string, "
       "detected_at timestamp, received_at timestamp, confidence double")
T = datetime(2026, 4, 1, 10)


def test_quarantine_rules_apply_in_order(spark, scratch):
    rows = [
        (None, None, None, None, T, 5.0),                 # every rule holds; the first one names it
        (1, None, "a", T, T, 0.5),
        (2, 1, "   ", T, T, 0.5),
        (3, 1, " \t", T, T, 0.5),                    # only Unicode white space
        (4, 1, "a", T, T, -1.0),
        (5, 1, "a", T, T, 1.0000001),
        (6, 1, "a", datetime(1970, 1, 1), T, 0.5),
        (7, 1, "a", datetime(2026, 4, 1, 11), T, None),  # device clock ahead of arrival
        (8, 1, "Á", T, T, 1.0),                     # case and Unicode form are fine
        (8, 1, "Á", T, T, 1.0),                     # repeats are kept
    ]
    tagged = tag_invalid_detections(spark.createDataFrame(rows, DDL))
    reasons = [r["reject_reason"] for r in tagged.orderBy("detection_oid").collect()]
    assert reasons == ["null_detection_oid", "null_location", "null_item", "null_item", "bad_confidence",
                       "bad_confidence", "bad_detected_at", "bad_detected_at", None, None]
    write_quarantine(spark.createDataFrame(rows, DDL), f"{scratch}/q")
    clean = spark.read.parquet(f"{scratch}/q/outcome=clean").count()
    held = spark.read.parquet(f"{scratch}/q/outcome=quarantine").count()
    assert (clean, held) == (2, 8)


@pytest.mark.parametrize("raw, folded", [
    ("  Bottle ", "bottle"), ("CAFÉ", "café"), ("café", "café"), ("", ""), (None, None),
    ("İ", "i̇"),
])
def test_fold_text(raw, folded):
    assert fold_text(raw) == folded


def test_upsert_and_history(spark):
    locs = spark.createDataFrame([(1, "A", 0), (1, "B", 1), (2, "C", 2)],
                                 "geographical_location_oid bigint, geographical_location string, load_seq bigint")
    t1, t2 = datetime(2026, 4, 1), datetime(2026, 4, 2)
    ups = spark.createDataFrame([(10, 2, "D", t1), (10, 2, "D", t1), (11, 2, None, t2), (12, 3, "E", t2)],
                                "change_seq bigint, geographical_location_oid bigint, geographical_location string, "
                                "changed_at timestamp")
    assert Counter(tuple(r) for r in upsert_locations(locs, ups).collect()) == Counter(
        {(1, "B", None): 1, (2, None, t2): 1, (3, "E", t2): 1})
    history = Counter(tuple(r) for r in location_name_history(locs, ups).collect())
    assert history == Counter({
        (1, None, "B", None, None, True): 1,
        (2, None, "C", None, t1, False): 1,
        (2, 10, "D", t1, t2, False): 1,
        (2, 11, None, t2, None, True): 1,
        (3, 12, "E", t2, None, True): 1,
    })


def _exact(sf, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW detections AS SELECT * FROM read_parquet('{sf}/detections.parquet')")
    return con.execute(sql).fetchall()


def test_approx_distinct_items_within_five_percent(spark, sf001):
    exact = dict(_exact(sf001, "SELECT geographical_location_oid, count(DISTINCT item_name) FROM detections GROUP BY 1"))
    got = dict(batch.approx_distinct_items_per_location(spark, sf001).collect())
    assert got.keys() == exact.keys()
    for key, e in exact.items():
        assert abs(got[key] - e) <= math.ceil(0.05 * e)


def test_approx_distinct_locations_within_five_percent(spark, sf001):
    exact = dict(_exact(sf001, "SELECT item_name, count(DISTINCT geographical_location_oid) FROM detections GROUP BY 1"))
    got = dict(batch.approx_distinct_locations_per_item(spark, sf001).collect())
    assert got.keys() == exact.keys()
    for key, e in exact.items():
        assert abs(got[key] - e) <= math.ceil(0.05 * e)


def test_approx_delay_quantiles_rank_error(spark, sf001):
    delays = {}
    for loc, d in _exact(sf001, "SELECT geographical_location_oid, (epoch_us(received_at) - epoch_us(detected_at)) "
                                "/ 1000000.0 FROM detections WHERE detected_at IS NOT NULL"):
        delays.setdefault(loc, []).append(d)
    for row in batch.approx_delay_quantiles(spark, sf001).collect():
        values = sorted(delays[row["geographical_location_oid"]])
        n = len(values)
        assert row["rows"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] - 1e-6 <= row[name] <= values[hi - 1] + 1e-6
