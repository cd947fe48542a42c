"""Basic ranking cases, a Parquet round trip, and the edge cases of the ranking rules.

Results are compared as multisets, so a missing deduplication (which a set
comparison would hide) fails.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sightline.operators.aggregate import count_items
from sightline.operators.coverage import location_coverage, shortfall_report
from sightline.operators.dedupe import dedupe_detections, surviving_columns
from sightline.plans.top_items import item_counts, top_items_per_location, top_items_job
from sightline.sources.versions import read_published

PAIRS_DDL = "detection_oid bigint, geographical_location_oid bigint, item_name string"
NAMES_DDL = "geographical_location_oid bigint, geographical_location string, load_seq bigint"


def detections(spark, rows):
    df = spark.createDataFrame(rows, PAIRS_DDL)
    return df.select(
        "*",
        F.lit(None).cast("timestamp").alias("detected_at"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("double").alias("confidence"),
    )


def locations(spark, rows):
    return spark.createDataFrame([(oid, name, seq) for seq, (oid, name) in enumerate(rows)], NAMES_DDL)


def ranking(spark, dets, locs, x):
    df = top_items_per_location(detections(spark, dets), locations(spark, locs), x)
    return Counter(tuple(r) for r in df.collect())


def short_ids(spark, dets, locs, x):
    coverage = location_coverage(item_counts(detections(spark, dets)), x)
    report = shortfall_report(coverage, locations(spark, locs), x)
    return sorted((r[0] for r in report.collect()), key=lambda v: (v is None, v))


# Without deduplication, the replayed bus would outrank the two bicycles at the harbour.
TRAFFIC = [(11, 7, "bus"), (11, 7, "bus"), (11, 7, "bus"), (12, 7, "bicycle"), (13, 7, "bicycle"), (14, 7, "tram"),
           (15, 9, "tram"), (16, 9, "tram"), (17, 9, "bus")]
TRAFFIC_NAMES = [(7, "Harbour"), (9, "Station")]
TRAFFIC_RANKING = Counter({("Harbour", 1, "bicycle"): 1, ("Harbour", 2, "bus"): 1,
                           ("Station", 1, "tram"): 1, ("Station", 2, "bus"): 1})


def test_dedupe_keeps_one_row_per_id(spark):
    pairs = surviving_columns(detections(spark, TRAFFIC), ["geographical_location_oid", "item_name"])
    assert Counter((r[1], r[2]) for r in pairs.collect()) == Counter(
        {(7, "bus"): 1, (7, "bicycle"): 2, (7, "tram"): 1, (9, "tram"): 2, (9, "bus"): 1})


def test_ranking_and_names(spark):
    assert ranking(spark, TRAFFIC, TRAFFIC_NAMES, 2) == TRAFFIC_RANKING


def test_job_writes_what_it_returns(spark, scratch):
    detections(spark, TRAFFIC).write.parquet(f"{scratch}/detections")
    locations(spark, TRAFFIC_NAMES).write.parquet(f"{scratch}/locations")
    result = top_items_job(spark, f"{scratch}/detections", f"{scratch}/locations", f"{scratch}/out", 2)
    back = Counter(tuple(r) for r in read_published(spark, f"{scratch}/out").collect())
    assert back == TRAFFIC_RANKING == Counter(tuple(r) for r in result.ranking.collect())
    assert result.shortfalls.count() == 0


EDGE_CASES = [
    # id, detections, locations in load order, X, ranking, short location ids
    ("repeat sightings count", [(1, 1, "b"), (2, 1, "b"), (3, 1, "a")], [(1, "P")], 2,
     [("P", 1, "b"), ("P", 2, "a")], []),
    ("replayed ids do not", [(1, 1, "a"), (1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (3, 1, "b")], [(1, "P")], 1,
     [("P", 1, "b")], []),
    ("conflicting id survives whole", [(1, 2, "a"), (1, 1, "z")], [(1, "P"), (2, "Q")], 1,
     [("P", 1, "z")], []),
    ("tie at the cut", [(1, 1, None), (2, 1, "c"), (3, 1, "b"), (4, 1, "a")], [(1, "P")], 2,
     [("P", 1, "a"), ("P", 2, "b")], []),
    ("unknown id, idle location", [(1, 9, "a")], [(1, "P")], 2, [("Unknown(9)", 1, "a")], [9]),
    ("null name", [(1, 1, "a")], [(1, None)], 2, [(None, 1, "a")], [1]),
    ("last dimension row wins", [(1, 1, "a")], [(1, "A"), (1, "Z"), (1, "M")], 1, [("M", 1, "a")], []),
    ("two ids, one name", [(1, 1, "a"), (2, 2, "a")], [(1, "P"), (2, "P")], 1,
     [("P", 1, "a"), ("P", 1, "a")], []),
    ("null item, case matters", [(1, 1, None), (2, 1, None), (3, 1, "a"), (4, 1, "A")], [(1, "P")], 3,
     [("P", 1, None), ("P", 2, "A"), ("P", 3, "a")], []),
    ("x is zero", [(1, 1, "a")], [(1, "P")], 0, [], []),
    ("x is negative", [(1, 1, "a")], [(1, "P")], -1, [], []),
    ("no detections", [], [(1, "P")], 2, [], []),
    ("null detection ids", [(None, 1, "a"), (None, 1, "b"), (0, 1, "c")], [(1, "P")], 3,
     [("P", 1, "a"), ("P", 2, "c")], [1]),
    ("null location id", [(1, None, "a")], [(0, "Zero")], 1, [("Unknown(null)", 1, "a")], []),
]


@pytest.mark.parametrize("case", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, case):
    _, dets, locs, x, expected_ranking, expected_short = case
    assert ranking(spark, dets, locs, x) == Counter(expected_ranking)
    assert short_ids(spark, dets, locs, x) == expected_short


def test_shortfall_message_text(spark):
    dets = detections(spark, [(1, 9, "a"), (2, 1, "a"), (3, 2, "b")])
    locs = locations(spark, [(1, "P"), (2, None)])
    report = shortfall_report(location_coverage(item_counts(dets), 10), locs, 10)
    messages = sorted(r["message"] for r in report.collect())
    assert messages == [
        "Only fewer than 10 items found for 1 (P)",
        "Only fewer than 10 items found for 2 (null)",
        "Only fewer than 10 items found for 9 (Unknown)",
    ]


def test_full_dedupe_prefers_first_by_order_with_nulls_last(spark):
    ddl = ("detection_oid bigint, geographical_location_oid bigint, item_name string, "
           "detected_at timestamp, received_at timestamp, confidence double")
    from datetime import datetime
    t1, t2 = datetime(2026, 3, 2, 1), datetime(2026, 3, 2, 2)
    rows = [
        (1, 5, "a", None, t2, 0.5),
        (1, 5, "a", t2, t2, 0.5),
        (1, 5, "a", t2, t1, None),
        (1, 5, "a", t2, t1, 0.9),
        (2, None, "a", t1, t1, 0.1),
        (2, 7, None, t1, t1, 0.1),
        (2, 7, "b", t1, t1, 0.1),
    ]
    out = {r[0]: tuple(r) for r in dedupe_detections(spark.createDataFrame(rows, ddl)).collect()}
    assert out[1] == (1, 5, "a", t2, t1, 0.9)
    assert out[2] == (2, 7, "b", t1, t1, 0.1)


def test_counts_sum_to_surviving_ids(spark):
    dets = detections(spark, [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (None, 1, "a"), (None, 3, "c")])
    counts = count_items(surviving_columns(dets, ["geographical_location_oid", "item_name"]))
    assert counts.agg(F.sum("item_count")).first()[0] == 3


def test_lookup_refuses_rows_that_already_carry_names(spark):
    from sightline.operators.lookup import lookup_location_names

    rows = spark.createDataFrame([(1, "P")], "geographical_location_oid bigint, geographical_location string")
    with pytest.raises(ValueError, match="geographical_location"):
        lookup_location_names(rows, locations(spark, [(1, "P")]))
