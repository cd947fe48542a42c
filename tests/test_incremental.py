"""Insert-only merges, incremental counts and partial partition overwrites on small built logs."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sightline.plans import incremental as inc
from sightline.plans.daily import write_daily_ranking
from sightline.plans.top_items import item_counts
from sightline.sources.storage import write_replacing

DDL = ("detection_oid bigint, geographical_location_oid bigint, item_name string, "
       "detected_at timestamp, received_at timestamp, confidence double")
T0, T1, T2 = datetime(2026, 4, 1), datetime(2026, 4, 2), datetime(2026, 4, 3)


def log(spark, rows):
    return spark.createDataFrame(rows, DDL)


STORED = [(1, 1, "a", T0, T0, 0.5), (1, 1, "a", T0, T0, 0.5), (2, 1, "b", T0, T0, 0.5),
          (None, 2, "c", T0, T0, 0.5)]
DELIVERY = [(1, 0, "a", T0, T1, 0.5),        # conflicting later copy of a stored id: ignored
            (3, 2, "z", T1, T1, 0.5), (3, 2, "y", T1, T2, 0.5),   # new id, two copies: "y" wins
            (None, 1, "d", T1, T1, 0.5),     # the NULL id is already stored
            (4, None, None, None, T1, None)]


def test_merge_inserts_only_new_ids_and_is_idempotent(spark, scratch):
    table = f"{scratch}/stored"
    inc.merge_new_detections(spark, table, log(spark, STORED), "initial")
    first = inc.merge_new_detections(spark, table, log(spark, DELIVERY), "d1")
    once = Counter(tuple(r) for r in first.collect())
    again = inc.merge_new_detections(spark, table, log(spark, DELIVERY), "d1")
    assert Counter(tuple(r) for r in again.collect()) == once
    assert once == Counter({
        (1, 1, "a", T0, T0, 0.5): 1, (2, 1, "b", T0, T0, 0.5): 1, (None, 2, "c", T0, T0, 0.5): 1,
        (3, 2, "y", T1, T2, 0.5): 1, (4, None, None, None, T1, None): 1,
    })


def test_incremental_counts_equal_counting_from_scratch(spark, scratch):
    table, counts = f"{scratch}/stored", f"{scratch}/counts"
    inc.merge_new_detections(spark, table, log(spark, STORED), "initial")
    inc.count_delivery(spark, table, counts, "initial")
    for _ in range(2):
        inc.merge_new_detections(spark, table, log(spark, DELIVERY), "d1")
        current = inc.count_delivery(spark, table, counts, "d1")
    scratch_counts = item_counts(inc.stored_detections(spark, table))
    assert Counter(tuple(r) for r in current.collect()) == Counter(tuple(r) for r in scratch_counts.collect())


def test_daily_overwrite_replaces_only_recomputed_days(spark, scratch):
    path = f"{scratch}/daily"
    early = log(spark, [(1, 1, "a", T0, T0, 0.5), (2, 1, "a", T1, T1, 0.5)])
    write_daily_ranking(spark, early, path, 10)
    later = log(spark, [(1, 1, "a", T0, T0, 0.5), (2, 1, "b", T1, T1, 0.5), (3, 1, "b", T1, T2, 0.5)])
    table = write_daily_ranking(spark, later, path, 10, "2026-04-02", "2026-04-02")
    rows = Counter(tuple(r) for r in table.collect())
    assert rows == Counter({(1, date(2026, 4, 1), 1, "a", 1): 1, (1, date(2026, 4, 2), 1, "b", 2): 1})


def test_a_recomputed_day_without_rows_disappears(spark, scratch):
    path = f"{scratch}/daily"
    write_daily_ranking(spark, log(spark, [(1, 1, "b", T1, T1, 0.5), (2, 1, "c", T2, T2, 0.5)]), path)
    # A copy that sorts first moves id 1 from the second to the first of April.
    moved = log(spark, [(1, 1, "b", T1, T1, 0.5), (1, 1, "a", T0, T1, 0.5), (2, 1, "c", T2, T2, 0.5)])
    for _ in range(2):
        table = write_daily_ranking(spark, moved, path, 10, "2026-04-01", "2026-04-02")
        assert Counter(tuple(r) for r in table.collect()) == Counter({
            (1, date(2026, 4, 1), 1, "a", 1): 1, (1, date(2026, 4, 3), 1, "c", 1): 1})


def test_a_failed_run_leaves_the_earlier_output(spark, scratch):
    path = f"{scratch}/output"
    write_replacing(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        write_replacing(spark.range(9).select(F.expr("if(id > 7, raise_error('stopped'), id)").cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 3
    write_replacing(spark.read.parquet(path).where("id > 0"), path)
    assert spark.read.parquet(path).count() == 2


def test_stored_table_is_partitioned_by_delivery(spark, scratch):
    table = f"{scratch}/stored"
    inc.merge_new_detections(spark, table, log(spark, STORED), "initial")
    inc.merge_new_detections(spark, table, log(spark, DELIVERY), "d1")
    per_delivery = spark.read.parquet(table).groupBy("delivery").agg(F.count(F.lit(1)).alias("n"))
    assert dict(per_delivery.collect()) == {"initial": 3, "d1": 2}


def test_merge_rerun_after_a_stopped_attempt_keeps_each_id_once(spark, scratch):
    table = f"{scratch}/stored"
    inc.merge_new_detections(spark, table, log(spark, STORED), "initial")
    # Leftover of an attempt that stopped while writing delivery d1: a partial, wrong partition.
    partial = log(spark, [(3, 2, "z", T1, T1, 0.5), (2, 1, "b", T0, T0, 0.5)])
    partial.write.mode("append").parquet(f"{table}/delivery=d1")
    merged = inc.merge_new_detections(spark, table, log(spark, DELIVERY), "d1")
    ids = Counter(r["detection_oid"] for r in merged.collect())
    assert ids == Counter({1: 1, 2: 1, None: 1, 3: 1, 4: 1})
    assert merged.where(F.col("detection_oid") == 3).first()["item_name"] == "y"


def test_delivery_ids_are_text(spark, scratch):
    table = f"{scratch}/stored"
    for delivery in ("2026-04-20", "1", "01"):
        inc.merge_new_detections(spark, table, log(spark, STORED), delivery)
    stored = inc.merge_new_detections(spark, table, log(spark, DELIVERY), "late-fix")
    assert Counter(r[0] for r in stored.collect()) == Counter({None: 1, 1: 1, 2: 1, 3: 1, 4: 1})
