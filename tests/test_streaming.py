"""Streaming maintenance equals the batch result whatever the arrival order and restarts."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from sightline.operators.dedupe import dedupe_detections
from sightline.plans.top_items import item_counts, top_items_per_location
from sightline.streaming import detections as st

DDL = ("detection_oid bigint, geographical_location_oid bigint, item_name string, "
       "detected_at timestamp, received_at timestamp, confidence double")
LOC_DDL = "geographical_location_oid bigint, geographical_location string, load_seq bigint"
T = datetime(2026, 4, 1, 10)
H = timedelta(hours=1)

WAVES = [
    [(1, 1, "b", T, T, 0.5), (2, 1, "a", T, T + H, 0.5), (3, 2, "a", T, T + 3 * H, 0.5)],
    [(1, 1, "a", T + H, T + 2 * H, 0.5),   # later copy sorting first: replaces id 1's kept row
     (2, 1, "a", T, T + H, 0.5),           # exact replay
     (None, 3, "c", None, T, None), (None, 2, "d", T, T, 0.5)],
    [(4, None, None, T, T, None), (1, 1, "z", T, T, 0.5)],
]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def land(spark, landing, rows):
    spark.createDataFrame(rows, DDL).coalesce(1).write.mode("append").parquet(landing)


def run(spark, scratch, waves):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    tables = st.DetectionTables(f"{scratch}/tables")
    dim = spark.createDataFrame([(1, "P", 0), (2, "Q", 0)], LOC_DDL)
    for rows in waves:
        land(spark, landing, rows)
        stream = st.detection_stream(spark, landing, files_per_batch=1)
        st.start_detection_stream(stream, tables, dim, checkpoint, x=2).awaitTermination()
    return tables, dim


def test_stream_equals_batch_after_restarts(spark, scratch):
    tables, dim = run(spark, scratch, WAVES)
    everything = spark.createDataFrame([r for wave in WAVES for r in wave], DDL)
    assert bag(st.current_detections(spark, tables)) == bag(dedupe_detections(everything))
    assert bag(st.current_counts(spark, tables)) == bag(item_counts(everything))
    assert bag(spark.read.parquet(tables.ranking)) == bag(top_items_per_location(everything, dim, 2))
    hourly = bag(st.current_hourly_counts(spark, tables))
    # id 1 keeps its (1, "a") copy detected at T + 1h; id 3 arrived 3h late; the NULL id keeps (2, "d").
    assert hourly == Counter({(1, "a", T, 1): 1, (1, "a", T + H, 1): 1, (2, "d", T, 1): 1, (None, None, T, 1): 1})


def test_arrival_order_does_not_matter(spark, scratch):
    forward, _ = run(spark, scratch + "/f", WAVES)
    backward, _ = run(spark, scratch + "/b", list(reversed(WAVES)))
    assert bag(st.current_counts(spark, forward)) == bag(st.current_counts(spark, backward))
    assert bag(spark.read.parquet(forward.alerts)) == bag(spark.read.parquet(backward.alerts))


def test_late_rows_are_written_once_across_restarts(spark, scratch):
    landing, checkpoint, sink = f"{scratch}/landing", f"{scratch}/checkpoint", f"{scratch}/late"
    for rows in WAVES:
        land(spark, landing, rows)
        stream = st.detection_stream(spark, landing, files_per_batch=1)
        st.start_late_quarantine(stream, sink, checkpoint).awaitTermination()
    got = Counter((r["detection_oid"], r["delay_seconds"]) for r in spark.read.parquet(sink).collect())
    assert got == Counter({(3, 3 * 3600.0): 1, (None, None): 1})


def test_replayed_batch_changes_nothing(spark, scratch):
    tables = st.DetectionTables(f"{scratch}/tables")
    dim = spark.createDataFrame([(1, "P", 0)], LOC_DDL)
    sink = st.DetectionSink(tables, dim, x=2)
    first = spark.createDataFrame([(1, 1, "b", T, T, 0.5), (2, 1, "b", T, T, 0.5)], DDL)
    # id 1 improves to item "a"; id 2 only received a replay; id 3 is new.
    second = spark.createDataFrame([(1, 1, "a", T, T + H, 0.5), (2, 1, "b", T, T, 0.5), (3, 1, "c", T, T, 0.5)], DDL)
    sink(first, 0)
    sink(second, 1)
    once = bag(st.current_counts(spark, tables))
    sink(second, 1)
    assert bag(st.current_counts(spark, tables)) == once == Counter({(1, "a", 1): 1, (1, "b", 1): 1, (1, "c", 1): 1})
    assert bag(spark.read.parquet(tables.ranking)) == Counter({("P", 1, "a"): 1, ("P", 2, "b"): 1})


def test_compacted_tables_continue_the_stream(spark, scratch):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    dim = spark.createDataFrame([(1, "P", 0), (2, "Q", 0)], LOC_DDL)
    tables = st.DetectionTables(f"{scratch}/tables")
    for rows in WAVES[:2]:
        land(spark, landing, rows)
        st.start_detection_stream(st.detection_stream(spark, landing, 1), tables, dim, checkpoint, x=2).awaitTermination()
    compacted = st.compact_tables(spark, tables, st.DetectionTables(f"{scratch}/compacted"))
    assert bag(st.current_detections(spark, compacted)) == bag(st.current_detections(spark, tables))
    reduced = spark.read.parquet(compacted.log).where("batch = -1")
    assert reduced.count() == reduced.select("detection_oid").distinct().count() == 3
    # After compaction id 2 improves (location 0 sorts first), so its old version must be found in the compacted log.
    later = WAVES[2] + [(2, 0, "a", T, T + 2 * H, 0.5)]
    land(spark, landing, later)
    st.start_detection_stream(st.detection_stream(spark, landing, 1), compacted, dim, checkpoint, x=2).awaitTermination()
    everything = spark.createDataFrame([r for wave in WAVES[:2] for r in wave] + later, DDL)
    assert bag(st.current_detections(spark, compacted)) == bag(dedupe_detections(everything))
    assert bag(st.current_counts(spark, compacted)) == bag(item_counts(everything))


def test_the_last_batch_can_be_replayed_after_compaction(spark, scratch):
    tables = st.DetectionTables(f"{scratch}/tables")
    dim = spark.createDataFrame([(1, "P", 0)], LOC_DDL)
    waves = [spark.createDataFrame([(1, 1, "b", T, T, 0.5)], DDL),
             spark.createDataFrame([(1, 1, "a", T, T, 0.5), (2, 1, "c", T, T, 0.5)], DDL)]
    for batch_id, rows in enumerate(waves):
        st.DetectionSink(tables, dim)(rows, batch_id)
    compacted = st.compact_tables(spark, tables, st.DetectionTables(f"{scratch}/compacted"))
    st.DetectionSink(compacted, dim)(waves[1], 1)
    assert bag(st.current_counts(spark, compacted)) == Counter({(1, "a", 1): 1, (1, "c", 1): 1})


def test_retracting_the_last_on_time_row_empties_the_hours(spark, scratch):
    # The copy that sorts first arrived three hours late, so it replaces the only on-time row.
    waves = [[(1, 1, "b", T, T, 0.5)], [(1, 1, "a", T, T + 3 * H, 0.5)]]
    tables, _ = run(spark, scratch, waves)
    assert bag(st.current_hourly_counts(spark, tables)) == Counter()
    assert bag(st.current_counts(spark, tables)) == Counter({(1, "a", 1): 1})


def test_an_empty_first_file_does_not_stop_the_stream(spark, scratch):
    tables, _ = run(spark, scratch, [[], WAVES[0]])
    assert bag(st.current_counts(spark, tables)) == bag(item_counts(spark.createDataFrame(WAVES[0], DDL)))


def test_a_missing_slot_is_an_error(spark, scratch):
    sink = st.DetectionSink(st.DetectionTables(f"{scratch}/tables"), spark.createDataFrame([(1, "P", 0)], LOC_DDL))
    rows = spark.createDataFrame(WAVES[0], DDL)
    sink(rows, 0)
    with pytest.raises(AnalysisException):
        sink(rows, 2)


def test_improved_copies_carry_the_copy_they_replace(spark):
    logged = spark.createDataFrame([(1, 1, "c", T, T, 0.5), (1, 1, "b", T, T, 0.5), (2, 1, "a", T, T, 0.5), (None, None, None, None, T, None)], DDL)
    arrived = spark.createDataFrame([(1, 1, "a", T, T, 0.5), (1, 1, "z", T, T, 0.5), (2, 1, "a", T, T, 0.5), (3, 1, "a", T, T, 0.5),
                                     (None, None, None, T, T, None)], DDL)
    found = {r["detection_oid"]: (r["item_name"], r["replaced"] and tuple(r["replaced"])) for r in st.improved_copies(arrived, logged).collect()}
    assert found == {1: ("a", (1, "b", T, T, 0.5)), 3: ("a", None), None: (None, (None, None, None, T, None))}


def test_a_batch_stages_no_copy_of_its_counts(spark, scratch, monkeypatch):
    tables, replaced = st.DetectionTables(f"{scratch}/tables"), []
    monkeypatch.setattr(st, "write_replacing", lambda rows, path: replaced.append(path))
    st.DetectionSink(tables, spark.createDataFrame([(1, "P", 0)], LOC_DDL))(spark.createDataFrame(WAVES[0], DDL), 0)
    assert replaced == [tables.ranking, tables.alerts]
    assert bag(st.current_hourly_counts(spark, tables)) == Counter({(1, "b", T, 1): 1, (1, "a", T, 1): 1})


def test_counts_change_by_one_partition_of_the_log(spark, scratch):
    tables, _ = run(spark, scratch, [[(1, 1, "b", T, T, 0.5), (2, 1, "b", T, T, 0.5)], [(1, 1, "a", T, T, 0.5), (2, 1, "b", T, T, 0.5)]])
    changes = st._signed_changes(spark.read.schema(st.LOG_STRUCT).parquet(tables.log).where("batch = 1"))
    assert bag(changes.select("item_name", "item_count")) == Counter({("a", 1): 1, ("b", -1): 1})


def test_alerts_follow_replaced_copies(spark, scratch):
    # Location 1 reaches two items, then loses one as a better copy of id 2 moves it to location 0.
    waves = [[(1, 1, "a", T, T, 0.5)], [(2, 1, "b", T, T, 0.5)], [(2, 0, "b", T, T, 0.5)]]
    for count, short in ((1, {1}), (2, set()), (3, {0, 1})):
        tables, _ = run(spark, f"{scratch}/{count}", waves[:count])
        assert {r[0] for r in spark.read.parquet(tables.alerts).collect()} == short
    assert "replaced" in spark.read.parquet(tables.log).columns


def test_executors_keep_no_state_for_the_stream(spark, scratch):
    run(spark, scratch, WAVES[:1])
    assert Path(f"{scratch}/checkpoint/commits").is_dir() and not Path(f"{scratch}/checkpoint/state").exists()


def test_a_batch_writes_only_the_hours_it_changes(spark, scratch):
    waves = [[(1, 1, "b", T, T, 0.5), (2, 1, "b", T + H, T + H, 0.5)], [(1, 1, "a", T, T, 0.5)], [(3, 1, "b", T + H, T + H, 0.5)]]
    tables, _ = run(spark, scratch, waves)
    written = spark.read.parquet(tables.hourly_counts).where("batch = 1").select("item_name", "window_start", "item_count")
    assert bag(written) == Counter({("a", T, 1): 1, ("b", T, -1): 1})
    expected = Counter({(1, "a", T, 1): 1, (1, "b", T + H, 2): 1})
    assert bag(st.current_hourly_counts(spark, tables)) == expected
    compacted = st.compact_tables(spark, tables, st.DetectionTables(f"{scratch}/compacted"))
    assert bag(st.current_hourly_counts(spark, compacted)) == expected


def test_the_log_is_looked_up_and_not_regrouped(spark):
    rows = spark.createDataFrame(WAVES[1], DDL)
    plan = st.improved_copies(rows, rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftOuter" in plan and "Aggregate" not in plan
