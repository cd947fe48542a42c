"""Versioned outputs, compaction, and the job with strategies of the caller's own."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sightline.functions.text import fold_text
from sightline.operators.quality import read_quarantine, write_quarantine
from sightline.operators.ranking import rank_items, top_k_per_group
from sightline.plans import incremental as inc
from sightline.plans.top_items import ranking_job, top_items_job
from sightline.sources import storage
from sightline.sources.versions import current_folder, publish, read_published

DDL = ("detection_oid bigint, geographical_location_oid bigint, item_name string, "
       "detected_at timestamp, received_at timestamp, confidence double")
DAYS = [datetime(2026, 4, d) for d in range(1, 6)]


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def files_in(path: str) -> list[str]:
    return [f for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")]


def test_a_stopped_write_leaves_the_earlier_version(spark, scratch):
    path = f"{scratch}/table"
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            publish(spark.range(99).select(F.expr("if(id > 90, raise_error('stopped'), id)").cast("long").alias("id")), path)
        assert read_published(spark, path).count() == 3
    before = read_published(spark, path)
    publish(read_published(spark, path).where("id > 0"), path)
    assert (read_published(spark, path).count(), before.count()) == (2, 3)
    for n in range(5):
        publish(spark.range(n), path)
    assert read_published(spark, path).count() == 4 and len(os.listdir(path)) <= 5
    assert publish(spark.range(0), path).dtypes == [("id", "bigint")]


def test_only_folders_made_here_are_removed(spark, scratch):
    other = f"{scratch}/kept"
    spark.range(1).write.parquet(other)
    storage.remove_made(spark, other)
    storage.remove_made(spark, scratch)
    assert files_in(other)
    with storage.staged(spark.range(5), "test") as rows:
        folder = rows.inputFiles()[0].removeprefix("file://").rpartition("/")[0]
        assert files_in(folder) and rows.count() == 5
    assert not os.path.exists(folder)


def deliveries(spark):
    """Made-up deliveries, with ids that come again and one without an id."""
    rows = [[(i, i % 3, "abc"[i % 3 - n % 2], DAYS[0], DAYS[n], 0.5) for i in range(n * 5, n * 5 + 9)] for n in range(4)]
    return [spark.createDataFrame([*part, (None, 1, str(n), None, DAYS[n], None)], DDL) for n, part in enumerate(rows)]


def test_compaction_changes_nothing_that_readers_see(spark, scratch):
    plain, table = ([f"{scratch}/{name}-{kind}" for kind in ("stored", "counts")] for name in ("plain", "compacted"))
    for n, delivery in enumerate(deliveries(spark)):
        for stored, counts in (plain, table):
            # The tenth delivery is later than the ninth.
            inc.merge_new_detections(spark, stored, delivery, str(n + 8))
            inc.count_delivery(spark, stored, counts, str(n + 8))
        if n != 2:
            inc.compact(spark, *table)
    expected = rows_of(inc.stored_detections(spark, plain[0])), rows_of(inc.counts_with_deliveries(spark, plain[1]))
    assert {r[3] for r in expected[1]} >= {"8", "10", "11"}
    for again in range(2):
        assert (rows_of(inc.stored_detections(spark, table[0])), rows_of(inc.counts_with_deliveries(spark, table[1]))) == expected
        assert rows_of(inc.current_counts(spark, table[1])) == rows_of(inc.current_counts(spark, plain[1]))
        inc.compact(spark, *table)
        inc.merge_new_detections(spark, table[0], deliveries(spark)[1], "9")
        inc.count_delivery(spark, table[0], table[1], "9")
    assert [len(files_in(path)) for path in table] == [1, 1]


def test_a_stopped_compaction_can_be_run_again(spark, scratch, monkeypatch):
    stored, counts = f"{scratch}/stored", f"{scratch}/counts"
    for n, delivery in enumerate(deliveries(spark)[:3]):
        inc.merge_new_detections(spark, stored, delivery, str(n))
        inc.count_delivery(spark, stored, counts, str(n))
    expected = rows_of(inc.stored_detections(spark, stored)), rows_of(inc.counts_with_deliveries(spark, counts))
    real, calls = inc.make_current, []

    def stopping(*args):
        calls.append(args)
        if len(calls) in (1, 3):
            raise InterruptedError
        real(*args)

    # It stops before the first table's switch, then between the two tables, then not at all.
    monkeypatch.setattr(inc, "make_current", stopping)
    for _ in range(2):
        with pytest.raises(InterruptedError):
            inc.compact(spark, stored, counts)
        assert (rows_of(inc.stored_detections(spark, stored)), rows_of(inc.counts_with_deliveries(spark, counts))) == expected
    inc.compact(spark, stored, counts)
    assert (rows_of(inc.stored_detections(spark, stored)), rows_of(inc.counts_with_deliveries(spark, counts))) == expected
    with pytest.raises(ValueError, match="compacted"):
        inc.merge_new_detections(spark, stored, deliveries(spark)[0], "compacted")


@pytest.fixture()
def job_inputs(spark, scratch):
    log = [(1, 1, "a", DAYS[0], DAYS[0], 0.1), (2, 1, "a", DAYS[1], DAYS[1], 0.1), (2, 1, "a", DAYS[1], DAYS[2], 0.1),
           (3, 1, "b", DAYS[3], DAYS[3], 0.9), (4, 1, "c", None, DAYS[3], None), (5, 9, "a", DAYS[0], DAYS[0], 0.5)]
    spark.createDataFrame(log, DDL).write.parquet(f"{scratch}/detections")
    spark.createDataFrame([(1, "P", 0)], "geographical_location_oid long, geographical_location string, load_seq long").write.parquet(f"{scratch}/locations")
    return spark, f"{scratch}/detections", f"{scratch}/locations", f"{scratch}/out"


def test_job_with_own_strategies(job_inputs):
    spark, *_, out = job_inputs
    scores = {"recency": F.max("detected_at"), "trust": F.avg("confidence"), "count": F.count(F.lit(1))}
    for _ in range(2):
        result = ranking_job(*job_inputs, scores, 2)
    assert rows_of(result.rankings["recency"]) == Counter([("P", 1, "b"), ("P", 2, "a"), ("Unknown(9)", 1, "a")])
    assert rows_of(read_published(spark, f"{out}/trust")) == rows_of(result.rankings["recency"])
    assert rows_of(result.rankings["count"]) == Counter([("P", 1, "a"), ("P", 2, "b"), ("Unknown(9)", 1, "a")])
    assert rows_of(result.shortfalls) == Counter([(9, 1, "Only fewer than 2 items found for 9 (Unknown)")])
    assert ranking_job(*job_inputs, scores, 0).rankings["count"].count() == 0


def test_job_leaves_no_staged_rows(job_inputs):
    spark, *_, out = job_inputs
    root = storage.storage_root(spark).removeprefix("file:")
    top_items_job(*job_inputs, 2, shortfall_path=f"{out}-short")
    before = len(files_in(root))
    for _ in range(3):
        top_items_job(*job_inputs, 2, shortfall_path=f"{out}-short")
    assert len(files_in(root)) == before
    assert current_folder(spark, out) is not None


def test_rank_items_over_several_parts(spark):
    counts = spark.createDataFrame([(loc, item, i % 7) for loc in (None, 1, 2) for i, item in enumerate(
        [None, *(f"{c}{d}" for c in "aBé" for d in range(100))])], "geographical_location_oid long, item_name string, item_count long")
    found = {(r[0], r[1]): r[3] for r in rank_items(counts.repartition(5)).collect()}
    for loc in (None, 1, 2):
        rows = sorted(((-n, item is None, (item or "").encode(), item) for of, item, n in counts.collect() if of == loc))
        assert [found[loc, row[3]] for row in rows] == list(range(1, 302))
    cut = top_k_per_group(counts, "geographical_location_oid", [F.col("item_count").desc(), F.col("item_name").asc_nulls_last()], 50, buckets=4)
    assert {(r[0], r[1]): r[3] for r in cut.collect()} == {k: n for k, n in found.items() if n <= 50}


def test_names_fold_by_case_space_and_form():
    assert fold_text("Straße") == fold_text("STRASSE  ") == "strasse"
    assert fold_text("É") == fold_text("é") == "é"
    assert fold_text("ı") == "ı" != fold_text("I")


def test_an_empty_log_has_an_empty_quarantine(spark, scratch):
    write_quarantine(spark.createDataFrame([], DDL), f"{scratch}/q")
    assert read_quarantine(spark, f"{scratch}/q").count() == 0


def test_compacted_files_follow_the_size_of_the_table(spark, scratch, monkeypatch):
    stored, counts = f"{scratch}/stored", f"{scratch}/counts"
    for n, delivery in enumerate(deliveries(spark)):
        inc.merge_new_detections(spark, stored, delivery, str(n))
    monkeypatch.setattr(inc, "FILE_BYTES", 1000)
    inc.compact(spark, stored, counts)
    assert len(files_in(stored)) > 1
    monkeypatch.undo()
    inc.compact(spark, stored, counts)
    assert len(files_in(stored)) == 1
