"""Schema checks before work starts, Parquet writes that replace, and job reruns."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sightline.plans.top_items import top_items_job
from sightline.sources.tables import SchemaError, read_detections, read_locations
from sightline.sources.versions import free_folder, read_published

FULL_DDL = ("detection_oid bigint, geographical_location_oid bigint, item_name string, "
            "detected_at timestamp, received_at timestamp, confidence double")


def write(spark, path, ddl, rows):
    spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(path)
    return path


def test_narrow_ids_are_widened_and_optional_columns_filled(spark, scratch):
    path = write(spark, f"{scratch}/d", "detection_oid int, geographical_location_oid short, item_name string, "
                 "extra string", [(1, 2, "a", "x"), (1, 2, "a", "y")])
    df = read_detections(spark, path)
    assert df.dtypes == [("detection_oid", "bigint"), ("geographical_location_oid", "bigint"),
                         ("item_name", "string"), ("detected_at", "timestamp"), ("received_at", "timestamp"),
                         ("confidence", "double")]
    assert Counter(tuple(r) for r in df.collect()) == Counter({(1, 2, "a", None, None, None): 2})


@pytest.mark.parametrize("ddl, column", [
    ("detection_oid bigint, item_name string", "geographical_location_oid"),
    ("detection_oid string, geographical_location_oid bigint, item_name string", "detection_oid"),
    ("detection_oid bigint, geographical_location_oid bigint, item_name int", "item_name"),
    ("detection_oid bigint, geographical_location_oid double, item_name string", "geographical_location_oid"),
    ("detection_oid bigint, geographical_location_oid bigint, item_name string, confidence string", "confidence"),
])
def test_broken_schema_fails_naming_the_column(spark, scratch, ddl, column):
    path = write(spark, f"{scratch}/d", ddl, [])
    with pytest.raises(SchemaError, match=column):
        read_detections(spark, path)


def test_job_writes_nothing_when_an_input_is_broken(spark, scratch):
    dets = write(spark, f"{scratch}/d", "detection_oid bigint, item_name string", [(1, "a")])
    locs = write(spark, f"{scratch}/l", "geographical_location_oid bigint, geographical_location string", [(1, "P")])
    with pytest.raises(SchemaError, match="geographical_location_oid"):
        top_items_job(spark, dets, locs, f"{scratch}/out", 10)
    assert not os.path.exists(f"{scratch}/out")


def test_location_ids_are_widened(spark, scratch):
    locs = write(spark, f"{scratch}/l", "geographical_location_oid int, geographical_location string", [(1, "P")])
    assert read_locations(spark, locs).dtypes[0] == ("geographical_location_oid", "bigint")


def test_empty_result_still_writes_a_readable_folder(spark, scratch):
    dets = write(spark, f"{scratch}/d", FULL_DDL, [])
    locs = write(spark, f"{scratch}/l", "geographical_location_oid bigint, geographical_location string, "
                 "load_seq bigint", [(1, "P", 0)])
    top_items_job(spark, dets, locs, f"{scratch}/out", 10)
    back = read_published(spark, f"{scratch}/out")
    assert back.dtypes == [("geographical_location", "string"), ("item_rank", "int"), ("item_name", "string")]
    assert back.count() == 0


def test_rerun_replaces_earlier_output_and_stale_attempts(spark, scratch):
    dets = write(spark, f"{scratch}/d", FULL_DDL, [(1, 1, "a", None, None, None), (2, 1, "b", None, None, None),
                                                   (3, 1, "b", None, None, None)])
    locs = write(spark, f"{scratch}/l", "geographical_location_oid bigint, geographical_location string, "
                 "load_seq bigint", [(1, "P", 0)])
    out = f"{scratch}/out"
    # Leftovers of an attempt that stopped mid-write: committed-looking rows and task output.
    stale = spark.createDataFrame([("stale", 1, "zzz")], "geographical_location string, item_rank int, item_name string")
    for folder in (out, free_folder(spark, out)):
        stale.write.parquet(folder)
        stale.write.parquet(f"{folder}/_temporary/0/_temporary/attempt_0")
    first = top_items_job(spark, dets, locs, out, 10)
    expected = Counter({("P", 1, "b"): 1, ("P", 2, "a"): 1})
    assert Counter(tuple(r) for r in first.ranking.collect()) == expected
    second = top_items_job(spark, dets, locs, out, 10)
    assert Counter(tuple(r) for r in second.ranking.collect()) == expected
    assert Counter(tuple(r) for r in second.shortfalls.collect()) == Counter(
        {(1, 2, "Only fewer than 10 items found for 1 (P)"): 1}
    )


def test_job_output_matches_flagship_at_scale(spark, sf0001, scratch):
    from sightline.plans import batch
    result = top_items_job(spark, f"{sf0001}/detections.parquet", f"{sf0001}/locations.parquet",
                           f"{scratch}/out", 10, shortfall_path=f"{scratch}/short")
    flagship = batch.top_items_per_location(spark, sf0001)
    assert Counter(tuple(r) for r in result.ranking.collect()) == Counter(tuple(r) for r in flagship.collect())
    report = batch.shortfall_report(spark, sf0001)
    assert Counter(tuple(r) for r in result.shortfalls.collect()) == Counter(tuple(r) for r in report.collect())
    assert result.ranking.where(F.col("item_rank") > 10).count() == 0


def test_locations_without_load_seq_use_file_order(spark, scratch):
    from sightline.operators.lookup import collapse_locations

    folder = f"{scratch}/locations"
    ddl = "geographical_location_oid bigint, geographical_location string"
    spark.createDataFrame([(1, "A"), (1, "Z"), (2, "B")], ddl).coalesce(1).write.parquet(f"{folder}/part=0")
    spark.createDataFrame([(1, "M"), (3, "C")], ddl).coalesce(1).write.parquet(f"{folder}/part=1")
    collapsed = collapse_locations(read_locations(spark, folder))
    assert {r[0]: r[1] for r in collapsed.collect()} == {1: "M", 2: "B", 3: "C"}
    single = f"{scratch}/single"
    spark.createDataFrame([(1, "A"), (1, "Z"), (1, "M")], ddl).coalesce(1).write.parquet(single)
    assert collapse_locations(read_locations(spark, single)).first()[1] == "M"
