"""Physical plan shape of the flagship ranking: what should and should not be there."""

from __future__ import annotations

import re

from sightline.plans import batch


def formatted(df) -> str:
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_flagship_plan_shape(spark, sf001):
    text = formatted(batch.top_items_per_location(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "WindowGroupLimit" in text and "row_number(), 10, Partial" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    fact_scans = [s for s in scans if "detection_oid" in s]
    assert fact_scans == ["detection_oid:bigint,geographical_location_oid:bigint,item_name:string"]


def test_flagship_fact_side_shuffles_three_times(spark, sf001):
    text = formatted(batch.top_items_per_location(spark, sf001))
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    keys = [re.sub(r"#\d+L?", "", e).rsplit(",", 1)[0].strip() for e in exchanges]
    # Fact side (printed first): by id, by (location, item), by location; then the dimension by id.
    assert keys == ["detection_oid", "geographical_location_oid, item_name", "geographical_location_oid",
                    "geographical_location_oid"]


def test_large_x_cuts_within_buckets_before_the_final_ranking(spark, sf001):
    text = formatted(batch.top_items_large_x(spark, sf001))
    assert "xxhash64" in text


def test_salted_count_spreads_by_a_hash_of_the_id(spark, sf001):
    text = formatted(batch.count_items_salted(spark, sf001))
    assert "pmod(xxhash64(detection_oid" in text


def test_many_split_inputs_combine_copies_before_the_shuffle(spark, sf0001, scratch):
    from sightline.plans.top_items import top_items_per_location
    from sightline.sources.tables import read_detections, read_locations

    spread = f"{scratch}/detections"
    parallelism = spark.sparkContext.defaultParallelism
    read_detections(spark, f"{sf0001}/detections.parquet").repartition(2 * parallelism).write.parquet(spread)
    ranking = top_items_per_location(read_detections(spark, spread),
                                     read_locations(spark, f"{sf0001}/locations.parquet"), 10)
    text = formatted(ranking)
    # Copies of one id meet a partial aggregate in every scan task before the exchange by id.
    assert "partial_min" in text
    assert "REPARTITION_BY_COL" not in text


def test_a_single_file_is_combined_before_the_shuffle_too(spark, sf001):
    text = formatted(batch.top_items_per_location(spark, sf001))
    assert "partial_min" in text and "REPARTITION_BY_COL" not in text
    assert text.count("hashpartitioning(detection_oid") == 1
