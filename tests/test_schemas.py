"""Every ready-made query returns exactly the documented columns and types."""

from __future__ import annotations

import pytest

from sightline.plans import batch

SCHEMAS = {
    "approx_delay_quantiles": "geographical_location_oid bigint, rows bigint, p50 double, p90 double, p99 double",
    "approx_distinct_items_per_location": "geographical_location_oid bigint, estimated_items bigint",
    "approx_distinct_locations_per_item": "item_name string, estimated_locations bigint",
    "approx_top_items_per_location": (
        "geographical_location_oid bigint, item_rank int, item_name string, estimated_count bigint"
    ),
    "collapse_locations": "geographical_location_oid bigint, geographical_location string, load_seq bigint",
    "collect_top_items": (
        "geographical_location_oid bigint, items array<struct<item_name:string,item_count:bigint>>, is_short "
        "boolean"
    ),
    "conflicting_detection_ids": (
        "detection_oid bigint, geographical_location_oid bigint, item_name string, copies bigint, is_survivor "
        "boolean"
    ),
    "count_items": "geographical_location_oid bigint, item_name string, item_count bigint",
    "count_items_salted": "geographical_location_oid bigint, item_name string, item_count bigint",
    "daily_top_items": (
        "geographical_location_oid bigint, detection_date date, item_rank int, item_name string, item_count "
        "bigint"
    ),
    "dedupe_detections": (
        "detection_oid bigint, geographical_location_oid bigint, item_name string, detected_at timestamp, "
        "received_at timestamp, confidence double"
    ),
    "detection_delay_stats": (
        "geographical_location_oid bigint, rows bigint, min_delay double, max_delay double, avg_delay double, "
        "late_rows bigint"
    ),
    "distinct_location_items": "geographical_location_oid bigint, item_name string",
    "duplicate_detection_report": (
        "detection_oid bigint, copies bigint, distinct_rows bigint, is_conflicting boolean, first_received "
        "timestamp, last_received timestamp"
    ),
    "filter_short_locations": "geographical_location_oid bigint, distinct_items bigint, is_short boolean",
    "first_and_last_sightings": (
        "geographical_location_oid bigint, item_name string, item_count bigint, first_seen timestamp, "
        "last_seen timestamp"
    ),
    "flag_short_locations": "geographical_location_oid bigint, distinct_items bigint, is_short boolean",
    "flatten_top_items": "geographical_location_oid bigint, item_rank int, item_name string, item_count bigint",
    "global_top_items": "item_rank int, item_name string, item_count bigint",
    "hourly_item_counts": (
        "geographical_location_oid bigint, item_name string, window_start timestamp, item_count bigint"
    ),
    "idle_locations": "geographical_location_oid bigint, geographical_location string",
    "item_name_variants": "normalized_item string, item_name string, detections bigint",
    "item_share_per_location": (
        "geographical_location_oid bigint, item_name string, item_count bigint, location_total bigint, share "
        "double"
    ),
    "label_unknown_locations": "geographical_location_oid bigint, geographical_location string",
    "late_detection_report": (
        "geographical_location_oid bigint, received_date date, total_rows bigint, late_rows bigint, "
        "max_delay_seconds double"
    ),
    "load_detections_validated": (
        "detection_oid bigint, geographical_location_oid bigint, item_name string, detected_at timestamp, "
        "received_at timestamp, confidence double"
    ),
    "location_activity": (
        "geographical_location_oid bigint, detections bigint, distinct_items bigint, first_seen timestamp, "
        "last_seen timestamp, active_days bigint"
    ),
    "location_coverage": "geographical_location_oid bigint, distinct_items bigint, is_short boolean",
    "location_dimension_issues": (
        "geographical_location_oid bigint, load_rows bigint, null_name boolean, shared_name boolean"
    ),
    "location_hourly_profile": "geographical_location_oid bigint, hour_of_day int, detections bigint, share double",
    "location_name_history": (
        "geographical_location_oid bigint, change_seq bigint, geographical_location string, valid_from "
        "timestamp, valid_to timestamp, is_current boolean"
    ),
    "location_skew_report": "geographical_location_oid bigint, row_count bigint, share double, is_hot boolean",
    "lookup_location_names": (
        "geographical_location_oid bigint, item_rank int, item_name string, geographical_location string, "
        "is_known boolean"
    ),
    "most_recent_items": "geographical_location_oid bigint, item_name string, last_seen timestamp, item_rank int",
    "new_items_per_location": (
        "geographical_location_oid bigint, item_name string, first_seen timestamp, detections_in_week bigint"
    ),
    "project_columns": "detection_oid bigint, geographical_location_oid bigint, item_name string",
    "quarantine_invalid_detections": (
        "detection_oid bigint, geographical_location_oid bigint, item_name string, detected_at timestamp, "
        "received_at timestamp, confidence double, reject_reason string"
    ),
    "rank_by_strategy": "geographical_location_oid bigint, item_name string, days_seen bigint, item_rank int",
    "rank_change_between_weeks": (
        "geographical_location_oid bigint, item_name string, rank_a int, rank_b int, status string"
    ),
    "rank_items": "geographical_location_oid bigint, item_name string, item_count bigint, item_rank int",
    "ranking_with_counts": (
        "geographical_location_oid bigint, geographical_location string, item_rank int, item_name string, "
        "item_count bigint"
    ),
    "rare_items_per_location": "geographical_location_oid bigint, item_name string, item_count bigint, item_rank int",
    "rolling_7day_item_counts": (
        "geographical_location_oid bigint, item_name string, day date, count_day bigint, count_7d bigint"
    ),
    "scan_detections": (
        "detection_oid bigint, geographical_location_oid bigint, item_name string, detected_at timestamp, "
        "received_at timestamp, confidence double"
    ),
    "scan_locations": "geographical_location_oid bigint, geographical_location string, load_seq bigint",
    "shortfall_report": "geographical_location_oid bigint, distinct_items bigint, message string",
    "top_items_by_confidence": "geographical_location_oid bigint, item_name string, score double, item_rank int",
    "top_items_by_days_seen": "geographical_location_oid bigint, item_name string, days_seen bigint, item_rank int",
    "top_items_job": "geographical_location string, item_rank int, item_name string",
    "top_items_large_x": "geographical_location string, item_rank int, item_name string",
    "top_items_normalized_names": "geographical_location string, item_rank int, item_name string",
    "top_items_per_location": "geographical_location string, item_rank int, item_name string",
    "top_items_per_location_name": "geographical_location string, item_rank int, item_name string, item_count bigint",
    "top_items_salted": "geographical_location string, item_rank int, item_name string",
    "top_items_with_ties": "geographical_location_oid bigint, item_name string, item_count bigint, item_rank int",
    "top_k_per_group": "geographical_location_oid bigint, item_name string, item_count bigint, item_rank int",
    "top_locations_per_item": (
        "item_name string, location_rank int, geographical_location_oid bigint, geographical_location string, "
        "item_count bigint"
    ),
    "unknown_location_report": (
        "geographical_location_oid bigint, detections bigint, first_received timestamp, in_updates boolean"
    ),
    "upsert_locations": "geographical_location_oid bigint, geographical_location string, updated_at timestamp",
    "top_items_per_region": "region_oid bigint, region_name string, item_rank int, item_name string, item_count bigint",
    "item_visits": (
        "geographical_location_oid bigint, item_name string, visit_start timestamp, visit_end timestamp, detections bigint"
    ),
    "items_seen_together": (
        "item_a string, item_b string, scenes_together bigint, scenes_a bigint, scenes_b bigint, lift double"
    ),
    "location_silences": (
        "geographical_location_oid bigint, silent_from timestamp, silent_until timestamp, expected_in_longest double, "
        "last_seen timestamp, expected_since_last double"
    ),
    "location_item_trend": "geographical_location_oid bigint, item_name string, detections bigint, slope double, trend string",
    "item_counts_by_name_at_detection": (
        "geographical_location_oid bigint, geographical_location string, item_name string, item_count bigint"
    ),
    "ranking_job_by_strategy": "strategy string, geographical_location string, item_rank int, item_name string",
    "unusual_hours": "geographical_location_oid bigint, hour_start timestamp, detections bigint, expected double",
    "confidence_drift": (
        "geographical_location_oid bigint, rows_before bigint, rows_last_week bigint, mean_before double, "
        "mean_last_week double, distance double, has_drifted boolean"
    ),
    "write_ranking": "geographical_location string, item_rank int, item_name string",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_schema(spark, sf0001, name):
    df = getattr(batch, name)(spark, sf0001)
    assert ", ".join(f"{n} {t}" for n, t in df.dtypes) == SCHEMAS[name]


def test_every_query_has_a_documented_schema():
    names = {
        n for n in dir(batch)
        if not n.startswith("_") and callable(getattr(batch, n)) and getattr(getattr(batch, n), "__module__", "") == batch.__name__
    }
    assert names == set(SCHEMAS)
