"""sightline: rank what was detected where, on Spark.

Object-detection logs arrive from cameras at geographical locations, often more
than once and sometimes in conflicting versions. This package turns them into
per-location rankings of the most often detected items, plus the reports a data
team needs around that ranking: deduplication audits, dimension upkeep, time
series, incremental and streaming maintenance, and approximate summaries.

Everything is a function from DataFrames to a lazy DataFrame, so Catalyst sees
one plan per query. Jobs that write take their paths as arguments.
"""

from sightline.functions.columns import (
    DETECTION_COLUMNS,
    SURVIVOR_ORDER,
    item_order,
    location_label,
)
from sightline.operators.aggregate import count_items, count_items_salted
from sightline.operators.dedupe import (
    dedupe_detections,
    distinct_location_items,
    keep_first_per_key,
)
from sightline.operators.lookup import collapse_locations, lookup_location_names
from sightline.operators.ranking import (
    collect_top_items,
    flatten_top_items,
    rank_items,
    top_k_per_group,
)
from sightline.plans.top_items import top_items_job, top_items_per_location
from sightline.sources.tables import SchemaError, read_detections, read_locations

__all__ = [
    "DETECTION_COLUMNS",
    "SURVIVOR_ORDER",
    "SchemaError",
    "collapse_locations",
    "collect_top_items",
    "count_items",
    "count_items_salted",
    "dedupe_detections",
    "distinct_location_items",
    "flatten_top_items",
    "item_order",
    "keep_first_per_key",
    "location_label",
    "lookup_location_names",
    "rank_items",
    "read_detections",
    "read_locations",
    "top_items_job",
    "top_items_per_location",
    "top_k_per_group",
]
