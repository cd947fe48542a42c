"""The flagship ranking and the scheduled job that writes it.

Plan shape for the fact side: one exchange by detection id (deduplication,
map-side combined), one by (location, item) (counting, map-side combined) and
one by location (ranking, with a partial top-X limit before it). The location
names are attached last, to at most X rows per location, through a broadcast of
the collapsed dimension that Spark's size thresholds allow.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import ITEM, LOCATION_ID, LOCATION_NAME, location_label, shortfall_message
from sightline.functions.text import fold_item_name
from sightline.operators.aggregate import count_items, count_items_salted
from sightline.operators.coverage import location_coverage, shortfall_report
from sightline.operators.dedupe import dedupe_detections, surviving_columns
from sightline.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, lookup_location_names
from sightline.operators.ranking import RANK, top_items, top_k_per_group
from sightline.sources.storage import fresh_folder, staged
from sightline.sources.tables import read_detections, read_locations
from sightline.sources.versions import publish

def item_counts(detections: DataFrame, salts: int | None = None) -> DataFrame:
    """Deduplicated detections counted per (location id, item); salted when ``salts`` is set."""
    if salts:
        pairs = surviving_columns(detections, [LOCATION_ID, ITEM])
        return count_items_salted(pairs, salts)
    return count_items(surviving_columns(detections, [LOCATION_ID, ITEM]))


def ranked_top_items(detections: DataFrame, x: int = 10, salts: int | None = None,
                     buckets: int | None = None) -> DataFrame:
    """Each location id's top ``x`` items with counts: location id, item_rank, item_name, item_count."""
    return top_items(item_counts(detections, salts), x, buckets=buckets).select(LOCATION_ID, RANK, ITEM, "item_count")


def named_top_items(detections: DataFrame, locations: DataFrame, x: int = 10, salts: int | None = None,
                    max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS,
                    buckets: int | None = None) -> DataFrame:
    """The top ``x`` rows with the dimension name, ``is_known`` marker and display label."""
    top = ranked_top_items(detections, x, salts, buckets)
    named = lookup_location_names(top, locations, max_broadcast_rows)
    return named.withColumn("location_label", location_label())


def top_items_per_location(detections: DataFrame, locations: DataFrame, x: int = 10,
                           salts: int | None = None,
                           max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS,
                           buckets: int | None = None) -> DataFrame:
    """The ranking: location label, item_rank from 1, item_name; at most ``x`` rows per location id.

    Two ids sharing a name produce separate, possibly identical rows. With
    ``salts`` the counting is spread over that many salt buckets first. With
    ``buckets`` each location is cut in so many parts first, for an ``x`` in the thousands.
    """
    named = named_top_items(detections, locations, x, salts, max_broadcast_rows, buckets)
    return named.select(F.col("location_label").alias(LOCATION_NAME), RANK, ITEM)


@dataclass
class JobResult:
    """What a job run produced: the ranking read back from its output, and the shortfall report."""

    ranking: DataFrame
    shortfalls: DataFrame


def shortfalls_from_named(named: DataFrame, x: int) -> DataFrame:
    """Shortfall report from named top-``x`` rows; short locations keep all their items."""
    per_location = named.groupBy(LOCATION_ID).agg(
        F.count(F.lit(1)).alias("distinct_items"),
        F.max(LOCATION_NAME).alias(LOCATION_NAME),
        F.max("is_known").alias("is_known"),
    )
    short = per_location.where(F.col("distinct_items") < F.lit(x))
    return short.select(LOCATION_ID, "distinct_items", shortfall_message(x).alias("message"))


def top_items_job(spark: SparkSession, detections_path: str, locations_path: str, output_path: str,
                  x: int = 10, shortfall_path: str | None = None, salts: int | None = None,
                  max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> JobResult:
    """Parquet to Parquet: deduplicate, rank each location's top ``x`` items, name, write.

    Both inputs are checked before any work starts (a missing or mistyped
    required column raises ``SchemaError``, extra columns are ignored). The
    facts are scanned once: the small named top-``x`` frame is kept in the
    shared storage folder until the ranking and the shortfall report, both
    derived from it, are written. Each becomes the new version of its table in
    one step, so a stopped run leaves the earlier one current; read them with
    :func:`~sightline.sources.versions.read_published`. An empty ranking still
    has its three columns. The report goes to ``shortfall_path`` when given.
    """
    detections = read_detections(spark, detections_path)
    locations = read_locations(spark, locations_path)
    named = named_top_items(detections, locations, x, salts, max_broadcast_rows)
    with staged(named.select(LOCATION_ID, RANK, ITEM, LOCATION_NAME, "is_known", "location_label"), "top-items") as top:
        ranking = publish(top.select(F.col("location_label").alias(LOCATION_NAME), RANK, ITEM), output_path)
        return JobResult(ranking, publish(shortfalls_from_named(top, x), shortfall_path or fresh_folder(spark, "shortfalls")))


@dataclass
class StrategyResult:
    """The rankings of a job run by strategy, and its shortfall report."""

    rankings: dict[str, DataFrame]
    shortfalls: DataFrame


def ranking_job(spark: SparkSession, detections_path: str, locations_path: str, output_path: str,
                strategies: Mapping[str, Column], x: int = 10) -> StrategyResult:
    """The scheduled job with ranking strategies of the caller's own.

    A strategy is a name and an aggregate over the deduplicated detections of an item
    at a location, such as ``F.max("detected_at")``: the larger, the higher the item
    ranks, with NULL last and equal scores by item name. All scores are computed in one pass.
    Each ranking is published at ``output_path/<name>``, the shortfall report at
    ``output_path/shortfalls``; a stopped run leaves the earlier versions current.
    """
    if "shortfalls" in strategies:
        raise ValueError("'shortfalls' is the name of the report")
    deduped = dedupe_detections(read_detections(spark, detections_path))
    locations = read_locations(spark, locations_path)
    scores = [score.alias(f"score_{i}") for i, score in enumerate(strategies.values())]
    rankings = {}
    with staged(deduped.groupBy(LOCATION_ID, ITEM).agg(F.count(F.lit(1)).alias("item_count"), *scores), "scores") as scored:
        for i, name in enumerate(strategies):
            top = top_k_per_group(scored, LOCATION_ID, [F.col(f"score_{i}").desc_nulls_last(), F.col(ITEM).asc_nulls_last()], x)
            named = lookup_location_names(top, locations)
            rankings[name] = publish(named.select(location_label().alias(LOCATION_NAME), RANK, ITEM), f"{output_path}/{name}")
        report = shortfall_report(location_coverage(scored, x), locations, x)
        return StrategyResult(rankings, publish(report, f"{output_path}/shortfalls"))


def top_items_normalized_names(detections: DataFrame, locations: DataFrame, x: int = 10,
                               max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The ranking after folding spellings that differ only in case, surrounding space or Unicode form.

    Exact counts come first; folding then runs once per distinct spelling and
    the folded counts are summed per (location, folded item) before ranking.
    """
    counts = item_counts(detections)
    spellings = counts.select(ITEM).distinct().withColumn("__folded", fold_item_name(ITEM))
    joined = counts.join(
        spellings.withColumnRenamed(ITEM, "__spelling"), F.col(ITEM).eqNullSafe(F.col("__spelling")), "inner"
    )
    folded = joined.groupBy(LOCATION_ID, F.col("__folded").alias(ITEM)).agg(
        F.sum("item_count").cast("bigint").alias("item_count")
    )
    top = top_items(folded, x)
    named = lookup_location_names(top, locations, max_broadcast_rows)
    return named.select(location_label().alias(LOCATION_NAME), RANK, ITEM)


def top_items_per_location_name(detections: DataFrame, locations: DataFrame, x: int = 10,
                                max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Top ``x`` items per location label, merging ids that share a name.

    Counts are labelled per (id, item) and then summed per (label, item); a
    NULL name is one group, and unknown ids keep their ``Unknown(<id>)`` label.
    """
    counts = item_counts(detections)
    labelled = lookup_location_names(counts, locations, max_broadcast_rows).withColumn(
        "__label", location_label()
    )
    per_label = labelled.groupBy(F.col("__label").alias(LOCATION_NAME), ITEM).agg(
        F.sum("item_count").cast("bigint").alias("item_count")
    )
    top = top_items(per_label, x, group=LOCATION_NAME)
    return top.select(LOCATION_NAME, RANK, ITEM, "item_count")
