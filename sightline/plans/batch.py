"""Ready-to-run queries over a folder of Parquet tables.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``detections.parquet``, ``locations.parquet`` and ``location_updates.parquet``,
and returns a lazy DataFrame. They fix the parameters a scheduled run uses
(X = 10, 10 salt buckets); the operators they call take those as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.columns import ITEM, LOCATION_ID, LOCATION_NAME, utc_date
from sightline.operators import approx as ax
from sightline.operators import dedupe as dd
from sightline.operators import dimension as dm
from sightline.operators import lookup as lk
from sightline.operators import monitoring as mo
from sightline.operators import presence as pr
from sightline.operators import profiles as pf
from sightline.operators import quality as qa
from sightline.operators import ranking as rk
from sightline.operators import regions as rg
from sightline.operators import timeseries as tsr
from sightline.operators.coverage import filter_short_locations as filter_short
from sightline.operators.coverage import location_coverage as coverage_of
from sightline.operators.coverage import shortfall_report as shortfalls_of
from sightline.plans import top_items as ti
from sightline.sources.storage import fresh_folder
from sightline.sources.tables import (
    detections_in,
    location_regions_in,
    location_updates_in,
    locations_in,
    region_tree_in,
    table_path,
)
from sightline.sources.versions import publish

TOP_X = 10
SALTS = 10
LARGE_X = 5000
# Parts that each location is cut in before a ranking of that size.
LARGE_X_BUCKETS = 16
# The first and the last full week of the detection log, as [start, end) in UTC.
FIRST_WEEK = ("2026-03-02", "2026-03-09")
LAST_WEEK = ("2026-04-20", "2026-04-27")
# The whole time that the log covers, and the first of its last 28 days.
LOG_PERIOD = ("2026-03-02", "2026-04-27")
TREND_START = "2026-03-30"


def top_items_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's ten most detected items, named; the flagship ranking."""
    return ti.top_items_per_location(detections_in(spark, tables_dir), locations_in(spark, tables_dir), TOP_X)


def top_items_salted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship ranking with counting spread over ten salt buckets."""
    return ti.top_items_per_location(
        detections_in(spark, tables_dir), locations_in(spark, tables_dir), TOP_X, salts=SALTS
    )


def top_items_large_x(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship ranking with X = 5000, so whole item lists of hot locations are kept."""
    return ti.top_items_per_location(detections_in(spark, tables_dir), locations_in(spark, tables_dir), LARGE_X,
                                     buckets=LARGE_X_BUCKETS)


def top_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the Parquet-to-Parquet job into a fresh output folder and read the ranking back."""
    result = ti.top_items_job(
        spark,
        table_path(tables_dir, "detections"),
        table_path(tables_dir, "locations"),
        fresh_folder(spark, "top-items-job"),
        TOP_X,
    )
    return result.ranking


def dedupe_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole row per detection id."""
    return dd.dedupe_detections(detections_in(spark, tables_dir))


def distinct_location_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (location, item) pair seen in any row, once."""
    return dd.distinct_location_items(detections_in(spark, tables_dir))


def count_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated detections per (location id, item)."""
    return ti.item_counts(detections_in(spark, tables_dir))


def count_items_salted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-(location, item) counts, computed through ten salt buckets."""
    return ti.item_counts(detections_in(spark, tables_dir), salts=SALTS)


def rank_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every location, ranked by count without a cut."""
    return rk.rank_items(ti.item_counts(detections_in(spark, tables_dir)))


def collect_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's top ten (item, count) pairs as one ordered list, with the short flag."""
    return rk.collect_top_items(ti.item_counts(detections_in(spark, tables_dir)), TOP_X)


def flatten_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collected top-ten lists turned back into one row per item with its position."""
    collected = rk.collect_top_items(ti.item_counts(detections_in(spark, tables_dir)), TOP_X)
    return rk.flatten_top_items(collected)


def lookup_location_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-ten rows with the raw dimension name and whether the id is known."""
    top = ti.ranked_top_items(detections_in(spark, tables_dir), TOP_X)
    named = lk.lookup_location_names(top, locations_in(spark, tables_dir))
    return named.select(LOCATION_ID, rk.RANK, ITEM, LOCATION_NAME, "is_known")


def label_unknown_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of every location id in the detection log."""
    return lk.label_unknown_locations(detections_in(spark, tables_dir), locations_in(spark, tables_dir))


def collapse_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension reduced to its last-loaded row per id."""
    return lk.collapse_locations(locations_in(spark, tables_dir))


def location_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct items per detected location and whether it falls short of ten."""
    return coverage_of(ti.item_counts(detections_in(spark, tables_dir)), TOP_X)


def shortfall_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One warning per detected location with fewer than ten distinct items."""
    coverage = coverage_of(ti.item_counts(detections_in(spark, tables_dir)), TOP_X)
    return shortfalls_of(coverage, locations_in(spark, tables_dir), TOP_X)


def ranking_with_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-ten ranking with location id, label and count, for audits and joins."""
    named = ti.named_top_items(detections_in(spark, tables_dir), locations_in(spark, tables_dir), TOP_X)
    return named.select(LOCATION_ID, F.col("location_label").alias(LOCATION_NAME), rk.RANK, ITEM, "item_count")


def top_items_normalized_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking with item spellings folded (Unicode NFC, trimmed, lower case)."""
    return ti.top_items_normalized_names(detections_in(spark, tables_dir), locations_in(spark, tables_dir), TOP_X)


def top_items_per_location_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten items per location label, ids sharing a name merged."""
    return ti.top_items_per_location_name(detections_in(spark, tables_dir), locations_in(spark, tables_dir), TOP_X)


def top_items_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten per location where items tied at the cut all stay and share a rank."""
    counts = ti.item_counts(detections_in(spark, tables_dir))
    top = rk.top_k_with_ties(counts, LOCATION_ID, [F.col("item_count").desc()], TOP_X)
    return top.select(LOCATION_ID, ITEM, "item_count", rk.RANK)


def item_share_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's share of its location's deduplicated detections."""
    return pf.item_share_per_location(ti.item_counts(detections_in(spark, tables_dir)))


def rare_items_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's ten least detected items."""
    return pf.rare_items_per_location(ti.item_counts(detections_in(spark, tables_dir)), TOP_X)


def global_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most detected items over all locations."""
    return pf.global_top_items(ti.item_counts(detections_in(spark, tables_dir)), TOP_X)


def top_locations_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each item, its ten busiest locations with their labels."""
    top = pf.top_locations_per_item(ti.item_counts(detections_in(spark, tables_dir)), TOP_X)
    labelled = lk.label_locations(top, locations_in(spark, tables_dir))
    return labelled.select(ITEM, "location_rank", LOCATION_ID, LOCATION_NAME, "item_count")


def top_items_by_days_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank strategy by persistence: items seen on the most distinct UTC days."""
    deduped = dd.surviving_columns(detections_in(spark, tables_dir), [LOCATION_ID, ITEM, "detected_at"])
    days = F.count_distinct(utc_date("detected_at"))
    top = rk.rank_by_score(deduped, days, TOP_X, score_col="days_seen")
    return top.select(LOCATION_ID, ITEM, F.col("days_seen").cast("bigint").alias("days_seen"), rk.RANK)


def top_items_by_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank strategy with a supplied score: total plausible confidence (0 to 1) per item."""
    deduped = dd.dedupe_detections(detections_in(spark, tables_dir))
    plausible = F.col("confidence").between(0.0, 1.0)
    score = F.coalesce(F.sum(F.when(plausible, F.col("confidence"))), F.lit(0.0))
    top = rk.rank_by_score(deduped, score, TOP_X, score_col="score")
    return top.select(LOCATION_ID, ITEM, "score", rk.RANK)


def most_recent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank strategy by recency: items with the latest sighting first."""
    deduped = dd.surviving_columns(detections_in(spark, tables_dir), [LOCATION_ID, ITEM, "detected_at"])
    top = rk.rank_by_score(deduped, F.max("detected_at"), TOP_X, score_col="last_seen")
    return top.select(LOCATION_ID, ITEM, "last_seen", rk.RANK)


def daily_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten items per location and UTC detection day."""
    deduped = dd.surviving_columns(detections_in(spark, tables_dir), [LOCATION_ID, ITEM, "detected_at"])
    return tsr.daily_top_items(deduped, TOP_X)


def hourly_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated detections per location, item and UTC hour."""
    deduped = dd.surviving_columns(detections_in(spark, tables_dir), [LOCATION_ID, ITEM, "detected_at"])
    return tsr.hourly_item_counts(deduped)


def rolling_7day_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and trailing seven-day counts per location and item."""
    deduped = dd.surviving_columns(detections_in(spark, tables_dir), [LOCATION_ID, ITEM, "detected_at"])
    return tsr.rolling_item_counts(deduped, 7)


def first_and_last_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last detection time and count per location and item."""
    deduped = dd.surviving_columns(detections_in(spark, tables_dir), [LOCATION_ID, ITEM, "detected_at"])
    return pf.first_and_last_sightings(deduped)


def location_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, variety and time span of each detected location."""
    deduped = dd.surviving_columns(detections_in(spark, tables_dir), [LOCATION_ID, ITEM, "detected_at"])
    return pf.location_activity(deduped)


def location_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw row share per location, flagging hot locations."""
    return pf.location_skew_report(detections_in(spark, tables_dir))


def new_items_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items first detected at a location during the last week of the data."""
    deduped = dd.surviving_columns(detections_in(spark, tables_dir), [LOCATION_ID, ITEM, "detected_at"])
    return pf.new_items_per_location(deduped, LAST_WEEK[0], LAST_WEEK[1])


def rank_change_between_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items entering, leaving or staying in each location's top ten from the first to the last week."""
    deduped = dd.surviving_columns(detections_in(spark, tables_dir), [LOCATION_ID, ITEM, "detected_at"])
    return pf.rank_change_between_weeks(deduped, FIRST_WEEK, LAST_WEEK, TOP_X)


def detection_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay statistics per location over all raw rows."""
    return pf.detection_delay_stats(detections_in(spark, tables_dir))


def late_detection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of rows arriving over an hour after detection, per location."""
    return pf.late_detection_report(detections_in(spark, tables_dir))


def load_detections_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection row, checked against the expected schema and projected onto it."""
    return detections_in(spark, tables_dir)


def quarantine_invalid_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the raw log into clean and quarantined tables, and read both back with reasons."""
    path = fresh_folder(spark, "quarantine")
    qa.write_quarantine(detections_in(spark, tables_dir), path)
    return qa.read_quarantine(spark, path).drop("outcome")


def duplicate_detection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection ids delivered more than once."""
    return qa.duplicate_detection_report(detections_in(spark, tables_dir))


def conflicting_detection_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Competing versions of disagreeing detection ids, with the surviving one marked."""
    return qa.conflicting_detection_ids(detections_in(spark, tables_dir))


def unknown_location_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected location ids missing from the dimension, with their traffic."""
    deduped = dd.surviving_columns(
        detections_in(spark, tables_dir), [LOCATION_ID, ITEM, "detected_at", "received_at"]
    )
    return qa.unknown_location_report(
        deduped, locations_in(spark, tables_dir), location_updates_in(spark, tables_dir)
    )


def idle_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension locations with no detections at all."""
    return qa.idle_locations(detections_in(spark, tables_dir), locations_in(spark, tables_dir))


def location_dimension_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated ids, NULL names and shared names in the dimension."""
    return qa.location_dimension_issues(locations_in(spark, tables_dir))


def item_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item spellings that differ only in case, surrounding space or Unicode form."""
    return qa.item_name_variants(ti.item_counts(detections_in(spark, tables_dir)))


def upsert_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the change feed to the dimension, write the merged table and read it back."""
    return publish(dm.upsert_locations(locations_in(spark, tables_dir), location_updates_in(spark, tables_dir)),
                   fresh_folder(spark, "locations-current"))


def location_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every location name."""
    return dm.location_name_history(locations_in(spark, tables_dir), location_updates_in(spark, tables_dir))


def approx_top_items_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten items per location with counts inside the approximate-ranking error budget."""
    return ax.approx_top_items_per_location(dd.surviving_columns(detections_in(spark, tables_dir),
                                                                 [LOCATION_ID, ITEM]), TOP_X)


def approx_distinct_items_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct items per location."""
    return ax.approx_distinct_items_per_location(detections_in(spark, tables_dir))


def approx_distinct_locations_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct locations per item."""
    return ax.approx_distinct_locations_per_item(detections_in(spark, tables_dir))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per location."""
    return ax.approx_delay_quantiles(detections_in(spark, tables_dir))


def scan_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detection log as read from Parquet, checked against its schema."""
    return detections_in(spark, tables_dir)


def scan_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension as read from Parquet, checked against its schema."""
    return locations_in(spark, tables_dir)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three columns the ranking needs, typed and named, from every detection row."""
    return detections_in(spark, tables_dir).select("detection_oid", LOCATION_ID, ITEM)


def write_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flagship ranking as Parquet into a fresh folder, replacing it, and read it back."""
    return publish(top_items_per_location(spark, tables_dir), fresh_folder(spark, "ranking"))


def flag_short_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detected location with its distinct item count and short flag."""
    return coverage_of(ti.item_counts(detections_in(spark, tables_dir)), TOP_X)


def filter_short_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the detected locations with fewer than ten distinct items."""
    return filter_short(coverage_of(ti.item_counts(detections_in(spark, tables_dir)), TOP_X))


def top_k_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's ten leading items with counts and ranks, before names are attached."""
    top = rk.top_items(ti.item_counts(detections_in(spark, tables_dir)), TOP_X)
    return top.select(LOCATION_ID, ITEM, "item_count", rk.RANK)


def rank_by_strategy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking by a score that the caller supplies: here, the UTC days on which an item was seen."""
    days = F.count_distinct(utc_date("detected_at"))
    return rk.rank_by_score(_timed(spark, tables_dir), days, TOP_X, score_col="days_seen").select(
        LOCATION_ID, ITEM, "days_seen", rk.RANK)


def ranking_job_by_strategy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ranking job by frequency and by recency, and read both rankings back."""
    strategies = {"count": F.count(F.lit(1)), "recency": F.max("detected_at")}
    result = ti.ranking_job(spark, table_path(tables_dir, "detections"), table_path(tables_dir, "locations"),
                            fresh_folder(spark, "rankings"), strategies, TOP_X)
    named = [r.select(F.lit(name).alias("strategy"), LOCATION_NAME, rk.RANK, ITEM) for name, r in result.rankings.items()]
    return named[0].union(named[1])


def location_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated detections per location and UTC hour of day, with each hour's share."""
    deduped = dd.surviving_columns(detections_in(spark, tables_dir), [LOCATION_ID, ITEM, "detected_at"])
    return pf.location_hourly_profile(deduped)


def top_items_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most detected items of each region, with all regions below it."""
    counts = ti.item_counts(detections_in(spark, tables_dir))
    return rg.top_items_per_region(counts, location_regions_in(spark, tables_dir), region_tree_in(spark, tables_dir), TOP_X)


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dd.surviving_columns(detections_in(spark, tables_dir), [LOCATION_ID, ITEM, "detected_at"])


def item_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections of an item at a location joined into visits, at gaps of up to five minutes."""
    return pr.item_visits(_timed(spark, tables_dir))


def items_seen_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items detected at one location within the same five minutes, and their lift over chance."""
    return pr.items_seen_together(_timed(spark, tables_dir))


def location_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's longest silence and its current one, with the detections to expect in such a time."""
    return pr.location_silences(_timed(spark, tables_dir), *LOG_PERIOD)


def location_item_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether an item's daily detections at a location rose or fell over the last four weeks."""
    return pr.item_trend(_timed(spark, tables_dir), TREND_START, 28)


def item_counts_by_name_at_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item counts under the name that the location had at the time."""
    return dm.item_counts_by_name(_timed(spark, tables_dir), locations_in(spark, tables_dir), location_updates_in(spark, tables_dir))


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far more or fewer detections than the location has in other weeks."""
    return mo.unusual_hours(_timed(spark, tables_dir), LOG_PERIOD[0], weeks=8)


def confidence_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each location's confidence scores of the last week differ from those before."""
    deduped = dd.dedupe_detections(detections_in(spark, tables_dir))
    return mo.confidence_drift(deduped, LOG_PERIOD[0], LAST_WEEK[0], LAST_WEEK[1])
