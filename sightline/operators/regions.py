"""Rolling counts up over the regions that locations lie in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.columns import ITEM, LOCATION_ID, location_label
from sightline.operators.ranking import RANK, top_items
from sightline.sources.storage import materialize

REGION_ID = "region_oid"


def regions_above(tree: DataFrame) -> DataFrame:
    """Every region of ``tree`` with each region reached through its parents, itself included.

    ``tree`` has ``region_oid`` and ``parent_region_oid``. Each round joins the paths found
    so far with each other, so their length doubles, and ends when no new pair comes up.
    A cycle adds each of its regions once. Columns: ``region_oid``, ``above``.
    """
    parents = tree.where(F.col("parent_region_oid").isNotNull()).select(REGION_ID, F.col("parent_region_oid").alias("above"))
    pairs = tree.select(REGION_ID, F.col(REGION_ID).alias("above")).union(parents).distinct()
    known = -1
    while True:
        pairs = materialize(pairs, tree.sparkSession, "regions-above")
        found = pairs.count()
        if found == known:
            return pairs
        known = found
        further = pairs.select(F.col(REGION_ID).alias("above"), F.col("above").alias("further"))
        pairs = pairs.union(pairs.join(further, "above").select(REGION_ID, "further")).distinct()


def region_item_counts(counts: DataFrame, location_regions: DataFrame, tree: DataFrame) -> DataFrame:
    """Item counts per region, each counting all locations in it and in the regions below.

    Counts are summed by the region that a location lies in directly before they are
    passed up. Locations without a region count for the NULL region alone.
    """
    homes = location_regions.select(LOCATION_ID, REGION_ID)
    direct = counts.join(homes, LOCATION_ID, "left").groupBy(REGION_ID, ITEM).agg(F.sum("item_count").alias("item_count"))
    passed = direct.join(regions_above(tree), REGION_ID, "left")
    return passed.groupBy(F.coalesce("above", REGION_ID).alias(REGION_ID), ITEM).agg(F.sum("item_count").alias("item_count"))


def top_items_per_region(counts: DataFrame, location_regions: DataFrame, tree: DataFrame, x: int = 10) -> DataFrame:
    """Each region's ``x`` most counted items with its name.

    Ids that ``tree`` lacks show as ``Unknown(<id>)``, and the NULL region as ``Unknown(null)``.
    """
    top = top_items(region_item_counts(counts, location_regions, tree), x, group=REGION_ID)
    names = tree.select(REGION_ID, "region_name", F.lit(True).alias("is_known"))
    named = top.join(names, REGION_ID, "left").withColumn("is_known", F.coalesce("is_known", F.lit(False)))
    return named.select(REGION_ID, location_label(REGION_ID, "region_name").alias("region_name"), RANK, ITEM, "item_count")
