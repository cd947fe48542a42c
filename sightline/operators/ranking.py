"""Ranking items within groups.

Ranks are consecutive from 1 with no ties (``row_number``), ordered by the
caller's columns; the usual order is count descending, then item name
ascending with NULL last. Filtering ``rank <= k`` right after the window lets
Catalyst plan a partial ``WindowGroupLimit`` before the shuffle, so even the
hottest location ships at most ``k`` rows per map task.

For large ``k`` Catalyst drops that partial limit, and a hot group would go to one
task whole. With ``buckets``, :func:`top_k_per_group` cuts first within hash buckets
of each group, which is exact because an item of a group's top ``k`` is also in the
top ``k`` of its bucket. :func:`rank_items` ranks whole groups, over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.columns import ITEM, LOCATION_ID, item_order
from sightline.sources.storage import materialize

RANK = "item_rank"


def _columns(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def rank_within(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column],
                rank_col: str = RANK) -> DataFrame:
    """Number the rows of each group 1, 2, 3... by ``order`` (an ``int`` column)."""
    window = Window.partitionBy(*_columns(group)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window))


def top_k_per_group(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column], k: int,
                    rank_col: str = RANK, spread_by: Sequence[str] = (ITEM,), buckets: int | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    ``k <= 0`` gives an empty result. With ``buckets``, the hash of the ``spread_by``
    columns splits each group into so many parts, which are cut to ``k`` before the
    final ranking; use it where ``k`` is in the thousands.
    """
    group = _columns(group)
    if k <= 0:
        return rank_within(df, group, order, rank_col).where(F.lit(False))
    if buckets:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets)).alias("__bucket")
        pre = rank_within(df.withColumn("__bucket", bucket), [*group, "__bucket"], order, "__pre")
        df = pre.where(F.col("__pre") <= k).drop("__pre", "__bucket")
    return rank_within(df, group, order, rank_col).where(F.col(rank_col) <= k)


def top_k_with_ties(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column], k: int,
                    rank_col: str = RANK) -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead) is at most ``k``; ties share a rank."""
    window = Window.partitionBy(*_columns(group)).orderBy(*order)
    ranked = df.withColumn(rank_col, F.rank().over(window))
    return ranked.where(F.col(rank_col) <= k)


def rank_items(counts: DataFrame, group: str = LOCATION_ID) -> DataFrame:
    """Full ranking of every item within each location by count, without a cut.

    The rows are dealt out in ranking order, so a large location lies in several parts.
    Each part is numbered on its own and goes on where the location's parts before it
    end. The parts are written to shared storage, which fixes them for both steps.
    """
    dealt = counts.repartitionByRange(F.col(group), *item_order()).withColumn("part", F.spark_partition_id())
    parts = materialize(dealt, counts.sparkSession, "ranked-parts")
    before = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy(F.col(group).alias("of"), F.col("part").alias("at")).agg(F.count(F.lit(1)).alias("n"))
               .select("of", "at", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    numbered = rank_within(parts, [group, "part"], item_order())
    joined = numbered.join(offsets, F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return joined.select(*counts.columns, (F.col(RANK) + F.col("offset")).cast("int").alias(RANK))


def top_items(counts: DataFrame, k: int, group: Sequence[str] | str = LOCATION_ID, buckets: int | None = None) -> DataFrame:
    """Each group's ``k`` most counted items, ties broken by item name, NULL last."""
    return top_k_per_group(counts, group, item_order(), k, buckets=buckets)


def rank_by_score(deduped: DataFrame, score: Column, k: int, descending: bool = True,
                  score_col: str = "score", nulls_last: bool = True,
                  group: Sequence[str] | str = LOCATION_ID) -> DataFrame:
    """Each group's top ``k`` items by an aggregate ``score`` supplied by the caller.

    ``score`` is an aggregate expression over a group's deduplicated rows, such
    as ``F.max("detected_at")``; Catalyst sees through it like any other.
    """
    group = _columns(group)
    scored = deduped.groupBy(*group, ITEM).agg(score.alias(score_col))
    key = F.col(score_col)
    if descending:
        key = key.desc_nulls_last() if nulls_last else key.desc_nulls_first()
    else:
        key = key.asc_nulls_last() if nulls_last else key.asc_nulls_first()
    return top_k_per_group(scored, group, [key, F.col(ITEM).asc_nulls_last()], k)


def collect_top_items(counts: DataFrame, k: int, group: str = LOCATION_ID) -> DataFrame:
    """One row per group with its top ``k`` (item_name, item_count) as an ordered list.

    Lists are built after the cut, so none holds more than ``k`` elements.
    ``is_short`` tells whether the group has fewer than ``k`` distinct items.
    """
    ranked = top_items(counts, k, group)
    element = F.struct(F.col(RANK).alias("r"), F.col(ITEM).alias(ITEM), F.col("item_count").alias("item_count"))
    collected = ranked.groupBy(group).agg(F.sort_array(F.collect_list(element)).alias("__ranked"))
    items = F.transform("__ranked", lambda e: F.struct(e[ITEM].alias(ITEM), e["item_count"].alias("item_count")))
    return collected.select(
        group, items.alias("items"), (F.size("__ranked") < F.lit(k)).alias("is_short")
    )


def flatten_top_items(collected: DataFrame, group: str = LOCATION_ID) -> DataFrame:
    """One row per list element with its 1-based position as ``item_rank``; undoes collecting."""
    exploded = collected.select(group, F.posexplode("items").alias("__pos", "__item"))
    return exploded.select(
        group,
        (F.col("__pos") + 1).cast("int").alias(RANK),
        F.col(f"__item.{ITEM}").alias(ITEM),
        F.col("__item.item_count").alias("item_count"),
    )
