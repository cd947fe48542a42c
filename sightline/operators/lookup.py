"""The location dimension: one current name per id, and attaching it to results.

A lookup behaves like a map, not a plain join: duplicate dimension rows never
multiply result rows (the dimension is collapsed to one row per id first), and
an id that is missing is told apart from an id whose name is NULL through the
``is_known`` marker.

By default the join strategy is left to Spark's size checks: the collapsed
dimension is the output of a shuffle, so adaptive execution knows its exact
size before planning the join and broadcasts it only below
``spark.sql.adaptive.autoBroadcastJoinThreshold`` (the static planner applies
``spark.sql.autoBroadcastJoinThreshold`` to the file-size estimate first);
larger dimensions take a shuffled join. Callers that want an explicit hint
pass ``max_broadcast_rows``: the hint is then given only after a row count
proves the dimension is that small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.columns import LOCATION_ID, LOCATION_NAME, location_label

DEFAULT_MAX_BROADCAST_ROWS = None


def latest_per_key(df: DataFrame, key: str, order_col: str, value_cols: list[str]) -> DataFrame:
    """For each ``key`` the values on its row with the largest ``order_col``.

    Rows equal in ``order_col`` must be copies. Values are kept even when NULL.
    This is a map-side combined ``max`` over a struct, so repeated keys cost one
    row per map task in the shuffle.
    """
    latest = F.max(F.struct(F.col(order_col).alias(order_col), *[F.col(c).alias(c) for c in value_cols]))
    return df.groupBy(key).agg(latest.alias("__latest")).select(
        key, *[F.col(f"__latest.{c}").alias(c) for c in value_cols], F.col(f"__latest.{order_col}").alias(order_col)
    )


def collapse_locations(locations: DataFrame) -> DataFrame:
    """One row per location id: the name (even NULL) and ``load_seq`` of its last-loaded row."""
    return latest_per_key(locations, LOCATION_ID, "load_seq", [LOCATION_NAME])


def broadcast_if_small(df: DataFrame, max_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the answer is no, and the hint is never given to a side of unknown size.
    With ``max_rows`` None no hint is given and Spark's own size thresholds
    choose between a broadcast and a shuffled join.
    """
    if max_rows is not None and df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def location_names(locations: DataFrame, max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Collapsed dimension with a TRUE ``is_known`` marker, ready for a left lookup."""
    names = collapse_locations(locations).select(LOCATION_ID, LOCATION_NAME, F.lit(True).alias("is_known"))
    return broadcast_if_small(names, max_broadcast_rows)


def lookup_location_names(rows: DataFrame, locations: DataFrame,
                          max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach ``geographical_location`` and ``is_known`` to rows keyed by location id.

    A many-to-one left lookup: every input row is kept exactly once. NULL ids
    never match, so they come back with ``is_known`` false.
    """
    clashing = sorted({LOCATION_NAME, "is_known"} & set(rows.columns))
    if clashing:
        raise ValueError(f"rows already have column(s) {clashing}; drop or rename them before the lookup")
    names = location_names(locations, max_broadcast_rows)
    joined = rows.join(names, on=LOCATION_ID, how="left")
    return joined.withColumn("is_known", F.coalesce(F.col("is_known"), F.lit(False)))


def label_locations(rows: DataFrame, locations: DataFrame,
                    max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Replace the name by the display label: the name, ``Unknown(<id>)`` or ``Unknown(null)``."""
    looked_up = lookup_location_names(rows, locations, max_broadcast_rows)
    return looked_up.withColumn(LOCATION_NAME, location_label())


def label_unknown_locations(detections: DataFrame, locations: DataFrame,
                            max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Display label of every location id that occurs in the detection log."""
    ids = detections.select(LOCATION_ID).distinct()
    return label_locations(ids, locations, max_broadcast_rows).select(LOCATION_ID, LOCATION_NAME)
