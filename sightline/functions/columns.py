"""Column-level building blocks.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names of the detection log, in their canonical order.
DETECTION_COLUMNS = (
    "detection_oid",
    "geographical_location_oid",
    "item_name",
    "detected_at",
    "received_at",
    "confidence",
)

# When copies of one detection id disagree, the copy that sorts first by these
# columns (ascending, NULLs last, strings by code point) is the one kept.
SURVIVOR_ORDER = (
    "geographical_location_oid",
    "item_name",
    "detected_at",
    "received_at",
    "confidence",
)

LOCATION_ID = "geographical_location_oid"
LOCATION_NAME = "geographical_location"
ITEM = "item_name"


def nulls_last_key(columns: Sequence[str]) -> Column:
    """A struct that compares like ``ORDER BY c1 ASC NULLS LAST, c2 ...``.

    Spark orders NULL first inside structs, so every column is preceded by its
    own NULL flag. Strings compare by UTF-8 bytes, which is code-point order.
    """
    fields = []
    for name in columns:
        fields.append(F.col(name).isNull().alias(f"{name}__is_null"))
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def item_order(count_col: str = "item_count", item_col: str = ITEM) -> list[Column]:
    """The ranking order: larger count first, then item name, NULL name last."""
    return [F.col(count_col).desc(), F.col(item_col).asc_nulls_last()]


def location_label(id_col: str = LOCATION_ID, name_col: str = LOCATION_NAME,
                   known_col: str = "is_known") -> Column:
    """Display label of a location id.

    A known id shows its dimension name, even when that name is NULL; an id the
    dimension lacks shows ``Unknown(<id>)`` and a NULL id ``Unknown(null)``.
    """
    id_text = F.coalesce(F.col(id_col).cast("string"), F.lit("null"))
    return F.when(F.col(known_col), F.col(name_col)).otherwise(
        F.concat(F.lit("Unknown("), id_text, F.lit(")"))
    )


def shortfall_message(x: int, id_col: str = LOCATION_ID, name_col: str = LOCATION_NAME,
                      known_col: str = "is_known") -> Column:
    """Warning text for a location with fewer than ``x`` distinct items."""
    id_text = F.coalesce(F.col(id_col).cast("string"), F.lit("null"))
    name_text = F.when(F.col(known_col), F.coalesce(F.col(name_col), F.lit("null"))).otherwise(
        F.lit("Unknown")
    )
    return F.concat(
        F.lit(f"Only fewer than {int(x)} items found for "), id_text, F.lit(" ("), name_text, F.lit(")")
    )


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def seconds_between(start: str, end: str) -> Column:
    """``end - start`` in fractional seconds, negative when ``end`` is earlier."""
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1_000_000.0)


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO date or date-time read as UTC, e.g. ``2026-04-20``."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))
