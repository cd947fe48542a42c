"""Item-name folding: surrounding white space removed, full case folding, Unicode NFC.

Spark has no Unicode normalization function, so folding runs as a vectorized
pandas UDF (Arrow batches). Callers apply it to distinct spellings only, never
to every detection row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """Strip white space at both ends, decompose, fold the case and compose again.

    Case folding makes spellings equal that differ in case alone, as ``Straße`` and
    ``STRASSE``; a dotless ``ı`` stays a letter of its own.
    """
    if value is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFD", value.strip()).casefold())


@F.pandas_udf(T.StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def fold_item_name(column: str | Column) -> Column:
    """Column expression folding an item name; NULL stays NULL, empty stays empty."""
    return _fold_series(F.col(column) if isinstance(column, str) else column)
