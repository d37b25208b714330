"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_length(col: Column | str) -> Column:
    """Length in characters after trimming spaces at both ends.

    A value that is empty after trimming counts as NULL, as in databases that
    store the empty string as NULL, so a blank code has no length and no
    length rule rejects it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.nullif(F.trim(c), F.lit("")))
