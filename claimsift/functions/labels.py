"""Provider fraud label text to a 0/1 flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fraud_flag(label: str | Column) -> Column:
    """1 if the label, trimmed of spaces and upper-cased, is ``YES``; otherwise 0 (NULL, ``N/A``, any ``No``)."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(F.upper(F.trim(c)) == F.lit("YES"), F.lit(1)).otherwise(F.lit(0)).cast("int")
