"""Joining points in time to the periods that hold them, without spreading periods over their days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP = 8  # cells of one level are so many times longer than those of the level below
LEVELS = 8  # 8**8 days cover every date


def _cell(day: Column, level: Column) -> Column:
    return F.floor(day / F.pow(F.lit(float(STEP)), level)).cast("long")


def join_within(points: DataFrame, periods: DataFrame, by: str, day: str, start: str, end: str) -> DataFrame:
    """Pairs of a point and a period with the same ``by`` whose days from ``start`` to before ``end`` hold the point's ``day``.

    Time is cut into cells at several levels.  A period lies in one or two cells of the level whose cells are just as long,
    however long it is, and a point looks into one cell for each level in use.  All other columns of both sides are kept, so
    they must differ in name.  Periods without days hold nothing.
    """
    length = F.datediff(end, start)
    level = sum((F.when(length > STEP ** k, 1).otherwise(0) for k in range(1, LEVELS)), F.lit(1))
    first, last = F.unix_date(start), F.unix_date(end) - 1
    periods = periods.where(length > 0).withColumn("__level", level)
    cells = F.array_distinct(F.array(_cell(first, F.col("__level")), _cell(last, F.col("__level"))))
    periods = periods.withColumn("__cell", F.explode(cells))
    used = sorted(r[0] for r in periods.select("__level").distinct().collect())  # at most LEVELS
    at = F.explode(F.array(*map(F.lit, used)) if used else F.array().cast("array<int>"))
    points = points.where(F.col(day).isNotNull()).withColumn("__level", at)
    points = points.withColumn("__cell", _cell(F.unix_date(day), F.col("__level")))
    return (points.join(periods, [by, "__level", "__cell"]).where((F.col(day) >= F.col(start)) & (F.col(day) < F.col(end)))
            .drop("__level", "__cell"))
