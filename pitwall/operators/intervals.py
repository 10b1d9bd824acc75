"""Point-in-interval joins, such as car samples into the lap they belong to.

A plain equi-join on race and driver followed by a range filter compares every
sample with every lap of its driver (dozens of laps per sample). Instead each
interval is listed once per fixed-width time bucket it overlaps, and each point
joins on its own bucket: a point meets only the few intervals that overlap its
bucket, and the exact range test then decides. No candidate is dropped, so the
result is exact; the bucket only adds an equality that spreads a busy
driver's samples over many join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET = 60_000_000_000  # 60 s in nanoseconds: about one lap


def points_in_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[tuple[str, str]],
    point_time: str,
    start: str,
    length: str,
    how: str = "inner",
    bucket: int = DEFAULT_BUCKET,
    bucket_name: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join each point to every interval with ``start <= t < start + length``.

    ``keys`` pairs a point column with an interval column that must be equal.
    Times are integers in one unit (nanoseconds here). Intervals with a NULL or
    non-positive length contain nothing. With ``how='left'`` a point inside no
    interval is kept once with NULL interval columns. Interval columns must not
    share names with point columns.

    Intervals read from a stored table have a known size: Spark broadcasts them
    while they are small, so the points are joined where they are read, and
    shuffles both sides on the keys and the bucket when they are not.

    ``bucket_name`` keeps each point's bucket as a column. With ``tasks`` the points are dealt
    out by keys and bucket before the join, whatever the size of the intervals, so later steps
    grouped by these columns find them together. Spark may use more tasks if it shuffles the intervals too.
    """
    spans = intervals.filter(F.col(length).isNotNull() & (F.col(length) > 0)).withColumn(
        "__bucket",
        F.explode(
            F.sequence(
                F.floor(F.col(start) / bucket).cast("bigint"),
                F.floor((F.col(start) + F.col(length) - 1) / bucket).cast("bigint"),
            )
        ),
    )
    pts = points.withColumn("__point_bucket", F.floor(F.col(point_time) / bucket).cast("bigint"))
    if tasks:
        pts = pts.repartition(tasks, *[p for p, _ in keys], "__point_bucket")
    cond = [pts[p] == spans[i] for p, i in keys]
    cond.append(pts["__point_bucket"] == spans["__bucket"])
    cond.append(pts[point_time] >= spans[start])
    cond.append(pts[point_time] < spans[start] + spans[length])
    joined = pts.join(spans, cond, how)
    if bucket_name:
        joined = joined.withColumnRenamed("__point_bucket", bucket_name)
    return joined.drop("__point_bucket", "__bucket")
