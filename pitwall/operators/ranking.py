"""Top rows per group and deltas between consecutive rows of a group.

Groups here are races, seasons or a driver's season: their size is bounded by
the sport (entrants times rounds), never by the size of the archive, so a
window partitioned by them stays small however many seasons are stored.
A ``row_number() <= n`` filter is planned by Spark as a partial group limit
before the exchange, so only n rows per group and input partition move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    rank_name: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each ``keys`` group in ``order``.

    ``rank_name`` keeps the 1-based rank as a column.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    out = df.withColumn("__rank", rank).filter(F.col("__rank") <= n)
    if rank_name:
        return out.withColumnRenamed("__rank", rank_name)
    return out.drop("__rank")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    previous: dict[str, str] | None = None,
    deltas: dict[str, str] | None = None,
) -> DataFrame:
    """Add the previous row's value (``previous``: new name -> column) and the
    change since the previous row (``deltas``: new name -> column).

    Both use one window, so Spark plans a single exchange and sort for them.
    The first row of a group has NULL in every added column.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    added = {}
    for name, c in (previous or {}).items():
        added[name] = F.lag(c).over(w)
    for name, c in (deltas or {}).items():
        added[name] = F.col(c) - F.lag(c).over(w)
    return df.withColumns(added)


def with_group_max(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the greatest ``value`` of the row's group."""
    return df.withColumn(name, F.max(value).over(Window.partitionBy(*keys)))


def by_season(df: DataFrame) -> DataFrame:
    """Hash-partition rows by series and season.

    Every window or aggregate keyed by a season, a race, or a driver's season
    is then satisfied by this one exchange, so a page's metrics share it
    instead of shuffling the same rows once per metric. A season's rows are
    bounded by its rounds and entrants.
    """
    return df.repartition("series", "season")


def first_value_by(value: Column, order: Sequence[Column], keep: Column | None = None) -> Column:
    """The ``value`` of the row that sorts first by ``order`` among rows where
    ``keep`` holds, as an aggregate usable over a window; NULL when none.

    ``order`` is a list of ascending sort keys; put ``x.isNull()`` before ``x``
    to sort NULLs last.
    """
    key = F.struct(*order)
    if keep is not None:
        key = F.when(keep, key)
    return F.min_by(value, key)
