"""Pick the current version of landed data.

Both feeds land the same object many times. These operators keep the latest
landing without a window over the landing key: the greatest value per key is a
partial (map-side) aggregate, so a key that holds a large share of the rows is
reduced inside each input partition before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_safe_on(columns: Sequence[str]):
    """Null-safe equality of the ``l`` and ``r`` sides on every column."""
    return F.expr(" AND ".join(f"l.`{c}` <=> r.`{c}`" for c in columns))


def keep_latest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the greatest ``order_col`` of their key.

    A later landing of a race replaces the whole race, so every row of the
    latest landing is kept, not just one. The marks (one row per key) are joined
    back with a semi join; adaptive execution broadcasts them when they are
    small and falls back to a sort-merge join with skew splitting when not.
    """
    marks = df.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return df.alias("l").join(marks.alias("r"), _null_safe_on([*keys, order_col]), "left_semi")


def latest_rows_with_body(
    rows: DataFrame,
    usable: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """The ``usable`` row with the greatest ``order_cols`` of each key, as stored in ``rows``.

    Only keys and order columns go through the grouping. Large bodies are fetched
    afterwards, for the winning ids alone; copies of a row (equal ids) count once.
    """
    latest = F.expr(f"max(struct({', '.join(f'`{c}`' for c in (*order_cols, id_col))}))")
    winners = usable.groupBy(*keys).agg(latest.alias("latest")).select(F.col(f"latest.{id_col}").alias(id_col))
    return rows.join(winners, id_col, "left_semi").dropDuplicates([id_col])
