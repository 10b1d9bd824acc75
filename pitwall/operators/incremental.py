"""Keyed increments and schema following for stored tables.

A stored table is Parquet without a transaction log, so an increment only ever
appends; a change of columns is written as a new copy next to the old one
rather than over the path being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rows_past_group_mark(
    source: DataFrame,
    target: DataFrame,
    groups: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Source rows whose ``order_col`` exceeds the greatest stored value of their group.

    Groups absent from the target pass whole, so an empty target loads
    everything. The marks are one row per group: a small partial aggregate.
    """
    marks = target.groupBy(*groups).agg(F.max(order_col).alias("__mark"))
    joined = source.join(marks, list(groups), "left")
    return joined.filter(F.col("__mark").isNull() | (F.col(order_col) > F.col("__mark"))).drop(
        "__mark"
    ).select(*source.columns)


def rows_past_single_mark(
    source: DataFrame,
    target: DataFrame,
    group: str,
    major: str,
    minor: str,
) -> DataFrame:
    """Source rows past one mark per ``group``: (greatest ``major``, greatest ``minor``),
    each taken independently over all stored rows of the group.

    A row passes when ``major > S`` or ``major = S and minor > R``. Rows of
    earlier majors never pass, even if missing from the target. Groups absent
    from the target pass whole.
    """
    marks = target.groupBy(group).agg(
        F.max(major).alias("__major"), F.max(minor).alias("__minor")
    )
    joined = source.join(marks, [group], "left")
    keep = (
        F.col("__major").isNull()
        | (F.col(major) > F.col("__major"))
        | ((F.col(major) == F.col("__major")) & (F.col(minor) > F.col("__minor")))
    )
    return joined.filter(keep).select(*source.columns)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Follow another table's columns: its fields, in its order, with its types.

    Columns missing from ``df`` become NULL; columns absent from ``schema`` are
    dropped.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def sync_columns(stored: DataFrame, source: DataFrame) -> DataFrame:
    """The stored rows followed by the source rows, with the source's columns and types."""
    return align_to_schema(stored, source.schema).unionByName(source)
