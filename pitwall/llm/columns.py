"""Columns that pass through an operator, whatever they are called."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """The column of exactly this name, with whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def carry(df: DataFrame, replaced: Iterable[str] = ()) -> tuple[list[Column], list[Column]]:
    """The columns of ``df`` under names that no operator uses, and those back under their own.

    Columns named like one in ``replaced``, in any letter case, are left out.
    """
    gone = {name.lower() for name in replaced}
    kept = [name for name in df.columns if name.lower() not in gone]
    carried = [column(name).alias(f"given_{i}") for i, name in enumerate(kept)]
    return carried, [column(f"given_{i}").alias(name) for i, name in enumerate(kept)]
