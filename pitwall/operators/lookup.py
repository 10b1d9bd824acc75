"""Attach an attribute from a small fixed lookup table, with a default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_attribute(
    df: DataFrame,
    lookup: DataFrame,
    df_key: str,
    lookup_key: str,
    value: str,
    name: str,
    default: str | None = None,
) -> DataFrame:
    """Add ``name``: the lookup's ``value`` where ``lookup_key`` equals the row's
    ``df_key`` exactly, else ``default``.

    The lookup must be a fixed table whose size does not grow with the data
    (a palette, a code list); it is broadcast, so the rows of ``df`` never move.
    Its keys are expected to be unique, as a lookup's are.
    """
    side = F.broadcast(
        lookup.select(F.col(lookup_key).alias("__lookup_key"), F.col(value).alias("__lookup_value"))
    )
    joined = df.join(side, df[df_key] == side["__lookup_key"], "left")
    filled = F.coalesce(F.col("__lookup_value"), F.lit(default)) if default is not None else F.col("__lookup_value")
    return joined.withColumn(name, filled).drop("__lookup_key", "__lookup_value")
