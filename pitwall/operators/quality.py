"""Data checks that report instead of failing the run.

A failed check never blocks the marts or the history: the checks only read
the models and return their findings as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(model_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many rows hold NULL there (NaN is not NULL).

    All columns are counted in a single aggregate over the model, and a model
    with no rows still reports a zero for each column.
    """
    counts = df.agg(*[F.expr(f"count_if(`{c}` IS NULL)").alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    rows = counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, failures)")
    return rows.selectExpr(
        f"'{model_name}' AS model_name",
        "column_name",
        "CAST(failures AS BIGINT) AS failures",
        "failures = 0 AS passed",
    )


def check_not_null(rules: Iterable[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Run not-null rules given as (model name, model, columns).

    Models given as the same DataFrame are counted in one aggregate over the
    union of their columns, so a model published under two names is read once.
    """
    groups: list[tuple[DataFrame, list[tuple[str, Sequence[str]]]]] = []
    for name, df, columns in rules:
        for seen, members in groups:
            if seen is df:
                members.append((name, columns))
                break
        else:
            groups.append((df, [(name, columns)]))
    out = None
    for df, members in groups:
        wanted = list(dict.fromkeys(c for _, columns in members for c in columns))
        counts = null_counts("", df, wanted)
        for name, columns in members:
            part = counts.filter(F.col("column_name").isin(list(columns))).withColumn(
                "model_name", F.lit(name)
            )
            out = part if out is None else out.unionByName(part)
    return out


def failing_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows that break a rule; an empty result means the check passed."""
    return df.filter(predicate)
