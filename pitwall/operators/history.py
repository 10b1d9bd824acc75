"""Type 2 history: versions of keyed rows with validity ranges.

``snapshot_changes`` compares one run with a stored history, the way a scheduled
snapshot does, and gives only what the run adds; so a stored history is a log that
grows with the changes and is never rewritten. ``replay_history`` builds the history of many runs in one pass
from time-stamped observations, which gives the same versions as applying the
runs one after another: a key's value changes exactly when an observation
differs from the key's previous observation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import ntz_literal

HISTORY_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def version_id(keys: Sequence[str], valid_from: Column) -> Column:
    """A unique id per version: the MD5 digest of the key values and the start
    of validity, as text joined by ``|`` (NULL written as ``\\N``)."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("\\N")) for k in keys]
    parts.append(F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return F.md5(F.concat_ws("|", *parts))


def duplicate_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key occurs more than once; keys are compared null-safely."""
    counted = source.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.filter(F.col("__n") > 1).drop("__n")


def unique_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    counted = source.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.filter(F.col("__n") == 1).drop("__n")


def fold_versions(changes: DataFrame) -> DataFrame:
    """The history that a log of changes describes: a version is logged when it
    opens and again, with ``valid_to`` set, when it closes."""
    version = [c for c in changes.columns if c != "valid_to"]
    return changes.groupBy(*version).agg(F.max("valid_to").alias("valid_to")).select(*changes.columns)


def snapshot_changes(
    history: DataFrame | None,
    source: DataFrame,
    run_ts: dt.datetime,
    keys: Sequence[str],
    checked: Sequence[str],
) -> DataFrame:
    """The versions that one snapshot run at ``run_ts`` opens and closes.

    New keys open a version; an open version whose checked columns differ
    (null-safely) is closed at ``run_ts`` and a new one opens; unchanged and
    vanished keys stay as they are. Source rows whose key is duplicated are set
    aside (see ``duplicate_keys``). Rerunning at the same time changes nothing.
    """
    ts = ntz_literal(run_ts)
    value_cols = [c for c in source.columns]
    src = unique_keys(source, keys)

    def opened(rows: DataFrame) -> DataFrame:
        return rows.select(
            *value_cols,
            version_id(keys, ts).alias("scd_id"),
            ts.alias("updated_at"),
            ts.alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        )

    if history is None:
        return opened(src)

    o = history.filter(F.col("valid_to").isNull()).alias("o")
    on = [F.col(f"o.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    changed = None
    for c in checked:
        d = _differs(F.col(f"o.{c}"), F.col(f"s.{c}"))
        changed = d if changed is None else (changed | d)
    joined = src.alias("s").join(o, on, "left").filter(F.col("o.scd_id").isNull() | changed)
    closing = joined.filter(F.col("o.scd_id").isNotNull()).select(
        *[F.col(f"o.{c}").alias(c) for c in (*value_cols, "scd_id", "updated_at", "valid_from")],
        ts.alias("valid_to"),
    )
    return closing.unionByName(opened(joined.select(*[F.col(f"s.{c}").alias(c) for c in value_cols])))


def snapshot_step(
    history: DataFrame | None,
    source: DataFrame,
    run_ts: dt.datetime,
    keys: Sequence[str],
    checked: Sequence[str],
) -> DataFrame:
    """Apply one snapshot run at ``run_ts`` and return the whole new history."""
    changes = snapshot_changes(history, source, run_ts, keys, checked)
    if history is None:
        return changes
    return fold_versions(history.select(*changes.columns).unionByName(changes))


def replay_history(
    observations: DataFrame,
    keys: Sequence[str],
    checked: Sequence[str],
    time_col: str,
) -> DataFrame:
    """History of many snapshot runs at once.

    ``observations`` holds the source rows of every run, stamped with the run
    time in ``time_col``; a key missing at a run has no row for it. Rows whose
    key is duplicated within a run are set aside, as a single run does. The
    window is per key, and a key has at most one row per run.
    """
    obs = unique_keys(observations, [*keys, time_col])
    w = Window.partitionBy(*keys).orderBy(time_col)
    first = F.lag(F.col(time_col)).over(w).isNull()
    change = None
    for c in checked:
        d = _differs(F.col(c), F.lag(F.col(c)).over(w))
        change = d if change is None else (change | d)
    starts = obs.withColumn("__start", first | change).filter(F.col("__start")).drop("__start")
    value_cols = [c for c in observations.columns if c != time_col]
    return starts.select(
        *value_cols,
        version_id(keys, F.col(time_col)).alias("scd_id"),
        F.col(time_col).alias("updated_at"),
        F.col(time_col).alias("valid_from"),
        F.lead(F.col(time_col)).over(w).alias("valid_to"),
    )


def versions_as_of(history: DataFrame, ts: dt.datetime) -> DataFrame:
    """Versions valid at ``ts``: ``valid_from <= ts`` and (open, or ``ts < valid_to``)."""
    t = ntz_literal(ts)
    return history.filter(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )
