"""Column expressions shared by the jobs.

Every helper returns a JVM-side expression, so it stays inside whole-stage
code generation; none of them needs a Python UDF. The ``*_sql`` helpers give
the same expressions as SQL text for ``selectExpr``: a projection written as
text is built in the JVM in one call instead of one call per column object,
which keeps plan construction cheap for the wide staging projections.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_SECOND = 1e9

# Numbers as the feeds write them, inside a SQL string literal (backslashes are
# escaped): optional blanks and sign, then digits, for decimals also a point and
# an exponent. A cast alone would also take ``12.5d``, ``NaN`` and ``inf``.
_INTEGER_TEXT_SQL = r"^\\s*[+-]?[0-9]+\\s*$"
_NUMBER_TEXT_SQL = r"^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$"


def integer_sql(x: str) -> str:
    """SQL: the base-10 integer written in text ``x``, or NULL."""
    return f"CASE WHEN {x} RLIKE '{_INTEGER_TEXT_SQL}' THEN try_cast({x} AS BIGINT) END"


def number_sql(x: str) -> str:
    """SQL: the number written in text ``x``, or NULL."""
    return f"CASE WHEN {x} RLIKE '{_NUMBER_TEXT_SQL}' THEN try_cast({x} AS DOUBLE) END"


def round_to_long_sql(x: str) -> str:
    """SQL: nearest integer of ``x``, halves away from zero; NULL and NaN give NULL."""
    return f"try_cast(round(nanvl(CAST({x} AS DOUBLE), CAST(NULL AS DOUBLE))) AS BIGINT)"


def nanos_to_seconds_sql(x: str) -> str:
    """SQL: integer nanoseconds ``x`` as float seconds."""
    return f"{x} / 1e9D"


def iso_date_sql(x: str) -> str:
    """SQL: the ``yyyy-MM-dd`` date in text ``x``, or NULL."""
    return f"CASE WHEN {x} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({x}, 'yyyy-MM-dd') END"


def full_name_sql(given: str, family: str) -> str:
    """SQL: non-NULL name parts joined by one space; NULL when both are NULL."""
    return f"CASE WHEN {given} IS NULL AND {family} IS NULL THEN NULL ELSE concat_ws(' ', {given}, {family}) END"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nanos_to_seconds(c: Column | str) -> Column:
    """Integer nanoseconds as float seconds; NULL stays NULL."""
    return (col_of(c) / F.lit(NANOS_PER_SECOND)).cast("double")


def durations_to_seconds(df, tick_columns, unit: float = NANOS_PER_SECOND):
    """Turn integer duration columns (``unit`` ticks per second) into float
    seconds in place; a missing value stays NULL."""
    ticks = set(tick_columns)
    return df.select(
        *[
            ((F.col(c) / F.lit(unit)).cast("double") if c in ticks else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def round_to_long(c: Column | str) -> Column:
    """Nearest integer, halves away from zero; NULL and NaN give NULL."""
    c = col_of(c).cast("double")
    return F.round(F.nanvl(c, F.lit(None).cast("double"))).try_cast("bigint")


def truncate_to_long(c: Column | str) -> Column:
    """Whole number toward zero, as a page shows points; NULL and NaN give NULL."""
    return col_of(c).try_cast("bigint")


def divide_half_even(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` of two integers, rounded to ``scale`` decimals.

    Exact halves go to the even digit. The arithmetic is done in integers, so a
    value such as 62.25 is recognised as a half, which rounding the binary
    double would not guarantee. A zero or NULL denominator gives NULL.
    """
    factor = 10**scale
    num = numerator.cast("bigint") * F.lit(factor)
    den = denominator.cast("bigint")
    sign = F.when(den < 0, F.lit(-1)).otherwise(F.lit(1))
    n = num * sign
    d = F.when(den != 0, den * sign)  # NULL instead of zero, so nothing divides by zero
    rem = F.pmod(n, d)
    quot = F.try_divide(n - rem, d).cast("bigint")  # exact: n - rem is a multiple of d
    twice = rem * F.lit(2)
    rounded = (
        F.when(twice > d, quot + 1)
        .when((twice == d) & (F.pmod(quot, F.lit(2)) == 1), quot + 1)
        .otherwise(quot)
    )
    return rounded.cast("double") / F.lit(float(factor))


def ntz_literal(ts) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a naive datetime, independent of the
    session and process time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'")


_BOUNDARY_LOWER_UPPER = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_BOUNDARY_ACRONYM = re.compile(r"(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """Feed column names to snake_case: ``GridPosition`` to ``grid_position``,
    ``SpeedFL`` to ``speed_fl``, ``Sector1Time`` to ``sector1_time``."""
    name = _BOUNDARY_ACRONYM.sub("_", name)
    name = _BOUNDARY_LOWER_UPPER.sub("_", name)
    return name.lower()


def snake_case_columns(df):
    """Rename every column to snake_case; refuses two columns that map to one name."""
    names = [snake_case(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"snake_case names collide: {df.columns} -> {names}")
    return df.toDF(*names)
