"""Linking the drivers of the standings feed to those of the session feed.

Codes can be missing or shared and names are spelled differently, so every pair of a season is
scored on number, code and name. A season's drivers of both feeds are one row: their
number is bounded by the entrants, and no pair leaves its row unless it is linked.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEASON = ["series", "season"]
MOST_EDITS = 2


@cache
def _plain_letters() -> tuple[str, str]:
    """Lower-case letters with accents, strokes or other marks, and the letters they are made from."""
    marked, plain = [], []
    for letter in map(chr, range(0xC0, 0x2000)):
        name, found, _ = unicodedata.name(letter, "").partition(" WITH ")
        if found and letter.islower():
            try:
                plain.append(unicodedata.lookup(name))
                marked.append(letter)
            except KeyError:  # the name without its mark is no letter
                continue
    return "".join(marked), "".join(plain)


def comparable_name(name: Column) -> Column:
    """A name without case, blanks, accents and strokes; NULL if nothing is left."""
    letters = F.regexp_replace(F.lower(name), r"(?U)[\s\p{M}]", "")
    plain = F.translate(letters, *_plain_letters())
    return F.when(plain != "", plain)


def _values(column: Column) -> Column:
    return F.collect_set(F.when(column != "", column))


def driver_identities(drivers: DataFrame, stg_race_results: DataFrame) -> DataFrame:
    """One row for each linked pair of drivers, and for each driver of either feed left over.

    Equal numbers score 2 and equal codes 1; equal names score 3, names up to two edits apart
    2. Pairs with 2 or more are linked from the highest score down, each driver once.
    """
    standings = drivers.filter("driver_id IS NOT NULL").groupBy(*SEASON, F.col("driver_id").alias("id")).agg(
        _values(F.col("permanent_number")).alias("numbers"),
        _values(F.col("driver_code")).alias("codes"),
        _values(comparable_name(F.col("full_name"))).alias("names"),
    )
    sessions = stg_race_results.groupBy(*SEASON, F.col("driver_number").alias("id")).agg(
        F.array(F.col("driver_number")).alias("numbers"),
        _values(F.col("driver_code")).alias("codes"),
        _values(comparable_name(F.col("driver_name"))).alias("names"),
    )

    def season(feed: DataFrame, name: str) -> DataFrame:
        return feed.groupBy(*SEASON).agg(F.collect_list(F.struct("id", "numbers", "codes", "names")).alias(name))

    both = season(standings, "a").join(season(sessions, "b"), SEASON, "full").selectExpr(
        *SEASON, "coalesce(a, slice(b, 1, 0)) AS a", "coalesce(b, slice(a, 1, 0)) AS b"
    )
    near = f"exists(x.names, n -> exists(y.names, m -> levenshtein(n, m, {MOST_EDITS}) >= 0))"
    score = (
        "IF(arrays_overlap(x.numbers, y.numbers), 2, 0) + IF(arrays_overlap(x.codes, y.codes), 1, 0)"
        f" + CASE WHEN arrays_overlap(x.names, y.names) THEN 3 WHEN {near} THEN 2 ELSE 0 END"
    )
    pair = f"named_struct('order', -({score}), 'driver_id', x.id, 'driver_number', y.id)"
    pairs = "array_sort(filter(flatten(transform(a, x -> transform(b, y -> " + pair + "))), p -> p.order <= -2))"
    taken = "exists(done, d -> d.driver_id = p.driver_id OR d.driver_number = p.driver_number)"
    scored = both.selectExpr(*SEASON, "a", "b", f"{pairs} AS pairs")
    linked = scored.withColumn(
        "links", F.expr(f"aggregate(pairs, slice(pairs, 1, 0), (done, p) -> IF({taken}, done, concat(done, array(p))))")
    )
    row = "named_struct('driver_id', {0}, 'driver_number', {1}, 'score', {2})"
    links = f"transform(links, d -> {row.format('d.driver_id', 'd.driver_number', 'CAST(-d.order AS BIGINT)')})"
    none, no_score = "CAST(NULL AS STRING)", "CAST(NULL AS BIGINT)"
    only_a = f"transform(filter(a, x -> NOT exists(links, d -> d.driver_id = x.id)), x -> {row.format('x.id', none, no_score)})"
    only_b = f"transform(filter(b, y -> NOT exists(links, d -> d.driver_number = y.id)), y -> {row.format(none, 'y.id', no_score)})"
    parts = [linked.selectExpr(*SEASON, f"inline({part})") for part in (links, only_a, only_b)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
