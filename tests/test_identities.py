"""Driver links against a plain version of the scoring and the linking."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest

from pitwall import jobs
from pitwall.plans.identities import driver_identities

STROKES = {"ł": "l", "ø": "o", "đ": "d", "ħ": "h", "ŧ": "t"}


def _name(text):
    letters = unicodedata.normalize("NFKD", "".join((text or "").lower().split()))
    return "".join(STROKES.get(c, c) for c in letters if not unicodedata.combining(c))


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(standings, sessions):
    a, b = defaultdict(list), defaultdict(list)
    for r in standings:
        if r.driver_id is not None:
            a[r.series, r.season, r.driver_id].append((r.permanent_number, r.driver_code, _name(r.full_name)))
    for r in sessions:
        b[r.series, r.season, r.driver_number].append((r.driver_number, r.driver_code, _name(r.driver_name)))
    pairs = []
    for x, mine in a.items():
        for y, theirs in b.items():
            if x[:2] == y[:2]:
                both = [(m, t) for m in mine for t in theirs]
                score = 2 * any(m[0] and m[0] == t[0] for m, t in both) + any(m[1] and m[1] == t[1] for m, t in both)
                score += max([0, *(3 if m[2] == t[2] else 2 for m, t in both if m[2] and t[2] and _edits(m[2], t[2]) <= 2)])
                pairs.append((-score, x, y))
    out, done = [], set()
    for score, x, y in sorted(pairs):
        if score <= -2 and not {("a", x), ("b", y)} & done:
            done |= {("a", x), ("b", y)}
            out.append((*x, y[2], -score))
    out += [(*x, None, None) for x in a if ("a", x) not in done]
    return Counter(out + [(*y[:2], None, y[2], None) for y in b if ("b", y) not in done])


@pytest.mark.parametrize("archive", ["sf0.1", "odd"])
def test_links_of_an_archive(spark, data_dir, archive):
    folder = f"{data_dir}/{archive}"
    expected = _plain(jobs.ingest_drivers(spark, folder).collect(), jobs.stg_race_results(spark, folder).collect())
    assert Counter(map(tuple, jobs.driver_identities(spark, folder).collect())) == expected
    assert any(row[4] for row in expected)


def test_marks_missing_codes_and_shared_codes(spark):
    # Drivers made up for the test.
    standings = [
        ("s", 1, "a", "7", "LUK", "Łukasz Ødegård"), ("s", 1, "b", None, "DUP", "Ana Dupont"), ("s", 1, "c", "", "DUP", " Bo  Dupree "),
        ("s", 1, "d", "5", None, None), ("s", 1, None, "9", "NIL", "No Id"), ("t", 1, "e", "1", "E", "Only Here"), ("s", 1, "a", "70", "", "L. Odegard"),
    ]
    sessions = [
        ("s", 1, "70", "XXX", "lukasz odegard"), ("s", 1, "21", "DUP", "Bo Dupré"), ("s", 1, "20", "DUP", "ANA DUPONT"),
        ("s", 1, "99", "", ""), ("s", 2, "7", "LUK", "Łukasz Ødegård"), ("s", 1, "70", "XXX", None),
    ]
    a = spark.createDataFrame(standings, "series string, season long, driver_id string, permanent_number string, driver_code string, full_name string")
    b = spark.createDataFrame(sessions, "series string, season long, driver_number string, driver_code string, driver_name string")
    got = Counter(map(tuple, driver_identities(a, b).collect()))
    assert got == _plain(a.collect(), b.collect())
    assert got[("s", 1, "a", "70", 5)] == got[("s", 1, "b", "20", 4)] == got[("s", 1, "c", "21", 3)] == 1
