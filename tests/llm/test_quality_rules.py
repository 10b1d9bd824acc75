"""Measures against plain Python counts, and the verdicts of the rules."""

from __future__ import annotations

import re
from collections import Counter

from pitwall.llm.quality_rules import Rule, judge, measure

TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "a b a b a b a",
    "a a a a",
    "x#y $5 % &|<> * a\u00a0b\n\nsame line\nsame line\n same line\n\t\nsame line",
    "der Hund und die Katze é " * 40,
    " ".join(f"w{i}" for i in range(3000)) + " w1 w2 w3 w4",
    "w " * 5000,
]


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0d]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_measures_equal_plain_counts(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    got = {r.id: tuple(r)[1:] for r in measure(df).select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: _counts(t) for i, t in enumerate(TEXTS)}


def test_verdicts_and_odd_tables(spark):
    good = " ".join(f"the quick{i} fox{i} of" for i in range(20))
    rows = [(1, good, 9), (1, good, 9), (2, "word " * 60, 9), (3, None, 9), (4, good.replace(" ", "# "), 9)]
    df = spark.createDataFrame(rows, "id int, text string, kept int")
    got = sorted((r.id, r.base_failed, r.kept, r.broken_rules) for r in judge(df).collect())
    assert [x[:3] for x in got] == [(1, False, True), (1, False, True), (2, True, False), (3, True, False), (4, False, False)]
    assert "few_symbols" in got[4][3]
    assert judge(df.limit(0)).count() == 0
    assert judge(df, rules=(Rule("never", "n_words", high=-1),)).filter("kept").count() == 0


def test_no_user_function_runs(spark):
    df = spark.createDataFrame([(1, "a")], "id int, text string")
    plan = judge(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
