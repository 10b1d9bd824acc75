"""Licence scans: the automaton against plain searches, changed notices, odd rows."""

from __future__ import annotations

import random
import re

import numpy as np

from pitwall.llm import text as texts
from pitwall.llm.license_scan import NOTICES, PHRASES, SHORTEST_RUN, LicenceAutomaton, scan_licences


def _bytes(text):
    return np.frombuffer(text.encode(), np.uint8)


def _words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _places(words):
    return sorted((i, k) for k, p in enumerate(PHRASES) for i in range(len(words)) if words[i : i + len(p.split())] == p.split())


def _runs(words, templates):
    """Longest run ending at each word that some template contains, kept where it can't be extended."""
    inside = {tuple(t[i:j]) for t in templates for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    lengths = []
    for i in range(1, len(words) + 1):
        k = min(i, (lengths[-1] if lengths else 0) + 1)
        while k and tuple(words[i - k : i]) not in inside:
            k -= 1
        lengths.append(k)
    return [(i + 1, k) for i, k in enumerate(lengths) if k >= SHORTEST_RUN and (i + 1 == len(lengths) or lengths[i + 1] != k + 1)]


def test_automaton_equals_plain_searches(monkeypatch):
    draw = random.Random(2)
    automaton = LicenceAutomaton()
    templates = [[w.decode() for w in t] for t in automaton.templates]
    for case in range(300):
        monkeypatch.setattr(texts, "PIECE", draw.choice([7, 40, 1 << 20]))
        parts = []
        for _ in range(draw.randint(0, 12)):
            t = draw.choice(templates)
            i = draw.randint(0, len(t) - 1)
            parts += draw.choice([t[i : i + draw.randint(1, 9)], ["été", "x9"], ["the"], ["license", "version"], []])
        text = "".join(w.upper() + draw.choice([" ", ", ", "-\n"]) for w in parts)
        words = _words(text)
        count, places, runs = automaton.read(_bytes(text))
        assert count == len(words)
        assert sorted(places) == _places(words)
        assert [r[:2] for r in runs] == _runs(words, templates), (case, text)


def test_changed_notices_are_found():
    automaton = LicenceAutomaton()
    for label, notice in NOTICES:
        words = notice.split()
        changed = "Some prose of the day. " + " ".join(w for i, w in enumerate(words) if i != len(words) - 5) + " and the rest in prose."
        row = automaton.scan(_bytes(changed))
        assert label in row[5].split(","), notice
        assert 0.5 <= row[6] <= 1
    assert automaton.scan(_bytes("the terms of the day and use in the source of it " * 50))[5:7][0] == ""


def test_columns_and_odd_rows(spark):
    text = "Released under the MIT License. CC BY-NC 4.0; cc by nc"
    rows = [(1, text, 1.0), (1, text, 1.0), (2, None, 1.0), (3, "", 1.0), (4, "under the mit  licenseé", 1.0)]
    df = spark.createDataFrame(rows, "id int, text string, score double")
    got = {r.id: r for r in scan_licences(df).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word) == (13, 3, 1, 10)
    assert got[1].base_labels == "cc-by-nc,mit" and got[1].score == 1.0
    assert tuple(got[2])[2:8] == (0, 0, None, None, "", "") and got[3].n_words == 0
    assert got[4].n_base == 0 and got[4].n_words == 4
    assert scan_licences(df).count() == 5 and scan_licences(df.limit(0)).count() == 0
