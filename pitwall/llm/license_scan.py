"""Find licence notices with a generalised suffix automaton of their words.

The automaton holds every run of words of all templates. Reading a text word by
word, it always knows the longest run that ends there and is part of some template.
Long runs that follow one another in the text and in a template are chained into a
span; a template counts as found when its spans cover enough of it, so notices
with inserted, changed or missing words are found too. Short phrases that name a licence are
templates as well, but count only when all their words stand consecutively.

Words are runs of letters and digits, without regard to the case of A-Z; every
character beyond ASCII belongs to a word. Texts are read in pieces, so a very long
one needs little memory.

Defined results for odd rows: a null or empty text has no words and no label;
repeated rows are scanned one by one; an empty table gives an empty result; extra
columns pass through, and columns named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import carry, column
from pitwall.llm.text import utf8_arrays, word_pieces

SHORTEST_RUN = 4  # words of a run that may join a chain
LARGEST_GAP = 12  # words of the text between two runs of a chain
ENOUGH = 0.5  # share of a template that a chain has to cover

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard notices, as their licences word them.
NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
    ),
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "licensed under the GNU General Public License, version 2"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
)

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<first_word: long, last_word: long, label: string, covered: double>>"
)
FIELDS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")

# Letters lower-cased, every other ASCII character but digits a space.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class LicenceAutomaton:
    """Suffix automaton over the words of all templates.

    For each state: ``step`` (next state by word), ``link`` (state of the longest
    shorter run with other ends), ``longest`` (words of its longest run), ``ends``
    (template and position of each end) and ``phrases`` (the phrases that end there).
    """

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: tuple[tuple[str, str], ...] = NOTICES) -> None:
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.templates = [split_words(x.encode()) for x in (*phrases, *(text for _, text in notices))]
        self.word_ids = {w: i for i, w in enumerate(dict.fromkeys(w for t in self.templates for w in t))}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        self.phrases: list[list[tuple[int, int]]] = []
        finals = {}
        for t, words in enumerate(self.templates):
            state = 0
            for position, word in enumerate(words, 1):
                state = self._extend(state, self.word_ids[word])
                self.ends[state].add((t, position))
            finals[t] = state
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.longest[s]):
            self.ends[self.link[state]] |= self.ends[state]
        at_end: dict[int, list[tuple[int, int]]] = {}
        for t in range(len(phrases)):
            at_end.setdefault(finals[t], []).append((t, len(self.templates[t])))
        for state in range(len(self.link)):
            found, up = [], state
            while up > 0:
                found += at_end.get(up, [])
                up = self.link[up]
            self.phrases.append(found)
        self.n_phrases = len(phrases)
        self.shortest = min([SHORTEST_RUN, *map(len, self.templates[: self.n_phrases])])

    def _new(self, longest: int, step: dict[int, int], link: int) -> int:
        self.longest.append(longest)
        self.step.append(step)
        self.link.append(link)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of exactly the parent's longest run and ``word``, parted from longer runs if need be."""
        child = self.step[parent][word]
        if self.longest[child] == self.longest[parent] + 1:
            return child
        twin = self._new(self.longest[parent] + 1, dict(self.step[child]), self.link[child])
        self.link[child] = twin
        while parent >= 0 and self.step[parent].get(word) == child:
            self.step[parent][word] = twin
            parent = self.link[parent]
        return twin

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:  # an earlier template has this run
            return self._split(last, word)
        state = self._new(self.longest[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def read(self, text: np.ndarray) -> tuple[int, list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Words of the text, places of phrases (start, phrase), and maximal runs (end, words, state)."""
        places, runs, count = [], [], 0
        state = length = 0
        step, link, longest, phrases = self.step, self.link, self.longest, self.phrases
        for words in word_pieces(text, _WORDS):
            ids = np.fromiter(map(self.word_ids.get, words, repeat(-1)), np.int32, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]]).astype(np.int8)))
            starts, stops = edges[::2], edges[1::2]
            # A stretch of template words too short for any match matters only where pieces meet.
            worth = (stops - starts >= self.shortest) | (starts == 0) | (stops == len(ids))
            at = 0
            for start, stop in zip(starts[worth].tolist(), stops[worth].tolist()):
                if start > 0:  # a run at the start goes on from the piece before
                    if length >= SHORTEST_RUN:
                        runs.append((count + at, length, state))
                    state = length = 0
                for i, word in enumerate(ids[start:stop].tolist(), start + 1):
                    if word not in step[state]:
                        if length >= SHORTEST_RUN:
                            runs.append((count + i - 1, length, state))
                        while state and word not in step[state]:
                            state = link[state]
                        length = longest[state]
                    if word in step[state]:
                        state = step[state][word]
                        length += 1
                    for phrase, size in phrases[state]:
                        if size <= length:
                            places.append((count + i - size, phrase))
                at = stop
            if at < len(ids):
                if length >= SHORTEST_RUN:
                    runs.append((count + at, length, state))
                state = length = 0
            count += len(ids)
        if length >= SHORTEST_RUN:
            runs.append((count, length, state))
        return count, places, runs

    def chains(self, runs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, float]]:
        """Best chains of runs: (first word, word after the last, template, share of the template covered)."""
        by_template: dict[int, list[tuple[int, int, int]]] = {}
        for end, length, state in runs:
            for t, position in self.ends[state]:
                if t >= self.n_phrases:
                    by_template.setdefault(t, []).append((end - length, position - length, length))
        for t, found in by_template.items():
            found.sort()
            chain: list[
                tuple[int, int, int, int]
            ] = []  # words covered, first word, end in the text, end in the template
            best: list[tuple[int, int, int]] = []
            for start, position, length in found:
                covered, first, recent = length, start, []
                for link in chain:
                    if link[2] + LARGEST_GAP + SHORTEST_RUN < start:
                        continue
                    recent.append(link)
                    late = max(0, link[2] - start, link[3] - position)  # words that both runs would cover
                    if late < length and start >= link[1] and link[2] + LARGEST_GAP >= start and link[0] + length - late > covered:
                        covered, first = link[0] + length - late, link[1]
                chain = [*recent, (covered, first, start + length, position + length)]
                if best and first < best[-1][1]:
                    if covered > best[-1][2]:
                        best[-1] = (first, start + length, covered)
                else:
                    best.append((first, start + length, covered))
            for first, end, covered in best:
                yield first, end, t, covered / len(self.templates[t])

    def scan(self, text: np.ndarray) -> tuple:
        """One row of :data:`RESULT`."""
        count, places, runs = self.read(text)
        base = {self.labels[p] for _, p in places}
        spans = [(start, start + len(self.templates[p]) - 1, self.labels[p], 1.0) for start, p in places]
        score = 1.0 if places else 0.0
        for first, end, t, covered in self.chains(runs):
            score = max(score, min(1.0, covered))
            if covered >= ENOUGH:
                spans.append((first, end - 1, self.labels[t], min(1.0, covered)))
        starts = [start for start, _ in places]
        return (
            count,
            len(places),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(base)),
            ",".join(sorted({s[2] for s in spans})),
            score,
            [dict(zip(("first_word", "last_word", "label", "covered"), s)) for s in sorted(spans)],
        )


def scan_licences(docs: DataFrame, automaton: LicenceAutomaton | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of :data:`RESULT`.

    ``n_base`` counts the places of phrases, whose first and last starts are
    ``first_word`` and ``last_word``; ``labels`` adds what chains found to
    ``base_labels``; ``score`` is the largest share of a template that was covered.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton or LicenceAutomaton())

    @F.arrow_udf(RESULT)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = shared.value
        span = pa.struct(
            [("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string()), ("covered", pa.float64())]
        )
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
        for column in texts:
            rows = [automaton.scan(text) for text in utf8_arrays(column)]
            columns = zip(*rows) if rows else [[] for _ in kinds]
            yield pa.StructArray.from_arrays(
                [pa.array(list(own), kind) for own, kind in zip(columns, kinds)], list(FIELDS)
            )

    carried, given = carry(docs, FIELDS)
    return docs.select(*carried, scan(column(text_col)).alias("found")).select(*given, "found.*")
