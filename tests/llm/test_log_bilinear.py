"""Language model scores: counts and base score by hand, normalised classes, held-out gain, odd rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import log_bilinear
from pitwall.llm.log_bilinear import ENDING_CLASSES, WORD_CLASSES, score, train


def _tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0d]+", lowered), " "]


def test_base_score_and_counts_by_hand(spark, monkeypatch):
    monkeypatch.setattr(log_bilinear, "FREQUENT_WORDS", 4)  # most words take the way through the join
    learned = ["The cat\tsat on the mat", "the É é x", None, "", "a b c " * 300 + "y" * 200]
    read = [(1, "the Cat flew é É " * 3, 5.0), (1, "the Cat flew é É " * 3, 5.0), (2, None, 5.0), (3, " \n", 5.0), (4, "y" * 200 + " new new", 5.0)]
    model = train(spark.createDataFrame([(t,) for t in learned], "text string"))
    counts = Counter(w for t in learned for w in _tokens(t))
    total = sum(counts.values())
    assert (model.train_tokens, model.train_words) == (total, len(counts))
    docs = spark.createDataFrame(read, "id int, text string, score double")
    got = sorted(score(docs, model).collect(), key=lambda r: r.id)
    assert [r.id for r in got] == [1, 1, 2, 3, 4] and got[0].asDict().keys() == {"id", *log_bilinear.RESULT}
    for r, (_, text, _) in zip(got, read):
        tokens = _tokens(text)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
        assert r.score < 0
    # Known words' shares and one unknown word add up to one in every class.
    share = np.zeros(WORD_CLASSES + ENDING_CLASSES)
    for word in counts:
        place = model.position.get(word.encode(), -1)
        group = model.word_class[place] if place >= 0 else model.endings.get(word.encode()[-2:], WORD_CLASSES)
        share[group] += 1 if group < WORD_CLASSES else (counts[word] + 1) / model.class_total[group]
    grouped = model.class_total > 1
    assert share[grouped] + 1 / model.class_total[grouped] == pytest.approx(1)
    assert (10 ** model.log_probabilities()).sum(1) == pytest.approx(1, abs=1e-3)


def test_held_out_texts_gain(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score(docs.filter(held_out), train(docs.filter(~held_out)))
    row = scored.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (row[0] - row[1]) / row[2] > 0.2


def test_nothing_learned_or_read(spark):
    docs = spark.createDataFrame([(1, "a b")], "id int, text string")
    model = train(docs.limit(0))
    row = score(docs, model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score <= 0
    assert score(docs.limit(0), model).count() == 0
