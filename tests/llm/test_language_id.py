"""Language identification: frozen code lengths against a plain coder, held-out accuracy, odd rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm.language_id import FOLD, ORDER, SYMBOLS, classify, train


class PlainCoder:
    """Escapes from longer to shorter contexts, one byte at a time."""

    def __init__(self, texts):
        self.after = [defaultdict(Counter) for _ in range(ORDER + 1)]
        for text in texts:
            s = [0] * ORDER + FOLD[np.frombuffer(text.encode(), np.uint8)].tolist()
            for i in range(ORDER, len(s)):
                for order in range(ORDER + 1):
                    self.after[order][tuple(s[i - order : i])][s[i]] += 1

    def p(self, context, symbol):
        if len(context) == 0:
            seen = self.after[0][()]
            total, kinds = sum(seen.values()), len(seen)
            return seen[symbol] / (total + kinds) if symbol in seen else kinds / (total + kinds) / (SYMBOLS - kinds)
        seen = self.after[len(context)].get(context)
        if not seen:
            return self.p(context[1:], symbol)
        total, kinds = sum(seen.values()), len(seen)
        if symbol in seen:
            return seen[symbol] / (total + kinds)
        left = 1 - sum(self.p(context[1:], x) for x in seen)
        return kinds / (total + kinds) * self.p(context[1:], symbol) / left

    def bits(self, text):
        s = [0] * ORDER + FOLD[np.frombuffer(text.encode(), np.uint8)].tolist()
        return -sum(math.log2(self.p(tuple(s[i - ORDER : i]), s[i])) for i in range(ORDER, len(s)))


def test_code_lengths_equal_a_plain_coder(spark):
    draw = random.Random(5)
    texts = {x: ["".join(draw.choices(letters, k=60)) for _ in range(12)] for x, letters in {"aa": "abcd é.", "bb": "abxyzß 1"}.items()}
    df = spark.createDataFrame([(t, x) for x, own in texts.items() for t in own] + [("zz", None), (None, "cc")], "text string, lang string")
    model = train(df)
    assert model.languages == ["aa", "bb"]
    read = ["abcd", "xyz ß1 ééé", "", "QQQ ~~ abca", "a" * 3000]
    got = model.bits([np.frombuffer(text.encode(), np.uint8) for text in read])
    for text, bits in zip(read, got):
        assert bits == pytest.approx([PlainCoder(texts[x]).bits(text) for x in model.languages])


def test_held_out_accuracy_and_odd_rows(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.filter(~held_out))
    tested = classify(docs.filter(held_out), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert tested > 0.97
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 ... 中 "[:7], 5), (4, "the the of and the " * 90000, 5), (4, "the of and", 5), (5, "中文", 5)], "id int, text string, score int")
    got = {(r.id, r.lang_pred) for r in classify(odd, model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (4, "en")} <= got and (5, "und") not in got
    assert classify(odd.limit(0), model).count() == 0
    assert {r.lang_pred for r in classify(odd, train(docs.limit(0))).collect()} == {"und"}
