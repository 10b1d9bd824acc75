"""The named corpus jobs on whole tables, each against a plain version of what it states."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def archive(request, data_dir):
    return f"{data_dir}/{request.param}"


def _documents(archive):
    return duckdb.sql(f"SELECT doc_id, text FROM '{archive}/documents.parquet' ORDER BY doc_id").fetchall()


def test_encoded_documents(spark, archive):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = [], 0
    for key, text in _documents(archive):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, jobs.END_OF_TEXT]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, jobs.encode_documents(spark, archive).collect())) == expected


def test_documents_drawn_like_the_benchmark(spark, archive):
    got = {row.doc_id: row for row in jobs.draw_like_benchmark(spark, archive).collect()}
    docs = _documents(archive)

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        return [zlib.crc32(r.encode()) % 10000 for r in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    target = Counter(r for (text,) in duckdb.sql(f"SELECT text FROM '{archive}/benchmark.parquet'").fetchall() for r in runs(text))
    features = {key: runs(text) for key, text in docs}
    raw = Counter(r for own in features.values() for r in own)
    s, t = sum(raw.values()), sum(target.values())
    for key, own in features.items():
        gains = [math.floor(1000 * math.log((target[r] + 1) * (s + 10000) / ((raw[r] + 1) * (t + 10000)))) for r in own]
        assert (got[key].n_features, got[key].weight) == (len(own), sum(gains) // len(own) if own else 0)
    assert len(got) == len(docs)
    open_ = sorted((key for key, own in features.items() if len(own) >= 39), key=lambda key: (-got[key].score, key))
    drawn = open_[: len(open_) // 4]
    assert [got[key]["rank"] for key in drawn] == list(range(1, len(drawn) + 1))
    assert sum(row["rank"] is not None for row in got.values()) == len(drawn)
