"""The pipeline on a small corpus of known good, copied, leaking and junk documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def _prose(draw, n):
    return " ".join(draw.choice(["the", "of", "and", f"word{draw.randrange(10**5)}", f"thing{draw.randrange(10**5)}"]) for _ in range(n))


def test_stages(spark, tmp_path):
    draw = random.Random(3)
    item = _prose(draw, 30)  # made up for the test
    good = {i: _prose(draw, 200) for i in range(40)}
    leak = {50 + i: f"{_prose(draw, 100)} {item.upper()} {_prose(draw, 100)}" for i in range(5)}
    copies = {100 + i: good[i] + " end" for i in range(20)} | {130: good[0]}
    junk = {200: None, 201: "", 202: "## $$ " * 100, 203: "again " * 300, 204: "short text"}
    every = good | leak | copies | junk
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 9) for i, t in every.items()] + [(7, good[7], "en", "s1", 9)] * 2
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(Counter(r.doc_id for r in docs.collect()))
    assert set(kept[0]) == set(good | leak | copies) and kept[0][7] == 3
    assert kept[1] == Counter([*good, *leak])
    assert kept[2] == Counter([*good])
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in final} <= set(good) and max(Counter(r.doc_id for r in final).values()) <= 3
    words = sum(len(r.text.split()) for r in final)
    assert 0.8 * 8000 < words < 1.2 * 8000
    assert sorted(r.slot for r in final if r.shard == 0) == list(range(sum(r.shard == 0 for r in final)))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
