"""Columns beside those an operator reads come back as they were, whatever they are called."""

from __future__ import annotations

import pytest

from pitwall.llm import (
    decontamination,
    language_id,
    license_scan,
    log_bilinear,
    mixing,
    near_duplicates,
    quality_rules,
    sharding,
    url_filter,
)

# Names that operators use for results in another letter case, for steps of their own, or that need quoting.
NAMES = [
    "_hash", "_name", "_at", "_part", "_order", "_source", "_end", "_found", "_judged", "_best", "_again", "_row",
    "_text", "_words", "start", "copies", "copy", "id", "row", "best", "given_0", "a.b", "a`b", "a b",
]
REPLACED = ["Score", "source_Size", "Shard", "N_words", "Host", "Labels"]

OPERATORS = {
    "sharding": lambda docs: sharding.write_shards(docs, 3),
    "mixing": lambda docs: mixing.mix_sources(docs),
    "repeating": lambda docs: mixing.repeat_documents(docs, epochs=1),
    "licences": license_scan.scan_licences,
    "urls": lambda docs: url_filter.filter_urls(docs, ["org/"], url_col="text"),
    "language": lambda docs: language_id.classify(docs, language_id.train(docs, lang_col="source")),
    "quality": quality_rules.judge,
    "model": lambda docs: log_bilinear.score(docs, log_bilinear.train(docs)),
    "copies": near_duplicates.deduplicate,
    "leaks": lambda docs: decontamination.decontaminate(docs, docs.selectExpr("doc_id AS item_id", "'no such item' AS text")),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_extra_columns_come_back(spark, operator):
    names = ["doc_id", "text", "source", *NAMES, *REPLACED]
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(9)), "s", *[f"{i} {n}" for n in [*NAMES, *REPLACED]]) for i in range(6)]
    docs = spark.createDataFrame(rows, names)
    got = OPERATORS[operator](docs)
    lowered = [c.lower() for c in got.columns]
    assert len(set(lowered)) == len(lowered)
    found = [r.asDict() for r in got.collect()]
    assert sorted(r["doc_id"] for r in found) == list(range(6))
    for r in found:
        assert [r[n] for n in NAMES] == [f"{r['doc_id']} {n}" for n in NAMES]
