"""URL lists: parsing, precedence and the trie against a plain scan of all entries."""

from __future__ import annotations

import random

import pytest

from pitwall.llm import url_filter
from pitwall.llm.url_filter import UrlTrie, filter_urls, split_url

ALLOW = ["org/", "com/fr/", "a.b.net/x/y"]
BLOCK = ["example.org/es/", "example.org/en/1", "com/de/", "b.net/x/", "org/"]


@pytest.mark.parametrize(
    ("url", "host", "path"),
    [
        ("http://A.Example.ORG/Es/1?q=/x#y", "a.example.org", "/Es/1"),
        ("https://example.org?x=1", "example.org", ""),
        ("https://example.org#/a", "example.org", ""),
        ("x://y://z/w", "y:", "//z/w"),
        ("example.org/a", "", ""),
        ("", "", ""),
        (None, "", ""),
    ],
)
def test_split_url(url, host, path):
    assert split_url(url) == (host, path)


def _scan(host, path):
    best = (None, None)
    for verdict, entries in (("allow", ALLOW), ("block", BLOCK)):
        for entry in entries:
            name, _, rest = entry.partition("/")
            if ("." + host).endswith("." + name) and path.startswith("/" + rest):
                if best[0] is None or (len(entry), len(name)) >= (len(best[0]), len(best[0].partition("/")[0])):
                    best = (entry, verdict)
    return best


def test_trie_equals_a_scan_of_all_entries():
    trie, draw = UrlTrie(ALLOW, BLOCK), random.Random(3)
    for _ in range(5000):
        host = ".".join(draw.choices(["a", "b", "example", "org", "com", "net", "xorg", ""], k=draw.randint(1, 4)))
        path = "".join("/" + draw.choice(["es", "en", "1", "12", "fr", "de", "x", "y", "yy", ""]) for _ in range(draw.randint(0, 4)))
        assert trie.find(host, path) == _scan(host, path), (host, path)


def test_filter_handles_odd_rows_and_clashing_columns(spark):
    rows = [(1, "http://www.example.org/es/2", "old"), (2, None, "old"), (2, None, "old"), (3, "http://q.net/", "old")]
    df = spark.createDataFrame(rows, "id int, url string, verdict string")
    got = filter_urls(df, ALLOW, BLOCK, default="allow")
    assert got.columns == ["id", "url", "host", "path", "rule", "verdict"]
    assert sorted((r.id, r.rule, r.verdict) for r in got.collect()) == sorted(
        [(1, "example.org/es/", "block"), (2, None, "allow"), (2, None, "allow"), (3, None, "allow")], key=str
    )
    assert filter_urls(df.limit(0), ALLOW, BLOCK).count() == 0


@pytest.mark.parametrize("most", [1, 3])
def test_lists_longer_than_one_trie(spark, monkeypatch, most):
    hosts, paths = ["example.org", "w.example.org", "a.b.net", "b.net", "q.com"], ["", "/es/1", "/en/12", "/x/y", "/fr/", "/de/"]
    df = spark.createDataFrame([(f"http://{h}{p}", "old") for h in hosts for p in paths] + [(None, "old")], "url string, rule string")
    whole = sorted(map(tuple, filter_urls(df, ALLOW, BLOCK, "block").collect()), key=str)
    monkeypatch.setattr(url_filter, "MAX_ENTRIES", most)
    parts = filter_urls(df, ALLOW, BLOCK, "block")
    assert parts.columns == ["url", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, parts.collect()), key=str) == whole
