"""URL allow and block lists, matched by a broadcast trie.

An entry such as ``example.org/es/`` covers its host, every subdomain of it and
every path that starts with ``/es/``. The trie is keyed by the host's labels from
the right, then by path segments, so a lookup visits only the labels and segments
of the URL, however long the lists are. The longest fitting entry decides.

Defined results for odd rows: a null URL, or one without ``://``, has an empty
host and path, so no entry fits and the default verdict holds. Repeated rows are
judged one by one, an empty table gives an empty result, extra columns pass
through, and columns named like a result column are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import carry, column
from pitwall.session import work_folder

# Entries that one broadcast trie may hold (a few hundred MB in each worker).
MAX_ENTRIES = 2_000_000

FIELDS = ("host", "path", "rule", "verdict")
RESULT = ", ".join(f"{name} string" for name in FIELDS)

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_HOST_END = re.compile(r"[/?#]")
_PATH_END = re.compile(r"[?#]")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = _HOST_END.search(rest)
    host = rest[: end.start()] if end else rest
    path = _PATH_END.split(rest[len(host) :], maxsplit=1)[0]
    return host.translate(_LOWER), path


class UrlTrie:
    """Entries by reversed host labels, then by path segments.

    A node is ``[children, tails]``: children by label or segment, and the ends of
    entries by the unfinished segment they stop in.
    """

    def __init__(self, allow: Iterable[str] = (), block: Iterable[str] = ()) -> None:
        self.hosts: dict = {}
        for verdict, entries in (("allow", allow), ("block", block)):  # block entries win over equal allow entries
            for entry in entries:
                self._add(entry, verdict)

    def _add(self, entry: str, verdict: str) -> None:
        host, slash, path = entry.partition("/")
        level, node = self.hosts, None
        for label in reversed(host.translate(_LOWER).split(".")):
            node = level.setdefault(label, [{}, None])
            level = node[0]
        if node[1] is None:
            node[1] = [{}, {}]
        node, segments = node[1], (slash + path).split("/")
        for segment in segments[:-1]:
            node = node[0].setdefault(segment, [{}, {}])
        node[1][segments[-1]] = (entry, verdict)

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest fitting entry and its verdict; of equally long ones, that with the longer host."""
        best: tuple[str | None, str | None] = (None, None)
        length, level = 0, self.hosts
        segments = path.split("/")
        for label in reversed(host.split(".")):
            if label not in level:
                break
            level, paths = level[label]
            for segment in segments:
                if paths is None:
                    break
                for tail, found in paths[1].items() if len(paths[1]) <= len(segment) else (
                    (segment[:n], paths[1].get(segment[:n])) for n in range(len(segment) + 1)
                ):
                    if found and segment.startswith(tail) and len(found[0]) >= length:
                        best, length = found, len(found[0])
                paths = paths[0].get(segment)
        return best


def filter_urls(
    df: DataFrame,
    allow: Iterable[str] = (),
    block: Iterable[str] = (),
    default: str = "allow",
    url_col: str = "url",
) -> DataFrame:
    """``df`` with host, path, the deciding rule (or null) and the verdict of each URL.

    The lists are broadcast. Longer ones than :data:`MAX_ENTRIES` are looked up in parts, one
    after the other, and the longest entry of all parts decides.
    """
    allow, block = list(allow), list(block)
    if len(allow) + len(block) > MAX_ENTRIES:
        return _filter_in_parts(df, allow, block, default, url_col)
    shared = df.sparkSession.sparkContext.broadcast(UrlTrie(allow, block))

    @F.pandas_udf(RESULT)
    def look_up(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = shared.value
        for batch in urls:
            rows = []
            for url in batch:
                host, path = split_url(url)
                rule, verdict = trie.find(host, path)
                rows.append((host, path, rule, verdict or default))
            yield pd.DataFrame(rows, columns=list(FIELDS))

    carried, given = carry(df, FIELDS)
    return df.select(*carried, look_up(column(url_col)).alias("judged")).select(*given, "judged.*")


def _filter_in_parts(df: DataFrame, allow: list[str], block: list[str], default: str, url_col: str) -> DataFrame:
    """:func:`filter_urls` for lists of any length; the best entry so far is stored after each part."""
    spark = df.sparkSession
    best = "struct<length: int, host_length: int, blocks: boolean, rule: string, verdict: string>"
    carried, given = carry(df, FIELDS)
    rows = df.select(
        F.struct(*carried).alias("row"),
        column(url_col).alias("url"),
        F.lit(None).cast(best).alias("best"),
    )
    listed = [([entry], []) for entry in allow] + [([], [entry]) for entry in block]
    for start in range(0, len(listed), MAX_ENTRIES):
        part = listed[start : start + MAX_ENTRIES]
        judged = filter_urls(rows, [e for a, _ in part for e in a], [e for _, b in part for e in b])
        host_length = F.length(F.substring_index("rule", "/", 1))
        found = F.struct(F.length("rule"), host_length, F.col("verdict") == "block", "rule", "verdict").cast(best)
        judged = judged.select(
            "row", "url", F.greatest("best", F.when(F.col("rule").isNotNull(), found)).alias("best"), "host", "path"
        )
        folder = work_folder(spark, "judged-urls")
        judged.write.parquet(folder)
        rows = spark.read.schema(judged.schema).parquet(folder)
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return rows.select("row.*", "host", "path", "best.rule", verdict).select(*given, *FIELDS)
