"""Group near-duplicate documents with a chosen-path set similarity join.

A document is the set of its word shingles. A tree sends it down a path chosen by
its minwise tokens: at each node, the shingle with the lowest seeded hash picks
the branch, so two documents stay together with a chance equal to their Jaccard
similarity. A node that has become small is not split further: all its documents are
compared on their full sets. Independent trees repeat this. A pair parted by the first
branch of one tree meets in another; all :data:`TREES` of them part a share of
``(1 - similarity) ** TREES`` of the similar pairs, one in a hundred million at 85 %.

Only links between groups matter for who belongs together, so a node is searched
from one document to the next, and documents already linked are not compared again.
Equal sets are merged first. A node that stays large although its path was followed to the
end holds a large group of copies: its documents are compared with one of
them, and only the rest with all others, in blocks of bounded size.

Defined results for odd rows: a text without words has an empty set and is
linked with nothing; one with fewer words than a shingle has its whole sequence as the only
shingle; rows that share an id are one document, whose texts are all linked; a null id is
linked with nothing; an empty table gives an empty result. When copies are dropped, each row
is a document of its own, so a text goes only if a near copy of it stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import carry, column
from pitwall.llm.text import PIECE, PLAIN_WORDS, utf8_arrays
from pitwall.session import work_folder

TREES = 10
DEPTH = 4
SMALL_NODE = 64  # documents that are compared without another branch
NODE_SHINGLES = 4_000_000  # of all documents that one task compares, 8 bytes each

_LOWER = np.frombuffer(PLAIN_WORDS, np.uint8)
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_SEEDS = np.random.default_rng(7).integers(
    1, 2**63, TREES * DEPTH, np.int64
).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(29))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _word_hashes(text: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words (A-Z lower-cased) in a piece of text that cuts no word."""
    plain = _LOWER[text]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], plain != 32, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    inside = plain[plain != 32].astype(np.uint64)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(inside)) - np.repeat(firsts, lengths)
    return _mix(np.add.reduceat(inside * _powers(int(lengths.max()))[place], firsts))


def shingle_set(text: np.ndarray, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of so many words."""
    hashes, start = [], 0
    while start < len(text):
        end = min(len(text), start + PIECE)
        if end < len(text):  # cut at white space; a longer word makes a longer piece
            gaps = np.flatnonzero(_LOWER[text[start:end]] == 32)
            while not len(gaps) and end < len(text):
                end = min(len(text), end + PIECE)
                gaps = np.flatnonzero(_LOWER[text[start:end]] == 32)
            end = start + int(gaps[-1]) + 1 if len(gaps) and end < len(text) else end
        hashes.append(_word_hashes(text[start:end]))
        start = end
    found = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    if not len(found):
        return found
    width = min(words, len(found))
    runs = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        runs = runs * _BASE + found[i : len(found) - width + 1 + i]
    return np.unique(_mix(runs))


def _minwise(shingles: np.ndarray) -> np.ndarray:
    """The lowest hash of the set under each seed."""
    if len(shingles) > 5000:
        return np.array([(shingles * seed).min() for seed in _SEEDS])
    return (shingles[:, None] * _SEEDS).min(0)


def link(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first one of its group; sets are linked at ``percent`` of Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(shingle.max() + 1, bool)
    group, left = list(range(len(sets))), np.ones(len(sets), bool)
    open_places, open_sets = shingle, np.arange(len(sets))
    for first in range(len(sets)):
        if not left[first]:
            continue
        left[first], waiting = False, [first]
        while waiting and left.any():
            if np.count_nonzero(left) < 0.7 * len(open_sets):  # look no further at sets that have a group
                stay = left[open_sets]
                open_places = open_places[np.repeat(stay, sizes[open_sets])]
                open_sets = open_sets[stay]
            own = waiting.pop()
            places = shingle[starts[own] : starts[own] + sizes[own]]
            marked[places] = True
            begin = np.cumsum(sizes[open_sets]) - sizes[open_sets]
            common = np.add.reduceat(marked[open_places], begin, dtype=np.int64)
            marked[places] = False
            either = sizes[open_sets] + sizes[own] - common
            for other in open_sets[(100 * common >= percent * either) & left[open_sets]].tolist():
                left[other] = False
                group[other] = first
                waiting.append(other)
    return group


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, set_id, tokens) of every document; ``tokens`` has the minwise tokens of all trees."""

    @F.arrow_udf("n_shingles long, set_id binary, tokens array<long>")
    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            sizes, ids, tokens = [], [], []
            for text in utf8_arrays(column):
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                ids.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                tokens.append(_minwise(shingles).view(np.int64) if len(shingles) else None)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(tokens, pa.list_(pa.int64()))],
                ["n_shingles", "set_id", "tokens"],
            )

    return docs.select("id", describe("text").alias("_set")).select("id", "_set.*")


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work area and read back: its lineage ends there."""
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes to compare, as (node, id) rows: the small ones, and those too large for one task."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    rows = sets.select("id", "n_shingles", "tokens", tree).select(
        "id", "n_shingles", F.slice("tokens", F.col("tree") * DEPTH + 1, DEPTH).alias("path"), F.xxhash64(
            "tree", F.element_at("tokens", F.col("tree") * DEPTH + 1)
        ).alias("node")
    )
    small, large = [], None
    for depth in range(1, DEPTH + 1):
        sizes = rows.groupBy("node").agg(
            F.count("*").alias("members"), F.sum("n_shingles").alias("shingles")
        ).filter("members > 1")
        rows = _stored(rows.join(sizes, "node"), "nodes")
        fits = F.col("shingles") <= NODE_SHINGLES
        done = fits if depth == DEPTH else fits & (F.col("members") <= SMALL_NODE)
        small.append(rows.filter(done).select("node", "id"))
        large = rows.filter(~done).select("node", "id", "n_shingles", "path")
        if depth < DEPTH:
            rows = large.select(
                "id", "n_shingles", "path", F.xxhash64("node", F.element_at("path", depth + 1)).alias("node")
            )
    every = small[0]
    for more in small[1:]:
        every = every.unionByName(more)
    # Trees often find the same company again: one node of each is enough.
    company = every.groupBy("node").agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("a"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("b"),
    )
    once = company.groupBy("n", "a", "b").agg(F.min("node").alias("node")).select("node")
    return every.join(once, "node"), large.select("node", "id", "n_shingles")


def _compare(nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (id, other) that hold the groups of each node together, confirmed on full sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, sets = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                found = [(ids[i], ids[first]) for i, first in enumerate(link(sets, percent)) if i != first]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, batch.column(1).type) for own in zip(*found)], ["id", "other"]
                    )

        for batch in batches:
            for at, own, text in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8_arrays(batch.column(2))
            ):
                if at != node:
                    yield from links()
                    node, ids, sets = at, [], []
                ids.append(own)
                sets.append(shingle_set(text, words))
        if ids:
            yield from links()

    kind = docs.schema["id"].dataType.simpleString()
    texts = nodes.join(docs, "id").select("node", "id", "text")
    return texts.repartition("node").sortWithinPartitions("node").mapInArrow(compare, f"id {kind}, other {kind}")


def _large_nodes(large: DataFrame, docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links of a large node's documents to its first one, and blocks in which the rest meets all."""
    firsts = large.groupBy("node").agg(F.min("id").alias("first"))
    pairs = large.join(firsts, "node").filter("id != first").select("id", "first").distinct()

    @F.arrow_udf("boolean")
    def alike(one: pa.Array, other: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(utf8_arrays(one), utf8_arrays(other)):
            found.append(link([shingle_set(a, words), shingle_set(b, words)], percent)[1] == 0)
        return pa.array(found, pa.bool_())

    first_text = docs.select(F.col("id").alias("first"), F.col("text").alias("first_text"))
    tested = pairs.join(docs, "id").join(first_text, "first").select(
        "id", F.col("first").alias("other"), alike("text", "first_text").alias("alike")
    )
    links = _stored(tested.filter("alike").select("id", "other"), "links-to-first")
    linked = links.join(firsts.withColumnRenamed("first", "other"), "other").select("node", "id")
    rest = large.join(firsts, "node").filter("id != first").drop("first").join(linked, ["node", "id"], "left_anti")
    half = NODE_SHINGLES / 2
    blocks = large.groupBy("node").agg(F.ceil(F.sum("n_shingles") / half).alias("blocks")).join(
        rest.groupBy("node").agg(F.ceil(F.sum("n_shingles") / half).alias("rest_blocks")), "node"
    )
    place = F.xxhash64("id", F.lit(5))
    rows = rest.join(blocks, "node").select(
        "node",
        "id",
        F.pmod(place, "rest_blocks").alias("a"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("b"),
    )
    columns = large.join(blocks, "node").select(
        "node",
        "id",
        F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)).alias("a"),
        F.pmod(place, "blocks").alias("b"),
    )
    return links, rows.unionByName(columns).select(F.xxhash64("node", "a", "b").alias("node"), "id").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every linked id: the smallest id that its links lead to.

    Each round ties neighbours to the smallest one (first those above an id, then
    those below it), until every id is tied to the smallest of its group.
    """
    links = _stored(
        links.select(
            F.greatest("id", "other").alias("high"), F.least("id", "other").alias("low")
        ).filter("high != low").distinct(),
        "links",
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("to"))
        above = both.join(lowest, "high").filter("low > high").select(
            F.col("low").alias("high"), F.col("to").alias("low")
        ).distinct()
        lowest = above.groupBy("high").agg(F.min("low").alias("to"))
        below = above.join(lowest, "high").filter("low != to").select(
            F.col("low").alias("high"), F.col("to").alias("low")
        )
        links = _stored(below.unionByName(lowest.select("high", F.col("to").alias("low"))).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component_id"))


def group_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each document: its key, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest key that links lead to.
    """
    docs = docs.select(column(key_col).alias("id"), column(text_col).alias("text"))
    described = _stored(_describe(docs, words), "shingle-sets")
    alike = described.filter("set_id IS NOT NULL AND id IS NOT NULL").groupBy("set_id").agg(
        F.min("id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens")
    )
    alike = _stored(alike, "distinct-sets")
    small, large = _nodes(alike.select(F.col("first").alias("id"), "n_shingles", "tokens"))
    links = _compare(small, docs, words, percent)
    if not large.isEmpty():
        to_first, blocks = _large_nodes(large, docs, words, percent)
        links = links.unionByName(to_first).unionByName(_compare(blocks, docs, words, percent))
    several = described.filter("set_id IS NOT NULL").groupBy("id").agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
    ).filter("id IS NOT NULL AND set_id != last").select("id")
    if not several.isEmpty():  # ids with more than one text
        own = described.join(several, "id", "left_semi").join(alike, "set_id")
        links = links.unionByName(own.select("id", F.col("first").alias("other")))
    groups = components(links).withColumnRenamed("id", "first")
    same = alike.select("set_id", "first").join(groups, "first", "left").select(
        "set_id", F.coalesce("component_id", "first").alias("component_id")
    )
    found = described.select("id", "n_shingles", "set_id").join(same, "set_id", "left")
    return found.select(
        F.col("id").alias(key_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def deduplicate(
    docs: DataFrame, words: int = 5, percent: int = 80, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest key.

    Rows without a key all stay, and so do rows without words unless key and text repeat.
    """
    carried, given = carry(docs)
    repeated = docs.select(column(key_col).alias("key")).dropna().groupBy("key").count().filter("count > 1")
    if repeated.isEmpty():
        grouped = group_near_duplicates(docs, words, percent, key_col, text_col)
        gone = grouped.filter(column(key_col) != F.col("component_id")).select(column(key_col).alias("key"))
        rows = docs.select(*carried, column(key_col).alias("key"))
        return rows.join(gone, "key", "left_anti").select(*given)
    # Keys don't tell rows apart: number the rows, and group those.
    rows = _stored(
        docs.select(
            F.monotonically_increasing_id().alias("id"),
            F.struct(*carried).alias("row"),
            column(key_col).alias("key"),
            F.xxhash64(column(text_col)).alias("hash"),
        ),
        "numbered-rows",
    )
    texts = rows.select("id", F.col("row").getField(f"given_{docs.columns.index(text_col)}").alias("text"))
    grouped = group_near_duplicates(texts, words, percent, "id", "text")
    silent = F.col("n_shingles") == 0
    group = [F.when(~silent, F.col("component_id")), F.when(silent, F.col("key")), F.when(silent, F.col("hash"))]
    stay = grouped.join(rows.select("id", "key", "hash").filter("key IS NOT NULL"), "id").groupBy(
        *[c.alias(f"group_{i}") for i, c in enumerate(group)]
    ).agg(F.min(F.struct("key", "id")).alias("first")).select("first.id")
    without_key = rows.filter("key IS NULL").select("id")
    return rows.join(stay.unionByName(without_key), "id", "left_semi").select("row.*").select(*given)
