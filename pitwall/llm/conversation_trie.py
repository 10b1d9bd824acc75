"""Prefix trie of conversations: which openings are shared, and what storing them once saves.

A node is a distinct sequence of first turns. It is known by its depth and a 128-bit
hash, which a running XOR over the turns of each conversation gives at every depth, so
no conversation is gathered and texts are never moved.

Subtree totals are rolled up in bands of ``height`` depths. A node adds what it has to its
ancestors in its own band only, at most ``height`` of them. The top nodes of all bands
then form a smaller trie, which is rolled up the same way, and its completed totals go down
to the band above each. So conversations of D turns take log(D) / log(height) rounds, and
no node is multiplied by its depth.

Defined results for odd rows: turns are taken in ascending order, null first, then by role and a
hash of the text; a null role or text is empty; repeated rows are turns of their own;
turns without a conversation id are left out; a table without conversations has no
nodes, not even a root; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import work_folder

HEIGHT = 32
IDS_AT_ONCE = 4096  # ids that are joined to one text before hashing
NODE = ["depth", "a", "b"]


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work area and read back: its lineage ends there."""
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _paths(turns: DataFrame) -> DataFrame:
    """The node that each conversation reaches with each turn, the node before, and the turn's length."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), text, role).alias("y"),
        F.length(text).cast("long").alias("chars"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "x", "y")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.withColumns(
        {
            "depth": F.row_number().over(in_order).cast("long"),
            "ends": F.lead("conv_id").over(in_order).isNull(),
        }
    )
    own = placed.withColumns(
        {"x": F.xxhash64(F.lit(1), "depth", "x", "y"), "y": F.xxhash64(F.lit(2), "depth", "y", "x")}
    )
    return own.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)}).select(
        "conv_id",
        *NODE,
        F.col("a").bitwiseXOR(F.col("x")).alias("up_a"),
        F.col("b").bitwiseXOR(F.col("y")).alias("up_b"),
        "chars",
        "ends",
    )


def _bands(paths: DataFrame, unit: int, height: int) -> DataFrame:
    """Each conversation's nodes at every ``unit``-th depth, in groups of ``height``."""
    some = paths.filter(F.col("depth") % unit == 0)
    band = F.floor(F.col("depth") / (unit * height)).alias("band")
    return some.groupBy("conv_id", band).agg(F.collect_list(F.struct(*NODE)).alias("path"))


def _add_up(nodes: DataFrame, bands: DataFrame, band: Column) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over all nodes, for each of their ancestors in the given band."""
    root = F.expr("array(named_struct('depth', 0L, 'a', 0L, 'b', 0L))")  # on every path, but not in ``bands``
    placed = nodes.select("conv_id", F.col("depth").alias("at"), "leaves", "saved", band.alias("band"))
    none = F.slice(root, 1, 0)
    path = F.concat(F.when(F.col("band") == 0, root).otherwise(none), F.coalesce("path", none))
    ancestors = placed.join(bands, ["conv_id", "band"], "left").select(
        "conv_id", "leaves", "saved", F.explode(F.filter(path, lambda n: n["depth"] <= F.col("at"))).alias("node")
    )
    return ancestors.groupBy(*[F.col(f"node.{c}").alias(c) for c in NODE]).agg(
        F.min("conv_id").alias("conv_id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )


def subtree_totals(nodes: DataFrame, paths: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``leaves`` and ``saved`` of each node summed over its subtree.

    ``nodes`` has the smallest conversation of each node as ``conv_id``: its path gives the ancestors.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    levels, unit = [], 1
    while True:
        bands = _bands(paths, unit, height)
        within = _stored(_add_up(nodes, bands, F.floor(F.col("depth") / (unit * height))), "trie-bands")
        levels.append((unit, bands, within))
        unit *= height
        if unit > deepest:
            break
        nodes = within.filter(F.col("depth") % unit == 0)  # the tops of bands are the next, smaller trie
    totals = levels.pop()[2]
    while levels:
        unit, bands, within = levels.pop()
        above = F.floor(F.col("depth") / (unit * height)) - 1
        passed = _add_up(totals.filter("depth > 0"), bands, above)
        both = within.unionByName(passed).groupBy(*NODE)
        totals = _stored(
            both.agg(F.min("conv_id").alias("conv_id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")),
            "trie-totals",
        )
    return totals


def _hash_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node, joined by commas.

    Ids are joined in pieces first, so that a node where very many conversations end
    has few rows, which one task then hashes as a stream.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("piece")).agg(
        F.array_join(ids, ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, hashlib.sha256()

        def rows(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(zip(*done), [pa.int64()] * 3 + [pa.string()])], [*NODE, "ends_sha256"]
            )

        for batch in batches:
            done = []
            for *own, text in zip(*(column.to_pylist() for column in batch.columns)):
                if own != node:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = own, hashlib.sha256(text.encode())
                else:
                    running.update(b"," + text.encode())
            if done:
                yield rows(done)
        if node:
            yield rows([(*node, running.hexdigest())])

    in_order = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return in_order.select(*NODE, "ids").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name conversations (conv_id) without turns, which end at the root.
    Columns: ``conv_id`` (the smallest conversation through the node, which with ``depth`` names the
    node), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in the subtree), ``saved_tokens`` (characters that sharing saves in the
    subtree) and ``ends_sha256`` (of the ids of the conversations that end here).
    """
    paths = _stored(_paths(turns), "trie-paths")
    begun = paths.filter("depth = 1").select("conv_id")
    silent = turns.select("conv_id").limit(0)
    if conversations is not None:
        silent = conversations.select("conv_id").dropna().distinct().join(begun, "conv_id", "left_anti")
    silent = _stored(silent, "trie-silent")
    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    none = F.lit(None).cast("long")
    root = begun.unionByName(silent).agg(*members).filter("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(c) for c in NODE],
        "*",
        none.alias("up_a"),
        none.alias("up_b"),
        F.lit(0).cast("long").alias("chars"),
    )
    reached = paths.groupBy(*NODE).agg(*members, *[F.min(c).alias(c) for c in ("up_a", "up_b", "chars")])
    found = root.unionByName(reached)
    children = reached.groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")
    ).agg(F.count("*").alias("n_children"))
    nodes = _stored(
        found.join(children, NODE, "left").fillna(0, ["n_children"]).withColumns(
            {
                "leaves": (F.col("n_children") == 0).cast("long"),
                "saved": (F.col("n_convs") - 1) * F.col("chars"),
            }
        ),
        "trie-nodes",
    )
    totals = subtree_totals(nodes, paths, height).select(
        *NODE, F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")
    )
    last = paths.filter("ends").select("conv_id", *NODE)
    ends = last.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE]))
    parents = nodes.select(
        F.col("conv_id").alias("parent_conv_id"),
        (F.col("depth") + 1).alias("depth"),
        F.col("a").alias("up_a"),
        F.col("b").alias("up_b"),
    )
    # Many nodes can share a parent: this join comes last, where Spark can split it.
    joined = nodes.drop("leaves", "saved", "chars").join(totals, NODE).join(_hash_ends(ends), NODE, "left")
    return joined.join(parents, ["depth", "up_a", "up_b"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
