"""Shuffle a corpus into shards with two passes and bounded memory.

The first pass scatters records by seeded hashes: a record's key chooses its
shard, the hash of the whole record one of the shard's buckets. Each shard has as
many buckets as its bytes need to fit in a worker's memory one by one, and a row that is
repeated so often that its copies would fill a bucket is numbered, so they spread over all. The second pass puts each bucket in a random
order with a Fisher-Yates shuffle and writes it. Reading a shard bucket by bucket
is then a uniform random order of its records.

The shard is the one with the highest hash of (key, shard), so it depends only on
the key and the number of shards, and one more shard takes records only into itself.

Defined results for odd rows: a null text has no bytes; records with a null key
share a shard, which then has more buckets; repeated rows are kept, each in a slot of its own; an empty table
gives an empty result; extra columns pass through, and columns named like a result
column are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.columns import carry, column
from pitwall.session import work_folder

BUCKET_BYTES = 32 << 20
BROADCAST_BUCKETS = 500_000  # a row of three numbers each; enough for 16 TB of text
RESULT = ("size", "shard", "bucket", "place", "slot")


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, with the highest seeded hash for this key."""
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.xxhash64(F.lit(seed), s, key).alias("draw"), s.alias("shard")),
    )
    return F.array_max(draws)["shard"]


def _spread_repeated(sized: DataFrame, heavy: DataFrame) -> DataFrame:
    """``sized`` with a hash of its own for each copy of the rows whose hashes are in ``heavy``.

    Such rows are counted and made again from one copy each, so no task gathers them.
    """
    copies = sized.join(heavy, "_hash", "left_semi").groupBy(*sized.columns).agg(F.count("*").alias("copies"))
    numbered = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).withColumn(
        "_hash", F.xxhash64("_hash", "copy")
    )
    return sized.join(heavy, "_hash", "left_anti").unionByName(numbered.select(*sized.columns))


def write_shards(
    docs: DataFrame,
    shards: int,
    folder: str | None = None,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write ``docs`` to ``folder`` as ``shard=N/`` Parquet files and return the table read back.

    Added columns: ``size`` (UTF-8 bytes of the text plus one), ``shard``, ``bucket``,
    ``place`` in the bucket, and ``slot``, the gapless position in the shard.
    ``folder`` must not exist; without one a new folder in the shared work area is used.
    """
    spark = docs.sparkSession
    folder = folder or work_folder(spark, "shards")
    carried, given = carry(docs, RESULT)
    sized = docs.select(
        *carried,
        (F.coalesce(F.octet_length(column(text_col)), F.lit(0)) + 1).cast("long").alias("size"),
        shard_of(column(key_col), shards, seed).alias("shard"),
    )
    sized = sized.withColumn("_hash", F.xxhash64(F.lit(seed), *sized.columns[: len(given)]))
    alike = sized.groupBy("shard", "_hash").agg(F.count("*").alias("copies"), F.sum("size").alias("bytes"))
    measured = work_folder(spark, "row-sizes")
    alike.write.parquet(measured)
    alike = spark.read.schema(alike.schema).parquet(measured)
    held = {r.shard: r.bytes for r in alike.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    buckets = [max(1, -(-held.get(shard, 0) // bucket_bytes)) for shard in range(shards)]
    heavy = alike.filter((F.col("copies") > 1) & (F.col("bytes") >= bucket_bytes // 2)).select("_hash")
    if not heavy.isEmpty():
        sized = _spread_repeated(sized, heavy)
    own_buckets = F.element_at(F.array(*map(F.lit, buckets)), F.col("shard") + 1)
    scattered = sized.withColumn("bucket", F.pmod("_hash", own_buckets).cast("int"))

    def shuffle(bucket: pa.Table) -> pa.Table:
        # Rows arrive as tasks finish; starting from the order of their hashes makes reruns agree.
        order = np.argsort(bucket.column("_hash").to_numpy(), kind="stable")
        where = [bucket.column(c)[0].as_py() for c in ("shard", "bucket")]
        np.random.default_rng([seed, *where]).shuffle(order)
        return bucket.drop_columns("_hash").take(pa.array(order)).append_column(
            "place", pa.array(np.arange(len(order)))
        )

    schema = T.StructType([*scattered.drop("_hash").schema.fields, T.StructField("place", T.LongType())])
    shuffled = scattered.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
    ordered = shuffled.sortWithinPartitions("shard", "bucket", "place")
    ordered.select(*given, "size", "bucket", "place", "shard").write.partitionBy("shard").parquet(folder)
    fields = [T.StructField(name, docs.schema[name].dataType) for name in docs.columns if name.lower() not in RESULT]
    written = spark.read.schema(
        T.StructType([*fields, *[schema[name] for name in ("size", "bucket", "place", "shard")]])
    ).parquet(folder)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    if sum(buckets) <= BROADCAST_BUCKETS:  # else Spark shuffles both sides
        starts = F.broadcast(starts)
    placed = written.select(*carry(written, RESULT)[0], "size", "shard", "bucket", "place").join(
        starts, ["shard", "bucket"]
    )
    return placed.withColumn("slot", F.col("start") + F.col("place")).select(*given, *RESULT)
