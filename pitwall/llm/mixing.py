"""Mix sources to target weights by apportioning equal-token blocks.

Each source gets a share of the corpus' tokens in proportion to its weight, but
never more than ``epochs`` times what it holds; what it cannot fill is shared
among the others. The shares are dealt as whole blocks by Sainte-Laguë's method
(the next block goes to the source with the highest ``target / (2 * blocks + 1)``),
and a source's blocks are taken from its documents in a seeded order.

The totals per source are small tables; documents are never gathered by source.
Documents fall into seeded parts of about :data:`PART_ROWS` each, whatever the size of
the corpus, so running token counts are built inside a part of a source and shifted by the
totals of the parts before it. The sources themselves are ranked together: there may be
millions of them, not billions.

Defined results for odd rows: a null text has no tokens and is never taken; null
is a source of its own and comes last; repeated rows are documents of their own;
an empty table gives an empty result; extra columns pass through, and columns
named like a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.columns import carry, column
from pitwall.session import checkpoint_root

PART_ROWS = 100_000  # rows of one source that a part holds at most, on average
LEAST_PARTS = 64
RESULT = ("size", "source_size", "target", "taken")
INPUTS = {"key": "doc_id", "source": "source", "text": "text"}


def word_count(text_col: str = "text") -> Column:
    """Words of a text, parted by ASCII white space; null has none."""
    text_col = text_col.replace("`", "``")
    return F.expr(f"CAST(coalesce(size(array_remove(split(`{text_col}`, '[ \\\\t-\\\\r]+'), '')), 0) AS BIGINT)")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` with a weight each: the cycle repeated over the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    )


def fill_targets(sources: DataFrame, epochs: int = 3) -> DataFrame:
    """``sources`` (source, source_size, weight) with the ``target`` tokens of each.

    Sources are filled to one common level of tokens per weight. Ordered by the
    level at which they are full, the first ones that the level would overfill stop
    at ``epochs`` times their size; the level of the rest follows from two running sums.
    """
    full = (F.col("source_size") * epochs).cast("double")
    by_level = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, all_rows = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = (
        sources.withColumn("_full", full)
        .withColumn("_full_at", full / F.col("weight"))
        .withColumn(
            "_left", F.sum("source_size").over(all_rows) - F.coalesce(F.sum("_full").over(before), F.lit(0.0))
        )
        .withColumn(
            "_level",
            F.col("_left") / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0))),
        )
        .withColumn("_place", F.row_number().over(by_level))
    )
    fits = F.when(F.col("_level") <= F.col("_full_at") * (1 + 1e-12), F.struct("_place", "_level"))
    level = F.min(fits).over(all_rows)["_level"]
    return levels.withColumn(
        "target", F.least("_full", level * F.col("weight"))
    ).drop("_full", "_full_at", "_left", "_level", "_place")


def apportion(sources: DataFrame, block_tokens: int, shards: int = 1) -> DataFrame:
    """Blocks of each source in each shard: ``sources`` times shards, with ``first_block`` and ``blocks``.

    Shard k holds what Sainte-Laguë's method adds when the number of blocks grows from
    k to k + 1 shards' worth, so quotas are integers and add up to the quotas of
    the whole mix. Blocks far above the last quotient are certain; only the few
    around it are ranked, so the work follows the number of sources, not blocks.
    """
    all_rows = Window.partitionBy()
    houses = (
        sources.withColumn("_total", F.sum("target").over(all_rows))
        .withColumn("_sources", F.count("*").over(all_rows))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .withColumn("_seats", F.floor(F.round(F.col("_total") / block_tokens) * (F.col("shard") + 1) / shards))
        .withColumn(
            "_share", F.coalesce(F.try_divide(F.col("target") * F.col("_seats"), F.col("_total")), F.lit(0.0))
        )
        .withColumn(
            "_slack", F.coalesce(F.try_divide(F.col("_share") * F.col("_sources"), 2 * F.col("_seats")), F.lit(0.0))
        )
        .withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_share") - F.col("_slack") - 0.5)))
    )
    last = F.ceil(F.col("_share") + F.col("_slack") + 0.5)
    per_shard = Window.partitionBy("shard")
    ranked = (
        houses.withColumn("_open", F.col("_seats") - F.sum("_sure").over(per_shard))
        .withColumn("_next", F.explode(F.sequence(F.col("_sure"), last)))
        .withColumn(
            "_rank",
            F.row_number().over(
                per_shard.orderBy(
                    (F.col("target") / (2 * F.col("_next") + 1)).desc(), F.col("source").asc_nulls_last(), "_next"
                )
            ),
        )
    )
    given = [F.first(c).alias(c) for c in sources.columns if c != "source"]
    quotas = ranked.groupBy("source", "shard").agg(
        *given,
        (F.first("_sure") + F.count_if((F.col("_rank") <= F.col("_open")) & (F.col("target") > 0))).alias("_upto"),
    )
    earlier = F.coalesce(F.lag("_upto").over(Window.partitionBy("source").orderBy("shard")), F.lit(0))
    return quotas.withColumn("first_block", earlier).withColumn("blocks", F.col("_upto") - earlier).drop("_upto")


def mix_sources(
    docs: DataFrame,
    block_tokens: int = 100,
    epochs: int = 3,
    cycle: tuple[int, ...] = (1, 2, 3),
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (its source's) and ``taken`` tokens.

    ``taken`` counts repeats: a source asked for more than it holds is read several
    times. The document in which a source's last block ends is taken in part.
    """
    checkpoint_root(docs.sparkSession)
    n_parts = max(LEAST_PARTS, -(-docs.count() // PART_ROWS))
    carried, given = carry(docs, RESULT)
    # The text counts too, so that documents with one key, or none, spread over all parts.
    order = F.xxhash64(F.lit(seed), column(key_col), column(text_col))
    sized = docs.select(
        *carried,
        word_count(text_col).alias("size"),
        column(source_col).alias("_source"),
        order.alias("_order"),
        F.pmod(order, F.lit(n_parts)).alias("_part"),
    )
    parts = sized.groupBy(F.col("_source").alias("source"), "_part").agg(F.sum("size").alias("_tokens")).checkpoint()
    sources = cyclic_weights(parts.groupBy("source").agg(F.sum("_tokens").alias("source_size")), cycle)
    quotas = apportion(fill_targets(sources, epochs), block_tokens)
    asked = F.least(F.col("blocks") * block_tokens, F.col("source_size") * epochs)
    wanted = quotas.select("source", "source_size", "target", asked.alias("_asked"))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_tokens").over(before), F.lit(0)))
    plan = (
        offsets.join(wanted.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
        .select(
            F.col("source").alias("_name"), F.col("_part").alias("_at"), "_offset", "source_size", "target", "_asked"
        )
    )
    in_part = Window.partitionBy("_source", "_part").orderBy("_order", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = sized.withColumn("_end", F.sum("size").over(in_part)).join(
        plan, F.col("_source").eqNullSafe(F.col("_name")) & (F.col("_part") == F.col("_at"))
    )
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("_asked") / F.col("source_size"))).otherwise(0)
    start = F.col("_offset") + F.col("_end") - F.col("size")
    in_last_pass = F.least(F.col("size"), F.col("_asked") - passes * F.col("source_size") - start)
    taken = (passes * F.col("size") + F.greatest(F.lit(0), in_last_pass)).cast("long")
    return placed.withColumn("taken", taken).select(*given, *RESULT)


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: whole documents, each as often as :func:`mix_sources` takes it.

    A document taken in part is rounded to whole copies. Texts without words are never taken.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    names = {f"{name}_col": options.pop(f"{name}_col", default) for name, default in INPUTS.items()}
    carried, given = carry(docs)
    inputs = [column(name).alias(option) for option, name in names.items()]
    mixed = mix_sources(docs.select(*carried, *inputs), **{option: option for option in names}, **options)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies))).select(*given)
