"""Draw the documents that look most like a target text collection.

Documents and targets are described by hashed runs of words. Each bucket's gain is the log
of its smoothed share in the target texts over that in all documents; a document's weight is
the mean gain of its runs. Adding Gumbel noise and keeping the highest scores
draws documents without replacement in proportion to their importance.

Runs are hashed by CRC-32, many at once: what a byte adds to a checksum depends only on the
byte and its distance from the end, so table entries are looked up for all bytes and
XORed within each run. Runs longer than the table are folded block by block.

Only the counts of a fixed number of buckets reach the driver. Ranks come from the
number of documents at each score, so no task sorts all documents.

Defined results for odd rows: a null text, or one without words, has weight 0; repeated
rows and rows that share a key get the same noise and are ranked one after the other; null
keys are noised as an empty key and come last among ties; an empty table gives an
empty result; extra columns are not returned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.text import PIECE, utf8_arrays
from pitwall.session import work_folder

BUCKETS = 10_000
REACH = 256  # bytes from the end of a run that the table covers

# What parts words, as spaces: all ASCII but digits and letters; A-Z become a-z.
_PLAIN = np.frombuffer(
    bytes(
        c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
    ),
    np.uint8,
)


def _position_table() -> np.ndarray:
    """``[d, b]``: what byte b adds to a checksum when d bytes follow it."""
    rows = np.empty((REACH, 256), np.uint32)
    nothing = zlib.crc32(b"\0")
    rows[0] = [zlib.crc32(bytes([b])) ^ nothing for b in range(256)]
    for d in range(1, REACH):
        rows[d] = (rows[d - 1] >> 8) ^ rows[0][rows[d - 1] & 255]
    return rows


_TABLE = _position_table()
_FLAT = _TABLE.ravel()
_EMPTY = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)  # checksums of so many zero bytes


def _fold(run: np.ndarray) -> int:
    """The checksum of a run of any length: blocks are summed up and moved past the next one."""
    first = len(run) % REACH
    total = np.uint32(0xFFFFFFFF)
    for start in range(first - REACH if first else 0, len(run), REACH):
        block = run[max(0, start) : start + REACH]
        # The register so far counts like four bytes before the block.
        register = np.frombuffer(int(total).to_bytes(4, "little"), np.uint8)
        size = len(block)
        whole = np.concatenate([block[:4] ^ register[:size], block[4:]])
        total = np.bitwise_xor.reduce(_TABLE[np.arange(size - 1, -1, -1), whole])
        if size < 4:
            total ^= np.uint32(int.from_bytes(register[size:].tobytes(), "little"))
    return int(total) ^ 0xFFFFFFFF


def run_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of each word of ``text`` and of each pair of neighbours joined by a space."""
    plain = _PLAIN[text]
    inside = plain != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint32), np.empty(0, np.uint32)
    lengths = ends - starts
    letters = plain[inside].astype(np.int64)
    firsts = np.cumsum(lengths) - lengths
    after = np.repeat(firsts + lengths, lengths) - np.arange(1, len(letters) + 1)  # bytes after each in its word
    places = np.minimum(after, REACH - 1) * 256 + letters
    sums = np.bitwise_xor.reduceat(_FLAT[places], firsts)
    singles = sums ^ _EMPTY[np.minimum(lengths, REACH)]
    for word in np.flatnonzero(lengths > REACH):
        singles[word] = _fold(plain[starts[word] : ends[word]])
    if len(starts) == 1:
        return singles, np.empty(0, np.uint32)
    # The first word of a pair is followed by a space and the second word, whose own sum stays.
    gap = np.append(lengths[1:], 0)
    moved = np.minimum(after + np.repeat(gap + 1, lengths), REACH - 1) * 256 + letters
    fronts = np.bitwise_xor.reduceat(_FLAT[moved], firsts)[:-1]
    both = lengths[:-1] + 1 + lengths[1:]
    spaces = _TABLE[np.minimum(gap[:-1], REACH - 1), 32]
    pairs = fronts ^ spaces ^ sums[1:] ^ _EMPTY[np.minimum(both, REACH)]
    for word in np.flatnonzero(both > REACH):
        one, other = (plain[starts[i] : ends[i]] for i in (word, word + 1))
        pairs[word] = _fold(np.concatenate([one, [np.uint8(32)], other]))
    return singles, pairs


def run_buckets(text: np.ndarray, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and buckets of all runs of one and two words, of each piece of a text."""
    start = 0
    carried = text[:0]  # the last word so far, which pairs with the next
    while start < len(text):
        end = min(len(text), start + PIECE)
        while end < len(text):  # cut where a word ends; a longer word makes a longer piece
            gaps = np.flatnonzero(_PLAIN[text[start:end]] == 32)
            if len(gaps):
                end = start + int(gaps[-1]) + 1
                break
            end = min(len(text), end + PIECE)
        piece = np.concatenate([carried, text[start:end]]) if len(carried) else text[start:end]
        singles, pairs = run_hashes(piece)
        new = singles[1:] if len(carried) else singles
        yield len(new), np.concatenate([new, pairs]) % np.uint32(buckets)
        if end < len(text) and len(singles):
            letters = np.flatnonzero(_PLAIN[piece] != 32)
            gaps = np.flatnonzero(_PLAIN[piece[: letters[-1]]] == 32)
            carried = np.append(piece[gaps[-1] + 1 if len(gaps) else 0 : letters[-1] + 1], np.uint8(32))
        start = end


def count_buckets(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in utf8_arrays(batch.column(0)):
                for _, found in run_buckets(text, buckets):
                    counts += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "runs"])

    out = np.zeros(buckets, np.int64)
    partial = texts.select(f"`{text_col}`").mapInArrow(count, "bucket long, runs long")
    for bucket, runs in partial.groupBy("bucket").agg(F.sum("runs")).collect():
        out[bucket] = runs
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's smoothed share in the target over that in all documents."""
    n = len(raw)
    share = (target + 1.0) * (raw.sum() + float(n)) / ((raw + 1.0) * (target.sum() + float(n)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Key, ``n_words``, ``n_features`` (runs of words) and ``weight`` (their mean gain, floored) of each document."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def describe(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for text in utf8_arrays(column):
                words = runs = total = 0
                for new, found in run_buckets(text, len(gains)):
                    words, runs, total = words + new, runs + len(found), total + int(gains[found].sum())
                rows.append((words, runs, total // runs if runs else 0))
            values = list(zip(*rows)) or [(), (), ()]
            yield pa.StructArray.from_arrays(
                [pa.array(own, pa.int64()) for own in values], ["n_words", "n_features", "weight"]
            )

    return docs.select(f"`{key_col}`", describe(F.col(f"`{text_col}`")).alias("found")).select(f"`{key_col}`", "found.*")


def gumbel(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends only on the seed and the key."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    buckets: int = BUCKETS,
    key_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """Key, ``n_features``, ``weight``, ``score`` and ``rank`` of each document.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn:
    those with the highest scores, ties to the smaller key. ``rank`` counts them from 1
    and is null for the others.
    """
    spark = docs.sparkSession
    gains = bucket_gains(count_buckets(docs, text_col, buckets), count_buckets(target, target_text_col, buckets))
    key = F.col(f"`{key_col}`").alias("key")
    scored = weigh(docs.select(key, F.col(f"`{text_col}`").alias("text")), gains, "key", "text").select(
        "key", "n_features", "weight", (F.col("weight") + gumbel(F.col("key"), seed)).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible"),
    )
    kept = work_folder(spark, "resampling-scores")
    scored.write.parquet(kept)
    scored = spark.read.schema(scored.schema).parquet(kept)

    # Scores are whole numbers in a narrow range, so this table stays small at any number of documents.
    levels = scored.filter("eligible").groupBy(F.col("score").alias("level")).agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "level",
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    level = Window.partitionBy("score", "eligible").orderBy(F.col("key").asc_nulls_last())
    placed = scored.withColumn("place", F.row_number().over(level)).join(
        F.broadcast(levels), F.col("eligible") & (F.col("score") == F.col("level")), "left"
    )
    rank = F.col("above") + F.col("place")
    return placed.select(
        F.col("key").alias(key_col), "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank")
    )
