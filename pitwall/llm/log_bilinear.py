"""Score texts with a log-bilinear language model trained on the whole corpus.

A word's probability is that of its class after the class of the word before it,
times its own share of the class. Frequent words are classes of their own; all
others are grouped by their last two bytes, which carry much of a word's
language and grammar. Both classes are vectors, and the score of a pair is their product plus a
bias of the second.

Training is noise-contrastive: the vectors learn to tell the pairs that stand in the
corpus from pairs whose second class is drawn by frequency. Tasks count the pairs of
all texts first, so each step sees every pair and the expected noise at once, and
its cost does not depend on the size of the corpus. Afterwards products of whole
batches of vectors give the score of every class after every other, normalised to
log-probabilities.

Word counts stay a distributed table. The most frequent words are broadcast, a fixed
number of them; the other words of each text meet their counts in a join.

Defined results for odd rows: a null or empty text is the end token alone; repeated
rows are scored one by one; with no training texts every word is unknown; an empty
table gives an empty result; extra columns but the text pass through, and
columns named like a result column are replaced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import carry, column
from pitwall.llm.text import utf8_arrays, word_pieces
from pitwall.session import work_folder

END = b" "  # no word contains a space
FREQUENT_WORDS = 200_000
LONGEST_FREQUENT = 64  # bytes; with the number of words this bounds the broadcast
WORD_CLASSES, ENDING_CLASSES = 768, 256
DIMENSIONS, STEPS, NOISE = 32, 60, 20
WORDS_HELD = 500_000  # distinct words that a task counts before it hands them on

RESULT = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def fit_vectors(
    pairs: np.ndarray, steps: int = STEPS, dimensions: int = DIMENSIONS, noise: int = NOISE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of contexts and classes and the classes' biases, from the counts of all pairs.

    Each step follows the gradient of the expected contrastive objective with ``noise``
    noise classes to every true one. Frequent contexts are damped by the square root of
    their counts; steps are scaled by running moments (Adam).
    """
    size = len(pairs)
    pairs = pairs.astype(np.float32)
    share = pairs.sum(0) + 1
    share /= share.sum()
    context = pairs.sum(1, keepdims=True)
    drawn = noise * context * share
    odds = np.log(noise * share)
    damping = 0.01 / np.sqrt(context + 1)
    draw = np.random.default_rng(0)
    vectors = [draw.normal(0, 0.1, (size, dimensions)).astype(np.float32) for _ in range(2)] + [np.log(share)]
    means, squares = [np.zeros_like(x) for x in vectors], [np.zeros_like(x) for x in vectors]
    for step in range(1, steps + 1):
        given, following, bias = vectors
        true = 1 / (1 + np.exp(np.minimum(odds - (given @ following.T + bias), 80)))
        slope = (pairs - (pairs + drawn) * true) * damping
        rate = 0.05 * (1 - 0.9 * step / steps)
        for x, m, s, g in zip(vectors, means, squares, (slope @ following, slope.T @ given, slope.sum(0))):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            x += rate * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return tuple(vectors)


@dataclass
class Model:
    """What scoring needs beside the table of rare words' counts.

    ``position`` numbers the frequent words, END first. ``word_class`` and ``word_count``
    follow that order; ``own_class`` tells which of the words are classes of their own.
    ``endings`` has the class of each frequent ending, ``class_total`` the denominator
    of a grouped word's share.
    """

    position: dict[bytes, int]
    word_class: np.ndarray
    word_count: np.ndarray
    endings: dict[bytes, int]
    class_total: np.ndarray
    train_tokens: int
    train_words: int
    vectors: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
    counts_folder: str = ""

    def __post_init__(self) -> None:
        self.own_class = np.zeros(len(self.position), bool)
        self.own_class[: min(WORD_CLASSES, len(self.position))] = True
        self.after = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"after": None}

    def classes(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
        """For each piece of a text: positions of its words (-1: rare), their classes, and the rare words."""
        for words in word_pieces(text):
            place = np.fromiter(map(self.position.get, words, repeat(-1)), np.int32, len(words))
            classes = self.word_class[place]
            away = np.flatnonzero(place < 0)
            rare = [words[i] for i in away.tolist()]
            classes[away] = [self.endings.get(w[-2:], WORD_CLASSES) for w in rare]
            yield place, classes, rare

    def log_probabilities(self, batch: int = 256) -> np.ndarray:
        """log10 of the probability of every class (column) after every class (row)."""
        given, following, bias = self.vectors
        rows = []
        for start in range(0, len(given), batch):
            scores = given[start : start + batch] @ following.T + bias
            scores -= scores.max(1, keepdims=True)
            rows.append((scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10))
        return np.concatenate(rows)

    def score(self, text: np.ndarray) -> tuple[int, int, float, float, Counter]:
        """Tokens, known tokens, base score and model score, all without the rare words' counts, and those words."""
        if self.after is None:
            self.after = self.log_probabilities()
            self.log_count = np.log10(self.word_count + 1.0)
            self.log_share = np.where(self.own_class, 0.0, self.log_count)
            self.log_total = np.log10(self.class_total)
        last, tokens, known, base, score = int(self.word_class[0]), 0, 0, 0.0, 0.0
        rare: Counter = Counter()
        end = np.zeros(1, np.int32)
        for place, classes, away in [*self.classes(text), (end, self.word_class[end], [])]:
            found = place[place >= 0]
            base += self.log_count[found].sum()
            score += self.after[np.concatenate([[last], classes[:-1]]), classes].sum() if len(classes) else 0.0
            score += self.log_share[found].sum() - self.log_total[classes].sum()
            tokens += len(place)
            known += int(np.count_nonzero(self.word_count[found]))
            rare.update(away)
            last = int(classes[-1]) if len(classes) else last
        return tokens, known, float(
            base - tokens * np.log10(self.train_tokens + self.train_words + 1)
        ), float(score), rare


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over whole texts, one end token for each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"]
            )
            held.clear()
            return batch

        for batch in batches:
            for text in utf8_arrays(batch.column(0)):
                held[END] += 1
                for words in word_pieces(text):
                    held.update(words)
                    if len(held) > WORDS_HELD:
                        yield rows()
        yield rows()

    return docs.select(f"`{text_col}`").mapInArrow(
        count, "word binary, n long"
    ).groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, model: Model, text_col: str = "text") -> np.ndarray:
    """How often each class follows each other one, over whole texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    size = WORD_CLASSES + ENDING_CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total, waiting, length = shared.value, np.zeros(size * size, np.int64), [], 0
        end = np.array([model.word_class[0]], np.int32)
        for batch in batches:
            for text in utf8_arrays(batch.column(0)):
                last = end
                for classes in (*(c for _, c, _ in model.classes(text)), end):
                    both = np.concatenate([last, classes])
                    waiting.append(both[:-1] * size + both[1:])
                    last, length = both[-1:], length + len(classes)
                    if length > size * size:
                        total += np.bincount(np.concatenate(waiting), minlength=size * size)
                        waiting, length = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    counts = docs.select(f"`{text_col}`").mapInArrow(
        count, "pair long, n long"
    ).groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[counts["pair"].to_numpy()] = counts["n"].to_numpy()
    return pairs.reshape(size, size)


def _frequent_words(counts: DataFrame) -> list[tuple[bytes, int]]:
    """At most :data:`FREQUENT_WORDS` words with their counts, the most frequent first.

    Words are taken down to a count that few enough reach, found from how many words
    have counts of each magnitude; so only the words taken travel to the driver.
    """
    words = counts.filter((F.length("word") <= LONGEST_FREQUENT) & (F.col("word") != F.lit(END)))
    magnitudes = words.groupBy(F.floor(F.log2("n") * 16).alias("m")).agg(
        F.count("*").alias("words"), F.min("n").alias("least")
    )
    least, total = None, 0
    for row in sorted(magnitudes.collect(), reverse=True):
        total += row.words
        if total > FREQUENT_WORDS:
            break
        least = row.least
    found = words.filter(F.col("n") >= F.lit(least)).select("word", "n").toArrow()
    return sorted(zip(found["word"].to_pylist(), found["n"].to_pylist()), key=lambda x: (-x[1], x[0]))


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Count the words and class pairs of all ``docs`` and fit the vectors."""
    spark = docs.sparkSession
    folder = work_folder(spark, "word-counts")
    count_words(docs, text_col).write.parquet(folder)
    counts = spark.read.schema("word binary, n long").parquet(folder)
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = _frequent_words(counts)
    texts = counts.filter(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    position = {END: 0} | {word: i for i, (word, _) in enumerate(frequent, 1)}
    # An ending has at most two bytes, so there are at most 65,792 of them.
    by_ending = counts.filter(F.col("word") != F.lit(END)).groupBy(F.substring("word", -2, 2).alias("ending"))
    totals = {bytes(r.ending): r.total for r in by_ending.agg(F.sum(F.col("n") + 1).alias("total")).collect()}
    for word, n in frequent[: WORD_CLASSES - 1]:
        totals[word[-2:]] -= n + 1
    ranked = sorted(totals, key=lambda e: (-totals[e], e))
    endings = {e: WORD_CLASSES + 1 + i for i, e in enumerate(ranked[: ENDING_CLASSES - 1])}
    class_total = np.ones(WORD_CLASSES + ENDING_CLASSES)
    for ending, total in totals.items():
        class_total[endings.get(ending, WORD_CLASSES)] += total
    word_class = [i if i < WORD_CLASSES else endings.get(w[-2:], WORD_CLASSES) for w, i in position.items()]
    word_count = [texts, *(n for _, n in frequent)]
    model = Model(
        position,
        np.array(word_class, np.int32),
        np.array(word_count, np.int64),
        endings,
        class_total,
        tokens,
        words,
        counts_folder=folder,
    )
    model.vectors = fit_vectors(count_pairs(docs, model, text_col))
    return model


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` without their texts, with the columns of :data:`RESULT`.

    ``base_score`` is the text's log10 probability by smoothed word counts alone,
    ``score`` that by the model; ``n_known`` of its ``n_tokens`` stand in the training texts.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(
        "n_tokens long, n_known long, base_score double, score double, rare array<struct<word: binary, n: long>>"
    )
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        word = pa.struct([("word", pa.binary()), ("n", pa.int64())])
        for column in texts:
            rows = [model.score(text) for text in utf8_arrays(column)]
            numbers = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
            ends = np.cumsum([0, *(len(r[4]) for r in rows)], dtype=np.int32)
            words = pa.array([w for r in rows for w in r[4]], pa.binary())
            times = pa.array([n for r in rows for n in r[4].values()], pa.int64())
            rare = pa.ListArray.from_arrays(
                pa.array(ends), pa.StructArray.from_arrays([words, times], fields=list(word))
            )
            yield pa.StructArray.from_arrays([*numbers, rare], ["n_tokens", "n_known", "base_score", "score", "rare"])

    carried, given = carry(docs, (text_col, *RESULT))
    parts = docs.select(*carried, scored(column(text_col)).alias("scored")).select(
        "*", F.monotonically_increasing_id().alias("_row"), "scored.*"
    ).drop("scored")
    folder = work_folder(spark, "scored")
    parts.write.parquet(folder)  # fixes the row numbers
    parts = spark.read.schema(parts.schema).parquet(folder)
    counts = spark.read.schema("word binary, n long").parquet(model.counts_folder).withColumnRenamed("n", "count")
    met = parts.select("_row", F.inline("rare")).join(counts, "word", "left")
    times = F.coalesce("count", F.lit(0))
    rare = met.groupBy("_row").agg(
        F.sum(F.col("n") * F.log10(times + 1)).alias("_log"),
        F.sum(F.when(times > 0, F.col("n")).otherwise(0)).alias("_known"),
    )
    log, known = F.coalesce("_log", F.lit(0.0)), F.coalesce("_known", F.lit(0))
    return parts.join(rare, "_row", "left").select(
        *given,
        "n_tokens",
        (F.col("n_known") + known).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + log).alias("base_score"),
        (F.col("score") + log).alias("score"),
    )
