"""Language identification by prediction by partial matching.

For every language a tree of byte contexts, up to :data:`ORDER` bytes deep, holds how
often each byte followed. A byte that was seen after the longest known context is coded with its
frequency there; otherwise an escape leads to the next shorter context, in which the
bytes already ruled out are left out of the count. The statistics are frozen after training, so
the code length of a text is a plain sum, and the language that codes it in the
fewest bits wins.

The order varies: a context is a node of the tree only if it makes up a large enough share
of its language, which bounds the tree however much text is learned from. All nodes together
grow with the number of languages, of which there may be some hundreds.

Bytes are folded to symbols first: letters lose their case, digits are one
symbol, and so are spaces and punctuation marks.

Defined results for odd rows: a text that is null or has no letter is ``und``
with score 0, and so is every text when nothing was learned; repeated rows are
classified one by one; an empty table gives an empty result; extra columns pass
through, and columns named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import carry, column
from pitwall.llm.text import utf8_arrays
from pitwall.session import work_folder

UNDETERMINED = "und"
ORDER = 4
CHUNK = 1 << 18  # bytes looked at together
COUNTED = 1 << 22  # bytes that a training task counts together
NODES = 1 << 15  # contexts of one length, over all languages

SPACE, DIGIT, MARK, LETTER, HIGH = 0, 1, 2, 3, 29
SYMBOLS = HIGH + 128


def _fold() -> np.ndarray:
    fold = np.full(256, MARK, np.int32)
    fold[:33] = SPACE
    fold[ord("0") : ord("9") + 1] = DIGIT
    for first in "aA":
        fold[ord(first) : ord(first) + 26] = LETTER + np.arange(26)
    fold[128:] = HIGH + np.arange(128)
    return fold


FOLD = _fold()


def grams(text: np.ndarray) -> Iterator[np.ndarray]:
    """Every byte with the :data:`ORDER` before it, as one number, in chunks; spaces stand before the text."""
    for start in range(0, len(text), CHUNK):
        symbols = FOLD[text[max(0, start - ORDER) : start + CHUNK]].astype(np.int64)
        if start == 0:
            symbols = np.concatenate([np.full(ORDER, SPACE), symbols])
        gram = symbols[: len(symbols) - ORDER]
        for place in range(1, ORDER + 1):
            gram = gram * SYMBOLS + symbols[place : len(symbols) - ORDER + place]
        yield gram


@dataclass
class Level:
    """Code lengths in bits after contexts of one length, one column for each language.

    ``known`` has every gram that some language saw there. ``escape`` is the way from a
    context to the next shorter one; its last line, for contexts that none has, costs nothing.
    """

    known: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray
    rows: tuple[pd.Index, pd.Index] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"rows": None}  # made where it is used

    def find(self, gram: np.ndarray) -> np.ndarray:
        """The line of each gram in ``bits``, or -1."""
        self.rows = self.rows or (pd.Index(self.known), pd.Index(self.contexts))
        return self.rows[0].get_indexer(gram)

    def leave(self, gram: np.ndarray) -> np.ndarray:
        """What it costs to escape from the context of each gram."""
        return self.escape[self.rows[1].get_indexer(gram // SYMBOLS)]


@dataclass
class Model:
    """The languages, the code length of each symbol without context, and a level for each longer context."""

    languages: list[str]
    alone: np.ndarray
    levels: list[Level] = field(default_factory=list)

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> Model:
        """From rows of (lang, depth, gram, n): how often each gram of ``depth`` + 1 symbols was seen."""
        languages = sorted(counts["lang"].unique())
        seen = {key: (own["gram"].to_numpy(), own["n"].to_numpy()) for key, own in counts.groupby(["lang", "depth"])}
        alone = np.zeros((SYMBOLS, len(languages)))
        for k, language in enumerate(languages):
            gram, n = seen[language, 0]
            kinds = len(gram)
            alone[:, k] = kinds / max(1, SYMBOLS - kinds)
            alone[gram, k] = n
            alone[:, k] /= n.sum() + (kinds if kinds < SYMBOLS else 0)
        model = cls(languages, -np.log2(alone))
        for depth in range(1, ORDER + 1):
            own = [seen.get((language, depth), (np.empty(0, np.int64),) * 2) for language in languages]
            known = np.unique(np.concatenate([gram for gram, _ in own])) if own else np.empty(0, np.int64)
            contexts, place = np.unique(known // SYMBOLS, return_inverse=True)
            shorter = model.codes(known, depth - 1)
            bits, escape = shorter.copy(), np.zeros((len(contexts) + 1, len(languages)))
            for k, (gram, n) in enumerate(own):
                row = np.searchsorted(known, gram)
                total, kinds, ruled_out = (
                    np.bincount(place[row], x, len(contexts)) for x in (n, np.ones(len(n)), np.exp2(-shorter[row, k]))
                )
                met = np.flatnonzero(total)
                left = np.maximum(1 - ruled_out[met], 1e-12)
                escape[met, k] = -np.log2(kinds[met] / (total[met] + kinds[met]) / left)
                bits[:, k] += escape[place, k]
                bits[row, k] = -np.log2(n / (total + kinds)[place[row]])
            model.levels.append(Level(known, bits, contexts, escape))
        return model

    def codes(self, gram: np.ndarray, depth: int) -> np.ndarray:
        """Code length of each gram's last symbol after the ``depth`` symbols before it, in each language."""
        gram = gram % SYMBOLS ** (depth + 1)
        if depth == 0:
            return self.alone[gram]
        level = self.levels[depth - 1]
        row = level.find(gram)
        new = np.flatnonzero(row < 0)
        if len(new) == len(gram):
            return level.leave(gram) + self.codes(gram, depth - 1)
        found = level.bits[row]
        if len(new):
            found[new] = level.leave(gram[new]) + self.codes(gram[new], depth - 1)
        return found

    def bits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Code length of each whole text (row) in each language; short texts are looked up together."""
        total = np.zeros((len(texts), len(self.languages)))
        waiting: list[np.ndarray] = []
        owners: list[int] = []

        def add() -> None:
            starts = np.cumsum([0, *map(len, waiting[:-1])])
            np.add.at(total, owners, np.add.reduceat(self.codes(np.concatenate(waiting), ORDER), starts))
            waiting.clear()
            owners.clear()

        held = 0
        for owner, text in enumerate(texts):
            for gram in grams(text):
                waiting.append(gram)
                owners.append(owner)
                held += len(gram)
                if held >= CHUNK:
                    add()
                    held = 0
        if waiting:
            add()
        return total


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Count the byte contexts of all labelled texts and freeze them.

    Tasks count whole texts and Spark adds the counts up. Contexts of each length that make up
    less than their language's part of one in :data:`NODES` are left out before the rest
    travels to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for language, found in waiting.items():
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"]
                )
            waiting.clear()

        for batch in batches:
            for text, language in zip(utf8_arrays(batch.column(0)), batch.column(1).to_pylist()):
                for found in grams(text):
                    waiting.setdefault(language, []).append(found)
                    held += len(found)
                    if held >= COUNTED:
                        yield from rows()
                        held = 0
        yield from rows()

    spark = docs.sparkSession
    labelled = docs.select(column(text_col).alias("text"), column(lang_col).alias("lang")).dropna()
    counted = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")
    )
    folder = work_folder(spark, "byte-contexts")
    counted.write.parquet(folder)
    counted = spark.read.schema(counted.schema).parquet(folder)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = totals.count()
    depths = F.array(
        *[
            F.struct(F.lit(depth).alias("depth"), (F.col("gram") % SYMBOLS ** (depth + 1)).alias("gram"))
            for depth in range(ORDER + 1)
        ]
    )
    every = counted.select("lang", "n", F.explode(depths).alias("at")).groupBy("lang", "at.depth", "at.gram").agg(
        F.sum("n").alias("n")
    )
    context = F.floor(F.col("gram") / SYMBOLS).alias("context")
    nodes = every.groupBy("lang", "depth", context).agg(F.sum("n").alias("seen")).join(totals, "lang")
    nodes = nodes.filter(F.col("seen") * NODES >= F.col("total") * languages).select("lang", "depth", "context")
    kept = every.select("*", context).join(nodes, ["lang", "depth", "context"], "left_semi")
    return Model.fit(kept.select("lang", "depth", "gram", "n").toArrow().to_pandas())


def classify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's share of the likelihood (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def best(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in texts:
            found = list(utf8_arrays(batch))
            told = [
                k for k, text in enumerate(found) if model.languages and (
                    ((FOLD[text[:256]] >= LETTER) & (FOLD[text[:256]] < HIGH)).any()
                    or any(x.isalpha() for x in batch[k].as_py() or "")
                )
            ]
            names, scores = [UNDETERMINED] * len(found), [0.0] * len(found)
            for k, bits in zip(told, model.bits([found[k] for k in told])):
                first = int(bits.argmin())
                names[k] = model.languages[first]
                scores[k] = float(1 / np.exp2(np.maximum(bits[first] - bits, -1000)).sum())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
            )

    carried, given = carry(docs, ("lang_pred", "score"))
    return docs.select(*carried, best(column(text_col)).alias("best")).select(*given, "best.*")
