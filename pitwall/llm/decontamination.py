"""Find benchmark items in documents, up to a share of edits.

An item may differ from its place in a document by at most ``k`` single-character
edits, a fixed share of its length. Cut into ``k + 1`` pieces, at least one piece must
then stand there unchanged. So documents are searched for all pieces at once. Around
a piece that was found, half of the item's ``2 k`` shorter pieces must stand too,
which rules out chance hits; the whole item is then aligned with Myers'
bit-parallel edit distance.

Letter case and the amount of white space do not count. Items are broadcast in
blocks of a fixed size, each matched against all documents, so a large benchmark
costs more passes, not more memory.

Items of fewer than ten characters allow no edit; they must stand as words of their own. Where
short items are too common to prove a leak, ``shortest`` leaves them out.

Defined results for odd rows: a null or empty text holds no item; items that are null
or blank are in no document; items with equal texts are each reported; repeated rows are searched one
by one; an empty table on either side gives no leaks; extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

ITEMS_AT_ONCE = 20_000
EDITS = 0.1  # edits allowed for each character of an item

LEAKS = "array<struct<item_id: {}, distance: int, first_char: long>>"


def normalise(text: str) -> str:
    return " ".join(text.lower().split())


def closest(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The least edit distance of a pattern to any part of ``text``, and where that part ends.

    ``masks`` has a bit for each place of a character in the pattern. The columns of
    the distance table are kept as bits of vertical steps up and down.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, score = full, 0, length
    best, end = length, 0
    for i, character in enumerate(text, 1):
        match = masks.get(character, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        if right_up & top:
            score += 1
        elif right_down & top:
            score -= 1
        right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
        up = right_down | ~(match | down | right_up) & full
        down = right_up & (match | down)
        if score < best:
            best, end = score, i
    return best, end


def cut(text: str, parts: int) -> list[tuple[int, str]]:
    """``text`` in so many pieces of nearly equal length, each with its start."""
    ends = [len(text) * i // parts for i in range(parts + 1)] if parts else [0]
    return [(start, text[start:end]) for start, end in zip(ends, ends[1:])]


class Items:
    """A block of items: their pieces in one search automaton, and what aligning them needs."""

    def __init__(self, items: list[tuple], edits: float = EDITS, shortest: int = 0) -> None:
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = normalise(text)
            if len(text) < max(1, shortest):
                continue
            budget = int(len(text) * edits)
            for start, piece in cut(text, budget + 1):
                pieces.setdefault(piece, []).append((len(self.items), start))
            self.items.append((item_id, text, budget, [piece for _, piece in cut(text, 2 * budget)]))
        self.search = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.search.add_word(piece, (len(piece), places))
        self.search.make_automaton()
        self.masks: dict[int, dict[str, int]] = {}

    def _align(self, item: int, text: str, start: int) -> tuple[int, int]:
        """Edit distance of the item to the text around ``start``, and about where it begins."""
        _, pattern, budget, pieces = self.items[item]
        first = max(0, start - budget)
        window = text[first : max(0, start + len(pattern) + budget)]
        if sum(piece in window for piece in pieces) < len(pieces) - budget:
            return len(pattern), 0
        if item not in self.masks:
            masks: dict[str, int] = {}
            for i, character in enumerate(pattern):
                masks[character] = masks.get(character, 0) | 1 << i
            self.masks[item] = masks
        distance, end = closest(self.masks[item], len(pattern), window)
        return distance, max(0, first + end - len(pattern))

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """Items in the text: (id, distance, about where it starts), each at its first place."""
        text = normalise(text)
        if not self.items or not text:
            return []
        found: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, int] = {}
        for last, (length, places) in self.search.iter(text):
            for item, offset in places:
                start = last + 1 - length - offset
                if item in found or tried.get(item) == start:
                    continue
                tried[item] = start
                item_id, pattern, budget, _ = self.items[item]
                if not budget:
                    around = text[max(0, start - 1) : start] + text[last + 1 : last + 2]
                    if not any(map(str.isalnum, around)):
                        found[item] = (item_id, 0, start)
                    continue
                if start >= 0 and text.startswith(pattern, start):
                    found[item] = (item_id, 0, start)
                    continue
                distance, first = self._align(item, text, start)
                if distance <= budget:
                    found[item] = (item_id, distance, first)
        return list(found.values())


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    block = []
    for row in items.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")
    ).dropna(subset=["text"]).toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEMS_AT_ONCE:
            yield block
            block = []
    if block:
        yield block


def leaks_in(
    docs: DataFrame,
    items: DataFrame,
    edits: float = EDITS,
    text_col: str = "text",
    id_col: str = "item_id",
    item_text_col: str = "text",
    shortest: int = 0,
) -> list[Column]:
    """For each block of items, a column with the items that a document holds."""
    id_type = items.schema[id_col].dataType

    def column(block: list[tuple[int, str]]) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast((block, edits, shortest))

        @F.arrow_udf(LEAKS.format(id_type.simpleString()))
        def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kind = pa.list_(
                pa.struct([("item_id", to_arrow_type(id_type)), ("distance", pa.int32()), ("first_char", pa.int64())])
            )
            own = Items(*shared.value)
            for column in texts:
                yield pa.array(
                    [
                        [
                            dict(zip(("item_id", "distance", "first_char"), x)) for x in own.find(text.as_py() or "")
                        ] for text in column
                    ],
                    kind,
                )

        return find(F.col(f"`{text_col}`"))

    return [column(block) for block in _blocks(items, id_col, item_text_col)]


def find_leaks(docs: DataFrame, items: DataFrame, key_col: str = "doc_id", **options) -> DataFrame:
    """One row for each document and item that it holds: key, ``item_id``, ``distance``, ``first_char``."""
    id_type = items.schema[options.get("id_col", "item_id")].dataType.simpleString()
    found = [docs.select(f"`{key_col}`", F.inline(leaks)) for leaks in leaks_in(docs, items, **options)]
    none = docs.select(f"`{key_col}`", F.inline(F.lit(None).cast(LEAKS.format(id_type)))).limit(0)
    return reduce(DataFrame.unionByName, found) if found else none


def decontaminate(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no item."""
    for leaks in leaks_in(docs, items, **options):
        docs = docs.filter(F.size(leaks) == 0)
    return docs
