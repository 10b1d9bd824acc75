"""Rule-based document quality: a threshold table compiled into one projection.

Every rule bounds one measure of the whole text: length, symbols, stop words or
repetition. The table is data; :func:`judge` turns it into Spark SQL
expressions, so a new rule needs a row, not code, and no user function runs.

Defined results for odd rows: a null or blank text has no words, fails the
length rule and is not kept; repeated rows are judged one by one; an empty table
gives an empty result; extra columns pass through, and one that carries the name
of a measure is replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import carry, column

SPACE = r"[ \\t-\\r]"
WORD_CHARACTER = r"[^ \\t-\\r]"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with was it on as by be at "
    "der die und das den von zu mit sich für im dem nicht ein eine ist auf "
    "le la les de des et un une du dans que est pour qui au "
    "el los las y en por con del para se una no su al"
).split()

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low * scale <= measure <= high * scale``.

    ``measure`` and ``scale`` are SQL expressions over :data:`MEASURES`; an open
    bound is ``None``. Bounds multiply the scale, so an empty text divides nothing.
    """

    name: str
    measure: str
    scale: str = "1"
    low: float | None = None
    high: float | None = None

    def passes(self) -> str:
        bounds = []
        if self.low is not None:
            bounds.append(f"{self.measure} >= {self.low!r} * {self.scale}")
        if self.high is not None:
            bounds.append(f"{self.measure} <= {self.high!r} * {self.scale}")
        return "(" + (" AND ".join(bounds) or "true") + ")"


# A text needs fifty words, and at most half of them may stand in repeated windows.
BASE_RULES = (
    Rule("enough_words", "n_words", low=50),
    Rule("few_repeated_words", "2 * n_repeat_words", "n_words", high=1),
)

DEFAULT_RULES = (
    Rule("word_length", "word_chars", "n_words", low=2, high=12),
    Rule("few_symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.05),
    Rule("few_repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of :data:`MEASURES`, counted over whole texts.

    ``n_repeat_words`` counts the words that stand in a three-word window found
    twice or more in the text. Windows are compared by a 64-bit hash and sorted
    with their positions, so the work grows with n log n of the text's length.
    """
    carried, given = carry(docs, MEASURES)
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    text = "coalesce(_text, '')"
    words = docs.select(F.struct(*carried).alias("_row"), column(text_col).alias("_text")).selectExpr(
        "_row",
        f"array_remove(split({text}, '{SPACE}+'), '') AS _words",
        f"filter(split({text}, '\\n'), x -> x RLIKE '{WORD_CHARACTER}') AS _lines",
        f"length(regexp_replace({text}, '[^{SYMBOLS}]+', '')) AS _symbols",
    )
    hashed = words.selectExpr("*", "transform(_words, w -> xxhash64(w)) AS _hashes")
    windows = hashed.selectExpr(
        "*",
        "IF(size(_hashes) < 3, array(), transform(sequence(0, size(_hashes) - 3), i -> xxhash64(_hashes[i], _hashes[i + 1], _hashes[i + 2]))) AS _windows",
    )
    placed = windows.selectExpr(
        "*",
        "IF(size(array_distinct(_windows)) = size(_windows), array(), sort_array(transform(_windows, (w, i) -> struct(w, i)))) AS _placed",
    )
    repeated = placed.selectExpr(
        "*",
        "filter(_placed, (x, i) -> (i > 0 AND x.w = _placed[greatest(i - 1, 0)].w) OR (i < size(_placed) - 1 AND x.w = _placed[least(i + 1, size(_placed) - 1)].w)).i AS _starts",
    )
    counted = repeated.selectExpr(
        "_row",
        "CAST(size(_words) AS BIGINT) AS n_words",
        "CAST(length(array_join(_words, '')) AS BIGINT) AS word_chars",
        "CAST(_symbols AS BIGINT) AS n_symbols",
        f"CAST(size(filter(_words, w -> lower(w) IN ({stop}))) AS BIGINT) AS n_stop_words",
        "CAST(size(_lines) AS BIGINT) AS n_lines",
        "CAST(size(_lines) - size(array_distinct(_lines)) AS BIGINT) AS n_dup_lines",
        # The random part is always 0. It keeps a filter on the verdict above this projection: pushed
        # below, the filter would hold a copy of every earlier column for each of its uses.
        "size(array_distinct(flatten(transform(_starts, p -> array(p, p + 1, p + 2))))) + CAST(rand() AS BIGINT) AS n_repeat_words",
    )
    return counted.select("_row.*", *MEASURES).select(*given, *MEASURES)


def judge(
    docs: DataFrame,
    rules: tuple[Rule, ...] = DEFAULT_RULES,
    base_rules: tuple[Rule, ...] = BASE_RULES,
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with its measures, ``base_failed``, the names of the ``broken_rules`` and ``kept``."""
    names = ", ".join(f"IF({r.passes()}, NULL, '{r.name}')" for r in (*base_rules, *rules))
    base = " AND ".join(r.passes() for r in base_rules) or "true"
    every = " AND ".join(r.passes() for r in (*base_rules, *rules)) or "true"
    own = ("base_failed", "broken_rules", "kept")
    measured = measure(docs.drop(*own), text_col)
    return measured.selectExpr(
        "*", f"NOT ({base}) AS base_failed", f"array_compact(array({names})) AS broken_rules", f"({every}) AS kept"
    )
