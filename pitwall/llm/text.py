"""Whole texts as bytes and words, for vectorised work in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def utf8_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, without copying; null gives an empty array."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    ends = np.frombuffer(offsets, kind)[
        column.offset : column.offset + len(column) + 1
    ].tolist() if len(column) else [0]
    valid = column.is_valid().to_pylist()
    for start, end, there in zip(ends, ends[1:], valid):
        yield data[start:end] if there else data[:0]


PIECE = 1 << 20  # bytes of a text that are split into words at a time

# A-Z lower-cased and ASCII white space made one character.
PLAIN_WORDS = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))


def word_pieces(text: np.ndarray, translation: bytes = PLAIN_WORDS) -> Iterator[list[bytes]]:
    """The words of a text, a piece of it at a time; ``translation`` makes spaces of what parts words."""
    rest = b""
    for start in range(0, len(text), PIECE):
        piece = rest + text[start : start + PIECE].tobytes().translate(translation)
        whole = len(piece) if start + PIECE >= len(text) else piece.rfind(b" ") + 1
        yield piece[:whole].split()
        rest = piece[whole:]
