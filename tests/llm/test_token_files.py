"""Token files against whole texts encoded one by one."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pitwall.llm import token_files
from pitwall.llm.token_files import WordTokenizer, read_catalog, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
END = 2

# Made up for the test: gaps of all kinds, other scripts, marks and a very long text.
TEXTS = [
    "one word after another, and one more.", "", None, " ", "  ", " led by a space", "ends in one ", "a  b   c    d",
    "line\nline \n line\n\n  line\r\n\tline", "it's we'll don't 'll ' s", "é ł 東京 東京   x y \x85 z\x1c a \x1dq",
    "1 2 34  5", "word " * 9000 + "end", "x" * 20000, "<|endoftext|> a <|endoftext|>", "a 😀😀 b",
]


@pytest.fixture(scope="module")
def expected():
    plain = Tokenizer.from_file(PATH)
    return [[*plain.encode(text or "", add_special_tokens=False).ids, END] for text in TEXTS]


def test_words_give_the_ids_of_whole_texts(expected):
    words = WordTokenizer(PATH)
    for _ in range(2):  # also from what it remembers
        got = [np.frombuffer(ids, words.kind).tolist() for ids in words.encode(pa.array(TEXTS))]
        assert got == [ids[:-1] for ids in expected]


def test_words_that_come_again_stay_known(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_RUNS", 4)
    words, plain = WordTokenizer(PATH), Tokenizer.from_file(PATH)
    learned = []
    monkeypatch.setattr(words, "_learn", lambda runs, learn=words._learn: learn(learned.append(set(runs)) or learned[-1]))
    for text in ("a often, once here now", "a often, then there", "a often, last"):
        (ids,) = words.encode(pa.array([text]))
        assert np.frombuffer(ids, words.kind).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert " often" in learned[0] and not any(" often" in runs for runs in learned[1:])


def _ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("file_bytes, block_bytes", [(32 << 20, 4 << 20), (300, 100)])
def test_round_trip(spark, monkeypatch, expected, file_bytes, block_bytes):
    monkeypatch.setattr(token_files, "FILE_BYTES", file_bytes)
    monkeypatch.setattr(token_files, "BLOCK_BYTES", block_bytes)
    keys = [7 * i % 16 for i in range(len(TEXTS))]
    rows = [(key, text, "x") for key, text in zip(keys, TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, frame string").repartition(3)
    folder = write_token_files(docs, PATH, END)
    got = {row.key: row for row in read_token_files(spark, folder).collect()}
    start = 0
    for key, ids in sorted(zip(keys, expected)):
        assert (got[key].start, got[key].n_tokens, _ids(got[key])) == (start, len(ids), ids)
        start += len(ids)
    assert len(got) == len(TEXTS)
    some = {row.key: row for row in read_token_files(spark, folder, [3, 12, 99]).collect()}
    assert some == {key: got[key] for key in (3, 12)}
    assert read_token_files(spark, folder, []).count() == 0
    assert read_catalog(spark, folder).count() == 1 or file_bytes == 300


def test_repeated_and_missing_keys_and_text_keys(spark, expected):
    docs = spark.createDataFrame([("b", TEXTS[0]), (None, "x"), ("b", TEXTS[0]), ("a", "y"), (None, None)], "doc_id string, text string")
    got = read_token_files(spark, write_token_files(docs, PATH, END)).orderBy("start").collect()
    assert [row.key for row in got] == [None, None, "a", "b", "b"]
    assert _ids(got[-1]) == _ids(got[-2]) == expected[0]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(spark, write_token_files(docs, PATH, END)).count() == 0


def test_damaged_dictionary_is_refused(spark, scratch):
    docs = spark.createDataFrame([(1, TEXTS[0])], "doc_id long, text string")
    folder = write_token_files(docs, PATH, END, f"{scratch}/files")
    spark.createDataFrame([("0" * 64, b"other")], "sha256 string, dictionary binary").write.mode("overwrite").parquet(f"{folder}/dictionary")
    with pytest.raises(ValueError, match="SHA-256"):
        read_token_files(spark, folder)
