"""Token ids of a corpus in compressed binary files from which single documents can be read.

Texts are tokenized once. Every document's ids are a zstandard frame of their own, so one
document can be unpacked without its neighbours; a dictionary trained on serialised
ids of other documents makes up for what short frames lose. Frames are then put in
ascending key order and written in blocks:

    "TOKB" | length of the index, 4 bytes | index | frames | line feed

The index is an Arrow stream with the key, the number of ids and the end of the frame of
each document; its metadata has the dictionary's SHA-256, the bytes of an id and
the number of the file. Numbers are little-endian. Beside the files in ``data`` lie
the ``dictionary`` and a ``catalog`` with the keys, documents and ids of each file.

Defined results for odd rows: a null or empty text has the end id alone; null keys come
first; rows that share a key all stay, next to each other; an empty table gives files
without documents; columns other than the key and the text are not stored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.session import work_folder

MAGIC = b"TOKB"
FILE_BYTES = 32 << 20  # of frames in a file, which is read as one value
BLOCK_BYTES = 4 << 20
BATCH_BYTES = 8 << 20  # of texts or ids that a task handles at a time
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 1000, 4000  # what the dictionary is trained on
KNOWN_RUNS = 500_000  # whose ids a worker remembers, in about 100 MB
BROADCAST_FILES = 500_000  # a row of two numbers each; enough for 16 TB of frames
LEVEL = 3

# White space next to white space: a tokenizer may join the two.
_WIDE_GAP = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}"

# A word with the space before it, or what stands between words; an apostrophe may belong to what follows.
_RUNS = regex.compile(r" ?\p{L}+|[^\p{L}]+(?:(?<=')\p{L}+)?")


def _runs(word: str) -> Sequence[str]:
    """The runs of a word with a space before it; most words are letters, or letters and one sign."""
    if word[1:].isalpha():
        return (word,)
    if word[1:-1].isalpha():
        return word[:-1], word[-1]
    return _RUNS.findall(word)


class WordTokenizer:
    """A byte-level tokenizer that encodes each distinct word of many texts once.

    Byte-level tokenizers part texts into runs of letters, digits and marks before they
    join characters, and a single space belongs to the run after it. So a text's ids are
    those of its runs. Texts with wider gaps or special tokens are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.kind = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a character of a token stands for a byte
        for token, token_id in vocabulary.items():
            self.lengths[token_id] = len(token)
        self.known: dict[str, bytes] = {}
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsafe = "|".join([_WIDE_GAP, *map(re.escape, special)])

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _learn(self, runs: Iterable[str]) -> None:
        """Ids of runs, encoded many at a time and parted by their bytes.

        Runs without a space of their own are parted by line feeds, each an id by itself.
        """
        spaced, bare = [], []
        for run in runs:
            if run[-1:].isspace() or run[:1].isspace() and (run[0] != " " or run[1].isspace()):
                self.known[run] = self.whole(run)
            else:
                (spaced if run[0] == " " else bare).append(run)
        for group, gap in ((spaced, ""), (bare, "\n")):
            for start in range(0, len(group), 1000):
                some = group[start : start + 1000]
                joined = gap + gap.join(some)
                ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.kind)
                ends = np.cumsum([len(run.encode()) + len(gap) for run in some])
                cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends, "left") + 1
                data, at, skip = ids.tobytes(), 0, len(gap) * self.kind.itemsize
                for run, cut in zip(some, (cuts * self.kind.itemsize).tolist()):
                    self.known[run], at = data[at + skip : cut], cut

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The serialised ids of each text; null has none."""
        texts = pc.fill_null(texts, "")
        wide = pc.match_substring_regex(texts, self.unsafe).to_pylist()
        pieces = pc.split_pattern(texts, " ")
        coded = pieces.flatten().dictionary_encode()
        words = pc.binary_join_element_wise("", coded.dictionary, " ").to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_RUNS:  # words that come again are kept, those met once make room
            self.known = {word: self.known[word] for word in words if word in self.known}
        new = {word: _runs(word) for word in words if word not in self.known}
        self._learn({run for own in new.values() for run in own if run not in self.known})
        for word, own in new.items():
            if len(own) > 1:
                self.known[word] = b"".join(map(self.known.__getitem__, own))
        ids = list(map(self.known.__getitem__, words))
        table = np.frombuffer(b"".join(ids), self.kind)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.kind.itemsize
        places = coded.indices.to_numpy()
        ends = np.cumsum(pc.list_value_length(pieces).to_numpy())
        firsts = np.append(0, ends)[: len(ends)]
        # Copy the ids of all words at once, but for the first of each text, which has no space before it.
        counts = sizes[places]
        counts[firsts] = 0
        upto = np.cumsum(counts)
        shift = ((np.cumsum(sizes) - sizes)[places] - (upto - counts)).astype(np.int32)
        copied = table[np.arange(upto[-1] if len(upto) else 0, dtype=np.int32) + np.repeat(shift, counts)]
        for i, (first, start, end) in enumerate(zip(places[firsts].tolist(), upto[firsts].tolist(), upto[ends - 1].tolist())):
            if wide[i]:
                yield self.whole(texts[i].as_py())
            else:
                yield self.whole(words[first][1:]) + copied[start:end].tobytes()


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about :data:`BATCH_BYTES` of one column, a row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + BATCH_BYTES)))
        yield batch.slice(start, end - start)
        start = end


_TOKENIZERS: dict[str, WordTokenizer] = {}  # of this worker process


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def train_dictionary(docs: DataFrame, tokenizer: str, key_col: str = "doc_id", text_col: str = "text") -> bytes:
    """A compression dictionary for serialised ids, from the start of a fixed number of texts.

    The texts are those with the lowest hashes of their keys. Too few or too short ones
    for training serve as the dictionary themselves.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [ids for batch in batches for ids in _tokenizer(tokenizer).encode(batch.column(0)) if ids]
        try:
            found = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except (zstandard.ZstdError, ValueError):
            found = b"".join(samples)[-DICTIONARY_BYTES:]
        yield pa.RecordBatch.from_arrays([pa.array([found], pa.binary())], ["dictionary"])

    start = F.substring(f"`{text_col}`", 1, SAMPLE_CHARACTERS).alias("start")
    hashed = docs.select(start, F.xxhash64(f"`{key_col}`").alias("order")).filter("start != ''")
    sample = hashed.orderBy("order", "start").limit(SAMPLE_DOCUMENTS).select("start")
    rows = sample.coalesce(1).mapInArrow(train, "dictionary binary").collect()
    return bytes(rows[0][0]) if rows else b""


def _zstd(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _blocks(content: bytes) -> Iterator[tuple[pa.RecordBatch, memoryview]]:
    """The index and the frames of each block in a file."""
    at, view = 0, memoryview(content)
    while at < len(view):
        if view[at : at + 4] != MAGIC:
            raise ValueError(f"no block of token ids at byte {at}")
        start = at + 8 + int.from_bytes(view[at + 4 : at + 8], "little")
        index = pa.ipc.open_stream(view[at + 8 : start]).read_next_batch()
        end = start + index.column(2)[-1].as_py()
        yield index, view[start:end]
        at = end + 1


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    folder: str | None = None,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> str:
    """Write the token ids of every text, each followed by ``end_id``; returns the folder.

    ``tokenizer`` is the file of a byte-level tokenizer, there on every executor.
    """
    spark = docs.sparkSession
    folder = folder or work_folder(spark, "token-files")
    dictionary = train_dictionary(docs, tokenizer, key_col, text_col)
    digest = hashlib.sha256(dictionary).hexdigest()
    key = docs.schema[key_col].dataType.simpleString()
    spark.createDataFrame([(digest, dictionary)], "sha256 string, dictionary binary").coalesce(1).write.parquet(
        f"{folder}/dictionary"
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=_zstd(dictionary))
        end = np.array([end_id], words.kind).tobytes()
        for batch in batches:
            for part in _slices(batch, 1):
                ids = [own + end for own in words.encode(part.column(1))]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(own) // len(end) for own in ids], pa.int64()),
                        pa.array([len(end)] * len(ids), pa.int32()),
                        pa.array([packer.compress(own) for own in ids], pa.binary()),
                    ],
                    ["key", "n_tokens", "id_bytes", "frame"],
                )

    # Kept before sorting, which reads its input twice: nothing is tokenized again.
    texts = docs.select(F.col(f"`{key_col}`").alias("key"), F.col(f"`{text_col}`").alias("text"))
    frames = texts.mapInArrow(compress, f"key {key}, n_tokens long, id_bytes int, frame binary").withColumn(
        "row", F.monotonically_increasing_id()
    )
    kept = work_folder(spark, "token-frames")
    frames.write.parquet(kept)
    frames = spark.read.schema(frames.schema).parquet(kept)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = str(TaskContext.get().partitionId())
        rows: list[pa.RecordBatch] = []
        size = 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            found = table.column("frame").to_pylist()
            index = pa.record_batch(
                [
                    table.column("key").combine_chunks(),
                    table.column("n_tokens").combine_chunks(),
                    pa.array(np.cumsum([len(frame) for frame in found]), pa.int64()),
                ],
                ["key", "n_tokens", "end"],
            ).replace_schema_metadata(
                {"dictionary": digest, "id_bytes": str(table.column("id_bytes")[0]), "file": number}
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, index.schema) as stream:
                stream.write_batch(index)
            head = sink.getvalue().to_pybytes()
            value = b"".join([MAGIC, len(head).to_bytes(4, "little"), head, *found])
            return pa.RecordBatch.from_arrays([pa.array([value], pa.binary())], ["value"])

        for batch in batches:
            for part in _slices(batch, 3):
                rows.append(part)
                size += pc.sum(pc.binary_length(part.column(3))).as_py()
                if size >= BLOCK_BYTES:
                    yield block()
                    rows, size = [], 0
        if rows:
            yield block()

    total = frames.agg(F.sum(F.octet_length("frame"))).first()[0] or 0
    order = ["key", F.xxhash64("frame"), "row"]
    sorted_frames = frames.repartitionByRange(max(1, -(-total // FILE_BYTES)), *order).sortWithinPartitions(*order)
    blocks = sorted_frames.drop("row").mapInArrow(pack, "value binary")
    blocks.select(F.col("value").cast("string")).write.option("lineSep", "\n").text(f"{folder}/data")
    _write_catalog(spark, folder, key)
    return folder


def _files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(paths).select("path", "content")


def _write_catalog(spark: SparkSession, folder: str, key: str) -> None:
    """A row for each file: its number, name, first and last key, documents, ids, and the ids of all files before."""
    schema = f"file int, name string, first_key {key}, last_key {key}, documents long, ids long"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                indexes = [index for index, _ in _blocks(content.as_buffer())]
                if indexes:
                    keys = indexes[0].column(0).type
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([int(indexes[0].schema.metadata[b"file"])], pa.int32()),
                            pa.array([path.rsplit("/", 1)[-1]]),
                            pa.array([indexes[0].column(0)[0].as_py()], keys),
                            pa.array([indexes[-1].column(0)[-1].as_py()], keys),
                            pa.array([sum(map(len, indexes))], pa.int64()),
                            pa.array([sum(pc.sum(index.column(1)).as_py() for index in indexes)], pa.int64()),
                        ],
                        ["file", "name", "first_key", "last_key", "documents", "ids"],
                    )

    files = _files(spark, f"{folder}/data").mapInArrow(describe, schema)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{folder}/catalog")


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/catalog")


def read_token_files(spark: SparkSession, folder: str, keys: Iterable | None = None) -> DataFrame:
    """Documents of a folder: ``key``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids``.

    ``ids`` are unsigned 32-bit numbers, little-endian. With ``keys`` only the files that can
    hold these documents are read, and only their frames are unpacked.
    """
    catalog = read_catalog(spark, folder)
    digest, dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"{folder}: the dictionary does not have its stated SHA-256")
    wanted = None if keys is None else set(keys)
    paths: str | list[str] = f"{folder}/data"
    if wanted is not None:
        listed = F.array(*[F.lit(key) for key in wanted]) if wanted else F.array()
        holds = F.exists(listed, lambda key: (key >= F.coalesce("first_key", key)) & (key <= F.col("last_key")))
        paths = [f"{folder}/data/{row.name}" for row in catalog.filter(holds).select("name").collect()]
    key = catalog.schema["first_key"].dataType.simpleString()
    dictionary = bytes(dictionary)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=_zstd(dictionary))
        for batch in batches:
            for content in batch.column(1):
                before = 0
                for index, frames in _blocks(content.as_buffer()):
                    about = index.schema.metadata
                    if about[b"dictionary"].decode() != digest:
                        raise ValueError("a block was written with another dictionary")
                    kind, number = np.dtype(f"<u{about[b'id_bytes'].decode()}"), int(about[b"file"])
                    rows: list[tuple] = []
                    size = at = 0
                    for own, count, end in zip(*(column.to_pylist() for column in index.columns)):
                        if wanted is None or own in wanted:
                            ids = np.frombuffer(unpacker.decompress(frames[at:end]), kind).astype("<u4").tobytes()
                            rows.append((own, number, before, count, ids))
                            size += len(ids)
                        at, before = end, before + count
                        if rows and (size >= BATCH_BYTES or end == len(frames)):
                            yield pa.RecordBatch.from_arrays(
                                [
                                    pa.array(values, kind_)
                                    for values, kind_ in zip(
                                        zip(*rows),
                                        (index.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()),
                                    )
                                ],
                                ["key", "file", "before", "n_tokens", "ids"],
                            )
                            rows, size = [], 0

    schema = f"key {key}, file int, before long, n_tokens long, ids binary"
    if not paths:
        found = spark.createDataFrame([], schema)
    else:
        found = _files(spark, paths).mapInArrow(unpack, schema)
    starts = catalog.select("file", F.col("start").alias("file_start"))
    if catalog.count() <= BROADCAST_FILES:  # else Spark shuffles both sides
        starts = F.broadcast(starts)
    return found.join(starts, "file").select(
        "key", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )
