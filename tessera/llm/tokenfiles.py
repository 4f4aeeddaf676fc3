"""Tokenised documents as flat binary files for training jobs.

A folder holds numbered parts of documents in ascending order of their ids,
one file each in ``part=N/tokens=M``. A file begins with its M token ids, one
after the other, 2 bytes each (4 for vocabularies above 65536), little-endian,
to be mapped into memory. Behind them stand the number of rows without id (8
bytes) and two Elias-Fano sequences: where each document ends, and the other
documents' ids. A line feed closes the file.

Spark writes and reads the files, so any store that it knows will do, and a
lost executor leaves no half-written part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.llm.eliasfano import EliasFano
from tessera.llm.spans import find_words, slices, spread
from tessera.llm.tokens import Store

PART_TOKENS = 8 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: 1: ASCII letters and digits, 2: ASCII punctuation that always splits from them; not "'" (as in "it's") nor "|" (as in "<|end|>").
SIDES = np.array([1 if chr(b).isalnum() else 2 if 32 < b < 127 and chr(b) not in "'|" else 0 for b in range(128)] + [0] * 128, np.uint8)
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


class LibraryEncoder:
    """Ids of whole texts by the tokenizers library, for vocabularies that drop white space and case; words are encoded once."""

    _shared: dict[str, LibraryEncoder] = {}

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if len(set(self.tokenizer.encode("a \n\tA ,a", add_special_tokens=False).ids)) != 2:
            raise ValueError("this vocabulary keeps white space or case, so words can't be encoded one by one")
        self.store = Store(self.encode_new)

    @classmethod
    def shared(cls, content: str) -> LibraryEncoder:
        """One encoder for each Python worker and vocabulary."""
        if content not in cls._shared:
            cls._shared[content] = cls(content)
        return cls._shared[content]

    def encode_new(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for k in range(0, len(words), 10_000)
               for e in self.tokenizer.encode_batch([w.decode() for w in words[k:k + 10_000]], add_special_tokens=False)]
        return np.array([i for some in ids for i in some], np.uint32), np.array([len(some) for some in ids], np.int64)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For slices of a column: the first row, the ids of all its texts, and where each text's begin, with the end."""
        for row, to, data, offsets in slices(column):
            starts, ends, _ = find_words(data, offsets)
            if len(starts):
                sides = SIDES[data]
                begins, finishes = np.zeros((2, len(data) + 1), bool)
                begins[1:-1] = finishes[1:-1] = sides[1:] * sides[:-1] == 2  # "word," is "word" and ","
                begins[starts] = finishes[ends] = True
                starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
                if b"<|" not in data.tobytes():
                    data = LOWER[data]
                at, size = self.store.lookup(data, starts, ends)
                yield row, self.store.values[spread(at, size)], np.r_[0, np.cumsum(size)][np.searchsorted(starts, offsets)]
            else:
                yield row, np.zeros(0, np.uint32), np.zeros(to - row + 1, np.int64)


def id_type(vocabulary: int, end_id: int) -> str:
    """The width of an id in the files."""
    return "<u2" if max(vocabulary - 1, end_id) < 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str, part_tokens: int = PART_TOKENS,
                      doc_id: str = "doc_id", text: str = "text") -> int:
    """Encode all documents and write them to the new folder ``path``, in ascending order of ``doc_id``.

    Returns the bytes of one token id, which a reader needs. Rows without an
    id come first; rows with one id in common stand together, ordered by their
    texts. A null text counts as empty: it is the end alone. A part ends with the document that brings it to ``part_tokens``,
    so memory stays bounded whatever the order's ranges hold. An empty table
    leaves an empty folder.
    """
    from tokenizers import Tokenizer
    kind = id_type(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id)
    width = np.dtype(kind).itemsize
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    # Ranges go by the ids alone, and each keeps its place in the order as number of its partition.
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("range", F.spark_partition_id())

    def files(span: int, number: int, keys: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
        known = np.array([k for k in keys if k is not None], np.int64)
        ends = np.cumsum([len(i) // width for i in ids])
        index = np.array([len(keys) - len(known)], "<i8").tobytes() + EliasFano.pack(ends) + EliasFano.pack(known)
        return pa.RecordBatch.from_arrays([pa.array([b"".join([*ids, index])], pa.binary()), pa.array([(span << 32) + number]), pa.array(ends[-1:])],
                                          ["data", "part", "tokens"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = LibraryEncoder.shared(tokenizer), np.array([end_id], kind).tobytes()
        keys, ids, size, number, span = [], [], 0, 0, 0
        for batch in batches:
            names = batch["doc_id"].to_pylist()
            for row, found, cuts in encoder.encode(batch["text"]):
                found, span = found.astype(kind), batch["range"][0].as_py()
                for key, a, b in zip(names[row:], cuts.tolist(), cuts[1:].tolist()):
                    keys.append(key)
                    ids.append(found[a:b].tobytes() + end)
                    size += b - a + 1
                    if size >= part_tokens:
                        yield files(span, number, keys, ids)
                        keys, ids, size, number = [], [], 0, number + 1
        if keys:
            yield files(span, number, keys, ids)
    # The text writer puts a string's bytes into the file as they are.
    ordered.mapInArrow(gather, "data binary, part long, tokens long").select(
        F.col("data").cast("string").alias("data"), "part", "tokens").write.partitionBy("part", "tokens").text(path)
    return width


def read_token_files(spark: SparkSession, path: str, width: int = 2) -> DataFrame:
    """One row for each document in the files: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``ids`` (little-endian, 4 bytes each). ``width`` is the bytes of an id in the files."""
    files = spark.read.format("binaryFile").load(path)
    if "part" not in files.columns:  # an empty table leaves no parts
        return spark.createDataFrame([], DOCUMENTS)
    # Sizes stand in the folders' names; the sum runs over one row for each part, and saved, it's known to be small.
    sizes = files.select(F.col("part").cast("long").alias("part"), F.col("tokens").cast("long").alias("tokens"))
    before = saved(sizes.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before")), "parts")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, tokens, first in zip(batch["content"], batch["tokens"].to_pylist(), batch["before"].to_pylist()):
                content, at = content.as_buffer(), width * tokens
                nameless = int(np.frombuffer(content, "<i8", 1, at)[0])
                ends = EliasFano(content, at + 8)
                known = EliasFano(content, at + 8 + ends.size).values()
                keys = pa.array(np.r_[np.zeros(nameless, np.int64), known], mask=np.arange(len(ends)) < nameless)
                ids = np.frombuffer(content, f"<u{width}", tokens)
                cuts = np.r_[0, ends.values()]
                for k in range(0, len(ends), 2000):
                    some = cuts[k:k + 2001]
                    yield pa.RecordBatch.from_arrays(
                        [keys.slice(k, len(some) - 1), pa.array(some[:-1] + first), pa.array(np.diff(some)),
                         pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(some.tolist(), some[1:].tolist())], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
    return files.join(before, "part").select("content", F.col("tokens").cast("long").alias("tokens"), "before").mapInArrow(
        documents, DOCUMENTS)
