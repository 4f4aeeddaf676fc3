"""Blocks of rows that look keys up across a whole table.

Where every row has hundreds of keys, a shuffle of one row a key would dwarf
the table. Here rows are dealt into blocks; a block sends each of its distinct
keys once, packed into arrays by bucket, and gets an answer for each key, in
the order in which it sent them. A key that a third of all rows share reaches
its bucket once a block, not once a row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASKED = "block int, bucket int, keys binary, extra binary"
TOLD = "block int, kind int, bucket int, answer binary"
BLOCK_BYTES = 4 << 20


def count_blocks(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks of about ``block_bytes`` of text the table makes, 48 at least."""
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    return max(48, -(-size // block_bytes))


def dealt(docs: DataFrame, blocks: int, *by: str) -> DataFrame:
    """Append ``block``, drawn by a hash of ``by``; all columns get the names c0, c1, ... so that none clash."""
    block = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in by]), F.lit(blocks)).cast("int")
    return docs.select(block.alias("block"), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns)])


def by_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's part begins in sorted 64-bit hashes, with the end as last entry."""
    edges = (np.arange(1, buckets, dtype=np.float64) / buckets * 2.0 ** 64).astype(np.uint64)
    return np.r_[0, np.searchsorted(keys, edges), len(keys)]


def ask(block: int, keys: np.ndarray, cuts: np.ndarray, *extra: np.ndarray) -> pa.Table:
    """One row for each bucket that gets keys; ``extra`` arrays have one entry (or row) for each key."""
    full = np.flatnonzero(np.diff(cuts))
    part = lambda a, k: np.ascontiguousarray(a[cuts[k]:cuts[k + 1]]).tobytes()
    return pa.table({
        "block": pa.array(np.full(len(full), block, np.int32)), "bucket": pa.array(full.astype(np.int32)),
        "keys": pa.array([part(keys, k) for k in full], pa.binary()),
        "extra": pa.array([b"".join(part(a, k) for a in extra) for k in full], pa.binary())})


def answer(asked: DataFrame, kind: int, reply: Callable[[list[bytes], list[bytes]], list[bytes]]) -> DataFrame:
    """Bring the keys of each bucket together; ``reply`` returns an answer for each row that asked."""
    def one(table: pa.Table) -> pa.Table:
        answers = reply(table["keys"].to_pylist(), table["extra"].to_pylist())
        return pa.table({"block": table["block"], "kind": pa.array(np.full(len(table), kind, np.int32)),
                         "bucket": table["bucket"], "answer": pa.array(answers, pa.binary())})
    return asked.groupBy("bucket").applyInArrow(one, TOLD)


def answers(told: pa.Table, kind: int, dtype: str) -> np.ndarray:
    """The answers of one kind that a block got, in the order of its keys."""
    rows = sorted((b, a) for k, b, a in zip(told["kind"].to_pylist(), told["bucket"].to_pylist(), told["answer"].to_pylist()) if k == kind)
    return np.frombuffer(b"".join(a for _, a in rows), dtype)


def joined(parts: list[bytes], dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of several packed arrays, and where each array begins, with the end as last entry."""
    values = np.frombuffer(b"".join(parts), dtype)
    return values, np.r_[0, np.cumsum([len(p) for p in parts])] // values.itemsize
