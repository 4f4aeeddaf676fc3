"""Packing documents into sequences of a fixed number of tokens.

The plan of which lengths share a sequence needs only how many pieces have
each length, at most ``capacity`` counts. Pieces are then dealt to the planned
places by their rank among pieces of equal length, so neither the driver nor a
task ever holds the pieces themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.llm.tokens import ByteLevelEncoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise whole texts, append ``end_id`` and cut what is longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids_crc32`` (of little-endian 32-bit ids).
    All pieces but the first are full. A null text counts as empty: one piece
    of one token. ``tokenizer`` is the content of a tokenizers JSON file.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = ByteLevelEncoder.shared(tokenizer), np.uint32([end_id])
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                raw = np.concatenate([ids, end]).astype("<u4").tobytes()
                n = len(raw) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(key, k, a, b - a, zlib.crc32(raw[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`")).mapInArrow(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Choose combinations of lengths: a list of (times, lengths in one sequence).

    Each sequence opens with the longest piece left. Its gap is looked up in
    the index of sums: one length, a pair or a triple that fills it exactly and
    is still available. If there is none, the longest piece that fits goes in
    (best fit) and the smaller gap is looked up again. A combination is used
    as often as its lengths allow, so the work depends on the number of
    distinct lengths, not of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    plan = []

    def pair(gap: int, free: np.ndarray) -> tuple[int, int] | None:
        a = np.arange((gap + 1) // 2, gap)
        ok = np.flatnonzero((free[a] > 0) & (free[gap - a] > (a == gap - a)))
        return (int(a[ok[-1]]), int(gap - a[ok[-1]])) if len(ok) else None

    def fill(gap: int, free: np.ndarray) -> list[int] | None:
        if free[gap] > 0:
            return [gap]
        if two := pair(gap, free):
            return list(two)
        for a in np.flatnonzero(free[:gap - 1] > 0)[::-1]:
            if 3 * a < gap:
                return None
            free[a] -= 1
            two = pair(gap - int(a), free)
            free[a] += 1
            if two:
                return [int(a), *two]
        return None

    while (sizes := np.flatnonzero(left)).size:
        used = [int(sizes[-1])]
        left[used[0]] -= 1
        gap = capacity - used[0]
        while gap:
            if found := fill(gap, left):
                used += found
                for size in found:
                    left[size] -= 1
                break
            fits = np.flatnonzero(left[:gap + 1])
            if not len(fits):
                break
            used.append(int(fits[-1]))
            left[fits[-1]] -= 1
            gap -= int(fits[-1])
        each, times = np.unique(used, return_counts=True)
        more = int((left[each] // times).min())
        left[each] -= more * times
        plan.append((more + 1, used))
    return plan


def assign_sequences(pieces: DataFrame, capacity: int, rows_per_group: int = 100_000) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are numbered in groups drawn by hash, so a length
    that a third of all pieces have is still spread over many tasks. Rows that
    are equal in every column are dealt to different places.
    """
    lengths = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = {r["length"]: r["count"] for r in lengths}
    plan = plan_sequences(counts, capacity)
    rows, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for times, used in plan:
        offset = 0
        for size in sorted(set(used), reverse=True):
            k = used.count(size)
            rows.append((size, taken[size], sequence, k, offset))
            taken[size] += times * k
            offset += k * size
        sequence += times
    # Sorted by length and first rank: at most a few rows for each planned combination.
    sizes, first, begins, each, offsets = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    groups = 8 * max(1, -(-sum(counts.values()) // rows_per_group))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")
    ahead = dealt.groupBy("length", "group").count().select("length", "group", before.alias("ahead"))
    rank = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("rank", rank).join(ahead, ["length", "group"]).select(
        *pieces.columns, (F.col("rank") + F.col("ahead")).alias("rank"))
    names = [*pieces.columns, "sequence_id", "offset"]
    span = int(max(counts.values(), default=0)) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(sizes * span + first, length * span + rank, "right") - 1
            k = rank - first[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["rank"]).columns, pa.array(begins[at] + k // each[at]), pa.array(offsets[at] + k % each[at] * length)],
                names)
    schema = ", ".join(f"{n} {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise, cut and pack all documents; one row for each piece with its place. An empty table gives no rows."""
    pieces = saved(token_pieces(docs, tokenizer, capacity, end_id, doc_id, text), "pieces")
    return assign_sequences(pieces, capacity)
