"""Removing passages that an earlier document has, by sorting suffixes.

Sorting the suffix at every byte would shuffle each text fifty times over. It
is enough to look at *anchors*: in every string of 50 bytes, the 20-byte piece
with the smallest hash. Equal strings have equal anchors. Anchors that occur in
one document only are dropped; for the others, the suffix and what stands
before it are range-partitioned by their first 20 bytes, with splitters from a
sample, and sorted in each bucket. Neighbours then show which of the strings
around an anchor an earlier document has. Equal first bytes never straddle a
splitter, so no comparison across buckets is left to make.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks
from tessera.llm.spans import EXACT, mix, powers, slices

LENGTH, PIECE = 50, 20
BEFORE = LENGTH - PIECE  # bytes that a string can have before its anchor
WIDTH = BEFORE + LENGTH
GAP = 0xFF  # never part of UTF-8: stands for bytes outside the document
SAMPLE_DOCUMENTS = 1000  # about as many, for splitters only


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all anchors and the hashes of their pieces."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    full = np.empty(len(data) - PIECE + 1, np.uint64)
    for a in range(0, len(full), 1 << 20):
        b = min(len(full), a + (1 << 20))
        up, down = powers(b - a + PIECE)
        sums = np.zeros(b - a + PIECE, np.uint64)
        np.cumsum(EXACT[data[a:b + PIECE - 1]] * up[:-1], out=sums[1:])
        full[a:b] = mix((sums[PIECE:] - sums[:b - a]) * down[:b - a])
    short = (full >> np.uint64(32)).astype(np.uint32)
    short |= np.uint32(1)
    low, reach = short, 1
    while 2 * reach <= BEFORE + 1:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    low = np.minimum(low[:n], low[BEFORE + 1 - reach:][:n])  # the smallest of the pieces in the string at each position
    for end in offsets[1:-1]:  # strings over two documents don't count
        low[max(0, end - LENGTH + 1):end] = 0
    high, reach = np.concatenate([np.zeros(BEFORE, np.uint32), low, np.zeros(BEFORE, np.uint32)]), 1
    while 2 * reach <= BEFORE + 1:
        high, reach = np.maximum(high[:-reach], high[reach:]), 2 * reach
    high = np.maximum(high[:len(short)], high[BEFORE + 1 - reach:][:len(short)])
    at = np.flatnonzero(high == short)
    return at, full[at]


class Block:
    """A block's texts as one byte array, with the anchors and the document of each."""

    def __init__(self, text: pa.ChunkedArray):
        parts = list(slices(text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text))
        self.data = np.concatenate([np.zeros(0, np.uint8), *[p[2] for p in parts]])
        before = np.cumsum([0, *[len(p[2]) for p in parts]])
        self.offsets = np.concatenate([np.zeros(1, np.int64), *[p[3][1:] + b for p, b in zip(parts, before)]])
        found = [anchors(p[2], p[3]) for p in parts]
        self.at = np.concatenate([np.zeros(0, np.int64), *[a + b for (a, _), b in zip(found, before)]])
        self.doc = np.searchsorted(self.offsets, self.at, "right") - 1
        self.keys, self.inverse = np.unique(np.concatenate([np.zeros(0, np.uint64), *[h for _, h in found]]), return_inverse=True)

    def shared(self, ids: np.ndarray) -> np.ndarray:
        """For each distinct piece, whether documents with different ids in this block have it."""
        low, high = np.full(len(self.keys), np.iinfo(np.int64).max), np.full(len(self.keys), np.iinfo(np.int64).min)
        np.minimum.at(low, self.inverse, ids[self.doc])
        np.maximum.at(high, self.inverse, ids[self.doc])
        return low < high

    def contexts(self, repeated: np.ndarray, ids: np.ndarray) -> None:
        """Distinct surroundings of the anchors that other documents have too, each with its smallest id here."""
        keep = np.flatnonzero(repeated[self.inverse])
        self.at, self.doc = self.at[keep], self.doc[keep]
        padded = np.concatenate([np.full(BEFORE, GAP, np.uint8), self.data, np.full(LENGTH, GAP, np.uint8)])
        around = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[self.at].copy() if len(keep) else np.zeros((0, WIDTH), np.uint8)
        place = self.at[:, None] + np.arange(-BEFORE, LENGTH)
        around[(place < self.offsets[self.doc][:, None]) | (place >= self.offsets[self.doc + 1][:, None])] = GAP
        # The suffix first, then what stands before it: sorted, they are in the order of the buckets.
        order = multikey_order(suffix_words(around))
        rows = around[order]
        new = np.r_[True, (rows[1:] != rows[:-1]).any(1)][:len(rows)]
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.around = rows[new]
        self.first = np.full(int(new.sum()), np.iinfo(np.int64).max)
        np.minimum.at(self.first, self.which, ids[self.doc])


def suffix_words(around: np.ndarray) -> np.ndarray:
    """Each row's suffix, then its bytes before the anchor, as big-endian 8-byte numbers."""
    turned = np.concatenate([around[:, BEFORE:], around[:, :BEFORE]], 1)
    return np.ascontiguousarray(turned).view(">u8").astype(np.uint64)


def multikey_order(words: np.ndarray) -> np.ndarray:
    """The order of the rows: sort by the first number, then each run of equal ones by the next."""
    order = np.argsort(words[:, 0], kind="stable")
    run = np.cumsum(np.r_[False, np.diff(words[order, 0]) != 0][:len(order)])
    for k in range(1, words.shape[1]):
        size = np.bincount(run) if len(run) else np.zeros(0, int)
        tied = np.flatnonzero(size[run] > 1)
        if not len(tied):
            break
        order[tied] = order[tied][np.lexsort((words[order[tied], k], run[tied]))]
        column = words[order, k]
        run = np.cumsum(np.r_[False, (np.diff(run) != 0) | (column[1:] != column[:-1])][:len(order)])
    return order


def repeated_pieces(keys: list[bytes], extra: list[bytes]) -> list[bytes]:
    """Which pieces occur in two documents: in two blocks, or in two documents of one."""
    values, cuts = blocks.joined(keys, "u8")
    flags = np.frombuffer(b"".join(extra), bool)
    _, inverse, n = np.unique(values, return_inverse=True, return_counts=True)
    n[inverse[flags]] = 2
    found = n[inverse] > 1
    return [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def earlier_strings(keys: list[bytes], extra: list[bytes]) -> list[bytes]:
    """For each anchor's surroundings, a bit for each string of 50 bytes over it: does a smaller id have it?"""
    around = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, WIDTH)
    ids = np.frombuffer(b"".join(extra), np.int64)
    cuts = np.r_[0, np.cumsum([len(k) for k in keys])] // WIDTH
    order = multikey_order(suffix_words(around))
    rows = around[order]
    differ = rows[1:, BEFORE:] != rows[:-1, BEFORE:]
    common = np.where(differ.any(1), differ.argmax(1), LENGTH)  # bytes that neighbouring suffixes share
    left, found = np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.uint32)
    valid, owner = np.ones(len(rows), bool), ids[order]
    for before in range(BEFORE + 1):
        if before:
            byte = rows[:, BEFORE - before]
            left = mix(left * np.uint64(31) + EXACT[byte])
            valid &= byte != GAP
        run = np.cumsum(np.r_[True, common < LENGTH - before][:len(rows)]).astype(np.uint64)
        use = np.flatnonzero(valid & (rows[:, BEFORE + LENGTH - before - 1] != GAP))
        same = mix(left[use] + run[use] * np.uint64(0x9E3779B97F4A7C15))
        by = np.lexsort((owner[use], same))
        begins = np.r_[True, same[by][1:] != same[by][:-1]][:len(by)]
        lowest = owner[use][by][begins][np.cumsum(begins) - 1] if len(by) else owner[:0]
        found[use[by]] |= (lowest < owner[use][by]).astype(np.uint32) << np.uint32(before)
    out = np.empty_like(found)
    out[order] = found
    return [out[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def splitters(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """First bytes of suffixes that cut the order into about equal parts, from a bounded sample of documents."""
    every = max(1, docs.count() // SAMPLE_DOCUMENTS)
    some = docs.select(F.col(f"`{text}`").alias("t")).where(F.pmod(F.xxhash64("t"), F.lit(every)) == 0).distinct()
    starts = [data[at[:, None] + np.arange(PIECE)] for _, _, data, offsets in slices(pa.array([r.t for r in some.collect()], pa.string()))
              for at in [anchors(data, offsets)[0]]]
    pieces = np.unique(np.concatenate([np.zeros((0, PIECE), np.uint8), *starts]).reshape(-1).view(f"S{PIECE}"))
    return np.unique(pieces[np.linspace(0, len(pieces), buckets + 1).astype(int)[1:-1]]) if len(pieces) else pieces


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also stands in a document with a smaller id.

    Texts are UTF-8 bytes, matches never cross documents, and strings are
    judged on the input. Returns ``row`` (the input columns), ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the bytes
    left. With ``whole_characters``, halves of characters go from ``kept`` too.

    A null text counts as empty. Rows with the same id are no earlier than each
    other; a null id counts as the largest.
    """
    count = blocks.count_blocks(docs, text)
    parts = blocks.dealt(docs, count, doc_id, text)
    i, t = (f"c{docs.columns.index(c)}" for c in (doc_id, text))
    split = splitters(docs, text, count)
    read = lambda table: (Block(table[t]), table[i].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy())

    def ask_pieces(table: pa.Table) -> pa.Table:
        block, ids = read(table)
        return blocks.ask(table["block"][0].as_py(), block.keys, blocks.by_bucket(block.keys, count), block.shared(ids))

    def ask_contexts(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return blocks.ask(0, np.zeros(0), np.zeros(1, int))
        block, ids = read(table)
        block.contexts(blocks.answers(told, 1, "?"), ids)
        return blocks.ask(table["block"][0].as_py(), block.around, cuts(block), block.first)

    def cuts(block: Block) -> np.ndarray:
        lead = np.ascontiguousarray(block.around[:, BEFORE:BEFORE + PIECE]).reshape(-1).view(f"S{PIECE}")
        return np.r_[0, np.searchsorted(lead, split), len(lead)]

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({f.name: pa.array([], f.type) for f in table.schema}).drop_columns(["block"]).append_column(
                "n_bytes", pa.array([], pa.int64())).append_column("n_removed", pa.array([], pa.int64())).append_column(
                "n_spans", pa.array([], pa.int64())).append_column("kept", pa.array([], pa.binary()))
        block, ids = read(table)
        block.contexts(blocks.answers(told, 1, "?"), ids)
        bits = blocks.answers(told, 2, "u4")[block.which]
        later = ids[block.doc] > block.first[block.which]  # a smaller id in this very block has all of these strings
        starts = np.zeros(len(block.data) + 1, np.int32)
        begin, end = block.offsets[block.doc], block.offsets[block.doc + 1]
        for before in range(BEFORE + 1):
            at = block.at - before
            gone = (later | (bits >> np.uint32(before) & np.uint32(1) > 0)) & (at >= begin) & (at + LENGTH <= end)
            starts[at[gone] + 1] = 1
        total = np.cumsum(starts)
        removed = total[1:] > np.r_[np.zeros(LENGTH, total.dtype), total[1:]][:len(block.data)]
        n, spans, kept = [], [], []
        for a, b in zip(block.offsets, block.offsets[1:]):
            gone = removed[a:b]
            n.append(int(gone.sum()))
            spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
            left = block.data[a:b][~gone].tobytes() if n[-1] else block.data[a:b].tobytes()
            kept.append(left.decode("utf-8", "ignore").encode() if whole_characters and n[-1] else left)
        return (table.drop_columns(["block"]).append_column("n_bytes", pa.array(np.diff(block.offsets))).append_column("n_removed", pa.array(n, pa.int64()))
                .append_column("n_spans", pa.array(spans, pa.int64())).append_column("kept", pa.array(kept, pa.binary())))

    pieces = blocks.answer(parts.groupBy("block").applyInArrow(ask_pieces, blocks.ASKED), 1, repeated_pieces)
    asked = parts.groupBy("block").cogroup(pieces.groupBy("block")).applyInArrow(ask_contexts, blocks.ASKED)
    told = pieces.unionByName(blocks.answer(asked, 2, earlier_strings))
    schema = ", ".join(f"c{k} {f.dataType.simpleString()}" for k, f in enumerate(docs.schema)) + ", n_bytes long, n_removed long, n_spans long, kept binary"
    out = parts.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(remove, schema)
    row = F.struct(*[F.col(f"c{k}").alias(c) for k, c in enumerate(docs.columns)]).alias("row")
    return out.select(row, "n_bytes", "n_removed", "n_spans", "kept")
