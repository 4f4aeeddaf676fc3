"""Near copies by MinHash with tensored banding.

With H half keys of each of two kinds, every pair of a left and a right half
is one table key: H * H tables for 2 * H half keys, so the number of minhashes
grows with the square root of the number of tables. Candidates are confirmed
on the full sets of shingles.

Texts that share a key can still be far apart. An odd sketch (one bit for each
of 512 classes of shingles: is their number odd?) bounds how much two sets
differ from below, so most such pairs are ruled out, for certain, before any
pair is written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks
from tessera.llm.common import saved
from tessera.llm.components import components
from tessera.llm.spans import FOLDED, find_words, hash_spans, mix, slices

SHINGLE = 5
HALVES, MINHASHES = 9, 3  # at a similarity of 0.85, a pair shares a table with a probability of 0.9996
ALONE = np.iinfo(np.int64).min
FILTER_PARTS = 512  # bitmaps of 32768 bits each: 2 MB in all, whatever the number of documents
SKETCH = 8  # 64-bit words of an odd sketch
ODD = np.random.default_rng(7).integers(1, 2 ** 63, 2 * HALVES * MINHASHES, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(column: pa.Array, size: int = SHINGLE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a column of texts: the first row, all shingles' hashes, and where each text's begin.

    Words are compared with A-Z lower-cased. A text with fewer words than a
    shingle has is one shingle; without words it has none.
    """
    for row, _, data, offsets in slices(column):
        starts, ends, texts = find_words(data, offsets)
        words = hash_spans(data, starts, ends, FOLDED)
        n = np.diff(texts)
        count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        begins = np.r_[0, np.cumsum(count)]
        at = np.repeat(texts[:-1] - begins[:-1], count) + np.arange(begins[-1])
        length = np.repeat(np.minimum(n, size), count)
        out = length.astype(np.uint64)
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        for k in range(size):
            out = np.where(k < length, out * np.uint64(0x9E3779B97F4A7C15) + padded[at + k], out)
        yield row, mix(out), begins


def signatures(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row for each document: its set's size, a 128-bit fingerprint of the set, its half keys and its odd sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, begins in shingle_hashes(batch.column(1)):
                n = len(begins) - 1
                size, marks, odd_bits = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64), np.zeros((n, SKETCH * 8), np.uint8)
                for k in np.flatnonzero(np.diff(begins)):
                    own = np.unique(hashes[begins[k]:begins[k + 1]])
                    size[k], marks[k] = len(own), (mix(own).sum(), mix(own + np.uint64(1)).sum())
                    classes = (own % np.uint64(SKETCH * 64)).astype(np.int64)
                    odd_bits[k] = np.packbits(np.bincount(classes, minlength=SKETCH * 64) & 1)
                some = np.flatnonzero(np.diff(begins))
                halves = np.zeros((n, 2 * HALVES), np.uint64)
                for k, odd in enumerate(ODD):
                    if len(some):
                        low = np.minimum.reduceat(hashes * odd >> np.uint64(20), begins[some])
                        halves[some, k // MINHASHES] = mix(halves[some, k // MINHASHES] * np.uint64(31) + low)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(size), pa.array(marks[:, 0].view(np.int64)), pa.array(marks[:, 1].view(np.int64)),
                     pa.array([h.tobytes() for h in halves], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * SKETCH, odd_bits.view(np.int64).reshape(-1))],
                    ["doc_id", "n_shingles", "mark1", "mark2", "halves", "sketch"])
    return docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`")).mapInArrow(
        sign, "doc_id long, n_shingles long, mark1 long, mark2 long, halves binary, sketch array<long>")


def table_keys(halves: pa.ChunkedArray) -> np.ndarray:
    """One row for each document, one key for each pair of a left and a right half."""
    half = np.frombuffer(b"".join(halves.to_pylist()), np.uint64).reshape(-1, 2, HALVES)
    number = np.arange(HALVES * HALVES, dtype=np.uint64).reshape(HALVES, HALVES)
    return mix(half[:, 0, :, None] * np.uint64(0x9E3779B97F4A7C15) + half[:, 1, None, :] + number).reshape(len(half), -1)


def smallest(keys: list[bytes], lows: list[bytes]) -> list[bytes]:
    """For each key, the smallest id that came with it, or ALONE if only one block has the key."""
    values, cuts = blocks.joined(keys, "u8")
    found, inverse, times = np.unique(values, return_inverse=True, return_counts=True)
    low = np.full(len(found), np.iinfo(np.int64).max)
    np.minimum.at(low, inverse, np.frombuffer(b"".join(lows), np.int64))
    out = np.where(times > 1, low, ALONE)[inverse]
    return [out[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def shared_keys(sets: DataFrame) -> DataFrame:
    """Each document's table keys that others have too: ``key``, ``place`` (the table), ``doc_id`` and ``low``, the smallest id there."""
    count = max(48, -(-sets.count() // 4000))
    parts = sets.select("doc_id", "halves", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("block"))

    def per_key(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The block's distinct keys, which of them each document has, each key's smallest id here, and how many have it."""
        keys = table_keys(table["halves"])
        found, inverse, times = np.unique(keys.reshape(-1), return_inverse=True, return_counts=True)
        low = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(low, inverse.reshape(-1), np.repeat(table["doc_id"].to_numpy(), keys.shape[1]))
        return found, inverse.reshape(keys.shape), low, times

    def ask(table: pa.Table) -> pa.Table:
        found, _, low, _ = per_key(table)
        return blocks.ask(table["block"][0].as_py(), found, blocks.by_bucket(found, count), low)

    def tell(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({c: pa.array([], t) for c, t in (("key", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("low", pa.int64()))})
        found, inverse, own, times = per_key(table)
        low = blocks.answers(told, 1, "i8")
        shared, low = (low != ALONE) | (times > 1), np.where(low == ALONE, own, low)
        row, place = np.nonzero(shared[inverse])
        at = inverse[row, place]
        return pa.table({"key": found[at].view(np.int64), "place": place.astype(np.int32), "doc_id": table["doc_id"].to_numpy()[row], "low": low[at]})
    told = blocks.answer(parts.groupBy("block").applyInArrow(ask, blocks.ASKED), 1, smallest)
    return parts.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(tell, "key long, place int, doc_id long, low long")


def across_components(shared: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with a table key in common that lie in different components and may be similar enough.

    A pair comes once, from the first table that it shares. Sketches differ in
    at most as many bits as sets do in shingles, so no similar pair is left out.
    """
    rooted = shared.select("key", "place", "doc_id").join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "key", "place", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    rows = saved(rooted.join(mixed, "key", "left_semi").join(sets.select("doc_id", "n_shingles", "halves", "sketch"), "doc_id"), "mixed")
    left, right = (rows.select("key", *[F.col(c).alias(f"{s}_{c}") for c in rows.columns if c != "key"]) for s in "lr")
    size = F.col("l_n_shingles") + F.col("r_n_shingles")
    differ = sum((F.bit_count(F.get("l_sketch", F.lit(k)).bitwiseXOR(F.get("r_sketch", F.lit(k)))) for k in range(SKETCH)), F.lit(0))
    half = lambda side, k: F.substring(f"{side}_halves", 8 * k + 1, 8)
    first = lambda begin: F.coalesce(*[F.when(half("l", begin + k) == half("r", begin + k), k) for k in range(HALVES)])
    may_link = ((F.col("l_doc_id") < F.col("r_doc_id")) & (F.col("l_root") != F.col("r_root"))
                & (100 * F.least("l_n_shingles", "r_n_shingles") >= percent * F.greatest("l_n_shingles", "r_n_shingles"))
                & ((100 + percent) * differ <= (100 - percent) * size)
                & (F.col("l_place") == first(0) * HALVES + first(HALVES)))
    return left.join(right, "key").where(may_link).select(F.col("l_doc_id").alias("a"), F.col("r_doc_id").alias("b"))


def maybe_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` may be among ``ids``: all that are, and few others.

    Bitmaps of a fixed total size go to the rows, so rows needn't be shuffled
    to be left out. Each row meets only the one bitmap of its part.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_PARTS * 32768))
    part, bit = F.shiftright(place, 15).cast("int"), F.pmod(place, F.lit(32768))
    maps = ids.select(part.alias("part"), bit.alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("part", part).join(F.broadcast(maps), "part")
    return found.where(F.bit_get(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1).select(*rows.columns)


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int, doc_id: str, text: str) -> DataFrame:
    """Those pairs (a, b) whose full sets of shingles have ``percent`` of their union in common."""
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, begins in shingle_hashes(batch.column(1)):
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(begins, begins[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array(sets, pa.binary())], ["id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("t"))
    texts = maybe_among(texts, needed).join(needed, "id")  # a semi join would be moved before the filter
    sets = saved(texts.mapInArrow(full_sets, "id long, shingles binary").dropDuplicates(["id"]), "shingles")
    side = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_set", "b_set").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles are ``percent`` similar.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach, its own included) and ``kept`` (whether that is its own).

    Equal sets are reduced to their smallest id first. Of all texts with a
    table key in common, each is compared with the smallest id; where a key's
    texts are not in one component after that, those of different components
    are compared with each other, so no link between a key's texts is lost.
    Texts without words, null ones included, link with nothing, and neither
    does a row without an id. Rows that share an id count as one document.
    """
    signed = saved(signatures(docs, doc_id, text), "signatures")
    same = ["n_shingles", "mark1", "mark2"]
    sets = saved(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.first("halves").alias("halves"), F.first("sketch").alias("sketch")), "sets")
    shared = saved(shared_keys(sets), "shared")
    stars = saved(shared.where("low < doc_id").select(F.col("low").alias("a"), F.col("doc_id").alias("b")).distinct(), "pairs")
    links = saved(confirmed(stars, docs, percent, doc_id, text), "links")
    roots = components(links)
    more = across_components(shared, sets, roots, percent).join(stars, ["a", "b"], "left_anti")
    more = saved(more, "pairs")
    if not more.isEmpty():
        roots = components(links.unionByName(confirmed(more, docs, percent, doc_id, text)))
    named = saved(sets.join(roots, sets.doc_id == roots.node, "left").select(*same, F.coalesce("root", "doc_id").alias("component_id")), "named")
    out = signed.select("doc_id", *same).join(named, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
