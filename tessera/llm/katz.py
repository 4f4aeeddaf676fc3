"""Scoring texts with a Katz backoff model of word pairs.

Words and pairs are counted over all training texts. Good-Turing discounts
take some mass from rare counts; what a context loses goes to the words not
seen after it, in proportion to their own probabilities, with a weight that
makes each context sum to one exactly. A token's probability is looked up
recursively: the pair, else the backoff weight times the word, else the mass
kept for unknown words.

Counts stand in tables partitioned by block of documents: each block gets the
corpus-wide counts of its own words and pairs (see ``blocks``), so no task and
no driver holds the model.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks
from tessera.llm.common import saved
from tessera.llm.spans import FOLDED, find_words, hash_spans, mix, slices

END_OF_TEXT, START_OF_TEXT = np.uint64(11), np.uint64(13)  # hashes of words are spread over all 64 bits
RARE = 5  # counts up to this one get a Good-Turing discount
FREQUENT_LOSS = 0.01  # more frequent ones lose this much of a count, so that every context keeps mass for new words
BLOCK_BYTES = 8 << 20


def planes(values: np.ndarray) -> bytes:
    """64-bit integers as eight planes of bytes, which compress well where the high bytes are alike."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(raw: bytes, dtype: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).reshape(-1).view(dtype)


class Tokens:
    """A block's texts as tokens: distinct words and pairs, and which of them stand where."""

    def __init__(self, text: pa.ChunkedArray, training: np.ndarray):
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in slices(text.combine_chunks()):
            starts, ends, texts = find_words(data, offsets)
            hashes.append(hash_spans(data, starts, ends, FOLDED))
            counts.append(np.diff(texts))
        words, n = np.concatenate(hashes), np.concatenate(counts)
        self.ends = np.cumsum(n + 1)  # each text's words, then its end
        token = np.full(len(words) + len(n), END_OF_TEXT)
        inside = np.ones(len(token), bool)
        inside[self.ends - 1] = False
        token[inside] = words
        before = np.concatenate([[START_OF_TEXT], token[:-1]]).astype(np.uint64)[:len(token)]
        before[self.ends[:-1]] = START_OF_TEXT
        train = np.repeat(training, n + 1)
        self.words, first, self.word = np.unique(token, return_index=True, return_inverse=True)
        self.word_count = np.bincount(self.word[train], minlength=len(self.words))
        self.pairs, self.at, self.pair = np.unique(mix(before * np.uint64(0x9E3779B97F4A7C15) + token), return_index=True, return_inverse=True)
        self.pair_count = np.bincount(self.pair[train], minlength=len(self.pairs))
        self.before = before


def totals(keys: list[bytes], extra: list[bytes]) -> list[bytes]:
    """Each key's count over all blocks, doubled, plus one for the first block that asks: it adds the key to sums."""
    parts = [np.cumsum(from_planes(k, "u8"), dtype=np.uint64) for k in keys]
    values, cuts = np.concatenate(parts), np.r_[0, np.cumsum([len(p) for p in parts])]
    _, first, inverse = np.unique(values, return_index=True, return_inverse=True)
    count = np.zeros(len(first), np.int64)
    np.add.at(count, inverse, np.concatenate([from_planes(e, "i8") for e in extra]))
    out = 2 * count[inverse]
    out[first] += 1
    return [planes(out[a:b]) for a, b in zip(cuts, cuts[1:])]


def weights(keys: list[bytes], extra: list[bytes]) -> list[bytes]:
    """Each context's backoff weight from its sums of discounted and of lower-order probabilities."""
    values, cuts = blocks.joined(keys, "u8")
    parts = np.concatenate([np.frombuffer(e, np.float64).reshape(2, -1) for e in extra], 1)
    _, inverse = np.unique(values, return_inverse=True)
    seen, lower = (np.bincount(inverse, p) for p in parts)
    out = (np.maximum(1 - seen, 1e-12) / np.maximum(1 - lower, 1e-12))[inverse]
    return [out[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def discounts(counts: list[int]) -> np.ndarray:
    """What is left of a count r, divided by r, for r from 0 to RARE; ``counts[r]`` keys have the count r.

    Good-Turing, renormalised so that counts above RARE keep theirs. Where the
    counts of a small corpus are too ragged for it, half a count is taken.
    """
    out = np.ones(RARE + 1)
    top = (RARE + 1) * counts[RARE + 1] / max(counts[1], 1)
    for r in range(1, RARE + 1):
        turing = (r + 1) * counts[r + 1] / (r * counts[r]) if counts[r] else 0
        value = (turing - top) / (1 - top) if top < 1 else 0
        out[r] = value if 0.05 < value < 1 else (r - 0.5) / r
    return out


def kept_counts(count: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Discounted counts."""
    return np.where(count <= RARE, count * left[np.minimum(count, RARE)], count - FREQUENT_LOSS)


def count_of_counts(told: DataFrame) -> dict[int, list[int]]:
    """For words (1) and pairs (2): the sum of all counts, the keys seen, and the keys with each count to RARE + 1."""
    def tally(batches):
        for batch in batches:
            rows = []
            for kind, raw in zip(batch["kind"].to_pylist(), batch["answer"].to_pylist()):
                value = from_planes(raw, "i8")
                own = value[value & 1 > 0] >> 1
                rows.append([kind, int(own.sum()), int((own > 0).sum()), *np.bincount(np.minimum(own, RARE + 2), minlength=RARE + 3)[1:RARE + 2].tolist()])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * (RARE + 4))], names)
    names = ["kind", "total", "seen", *[f"n{r}" for r in range(1, RARE + 2)]]
    found = told.select("kind", "answer").mapInArrow(tally, ", ".join(f"{n} long" for n in names)).groupBy("kind").agg(*[F.sum(n) for n in names[1:]])
    return {1: [0] * (RARE + 3), 2: [0] * (RARE + 3)} | {r[0]: list(r[1:]) for r in found.collect()}


PARTIAL = "n_tokens long, n_known long, base_score double, part double, unseen binary"


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows where ``training`` holds and score every whole text.

    Returns ``doc_id``, ``training``, ``n_tokens`` (words, A-Z lower-cased,
    and one end), ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (log10 by add-one word counts) and ``score`` (log10 by the
    backoff model). Unknown words share one event. A null or empty text is its
    end alone. Repeated rows count each time. A corpus without training rows
    scores every token as unknown.
    """
    table = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(f"`{text}`").alias("text"))
    count = blocks.count_blocks(docs, text, BLOCK_BYTES)
    parts = blocks.dealt(table, count, "doc_id", "text")
    read = lambda rows: Tokens(rows["c2"], rows["c1"].to_numpy())

    def ask_counts(rows: pa.Table) -> pa.Table:
        tokens, out = read(rows), []
        for first, keys, counts in ((0, tokens.words, tokens.word_count), (count, tokens.pairs, tokens.pair_count)):
            cuts = blocks.by_bucket(keys, count)
            for k in np.flatnonzero(np.diff(cuts)):
                own = keys[cuts[k]:cuts[k + 1]]
                out.append((first + k, planes(np.diff(own, prepend=np.uint64(0))), planes(counts[cuts[k]:cuts[k + 1]])))
        bucket, keys, extra = zip(*out)
        return pa.table({"block": pa.array([rows["block"][0].as_py()] * len(out), pa.int32()), "bucket": pa.array(bucket, pa.int32()),
                         "keys": pa.array(keys, pa.binary()), "extra": pa.array(extra, pa.binary())})
    told = blocks.answer(parts.groupBy("block").applyInArrow(ask_counts, blocks.ASKED), 0, totals)
    told = saved(told.withColumn("kind", F.when(F.col("bucket") < count, 1).otherwise(2)), "counts")
    found = count_of_counts(told)
    total, seen = found[1][:2]
    word_left, pair_left = (discounts([0, *found[k][2:]]) for k in (1, 2))
    kept_mass = sum((r * word_left[r] - r) * n for r, n in zip(range(1, RARE + 1), found[1][2:])) + total
    kept_mass -= FREQUENT_LOSS * (seen - sum(found[1][2:2 + RARE]))
    unknown = max(1 - kept_mass / total, 1e-12) if total else 1.0

    def counts_of(rows: pa.Table, kind: int) -> np.ndarray:
        got = sorted((b, a) for k, b, a in zip(rows["kind"].to_pylist(), rows["bucket"].to_pylist(), rows["answer"].to_pylist()) if k == kind)
        return np.concatenate([from_planes(a, "i8") for _, a in got])

    def first_scores(rows: pa.Table, answers: pa.Table) -> pa.Table:
        """Everything but the backoff weights: those are asked for, with this block's share of each context's sums."""
        tokens = read(rows)
        words, pairs = counts_of(answers, 1) >> 1, counts_of(answers, 2)
        own, pairs = pairs & 1 > 0, pairs >> 1
        chance = np.where(words > 0, kept_counts(words, word_left) / max(total, 1), unknown)
        context = np.searchsorted(tokens.words, tokens.before)  # the start of a text occurs as often as the end
        start = tokens.before == START_OF_TEXT
        context[start] = np.searchsorted(tokens.words, END_OF_TEXT)
        often = words[context]
        first = tokens.at
        after = kept_counts(pairs, pair_left) / np.maximum(often[first], 1)
        log = np.where(pairs > 0, np.log10(np.maximum(after, 1e-300)), np.log10(chance[tokens.word[first]]))[tokens.pair]
        weighted = (pairs[tokens.pair] == 0) & (often > 0)  # a context never seen has a weight of one

        share = np.flatnonzero(own & (pairs > 0))
        keys, inverse = np.unique(np.concatenate([tokens.before[first[share]], tokens.before[weighted]]), return_inverse=True)
        sums = [np.bincount(inverse[:len(share)], v, minlength=len(keys)) for v in (after[share], chance[tokens.word[first[share]]])]
        asked = blocks.ask(rows["block"][0].as_py(), keys, blocks.by_bucket(keys, count), *sums)
        unseen = np.zeros(len(log), np.uint32)
        unseen[weighted] = inverse[len(share):] + 1
        base = np.log10((words[tokens.word] + 1) / (total + seen + 1))
        begins = np.r_[0, tokens.ends[:-1]]
        each = [np.add.reduceat(v, begins) for v in ((words[tokens.word] > 0).astype(np.int64), base, log)]
        out = pa.table({
            "block": rows["block"], "doc_id": rows["c0"], "training": rows["c1"], "n_tokens": pa.array(np.diff(tokens.ends, prepend=0)),
            "n_known": pa.array(each[0]), "base_score": pa.array(each[1]), "part": pa.array(each[2]),
            "unseen": pa.array([u[u > 0].tobytes() for u in np.split(unseen, tokens.ends[:-1])], pa.binary())})
        return pa.concat_tables([out, asked], promote_options="default").select(names)
    id_type = table.schema["doc_id"].dataType.simpleString()
    names = ["block", "doc_id", "training", "n_tokens", "n_known", "base_score", "part", "unseen", "bucket", "keys", "extra"]
    scored = parts.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        first_scores, f"block int, doc_id {id_type}, training boolean, {PARTIAL}, bucket int, keys binary, extra binary")
    scored = saved(scored, "scores")

    def add_weights(rows: pa.Table, answers: pa.Table) -> pa.Table:
        weight = np.log10(np.r_[1.0, blocks.answers(answers, 3, "f8")])
        score = [p + weight[np.frombuffer(u, np.uint32)].sum() for p, u in zip(rows["part"].to_pylist(), rows["unseen"].to_pylist())]
        return rows.select(["doc_id", "training", "n_tokens", "n_known", "base_score"]).append_column("score", pa.array(score, pa.float64()))
    told = blocks.answer(scored.where("keys is not null").select("block", "bucket", "keys", "extra"), 3, weights)
    out = scored.where("keys is null").drop("bucket", "keys", "extra").groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        add_weights, f"doc_id {id_type}, training boolean, n_tokens long, n_known long, base_score double, score double")
    return out.withColumn("train_tokens", F.lit(total).cast("long"))
