"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton accepts exactly those token sequences that applying the merges
in order gives. It starts with one state that every letter leads back to. Each
merge (a, b) then adds a gadget: after a, b can no longer follow, and wherever
a and then b could be read, an arc labelled ab is added, which leads where b
led. All arcs with one label lead to one state, so the state after a token is
a copy of another token's state as it was when the token was made, less the
arcs removed since. Stored this way, tens of thousands of merges take one small
table each, and whether an arc exists is read off a few of them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.spans import find_words, slices, spread
from tessera.llm.tokens import Store, byte_letters

END = "\n"  # stands for the mark of a word's end; no letter of a byte-level vocabulary is a line feed
LATEST = 1 << 60
ASCII_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class MergeAutomaton:
    """Compiled merges; ``vocabulary`` maps tokens (with END for a word's end) to ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = vocabulary
        self.reach: dict[str, int] = {}  # the longest token that begins with these three letters
        for token in vocabulary:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 2))
        size = max(vocabulary.values()) + 1
        self.made, self.left, self.right = [0] * size, [-1] * size, [-1] * size
        self.removed: list[dict[int, int]] = [{} for _ in range(size)]
        for time, (a, b) in enumerate(merges, 1):
            first, second, both = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.removed[first].setdefault(second, time)
            self.made[both], self.left[both], self.right[both] = time, first, second
        self.arcs: dict[int, bool] = {}

    def follows(self, state: int, label: int) -> bool:
        """Whether an arc with this label leaves the state after the token ``state``."""
        key = state << 32 | label
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) > 400_000:
                self.arcs.clear()
            known = self.arcs[key] = self._follows(state, label)
        return known

    def _follows(self, state: int, label: int) -> bool:
        made, before = self.made, LATEST
        while True:
            if self.removed[state].get(label, LATEST) < before:
                return False
            if made[label] < made[state]:  # the arc is older than the state, which copied it or not
                state, before = self.right[state], made[state]
            elif made[label] == 0:
                return True
            elif self.left[label] == self.right[label] == state:  # a, a, a merges from the left
                return False
            else:  # the arc was added where the label's first part could be read
                label, before = self.left[label], made[label]

    def encode(self, word: str) -> list[int]:
        """The ids of one word, which ends with END: the only path whose labels spell it.

        The path to each position is unique, so a position that proved a dead
        end once is one for good.
        """
        size, ids, reach, follows = len(word), self.ids, self.reach, self.follows
        path, lengths, dead = [], [], set()
        at, most = 0, LATEST
        while at < size:
            length = min(most, size - at, reach.get(word[at:at + 3], 2))
            while length:
                label = ids.get(word[at:at + length])
                if label is not None and at + length not in dead and (not path or follows(path[-1], label)):
                    break
                length -= 1
            if length:
                path.append(label)
                lengths.append(length)
                at, most = at + length, LATEST
            else:
                dead.add(at)
                path.pop()
                most = lengths.pop()
                at, most = at - most, most - 1
        return path


class WordEncoder:
    """Splits texts as a tokenizers JSON file with word ends says, encodes by automaton and decodes by arc labels."""

    _shared: dict[str, WordEncoder] = {}

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        spec = json.loads(content)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        short = lambda token: token[:-len(suffix)] + END if token.endswith(suffix) else token
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.automaton = MergeAutomaton({short(t): i for t, i in model["vocab"].items() if t not in self.special},
                                        [(short(a), short(b)) for a, b in merges])
        self.letters = {b: c for c, b in byte_letters().items()}
        self.tokenizer = Tokenizer.from_str(content)
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.store = Store(self.encode_new)

    @classmethod
    def shared(cls, content: str) -> WordEncoder:
        """One encoder for each Python worker and vocabulary."""
        if content not in cls._shared:
            cls._shared[content] = cls(content)
        return cls._shared[content]

    def split(self, word: str) -> list[str]:
        """The pieces of a run without white space, normalised, in the vocabulary's letters."""
        if word.isascii() and word.isprintable():
            return ASCII_WORDS.findall(word.lower())
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))]

    def encode_new(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes, encode = [], np.zeros(len(words), np.int64), self.automaton.encode
        for k, raw in enumerate(words):
            word, before = raw.decode(), len(ids)
            for part in self.marks.split(word) if self.marks and "|" in word else (word,):
                if part in self.special:
                    ids.append(self.special[part])
                elif part:
                    for piece in self.split(part):
                        ids += encode(piece + END)
            sizes[k] = len(ids) - before
        return np.array(ids, np.uint32), sizes

    def encode(self, column: pa.Array) -> Iterator[list[np.ndarray]]:
        """The ids of each text, for slices of a column; none for a null."""
        for row, to, data, offsets in slices(column):
            starts, ends, texts = find_words(data, offsets)
            if not len(starts):
                yield [np.zeros(0, np.uint32)] * (to - row)
                continue
            at, size = self.store.lookup(data, starts, ends)
            ids = self.store.values[spread(at, size)]
            cuts = np.r_[0, np.cumsum(size)][texts]
            yield [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the arcs, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


def encode_and_decode(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit integers)
    and ``decoded``. ``tokenizer`` is the content of a tokenizers JSON file
    with byte-level letters and word ends. Null and empty texts have no tokens;
    repeated rows get equal results.
    """
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer)
        for batch in batches:
            row = 0
            for ids in encoder.encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(ids)), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array([encoder.decode(x) for x in ids], pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"])
                row += len(ids)
    return docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`")).mapInArrow(
        both, "doc_id long, n_tokens long, ids binary, decoded string")
