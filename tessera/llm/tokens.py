"""Encoding whole texts with a store of the words already encoded.

Most of a corpus is words seen before. Texts are cut into words, the words of
a few megabytes are reduced to distinct ones by their hashes, and only new
ones are encoded; ids of whole texts are then gathered from the store.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.spans import EXACT, SPACE, hash_spans, slices, spread

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WIDE_SPACE = "[\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


class Store:
    """Distinct words by hash, with a run of values for each. A full store is emptied; results never change by it."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = 1_500_000):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.hashes, self.at, self.size, self.values = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, where its values begin in ``values`` and how many there are."""
        found, first, inverse = np.unique(hash_spans(data, starts, ends, EXACT), return_index=True, return_inverse=True)
        if len(self.hashes) > self.most:
            self.clear()
        at = np.searchsorted(self.hashes, found)
        new = np.flatnonzero((at == len(self.hashes)) | (self.hashes[np.minimum(at, len(self.hashes) - 1)] != found) if len(self.hashes) else np.ones(len(found), bool))
        if len(new):
            raw = data.tobytes()
            values, sizes = self.encode([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            begin = len(self.values) + np.cumsum(sizes) - sizes
            self.values = np.concatenate([self.values, values.astype(np.uint32)])
            self.hashes, self.at, self.size = (np.insert(old, at[new], add) for old, add in ((self.hashes, found[new]), (self.at, begin), (self.size, sizes)))
            at = np.searchsorted(self.hashes, found)
        return self.at[at][inverse], self.size[at][inverse]


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in byte-level vocabularies: visible Latin-1 characters stand for
    themselves, the others for the code points from 256 on, in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {chr(b if b in visible else next(hidden)): b for b in range(256)}


class ByteLevelEncoder:
    """Ids of whole texts for a byte-level vocabulary in a tokenizers JSON file, given as its content."""

    _shared: dict[str, ByteLevelEncoder] = {}

    def __init__(self, content: str):
        import tiktoken
        self.content, self.full = content, None
        spec = json.loads(content)
        letters = byte_letters()
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = special
        ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        merged = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][a + b] for a, b in merged]
        if order != sorted(order):
            raise ValueError("this vocabulary doesn't number its tokens in the order of their merges")
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        for word, i in ranks.items():
            self.width[i] = len(word)
        self.store = Store(self.encode_new)

    @classmethod
    def shared(cls, content: str) -> ByteLevelEncoder:
        """One encoder for each Python worker and vocabulary."""
        if content not in cls._shared:
            cls._shared[content] = cls(content)
        return cls._shared[content]

    def encode_new(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Words that begin with a space can stand in one text: each begins a new token there. Others go one by one."""
        sizes, parts = np.zeros(len(words), np.int64), [np.zeros(0, np.uint32)] * len(words)
        spaced = [k for k, w in enumerate(words) if w[0] == 32 and len(w) > 1 and not SPACE[w[1]]]
        for k in set(range(len(words))) - set(spaced):
            parts[k] = np.array(self.words.encode_ordinary(words[k].decode()), np.uint32)
        for first in range(0, len(spaced), 50_000):
            some = spaced[first:first + 50_000]
            ids = np.array(self.words.encode_ordinary(b"".join(words[k] for k in some).decode()), np.uint32)
            cuts = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(words[k]) for k in some])) + 1
            for k, part in zip(some, np.split(ids, cuts[:-1])):
                parts[k] = part
        sizes[:] = [len(p) for p in parts]
        return np.concatenate(parts), sizes

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of an Arrow column, as the tokenizers library gives them; none for a null."""
        odd = pc.match_substring_regex(column, WIDE_SPACE)
        for word in self.special:
            odd = pc.or_(odd, pc.match_substring(column, word))
        odd = odd.fill_null(False).to_numpy(zero_copy_only=False)
        for row, to, data, offsets in slices(column):
            if not len(data):
                yield from [np.zeros(0, np.uint32)] * (to - row)
                continue
            space = SPACE[data]
            before, after = np.r_[False, space[:-1]], np.r_[space[1:], True]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            after[inner[inner > 0] - 1] = True
            begins = space & (~before | ~after) | ~space & before & (np.r_[np.uint8(0), data[:-1]] != 32)
            begins[inner] = True
            starts = np.flatnonzero(begins)
            at, size = self.store.lookup(data, starts, np.r_[starts[1:], len(data)])
            ids = self.store.values[spread(at, size)]
            ends = np.r_[0, np.cumsum(size)][np.searchsorted(starts, offsets)]
            for k in range(to - row):
                yield self.encode_odd(column[row + k].as_py()) if odd[row + k] else ids[ends[k]:ends[k + 1]]

    def encode_odd(self, text: str) -> np.ndarray:
        """Texts with special tokens or wide spaces, whose white space may not be cut as above."""
        if self.full is None:
            from tokenizers import Tokenizer
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self.full = Tokenizer.from_str(self.content)
            self.full.no_truncation()
            self.full.no_padding()
        return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)
