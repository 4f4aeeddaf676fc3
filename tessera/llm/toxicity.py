"""Toxicity by a learnt lexicon that also catches misspelt terms.

Terms that mark toxic documents are learnt from labelled rows. They form a
trie; its intersection with Levenshtein automata, made deterministic as words
need it, reads a word once and says whether it is a term, begins with a marked
stem, or is a term with an error. The words around a hit tell quotation and
report from abuse, and a small logistic model weighs the three kinds of hits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.llm.spans import find_words, slices, spread
from tessera.llm.tokens import Store

STEMS = (4, 5)
AROUND = 4  # words on each side that can make a hit a quotation
QUOTES = "\"'“”„«»‘’‹›"
REPORTING = {"said", "called", "quoted", "wrote", "word", "term", "slur", "insult", "quote"}
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
TERM, MISSPELT, QUOTING = 1, 2, 4
#: Prior means of the logistic weights: intercept, terms, misspelt terms, quoted hits. Data outweigh them quickly.
PRIOR = np.array([-3.0, 4.0, 3.5, 0.5])


class FuzzyLexicon:
    """Terms (and stems, written ``stem*``) with the errors that their length allows."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed, self.most = [-1], [0]
        self.stem: set[int] = set()
        for term in terms:
            word, node = term.rstrip("*"), 0
            errors = 0 if term.endswith("*") or len(word) < 5 else 1 if len(word) < 9 else 2
            for letter in word:
                self.most[node] = max(self.most[node], errors)
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                    self.most.append(0)
                node = self.children[node][letter]
            self.most[node] = max(self.most[node], errors)
            if term.endswith("*"):
                self.stem.add(node)
            self.allowed[node] = max(self.allowed[node], errors)
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.arcs: list[dict[str, int]] = []
        self.result: list[int] = []
        self.start = self.state({(0, 0, "")})

    def state(self, members: set[tuple[int, int, str]]) -> int:
        """The number of a set of (trie node, errors, letter owed by a swap), letters left out of the text included."""
        todo = list(members)
        while todo:
            node, errors, owed = todo.pop()
            if not owed and errors < self.most[node]:
                for child in self.children[node].values():
                    if errors < self.most[child] and (child, errors + 1, "") not in members:
                        members.add((child, errors + 1, ""))
                        todo.append((child, errors + 1, ""))
        key = frozenset(members)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.arcs.append({})
            hits = [e for n, e, owed in key if not owed and self.allowed[n] >= e and n not in self.stem]
            self.result.append(0 if not hits else MISSPELT if min(hits) else TERM)
        return self.states[key]

    def step(self, state: int, letter: str) -> int:
        """The state after one more letter; -1 if no term is left, -2 after a stem."""
        after = set()
        for node, errors, owed in self.sets[state]:
            if owed:
                if owed == letter:
                    after.add((node, errors, ""))
                continue
            children, more = self.children[node], errors + 1
            if letter in children:
                if not errors and children[letter] in self.stem:
                    self.arcs[state][letter] = -2
                    return -2
                after.add((children[letter], errors, ""))
            if more <= self.most[node]:
                after.add((node, more, ""))
                for other, child in children.items():
                    if more <= self.most[child]:
                        after.add((child, more, ""))
                        if letter != other and letter in self.children[child]:
                            after.add((self.children[child][letter], more, other))
        self.arcs[state][letter] = found = self.state(after) if after else -1
        return found

    def match(self, word: str) -> int:
        """TERM, MISSPELT or 0 for a lower-cased word."""
        state, arcs = self.start, self.arcs
        for letter in word:
            state = arcs[state].get(letter) if letter in arcs[state] else self.step(state, letter)
            if state < 0:
                return TERM if state == -2 else 0
        return self.result[state]


def learn_lexicon(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> list[str]:
    """Words and stems that stand in toxic documents and hardly ever in others.

    Chosen one after the other: the next is the one that adds most to the
    toxic documents, where a document counts half as much for each hit that it
    has already. Words that only come along in copies of one text add nothing.
    """
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), "[^\\p{L}]+"))
    long = F.filter(words, lambda w: F.length(w) >= 3)
    stems = [F.transform(F.filter(long, lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS]
    rows = saved(labelled.select(F.col(f"`{toxic}`").cast("int").alias("toxic"), F.xxhash64(F.col(f"`{text}`")).alias("text"),
                                 F.array_distinct(F.concat(long, *stems)).alias("terms")).dropDuplicates(["text"]), "labelled")
    n = rows.where("toxic = 1").count()
    marks = (rows.select("toxic", F.explode("terms").alias("term")).groupBy("term")
             .agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
             .where((F.col("bad") >= max(3, n // 200)) & (F.col("bad") >= 0.97 * F.col("all"))))
    found = (rows.where("toxic = 1").select("text", F.explode("terms").alias("term")).join(F.broadcast(marks), "term")
             .groupBy("text").agg(F.collect_list("term").alias("terms")).collect())  # bounded by the labelled rows used
    having = defaultdict(list)
    for k, row in enumerate(found):
        for term in row["terms"]:
            having[term].append(k)
    worth, chosen = np.ones(len(found)), []
    having = {t: np.array(v) for t, v in having.items()}
    while having:
        term = max(having, key=lambda t: (round(worth[having[t]].sum(), 6), not t.endswith("*"), t))
        if worth[having[term]].sum() < max(1.5, 0.005 * n):
            break
        worth[having.pop(term)] /= 2
        chosen.append(term)
    return chosen


def count_hits(docs: DataFrame, terms: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every whole text: ``terms``, ``misspelt`` and ``quoted`` hits."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        edge = re.compile(r"^[\W_]+|[\W_]+$")

        def judge(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            out = np.zeros(len(words), np.uint32)
            for k, raw in enumerate(words):
                word = raw.decode().lower()
                bare = word if word.isalpha() else edge.sub("", word)
                hit = lexicon.match(bare)
                if not hit and not bare.isalpha() and lexicon.match(word.translate(LOOKALIKES).strip("\"'.,;:()*_-")):
                    hit = MISSPELT
                out[k] = hit | QUOTING * (word[0] in QUOTES or word[-1] in QUOTES or bare in REPORTING)
            return out, np.ones(len(words), np.int64)
        store = Store(judge)
        for batch in batches:
            for row, to, data, offsets in slices(batch.column(1)):
                starts, ends, texts = find_words(data, offsets)
                found = np.zeros((3, to - row), np.int64)
                if len(starts):
                    at, size = store.lookup(data, starts, ends)
                    flags = store.values[spread(at, size)]
                    hits = np.flatnonzero(flags & (TERM | MISSPELT))
                    doc = np.searchsorted(texts, hits, "right") - 1
                    quoting = np.r_[0, np.cumsum(flags & QUOTING > 0)]
                    low, high = np.maximum(hits - AROUND, texts[doc]), np.minimum(hits + AROUND + 1, texts[doc + 1])
                    quoted = quoting[high] > quoting[low]
                    for k, of in enumerate((~quoted & (flags[hits] & TERM > 0), ~quoted & (flags[hits] & TERM == 0), quoted)):
                        found[k] = np.bincount(doc[of], minlength=to - row)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, to - row), *map(pa.array, found)], ["doc_id", "terms", "misspelt", "quoted"])
    return docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`")).mapInArrow(
        count, "doc_id long, terms long, misspelt long, quoted long")


def fit_weights(patterns: list[tuple[tuple[int, ...], int, int]]) -> np.ndarray:
    """Logistic weights from counted (hits, rows, toxic rows), around PRIOR, by Newton steps."""
    weights = PRIOR.copy()
    if not patterns:
        return weights
    x = np.array([[1, *p] for p, _, _ in patterns], float)
    n, bad = (np.array([p[k] for p in patterns], float) for k in (1, 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(4), x.T @ (bad - n * p) - (weights - PRIOR))
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   labelled_rows: int = 20_000) -> DataFrame:
    """Score every whole text: ``doc_id``, hits of each kind and ``score``, the probability that it is toxic.

    ``labels`` (``doc_id``, ``toxic``) are the rows to learn from; the lexicon
    uses ``labelled_rows`` of them at most, drawn by hash, the weights all.
    Every further hit of a kind counts, each less than the one before. An empty
    table gives no rows. Null and empty
    texts have no hits and get the lowest score. Without labels the lexicon is
    empty. Repeated rows get equal scores.
    """
    known = labels.where(F.col(f"`{doc_id}`").isNotNull() & F.col(f"`{toxic}`").isNotNull()).select(
        F.col(f"`{doc_id}`").alias("id"), F.col(f"`{toxic}`").alias("toxic")).dropDuplicates(["id"])
    some = known.orderBy(F.xxhash64("id"), "id").limit(labelled_rows)
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")).join(F.broadcast(some), "id")
    counted = saved(count_hits(docs, learn_lexicon(texts), doc_id, text), "hits")
    kinds = ("terms", "misspelt", "quoted")
    # Half steps of the logarithm: 1, 1.5, 2, 2.5 ... for 1, 2, 3, 5 ... hits, so few patterns differ.
    strength = lambda k: F.round(2 * F.log2(1 + F.col(k))) / 2
    few = [strength(k).alias(k) for k in kinds]
    patterns = (counted.select("doc_id", *few).join(known, F.col("doc_id") == F.col("id")).groupBy(*kinds)
                .agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).collect())
    weights = fit_weights([(tuple(r[k] for k in kinds), r["n"], r["bad"]) for r in patterns])
    odds = F.lit(float(weights[0]))
    for kind, weight in zip(kinds, weights[1:]):
        odds = odds + strength(kind) * F.lit(float(weight))
    return counted.withColumn("score", 1 / (1 + F.exp(-odds)))
