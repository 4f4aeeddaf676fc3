"""The corpus operators on small rows that the tests make up, odd ones among them, against plain Python."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import automaton, katz, line_dedup, minhash, packing, projections, quality, suffixes, tokens, toxicity, url_filter

SCHEMA = "doc_id long, text string, row string, block int"  # two names that the operators use themselves
WORDS = "the of and river stone window garden letter market winter silver bridge morning forest candle paper".split()


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def made_up_texts():
    r = random.Random(5)
    prose = lambda n: " ".join(r.choice(WORDS) + r.choice(["", "", "s", "ly"]) for _ in range(n))
    texts = [prose(r.randint(5, 120)) for _ in range(30)]
    passage = prose(25)
    texts += [texts[0], texts[0], texts[1] + " end", prose(20) + " " + passage, passage + "\n" + prose(9), None, "", " \t\n", "é" * 70,
              "a  b\n\nc \t d  ", "one", prose(30_000), "x " * 90, "<|endoftext|>   z"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "r", 1) for i, t in made_up_texts()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_against_all_strings(docs, empty):
    got = {r.row.doc_id: r for r in suffixes.remove_repeated_passages(docs).collect()}
    seen = set()
    for i, text in made_up_texts():
        raw = (text or "").encode()
        gone, new = np.zeros(len(raw), bool), set()
        for k in range(len(raw) - 49):
            if raw[k:k + 50] in seen:
                gone[k:k + 50] = True
            new.add(raw[k:k + 50])
        seen |= new
        assert bytes(got[i].kept) == np.frombuffer(raw, np.uint8)[~gone].tobytes()
        assert got[i].n_removed == gone.sum()
    assert suffixes.remove_repeated_passages(empty).count() == 0


def smallest_linked(sets, percent=85):
    """Each key's smallest reachable key, where links join sets that are similar enough."""
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root, before = {i: i for i in sets}, None
    while root != before:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_copies_against_all_pairs(docs, empty):
    sets = {}
    for i, text in made_up_texts():
        w = (text or "").lower().split(" ") if text and text.isascii() else (text or "").split()
        w = " ".join(w).split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = smallest_linked(sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_copies(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert minhash.near_copies(empty).count() == 0


def test_near_copies_in_a_family_that_its_smallest_id_does_not_link(spark):
    """Made-up versions of one text, most of them just above or just below the threshold."""
    r = random.Random(11)
    base = [r.choice(WORDS) + str(r.randint(0, 99)) for _ in range(300)]
    texts = []
    for _ in range(80):
        words = list(base)
        for at in r.sample(range(300), r.randint(2, 7)):
            words[at] = f"new{r.randint(0, 10 ** 9)}"
        texts.append(" ".join(words))
    root = smallest_linked({i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in enumerate(map(str.split, texts))})
    assert 5 < len(set(root.values())) < 75
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {x.doc_id: x.component_id for x in minhash.near_copies(docs).collect()} == root


def test_id_filter_loses_no_id(spark):
    rows, some = spark.range(20_000), spark.range(-50, 20_000, 50)
    found = {r.id for r in minhash.maybe_among(rows, some).collect()}
    assert found >= set(range(0, 20_000, 50)) and len(found) < 500
    assert minhash.maybe_among(rows, some.where("id is null")).isEmpty()


def test_line_runs(spark, empty):
    rows = [(1, "a\nb\nc\nd", "", 0), (2, "x\na\nb\nc\ny", "", 0), (3, None, "", 0), (4, "a\nb", "", 0), (5, "q\nq\nq\nq\nq", "", 0),
            (2, "x\na\nb\nc\ny", "", 0), (6, "\n\n\n\n", "", 0)]
    got = sorted((r.row.doc_id, r.n_removed, r.kept_text) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect() if r.row.doc_id != 3)
    assert got == [(1, 0, "a\nb\nc\nd"), (2, 3, "x\ny"), (2, 3, "x\ny"), (4, 0, "a\nb"), (5, 2, "q\nq\nq"), (6, 0, "\n\n\n\n")]
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_packing_covers_every_document_without_gaps(docs, empty):
    content = tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, content, 64).collect()
    encoder = tokens.ByteLevelEncoder.shared(content)
    for i, text in made_up_texts():
        ids = np.array([*(encoder.encode_odd(text) if text else []), 0], "<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in mine] == np.cumsum([0, *[r.length for r in mine]])[:-1].tolist() and sum(r.length for r in mine) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in mine)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places_in in places.values():
        at = 0
        for offset, length in sorted(places_in):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packing.pack_documents(empty, content).count() == 0


def test_automaton_against_the_tokenizers_library(docs):
    content = tokenizer("word_bpe_49k.json")
    library = automaton.WordEncoder.shared(content).tokenizer
    texts = dict(made_up_texts())
    for r in automaton.encode_and_decode(docs, content).collect():
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.decoded == library.decode(want, skip_special_tokens=False)
    r = random.Random(3)
    words = ["".join(r.choice("aabehinrt'!") for _ in range(r.randint(1, 30))) for _ in range(3000)]
    got = [x.tolist() for part in automaton.WordEncoder.shared(content).encode(pa.array(words)) for x in part]
    assert got == [e.ids for e in library.encode_batch(words, add_special_tokens=False)]


def test_long_words_with_a_regular_pattern_stay_apart():
    """Two words of 1024 letters whose sums of powers modulo 2 ** 64 are equal for every odd base."""
    one = "".join("ab"[bin(k).count("1") & 1] for k in range(1024))
    words = pa.array([one, one.translate(str.maketrans("ab", "ba"))])
    byte, word = tokens.ByteLevelEncoder.shared(tokenizer("byte_bpe_50k.json")), automaton.WordEncoder.shared(tokenizer("word_bpe_49k.json"))
    assert [x.tolist() for x in byte.encode(words)] == [byte.encode_odd(w).tolist() for w in words.to_pylist()]
    assert [x.tolist() for part in word.encode(words) for x in part] == [e.ids for e in word.tokenizer.encode_batch(words.to_pylist(), add_special_tokens=False)]
    (_, shingles, _), = minhash.shingle_hashes(words)
    assert shingles[0] != shingles[1]


def test_backoff_model_beats_word_counts(spark, empty):
    r = random.Random(9)
    phrases = [WORDS[k:k + 3] for k in range(14)]  # made up: a word tells much about the next
    rows = [(i, " ".join(w for _ in range(30) for w in r.choice(phrases)), "", 0) for i in range(60)] + [(60, None, "", 0), (61, "new words", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    rows = katz.score_texts(docs, docs.doc_id % 4 != 0).collect()
    held = [r for r in rows if not r.training]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held) and all(r.score < 0 for r in rows)
    left = katz.discounts([0, 100, 40, 20, 12, 8, 6])
    assert ((0 < left[1:]) & (left[1:] < 1)).all()
    assert katz.score_texts(empty, empty.doc_id > 0).count() == 0


def test_quality_counts_and_verdicts(spark, empty):
    good = " ".join(f"{a} {b}" for a in WORDS for b in WORDS[:9])
    rows = [(1, good, "", 0), (2, "a b c d e x a b c d e y z w v u", "", 0), (3, None, "", 0), (4, " ".join(w + "***" for w in good.split()), "", 0)]
    got = {r.row.doc_id: r for r in quality.quality_posterior(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[2].measures.n_repeat_words, got[2].measures.n_words, got[3].measures.n_words) == (10, 16, 0)
    assert [got[i].base_failed for i in (1, 2, 3)] == [False, True, True] and got[1].kept and not got[4].kept
    assert quality.quality_posterior(empty).count() == 0


def test_misspelt_terms():
    lexicon = toxicity.FuzzyLexicon(["dreadful", "awful", "mean", "rott*"])
    assert [lexicon.match(w) for w in ("dreadful", "draedful", "awfull", "aful", "rotten", "maen", "lawn")] == [1, 2, 2, 2, 1, 0, 0]


def test_vectors_against_all_pairs(spark):
    r = np.random.default_rng(2)
    x = r.standard_normal((120, 16))
    x[60:90] = x[:30] + 0.15 * r.standard_normal((30, 16))
    x[90:95] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [])]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r.vec_id: r for r in projections.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(120)] == links.tolist() and all(got[i].n_links == 0 and got[i].kept for i in (200, 201, 202, 203))


def test_longest_host_rule_wins(spark):
    urls = [("http://WWW.Example.com/en/1?x", "allow"), ("https://a.example.com/en/", "block"), ("http://b.com/q", "allow"), (None, "allow"), ("odd", "allow")]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    table = spark.createDataFrame([(u, v, None) for u, v in urls], "url string, want string, bad boolean")
    assert all(r.verdict == r.row.want for r in url_filter.judge_urls(table, table, rules).collect())


def test_toxic_texts_are_told_apart_by_learnt_words(spark, empty):
    """Made-up insults: learnt from labelled rows, found misspelt in others, and more of them always score higher."""
    r = random.Random(12)
    text = lambda bad: " ".join(r.choice(WORDS) for _ in range(40)) + "".join(f" {r.choice(['grobblefink', 'snarvelwort', 'plunderhock'])} you" for _ in range(bad))
    rows = [(k, text(k % 2 * 2), k % 2) for k in range(200)]
    more = [(1000, "the garden grobblefnik you", 0), (1001, "the garden", 0), (1002, None, 0), (1003, "", 0),
            *[(2000 + n, "river " + "snarvelwort " * n, 0) for n in (1, 3, 6, 50)]]
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t, _ in rows + more], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5], "doc_id long, toxic int")
    score = {x.doc_id: x.score for x in toxicity.score_toxicity(docs, labels).collect()}
    assert all((score[i] >= 0.5) == y for i, _, y in rows) and score[1000] >= 0.5 > score[1001] == score[1002] == score[1003]
    assert score[2001] < score[2003] < score[2006] <= score[2050]
    assert toxicity.score_toxicity(empty, labels).count() == 0
