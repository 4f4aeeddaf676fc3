"""Token files against the tokenizers library, on rows that the test makes up."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import tokenfiles
from tessera.llm.eliasfano import EliasFano


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 0], [5, 5, 9, 9, 1 << 40], list(range(1000)), [-(1 << 60), 0, 1 << 60], [3] * 700 + [10 ** 6]])
def test_elias_fano_gives_all_integers_back(values):
    packed = EliasFano(b"--------" + EliasFano.pack(np.array(values, np.int64)), 8)
    assert packed.values().tolist() == values == [packed[k] for k in range(len(values))]
    assert packed.size == len(EliasFano.pack(np.array(values, np.int64)))
    with pytest.raises(IndexError):
        packed[len(values)]


def test_words_cut_at_punctuation_get_the_ids_of_the_whole():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = tokenfiles.LibraryEncoder.shared(f.read())
    r = random.Random(4)
    letters = ["a", "S", "t", "'", "'s", ".", ",", "<", ">", "|", "=", "7", "é", "e\u0301", "\u0338", " ", "\n", "漢", "ll", "re", "<|endoftext|>", "\xa0", "İ", "Σ"]
    texts = ["".join(r.choice(letters) for _ in range(r.randint(0, 12))) for _ in range(5000)]
    for some in (texts, [t for t in texts if "<|" not in t]):
        got = [ids[a:b].tolist() for _, ids, cuts in encoder.encode(pa.array(some)) for a, b in zip(cuts, cuts[1:])]
        assert got == [e.ids for e in encoder.tokenizer.encode_batch(some, add_special_tokens=False)]


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 50_000))
    assert len(EliasFano.pack(ends)) * 8 < 50_000 * (np.log2(ends[-1] / 50_000) + 2.5)


def test_round_trip_through_files(spark, tmp_path):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    texts = ["The river\nand  the stone", None, "", " \t", "été <|endoftext|> 漢字", "word " * 5000, "The river", "a\x00b \x85c"]
    rows = [(k * 7 % 50 - 10, t, "x", 1) for k, t in enumerate(texts * 5)] + [(None, "no id", "x", 1), (None, None, "x", 1), (4, "again", "x", 1), (4, "again", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(4)
    path = str(tmp_path / "files")
    width = tokenfiles.write_token_files(docs, content, 2, path, part_tokens=3000)
    library = Tokenizer.from_str(content)
    want = sorted((i is not None, i or 0, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _, _ in rows)
    got = sorted(tokenfiles.read_token_files(spark, path, width).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [i if known else None for known, i, _ in want]
    assert sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()
    parts = sorted(tmp_path.glob("files/*/*/*.txt"), key=lambda p: int(p.parts[-3][5:]))
    flat = b"".join(p.read_bytes()[:2 * int(p.parent.name[7:])] for p in parts)
    assert len(parts) > 5
    assert np.frombuffer(flat, "<u2").tolist() == [i for r in got for i in np.frombuffer(r.ids, "<u4").tolist()]


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenfiles.write_token_files(empty, f.read(), 2, str(tmp_path / "none"))
    assert tokenfiles.read_token_files(spark, str(tmp_path / "none")).count() == 0
