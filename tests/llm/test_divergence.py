"""Differences of sources against SQL, and skybands against all pairs of terms."""

import os

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import divergence, queries
from tests.oracle import assert_matches_sql, assert_same_rows, duck_frame

KEY = ["lang", "source", "part", "rank"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_matches_sql(queries.source_divergence(spark, path), divergence.SOURCE_DIVERGENCE_SQL, path, KEY, rtol=0, atol=0)


def test_small_rows_with_nulls_ties_and_sources_without_terms(spark, tmp_path):
    rows = [("Same same\tother", "en", s, 1) for s in "abc" for _ in range(12)] + [("été 漢字 same", "en", None, 1)] * 31
    rows += [(None, "en", "empty", 1), ("", None, None, 1), ("rare", None, "x", 1), ("1 2 3", "de", "only", 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term int").repartition(3)
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    (part,) = (tmp_path / "documents.parquet").glob("*.parquet")
    os.makedirs(tmp_path / "sql")
    os.link(part, tmp_path / "sql/documents.parquet")
    got = divergence.audit_sources(docs)
    assert_same_rows(got.toPandas(), duck_frame(divergence.SOURCE_DIVERGENCE_SQL, str(tmp_path / "sql")), KEY, rtol=0, atol=0)
    assert divergence.audit_sources(docs.where("text = 'no such text'")).count() == 0


def test_skyband_against_all_pairs():
    r = np.random.default_rng(6)
    n, lang_n, terms = r.integers(1, 40, 1500), r.integers(40, 90, 1500), r.permutation(1500).astype(str)
    want = {k for k in range(1500) if ((n >= n[k]) & (lang_n <= lang_n[k]) & (terms < terms[k])).sum() < 7}
    assert set(divergence.skyband(n, lang_n, pa.array(terms.tolist()), 7).tolist()) == want
    assert len(want) < 500
