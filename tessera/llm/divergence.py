"""How far each source's use of words is from the other sources of its language.

Every source and every language gives each common term a share, in billionths,
smoothed so that no share is zero. Sources are compared by the sum of
differences over all terms, and each gets the terms that it uses most above
its language's share.

Finding those terms doesn't need all shares in one place: a term that comes
behind another in the source's count, in the language's count and in the
alphabet can't rank before it, whatever the totals are. Each partition keeps
the terms with fewer than ``top`` such others (a skyband), skybands are merged
in the same way, and only what is left is ranked exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.llm.spans import find_words, hash_spans, slices

SMOOTHING = 5
BILLION = 1_000_000_000
BUFFER = 8192  # terms of one source that a task holds before it drops the dominated ones
MOST_HELD = 1_000_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Terms are runs of ASCII letters and of characters beyond ASCII; every other byte stands between them.
GAPS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def count_terms(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and ``docs`` documents of every term in every (lang, source)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple[str, str], int] = {}
            group = np.array([groups.setdefault(g, len(groups)) for g in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())])
            langs, sources = (pa.array([g[k] for g in groups], pa.string()) for k in (0, 1))
            for row, to, data, offsets in slices(batch.column(2)):
                data = LOWER[data]
                starts, ends, texts = find_words(data, offsets, GAPS) if len(data) else (np.zeros(0, int),) * 3
                if not len(starts):
                    continue
                found, first, term = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
                doc = np.repeat(np.arange(row, to), np.diff(texts))
                each, n = np.unique(doc * len(found) + term, return_counts=True)
                keys, at = np.unique(group[each // len(found)] * len(found) + each % len(found), return_inverse=True)
                raw = data.tobytes()
                words = pa.array([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(keys // len(found))), sources.take(pa.array(keys // len(found))), words.take(pa.array(keys % len(found))),
                     pa.array(np.bincount(at, n).astype(np.int64)), pa.array(np.bincount(at))], ["lang", "source", "term", "n", "docs"])
    counts = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def skyband(n: np.ndarray, lang_n: np.ndarray, terms: pa.Array, k: int) -> np.ndarray:
    """The places of terms that fewer than ``k`` others dominate: no lower ``n``, no higher ``lang_n``, earlier in UTF-8.

    Whatever dominates a term stands before it in the order below, and the
    first ``k`` to dominate it are in the skyband themselves, so a look at the
    terms kept so far and at the same stretch is enough.
    """
    alphabet = np.empty(len(n), np.int64)
    alphabet[pc.sort_indices(terms).to_numpy()] = np.arange(len(n))
    order = np.lexsort((alphabet, lang_n, -n))
    kept = order[:0]
    for first in range(0, len(order), 512):
        some = order[first:first + 512]
        others = np.concatenate([kept, some])
        dominated = ((n[others] >= n[some, None]) & (lang_n[others] <= lang_n[some, None]) & (alphabet[others] < alphabet[some, None])).sum(1)
        kept = np.concatenate([kept, some[dominated < k]])
    return kept


def skybands(counts: DataFrame, k: int) -> DataFrame:
    """Rows of (lang, source, term, n, lang_n) without those that ``k`` others of the same partition dominate."""
    names = ["lang", "source", "term", "n", "lang_n"]

    def cut(table: pa.Table) -> pa.Table:
        return table.take(pa.array(skyband(table["n"].to_numpy(), table["lang_n"].to_numpy(), table["term"].combine_chunks(), k)))

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], pa.Table] = {}
        for batch in batches:
            rows = defaultdict(list)
            for k, key in enumerate(zip(batch["lang"].to_pylist(), batch["source"].to_pylist())):
                rows[key].append(k)
            for key, own in rows.items():
                part = pa.Table.from_batches([batch.take(pa.array(own))])
                held[key] = pa.concat_tables([held[key], part]) if key in held else part
                if len(held[key]) > 2 * BUFFER:
                    held[key] = cut(held[key])
            if sum(map(len, held.values())) > MOST_HELD:  # a skyband of a part loses nothing, so it can go on at any time
                for table in held.values():
                    yield from cut(table).to_batches()
                held.clear()
        for table in held.values():
            yield from cut(table).to_batches()
    return counts.select(*names).mapInArrow(prune, "lang string, source string, term string, n long, lang_n long")


def share(n: Column | str, total: str, terms: str) -> Column:
    """1 + floor(10 ** 9 * (n + 5) / (total + 5 * terms)), in whole numbers throughout."""
    number = lambda c: c.cast("decimal(19,0)")
    top = F.lit(BILLION).cast("decimal(10,0)") * number((F.col(n) if isinstance(n, str) else n) + SMOOTHING)
    return 1 + F.call_function("div", top, number(F.col(total) + SMOOTHING * F.col(terms)))


def distances(counts: DataFrame, groups: DataFrame, rows_per_bucket: int = 200_000) -> DataFrame:
    """For each two sources of a language, the sum of differences of their shares over all its terms.

    Terms are dealt into buckets. Each works out all pairs of sources for its
    own terms, with the share of an absent term where a source lacks one.
    """
    buckets = max(1, -(-counts.count() // rows_per_bucket))
    known = groups.select("lang", "source", "total", "terms")
    shares = counts.join(known, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket"), "source", "term", share("n", "total", "terms").alias("p"))
    absent = known.where("terms > 0").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"),
                                             "source", share(F.lit(0), "total", "terms").alias("p"))

    def compare(rows: pa.Table, sources: pa.Table) -> pa.Table:
        names, terms = sources["source"].combine_chunks(), rows["term"].combine_chunks().dictionary_encode()
        of = pc.index_in(rows["source"].combine_chunks(), names).to_numpy()
        term, p = terms.indices.to_numpy(), rows["p"].to_numpy()
        sums, size = np.zeros((len(names), len(names)), np.int64), max(1, (4 << 20) // max(1, len(names)))
        for first in range(0, len(terms.dictionary), size):
            here = (term >= first) & (term < first + size)
            table = np.repeat(sources["p"].to_numpy()[:, None], min(size, len(terms.dictionary) - first), 1)
            table[of[here], term[here] - first] = p[here]
            for k in range(len(names)):
                sums[k] += np.abs(table - table[k]).sum(1)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.array(np.repeat(sources["lang"][0].as_py(), len(one)), pa.string()), "source": names.take(pa.array(one)),
                         "item": names.take(pa.array(other)), "value": sums[one, other]})
    found = shares.groupBy("lang", "bucket").cogroup(absent.groupBy("lang", "bucket")).applyInArrow(
        compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Compare the sources of each language by the terms that ``least_docs`` of its documents have.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1 for each source and part, highest value first, then ``item`` by
    UTF-8). Part ``pair`` has every other source of the language with the sum
    of differences; part ``term`` the ``top`` terms whose share in the source
    is furthest above the language's. Null texts, languages and sources count
    as ''. Repeated rows count each time. A source without terms is compared
    like any other; a language without common terms has differences of 0. An
    empty table gives no rows.
    """
    named = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    term = Window.partitionBy("lang", "term")
    counts = count_terms(named).select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("in_docs"),
        (F.col("source") == F.min("source").over(term)).cast("int").alias("first")).where(F.col("in_docs") >= least_docs)
    counts = saved(counts, "terms")
    in_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("first").alias("terms"))
    groups = saved(named.select("lang", "source").distinct().join(in_source, ["lang", "source"], "left").join(in_lang, "lang", "left").na.fill(
        0, ["total", "lang_total", "terms"]), "groups")

    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = others.join(distances(counts, groups), ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    merged = skybands(skybands(counts, top).repartition("lang", "source"), top)
    above = share("n", "total", "terms") - share("lang_n", "lang_total", "terms")
    terms = merged.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.where("value > 0").select("*", rank).where(F.col("rank") <= top))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
found AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
grid AS (SELECT lang, source, term, lang_n, coalesce(n, 0) AS n FROM sources JOIN kept USING (lang) LEFT JOIN found USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, n,
           1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER s + 5 * count(*) OVER s)::HUGEINT AS p,
           1 + (1000000000::HUGEINT * (lang_n + 5)) // (sum(lang_n) OVER s + 5 * count(*) OVER s)::HUGEINT AS q
    FROM grid WINDOW s AS (PARTITION BY lang, source)),
apart AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN apart ON apart.lang = a.lang AND apart.source = a.source AND apart.item = b.source
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
