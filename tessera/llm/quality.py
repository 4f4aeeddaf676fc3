"""Quality rules that vote, combined by weak supervision.

Each rule looks at one property of a text and votes *good*, *bad* or
abstains. No labels are used: expectation-maximisation estimates, from how the
rules agree with each other, how often each rule votes either way on good and
on bad documents, and the posterior probability of *good* decides. The
estimation reads only the counts of each combination of votes, at most
3 ** (number of rules) rows, so it costs the same for any corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved, words

WINDOW = 5  # words in a window that counts as repeated when found twice
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"


def text_measures(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Return ``row`` (the columns named in ``keep``, or all) and a struct ``measures`` of each whole text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_lines``, lines with a word; ``n_dup_lines``, such
    lines equal to an earlier one; ``n_repeat_words``, words in windows of
    five words found twice or more, the first included; ``n_capitals``,
    letters A-Z. A null text counts as empty: every count is 0.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row")
    df = docs.select(row, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("t"))
    df = df.select("row", "t", F.transform(words(F.col("t")), lambda w: F.xxhash64(w)).alias("h"),
                   F.filter(F.split("t", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"))
    # Hashes of runs of two, four and five words; a run of five repeats only where one of four does.
    shifted = lambda c, by: F.slice(c, F.lit(by + 1), F.greatest(F.size(c) - by, F.lit(0)))
    joint = lambda a, b: F.filter(F.zip_with(a, b, lambda x, y: F.when(y.isNotNull(), F.xxhash64(x, y))), lambda x: x.isNotNull())
    df = df.withColumn("two", F.zip_with("h", shifted("h", 1), lambda x, y: F.xxhash64(x, y)))
    df = df.withColumn("four", F.zip_with("two", shifted("two", 2), lambda x, y: F.xxhash64(x, y)))
    df = df.withColumn("wins", F.when(F.size("four") > F.size(F.array_distinct("four")), joint("four", shifted("h", 4))))
    # Only texts with a repeated window sort their windows to find where these start.
    df = df.withColumn("sorted", F.when(F.size("wins") > F.size(F.array_distinct("wins")), F.array_sort(
        F.transform("wins", lambda x, i: F.struct(x.alias("w"), i.alias("i"))))))
    twin = lambda x, k: (F.get("sorted", k - 1)["w"] == x["w"]) | (F.get("sorted", k + 1)["w"] == x["w"])
    pairs = F.transform("sorted", lambda x, k: F.when(F.coalesce(twin(x, k), F.lit(False)), x["i"]))
    df = df.withColumn("starts", F.array_sort(F.array_compact(pairs)))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])
    one_line = F.regexp_replace("t", "[\\x09-\\x0D]", " ")
    measures = F.struct(
        F.size("h").cast("long").alias("n_words"),
        F.length(F.replace(one_line, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.regexp_count("t", F.lit("[A-Z]")).cast("long").alias("n_capitals"))
    return df.select("row", measures.alias("measures"))


def _vote(bad: Column, good: Column | None = None) -> Column:
    vote = F.when(bad, F.lit(-1))
    return (vote if good is None else vote.when(good, F.lit(1))).otherwise(F.lit(0))


def rule_votes(m: Column) -> dict[str, Column]:
    """The rules: -1 votes bad, 1 votes good, 0 abstains. ``m`` is the struct of measures.

    Rules that look for one defect say nothing about texts without it.
    """
    n, lines, chars = (F.greatest(m[c], F.lit(1)) for c in ("n_words", "n_lines", "word_chars"))
    return {
        "symbols": _vote(m["n_symbols"] > 0.05 * n),
        "capitals": _vote(m["n_capitals"] > 0.4 * chars),
        "repeated_words": _vote(100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * n),
        "repeated_lines": _vote((m["n_dup_lines"] > 0.3 * lines) & (lines > 2)),
        "word_length": _vote((chars < 2 * n) | (chars > 15 * n)),
        "prose": _vote(m["n_words"] < MIN_WORDS, (m["n_symbols"] <= 0.02 * n) & (m["n_capitals"] <= 0.2 * chars)
                       & (100 * m["n_repeat_words"] <= 5 * n)),
    }


def estimate_rules(patterns: list[tuple[tuple[int, ...], int]], iterations: int = 200) -> tuple[float, list[dict]]:
    """Expectation-maximisation over counted vote patterns.

    Returns the share of good documents and, for each rule, the probability of
    each vote given a good (1) or a bad (0) document. It starts from "bad if
    any rule says so"; every table carries a small prior that a rule is right
    more often than wrong, which also settles an empty or uniform corpus.
    """
    total = sum(n for _, n in patterns)
    prior = 0.01 * total + 1
    post = [0.05 if -1 in p else 0.95 for p, _ in patterns]
    good, tables = 0.9, []
    for _ in range(iterations):
        mass = [sum(n * (q if c else 1 - q) for (_, n), q in zip(patterns, post)) for c in (0, 1)]
        good = (mass[1] + 0.9 * prior) / (total + prior)
        tables = []
        for r in range(len(patterns[0][0]) if patterns else len(rule_names())):
            t = {}
            for c in (0, 1):
                for v in (-1, 0, 1):
                    seen = sum(n * (q if c else 1 - q) for (p, n), q in zip(patterns, post) if p[r] == v)
                    share = 0.5 if v == 0 else 0.49 if (v == 1) == bool(c) else 0.01
                    t[c, v] = (seen + prior * share) / (mass[c] + prior)
            tables.append(t)
        new = [posterior(p, good, tables) for p, _ in patterns]
        moved = max((abs(a - b) for a, b in zip(new, post)), default=0)
        post = new
        if moved < 1e-9:
            break
    return good, tables


def rule_names() -> list[str]:
    return ["symbols", "capitals", "repeated_words", "repeated_lines", "word_length", "prose"]


def posterior(pattern: tuple[int, ...], good: float, tables: list[dict]) -> float:
    """Probability that a document with these votes is good; a rule that abstains doesn't count."""
    odds = math.log(good / (1 - good)) + sum(math.log(t[1, v] / t[0, v]) for v, t in zip(pattern, tables) if v)
    return 1 / (1 + math.exp(-max(-700, min(700, odds))))


def quality_posterior(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Return ``row``, ``measures``, ``base_failed``, ``quality`` (posterior probability of good) and ``kept``.

    A document is rejected if it has under 10 words, if over 20% of its words
    lie in repeated windows, or if its posterior is below one half. ``row``
    holds the columns named in ``keep`` (all by default), so names cannot
    clash. Null and empty texts have no words and are rejected. Repeated rows
    get equal results. An empty table stays empty. The measured rows are
    written to the shared checkpoint folder once, so texts are read once.
    """
    measured = saved(text_measures(docs, text, keep), "quality")
    votes = rule_votes(F.col("measures"))
    counted = measured.groupBy(*[v.alias(k) for k, v in votes.items()]).count()
    patterns = [(tuple(r[k] for k in votes), r["count"]) for r in counted.collect()]  # at most 3 ** 6 rows
    good, tables = estimate_rules(patterns)
    odds = F.lit(math.log(good / (1 - good)))
    for t, vote in zip(tables, votes.values()):
        odds = odds + F.when(vote == 1, F.lit(math.log(t[1, 1] / t[0, 1]))).when(
            vote == -1, F.lit(math.log(t[1, -1] / t[0, -1]))).otherwise(F.lit(0.0))
    m = F.col("measures")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    out = measured.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-odds)))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
