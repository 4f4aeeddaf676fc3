"""Operators on small tables built here, including missing values, ties,
zero denominators and empty input."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.functions import dates as D
from tessera.functions import strings as S
from tessera.functions.distributions import norm_ppf, norm_ppf_col, t_ppf, t_sf2
from tessera.operators import joins, quantiles, reshape, summaries, verbs
from tessera.plans import flights
from tessera.sources.files import clean_names, repair_names, sequence_table


def test_composite_join_row_counts(spark):
    emp = spark.createDataFrame([(1, 10, 101), (2, 20, 102), (3, 10, 101), (4, 10, 101), (5, 40, 104), (6, 50, 105)],
                                "id int, dept int, branch int")
    dep = spark.createDataFrame([(10, 101), (20, 102), (30, 103), (40, 104)], "dept int, branch int")
    counts = {h: joins.join(emp, dep, ["dept", "branch"], h).count() for h in ("inner", "left", "right", "full")}
    assert counts == {"inner": 5, "left": 6, "right": 6, "full": 7}


def test_null_keys_match_only_when_asked(spark):
    a = spark.createDataFrame([(None, 1), ("k", 2)], "key string, a int")
    b = spark.createDataFrame([(None, 3), ("k", 4)], "key string, b int")
    assert joins.inner_join(a, b, "key").count() == 1
    assert joins.inner_join(a, b, "key", na_matches=True).count() == 2


def test_join_suffixes_and_audit(spark):
    x = spark.createDataFrame([(1, 2000), (2, 2001), (9, 1999)], "k int, year int")
    y = spark.createDataFrame([(1, 1990), (1, 1991), (3, 1980)], "k int, year int")
    j = joins.inner_join(x, y, "k")
    assert j.columns == ["k", "year_x", "year_y"] and j.count() == 2
    audit = {r.join_type: r for r in joins.join_audit(x, y, "k", "k").collect()}
    assert (audit["inner"].total_rows, audit["left"].total_rows, audit["right"].total_rows, audit["full"].total_rows) == (2, 4, 3, 5)


def test_grouped_summary_and_missing_rules(spark):
    df = spark.createDataFrame([("A", 10.0), ("A", 15.0), ("A", 30.0), ("B", 20.0), ("B", 25.0), ("C", None)], "g string, x double")
    means = {r.g: r.mean_x for r in summaries.mean_by(df, "x", ["g"]).collect()}
    meds = {r.g: r.median for r in summaries.median_by(df, "x", ["g"]).collect()}
    assert means["A"] == pytest.approx(18.3333333) and meds["A"] == 15.0 and meds["B"] == 22.5
    sums = {r.g: r.sum_x for r in summaries.sum_by(df, "x", ["g"]).collect()}
    assert sums["C"] == 0
    strict = {r.g: r.sum_x for r in summaries.sum_by(df.union(spark.createDataFrame([("A", None)], df.schema)), "x", ["g"], na_rm=False).collect()}
    assert strict["A"] is None and strict["B"] == 45
    nd = df.agg(summaries.n_distinct("x").alias("d")).first().d
    assert nd == 6


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    vals = np.round(rng.normal(size=5000), 2)  # many ties
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(vals)], "g int, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]
    q = quantiles.exact_quantiles(df, "v", probs, ["g"]).collect()
    for r in q:
        expect = np.quantile(vals[np.arange(len(vals)) % 3 == r.g], probs)
        got = [r[f"q_{str(p).replace('.', '_')}"] for p in probs]
        assert np.allclose(got, expect), (got, expect)


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "y"), ("a", "x"), ("b", None)], "g string, v string")
    modes = {r.g: r["mode"] for r in summaries.mode_by(df, "v", ["g"]).collect()}
    assert modes == {"a": "x"}


def test_right_closed_bins_and_conditionals(spark):
    df = spark.createDataFrame([(0.0,), (30.0,), (31.0,), (100.0,), (None,)], "x double")
    labs = [r.b for r in df.select(C.cut_breaks("x", [0, 30, 60, 100], ["low", "medium", "high"]).alias("b")).collect()]
    assert labs == [None, "low", "medium", "high", None]
    v = spark.createDataFrame([(-2,), (3,), (0,), (-5,), (7,), (None,)], "x int")
    got = [r.y for r in v.select(C.if_else(F.col("x") > 0, F.lit(True), F.lit(False)).alias("y")).collect()]
    assert got == [False, True, False, False, True, None]
    got = [r.y for r in v.select(C.in_set("x", [3, 7]).alias("y")).collect()]
    assert got == [False, True, False, False, True, False]


def test_safe_ratio_policies(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (4.0, 2.0), (None, 1.0)], "a double, b double")
    rows = df.select(C.safe_ratio("a", "b").alias("n"), C.safe_ratio("a", "b", "zero").alias("z"),
                     C.safe_ratio("a", "b", "inf").alias("i")).collect()
    assert [r.n for r in rows] == [None, None, 2.0, None]
    assert [r.z for r in rows] == [0.0, 0.0, 2.0, None]
    assert rows[0].i == float("inf") and rows[1].i == float("-inf")


def test_coercion_never_raises(spark):
    df = spark.createDataFrame([("5'9",), ("n/a",), ("3,5",), (" 2.75 ",), ("1e3",), (None,)], "s string")
    got = [r.v for r in df.select(C.parse_decimal("s").alias("v")).collect()]
    assert got == [None, None, None, 2.75, 1000.0, None]
    got = [r.v for r in df.select(C.coerce_integer("s").alias("v")).collect()]
    assert got == [None, None, None, 2, 1000, None]


def test_strings(spark):
    df = spark.createDataFrame([("Extract this part",), ("  tabs\tand  spaces \n",), (None,)], "s string")
    r = df.select(S.str_sub("s", 9, 13).alias("sub"), S.str_squish("s").alias("sq"), S.str_extract("s", "[0-9]+").alias("num"),
                  S.str_replace("s", "a", "A").alias("rep1"), S.str_length("s").alias("len")).collect()
    assert r[0].sub == "this " and r[0].num is None and r[0].rep1 == "ExtrAct this part"
    assert r[1].sq == "tabs and spaces"
    assert r[2].len is None
    hw = spark.createDataFrame([("Hello, World!",)], "s string").select(S.str_length("s")).first()[0]
    assert hw == 13
    assert spark.range(1).select(S.paste(F.lit("a"), F.lit(None).cast("string"))).first()[0] == "a NA"
    assert spark.range(1).select(S.str_c(F.lit("a"), F.lit(None).cast("string"))).first()[0] is None


def test_dates(spark):
    df = spark.createDataFrame([(dt.date(2023, 9, 15),), (dt.date(2023, 5, 1),), (dt.date(2023, 5, 20),), (dt.date(2023, 5, 31),)], "d date")
    r = df.select(D.weekday("d").alias("wd"), F.date_add("d", 7).alias("next"), D.format_date("d").alias("f"),
                  D.floor_week("d").alias("wk")).collect()
    assert r[0].wd == 6 and r[0].next == dt.date(2023, 9, 22) and r[0].f == "Friday, September 15, 2023"
    assert [x.wk for x in r[1:]] == [dt.date(2023, 4, 30), dt.date(2023, 5, 14), dt.date(2023, 5, 28)]
    t = spark.createDataFrame([(dt.datetime(2023, 1, 1, 8, 30), dt.datetime(2023, 1, 1, 12, 45, 30))], "a timestamp_ntz, b timestamp_ntz")
    secs, hours = t.select(D.time_diff("b", "a", "secs"), D.time_diff("b", "a", "hours")).first()
    assert secs == 15330 and hours == pytest.approx(4.258333, rel=1e-6)
    c = spark.createDataFrame([(2400,), (1275,), (-5,), (930,)], "t int").select(D.clock_minutes("t")).collect()
    assert [x[0] for x in c] == [1440, None, None, 570]
    bad = spark.createDataFrame([("02/30/2020",), ("2020-02-03",), ("2/3/2020",), ("",)], "s string").select(D.parse_mdy("s")).collect()
    assert [x[0] for x in bad] == [None, None, dt.date(2020, 2, 3), None]


def test_inverse_logit_and_distributions(spark):
    p = spark.range(1).select(C.inv_logit(F.lit(-1.39 + 0.000334 * 100)).alias("a"),
                              C.inv_logit(F.lit(-1.39 + 0.000334 * 10000)).alias("b")).first()
    assert round(p.a, 4) == 0.2048 and round(p.b, 4) == 0.8754
    ps = [1e-10, 0.001, 0.2, 0.5, 0.7, 0.975, 0.999999]
    got = spark.createDataFrame([(x,) for x in ps], "p double").select(norm_ppf_col("p")).collect()
    assert np.allclose([g[0] for g in got], [norm_ppf(x) for x in ps], rtol=1e-12)
    assert t_ppf(0.975, 10) == pytest.approx(2.228138852, rel=1e-8)
    assert t_sf2(2.228138852, 10) == pytest.approx(0.05, rel=1e-7)


def test_pivots_round_trip(spark):
    wide = spark.createDataFrame([("USA", 250, 260, 270), ("Canada", 180, 190, 200)], "country string, `2018` int, `2019` int, `2020` int")
    long = reshape.pivot_longer(wide, ["2018", "2019", "2020"], "year", "value")
    assert long.count() == 6
    back = reshape.pivot_wider(long, ["country"], "year", "value", levels=["2018", "2019", "2020"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, wide.collect()))
    dup = long.unionByName(long.limit(1))
    with pytest.raises(ValueError):
        reshape.pivot_wider(dup, ["country"], "year", "value")


def test_crosstab_zero_cells(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "x string, y int")
    out = {(r.x, r.y): r.n for r in summaries.crosstab(df, "x", "y").collect()}
    assert out == {("a", 1): 1, ("a", 2): 1, ("b", 1): 1, ("b", 2): 0}


def test_filter_at_extreme_keeps_ties(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 3), (2, 1)], "g int, v int")
    assert verbs.filter_at_extreme(df, "v", ["g"]).count() == 3
    assert verbs.filter_at_extreme(df, "v").count() == 2


def test_latest_per_key_is_order_free(spark):
    rows = [(1, 1, "old"), (1, 3, "new"), (1, 2, "mid"), (2, 1, "only")]
    a = spark.createDataFrame(rows, "k int, v int, s string")
    b = spark.createDataFrame(rows[::-1], "k int, v int, s string").repartition(3)
    ga = sorted(map(tuple, verbs.latest_per_key(a, ["k"], "v").collect()))
    gb = sorted(map(tuple, verbs.latest_per_key(b, ["k"], "v").collect()))
    assert ga == gb == [(1, 3, "new"), (2, 1, "only")]


def test_names_and_sequences(spark):
    assert repair_names(["state", "x", "state"]) == ["state_1", "x", "state_3"]
    assert repair_names(["TOTAL.KWH"], syntactic=True) == ["TOTAL_KWH"]
    assert clean_names(["Community Area", "communityArea", "2010 kWh"]) == ["community_area_1", "community_area_2", "x2010_k_wh"]
    g = [r.value for r in sequence_table(spark, "log", -3, 3, n=7).collect()]
    assert np.allclose(g, np.logspace(-3, 3, 7))
    assert sequence_table(spark, "int", 1, 5).count() == 5


def test_exact_quantiles_with_one_value_in_most_rows(spark):
    df = spark.range(200_000).selectExpr("if(id % 10 < 9, 5.0D, id / 7.0D) as v", "if(id % 3 = 0, null, 'a') as g")
    vals = df.toPandas()
    probs = [0.02, 0.5, 0.93, 0.999]
    for r in quantiles.exact_quantiles(df, "v", probs, ["g"], names=list("abcd")).collect():
        own = vals.v[vals.g.isna() if r.g is None else vals.g == r.g]
        assert r.n == len(own) and np.allclose(r[2:], np.quantile(own, probs))


def test_filter_by_scalar_refuses_several_rows(spark):
    df = spark.range(5)
    assert verbs.filter_by_scalar(df, "id", ">", df.selectExpr("avg(id)")).count() == 2
    assert verbs.filter_by_scalar(df, "id", ">", df.where("id > 9")).count() == 0
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        verbs.filter_by_scalar(df, "id", ">", df).collect()


def test_current_flights_read_only_the_columns_used(spark, sf_tiny):
    plan = flights.monthly_delay_means(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "arr_delay" in plan and not any(c in plan for c in ("tailnum", "distance", "sched_arr_time"))


def test_empty_input(spark):
    e = spark.createDataFrame([], "g string, x double")
    assert summaries.mean_by(e, "x", ["g"]).count() == 0
    q = quantiles.exact_quantiles(e, "x", [0.5], names=["m"]).collect()
    assert len(q) == 1 and q[0].n == 0 and q[0].m is None
    assert summaries.sum_by(e, "x").first()[0] == 0
