"""Column functions and generic operators on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from shoplens.functions.calendar import age_class, age_in_years, serial_to_date, sunday_week
from shoplens.functions.numbers import parse_currency, pct, round_half_up_2
from shoplens.operators.clickstream import next_pageview
from shoplens.operators.fill import forward_fill
from shoplens.operators.skew import salted_join
from shoplens.plans.web.facts import within


def test_sunday_week_known_dates(spark):
    df = spark.createDataFrame([(dt.date(2011, 12, 31),), (dt.date(2012, 1, 1),), (dt.date(2013, 1, 1),)], "d date")
    assert [r.w for r in df.select(sunday_week("d").alias("w")).collect()] == [52, 1, 0]


def test_sunday_week_matches_strftime_over_many_days(spark):
    start = dt.date(1999, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 12000, 7)] + \
           [start + dt.timedelta(days=i) for i in range(3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.w for r in df.select("d", sunday_week("d").alias("w")).collect()}
    assert all(got[d] == int(d.strftime("%U")) for d in days)


def test_pct_rounds_half_up_from_exact_quotient(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (1, 0), (2, 3)], "a long, b long")
    assert [r.p for r in df.select(pct("a", "b").alias("p")).collect()] == [14.38, 33.33, None, 66.67]


def test_money_per_count_rounds_half_up(spark):
    df = spark.createDataFrame([("0.05", 2), ("10.00", 3), (None, 2), ("1.00", 0)], "m string, n long")
    out = df.select(round_half_up_2(F.col("m").cast("decimal(12,2)"), "n").alias("r")).collect()
    assert [r.r for r in out] == [0.03, 3.33, None, None]


def test_inclusive_range_ends_at_midnight_of_last_day(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 7, 28, 0, 0),), (dt.datetime(2022, 7, 28, 10, 0),)], "t timestamp")
    kept = df.filter(within("t", start="2022-06-19", last="2022-07-28")).collect()
    assert [r.t for r in kept] == [dt.datetime(2022, 7, 28, 0, 0)]


def test_age_and_age_class(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "dob date")
    assert df.select(age_in_years("dob", "2023-02-28").alias("a")).first().a == 22
    ages = spark.createDataFrame([(25,), (35,), (45,), (55,)], "a int")
    assert [r.c for r in ages.select(age_class("a").alias("c")).collect()] == [20, 40, 40, 60]


def test_currency_and_day_serial(spark):
    df = spark.createDataFrame([("$1,234.50", 41245.0), ("abc", 41245.0)], "c string, s double")
    rows = df.select(parse_currency("c").alias("v"), serial_to_date("s").alias("d"),
                     serial_to_date("s", "1899-12-30").alias("d2")).collect()
    assert rows[0].v == 1234.5 and rows[1].v is None
    assert rows[0].d == dt.date(2012, 12, 4) and rows[0].d2 == dt.date(2012, 12, 2)


def test_forward_fill_across_buckets(spark):
    df = spark.createDataFrame([(1, None), (2, "a"), (3, None), (4, None), (5, "b"), (6, None)],
                               "id long, v string")
    out = forward_fill(df, ["v"], "id", rows_per_bucket=2).orderBy("id").collect()
    assert [r.v for r in out] == [None, "a", "a", "a", "b", "b"]


def test_forward_fill_matches_pandas_on_random_data(spark):
    rng = random.Random(3)
    ids = rng.sample(range(1, 5000), 600)
    rows = [(i, rng.choice([None, None, "x", "y", "z"]), rng.choice([None, 1.5, 2.5])) for i in ids]
    df = spark.createDataFrame(rows, "id long, s string, d double")
    got = forward_fill(df, ["s", "d"], "id", rows_per_bucket=37).toPandas().sort_values("id")
    expected = df.toPandas().sort_values("id")
    expected[["s", "d"]] = expected[["s", "d"]].ffill()
    assert got["s"].tolist() == expected["s"].tolist()
    assert got["d"].fillna(-1).tolist() == expected["d"].fillna(-1).tolist()


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    rng = random.Random(5)
    big = spark.createDataFrame([(i, 0 if i % 3 else rng.randint(1, 50)) for i in range(3000)], "id long, k long")
    small = spark.createDataFrame([(k, k * 10) for k in range(0, 40)] + [(0, 7)], "k long, v long")
    got = salted_join(big, small, ["k"], salt_by=["id"], how="left", min_rows=10, buckets=8,
                      sample_fraction=0.5)
    plain = big.join(small, "k", "left")
    cols = ["id", "k", "v"]
    assert sorted(got.select(*cols).collect()) == sorted(plain.select(*cols).collect())


def test_hot_keys_are_bounded_and_found(spark):
    from shoplens.operators.skew import hot_keys
    df = spark.createDataFrame([(0 if i % 2 else i,) for i in range(4000)], "k long")
    assert hot_keys(df, "k", max_hot_keys=10, min_rows=10, sample_fraction=0.5) == [0]
    assert len(hot_keys(df, "k", max_hot_keys=3, min_rows=0, sample_fraction=1.0)) <= 3


def test_next_pageview_matches_brute_force(spark):
    rng = random.Random(11)
    urls = ["/a", "/b", "/c"]
    views, pid = [], 0
    for sid in range(1, 40):
        for _ in range(rng.randint(1, 6) if sid != 1 else 400):
            pid += rng.randint(1, 3)
            views.append((pid, sid, rng.choice(urls)))
    pv = spark.createDataFrame(views, "website_pageview_id long, website_session_id long, pageview_url string")
    anchors = (pv.filter(F.col("pageview_url") == "/a").groupBy("website_session_id")
               .agg(F.min("website_pageview_id").alias("anchor_id")))
    got = {r.website_session_id: r.next_pageview_url for r in next_pageview(pv, anchors).collect()}
    expected = {}
    for pid_, sid, url in views:
        if url == "/a":
            anchor = min(p for p, s, u in views if s == sid and u == "/a")
            later = sorted((p, u) for p, s, u in views if s == sid and p > anchor)
            expected[sid] = later[0][1] if later else None
    assert got == expected


def test_exact_quantiles_match_pandas(spark):
    import pandas as pd

    from shoplens.operators.quantiles import exact_cut_points, exact_quantiles
    rng = random.Random(1)
    rows = ([("a", float(rng.randint(0, 50))) for _ in range(1000)]
            + [("b", rng.random()) for _ in range(7)] + [("c", 3.0)] + [("d", None)])
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r["count"], r.quantiles) for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75], 5).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, sub in pdf.groupby("g"):
        values = sub["v"].dropna()
        if values.empty:
            assert got[g] == (0, None)
            continue
        expected = values.quantile([0.25, 0.5, 0.75]).tolist()
        assert got[g][0] == len(values)
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got[g][1], expected))
    cuts = {r.g: r.cuts for r in exact_cut_points(df, "g", "v", partitions=3).collect()}
    for g, sub in pdf.groupby("g"):
        vals = sorted(sub["v"].dropna())
        if not vals:
            continue
        n = len(vals)
        expected = [next(v for v in vals if 5 * sum(1 for x in vals if x <= v) >= k * n) for k in range(1, 5)]
        assert cuts[g] == expected


def test_exact_quantiles_with_a_dominant_value(spark):
    import numpy as np

    from shoplens.operators.quantiles import exact_quantiles
    df = spark.range(30000).select(
        F.lit("c").alias("g"),
        F.when(F.col("id") % 3 == 0, F.col("id").cast("double")).otherwise(F.lit(7.0)).alias("v"))
    got = exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75, 0.9], partitions=6).first().quantiles
    values = np.array([float(i) if i % 3 == 0 else 7.0 for i in range(30000)])
    assert np.allclose(got, np.quantile(values, [0.25, 0.5, 0.75, 0.9]), rtol=1e-12)


def test_dimension_join_keeps_facts_and_repeats_listed_codes(spark):
    from shoplens.operators.dimension import join_dimension
    facts = spark.createDataFrame([(i, "HOT" if i % 2 else f"C{i % 7}") for i in range(2000)] + [(9999, None)],
                                  "id long, code string")
    dim = spark.createDataFrame([("HOT", "x"), ("C1", "a"), ("C1", "b"), ("C3", "c")], "code string, place string")
    rows = join_dimension(facts, dim, "code", "code").collect()
    assert {r.place for r in rows if r.code == "HOT"} == {"x"}
    assert [r.place for r in rows if r.id == 9999] == [None]
    assert len(rows) == 2000 + 1 + sum(1 for i in range(2000) if i % 2 == 0 and i % 7 == 1)


def test_pct_matches_decimal_half_up_on_many_pairs(spark):
    from decimal import ROUND_HALF_UP, Decimal
    rng = random.Random(9)
    pairs = [(rng.randint(0, 10**6), rng.randint(1, 10**6)) for _ in range(3000)] + [(23, 160), (1, 8), (5, 16)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.p for r in df.select(pct("a", "b").alias("p")).collect()]
    expected = [float((Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
                for a, b in pairs]
    assert got == expected


def test_forward_fill_does_not_depend_on_partitioning(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, "p", "q"])) for i in rng.sample(range(10000), 900)]
    df = spark.createDataFrame(rows, "id long, v string")
    one = sorted(forward_fill(df.coalesce(1), ["v"], "id", rows_per_bucket=50).collect())
    many = sorted(forward_fill(df.repartition(7), ["v"], "id", rows_per_bucket=50).collect())
    assert one == many


def test_money_per_count_matches_decimal_half_up(spark):
    from decimal import ROUND_HALF_UP, Decimal
    rng = random.Random(12)
    pairs = [(Decimal(rng.randint(0, 10**7)) / 100, rng.randint(1, 5000)) for _ in range(2000)]
    df = spark.createDataFrame([(str(m), n) for m, n in pairs], "m string, n long")
    got = [r.r for r in df.select(round_half_up_2(F.col("m").cast("decimal(22,2)"), "n").alias("r")).collect()]
    expected = [float((m / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for m, n in pairs]
    assert got == expected


def test_sample_is_repeatable_and_partitioning_free(spark):
    from collections import Counter

    from shoplens.operators.profile import sample_rows
    rows = [(i % 300, f"v{i % 17}") for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b string")
    one = sample_rows(df.coalesce(1), 250, seed=7).collect()
    many = sample_rows(df.repartition(9), 250, seed=7).collect()
    assert len(one) == 250 and sorted(one) == sorted(many)
    available = Counter(rows)
    assert all(n <= available[tuple(r)] for r, n in Counter(tuple(r) for r in one).items())
    assert sorted(sample_rows(df, 250, seed=8).collect()) != sorted(one)


def test_exclusive_bounds_drop_both_ends(spark):
    times = [dt.datetime(2022, 4, 15), dt.datetime(2022, 4, 15, 0, 0, 1), dt.datetime(2022, 6, 8, 23, 59),
             dt.datetime(2022, 6, 9)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    kept = [r.t for r in df.filter(within("t", after="2022-04-15", end="2022-06-09")).orderBy("t").collect()]
    assert kept == times[1:3]
