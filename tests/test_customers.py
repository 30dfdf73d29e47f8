"""Customer cleaning, profiling and RFM scoring compared with pandas and brute force."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from shoplens.plans.customers import cleaning, profiling, segmentation
from shoplens.sources.tables import read_table

TOKENS = ["n/a", "NA", "N/A", "NULL", "NaN", ""]


def _raw(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def test_demographics_cleaning_matches_pandas(spark, sf001):
    got = cleaning.clean_demographics(read_table(spark, sf001, "customer_demographics")).toPandas()
    df = _raw(sf001, "customer_demographics").sort_values("customer_id")
    df = df.replace(["n/a", "NA", "N/A", "NULL", "null", "NaN", "nan", ""], None)
    df = df.drop(columns=["default"])
    df["last_name"] = df["last_name"].fillna(df["first_name"])
    for c in ["job_title", "job_industry_category", "DOB", "tenure"]:
        df[c] = df[c].ffill()
    df["gender"] = df["gender"].replace({"F": "Female", "Femal": "Female", "U": "Female", "M": "Male"})
    df = df[df["deceased_indicator"] != "Y"].drop(columns=["deceased_indicator"])
    got = got.sort_values("customer_id").reset_index(drop=True)
    df = df.reset_index(drop=True)
    assert got["customer_id"].tolist() == df["customer_id"].tolist()
    for c in ["last_name", "gender", "job_title", "job_industry_category"]:
        assert got[c].fillna("<na>").tolist() == df[c].fillna("<na>").tolist(), c
    assert got["DOB"].astype(str).tolist() == df["DOB"].fillna("None").astype(str).tolist()
    assert [None if pd.isna(v) else int(v) for v in got["tenure"]] == \
           [None if pd.isna(v) else int(v) for v in df["tenure"]]


def test_transaction_cleaning_matches_pandas(spark, sf001):
    got = cleaning.clean_transactions(read_table(spark, sf001, "customer_transactions")).toPandas()
    df = _raw(sf001, "customer_transactions")
    df = df.drop(columns=[c for c in df.columns if c.startswith("_c")])
    df = df.replace(TOKENS, None).dropna()
    df = df[df["order_status"] != "Cancelled"]
    assert len(got) == len(df)
    cost = df["standard_cost"].str.replace("[$,]", "", regex=True).astype(float)
    assert sorted(got["standard_cost"].round(2)) == sorted(cost.round(2))
    assert sorted(got["transaction_id"]) == sorted(df["transaction_id"].astype("int64"))


def test_missing_and_incomplete_match_pandas(spark, sf001):
    tables = profiling.load_tables(spark, sf001, profiling.RAW_TABLES)
    got = {(r.table_name, r.column_name): r.missing_count
           for r in profiling.missing_by_column(tables).collect()}
    for name in profiling.RAW_TABLES:
        df = _raw(sf001, name)
        miss = df.isna() | df.isin(TOKENS)
        for c in df.columns:
            assert got[(name, c)] == int(miss[c].sum()), (name, c)
    rates = {r.table_name: r.incomplete_rows for r in profiling.incomplete_row_rate(tables).collect()}
    tx = _raw(sf001, "customer_transactions")
    tx = tx[[c for c in tx.columns if not c.startswith("_c")]]
    assert rates["customer_transactions"] == int((tx.isna() | tx.isin(TOKENS)).any(axis=1).sum())


def test_numeric_summary_matches_pandas_describe(spark, sf001):
    tables = profiling.load_tables(spark, sf001, profiling.RAW_TABLES)
    got = {(r.table_name, r.column_name): r for r in profiling.numeric_summary(tables).collect()}
    for name in profiling.RAW_TABLES:
        df = _raw(sf001, name)
        for c in df.select_dtypes("number").columns:
            d = df[c].describe()
            row = got[(name, c)]
            assert row["count"] == d["count"]
            for ours, theirs in (("mean", "mean"), ("std", "std"), ("q25", "25%"), ("q50", "50%"),
                                 ("q75", "75%"), ("min", "min"), ("max", "max")):
                assert math.isclose(row[ours], d[theirs], rel_tol=1e-9), (name, c, ours)


def test_duplicate_rows_match_pandas(spark, sf001):
    tables = profiling.load_tables(spark, sf001, profiling.RAW_TABLES)
    got = {r.table_name: r.duplicate_rows for r in profiling.duplicate_row_check(tables).collect()}
    for name in profiling.RAW_TABLES:
        assert got[name] == int(_raw(sf001, name).duplicated().sum())


def test_column_domains_format_numbers_as_text(spark, sf001):
    tables = profiling.load_tables(spark, sf001, ["customer_transactions"])
    values = {r.value for r in profiling.column_domains(tables).collect() if r.column_name == "list_price"}
    df = _raw(sf001, "customer_transactions")
    assert values - {None} == {repr(float(v)) for v in df["list_price"].dropna()}


def _brute_scores(metrics: pd.DataFrame) -> pd.DataFrame:
    n = len(metrics)
    out = metrics.copy()
    for m in ("recency", "frequency", "monetary"):
        vals = sorted(metrics[m])
        cuts = []
        for k in range(1, 5):
            cuts.append(next(v for v in vals if 5 * sum(1 for x in vals if x <= v) >= k * n))
        below = metrics[m].apply(lambda v: sum(1 for c in cuts if c < v))
        out[m[0] + "_score"] = (5 - below) if m == "recency" else (1 + below)
    return out


def test_rfm_scores_match_definition_and_ignore_partitioning(spark, sf001):
    tx = cleaning.clean_transactions(read_table(spark, sf001, "customer_transactions"))
    metrics = segmentation.rfm_metrics(tx)
    got = segmentation.rfm_scores(metrics).toPandas().set_index("customer_id").sort_index()
    again = segmentation.rfm_scores(segmentation.rfm_metrics(tx.repartition(7))).toPandas()
    expected = _brute_scores(metrics.toPandas()).set_index("customer_id").sort_index()
    for c in ("r_score", "f_score", "m_score"):
        assert got[c].tolist() == expected[c].tolist(), c
    assert again.set_index("customer_id").sort_index()["rfm_code"].tolist() == got["rfm_code"].tolist()


def test_approximate_scores_stay_within_one(spark, sf001):
    tx = cleaning.clean_transactions(read_table(spark, sf001, "customer_transactions"))
    metrics = segmentation.rfm_metrics(tx)
    exact = segmentation.rfm_scores(metrics).toPandas().set_index("customer_id").sort_index()
    approx = segmentation.rfm_scores(metrics, approx_accuracy=10000).toPandas().set_index("customer_id").sort_index()
    for c in ("r_score", "f_score", "m_score"):
        assert (exact[c] - approx[c]).abs().max() <= 1


@pytest.mark.parametrize("avg,tier", [(4.5, "Diamond"), (4.0, "Platinum"), (2.5, "Gold"), (1.5, "Silver"), (1.0, "Bronze")])
def test_tier_thresholds(spark, avg, tier):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(avg,)], "a double")
    assert df.select(segmentation.tier_of(F.col("a")).alias("t")).first().t == tier


def test_cleaning_steps_on_made_up_rows(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(1, "F", "Y", "12.0", "2001-02-03", "x"), (2, "Female ", None, "abc", "2001-02-30", None),
         (3, "M", "N", None, None, None)],
        "id long, gender string, flag string, tenure string, dob string, _c7 string")
    out = cleaning.coerce_types(df, {"tenure": "bigint", "dob": "date"})
    rows = {r.id: r for r in out.collect()}
    assert rows[1].tenure == 12 and rows[2].tenure is None and rows[3].tenure is None
    assert rows[1].dob == dt.date(2001, 2, 3) and rows[2].dob is None
    std = {r.id: r.gender for r in cleaning.standardize_values(df, {"gender": cleaning.GENDER_MAP}).collect()}
    assert std == {1: "Female", 2: "Female ", 3: "Male"}
    kept = cleaning.exclude_flagged(df, "flag", ["Y"])
    assert sorted(r.id for r in kept.collect()) == [2, 3] and "flag" not in kept.columns
    assert "_c7" not in cleaning.drop_irrelevant(df).columns
