"""Edge cases of message decoding, number parsing, profiling and range cutting, on rows made up here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shoplens.functions.numbers import parse_currency, pct
from shoplens.operators.fill import forward_fill
from shoplens.operators.profile import describe_numeric, profile_columns, value_text
from shoplens.operators.ranges import with_even_ranges
from shoplens.plans.customers.segmentation import rfm_metrics
from shoplens.sources.files import read_csv, read_headerless_csv
from shoplens.streaming.sales import console_writer, late_messages, parse_transactions

GOOD = {"transaction_id": 1, "timestamp": 1730419200, "user_id": 2, "product_id": 3, "category": "books",
        "price": 10.5, "quantity": 2, "payment_method": "card", "location": "x"}


def parsed(spark, *values):
    rows = spark.createDataFrame([(0, i, bytearray(v.encode())) for i, v in enumerate(values)],
                                 "partition int, offset long, value binary")
    return parse_transactions(rows).orderBy("offset").collect()


def test_message_clauses(spark):
    good = json.dumps(GOOD)
    newline, two, trailing, text_5, text_object, quoted, bare_nan, cut, other = parsed(
        spark, good + "\n", good + good, good + " x}", json.dumps(GOOD | {"category": 5}),
        json.dumps(GOOD | {"location": {"a": 1}}), json.dumps(GOOD | {"price": "NaN"}),
        good.replace("10.5", "NaN"), good[:40], "[1]")
    assert (newline.category, newline.price, newline.transaction_id) == ("books", 10.5, 1)
    for row in (two, trailing, bare_nan, cut, other):
        assert row.transaction_id is None and row.price is None and row.category is None
    assert text_5.category is None and text_5.price == 10.5
    assert text_object.location is None and text_object.category == "books"
    assert quoted.price is None and quoted.quantity == 2


def test_console_prints_every_row(spark, capsys):
    batch = spark.range(25).select(F.col("id").alias("window_start"), F.col("id").alias("window_end"),
                                   F.lit("c").alias("category"))
    console_writer(batch, 3)
    assert len(capsys.readouterr().out.splitlines()) == 27


def test_only_messages_of_closed_windows_are_late(spark):
    def message(offset, event, **change):
        value = json.dumps(GOOD | {"timestamp": event} | change)
        return 0, offset, bytearray(value.encode()), 1_730_419_200 + offset
    minute = 1_730_419_200
    rows = spark.createDataFrame([
        message(0, minute + 130), message(1, minute + 60),   # 70 s behind, its window is still open
        message(2, minute + 5),                              # its window ended 70 s before
        message(3, minute + 5, category=None)], "partition int, offset long, value binary, t long")
    found = late_messages(rows.withColumn("timestamp", F.timestamp_seconds("t")).drop("t"))
    assert [r.offset for r in found.collect()] == [2]


@pytest.mark.parametrize("text,value", [("$1,234.56", 1234.56), ("12d", None), ("12f", None), ("NaN", None),
                                        ("", None), (None, None), (" 7 ", 7.0), ("1e3", 1000.0)])
def test_currency_text(spark, text, value):
    assert spark.range(1).select(parse_currency(F.lit(text).cast("string"))).first()[0] == value


def test_percent_of_large_counts_is_exact(spark):
    a, b = 333_333_333_337, 999_999_999_989
    got = spark.range(1).select(pct(F.lit(a), F.lit(b))).first()[0]
    assert got == (a * 20000 + b) // (2 * b) / 100


def test_double_text_reads_back(spark):
    values = [1e-13, 2e-13, 1e30, 1.5e-4, -12345678.25, 0.0, 1.0, 1e7, 123456789012.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in df.select(value_text(df, "v")).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t for t in texts)
    assert profile_columns(df).first().distinct_values == len(values)


def test_empty_tables_report_zero(spark):
    df = spark.createDataFrame([], "a long, b string")
    assert {(r.rows, r.non_missing, r.distinct_values) for r in profile_columns(df).collect()} == {(0, 0, 0)}
    assert [(r.column_name, r["count"], r["mean"]) for r in describe_numeric(df).collect()] == [("a", 0, None)]


def test_equal_profits_are_equal_in_any_order(spark):
    profits = {1: (0.1, 0.2, 0.3), 2: (0.3, 0.2, 0.1)}
    rows = spark.createDataFrame([(c, "2023-01-01", p, 0.0) for c, ps in profits.items() for p in ps],
                                 "customer_id long, transaction_date string, list_price double, standard_cost double")
    got = rfm_metrics(rows.withColumn("transaction_date", F.to_date("transaction_date")).coalesce(1)).collect()
    assert got[0].monetary == got[1].monetary


def test_ranges_stay_even_with_a_distant_id(spark):
    df = spark.range(20_000).union(spark.createDataFrame([(10**12,)], "id long"))
    sizes = [r["count"] for r in with_even_ranges(df, "id", "r", 1000).groupBy("r").count().collect()]
    assert max(sizes) <= 1500 and sum(sizes) == 20_001
    gaps = df.withColumn("v", F.when(F.col("id") % 7000 == 0, F.col("id")))
    filled = {r.id: r.v for r in forward_fill(gaps, ["v"], "id", rows_per_bucket=1000).collect()}
    assert filled[6999] == 0 and filled[19_999] == 14_000 and filled[10**12] == 14_000


def test_csv_quotes_and_missing_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1,"Port ""X"", North",C\n')
    assert read_headerless_csv(spark, str(tmp_path / "a.csv"), ["i", "n", "c"]).first().n == 'Port "X", North'
    (tmp_path / "b.csv").write_text("n,x,t\n1,n/a,a\nn/a,2.5,3\n3,1,\n")
    df = read_csv(spark, str(tmp_path / "b.csv"))
    assert dict(df.dtypes) == {"n": "bigint", "x": "double", "t": "string"}
    assert df.where("n IS NULL").count() == 1
