"""Product recommendations against their reference SQL, on random made-up purchases."""

from __future__ import annotations

import random

import duckdb

from shoplens.plans.customers import recommendations as R


def test_recommendations_match_sql(spark):
    rng = random.Random(5)
    bought = sorted({(rng.randrange(60), min(rng.randrange(30), rng.randrange(30))) for _ in range(300)})
    bought += [(100, p) for p in range(30)] + [(101, 77)]
    customers = [(i,) for i in [*range(0, 60, 2), 100, 101, 999]]
    con = duckdb.connect()
    con.execute("CREATE TABLE bought (customer_id BIGINT, product_id BIGINT)").executemany("INSERT INTO bought VALUES (?, ?)", bought)
    con.execute("CREATE TABLE customers (customer_id BIGINT)").executemany("INSERT INTO customers VALUES (?)", customers)
    expected = sorted(con.execute(R.PRODUCT_RECOMMENDATIONS_SQL).fetchall())
    frame = spark.createDataFrame(bought, "customer_id long, product_id long")
    got = R.recommend_products(spark.createDataFrame(customers, "customer_id long"), frame, R.product_similarity(frame))
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 100
    assert not {100, 101, 999} & {r[0] for r in expected}  # bought all, one that nobody else has, nothing


def test_recommendations_of_whole_tables(spark, sf0001):
    rows = R.run_product_recommendations(spark, sf0001)
    assert rows.count() == rows.select("customer_id", "product_rank").distinct().count() > 0
    assert set(rows.select("product_rank").distinct().toPandas().product_rank) == {1, 2, 3, 4, 5}
