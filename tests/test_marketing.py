"""The marketing table and expected profits, on small made-up customers and on whole tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from shoplens.plans.customers import marketing
from shoplens.plans.customers.profiling import numeric_summary

PEOPLE = ("first_name string, last_name string, address string, age_class int, gender string, "
          "job_industry_category string, wealth_segment string, owns_car string, state string, property_valuation long")


def person(wealth, state="NSW", car="Yes"):
    return ("A", None, "1 Road", 30, "Female", None, wealth, car, state, 5)


def test_additive_profits_are_learned_and_ranked(spark):
    worth = {("Mass", "NSW"): 100.0, ("Mass", "VIC"): 150.0, ("High", "NSW"): 300.0}
    customers = spark.createDataFrame(
        [(i, *person(*key), profit + noise) for i, (key, profit, noise) in enumerate(
            (key, profit, noise) for key, profit in worth.items() for noise in (-10.0, 10.0))],
        f"customer_id long, {PEOPLE}, actual_profit double")
    prospects = [("High", "VIC"), ("Mass", "NSW"), ("High", "VIC"), ("High", "NSW"), ("it's new", None)]
    table = spark.createDataFrame([(i, *person(*p)) for i, p in enumerate(prospects)], f"Rank long, {PEOPLE}")
    rows = marketing.prospect_value_scoring(customers, table).where("population = 'prospect'").orderBy("prospect_rank").collect()
    # 350 is not seen among customers but follows from the effects; an unknown value counts as the usual one
    assert [round(r.expected_profit, 3) for r in rows] == [350.0, 100.0, 350.0, 300.0, 100.0]
    assert [r.value_rank for r in rows] == [1, 4, 1, 3, 4]
    nobody = marketing.prospect_value_scoring(customers.limit(0), table).collect()
    assert {(r.expected_profit, r.value_rank) for r in nobody} == {(0.0, 1)}


def test_expected_profit_beats_the_mean_of_each_segment(spark, sf001):
    rows = marketing.run_prospect_value_scoring(spark, sf001).collect()
    by_segment, by_attributes = defaultdict(list), defaultdict(set)
    for r in rows:
        by_attributes[tuple(r[a] for a in marketing.ATTRIBUTES)].add(r.expected_profit)
        if r.population == "customer":
            by_segment[r.wealth_segment].append(r.actual_profit)
    mean = {k: sum(v) / len(v) for k, v in by_segment.items()}
    known = [r for r in rows if r.population == "customer"]
    error, simple = (sum((r.actual_profit - guess(r)) ** 2 for r in known)
                     for guess in (lambda r: r.expected_profit, lambda r: mean[r.wealth_segment]))
    assert known and error <= simple and all(len(v) == 1 for v in by_attributes.values())


def test_marketing_table_keeps_customers_without_address_or_purchases(spark):
    people = spark.createDataFrame([(1,), (2,)], "customer_id long").select("customer_id", *[
        F.lit(None).cast("string").alias(c) for c in ("gender", "age_class", "job_industry_category", "wealth_segment",
                                                      "owns_car", "tenure")])
    addresses = spark.createDataFrame([(1, "NSW", 2000, 7), (9, "VIC", 3000, 1)],
                                      "customer_id long, state string, postcode long, property_valuation long")
    bought = spark.createDataFrame([(2, 3, 4, 5.0, "Gold", "At Risk"), (9, 1, 1, 1.0, "Gold", "At Risk")],
                                   "customer_id long, recency int, frequency long, monetary double, tier string, segment string")
    rows = marketing.customer_marketing_table(people, addresses, bought).orderBy("customer_id").collect()
    assert [tuple(r)[7:] for r in rows] == [("NSW", 2000, 7, *[None] * 5), (None, None, None, 3, 4, 5.0, "Gold", "At Risk")]


def test_empty_table_has_a_row_per_numeric_column(spark):
    empty = spark.createDataFrame([], "a long, b double, c string")
    assert sorted(tuple(r)[:4] for r in numeric_summary({"t": empty}).collect()) == [("t", "a", 0, None), ("t", "b", 0, None)]
