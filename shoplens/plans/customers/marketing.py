"""Customers and prospects for marketing: one table of living customers, and expected profit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import age_class, age_in_years, parse_date
from shoplens.functions.missing import MISSING_TOKENS, normalize_missing
from shoplens.plans.customers.cleaning import (
    GENDER_MAP, STATE_MAP, clean_addresses, clean_demographics, clean_transactions, standardize_values,
)
from shoplens.plans.customers.segmentation import rfm_metrics, segment_customers
from shoplens.session import checkpoint_root, work_dir
from shoplens.sources.tables import read_table

# What is known of customers and prospects alike, and may tell their profit.
ATTRIBUTES = ("age_class", "gender", "job_industry_category", "wealth_segment", "owns_car", "state",
              "property_valuation")
CARRIED = ("first_name", "last_name", "address")


def customer_marketing_table(demographics: DataFrame, addresses: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per customer of the cleaned demographics with address, purchases and tier.

    Customers without an address or purchases stay, with NULL in those columns.
    """
    return (demographics
            .join(addresses.select("customer_id", "state", "postcode", "property_valuation"), "customer_id", "left")
            .join(segments.select("customer_id", "recency", "frequency", "monetary", "tier", "segment"),
                  "customer_id", "left")
            .select("customer_id", "gender", "age_class", "job_industry_category", "wealth_segment", "owns_car",
                    "tenure", "state", "postcode", "property_valuation", "recency", "frequency", "monetary",
                    "tier", "segment"))


def prospect_attributes(raw: DataFrame, as_of: str = "2024-01-01") -> DataFrame:
    """Prospects with their attributes spelled like those of customers; no gap is filled."""
    df = standardize_values(normalize_missing(raw, MISSING_TOKENS), {"gender": GENDER_MAP, "state": STATE_MAP})
    return df.withColumn("age_class", age_class(age_in_years(parse_date("DOB"), as_of)))


def profit_model(customers: DataFrame, attributes: Sequence[str] = ATTRIBUTES,
                 profit: str = "actual_profit") -> PipelineModel:
    """A linear model of profit with one effect per attribute value, fitted on all customers.

    Each attribute's most frequent value is its base line. A value that no customer has, or a
    missing one, counts as the base line too, so every prospect gets a number.
    """
    long = customers.select(*[F.col(a).cast("string").alias(a) for a in attributes]).unpivot(
        [], list(attributes), "attribute", "value")
    counts = long.where("value IS NOT NULL").groupBy("attribute", "value").count()
    values = counts.orderBy("attribute", F.desc("count"), "value").collect()  # few: attributes are categories
    effects, seen = {}, set()
    for attribute, value, _ in values:
        if attribute in seen:
            text = value.replace("\\", "\\\\").replace("'", "\\'")
            effects[f"effect_{len(effects)}"] = f"double(coalesce(string({attribute}) = '{text}', false))"
        seen.add(attribute)
    effects = effects or {"effect_0": "double(0)"}
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(f'{e} AS {n}' for n, e in effects.items())} FROM __THIS__"),
        VectorAssembler(inputCols=list(effects), outputCol="features"),
        LinearRegression(labelCol=profit, predictionCol="expected_profit")]).fit(customers)


def prospect_value_scoring(customers: DataFrame, prospects: DataFrame) -> DataFrame:
    """Customers and prospects with expected profit, and prospects ranked by it.

    ``customers`` have ``customer_id``, the carried columns, the attributes and
    ``actual_profit``; ``prospects`` have them but for id and profit, with ``Rank``. Rows with
    equal attributes get equal values. Without any customer all values are 0.
    """
    typed = [F.col(a).cast("long" if a == "property_valuation" else "int" if a == "age_class" else "string").alias(a)
             for a in ATTRIBUTES]
    none = F.lit(None)
    rows = customers.select(
        F.lit("customer").alias("population"), F.col("customer_id").cast("long").alias("customer_id"),
        none.cast("long").alias("prospect_rank"), *CARRIED, *typed, F.col("actual_profit").cast("double").alias("actual_profit"))
    rows = rows.union(prospects.select(
        F.lit("prospect"), none.cast("long"), F.col("Rank").cast("long"), *CARRIED, *typed, none.cast("double")))
    known = rows.where("population = 'customer'")
    scored = (rows.withColumn("expected_profit", F.lit(0.0)) if known.isEmpty()
              else profit_model(known).transform(rows).select(*rows.columns, "expected_profit"))
    # Equal attributes give equal values, so there are few different ones to rank.
    better = Window.orderBy(F.desc("expected_profit")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (scored.where("population = 'prospect'").groupBy("expected_profit").agg(F.count("*").alias("__n"))
             .select("expected_profit", (1 + F.coalesce(F.sum("__n").over(better), F.lit(0))).alias("__rank")))
    is_prospect = F.col("population") == "prospect"
    return scored.join(ranks, "expected_profit", "left").select(
        *rows.columns, "expected_profit", F.when(is_prospect, F.col("__rank")).alias("value_rank"))


def run_customer_marketing_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer tables to the marketing table, saved as Parquet and read back."""
    table = customer_marketing_table(clean_demographics(read_table(spark, root, "customer_demographics")),
                                     clean_addresses(read_table(spark, root, "customer_addresses")),
                                     segment_customers(spark, root))
    path = f"{work_dir(spark, 'customer_marketing')}/table"
    table.write.parquet(path)
    return spark.read.parquet(path)


def run_prospect_value_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Customers with address and known profit teach the value of every prospect."""
    profit = rfm_metrics(clean_transactions(read_table(spark, root, "customer_transactions")))
    customers = (clean_demographics(read_table(spark, root, "customer_demographics"))
                 .join(clean_addresses(read_table(spark, root, "customer_addresses")), "customer_id")
                 .join(profit.select("customer_id", F.col("monetary").alias("actual_profit")), "customer_id")
                 .where("actual_profit IS NOT NULL"))
    checkpoint_root(spark)  # the customers are read again for every step of the model
    return prospect_value_scoring(customers.checkpoint(), prospect_attributes(read_table(spark, root, "new_customer_list")))
