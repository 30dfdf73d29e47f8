"""Products to offer to each customer, by what customers with the same products bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.plans.customers.cleaning import clean_demographics, clean_transactions
from shoplens.session import work_dir
from shoplens.sources.tables import read_table


def product_similarity(bought: DataFrame) -> DataFrame:
    """``product_id, other_id, similarity`` of every two products with a common customer.

    Of different ``customer_id, product_id``: customers of both products, divided by the root
    of the product of their numbers of customers. A customer has at most as many rows as there
    are products, and pairs are counted before they are shuffled.
    """
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    both = (bought.join(bought.withColumnRenamed("product_id", "other_id"), "customer_id")
            .where("product_id <> other_id").groupBy("product_id", "other_id").agg(F.count("*").alias("both")))
    return (both.join(buyers, "product_id")
            .join(buyers.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("other_buyers")), "other_id")
            .select("product_id", "other_id", (F.col("both") / F.sqrt(
                F.col("buyers").cast("double") * F.col("other_buyers"))).alias("similarity")))


def recommend_products(customers: DataFrame, bought: DataFrame, similarity: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest scores that each of ``customers`` has not bought.

    A product's score is the sum of its similarities to the customer's products, rounded to 9
    decimals; equal scores go by product id. Customers without purchases have no row.
    """
    scores = (bought.join(customers.select("customer_id"), "customer_id", "left_semi").join(similarity, "product_id")
              .groupBy("customer_id", F.col("other_id").alias("product_id"))
              .agg(F.round(F.sum("similarity"), 9).alias("score")).where("score > 0")
              .join(bought, ["customer_id", "product_id"], "left_anti"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (scores.withColumn("product_rank", F.row_number().over(best)).where(F.col("product_rank") <= n)
            .select("customer_id", "product_rank", "product_id", "score"))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH buyers AS (SELECT product_id, COUNT(*) AS n FROM bought GROUP BY 1),
alike AS (
  SELECT a.product_id, b.product_id AS other_id, COUNT(*) / SQRT(ANY_VALUE(x.n) * ANY_VALUE(y.n)) AS similarity
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id
  GROUP BY 1, 2
), scores AS (
  SELECT customer_id, other_id AS product_id, ROUND(SUM(similarity), 9) AS score
  FROM bought JOIN alike USING (product_id)
  WHERE customer_id IN (SELECT customer_id FROM customers)
    AND (customer_id, other_id) NOT IN (SELECT (customer_id, product_id) FROM bought)
  GROUP BY 1, 2
)
SELECT customer_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS product_rank,
       product_id, score
FROM scores QUALIFY product_rank <= 5
"""


def run_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer tables to a stored table of recommendations."""
    base = work_dir(spark, "recommendations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    purchases = clean_transactions(read_table(spark, root, "customer_transactions")).where("product_id <> 0")
    bought = stored(purchases.select("customer_id", "product_id").distinct(), "bought")
    # Stored, so that Spark knows its size when it chooses how to join it.
    similarity = stored(product_similarity(bought), "similarity")
    customers = clean_demographics(read_table(spark, root, "customer_demographics"))
    return stored(recommend_products(customers, bought, similarity), "recommended")
