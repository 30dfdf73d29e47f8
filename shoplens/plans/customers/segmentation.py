"""RFM segmentation: recency, frequency and monetary value per customer, quintile scores,
tiers and named segments, and profiles of the best tier.

Scores come from quintile cut points over all customers. Exact cut points are selected
by a distributed sort of the customers' values; ``approx_accuracy`` switches to
bounded-memory sketches (rank error at most customers / accuracy) that skip the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import ratio
from shoplens.operators.quantiles import exact_cut_points
from shoplens.plans.customers.cleaning import (
    ADDRESS_CLEANING_SQL, DEMOGRAPHICS_CLEANING_SQL, TRANSACTION_CLEANING_SQL, clean_addresses,
    clean_demographics, clean_transactions,
)
from shoplens.session import checkpoint_root, work_dir
from shoplens.sources.tables import read_table

MEASURES = ("recency", "frequency", "monetary")

# Tier by average score: (label, exclusive lower bound), checked from the top.
TIERS: tuple[tuple[str, float], ...] = (
    ("Diamond", 4.0), ("Platinum", 3.0), ("Gold", 2.0), ("Silver", 1.0))
LOWEST_TIER = "Bronze"

# Segment rules, first match wins: (label, minimum r, f and m scores; None = any).
SEGMENTS: tuple[tuple[str, int | None, int | None, int | None], ...] = (
    ("Champions", 4, 4, 4),
    ("Loyal Customers", 3, 3, None),
    ("Potential Loyalists", 3, None, None),
    ("At Risk", None, 3, None),
)
DEFAULT_SEGMENT = "Hibernating"


def rfm_metrics(transactions: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per customer: days since the latest purchase (to ``as_of``, by default the latest
    transaction date of all), number of transactions and total profit
    (list price minus standard cost)."""
    ref = (F.lit(as_of).cast("date") if as_of is not None
           else transactions.agg(F.max("transaction_date")).scalar())
    # A decimal sum doesn't depend on the order of rows, so equal profits stay equal.
    profit = (F.col("list_price") - F.col("standard_cost")).cast("decimal(28,8)")
    return (transactions.groupBy("customer_id")
            .agg(F.max("transaction_date").alias("__last"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum(profit).cast("double").alias("monetary"))
            .select("customer_id", F.datediff(ref, F.col("__last")).cast("int").alias("recency"),
                    "frequency", "monetary"))


def _cut_points(metrics: DataFrame, approx_accuracy: int | None) -> Column:
    """The four quintile cut points of each measure as one struct of arrays, used as a
    scalar subquery. Exact cut points come from a distributed sort of the customers'
    values (``shoplens.operators.quantiles``); with ``approx_accuracy`` they come from
    bounded-memory sketches instead."""
    if approx_accuracy:
        probs = F.array(*[F.lit(p) for p in (0.2, 0.4, 0.6, 0.8)])
        fields = [F.percentile_approx(F.col(m), probs, approx_accuracy).cast("array<double>").alias(m)
                  for m in MEASURES]
        return metrics.agg(F.struct(*fields)).scalar()
    long = (metrics.select(*[F.col(m).cast("double").alias(m) for m in MEASURES])
            .unpivot([], list(MEASURES), "measure", "value"))
    cuts = exact_cut_points(long, "measure", "value")
    # Three rows, one per measure, folded into one struct.
    fields = [F.max(F.when(F.col("measure") == m, F.col("cuts"))).alias(m) for m in MEASURES]
    return cuts.agg(F.struct(*fields)).scalar()


def rfm_scores(metrics: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Scores 1-5 per measure: 1 plus the number of quintile cut points strictly below the
    value (reversed for recency, so recent buyers score high). Equal values share a score
    and the result does not depend on partitioning."""
    if not approx_accuracy:
        # The per-customer table is read by the counting, sorting and scoring passes;
        # materialise it once in the shared checkpoint folder.
        checkpoint_root(metrics.sparkSession)
        metrics = metrics.checkpoint(eager=True)
    cuts = _cut_points(metrics, approx_accuracy)

    def below(m: str) -> Column:
        arr = cuts.getField(m)
        return sum((F.coalesce((arr[i] < F.col(m)).cast("int"), F.lit(0)) for i in range(4)), F.lit(0))

    scored = metrics.select(
        "*", (F.lit(5) - below("recency")).cast("int").alias("r_score"),
        (F.lit(1) + below("frequency")).cast("int").alias("f_score"),
        (F.lit(1) + below("monetary")).cast("int").alias("m_score"))
    return scored.select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]).alias("rfm_code"),
        ((F.col("r_score") + F.col("f_score") + F.col("m_score")) / F.lit(3.0)).alias("rfm_avg"))


def tier_of(avg: Column) -> Column:
    expr = None
    for label, bound in TIERS:
        expr = F.when(avg > bound, label) if expr is None else expr.when(avg > bound, label)
    return expr.otherwise(LOWEST_TIER)


def segment_of(r: Column, f: Column, m: Column) -> Column:
    expr = None
    for label, rmin, fmin, mmin in SEGMENTS:
        cond = F.lit(True)
        for col, lo in ((r, rmin), (f, fmin), (m, mmin)):
            if lo is not None:
                cond = cond & (col >= lo)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(DEFAULT_SEGMENT)


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.withColumn("tier", tier_of(F.col("rfm_avg"))).withColumn(
        "segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def rfm_tier_summary(segments: DataFrame) -> DataFrame:
    """Per (tier, segment): customers and profit, the tier's share of all customers and of
    all profit, and the pair's share of its tier. The grouped result has at most
    tiers x segments rows, so its windows run on a tiny table."""
    pairs = segments.groupBy("tier", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary"))
    tier_w = Window.partitionBy("tier")
    everything = Window.partitionBy()
    tier_customers = F.sum("customers").over(tier_w)
    return pairs.select(
        "tier", "segment", "customers", "monetary",
        ratio(tier_customers * 100, F.sum("customers").over(everything)).alias("tier_customer_pct"),
        ratio(F.sum("monetary").over(tier_w) * 100, F.sum("monetary").over(everything)).alias("tier_monetary_pct"),
        ratio(F.col("customers") * 100, tier_customers).alias("segment_pct_of_tier"))


# The profile groupings of the best tier, each named by its columns.
DEMOGRAPHIC_GROUPINGS: tuple[tuple[str, ...], ...] = (
    ("age_class", "gender"), ("state",), ("wealth_segment", "state"), ("property_valuation",),
    ("job_industry_category",))
PROFILE_COLUMNS = ("age_class", "gender", "state", "wealth_segment", "property_valuation",
                   "job_industry_category")


def tier_demographics(segments: DataFrame, demographics: DataFrame, addresses: DataFrame,
                      tier: str = "Diamond",
                      groupings: Sequence[Sequence[str]] = DEMOGRAPHIC_GROUPINGS) -> DataFrame:
    """Customers of one tier counted per value combination of each grouping, in one pass
    with grouping sets."""
    members = (segments.filter(F.col("tier") == tier).select("customer_id")
               .join(demographics.select("customer_id", "age_class", "gender", "wealth_segment",
                                         "job_industry_category"), "customer_id")
               .join(addresses.select("customer_id", "state", "property_valuation"), "customer_id"))
    n = len(PROFILE_COLUMNS)
    label = None
    for g in groupings:
        mask = sum(1 << (n - 1 - i) for i, c in enumerate(PROFILE_COLUMNS) if c not in g)
        hit = F.grouping_id() == mask
        label = F.when(hit, ",".join(g)) if label is None else label.when(hit, ",".join(g))
    sets = [[F.col(c) for c in g] for g in groupings]
    return (members.groupingSets(sets, *[F.col(c) for c in PROFILE_COLUMNS])
            .agg(label.alias("grouping"), F.count(F.lit(1)).alias("customers"))
            .select("grouping", *PROFILE_COLUMNS, "customers"))


def _cleaned_transactions(spark: SparkSession, root: str) -> DataFrame:
    return clean_transactions(read_table(spark, root, "customer_transactions"))


def run_rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    return rfm_metrics(_cleaned_transactions(spark, root))


def run_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return rfm_scores(rfm_metrics(_cleaned_transactions(spark, root)))


def run_rfm_scores_approx(spark: SparkSession, root: str) -> DataFrame:
    return rfm_scores(rfm_metrics(_cleaned_transactions(spark, root)), approx_accuracy=10000)


def segment_customers(spark: SparkSession, root: str) -> DataFrame:
    return rfm_segments(rfm_scores(rfm_metrics(_cleaned_transactions(spark, root))))


def run_rfm_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Raw transactions to segmented customers, saved as a Parquet table and read back."""
    path = f"{work_dir(spark, 'rfm_segments')}/table"
    segment_customers(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_rfm_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    return rfm_tier_summary(segment_customers(spark, root))


def run_tier_demographics(spark: SparkSession, root: str) -> DataFrame:
    return tier_demographics(segment_customers(spark, root),
                             clean_demographics(read_table(spark, root, "customer_demographics")),
                             clean_addresses(read_table(spark, root, "customer_addresses")))


RFM_METRICS_SQL = f"""
WITH c AS ({TRANSACTION_CLEANING_SQL})
SELECT customer_id,
       ((SELECT MAX(transaction_date) FROM c) - MAX(transaction_date))::INTEGER AS recency,
       COUNT(*) AS frequency, SUM(list_price - standard_cost) AS monetary
FROM c GROUP BY 1
"""


RFM_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}), vals AS (
  SELECT 'recency' AS measure, recency::DOUBLE AS v FROM m
  UNION ALL SELECT 'frequency', frequency::DOUBLE FROM m
  UNION ALL SELECT 'monetary', monetary FROM m
), cum AS (
  SELECT measure, v,
         COUNT(*) OVER (PARTITION BY measure ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         COUNT(*) OVER (PARTITION BY measure) AS n
  FROM vals
), cuts AS (
  SELECT measure, k, MIN(v) AS c FROM cum, (VALUES (1), (2), (3), (4)) AS ks(k)
  WHERE 5 * le >= k * n GROUP BY 1, 2
), wide AS (
  SELECT MAX(c) FILTER (WHERE measure = 'recency' AND k = 1) AS r1,
         MAX(c) FILTER (WHERE measure = 'recency' AND k = 2) AS r2,
         MAX(c) FILTER (WHERE measure = 'recency' AND k = 3) AS r3,
         MAX(c) FILTER (WHERE measure = 'recency' AND k = 4) AS r4,
         MAX(c) FILTER (WHERE measure = 'frequency' AND k = 1) AS f1,
         MAX(c) FILTER (WHERE measure = 'frequency' AND k = 2) AS f2,
         MAX(c) FILTER (WHERE measure = 'frequency' AND k = 3) AS f3,
         MAX(c) FILTER (WHERE measure = 'frequency' AND k = 4) AS f4,
         MAX(c) FILTER (WHERE measure = 'monetary' AND k = 1) AS m1,
         MAX(c) FILTER (WHERE measure = 'monetary' AND k = 2) AS m2,
         MAX(c) FILTER (WHERE measure = 'monetary' AND k = 3) AS m3,
         MAX(c) FILTER (WHERE measure = 'monetary' AND k = 4) AS m4
  FROM cuts
), s AS (
  SELECT customer_id, recency, frequency, monetary,
         (5 - ((r1 < recency)::INT + (r2 < recency)::INT + (r3 < recency)::INT + (r4 < recency)::INT))::INTEGER AS r_score,
         (1 + (f1 < frequency)::INT + (f2 < frequency)::INT + (f3 < frequency)::INT + (f4 < frequency)::INT)::INTEGER AS f_score,
         (1 + (m1 < monetary)::INT + (m2 < monetary)::INT + (m3 < monetary)::INT + (m4 < monetary)::INT)::INTEGER AS m_score
  FROM m, wide
)
SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_code,
       (r_score + f_score + m_score)::DOUBLE / 3 AS rfm_avg
FROM s
"""


RFM_SEGMENTATION_SQL = f"""
SELECT *,
       CASE WHEN rfm_avg > 4 THEN 'Diamond' WHEN rfm_avg > 3 THEN 'Platinum' WHEN rfm_avg > 2 THEN 'Gold'
            WHEN rfm_avg > 1 THEN 'Silver' ELSE 'Bronze' END AS tier,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 3 THEN 'Potential Loyalists'
            WHEN f_score >= 3 THEN 'At Risk'
            ELSE 'Hibernating' END AS segment
FROM ({RFM_SCORES_SQL})
"""

RFM_TIER_SUMMARY_SQL = f"""
WITH p AS (
  SELECT tier, segment, COUNT(*) AS customers, SUM(monetary) AS monetary
  FROM ({RFM_SEGMENTATION_SQL}) GROUP BY 1, 2
)
SELECT tier, segment, customers, monetary,
       (100 * SUM(customers) OVER (PARTITION BY tier))::DOUBLE / SUM(customers) OVER () AS tier_customer_pct,
       100 * SUM(monetary) OVER (PARTITION BY tier) / NULLIF(SUM(monetary) OVER (), 0) AS tier_monetary_pct,
       (100 * customers)::DOUBLE / SUM(customers) OVER (PARTITION BY tier) AS segment_pct_of_tier
FROM p
"""


TIER_DEMOGRAPHICS_SQL = f"""
WITH seg AS ({RFM_SEGMENTATION_SQL}), d AS ({DEMOGRAPHICS_CLEANING_SQL}), a AS ({ADDRESS_CLEANING_SQL}),
m AS (
  SELECT d.age_class, d.gender, a.state, d.wealth_segment, a.property_valuation, d.job_industry_category
  FROM seg JOIN d ON d.customer_id = seg.customer_id JOIN a ON a.customer_id = seg.customer_id
  WHERE seg.tier = 'Diamond'
)
SELECT CASE WHEN GROUPING(age_class) = 0 THEN 'age_class,gender'
            WHEN GROUPING(wealth_segment) = 0 THEN 'wealth_segment,state'
            WHEN GROUPING(state) = 0 THEN 'state'
            WHEN GROUPING(property_valuation) = 0 THEN 'property_valuation'
            ELSE 'job_industry_category' END AS "grouping",
       age_class, gender, state, wealth_segment, property_valuation, job_industry_category,
       COUNT(*) AS customers
FROM m
GROUP BY GROUPING SETS ((age_class, gender), (state), (wealth_segment, state), (property_valuation),
                        (job_industry_category))
"""
