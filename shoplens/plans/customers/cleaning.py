"""Cleaning of the raw customer files: demographics, addresses, transactions and the
prospect list, plus prospect targeting.

The steps follow the analysts' notebook order, which matters: last names are filled
before incomplete rows are dropped, blank-header columns are dropped before incomplete
rows (or every row would go), and gaps are forward-filled before deceased customers are
removed so that their rows can still donate values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import age_class, age_in_years, parse_date, serial_to_date
from shoplens.functions.missing import MISSING_TOKENS, READ_MISSING_TOKENS, normalize_missing
from shoplens.functions.numbers import parse_currency
from shoplens.operators.fill import forward_fill
from shoplens.session import checkpoint_root, work_dir
from shoplens.sources.files import write_csv
from shoplens.sources.tables import read_table

# Whole-value replacements for gender spellings.
GENDER_MAP: dict[str, str] = {"F": "Female", "Femal": "Female", "U": "Female", "M": "Male"}
# Whole-value replacements for long state names.
STATE_MAP: dict[str, str] = {"New South Wales": "NSW", "Victoria": "VIC"}

FILLED_COLUMNS = ("job_title", "job_industry_category", "DOB", "tenure")

DEMOGRAPHICS_COLUMNS = (
    "customer_id", "first_name", "last_name", "gender", "past_3_years_bike_related_purchases",
    "DOB", "job_title", "job_industry_category", "wealth_segment", "owns_car", "tenure", "age_class")

TRANSACTION_COLUMNS = (
    "transaction_id", "product_id", "customer_id", "transaction_date", "online_order", "brand",
    "product_line", "product_class", "product_size", "list_price", "standard_cost",
    "product_first_sold_date")


def drop_irrelevant(df: DataFrame, names: Sequence[str] = (), unnamed: bool = True) -> DataFrame:
    """Drop named junk columns and, with ``unnamed``, blank-header columns (``_cN`` as
    Spark names them, ``Unnamed: N`` in other exports)."""
    blank = [c for c in df.columns if unnamed and (c.startswith("Unnamed:") or
                                                    (c.startswith("_c") and c[2:].isdigit()))]
    return df.drop(*names, *blank)


def fill_from_column(df: DataFrame, target: str, source: str) -> DataFrame:
    return df.withColumn(target, F.coalesce(F.col(target), F.col(source)))


def standardize_values(df: DataFrame, mappings: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Whole-value replacement restricted to the given columns; other values unchanged."""
    out = df
    for column, mapping in mappings.items():
        c = F.col(column)
        expr = c
        for old, new in mapping.items():
            expr = F.when(c == old, F.lit(new)).otherwise(expr)
        out = out.withColumn(column, expr)
    return out


def exclude_flagged(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Remove rows whose ``column`` is one of ``values`` (NULL rows are kept), then drop
    the column."""
    c = F.col(column)
    return df.filter(c.isNull() | ~c.isin(list(values))).drop(column)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropna("any", subset=list(subset) if subset else None)


def coerce_types(df: DataFrame, types: Mapping[str, str],
                 date_formats: Sequence[str] = ("yyyy-MM-dd",)) -> DataFrame:
    """Cast columns to the given Spark types: numbers truncate to integers (through a
    double, so text like ``12.0`` works) and text becomes a date with ``date_formats``.
    Values that do not convert become NULL."""
    out = df
    for column, dtype in types.items():
        c = F.col(column)
        if dtype == "date":
            expr = parse_date(c, date_formats)
        elif dtype in ("int", "bigint", "long", "smallint"):
            expr = c.try_cast("double").cast(dtype)
        else:
            expr = c.try_cast(dtype)
        out = out.withColumn(column, expr)
    return out


def clean_demographics(raw: DataFrame, as_of: str = "2024-01-01", order_by: str = "customer_id",
                       gender_map: Mapping[str, str] = GENDER_MAP) -> DataFrame:
    df = normalize_missing(raw, READ_MISSING_TOKENS)
    df = drop_irrelevant(df, names=["default"])
    df = fill_from_column(df, "last_name", "first_name")
    df = forward_fill(df, FILLED_COLUMNS, order_by)
    df = standardize_values(df, {"gender": gender_map})
    df = exclude_flagged(df, "deceased_indicator", ["Y"])
    df = coerce_types(df, {"DOB": "date", "tenure": "bigint"})
    df = df.withColumn("age_class", age_class(age_in_years("DOB", as_of)))
    return df.select(*DEMOGRAPHICS_COLUMNS)


def clean_addresses(raw: DataFrame, state_map: Mapping[str, str] = STATE_MAP) -> DataFrame:
    return standardize_values(raw, {"state": state_map})


def clean_transactions(raw: DataFrame, origin: str = "1900-01-01") -> DataFrame:
    df = drop_irrelevant(raw)
    df = drop_incomplete(normalize_missing(df, MISSING_TOKENS))
    df = df.select(
        F.col("transaction_id").cast("long").alias("transaction_id"),
        F.col("product_id").cast("long").alias("product_id"),
        F.col("customer_id").cast("long").alias("customer_id"),
        parse_date("transaction_date").alias("transaction_date"),
        "online_order", "order_status", "brand", "product_line", "product_class", "product_size",
        "list_price", parse_currency("standard_cost").alias("standard_cost"),
        serial_to_date("product_first_sold_date", origin).alias("product_first_sold_date"))
    return exclude_flagged(df, "order_status", ["Cancelled"]).select(*TRANSACTION_COLUMNS)


def recent_transactions(cleaned: DataFrame, start: str = "2023-10-01", last: str = "2023-12-30") -> DataFrame:
    # Newest first; the ids only spread one busy day over several sort tasks.
    return (cleaned.filter(F.col("transaction_date").between(F.lit(start).cast("date"),
                                                             F.lit(last).cast("date")))
            .orderBy(F.desc("transaction_date"), "transaction_id", "customer_id"))


def clean_prospects(raw: DataFrame, as_of: str = "2024-01-01") -> DataFrame:
    df = drop_irrelevant(raw)
    df = normalize_missing(df, MISSING_TOKENS)
    df = fill_from_column(df, "last_name", "first_name")
    df = drop_incomplete(df)
    df = df.withColumn("DOB", parse_date("DOB"))
    return df.withColumn("age_class", age_class(age_in_years("DOB", as_of)))


# Industries the targeting rules favour.
TARGET_INDUSTRIES = ("Manufacturing", "Financial Services", "Health")


def target_prospects(cleaned: DataFrame, age_classes: Sequence[int] = (40, 50),
                     industries: Sequence[str] = TARGET_INDUSTRIES,
                     wealth: str = "Mass Customers", state: str = "NSW",
                     valuation: tuple[int, int] = (7, 10), match: str = "any") -> DataFrame:
    """Prospects meeting any (or, with ``match="all"``, every) targeting rule, by rank.

    Labels are matched exactly, so the default ``"Mass Customers"`` does not match the
    singular spelling; pass the label the data uses to change that.
    """
    rules = [
        F.col("age_class").isin(list(age_classes)),
        F.col("job_industry_category").isin(list(industries)),
        (F.col("wealth_segment") == wealth) & (F.col("state") == state),
        F.col("property_valuation").between(*valuation),
    ]
    cond = rules[0]
    for r in rules[1:]:
        cond = (cond | r) if match == "any" else (cond & r)
    # By rank; the other columns only spread a large tie over several sort tasks.
    return (cleaned.filter(F.coalesce(cond, F.lit(False)))
            .orderBy("Rank", F.desc("Value"), "last_name", "first_name", "address"))


TARGET_DISTRIBUTION_COLUMNS = ("age_class", "job_industry_category", "wealth_segment", "state",
                               "property_valuation")


def target_distributions(targets: DataFrame,
                         columns: Sequence[str] = TARGET_DISTRIBUTION_COLUMNS) -> DataFrame:
    """Targeted prospects per value of each profile column, values as text."""
    texts = targets.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return (texts.unpivot([], list(columns), "column_name", "value")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("prospects")))


def _saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder, write it as CSV with a
    header below the run's work folder, and return the materialised rows (the CSV export
    cannot tell empty text from NULL when read back)."""
    checkpoint_root(spark)
    done = df.checkpoint(eager=True)
    write_csv(done, f"{work_dir(spark, name)}/csv")
    return done


def run_demographics_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, clean_demographics(read_table(spark, root, "customer_demographics")),
                  "demographics_cleaned")


def run_address_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, clean_addresses(read_table(spark, root, "customer_addresses")),
                  "addresses_cleaned")


def run_transaction_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, clean_transactions(read_table(spark, root, "customer_transactions")),
                  "transactions_cleaned")


def run_recent_transactions(spark: SparkSession, root: str) -> DataFrame:
    return recent_transactions(clean_transactions(read_table(spark, root, "customer_transactions")))


def run_prospect_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return clean_prospects(read_table(spark, root, "new_customer_list"))


def run_prospect_targeting(spark: SparkSession, root: str) -> DataFrame:
    targets = target_prospects(clean_prospects(read_table(spark, root, "new_customer_list")))
    return _saved(spark, targets, "prospect_targets").orderBy("Rank", F.desc("Value"), "last_name",
                                                              "first_name", "address")


def run_prospect_target_distributions(spark: SparkSession, root: str) -> DataFrame:
    return target_distributions(target_prospects(clean_prospects(read_table(spark, root, "new_customer_list"))))


def run_transaction_sample(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.profile import sample_rows
    raw = read_table(spark, root, "customer_transactions")
    return sample_rows(drop_irrelevant(raw), n=1000, seed=7)


ADDRESS_CLEANING_SQL = """
SELECT customer_id, address, postcode,
       CASE state WHEN 'New South Wales' THEN 'NSW' WHEN 'Victoria' THEN 'VIC' ELSE state END AS state,
       country, property_valuation
FROM customer_addresses
"""


_TRANSACTION_TEXT = ("transaction_date", "order_status", "brand", "product_line", "product_class",
                     "product_size", "standard_cost")
_TRANSACTION_NUMBERS = ("transaction_id", "product_id", "customer_id", "online_order", "list_price",
                        "product_first_sold_date")
_TRANSACTION_COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL AND {c} NOT IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '')" for c in _TRANSACTION_TEXT]
    + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in _TRANSACTION_NUMBERS])

TRANSACTION_CLEANING_SQL = f"""
SELECT trunc(transaction_id)::BIGINT AS transaction_id, trunc(product_id)::BIGINT AS product_id,
       trunc(customer_id)::BIGINT AS customer_id, TRY_CAST(transaction_date AS DATE) AS transaction_date,
       online_order, brand, product_line, product_class, product_size, list_price,
       TRY_CAST(replace(replace(standard_cost, '$', ''), ',', '') AS DOUBLE) AS standard_cost,
       DATE '1900-01-01' + trunc(product_first_sold_date)::INTEGER AS product_first_sold_date
FROM customer_transactions
WHERE {_TRANSACTION_COMPLETE} AND order_status <> 'Cancelled'
"""


DEMOGRAPHICS_CLEANING_SQL = """
WITH n AS (
  SELECT customer_id, past_3_years_bike_related_purchases,
         CASE WHEN isnan(tenure) THEN NULL ELSE tenure END AS tenure,
         CASE WHEN first_name IN ('n/a', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', '') THEN NULL ELSE first_name END AS first_name,
         CASE WHEN last_name IN ('n/a', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', '') THEN NULL ELSE last_name END AS last_name,
         CASE WHEN gender IN ('n/a', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', '') THEN NULL ELSE gender END AS gender,
         CASE WHEN DOB IN ('n/a', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', '') THEN NULL ELSE DOB END AS DOB,
         CASE WHEN job_title IN ('n/a', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', '') THEN NULL ELSE job_title END AS job_title,
         CASE WHEN job_industry_category IN ('n/a', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', '') THEN NULL ELSE job_industry_category END AS job_industry_category,
         CASE WHEN wealth_segment IN ('n/a', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', '') THEN NULL ELSE wealth_segment END AS wealth_segment,
         CASE WHEN deceased_indicator IN ('n/a', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', '') THEN NULL ELSE deceased_indicator END AS deceased_indicator,
         CASE WHEN owns_car IN ('n/a', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', '') THEN NULL ELSE owns_car END AS owns_car
  FROM customer_demographics
), f AS (
  SELECT customer_id, first_name, COALESCE(last_name, first_name) AS last_name, gender,
         past_3_years_bike_related_purchases, wealth_segment, deceased_indicator, owns_car,
         last_value(job_title IGNORE NULLS) OVER w AS job_title,
         last_value(job_industry_category IGNORE NULLS) OVER w AS job_industry_category,
         last_value(DOB IGNORE NULLS) OVER w AS DOB,
         last_value(tenure IGNORE NULLS) OVER w AS tenure
  FROM n
  WINDOW w AS (ORDER BY customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), c AS (
  SELECT *, TRY_CAST(DOB AS DATE) AS dob_date FROM f
  WHERE deceased_indicator IS NULL OR deceased_indicator <> 'Y'
)
SELECT customer_id, first_name, last_name,
       CASE gender WHEN 'F' THEN 'Female' WHEN 'Femal' THEN 'Female' WHEN 'U' THEN 'Female'
                   WHEN 'M' THEN 'Male' ELSE gender END AS gender,
       past_3_years_bike_related_purchases, dob_date AS DOB, job_title, job_industry_category,
       wealth_segment, owns_car, trunc(tenure)::BIGINT AS tenure,
       (round_even((2024 - year(dob_date)
                    - CASE WHEN 101 < month(dob_date) * 100 + day(dob_date) THEN 1 ELSE 0 END) / 10.0, 0)
        * 10)::INTEGER AS age_class
FROM c
"""


PROSPECT_CLEANING_SQL = """
WITH n AS (
  SELECT CASE WHEN first_name IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '') THEN NULL ELSE first_name END AS first_name,
         CASE WHEN last_name IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '') THEN NULL ELSE last_name END AS last_name,
         CASE WHEN gender IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '') THEN NULL ELSE gender END AS gender,
         CASE WHEN DOB IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '') THEN NULL ELSE DOB END AS DOB,
         CASE WHEN job_title IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '') THEN NULL ELSE job_title END AS job_title,
         CASE WHEN job_industry_category IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '') THEN NULL ELSE job_industry_category END AS job_industry_category,
         CASE WHEN wealth_segment IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '') THEN NULL ELSE wealth_segment END AS wealth_segment,
         CASE WHEN deceased_indicator IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '') THEN NULL ELSE deceased_indicator END AS deceased_indicator,
         CASE WHEN owns_car IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '') THEN NULL ELSE owns_car END AS owns_car,
         CASE WHEN address IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '') THEN NULL ELSE address END AS address,
         CASE WHEN state IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '') THEN NULL ELSE state END AS state,
         CASE WHEN country IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', '') THEN NULL ELSE country END AS country,
         past_3_years_bike_related_purchases,
         tenure,
         postcode,
         property_valuation,
         Rank,
         CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value
  FROM new_customer_list
), f AS (
  SELECT * REPLACE (COALESCE(last_name, first_name) AS last_name) FROM n
), c AS (
  SELECT first_name, last_name, gender, past_3_years_bike_related_purchases, TRY_CAST(DOB AS DATE) AS DOB, job_title, job_industry_category, wealth_segment, deceased_indicator, owns_car, tenure, address, postcode, state, country, property_valuation, Rank, Value FROM f WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND gender IS NOT NULL AND past_3_years_bike_related_purchases IS NOT NULL AND DOB IS NOT NULL AND job_title IS NOT NULL AND job_industry_category IS NOT NULL AND wealth_segment IS NOT NULL AND deceased_indicator IS NOT NULL AND owns_car IS NOT NULL AND tenure IS NOT NULL AND address IS NOT NULL AND postcode IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND property_valuation IS NOT NULL AND Rank IS NOT NULL AND Value IS NOT NULL
)
SELECT *, (round_even((2024 - year(DOB)
                       - CASE WHEN 101 < month(DOB) * 100 + day(DOB) THEN 1 ELSE 0 END) / 10.0, 0)
           * 10)::INTEGER AS age_class
FROM c
"""

PROSPECT_TARGETING_SQL = f"""
SELECT * FROM ({PROSPECT_CLEANING_SQL})
WHERE age_class IN (40, 50)
   OR job_industry_category IN ('Manufacturing', 'Financial Services', 'Health')
   OR (wealth_segment = 'Mass Customers' AND state = 'NSW')
   OR property_valuation BETWEEN 7 AND 10
"""

PROSPECT_TARGET_DISTRIBUTIONS_SQL = f"""
WITH t AS ({PROSPECT_TARGETING_SQL})
SELECT 'age_class' AS column_name, age_class::VARCHAR AS value, COUNT(*) AS prospects FROM t GROUP BY 2
UNION ALL SELECT 'job_industry_category', job_industry_category, COUNT(*) FROM t GROUP BY 2
UNION ALL SELECT 'wealth_segment', wealth_segment, COUNT(*) FROM t GROUP BY 2
UNION ALL SELECT 'state', state, COUNT(*) FROM t GROUP BY 2
UNION ALL SELECT 'property_valuation', property_valuation::VARCHAR, COUNT(*) FROM t GROUP BY 2
"""


RECENT_TRANSACTIONS_SQL = f"""
SELECT * FROM ({TRANSACTION_CLEANING_SQL})
WHERE transaction_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-30'
ORDER BY transaction_date DESC
"""
