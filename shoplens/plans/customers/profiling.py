"""Data quality profiling of the raw customer tables.

Each report covers several tables and returns one long DataFrame with a ``table_name``
column; every table is profiled by one aggregation job (see ``shoplens.operators.profile``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.missing import MISSING_TOKENS, is_missing
from shoplens.functions.numbers import parse_currency
from shoplens.operators import profile
from shoplens.sources.tables import read_table

DEMOGRAPHICS = "customer_demographics"
ADDRESSES = "customer_addresses"
TRANSACTIONS = "customer_transactions"
PROSPECTS = "new_customer_list"

RAW_TABLES = (DEMOGRAPHICS, ADDRESSES, TRANSACTIONS)
ALL_TABLES = (DEMOGRAPHICS, ADDRESSES, TRANSACTIONS, PROSPECTS)

# Blank-header columns of the transaction export, excluded from completeness checks.
TRANSACTION_JUNK = tuple(f"_c{i}" for i in range(13, 26))

# Numeric columns behind the density and box plots.
PLOTTED_NUMERIC: dict[str, tuple[str, ...]] = {
    DEMOGRAPHICS: ("past_3_years_bike_related_purchases", "tenure"),
    ADDRESSES: ("postcode", "property_valuation"),
    TRANSACTIONS: ("list_price", "product_first_sold_date"),
}

# Categorical columns behind the count plots.
PLOTTED_CATEGORICAL: dict[str, tuple[str, ...]] = {
    DEMOGRAPHICS: ("gender", "job_industry_category", "wealth_segment", "deceased_indicator",
                   "owns_car"),
    ADDRESSES: ("state", "country", "property_valuation"),
    TRANSACTIONS: ("online_order", "order_status", "brand", "product_line", "product_class",
                   "product_size"),
}


def per_table(tables: dict[str, DataFrame], fn: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Apply ``fn`` to each table and stack the results under a ``table_name`` column."""
    parts = [fn(name, df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_tables(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def customer_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return per_table(tables, lambda _, df: profile.profile_columns(df))


def column_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct values of every column as text, with one NULL row for columns that have
    any missing value."""
    return per_table(tables, lambda _, df: profile.long_values(df, df.columns)
                     .select("column_name", "value").distinct())


def missing_by_column(tables: dict[str, DataFrame]) -> DataFrame:
    out = per_table(tables, lambda _, df: profile.missing_by_column(df))
    return out.orderBy("table_name", F.desc("missing_count"), "column_name")


def _exclusions(name: str) -> tuple[str, ...]:
    return TRANSACTION_JUNK if name == TRANSACTIONS else ()


def incomplete_row_rate(tables: dict[str, DataFrame]) -> DataFrame:
    return per_table(tables, lambda name, df: profile.incomplete_rows(df, _exclusions(name)))


def duplicate_row_check(tables: dict[str, DataFrame]) -> DataFrame:
    return per_table(tables, lambda _, df: profile.duplicate_rows(df))


def _numeric_long(tables: dict[str, DataFrame], columns: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Numeric values of every table as one long ``(table_name, column_name, value)``
    table, so that one distributed sort serves all of them."""
    return per_table(tables, lambda name, df: profile.numeric_long(
        df, columns[name] if columns else profile.numeric_columns(df)))


def numeric_summary(tables: dict[str, DataFrame], approx_accuracy: int | None = None) -> DataFrame:
    """Statistics of every numeric column; one without values has a count of 0."""
    key = ["table_name", "column_name"]
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, c) for name, df in tables.items() for c in profile.numeric_columns(df)]
    found = profile.describe_values(_numeric_long(tables), key, approx_accuracy)
    return (spark.createDataFrame(columns, "table_name string, column_name string")
            .join(found, key, "left").fillna(0, ["count"]))


def categorical_summary(tables: dict[str, DataFrame]) -> DataFrame:
    return per_table(tables, lambda _, df: profile.describe_categorical(df))


def value_frequencies(tables: dict[str, DataFrame],
                      columns: dict[str, Sequence[str]] = PLOTTED_CATEGORICAL) -> DataFrame:
    return per_table(tables, lambda name, df: profile.value_counts(df, columns[name]))


def numeric_histograms(tables: dict[str, DataFrame], bins: int = 10,
                       columns: dict[str, Sequence[str]] = PLOTTED_NUMERIC) -> DataFrame:
    return per_table(tables, lambda name, df: profile.histogram(df, columns[name], bins))


def boxplot_outliers(tables: dict[str, DataFrame], k: float = 1.5,
                     columns: dict[str, Sequence[str]] = PLOTTED_NUMERIC) -> DataFrame:
    return profile.boxplot_values(_numeric_long(tables, columns), ["table_name", "column_name"], k)


def customer_table_summary(tables: dict[str, DataFrame], key: str = "customer_id") -> DataFrame:
    """Records and distinct non-NULL customer ids per table (numeric ids compare by value)."""
    return per_table(tables, lambda _, df: df.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.col(key).cast("double")).alias("distinct_customers")))


def data_quality_rule_counts(demographics: DataFrame, addresses: DataFrame,
                             transactions: DataFrame, as_of: str = "2024-01-01",
                             tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Violation counts of the data quality rules, grouped under the seven quality
    dimensions. Every rule is one conditional count in a single pass per table."""
    def present(df: DataFrame, c: str):
        return ~is_missing(df, c, tokens)

    d, a, t = demographics, addresses, transactions
    dob = F.col("DOB")
    dob_date = F.try_to_date(dob, "yyyy-MM-dd")
    plausible = (dob.rlike(r"^\d{4}-\d{2}-\d{2}$") & dob_date.isNotNull()
                 & (dob_date >= F.lit("1900-01-01").cast("date"))
                 & (dob_date <= F.lit(as_of).cast("date")))
    gender = F.col("gender")
    junk_present = reduce(lambda x, y: x | y, [present(t, c) for c in TRANSACTION_JUNK if c in t.columns],
                          F.lit(False))

    def incomplete(df: DataFrame, exclude: Sequence[str]):
        cols = [c for c in df.columns if c not in set(exclude)]
        return reduce(lambda x, y: x | y, [is_missing(df, c, tokens) for c in cols], F.lit(False))

    d_rules = d.agg(
        F.count_if(present(d, "DOB") & ~F.coalesce(plausible, F.lit(False))).alias("dob_implausible"),
        F.count_if(incomplete(d, ())).alias("incomplete_rows"),
        F.count_if(present(d, "gender") & ~gender.isin("Female", "Male")).alias("nonstandard_gender"),
        F.count_if(F.col("deceased_indicator") == "Y").alias("deceased"),
        F.count_if(present(d, "default")).alias("irrelevant_values"),
        F.count_if(gender == "U").alias("unknown_gender"))
    a_rules = a.agg(
        F.count_if(~F.coalesce(F.col("state").isin("NSW", "VIC", "QLD"), F.lit(False)))
        .alias("nonstandard_state"))
    cost = F.col("standard_cost")
    t_rules = t.agg(
        F.count_if(incomplete(t, TRANSACTION_JUNK)).alias("incomplete_rows"),
        F.count_if(present(t, "standard_cost")).alias("cost_as_text"),
        F.count_if(junk_present).alias("irrelevant_values"),
        F.count_if(present(t, "standard_cost") & parse_currency(cost).isNull()).alias("cost_not_numeric"),
        F.count_if(F.col("product_id") == 0).alias("product_id_zero"))

    def rows(df: DataFrame, table: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(dim).alias("dimension"), F.lit(rule).alias("rule"),
                     F.lit(table).alias("table_name"), F.col(rule).cast("long").alias("violations"))
            for dim, rule in rules])))

    parts = [
        rows(d_rules, DEMOGRAPHICS, [("accuracy", "dob_implausible"), ("completeness", "incomplete_rows"),
                                     ("consistency", "nonstandard_gender"), ("currency", "deceased"),
                                     ("relevancy", "irrelevant_values"), ("relevancy", "unknown_gender")]),
        rows(a_rules, ADDRESSES, [("consistency", "nonstandard_state")]),
        rows(t_rules, TRANSACTIONS, [("completeness", "incomplete_rows"), ("consistency", "cost_as_text"),
                                     ("relevancy", "irrelevant_values"), ("validity", "cost_not_numeric"),
                                     ("validity", "product_id_zero")]),
    ]
    for name, df in ((DEMOGRAPHICS, d), (ADDRESSES, a), (TRANSACTIONS, t)):
        parts.append(profile.duplicate_rows(df).select(
            F.lit("uniqueness").alias("dimension"), F.lit("duplicate_rows").alias("rule"),
            F.lit(name).alias("table_name"), F.col("duplicate_rows").alias("violations")))
    return reduce(lambda x, y: x.unionByName(y), parts)


def run_customer_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return customer_table_profile(load_tables(spark, root, ALL_TABLES))


def run_column_domains(spark: SparkSession, root: str) -> DataFrame:
    return column_domains(load_tables(spark, root, ALL_TABLES))


def run_missing_by_column(spark: SparkSession, root: str) -> DataFrame:
    return missing_by_column(load_tables(spark, root, ALL_TABLES))


def run_incomplete_row_rate(spark: SparkSession, root: str) -> DataFrame:
    return incomplete_row_rate(load_tables(spark, root, RAW_TABLES))


def run_duplicate_row_check(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_row_check(load_tables(spark, root, RAW_TABLES))


def run_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return numeric_summary(load_tables(spark, root, RAW_TABLES))


def run_numeric_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    return numeric_summary(load_tables(spark, root, RAW_TABLES), approx_accuracy=10000)


def run_categorical_summary(spark: SparkSession, root: str) -> DataFrame:
    return categorical_summary(load_tables(spark, root, RAW_TABLES))


def run_value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return value_frequencies(load_tables(spark, root, RAW_TABLES))


def run_numeric_histograms(spark: SparkSession, root: str) -> DataFrame:
    return numeric_histograms(load_tables(spark, root, RAW_TABLES))


def run_boxplot_outliers(spark: SparkSession, root: str) -> DataFrame:
    return boxplot_outliers(load_tables(spark, root, RAW_TABLES))


def run_customer_table_summary(spark: SparkSession, root: str) -> DataFrame:
    return customer_table_summary(load_tables(spark, root, RAW_TABLES))


def run_data_quality_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, RAW_TABLES)
    return data_quality_rule_counts(t[DEMOGRAPHICS], t[ADDRESSES], t[TRANSACTIONS])


CUSTOMER_TABLE_SUMMARY_SQL = """
SELECT 'customer_demographics' AS table_name, COUNT(*) AS records,
       COUNT(DISTINCT customer_id) AS distinct_customers FROM customer_demographics
UNION ALL
SELECT 'customer_addresses', COUNT(*), COUNT(DISTINCT customer_id) FROM customer_addresses
UNION ALL
SELECT 'customer_transactions', COUNT(*), COUNT(DISTINCT customer_id) FROM customer_transactions
"""

DUPLICATE_ROW_CHECK_SQL = """
WITH d AS (
  SELECT 'customer_demographics' AS table_name, (SELECT COUNT(*) FROM customer_demographics) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_demographics)) AS distinct_rows
  UNION ALL
  SELECT 'customer_addresses', (SELECT COUNT(*) FROM customer_addresses),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_addresses))
  UNION ALL
  SELECT 'customer_transactions', (SELECT COUNT(*) FROM customer_transactions),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_transactions))
)
SELECT table_name, rows, rows - distinct_rows AS duplicate_rows, rows > distinct_rows AS has_duplicates
FROM d
"""


def _long_sql(table: str, with_row: bool = False) -> str:
    """SQL text unpivoting every column of ``table`` to text, NULLs kept."""
    if with_row:
        return (f"SELECT '{table}' AS table_name, rid, column_name, value FROM "
                f"(SELECT rid, COLUMNS(* EXCLUDE (rid))::VARCHAR FROM "
                f"(SELECT row_number() OVER () AS rid, * FROM {table})) "
                f"UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (rid))))")
    return (f"SELECT '{table}' AS table_name, column_name, value FROM "
            f"(SELECT COLUMNS(*)::VARCHAR FROM {table}) "
            f"UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))")


_MISSING_SQL = "(value IS NULL OR value IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', ''))"
_ALL_LONG_SQL = "\nUNION ALL\n".join(_long_sql(t) for t in ALL_TABLES)
_RAW_LONG_SQL = "\nUNION ALL\n".join(_long_sql(t) for t in RAW_TABLES)

MISSING_BY_COLUMN_SQL = f"""
WITH l AS ({_ALL_LONG_SQL})
SELECT table_name, column_name, COUNT(*) FILTER (WHERE {_MISSING_SQL}) AS missing_count,
       ((20000 * COUNT(*) FILTER (WHERE {_MISSING_SQL}) + COUNT(*)) // (2 * COUNT(*)))::DOUBLE / 100
         AS missing_pct
FROM l GROUP BY 1, 2
"""

COLUMN_DOMAINS_SQL = f"""
WITH l AS ({_ALL_LONG_SQL})
SELECT DISTINCT table_name, column_name, CASE WHEN {_MISSING_SQL} THEN NULL ELSE value END AS value
FROM l
"""

VALUE_FREQUENCIES_SQL = f"""
WITH l AS ({_RAW_LONG_SQL}), c(table_name, column_name) AS (VALUES
  {", ".join(f"('{t}', '{c}')" for t, cols in PLOTTED_CATEGORICAL.items() for c in cols)}
)
SELECT l.table_name, l.column_name, l.value, COUNT(*) AS frequency
FROM l JOIN c ON c.table_name = l.table_name AND c.column_name = l.column_name
WHERE NOT {_MISSING_SQL}
GROUP BY 1, 2, 3
"""

INCOMPLETE_ROW_RATE_SQL = f"""
WITH l AS ({"\nUNION ALL\n".join(_long_sql(t, with_row=True) for t in RAW_TABLES)}), r AS (
  SELECT table_name, rid,
         BOOL_OR({_MISSING_SQL} AND NOT (table_name = 'customer_transactions'
                 AND column_name IN ({", ".join(f"'{c}'" for c in TRANSACTION_JUNK)}))) AS incomplete
  FROM l GROUP BY 1, 2
)
SELECT table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE incomplete) AS incomplete_rows,
       ((20000 * COUNT(*) FILTER (WHERE incomplete) + COUNT(*)) // (2 * COUNT(*)))::DOUBLE / 100
         AS incomplete_pct
FROM r GROUP BY 1
"""

_TYPES_SQL = """
  SELECT table_name, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                        ELSE lower(data_type) END AS data_type
  FROM duckdb_columns()"""

CUSTOMER_TABLE_PROFILE_SQL = f"""
WITH l AS ({_ALL_LONG_SQL}), p AS (
  SELECT table_name, column_name, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE NOT {_MISSING_SQL}) AS non_missing,
         COUNT(DISTINCT CASE WHEN NOT {_MISSING_SQL} THEN value END) AS distinct_values
  FROM l GROUP BY 1, 2
), t AS ({_TYPES_SQL})
SELECT p.table_name, p.column_name, t.data_type, p.rows, p.non_missing, p.distinct_values
FROM p JOIN t ON t.table_name = p.table_name AND t.column_name = p.column_name
"""

CATEGORICAL_SUMMARY_SQL = f"""
WITH l AS ({_RAW_LONG_SQL}), t AS (
  SELECT table_name, column_name FROM ({_TYPES_SQL})
  WHERE data_type = 'string' AND table_name IN ({", ".join(f"'{x}'" for x in RAW_TABLES)})
), f AS (
  SELECT table_name, column_name, value, COUNT(*) AS n FROM l
  WHERE NOT {_MISSING_SQL} GROUP BY 1, 2, 3
), s AS (
  SELECT table_name, column_name, SUM(n)::BIGINT AS count, COUNT(*) AS "unique",
         first(value ORDER BY n DESC, value ASC) AS top, MAX(n) AS freq
  FROM f GROUP BY 1, 2
)
SELECT t.table_name, t.column_name, COALESCE(s.count, 0) AS count, COALESCE(s."unique", 0) AS "unique",
       s.top, s.freq
FROM t LEFT JOIN s ON s.table_name = t.table_name AND s.column_name = t.column_name
"""

NUMERIC_SUMMARY_SQL = f"""
WITH l AS ({_RAW_LONG_SQL}), t AS (
  SELECT table_name, column_name FROM ({_TYPES_SQL})
  WHERE data_type IN ('bigint', 'int', 'double') AND table_name IN ({", ".join(f"'{x}'" for x in RAW_TABLES)})
), v AS (
  SELECT l.table_name, l.column_name, TRY_CAST(l.value AS DOUBLE) AS x
  FROM l JOIN t ON t.table_name = l.table_name AND t.column_name = l.column_name
)
SELECT table_name, column_name, COUNT(x) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       MAX(x) AS max
FROM v GROUP BY 1, 2
"""

_PLOTTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c}::DOUBLE AS x FROM {t}"
    for t, cols in PLOTTED_NUMERIC.items() for c in cols)

NUMERIC_HISTOGRAMS_SQL = f"""
WITH v AS (SELECT * FROM ({_PLOTTED_VALUES_SQL}) WHERE x IS NOT NULL AND NOT isnan(x)), s AS (
  SELECT table_name, column_name, MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 10 AS w
  FROM v GROUP BY 1, 2
), b AS (
  SELECT v.table_name, v.column_name,
         CASE WHEN s.hi = s.lo THEN 1
              ELSE 1 + {" + ".join(f"(v.x >= s.lo + {k} * s.w)::INT" for k in range(1, 10))} END AS bin
  FROM v JOIN s ON s.table_name = v.table_name AND s.column_name = v.column_name
), n AS (
  SELECT table_name, column_name, bin, COUNT(*) AS rows FROM b GROUP BY 1, 2, 3
), g AS (
  SELECT table_name, column_name, lo, hi, w,
         unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 11) END) AS bin
  FROM s
)
SELECT g.table_name, g.column_name, g.bin::INTEGER AS bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin - 1) * g.w END AS bin_low,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * g.w END AS bin_high,
       COALESCE(n.rows, 0) AS rows
FROM g LEFT JOIN n ON n.table_name = g.table_name AND n.column_name = g.column_name AND n.bin = g.bin
"""

BOXPLOT_OUTLIERS_SQL = f"""
WITH v AS (SELECT * FROM ({_PLOTTED_VALUES_SQL}) WHERE x IS NOT NULL AND NOT isnan(x)), q AS (
  SELECT table_name, column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY 1, 2
), f AS (
  SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
)
SELECT f.table_name, f.column_name, f.q1, f.median, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       MIN(v.x) FILTER (WHERE v.x >= f.lower_fence) AS lower_whisker,
       MAX(v.x) FILTER (WHERE v.x <= f.upper_fence) AS upper_whisker,
       COUNT(*) FILTER (WHERE v.x < f.lower_fence OR v.x > f.upper_fence) AS outliers
FROM f JOIN v ON v.table_name = f.table_name AND v.column_name = f.column_name
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""


def _present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN ('n/a', 'NA', 'N/A', 'NULL', 'NaN', ''))"


DATA_QUALITY_RULE_COUNTS_SQL = f"""
WITH inc AS ({INCOMPLETE_ROW_RATE_SQL}), dup AS ({DUPLICATE_ROW_CHECK_SQL}), d AS (
  SELECT COUNT(*) FILTER (WHERE {_present_sql('DOB')} AND NOT COALESCE(
             regexp_full_match(DOB, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
             AND TRY_CAST(DOB AS DATE) BETWEEN DATE '1900-01-01' AND DATE '2024-01-01', FALSE))
           AS dob_implausible,
         COUNT(*) FILTER (WHERE {_present_sql('gender')} AND gender NOT IN ('Female', 'Male'))
           AS nonstandard_gender,
         COUNT(*) FILTER (WHERE deceased_indicator = 'Y') AS deceased,
         COUNT(*) FILTER (WHERE {_present_sql('"default"')}) AS irrelevant_values,
         COUNT(*) FILTER (WHERE gender = 'U') AS unknown_gender
  FROM customer_demographics
), a AS (
  SELECT COUNT(*) FILTER (WHERE NOT COALESCE(state IN ('NSW', 'VIC', 'QLD'), FALSE)) AS nonstandard_state
  FROM customer_addresses
), t AS (
  SELECT COUNT(*) FILTER (WHERE {_present_sql('standard_cost')}) AS cost_as_text,
         COUNT(*) FILTER (WHERE {" OR ".join(_present_sql(c) for c in TRANSACTION_JUNK)}) AS irrelevant_values,
         COUNT(*) FILTER (WHERE {_present_sql('standard_cost')}
                          AND TRY_CAST(replace(replace(standard_cost, '$', ''), ',', '') AS DOUBLE) IS NULL)
           AS cost_not_numeric,
         COUNT(*) FILTER (WHERE product_id = 0) AS product_id_zero
  FROM customer_transactions
)
SELECT 'accuracy' AS dimension, 'dob_implausible' AS rule, 'customer_demographics' AS table_name,
       dob_implausible AS violations FROM d
UNION ALL SELECT 'completeness', 'incomplete_rows', 'customer_demographics',
       (SELECT incomplete_rows FROM inc WHERE table_name = 'customer_demographics')
UNION ALL SELECT 'consistency', 'nonstandard_gender', 'customer_demographics', nonstandard_gender FROM d
UNION ALL SELECT 'currency', 'deceased', 'customer_demographics', deceased FROM d
UNION ALL SELECT 'relevancy', 'irrelevant_values', 'customer_demographics', irrelevant_values FROM d
UNION ALL SELECT 'relevancy', 'unknown_gender', 'customer_demographics', unknown_gender FROM d
UNION ALL SELECT 'consistency', 'nonstandard_state', 'customer_addresses', nonstandard_state FROM a
UNION ALL SELECT 'completeness', 'incomplete_rows', 'customer_transactions',
       (SELECT incomplete_rows FROM inc WHERE table_name = 'customer_transactions')
UNION ALL SELECT 'consistency', 'cost_as_text', 'customer_transactions', cost_as_text FROM t
UNION ALL SELECT 'relevancy', 'irrelevant_values', 'customer_transactions', irrelevant_values FROM t
UNION ALL SELECT 'validity', 'cost_not_numeric', 'customer_transactions', cost_not_numeric FROM t
UNION ALL SELECT 'validity', 'product_id_zero', 'customer_transactions', product_id_zero FROM t
UNION ALL SELECT 'uniqueness', 'duplicate_rows', table_name, duplicate_rows FROM dup
"""
