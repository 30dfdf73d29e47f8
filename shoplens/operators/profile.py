"""Column profiling over whole tables, one Spark job per report.

Wide tables are reshaped to a long ``(column_name, value)`` form with ``unpivot`` and then
aggregated by column, so a single shuffle with map-side partial aggregation serves every
column at once; a value that holds a large share of a column is merged before it is
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.missing import MISSING_TOKENS, is_missing
from shoplens.functions.numbers import pct
from shoplens.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def plain_decimal(text: Column) -> Column:
    """The text of a double without an exponent: ``1.5E-4`` as ``0.00015``; every digit stays."""
    sign, first, rest, power = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    digits = F.concat(first, F.when(rest == "0", "").otherwise(rest))
    power = power.try_cast("int")
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."),
                     F.coalesce(F.nullif(F.substring(whole, power + 2, F.length(whole)), F.lit("")), F.lit("0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))


def value_text(df: DataFrame, name: str) -> Column:
    """A value as text: strings unchanged, integers in plain decimal, doubles in their
    shortest round-trip decimal with at least one digit after the point (1.0, 1234.5)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_decimal(c.cast("string"))
    return c.cast("string")


def long_values(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """``(column_name, value, missing)`` with one row per input row and column; ``value``
    is the text form, NULL when missing. Built with ``unpivot`` (a code-generated
    ``Expand``), so no per-row arrays are materialised."""
    if not columns:
        raise ValueError("no columns to profile")
    texts = df.select(*[F.when(is_missing(df, c, tokens), F.lit(None).cast("string"))
                        .otherwise(value_text(df, c)).alias(c) for c in columns])
    long = texts.unpivot([], list(columns), "column_name", "value")
    return long.withColumn("missing", F.col("value").isNull())


def value_counts(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS,
                 include_missing: bool = False) -> DataFrame:
    """Rows per (column_name, value); missing values form a NULL value when included."""
    long = long_values(df, columns, tokens)
    if not include_missing:
        long = long.filter(~F.col("missing"))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))


def profile_columns(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Per column: stored type, rows, non-missing rows and distinct non-missing values."""
    counts = value_counts(df, df.columns, tokens, include_missing=True)
    per_col = counts.groupBy("column_name").agg(
        F.sum("frequency").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("frequency"))), F.lit(0))
        .alias("non_missing"),
        F.count("value").alias("distinct_values"))
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields],
        "column_name string, data_type string")
    return F.broadcast(types).join(per_col, "column_name", "left").select(
        "column_name", "data_type", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in ("rows", "non_missing", "distinct_values")])


def missing_by_column(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Missing count and percent (half up, 2 decimals) per column, all columns listed."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(is_missing(df, c, tokens)).alias(c) for c in df.columns])
    long = counts.select("__rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_count")) for c in df.columns])))
    return long.select("column_name", "missing_count",
                       pct("missing_count", "__rows").alias("missing_pct"))


def incomplete_rows(df: DataFrame, exclude: Sequence[str] = (),
                    tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Rows, rows with any missing value outside ``exclude``, and their percent."""
    cols = [c for c in df.columns if c not in set(exclude)]
    any_missing = F.lit(False)
    for c in cols:
        any_missing = any_missing | is_missing(df, c, tokens)
    return (df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_missing).alias("incomplete_rows"))
            .withColumn("incomplete_pct", pct("incomplete_rows", "rows")))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows, extra copies of whole rows (NULL equal to NULL) and whether any exist."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
                       F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
            .withColumn("has_duplicates", F.col("duplicate_rows") > 0))


def numeric_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value double)`` for the listed columns, NaN as NULL."""
    values = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
                         for c in columns])
    return values.unpivot([], list(columns), "column_name", "value")


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None,
                     approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    Quartiles interpolate linearly between order statistics (position p x (count - 1)),
    found by a distributed sort (``shoplens.operators.quantiles``); ``approx_accuracy``
    switches to bounded-memory sketches whose rank error is at most count / accuracy,
    which skips the sort.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    found = describe_values(numeric_long(df, columns), ["column_name"], approx_accuracy)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").withColumn("count", F.coalesce("count", F.lit(0)))


def describe_values(long: DataFrame, group: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """``describe_numeric`` over a long ``(group..., value)`` table, so that columns of
    several tables share one sort."""
    v = F.col("value")
    stats = long.groupBy(*group).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        *([F.percentile_approx(v, F.array(*[F.lit(p) for p in QUARTILES]), approx_accuracy)
           .cast("array<double>").alias("__q")] if approx_accuracy else []))
    if not approx_accuracy:
        qs = exact_quantiles(long, list(group), "value", QUARTILES).select(
            *group, F.col("quantiles").alias("__q"))
        stats = stats.join(qs, list(group), "left")
    return stats.select(
        *group, "count", "mean", "std", "min",
        *[F.col("__q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))],
        "max")


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None,
                         tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Non-missing count, distinct count, most frequent value (ties: smallest value) and its
    frequency per text column."""
    columns = list(columns) if columns is not None else string_columns(df)
    counts = value_counts(df, columns, tokens)
    per = counts.groupBy("column_name").agg(
        F.sum("frequency").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("frequency")).alias("nf"), F.col("value").alias("v"))).alias("__top"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return F.broadcast(names).join(per, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        F.col("__top.v").alias("top"), (-F.col("__top.nf")).cast("long").alias("freq"))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram per column over [min, max]; bin b covers
    [min + (b-1)w, min + bw) and the last bin also holds max. Every bin is listed; a
    constant column has a single bin with equal bounds."""
    values = numeric_long(df, columns).filter(F.col("value").isNotNull())
    stats = values.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # One row per column: its size is bounded by the number of columns profiled.
    stats = F.broadcast(stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins))
    v, lo, w = F.col("value"), F.col("lo"), F.col("w")
    bin_of = F.lit(1)
    for k in range(1, bins):
        bin_of = bin_of + F.when(v >= lo + F.lit(k) * w, 1).otherwise(0)
    bin_of = F.when(F.col("hi") == lo, F.lit(1)).otherwise(bin_of)
    counts = (values.join(stats, "column_name")
              .groupBy("column_name", bin_of.cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("rows")))
    grid = stats.select(
        "column_name", "lo", "hi", "w",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1)))
                  .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"),
                    F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                    .otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
                    F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                    .otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def boxplot_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                  approx_accuracy: int | None = None) -> DataFrame:
    """Quartiles, fences at k x IQR, whiskers (extreme values inside the fences) and the
    number of values outside them, per column."""
    return boxplot_values(numeric_long(df, columns), ["column_name"], k, approx_accuracy)


def boxplot_values(long: DataFrame, group: Sequence[str], k: float = 1.5,
                   approx_accuracy: int | None = None) -> DataFrame:
    """``boxplot_stats`` over a long ``(group..., value)`` table."""
    group = list(group)
    values = long.filter(F.col("value").isNotNull())
    v = F.col("value")
    if approx_accuracy:
        qs = (values.groupBy(*group)
              .agg(F.percentile_approx(v, F.array(*[F.lit(p) for p in QUARTILES]), approx_accuracy)
                   .cast("array<double>").alias("__q")))
    else:
        qs = exact_quantiles(values, group, "value", QUARTILES).select(
            *group, F.col("quantiles").alias("__q"))
    quart = (qs.select(*group, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                       F.col("__q")[2].alias("q3"))
             .withColumn("iqr", F.col("q3") - F.col("q1"))
             .withColumn("lower_fence", F.col("q1") - F.lit(k) * F.col("iqr"))
             .withColumn("upper_fence", F.col("q3") + F.lit(k) * F.col("iqr")))
    # One row per profiled column: bounded by the number of columns.
    fences = F.broadcast(quart.select(*group, "lower_fence", "upper_fence"))
    lf, uf = F.col("lower_fence"), F.col("upper_fence")
    tails = (values.join(fences, group)
             .groupBy(*group)
             .agg(F.min(F.when(v >= lf, v)).alias("lower_whisker"),
                  F.max(F.when(v <= uf, v)).alias("upper_whisker"),
                  F.count_if((v < lf) | (v > uf)).alias("outliers")))
    return quart.join(tails, group).select(
        *group, "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
        "lower_whisker", "upper_whisker", "outliers")


def sample_rows(df: DataFrame, n: int, seed: int, columns: Sequence[str] | None = None) -> DataFrame:
    """A repeatable sample of ``min(n, rows)`` rows without replacement.

    Rows are ranked by a seeded hash of their contents and the first ``n`` are kept: the
    draw does not depend on partitioning, and Spark keeps only a per-partition top ``n``
    before merging, so memory stays bounded by ``n``.
    """
    cols = list(columns) if columns is not None else df.columns
    picked = df.select(*cols).withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    return picked.orderBy("__h", *cols).limit(n).drop("__h")


def distinct_values(df: DataFrame, columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """Distinct combinations of ``columns`` among the rows matching ``where``; NULLs
    compare equal."""
    rows = df.filter(where) if where is not None else df
    return rows.select(*columns).distinct()
