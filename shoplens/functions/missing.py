"""Missing values: NULL, NaN and the usual text placeholders.

Spark keeps text such as ``n/a`` as a value, whereas spreadsheet-style exports use it to
mean "no value". These helpers make both forms NULL, or test for them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text placeholders treated as missing by the profiling reports.
MISSING_TOKENS: tuple[str, ...] = ("n/a", "NA", "N/A", "NULL", "NaN", "")

# The wider set recognised when reading raw customer files for cleaning.
READ_MISSING_TOKENS: tuple[str, ...] = ("n/a", "NA", "N/A", "NULL", "null", "NaN", "nan", "")


def is_missing(df: DataFrame, name: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True where column ``name`` is NULL, NaN (floating point) or a missing-value token."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return c.isNull() | c.isin(list(tokens))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def normalize_missing(df: DataFrame, tokens: Sequence[str] = READ_MISSING_TOKENS,
                      columns: Iterable[str] | None = None) -> DataFrame:
    """Replace missing-value tokens in text columns, and NaN in floating columns, by NULL."""
    wanted = set(columns) if columns is not None else None
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if wanted is not None and f.name not in wanted:
            exprs.append(c)
        elif isinstance(f.dataType, T.StringType):
            exprs.append(F.when(c.isin(list(tokens)), F.lit(None).cast("string"))
                         .otherwise(c).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.when(F.isnan(c), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)
