"""Forward fill over a whole table in the order of a unique numeric column.

A window without a partition key runs in a single task. Instead the order column's range
is cut into buckets of about equal numbers of rows. Each bucket is filled by its own window, the last non-missing value
of every bucket is carried forward over the small bucket table, and the carried value
fills the gaps left at the start of each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranges import with_even_ranges


def forward_fill(df: DataFrame, columns: Sequence[str], order_by: str,
                 rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Replace NULLs in ``columns`` by the last non-NULL value at a lower ``order_by``;
    leading NULLs stay NULL. ``order_by`` must be a unique integral column."""
    key = F.col(order_by)
    keyed = with_even_ranges(df, order_by, "__bucket", rows_per_bucket)

    inside = Window.partitionBy("__bucket").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    filled = keyed.select("*", *[F.last(c, ignorenulls=True).over(inside).alias(f"__in_{c}")
                                 for c in columns])

    # Last non-NULL value of each bucket, then carried across buckets. The bucket table has
    # one row per bucket (rows / rows_per_bucket), so the global window over it is small.
    tails = keyed.groupBy("__bucket").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), key)).alias(f"__tail_{c}") for c in columns])
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select("__bucket", *[F.last(f"__tail_{c}", ignorenulls=True).over(before)
                                         .alias(f"__carry_{c}") for c in columns])
    out = filled.join(F.broadcast(carried), "__bucket", "left")
    return out.select(*[F.coalesce(F.col(c), F.col(f"__in_{c}"), F.col(f"__carry_{c}")).alias(c)
                        if c in columns else F.col(c) for c in df.columns])
