"""Cutting a table into ranges of a column with about equal numbers of rows."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_even_ranges(df: DataFrame, order_by: str, name: str, rows_per_range: int) -> DataFrame:
    """Add the column ``name`` with the number of each row's range of ``order_by``.

    Ranges follow the column's order and are cut at its approximate quantiles, so that gaps
    and distant values don't leave one of them with most rows; equal values share a range.
    """
    n = df.count()
    ranges = -(-n // rows_per_range)
    if ranges < 2:
        return df.withColumn(name, F.lit(0))
    place = f"__{name}_place"
    placed = df.withColumn(place, F.col(order_by).cast("double"))
    cuts = sorted(set(placed.approxQuantile(place, [i / ranges for i in range(1, ranges)], 0.1 / ranges))) or [0.0]
    cutter = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol=place, outputCol=name)
    return cutter.transform(placed).withColumn(name, F.col(name).cast("int")).drop(place)
