"""Looking up attributes of a fact table's rows in a dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   how: str = "left") -> DataFrame:
    """Equi-join ``fact.fact_key == dim.dim_key`` keeping all fact columns.

    Spark picks the strategy from the tables' sizes: a small dimension is broadcast, and the
    partitions of a very common key of a large one are split by adaptive execution.
    """
    return (fact.withColumn("__key", F.col(fact_key))
            .join(dim.withColumnRenamed(dim_key, "__key"), "__key", how).drop("__key"))
