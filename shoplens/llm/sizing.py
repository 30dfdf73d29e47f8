"""Numbers of tasks that follow the size of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text behind the rows of one task, about.
TASK_BYTES = 256 << 20


def into_ranges(df: DataFrame, order: list[str | Column], texts: DataFrame, text: str) -> DataFrame:
    """``df`` range-partitioned by ``order``, in more tasks than usual if its ``texts`` need them.

    Spark's setting for shuffles holds while it leaves a task no more than ``TASK_BYTES`` of text.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = (texts.select(F.sum(F.octet_length(text))).first()[0] or 0) // TASK_BYTES
    return df.repartitionByRange(needed, *order) if needed > usual else df.repartitionByRange(*order)
