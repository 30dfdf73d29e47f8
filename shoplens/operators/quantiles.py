"""Exact order statistics per group without holding a group's values in one task.

The values are range-partitioned and sorted by (group, value). Each row's position in its
partition comes from ``monotonically_increasing_id`` (its low 33 bits count rows within
the partition), the per-(partition, group) row counts form a small table whose prefix sums
give each block's first global rank, and the wanted ranks are picked with a join against
a broadcast of at most (groups x ranks wanted) rows. The work is one sort of the data;
no task ever holds more than its range partition.

The sorted, position-tagged values are checkpointed to the shared checkpoint folder, so
the counting pass and the selection pass see the same rows and a lost executor does not
change any position.
"""

from __future__ import annotations

from collections.abc import Sequence

Group = str | Sequence[str]


def _cols(group: Group) -> list[str]:
    return [group] if isinstance(group, str) else list(group)

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root

PID, IDX = "__pid", "__idx"


def values_at_ranks(values: DataFrame, group: Group, value: str, ranks: DataFrame,
                    partitions: int | None = None) -> DataFrame:
    """For each ``(group, rank)`` row of ``ranks`` (0-based, ascending order of the
    group's non-NULL values), the value at that rank. Ranks outside a group's range give
    no row."""
    spark = values.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = _cols(group)
    data = values.select(*group, value).filter(F.col(value).isNotNull())
    checkpoint_root(spark)
    # Sorted once and written to the shared checkpoint folder: both consumers below read
    # the same rows with the same positions.
    # The input position breaks ties, so that a value holding a large share of a column is
    # spread over several range partitions instead of landing in one.
    ordered = (data.withColumn("__tie", F.monotonically_increasing_id())
               .repartitionByRange(parts, *group, value, "__tie")
               .sortWithinPartitions(*group, value, "__tie")
               .withColumn(PID, F.spark_partition_id())
               .withColumn(IDX, F.monotonically_increasing_id()
                           - F.shiftleft(F.col(PID).cast("long"), 33))
               .checkpoint(eager=True))
    blocks = ordered.groupBy(PID, *group).agg(F.count(F.lit(1)).alias("__cnt"),
                                              F.min(IDX).alias("__first"))
    before = Window.partitionBy(*group).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, group): bounded by partitions x groups.
    blocks = blocks.withColumn("__start", F.coalesce(F.sum("__cnt").over(before), F.lit(0)))
    wanted = (ranks.join(blocks, group)
              .filter((F.col("rank") >= F.col("__start"))
                      & (F.col("rank") < F.col("__start") + F.col("__cnt")))
              .select(PID, *group, (F.col("rank") - F.col("__start") + F.col("__first")).alias(IDX),
                      "rank"))
    # At most one row per wanted rank.
    return (ordered.join(F.broadcast(wanted), [PID, *group, IDX])
            .select(*group, "rank", F.col(value).alias("value")))


def exact_quantiles(values: DataFrame, group: Group, value: str, probs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Per group: ``count`` of non-NULL values and ``quantiles``, an array with one entry
    per probability, interpolating linearly between the order statistics around position
    p x (count - 1), as pandas and SQL ``percentile_cont`` do. NULL for an empty group."""
    group = _cols(group)
    counts = values.groupBy(*group).agg(F.count(value).alias("__n"))
    pos = [(i, F.lit(p) * (F.col("__n") - 1)) for i, p in enumerate(probs)]
    targets = counts.filter(F.col("__n") > 0).select(
        *group, "__n", F.explode(F.array(*[F.struct(F.lit(i).alias("i"), x.alias("pos")) for i, x in pos]))
        .alias("t")).select(*group, "__n", "t.i", "t.pos")
    targets = targets.withColumn("lo", F.floor("pos").cast("long")).withColumn("hi", F.ceil("pos").cast("long"))
    ends = targets.select(*group, "i", "pos", "lo", F.explode(F.array(
        F.struct(F.lit(0).alias("end"), F.col("lo").alias("rank")),
        F.struct(F.lit(1).alias("end"), F.col("hi").alias("rank")))).alias("e")).select(
        *group, "i", "pos", "lo", "e.end", "e.rank")
    picked = values_at_ranks(values, group, value, ends.select(*group, "rank").distinct(), partitions)
    bounds = (ends.join(picked, [*group, "rank"])
              .groupBy(*group, "i", "pos", "lo")
              .agg(F.max(F.when(F.col("end") == 0, F.col("value"))).cast("double").alias("v_lo"),
                   F.max(F.when(F.col("end") == 1, F.col("value"))).cast("double").alias("v_hi")))
    interp = bounds.select(*group, "i", (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo"))
                                         * (F.col("pos") - F.col("lo"))).alias("q"))
    per_group = interp.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("i", "q"))).alias("__qs"))
    return (counts.join(per_group, group, "left")
            .select(*group, F.col("__n").alias("count"),
                    F.when(F.col("__n") > 0, F.transform("__qs", lambda s: s["q"])).alias("quantiles")))


def exact_cut_points(values: DataFrame, group: str, value: str, parts: int = 5,
                     partitions: int | None = None) -> DataFrame:
    """Per group, the ``parts - 1`` cut points c_k = the smallest value v such that at
    least k x n / parts values are <= v, as an ascending array ``cuts``."""
    counts = values.filter(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    ranks = counts.select(group, F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"),
                 (F.floor((F.col("__n") * k + (parts - 1)) / parts) - 1).cast("long").alias("rank"))
        for k in range(1, parts)])).alias("t")).select(group, "t.k", "t.rank")
    picked = values_at_ranks(values, group, value, ranks.select(group, "rank").distinct(), partitions)
    cuts = ranks.join(picked, [group, "rank"])
    return cuts.groupBy(group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("k", "value"))), lambda s: s["value"]).alias("cuts"))
