"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. When a key is hot (a site
monitor's session, a busy airport) that task holds a large fraction of the input. The
join here finds the hot keys first, spreads each hot key's rows on the large side over
``buckets`` salt values, and copies the matching rows of the small side once per salt
value. Cold keys keep salt 0 and are joined as usual.

Hot keys are found on a seeded sample. A key is hot when it holds more than
``1 / max_hot_keys`` of the sampled rows, so at most ``max_hot_keys`` keys qualify and the
list is small enough to ship with the plan. Which keys are salted only affects balance,
never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__salt"


def hot_keys(df: DataFrame, key: str, max_hot_keys: int = 1000, min_rows: int = 100_000,
             sample_fraction: float = 0.01, seed: int = 17) -> list:
    """Values of ``key`` estimated to hold more than ``max(min_rows, rows / max_hot_keys)``
    rows of ``df``; at most ``max_hot_keys`` of them."""
    sample = df.select(key).sample(False, sample_fraction, seed)
    sampled_rows = sample.select(F.count(F.lit(1))).scalar()
    threshold = F.greatest(F.lit(min_rows * sample_fraction), sampled_rows / max_hot_keys)
    rows = (sample.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") > threshold).collect())
    return [r[key] for r in rows if r[key] is not None]


def _is_hot(key: str, hot: list) -> Column:
    return F.col(key).isin(hot) if hot else F.lit(False)


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str],
                salt_by: Sequence[str], condition: Column | None = None,
                how: str = "inner", buckets: int = 32, max_hot_keys: int = 1000,
                min_rows: int = 100_000, sample_fraction: float = 0.01) -> DataFrame:
    """Equi-join ``big`` with ``small`` on one key column (plus an optional extra
    ``condition`` over both sides' columns, which see the sides as ``b`` and ``s``),
    splitting hot keys of ``big`` over ``buckets`` tasks.

    ``salt_by`` names columns of ``big`` that spread a hot key's rows (a unique id is
    best). ``how`` is ``inner`` or ``left`` (keep every row of ``big``); each row of
    ``big`` meets the small side in exactly one salt bucket, so results equal the plain
    join.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports 'inner' and 'left'")
    if len(keys) != 1:
        raise ValueError("salted_join joins on a single key column")
    (key,) = keys
    hot = hot_keys(big, key, max_hot_keys, min_rows, sample_fraction)
    salted_big = big.withColumn(
        # NULL keys match nothing, so a left join may spread them freely.
        SALT, F.when(_is_hot(key, hot) | F.col(key).isNull(), F.pmod(F.xxhash64(*salt_by), F.lit(buckets)))
        .otherwise(F.lit(0)).cast("int"))
    spread_small = small.withColumn(
        SALT, F.explode(F.when(_is_hot(key, hot), F.sequence(F.lit(0), F.lit(buckets - 1)))
                        .otherwise(F.array(F.lit(0)))))
    b, s = salted_big.alias("b"), spread_small.alias("s")
    cond = [F.col(f"b.{k}") == F.col(f"s.{k}") for k in [key, SALT]]
    if condition is not None:
        cond.append(condition)
    joined = b.join(s, cond, how)
    right_only = [c for c in spread_small.columns if c not in {key, SALT}]
    return joined.select(*[F.col(f"b.{c}") for c in salted_big.columns if c != SALT],
                         *[F.col(f"s.{c}") for c in right_only])
