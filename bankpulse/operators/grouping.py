"""Per-group measures attached to every row of the group.

A window over a group sorts and buffers the whole group in one task, so one hot key
(a customer holding a third of all rows) would stall a stage. Here the measures are
a hash aggregate instead (partial aggregation runs map-side), joined back on the
key; adaptive execution can split a hot key of that join across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are dealt in a join.
SPREAD = 16


def with_group_measures(df: DataFrame, key: str, *measures: Column, null_keys: bool = True) -> DataFrame:
    """``df`` with one extra column per aggregate ``measure`` over the rows sharing ``key``.

    With ``null_keys`` (the default), NULL keys form one group, as they would in a
    window partition. Callers whose key is never NULL pass ``null_keys=False``: a plain
    equi-join keeps the hash partitioning on ``key``, so a child already partitioned on
    it needs no further shuffle.
    """
    per_key = df.groupBy(key).agg(*measures)
    if not null_keys:
        return df.join(per_key, key)
    per_key = per_key.withColumnRenamed(key, "_group_key")
    return df.join(per_key, df[key].eqNullSafe(per_key["_group_key"])).drop("_group_key")


def join_spread(df: DataFrame, small: DataFrame, key: str, by: str, how: str = "inner", once: bool = False) -> DataFrame:
    """Join on ``key`` so that the rows of one key are dealt over many tasks by a hash of ``by``.

    For keys known to hold a large share of all rows. ``small``, with few rows for each key, is
    repeated for every part; ``how`` must keep the rows of ``df`` only. With ``once``, equal rows of
    ``df`` count once: they are dealt to the same task, so that the join needs no second shuffle of them.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int"))
    if once:
        dealt = dealt.repartition(key, "_part").distinct()
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part")
    # The copies are many times larger than the estimate of ``small`` says, so they are never broadcast.
    return dealt.join(small.select("*", parts).hint("merge"), [key, "_part"], how).drop("_part")
