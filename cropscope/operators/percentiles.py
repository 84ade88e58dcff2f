"""Exact percentiles per group, for groups of any size.

The values of an ordinary group are gathered in one sorted list. A group of more than ``GATHERED_ROWS`` rows
is never held by one task. Its equal values are counted first, then placed in coarse buckets that follow the
order of the values. Bucket totals tell how many values lie before each bucket, and an order within each
bucket gives every value its ranks.

Interpolation follows Spark's ``percentile``: position q(n-1) between the values at the floor and
ceiling ranks, weighted by nearness.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a group whose values one task gathers at most. Spark may hold the lists of 128 groups at a time.
GATHERED_ROWS = 10_000
_STEPS = 256


def long_values(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Unpivot ``cols`` to ``(key, col, v)`` rows, dropping NULL values."""
    kv = F.explode(
        F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("double").alias("v")) for c in cols])
    ).alias("kv")
    return df.select(key, kv).select(key, "kv.col", "kv.v").where(F.col("v").isNotNull())


def _bucket(v: Column) -> Column:
    """A bucket number that never falls as the value grows; infinities and NaN (the largest) included."""
    size = F.log1p(F.least(F.abs(v), F.lit(1e300)))
    return F.when(F.isnan(v), F.lit(10**6)).otherwise(F.floor(F.signum(v) * size * _STEPS).cast("int"))


def _between(lo: Column, hi: Column, share: Column) -> Column:
    return F.when(lo == hi, lo).otherwise((1 - share) * lo + share * hi)


def _gathered_percentiles(df: DataFrame, key: str, cols: Sequence[str], levels: dict[str, float]) -> DataFrame:
    """Percentiles of groups whose values fit in one list."""
    lists = df.groupBy(key).agg(*[F.sort_array(F.collect_list(F.col(c).cast("double"))).alias(c) for c in cols])
    out = []
    for c in cols:
        for name, q in levels.items():
            pos = F.lit(float(q)) * (F.size(c) - 1)
            lo, hi = (F.get(c, side(pos).cast("int")) for side in (F.floor, F.ceil))
            out.append(_between(lo, hi, pos - F.floor(pos)).alias(f"{c}_{name}"))
    return lists.select(key, *out)


def _spread_percentiles(df: DataFrame, key: str, cols: Sequence[str], levels: dict[str, float]) -> DataFrame:
    """Percentiles of groups of any size, each spread over the buckets of its values."""
    group = [key, "col"]
    # Placed by bucket once, the values can be counted, ordered and summed up by bucket without moving again.
    values = long_values(df, key, cols).withColumn("bucket", _bucket(F.col("v"))).repartition(*group, "bucket")
    counts = values.groupBy(*group, "bucket", "v").agg(F.count("*").alias("c"))
    inside = counts.withColumn("upto", F.sum("c").over(Window.partitionBy(*group, "bucket").orderBy("v")))
    totals = counts.groupBy(*group, "bucket").agg(F.sum("c").alias("held"))
    totals = totals.select(
        *group, "bucket", (F.sum("held").over(Window.partitionBy(*group).orderBy("bucket")) - F.col("held")).alias("before"),
        F.sum("held").over(Window.partitionBy(*group)).alias("n"),
    )
    ranked = inside.join(totals, [*group, "bucket"]).withColumn("last", F.col("before") + F.col("upto") - 1)
    # Only values at a wanted rank go on, at most two per level, so the wide aggregation below meets few rows.
    ranks = [side(F.lit(float(q)) * (F.col("n") - 1)) for q in levels.values() for side in (F.floor, F.ceil)]
    ranked = ranked.where(reduce(or_, [rank.between(F.col("last") - F.col("c") + 1, F.col("last")) for rank in ranks]))
    aggs, out = [], []
    for c in cols:
        for name, q in levels.items():
            pos = F.lit(float(q)) * (F.col("n") - 1)
            for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
                holds = (F.col("col") == c) & rank.between(F.col("last") - F.col("c") + 1, F.col("last"))
                aggs.append(F.max(F.when(holds, F.col("v"))).alias(f"__{c}_{name}_{side}"))
            share = F.max(F.when(F.col("col") == c, pos - F.floor(pos)))
            aggs.append(share.alias(f"__{c}_{name}_share"))
            out.append(_between(*[F.col(f"__{c}_{name}_{s}") for s in ("lo", "hi", "share")]).alias(f"{c}_{name}"))
    return ranked.groupBy(key).agg(*aggs).select(key, *out)


def exact_percentiles(df: DataFrame, key: str, cols: Sequence[str], levels: dict[str, float]) -> DataFrame:
    """Interpolated percentiles per ``key`` of each of ``cols``, as ``<col>_<name>`` columns.

    Groups without any value in ``cols`` have no row.
    """
    df = df.select(key, *cols).where(F.col(key).isNotNull() & F.coalesce(*[F.col(c).cast("double") for c in cols]).isNotNull())
    # One key per GATHERED_ROWS rows of the table at most.
    large = F.broadcast(df.groupBy(key).count().where(F.col("count") > GATHERED_ROWS).select(key))
    ordinary = _gathered_percentiles(df.join(large, key, "left_anti"), key, cols, levels)
    return ordinary.unionByName(_spread_percentiles(df.join(large, key, "left_semi"), key, cols, levels))
