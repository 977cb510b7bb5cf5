"""Exact per-group quantiles without gathering a group in one task.

Values are first counted per (group, value), a distributed aggregation.
The counts are range-partitioned on (group, value) so every task holds a
bounded slice of the sorted order; running counts inside a slice plus the
totals of the slices before it give each value's cumulative count. A group
with a third of all rows is therefore spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.session import ensure_checkpoint_dir, sized_broadcast


def lower_quantile(df: DataFrame, groups: Sequence[str], value: str, q: float = 0.5,
                   name: str = "quantile") -> DataFrame:
    """Per group, the smallest ``value`` v such that at least ``q`` of the
    group's non-NULL values are at most v (``q = 0.5``: the lower median).

    Returns ``groups + [name]``; groups without non-NULL values are absent.
    NULL group keys form one group.
    """
    groups = list(groups)
    ensure_checkpoint_dir(df.sparkSession)
    # (group, value, count) is read three times below; store it once
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    ).checkpoint()
    parts = max(1, counts.sparkSession.sparkContext.defaultParallelism)
    ordered = (
        counts.repartitionByRange(parts, *[F.col(g).asc_nulls_first() for g in groups], F.col(value))
        .withColumn("_pid", F.spark_partition_id())
    )
    slice_w = (
        Window.partitionBy("_pid", *groups).orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = ordered.withColumn("_run", F.sum("_n").over(slice_w))
    totals = ordered.groupBy("_pid", *groups).agg(F.sum("_n").alias("_slice"))
    before_w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    total_w = Window.partitionBy(*groups)
    offsets = (
        totals.withColumn("_offset", F.coalesce(F.sum("_slice").over(before_w), F.lit(0)))
        .withColumn("_total", F.sum("_slice").over(total_w))
        .drop("_slice")
    )
    offsets = sized_broadcast(offsets)
    keys = ["_pid", *groups]
    cond = [ranked[k].eqNullSafe(offsets[k]) for k in keys]
    joined = ranked.join(offsets, cond).select(
        *[ranked[g] for g in groups], ranked[value], (ranked["_run"] + offsets["_offset"]).alias("_cum"),
        offsets["_total"])
    need = F.ceil(F.col("_total") * F.lit(q))
    return (
        joined.where(F.col("_cum") >= need)
        .groupBy(*groups)
        .agg(F.min(value).alias(name))
    )
