"""Bounded samples for classifiers, and the split into learnt and held-out rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its number as text, modulo ``folds``; null
    numbers are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def bounded_keys(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` of the narrow ``rows``, chosen by a hash of ``key``; the same
    on each run. Small enough to be broadcast to the texts it names."""
    order = F.xxhash64(F.lit(11), key)
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(order <= int(share * 2 ** 64) - 2 ** 63 - 1).orderBy(order).limit(most)


def _level(counts: list[int], most: int) -> float:
    """How many rows each group may give so that all together give ``most``."""
    left = most
    for k, count in enumerate(sorted(counts)):
        if count * (len(counts) - k) > left:
            return left / (len(counts) - k)
        left -= count
    return float(most)


def bounded_sample(rows: DataFrame, most_rows: int, most_chars: int, each: str | None = None) -> pd.DataFrame:
    """A random sample of whole ``rows`` (``doc_id``, ``text`` and others) with at
    most ``most_rows`` rows and ``most_chars`` characters; the same on each run.
    Values of the column ``each`` have equal parts in it, and rare ones all their
    rows. Texts that do not fit are left out, but one row is always taken."""
    spark, order = rows.sparkSession, F.xxhash64(F.lit(7), "doc_id", "text")
    group = F.col(each).cast("string") if each else F.lit("")
    counts = [(r["group"], r["count"]) for r in rows.groupBy(group.alias("group")).count().collect()]
    if not counts:
        return rows.limit(0).toPandas()
    # the share of hashes that holds about as many rows as are wanted
    level = _level([n for _, n in counts], most_rows)
    limits = [(g, int(min(1.0, level / n) * 2 ** 64) - 2 ** 63 - 1) for g, n in counts]
    likely = rows.select(F.length("text").alias("size"), order.alias("at"), group.alias("group")) \
        .join(F.broadcast(spark.createDataFrame(limits, "group string, last long")), "group").where("at <= last")
    sizes = likely.select("size", "at", "group").toPandas().sort_values("at", ignore_index=True)
    if sizes.empty:
        return rows.limit(0).toPandas()
    sizes["turn"] = sizes.groupby("group").cumcount()
    sizes = sizes.sort_values(["turn", "at"], ignore_index=True)[:most_rows]
    chosen, left = set(), most_chars
    for size, at in zip(sizes["size"].fillna(0), sizes["at"]):
        if size <= left:
            chosen.add(int(at))
            left -= size
    wanted = spark.createDataFrame([(at,) for at in chosen or {int(sizes["at"].iloc[0])}], "sampled_at long")
    return rows.join(F.broadcast(wanted), order == F.col("sampled_at"), "left_semi").orderBy(order).toPandas()
