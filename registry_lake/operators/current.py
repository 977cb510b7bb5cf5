"""Reducing the multi-release registry feed to its current state.

Every large dataset arrives as monthly releases; a key appears in each
release where its record was new or changed. The row of a key's latest
release is its current state. Within one release, the row with the latest
``landed_at`` and then the smallest ``source_file`` stands for it.

The reductions are aggregations, not windows: partial (map-side)
aggregation collapses each key before the shuffle, so a key holding a large
share of the rows never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.keys import release_of, release_rank

LINEAGE = ("source_file", "landed_at")


def with_release(df: DataFrame) -> DataFrame:
    """Add ``release`` (the ``YYYY-MM`` before ``/`` in ``source_file``)."""
    return df.withColumn("release", release_of("source_file"))


def _dated(release) -> F.Column:
    """Rank of a release; a row without one comes before every dated row."""
    return F.coalesce(release_rank(release), F.lit(-1))


def _precedence() -> F.Column:
    """Sort key whose minimum is the row that stands for a key: latest
    release, then latest landing, then smallest source file."""
    return F.struct(
        (-_dated(release_of("source_file"))).alias("r"),
        (-F.unix_micros("landed_at")).alias("t"),
        F.col("source_file").alias("f"),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], add_release: bool = True,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row of the key's latest release (then latest
    ``landed_at``, then smallest ``source_file``), all columns unchanged,
    plus ``release``. Exact repeats and shard copies collapse into one row.

    ``columns`` limits the carried columns to those a job needs (keys and
    lineage are always kept): the scan reads and the shuffle moves only
    those, which matters on a wide table."""
    if columns is not None:
        keep = [*keys, *[c for c in columns if c not in keys and c not in LINEAGE], *LINEAGE]
        df = df.select(*keep)
    cols = df.columns
    payload = [c for c in cols if c not in keys]
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), _precedence()).alias("_row"))
    out = agg.select(*keys, *[F.col("_row")[c].alias(c) for c in payload]).select(*cols)
    return with_release(out) if add_release else out


def latest_per_key_and_release(df: DataFrame, keys: Sequence[str],
                               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (key, release): the row with the latest ``landed_at``,
    then the smallest ``source_file``, plus ``release``; ``columns`` limits
    the carried columns as in :func:`latest_per_key`."""
    if columns is not None:
        df = df.select(*keys, *[c for c in columns if c not in keys and c not in LINEAGE], *LINEAGE)
    return latest_per_key(with_release(df), [*keys, "release"], add_release=False)


def current_release_rows(df: DataFrame, key: str = "cnpj_basico",
                         registry_columns: Sequence[str] | None = None) -> DataFrame:
    """All rows of each key's latest release, rows equal apart from lineage
    counted once (a release republishes a key's whole list, e.g. partners).

    The latest release per key is a small aggregate joined back on the key;
    adaptive execution splits a hot key's partition on that join.
    """
    fields = list(registry_columns or [c for c in df.columns if c not in LINEAGE])
    rel = with_release(df)
    latest = rel.groupBy(key).agg(F.max(_dated("release")).alias("_latest"))
    joined = rel.join(latest, key).where(_dated("release") == F.col("_latest"))
    return joined.select(*fields, "release").distinct()
