"""Parquet sinks of the trusted and refined zones."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

REBASE_CONF = "spark.sql.parquet.datetimeRebaseModeInWrite"


@contextmanager
def stored_calendar(spark: SparkSession, rebase: str | None):
    """Within it, dates before 1582-10-15 are stored as ``rebase`` says: ``CORRECTED``
    (proleptic Gregorian, the default of current Spark and of other readers) or
    ``LEGACY`` (the hybrid Julian calendar older Spark wrote). None changes nothing.

    The setting is the session's: set it once around writes that run side by side."""
    if rebase is None:
        yield
        return
    old = spark.conf.get(REBASE_CONF, None)
    spark.conf.set(REBASE_CONF, rebase)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(REBASE_CONF)
        else:
            spark.conf.set(REBASE_CONF, old)


def sink_parquet_overwrite(df: DataFrame, path: str, rebase: str | None = None) -> None:
    """Replace the table at ``path`` (unpartitioned); reruns are idempotent.

    ``rebase`` sets the calendar of stored dates, as in ``stored_calendar``.
    Either way old dates are written without error and read back."""
    with stored_calendar(df.sparkSession, rebase):
        df.write.mode("overwrite").parquet(path)


def sink_zones(trusted_df: DataFrame, refined_df: DataFrame, trusted_path: str, refined_path: str,
               rebase: str | None = None) -> None:
    """Write the trusted table, then the refined one, replacing both."""
    sink_parquet_overwrite(trusted_df, trusted_path, rebase)
    sink_parquet_overwrite(refined_df, refined_path, rebase)
