"""Simplified-tax (Simples) and micro-entrepreneur (MEI) enrolment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake import catalog as C
from registry_lake.functions.parsing import parse_compact_date
from registry_lake.plans.common import count_if, current_tax_regime
from registry_lake.plans.sql_text import CUR_SIMPLES, as_date

REPORT_END = dt.date(2024, 12, 31)


def _month(c) -> F.Column:
    return F.trunc(c, "month")


def enrolment_timeline(cur: DataFrame, end: dt.date = REPORT_END) -> DataFrame:
    """Monthly entries, exits and enrolment at each month's last day.

    Enrolment at a month end is the running sum of +1 at the entry month and
    -1 at the month of max(entry, exit): a company counts from its entry
    until its exit (when the exit comes before the entry, it never counts).
    Only the month series (a few hundred rows) is ordered in one window."""
    rows = cur.select(
        parse_compact_date("data_de_opcao_pelo_simples").alias("entry"),
        parse_compact_date("data_de_exclusao_do_simples").alias("exit"),
    ).where(F.col("entry").isNotNull())
    events = rows.select(F.explode(F.array(
        F.struct(_month("entry").alias("m"), F.lit(1).alias("entries"), F.lit(0).alias("exits"),
                 F.lit(1).alias("delta")),
        F.struct(_month("exit").alias("m"), F.lit(0).alias("entries"), F.lit(1).alias("exits"),
                 F.lit(0).alias("delta")),
        F.struct(F.when(F.col("exit").isNotNull(), _month(F.greatest("entry", "exit"))).alias("m"), F.lit(0).alias("entries"),
                 F.lit(0).alias("exits"), F.lit(-1).alias("delta")),
    )).alias("e")).where(F.col("e.m").isNotNull()).select("e.*")
    monthly = events.groupBy("m").agg(
        F.sum("entries").alias("entries"), F.sum("exits").alias("exits"), F.sum("delta").alias("delta"))
    first = rows.agg(F.min(_month("entry")).alias("first"))
    spine = first.select(F.explode(F.sequence(
        "first", F.lit(end).cast("date"), F.expr("interval 1 month"))).alias("m"))
    before = monthly.where(F.col("m") < F.lit(end)).join(spine, "m", "right")
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return before.select(
        F.date_format("m", "yyyy-MM").alias("month"),
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"),
        F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("enrolled"),
    )


def mei_tenure(cur: DataFrame, end: dt.date = REPORT_END) -> DataFrame:
    start = parse_compact_date("data_de_opcao_pelo_mei")
    stop = parse_compact_date("data_de_exclusao_do_mei")
    rows = cur.select(start.alias("start"), stop.alias("stop")).where(F.col("start").isNotNull())
    days = F.datediff(F.coalesce("stop", F.lit(end).cast("date")), "start")
    years = F.when(days >= 0, F.floor(days / 365)).cast("int")
    return rows.groupBy(years.alias("years")).agg(
        F.count(F.lit(1)).alias("companies"),
        count_if(F.col("stop").isNull()).alias("still_enrolled"),
    )


def _cur(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return current_tax_regime(C.read_table(spark, root, C.TAX_REGIME), columns)


def simples_enrolment_timeline(spark: SparkSession, root: str) -> DataFrame:
    return enrolment_timeline(_cur(spark, root, "data_de_opcao_pelo_simples", "data_de_exclusao_do_simples"))


def mei_tenure_distribution(spark: SparkSession, root: str) -> DataFrame:
    return mei_tenure(_cur(spark, root, "data_de_opcao_pelo_mei", "data_de_exclusao_do_mei"))


# --- SQL (DuckDB) stating what each job returns ---------------------------

SIMPLES_ENROLMENT_TIMELINE_SQL = f"""
WITH v AS (SELECT {as_date('data_de_opcao_pelo_simples')} AS e, {as_date('data_de_exclusao_do_simples')} AS x
           FROM {CUR_SIMPLES} WHERE {as_date('data_de_opcao_pelo_simples')} IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', (SELECT min(e) FROM v)) AS TIMESTAMP),
                  TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS m)
SELECT strftime(m, '%Y-%m') AS month,
       (SELECT count(*) FROM v WHERE date_trunc('month', e) = m) AS entries,
       (SELECT count(*) FROM v WHERE date_trunc('month', x) = m) AS exits,
       (SELECT count(*) FROM v WHERE e <= last_day(m) AND (x IS NULL OR x > last_day(m))) AS enrolled
FROM months"""

MEI_TENURE_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT {as_date('data_de_opcao_pelo_mei')} AS s, {as_date('data_de_exclusao_do_mei')} AS x
           FROM {CUR_SIMPLES} WHERE {as_date('data_de_opcao_pelo_mei')} IS NOT NULL),
d AS (SELECT x, coalesce(x, DATE '2024-12-31') - s AS days FROM v)
SELECT CAST(CASE WHEN days >= 0 THEN floor(days / 365) END AS INTEGER) AS years, count(*) AS companies,
       count(*) FILTER (WHERE x IS NULL) AS still_enrolled
FROM d GROUP BY 1"""
