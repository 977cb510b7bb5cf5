"""Release-to-release history of the registry feed.

Per key and release one row stands for the release (latest ``landed_at``,
then smallest ``source_file``). Ordered per-key windows only ever hold one
key's releases (a few dozen rows at most), never a whole group of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake import catalog as C
from registry_lake.functions.keys import release_of
from registry_lake.functions.parsing import read_int
from registry_lake.operators.current import latest_per_key, latest_per_key_and_release, with_release
from registry_lake.plans.common import ESTABLISHMENT_KEY, count_if, is_code
from registry_lake.plans.datasets import ESTABLISHMENTS
from registry_lake.plans.sql_text import as_int
from registry_lake.session import ensure_checkpoint_dir, workspace

ACTIVE, CLOSED = 2, 8
KEY = list(ESTABLISHMENT_KEY)


def _by_release(est: DataFrame, columns=None) -> DataFrame:
    return latest_per_key_and_release(est, KEY, columns)


def merge_release(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` rows into ``target`` (both one row per key, with
    ``release``). Returns every key with the kept row's columns and
    ``action``: inserted, updated, unchanged or kept."""
    fields = list(ESTABLISHMENTS.fields)
    cols = [c for c in target.columns]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    cond = [t[f"t_{k}"] == s[f"s_{k}"] for k in KEY]
    joined = t.join(s, cond, "full")
    in_s = F.col("s_cnpj_basico").isNotNull()
    in_t = F.col("t_cnpj_basico").isNotNull()
    same = None
    for f in fields:
        eq = F.col(f"t_{f}").eqNullSafe(F.col(f"s_{f}"))
        same = eq if same is None else same & eq
    action = (
        F.when(in_s & ~in_t, "inserted")
        .when(in_s & in_t & ~same, "updated")
        .when(in_s & in_t, "unchanged")
        .otherwise("kept")
    )
    return joined.select(
        *[F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in cols],
        action.alias("action"),
    )


def upsert(spark: SparkSession, est: DataFrame, release: str, table_path: str) -> DataFrame:
    """Build the current-state table from releases before ``release`` at
    ``table_path``, then merge ``release`` into it in place.

    The merged rows are checkpointed (to the shared checkpoint folder)
    before the target path is overwritten, so the write never reads the
    files it replaces. Rerunning the same release changes nothing."""
    rel = release_of("source_file")
    # the filters reach the scan, so each side aggregates only its releases
    target = latest_per_key(est.where(rel < release), KEY)
    target.write.mode("overwrite").parquet(table_path)
    return merge_into(spark, table_path, _by_release(est.where(rel == release)))


def merge_into(spark: SparkSession, table_path: str, source: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(spark)
    merged = merge_release(spark.read.parquet(table_path), source).checkpoint()
    merged.drop("action").write.mode("overwrite").parquet(table_path)
    return merged


def status_history(est: DataFrame) -> DataFrame:
    reps = _by_release(est, ["situacao_cadastral"]).select(
        *KEY, "release", read_int("situacao_cadastral").alias("status"))
    w = Window.partitionBy(*KEY).orderBy("release")
    prev = F.lag("status").over(w)
    first = F.row_number().over(w) == 1
    spells = reps.withColumn("_start", first | ~F.coalesce(prev.eqNullSafe(F.col("status")), F.lit(False)))
    starts = spells.where("_start").select(*KEY, F.col("release").alias("valid_from"), "status")
    nxt = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("valid_from"))
    return starts.select(
        *KEY, "valid_from", F.col("status").cast("int"), nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def release_summary(est: DataFrame) -> DataFrame:
    reps = _by_release(est, ["situacao_cadastral"]).select(
        *KEY, "release", read_int("situacao_cadastral").alias("status"))
    w = Window.partitionBy(*KEY).orderBy("release")
    flagged = reps.select(
        "release",
        (F.row_number().over(w) == 1).alias("is_new"),
        ((F.col("status") == CLOSED)
         & ~F.coalesce(F.lag("status").over(w) == CLOSED, F.lit(False))).alias("closure"),
    )
    return flagged.groupBy("release").agg(
        F.count(F.lit(1)).alias("establishments"),
        count_if(F.col("is_new")).alias("new_establishments"),
        count_if(~F.col("is_new")).alias("republished"),
        count_if(F.coalesce("closure", F.lit(False))).alias("closures"),
    )


def status_transition_counts(est: DataFrame) -> DataFrame:
    """How establishments move between registration statuses from one of
    their releases to the next: one row per (from_status, to_status) with
    the number of such moves (statuses read as integers, NULL when
    unreadable; a key's first release is not a move)."""
    reps = _by_release(est, ["situacao_cadastral"]).select(
        *KEY, "release", read_int("situacao_cadastral").alias("status"))
    w = Window.partitionBy(*KEY).orderBy("release")
    moves = reps.select(F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                        (F.row_number().over(w) > 1).alias("_moved"))
    return (
        moves.where("_moved").groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("establishments"))
        .select(F.col("from_status").cast("int"), F.col("to_status").cast("int"), "establishments")
    )


def active_companies(est: DataFrame) -> DataFrame:
    """Per calendar month, from the first release to the last, the companies with
    an active establishment at its end. A status holds until a later release
    replaces it.

    Only changes are counted: establishments becoming active or not are summed
    per company and release, then companies that gain their first or lose their
    last active establishment per release, then both over the months."""
    reps = _by_release(est, ["situacao_cadastral"]).select(
        *KEY, "release", is_code("situacao_cadastral", ACTIVE).cast("int").alias("active"))
    before = F.lag("active", 1, 0).over(Window.partitionBy(*KEY).orderBy("release"))
    changes = reps.withColumn("change", F.col("active") - before).where("change != 0") \
        .groupBy("cnpj_basico", "release").agg(F.sum("change").alias("change"))
    held = F.sum("change").over(Window.partitionBy("cnpj_basico").orderBy("release"))
    companies = changes.withColumn("held", held) \
        .withColumn("turn", (F.col("held") > 0).cast("int") - (F.col("held") > F.col("change")).cast("int")) \
        .groupBy(F.col("release").alias("month")).agg(F.sum("turn").alias("turn"))
    first_day = lambda release: F.to_date(F.concat(release, F.lit("-01")))
    release = release_of("source_file")
    months = est.agg(F.min(release).alias("first"), F.max(release).alias("last")).where("first is not null").select(
        F.explode(F.sequence(first_day(F.col("first")), first_day(F.col("last")), F.expr("interval 1 month"))).alias("day"))
    return months.select(F.date_format("day", "yyyy-MM").alias("month")).join(companies, "month", "left").select(
        "month", F.coalesce(F.sum("turn").over(Window.orderBy("month")), F.lit(0)).cast("bigint").alias("active_companies"))


def field_changes(est: DataFrame) -> DataFrame:
    """Per release and registry field, how many establishments of an earlier
    release came back with the value filled, cleared or changed, and how many
    were compared. One pass: an establishment gives a row for every field that
    differs and one for the comparison itself."""
    fields = [f for f in ESTABLISHMENTS.fields if f not in KEY]
    values = F.struct(*fields)
    reps = _by_release(est).select(*KEY, "release", values.alias("now"))
    pairs = reps.withColumn("old", F.lag("now").over(Window.partitionBy(*KEY).orderBy("release"))).where("old is not null")
    kind = lambda f: F.when(F.col(f"old.{f}").isNull() & F.col(f"now.{f}").isNotNull(), "filled") \
        .when(F.col(f"now.{f}").isNull() & F.col(f"old.{f}").isNotNull(), "cleared") \
        .when(F.col(f"old.{f}") != F.col(f"now.{f}"), "changed")
    seen = F.array(F.struct(F.lit("").alias("field"), F.lit("compared").alias("kind")),
                   *[F.struct(F.lit(f).alias("field"), kind(f).alias("kind")) for f in fields])
    counts = pairs.select("release", F.explode(F.filter(seen, lambda x: x["kind"].isNotNull())).alias("x")) \
        .groupBy("release", "x.field", "x.kind").agg(F.count(F.lit(1)).alias("n"))
    # at most three counts a field: one small map per release
    found = counts.groupBy("release").agg(F.map_from_entries(F.collect_list(
        F.struct(F.concat_ws(" ", "kind", "field"), "n"))).alias("n"))
    of = lambda name, field: F.coalesce(F.try_element_at("n", F.concat(F.lit(f"{name} "), field)), F.lit(0)).alias(name)
    return found.withColumn("field", F.explode(F.array(*map(F.lit, fields)))).select(
        "release", "field", of("compared", F.lit("")), *[of(k, F.col("field")) for k in ("filled", "cleared", "changed")])


def partner_list_changes(socios: DataFrame) -> DataFrame:
    """Partners added and removed per company between consecutive releases.

    A partner is (identificador, name, masked number) with NULL equal to NULL.
    Each counts +1 in its own release and -1 in the company's next one; what is
    left over per partner and release was added or removed."""
    members = with_release(socios).select(
        "cnpj_basico", "release",
        F.to_json(F.struct("identificador_de_socio", "nome_do_socio_ou_razao_social",
                           "cnpj_ou_cpf_do_socio")).alias("member"),
    ).distinct()
    releases = with_release(socios).select("cnpj_basico", "release").distinct()
    w = Window.partitionBy("cnpj_basico").orderBy("release")
    around = releases.select("cnpj_basico", "release", F.lag("release").over(w).alias("previous_release"),
                             F.lead("release").over(w).alias("next_release"))
    turns = F.explode(F.array(
        F.struct(F.col("release").alias("at"), F.col("previous_release").alias("previous"), F.lit(1).alias("n")),
        F.struct(F.col("next_release").alias("at"), F.col("release").alias("previous"), F.lit(-1).alias("n"))))
    return (
        members.join(around, ["cnpj_basico", "release"]).select("cnpj_basico", "member", turns.alias("t"))
        .where("t.at is not null and t.previous is not null")
        .groupBy("cnpj_basico", "t.at", "t.previous", "member").agg(F.sum("t.n").alias("n"))
        .groupBy("cnpj_basico", F.col("at").alias("release"), F.col("previous").alias("previous_release"))
        .agg(count_if(F.col("n") > 0).alias("added"), count_if(F.col("n") < 0).alias("removed"))
    )


# --- query entry points: (spark, root) -------------------------------------

NEWEST_RELEASE = "2024-12"


def upsert_release(spark: SparkSession, root: str, release: str = NEWEST_RELEASE,
                   table_path: str | None = None) -> DataFrame:
    est = C.read_table(spark, root, C.ESTABLISHMENTS)
    merged = upsert(spark, est, release, table_path or workspace(spark, "current-establishments"))
    return merged.select("cnpj_basico", "cnpj_ordem", "release", "situacao_cadastral", "action")


def establishment_status_history(spark: SparkSession, root: str) -> DataFrame:
    return status_history(C.read_table(spark, root, C.ESTABLISHMENTS))


def release_change_summary(spark: SparkSession, root: str) -> DataFrame:
    return release_summary(C.read_table(spark, root, C.ESTABLISHMENTS))


def partner_changes(spark: SparkSession, root: str) -> DataFrame:
    return partner_list_changes(C.read_table(spark, root, C.PARTNERS))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return status_transition_counts(C.read_table(spark, root, C.ESTABLISHMENTS))


def active_companies_by_month(spark: SparkSession, root: str) -> DataFrame:
    return active_companies(C.read_table(spark, root, C.ESTABLISHMENTS))


def field_changes_by_release(spark: SparkSession, root: str) -> DataFrame:
    return field_changes(C.read_table(spark, root, C.ESTABLISHMENTS))


# --- SQL (DuckDB) stating what each job returns ---------------------------

_REPS = f"""(SELECT * EXCLUDE (_rn), {as_int('situacao_cadastral')} AS status FROM (
    SELECT *, split_part(source_file, '/', 1) AS release,
           row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, split_part(source_file, '/', 1)
                              ORDER BY landed_at DESC, source_file) AS _rn
    FROM estabelecimentos) WHERE _rn = 1)"""

_SAME = " AND ".join(f"t.{f} IS NOT DISTINCT FROM s.{f}" for f in ESTABLISHMENTS.fields)

UPSERT_RELEASE_SQL = f"""
WITH r AS {_REPS},
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY release DESC) AS k
                     FROM r WHERE release < '{NEWEST_RELEASE}') WHERE k = 1),
s AS (SELECT * FROM r WHERE release = '{NEWEST_RELEASE}')
SELECT coalesce(s.cnpj_basico, t.cnpj_basico) AS cnpj_basico, coalesce(s.cnpj_ordem, t.cnpj_ordem) AS cnpj_ordem,
       CASE WHEN s.cnpj_basico IS NOT NULL THEN s.release ELSE t.release END AS release,
       CASE WHEN s.cnpj_basico IS NOT NULL THEN s.situacao_cadastral ELSE t.situacao_cadastral END
         AS situacao_cadastral,
       CASE WHEN t.cnpj_basico IS NULL THEN 'inserted' WHEN s.cnpj_basico IS NULL THEN 'kept'
            WHEN {_SAME} THEN 'unchanged' ELSE 'updated' END AS action
FROM t FULL JOIN s ON t.cnpj_basico = s.cnpj_basico AND t.cnpj_ordem = s.cnpj_ordem"""

ESTABLISHMENT_STATUS_HISTORY_SQL = f"""
WITH r AS {_REPS},
f AS (SELECT cnpj_basico, cnpj_ordem, release, status,
             lag(status) OVER w AS prev, row_number() OVER w AS rn FROM r
      WINDOW w AS (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY release)),
s AS (SELECT cnpj_basico, cnpj_ordem, release AS valid_from, status FROM f
      WHERE rn = 1 OR prev IS DISTINCT FROM status)
SELECT cnpj_basico, cnpj_ordem, valid_from, CAST(status AS INTEGER) AS status,
       lead(valid_from) OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY valid_from) IS NULL AS is_current
FROM s"""

RELEASE_CHANGE_SUMMARY_SQL = f"""
WITH r AS {_REPS},
f AS (SELECT release, row_number() OVER w = 1 AS is_new,
             coalesce(status = 8 AND coalesce(lag(status) OVER w, -1) <> 8, false) AS closure
      FROM r WINDOW w AS (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY release))
SELECT release, count(*) AS establishments, count(*) FILTER (WHERE is_new) AS new_establishments,
       count(*) FILTER (WHERE NOT is_new) AS republished, count(*) FILTER (WHERE closure) AS closures
FROM f GROUP BY 1"""

PARTNER_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT cnpj_basico, split_part(source_file, '/', 1) AS release,
                  identificador_de_socio AS i, nome_do_socio_ou_razao_social AS n, cnpj_ou_cpf_do_socio AS c
           FROM socios),
p AS (SELECT cnpj_basico, release, lag(release) OVER (PARTITION BY cnpj_basico ORDER BY release) AS prev
      FROM (SELECT DISTINCT cnpj_basico, release FROM m)),
a AS (SELECT p.cnpj_basico, p.release, count(*) AS added FROM p JOIN m x
        ON x.cnpj_basico = p.cnpj_basico AND x.release = p.release
      WHERE p.prev IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM m y WHERE y.cnpj_basico = x.cnpj_basico AND y.release = p.prev
          AND y.i IS NOT DISTINCT FROM x.i AND y.n IS NOT DISTINCT FROM x.n AND y.c IS NOT DISTINCT FROM x.c)
      GROUP BY 1, 2),
d AS (SELECT p.cnpj_basico, p.release, count(*) AS removed FROM p JOIN m x
        ON x.cnpj_basico = p.cnpj_basico AND x.release = p.prev
      WHERE NOT EXISTS (
        SELECT 1 FROM m y WHERE y.cnpj_basico = x.cnpj_basico AND y.release = p.release
          AND y.i IS NOT DISTINCT FROM x.i AND y.n IS NOT DISTINCT FROM x.n AND y.c IS NOT DISTINCT FROM x.c)
      GROUP BY 1, 2)
SELECT p.cnpj_basico, p.release, p.prev AS previous_release, coalesce(a.added, 0) AS added,
       coalesce(d.removed, 0) AS removed
FROM p LEFT JOIN a USING (cnpj_basico, release) LEFT JOIN d USING (cnpj_basico, release)
WHERE p.prev IS NOT NULL"""

STATUS_TRANSITIONS_SQL = f"""
WITH r AS {_REPS},
m AS (SELECT lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS rn FROM r
      WINDOW w AS (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY release))
SELECT CAST(from_status AS INTEGER) AS from_status, CAST(to_status AS INTEGER) AS to_status,
       count(*) AS establishments
FROM m WHERE rn > 1 GROUP BY 1, 2"""

ACTIVE_COMPANIES_BY_MONTH_SQL = f"""
WITH r AS {_REPS},
v AS (SELECT cnpj_basico, status, release AS a, lead(release) OVER w AS b FROM r
      WINDOW w AS (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY release)),
m AS (SELECT strftime(unnest(generate_series(CAST(min(release) || '-01' AS DATE), CAST(max(release) || '-01' AS DATE),
                                             INTERVAL 1 MONTH)), '%Y-%m') AS month FROM r)
SELECT month, count(DISTINCT cnpj_basico) AS active_companies
FROM m LEFT JOIN v ON status = 2 AND a <= month AND (b IS NULL OR b > month) GROUP BY 1"""

FIELD_CHANGES_BY_RELEASE_SQL = f"WITH r AS {_REPS}" + "\nUNION ALL\n".join(f"""
SELECT release, '{f}' AS field, count(*) AS compared, count(*) FILTER (WHERE o IS NULL AND n IS NOT NULL) AS filled,
       count(*) FILTER (WHERE o IS NOT NULL AND n IS NULL) AS cleared, count(*) FILTER (WHERE o <> n) AS changed
FROM (SELECT release, {f} AS n, lag({f}) OVER w AS o, row_number() OVER w AS k FROM r
      WINDOW w AS (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY release)) WHERE k > 1 GROUP BY 1"""
    for f in ESTABLISHMENTS.fields if f not in KEY)
