"""Closure risk: a model of which active establishments close within a year.

Training rows are the establishments active at a past release (the
training release, a year before the latest one); the label says whether
a later release within twelve months shows them closed (status 8). Features
are built only from what was published up to the training release, so the
model never sees the outcome it predicts. Scoring applies the same features
as of the latest release to every currently active establishment.

All features are Spark aggregations and joins keyed by company or
establishment; the model is MLlib's logistic regression, trained with
distributed gradient aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake import catalog as C
from registry_lake.functions.keys import release_of
from registry_lake.functions.parsing import parse_compact_date, read_int
from registry_lake.operators.current import latest_per_key
from registry_lake.plans.common import capital, count_if, is_code
from registry_lake.session import Scratch

ACTIVE, CLOSED = 2, 8
FEATURES = (
    "age_years", "status_changes", "releases", "is_branch", "has_special_situation",
    "company_establishments", "company_active_share", "log_capital", "company_size",
    "simples", "mei", "partners", "secondary_activities",
)


def _month_index(release: F.Column) -> F.Column:
    return F.split(release, "-")[0].cast("int") * 12 + F.split(release, "-")[1].cast("int")


def _upto(df: DataFrame, release: str) -> DataFrame:
    return df.where(release_of("source_file") <= release)


def _snapshot(est: DataFrame, emp: DataFrame, simples: DataFrame, socios: DataFrame,
              as_of: str) -> DataFrame:
    """Features of every establishment as published up to release ``as_of``."""
    e = _upto(est, as_of)
    history = latest_per_key(e.withColumn("_r", release_of("source_file")), ["cnpj_basico", "cnpj_ordem", "_r"],
                             add_release=False, columns=["situacao_cadastral"])
    changes = history.select("cnpj_basico", "cnpj_ordem", "_r", read_int("situacao_cadastral").alias("s"))
    per_key = changes.groupBy("cnpj_basico", "cnpj_ordem").agg(
        F.count(F.lit(1)).alias("releases"),
        F.countDistinct("s").alias("status_changes"),
    )
    cur = latest_per_key(e, ["cnpj_basico", "cnpj_ordem"], columns=[
        "uf", "situacao_cadastral", "data_de_inicio_atividade", "identificador_matriz_filial",
        "situacao_especial", "cnae_fiscal_secundaria"])
    start = parse_compact_date("data_de_inicio_atividade")
    as_of_date = F.to_date(F.lit(as_of + "-01"))
    base = cur.select(
        "cnpj_basico", "cnpj_ordem", "uf",
        read_int("situacao_cadastral").alias("status"),
        (F.datediff(as_of_date, start) / 365.25).alias("age_years"),
        is_code("identificador_matriz_filial", 2).cast("double").alias("is_branch"),
        (F.trim("situacao_especial") != "").cast("double").alias("has_special_situation"),
        F.size(F.split("cnae_fiscal_secundaria", ",")).cast("double").alias("secondary_activities"),
    )
    company = base.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("company_establishments"),
        (count_if(F.col("status") == ACTIVE) / F.count(F.lit(1))).alias("company_active_share"),
    )
    firms = latest_per_key(_upto(emp, as_of), ["cnpj_basico"],
                           columns=["capital_social_da_empresa", "porte_da_empresa"]).select(
        "cnpj_basico", F.log1p(F.greatest(capital(), F.lit(0)).cast("double")).alias("log_capital"),
        read_int("porte_da_empresa").cast("double").alias("company_size"))
    regime = latest_per_key(_upto(simples, as_of), ["cnpj_basico"],
                            columns=["opcao_pelo_simples", "opcao_pelo_mei"]).select(
        "cnpj_basico", (F.col("opcao_pelo_simples") == "S").cast("double").alias("simples"),
        (F.col("opcao_pelo_mei") == "S").cast("double").alias("mei"))
    partners = _upto(socios, as_of).groupBy("cnpj_basico").agg(
        F.countDistinct("nome_do_socio_ou_razao_social", "cnpj_ou_cpf_do_socio").cast("double").alias("partners"))
    return (
        base.join(per_key, ["cnpj_basico", "cnpj_ordem"], "left")
        .join(company, "cnpj_basico", "left").join(firms, "cnpj_basico", "left")
        .join(regime, "cnpj_basico", "left").join(partners, "cnpj_basico", "left")
        .fillna(0.0, subset=list(FEATURES))
    )


def _closed_within_year(est: DataFrame, as_of: str) -> DataFrame:
    """Establishments shown closed by a release in the twelve months after ``as_of``."""
    r = release_of("source_file")
    months = _month_index(r) - _month_index(F.lit(as_of))
    return (
        est.where((months > 0) & (months <= 12) & is_code("situacao_cadastral", CLOSED))
        .select("cnpj_basico", "cnpj_ordem").distinct().withColumn("label", F.lit(1.0))
    )


def _shift(release: str, months: int) -> str:
    y, m = (int(x) for x in release.split("-"))
    idx = y * 12 + (m - 1) + months
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"


def _model() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit(rows: DataFrame) -> PipelineModel:
    """Fit the model to ``rows``, stored once for all its passes. The fitted model is
    stored and read back, which leaves behind the training summary: that would tie
    every scoring task to this session."""
    scratch = Scratch(rows.sparkSession, "closure-risk")
    path = f"{scratch.root}/model"
    _model().fit(scratch.store(rows)).save(path)
    return PipelineModel.load(path)


def training_rows(est: DataFrame, emp: DataFrame, simples: DataFrame, socios: DataFrame,
                  as_of: str) -> DataFrame:
    """Establishments active at release ``as_of`` with their features and label."""
    return (
        _snapshot(est, emp, simples, socios, as_of).where(F.col("status") == ACTIVE)
        .join(_closed_within_year(est, as_of), ["cnpj_basico", "cnpj_ordem"], "left")
        .fillna(0.0, subset=["label"])
    )


def holdout_auc(est: DataFrame, emp: DataFrame, simples: DataFrame, socios: DataFrame,
                seed: int = 1, latest_release: str | None = None) -> float:
    """Area under the ROC curve on a random fifth of the training rows held
    out from fitting."""
    latest = latest_release or est.agg(F.max(release_of("source_file"))).first()[0]
    rows = training_rows(est, emp, simples, socios, _shift(latest, -12))
    train, test = rows.randomSplit([0.8, 0.2], seed=seed)
    scored = fit(train).transform(test)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def train_and_score(est: DataFrame, emp: DataFrame, simples: DataFrame, socios: DataFrame,
                    latest_release: str | None = None) -> DataFrame:
    """Train on the release a year before the latest one and score every
    establishment active at the latest release: ``cnpj_basico``,
    ``cnpj_ordem``, ``uf``, ``risk`` (probability of closing within a
    year)."""
    latest = latest_release or est.agg(F.max(release_of("source_file"))).first()[0]
    training = _shift(latest, -12)
    model = fit(training_rows(est, emp, simples, socios, training))
    current = _snapshot(est, emp, simples, socios, latest).where(F.col("status") == ACTIVE)
    scored = model.transform(current)
    return scored.select("cnpj_basico", "cnpj_ordem", "uf",
                         vector_to_array("probability")[1].alias("risk"))


def closure_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return train_and_score(
        C.read_table(spark, root, C.ESTABLISHMENTS), C.read_table(spark, root, C.COMPANIES),
        C.read_table(spark, root, C.TAX_REGIME), C.read_table(spark, root, C.PARTNERS))
