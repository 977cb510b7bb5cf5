"""Learned matching of partner records that denote the same person.

Records reviewed by hand teach a classifier which pairs belong together: how alike the
names are, how the masked numbers compare, whether age band and company agree. Only pairs
that share a selective key are looked at, and equal records count as one, whatever their
company, so a frequent name or number adds no pairs. Persons are the connected components of the accepted pairs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake import catalog as C
from registry_lake.functions.parsing import read_int
from registry_lake.operators.graph import connected_components
from registry_lake.plans.common import is_code
from registry_lake.plans.identity import PERSON, clean_name
from registry_lake.session import Scratch, workspace

#: Probability from which a pair is taken for one person.
ACCEPTED = 0.6
FEATURES = ("number_distance", "number_known", "number_filled", "name_distance", "first_alike", "last_alike",
            "words_alike", "band_distance", "same_company")


def forms(records: DataFrame, record_id: str = "revisao_id") -> tuple[DataFrame, DataFrame]:
    """The different forms in which partners are written, and the form of each record. A
    form without a number gets the one that all others of its name have, if they agree but
    for one digit."""
    digits = F.regexp_extract("cnpj_ou_cpf_do_socio", r"^\s*\*\*\*([0-9]{6})\*\*\s*$", 1)
    rows = records.select(
        F.col(record_id).alias("record"), clean_name(F.coalesce("nome_do_socio_ou_razao_social", F.lit(""))).alias("name"),
        F.nullif(digits, F.lit("")).alias("digits"), read_int("faixa_etaria").alias("band"), F.col("cnpj_basico").alias("company"))
    rows = rows.withColumn("form", F.xxhash64("name", F.coalesce("digits", F.lit("-")), F.coalesce("band", F.lit(-1)), F.coalesce("company", F.lit("-"))))
    known = rows.where("name != ''").groupBy("name").agg(F.min("digits").alias("low"), F.max("digits").alias("high")) \
        .where(F.levenshtein("low", "high") <= 1).select("name", F.col("low").alias("usual"))
    distinct = rows.drop("record").distinct().join(known, "name", "left").withColumn("number", F.coalesce("digits", "usual"))
    return distinct, rows.select("record", "form")


def number_keys(words: Column) -> Column:
    """What a form shares with those it is compared with: its number and the sound of a
    name, or its number but for one digit and the sound of both names."""
    first, last = F.soundex(F.get(words, F.lit(0))), F.soundex(F.element_at(words, -1))
    but_one = [F.concat_ws("|", F.lit(f"d{i}"), F.concat(F.expr(f"left(number, {i})"), F.expr(f"substring(number, {i + 2})")), first, last)
               for i in range(6)]
    numbered = F.array(F.concat_ws("|", F.lit("f"), "number", first), F.concat_ws("|", F.lit("l"), "number", last), *but_one)
    return F.when(F.col("number").isNotNull(), numbered).otherwise(F.array().cast("array<string>"))


def company_keys(words: Column) -> Column:
    """The company of a form and the sound of a name. Forms of one company that share a
    number key share one of these too."""
    first, last = F.soundex(F.get(words, F.lit(0))), F.soundex(F.element_at(words, -1))
    company = F.array(F.concat_ws("|", F.lit("c"), "company", first), F.concat_ws("|", F.lit("e"), "company", last))
    return F.when(F.col("company").isNotNull(), company).otherwise(F.array().cast("array<string>"))


def sharing(distinct: DataFrame, *kinds) -> DataFrame:
    """Pairs of forms (``a``, ``b``) that share a key of one of the ``kinds``."""
    keys = F.concat(*[kind(F.split("name", " ")) for kind in kinds])
    keyed = distinct.select("form", F.explode(F.array_distinct(keys)).alias("key"))
    return keyed.select(F.col("form").alias("a"), "key").join(keyed.select(F.col("form").alias("b"), "key"), "key") \
        .where("a < b").select("a", "b").distinct()


def compared(pairs: DataFrame, distinct: DataFrame, *more: Column) -> DataFrame:
    """``pairs`` with their features and ``more`` columns of the two forms ``x`` and ``y``.
    Numbers that differ in more than one digit belong to different persons, such as
    relatives who own a company together."""
    side = lambda s: distinct.select(F.struct("*").alias(s), F.col("form").alias(s + "_form"))
    both = pairs.join(side("x"), F.col("a") == F.col("x_form")).join(side("y"), F.col("b") == F.col("y_form"))
    both = both.where(F.coalesce(F.levenshtein("x.digits", "y.digits") <= 1, F.lit(True)))
    x, y = (F.split(f"{s}.name", " ") for s in ("x", "y"))
    alike = lambda i: (F.soundex(F.element_at(x, i)) == F.soundex(F.element_at(y, i))).cast("double")
    short, long = F.when(F.size(x) <= F.size(y), x).otherwise(y), F.when(F.size(x) <= F.size(y), y).otherwise(x)
    met = F.filter(short, lambda w: F.exists(long, lambda v: (F.levenshtein(w, v) <= 1) | ((F.length(w) == 1) & v.startswith(w))))
    number = F.coalesce(F.levenshtein("x.number", "y.number"), F.lit(3)).cast("double")
    features = {
        "number_distance": number, "number_known": (F.col("x.number").isNotNull() & F.col("y.number").isNotNull()).cast("double"),
        "number_filled": (F.col("x.digits").isNull() | F.col("y.digits").isNull()).cast("double"),
        "name_distance": F.levenshtein("x.name", "y.name") / F.greatest(F.length("x.name"), F.length("y.name"), F.lit(1)),
        "first_alike": alike(1), "last_alike": alike(-1), "words_alike": F.size(met) / F.size(short),
        "band_distance": F.coalesce(F.abs(F.col("x.band") - F.col("y.band")), F.lit(1)).cast("double"),
        "same_company": F.coalesce((F.col("x.company") == F.col("y.company")).cast("double"), F.lit(0.0)),
    }
    return both.select("a", "b", *more, *[v.alias(k) for k, v in features.items()])


def candidate_pairs(distinct: DataFrame) -> DataFrame:
    """All pairs of forms that share a key, with their features."""
    return compared(sharing(distinct, number_keys, company_keys), distinct)


def learn(reviewed: DataFrame, path: str) -> PipelineModel:
    """Learn from ``reviewed`` records, of which those with equal ``pessoa`` are one person,
    and store the model at ``path``."""
    scratch = Scratch(reviewed.sparkSession, "matching")
    distinct, members = forms(reviewed)
    person = members.join(reviewed.select(F.col("revisao_id").alias("record"), "pessoa"), "record").groupBy("form").agg(F.min("pessoa").alias("pessoa"))
    truth = lambda s: person.select(F.col("form").alias(s), F.col("pessoa").alias(f"{s}_person"))
    rows = scratch.store(candidate_pairs(scratch.store(distinct)).join(truth("a"), "a").join(truth("b"), "b")
                         .withColumn("label", (F.col("a_person") == F.col("b_person")).cast("double")))
    Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                     RandomForestClassifier(numTrees=20, maxDepth=6, seed=1)]).fit(rows).save(path)
    return PipelineModel.load(path)


def _apart(p: str, q: str) -> Column:
    """Whether two forms belong to different companies, as far as known."""
    return F.coalesce(F.col(f"{p}.company") != F.col(f"{q}.company"), F.lit(True))


def links(distinct: DataFrame, model: PipelineModel, scratch: Scratch) -> DataFrame:
    """``src`` and ``dst`` of links that connect the same forms as all accepted
    candidate pairs do.

    Forms that differ in their company alone share a ``look``. Between companies the model
    judges all forms of two looks alike, so it judges the looks once: partners in many
    companies add as many links as they have forms, not as many as these have pairs."""
    good = vector_to_array("probability")[1] >= ACCEPTED
    within = model.transform(compared(sharing(distinct, company_keys), distinct)).where(good).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    form = F.struct("company", "form")
    looks = scratch.store(distinct.where("number is not null").groupBy("look", "name", "digits", "band", "number")
                          .agg(F.min(form).alias("low"), F.max(form).alias("high"))
                          .withColumnRenamed("look", "form").withColumn("company", F.lit(None).cast("string")))
    itself = looks.where("low.form != high.form").select(F.col("form").alias("a"), F.col("form").alias("b"))
    link = F.coalesce(*[F.when(_apart(p, q), F.struct(F.col(f"{p}.form").alias("src"), F.col(f"{q}.form").alias("dst")))
                        for p, q in (("x.low", "y.low"), ("x.low", "y.high"), ("x.high", "y.low"))])
    judged = model.transform(compared(sharing(looks, number_keys).unionByName(itself), looks, link.alias("link")).where("link is not null"))
    judged = scratch.store(judged.select("a", "b", "link.*", good.alias("good")).where("good or a = b"))
    between = judged.where("a != b")
    one = judged.where("a = b and good").select(F.col("a").alias("look"), "src")
    found = within.unionByName(between.select("src", "dst")).unionByName(distinct.join(one, "look").select("src", F.col("form").alias("dst")))
    loose = judged.where("a = b and not good").select("a")
    if loose.isEmpty():
        return found
    # forms of these looks are linked through other looks only: each with the first and last of those
    turned = between.select(F.col("b").alias("a"), F.col("a").alias("b"))
    touched = between.select("a", "b").join(loose, "a", "left_semi").unionByName(turned.join(loose, "a", "left_semi"))
    touched = touched.unionByName(touched.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    ends = looks.select(F.col("form").alias("b"), F.explode(F.array("low", "high")).alias("q"))
    more = touched.join(distinct.select(F.col("look").alias("a"), form.alias("p")), "a").join(ends, "b").where(_apart("p", "q"))
    return found.unionByName(more.select(F.col("p.form").alias("src"), F.col("q.form").alias("dst")))


def match(records: DataFrame, model: PipelineModel, record_id: str = "revisao_id") -> DataFrame:
    """``record_id`` of every record and a ``person_id`` equal for records of one person."""
    scratch = Scratch(records.sparkSession, "matched")
    distinct, members = forms(records, record_id)
    look = F.xxhash64("name", F.coalesce("digits", F.lit("-")), F.coalesce("band", F.lit(-1)))
    distinct, members = scratch.store(distinct.withColumn("look", look)), scratch.store(members)
    persons = connected_components(scratch.store(links(distinct, model, scratch))).select(F.col("node").alias("form"), "component")
    return members.join(persons, "form", "left").select(F.col("record").alias(record_id), F.coalesce("component", "form").alias("person_id"))


def quality(matched: DataFrame, truth: DataFrame) -> DataFrame:
    """``precision`` and ``recall`` over all pairs of records, and the number of true
    ``pairs``, from the sizes of groups."""
    both = matched.join(truth, "revisao_id")
    by = lambda kind, *columns: both.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).select(F.lit(kind).alias("kind"), "n")
    groups = by("found", "person_id").unionByName(by("true", "pessoa")).unionByName(by("right", "person_id", "pessoa"))
    pairs = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.expr("n * (n - 1) div 2"))), F.lit(0))
    return groups.agg(F.try_divide(pairs("right"), pairs("found")).alias("precision"),
                      F.try_divide(pairs("right"), pairs("true")).alias("recall"), pairs("true").alias("pairs"))


def reviewed_partner_matching(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Persons among the records kept for measuring, found by a model learned from the
    others. The model and its ``quality`` are stored under ``out``."""
    out = out or workspace(spark, "partner-matching")
    reviewed = C.read_table(spark, root, C.REVIEWED_PARTNERS)
    measured = reviewed.where("uso = 'medida'")
    found = match(measured, learn(reviewed.where("uso = 'treino'"), f"{out}/model"))
    found.write.parquet(f"{out}/persons")
    found = spark.read.parquet(f"{out}/persons")
    quality(found, measured.select("revisao_id", "pessoa")).write.parquet(f"{out}/quality")
    return found


def partner_identity_resolution(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every different record of a person among the partners of all releases, with the
    person that the learned matching assigns to it."""
    fields = ["cnpj_basico", "nome_do_socio_ou_razao_social", "cnpj_ou_cpf_do_socio", "faixa_etaria"]
    people = C.read_table(spark, root, C.PARTNERS).where(is_code("identificador_de_socio", PERSON)).select(*fields).distinct() \
        .withColumn("record_id", F.xxhash64(*[F.coalesce(c, F.lit("\u0000")) for c in fields]))
    people = Scratch(spark, "partners").store(people)
    reviewed = C.read_table(spark, root, C.REVIEWED_PARTNERS).where("uso = 'treino'")
    model = learn(reviewed, f"{out or workspace(spark, 'partner-identity')}/model")
    return people.join(match(people, model, "record_id"), "record_id").select(*fields, "person_id")
