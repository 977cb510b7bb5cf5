"""Robust multivariate outliers among document statistics.

For every language and source the minimum covariance determinant finds the
half of the documents whose statistics spread least; a document is rejected
when its Mahalanobis distance to that half is too large. Everything is SQL
expressions over one narrow table of statistics: the text is read once, the
estimates are grouped sums, and a matrix of four statistics is inverted by
writing out its Cholesky factor as columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from registry_lake.llm.words import word_array
from registry_lake.session import Scratch

WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Statistics of a document that enter the distance, and the standard deviation
#: below which a difference in one of them says nothing about quality.
STATS = {"word_length": 0.10, "symbol_share": 0.03, "repeated_lines": 0.10, "repeated_words": 0.10}
#: Squared distance that one in 10 million normal vectors of four statistics exceeds.
CUTOFF = 38.0
STEPS = 4
#: Groups with fewer documents are estimated together, by language, and languages
#: with fewer together with all documents.
LEAST_GROUP = 200
EVERYTHING = 0
#: Documents with which a language's own centre weighs as much as that of all.
HALF_OWN = 10
#: Expected squared deviation of the nearest half of four normal statistics.
HALF_SHRINK = 2.19


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of eight words which occurs at
    least twice in the document, the first occurrence included."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(s: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            return F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])

        def total(starts: Column) -> Column:
            gap = lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - i, F.lit(WINDOW)))
            return F.aggregate(F.transform(starts, gap), F.lit(0), lambda a, n: a + n)

        return let(placed, lambda s: let(F.sort_array(twice(s)), total))

    def windows(hashed: Column) -> Column:
        return F.transform(F.slice(hashed, 1, F.greatest(F.size(hashed) - (WINDOW - 1), F.lit(0))),
                           lambda _, i: F.xxhash64(F.slice(hashed, i + 1, WINDOW)))

    found = let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashed: let(
        windows(hashed), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))
    return found.cast("long")


def text_statistics(text: Column) -> list[Column]:
    """Counts over the whole text: words, characters in words, symbols, lines
    with a word that repeat an earlier line, and words in repeated windows.
    A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def counts(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return let(word_array(t), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(t, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words")))

    return [let(text, counts).alias("counts")]


def transformed() -> dict[str, Column]:
    """Ratios brought to a scale on which ordinary documents look normal. A few
    counts are added to each ratio so that short texts do not swing."""
    share = lambda part, whole: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / (F.col(whole) + 20.0))))
    return {
        "word_length": F.log((F.col("word_chars") + 100.0) / (F.col("n_words") + 20.0)),
        "symbol_share": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }


def _estimate(rows: DataFrame, inner: Column, shrink: float) -> DataFrame:
    """Per group the mean and the Cholesky factor of the covariance of the
    rows for which ``inner`` holds."""
    names = list(STATS)
    x = {n: F.when(inner, F.col(n)) for n in names}
    sums = [F.avg(x[n]).alias(f"m_{n}") for n in names]
    sums += [F.covar_pop(x[a], x[b]).alias(f"c_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[:i + 1])]
    est = rows.groupBy("grp").agg(*sums)
    for i, a in enumerate(names):
        for j in range(i + 1):
            floor = STATS[a] ** 2 if i == j else 0.0
            rest = reduce(lambda s, k: s - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j),
                          F.col(f"c_{i}_{j}") * shrink + floor)
            est = est.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return est.select("grp", *[f"m_{n}" for n in names], *[f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)])


def _distance(rows: DataFrame, est: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of every row to its group's estimate."""
    names, keep = list(STATS), [c for c in rows.columns if c != "d2"]
    out = rows.select(*keep).join(est, "grp", "left")
    for i, n in enumerate(names):
        rest = reduce(lambda s, k: s - F.col(f"l_{i}_{k}") * F.col(f"z_{k}"), range(i), F.col(n) - F.col(f"m_{n}"))
        out = out.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return out.select(*keep, sum(F.col(f"z_{i}") ** 2 for i in range(len(names))).alias("d2"))


def _median(rows: DataFrame) -> DataFrame:
    return rows.groupBy("grp").agg(F.percentile_approx("d2", 0.5, 1000).alias("half"))


def _medians() -> list[Column]:
    return [F.percentile_approx(n, 0.5, 1000).alias(f"m_{n}") for n in STATS]


def _centred(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows`` with their statistics as ``y_`` columns, relative to the centre of
    their language. The fewer documents a language has, the nearer its centre is to
    that of all documents."""
    language = F.xxhash64(F.to_json(F.struct("lang")))
    usable = rows.where("n_words >= 20")
    whole = usable.agg(*_medians()).first()
    own = F.col("n") / (F.col("n") + HALF_OWN)
    centres = scratch.store(usable.groupBy(language.alias("language")).agg(F.count(F.lit(1)).alias("n"), *_medians())
                            .select("language", *[(own * F.col(f"m_{n}") + (1 - own) * whole[f"m_{n}"]).alias(f"m_{n}") for n in STATS]))
    return rows.withColumn("language", language).join(centres, "language", "left") \
        .select(*rows.columns, *[(F.col(n) - F.col(f"m_{n}")).alias(f"y_{n}") for n in STATS])


def reject_outliers(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """``doc_id``, the counts of its text, its group, ``distance`` (squared) and
    ``outlier`` for every row of ``docs``
    (``doc_id``, ``text``, ``lang``, ``source``; other columns are ignored).

    The estimate starts from the documents nearest to the medians and repeats
    the concentration step, which never increases the determinant: take the
    half nearest to the last estimate and estimate again. Null languages and
    sources are groups like any other; null texts count as empty; repeated rows
    each count. Only texts of twenty words or more enter estimates. Where the small
    groups of a language have fewer than ``LEAST_GROUP`` documents together, these
    are measured by how all documents spread around the centres of their languages.
    The distance is null only for shorter texts of a group that has no others."""
    scratch = Scratch(docs.sparkSession, "outliers")
    counted = docs.select("doc_id", "lang", "source", *text_statistics(F.col("text"))) \
        .select("doc_id", "lang", "source", "counts.*")
    rows = scratch.store(counted.withColumns(transformed()))
    usable = rows.where("n_words >= 20")
    sizes = usable.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < LEAST_GROUP
    together = F.sum(F.when(small, F.col("n"))).over(Window.partitionBy("lang"))
    # the key as a hash: it joins nulls, and an own group differs from the shared one
    own = F.xxhash64(F.to_json(F.struct("lang", "source")))
    groups = scratch.store(sizes.withColumn("together", together).select(own.alias("key"), F.when(~small, own)
        .when(F.col("together") >= LEAST_GROUP, F.xxhash64(F.to_json(F.struct("lang")))).otherwise(EVERYTHING).alias("grp")))
    rows = scratch.store(rows.withColumn("key", own).join(groups, "key", "left").drop("key"))
    usable = rows.where("n_words >= 20").select("grp", *STATS)
    if not groups.where(F.col("grp") == EVERYTHING).isEmpty():
        centred = scratch.store(_centred(rows, scratch))
        rows = centred.withColumns({n: F.when(F.col("grp") == EVERYTHING, F.col(f"y_{n}")).otherwise(F.col(n)) for n in STATS}) \
            .select(*rows.columns)
        everything = centred.where("n_words >= 20").select(F.lit(EVERYTHING).cast("long").alias("grp"), *[F.col(f"y_{n}").alias(n) for n in STATS])
        usable = scratch.store(usable.where(F.col("grp") != EVERYTHING).unionByName(everything))
    medians = scratch.store(usable.groupBy("grp").agg(*_medians()))
    near = sum(((F.col(n) - F.col(f"m_{n}")) / floor) ** 2 for n, floor in STATS.items())
    ranked = usable.join(medians, "grp").select("grp", *STATS, near.alias("d2"))
    for _ in range(STEPS):
        ranked = scratch.store(ranked)
        inner = ranked.join(scratch.store(_median(ranked)), "grp")
        estimate = scratch.store(_estimate(inner, F.col("d2") <= F.col("half"), HALF_SHRINK))
        ranked = _distance(usable, estimate)
    return _distance(rows, estimate).withColumnRenamed("d2", "distance") \
        .withColumn("outlier", F.coalesce(F.col("distance") > cutoff, F.lit(False)))


def document_quality(docs: DataFrame) -> DataFrame:
    """Counts, base rule and verdict per document. The base rule fails texts of
    fewer than 20 words and texts with over 30 % of their words in repeated
    windows; the others stay unless they are outliers of their group."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return reject_outliers(docs).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.col("outlier")).alias("kept"), "distance")


def robust_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict for every stored document."""
    return document_quality(spark.read.parquet(f"{root}/documents.parquet"))
