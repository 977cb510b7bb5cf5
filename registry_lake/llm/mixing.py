"""Mixing sources to target weights with a multivariate-hypergeometric tree.

Every source gives an exact quota of words. Its documents are ordered by a hash
that serves as a random permutation, and cut into equal intervals of that order,
the blocks. A binary tree divides the blocks among output shards: at each node a
multivariate-hypergeometric draw decides how many blocks of each source go left.
Draws are seeded by node, so any task finds the shard of any block by itself,
every block goes to one shard, and reruns agree.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from registry_lake.llm.words import WORD, word_count
from registry_lake.session import Scratch, sized_broadcast

WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3
SEED = 17
#: Words of one output shard, and blocks a shard takes on average.
SHARD_WORDS = 5_000_000
SHARD_BLOCKS = 64
#: The permutation orders documents by this many bits of a hash.
ORDER_BITS = 62
STEP_BITS = 12


def permuted() -> Column:
    """A document's place in its source's permutation, 0 to 2**62 - 1. Only
    repeated rows share one."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", "text"), 64 - ORDER_BITS)


def source_key(source: str = "source") -> Column:
    """The source as text that also joins null: empty, or ``=`` and its name."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def targets(totals: pd.DataFrame, weights=WEIGHTS, most: float = MOST_REPEATS) -> np.ndarray:
    """Words to take from each source (``source``, ``words``). Sources in order of
    their code points, null last, weigh ``weights`` in turn and share the sum of
    all words; none gives more than ``most`` times its own, and the excess goes to
    the others by weight."""
    order = sorted(range(len(totals)), key=lambda k: (totals["source"][k] is None, totals["source"][k] or ""))
    weight = np.empty(len(totals))
    weight[order] = np.resize(weights, len(totals))
    words = totals["words"].to_numpy(float)
    found, open_ = np.zeros(len(totals)), np.ones(len(totals), bool)
    while open_.any():
        share = (words.sum() - found[~open_].sum()) * weight / weight[open_].sum()
        over = open_ & (share > most * words)
        if not over.any():
            found[open_] = share[open_]
            break
        found[over] = most * words[over]
        open_ &= ~over
    return found


def _boundaries(sized: DataFrame, rest: DataFrame) -> dict[str, tuple[int, int]]:
    """For each source the place in its permutation where ``rest`` words are
    reached, and how many words the documents at that place still give. Sums over
    ever finer intervals find it, so no task sorts a source."""
    scratch = Scratch(sized.sparkSession, "quota")
    inside = sized.join(rest, "key").select("key", "place", "size", "rest").where("size > 0")
    for shift in range(ORDER_BITS - STEP_BITS, -STEP_BITS, -STEP_BITS):
        step = F.shiftright("place", max(shift, 0))
        sums = inside.groupBy("key", "rest", step.alias("step")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"))
        before = F.sum("words").over(Window.partitionBy("key").orderBy("step")) - F.col("words")
        cut = scratch.store(sums.withColumn("before", before)
                            .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
                            .select("key", "step", (F.col("rest") - F.col("before")).alias("rest"), "docs"))
        if shift <= 0 or cut.where("docs > 1").isEmpty():
            break
        inside = inside.drop("rest").join(sized_broadcast(cut.drop("docs")), "key").where(step == F.col("step")).drop("step")
    found = inside.drop("rest").join(sized_broadcast(cut), "key").where(F.shiftright("place", max(shift, 0)) == F.col("step"))
    ends = found.groupBy("key").agg(F.min("place").alias("end"), F.expr("first(rest) div first(docs)").alias("part"))
    return {r["key"]: (r["end"], r["part"]) for r in ends.collect()}


def quotas(sized: DataFrame, weights=WEIGHTS, most: float = MOST_REPEATS) -> pd.DataFrame:
    """One row per source (``key``) of ``sized`` (``key``, ``place``, ``size``): its
    words and target; ``whole``, how often all its documents are taken; ``end``, the
    place up to which they are taken once more; ``part``, the words taken from a
    document exactly there."""
    totals = sized.groupBy("key").agg(F.sum("size").alias("words")).toPandas().sort_values("key", ignore_index=True)
    totals["source"] = [k[1:] if k else None for k in totals["key"]]
    totals["target"] = targets(totals, weights, most)
    wanted = np.rint(totals["target"]).astype("int64")
    totals["whole"] = wanted // totals["words"].clip(lower=1)
    totals["rest"] = wanted - totals["whole"] * totals["words"]
    rest = [(k, int(r)) for k, r in zip(totals["key"], totals["rest"]) if r > 0]
    ends = _boundaries(sized, sized_broadcast(sized.sparkSession.createDataFrame(rest, "key string, rest long"))) if rest else {}
    for n, column in enumerate(("end", "part")):
        totals[column] = np.array([ends.get(k, (-1, 0))[n] for k in totals["key"]], "int64")
    return totals[["key", "words", "target", "whole", "end", "part"]]


def _as_table(spark: SparkSession, quota: pd.DataFrame) -> DataFrame:
    """One row per source. Joining it by broadcast leaves a source with many
    documents spread over the tasks that read them."""
    rows = [(n, *(v.item() if hasattr(v, "item") else v for v in row)) for n, row in enumerate(quota.itertuples(index=False))]
    return sized_broadcast(spark.createDataFrame(rows, "number int, key string, words long, target double, whole long, end long, part long"))


class Tree:
    """Divides ``blocks`` of each source among ``shards``."""

    def __init__(self, blocks: np.ndarray, shards: int, seed: int = SEED):
        self.blocks, self.shards, self.seed = blocks, shards, seed
        self.drawn: dict[tuple[int, int], np.ndarray] = {}

    def _left(self, first: int, last: int, counts: np.ndarray) -> np.ndarray:
        """How many of a node's blocks go to the first half of its shards."""
        if (first, last) not in self.drawn:
            if len(self.drawn) > 100_000:
                self.drawn.clear()
            take = int(counts.sum()) * ((first + last) // 2 - first) // (last - first)
            rng = np.random.default_rng([self.seed, first, last])
            self.drawn[first, last] = rng.multivariate_hypergeometric(counts, take, method="marginals")
        return self.drawn[first, last]

    def shard_of(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The shard of each block, given by source and number within it."""
        found = np.zeros(len(source), np.int64)
        todo = [(0, self.shards, self.blocks, np.zeros_like(self.blocks), np.arange(len(source)))]
        while todo:
            first, last, counts, begin, rows = todo.pop()
            if last - first == 1 or not len(rows):
                found[rows] = first
                continue
            middle, left = (first + last) // 2, self._left(first, last, counts)
            goes = block[rows] < (begin + left)[source[rows]]
            todo.append((first, middle, left, begin, rows[goes]))
            todo.append((middle, last, counts - left, begin + left, rows[~goes]))
        return found


@F.pandas_udf(StringType())
def first_words(text: pd.Series, count: pd.Series) -> pd.Series:
    """The text up to the end of its ``count``-th word; null stays null."""
    def cut(t, n):
        return None if t is None else t[:next(islice(WORD.finditer(t), int(n) - 1, None)).end()]
    return pd.Series([cut(t, n) for t, n in zip(text, count)], dtype=object)


def _measured(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its words, its source and its place."""
    return docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size"),
                       source_key().alias("key"), permuted().alias("place"))


def _drawn(measured: DataFrame, quota: pd.DataFrame, shard_words: int) -> DataFrame:
    """One of the ``measured`` rows for every ``turn`` in which it is taken, in the
    shard that the tree draws for it."""
    spark, total = measured.sparkSession, int(quota["words"].sum())
    if not total:
        return measured.withColumn("turn", F.lit(0).cast("long")).limit(0)
    shards = -(-total // shard_words)
    parts = np.maximum(1, SHARD_BLOCKS * shards * quota["words"].to_numpy() // total)
    scale = 2.0 ** ORDER_BITS
    more = np.where(quota["end"] >= 0, (quota["end"].to_numpy() / scale * parts).astype("int64") + 1, 0)
    tree = Tree(quota["whole"].to_numpy() * parts + more, shards)

    @F.pandas_udf("int")
    def shard_of(source: pd.Series, place: pd.Series, turn: pd.Series) -> pd.Series:
        s = source.to_numpy()
        block = turn.to_numpy() * parts[s] + (place.to_numpy() / scale * parts[s]).astype("int64")
        return pd.Series(tree.shard_of(s, block))

    at_end = F.col("place") == F.col("end")
    turns = F.col("whole") + ((F.col("place") < F.col("end")) | at_end & (F.col("part") > 0)).cast("long")
    taken = measured.join(_as_table(spark, quota), "key").where((F.col("size") > 0) & (turns > 0)) \
        .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), turns - 1)))
    cut = at_end & (F.col("turn") == F.col("whole")) & (F.col("part") < F.col("size"))
    text = F.coalesce(first_words(F.when(cut, F.col("row.text")), "part"), "row.text")
    return taken.withColumn("shard", shard_of("number", "place", "turn")) \
        .withColumn("row", F.col("row").withField("text", text)) \
        .repartitionById(shards, "shard").sortWithinPartitions(F.xxhash64("place", "turn", F.lit(SEED)))


def mixed_documents(docs: DataFrame, weights=WEIGHTS, most: float = MOST_REPEATS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The mix itself: the columns of ``docs`` (``doc_id``, ``text``, ``source`` and
    any others), one row for every time a document is taken, in shuffled shards
    that each hold the sources in a drawn proportion. The one document at which a
    source reaches its target is cut after its last wanted word. Documents without
    words add nothing to a mix of words and are left out."""
    measured = _measured(docs)
    sized = Scratch(docs.sparkSession, "mix").store(measured.drop("row"))
    return _drawn(measured, quotas(sized, weights, most), shard_words).select("row.*")


def taken_words(docs: DataFrame, weights=WEIGHTS, most: float = MOST_REPEATS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for every row
    of ``docs`` (``doc_id``, ``text``, ``source``): the mix is drawn and stored, and
    its words are counted by document.

    A document is taken whole, perhaps repeatedly. Only the one at which its
    source reaches the target gives part of its words. Repeated rows are taken
    alike. Null texts have no words; null sources are one source; an
    empty table gives no rows."""
    scratch = Scratch(docs.sparkSession, "taken")
    measured = _measured(docs.select("doc_id", "text", "source"))
    sized = scratch.store(measured.select("row.doc_id", "size", "key", "place"))
    quota = quotas(sized, weights, most)
    mix = scratch.store(_drawn(measured, quota, shard_words).select("key", "place", "turn", "row.text"))
    # repeated rows share a place, and each has one first turn
    words = scratch.store(mix.groupBy("key", "place").agg(
        F.sum(word_count(F.col("text"))).alias("words_drawn"), F.count_if(F.col("turn") == 0).alias("rows_drawn")))
    scratch.drop(mix)
    return sized.join(words, ["key", "place"], "left").join(_as_table(docs.sparkSession, quota), "key").select(
        "doc_id", "size", F.col("words").alias("source_size"), "target",
        F.coalesce(F.expr("words_drawn div rows_drawn"), F.lit(0)).cast("long").alias("taken"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the drawn mix takes from every stored document."""
    return taken_words(spark.read.parquet(f"{root}/documents.parquet"))
