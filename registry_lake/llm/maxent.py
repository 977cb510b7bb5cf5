"""Language-model scores from a hashed maximum-entropy model.

The softmax is factored by class. Frequent words are clustered by the company
they keep in all training documents; the end of a text is a class of its own, and so are all other words
together. Hashed features of the words before (bigram, trigram and skip) decide
the class; within its class a word has its smoothed relative frequency. Counts
cover every training document. Weights are trained in rounds over all of them:
each task updates the weights on its documents, and the results are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm.samples import fold
from registry_lake.llm.words import UPPER, spans, word_array
from registry_lake.session import Scratch

#: Frequent words at most, and the longest that may be one.
HEAD = 1 << 16
LONGEST_HEAD = 64
CLASSES = 16
FEATURES = 1 << 13
ROUNDS = 2
BATCH = 1 << 14
RATE = 0.3
#: The most frequent words: how often each of them is near a word places that word in a class.
CONTEXT_WORDS = 96
FOLDS = 7
HELD_OUT = 2


def places(texts: pa.Array, head: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all ``texts``, the place of every word and end among the frequent
    words, and where each text begins in these. Other words have the place after the
    last, and the end has the one after that."""
    plain = pc.ascii_lower(pc.fill_null(texts, ""))
    for space in "\t\n\v\f\r":
        plain = pc.replace_substring(plain, space, " ")
    split = pc.split_pattern(plain, " ")
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(words, "")
    words, text = words.filter(filled), text.filter(filled).to_numpy()
    ends = np.cumsum(np.bincount(text, minlength=len(texts)) + 1) - 1
    found = np.full(len(words) + len(texts), len(head) + 1)
    found[np.arange(len(words)) + text] = pc.fill_null(pc.index_in(words, value_set=head), len(head)).to_numpy()
    return words, found, np.append(0, ends[:-1] + 1)


def features(found: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Hashed features of every token: bias, the word before, the two before, and
    the one before that alone. Texts do not see each other."""
    x = np.concatenate(([-1, -1], found)).astype(np.uint64) + np.uint64(2)
    one, two = x[1:-1].copy(), x[:-2].copy()
    one[firsts] = two[firsts] = two[np.minimum(firsts + 1, len(two) - 1)] = 1
    mixed = (one * np.uint64(0x9E3779B97F4A7C15), (one * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (two * np.uint64(0x165667B19E3779F9)),
             two * np.uint64(0xD6E8FEB86659FD93) + np.uint64(1))
    slots = [np.zeros(len(one), np.int64)]
    slots += [1 + ((m ^ (m >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)).astype(np.int64) % (FEATURES - 1) for m in mixed]
    return np.stack(slots, 1)


def class_logs(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    logits = weights[found[:, 0]]
    for k in range(1, found.shape[1]):
        logits = logits + weights[found[:, k]]
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def _near(head: pa.Array):
    """How often each frequent word has each of the most frequent ones one or two
    words before or after it in a task's texts, where it has."""
    def run(batches):
        size, width = len(head), 2 * CONTEXT_WORDS
        near = np.zeros(size * width, np.int32)
        for batch in batches:
            for a, b in spans(batch["text"]):
                _, found, firsts = places(batch["text"][a:b], head)
                text = np.repeat(np.arange(b - a), np.diff(np.append(firsts, len(found))))
                for step in (1, 2):
                    for side, (word, other) in enumerate(((found[step:], found[:-step]), (found[:-step], found[step:]))):
                        close = (other < min(CONTEXT_WORDS, size)) & (word < size) & (text[step:] == text[:-step])
                        np.add.at(near, word[close] * width + (other[close] + side * CONTEXT_WORDS), 1)
        cells = np.flatnonzero(near)
        for k in range(0, len(cells), BATCH):
            part = cells[k:k + BATCH]
            yield pa.RecordBatch.from_pydict({"cell": part.astype(np.int32), "times": near[part]})
    return run


def company(docs: DataFrame, head: pa.Array) -> np.ndarray:
    """For each frequent word how often the most frequent ones stand before and after
    it in all of ``docs``. The counts arrive as Arrow batches of a few bytes a cell."""
    cells = docs.select("text").mapInArrow(_near(head), "cell int, times int").groupBy("cell").agg(F.sum("times").cast("float").alias("times")).toArrow()
    near = np.zeros(len(head) * 2 * CONTEXT_WORDS, np.float32)
    for batch in cells.to_batches(BATCH):
        near[batch["cell"]] = batch["times"]
    return near.reshape(len(head), 2 * CONTEXT_WORDS)


def clustered(near: np.ndarray) -> np.ndarray:
    """A class for each frequent word by the ``company`` it keeps, -1 for words that keep none."""
    near = np.sqrt(near)
    length = np.sqrt((near ** 2).sum(1))
    placed = length > 0
    near[placed] /= length[placed, None]
    found = np.full(len(near), -1)
    if placed.any():
        points, rng = near[placed], np.random.default_rng(0)
        centres = points[rng.choice(min(len(points), 2000), CLASSES)]
        for _ in range(15):
            label = (points @ centres.T).argmax(1)
            for k in np.unique(label):
                centres[k] = points[label == k].mean(0)
            centres /= np.sqrt((centres ** 2).sum(1, keepdims=True)) + 1e-9
        found[placed] = label
    return found


@dataclass
class Model:
    head: pa.Array
    counts: np.ndarray  # of the frequent words, of all others together, of the end
    classes: np.ndarray  # in the same order
    tokens: int
    types: int
    weights: np.ndarray

    def __post_init__(self):
        size = len(self.head)
        mass = np.bincount(self.classes, self.counts + 1.0, CLASSES + 2)
        self.inner = np.log10((self.counts + 1.0) / mass[self.classes])
        self.inner[size] = -np.log10(self.counts[size] + self.types - size)  # times count + 1 of the word itself
        self.base = np.log10((self.counts + 1.0) / (self.tokens + self.types + 1))
        self.base[size] = -np.log10(self.tokens + self.types + 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``c``, its occurrences in ``docs``; letters A to Z count as lower case."""
    words = F.explode(word_array(F.translate("text", UPPER, UPPER.lower())))
    return docs.select(words.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("c"))


def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """The words counted at least so often that no more than ``most`` are, the most
    frequent first. How many words share a count finds the limit, so that tasks
    send no more than the words themselves."""
    sizes = counts.where("c > 1").groupBy("c").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("c", ascending=False)
    fits = sizes["c"][sizes["words"].cumsum() <= most]
    least = int(fits.min()) if len(fits) else 2 ** 62
    return counts.where(F.col("c") >= least).toPandas().sort_values(["c", "word"], ascending=[False, True], ignore_index=True)


def _improved(weights: np.ndarray, head: pa.Array, classes: np.ndarray):
    """Each task's weights after its documents, in parts, with its tokens."""
    def run(batches):
        own, squares, seen = weights.astype(np.float32).copy(), np.full(weights.shape, 1e-2, np.float32), 0
        for batch in batches:
            for a, b in spans(batch["text"]):
                _, joined, firsts = places(batch["text"][a:b], head)
                found, target = features(joined, firsts), classes[joined]
                for k in range(0, len(target), BATCH):
                    f, y = found[k:k + BATCH], target[k:k + BATCH]
                    error = -np.exp(class_logs(own, f))
                    error[np.arange(len(y)), y] += 1
                    flat = f.T.ravel()
                    slope = np.stack([np.bincount(flat, np.tile(e, f.shape[1]), len(own)) for e in error.T], 1) / np.sqrt(len(y))
                    squares += slope ** 2
                    own += RATE * slope / np.sqrt(squares)
                seen += len(target)
        if seen:
            parts = np.array_split(((own - weights) * seen).astype(np.float64), 16)
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(16), pa.int32()), "seen": [float(seen)] * 16, "change": [p.ravel() for p in parts]})
    return run


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"part": rows["part"].iloc[:1], "seen": rows["seen"].sum(), "change": [np.sum(list(rows["change"]), 0)]})


def train(docs: DataFrame, counts: DataFrame) -> Model:
    """A model of ``docs`` (``text``), whose words are counted in ``counts``."""
    texts = docs.count()
    tokens, types = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    top = most_frequent(counts.where(F.length("word") <= LONGEST_HEAD), HEAD)
    label = clustered(company(docs, pa.array(top["word"], pa.string())))
    top, label = top[label >= 0], label[label >= 0]
    head = pa.array(top["word"], pa.string())
    known = top["c"].to_numpy("int64")
    amounts = np.concatenate((known, [tokens - known.sum(), texts])).astype(np.int64)
    classes = np.concatenate((label, [CLASSES, CLASSES + 1])).astype(np.int64)
    weights = np.zeros((FEATURES, CLASSES + 2), np.float32)
    weights[0] = np.log(np.bincount(classes, amounts + 1.0, CLASSES + 2) + 1e-3)
    for r in range(ROUNDS):
        part = docs.where(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(ROUNDS)) == r).select("text")
        changes = part.mapInArrow(_improved(weights, head, classes), "part int, seen double, change array<double>") \
            .groupBy("part").applyInPandas(_summed, "part int, seen double, change array<double>").orderBy("part").collect()
        if changes:
            change = np.concatenate([np.array(c["change"]) / c["seen"] for c in changes])
            weights = weights + change.reshape(weights.shape).astype(np.float32)
    return Model(head, amounts, classes, tokens + texts, types + (texts > 0), weights)


def _scored(model: Model):
    """Per text the sums over frequent words and the end, and its other words."""
    def run(batches):
        rest, number = len(model.head), TaskContext.get().partitionId() << 36
        for batch in batches:
            for a, b in spans(batch["text"]):
                words, joined, firsts = places(batch["text"][a:b], model.head)
                slots, target = features(joined, firsts), model.classes[joined]
                logs = np.concatenate([class_logs(model.weights, slots[k:k + BATCH])[np.arange(len(target[k:k + BATCH])), target[k:k + BATCH]]
                                       for k in range(0, len(target), BATCH)]).astype(float) / np.log(10) + model.inner[joined]
                tokens = np.diff(np.append(firsts, len(joined)))
                others = np.add.reduceat(joined == rest, firsts, dtype=np.int64)
                rare = words.filter(pa.array(joined[joined <= rest] == rest))
                yield pa.RecordBatch.from_pydict({
                    "row": number + np.arange(b - a), "doc_id": batch["doc_id"][a:b], "n_tokens": tokens,
                    "n_known": tokens - others - int(model.counts[-1] == 0), "score": np.add.reduceat(logs, firsts),
                    "base_score": np.add.reduceat(model.base[joined], firsts),
                    "others": pa.ListArray.from_arrays(np.append(0, np.cumsum(others)).astype(np.int32), rare)})
                number += b - a
    return run


def score_texts(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words and the end), ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed unigram) and ``score`` (the model), both log10
    probabilities of the whole text, for every row of ``docs``.

    Frequent words are scored from the model at hand; the counts of all others
    come from a join. Words never seen share one place of the rare class, as they
    do in the unigram. Null and empty texts consist of the end alone."""
    scratch = Scratch(docs.sparkSession, "maxent-scores")
    schema = "row long, doc_id long, n_tokens long, n_known long, score double, base_score double, others array<string>"
    parts = scratch.store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scored(model), schema))
    rare = parts.select("row", F.explode("others").alias("word")).join(counts, "word") \
        .groupBy("row").agg(F.count(F.lit(1)).alias("seen"), F.sum(F.log10(F.col("c") + 1.0)).alias("logs"))
    more = F.coalesce("logs", F.lit(0.0))
    return parts.drop("others").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(int(model.tokens)).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every stored document; one fold in seven is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    learnt = docs.where(~held_out)
    counts = Scratch(spark, "word-counts").store(word_counts(learnt))
    return score_texts(docs, train(learnt, counts), counts).withColumn("held_out", held_out)
