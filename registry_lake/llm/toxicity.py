"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on what recurs
in toxic text and is missing from ordinary text. A window of text that becomes
shorter once the toxic dictionary joins the ordinary one has something in common
with toxic text. How much shorter the nearest windows become gives the score,
through thresholds calibrated on labelled documents that trained neither.
"""

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm.samples import bounded_keys, bounded_sample, fold
from registry_lake.llm.words import by_batch, lower_ascii, spans, words_of

#: Bounds of the sample of each class that trains the dictionaries.
SAMPLE_ROWS = 6_000
SAMPLE_CHARS = 16_000_000
WINDOW = 64
STEP = 48
LEVEL = 6
GRAM = 5
ORDINARY_BYTES = 8192
TOXIC_BYTES = 2048
FOLDS = 5


def normal(text: str | None) -> str:
    return " ".join(words_of(lower_ascii(text))) if text else ""


def windows(text: str | None) -> list[bytes]:
    data = normal(text).encode()
    return [data[i:i + WINDOW] for i in range(0, max(1, len(data) - (WINDOW - STEP)), STEP)]


def _grams(word: str) -> list[str]:
    return [word[i:i + GRAM] for i in range(len(word) - GRAM + 1)]


def particular(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """For each toxic text the stretches that recur in toxic texts and hardly occur
    in ordinary ones."""
    def spread(texts):
        return Counter(g for t in texts for g in {g for w in set(t.split()) for g in _grams(w)})

    a, b = spread(toxic), spread(ordinary)
    least = max(3, 0.01 * len(toxic))
    telling = {g for g, n in a.items() if n >= least and n / len(toxic) > 20 * (b[g] + 0.5) / (len(ordinary) + 1)}
    found = []
    for text in toxic:
        parts = []
        for word in text.split():
            hit = [i for i, g in enumerate(_grams(word)) if g in telling]
            if hit:
                parts.append(word[hit[0]:hit[-1] + GRAM])
        if parts:
            found.append(" ".join(parts).encode())
    return found


def trained(samples: list[bytes], size: int, segment: int) -> bytes:
    """Dictionary content for ``samples``; too few to train on are the content."""
    import zstandard

    try:
        made = zstandard.train_dictionary(size, samples, k=segment, d=6)
        return made.as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


@lru_cache(4)
def compressor(content: bytes):
    import zstandard

    made = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    made.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=made, level=LEVEL, write_content_size=False, write_dict_id=False)


class Model:
    """Dictionary contents and the calibrated weights."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        toxic, ordinary = [normal(t) for t in toxic], [normal(t) for t in ordinary]
        self.weights = np.zeros(4)
        pieces = [w for t in ordinary for w in windows(t)]
        chosen = np.random.default_rng(0).permutation(len(pieces))[:50_000]
        self.ordinary = trained([pieces[i] for i in chosen], ORDINARY_BYTES, 50)
        self.toxic = trained(particular(toxic, ordinary), TOXIC_BYTES, 12) + self.ordinary

    def signs(self, text: str | None) -> list[float]:
        """Bytes saved in the best window and on average in the best three, and
        the logarithm of the number of windows."""
        plain, aware = compressor(self.ordinary).compress, compressor(self.toxic).compress
        saved = sorted((len(plain(w)) - len(aware(w)) for w in windows(text)), reverse=True)
        return [1.0, saved[0], sum(saved[:3]) / 3, np.log(len(saved))]

    def calibrate(self, texts: list[str], toxic: np.ndarray) -> None:
        """Logistic regression of the label on the signs, by Newton's method."""
        x, y = np.array([self.signs(t) for t in texts]), toxic.astype(float)
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (y - p) - 0.1 * self.weights
            self.weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1]), slope)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.signs(text), self.weights), -30, 30))))


def train(labelled: DataFrame) -> Model | None:
    """A model from ``doc_id``, ``text`` and ``toxic`` (0 or 1; others are ignored);
    none if either label is missing. Two thirds of a bounded sample of each label
    train the dictionaries, and the rest calibrates."""
    samples = [bounded_sample(labelled.where(F.col("toxic") == k), SAMPLE_ROWS, SAMPLE_CHARS)["text"].tolist() for k in (1, 0)]
    if not all(samples):
        return None
    cut = [-(-2 * len(s) // 3) for s in samples]
    model = Model(samples[0][:cut[0]], samples[1][:cut[1]])
    rest = [s[c:] or s for s, c in zip(samples, cut)]
    model.calibrate(rest[0] + rest[1], np.repeat([1, 0], [len(r) for r in rest]))
    return model


def toxicity(text: str | Column, model: Model | None) -> Column:
    """Score of the whole text, 0 to 1; null and empty texts are scored like a text
    without toxic windows. Without a model scores are 0."""
    def scores(texts):
        found = [model.score(t) if model else 0.0 for a, b in spans(texts) for t in texts[a:b].to_pylist()]
        yield pa.array(found, pa.float64())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return by_batch(scores, batches)

    return F.arrow_udf(run, "double")(text)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a label that may be learnt from, outside fold 0: at most
    ``SAMPLE_ROWS`` labels of each kind, chosen before any text is read."""
    known = labels.where(F.col("toxic").isin(0, 1) & (fold("doc_id", FOLDS) != 0)).select("doc_id", "toxic").distinct()
    chosen = [bounded_keys(known.where(F.col("toxic") == k), "doc_id", SAMPLE_ROWS) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every stored document; fold 0 is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(labelled_documents(docs, spark.read.parquet(f"{root}/labels.parquet")))
    scored = docs.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
