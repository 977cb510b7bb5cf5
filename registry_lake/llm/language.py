"""Language identification, word first.

A known word counts with its logarithmic frequency in each language. An unknown
word falls back to its character n-grams: the longest length of which the model
knows any decides.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm.samples import bounded_sample, fold
from registry_lake.llm.words import by_batch, spans

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Bounds of the sample that trains the model, and of the model itself.
SAMPLE_ROWS = 12_000
SAMPLE_CHARS = 24_000_000
MOST_WORDS = 200_000
MOST_GRAMS = 50_000
LONGEST_GRAM = 5
#: Words whose evidence decides at most; a long text is not surer than that.
EVIDENCE = 20
REMEMBERED = 150_000
FOLDS = 3


def words_with_letters(text: str) -> list[str]:
    """Runs of letters and numerals like ½ or ²; none if there is no letter at all."""
    found = LETTERS.findall(text.lower())
    return found if any(map(str.isalpha, found)) or any(c.isalpha() for w in found for c in w) else []


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


def _table(counts: list[Counter], most: int) -> tuple[dict[str, int], np.ndarray]:
    """The most frequent entries seen twice or more, each with its centred
    logarithmic frequencies by language."""
    total = sum(counts, Counter())
    kept = [w for w, n in sorted(total.items(), key=lambda x: (-x[1], x[0]))[:most] if n > 1]
    size = np.array([sum(c.values()) for c in counts], float)
    seen = np.array([[c[w] for c in counts] for w in kept], float).reshape(len(kept), len(counts))
    logs = np.log((seen + 0.5) / (size + 0.5 * (len(total) + 1)))
    return {w: i for i, w in enumerate(kept)}, (logs - logs.mean(1, keepdims=True)).astype("f4")


class Model:
    def __init__(self, texts: list[str], langs: list[str]):
        self.langs = sorted(set(langs))
        words = {lang: Counter() for lang in self.langs}
        for text, lang in zip(texts, langs):
            words[lang].update(LETTERS.findall(text.lower()))
        words = [words[lang] for lang in self.langs]
        self.words, self.rows = _table(words, MOST_WORDS)
        self.grams = {}
        for n in range(LONGEST_GRAM, 0, -1):
            found = [Counter() for _ in words]
            for c, known in zip(found, words):
                for word, times in known.items():
                    for g in _grams(word, n):
                        c[g] += times
            self.grams[n] = _table(found, MOST_GRAMS)

    def backoff(self, word: str) -> np.ndarray:
        """Mean over the known n-grams of the greatest length that has any."""
        for n, (places, rows) in self.grams.items():
            known = [places[g] for g in _grams(word, n) if g in places]
            if known:
                return rows[known].mean(0)
        return np.zeros(len(self.langs), "f4")


class Predictor:
    """Applies a model and remembers the words it had to fall back for."""

    def __init__(self, model: Model | None):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.places = dict(self.model.words) if self.model else {}
        self.rows = self.model.rows if self.model else np.zeros((0, 0))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        words = [words_with_letters(t) if t else [] for t in texts]
        if not self.model:
            return [(UNKNOWN, 0.0)] * len(texts)
        if len(self.places) > len(self.model.words) + REMEMBERED:
            self.forget()
        new = list({w for x in words for w in x}.difference(self.places))
        if new:
            self.places.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.rows = np.concatenate((self.rows, [self.model.backoff(w) for w in new]))
        return [self._decide([self.places[w] for w in x]) if x else (UNKNOWN, 0.0) for x in words]

    def _decide(self, places: list[int]) -> tuple[str, float]:
        evidence = self.rows[places].sum(0, dtype=float) * min(1.0, EVIDENCE / len(places))
        chance = np.exp(evidence - evidence.max())
        return self.model.langs[int(evidence.argmax())], float(chance.max() / chance.sum())


def train(docs: DataFrame) -> Model | None:
    """A model from ``doc_id``, ``text`` and ``lang`` of a bounded sample of the
    rows that have both text and language, drawn by language so that rare ones are
    learnt too; none if there is no such row."""
    sample = bounded_sample(docs.where("text is not null and lang is not null").select("doc_id", "text", "lang"),
                            SAMPLE_ROWS, SAMPLE_CHARS, each="lang")
    return Model(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def predict_language(text: str | Column, model: Model | None) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for the whole text; ``und`` and
    0 for null texts, texts without a letter, and without a model."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor = Predictor(model)

        def found(texts):
            rows = [x for a, b in spans(texts) for x in predictor.predict(texts[a:b].to_pylist())]
            langs, scores = zip(*rows) if rows else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

        return by_batch(found, batches)

    return F.arrow_udf(run, "lang_pred string, score double")(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every stored document; fold 1 is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = fold("doc_id", FOLDS) == 1
    found = predict_language("text", train(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
