"""Each stage of the corpus pipeline on rows built here. All texts, the toxic ones
included, are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline
from registry_lake.llm import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and house river green walks stone early market".split(),
         "fr": "le des une maison fleuve verte marche pierre matin ville".split()}
FOUL = ["grobnard", "slimwretch", "vilescum"]


def made(count: int, first: int = 0):
    rng = random.Random(first)
    for i in range(first, first + count):
        lang = ("en", "fr")[i % 2]
        text = " ".join(rng.choices(WORDS[lang], k=rng.randint(30, 90)))
        yield i, text, lang, f"s{i % 3}" if i % 7 else None, len(text)


@pytest.fixture(scope="module")
def rows():
    """Ordinary documents, then a repeated row, a row without number, two texts under
    one number, and null, empty and letterless texts."""
    plain = list(made(120))
    extra = [(None, *next(made(1, 900))[1:]), *((901, *x[1:]) for x in made(2, 902))]
    odd = [(910, None, None, None, None), (911, "", "en", "s0", 0), (912, "12 ½ ²", "en", "s1", 6)]
    return plain + plain[:1] + extra, odd


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_known_language_drops_texts_without_one(spark, rows):
    plain, odd = rows
    docs = spark.createDataFrame(plain + odd, SCHEMA)
    assert counted(pipeline.known_language(spark, docs, "")) == Counter(plain)
    unlabelled = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in plain + odd], SCHEMA)
    assert pipeline.known_language(spark, unlabelled, "").count() == len(plain + odd)


def test_not_toxic_drops_toxic_texts_only(spark, rows, tmp_path):
    plain, odd = rows
    rng = random.Random(5)
    foul = [(i, f"{t} {' '.join(rng.sample(FOUL, 3))} {t}", *r) for i, t, *r in made(120, 2000)]
    labels = [(r[0], 0, int(r in foul)) for r in made(120)] + [(r[0], 0, 1) for r in foul]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(plain + odd + foul, SCHEMA)
    assert counted(pipeline.not_toxic(spark, docs, str(tmp_path))) == Counter(plain + odd)


def test_one_document_of_each_group_stays(spark, rows):
    plain, odd = rows
    copies = [(3000 + i, *plain[5][1:]) for i in range(40)]
    kept = counted(pipeline.without_near_duplicates(spark, spark.createDataFrame(plain + odd + copies, SCHEMA), ""))
    assert max(kept.values()) == 1
    group = lambda r: r[1] if r[1] else ""  # null and empty texts are copies of each other
    assert Counter(map(group, kept)) == Counter(set(map(group, plain + odd + copies)))


def test_mix_takes_whole_rows_of_every_source(spark, rows):
    plain, odd = rows
    docs = spark.createDataFrame(plain + odd, SCHEMA)
    mixed = pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert {r["source"] for r in found} == {"s0", "s1", "s2", None}
    texts = [t for _, t, *_ in plain + odd if t]
    assert all(any(t.startswith(r["text"]) for t in texts) for r in found if r["text"])


def test_packed_sequences_hold_every_id_once(spark, rows):
    plain, odd = rows
    docs = spark.createDataFrame(plain + odd, SCHEMA)
    found = pipeline.packed(spark, docs, "").toPandas()
    assert (found["ids"].map(len) == 4 * found["length"]).all()
    whole = found[found["start"] == 0]
    assert len(whole) == len(plain + odd) and found["length"].sum() == whole["doc_tokens"].sum()
    used = found.groupby("sequence_id").agg(tokens=("length", "sum"), context=("context", "first"))
    assert (used["tokens"] == used["context"]).all()
    last = found[found["start"] + found["length"] == found["doc_tokens"]]["ids"]
    assert all(np.frombuffer(x, "<u4")[-1] == 1 for x in last)


def test_stages_accept_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    empty = spark.createDataFrame([], SCHEMA)
    assert {name: stage(spark, empty, str(tmp_path)).count() for name, stage in pipeline.STAGES} == dict.fromkeys(
        [name for name, _ in pipeline.STAGES], 0)


def test_a_worker_keeps_only_what_its_task_names():
    first = words.kept("a", list)
    assert list(words.by_batch(lambda x: [x], [1, 2], keeps="a")) == [1, 2] and words.kept("a", list) is first
    assert list(words.by_batch(lambda x: [x], [3])) == [3] and words.kept("a", list) is not first
