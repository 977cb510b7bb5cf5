"""Operators on text against plain Python versions, on rows built here. All texts
are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from registry_lake.llm import language, maxent, mixing, outliers, packing, samples, simhash, tokens, toxicity
from registry_lake.session import workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"
WORDS = {"en": "the of and house river green walks stone early market".split(),
         "fr": "le des une maison fleuve verte marche pierre matin ville".split()}


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary documents and odd ones: nulls, empty and very long texts, repeated
    rows, and further columns whose names operators use themselves."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        lang = rng.choice(["en", "en", "fr"])
        text = " ".join(rng.choices(WORDS[lang], k=rng.randint(1, 120)))
        rows.append((i, text, lang, f"s{i % 4}" if i % 9 else None, len(text), "x", "y"))
    text = "\n".join(" ".join(rng.choices(WORDS["en"], k=12)) for _ in range(6000))
    rows += [(400, None, None, None, None, None, None), (401, "", "en", "s1", 0, None, None), (402, " \t\n", "fr", "s1", 3, None, None),
             (403, "¿42? 漢字 #$%", None, "s2", 10, None, None), (404, text, "en", "s0", len(text), None, None)] + rows[:5]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    return len({k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 8)})


def test_text_counts(docs, rows):
    def lines(text):
        found = [x for x in (text or "").split("\n") if split(x)]
        return len(found) - len(set(found))

    want = Counter((i, len(split(t)), sum(map(len, split(t))), sum(c in "#*$%&|<>" for c in t or ""), lines(t), repeated(split(t)))
                   for i, t in rows)
    got = docs.select("doc_id", *outliers.text_statistics(F.col("text"))).select("doc_id", "counts.*")
    assert Counter(map(tuple, got.collect())) == want


def test_outliers_are_rejected_and_ordinary_documents_stay(spark):
    rng = random.Random(1)
    plain = [(i, " ".join(rng.choices(WORDS["en"] + [f"w{k}" for k in range(500)], k=60)), "en", None) for i in range(600)]
    odd = [(1000 + i, " ".join(w + "$$$###" for w in rng.choices(WORDS["en"], k=60)), "en", None) for i in range(30)]
    df = spark.createDataFrame(plain + odd, "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r["kept"] for r in outliers.document_quality(df).collect()}
    assert len(got) == 630 and not any(got[i] for i, *_ in odd)
    assert sum(got[i] for i, *_ in plain) >= 597


def test_outliers_of_a_rare_language_are_rejected(spark):
    rng = random.Random(4)
    def text(lang, mark=""):
        return " ".join(w + mark for w in rng.choices(WORDS[lang] + [f"w{k}" for k in range(500)], k=60))
    plain = [(i, text("en"), "en", None) for i in range(400)] + [(400 + i, text("fr"), "fr", None) for i in range(30)]
    odd = [(1000 + i, text("fr", "$$$###"), "fr", None) for i in range(3)]
    df = spark.createDataFrame(plain + odd, "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r for r in outliers.document_quality(df).collect()}
    assert len(got) == 433 and all(r["distance"] is not None for r in got.values())
    assert not any(got[i]["kept"] for i, *_ in odd) and sum(got[i]["kept"] for i, *_ in plain) >= 427


@pytest.mark.parametrize("width", [1, 5, 8, 13, 16, 17, 32])
def test_bit_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1003, dtype=np.uint64).astype("<u4")
    packed = tokens.pack(ids, width)
    assert len(packed) == -(-1003 * width // 8)
    assert (tokens.unpack(packed, width, 1003) == ids).all()


def test_encoder_equals_the_library(monkeypatch):
    rng, marks = random.Random(5), "ab 'st1\n\t  .,é²¿’\x1c\x85\xa0жvrel中"
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 40))) for _ in range(5000)]
    texts += ["a <|endoftext|> b", " ".join(texts), "река 中文，" * 2000 + "end of it. " * 3000]
    monkeypatch.setattr(tokens, "PIECE", 1000)
    monkeypatch.setattr(tokens, "REMEMBERED", 100)
    library = Tokenizer.from_file(tokens.tokenizer_file())
    want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    encoder = tokens.Encoder(tokens.tokenizer_file())
    assert encoder.encode(texts) == want and encoder.encode(texts[::-1]) == want[::-1]


def test_marks_stand_where_the_library_cuts():
    rng, marks = random.Random(6), ["a", "Bé", "'s", "'ll", "12", ".", ",-", " ", "  ", "\n", "\t\r\n"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 30))) for _ in range(3000)]
    words = [t.split(tokens.MARK) for t in tokens.marked_words(pa.array(texts)).to_pylist()]
    marked = tokens.marked_parts(pa.array(["".join(w) for t in words for w in t])).to_pylist()
    found = iter([[p for p in m.split(tokens.MARK) if p] for m in marked])
    want = [[t[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(t)] for t in texts]
    assert [[p for _ in w for p in next(found)] for w in words] == want


def test_ids_beyond_the_width_are_an_error():
    with pytest.raises(ValueError):
        tokens.pack(np.array([1, 70_000], "<u4"), 16)


def true_ids(rows, end):
    encoder = tokens.encoder(tokens.tokenizer_file())
    return [(i, np.append(np.frombuffer(ids, "<u4"), end).astype("<u4")) for (i, _), ids in zip(rows, encoder.encode([t for _, t in rows]))]


@pytest.mark.parametrize("vocabulary", [50_257, 120_000])
def test_token_files_round_trip(spark, docs, rows, vocabulary):
    files = tokens.write_token_files(docs, workspace(spark, "test-tokens"), tokens.tokenizer_file(), vocabulary)
    got = sorted(tokens.read_token_files(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted(i for i, _ in rows)
    assert [r["start"] for r in got] == list(np.cumsum([0] + [r["n_tokens"] for r in got[:-1]]))
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == \
        Counter((i, len(x), zlib.crc32(x.tobytes())) for i, x in true_ids(rows, 2))


def test_packing_places_every_id_once_without_padding(docs, rows):
    got = packing.pack_documents(docs, tokens.tokenizer_file(), with_ids=True).toPandas()
    lengths = got.groupby("sequence_id")["length"].sum()
    assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths)
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert list(pieces["offset"]) == [0, *pieces["length"].cumsum()[:-1]]
    assert got["length"].sum() == sum(len(x) for _, x in true_ids(rows, 1))
    found = got[got["doc_id"] == 404].sort_values("start")
    assert b"".join(found["ids"]) == dict(true_ids(rows, 1))[404].tobytes()


def test_mix_meets_its_targets(docs, rows):
    got = mixing.taken_words(docs).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    assert abs(got["taken"].sum() - got["size"].sum()) <= 10
    assert got.groupby("source_size")["taken"].sum().sub(got.groupby("source_size")["target"].first()).abs().max() <= 3
    mix = mixing.mixed_documents(docs, shard_words=5000)
    assert mix.columns == docs.columns
    assert abs(sum(len(split(r["text"])) for r in mix.collect()) - got["taken"].sum()) <= 10


def test_taken_words_are_counted_in_the_drawn_mix(docs, monkeypatch):
    drawn = []

    class Recorded(mixing.Tree):
        def __init__(self, blocks, shards):
            super().__init__(blocks, shards)
            drawn.append(shards)

    monkeypatch.setattr(mixing, "Tree", Recorded)
    got = mixing.taken_words(docs, shard_words=5000).where("doc_id between 5 and 399").collect()
    assert drawn and drawn[0] > 1
    mix = Counter()
    for r in mixing.mixed_documents(docs, shard_words=5000).collect():
        mix[r["doc_id"]] += len(split(r["text"]))
    assert {r["doc_id"]: r["taken"] for r in got} == {i: mix[i] for i in range(5, 400)}
    assert any(r["taken"] == 0 for r in got) and any(r["taken"] > r["size"] for r in got)


def test_splitting_tree_gives_every_block_one_shard():
    blocks = np.array([100, 7, 0, 301])
    source = np.repeat(np.arange(4), blocks)
    shard = mixing.Tree(blocks, 6).shard_of(source, np.concatenate([np.arange(n) for n in blocks]))
    assert set(np.bincount(shard, minlength=6)) <= {68}


def test_covering_masks_guarantee_a_common_bucket():
    for level in range(3):
        masks = simhash.covering_masks(2, level)
        assert all(any(not m & (1 << i | 1 << j) for m in masks) for i in range(64) for j in range(i, 64))


@pytest.mark.parametrize("most", [40, 2048])
def test_near_fingerprints_join_what_all_pairs_join(spark, most):
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 3, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 900), dtype=np.uint64)
    fps = np.unique(np.concatenate([base, np.concatenate([b ^ flips[0, k::3] ^ flips[1, k::3] for k, b in enumerate(base)]),
                                    rng.integers(0, 1 << 63, 500, dtype=np.uint64)]))
    df = spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")
    links = [tuple(np.array(r, np.int64).view(np.uint64)) for r in simhash.near_fingerprints(df, 2, most).collect()]
    close = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 2
    place = {x: i for i, x in enumerate(fps)}
    found = np.eye(len(fps), dtype=bool)
    for a, b in links:
        found[place[a], place[b]] = found[place[b], place[a]] = True
    assert (simhash.joined(found) == simhash.joined(close)).all()


def test_near_duplicates_of_odd_documents(docs, rows):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    empty = {r["doc_id"]: r for r in got if r["doc_id"] in (400, 401, 402)}
    assert all(r["fingerprint"] == "0" * 16 and r["component_id"] == 400 for r in empty.values())


def test_language_of_held_out_documents(docs):
    known = docs.where("doc_id % 2 = 0")
    found = language.predict_language("text", language.train(known))
    got = docs.where("doc_id % 2 = 1 or doc_id >= 400").select("doc_id", "lang", "text", found.alias("f")).collect()
    usual = [r for r in got if r["doc_id"] < 400]
    assert np.mean([r["f"]["lang_pred"] == r["lang"] for r in usual]) > 0.98
    assert {r["f"]["lang_pred"] for r in got if r["doc_id"] in (400, 401, 402)} == {"und"}


def test_numerals_are_no_letters():
    model = language.Model(["the house", "le chat"], ["en", "fr"])
    assert [x for x, _ in language.Predictor(model).predict(["10 ½ ²", "½a"])][0] == "und"
    assert language.words_with_letters("½a 3") == ["½a"]


def test_rare_languages_are_learnt_from_large_tables(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_ROWS", 20)
    rows = [(i, "the house of the river", "en") for i in range(2000)] + [(5000 + i, "το σπίτι και το ποτάμι", "el") for i in range(3)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.langs == ["el", "en"]


def test_samples_leave_out_only_texts_that_do_not_fit(spark):
    rows = [(i, "a" * (10 if i % 2 else 5000)) for i in range(60)]
    got = samples.bounded_sample(spark.createDataFrame(rows, "doc_id long, text string"), 100, 1000)
    assert sorted(got["doc_id"]) == list(range(1, 60, 2))


def test_toxic_words_are_learnt(spark):
    rng = random.Random(2)
    def text(toxic):
        words = rng.choices([a + b for a in "bdfglmnprst" for b in ("arin", "elos", "omen", "utak", "ivor")], k=80)
        return " ".join(words[:40] + (["zogwart", "vexling"] if toxic else []) + words[40:])  # made-up insults
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.where("doc_id < 600"))
    got = df.where("doc_id >= 600").select("toxic", toxicity.toxicity("text", model).alias("p")).toPandas()
    assert ((got["p"] >= 0.5) == (got["toxic"] == 1)).mean() > 0.97
    assert 0 <= df.limit(1).select(toxicity.toxicity(F.lit(None).cast("string"), model)).first()[0] < 0.5


def test_scores_of_the_language_model(docs, rows):
    counts = maxent.word_counts(docs)
    got = maxent.score_texts(docs, maxent.train(docs, counts), counts).toPandas()
    seen = Counter(w for _, t in rows for w in [*split((t or "").lower()), None])
    total, kinds = sum(seen.values()), len(seen)
    want = sorted(sum(np.log10((seen[w] + 1) / (total + kinds + 1)) for w in [*split((t or "").lower()), None]) for _, t in rows)
    assert np.allclose(sorted(got["base_score"]), want)
    assert (got["n_known"] == got["n_tokens"]).all() and got["score"].sum() > got["base_score"].sum()


def test_words_are_clustered_by_all_documents(spark):
    """Each word is in one document only, and none is left out of the classes."""
    texts = [f"the W{i} w{i}\tof" for i in range(6000)]
    many = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = maxent.train(many, maxent.word_counts(many))
    assert sorted(model.head.to_pylist()) == sorted(["the", "of", *(f"w{i}" for i in range(6000))])
    near = maxent.company(many, pa.array(["of", "the", "w7"]))
    at = {(w, side * maxent.CONTEXT_WORDS + other): n for w, side, other, n in (
        (0, 0, 2, 2), (1, 1, 2, 2), (2, 0, 1, 2), (2, 0, 2, 1), (2, 1, 0, 2), (2, 1, 2, 1))}
    assert {(int(w), int(c)): int(near[w, c]) for w, c in zip(*near.nonzero())} == at


def test_counts_of_company_take_little_memory_where_they_arrive(spark):
    words = [f"c{i}" for i in range(maxent.CONTEXT_WORDS)] + [f"w{i}" for i in range(2000)]
    around = F.array([F.lit(w) for w in words[:maxent.CONTEXT_WORDS]])
    one = F.concat(F.lit("w"), F.col("id").cast("string"))
    docs = spark.range(2000).select(F.array_join(F.transform(around, lambda c: F.concat_ws(" ", one, c)), " ").alias("text"))
    tracemalloc.start()
    near = maxent.company(docs, pa.array(words))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (near > 0).sum() > 300_000 and peak < 10 * near.nbytes


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    file = tokens.tokenizer_file()
    counts = maxent.word_counts(none)
    for found in (outliers.document_quality(none), packing.pack_documents(none, file), mixing.taken_words(none), mixing.mixed_documents(none),
                  simhash.near_duplicates(none), tokens.read_token_files(tokens.write_token_files(none, workspace(spark, "none"), file)),
                  maxent.score_texts(none, maxent.train(none, counts), counts)):
        assert found.count() == 0
    assert language.train(none) is None and toxicity.train(none.withColumn("toxic", F.lit(1))) is None
