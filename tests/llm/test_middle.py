"""Fill-in-the-middle texts against a plain version, on texts made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from registry_lake.llm import middle


def plain_version(doc_id, text):
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, whether, which = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    a, b = sorted((a % (n + 1), b % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or whether % 100 >= 90:
        return text, "plain", n, None, None
    prefix, suffix, last = "<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b]
    return (suffix + prefix + last, "spm", n, a, b - a) if which % 100 < 20 else (prefix + suffix + last, "psm", n, a, b - a)


def test_middles_equal_a_plain_version_and_are_restored(spark):
    rng, marks = random.Random(6), "ab <>PSM\n\té²’ж中🎈́"
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["", None, "a <S> b", "<", "é" * 3_000_000, "plain words " * 200_000, "🎈"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, output string, n int").repartition(3)
    got = middle.with_restored_text(middle.fill_in_middle(docs)).collect()
    assert len(got) == len(rows) + 3
    forms = set()
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert (r["output"], r["form"], r["n"], r["prefix_chars"], r["middle_chars"]) == plain_version(r["doc_id"], text)
        assert r["text"] == text
        forms.add(r["form"])
    assert forms == {"plain", "psm", "spm"}


def test_cuts_convert_both_ways():
    text = "aé中🎈" * 5 + "plain" + "ж"
    index = middle.WideCharacters(text.encode())
    places = np.arange(len(text) + 1)
    offsets = np.array([len(text[:i].encode()) for i in places])
    assert (index.to_bytes(places) == offsets).all() and (index.to_characters(offsets) == places).all()


def test_documents_without_number_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some words here"), (None, "some words here"), (None, None)], "doc_id long, text string")
    got = middle.fill_in_middle(docs).collect()
    assert got[0] == got[1] and got[2]["output"] == "" and got[2]["form"] == "plain"
    assert middle.with_restored_text(middle.fill_in_middle(docs.limit(0))).count() == 0
