"""Embedding links against brute force, and article extraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from registry_lake.llm import pages, polytope
from registry_lake.llm.groups import joined
from registry_lake.llm.layouts import labelled_pages


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 24))
    near = np.concatenate([base[:60] + rng.normal(scale=0.2, size=(60, 24)), base[:1] + rng.normal(scale=0.15, size=(200, 24)), base[5:9]])
    vectors, labels = np.concatenate([base, near]), rng.integers(0, 2, 564)
    labels[360:560] = labels[0]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None] * 24, 1), (904, vectors[0].tolist(), None), (905, [1.0], 1)]
    got = polytope.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= polytope.COSINE) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(links, True)
    got = got.sort_values("vec_id", ignore_index=True)
    assert got["n_links"][:564].sum() >= 0.99 * (links.sum() - 564) and (got["n_links"][:564] <= links.sum(1) - 1).all()
    assert (got["component_id"][:564] == joined(links)).mean() > 0.99
    assert (got["n_links"][564:] == 0).all() and got["kept"][564:].all()
    assert polytope.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_article_of_a_page(spark):
    texts = [f"Sentence {i} tells, at some length, of things that happened in town {i % 7}." for i in range(200)]
    field = pages.Field(labelled_pages(texts, 500))
    right = total = 0
    for page in labelled_pages(texts, 200, seed=9):
        blocks = pages.Blocks(page).found
        kept = set(field.article(page))
        right += sum((b[0] in kept) == b[3] for b in blocks)
        total += len(blocks)
    assert right / total > 0.93
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></ul></nav><div class=ad>Buy now</div><article>"
            "<h1>Caf&eacute;  news</h1><p>One<br>two &amp; <b>three</b>, said all of them at once.<p>Then they left the town again.</article>"
            "<div class=comments><p>Nice one!</p></div><script>var x='<p>no</p>'</script><footer>&copy; Us</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (1, "u", page)]
    got = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(0)), field)
    text = "Café news\n\nOne two & three, said all of them at once.\n\nThen they left the town again."
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in got.collect()) == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0)]
