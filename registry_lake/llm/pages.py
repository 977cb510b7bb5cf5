"""Main text of web pages by a linear-chain conditional random field.

A page is read into leaf blocks, the stretches of text between block-level tags.
Features of a block are the tags it lies in, the words in their class, id and
role, and the look of its text. The field scores every block and every pair of
neighbours; the Viterbi path says which blocks are the article.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm.layouts import labelled_pages
from registry_lake.llm.samples import bounded_sample
from registry_lake.llm.words import portions

#: Bounds of the sample of stored pages that lends its text to labelled ones.
SAMPLE_ROWS = 500
SAMPLE_CHARS = 5_000_000
TRAINING_PAGES = 800
STEPS = 100

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript svg math iframe object canvas audio video select datalist textarea title".split())
REGIONS = set("article main section nav header footer aside form table ul ol figure blockquote".split())
#: Tags that an opening tag of the same group closes.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
LIMITS = {"ul", "ol", "table", "div", "article", "section", "body", "blockquote", "dl"}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Blocks(HTMLParser):
    """Leaf blocks of a page: text, features of their place, characters in links,
    and whether an open tag is marked as the article's."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, frozenset, int, bool]] = []
        self.open: list[tuple[str, frozenset, bool, bool]] = [("", frozenset(), False, False)]
        self.text: list[str] = []
        self.linked = self.links = 0
        self.at = None
        self.feed(page)
        self.close()
        self._end()

    def _end(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, place, _, main = self.at
            self.found.append((text, place, self.linked, main))
        self.text, self.linked, self.at = [], 0, None

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.text.append(" ")
            return
        if tag not in INLINE:
            self._end()
            if tag in SIBLINGS:
                for k in range(len(self.open) - 1, 0, -1):
                    if self.open[k][0] in SIBLINGS[tag]:
                        del self.open[k:]
                        break
                    if self.open[k][0] in LIMITS:
                        break
        _, place, unseen, main = self.open[-1]
        own = set()
        if tag not in INLINE:
            own.add(f"<{tag}>")
            if tag in REGIONS:
                own.update(f"{p}{tag}" for p in place if p[1:-1] in REGIONS)
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and value:
                own.update("." + w.lower() for w in NAME.findall(value[:200]))
            main = main or name == "data-main"
        self.open.append((tag, place if own <= place else place | own, unseen or tag in UNSEEN, main))
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag not in INLINE and tag not in VOID:
            self._end()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.links -= sum(x[0] == "a" for x in self.open[k:])
                del self.open[k:]
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def handle_data(self, data):
        if not self.open[-1][2]:
            if self.at is None and data.strip():
                self.at = self.open[-1]
            self.text.append(data)
            self.linked += len(data) if self.links > 0 else 0


def signs(blocks: list) -> list[set[str]]:
    """Feature names of each block."""
    out = []
    for n, (text, place, linked, _) in enumerate(blocks):
        words = text.count(" ") + 1
        found = {"any", f"words{min(words.bit_length(), 8)}", f"linked{round(4 * min(1.0, linked / len(text)))}"}
        found.update(k for k, holds in (("stop", text[-1] in ".!?\"'”"), ("commas", text.count(",") > 2), ("mark", "©" in text),
                                        ("first", n == 0), ("last", n == len(blocks) - 1)) if holds)
        out.append(found | place)
    return out


class Field:
    """Weights of a two-label chain: 1 is the article."""

    def __init__(self, pages: list[str]):
        read = [Blocks(p).found for p in pages]
        read = [b for b in read if b]
        names = [signs(b) for b in read]
        known = sorted({f for page in names for block in page for f in block})
        self.places = {f: i for i, f in enumerate(known)}
        longest = max(map(len, read))
        here = np.zeros((len(read), longest), bool)
        label = np.zeros((len(read), longest), int)
        x = np.zeros((len(read), longest, len(known)), np.float32)
        for p, (blocks, features) in enumerate(zip(read, names)):
            here[p, :len(blocks)] = True
            label[p, :len(blocks)] = [b[3] for b in blocks]
            for t, found in enumerate(features):
                x[p, t, [self.places[f] for f in found]] = 1
        self.weights, self.moves = np.zeros(len(known)), np.zeros((2, 2))
        self._train(x[here], here, label)

    def _train(self, x: np.ndarray, here: np.ndarray, label: np.ndarray) -> None:
        """Gradient ascent on the likelihood of the labels, with AdaGrad steps and
        expectations from the forward and backward sums."""
        pages, longest = here.shape
        both = here[:, 1:]
        told = np.zeros((2, 2))
        np.add.at(told, (label[:, :-1][both], label[:, 1:][both]), 1)
        squares = [np.full_like(self.weights, 1e-3), np.full_like(self.moves, 1e-3)]
        for _ in range(STEPS):
            score = np.zeros((pages, longest, 2))
            score[..., 1][here] = x @ self.weights
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                new = np.logaddexp(ahead[:, t - 1, :1] + self.moves[0], ahead[:, t - 1, 1:] + self.moves[1]) + score[:, t]
                ahead[:, t] = np.where(here[:, t, None], new, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                after = score[:, t + 1] + back[:, t + 1]
                new = np.logaddexp(after[:, :1] + self.moves[:, 0], after[:, 1:] + self.moves[:, 1])
                back[:, t] = np.where(here[:, t + 1, None], new, 0)
            total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
            chance = np.exp(ahead[..., 1] + back[..., 1] - total[:, None])
            pair = ahead[:, :-1, :, None] + self.moves + (score + back)[:, 1:, None, :] - total[:, None, None, None]
            slopes = [x.T @ (label - chance)[here] - 0.05 * self.weights, told - np.exp(pair[both]).sum(0)]
            for value, slope, square in zip((self.weights, self.moves), slopes, squares):
                square += slope ** 2
                value += 0.5 * slope / np.sqrt(square)

    def article(self, page: str | None) -> list[str]:
        """The article's blocks, along the Viterbi path."""
        blocks = Blocks(page).found if page else []
        if not blocks:
            return []
        scores = [float(self.weights[[self.places[f] for f in found if f in self.places]].sum()) for found in signs(blocks)]
        (a, b), (c, d) = self.moves.tolist()
        off, on, came = 0.0, scores[0], []
        for s in scores[1:]:
            came.append((off + a < on + c, off + b < on + d))
            off, on = max(off + a, on + c), max(off + b, on + d) + s
        state, path = int(on > off), []
        for step in reversed(came):
            path.append(state)
            state = step[state]
        path.append(state)
        return [block[0] for block, kept in zip(blocks, reversed(path)) if kept]


def train(pages: DataFrame) -> Field:
    """A field trained on labelled layouts filled with text of a bounded sample of
    ``pages`` (``page_id``, ``html``)."""
    sample = bounded_sample(pages.where("html is not null").select(F.col("page_id").alias("doc_id"), F.col("html").alias("text")),
                            SAMPLE_ROWS, SAMPLE_CHARS)
    texts = [b[0][:600] for page in sample["text"] for b in Blocks(page).found]
    return Field(labelled_pages(texts, TRAINING_PAGES))


def extract_text(pages: DataFrame, field: Field) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``: the
    article's blocks with single spaces, joined by an empty line. Null and empty
    pages, and pages without an article, give an empty text."""
    def run(batches):
        for batch in batches:
            htmls = [h if isinstance(h, str) else None for h in batch["html"]]
            for a, b in portions(htmls):
                texts = ["\n\n".join(field.article(h)) for h in htmls[a:b]]
                yield pd.DataFrame({"page_id": batch["page_id"].iloc[a:b].astype("Int64").array, "url": batch["url"].iloc[a:b].array,
                                    "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return extract_text(pages, train(pages))
