"""Fill-in-the-middle training texts.

A text is cut twice between characters, and its middle moves to the end, behind
marks. Cuts are drawn in characters but made in UTF-8 bytes. A sparse index names
only the characters of several bytes and their excess bytes. A binary search in
it turns one kind of position into the other; stretches of ASCII need no entries.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from registry_lake.llm.words import by_batch, spans

#: Marks before the prefix, the suffix and the middle.
MARKS = (b"<P>", b"<S>", b"<M>")
SEED = 1
#: Of 100 texts, how many are rearranged, and of 100 of those, how many begin with
#: their suffix.
REARRANGED = 90
SUFFIX_FIRST = 20
PLAIN, PREFIX_FORM, SUFFIX_FORM = "plain", "psm", "spm"


class WideCharacters:
    """The characters of UTF-8 ``data`` that take more than one byte."""

    def __init__(self, data: bytes):
        data = np.frombuffer(data, np.uint8)
        self.offsets = np.flatnonzero(data >= 0xC0)
        first = data[self.offsets]
        self.excess = np.concatenate(([0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0), dtype=np.int64)))
        self.places = self.offsets - self.excess[:-1]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Byte offsets of cuts given in characters."""
        return places + self.excess[np.searchsorted(self.places, places)]

    def to_characters(self, offsets: np.ndarray) -> np.ndarray:
        """Cuts in characters given as byte offsets."""
        return offsets - self.excess[np.searchsorted(self.offsets, offsets)]


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four numbers below 2**32 for a document, the same on each run."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def _rearranged(texts: list[bytes], drawn: np.ndarray) -> tuple[list, ...]:
    """Output, form, characters, and characters of prefix and middle of each text."""
    ends = np.cumsum([0] + [len(t) for t in texts])
    index = WideCharacters(b"".join(texts))
    edges = index.to_characters(ends)
    count = np.diff(edges)
    cuts = np.sort(drawn[:, :2] % (count[:, None] + 1), axis=1)
    places = index.to_bytes(edges[:-1, None] + cuts) - ends[:-1, None]
    outputs, forms = [], []
    for text, (a, b), (_, _, whether, which) in zip(texts, places.tolist(), drawn.tolist()):
        if not text or whether % 100 >= REARRANGED or any(m in text for m in MARKS):
            outputs.append(text)
            forms.append(PLAIN)
            continue
        prefix, suffix, middle = (m + part for m, part in zip(MARKS, (text[:a], text[b:], text[a:b])))
        late = which % 100 < SUFFIX_FIRST
        outputs.append(suffix + prefix + middle if late else prefix + suffix + middle)
        forms.append(SUFFIX_FORM if late else PREFIX_FORM)
    plain = np.array([f == PLAIN for f in forms], bool)
    return outputs, forms, count, pa.array(cuts[:, 0], mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], mask=plain)


def restored(output: bytes, form: str) -> bytes:
    """The text that ``output`` was made from. The marks are found again because no
    rearranged text holds one."""
    if form == PLAIN:
        return output
    first, second = MARKS[:2] if form == PREFIX_FORM else MARKS[1::-1]
    left, _, rest = output[len(first):].partition(second)
    right, _, middle = rest.partition(MARKS[2])
    return left + middle + right if form == PREFIX_FORM else right + middle + left


def _by_spans(column: str, make):
    """A function for ``mapInArrow`` that gives ``make`` a few texts at a time: it
    gets the batch's rows and the texts of ``column`` as bytes."""
    def parts(batch):
        texts = batch.column(column)
        for a, b in spans(texts):
            yield make(batch.slice(a, b - a), [t or b"" for t in texts[a:b].cast(pa.binary()).to_pylist()])

    return lambda batches: by_batch(parts, batches)


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``output``, its ``form``, the text's characters ``n``, and those of
    its prefix and middle (``prefix_chars``, ``middle_chars``) for every row of
    ``docs`` (``doc_id``, ``text``).

    Form ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle. A
    ``plain`` text stays as it is, has no such parts, and is one not drawn, one that
    holds a mark, or an empty one. A null text is an empty one. Repeated rows are cut
    alike, and all rows without ``doc_id`` share one draw."""
    def make(rows, texts):
        drawn = np.array([draws(i, seed) for i in rows.column("doc_id").to_pylist()], np.int64)
        output, form, n, prefix, middle = _rearranged(texts, drawn)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(output, pa.binary()).cast(pa.string()), pa.array(form), pa.array(n), prefix, middle],
            ["doc_id", "output", "form", "n", "prefix_chars", "middle_chars"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _by_spans("text", make), "doc_id long, output string, form string, n long, prefix_chars long, middle_chars long")


def with_restored_text(made: DataFrame) -> DataFrame:
    """Rows of :func:`fill_in_middle` with the ``text`` rebuilt from ``output`` and
    ``form``."""
    def make(rows, outputs):
        texts = [restored(o, f) for o, f in zip(outputs, rows.column("form").to_pylist())]
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*rows.schema.names, "text"])

    return made.mapInArrow(_by_spans("output", make), StructType([*made.schema, StructField("text", StringType())]))


def middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every stored document's training text and of the text rebuilt from it."""
    made = with_restored_text(fill_in_middle(spark.read.parquet(f"{root}/documents.parquet")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
