"""Words of a text, as every operator of this package counts them: runs of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWERED = str.maketrans(UPPER, UPPER.lower())


def word_array(text: Column) -> Column:
    """The words of ``text`` as an array; empty for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.size(word_array(text)).cast("long")


def lower_ascii(text: str) -> str:
    """Lower-case the letters A to Z and nothing else."""
    return text.lower() if text.isascii() else text.translate(_LOWERED)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text) if text else []


def portions(texts, most: int = 4_000_000):
    """Slices (first, last) of a list of texts holding at most ``most``
    characters each, or one longer text."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > most and i > first:
            yield first, i
            first, size = i, len(text or "")
    if first < len(texts):
        yield first, len(texts)


def spans(texts, most: int = 1 << 20):
    """Slices (first, last) of an Arrow column of texts with about ``most`` bytes
    each, or one longer text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
    return [(a, b) for a, b in zip(edges, edges[1:]) if a < b]


#: What this worker process keeps for its next tasks.
KEPT: dict = {}


def kept(key, make):
    """``make()``, kept in this worker process under ``key`` until a task that does not
    name it in ``by_batch`` begins."""
    if key not in KEPT:
        KEPT[key] = make()
    return KEPT[key]


def _give_back() -> None:
    """Memory that is free already goes back to the system, Arrow's and that of other code."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def by_batch(process, batches, keeps=None):
    """All that ``process`` yields for each Arrow batch. A worker process outlives its
    tasks and goes on to other operators, so what those kept is dropped, but for
    ``keeps``, and memory no longer needed goes back to the system each time."""
    for key in KEPT.keys() - {keeps}:
        del KEPT[key]
    _give_back()
    for found in map(process, batches):
        yield from found
        del found
        _give_back()
