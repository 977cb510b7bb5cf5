"""Packing documents into training sequences of several context sizes.

A document longer than the largest context is cut into full sequences. What is
left of it, and every shorter document, goes to the tier whose context it just
fits. Each tier is packed from the largest down: a piece opens a sequence, the
gap takes pieces from shorter tiers, and a last cut fills the rest. Sequences
are thus full, and a task's last tokens go to ever smaller powers of two.
"""

from __future__ import annotations

import zlib
from collections import deque

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from registry_lake.llm.tokens import REMEMBERED, encoded, tokenizer_file

CONTEXT = 2048
SMALLEST_TIER = 256
END_OF_DOCUMENT = 1
#: Tokens packed together; bounds a task's memory.
BUFFER = 1 << 20
#: Tokens of one optimiser step.
STEP = 1 << 17

SCHEMA = pa.schema({
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "context": pa.int32(), "step_group": pa.int64(), "ids": pa.binary()})


class Tiers:
    """Pieces (document, start, length) waiting in tiers by length."""

    def __init__(self, context: int = CONTEXT, smallest: int = SMALLEST_TIER):
        self.sizes = []
        while context >= smallest:
            self.sizes.append(context)
            context //= 2
        self.waiting = {size: deque() for size in self.sizes}
        self.total = 0

    def add(self, doc, start: int, length: int) -> None:
        size = next((s for s in reversed(self.sizes) if length <= s), None)
        if size is None:
            raise ValueError("piece longer than the largest context")
        self.waiting[size].append((doc, start, length))
        self.total += length

    def _take(self, gap: int):
        """The piece from the longest tier that fits the gap, else the start of
        the shortest piece's tier, cut to fit."""
        for size in self.sizes:
            if size <= gap and self.waiting[size]:
                piece = self.waiting[size].popleft()
                break
        else:
            size = next(s for s in reversed(self.sizes) if self.waiting[s])
            piece = self.waiting[size].popleft()
        doc, start, length = piece
        self.total -= length
        if length > gap:
            self.add(doc, start + gap, length - gap)
        return doc, start, min(length, gap)

    def fill(self, size: int) -> list:
        """One full sequence of ``size`` tokens."""
        pieces, gap = [], size
        if self.waiting.get(size):
            pieces.append(self.waiting[size].popleft())
            self.total -= pieces[0][2]
            gap -= pieces[0][2]
        while gap:
            pieces.append(self._take(gap))
            gap -= pieces[-1][2]
        return pieces

    def sequences(self, last: bool):
        """Full sequences tier by tier; with ``last`` also the remainder, in
        sequences of decreasing powers of two."""
        for size in self.sizes:
            while self.waiting[size] and self.total >= size:
                yield size, self.fill(size)
        while last and self.total:
            size = min(self.sizes[0], 1 << (self.total.bit_length() - 1))
            yield size, self.fill(size)


def step_groups(sequences: list, step: int = STEP) -> list[int]:
    """A group for each sequence, so that groups hold about ``step`` tokens and
    similar attention costs: the dearest sequences are dealt out first, back and
    forth over the groups."""
    groups = max(1, round(sum(size for size, _ in sequences) / step))
    cost = [(size, sum(p[2] ** 2 for p in pieces)) for size, pieces in sequences]
    found = [0] * len(sequences)
    for rank, k in enumerate(sorted(range(len(sequences)), key=cost.__getitem__, reverse=True)):
        turn, place = divmod(rank, groups)
        found[k] = place if turn % 2 == 0 else groups - 1 - place
    return found


def pack_documents(docs: DataFrame, tokenizer: str, end: int = END_OF_DOCUMENT, with_ids: bool = False,
                   remembered: int = REMEMBERED) -> DataFrame:
    """Pack ``doc_id`` and ``text`` of ``docs``; one row per piece of a document:
    its place in the document (``start``, ``length``, of ``doc_tokens`` with the
    end id) and in its sequence (``sequence_id``, ``offset``), the sequence's
    ``context`` and ``step_group``, and with ``with_ids`` the ids themselves as
    little-endian unsigned 32-bit integers. With fewer words ``remembered`` a task
    takes less memory and more time, for the same result.

    Each id lies in exactly one piece. Sequences are full, so none is padded.
    Every input task packs its own documents and no text is shuffled. A null
    text is an empty document of one end id; repeated rows and null ``doc_id``
    are packed like any others; an empty table gives no rows."""
    def pack(batches):
        part = TaskContext.get().partitionId()
        tiers, docs_held, made, groups = Tiers(), {}, 0, 0

        def flush(last: bool):
            nonlocal made, groups, docs_held
            sequences = list(tiers.sequences(last))
            dealt = step_groups(sequences)
            rows = []
            for (size, pieces), group in zip(sequences, dealt):
                offset = 0
                for key, start, length in pieces:
                    doc_id, ids = docs_held[key]
                    data = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, start, length, zlib.crc32(data), len(ids) // 4, (part << 36) + made, offset,
                                 size, (part << 36) + groups + group, *[data] * with_ids))
                    offset += length
                made += 1
            groups += max(dealt, default=-1) + 1
            waiting = {p[0] for held in tiers.waiting.values() for p in held}
            docs_held = {k: v for k, v in docs_held.items() if k in waiting}
            columns = zip(*rows) if rows else [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        for key, (doc_id, ids) in enumerate(encoded(batches, tokenizer, end, remembered)):
            docs_held[key] = doc_id, ids
            count = len(ids) // 4
            for start in range(0, count, CONTEXT):
                tiers.add(key, start, min(CONTEXT, count - start))
            if tiers.total >= BUFFER:
                yield flush(False)
        yield flush(True)

    schema = SCHEMA if with_ids else SCHEMA.remove(SCHEMA.get_field_index("ids"))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, from_arrow_schema(schema))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document's place in training sequences."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file())
