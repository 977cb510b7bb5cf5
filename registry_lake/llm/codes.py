"""Compressing vectors to codes: one byte for each part of a vector.

A codebook holds up to 256 entries for each part position. Rounds of assigning every
part to its nearest entry and moving the entries to the mean of their parts improve
it. All numbers are whole, so results are exact and reruns agree.

Between rounds each part keeps its closest entries with lower bounds on their
distances in ascending order, and one bound for all other entries. Entries move
little, so the bounds rule most of them out; only those they leave in doubt are
measured again, in whole numbers. How many entries are kept follows from how many
were needed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm.vectors import finite
from registry_lake.session import Scratch, sized_broadcast

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are rounded down to whole numbers after they are multiplied by this.
SCALE = 1024
#: Closest entries kept at first, at least, and the share of parts they must decide.
CLOSEST, FEWEST = 24, 2
DECIDED = 0.98
#: Vectors handled together, and the greatest component whose squares fit 64 bits.
BLOCK = 4096
GREATEST = 1 << 26


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows of whole numbers to all entries."""
    most = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * x.shape[1] * int(most) ** 2 < 2 ** 53:  # a matrix product of doubles is exact
        a, b = x.astype(float), entries.astype(float)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((x - e) ** 2).sum(1) for e in entries], 1)


@dataclass
class Closest:
    """For rows of parts: their closest entries, nearest first, lower bounds on the
    distances to all but the first, and in the last column one for every other entry."""

    entries: np.ndarray
    bounds: np.ndarray

    @classmethod
    def search(cls, x: np.ndarray, book: np.ndarray, count: int) -> "Closest":
        """Measures every entry. Of equally near ones the lower index comes first."""
        found = distances(x, book)
        order = np.argsort(found, axis=1, kind="stable")[:, :count + 1]
        bounds = np.sqrt(np.take_along_axis(found, order, 1)[:, 1:])
        if len(book) <= count:
            bounds = np.pad(bounds, ((0, 0), (0, 1)), constant_values=np.inf)
        return cls(order[:, :count], bounds)

    def cut(self, count: int) -> "Closest":
        """Keeps fewer entries; the outer bound covers the others."""
        outer = self.bounds[:, count - 1:].min(1, keepdims=True)
        return Closest(self.entries[:, :count], np.concatenate((self.bounds[:, :count - 1], outer), 1))

    def moved(self, x: np.ndarray, book: np.ndarray, moves: np.ndarray) -> tuple["Closest", np.ndarray]:
        """The same after entries moved by ``moves`` to ``book``, and how many bounds
        left each row in doubt."""
        count = self.entries.shape[1]
        bounds = self.bounds - np.concatenate((moves[self.entries[:, 1:]], np.full((len(x), 1), moves.max())), 1)
        bounds = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]  # in ascending order again
        nearest = np.sqrt(((x - book[self.entries[:, 0]]) ** 2).sum(1))
        doubts = (bounds <= nearest[:, None] * (1 + 1e-6) + 1e-6).sum(1)
        entries = self.entries.copy()
        some = np.flatnonzero((doubts > 0) & (doubts < count))
        if len(some):
            known = entries[some]
            found = ((x[some, None] - book[known]) ** 2).sum(2)
            order = np.lexsort((known, found), axis=1)
            entries[some] = np.take_along_axis(known, order, 1)
            bounds[some, :-1] = np.sqrt(np.take_along_axis(found, order, 1)[:, 1:])
        rest = np.flatnonzero(doubts == count)
        if len(rest):
            new = Closest.search(x[rest], book, count)
            entries[rest], bounds[rest] = new.entries, new.bounds
        return Closest(entries, bounds), doubts


def _stored(closest: list[Closest]) -> dict[str, list[bytes]]:
    """Entries and bounds of all part positions as two columns of bytes; bounds are
    rounded down."""
    entries = np.stack([c.entries for c in closest], 1).astype(np.uint8)
    bounds = np.nextafter(np.stack([c.bounds for c in closest], 1).astype("<f4"), np.float32(-np.inf))
    return {"entries": [e.tobytes() for e in entries], "bounds": [b.tobytes() for b in bounds]}


def _read(rows: pd.DataFrame, parts: int, count: int) -> list[Closest]:
    entries = np.frombuffer(b"".join(rows["entries"]), np.uint8).reshape(len(rows), parts, count).astype(np.int64)
    bounds = np.frombuffer(b"".join(rows["bounds"]), "<f4").reshape(len(rows), parts, count).astype(float)
    return [Closest(entries[:, p], bounds[:, p]) for p in range(parts)]


SCHEMA = "id long, label string, vector array<long>, entries binary, bounds binary, part int, entry int, count long, total array<long>"


def _assign(books: np.ndarray, moves: np.ndarray | None, before: int, count: int):
    """Assigns every part to an entry. Gives the vectors with what is kept for the next
    round, then this task's sums: by part and entry its parts' count and total, and as
    part -1 how many parts had how many doubts."""
    parts, size, width = books.shape

    def run(batches):
        totals, counts = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        doubted = np.zeros(before + 1, np.int64)
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                rows = batch[k:k + BLOCK]
                x = np.stack(rows["vector"].to_numpy()).reshape(len(rows), parts, width)
                if moves is None:
                    found = [Closest.search(x[:, p], books[p], count) for p in range(parts)]
                else:
                    found = []
                    for p, kept in enumerate(_read(rows, parts, before)):
                        kept, doubts = kept.moved(x[:, p], books[p], moves[p])
                        doubted += np.bincount(doubts, minlength=before + 1)
                        found.append(kept.cut(count) if count < before else kept)
                for p, kept in enumerate(found):
                    order = np.argsort(kept.entries[:, 0], kind="stable")
                    used, first = np.unique(kept.entries[order, 0], return_index=True)
                    totals[p, used] += np.add.reduceat(x[order, p], first)
                    counts[p] += np.bincount(kept.entries[:, 0], minlength=size)
                yield rows[["id", "label", "vector"]].assign(**_stored(found), part=None, entry=None, count=None, total=None)
        sums = [(p, e, counts[p, e], totals[p, e]) for p, e in zip(*np.nonzero(counts))]
        sums += [(-1, d, n, None) for d, n in enumerate(doubted) if n]
        made = pd.DataFrame(sums, columns=["part", "entry", "count", "total"])
        yield made.assign(id=None, label=None, vector=None, entries=None, bounds=None)[[c.split()[0] for c in SCHEMA.split(", ")]]

    return run


def _codes(books: np.ndarray, moves: np.ndarray, before: int):
    """Each vector's code and its error under the final codebooks."""
    def run(batches):
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                rows = batch[k:k + BLOCK]
                x = np.stack(rows["vector"].to_numpy()).reshape(len(rows), *books.shape[::2])
                found = [kept.moved(x[:, p], books[p], moves[p])[0].entries[:, 0]
                         for p, kept in enumerate(_read(rows, len(books), before))]
                error = sum(((x[:, p] - books[p][e]) ** 2).sum(1) for p, e in enumerate(found))
                yield rows[["id", "label"]].assign(code=[c.tobytes() for c in np.stack(found, 1).astype(np.uint8)], error=error)
    return run


def _whole_vectors(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """``id``, ``label`` and whole numbers; zeros fill up a length that ``parts`` do not
    divide."""
    number = lambda x: F.floor(x.cast("double") * scale)
    fits = lambda x: F.when(F.abs(x) <= GREATEST, x).otherwise(F.raise_error(F.lit("a component is too large to be compressed")).cast("long"))
    padding = F.array_repeat(F.lit(0).cast("long"), F.pmod(-F.size("embedding"), F.lit(parts)))
    return vectors.where(finite(F.col("embedding")) & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"),
        F.concat(F.transform("embedding", lambda x: fits(number(x))), padding).alias("vector"))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label`` (as text), ``code`` (a byte for each part) and ``error``
    (squared distance to what the code stands for) for the rows of ``vectors``
    (``vec_id``, ``embedding``, ``label``), and the codebooks (part, entry, component).

    Codebooks start as the parts of the vectors with the smallest numbers, up to
    ``entries`` (at most 256). A part goes to the nearest entry, the first of equally
    near ones; an entry becomes the mean of its parts, rounded down, and stays if it
    has none. Vectors that are null or empty or hold a null or a number that is not
    finite are left out, as are those of another length than the first. Repeated rows
    count each. An empty table gives no rows and empty codebooks."""
    scratch = Scratch(vectors.sparkSession, "codes")
    rows = _whole_vectors(vectors, parts, scale)
    first = rows.orderBy("id", "vector").limit(entries).select("vector").collect()
    if not first:
        return rows.select(F.col("id").alias("vec_id"), "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), \
            np.empty((parts, 0, 0), np.int64)
    length = len(first[0][0])
    books = np.array([r[0] for r in first if len(r[0]) == length], np.int64).reshape(-1, parts, length // parts).swapaxes(0, 1).copy()
    rows, moves = rows.where(F.size("vector") == length), None
    before = count = min(CLOSEST, books.shape[1])
    for _ in range(rounds):
        stored = scratch.store(rows.mapInPandas(_assign(books, moves, before, count), SCHEMA))
        if moves is not None:
            scratch.drop(previous)
        sums = stored.where("part is not null").select("part", "entry", "count", F.posexplode_outer("total").alias("at", "value")) \
            .groupBy("part", "entry", "at").agg(F.sum("count").alias("count"), F.sum("value").alias("value")).toPandas()
        previous, rows, before = stored, stored.where("part is null").select("id", "label", "vector", "entries", "bounds"), count
        means, doubts = sums[sums["part"] >= 0].astype("int64"), sums[sums["part"] < 0].sort_values("entry")
        new = books.copy()
        new[means["part"], means["entry"], means["at"]] = means["value"] // means["count"]
        books, moves = new, np.sqrt(((new - books) ** 2).sum(2)) * (1 + 1e-12)
        if len(doubts):
            enough = np.searchsorted(doubts["count"].cumsum() / doubts["count"].sum(), DECIDED)
            count = min(count, max(FEWEST, int(doubts["entry"].iloc[enough]) + 1))
    coded = rows.mapInPandas(_codes(books, moves, before), "id long, label string, code binary, error long")
    return scratch.store(coded.withColumnRenamed("id", "vec_id")), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes and errors of all stored embeddings, with the errors summed by label and a
    digest of the codebooks."""
    coded, books = compress(spark.read.parquet(f"{root}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(sized_broadcast(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
