"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (three rounds of random signs and a fast Hadamard
transform) and hashed to the nearest of the signed axes. Three such hashes name a
bucket of one table. Each vector also visits the buckets of its second-nearest
axes. Pairs that share a bucket are verified by their cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.operators.graph import connected_components
from registry_lake.session import Scratch

COSINE = 0.93
TABLES = 12
#: Rows of a bucket compared as one block; larger buckets become several.
BLOCK = 1024
#: Hashes that name a bucket, and the buckets a vector takes a seat in.
HASHES = 3
SEATS = 1 + HASHES
#: Rows that one call compares, in many small buckets.
CALL = 8192


def rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows of ``x`` after a random rotation, padded to a power of two."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    rng = np.random.default_rng([seed, size])
    out = np.zeros((len(x), size))
    out[:, :x.shape[1]] = x
    for _ in range(3):
        out *= rng.choice([-1.0, 1.0], size)
        step = 1
        while step < size:
            halves = out.reshape(len(x), -1, 2, step)
            out = np.stack((halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]), 2).reshape(len(x), size)
            step *= 2
        out /= np.sqrt(size)
    return out


def axes(x: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and the second-nearest signed axis of each rotated row."""
    r = rotated(x, seed)
    order = np.argpartition(-np.abs(r), 1, axis=1)[:, :2]
    size = np.take_along_axis(np.abs(r), order, 1)
    order = np.where(size[:, :1] >= size[:, 1:], order, order[:, ::-1])
    signed = 2 * order + (np.take_along_axis(r, order, 1) < 0)
    return signed[:, 0], signed[:, 1]


def codes(x: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """(rows, tables, seats): each row's own bucket, then those it visits."""
    out = np.empty((len(x), tables, SEATS), np.int64)
    for t in range(tables):
        found = [axes(x, HASHES * t + k) for k in range(HASHES)]
        own = [near << (16 * k) for k, (near, _) in enumerate(found)]
        out[:, t, 0] = sum(own)
        for k, (_, second) in enumerate(found):
            out[:, t, 1 + k] = out[:, t, 0] - own[k] + (second << (16 * k))
    return out


def _usable(v: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _unit(vectors) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _hashed(tables: int):
    def run(batches):
        for batch in batches:
            size = batch["vector"].map(len)
            for _, part in batch.groupby(size, sort=False):
                found = codes(_unit(part["vector"]), tables)
                yield pd.DataFrame({"id": part["id"].array, "codes": list(found.reshape(len(part), -1))})
    return run


def _first_meeting(ci: np.ndarray, cj: np.ndarray, table: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Of pairs with codes ``ci``, ``cj``: those whose first common bucket is the
    one given, so that a pair counts once however many buckets it shares."""
    same = ci[:, :, 0] == cj[:, :, 0]
    visited = (cj[:, :, 1:] == ci[:, :, :1]).any(2)
    visits = (ci[:, :, 1:] == cj[:, :, :1]).any(2)
    earlier = ((same | visited | visits) & (np.arange(ci.shape[1]) < table[:, None])).any(1)
    row = np.arange(len(table))
    at_i, at_j = ci[row, table, 0] == code, cj[row, table, 0] == code
    here = np.where(same[row, table] | visited[row, table], at_i, at_j & visits[row, table])
    return here & ~earlier


def _pairs(x: np.ndarray, block: np.ndarray, part: np.ndarray, cosine: float):
    """Pairs of rows of one block whose cosine suffices, as positions; ``block``
    is sorted. Rows of one part of a split bucket meet in that part's own block."""
    cuts = np.flatnonzero(np.diff(block)) + 1
    firsts, lasts = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(block)]))
    large = lasts - firsts > 16
    inside = np.repeat(~large, lasts - firsts)
    for shift in range(1, 16):
        a = np.flatnonzero((block[shift:] == block[:-shift]) & inside[shift:])
        if not len(a):
            break
        yield a[np.einsum("ij,ij->i", x[a], x[a + shift]) >= cosine], shift
    for first, last in zip(firsts[large].tolist(), lasts[large].tolist()):
        for k in range(first, last, 256):
            a, b = np.nonzero(x[k:min(k + 256, last)] @ x[first:last].T >= cosine)
            a, b = a + k, b + first
            yield a[a < b], b[a < b] - a[a < b]


def _verified(tables: int, cosine: float):
    """How many vectors each row links to for the first time, and links that join
    the same groups as all pairs do."""
    def run(rows):
        # by id within a block: a pair then has the same order in every bucket
        rows = rows.sort_values(["bucket", "i", "j", "id"], ignore_index=True)
        block = rows.groupby(["bucket", "i", "j"], sort=False).ngroup().to_numpy()
        part, split = rows["part"].to_numpy(), (rows["i"] != rows["j"]).to_numpy()
        ids, copies, table, code = (rows[c].to_numpy() for c in ("id", "copies", "tbl", "code"))
        found = np.stack(rows["codes"].to_numpy()).reshape(len(rows), tables, SEATS)
        links, forest = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for a, shift in _pairs(_unit(rows["vector"]), block, part, cosine):
            b = a + shift
            apart = ~split[a] | (part[a] != part[b])
            a, b = a[apart], b[apart]
            new = _first_meeting(found[a], found[b], table[a], code[a])
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            while len(a):  # join the trees of a and b, the earlier root on top
                top_a, top_b = _root(forest, a), _root(forest, b)
                a, b = a[top_a != top_b], b[top_a != top_b]
                low, high = np.minimum(top_a, top_b), np.maximum(top_a, top_b)
                np.minimum.at(forest, high, low)
        top = _root(forest, np.arange(len(rows)))
        kept = (links > 0) | (top != np.arange(len(rows)))
        return pd.DataFrame({"id": ids[kept], "links": links[kept], "partner": ids[top[kept]]})
    return run


def _root(forest: np.ndarray, at: np.ndarray) -> np.ndarray:
    while (forest[at] != at).any():
        at = forest[at]
    return at


def link_vectors(vectors: DataFrame, cosine: float = COSINE, tables: int = TABLES) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors of the same label whose cosine is at
    least ``cosine``), ``component_id`` (smallest ``vec_id`` that links reach) and
    ``kept`` (the vector is that one) for every row of ``vectors`` (``vec_id``,
    ``embedding``, ``label``).

    Copies of a vector are compared as one row that counts for all. Vectors that
    are null or zero, or hold a null or a number that is not finite, and vectors
    without a label link with nothing, as do vectors of different lengths. Rows
    with equal ``vec_id`` are separate vectors. Large buckets are compared in
    blocks, so none is cut short."""
    scratch = Scratch(vectors.sparkSession, "embeddings")
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    usable = _usable(F.col("vector")) & F.col("label").isNotNull()
    rows = rows.withColumn("id", F.when(usable, F.xxhash64("label", "vector")))
    distinct = scratch.store(rows.where("id is not null").groupBy("id").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"),
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("lowest")))
    hashed = distinct.select("id", "vector").mapInPandas(_hashed(tables), "id long, codes array<long>")
    members = scratch.store(distinct.join(hashed, "id"))

    place = F.posexplode("codes").alias("at", "code")
    bucket = F.xxhash64("label", F.size("vector"), F.floor(F.col("at") / SEATS), "code")
    seats = scratch.store(members.select("id", "label", "vector", place).select(
        "id", bucket.alias("bucket"), F.floor(F.col("at") / SEATS).cast("int").alias("tbl"), "code",
        (F.col("at") % SEATS == 0).alias("own")).distinct())
    sizes = scratch.store(
        seats.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("owned"))
        .where("n > 1 and owned").select("bucket", "n", F.ceil(F.col("n") / BLOCK).alias("parts")))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    blocks = seats.join(sizes, "bucket").withColumn("part", part).withColumn("other", other).select(
        "id", "bucket", "tbl", "code", "part",
        F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    rows_met = sizes.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 0
    call = F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(rows_met // CALL + 1)).alias("call")
    found = scratch.store(
        blocks.join(members.select("id", "vector", "copies", "codes"), "id")
        .groupBy(call).applyInPandas(_verified(tables, cosine), "id long, links long, partner long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id != partner").select(F.col("id").alias("src"), F.col("partner").alias("dst")))
    groups = groups.withColumnRenamed("node", "id")
    lowest = groups.join(distinct.select("id", "lowest"), "id").groupBy("component").agg(F.min("lowest").alias("low"))
    summary = distinct.select("id", "copies", "lowest").join(links, "id", "left") \
        .join(groups.join(lowest, "component").select("id", "low"), "id", "left") \
        .select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("low", "lowest").alias("low"))
    return rows.select("vec_id", "id").join(scratch.store(summary), "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("low", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("low", "vec_id"), F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all stored embeddings."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
