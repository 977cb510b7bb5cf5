"""Exact search for the candidates with the greatest inner product.

Queries are dealt into blocks, and candidates are stored in shards in order of
their number. A task takes one block through a range of shards, tile by tile: a
matrix product gives a tile's scores, and only those above a query's worst score
so far are selected and sorted in. The lists that a query has from several ranges
are merged as a tree. No list is longer than the wanted number of results, and
candidates are never shuffled for queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm.vectors import finite, matrix
from registry_lake.session import Scratch

BEST = 20
#: Components are rounded down to whole numbers after they are multiplied by this.
SCALE = 64
#: Queries of a block, queries and candidates of a tile, rows of a stored shard,
#: and shards that one task reads at most.
BLOCK = 4096
TILE = (1024, 4096)
SHARD = 1 << 16
RANGE = 128
#: Lists merged at once.
FAN_IN = 8
LOWEST = np.iinfo(np.int64).min


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors.astype(float) * scale)


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, in the smallest type that holds every
    sum exactly; beyond 64 bits they stay at the limit."""
    most = queries.shape[1] * np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0)
    for kind, bits in ((np.float32, 24), (np.float64, 53)):
        if most < 2.0 ** bits:
            return queries.astype(kind) @ candidates.astype(kind).T
    exact = np.array([[int(x) for x in row] for row in queries], object) @ np.array([[int(x) for x in row] for row in candidates], object).T
    return np.clip(exact, LOWEST + 1, -LOWEST - 1).astype(np.int64)


class Best:
    """For each of a tile's queries, the best candidates so far: greatest score
    first, then least number. Candidates must come in ascending order of number."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int):
        self.ids, self.vectors, self.count = ids, vectors, count
        self.query, self.score, self.found = np.empty((3, 0), np.int64)
        self.worst = np.full((len(ids), 1), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        found = scores(self.vectors, vectors)
        # an equal score with a greater number never displaces another
        row, column = np.nonzero(found > self.worst)
        other = self.ids[row] != ids[column]
        row, column = row[other], column[other]
        if not len(row):
            return
        query = np.concatenate((self.query, row))
        score = np.concatenate((self.score, found[row, column].astype(np.int64)))
        number = np.concatenate((self.found, ids[column]))
        order = np.lexsort((number, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.count
        self.query, self.score, self.found = query[kept], score[order[kept]], number[order[kept]]
        full = rank[kept] == self.count - 1
        self.worst[self.query[full], 0] = self.score[full]


def _search(folder: str, ranges: int, count: int, scale: int):
    """Takes the queries of one block through one range of the stored shards."""
    def search(rows: pd.DataFrame, length: int, turn: int):
        from pyarrow import dataset, fs

        store, root = fs.FileSystem.from_uri(folder)
        files = sorted(dataset.dataset(root, filesystem=store, format="parquet").files)
        ids, vectors = rows["id"].to_numpy(), whole(np.stack(rows["vector"].to_numpy()), scale)
        tiles = [Best(ids[k:k + TILE[0]], vectors[k:k + TILE[0]], count) for k in range(0, len(ids), TILE[0])]
        width = 4 * count  # small at first, as the first candidates of all are selected
        for file in files[len(files) * turn // ranges:len(files) * (turn + 1) // ranges]:
            for batch in dataset.dataset(file, filesystem=store, format="parquet").to_batches(
                    columns=["id", "vector"], filter=dataset.field("length") == length, batch_size=TILE[1], batch_readahead=1):
                first = 0
                while first < len(batch):
                    part = batch.slice(first, width)
                    candidates = part.column("id").to_numpy(), whole(matrix(part.column("vector")), scale)
                    for tile in tiles:
                        tile.add(*candidates)
                    first, width = first + width, min(2 * width, TILE[1])
        for k, tile in enumerate(tiles):
            at = tile.query + k * TILE[0]
            yield pd.DataFrame({"query_id": ids[at], "query": rows["query"].to_numpy()[at], "turn": turn,
                                "lost": -tile.score, "vec_id": tile.found})

    def run(batches):
        held = list(batches)
        if held:
            for (length, turn), part in pd.concat(held).groupby(["length", "turn"]):
                yield from search(part, length, turn)
    return run


def nearest(queries: DataFrame, candidates: DataFrame, count: int = BEST, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``count``
    candidates with the greatest inner products for every row of ``queries``; both
    tables hold ``vec_id`` and ``embedding``. Equal scores rank by ``vec_id``.

    Candidates with the query's own number are left out. Rows without a number, and
    vectors that are null or hold a null or a number that is not finite, take no
    part. Vectors meet only others of their length. Repeated candidates count each;
    repeated queries are answered once. A query without candidates gives no rows."""
    spark = queries.sparkSession
    scratch = Scratch(spark, "neighbours")
    usable = lambda df: df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")) \
        .where(finite(F.col("vector")) & (F.size("vector") > 0) & F.col("id").isNotNull()).withColumn("length", F.size("vector"))
    stored = scratch.store(usable(candidates))
    asked = scratch.store(usable(queries).distinct().withColumn("query", F.xxhash64("id", "vector")))
    rows, tasks = stored.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = max(1, -(-rows // SHARD), min(tasks, -(-rows // TILE[1])))
    shards = scratch.store(stored.repartitionByRange(files, "id").sortWithinPartitions("id"))
    scratch.drop(stored)

    # each block goes to as many tasks as keep all of them busy or limit a task's work
    blocks = max(1, -(-asked.count() // BLOCK))
    ranges = min(files, max(-(-tasks // blocks), -(-files // RANGE)))
    turn = F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("turn")
    task = (F.pmod("query", F.lit(blocks)) * ranges + F.col("turn")).cast("int")
    found = asked.select("*", turn).repartitionById(blocks * ranges, task).mapInPandas(
        _search(scratch.path(shards), ranges, count, scale), "query_id long, query long, turn int, lost long, vec_id long")
    best = lambda lists: F.slice(F.array_sort(lists), 1, count).alias("best")
    merged = ["query_id", "query", F.floor(F.col("turn") / FAN_IN).alias("turn")]
    lists = found.groupBy(merged).agg(best(F.collect_list(F.struct("lost", "vec_id"))))
    while (ranges := -(-ranges // FAN_IN)) > 1:
        lists = lists.groupBy(merged).agg(best(F.flatten(F.collect_list("best"))))
    return lists.select("query_id", F.posexplode("best").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.lost")).alias("score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of all stored embeddings to every twentieth."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(rows.where("vec_id % 20 = 0"), rows)
