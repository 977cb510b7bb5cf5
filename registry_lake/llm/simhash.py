"""SimHash near-duplicates by covering locality-sensitive hashing.

Every bit of a fingerprint gets a random vector of ``radius + 1`` bits. Each
non-zero vector of that length makes a table that keeps the fingerprint bits
whose vectors have an odd product with it. The vectors of ``radius`` differing
bits never span the whole space, so in some table none of them is kept: two
fingerprints within the radius always share a bucket, not just probably.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm.groups import joined
from registry_lake.llm.words import by_batch, lower_ascii, spans, words_of
from registry_lake.operators.graph import connected_components
from registry_lake.session import Scratch

BITS = 64
SHINGLE = 3
RADIUS = 2
HASH_SEED = 42
#: Different fingerprints compared within one bucket; larger buckets are split
#: by further masks, which keep the guarantee.
BUCKET = 2048


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority bits of the hashes of all word sequences of length ``shingle``;
    a shorter text is one sequence, and a text without words gives zero."""
    import xxhash

    words = words_of(lower_ascii(text)) if text else []
    if not words:
        return 0
    joined = " ".join(words).encode()
    ends = np.cumsum([len(w) if w.isascii() else len(w.encode()) for w in words]) + np.arange(len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    counts, total = np.zeros(BITS, np.int64), len(words) - size + 1
    spans = list(zip(starts[:total].tolist(), ends[size - 1:].tolist()))
    for k in range(0, total, 65_536):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans[k:k + 65_536]], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit integer."""
    def compute(batch):
        texts = batch.column("text")
        for a, b in spans(texts):
            fps = np.array([fingerprint(t, shingle) for t in texts[a:b].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(fps)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: by_batch(compute, batches), "doc_id long, fp long")


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """Bit masks of which at least one keeps none of any ``radius`` bits."""
    rng = np.random.default_rng([radius, level])
    vectors = rng.integers(0, 1 << (radius + 1), BITS)
    odd = lambda v: [bin(int(x) & v).count("1") % 2 for x in vectors]
    return [sum(bit << i for i, bit in enumerate(odd(v))) for v in range(1, 1 << (radius + 1))]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _near(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of a bucket just as all their pairs
    within the radius would: every member with the first of its component."""
    bits = fps.view(np.uint64)
    label = joined(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius)
    linked = np.flatnonzero(label != np.arange(len(fps)))
    return fps[linked], fps[label[linked]]


def _bucket_links(radius: int, most: int):
    """For rows sorted by bucket: links (``a``, ``b``) within buckets, and the
    members of buckets of more than ``most`` rows with their bucket."""
    def frame(a, b, table=None, key=None):
        full = lambda x: pd.array([x] * len(a), "Int64")
        return pd.DataFrame({"a": a, "b": b if b is not None else full(None), "tbl": full(table), "key": full(key)})

    def close(table, key, parts, large):
        fps = np.concatenate(parts)
        if large:
            return frame(fps, None, table, key)
        return frame(*_near(fps, radius))

    def scan(batches):
        current, parts, held, large = None, [], 0, False
        for batch in batches:
            if not len(batch):
                continue
            table, key, fp = (batch[c].to_numpy() for c in ("tbl", "key", "fp"))
            cuts = np.flatnonzero((table[1:] != table[:-1]) | (key[1:] != key[:-1])) + 1
            firsts, lasts = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(fp)]))
            out = []
            for a, b in zip(firsts.tolist(), lasts.tolist()):
                if current != (table[a], key[a]):
                    if held > 1 or large:
                        out.append(close(*current, parts, large))
                    current, parts, held, large = (table[a], key[a]), [], 0, False
                parts.append(fp[a:b])
                held += b - a
                if held > most:
                    large = True
                    out.append(close(*current, parts, True))
                    parts, held = [fp[:0]], 0
            if out:
                yield pd.concat(out)
        if held > 1 or large:
            yield close(*current, parts, large)

    return scan


def near_fingerprints(distinct: DataFrame, radius: int = RADIUS, most: int = BUCKET) -> DataFrame:
    """``a``, ``b``: links between different fingerprints (column ``fp``) that
    join exactly those that chains of pairs within ``radius`` bits join."""
    scratch = Scratch(distinct.sparkSession, "simhash")
    waiting = distinct.select("fp", F.lit(0).cast("long").alias("above"))
    links = None
    for level in range(BITS):
        masks = covering_masks(radius, level)
        tables = F.explode(F.array(*[
            F.struct(F.lit(t).cast("long").alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("k"))
            for t, m in enumerate(masks)]))
        # a bucket that was split goes on as itself: its own bits stay in the key
        keyed = waiting.select("fp", "above", tables.alias("x")).select(
            F.xxhash64("above", "x.t").alias("tbl"), F.xxhash64("above", "x.t", "x.k").alias("key"), "fp")
        found = scratch.store(keyed.repartition("tbl", "key").sortWithinPartitions("tbl", "key")
                              .mapInPandas(_bucket_links(radius, most), "a long, b long, tbl long, key long"))
        part = found.where("b is not null").select("a", "b")
        links = part if links is None else links.unionByName(part)
        large = found.where("b is null")
        if large.isEmpty():
            return links.distinct()
        waiting = large.select(F.col("a").alias("fp"), F.xxhash64("tbl", "key").alias("above"))
    raise RuntimeError("buckets did not become small enough")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` that chains of fingerprints within ``radius`` bits
    reach, for every row of ``docs`` (``doc_id``, ``text``).

    Copies are reduced to one fingerprint before the search. Texts without
    words and null texts have fingerprint zero and link like any others. A null
    ``doc_id`` belongs to its component, whose id comes from the other members
    and is null without any. An empty table gives no rows."""
    scratch = Scratch(docs.sparkSession, "simhash-docs")
    marked = scratch.store(fingerprints(docs, shingle))
    distinct = scratch.store(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    links = near_fingerprints(distinct, radius).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    members = connected_components(links).withColumnRenamed("node", "fp")
    merged = members.join(distinct, "fp").groupBy("component").agg(F.min("first").alias("low"))
    lowest = members.join(merged, "component").select("fp", "low")
    found = scratch.store(distinct.join(lowest, "fp", "left").select("fp", F.coalesce("low", "first").alias("component_id")))
    return marked.join(found, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
