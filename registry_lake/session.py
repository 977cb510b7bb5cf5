"""Session-level helpers: shared workspace folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup (in rows) that may be broadcast to every executor. Registry
# code tables hold at most a few thousand rows; anything above this bound is
# joined with a shuffle instead.
MAX_BROADCAST_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only
    a session that runs on this machine alone gets a temporary folder where
    none is set: on a cluster the executors would not see it.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.startswith("local") and not context.master.startswith("local-cluster"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all "
            "executors (for example an HDFS or object-store path)"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Intermediate tables of one job run, stored as Parquet in a folder of
    their own under the shared checkpoint folder. A stored table cuts lineage
    and survives lost executors; ``drop`` removes a table this object wrote."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = workspace(spark, name)
        self._stored: dict[int, str] = {}
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self.root}/{self._count:04d}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._stored[id(stored)] = path
        return stored

    def path(self, table: DataFrame) -> str:
        """The folder of a table this object wrote."""
        return self._stored[id(table)]

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self._stored.pop(id(table), None)
            if path is not None:
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the session's checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most
    ``max_rows`` rows; otherwise return it unchanged so the planner shuffles.

    The bound is checked with a count on the (small, columnar) input, so the
    broadcast side cannot grow with the data unnoticed.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
