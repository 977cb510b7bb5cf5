"""Dataset loads: raw CSV shards -> trusted Parquet -> refined Parquet.

Each load reads the raw shards once. Trusted holds the named, unconverted
rows; refined is built from the trusted Parquet (a columnar, vectorised
read) rather than by parsing the raw text a second time. Neither step
shuffles: a load is one map-only stage per zone, so it scales with the
number of input splits.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from registry_lake.operators.rename import rename_positional, select_alias
from registry_lake.plans.datasets import ALL, LARGE, DatasetSpec, spec as dataset_spec
from registry_lake.sources.csv import prefix_glob, scan_csv_delimited, scan_exact_width, sink_raw_csv
from registry_lake.sources.parquet import sink_parquet_overwrite, stored_calendar

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """The three zone roots of one environment; a table lives at
    ``<zone root>/<Dataset>``."""

    raw: str
    trusted: str
    refined: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        root = root.rstrip("/")
        return cls(f"{root}/raw", f"{root}/trusted", f"{root}/refined")

    def path(self, zone: str, dataset: str) -> str:
        return f"{getattr(self, zone).rstrip('/')}/{dataset}"


@dataclass(frozen=True)
class LoadResult:
    dataset: str
    raw_rows: int
    trusted_rows: int
    refined_rows: int
    trusted_path: str
    refined_path: str


def land_raw(df: DataFrame, lake: Lake, spec: DatasetSpec, shards: int | None = None,
             path: str | None = None) -> str:
    """Store rows of a dataset as raw CSV shards under ``<raw>/<Dataset>``.

    ``df`` holds the registry fields by name (plus ``source_file`` and
    ``landed_at`` for the large datasets); fields are written in the
    dataset's positional order. ``path`` stores one shard elsewhere under
    the raw zone (for example ``<raw>/<Dataset>/<stem>.CSV``).
    """
    cols = list(spec.fields) + (["source_file", "landed_at"] if spec.lineage else [])
    out = df.select(*cols)
    if shards:
        out = out.repartition(shards)
    path = path or lake.path("raw", spec.name)
    sink_raw_csv(out, path)
    return path


def scan_raw(spark: SparkSession, lake: Lake, spec: DatasetSpec, compat: bool = False,
             lineage_from_files: bool = False) -> DataFrame:
    """Named raw rows of every shard of a dataset.

    Shards landed by this library carry ``source_file`` and ``landed_at``
    inline. ``lineage_from_files`` fills them, for shards stored without
    them, from the file name and modification time; it is off by default
    because reading file metadata per row costs about a third of the parse.
    """
    path = prefix_glob(lake.raw, spec.name)
    if compat:
        df = scan_csv_delimited(spark, path, infer_schema=True, compat=True)
        names = list(spec.fields) + (["source_file", "landed_at"] if spec.lineage else [])
        return rename_positional(df, names)
    if not spec.lineage:
        df = scan_csv_delimited(spark, path)
        if spec.keep_extra:
            return rename_positional(df, spec.fields)
        return select_alias(df, {f"_c{i}": n for i, n in enumerate(spec.fields)})
    if spec.strict:
        width = len(spec.fields)
        schema = spec.raw_schema()
        df = scan_exact_width(spark, path, schema[:width], schema[width:])
    else:
        df = scan_csv_delimited(spark, path, spec.raw_schema())
    if not lineage_from_files:
        return df
    return df.select(
        *spec.fields,
        F.coalesce("source_file", F.col("_metadata.file_name")).alias("source_file"),
        F.coalesce("landed_at", F.col("_metadata.file_modification_time")).alias("landed_at"),
    )


def stored_rows(spark: SparkSession, path: str) -> int:
    """Row count of a stored Parquet table, answered from file footers."""
    return spark.read.parquet(path).count()


def load_dataset(spark: SparkSession, lake: Lake, dataset: str | DatasetSpec,
                 compat: bool = False, lineage_from_files: bool = False, rebase: str | None = None) -> LoadResult:
    """Load one dataset: write trusted, then refined, replacing both tables.

    Raw rows are counted as the scan for trusted reads them; the rows of both
    stored tables, known from their Parquet footers, must agree with them.
    ``rebase`` is the calendar of stored dates (``CORRECTED`` or ``LEGACY``).
    """
    spec = dataset_spec(dataset) if isinstance(dataset, str) else dataset
    read = Observation()
    raw = scan_raw(spark, lake, spec, compat, lineage_from_files).observe(read, F.count(F.lit(1)).alias("rows"))
    trusted_df = spec.convert(raw, compat) if spec.convert_before_trusted else raw
    trusted_path = lake.path("trusted", spec.name)
    sink_parquet_overwrite(trusted_df, trusted_path, rebase)

    stored = spark.read.parquet(trusted_path)
    refined_df = stored if spec.convert_before_trusted else spec.convert(stored, compat)
    refined_path = lake.path("refined", spec.name)
    sink_parquet_overwrite(refined_df, refined_path, rebase)

    counts = read.get["rows"], stored_rows(spark, trusted_path), stored_rows(spark, refined_path)
    if len(set(counts)) > 1:
        raise RuntimeError("{}: {} raw, {} trusted and {} refined rows".format(spec.name, *counts))
    return LoadResult(spec.name, *counts, trusted_path, refined_path)


def read_refined(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    return spark.read.parquet(lake.path("refined", dataset_spec(dataset).name))


REPORT_SCHEMA = StructType([
    StructField("dataset", StringType(), False),
    StructField("status", StringType(), False),
    StructField("rows", LongType(), True),
])


def full_load(spark: SparkSession, lake: Lake, datasets=None, compat: bool = False,
              parallel: int = 4, rebase: str | None = None) -> DataFrame:
    """Load every dataset; a failure of one does not stop the others.

    Returns one row per dataset: ``dataset``, ``status`` (succeeded or
    failed) and ``rows`` (refined rows written, NULL when failed). The loads
    are independent Spark jobs and run concurrently in one session, with one
    calendar of stored dates (``rebase``).
    """
    specs = [dataset_spec(d) if isinstance(d, str) else d for d in (datasets or ALL)]

    def run(spec: DatasetSpec):
        try:
            res = load_dataset(spark, lake, spec, compat)
            return (spec.name, "succeeded", res.refined_rows)
        except Exception:  # reported, not raised: the other datasets go on
            log.exception("loading %s failed", spec.name)
            return (spec.name, "failed", None)

    with stored_calendar(spark, rebase), ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = list(pool.map(run, specs))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def load_inferred_types(spark: SparkSession, lake: Lake) -> DataFrame:
    """Load the four large datasets with the legacy reading: types
    inferred from the data (all-digit codes become numbers and lose their
    leading zeros), the registry key built from the unpadded base, the
    lenient legacy date reading and money as double.

    Returns one row per (dataset, column) with the refined type and the
    dataset's row count.
    """
    rows = []
    for spec in LARGE:
        compat_lake = Lake(lake.raw, lake.trusted + "_inferred", lake.refined + "_inferred")
        res = load_dataset(spark, compat_lake, spec, compat=True)
        refined = spark.read.parquet(res.refined_path)
        for f in refined.schema.fields:
            rows.append((spec.name, f.name, f.dataType.simpleString(), res.refined_rows))
    return spark.createDataFrame(
        rows, "dataset string, column string, data_type string, rows bigint")
