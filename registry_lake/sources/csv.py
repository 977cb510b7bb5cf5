"""Raw-zone CSV: headerless, ``;``-separated, ISO-8859-1 text.

Fields may be quoted; a doubled quote inside a quoted field stands for one
quote. An empty field, quoted or not, is NULL. Files stay splittable (no
multi-line records), so a large shard is read by many tasks in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Timestamps in raw files carry their offset, so they read back as the same
# instant whatever the session time zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

READ_OPTIONS = {
    "sep": ";",
    "header": "false",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    # shards are plain files or folders of part files (landed shards)
    "recursiveFileLookup": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

# Legacy reader settings: Spark's backslash escape.
COMPAT_READ_OPTIONS = {**READ_OPTIONS, "escape": "\\"}

WRITE_OPTIONS = {
    "sep": ";",
    "header": "false",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def prefix_glob(root: str, dataset: str) -> str:
    """Every file named ``<dataset>*`` under ``root`` and the files inside
    folders so named (the shards of one dataset)."""
    return f"{root.rstrip('/')}/{dataset}*"


def scan_csv_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    *,
    infer_schema: bool = False,
    strict: bool = False,
    compat: bool = False,
) -> DataFrame:
    """Read raw CSV shards.

    With ``schema`` the fields are named and typed by position; short rows
    are padded with NULL and long rows cut. ``strict`` makes Spark fail the
    job on any row whose width differs from the schema. Without a schema the columns
    are ``_c0`` .. ``_cN``, strings unless ``infer_schema``.
    """
    reader = spark.read.options(**(COMPAT_READ_OPTIONS if compat else READ_OPTIONS))
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true" if infer_schema else "false")
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


# from_csv options for parsing single raw records held in a column
RECORD_OPTIONS = {"sep": ";", "quote": '"', "escape": '"',
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def scan_lines(spark: SparkSession, paths: str | Sequence[str], *columns: F.Column) -> DataFrame:
    """Records of raw-zone text byte for byte, in column ``line``, after ``columns`` (of
    the files' ``_metadata``, for example). Only LF and CR LF end a record, so a lone
    CR and any other character stay in it. Files are split over tasks."""
    lines = spark.read.options(lineSep="\n", recursiveFileLookup="true").text(paths)
    text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    return lines.select(*columns, F.regexp_replace(text, "\r\\z", "").alias("line"))


def sink_lines(lines: DataFrame, path: str) -> None:
    """Store the records in column ``line`` byte for byte, each ended by LF, replacing
    ``path``. A character that ISO-8859-1 lacks is an error."""
    lines.select(F.encode("line", "ISO-8859-1").cast("string")).write.mode("overwrite").option("lineSep", "\n").text(path)


def sink_raw_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as raw-zone CSV (every field quoted, ``""`` for a quote,
    NULL as an empty field, no trimming)."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def scan_infer_schema(spark: SparkSession, paths: str | Sequence[str], compat: bool = True) -> DataFrame:
    """The legacy reading: types inferred from the data (an extra
    pass), columns ``_c0`` .. ``_cN``; all-digit text becomes numbers."""
    return scan_csv_delimited(spark, paths, infer_schema=True, compat=compat)


def csv_object_lines(objects: DataFrame) -> DataFrame:
    """Records of stored CSV objects (``path``, ``content``): ``path``,
    ``line_no`` (1-based), ``line``; records end with CR LF or LF; a final
    empty record after the last terminator is not a record."""
    text = F.decode("content", "ISO-8859-1")
    parts = F.split(text, "\r?\n")
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return objects.select("path", F.posexplode(trimmed).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


#: A field that begins with a quote, up to its closing quote or the record's end.
QUOTED_FIELD = r'(^|;)"(?:[^"]++|"")*+"?'


def record_width(line: str) -> F.Column:
    """Number of fields of a raw record: separators outside quoted fields, plus one."""
    bare = F.regexp_replace(line, QUOTED_FIELD, "$1")
    return F.length(bare) - F.length(F.translate(bare, ";", "")) + 1


def scan_exact_width(spark: SparkSession, paths: str | Sequence[str], fields: StructType,
                     lineage: StructType) -> DataFrame:
    """Read raw CSV shards whose records hold exactly ``fields``, followed by a
    complete ``lineage`` (a ``<release>/<file>`` name and a time) or by nothing.
    Any other record fails the job. One scan: the reader hands over the text of
    records that do not fill the schema, and only those are measured again."""
    schema = StructType([*fields, *lineage, StructField("_record", StringType())])
    rows = spark.read.options(**READ_OPTIONS, columnNameOfCorruptRecord="_record").schema(schema).csv(
        [paths] if isinstance(paths, str) else list(paths))
    name, time = lineage.names
    complete = F.col(name).rlike("^[0-9]{4}-[0-9]{2}/") & F.col(time).isNotNull()
    exact = F.when(F.col("_record").isNull(), complete).otherwise(record_width("_record") == len(fields))
    error = F.raise_error(F.lit(f"a record does not have exactly {len(fields)} registry fields")).cast("string")
    return rows.withColumn(name, F.when(exact, F.col(name)).otherwise(error)).drop("_record")


def parse_records(lines: DataFrame, fields, line_col: str = "line") -> DataFrame:
    """Split raw records into named string fields: ``;`` outside quotes, a
    doubled quote is one quote, empty fields are NULL, short records are
    padded with NULL and extra fields dropped. Empty records are skipped."""
    schema = StructType([StructField(f, StringType()) for f in fields])
    parsed = lines.where(F.col(line_col) != "").withColumn(
        "_r", F.from_csv(F.col(line_col), schema.simpleString(), RECORD_OPTIONS))
    return parsed.select(*[c for c in lines.columns if c != line_col], *[F.col(f"_r.{f}") for f in fields])
