"""The run from a staged release to published tables, against plain Python, and the
versioned tables it writes."""

from __future__ import annotations

import io
import json
import os
import re
import zipfile

import duckdb
import pyarrow.parquet as pq
import pytest

from registry_lake.catalog import read_table
from registry_lake.plans.load import Lake, full_load
from registry_lake.sources.csv import scan_lines, sink_lines

URL = "https://files.example.org/2024-12/"


@pytest.fixture
def lake(sf001, tmp_path):
    """The stored objects as files, and their contents by path."""
    stored = duckdb.sql(f"SELECT path, content, epoch(modification_time) FROM read_parquet('{sf001}/lake_files.parquet')").fetchall()
    for path, content, stamp in stored:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(bytes(content))
        os.utime(tmp_path / path, (stamp, stamp))
    return str(tmp_path), {path: bytes(content) for path, content, _ in stored}


def records(content: bytes) -> int:
    return sum(line not in (b"", b"\r") for line in content.split(b"\n"))


def staged(objects: dict, dataset: str, stem: str) -> bytes:
    plain = objects.get(f"staging/{dataset}/{stem}.CSV")
    if plain is not None:
        return plain
    with zipfile.ZipFile(io.BytesIO(objects[f"staging/{dataset}/{stem}.zip"])) as archive:
        return next(archive.read(m) for m in archive.namelist() if not m.lower().endswith(".txt"))


def test_records_keep_every_byte(spark, tmp_path):
    every = bytes(b for b in range(256) if b != 10)
    text = b'"2";"c\x01d"\r\n' + every + b"\na\rb\r\n\r\nlast"
    (tmp_path / "a.CSV").write_bytes(text)
    sink_lines(scan_lines(spark, str(tmp_path / "a.CSV")), str(tmp_path / "b.CSV"))
    stored = b"".join(p.read_bytes() for p in sorted((tmp_path / "b.CSV").glob("part-*")))
    assert stored == text.replace(b"\r\n", b"\n") + b"\n"
