"""Raw deliveries: every column read as text, exactly as delivered.

No type inference and no trimming.  An empty string counts as NULL, which is
also what a CSV reader makes of an empty field.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators.quarantine import normalize_raw
from shiftbook.operators.specs import TableSpec

#: Reads an input over so many tasks. Set it where deliveries come as single
#: large files that Spark can't split, or their rows are parsed by one task.
READ_TASKS_SETTING = "shiftbook.read.tasks"


def read_table_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    tasks = spark.conf.get(READ_TASKS_SETTING, None)
    return df.repartition(int(tasks)) if tasks else df


def read_raw_table(spark: SparkSession, folder: str, name: str, spec: TableSpec) -> DataFrame:
    """A raw Parquet delivery as the text columns of ``spec``.

    Empty strings are left to the jobs, which read them as NULL: a filter on
    the untouched column reaches the scan.
    """
    return read_table_file(spark, folder, name).select(spec.columns)


def header_lines(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files below ``path`` by their header line, the first that isn't blank."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place")
    )
    first = lines.where(F.trim("value") != "").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    found: dict[str, list[str]] = {}
    for file, header in first.collect():
        found.setdefault(header.lstrip("\ufeff"), []).append(unquote(file))
    return found


def read_raw_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A raw CSV delivery of one or more files with a header line each, every column as text.

    Columns are found by their exact names in each file's own header, in any
    order, and others are ignored.  A file that lacks one is an error, raised
    here, before any row is read.  Fields in double quotes may hold commas,
    line breaks and doubled quotes; backslashes and blanks are plain text.
    A file is read by one task, so deliver large tables as several files.
    """
    headers = header_lines(spark, path)
    for header, files in headers.items() or [("", [path])]:
        names = next(csv.reader([header]), [])
        missing = [name for name in spec.columns if name not in names]
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
    # Files with the same header are read together.
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"')
    parts = [reader.csv(path if len(headers) == 1 else files).select(spec.columns) for files in headers.values()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return normalize_raw(rows, spec)
