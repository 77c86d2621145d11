"""Reading input tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: The folders of tables stored since the innermost running step began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch_folder(spark: SparkSession) -> str:
    """A new folder name below the session's ``spark.checkpoint.dir``.

    All executors must reach that folder. Where the setting is absent, as in
    a local session, the warehouse folder takes its place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps read the files, so a lost executor costs a reread, not the
    work that led to them, and no step runs twice.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Stores what ``step`` returns and removes the tables that it stored on the way."""

    @functools.wraps(step)
    def run(*args, **options) -> DataFrame:
        own: list[str] = []
        outer = _written.set(own)
        try:
            result = stored(step(*args, **options))
            kept = own.pop()
        finally:
            _written.reset(outer)
            _remove(SparkSession.active(), own)
        if (written := _written.get()) is not None:
            written.append(kept)
        return result

    return run


def _remove(spark: SparkSession, folders: list[str]) -> None:
    """Removes folders that ``stored`` made in this run."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def ensure_checkpoints(spark: SparkSession) -> None:
    """Lets ``checkpoint()`` work where the session names no folder for it."""
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        context = spark.sparkContext
        if context._jsc.sc().getCheckpointDir().isEmpty():
            context.setCheckpointDir(scratch_folder(spark))
