"""Layered tables stored as partitioned Parquet folders under one root.

Each table lives at ``<root>/<layer>/<name>`` and is partitioned by its load
slice: bronze and reject tables by the day their slice text names, silver
tables by their typed slice date, the gold summary and its serving copy by
month.  Daily and monthly loads therefore rewrite one partition folder and
never touch the rest, and readers of one day or month only list its files.

Writes are plain Spark writes.  A write whose input would be lost if it
stopped half-way (a merge that reads its own target, or a strict conversion
that may fail) is first written aside, under ``<root>/_staging``, and noted
there as pending.  Every writer of a table begins by applying what is pending,
so a stopped job neither loses rows nor brings old ones back.  A table has one
writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

ROOT_SETTING = "shiftbook.lake.root"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Stands for all partitions in the note of a pending rewrite.
WHOLE = "*"
#: Partitions that are cleared at the same time, each by a small job of its own.
CLEARED_AT_ONCE = 8
#: Which delivery brought a row of an appendable table, and when it landed.
DELIVERY, LANDED_AT = "delivery", "landed_at"
#: The delivery of rows that a full or daily load wrote.
LOADED = "loaded"


def lake_root(spark: SparkSession) -> str:
    """Where layered tables live: the ``shiftbook.lake.root`` setting, else a
    folder in the session's warehouse directory (shared storage on a cluster)."""
    root = spark.conf.get(ROOT_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shiftbook"
    return root.rstrip("/")


@dataclass(frozen=True)
class TableLayout:
    """Name, columns and partitioning of one stored table.

    ``partition`` is the stored partition column.  When ``derive`` is set, it
    builds the partition column from the row on write, and the column is not
    returned on read (bronze and reject tables keep their raw columns only).

    ``slice_column`` names the column a daily load selects on.  With
    ``month_grain`` a partition holds a whole month of daily slices (small
    tables such as employees, whose slice dates span many years); otherwise
    each slice is one partition.

    An ``appendable`` table keeps the rows of each delivery in a folder of
    their own within the partition, so a repeated append replaces itself.
    """

    layer: str
    name: str
    schema: StructType
    partition: str
    partition_type: str = "string"
    derive: Callable[[], Column] | None = None
    slice_column: str | None = None
    month_grain: bool = False
    appendable: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_schema(self) -> StructType:
        schema = StructType(list(self.schema.fields))
        if self.appendable:
            schema = schema.add(LANDED_AT, "timestamp")
        if self.partition not in self.columns:
            schema = schema.add(self.partition, self.partition_type)
        return schema.add(DELIVERY, "string") if self.appendable else schema

    def _slice_is_text(self) -> bool:
        return self.schema[self.slice_column].dataType.simpleString() == "string"

    def slice_partition(self, day: dt.date):
        """The partition holding the daily slice of ``day``."""
        if self.month_grain:
            return day.strftime("%Y-%m")
        return day.isoformat() if self.partition_type == "string" else day

    def in_slice(self, *days: dt.date) -> Column:
        """True for rows of the daily slices of ``days`` (never NULL)."""
        values = [day.isoformat() if self._slice_is_text() else day for day in days]
        return F.coalesce(F.col(self.slice_column).isin(values), F.lit(False))


def one_of(column: Column | str, values: list) -> Column:
    """True where the column equals one of ``values``; None stands for NULL."""
    column = F.col(column) if isinstance(column, str) else column
    found = F.coalesce(column.isin([v for v in values if v is not None]), F.lit(False))
    return found | column.isNull() if None in values else found


def partition_text(value) -> str:
    """Folder text of a partition value (dates as YYYY-MM-DD, NULL as Hive's marker)."""
    if value is None:
        return NULL_PARTITION
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()[:10]
    return str(value)


class Lakehouse:
    """The layered tables of one deployment, rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "run") -> "Lakehouse":
        """A new, empty set of tables in a unique folder under :func:`lake_root`."""
        return cls(spark, f"{lake_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")

    # -- paths ---------------------------------------------------------------
    def path(self, t: TableLayout) -> str:
        return f"{self.root}/{t.layer}/{t.name}"

    def partition_path(self, t: TableLayout, value) -> str:
        return f"{self.path(t)}/{t.partition}={partition_text(value)}"

    def _staging(self, t: TableLayout) -> str:
        return f"{self.root}/_staging/{t.layer}.{t.name}"

    # -- reads ---------------------------------------------------------------
    def exists(self, t: TableLayout) -> bool:
        return self._found(t) is not None

    def _found(self, t: TableLayout) -> DataFrame | None:
        """The stored rows, or None for a missing table.  Its folders are listed once."""
        try:
            return self._stored(t)
        except AnalysisException:
            return None

    def _stored(self, t: TableLayout) -> DataFrame:
        return self.spark.read.schema(t.stored_schema).option("basePath", self.path(t)).parquet(self.path(t))

    def _no_rows(self, t: TableLayout) -> DataFrame:
        return self.spark.createDataFrame([], t.stored_schema)

    def read(self, t: TableLayout) -> DataFrame:
        """The current rows of ``t``, columns in their declared order."""
        return self._stored(t).select(t.columns)

    def read_deliveries(self, t: TableLayout) -> DataFrame:
        """The rows of an appendable table with their delivery and landing time."""
        return self._stored(t).select(*t.columns, LANDED_AT, DELIVERY)

    def read_partitions(self, t: TableLayout, values: list, *, landed: bool = False) -> DataFrame:
        """Rows of several partitions; the filter on the partition column
        prunes every other partition folder.  A missing table has no rows."""
        found = self._found(t)
        df = self._no_rows(t) if found is None else found
        return df.where(one_of(t.partition, values)).select(*t.columns, *([LANDED_AT] if landed else []))

    def read_partition(self, t: TableLayout, value) -> DataFrame:
        """Rows of one partition, read from its own folder only (no listing of
        the other partitions).  A missing partition reads as no rows."""
        data_schema = StructType([f for f in t.stored_schema.fields if f.name != t.partition])
        try:
            df = self.spark.read.schema(data_schema).parquet(self.partition_path(t, value))
        except AnalysisException:
            df = self.spark.createDataFrame([], data_schema)
        if t.partition in t.columns:
            df = df.withColumn(t.partition, F.lit(value).cast(t.stored_schema[t.partition].dataType))
        return df.select(t.columns)

    # -- writes --------------------------------------------------------------
    def _complete(self, df: DataFrame, t: TableLayout, delivery: str = LOADED) -> DataFrame:
        """``df`` with all stored columns, after a check of their types."""
        for field in t.schema.fields:
            found = df.schema[field.name].dataType
            if found != field.dataType:
                raise TypeError(f"{t.layer}.{t.name}: column {field.name} is {found.simpleString()}, not {field.dataType.simpleString()}")
        if t.appendable:
            landed = F.col(LANDED_AT) if LANDED_AT in df.columns else F.lit(None).cast("timestamp")
            df = df.select(*t.columns, landed.alias(LANDED_AT), F.lit(delivery).alias(DELIVERY))
        else:
            df = df.select(t.columns)
        return df if t.derive is None else df.withColumn(t.partition, t.derive())

    def _write(self, df: DataFrame, t: TableLayout, overwrite: str) -> None:
        """Write complete rows, replacing the whole table (``static``) or the
        folders that receive rows (``dynamic``).

        Rebalancing brings a partition's rows together, so that it gets few
        files, and deals a partition beyond the advisory size to several tasks.
        """
        folders = [t.partition, DELIVERY] if t.appendable else [t.partition]
        (
            df.hint("rebalance", t.partition)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
            .partitionBy(*folders)
            .parquet(self.path(t))
        )

    def replace(self, df: DataFrame, t: TableLayout) -> None:
        """Replace every row (and the schema) of ``t``, pending rewrites included."""
        if self._noted(self._staging(t)):
            self._note(self._staging(t), [])
        self._write(self._complete(df, t), t, "static")

    def append(self, df: DataFrame, t: TableLayout, delivery: str) -> None:
        """Add a delivery's rows; stored rows stay as they are.

        Appending the same delivery again replaces what it wrote before, so
        a job that stopped may simply run again.
        """
        self.settle(t)
        self._write(self._complete(df, t, delivery), t, "dynamic")

    def replace_partition(self, df: DataFrame, t: TableLayout, value) -> None:
        """Replace one partition with ``df``; an empty ``df`` clears it.

        Rows must belong to the partition; they are written without the
        partition column, which the folder name carries.
        """
        self.settle(t)
        self._overwrite_partition(df, t, value)

    def _overwrite_partition(self, df: DataFrame, t: TableLayout, value) -> None:
        out = self._complete(df, t).drop(t.partition).hint("rebalance").write.mode("overwrite")
        out = out.option("partitionOverwriteMode", "static")
        (out.partitionBy(DELIVERY) if t.appendable else out).parquet(self.partition_path(t, value))

    def replace_partitions(self, df: DataFrame, t: TableLayout, values: list) -> None:
        """Replace several partitions at once with the rows of ``df``;
        partitions in ``values`` that receive no rows are cleared, others
        are untouched.  ``df`` must not read ``t`` itself."""
        self.settle(t)
        self._overwrite_partitions(df, t, values)

    def _overwrite_partitions(self, df: DataFrame, t: TableLayout, values: list) -> None:
        rows = self._complete(df, t)
        if t.appendable:  # older deliveries of a partition have to go, too
            for value in values:
                self._overwrite_partition(df.where(rows[t.partition].eqNullSafe(value)), t, value)
            return
        before = self._files(t)
        self._write(rows, t, "dynamic")
        # A partition that received rows has new files only, so the rows needn't be computed again.
        texts, folder = {partition_text(value) for value in values}, f"/{t.partition}="
        old = {unquote(file.rpartition(folder)[2].partition("/")[0]) for file in before & self._files(t)} & texts
        if old:
            wanted = one_of(t.partition, [None if value == NULL_PARTITION else value for value in sorted(old)])
            left = [row[0] for row in self._stored(t).where(wanted).select(t.partition).distinct().collect()]
            none = df.limit(0)
            clear = inheritable_thread_target(self.spark)(lambda value: self._overwrite_partition(none, t, value))
            with ThreadPoolExecutor(CLEARED_AT_ONCE) as pool:
                list(pool.map(clear, left))

    def _files(self, t: TableLayout) -> set[str]:
        found = self._found(t)
        return set() if found is None else set(found.inputFiles())

    # -- pending rewrites ------------------------------------------------------
    def _noted(self, folder: str) -> list[str]:
        try:
            return [r[0] for r in self.spark.read.text(f"{folder}/_state").collect()]
        except AnalysisException:
            return []

    def _note(self, folder: str, lines: list[str]) -> None:
        rows = self.spark.createDataFrame([(line,) for line in lines], "value string")
        rows.coalesce(1).write.mode("overwrite").text(f"{folder}/_state")

    def _rewrite(self, df: DataFrame, t: TableLayout, partitions: list) -> None:
        """Replace partitions by rows that may come from them: write these
        aside, note that they are pending, then apply them."""
        df.select(t.columns).write.mode("overwrite").parquet(f"{self._staging(t)}/rows")
        self._note(self._staging(t), [partition_text(p) for p in partitions])
        self.settle(t)

    def settle(self, t: TableLayout) -> None:
        """Apply the rewrite that a stopped job left pending, if there is one."""
        partitions = self._noted(self._staging(t))
        if not partitions:
            return
        rows = self.spark.read.schema(t.schema).parquet(f"{self._staging(t)}/rows")
        if partitions == [WHOLE]:
            self._write(self._complete(rows, t), t, "static")
        else:
            self._overwrite_partitions(rows, t, partitions)
        self._note(self._staging(t), [])

    def replace_staged(self, df: DataFrame, t: TableLayout) -> None:
        """Replace ``t`` only after ``df`` was fully computed and written aside,
        so a job that fails (a strict conversion) leaves ``t`` unchanged."""
        self.settle(t)
        self._rewrite(df, t, [WHOLE])

    def once(self, df: DataFrame, step: str, run: str) -> DataFrame:
        """``df`` as it was when ``run`` first completed this step.

        A run that stops later finds the rows again, though the tables they
        came from may have changed since.  The next run's rows replace them.
        """
        folder = f"{self.root}/_steps/{step}"
        if self._noted(folder) != [run]:
            self._note(folder, [])
            df.write.mode("overwrite").parquet(f"{folder}/rows")
            self._note(folder, [run])
        return self.spark.read.schema(df.schema).parquet(f"{folder}/rows")

    def forget(self, *steps: str) -> None:
        """End a run: the next one computes these steps anew, whatever its name."""
        for step in steps:
            if self._noted(f"{self.root}/_steps/{step}"):
                self._note(f"{self.root}/_steps/{step}", [])

    # -- daily slices ----------------------------------------------------------
    def _partitions_of(self, t: TableLayout, days: tuple[dt.date, ...]) -> tuple[list, DataFrame]:
        """The partitions that hold the daily slices of ``days``, and their rows."""
        parts = sorted({t.slice_partition(day) for day in days})
        return parts, self.read_partition(t, parts[0]) if len(parts) == 1 else self.read_partitions(t, parts)

    def read_slice(self, t: TableLayout, *days: dt.date) -> DataFrame:
        """Rows of daily slices, reading only the partitions that hold them."""
        return self._partitions_of(t, days)[1].where(t.in_slice(*days))

    def replace_slice(self, df: DataFrame, t: TableLayout, *days: dt.date) -> None:
        """Replace the daily slices of ``days`` with ``df``; a day without rows
        is cleared and other slices are untouched.

        When a partition holds a month of slices, the month's other rows are
        carried over, so the new partition is written aside first.
        """
        self.settle(t)
        parts, rows = self._partitions_of(t, days)
        if t.month_grain:
            self._rewrite(rows.where(~t.in_slice(*days)).unionByName(df.select(t.columns)), t, parts)
        elif len(parts) == 1:
            self._overwrite_partition(df, t, parts[0])
        else:
            self._overwrite_partitions(df, t, parts)

    def upsert_slice(self, source: DataFrame, t: TableLayout, key: str, *days: dt.date) -> None:
        """Merge ``source`` into the daily slices of ``days`` on slice day and ``key``.

        A target row whose day and key equal a source row's is replaced by the
        source row; other source rows are added; nothing is deleted, and no
        other partition is read or written.  Keys match NULL-safely, so
        rerunning the same merge changes nothing.  If two source rows would
        replace one target row the merge fails before any write.
        """
        self.settle(t)
        parts, rows = self._partitions_of(t, days)
        src, day = source.select(t.columns), t.slice_column
        target, others = rows.where(t.in_slice(*days)), rows.where(~t.in_slice(*days))
        keys = src.groupBy(F.col(day).alias("_day"), F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
        same = target[day].eqNullSafe(keys["_day"]) & target[key].eqNullSafe(keys["_key"])
        clash = target.join(keys.where("_rows > 1"), same, "left_semi").limit(1).collect()
        if clash:
            raise ValueError(
                f"merge into {t.layer}.{t.name}: several source rows match the target row with {key}={clash[0][key]}"
            )
        kept = target.join(keys, same, "left_anti")
        self._rewrite(others.unionByName(kept).unionByName(src), t, parts)
