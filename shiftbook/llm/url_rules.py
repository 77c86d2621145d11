"""Allow and block rules for URLs, by one sorted sweep over URLs and rules."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.storage import ensure_checkpoints

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host up to ``/``, ``?``, ``#`` or the end, then path up to ``?``, ``#`` or the end.
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Stands between host and path in a key, below every character of a path.
BETWEEN = "\x01"


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty where ``url`` is null or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    """``org.example.`` and the path: a host's key begins with that of its parent."""
    return F.concat(F.array_join(labels, "."), F.lit("." + BETWEEN), path)


def _open_rules(stack: list[tuple], key: str) -> None:
    """Closes the rules whose interval ends before ``key``."""
    while stack and not key.startswith(stack[-1][0]):
        stack.pop()


def _ends(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The last key of a partition and the partition's rules still open there."""
    stack: list[tuple] = []
    last = None
    for frame in batches:
        rules = frame[frame["rule"].notna()]
        for row in rules[["key", "rule", "verdict"]].itertuples(index=False, name=None):
            _open_rules(stack, row[0])
            stack.append(row)
        if len(frame):
            last = frame["key"].iloc[-1]
    if last is not None:
        _open_rules(stack, last)
        part = TaskContext.get().partitionId()
        yield pd.DataFrame([(part, last, *r) for r in stack or [(None, None, None)]], columns=["part", "last", "key", "rule", "verdict"])


def _carried(ends: list) -> dict[int, list[tuple]]:
    """By partition, the rules of earlier partitions that may reach into it."""
    own: dict[int, list[tuple]] = {}
    last: dict[int, str] = {}
    for row in ends:
        last[row["part"]] = row["last"]
        own.setdefault(row["part"], []).extend([(row["key"], row["rule"], row["verdict"])] if row["rule"] is not None else [])
    carried, stack = {}, []
    for part in sorted(last):
        carried[part] = list(stack)
        _open_rules(stack, last[part])
        stack += own[part]
    return carried


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains where the URL's path starts with the rule's. The longest
    fitting rule decides, the one with the longer host among equally long
    ones, and ``block`` among equal rules; where none fits, ``otherwise`` does.
    Columns of ``pages`` with the four new names are replaced. Null URLs and
    URLs without ``://`` have an empty host and path, which no rule fits.

    Each host suffix of a URL makes a key of reversed labels and path, so that
    a rule is an interval of keys. Keys and rules are sorted together over all
    partitions, and each partition is read once with a stack of open rules.
    Only the rules open at partition borders pass through the driver: as many
    as rules nest, for each partition.
    """
    ensure_checkpoints(pages.sparkSession)
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    urls = judged.where("host <> ''").groupBy("host", "path").agg(F.lit(None).cast("string").alias("rule"))
    labels = reversed_labels(F.col("host"))
    depth = F.explode(F.sequence(F.lit(1), F.size(labels)))
    url_keys = urls.withColumn("depth", depth).select(
        _key(F.slice(labels, 1, F.col("depth")), F.col("path")).alias("key"),
        "rule", F.lit(None).cast("string").alias("verdict"), "host", "path",
    )
    rule_keys = (
        rules.groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(_key(labels, F.col("path")).alias("key"), F.concat("host", "path").alias("rule"), "verdict", "host", "path")
    )
    events = rule_keys.unionByName(url_keys).withColumn("is_url", F.col("rule").isNull())
    order = ("key", "is_url", "host")  # of equal keys, rules come first
    events = events.repartitionByRange(*order).sortWithinPartitions(*order).drop("is_url").checkpoint()
    ends = events.mapInPandas(_ends, "part int, last string, key string, rule string, verdict string")
    carried = _carried(ends.collect())

    def sweep(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack = list(carried.get(TaskContext.get().partitionId(), []))
        for frame in batches:
            found = []
            for key, rule, verdict, host, path in frame.itertuples(index=False, name=None):
                _open_rules(stack, key)
                if rule is not None:
                    stack.append((key, rule, verdict))
                elif stack:
                    found.append((host, path, stack[-1][1], stack[-1][2]))
            yield pd.DataFrame(found, columns=["host", "path", "rule", "verdict"])

    fitting = events.mapInPandas(sweep, "host string, path string, rule string, verdict string")
    # A longer host leaves less of an equally long rule to its path.
    weight = F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1)))
    best = fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), weight).alias("best"))
    kept = judged.drop("rule", "verdict").join(best, ["host", "path"], "left")
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return kept.select(*columns, "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
