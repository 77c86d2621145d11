"""Similarity join of documents on their sets of word n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.components import connected
from shiftbook.llm.storage import keeps_only_result, stored
from shiftbook.llm.text_arrays import RunHashes, lower_words, slices

WORDS, SIMILARITY = 5, 0.8
#: Share of the pairs of just SIMILARITY that must meet in a band, and the
#: number of hash functions that may be spent on it.
TARGET_RECALL, MOST_HASHES = 0.99, 128
#: Members of a group that are compared at once.
MEMBERS = 512

#: Two hashes together tell sets apart.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

SETS = "row long, doc_id long, size int, key_a long, key_b long, bands array<long>, grams binary"


def choose_bands(similarity: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands and rows: the most rows whose bands reach ``recall`` within ``most_hashes``."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        missed = 1 - similarity**rows
        bands = 1 if missed <= 0 else math.ceil(math.log(1 - recall) / math.log(missed))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def gram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as sorted 32-bit hashes, and their offsets.

    A text of fewer words has one n-gram of all of them, one without words none.
    """
    hashes, offsets = lower_words(texts)
    counts = np.diff(offsets)
    grams = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), grams)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(grams) - grams, grams) + offsets[text]
    found = RunHashes(hashes).of(begin, np.minimum(begin + words, offsets[text + 1])) >> np.uint64(32)
    both = np.unique((text.astype(np.uint64) << np.uint64(32)) | found)
    owner = (both >> np.uint64(32)).astype(np.int64)
    return both.astype(np.uint32), np.searchsorted(owner, np.arange(len(counts) + 1))


def band_keys(grams: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit hash for each band of the MinHash signature of each set."""
    random = np.random.default_rng(11)
    keys = np.empty((len(starts), bands), np.int64)
    for band in range(bands):
        least = np.empty((rows, len(starts)), np.uint64)
        for row in range(rows):
            factor, shift = random.integers(0, 1 << 32, 2, dtype=np.uint32)
            least[row] = np.minimum.reduceat(grams * (factor | np.uint32(1)) + shift, starts)
        flat = np.concatenate([np.full((1, len(starts)), band, np.uint64), least]).T.ravel()
        begin = np.arange(len(starts)) * (rows + 1)
        keys[:, band] = RunHashes(flat).of(begin, begin + rows + 1).view(np.int64)
    return keys


def describe(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Each document's n-gram set, a 128-bit key of it, and its band keys."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in slices(batch.column("text")):
                grams, offsets = gram_sets(texts, words)
                sizes = np.diff(offsets)
                some = np.flatnonzero(sizes)
                keys = band_keys(grams, offsets[some], bands, rows) if len(some) else np.empty(0, np.int64)
                ids = batch.column("row").slice(begin, len(texts))
                # A text without words equals no other: its key is its own row.
                totals = [RunHashes(grams.astype(np.uint64), base).of(offsets[:-1], offsets[1:]).view(np.int64) for base in BASES]
                totals[0] = np.where(sizes > 0, totals[0], ids.to_numpy())
                ends = np.concatenate([[0], np.cumsum(sizes > 0) * bands]).astype(np.int32)
                raw = grams.tobytes()
                parts = [raw[4 * offsets[k] : 4 * offsets[k + 1]] for k in range(len(texts))]
                columns = [
                    ids,
                    batch.column("doc_id").slice(begin, len(texts)),
                    pa.array(sizes.astype(np.int32)),
                    *map(pa.array, totals),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                    pa.array(parts, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "size", "key_a", "key_b", "bands", "grams"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(sets, SETS)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of ``sets`` share, by products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.cumsum(times > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [begin, begin + 4096]))
        matrix = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - begin)), np.float32)
        matrix[owner[part], column[part] - begin] = 1
        total += matrix @ matrix.T
    return total


def _links_in_cell(rows: list[tuple], similarity: float) -> list[tuple[int, int, int]]:
    """Each linked row of a cell, its number of links, and the smallest row they lead to.

    A cell holds one block of a group's members, or two whose members are only
    compared across.
    """
    sets = [np.frombuffer(r["grams"], np.uint32) for r in rows]
    sizes = np.array([len(s) for s in sets], np.float64)
    common = common_counts(sets)
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    blocks = np.array([r["block"] for r in rows])
    if rows[0]["other"] >= 0:
        linked &= blocks[:, None] != blocks[None, :]
    ids, copies = np.array([r["row"] for r in rows]), np.array([r["copies"] for r in rows])
    root, before = np.where(linked, ids, ids[:, None]).min(axis=1), None
    while not np.array_equal(root, before):
        root, before = np.where(linked, root, root[:, None]).min(axis=1), root
    return [(int(ids[k]), int(copies[linked[k]].sum()), int(root[k])) for k in np.flatnonzero(linked.any(axis=1))]


@keeps_only_result
def join_similar(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Each document's class and number of links to similar documents.

    Needs a unique ``doc_id`` and ``text``. Documents are linked where the
    Jaccard similarity of their sets of lower-cased word n-grams is at least
    ``similarity``; a class holds all documents that links connect. Returns
    ``doc_id``, ``class_id`` (the smallest ``doc_id`` of the class) and
    ``n_links``. Texts that are null or have no word are alone.

    Documents with one and the same set are represented by one of them. Only
    representatives that share a band are compared, each pair exactly, in
    cells of bounded size that give counts instead of pairs, so a large group
    of near copies is spread over many tasks and never listed pair by pair.
    """
    bands, rows = choose_bands(similarity, TARGET_RECALL, MOST_HASHES)
    sets = stored(describe(docs, words, bands, rows))
    same_set = ["key_a", "key_b", "size"]
    classes = sets.groupBy(same_set).agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("copies"))
    members = sets.select("row", "doc_id", *same_set).join(classes, same_set)
    members = stored(members.select("doc_id", "row", F.col("first.row").alias("own"), "copies"))
    heads = members.where("row = own").select("row", "copies")

    keys = sets.join(heads.select("row"), "row", "left_semi").select("row", F.explode("bands").alias("key"))
    met = keys.groupBy("key").agg(F.min("row").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = connected(keys.join(met, "key").select(F.col("row").alias("a"), "b"))
    roots = groups.select("root").distinct()
    groups = groups.unionByName(roots.select(F.col("root").alias("node"), "root"))

    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("blocks"))
    placed = groups.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    placed = placed.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = placed.select(
        F.col("node").alias("row"),
        "root",
        "block",
        F.least("block", "partner").alias("one"),
        F.when(F.col("block") == F.col("partner"), -1).otherwise(F.greatest("block", "partner")).alias("other"),
    )
    cell = ["root", "one", "other"]
    filled = cells.join(heads, "row").join(sets.select("row", "grams"), "row")
    filled = filled.repartition(*cell).sortWithinPartitions(*cell)

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held, found = None, [], []
        for frame in batches:
            for row in frame.to_dict("records"):
                here = tuple(row[name] for name in cell)
                if here != at and held:
                    found += _links_in_cell(held, similarity)
                    held = []
                at = here
                held.append(row)
            yield pd.DataFrame(found, columns=["row", "links", "reached"])
            found = []
        if held:
            yield pd.DataFrame(_links_in_cell(held, similarity), columns=["row", "links", "reached"])

    links = stored(filled.mapInPandas(compare, "row long, links long, reached long"))
    joined = connected(links.select(F.col("row").alias("a"), F.col("reached").alias("b")))
    partners = links.groupBy(F.col("row").alias("own")).agg(F.sum("links").alias("links"))
    found = members.join(partners, "own", "left").join(joined, F.col("own") == F.col("node"), "left")
    found = found.select(
        "doc_id",
        F.coalesce("root", "own").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    smallest = found.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return found.join(smallest, "root").select("doc_id", "class_id", "n_links")
