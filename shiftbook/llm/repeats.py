"""Removal of long passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.storage import keeps_only_result, stored
from shiftbook.llm.text_arrays import BLOCK, BYTE_VALUES, RunHashes, find_words, flat_bytes, slices

#: Two hashes together tell passages apart.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
KEY = ["doc_id", "text_hash"]
#: A run of windows: the first, how many follow, and how far on its leader is.
RUNS = "doc_id long, text_hash long, first int, more int, lead int, digit long, whole long"
#: Unclear runs are split into parts of so many windows, then into single ones.
PARTS = (12, 1)


def tokens_of(texts: pa.Array, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A value for each token, each text's offsets, and where tokens begin and end in their text."""
    if not words:
        flat, offsets = flat_bytes(texts)
        at = np.arange(len(flat)) - np.repeat(offsets[:-1], np.diff(offsets))
        return BYTE_VALUES[flat], offsets, at, at + 1
    blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    flat, ends = flat_bytes(pc.binary_join_element_wise(texts, blank, nothing))
    begin, end, values = find_words(LOWER[flat])
    offsets = np.searchsorted(begin, ends)
    before = np.repeat(ends[:-1], np.diff(offsets))
    return values, offsets, begin - before, end - before


def least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of ``reach`` values from each place on."""
    padded = np.full(-(-(len(values) + reach) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values)], ahead[reach - 1 : reach - 1 + len(values)])


class Anchors:
    """One suffix for each run of neighbouring windows, chosen by their content.

    A window of ``length`` tokens is led by the suffix with the smallest hash
    among its first ``length // 3``. Equal windows are led from the same
    place, wherever they stand, so only leading suffixes need comparing.
    """

    def __init__(self, length: int):
        self.length = length
        self.reach = max(1, length // 3)
        self.gram = max(1, min(16, length - self.reach + 1, length // 12))

    def find(self, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, first window, further windows, way to the leader, first digit and whole hash of each run."""
        texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        places = np.arange(len(values))
        runs = [RunHashes(values, base) for base in BASES]
        grams = runs[0].of(places, np.minimum(places + self.gram, len(values)))
        ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
        leader = (least_in_reach(ranked, self.reach) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(places + self.length <= offsets[texts + 1])
        leader = leader[starts]
        fresh = np.ones(len(starts), bool)
        fresh[1:] = (leader[1:] != leader[:-1]) | (starts[1:] != starts[:-1] + 1)
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(starts))[: len(first)] - 1
        leader, begin, end = leader[first], starts[first], starts[last]
        digit = runs[0].of(leader, leader + self.length - self.reach)
        whole = runs[1].of(begin, end + self.length) + ((leader - begin) * 65537 + end - begin).astype(np.uint64)
        text = texts[begin]
        return text, begin - offsets[text], end - begin, leader - begin, digit.view(np.int64), whole.view(np.int64)


def _blocks(batch: pa.RecordBatch, words: bool, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Values and offsets of a few texts or of a part of a long one.

    With them come the rows of the batch and how many tokens stand before a
    part. Parts overlap so far that each window lies whole in one of them.
    """
    for at, texts in slices(batch.column("text")):
        values, offsets, _, _ = tokens_of(texts, words)
        if len(values) <= 2 * BLOCK:
            yield values, offsets, np.arange(at, at + len(texts)), np.zeros(len(texts), np.int64)
            continue
        for k, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            for first in range(begin, max(begin + 1, end - length + 1), BLOCK):
                part = values[first : min(end, first + BLOCK + length - 1)]
                yield part, np.array([0, len(part)]), np.array([at + k]), np.array([first - begin])


def _rows(batch: pa.RecordBatch, rows: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    keys = [batch.column(name).take(pa.array(rows)) for name in KEY]
    first, more, lead, digit, whole = columns
    places = [pa.array(column.astype(np.int32)) for column in (first, more, lead)]
    names = [*KEY, "first", "more", "lead", "digit", "whole"]
    return pa.RecordBatch.from_arrays([*keys, *places, pa.array(digit), pa.array(whole)], names)


def find_anchors(texts: DataFrame, length: int, words: bool) -> DataFrame:
    anchors = Anchors(length)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values, offsets, rows, before in _blocks(batch, words, length):
                text, first, *run = anchors.find(values, offsets)
                yield _rows(batch, rows[text], first + before[text], *run)

    return texts.mapInArrow(find, RUNS)


def split_runs(texts: DataFrame, length: int, words: bool, size: int) -> DataFrame:
    """The ``runs`` of each text in parts of up to ``size`` windows.

    Parts are counted from the leader, so that equal windows fall into the
    same part everywhere. The digit covers what all windows of a full part
    share, also where a run holds only some of them.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column("text")):
                values, offsets, _, _ = tokens_of(part, words)
                runs = batch.column("runs").slice(at, len(part))
                text = np.repeat(np.arange(len(part)), pc.list_value_length(runs).to_numpy())
                first, more, lead = (f.to_numpy().astype(np.int64) for f in runs.flatten().flatten())
                nearest, farthest = (lead - more) // size, lead // size
                count = farthest - nearest + 1
                run = np.repeat(np.arange(len(text)), count)
                number = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + nearest[run]
                text, leader = text[run], (first + lead)[run]
                last = leader - number * size
                begin, end = np.maximum(last - size + 1, first[run]), np.minimum(last, (first + more)[run])
                before = offsets[text]
                digit = RunHashes(values, BASES[0]).of(before + last, before + last - size + 1 + length)
                whole = RunHashes(values, BASES[1]).of(before + begin, before + end + length)
                whole += ((leader - begin) * 65537 + end - begin).astype(np.uint64) * np.uint64(size > 1)
                yield _rows(batch, at + text, begin, end - begin, leader - begin, digit.view(np.int64), whole.view(np.int64))

    return texts.mapInArrow(find, RUNS)


def _cutter(words: bool):
    @F.arrow_udf("struct<kept: binary, spans: array<struct<begin: int, end: int>>>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, spans = [], []
        for at, part in slices(texts):
            _, offsets, begins, ends = tokens_of(part, words)
            for k in range(len(part)):
                raw = (part[k].as_py() or "").encode()
                runs = found[at + k].values
                if runs is None or not len(runs):
                    kept.append(raw)
                    spans.append([])
                    continue
                first, end = (f.to_numpy() for f in runs.flatten())
                order = np.argsort(first, kind="stable")
                first, end = first[order], np.maximum.accumulate(end[order])
                fresh = np.append(True, first[1:] > end[:-1])
                first, end = first[fresh], end[np.append(np.flatnonzero(fresh)[1:] - 1, len(end) - 1)]
                begin, stop = begins[offsets[k] + first].tolist(), ends[offsets[k] + end - 1].tolist()
                edges = [0, *(x for pair in zip(begin, stop, strict=True) for x in pair), len(raw)]
                kept.append(b"".join(raw[edges[i] : edges[i + 1]] for i in range(0, len(edges), 2)))
                spans.append([{"begin": b, "end": e} for b, e in zip(begin, stop, strict=True)])
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, kind)], ["kept", "spans"])

    return cut


def remove_repeats(docs: DataFrame, length: int, words: bool = False) -> DataFrame:
    """``docs`` with ``kept``, the text without repeated passages, and the ``spans`` cut out.

    A token is removed if a string of ``length`` tokens that covers it also
    starts anywhere else in ``docs``, in the same text or another. Tokens are
    the UTF-8 bytes or, with ``words``, the words with A-Z in lower case. ``spans`` are
    in bytes. Needs ``doc_id`` and ``text``; other columns stay, and columns
    with the new names are replaced. A null text is empty. Equal rows count as
    repeats of each other.

    Suffixes are grouped by hashes, not sorted, as only equal ones matter. The
    first hash, the digit, covers two thirds of ``length`` tokens; suffixes
    alone in their group leave. Runs of windows whose whole hashes agree are
    repeated throughout. Only where a group holds different runs, at the ends
    of passages, are runs split and grouped by the hash of more tokens, until
    each window is judged by itself.
    """
    kept_columns = [c for c in docs.columns if c not in ("kept", "spans")]
    texts = docs.select(*kept_columns, F.xxhash64("text").alias("text_hash"))
    found = repeated_runs(texts.select(*KEY, "text"), length, words)
    cut = _cutter(words)("text", "found")
    result = texts.join(found, KEY, "left").select(*kept_columns, cut.alias("cut"))
    return result.select(*kept_columns, "cut.kept", "cut.spans")


@keeps_only_result
def repeated_runs(texts: DataFrame, length: int, words: bool) -> DataFrame:
    """The runs of tokens to cut out of each text, where there are any."""
    repeated, unclear = _sort_out(find_anchors(texts, length, words), length)
    concerned = texts
    for size in PARTS:
        runs = unclear.groupBy(*KEY).agg(F.collect_list(F.struct("first", "more", "lead")).alias("runs"))
        concerned = stored(concerned.select(*KEY, "text").join(runs, KEY))
        more, unclear = _sort_out(split_runs(concerned, length, words, size), length)
        repeated = repeated.unionByName(more)
    return repeated.groupBy(*KEY).agg(F.collect_list(F.struct("first", "end")).alias("found"))


def _sort_out(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The tokens of runs that are repeated throughout, and the runs still to split.

    The latter stand in a group with other runs. One of each kind of repeated
    runs is among them, as the others may share some of its windows.
    """
    crowded = runs.groupBy("digit").agg(F.count("*").alias("n")).where("n > 1").select("digit")
    runs = stored(runs.join(crowded, "digit", "left_semi"))
    place = F.struct(*KEY, "first")
    kinds = runs.groupBy("digit", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("sample"))
    kinds = stored(kinds)
    several = kinds.groupBy("digit").agg(F.count("*").alias("kinds")).where("kinds > 1").select("digit")
    judged = runs.join(kinds, ["digit", "whole"])
    repeated = judged.where("copies > 1").select(*KEY, "first", (F.col("first") + F.col("more") + length).alias("end"))
    unclear = judged.where((F.col("copies") == 1) | (place == F.col("sample"))).join(several, "digit", "left_semi")
    return repeated, unclear.select(*KEY, "first", "more", "lead")
