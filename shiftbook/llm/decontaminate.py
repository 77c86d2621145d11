"""Documents that hold benchmark items, also with some words changed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftbook.llm.storage import keeps_only_result, stored
from shiftbook.llm.text_arrays import RunHashes, lower_words, mixed, slices

SIMILARITY = 0.8
#: Walks, samples from each, and words in a sample. Where two texts differ in
#: 40 % of a walk, all samples miss with a chance of (1 - 0.6 ** 3) ** 36,
#: less than 0.001, which leaves room for walks that go apart.
WALKS, SAMPLES, SAMPLED_WORDS = 6, 6, 3
#: Walks go apart the more, the longer they are. So items of more words are
#: looked for by parts of equal length, one of which has no more than its share
#: of the edits.
PART_WORDS = 60
#: Bits of a place in the filter of word pairs and triples, whose size doesn't
#: grow with the items. Each place has one bit for each group of items that has
#: the pair; items of one window size make up four groups.
FILTER_BITS, GROUPS = 22, 4
GRAMS = (2, 3)
#: Each window size is so much larger than the one before.
SIZE_STEP = 1.15


def next_size(size: int) -> int:
    return max(size + 1, int(size * SIZE_STEP))


def window_size(words: int) -> int:
    """The largest of the fixed window sizes that an item of ``words`` words fills."""
    size = 1
    while next_size(size) <= words:
        size = next_size(size)
    return size


def edits_allowed(words: int, similarity: float) -> int:
    return int(words * (1 - similarity) + 1e-9)


def filter_places(hashes: np.ndarray, words: int) -> np.ndarray:
    """The place in the filter of each run of so many neighbouring words."""
    count = max(0, len(hashes) - words + 1)
    total = np.full(count, words, np.uint64)
    for k in range(words):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    return (mixed(total) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def first_group(size: int) -> int:
    """The first group bit of items with this window size; sizes far apart may share theirs."""
    smaller = 0
    while size > 1:
        size, smaller = window_size(size - 1), smaller + 1
    return smaller * GROUPS % 64


def share_group(groups: np.ndarray, begin: np.ndarray, size: int, grams: int, least: int) -> np.ndarray:
    """Whether ``least`` of the ``grams`` places from each ``begin`` on are of one group of this size."""
    own = (groups[begin[:, None] + np.arange(grams)] >> np.uint64(first_group(size))).astype(np.uint8)
    found = np.zeros(len(begin), bool)
    for group in range(GROUPS):
        found |= np.count_nonzero(own & (1 << group), axis=1) >= least
    return found


def sample_keys(windows: np.ndarray) -> np.ndarray:
    """Keys of word sequences of one length, alike for many near ones.

    Each walk reads a sequence from left to right in twice as many steps. At
    each step, a random bit that depends on step and word says whether to go
    on, so two walks that an inserted or missing word set apart fall into step
    again, and edits become differences at few steps. Keys are hashes of the
    words at sampled steps.
    """
    count, size = windows.shape
    random = np.random.default_rng(size)
    rows, walks = np.arange(count), np.arange(WALKS)[:, None]
    place = np.zeros((WALKS, count), np.int64)
    seen = np.empty((2 * size, WALKS, count), np.uint64)
    for step, salts in enumerate(random.integers(1, 1 << 63, (2 * size, WALKS, 1), dtype=np.uint64)):
        seen[step] = np.where(place < size, windows[rows, np.minimum(place, size - 1)], np.uint64(0))
        place += (mixed(seen[step] + salts) & np.uint64(1)).astype(np.int64)
    names = np.arange(WALKS * SAMPLES, dtype=np.uint64).reshape(WALKS, SAMPLES, 1) + np.uint64(size * WALKS * SAMPLES)
    keys = np.repeat(names, count, axis=2)
    for steps in random.integers(0, 2 * size, (SAMPLED_WORDS, WALKS, SAMPLES)):
        keys = mixed(keys * np.uint64(31) + seen[steps, walks])
    return keys.reshape(WALKS * SAMPLES, count).T.view(np.int64)


def describe_items(items: DataFrame) -> DataFrame:
    """Each part of each item that has words: its words, window size, filter places, group and keys.

    ``at`` is where the part begins in the item, ``total`` the item's number
    of words and ``hash`` that of them all. The first part of several also has
    the ``whole`` item.
    """

    def describe(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            hashes, offsets = lower_words(pa.array(frame["text"], pa.string()))
            for item, begin, end in zip(frame["item_id"], offsets[:-1], offsets[1:], strict=True):
                total = int(end - begin)
                parts = -(-total // PART_WORDS)
                for part in range(parts):
                    at = total * part // parts
                    own = hashes[begin + at : begin + total * (part + 1) // parts]
                    size = window_size(len(own))
                    keys = sample_keys(own[None, :size])[0]
                    places = np.concatenate([filter_places(own, n) for n in GRAMS])
                    group = np.uint64(1 << (first_group(size) + int(own.sum(dtype=np.uint64)) % GROUPS)).view(np.int64)
                    whole = hashes[begin:end].tobytes() if parts > 1 and not part else None
                    full = RunHashes(hashes[begin:end]).of(np.array([0]), np.array([total])).view(np.int64)[0]
                    rows.append((item, at, total, own.tobytes(), whole, full, size, places, group, keys))
            yield pd.DataFrame(rows, columns=["item_id", "at", "total", "item", "whole", "hash", "size", "places", "group", "keys"])

    schema = "item_id long, at int, total int, item binary, whole binary, hash long, size int, places array<long>, `group` long, keys array<long>"
    return items.select("item_id", "text").mapInPandas(describe, schema)


def promising_windows(docs: DataFrame, sizes: list[int], filled: pd.DataFrame, similarity: float) -> DataFrame:
    """Windows of the given sizes that hold enough word pairs and triples of a group of items, with their keys.

    ``filled`` has the ``groups`` at each ``place`` of the filter that isn't
    empty. An edit changes two pairs and three triples at most, so no window
    within the allowed edits of an item is left out. ``words`` also has what
    stands around a window, as far as an item may reach. Windows may reach
    beyond a text's end by as many words as may be missing there.
    """
    table = np.zeros(1 << FILTER_BITS, np.uint64)
    table[filled["place"].to_numpy(np.int64)] = filled["groups"].to_numpy(np.int64).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    longest_end = edits_allowed(next_size(max(sizes, default=0)) - 1, similarity)
    beyond = np.zeros(max(longest_end, *GRAMS), np.uint64)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                hashes, offsets = lower_words(texts)
                if not len(hashes):
                    continue
                text = np.repeat(np.arange(len(texts)), np.diff(offsets))
                hashes = np.concatenate([hashes, beyond])
                groups = {n: shared.value[filter_places(hashes, n)] for n in GRAMS}
                met = {n: np.concatenate([[0], np.cumsum(groups[n] != 0)]) for n in GRAMS}
                for size in sizes:
                    if size > len(hashes):
                        continue
                    longest = next_size(size) - 1
                    edits = edits_allowed(longest, similarity)
                    least = {n: size - n + 1 - n * edits for n in GRAMS if size - n + 1 > n * edits}
                    enough = np.ones(len(hashes) - size + 1, bool)
                    for n in least:
                        grams, count = size - n + 1, met[n]
                        enough &= count[grams:][: len(enough)] - count[: len(enough)] >= least[n]
                    begin = np.flatnonzero(enough[: len(text)])
                    begin = begin[begin + size <= offsets[text[begin] + 1] + edits]
                    for n in reversed(least):
                        begin = begin[share_group(groups[n], begin, size, size - n + 1, least[n])]
                    if not len(begin):
                        continue
                    keys = sample_keys(hashes[begin[:, None] + np.arange(size)])
                    first = np.maximum(begin - edits, offsets[text[begin]])
                    last = np.minimum(begin + longest + edits, offsets[text[begin] + 1])
                    around = [hashes[a:b].tobytes() for a, b in zip(first, last, strict=True)]
                    ends = pa.array(np.arange(len(begin) + 1, dtype=np.int32) * keys.shape[1])
                    columns = {
                        "doc_id": batch.column("doc_id").take(pa.array(at + text[begin])),
                        "begin": pa.array((begin - offsets[text[begin]]).astype(np.int32)),
                        "size": pa.array(np.full(len(begin), size, np.int32)),
                        "words": pa.array(around, pa.binary()),
                        "keys": pa.ListArray.from_arrays(ends, pa.array(keys.ravel())),
                    }
                    yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, begin int, size int, words binary, keys array<long>")


def exact_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and an item whose ``words`` it holds unchanged.

    Runs of words that can't be an item's are left out by a filter of fixed
    size; the others are joined by their hash.
    """
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    filled = np.zeros(1 << FILTER_BITS, bool)
    filled[items.select(place.alias("place")).distinct().toPandas()["place"].to_numpy(np.int64)] = True
    lengths = [row["total"] for row in items.select("total").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(filled)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                words, offsets = lower_words(texts)
                text, runs = np.repeat(np.arange(len(texts)), np.diff(offsets)), RunHashes(words)
                for total in lengths:
                    begin = np.arange(len(words))
                    begin = begin[begin + total <= offsets[text + 1]]
                    found = runs.of(begin, begin + total)
                    kept = shared.value[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                    ids = batch.column("doc_id").take(pa.array(at + text[begin[kept]]))
                    columns = [ids, pa.array(np.full(len(ids), total, np.int32)), pa.array(found[kept].view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "total", "hash"])

    runs = docs.select("doc_id", "text").mapInArrow(find, "doc_id long, total int, hash long").distinct()
    return runs.join(items.select("item_id", "total", "hash").distinct(), ["total", "hash"]).select("doc_id", "item_id")


def fewest_edits(items: list[np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """For each pair, the word edits between an item and the closest part of a text."""
    width = max(map(len, texts), default=0)
    text = np.zeros((len(texts), width), np.uint64)
    inside = np.zeros((len(texts), width + 1), bool)
    for k, own in enumerate(texts):
        text[k, : len(own)] = own
        inside[k, : len(own) + 1] = True
    along, best = np.arange(width + 1), np.zeros(len(items), np.int64)
    lengths = np.array([len(item) for item in items])
    edits = np.zeros((len(texts), width + 1), np.int64)
    for step in range(lengths.max(initial=0)):
        word = np.array([item[step] if step < len(item) else 0 for item in items], np.uint64)
        changed = edits + 1
        changed[:, 1:] = np.minimum(changed[:, 1:], edits[:, :-1] + (text != word[:, None]))
        edits = np.minimum.accumulate(changed - along, axis=1) + along
        ended = lengths == step + 1
        best[ended] = np.where(inside[ended], edits[ended], width + step + 2).min(axis=1)
    return best


def nearly_held(candidates: DataFrame, similarity: float) -> DataFrame:
    """The rows whose ``words`` hold their ``item`` within the allowed edits; these columns become the edits."""
    others = [name for name in candidates.columns if name not in ("item", "words")]
    schema = StructType([candidates.schema[name] for name in others])

    def verify(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            step = max(1, min(2000, 3_200_000 // int(batch["words"].map(len).max()))) if len(batch) else 1
            for at in range(0, len(batch), step):
                frame = batch.iloc[at : at + step]
                own = [np.frombuffer(raw, np.uint64) for raw in frame["item"]]
                edits = fewest_edits(own, [np.frombuffer(raw, np.uint64) for raw in frame["words"]])
                lengths = np.array([len(item) for item in own])
                near = edits <= lengths * (1 - similarity) + 1e-9
                found = frame[others].assign(edits=edits, similarity=1 - edits / lengths)
                yield found[near]

    return candidates.mapInPandas(verify, schema.add("edits", "long").add("similarity", "double"))


def surroundings(docs: DataFrame, parts: DataFrame, similarity: float) -> DataFrame:
    """The ``words`` of each document in which an item may lie that has a part there.

    ``parts`` found in about the same place of an item and a document share
    one row. The item begins within the allowed edits of where the part says,
    and the part within PART_WORDS and the allowed edits of its window.
    """
    edits = F.floor(F.col("total") * (1 - similarity) + 1e-9)
    first = F.floor((F.col("begin") - F.col("at")) / (edits + 1)) * (edits + 1) - 2 * edits - PART_WORDS
    spots = parts.select("doc_id", "item_id", first.alias("first"), (first + F.col("total") + 5 * edits + 1 + 2 * PART_WORDS).alias("last"))
    spots = spots.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "first", "last")).alias("spots"))

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for doc_id, text, own in frame.itertuples(index=False):
                hashes, _ = lower_words(pa.array([text], pa.string()))
                rows = [(doc_id, s["item_id"], hashes[max(0, s["first"]) : max(0, s["last"])].tobytes()) for s in own]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "words"])

    return docs.select("doc_id", "text").join(spots, "doc_id").mapInPandas(cut, "doc_id long, item_id long, words binary")


@keeps_only_result
def find_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of a document and an item that it holds, whole or nearly.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.
    A document holds an item of n words if some part of it differs from the
    item in at most n * (1 - ``similarity``) inserted, missing or changed
    words, in lower case. Returns ``doc_id``, ``item_id``, ``edits`` and the
    ``similarity``, one row for each pair. Texts that are null or have no
    words hold nothing, items without words are in no document, and items
    that occur several times are found each time.

    Items too short for any edit are found by an exact join. For the
    others, windows of about an item's size are embedded by random walks that turn
    edits into differing places. Windows and items that agree on a sample of
    places are then compared exactly. Long items are looked for by their
    parts, and compared as a whole where one of these is found.
    """
    everything = stored(describe_items(items))
    unedited = F.floor(F.col("total") * (1 - similarity) + 1e-9) == 0
    short, described = everything.where(unedited & (F.col("at") == 0)), everything.where(~unedited)
    places = described.select(F.explode("places").alias("place"), "group")
    filled = places.groupBy("place").agg(F.bit_or("group").alias("groups")).toPandas()
    longest = {row["size"]: row["total"] for row in described.groupBy("size").agg(F.max("total").alias("total")).collect()}
    windows = stored(promising_windows(docs, sorted(longest), filled, similarity))
    window, part = ["doc_id", "begin", "size"], ["item_id", "at"]
    window_keys = windows.select(*window, F.explode("keys").alias("key"))
    item_keys = stored(described.select(*part, F.explode("keys").alias("key")).distinct())
    met = window_keys.join(item_keys, "key").select(*window, *part).distinct()
    candidates = met.join(windows.select(*window, "words"), window).join(described.select(*part, "total", "item"), part)
    found = nearly_held(candidates, similarity)
    pair = ["doc_id", "item_id", "edits", "similarity"]
    if max(longest.values(), default=0) > PART_WORDS:
        found = stored(found)
        around = surroundings(docs, found.where(F.col("total") > PART_WORDS), similarity)
        wholes = described.where("whole IS NOT NULL").select("item_id", F.col("whole").alias("item"))
        whole = nearly_held(around.join(wholes, "item_id"), similarity)
        found = found.where(F.col("total") <= PART_WORDS).select(pair).unionByName(whole.select(pair))
    if not short.isEmpty():
        same = exact_items(docs, short).select("doc_id", "item_id", F.lit(0).cast("long").alias("edits"), F.lit(1.0).alias("similarity"))
        found = found.select(pair).unionByName(same)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"), F.max("similarity").alias("similarity"))
