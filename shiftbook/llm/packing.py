"""Best-fit packing of tokenized documents into fixed-length sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.storage import stored
from shiftbook.llm.word_tokens import encoded_documents

SEQUENCE_TOKENS = 4096
#: Pieces that one task packs. The space lost at the end of a task is a few
#: sequences, so larger groups waste less and smaller ones spread wider.
PIECES_PER_GROUP = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLACES = "piece_id long, sequence_id long, offset long"


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's token ids and ``end_id``, cut where longer than ``size``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text gives one piece that holds only ``end_id``. Repeated rows
    give repeated pieces. ``ids`` holds little-endian unsigned 32-bit ids.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in encoded_documents(batches, definition.value, end_id):
            rows = []
            for doc_id, ids in documents:
                for piece, begin in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[begin : begin + 4 * size]
                    rows.append((doc_id, piece, begin // 4, len(part) // 4, part))
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item, placed in the given order.

    With ``n[g]`` open bins that have ``g`` free, an item goes where the sum
    of ``n[g] ** 2`` becomes smallest: into a bin with some gap, or into a new
    one. Among equal choices, the one that leaves the least space wins. An
    item fills a bin only if no other fits, so none is longer than ``size``.
    """
    count = np.zeros(size + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    made = 0
    for k, length in enumerate(lengths.tolist()):
        # Moving a bin from gap g to g - length changes the sum by
        # 2 * (n[g - length] - n[g] + 1); a filled bin (gap 0) counts no more.
        gaps = count[length:size]
        change = 2 * (count[: size - length] - gaps) + 2
        if len(change):
            change[0] -= 1
            change[gaps == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
        if len(change) and change[best] <= (2 * count[size - length] + 1):
            gap = best + length
            chosen = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen, made = size, made, made + 1
        bins[k], offsets[k] = chosen, size - gap
        if gap > length:
            count[gap - length] += 1
            open_bins[gap - length].append(chosen)
    return bins, offsets


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_rows: int = PIECES_PER_GROUP) -> DataFrame:
    """Places pieces of at most ``size`` tokens in sequences of that size.

    ``pieces`` needs a unique ``piece_id`` and ``length``. It is read twice,
    so pass a stored table. Groups of about ``group_rows`` pieces are packed
    side by side, each in an order that is random but fixed. Returns
    ``piece_id``, ``sequence_id`` and ``offset``.
    """
    groups = max(1, -(-pieces.count() // group_rows))

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["turn", "piece_id"])
        bins, offsets = sum_of_squares(frame["length"].to_numpy(), size)
        return frame[["piece_id"]].assign(sequence_id=bins * groups + key[0], offset=offsets)

    turn = F.xxhash64("piece_id")
    dealt = pieces.select("piece_id", "length", turn.alias("turn"), F.pmod(turn, F.lit(groups)).alias("part"))
    return dealt.groupBy("part").applyInPandas(pack, PLACES)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = SEQUENCE_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Tokenized pieces of ``docs`` and their places in packed sequences.

    Both have ``piece_id``. An empty table gives empty ones, and equal rows
    get places of their own.
    """
    pieces = tokenize_pieces(docs, tokenizer_file, end_id, size)
    pieces = stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()))
    return pieces, pack_pieces(pieces, size)
