"""Packing by concatenation: all documents as one token stream, cut at fixed places.

The stream's order is that of the input's partitions. Each task numbers its
own tokens; the partitions' totals then tell where each task's tokens begin in
the whole stream. Only documents at the edge of a sequence are cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.prefix_sums import totals_before
from shiftbook.llm.storage import stored
from shiftbook.llm.word_tokens import encoded_documents

SEQUENCE_TOKENS = 4096
#: A document's tokens are stored in rows of at most so many.
ROW_TOKENS = 1 << 16
STREAM = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64())]
    + [("part", pa.int64()), ("place", pa.int64()), ("ids", pa.binary())]
)


def token_stream(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Token ids of all documents, each followed by ``end_id``, with their place in their partition."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for documents in encoded_documents(batches, definition.value, end_id):
            rows = []
            for doc_id, ids in documents:
                for begin in range(0, len(ids), 4 * ROW_TOKENS):
                    some = ids[begin : begin + 4 * ROW_TOKENS]
                    rows.append((doc_id, begin // 4, len(some) // 4, len(ids) // 4, part, place, some))
                    place += len(some) // 4
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), STREAM, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=STREAM)

    schema = "doc_id long, start long, length long, doc_tokens long, part long, place long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(number, schema)


def sequences_over(begin: Column, end: Column, total: int, size: int) -> Column:
    """The sequences that share tokens with a run of the stream: number, begin and end of each.

    All hold ``size`` tokens but those of the stream's end. These have falling
    powers of two, as such lengths need no padding.
    """
    rest = total % size
    whole = total - rest
    first, last = F.floor(begin / size), F.floor((F.least(end, F.lit(whole)) - 1) / size)
    full = F.transform(
        F.sequence(first, last),
        lambda k: F.struct(k.alias("sequence_id"), (k * size).alias("begin"), ((k + 1) * size).alias("end")),
    )
    kind = "array<struct<sequence_id:bigint,begin:bigint,end:bigint>>"
    found = F.when(begin < whole, full).otherwise(F.array()).cast(kind)
    tail, at = [], whole
    for power in reversed(range(size.bit_length())):
        if rest >> power & 1:
            tail.append(F.struct(F.lit(whole // size + len(tail)), F.lit(at), F.lit(at + (1 << power))))
            at += 1 << power
    if not tail:
        return found
    ends = F.filter(F.array(*tail).cast(kind), lambda s: (s["begin"] < end) & (s["end"] > begin))
    return F.concat(found, ends)


def concatenate_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every token of ``docs`` in sequences of ``size`` tokens that need no padding.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text has only ``end_id``; repeated rows are documents of their
    own, and an empty table has no sequences. Returns a row for each piece:
    ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` there and the little-endian 32-bit ``ids``.
    """
    stream = stored(token_stream(docs, tokenizer_file, end_id))
    before, total = totals_before(stream, "part", F.col("length"))
    placed = stream.join(F.broadcast(before), "part").withColumn("at", F.col("before") + F.col("place"))
    run = sequences_over(F.col("at"), F.col("at") + F.col("length"), total, size)
    cut = placed.select("doc_id", "start", "length", "doc_tokens", "ids", "at", F.explode(run).alias("own"))
    begin = F.greatest("own.begin", "at")
    length = F.least(F.col("own.end"), F.col("at") + F.col("length")) - begin
    skipped = begin - F.col("at")
    return cut.select(
        "doc_id",
        (F.col("start") + skipped).alias("start"),
        length.alias("length"),
        "doc_tokens",
        "own.sequence_id",
        (begin - F.col("own.begin")).alias("offset"),
        F.substring("ids", (4 * skipped + 1).cast("int"), (4 * length).cast("int")).alias("ids"),
    )
