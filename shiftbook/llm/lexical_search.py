"""Ranked word search: the best documents for each query text, by integer BM25.

Documents are scored in blocks, each by one task. A block takes a query's
terms one at a time, rarest first, and keeps a partial score (an accumulator)
for each document met. Once the terms still to come can't lift a new document
to the k-th best partial score, no accumulator is added any more, and the
others are updated to their exact scores. The best of all blocks are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.byte_words import word_blocks
from shiftbook.llm.storage import stored

#: Bytes of query texts searched in one pass over the documents.
QUERY_BYTES = 1 << 25
#: Documents that a task scores at once.
BLOCK_DOCS = 50_000
FOUND = "query string, doc_id long, score long"


@dataclass
class Queries:
    """Query texts as numbers of terms, and the weight of each term."""

    names: list[str]
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    weights: np.ndarray
    documents: int
    words: int


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of words, and which of the numbered terms it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, edges, terms, times = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()):
                met, length = Counter(), 0
                for words in word_blocks(text.as_py()):
                    length += len(words)
                    met.update(map(number, words))
                met.pop(None, None)
                lengths.append(length)
                terms += met.keys()
                times += met.values()
                edges.append(len(terms))
            ends = pa.array(edges, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(c, k)) for c, k in ((terms, pa.int32()), (times, pa.int64()))]
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(lengths, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, length long, terms array<int>, times array<long>")


class Block:
    """An inverted index of some documents, with what each term adds to each score."""

    def __init__(self, table: pa.Table, queries: Queries):
        table = table.combine_chunks()
        length = table["length"].to_numpy()
        lists = table["terms"].combine_chunks()
        term = lists.flatten().to_numpy()
        doc = np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
        times = table["times"].combine_chunks().flatten().to_numpy()
        norm = 75 + 25 * length * queries.documents // max(1, queries.words)
        gain = queries.weights[term] * (10**9 * times // (1000 * times + 12 * norm[doc]))
        order = np.argsort(term, kind="stable")
        self.ids = table["doc_id"]
        self.doc, self.gain = doc[order], gain[order]
        self.edges = np.searchsorted(term[order], np.arange(len(queries.weights) + 1))
        self.most = np.zeros(len(queries.weights), np.int64)
        np.maximum.at(self.most, term, gain)

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a score above 0 that may be among the ``k`` best, and these scores.

        ``terms`` come rarest first. All that tie with the k-th are returned.
        """
        partial = np.zeros(len(self.ids), np.int64)
        bounds = self.most[terms] * repeats
        after = bounds.sum() - np.cumsum(bounds)
        growing = True
        for term, times, to_come in zip(terms.tolist(), repeats.tolist(), after.tolist(), strict=True):
            own = slice(self.edges[term], self.edges[term + 1])
            doc, gain = self.doc[own], self.gain[own]
            if not growing:
                known = partial[doc] > 0
                doc, gain = doc[known], gain[known]
            partial[doc] += times * gain
            if growing and len(partial) > k and to_come < partial.max():
                growing = to_come >= np.partition(partial, -k)[-k]
        least = np.partition(partial, -k)[-k] if len(partial) > k else 0
        found = np.flatnonzero(partial >= max(1, least))
        return found, partial[found]


def search_blocks(counted: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The best documents of each block for each query."""
    shared = counted.sparkSession.sparkContext.broadcast(queries)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK_DOCS:
                yield pa.Table.from_batches(held)
                held = []
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        for table in blocks(batches):
            block = Block(table, queries)
            ids = block.ids.combine_chunks()
            by_id = np.argsort(pc.array_sort_indices(ids).to_numpy())
            best = []
            for terms, repeats in zip(queries.terms, queries.repeats, strict=True):
                found, scores = block.best(terms, repeats, k)
                first = np.lexsort((by_id[found], -scores))[:k]
                best.append((found[first], scores[first]))
            if best:
                docs, scores = map(np.concatenate, zip(*best, strict=True))
                names = pa.array(queries.names, pa.string()).take(pa.array(np.repeat(np.arange(len(best)), [len(d) for d, _ in best])))
                yield pa.RecordBatch.from_arrays([names, ids.take(pa.array(docs)), pa.array(scores)], ["query", "doc_id", "score"])

    return counted.mapInArrow(search, FOUND)


def search_texts(docs: DataFrame, texts: list[tuple[str, str]], k: int) -> DataFrame:
    """The best ``k`` documents of each block for named query texts."""
    words = [Counter(word for block in word_blocks(text.encode()) for word in block) for _, text in texts]
    numbers = {word: number for number, word in enumerate(sorted(set().union(*words)))}
    counted = stored(count_terms(docs, numbers))
    documents, length = counted.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    terms, repeats = [], []
    for met in words:
        own = np.array([numbers[word] for word in met], np.int64)
        rarest = np.lexsort((own, holding[own]))
        terms.append(own[rarest])
        repeats.append(np.array(list(met.values()), np.int64)[rarest])
    queries = Queries([name for name, _ in texts], terms, repeats, weights, documents, length or 0)
    return search_blocks(counted, queries, k)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents for each item's text: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Both tables need their id and ``text``; other columns are ignored. Null
    texts and those without words match nothing, and only scores above 0
    count. Equal scores go by the smaller ``doc_id``, a missing one last.
    Repeated documents are ranked each by itself, repeated items once.

    Items come to the driver in groups of about ``QUERY_BYTES``, and each
    group takes one pass over the documents. Equal texts are searched once.
    """
    name = F.sha2("text", 256)
    items = items.where("text IS NOT NULL").select("item_id", "text", name.alias("query")).distinct()
    texts = items.select("query", "text").dropDuplicates(["query"])
    groups = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = []
    for group in range(groups):
        own = texts.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).collect()
        found.append(search_texts(docs, [tuple(row) for row in own], k))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return items.select("item_id", "query").join(ranked, "query").select("item_id", "rank", "doc_id", "score")
