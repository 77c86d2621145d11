"""Importance resampling: draws documents whose words are spread like those of a target.

Runs of words fall into hashed buckets. A bucket's gain tells how much more
common it is in the target than in the corpus, and a document's weight is the
sum of its buckets' gains. Adding fixed Gumbel noise to the weights and taking
the highest draws documents in proportion to their importance.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.byte_words import word_blocks
from shiftbook.llm.prefix_sums import totals_before
from shiftbook.llm.storage import stored

BUCKETS = 10_000


def run_hashes(text: bytes | None, most_words: int) -> Iterator[tuple[int, list[int]]]:
    """Hashes of all runs of 1 to ``most_words`` words, joined by one blank, with the runs' length.

    A run's hash is its bytes' crc32, carried on from the run without its last word.
    """
    carried: list[bytes] = []
    for block in word_blocks(text):
        words = carried + block
        hashes = list(map(zlib.crc32, words))
        yield 1, hashes[len(carried) :]
        after = [b" " + word for word in words] if most_words > 1 else []
        for more in range(1, most_words):
            hashes = list(map(zlib.crc32, after[more:], hashes))
            yield more + 1, hashes[max(0, len(carried) - more) :]
        carried = words[max(0, len(words) - most_words + 1) :] if most_words > 1 else []


def bucket_counts(texts: DataFrame, most_words: int, buckets: int) -> np.ndarray:
    """How many runs of words of all ``texts`` fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                for _, hashes in run_hashes(text.as_py(), most_words):
                    met = Counter(hashes)
                    np.add.at(total, np.fromiter(met, np.int64, len(met)) % buckets, np.fromiter(met.values(), np.int64, len(met)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, one run added to each."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in pairs], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, most_words: int) -> DataFrame:
    """Each document's words, runs of words and the sum of their gains."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                n_words = n_features = weight = 0
                for length, hashes in run_hashes(text.as_py(), most_words):
                    n_words += len(hashes) if length == 1 else 0
                    n_features += len(hashes)
                    weight += int(gain[np.array(hashes, np.int64) % len(gain)].sum())
                rows.append((n_words, n_features, weight))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else ((), (), ()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """A thousand times standard Gumbel noise, fixed by ``seed`` and the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(chance)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    most_words: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """Draws ``percent`` of the documents of at least ``least_words`` words, those most like ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored. Returns every row of ``docs``: ``doc_id``,
    ``n_features``, ``weight``, ``score`` and the ``rank`` among those drawn,
    highest score first and ties to the smaller id; null where not drawn. A
    null text has no words, a missing id comes after all others in a tie, and
    repeated rows are drawn each by itself.
    """
    gains = bucket_gains(bucket_counts(docs, most_words, buckets), bucket_counts(target, most_words, buckets))
    weighed = stored(weigh(docs, gains, most_words)).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
    enough = F.col("n_words") >= least_words
    # A task's rows are numbered in order, with the task's own number in the upper bits.
    ordered = weighed.where(enough).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("part", F.shiftright("place", 33)).withColumn("place", F.col("place").bitwiseAND((1 << 33) - 1))
    before, total = totals_before(ordered, "part", F.lit(1))
    rank = F.col("before") + F.col("place") + 1
    ranked = ordered.join(F.broadcast(before), "part").withColumn("rank", F.when(rank <= total * percent // 100, rank))
    rest = weighed.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(rest.select(columns))
