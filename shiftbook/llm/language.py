"""Language identification by averaged hashed subword embeddings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.text_arrays import slices

#: Bytes of a subword; one that begins or ends a word holds a blank there.
LENGTHS = (3, 4)
BUCKET_BITS = 18
NOWHERE = 1 << BUCKET_BITS  # for byte runs that are no subword
DIMENSIONS = 16
#: Training takes about so many whole documents of each language.
DOCUMENTS_PER_LANGUAGE = 600
#: Few documents are gone through more often, until so many steps are done.
EPOCHS, LEAST_STEPS, RATE = 4, 12_000, 0.05
#: Share of right answers on texts kept out of training that may be rejected.
LOST_SHARE = 0.002
BLOCK = 1 << 18
UNKNOWN = "und"

#: A-Z never occur after lower-casing; other ASCII characters part words.
PARTS_WORDS = np.array([b < 128 and not 97 <= b <= 122 for b in range(256)])


def padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All lower-cased texts as bytes with blanks around each, and their offsets."""
    blank = pa.scalar(" ", pa.large_string())
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    joined = pc.binary_join_element_wise(blank, lower, blank, pa.scalar("", pa.large_string()))
    _, offsets, data = joined.buffers()
    ends = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    flat = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if len(joined) else np.empty(0, np.uint8)
    return flat, ends - ends[0]


def buckets(letters: list[np.ndarray], parts: list[np.ndarray]) -> np.ndarray:
    """The bucket of each subword, given its first, second and further bytes."""
    code = np.zeros(len(letters[0]), np.uint32)
    for place, byte in enumerate(letters):
        code |= np.where(parts[place], 32, byte).astype(np.uint32) << np.uint32(8 * place)
    code *= np.uint32(2654435761)
    found = (code >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
    found[np.logical_or.reduce(parts[1:-1])] = NOWHERE
    return found


def subword_sums(flat: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each text, the sum of the ``table`` rows of all its subwords."""
    sums = np.zeros((len(offsets) - 1, table.shape[1]))
    parts = PARTS_WORDS[flat]
    for length in LENGTHS:
        for begin in range(0, len(flat) - length + 1, BLOCK):
            end = min(begin + BLOCK, len(flat) - length + 1)
            views = [slice(begin + k, end + k) for k in range(length)]
            rows = table[buckets([flat[v] for v in views], [parts[v] for v in views])]
            first = np.searchsorted(offsets, begin, "right") - 1
            last = np.searchsorted(offsets[:-1], end, "left")
            starts = np.maximum(offsets[first:last], begin) - begin
            sums[first:last] += np.add.reduceat(rows, starts, axis=0)
    return sums


def subword_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all subwords of ``text``, and how often each occurs."""
    flat = np.frombuffer(text, np.uint8)
    parts = PARTS_WORDS[flat]
    counts = np.zeros(NOWHERE + 1, np.int32)
    for length in LENGTHS:
        for begin in range(0, len(flat) - length + 1, BLOCK):
            end = min(begin + BLOCK, len(flat) - length + 1)
            views = [slice(begin + k, end + k) for k in range(length)]
            counts += np.bincount(buckets([flat[v] for v in views], [parts[v] for v in views]), minlength=NOWHERE + 1).astype(np.int32)
    found = np.flatnonzero(counts[:NOWHERE])
    return found.astype(np.int32), counts[found]


@dataclass
class LanguageModel:
    """``table`` has each bucket's scores, and a last column that counts subwords."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        mean = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
        return softmax((mean + self.bias) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _descend(subwords: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embeddings, weights and bias after stochastic gradient descent."""
    random = np.random.default_rng(0)
    embeddings = random.uniform(-1, 1, (NOWHERE, DIMENSIONS)) / DIMENSIONS
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, classes)), np.zeros(classes)
    epochs = max(EPOCHS, -(-LEAST_STEPS // max(1, len(labels))))
    steps = epochs * len(labels)
    for step, k in enumerate(np.concatenate([random.permutation(len(labels)) for _ in range(epochs)])):
        rate = RATE * (1 - step / steps)
        own = embeddings[subwords[k]]
        mean = shares[k] @ own
        wrong = softmax(mean @ weights + bias)
        wrong[labels[k]] -= 1
        embeddings[subwords[k]] = own - rate * (weights @ wrong)
        weights -= rate * np.outer(mean, wrong)
        bias -= rate * wrong
    return embeddings, weights, bias


def fit(labelled: DataFrame) -> LanguageModel | None:
    """A model of the languages in ``labelled``; None if no row has text and ``lang``.

    Needs ``doc_id``, ``text`` and ``lang``. A bounded random part of the rows
    is used, see DOCUMENTS_PER_LANGUAGE, and their texts whole. A fifth of it
    is kept out of training, to set how sure the model may call itself and
    below which probability an answer is rejected.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = labelled.where("lang IS NOT NULL").groupBy("lang").agg(F.count("*").alias("n"))
    drawn = rows.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("doc_id"), "n") < DOCUMENTS_PER_LANGUAGE)

    def features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            counts = [subword_counts(f" {text.lower()} ".encode()) for text in frame["text"]]
            yield frame[["doc_id", "lang"]].assign(subwords=[b.tobytes() for b, _ in counts], times=[n.tobytes() for _, n in counts])

    found = drawn.select("doc_id", "lang", "text").mapInPandas(features, "doc_id long, lang string, subwords binary, times binary")
    found = found.toPandas().sort_values(["doc_id", "lang"])
    found = found[found["subwords"].map(len) > 0]
    if not len(found):
        return None
    languages = sorted(found["lang"].unique())
    labels = found["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy()
    subwords = [np.frombuffer(raw, np.int32) for raw in found["subwords"]]
    times = [np.frombuffer(raw, np.int32) for raw in found["times"]]
    tested = np.arange(len(labels)) % 5 == 4
    trained = np.flatnonzero(~tested)
    shares = [times[k] / times[k].sum() for k in trained]
    embeddings, weights, bias = _descend([subwords[k] for k in trained], shares, labels[trained], len(languages))
    table = np.ones((NOWHERE + 1, len(languages) + 1), np.float32)
    table[:-1, :-1] = embeddings @ weights
    table[-1] = 0
    model = LanguageModel(languages, table, bias, 1.0, 0.0)
    sums = [times[k] @ table[subwords[k]].astype(float) for k in np.flatnonzero(tested)]
    if sums:
        _calibrate(model, np.array(sums), labels[tested])
    return model


def _calibrate(model: LanguageModel, sums: np.ndarray, labels: np.ndarray) -> None:
    """Sets temperature and threshold by texts that the model hasn't seen."""
    rows = np.arange(len(labels))

    def surprise(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(np.maximum(model.probabilities(sums)[rows, labels], 1e-12)).mean()

    model.temperature = min(np.geomspace(0.05, 5, 40), key=surprise)
    chances = model.probabilities(sums)
    right = chances.argmax(axis=1) == labels
    model.threshold = min(0.5, float(np.quantile(chances[right].max(axis=1), LOST_SHARE))) if right.any() else 0.0


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``, judged by whole texts.

    ``score`` is the calibrated probability of ``lang_pred``, and answers
    below the model's threshold aren't ``accepted``. Texts that are null or
    have no letter are ``und`` with score 0, as is everything without a model.
    Columns of these three names are replaced.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        found = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        threshold = 1.0
    else:
        shared = docs.sparkSession.sparkContext.broadcast(model)
        threshold = model.threshold

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict(texts: pa.Array) -> pa.Array:
            known = shared.value
            sums = [subword_sums(*padded(part), known.table) for _, part in slices(texts)]
            chances = known.probabilities(np.concatenate([np.empty((0, known.table.shape[1])), *sums]))
            names = pa.array(known.languages).take(pa.array(chances.argmax(axis=1)))
            return pa.StructArray.from_arrays([names, pa.array(chances.max(axis=1))], ["lang_pred", "score"])

        found = predict("text")
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    judged = docs.select(*kept, found.alias("found"), has_letter.alias("has_letter"))
    return judged.select(
        *kept,
        F.when(F.col("has_letter"), F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("found.score")).otherwise(0.0).alias("score"),
        (F.col("has_letter") & (F.col("found.score") >= threshold)).alias("accepted"),
    )
