"""Token counts of whole texts under a unigram vocabulary."""

from __future__ import annotations

import functools
import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
CACHED_RUNS = 600_000

Vocabulary = list[tuple[str, float]]


def read_vocabulary(model_file: str) -> Vocabulary:
    """Pieces and scores of a ``sentencepiece`` model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts the pieces of the best segmentation without building it.

    An automaton lists the vocabulary's matches by their end. Of those, the one
    with the best total score wins, and the longest among equal ones. A
    character that no single piece spells may stand for itself as unknown; it
    counts one piece for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        # Where no piece goes on behind a word into a space, words stand alone.
        self.apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in vocabulary)
        self.known: dict[str, int] = {}

    def _segment(self, text: str) -> int:
        score, pieces = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        done = 0  # ends up to here are final

        def close(end: int) -> None:
            nonlocal done
            for at in range(done, end):
                if text[at] not in self.single and score[at] + self.unknown > score[at + 1]:
                    score[at + 1] = score[at] + self.unknown
                    pieces[at + 1] = pieces[at] + len(text[at].encode("utf-8", "replace"))
            done = max(done, end)

        for last, (length, own) in self.matches.iter(text):
            close(last)
            start = last + 1 - length
            if score[start] + own > score[last + 1]:
                score[last + 1], pieces[last + 1] = score[start] + own, pieces[start] + 1
        close(len(text))
        return pieces[-1]

    def count(self, text: str | None) -> int:
        """Pieces of ``text`` with a space before it; 0 if it is null or empty."""
        if not text:
            return 0
        if not self.apart:
            return self._segment(SPACE + text.replace(" ", SPACE))
        if "  " in text or text[0] == " " or SPACE in text:
            runs = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
        else:
            runs = (" " + text).replace(" ", f" {SPACE}").split(" ")[1:]
        known = self.known
        try:
            return sum(map(known.__getitem__, runs))
        except KeyError:
            if len(known) > CACHED_RUNS:
                known.clear()
            for run in set(runs).difference(known):
                known[run] = self._segment(run)
            return sum(map(known.__getitem__, runs))


@functools.lru_cache(maxsize=1)
def piece_counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    """One counter for all tasks of a Python worker."""
    return PieceCounter(list(vocabulary))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of pieces of each whole ``text``.

    A null or empty text has none. An ``n_tokens`` column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = piece_counter(shared.value)
        return texts.map(counter.count, na_action=None).astype("int64")

    return docs.withColumn("n_tokens", count("text"))
