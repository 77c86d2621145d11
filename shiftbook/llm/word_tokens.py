"""Token ids of whole texts by a byte-pair tokenizer that marks word ends."""

from __future__ import annotations

import functools
import itertools
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftbook.llm.text_arrays import slices

#: Word encodings that a task remembers, about 60 MB, and how many of them the
#: worker keeps for its next task.
CACHED_WORDS, KEPT_WORDS = 300_000, 80_000
#: Longer texts are encoded in parts of about so many characters.
PART = 1 << 21
#: Bytes of text encoded at once.
TEXT_BLOCK = 1 << 21


def _characters(kind: str) -> str:
    """Characters of one general category that the quick way may meet."""
    return "".join(re.escape(c) for c in map(chr, QUICK) if unicodedata.category(c)[0] == kind)


#: Latin letters, punctuation and currency signs. Each of them stays as it is
#: when composed (NFC) and has one lower-case character, so a text of these
#: alone can be cut into words before the tokenizer sees it.
QUICK = [*range(0x130), *range(0x131, 0x300), *range(0x2010, 0x2028), *range(0x2030, 0x205F), *range(0x20A0, 0x20C0)]
BEYOND = re.compile("[^" + "".join(re.escape(chr(c)) for c in QUICK) + "]")
LETTERS, NUMBERS = _characters("L"), _characters("N")
BLANK = "\t-\r \x85\xa0"
#: What stands apart from the letters around it in a lower-cased text, as the
#: tokenizer's own pattern cuts it: endings, digits and runs of other characters.
APART = f"('s|'t|'re|'ve|'m|'ll|'d|[{NUMBERS}]|[^{BLANK}{LETTERS}{NUMBERS}]+)"


def is_quick(text: str) -> bool:
    if "<|" in text or "\0" in text:  # may spell a special token
        return False
    try:
        text.encode("latin-1")
        return True
    except UnicodeEncodeError:
        return not BEYOND.search(text)


def parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``PART`` characters, cut at blanks, which separate words."""
    begin = 0
    while len(text) - begin > PART and (cut := text.find(" ", begin + PART)) >= 0:
        yield text[begin:cut]
        begin = cut
    yield text[begin:] if begin else text


class WordEncoder:
    """Encodes each word once and remembers it, as such a tokenizer encodes words by themselves.

    Texts with characters outside ``QUICK`` go through the tokenizer whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(definition)
        self.words = Tokenizer(self.whole.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.whole.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        lines = [" ".join(words[at : at + 200]) for at in range(0, len(words), 200)]
        ids = [np.array(line.ids, "<u4") for line in self.words.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate(ids)
        raw, begin = ids.tobytes(), 0
        for word, end in zip(words, (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist(), strict=True):
            self.known[word] = raw[begin:end]
            begin = end

    def forget_most(self) -> None:
        """Keeps the words that were met first, which are the common ones."""
        self.known = dict(itertools.islice(self.known.items(), KEPT_WORDS))

    def _encode_quick(self, texts: list[str]) -> list[bytes]:
        lower = pc.replace_substring_regex(pc.utf8_lower(pa.array(texts, pa.string())), r"[\t-\r\x85\xa0]", " ")
        cut = pc.split_pattern(pc.replace_substring_regex(lower, APART, r" \1 "), " ")
        met = cut.values.dictionary_encode()
        words = met.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self.forget_most()
        found = list(map(self.known.get, words))
        if new := [word for word, ids in zip(words, found, strict=True) if ids is None]:
            self._learn(new)
            found = [self.known[word] for word in words]
        flat, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = met.indices.to_numpy()
        ends = np.cumsum(sizes[at])
        # Each word's ids lie together in ``flat``; this is where those of all words in turn come from.
        source = np.repeat((np.cumsum(sizes) - sizes)[at] - ends + sizes[at], sizes[at])
        source += np.arange(len(source))
        raw = flat[source].tobytes()
        edges = (4 * np.concatenate([[0], ends])[cut.offsets.to_numpy()]).tolist()
        return [raw[begin:end] for begin, end in zip(edges, edges[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; a null text has none."""
        cut = [(k, part) for k, text in enumerate(texts) for part in parts(text or "")]
        quick = [is_quick(part) for _, part in cut]
        found = iter(self._encode_quick([part for (_, part), own in zip(cut, quick, strict=True) if own]))
        ids = [b""] * len(texts)
        for (k, part), own in zip(cut, quick, strict=True):
            if own:
                more = next(found)
            else:
                more = np.array(self.whole.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
            ids[k] = ids[k] + more if ids[k] else more
        return ids


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, as it takes long to make and to learn words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def encoded_documents(batches: Iterable[pa.RecordBatch], definition: str, end_id: int) -> Iterator[Iterator[tuple[int | None, bytes]]]:
    """Blocks of each document's id and its token ids with ``end_id``; a null text has only that."""
    encoder = word_encoder(definition)
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for begin, texts in slices(batch.column("text"), TEXT_BLOCK):
            doc_ids = batch.column("doc_id").slice(begin, len(texts)).to_pylist()
            yield ((doc_id, ids + end) for doc_id, ids in zip(doc_ids, encoder.encode(texts.to_pylist()), strict=True))
    encoder.forget_most()
    pa.default_memory_pool().release_unused()
