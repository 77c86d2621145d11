"""Word search, resampling and concatenation against plain versions, over odd rows and a small table."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shiftbook.llm import byte_words, concatenation, lexical_search, resampling
from shiftbook.llm.queries import concatenated_documents, documents_for_items, resampled_documents
from tests.conftest import data_dir

#: Made-up rows: missing and repeated ids, null, empty and wordless texts, other scripts.
ODD = [
    (1, "The cat sat on the mat."), (1, "The cat sat on the mat."), (2, "A CAT, a dog; a cat!"), (None, "cat"), (None, None),
    (3, ""), (4, "... !?"), (5, "Кот и cat x"), (6, "dog " * 50), (7, "the the the THE É é"), (8, "mat dog sat " * 9),
]


def table(spark, rows, id_name="doc_id"):
    """Rows with further columns whose names clash with those that the operators use."""
    rows = [(k, text, 1, "a", 2) for k, text in rows]
    return spark.createDataFrame(rows, f"{id_name} long, text string, rank int, query string, part int").repartition(3)


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def given(spark, folder, name):
    return spark.read.parquet(os.path.join(data_dir(folder), f"{name}.parquet"))


def test_words_are_the_same_in_blocks_of_any_size(monkeypatch):
    text = "Ab[c]_d 12-3 É ß {x} " * 20
    monkeypatch.setattr(byte_words, "BLOCK", 7)
    blocks = list(byte_words.word_blocks(text.encode()))
    assert len(blocks) > 20
    assert [word.decode() for block in blocks for word in block] == words(text)
    runs = Counter(h for _, hashes in resampling.run_hashes(text.encode(), 3) for h in hashes)
    own = words(text)
    assert runs == Counter(zlib.crc32(" ".join(own[i : i + n]).encode()) for n in (1, 2, 3) for i in range(len(own) - n + 1))


def plain_search(docs, items, k):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in set(items):
        scores = []
        for (doc_id, met), size in zip(counts, sizes, strict=True):
            m = 75 + 25 * size * n // max(1, total)
            score = 0
            for term in words(text):
                if term in met:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                    score += w * (10**9 * met[term] // (1000 * met[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[:2], s[2] or 0))
        found += [(item_id, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:k])]
    return sorted(found, key=repr)


@pytest.mark.parametrize("k", [1, 3, 20])
def test_search_ranks_like_a_plain_score_of_every_document(spark, monkeypatch, k):
    items = [(1, "the cat"), (1, "the cat"), (2, "cat CAT dog"), (3, None), (4, "?"), (5, "nowhere"), (None, "é mat"), (6, "the cat")]
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 20)
    found = lexical_search.search(table(spark, ODD), table(spark, items, "item_id"), k)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(ODD, items, k)
    assert lexical_search.search(table(spark, ODD).limit(0), table(spark, items, "item_id"), k).count() == 0
    assert lexical_search.search(table(spark, ODD), table(spark, items, "item_id").limit(0), k).count() == 0


def test_search_of_whole_tables_equals_the_plain_score(spark):
    docs = [tuple(r) for r in given(spark, "sf0.001", "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in given(spark, "sf0.001", "benchmark").select("item_id", "text").collect()]
    found = documents_for_items(spark, data_dir("sf0.001")).select("item_id", "rank", "doc_id", "score")
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(docs, items, 20)


def test_accumulators_stop_without_changing_the_best():
    """Many documents hold only common words, so they are never added once the rare ones lead."""
    random = np.random.default_rng(5)
    import pyarrow as pa

    terms = [sorted(set(random.geometric(0.2, 12) % 30)) for _ in range(3000)]
    rows = pa.table({"doc_id": range(3000), "length": [12] * 3000, "terms": pa.array(terms, pa.list_(pa.int32())),
                     "times": pa.array([[1] * len(t) for t in terms], pa.list_(pa.int64()))})
    holding = np.bincount(np.concatenate(terms), minlength=30)
    weights = np.array([math.floor(1000 * math.log(6002 / (2 * n + 1))) for n in holding])
    block = lexical_search.Block(rows, lexical_search.Queries([], [], [], weights, 3000, 36000))
    query = np.argsort(holding, kind="stable")
    docs, scores = block.best(query, np.ones(30, np.int64), 5)
    exact = np.zeros(3000, np.int64)
    np.add.at(exact, block.doc, block.gain)
    assert scores.tolist() == exact[docs].tolist()
    assert sorted(docs) == np.flatnonzero(exact >= np.sort(exact)[-5]).tolist()


def plain_resample(docs, target, least=20, percent=10):
    def bucket(word):
        return zlib.crc32(word.encode()) % 10_000

    corpus = Counter(bucket(w) for _, text in docs for w in words(text))
    wanted = Counter(bucket(w) for text in target for w in words(text))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    rows = []
    for doc_id, text in docs:
        own = words(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in map(bucket, own))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = able[: len(able) * percent // 100]
    rest = able[len(drawn) :] + [r for r in rows if r[1] < least]
    return sorted([(*r, k + 1) for k, r in enumerate(drawn)] + [(*r, None) for r in rest], key=repr)


def test_resampling_draws_the_highest_scores(spark):
    target = [(1, "cat dog cat"), (2, None), (3, "")]
    found = resampling.resample(table(spark, ODD), table(spark, target, "item_id"), percent=50, least_words=2)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_resample(ODD, [text for _, text in target], 2, 50)
    assert resampling.resample(table(spark, ODD).limit(0), table(spark, target)).count() == 0
    docs = [tuple(r) for r in given(spark, "sf0.001", "documents").select("doc_id", "text").collect()]
    items = [r.text for r in given(spark, "sf0.001", "benchmark").collect()]
    found = resampled_documents(spark, data_dir("sf0.001"))
    assert sorted(map(tuple, found.collect()), key=repr) == plain_resample(docs, items)


def check_stream(rows, expected, size):
    """Every document's ids are whole, and every sequence is full or a power of two."""
    texts, ends = {}, Counter()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(texts.setdefault(row.doc_id, [])) and row.length == len(ids) > 0
        assert row.doc_tokens == len(expected[row.doc_id])
        texts[row.doc_id] += ids
    assert texts == expected
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert sum(n != size for n in ends.values()) <= size.bit_length()
    assert all(n == size or (n < size and n & (n - 1) == 0) for n in ends.values())


def test_the_stream_holds_every_token_once(spark, monkeypatch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    texts = [None, "", "Don't STOP.", "Кот <|endoftext|>", "a b c " * 300, *(f"word {k} " * k for k in range(60))]
    rows = list(enumerate(texts))
    expected = {k: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for k, t in rows}
    found = concatenation.concatenate_documents(table(spark, rows), file, size=64)
    check_stream(found.collect(), expected, 64)
    assert concatenation.concatenate_documents(table(spark, rows).limit(0), file).count() == 0


def test_the_query_gives_the_checksum_of_each_piece(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = {r.doc_id: r.text for r in given(spark, "sf0.001", "documents").collect()}
    total = 0
    for row in concatenated_documents(spark, data_dir("sf0.001")).collect():
        if row.doc_id % 5 == 0:
            ids = np.array([*plain.encode(docs[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
        total += row.length
    assert total >= len(docs)
