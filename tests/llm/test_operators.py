"""Each training-data operator on small rows against a plain way to the same result."""

import hashlib
import os
import re
import unicodedata
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftbook.llm import chat, decontaminate, language, neighbours, ngram_join, packing, repeats, storage, text_arrays, token_counts, url_rules, warc

RANDOM = np.random.default_rng(3)
WORDS = ["".join(RANDOM.choice(list("abcdefgé"), 4)) for _ in range(400)]


def sentence(count):
    return " ".join(RANDOM.choice(WORDS, count))


def documents(spark, texts):
    """Documents with columns whose names clash with those that operators use."""
    rows = [(k, text, "en", 1, 2) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row int, root int").repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "Don't STOP.", "İ Σ é <|endoftext|>", sentence(900), sentence(900), *(sentence(n) for n in range(1, 60))]
    file = tokenizer("word_bpe_49k.json")
    pieces, places = packing.pack_documents(documents(spark, texts), file, size=64)
    rows = pieces.join(places, "piece_id").collect()
    plain, found = Tokenizer.from_file(file), {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(found.setdefault(row.doc_id, [])) and row.length <= 64
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert found == {k: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    total = sum(ends.values())
    assert max(ends.values()) <= 64 and len(ends) <= 1.1 * total / 64 + 2
    assert packing.pack_documents(documents(spark, texts).limit(0), file)[1].count() == 0


def test_an_item_goes_where_the_sum_of_squares_is_smallest():
    bins, offsets = packing.sum_of_squares(np.array([6, 6, 4, 4, 10, 3]), 10)
    assert bins.tolist() == [0, 1, 1, 0, 2, 3] and offsets.tolist() == [0, 0, 6, 6, 0, 0]


def test_neighbours_reach_high_recall_and_skip_unusable_vectors(spark):
    centres = RANDOM.normal(size=(12, 16))
    vectors = [[float(x) for x in centres[k % 12] + RANDOM.normal(size=16) / 2] for k in range(900)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], vectors[0], vectors[0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=5).collect()
    good = {k: np.float32(v).astype(float) for k, v in enumerate(vectors + odd) if k < 900 or k >= 906}
    hits = 0
    for query in range(0, 900, 20):
        true = sorted((k for k in good if k != query), key=lambda k: (-(good[k] @ good[query]), k))[:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        hits += len({r.vec_id for r in own} & set(true))
    assert hits >= 0.9 * 5 * 45 and {r.query_id for r in found} == set(range(0, 900, 20))
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0


def test_equal_vectors_are_spread_and_all_find_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 100)
    monkeypatch.setattr(neighbours, "LEAF_QUERIES", 7)
    most, fit = [], neighbours.fit_tree

    def fit_and_count(sample, leaf_rows, random):
        tree = fit(sample, leaf_rows, random)
        most.append(np.bincount(tree.leaf_of(sample)).max() / len(sample))
        return tree

    monkeypatch.setattr(neighbours, "fit_tree", fit_and_count)
    vectors = RANDOM.normal(size=(900, 8)).astype(np.float32)
    vectors[300:700] = vectors[300]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, F.col("vec_id") % 5 == 0, k=4, target=1.0).collect()
    assert len(most) == neighbours.TREES and max(most) < 0.3
    assert len(found) == 180 * 4 and len({(r.query_id, r["rank"]) for r in found}) == 180 * 4
    exact, hits = vectors.astype(float), 0
    for query in range(0, 900, 5):
        scores = np.einsum("nd,d->n", exact, exact[query]).round(9)
        true = sorted((k for k in range(900) if k != query), key=lambda k: (-scores[k], k))[:4]
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])]
        hits += len(set(own) & set(true))
    assert hits >= 0.95 * 180 * 4


def test_leaves_return_only_rows_that_can_be_among_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 100)
    returned, in_leaf = spark.sparkContext.accumulator(0), neighbours._best_in_leaf

    def counted(k, width):
        best = in_leaf(k, width)

        def best_and_count(queries, rows):
            found = best(queries, rows)
            returned.add(len(found))
            return found

        return best_and_count

    monkeypatch.setattr(neighbours, "_best_in_leaf", counted)
    vectors = np.random.default_rng(5).normal(size=(1600, 8)).astype(np.float32)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=4, target=1.0).collect()
    assert len(found) == 80 * 4
    # Each of a query's five best rows, itself included, comes at most once from each tree.
    assert 80 * 5 <= returned.value <= 80 * 5 * neighbours.TREES


def test_language_of_unseen_texts(spark):
    syllables = {"aa": ["ban", "dor", "kil"], "bb": ["sche", "pfu", "grö"]}
    made = [(k, " ".join("".join(RANDOM.choice(syllables[lang], 3)) for _ in range(30)), lang) for k in range(200) for lang in ("aa", "bb")]
    rows = [(2 * k + (lang == "bb"), text, lang) for k, text, lang in made]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 ²%", None), (1003, "bandor kil", None), (1004, "a", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 300"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    unseen = [(k, lang) for k, _, lang in rows if k >= 300]
    assert np.mean([found[k].lang_pred == lang for k, lang in unseen]) > 0.98
    assert [found[k].lang_pred for k in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values()) and not found[1000].accepted
    assert language.fit(docs.where("lang IS NULL")) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer, models

    vocabulary = token_counts.read_vocabulary(tokenizer("piece_bpe_32k.model"))
    texts = ["a  b   c", " lead", "tab\tx\ny", "日本 語 😀x", "▁ ▁▁", "<s> </s>", "abab abab", sentence(50), "x" * 500]
    plain = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=True))
    found = token_counts.count_tokens(documents(spark, [*texts, "", None]), vocabulary).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == [*(len(plain.encode("▁" + t.replace(" ", "▁")).ids) for t in texts), 0, 0]


def covered(texts, length):
    """By brute force, which bytes lie in a string that also starts elsewhere."""
    times = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    for text in texts:
        inside = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            inside[k : k + length] |= times[text[k : k + length]] > 1
        yield inside


@pytest.mark.parametrize("length", [12, 40])
def test_repeated_bytes_are_removed_to_the_byte(spark, length):
    texts = ["".join(RANDOM.choice(list("abc é"), RANDOM.integers(0, 300))) for _ in range(30)]
    texts += ["a" * 300, "ab" * 120, "", None, "x" * 39, texts[3][5:200] + texts[7] + texts[3][50:180], texts[3]]
    found = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(documents(spark, texts), length).collect()}
    raw = [(t or "").encode() for t in texts]
    assert found == {k: np.frombuffer(t, np.uint8)[~inside].tobytes() for k, (t, inside) in enumerate(zip(raw, covered(raw, length), strict=True))}


def test_repeated_words_are_removed_whatever_their_case(spark):
    passage = sentence(30).replace("é", "h")  # only A-Z are lower-cased here
    texts = [f"One, {passage} two.", f"Three {passage.upper()}", f"Four {' '.join(passage.split()[:15])}"]
    found = repeats.remove_repeats(documents(spark, texts), 20, words=True).orderBy("doc_id").collect()
    assert bytes(found[0].kept) == b"One,  two." and bytes(found[2].kept).decode() == texts[2]


def test_chat_examples_give_back_every_turn(spark):
    # Made-up turns that are spelled like the template's own control strings.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|end|><!|turn|>"), ("user", None), ("assistant", "é[!!INST]"), (None, "<|")]
    rows = [(1, k, *turn, "x") for k, turn in enumerate(turns)] + [(2, 0, "user", "alone", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string")
    examples = chat.prefix_examples(table)
    assert [r.reply_chars is not None for r in examples.where("conv_id = 1").orderBy("example").collect()] == [True, True, False]
    assert examples.where(F.concat("context", F.coalesce("reply", F.lit(""))).rlike(r"</s>|\[INST\]")).count() == 0
    found = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    text = "".join(f"{role or ''}\n{said or ''}\n" for role, said in turns)
    loss = "".join(said for role, said in turns if role == "assistant")
    assert found[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (found[1].loss_sha256, found[1].loss_chars) == (hashlib.sha256(loss.encode()).hexdigest(), len(loss))
    assert (found[2].n_turns, found[2].loss_chars) == (1, 0)


def test_edited_items_are_found_and_others_are_not(spark):
    items = [sentence(n) for n in (14, 20, 37, 60)] + ["", None]
    texts = [None, "", "one", sentence(300)]
    for item in items[:4]:
        words = item.upper().split()
        for k in range(len(words) // 10):
            words[5 * k] = "changed"
        texts.append(f"{sentence(40)} {' '.join(words)} {sentence(40)}")
    texts.append(" ".join(items[1].split()[:-2]))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_items(documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(4, 0), (5, 1), (6, 2), (7, 3), (8, 1)}
    assert all(r.similarity >= 0.8 for r in found)


def test_long_items_are_found_with_a_fifth_of_their_words_edited(spark):
    items = [sentence(n) for n in (61, 150, 300, 600)]
    texts, expected = [], set()
    for k in range(60):
        words = items[k % 4].split()
        for spot in sorted(RANDOM.choice(len(words), len(words) // 5, replace=False), reverse=True):
            words[spot : spot + 1] = [[], ["changed"], [words[spot], "added"]][RANDOM.integers(3)]
        texts.append(f"{sentence(k)} {' '.join(words)} {sentence(k)}")
        expected.add((k, k % 4))
    texts += [" ".join(item.split()[: len(item.split()) * 3 // 4]) for item in items]  # too little of each
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_items(documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(0.8 <= r.similarity < 1 for r in found)


def test_archives_survive_damage(spark, tmp_path):
    import gzip

    pages = [(1, "http://a/ b", "<p>WARC/1.1\r\n</p>"), (2, None, "é" * 50), (3, "http://c", "é" * 50), (4, "http://d", None), (5, "http://e", "")]
    folder = f"{tmp_path}/pages"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {k: r.record_type for k, r in rows.items()} == {f"<urn:page:{k}>": t for k, t in zip(range(1, 6), ["response", "response", "revisit", "response", "revisit"], strict=True)}
    assert bytes(rows["<urn:page:1>"].payload).decode() == pages[0][2]
    assert rows["<urn:page:3>"].payload_bytes == 100 and rows["<urn:page:3>"].refers_to == "<urn:page:2>"

    def record(text):
        block = f"HTTP/1.1 200 OK\r\n\r\n{text}"
        return f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    # Archives damaged for the test: a cut record, and a member with a wrong byte.
    plain = record("one") + record("two")[:-20] + record("three")
    assert [(p, r and r.payload[-5:]) for _, _, p, r in warc.salvage(plain)][::2] == [(None, b"\r\none"), (None, b"three")]
    members = [gzip.compress(record(t)) for t in ("one", "two", "three")]
    broken = members[0] + members[1][:30] + b"\x00" + members[1][31:] + members[2]
    kinds = [(at, length, p is None) for at, length, p, _ in warc.salvage(broken)]
    assert kinds == [(0, len(members[0]), True), (len(members[0]), len(members[1]), False), (len(members[0]) + len(members[1]), len(members[2]), True)]


def test_similar_documents_and_links_equal_brute_force(spark):
    base = sentence(120)
    near = [" ".join("new" if k == spot else w for k, w in enumerate(base.split())) for spot in range(3, 110, 9)]
    texts = [base, base, base.upper(), *near, sentence(100), "one", "One!", "", None, "%%"]
    sets = []
    for text in texts:
        words = re.findall(r"\w+", unicodedata.normalize("NFC", (text or "").lower()))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    linked = {k: {j for j in range(len(texts)) if j != k and sets[k] and len(sets[k] & sets[j]) >= 0.8 * len(sets[k] | sets[j])} for k in range(len(texts))}
    found = {r.doc_id: r for r in ngram_join.join_similar(documents(spark, texts)).collect()}
    assert {k: r.n_links for k, r in found.items()} == {k: len(v) for k, v in linked.items()}
    assert {found[k].class_id for k in range(3 + len(near))} == {0} and found[len(texts) - 1].class_id == len(texts) - 1


def test_words_of_texts_in_any_script():
    def words(text):
        return text_arrays.lower_words(pa.array([text]))[0].tolist()

    assert words("don’t — “stop”\u00a0now…") == words("don't - 'stop' now.")
    assert words("中文,日本語です。x1 한국어") == words("中 文 日 本 語 で す x1 한국어")
    assert len(words("می\u200cخواهم हिन्दी école")) == 3


def test_texts_without_spaces_are_compared_by_characters(spark):
    base = "".join(map(chr, RANDOM.integers(0x4E00, 0x9FFF, 200)))
    other = "".join(map(chr, RANDOM.integers(0x4E00, 0x9FFF, 200)))
    docs = documents(spark, [base, f"{base[:150]}新{base[151:]}", other])
    found = {r.doc_id: r.class_id for r in ngram_join.join_similar(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2}
    item = spark.createDataFrame([(5, base[40:70])], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.find_items(docs, item).collect()} == {0, 1}


def test_url_rules_equal_a_plain_search(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("b.example.org", "", "block")]
    hosts = ["example.org", "m.example.org", "b.example.org", "xexample.org", "a.com", "com", "net", "ORG"]
    urls = [f"https://{h}{p}" for h in hosts for p in ("", "/", "/es/1", "/en/12?x", "/fr/#y", "/de/", "?/de/")] + [None, "", "no host", "http://"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls + urls)], "page_id long, url string, host string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == 2 * len(urls)
    for row in found:
        parts = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", urls[row.page_id % len(urls)] or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fitting, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=(None, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best[0] and best[0] + best[1], best[2])


def test_only_the_result_of_a_step_stays_stored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "scratch_folder", lambda _: f"{tmp_path}/{uuid.uuid4().hex}")

    @storage.keeps_only_result
    def inner(df):
        return storage.stored(df).where("id > 1")

    @storage.keeps_only_result
    def outer(df):
        return inner(df).unionByName(storage.stored(df))

    found = outer(spark.range(4))
    assert sorted(r.id for r in found.collect()) == [0, 1, 2, 2, 3, 3]
    assert len(os.listdir(tmp_path)) == 1

    @storage.keeps_only_result
    def failing(df):
        storage.stored(df)
        raise ValueError

    with pytest.raises(ValueError):
        failing(spark.range(1))
    assert len(os.listdir(tmp_path)) == 1
