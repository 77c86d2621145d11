"""Queries over whole small tables against plain versions, and cases that once went wrong."""

import gzip
import zlib

from pyspark.sql import functions as F

from shiftbook.llm import decontaminate, warc
from shiftbook.llm.queries import document_languages, repeated_passages
from tests.conftest import data_dir
from tests.llm.test_ranking_and_streams import given


def test_languages_of_held_out_documents_of_a_small_table(spark):
    docs = given(spark, "sf0.001", "documents").select("doc_id", "lang")
    rows = document_languages(spark, data_dir("sf0.001")).join(docs, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    judged = [r for r in rows if r.held_out and r.lang is not None]
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.95 * len(judged) > 20


def test_short_texts_hold_short_items_alone_and_in_company(spark):
    """Made-up texts of one to four words, which leave no room for an edit."""
    items = spark.createDataFrame([(1, "alpha"), (2, "Beta gamma"), (3, "one two three four"), (4, "alpha"), (5, "")], "item_id long, text string")
    texts = ["alpha", "x beta, GAMMA y", "one two three", "one two three four five", "beta", None, "", "alphabet"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {(0, 1), (0, 4), (1, 2), (3, 3)}
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, items).collect()} == expected
    alone = decontaminate.find_items(docs.where("doc_id = 0"), items).collect()
    assert {(r.doc_id, r.item_id, r.edits, r.similarity) for r in alone} == {(0, 1, 0, 1.0), (0, 4, 0, 1.0)}
    near = decontaminate.find_items(docs.where("doc_id = 4"), items.where("item_id = 2"), 0.5).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in near] == [(4, 2, 1)]


def test_all_records_of_a_gzip_member_are_read(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"http://a.org/{k}", f"<p>{k}</p>" * 9) for k in range(3)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/plain")
    (tmp_path / "packed").mkdir()
    raw = b"".join(f.read_bytes() for f in sorted((tmp_path / "plain").glob("part-*")))
    damaged = raw.replace(b"<p>1</p>", b"<p>?</p>")
    (tmp_path / "packed" / "a.warc.gz").write_bytes(gzip.compress(raw) + gzip.compress(damaged))
    rows = warc.read_archives(spark, f"{tmp_path}/packed").collect()
    whole = len(gzip.compress(raw))
    assert sorted(r.record_id for r in rows if r.offset == 0) == [f"<urn:page:{k}>" for k in range(3)]
    assert [(r.problem is None) for r in rows if r.offset == whole].count(True) == 2
    assert [r.problem for r in rows if r.problem] == ["digest differs"]


def test_what_is_left_of_repeated_passages(spark):
    found = repeated_passages(spark, data_dir("sf0.001"))
    text = F.sha2(F.col("text").cast("binary"), 256)
    sizes = given(spark, "sf0.001", "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    rows = found.join(sizes, "doc_id").select("*", text.alias("own")).collect()
    assert all(r.n_bytes == r.size and (r.n_removed > 0) == (r.n_spans > 0) for r in rows)
    assert sum(r.own == r.kept_sha256 for r in rows) > 0.9 * len(rows)
    assert any(r.n_removed for r in rows)
