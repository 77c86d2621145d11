"""Stages of the corpus pipeline on small rows."""

import corpus_pipeline


def words(stem, count):
    return " ".join(f"{stem}{k}" for k in range(count))


def test_one_of_equal_rows_stays_whole(spark):
    texts = [(1, words("a", 80)), (1, words("a", 80)), (None, words("b", 80)), (None, words("c", 80)), (None, words("c", 80))]
    texts += [(3, words("d", 80)), (2, words("d", 80)), (None, words("d", 80)), (4, words("e", 80)), (4, words("f", 80))]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in texts], "doc_id long, text string, n_chars long").repartition(3)
    kept = corpus_pipeline.one_of_each_class(spark, docs, "")
    kept = corpus_pipeline.without_repeats(spark, kept, "")
    expected = [(1, "a"), (None, "b"), (None, "c"), (2, "d"), (4, "e"), (4, "f")]
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(words(stem, 80), k) for k, stem in expected]


def test_only_the_document_with_the_item_is_dropped(spark, tmp_path):
    item = words("item", 20)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{words('a', 30)} {item}"), (1, words("b", 30)), (None, f"{words('c', 30)} {item}"), (None, words("d", 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {rows[1], rows[3]}


def test_the_rest_of_a_text_in_any_script_stays(spark):
    shared = words("x", 60)
    texts = [f"Начало {shared} конец", f"Αρχή {shared}", f"({shared})"]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.without_repeats(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.n_chars) for r in kept] == [(0, "Начало  конец", 13), (1, "Αρχή ", 5)]
