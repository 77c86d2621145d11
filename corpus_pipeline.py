"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and
the folder of input tables. All but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm import decontaminate, language, ngram_join, packing, repeats
from shiftbook.llm.queries import tokenizer_path
from shiftbook.llm.storage import read_table, stored

#: Passages of so many words that occur more than once are cut out.
REPEATED_WORDS = 50


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those whose language isn't clear."""
    judged = language.identify(docs, language.fit(docs))
    return judged.where("accepted").select(docs.columns)


def own_id() -> Column:
    """A number for each document by its id and text, as ids may be missing or repeated."""
    return F.xxhash64("doc_id", "text")


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each class of similar documents, with the smallest id there.

    Rows are told apart by a stored number, so that one of several equal rows
    stays. A row without an id stays only if no other of its class has one.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")))
    classes = ngram_join.join_similar(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = rows.select(F.col("row").alias("doc_id"), F.col("doc.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", F.col("doc_id").alias("row")))
    kept = classes.join(ids, "doc_id").groupBy("class_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out repeated passages, and drops documents of which no letter or digit is left."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    cut = repeats.remove_repeats(docs.select(own_id().alias("doc_id"), "text", others), REPEATED_WORDS, words=True)
    text = F.when(F.size("spans") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    cut = cut.select("others.*", text.alias("text"), "spans").where((F.size("spans") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark, whole or nearly."""
    items = read_table(spark, folder, "benchmark")
    found = decontaminate.find_items(docs.select(own_id().alias("doc_id"), "text"), items).select(F.col("doc_id").alias("found"))
    return docs.join(found, own_id() == F.col("found"), "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 4096 tokens."""
    pieces, places = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
    return pieces.join(places, "piece_id").drop("piece_id")


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_class),
    ("suffix-array dedup", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each stored before the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
