"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm import (
    concatenation,
    decontaminate,
    language,
    lexical_search,
    neighbours,
    ngram_join,
    packing,
    repeats,
    resampling,
    token_counts,
    url_rules,
    warc,
)
from shiftbook.llm.storage import read_table, scratch_folder


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    docs = read_table(spark, folder, "documents")
    pieces, places = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
    crc = pieces.select("piece_id", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return crc.join(places, "piece_id").drop("piece_id")


#: Host, path and verdict of each rule.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and the rule that allows or blocks it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).drop("url")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    archives = scratch_folder(spark)
    warc.write_archives(read_table(spark, folder, "pages"), archives)

    def page(record: str) -> Column:
        return F.regexp_extract(record, "urn:page:(-?[0-9]+)", 1).try_cast("long")

    return warc.read_archives(spark, archives).where("problem IS NULL").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours found for every twentieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by a model that never saw the held-out third."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of similar documents and its number of links."""
    return ngram_join.join_similar(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated strings of 400 bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return repeats.remove_repeats(docs, 400).select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        # Cuts may fall inside a character; what is left of it is replaced.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many unigram pieces each document has."""
    vocabulary = token_counts.read_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary).select("doc_id", "n_tokens")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document holds, whole or nearly."""
    return decontaminate.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def concatenated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies when all are one stream of tokens."""
    docs = read_table(spark, folder, "documents")
    pieces = concatenation.concatenate_documents(docs, tokenizer_path("word_bpe_49k.json"))
    columns = ["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"]
    return pieces.select(*columns)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of all documents by likeness to the benchmark, and the tenth drawn by them."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
