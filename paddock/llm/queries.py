"""The operators of this package, each applied to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (bpe, divergence, embeddings, language, lines, mixing, quality, simhash, token_counts, token_files,
                         toxicity, url_filter, whitening)
from paddock.llm.storage import new_folder
from paddock.llm.words import words

# Weights that repeat over the sources in code point order.
SOURCE_WEIGHTS = [5, 2, 1]

# Host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """True for one part in ``parts`` of the documents, by checksum of the id; models never learn from those."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a training mix takes, with sources weighted and at most two copies."""
    sized = read(spark, tables_dir, "documents").select("doc_id", "source", F.size(words(F.col("text"))).alias("size"))
    return mixing.mix_sources(sized, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled two thirds."""
    docs = read(spark, tables_dir, "documents")
    return language.identify_languages(docs.select("doc_id", "text"), docs.where(~held_out(3, 1))).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding vector, at a cosine of 0.95 or more."""
    return embeddings.near_duplicate_vectors(read(spark, tables_dir, "embeddings"), threshold=0.95)


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines that others hold too are gone."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.dedup_lines(docs, min_chars=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    return quality.judge_quality(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a 32k-piece vocabulary, and which exceed a 4096-token window."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents outside the held-out quarter."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    known = read(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out(4, 2))
    return toxicity.score_toxicity(docs, known).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = bpe.encode_documents(read(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding vector on the 16 leading principal components, scaled to unit variance.

    ``deviation`` is NULL where it exceeds a long.
    """
    return whitening.whiten_vectors(read(spark, tables_dir, "embeddings"), components=16).withColumn(
        "deviation", F.expr("try_cast(deviation AS BIGINT)"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, size and checksum of every document's token ids, read back from compact files of the whole corpus."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(read(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and which words set each source apart."""
    return divergence.source_divergence(read(spark, tables_dir, "documents"), min_docs=10, top_terms=10)
