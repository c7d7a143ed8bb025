"""From raw documents to token ids: language, shared lines, near copies, source mix, encoding.

Each stage is a function of (session, documents, folder of tables) and takes
what the one before it kept; all but the last return the columns of ``documents``.
``run`` stores every stage as Parquet and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import bpe, language, lines, mixing, queries, simhash
from paddock.llm.storage import saved
from paddock.llm.words import words


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without an identifiable language: null texts and those without a letter."""
    labelled = docs.where(~queries.held_out(3, 1))
    return language.identify_languages(docs, labelled).where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that another document holds first; ``n_chars`` follows the text."""
    cut = lines.dedup_lines(docs).withColumns({
        "text": F.when(F.col("text").isNotNull(), F.col("kept_text")),
        "n_chars": F.when(F.col("text").isNotNull(), F.char_length("kept_text").cast("long"))})
    return cut.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the smallest id, then the smallest hash of the row.

    Rows are told apart by their whole content, so an id may repeat with another text, and a row
    without an id stands for its group only if no other has one.
    """
    known = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = simhash.near_duplicates(known.select(F.col("_row").alias("doc_id"), "text"), shingle=3, max_bits=2)
    rows = known.select("_row", "doc_id").distinct().join(
        groups.select(F.col("doc_id").alias("_row"), "component_id").distinct(), "_row")
    first = rows.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).getField("_row").alias("_row"))
    return known.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    Documents are known by id and text, so those without an id take part; rows equal in both share one fate.
    """
    known = F.xxhash64("doc_id", "text")
    sized = docs.select(known.alias("doc_id"), "source", F.size(words(F.col("text"))).alias("size"))
    copies = mixing.mix_sources(sized, queries.SOURCE_WEIGHTS).where("copies > 0").groupBy("doc_id").agg(
        F.max("copies").alias("copies")).toDF("_known", "_copies")
    return docs.withColumn("_known", known).join(copies, "_known").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix and the text they decode to."""
    return bpe.encode_documents(docs, queries.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("source mix", mix_by_source),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of a folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
