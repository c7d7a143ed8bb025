"""Removal of lines that many documents share.

Only hashes of lines travel. They are range-partitioned by hash and sorted by
document and position inside each range, so one streaming pass sees the first
document of every line. The result is a keep bitmap per document, compressed to
the 64-bit words that drop something; ``with_kept_text`` applies it to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import saved
from paddock.llm.words import ascii_lower, trimmed

# A line shared by a large part of the corpus is sorted in this many shards, by document.
SHARDS = 1024
LAST_ID = 2**63 - 1


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add ``_doc`` (the id; documents without one come last) and ``_version`` (hash of the text)."""
    return docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)),
                             "_version": F.xxhash64("text")})


def drop_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Bitmaps of the lines to drop: ``_doc``, ``_version``, ``bitmap`` array<struct<word, bits>>, ``n_dropped``.

    A line is compared without outer blanks and with A-Z in lower case. Lines of at
    least ``min_chars`` characters found in two or more documents stay only in the
    document with the smallest id. Bit i of word w stands for line 64 w + i.
    Documents that keep every line have no row. Null and empty texts are one empty
    line, which stays; documents without an id count as one document after all others.
    Rows that repeat an id with another text get a bitmap of their own.
    """
    key = F.transform(text_lines(ascii_lower(F.col("text"))), lambda line: trimmed(line))
    hashed = F.transform(key, lambda k: F.when(
        F.char_length(k) >= min_chars, F.struct(F.xxhash64(k).alias("h"), F.hash(k).alias("h2"))))
    lines = saved(with_document_key(docs.select("doc_id", "text")).select(
        "_doc", "_version", F.posexplode(hashed).alias("line", "key")).where("key IS NOT NULL").select(
        "_doc", "_version", "line", "key.h", "key.h2"), "line-hashes")

    shard = F.pmod(F.xxhash64("_doc"), F.lit(SHARDS))
    ranged = lines.withColumn("shard", shard).repartitionByRange("h", "h2", "shard")
    stream = Window.partitionBy("h", "h2", "shard").orderBy("_doc", "_version", "line")
    firsts = ranged.withColumn("first", F.first("_doc").over(stream))
    # Lines already beaten in their shard are settled; the others, of one document per line and
    # shard, meet across shards.
    beaten = F.col("_doc") > F.col("first")
    across = Window.partitionBy("h", "h2", F.when(beaten, F.col("shard")).otherwise(F.lit(-1)))
    dropped = firsts.withColumn("owner", F.min("first").over(across)).where(beaten | (F.col("_doc") > F.col("owner")))

    bit = F.expr("shiftleft(1L, CAST(line % 64 AS INT))")
    return dropped.groupBy("_doc", "_version", F.expr("CAST(line DIV 64 AS INT)").alias("word")).agg(
        F.bit_or(bit).alias("bits")).groupBy("_doc", "_version").agg(
        F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("bitmap"),
        F.sum(F.bit_count("bits")).alias("n_dropped"))


def with_kept_text(marked: DataFrame) -> DataFrame:
    """Add ``kept_text``: the lines of ``text`` that ``bitmap`` keeps, joined again; all of them if it is null."""
    gap = lambda entry, i: entry["word"] - F.when(i == 0, 0).otherwise(F.get("bitmap", i - 1)["word"] + 1)
    dense = F.flatten(F.transform("bitmap", lambda entry, i: F.concat(
        F.array_repeat(F.lit(0).cast("long"), gap(entry, i)), F.array(entry["bits"]))))
    # Lines and words are columns before a lambda looks into them, so that they are built once per text.
    ready = marked.withColumns({
        "_lines": F.when(F.col("bitmap").isNotNull(), text_lines(F.col("text"))), "_dense": dense})
    kept = F.filter("_lines", lambda line, i: F.call_function(
        "getbit", F.coalesce(F.get("_dense", (i / 64).cast("int")), F.lit(0).cast("long")), i % 64) == 0)
    return ready.withColumn("kept_text", F.when(F.size("_lines") >= 0, F.array_join(kept, "\n")).otherwise(
        F.coalesce("text", F.lit("")))).drop("_lines", "_dense")


def dedup_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """All rows and columns of ``docs`` plus ``bitmap``, ``n_lines``, ``n_dropped`` and ``kept_text``.

    See ``drop_bitmaps`` for which lines go and how odd rows count. A column of
    ``docs`` that has the name of an added one is replaced.
    """
    keyed = with_document_key(docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns)).alias("_row")))
    marked = keyed.join(drop_bitmaps(docs, min_chars), ["_doc", "_version"], "left")
    added = with_kept_text(marked).withColumns({
        "n_lines": F.size(text_lines(F.col("text"))).cast("long"), "n_dropped": F.coalesce("n_dropped", F.lit(0))})
    new = ["bitmap", "n_lines", "n_dropped", "kept_text"]
    return added.select(*(F.col("_row")[c].alias(c) for c in docs.columns if c not in new), *new)
