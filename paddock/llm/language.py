"""Language identification by cross-parsing.

A suffix automaton per language holds every substring of a sample of its words.
Parsing a text against it takes the longest match again and again; the language
whose sample rebuilds the text from the fewest phrases, weighted by the bits that
name one phrase, is the text's language.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.words import words

UNKNOWN = "und"
WORDS = 10_000  # words of each language that training looks at, the most frequent first
BLOCK = 1 << 21  # bytes of text parsed side by side
BREAK = 1 << 30  # set in a transition that ends a phrase


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] != length[p] + 1:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = clone
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                q = clone
            link[new] = q
        last = new
    return moves


class LanguageModel(NamedTuple):
    languages: list[str]
    symbols: np.ndarray  # byte -> column of the tables; bytes no sample holds share column 0
    tables: list[np.ndarray]  # per language: state x symbol -> next state, with BREAK if a new phrase begins
    bits: list[float]  # per language: bits to name one phrase


def frequent_words(rows: DataFrame) -> Iterator[tuple[str, bytes]]:
    """(language, word) of whole texts in lower case, the most frequent words of each language first."""
    counted = rows.select("lang", F.explode(words(F.lower("text"))).alias("word")).groupBy("lang", "word").count()
    best = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    listed = counted.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= WORDS).orderBy("lang", "nth")
    return ((r.lang, r.word.encode()) for r in listed.collect())


def train(ranked: Iterable[tuple[str, bytes]], sample_bytes: int) -> LanguageModel:
    """Fit on (language, word) pairs, best first; each language keeps words up to ``sample_bytes``."""
    chosen: dict[str, list[bytes]] = {}
    for language, word in ranked:
        own = chosen.setdefault(language, [])
        if sum(map(len, own)) + len(own) + len(word) < sample_bytes:
            own.append(word)
    kept = {language: b" " + b" ".join(chosen[language]) + b" " for language in sorted(chosen)}
    used = sorted(set().union(*kept.values())) if kept else []
    symbols = np.zeros(256, np.uint8 if len(used) < 255 else np.int64)
    symbols[used] = np.arange(1, len(used) + 1)
    tables = []
    for text in kept.values():
        moves = suffix_automaton(text)
        stray = len(moves)  # after a byte that the language never has: whatever follows begins a phrase
        restart = np.full(len(used) + 1, stray, np.int32)
        restart[[symbols[c] for c in moves[0]]] = list(moves[0].values())
        table = np.tile(restart | BREAK, (stray + 1, 1))
        for state, out in enumerate(moves):
            table[state, [symbols[c] for c in out]] = list(out.values())
        tables.append(table.astype(np.int32))
    return LanguageModel(list(kept), symbols, tables, [math.log2(len(t) + 1) for t in kept.values()])


def _code_lengths(model: LanguageModel, texts: list[list[bytes]]) -> np.ndarray:
    """Bits that each language needs for each text, given as its words."""
    joined = b" ".join([b"", *(b" ".join(w) for w in texts if w), b""])
    buffer = model.symbols[np.frombuffer(joined, np.uint8)]
    size = np.fromiter((len(w) + 2 for text in texts for w in text), np.int64)  # with the blanks around
    owner = np.repeat(np.arange(len(texts)), [len(w) for w in texts])
    start = np.cumsum(size - 1) - (size - 1)
    order = np.argsort(-size, kind="stable")
    start, size, owner = start[order], size[order], owner[order]
    active = np.searchsorted(-size, -np.arange(size.max(initial=0)))  # how many words have a byte at each place
    out = np.zeros((len(texts), len(model.languages)))
    for k, table in enumerate(model.tables):
        state, phrases = np.zeros(len(size), np.int32), np.ones(len(size), np.int32)
        for at, n in enumerate(active):
            moved = table[state[:n], buffer[start[:n] + at]]
            phrases[:n] += moved >> 30
            state[:n] = moved & (BREAK - 1)
        out[:, k] = np.bincount(owner, phrases, len(texts)) * model.bits[k]
    return out


def identify(model: LanguageModel, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language and confidence of each text: the share of the best language when every bit saved doubles its odds."""
    found = [(UNKNOWN, 0.0)] * len(texts)
    known = [i for i, t in enumerate(texts) if model.languages and t and any(map(str.isalpha, t))]
    while known:
        block, size = [], 0
        while known and (not block or size + len(texts[known[-1]]) < BLOCK):
            block.append(known.pop())
            size += len(texts[block[-1]])
        bits = _code_lengths(model, [texts[i].lower().encode("utf-8", "replace").split() for i in block])
        for i, row in zip(block, bits):
            best = int(row.argmin())
            found[i] = model.languages[best], float(1 / np.exp2(np.maximum(row[best] - row, -1000)).sum())
    return found


def drawn(labelled: DataFrame, label: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of every label, and how many rows each label has in all.

    Rows are drawn by a hash of ``doc_id``, so reruns draw the same. Rows without a label are left out.
    """
    usable = labelled.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(label).count().collect()}
    if not counts:
        return usable, counts
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))))
    return usable.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < share[F.col(label)] * 1_000_000), counts


def sample_texts(rows: DataFrame, label: str) -> list[tuple]:
    """(label, text) of drawn rows, in an order that partitions don't change."""
    return [(r[0], r[1]) for r in rows.where(F.col("text").isNotNull()).select(
        label, "text", F.xxhash64("doc_id").alias("h")).orderBy("h", label).collect()]


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 150,
                       sample_bytes: int = 12_000) -> DataFrame:
    """All rows and columns of ``docs`` plus ``lang_pred`` and ``score`` (0 to 1).

    The model learns from ``text`` and ``lang`` of ``labelled``: the whole texts of about ``per_language``
    documents of each language. Their most frequent words, ``sample_bytes`` in all, make up the language's
    automaton; words equally frequent go in code point order. Texts are parsed word by word. Prediction reads
    the whole text and nothing else, so repeated texts get equal results; of equally good languages the
    first by name wins. Null texts and texts without a letter are ``und`` with score
    0, and so is everything if there is nothing to learn from. Columns of ``docs``
    named like the added ones are replaced.
    """
    model = train(frequent_words(drawn(labelled, "lang", per_language)[0]), sample_bytes)
    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*rest).schema.add("lang_pred", "string").add("score", "double")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = identify(model, batch.column(rest.index("text")).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=schema.names)
    return docs.select(*rest).mapInArrow(of, schema)
