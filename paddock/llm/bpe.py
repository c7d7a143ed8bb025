"""BPE encoding and decoding of whole texts, long ones in parallel pieces.

Blanks always part tokens, and so do changes between letters, digits and other
characters. A text's encoding therefore strings together those of its runs, and
frequent runs are encoded once per worker. Long texts are
cut in halves, quarters and so on at arbitrary places and encoded as separate
rows. Concatenation then climbs the tree: a window around each join is encoded
again, and grows until its tokens agree with those on both sides.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

RUNS = re.compile(r"[^ \t\n\r\x0b\x0c]+")
# In texts of Western letters alone, case and normal form are simple, and runs can be as short as the
# tokenizer's own words: contractions, letters, single digits, other characters.
WESTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
                     r"|[^\t-\r \x85\xa0a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff0-9\xb2\xb3\xb9\xbc-\xbe]+")
REMEMBERED = 200_000


class Tokens(NamedTuple):
    """Ids with the places in the text that each stands for."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def cut(self, first: int, last: int, shift: int = 0) -> Tokens:
        return Tokens(self.ids[first:last], self.starts[first:last] + shift, self.ends[first:last] + shift)


class Encoder:
    """Encodes and decodes as its tokenizer does, without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.seen: dict[str, tuple[int, str, str]] = {}
        self.older: dict[str, tuple[int, str, str]] = {}
        # Lower-casing and the split above have to be what the tokenizer does with such text.
        probe = "It'S a\xc9\xdf-\xb5\xd7x12\xbd,!? <|b|> \xab\xbb'Re"
        runs = WESTERN.findall(probe.lower())
        self.western = self._ids(probe) == [i for run in runs for i in self._ids(run)] and all(
            self._ids(run) == [t.id for t in self.tokenizer.model.tokenize(run)] for run in runs if run.isascii())
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __reduce__(self):
        return Encoder, (self.definition,)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _runs(self, text: str) -> tuple[list[str], bool]:
        """Runs that encode on their own, and whether each is a single word of the tokenizer."""
        if self.western and not any(t in text for t in self.special):
            try:
                text.encode("latin-1")
                return WESTERN.findall(text.lower()), True
            except UnicodeEncodeError:
                pass
        return RUNS.findall(text), False

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, their ids joined by blanks, and the decoded text."""
        runs, short = self._runs(text)
        seen, older, model = self.seen, self.older, self.tokenizer.model
        for run in set(runs).difference(seen):
            known = older.get(run)
            if known is None:
                if short and run.isascii() and run.isprintable():  # one word as the vocabulary spells it: just merge
                    pairs = [(t.id, t.value) for t in model.tokenize(run)]
                else:
                    e = self.tokenizer.encode(run, add_special_tokens=False)
                    pairs = list(zip(e.ids, e.tokens))
                known = len(pairs), " ".join([str(i) for i, _ in pairs]), " ".join([t for _, t in pairs])
            seen[run] = known
        found = [x for x in map(seen.__getitem__, runs) if x[0]]
        if len(seen) > REMEMBERED:  # what is not used again before the next change is forgotten
            self.seen, self.older = {}, seen
        ids = " ".join([x[1] for x in found])
        return sum([x[0] for x in found]), ids, self.decode(ids, found)

    def decode(self, ids: str, found: list[tuple[int, str, str]] | None = None) -> str:
        """The text of ids joined by blanks. Without a decoder of its own, a tokenizer puts blanks between
        tokens, so runs that are at hand need no second look-up."""
        if found is not None and self.tokenizer.decoder is None:
            return " ".join([x[2] for x in found])
        return self.tokenizer.decode(list(map(int, ids.split())), skip_special_tokens=False)

    def tokens(self, text: str) -> Tokens:
        e = self.tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(e.offsets, np.int64).reshape(-1, 2)
        return Tokens(np.array(e.ids, np.int64), spans[:, 0], spans[:, 1])

    def join(self, text: str, left: Tokens, right: Tokens, cut: int) -> Tokens:
        """Tokens of ``text`` from those of ``text[:cut]`` and ``text[cut:]``, both with places in ``text``."""
        reach = 16
        while True:
            i, j = max(0, len(left.ids) - reach), min(len(right.ids), reach)
            whole_left, whole_right = i == 0, j == len(right.ids)
            start = 0 if whole_left else int(left.starts[i])
            end = len(text) if whole_right else int(right.ends[j - 1])
            window = self.tokens(text[start:end])
            window = window.cut(0, len(window.ids), start)
            # The window's outermost tokens may suffer from its own ends, so both sides have to agree further in.
            a = (0, 0) if whole_left else agreement(left.cut(i, len(left.ids)), window, cut, False)
            b = (len(right.ids), len(window.ids)) if whole_right else agreement(right.cut(0, j), window, cut, True)
            if a and b and a[1] <= b[1]:
                parts = left.cut(0, i + a[0]), window.cut(a[1], b[1]), right.cut(b[0], len(right.ids))
                return Tokens(*(np.concatenate(x) for x in zip(*parts)))
            reach *= 2


def agreement(side: Tokens, window: Tokens, cut: int, after: bool) -> tuple[int, int] | None:
    """Places, in ``side`` and ``window``, of a boundary with four equal tokens around it on the outer side of the cut.

    The boundary lies past the window's first (or last) four tokens. Tokens of one
    letter that share a place are no boundary.
    """
    known = {(int(s), int(e), int(t)): k for k, (t, s, e) in enumerate(zip(*side))}
    same = [known.get((int(s), int(e), int(t)), -9) for t, s, e in zip(*window)]
    places = range(len(same) - 6, 3, -1) if after else range(4, len(same) - 2)
    for k in places:
        run = same[k - 2:k + 2]
        if run[0] >= 0 and run == list(range(run[0], run[0] + 4)) and window.ends[k - 1] <= window.starts[k] and (
                window.starts[k - 2] >= cut if after else window.ends[k + 1] <= cut):
            return run[2], k
    return None


def concatenated(encoder: Encoder, pieces: list[str], tokens: list[Tokens]) -> Tokens:
    """Tokens of the joined pieces, neighbours first, then neighbours of those, up to the whole text."""
    while len(pieces) > 1:
        texts, joined = [], []
        for k in range(0, len(pieces) - 1, 2):
            cut = len(pieces[k])
            texts.append(pieces[k] + pieces[k + 1])
            joined.append(encoder.join(texts[-1], tokens[k], tokens[k + 1].cut(0, len(tokens[k + 1].ids), cut), cut))
        if len(pieces) % 2:
            texts.append(pieces[-1])
            joined.append(tokens[-1])
        pieces, tokens = texts, joined
    return tokens[0]


def encode_documents(docs: DataFrame, tokenizer_file: str, piece_chars: int = 32_768) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by blanks) and ``decoded`` of every row of ``docs``.

    Texts of over two pieces go in parallel pieces of ``piece_chars`` characters. Special
    strings in a text become special tokens, as the tokenizer has it. Null and empty
    texts have no tokens, an empty ``ids`` and an empty ``decoded``. Null and repeated
    ids pass through; other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    result = "doc_id long, n_tokens long, ids string, decoded string"

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                n, ids, decoded = zip(*(encoder.encode(t.as_py()) for t in part.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"])

    def piece(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            parts = [encoder.tokens(t) for t in pdf["piece"]]
            yield pdf.assign(ids=[p.ids for p in parts], starts=[p.starts for p in parts], ends=[p.ends for p in parts])

    def together(pdf: pd.DataFrame) -> pd.DataFrame:
        copies = int((pdf["nth"] == 0).sum())  # of rows that repeat id and text
        pdf = pdf.drop_duplicates("nth").sort_values("nth")
        tokens = [Tokens(*map(np.asarray, t)) for t in zip(pdf["ids"], pdf["starts"], pdf["ends"])]
        ids = " ".join(map(str, concatenated(encoder, list(pdf["piece"]), tokens).ids.tolist()))
        row = {"doc_id": pdf["doc_id"].iloc[0], "n_tokens": len(ids.split()), "ids": ids, "decoded": encoder.decode(ids)}
        return pd.DataFrame([row] * copies).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.char_length("text") > 2 * piece_chars
    nth = F.sequence(F.lit(0), F.expr(f"CAST((char_length(text) - 1) DIV {piece_chars} AS INT)"))
    pieces = texts.where(long).select("doc_id", "text", F.xxhash64("text").alias("version"), F.explode(nth).alias("nth")).select(
        "doc_id", "version", "nth", F.expr(f"substring(text, nth * {piece_chars} + 1, {piece_chars})").alias("piece"))
    encoded = pieces.repartition("doc_id", "version", "nth").mapInPandas(
        piece, "doc_id long, version long, nth int, piece string, ids array<long>, starts array<long>, ends array<long>")
    return texts.where(~long).mapInArrow(whole, result).union(
        encoded.groupBy("doc_id", "version").applyInPandas(together, result))
