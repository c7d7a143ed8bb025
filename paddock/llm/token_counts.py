"""Token counts of a SentencePiece BPE vocabulary, mostly by looking words up.

No piece of such a vocabulary spans the start of a word, so a text's count is the
sum over its words. Which vocabulary strings encode alone as one token is settled
once before the scan; words that match one count as 1, and only the rest is merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "▁"  # what the vocabulary writes for a blank
# A word with the blanks before it, blanks before a line end or the end, or a line feed.
UNITS = re.compile(f"{START}*[^{START}\n]+|{START}+|\n")
REMEMBERED = 200_000


class TokenCounter:
    """Counts tokens of whole texts; holds the model file's bytes, so workers need no file."""

    def __init__(self, model: bytes):
        self.model = model
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.vocab_size())
                  if not (self.encoder.is_control(i) or self.encoder.is_unknown(i) or self.encoder.is_byte(i))]
        if any(START in p.lstrip(START) or ("\n" in p and p != "\n") for p in pieces):
            raise ValueError("the vocabulary has pieces that span words; its texts can't be counted word by word")
        self.bare = len(self._merge("\n")) - 1  # tokens of the blank that the encoder puts before a text
        self.single = frozenset(p for p in pieces if self._count(p) == 1)
        self.seen: dict[str, int] = {}

    def __reduce__(self):
        return TokenCounter, (self.model,)

    def _merge(self, text: str) -> list[int]:
        return self.encoder.encode(text, num_threads=1)

    def _count(self, unit: str) -> int:
        """Tokens of one unit. The encoder puts a blank before its input, which stands for the unit's first
        blank; before a unit without one, a line feed keeps that blank apart."""
        if unit.startswith(START):
            return len(self._merge(unit[1:].replace(START, " "))) if len(unit) > 1 else 1
        return len(self._merge("\n" + unit)) - self.bare - 1

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        total, single, seen = 0, self.single, self.seen
        for unit in UNITS.findall(START + text.replace(" ", START)):
            if unit in single:
                total += 1
                continue
            n = seen.get(unit)
            if n is None:
                n = 1 if unit == "\n" else self._count(unit)
                if len(seen) >= REMEMBERED:
                    seen.clear()
                if len(unit) < 100:
                    seen[unit] = n
            total += n
        return total


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    Counts equal the encoder's for the whole text, without begin and end tokens. Null
    and empty texts have 0 bytes and tokens. Null and repeated ids pass through;
    other columns are not read.
    """
    with open(model_file, "rb") as f:
        counter = TokenCounter(f.read())

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [counter.count(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(
        of, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
