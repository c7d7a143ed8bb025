"""Token ids of a corpus in compact files, and reading them back.

Frequent ids get short codes: a canonical Huffman code from the counts of the whole
corpus, with a limit on the code length so that one table look-up decodes an id.
A folder of such files holds two Parquet tables:

* ``codes``: each id with the length of its code. Codes are canonical, so lengths say it all.
* ``blocks``: whole documents in order, some 250,000 ids a block. Each block has the ids and sizes of its
  documents, the codes as one run of bits, and the bit where every 256th id begins. A reader starts
  at all these places at once and needs no other block.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.storage import saved

BLOCK_IDS, STRIDE = 1 << 18, 256
REMEMBERED = 500_000
SLICE = 1 << 20  # characters split into words at a time
# White space as Unicode has it. No byte-level token runs from another character into it.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
WORD_END = re.compile(f"(?<=[^{BLANK}])(?=[{BLANK}])")
# The tokenizer's own split of texts that Latin-1 can hold, where letters, digits and blanks are few.
LATIN = {"L": r"a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "N": r"0-9\xb2\xb3\xb9\xbc-\xbe", "S": r"\t-\r \x85\xa0"}
LATIN_WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+".format(**LATIN))


class Known(dict):
    """Words with their ids; a word that isn't known yet is looked up."""

    def __init__(self, look_up: Callable[[str], bytes]):
        super().__init__()
        self.look_up = look_up

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.look_up(word)
        return ids


class ByteEncoder:
    """Token ids of a text as its tokenizer gives them, each frequent word looked up once."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        size = self.tokenizer.get_vocab_size()
        self.stored = [i.to_bytes(self.kind.itemsize, "little") for i in range(size)]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = parts.get("normalizer") is None and split.get("type") == "ByteLevel" and not split.get(
            "add_prefix_space") and split.get("use_regex", True)
        self.words, self.runs = Known(self._word), Known(self._ids)

    def __reduce__(self):
        return shared_encoder, (self.definition,)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of one word of the tokenizer's own split; byte-level vocabularies spell a blank as Ġ."""
        if word.isascii() and word.isprintable():
            return b"".join([self.stored[t.id] for t in self.tokenizer.model.tokenize(word.replace(" ", "\u0120"))])
        return self._ids(word)

    def encode(self, text: str) -> bytes:
        if not self.by_word or any(t in text for t in self.special):
            return self._ids(text)
        try:
            text.encode("latin-1")
            split, known = LATIN_WORD, self.words
        except UnicodeEncodeError:
            split, known = WORD, self.runs
        found, at = [], 0
        while at < len(text):
            cut = WORD_END.search(text, at + SLICE)
            end = cut.start() if cut else len(text)
            found.append(b"".join(map(known.__getitem__, split.findall(text, at, end))))
            at = end
            if len(known) > REMEMBERED:
                known.clear()
        return b"".join(found)


@lru_cache(1)
def shared_encoder(definition: str) -> ByteEncoder:
    """One encoder for all tasks of a worker, so that words stay known."""
    return ByteEncoder(definition)


def _all_ids(column: pa.Array, kind: np.dtype) -> np.ndarray:
    """The ids of all rows of a column of id strings, one after the other."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], kind)[ends[0] // kind.itemsize:ends[-1] // kind.itemsize]


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Lengths of the best prefix code for ``counts`` (all above 0) with no code over ``max_bits`` bits.

    Package-merge: on every level, the cheapest pairs of the level before compete with single symbols.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(float)
    merged, single = weights, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        at = np.argsort(both, kind="stable")
        merged = both[at]
        single.append(at < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(single):
        own = int(level[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Code(NamedTuple):
    """A canonical code: codes in order of length, then of id."""

    bits: int  # length of the longest code
    length: np.ndarray  # by id
    code: np.ndarray  # by id, in the highest bits of 64
    table: np.ndarray  # next ``bits`` bits -> id and, in the lowest 5 bits, length

    @classmethod
    def of(cls, ids: np.ndarray, lengths: np.ndarray) -> Code:
        order = np.lexsort([ids, lengths])
        ids, lengths = ids[order], lengths[order]
        bits = int(lengths.max(initial=1))
        room = 1 << (bits - lengths)
        length, code = np.zeros(int(ids.max(initial=0)) + 1, np.int64), np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        length[ids], code[ids] = lengths, (np.cumsum(room) - room).astype(np.uint64) << np.uint64(64 - bits)
        table = np.repeat(ids << 5 | lengths, room)
        return cls(bits, length, code, np.pad(table, (0, (1 << bits) - len(table))))

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes of ``ids`` as one run of bits, and the bit where every 256th begins."""
        length = self.length[ids]
        ends = np.cumsum(length)
        starts = ends - length
        word, shifted = starts >> 5, self.code[ids] >> (starts & 31).astype(np.uint64)
        n = (int(ends[-1]) >> 5) + 2 if len(ids) else 2
        # Codes never share a bit, so adding them up sets the bits.
        words = np.bincount(word, shifted >> np.uint64(32), n) + np.bincount(word + 1, shifted & np.uint64(2**32 - 1), n)
        return words.astype(">u4").tobytes(), starts[::STRIDE]

    def unpack(self, run: bytes, starts: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a run; all stretches between known places are decoded side by side."""
        words = np.frombuffer(run, ">u4").astype(np.uint64)
        words = words[:-1] << np.uint64(32) | words[1:]
        at, out = starts.astype(np.int64), np.zeros((STRIDE, len(starts)), np.uint32)
        mask = np.uint64((1 << self.bits) - 1)
        for k in range(min(n, STRIDE)):
            if k == (n - 1) % STRIDE + 1:  # the last stretch may be shorter
                at = at[:-1]
            entry = self.table[(words[at >> 5] >> (64 - self.bits - (at & 31)).astype(np.uint64) & mask).astype(np.int64)]
            out[k, :len(at)] = entry >> 5
            at = at + (entry & 31)
        return out.T.ravel()[:n]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, max_bits: int = 16) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and store the ids in ``folder``, which must not exist.

    Each document's ids end with ``end_id``; null and empty texts have only that. Documents are stored in
    ascending order of ``doc_id``, nulls first, equal ids by content. Special strings in a text become special tokens, as
    the tokenizer has it. ``max_bits`` is raised where there are more different ids than codes of that length.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = ByteEncoder(f.read())
    end = np.array([end_id], encoder.kind).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = pa.array([encoder.encode(t.as_py() or "") + end for t in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            own = np.bincount(_all_ids(batch.column(0), encoder.kind), minlength=len(total))
            own[:len(total)] += total
            total = own
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "n"])

    encoded = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary"), "ids")
    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    ids, lengths = counts["id"].to_numpy(np.int64), np.zeros(0, np.int64)
    if len(ids):
        lengths = code_lengths(counts["n"].to_numpy(), max(max_bits, (len(ids) - 1).bit_length()))
    code = Code.of(ids, lengths)
    docs.sparkSession.createDataFrame(
        pa.table({"id": ids, "bits": lengths.astype(np.int32)})).coalesce(1).write.parquet(f"{folder}/codes")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, total, held, sizes, names = TaskContext.get().partitionId(), 0, 0, [], [], []

        def block() -> pa.RecordBatch:
            run, starts = code.pack(np.concatenate(held))
            row = {"part": part, "before": before, "doc_ids": names, "sizes": sizes, "codes": run, "places": starts.tolist()}
            return pa.RecordBatch.from_pylist([row], BLOCKS)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(np.frombuffer(ids.as_buffer(), encoder.kind))
                sizes.append(len(held[-1]))
                names.append(doc_id)
                total += sizes[-1]
                if total - before >= BLOCK_IDS:
                    yield block()
                    before, held, sizes, names = total, [], [], []
        if held:
            yield block()

    encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(
        pack, BLOCKS_DDL).write.parquet(f"{folder}/blocks")


BLOCKS_DDL = ("part int, before long, doc_ids array<long>, sizes array<long>, codes binary, places array<long>")
BLOCKS = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int64())), ("codes", pa.binary()), ("places", pa.list_(pa.int64()))])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every stored document.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    codes = spark.read.parquet(f"{folder}/codes").toPandas()  # one row per id of the vocabulary in use
    code = Code.of(codes["id"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                part, start, before, doc_ids, sizes, run, places = (c[at] for c in batch.columns)
                sizes, places = sizes.values.to_numpy(), places.values.to_numpy()
                ends = np.cumsum(sizes)
                ids = code.unpack(run.as_py(), places, int(ends[-1])).astype("<u4").tobytes()
                first = start.as_py() + before.as_py()
                own = [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(first + ends - sizes), pa.array(sizes), pa.array(own, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS_DDL).parquet(f"{folder}/blocks")
    ids = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("part").agg(F.sum(ids).alias("n")).select(  # one row per file
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return blocks.join(starts, "part").select("part", "start", "before", "doc_ids", "sizes", "codes", "places").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")
