"""Token files: exact round trips against the tokenizer itself, and codes against their known best length."""

from __future__ import annotations

import heapq
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import token_files
from paddock.llm.storage import new_folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def made_up_texts() -> list[str | None]:
    r = random.Random(5)
    odd = [" ", "  ", "\n", "\t ", "\x1c", "\x85", "\xa0", " ", "　 ", "'s", "'", "12", "é", "漢字", "!?", "\x00", "🙂",
           "word", "Wörter", "<|endoftext|>", "<|"]
    return [None, "", " ", "a", "word " * 3000, "x" * 9000,
            *("".join(r.choice(odd) for _ in range(r.randint(1, 40))) for _ in range(400))]


def test_encoder_equals_the_tokenizer(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "SLICE", 7)
    with open(VOCABULARY, encoding="utf-8") as f:
        encoder = token_files.ByteEncoder(f.read())
    assert encoder.by_word
    for text in filter(None, made_up_texts()):
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids, repr(text)


def test_files_give_back_every_document(spark, tokenizer):
    texts = made_up_texts()
    rows = [(i * 7 % 1009, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash"), (3000, "twice", ""), (3000, "twice", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    folder = new_folder(spark, "test-token-files")
    token_files.write_token_files(docs, VOCABULARY, folder)
    got = token_files.read_token_files(spark, folder).collect()
    start, want = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(((r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in got), key=lambda r: r[1]) == want


def test_empty_table_gives_empty_files(spark):
    folder = new_folder(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, folder)
    assert token_files.read_token_files(spark, folder).collect() == []


def test_codes_are_as_short_as_can_be():
    r = np.random.default_rng(1)
    for n in (1, 2, 3, 50, 400):
        counts = (r.pareto(0.7, n) * 10 + 1).astype(np.int64)
        heap, best = counts.tolist(), 0
        heapq.heapify(heap)
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            best += both
            heapq.heappush(heap, both)
        free = token_files.code_lengths(counts, 40)
        assert n == 1 or (free * counts).sum() == best
        limit = max(1, (n - 1).bit_length() + 1)
        short = token_files.code_lengths(counts, limit)
        assert short.max() <= limit and (2.0 ** -short).sum() == (0.5 if n == 1 else 1)
        ids = r.permutation(10 * n)[:n]
        code, text = token_files.Code.of(ids, short), ids[r.integers(0, n, 3001)]
        for size in (1, 255, 256, 257, 3001):
            assert (code.unpack(*code.pack(text[:size]), size) == text[:size]).all()
