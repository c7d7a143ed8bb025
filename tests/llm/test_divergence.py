"""Source divergence against plain loops over all terms and groups, on documents made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from paddock.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, lang string, source string, rank int, value string"


def plain(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = TERM.findall(lower(text))
        uses[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = set()
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        groups = {s: c for (l, s), c in uses.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        own, overall = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, p in own.items():
            pairs = [(sum(gap(p[t], q[t]) for t in kept), o) for o, q in own.items() if o != s]
            terms = [(gap(p[t], overall[t]), t) for t in kept if groups[s][t] and p[t] > overall[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("groups, terms", [(32, 1024), (2, 8)])
def test_divergence_equals_plain_loops(spark, monkeypatch, groups, terms):
    monkeypatch.setattr(divergence, "TILE_GROUPS", groups)
    monkeypatch.setattr(divergence, "TILE_TERMS", terms)
    r = random.Random(1)
    words = [f"{a}{b}" for a in ("Ka", "lo", "É", "nÜ", "漢", "x") for b in ("", "na", "RI", "é", "t", "zz")]
    rows = [(i, " ".join(r.choices(words[:r.randint(3, 36)], k=r.randint(0, 60))) + r.choice(["", "\n1,2", "\x7f'"]),
             r.choice(["en", "en", "de", None]), r.choice(["a", "a", "a", "b", "c", "é", None, "Z", "q1", "q2"]), 1, "clash")
            for i in range(400)]
    rows += [rows[0], (None, None, None, None, None, None), (1, None, "en", "silent", 0, ""), (2, "", "xx", "one", 0, ""),
             (3, "rare words", "xx", "two", 0, "")]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = divergence.source_divergence(docs, 5, 4).collect()
    assert {tuple(x) for x in got} == plain(rows, 5, 4) and len(got) == len(set(got))


def test_empty_table_gives_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []


def test_partial_counts_add_up(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "one two Two", "en", "a", 0, "") for i in range(50)], DOCS).coalesce(1)
    monkeypatch.setattr(divergence, "HELD", 3)
    assert {(x.term, x.n, x.docs) for x in divergence.term_counts(docs).collect()} == {
        ("", 0, 0), ("one", 50, 50), ("two", 100, 50)}
