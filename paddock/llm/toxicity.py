"""Toxicity scores from a linear-chain conditional random field.

Documents are labelled, their words are not, so token labels follow from how much more
common a word, or its beginning, is in toxic documents: a toxic document's words that clearly
mark toxicity are its toxic tokens. The field tags every word of a text by its own evidence
and that of its neighbours.
Forward-backward marginals give the offending places, and their sums per document,
weighed by a small logistic model, the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.language import drawn, sample_texts

WORD = re.compile(r"\w+")
PREFIXES = range(8, 3, -1)
# Log-odds that part the levels of evidence. Level 0 is the edge of a text, level 1 a word without evidence.
ODDS = (-0.7, -0.1, 0.1, 0.7, 1.5, 2.2, 3.0, 4.0)
EDGE, NEW, LEVELS = 0, 1, len(ODDS) + 3
MARK = 2 + ODDS.index(1.5) + 1  # from this level on, a word marks toxicity
REMEMBERED = 300_000
WORDS_AT_ONCE = 500_000
SPANS = "array<struct<start: int, end: int, probability: double>>"


def keys(word: str) -> list[str]:
    """The word itself (with an end sign) and its beginnings, longest first."""
    return [word + "$", *(word[:k] for k in PREFIXES if k < len(word))]


def learn_levels(texts: list[str], toxic: np.ndarray) -> dict[str, int]:
    """Level of evidence of words and beginnings, from the number of toxic and other documents that hold them.

    The log-odds are drawn towards zero by their standard error, so that rare words do not count by chance.
    """
    counts = Counter(), Counter()
    for text, bad in zip(texts, toxic):
        counts[bool(bad)].update({k for w in {w.lower() for w in WORD.findall(text)} for k in keys(w)})
    n_bad = max(1, int(toxic.sum()))
    n_good = max(1, len(toxic) - n_bad)
    levels = {}
    for key in counts[0].keys() | counts[1].keys():
        bad, good = counts[1][key] + 0.5, counts[0][key] + 0.5
        if bad + good >= 4:
            odds = math.log(bad / n_bad * n_good / good)
            sure = math.copysign(max(0.0, abs(odds) - math.sqrt(1 / bad + 1 / good)), odds)
            levels[key] = 2 + sum(sure >= o for o in ODDS)
    return levels


class Field(NamedTuple):
    """Log-potentials of the toxic tag.

    ``emit[place, level]`` by the levels of the word before, the word itself and the word after;
    ``move[from, to]`` between the tags of neighbouring words.
    """

    emit: np.ndarray
    move: np.ndarray


def neighbours(level: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Levels of the word before, the word itself and the word after; texts begin where ``first`` is set."""
    last = np.append(first[1:], True)
    return np.stack([np.where(first, EDGE, np.roll(level, 1)), level, np.where(last, EDGE, np.roll(level, -1))])


def messages(pull: np.ndarray, move: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Weight of the toxic tag against the clean one at every word, given all words up to it.

    The texts lie end to end and are cut into equal stretches, which are walked side by side: once to learn
    what each stretch makes of any weight that enters it, and once with the weights that do enter.
    """
    n = len(pull)
    steps = max(1, math.isqrt(n))
    lanes = -(-n // steps)
    pull = np.append(pull, np.ones(lanes * steps - n)).reshape(lanes, steps).T.copy()
    start = np.append(first, np.ones(lanes * steps - n, bool)).reshape(lanes, steps).T
    (m00, m01), (m10, m11) = (np.where(start, 1.0, m) for m in move[0]), (np.where(start, 1.0, m) for m in move[1])
    a, b, c, d = np.ones(lanes), np.zeros(lanes), np.zeros(lanes), np.ones(lanes)
    for t in range(steps):
        a, b = a * m00[t] + b * m10[t], (a * m01[t] + b * m11[t]) * pull[t]
        c, d = c * m00[t] + d * m10[t], (c * m01[t] + d * m11[t]) * pull[t]
        size = a + b + c + d
        a, b, c, d = a / size, b / size, c / size, d / size
    enters, weight = np.ones(lanes), 1.0
    for i, (p, q, r, s) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        enters[i] = weight
        weight = (q + s * weight) / (p + r * weight)
    out = np.empty((steps, lanes))
    for t in range(steps):
        enters = pull[t] * (m01[t] + m11[t] * enters) / (m00[t] + m10[t] * enters)
        out[t] = enters
    return out.T.ravel()[:n]


def marginals(field: Field, around: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: P(word toxic), and P(tags) of every word and the one before it (0 where a text begins)."""
    pull = np.exp(sum(field.emit[place][levels] for place, levels in enumerate(around)))
    move = np.exp(field.move)
    ahead = messages(pull, move, first)
    back = messages(pull[::-1], move.T, np.append(first[1:], True)[::-1])[::-1]
    both = ahead * back / pull
    before = np.roll(ahead, 1)
    pairs = np.stack([np.full(len(pull), move[0, 0]), move[0, 1] * back, move[1, 0] * before, move[1, 1] * before * back])
    return both / (1 + both), (pairs / pairs.sum(axis=0) * ~first).reshape(2, 2, -1)


def groups(sizes: list[int]) -> Iterator[slice]:
    """Neighbouring texts that are read together, some ``WORDS_AT_ONCE`` words each time."""
    begin = words = 0
    for i, n in enumerate(sizes):
        words += n
        if words >= WORDS_AT_ONCE or i == len(sizes) - 1:
            yield slice(begin, i + 1)
            begin, words = i + 1, 0


def fit_field(chains: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, rounds: int = 25) -> Field:
    """Maximum likelihood by steps scaled to each feature's curvature, from texts, their labels and weights."""
    usual = np.zeros((3, LEVELS))
    usual[1, :MARK] = -3  # a word is clean unless something speaks against it
    field, sizes, parts = Field(usual, np.zeros((2, 2))), [len(c) for c in chains], []
    want_emit, want_move = np.zeros_like(usual), np.zeros((2, 2))
    count = lambda around, values: np.stack([np.bincount(at, values, LEVELS) for at in around])
    for own in groups(sizes):
        if sum(sizes[own]):
            level, first = joined(chains[own])
            around, heavy = neighbours(level, first), np.repeat(weight[own], sizes[own])
            tags = (level >= MARK) & np.repeat(toxic[own] == 1, sizes[own])
            want_emit += count(around, tags * heavy)
            want_move += np.bincount((2 * np.roll(tags, 1) + tags), heavy * ~first, 4).reshape(2, 2)
            parts.append((around, first, heavy))
    # Context is held back more than a word's own evidence, so that it alone doesn't make a word toxic.
    hold = 1 + 0.1 * want_emit[1].sum()
    holds = np.array([[hold], [1], [hold]])
    for _ in range(rounds if parts else 0):
        emit, bend, move = np.zeros_like(usual), np.zeros_like(usual), np.zeros((2, 2))
        for around, first, heavy in parts:
            p, pairs = marginals(field, around, first)
            emit += count(around, p * heavy)
            bend += count(around, p * (1 - p) * heavy)
            move += pairs @ heavy
        emit = (want_emit - emit - holds * (field.emit - usual)) / (bend + holds)
        move = (want_move - move - hold * field.move) / (move * (1 - move / max(1.0, move.sum())) + hold)
        field = Field(field.emit + 0.4 * np.clip(emit, -2, 2), field.move + 0.4 * np.clip(move, -2, 2))
    # A stronger mark never counts for less, even if no text to learn from held one so strong.
    field.emit[1, MARK:] = np.maximum.accumulate(field.emit[1, MARK:])
    return field


class ToxicityModel:
    """Levels of evidence, field and document weights; ``score`` and ``spans`` read whole texts."""

    def __init__(self, levels: dict[str, int], field: Field, weights: np.ndarray):
        self.levels, self.field, self.weights = levels, field, weights
        self.seen: dict[str, int] = {}

    def level(self, word: str) -> int:
        """The strongest mark among a word and its beginnings, or else what is known of the longest."""
        found = [self.levels[k] for k in keys(word.lower()) if k in self.levels]
        return max(found) if max(found, default=EDGE) >= MARK else (found or [NEW])[0]

    def chain(self, text: str) -> np.ndarray:
        """The level of every word of a text."""
        words, seen = WORD.findall(text), self.seen
        for w in set(words).difference(seen):
            seen[w] = self.level(w)
        out = np.fromiter(map(seen.__getitem__, words), np.int8, len(words))
        if len(seen) > REMEMBERED:
            seen.clear()
        return out

    def tag(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """P(toxic) of every word of every chain."""
        sizes = [len(c) for c in chains]
        if not sum(sizes):
            return [np.zeros(0) for _ in chains]
        level, first = joined(chains)
        return np.split(marginals(self.field, neighbours(level, first), first)[0], np.cumsum(sizes)[:-1])

    def features(self, tags: list[np.ndarray]) -> np.ndarray:
        """Per document: 1, toxic words expected, their share of the text and the strongest marginal."""
        sums = [(p.sum(), len(p), p.max(initial=0)) for p in tags]
        return np.array([(1, math.log1p(s), math.log1p(1000 * s / (n + 20)), top) for s, n, top in sums]).reshape(-1, 4)

    def read(self, texts: list[str | None], least: float = 0.5) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
        """Score and offending words (start, end, probability from ``least`` on) of every text, in order."""
        chains = [self.chain(t or "") for t in texts]
        for own in groups([len(c) for c in chains]):
            tags = self.tag(chains[own])
            scores = 1 / (1 + np.exp(-self.features(tags) @ self.weights))
            yield from ((float(s), places(t or "", p, least)) for t, p, s in zip(texts[own], tags, scores))

    def spans(self, text: str, least: float = 0.5) -> list[tuple[int, int, float]]:
        """Start, end and probability of every offending word of a text."""
        return next(self.read([text], least))[1]


def joined(chains: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Chains end to end, and where each begins."""
    level = np.concatenate(chains)
    first = np.zeros(len(level), bool)
    first[np.cumsum([0, *(len(c) for c in chains if len(c))])[:-1]] = True
    return level, first


def places(text: str, tags: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """Where the words tagged with at least this probability stand in the text."""
    if tags.max(initial=0) < least:
        return []
    return [(*m.span(), float(p)) for m, p in zip(WORD.finditer(text), tags) if p >= least]


def train(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Fit on documents and their labels (0 or 1).

    Field and weights learn from evidence that the other half of the documents gave,
    so that they see it as unsure as that of new texts.
    """
    half = np.where(toxic == 1, np.cumsum(toxic == 1), np.cumsum(toxic == 0)) % 2
    blank = Field(np.zeros((3, LEVELS)), np.zeros((2, 2)))
    learnt = [learn_levels([t for t, h in zip(texts, half) if h == k], toxic[half == k]) for k in (0, 1)]
    readers = [ToxicityModel(levels, blank, np.zeros(4)) for levels in learnt]
    chains = [readers[1 - h].chain(t) for t, h in zip(texts, half)]
    field = fit_field(chains, toxic, weight)
    reader = ToxicityModel({}, field, np.zeros(4))
    x = np.concatenate([reader.features(reader.tag(chains[own])) for own in groups([len(c) for c in chains])])
    w = np.zeros(4)
    for _ in range(25):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (toxic - p)) - 0.1 * w
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4), slope)
    return ToxicityModel(learn_levels(texts, toxic), field, w)


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1_500, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``spans`` of every row of ``docs``.

    ``spans`` holds start, end and probability of the words that are more likely toxic than not. The model learns
    from the documents that ``labels`` (``doc_id``, ``toxic``) names: the whole texts of about ``per_label``
    documents of each label. Scoring reads whole texts and nothing else, so repeated texts get equal scores. Null and
    empty texts score like a text without words and have no spans. Without both labels to learn from, every score
    is 0. Null and repeated ids pass through; an empty table gives an empty result.
    """
    known, counts = drawn(labels, "toxic", per_label)
    # The drawn ids are few at any size of the table, so the texts need no shuffle to find them.
    sample = sample_texts(docs.select("doc_id", "text").join(F.broadcast(known.select("doc_id", "toxic")), "doc_id"),
                          "toxic")
    toxic = np.array([int(label) for label, _ in sample])
    stands_for = np.array([max(1.0, counts[label] / per_label) for label, _ in sample])
    model = train([text for _, text in sample], toxic, stands_for) if len(set(toxic)) == 2 else None
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])))])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = list(model.read(texts)) if model else [(0.0, [])] * len(texts)
            spans = [[dict(zip(("start", "end", "probability"), s)) for s in own] for _, own in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in found], pa.float64()),
                                              pa.array(spans, schema.field("spans").type)], schema=schema)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, f"doc_id long, score double, spans {SPANS}").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
