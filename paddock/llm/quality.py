"""Quality filtering by weak supervision.

Simple rules vote good, vote bad or abstain on each document. Expectation
maximisation estimates from their agreement, without labels, how accurate each
rule is; the posterior probability of good text then decides, so that no single
rule can throw a document out.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import saved
from paddock.llm.words import words

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"

# Name of each rule: (condition for a vote of good, condition for a vote of bad), as SQL over the
# statistics below. Between the two it abstains.
RULES = {
    "marks": ("n_marks <= 0.4 * n_words", "n_marks > 0.8 * n_words"),
    "symbols": ("n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "word_length": ("word_chars BETWEEN 3 * n_words AND 10 * n_words", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    "repetition": ("n_repeat_words <= 0.05 * n_words", "n_repeat_words > 0.15 * n_words"),
    "repeated_lines": ("n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"),
    "capitals": ("n_capitals <= 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    "length": ("n_words >= 50", "n_words < 10"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over the whole text: words, characters in words, symbols, capitals,
    marks (neither letter, digit nor blank), lines, repeated lines (``n_dup_lines``) and words inside five-word windows that occur twice or more
    (``n_repeat_words``). Null and empty texts count 0 words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0)
    # Each array is a column before a lambda looks into it; as a mere expression it would be built
    # again for every element. A window is known by the hash of its five word hashes.
    split = docs.select("doc_id", text.alias("text"), words(text).alias("words"))
    split = split.withColumns({"ids": F.transform("words", lambda w: F.xxhash64(w)), "lines": lines})
    split = split.withColumn("windows", F.when(F.size("ids") < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size("ids") - WINDOW),
                    lambda i: F.xxhash64(*(F.get("ids", i + k) for k in range(WINDOW))))))
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    split = split.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(placed)).otherwise(
        F.array().cast("array<struct<h:bigint,i:int>>")))
    same = lambda x, k: F.coalesce(F.get("placed", k)["h"] == x["h"], F.lit(False))
    split = split.withColumn("starts", F.sort_array(F.transform(
        F.filter("placed", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])))
    return split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", r"[^\p{L}\p{N}\s]+", ""))).cast("long").alias("n_marks"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("starts")).cast("long").alias("n_repeat_words"))


def _covered(starts: Column) -> Column:
    """Number of words in the union of the windows that begin at the sorted positions ``starts``."""
    state = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("at"))
    return F.aggregate(starts, state, lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(WINDOW), i - s["at"])).alias("n"), i.alias("at")), lambda s: s["n"])


def votes() -> list[Column]:
    """One column per rule: 1 good, -1 bad, 0 no opinion."""
    return [F.when(F.expr(good), 1).when(F.expr(bad), -1).otherwise(0).alias(f"vote_{name}")
            for name, (good, bad) in RULES.items()]


class Accuracy(NamedTuple):
    """How often a rule that votes is right, on good and on bad documents.

    Most bad documents are bad in one way only, so the rules for the other ways call
    them good; two figures per rule keep those votes from outweighing the one that counts.
    """

    good: float
    bad: float


def posterior(prior: float, accuracy: dict[str, Accuracy]) -> Column:
    """Probability that a document is good, from its votes, with rules independent given the quality."""
    def likelihood(if_good: Callable, if_bad: Callable) -> Column:
        return reduce(Column.__mul__, (F.when(F.col(f"vote_{n}") == 1, if_good(a)).when(
            F.col(f"vote_{n}") == -1, if_bad(a)).otherwise(1.0) for n, a in accuracy.items()))
    good = F.lit(prior) * likelihood(lambda a: a.good, lambda a: 1 - a.good)
    bad = F.lit(1 - prior) * likelihood(lambda a: 1 - a.bad, lambda a: a.bad)
    return good / (good + bad)


def estimate_accuracies(voted: DataFrame, rounds: int = 30) -> tuple[float, dict[str, Accuracy]]:
    """Prior share of good documents and accuracies of each rule, by expectation maximisation.

    Documents with equal votes are alike, so the rounds run over the counts of at
    most 3^rules vote patterns. The start says what the rules mean: most documents
    are good, a bad vote is rare on them, and a rule spots two in five bad ones.
    Estimates stay within bounds that keep that meaning.
    """
    names = [f"vote_{n}" for n in RULES]
    patterns = saved(voted.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns").cache()
    prior, accuracy = 0.85, dict.fromkeys(RULES, Accuracy(0.97, 0.4))
    bounded = lambda right, cast, low, high, start: min(high, max(low, ((right or 0) + start) / ((cast or 0) + 1)))
    for _ in range(rounds):
        weighed = patterns.withColumn("good", posterior(prior, accuracy) * F.col("n")).withColumn(
            "bad", F.col("n") - F.col("good"))
        sums = weighed.agg(F.sum("n").alias("all"), F.sum("good").alias("good"), *(
            F.sum(F.when(F.col(f"vote_{n}") == v if v else F.col(f"vote_{n}") != 0, F.col(side))).alias(f"{n}_{side}_{v}")
            for n in RULES for side, own in (("good", 1), ("bad", -1)) for v in (own, 0))).first()
        if not sums["all"]:
            break
        before, prior = prior, min(0.98, max(0.5, sums["good"] / sums["all"]))
        accuracy = {n: Accuracy(bounded(sums[f"{n}_good_1"], sums[f"{n}_good_0"], 0.9, 0.999, 0.97),
                                bounded(sums[f"{n}_bad_-1"], sums[f"{n}_bad_0"], 0.1, 0.99, 0.4)) for n in RULES}
        if abs(before - prior) < 1e-3:
            break
    patterns.unpersist()
    return prior, accuracy


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Statistics, votes, ``quality`` (posterior), ``base_failed`` and ``kept`` of every row of ``docs``.

    A document fails the base rule with fewer than 10 words, or if over a fifth of
    its words lie in repeated five-word windows. It is kept if it passes that and its
    posterior is at least ``threshold``. Null and empty texts have no words and fail.
    Null and repeated ids pass through; other columns are not read.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    voted = saved(text_statistics(docs).select("*", *votes(), failed.alias("base_failed")), "votes")
    prior, accuracy = estimate_accuracies(voted.where(~F.col("base_failed")))
    return voted.withColumn("quality", posterior(prior, accuracy)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
