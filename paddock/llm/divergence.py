"""How far the sources of each language differ in the words they use.

Term counts of all groups (a source within a language) form a sparse matrix of
groups by terms. It is cut into tiles, and each tile's k²-tree (k = 2) marks which
quadrants hold a count at all. Two rows of groups go down the tree together: a
quadrant that is empty for both has one price for all its terms, so only leaves
with a count in either group are looked at one by one. All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import saved

# Bytes of a text with A-Z in lower case and a blank for all others up to 0x7F but letters.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
HELD = 500_000  # counts that a task gathers before it passes them on
TILE_GROUPS, TILE_TERMS = 32, 1024


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents that hold it) of every group.

    Each group also has a row with an empty term and zeros, so that groups without any term stay known.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, holders = defaultdict(Counter), defaultdict(Counter)

        def counted() -> pa.RecordBatch:
            rows = [(*group, term, n, holders[group][term]) for group, terms in uses.items() for term, n in terms.items()]
            uses.clear()
            holders.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()),
                            ("docs", pa.int64())])
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                lang, source, text = batch.slice(at, 100).columns
                for group, t in zip(zip(lang.to_pylist(), source.to_pylist()), text):
                    terms = t.as_py().translate(LETTERS).split()
                    uses[group].update(terms)
                    uses[group][b""] += 0
                    holders[group].update(set(terms))
                if sum(map(len, uses.values())) > HELD:
                    yield counted()
        if uses:
            yield counted()

    read = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    partial = read.mapInArrow(of, "lang string, source string, term binary, n long, docs long")
    return partial.withColumn("term", F.col("term").cast("string")).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, from 1; exact for counts of any size."""
    scaled = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.call_function("div", scaled, (total + 2 * terms).cast("decimal(20,0)")) + 1


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def quadrants(filled: np.ndarray) -> list[np.ndarray]:
    """Which quadrants hold anything, from the whole matrix down to single cells; both sides are powers of two."""
    levels = [filled]
    while levels[-1].size > 1:
        rows, columns = levels[-1].shape
        a, b = min(rows, 2), min(columns, 2)
        levels.append(levels[-1].reshape(rows // a, a, columns // b, b).any(axis=(1, 3)))
    return levels[::-1]


def joint_gaps(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], n_terms: int) -> np.ndarray:
    """Summed gaps between every row of ``left`` and every row of ``right``.

    Both hold the shares (rows by terms), where there is a count, and each row's share
    without a count. Quadrants are followed level by level; where both sides are empty,
    their terms are only counted.
    """
    (p, filled_p, empty_p), (q, filled_q, empty_q) = left, right
    a = b = c = np.zeros(1, np.int32)
    unused = np.zeros((1, 1), np.int64)  # terms that neither row holds
    trees = list(zip(quadrants(filled_p), quadrants(filled_q)))
    for at, (tree_p, tree_q) in enumerate(trees):
        if at:
            rows, columns = tree_p.shape[0] // len(unused), tree_p.shape[1] // trees[at - 1][0].shape[1]
            unused = unused.repeat(rows, axis=0).repeat(rows, axis=1)
            i, j, k = (x.ravel().astype(np.int32) for x in np.indices((rows, rows, columns)))
            a, b, c = ((x[:, None] * n + y).ravel() for x, n, y in ((a, rows, i), (b, rows, j), (c, columns, k)))
        width = filled_p.shape[1] // tree_p.shape[1]
        live = tree_p[a, c] | tree_q[b, c]
        terms = np.clip(n_terms - c[~live] * width, 0, width)
        np.add.at(unused, (a[~live], b[~live]), terms)
        a, b, c = a[live], b[live], c[live]
    x, y = p[a, c], q[b, c]
    x0, y0 = empty_p[:, None], empty_q[None, :]
    found = unused * ((x0 - y0) ** 2 // np.maximum(x0 + y0, 1))
    np.add.at(found, (a, b), (x - y) ** 2 // (x + y))
    return found


def _tile_gaps(rows: pa.Table) -> pa.Table:
    """Gaps between the groups of two blocks over the terms of one tile.

    Terms that only groups of other blocks use are not here: ``seen`` counts those that are, ``unseen_gap``
    prices one of the others.
    """
    rows = rows.sort_by([("source", "ascending")])
    lang, first, last = (rows.column(c)[0].as_py() for c in ("lang", "first", "last"))
    terms = rows.column("term").combine_chunks().dictionary_encode()
    place = terms.indices.fill_null(-1).to_numpy()
    block, share_, empty = (rows.column(c).to_numpy() for c in ("block", "share", "empty"))
    columns = 1 << max(0, len(terms.dictionary) - 1).bit_length()

    def side(which: int) -> tuple[pa.Array, tuple[np.ndarray, ...]]:
        own = np.flatnonzero(block == which)
        names = rows.column("source").take(pa.array(own)).combine_chunks().dictionary_encode()
        row, n = names.indices.to_numpy(), len(names.dictionary)
        height = 1 << (n - 1).bit_length()
        base = np.zeros(height, np.int64)
        base[row] = empty[own]
        p, filled = np.repeat(base[:, None], columns, axis=1), np.zeros((height, columns), bool)
        used = place[own] >= 0
        p[row[used], place[own][used]] = share_[own][used]
        filled[row[used], place[own][used]] = True
        return names.dictionary, (p, filled, base)

    (left, p), (right, q) = side(first), side(last)
    if len(p[0]) != len(q[0]):  # the last block may be lower than the others
        height = max(len(p[0]), len(q[0]))
        p, q = (tuple(np.pad(m, [(0, height - len(m))] + [(0, 0)] * (m.ndim - 1)) for m in s) for s in (p, q))
    found = joint_gaps(p, q, len(terms.dictionary))[:len(left), :len(right)]
    a, b = np.triu_indices(len(left), 1) if first == last else (x.ravel() for x in np.indices(found.shape))
    x0, y0 = p[2][a], q[2][b]
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": left.take(pa.array(a)),
                     "item": right.take(pa.array(b)), "value": found[a, b], "seen": np.full(len(a), len(terms.dictionary)),
                     "terms": np.full(len(a), rows.column("terms")[0].as_py()),
                     "unseen_gap": (x0 - y0) ** 2 // np.maximum(x0 + y0, 1)})


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every group of ``docs``.

    Terms are runs of letters (all characters above 0x7F count as letters), A-Z in lower case. A language
    keeps those that at least ``min_docs`` of its documents hold. Part ``pair`` sets a source against every
    other source of its language; part ``term`` names up to ``top_terms`` terms that the source uses more
    than the language as a whole. Ranks go by falling value, then by item. Null text, language and source
    are read as empty text. Groups without terms take part; a language without kept terms has pairs
    of value 0. Rows count as often as they occur, an empty table gives no rows, and only these three columns
    are read.
    """
    counted = saved(term_counts(docs), "term-counts")
    kept = counted.where("term != ''").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs")
    cells = saved(counted.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    languages = cells.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    blocks = F.ceil(F.count("*").over(Window.partitionBy("lang")) / TILE_GROUPS).cast("int")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = saved(counted.where("term = ''").select("lang", "source").join(
        cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
        languages, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]).withColumns({
            "block": F.floor(nth / TILE_GROUPS).cast("int"), "blocks": blocks,
            "tiles": F.greatest(F.lit(1), F.ceil(F.col("terms") / TILE_TERMS)).cast("int"),
            "empty": F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)}), "groups")
    shares = cells.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))

    # Every tile knows all groups of its language, with or without a count in it.
    columns = ["lang", "source", "block", "blocks", "terms", "empty", "tile", "term", "share"]
    known = groups.withColumns({"tile": F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)),
                                "term": F.lit(None).cast("string"), "share": F.lit(0).cast("long")})
    used = shares.withColumn("tile", F.pmod(F.xxhash64("term"), F.col("tiles")).cast("int"))
    dealt = known.select(*columns).union(used.select(*columns)).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"first": F.least("block", "other"), "last": F.greatest("block", "other")}).drop("other", "blocks")
    gaps = dealt.groupBy("lang", "tile", "first", "last").applyInArrow(
        _tile_gaps, "lang string, source string, item string, value long, seen long, terms long, unseen_gap long")
    total = F.sum("value") + (F.max("terms") - F.sum("seen")) * F.max("unseen_gap")
    pairs = gaps.groupBy("lang", "source", "item").agg(total.alias("value")).select(
        "lang", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"),
                                                                       F.col("source").alias("item")))).alias("_pair"), "value")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overall = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = shares.where((F.col("n") > 0) & (F.col("share") > overall)).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("share"), overall).alias("value"))
    return pairs.select("lang", "_pair.source", F.lit("pair").alias("part"), "_pair.item", "value").withColumn(
        "rank", F.row_number().over(ranked)).union(
        terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))
