"""Near-duplicate documents by SimHash, searched with vantage-point trees.

The 64 fingerprint bits are cut into 16 blocks, one per tree level. A level
branches by the Hamming distance between its block and the same block of a
vantage point, 0 to 4. Distances of two fingerprints to the vantage point differ
by no more than the fingerprints do (the triangle bound), and as blocks do not
overlap, all levels share one search radius. So two fingerprints within the
radius lie in leaves whose distances differ by at most the radius in total, and
meet if each also visits the leaves half a radius away; every other branch is
pruned. Each leaf is a shard that compares its fingerprints exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.storage import saved

# Bits set at random, so that runs of equal bits in fingerprints do not crowd the outer branches.
VANTAGE = 0x5A3C96E1D2874BF0
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
STEP = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased. A bit is set if it is set in over half the XXH64 hashes (seed 42) of the
    word shingles, repeats included. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes split at ASCII blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    ends = ends[-n:]
    counts = np.zeros((8, 8), np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, STEP):
        spans = zip(starts[at:min(at + STEP, n)].tolist(), ends[at:at + STEP].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        byte = hashes.view(np.uint8).reshape(-1, 8)
        for k in range(8):
            counts[k] += np.bincount(byte[:, k], minlength=256) @ BITS
    return int(np.packbits((2 * counts > n).ravel(), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, fingerprint long")


def leaves(print_: Column, radius: int) -> Column:
    """Leaves of the tree that a fingerprint visits, each as its 16 distances packed into a long."""
    def masked(x: Column, shift: int, mask: int) -> Column:
        return F.shiftrightunsigned(x, shift).bitwiseAND(F.lit(mask))
    x = print_.bitwiseXOR(F.lit(VANTAGE))
    # Bits set in each block of four, one distance in each four bits of the sum.
    own = F.array(sum((masked(x, k, 0x1111111111111111) for k in range(1, 4)), masked(x, 0, 0x1111111111111111)))

    def around(leaf: Column) -> Column:
        moves = [leaf]
        for level in range(16):
            distance = masked(leaf, 4 * level, 0xF)
            moves += [F.when(distance < 4, leaf.bitwiseXOR(F.shiftleft(distance.bitwiseXOR(distance + 1), 4 * level))),
                      F.when(distance > 0, leaf.bitwiseXOR(F.shiftleft(distance.bitwiseXOR(distance - 1), 4 * level)))]
        return F.array_compact(F.array(*moves))

    for _ in range((radius + 1) // 2):
        own = F.array_distinct(F.flatten(F.transform(own, around)))
    return own


def linked(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect exactly those fingerprints of a leaf that steps within the radius connect.

    Grows one group at a time: members just reached are compared with all that are
    still free. Yields at most one link per fingerprint instead of all pairs.
    """
    free = prints
    while len(free) > 1:
        reached, free = free[:1], free[1:]
        root = reached[0]
        while len(reached) and len(free):
            near = np.zeros(len(free), bool)
            for at in range(0, len(reached), 256):
                near |= (np.bitwise_count(free[:, None] ^ reached[None, at:at + 256]) <= radius).any(axis=1)
            reached, free = free[near], free[~near]
            if len(reached):
                yield np.full(len(reached), root), reached


def links_in_leaves(rows: DataFrame, radius: int) -> DataFrame:
    """Compare within each ``leaf`` of a table sorted by leaf; returns links ``a``, ``b``."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(pairs: list) -> pa.RecordBatch:
            ends = (np.concatenate([p[k] for p in pairs]) if pairs else np.empty(0, np.uint64) for k in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], ["a", "b"])

        def compare(leaf: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(leaf)) + 1
            starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(leaf)]))
            size = ends - starts
            pairs = []
            for n in (2, 3, 4):  # nearly all leaves with company are this small: all at once
                at = starts[size == n]
                for i in range(n):
                    for j in range(i + 1, n):
                        near = np.bitwise_count(prints[at + i] ^ prints[at + j]) <= radius
                        pairs.append((prints[at + i][near], prints[at + j][near]))
            for i in np.flatnonzero(size > 4):
                pairs.extend(linked(prints[starts[i]:ends[i]], radius))
            return batch_of(pairs)

        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the leaf that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            leaf, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            prints = prints.view(np.uint64)  # bits of a negative number would be counted on its absolute value
            cut = int(np.searchsorted(leaf, leaf[-1]))
            if cut or (held and held[-1][0][-1] != leaf[-1]):
                held.append((leaf[:cut], prints[:cut]))
                yield compare(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((leaf[cut:], prints[cut:]))
        if held:
            yield compare(*(np.concatenate(x) for x in zip(*held)))
    return rows.select("leaf", "fingerprint").mapInArrow(of, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every row of ``docs``.

    Fingerprints link at ``max_bits`` or fewer differing bits; the component is the
    smallest ``doc_id`` reachable through links. Equal fingerprints are one node, so
    a large family of copies costs no more than a single document. Null and empty
    texts share fingerprint 0 and link like any other. Rows without an id take part;
    a component of only such rows is null. Repeated rows each get a row back.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    visits = nodes.select("fingerprint", F.explode(leaves(F.col("fingerprint"), max_bits)).alias("leaf"))
    links = links_in_leaves(visits.repartition("leaf").sortWithinPartitions("leaf", "fingerprint"), max_bits)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    placed = saved(nodes.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")), "placed-fingerprints")
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = saved(placed.join(least, "component").select("fingerprint", "component_id"), "named-fingerprints")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
