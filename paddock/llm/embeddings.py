"""Near-duplicate embedding vectors by sorted passes over random hashes.

A hash names the nearest of some vectors drawn from the table. Each pass orders all
vectors lexicographically by several such hashes in a row and compares every vector with
its neighbours in that order. Similar vectors are neighbours in most passes, and passes
go on until pairs made right at the threshold, sorted along with the table, have all met.
Links of all passes are united into groups, and links are then counted inside the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from paddock.llm.components import connected_components
from paddock.llm.storage import saved

WINDOW = 1024  # neighbours on either side that a vector is compared with, at least
HASHES, VALUES = 3, 256  # hashes in a row, and most values of each
ROOM = 4096  # vectors of one part when links are counted
ROUNDING = 1e-5  # more than single precision can be off in a cosine


def _units(lists: pa.Array, dims: int) -> np.ndarray:
    x = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _partners(x: np.ndarray, threshold: float, rng: np.random.Generator) -> np.ndarray:
    """For each vector one right at the threshold, in the direction of its nearest neighbour, where it is crowded."""
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    aside = x[cosine.argmax(axis=1)] + 1e-9 * rng.standard_normal(x.shape)
    aside -= np.einsum("ij,ij->i", aside, x)[:, None] * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    return threshold * x + math.sqrt(max(0.0, 1 - threshold**2)) * aside


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of linked places; ``root`` holds the smallest place of each group."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


class Hasher:
    """Hashes of all passes for vectors of one length, drawn from ``pool``, in a table of ``n`` vectors."""

    def __init__(self, pool: np.ndarray, n: int, threshold: float):
        self.pool, self.threshold, self.values = pool.astype(np.float32), threshold, []
        cells = n / (4 * WINDOW)  # places for four windows each; further hashes put those in order
        for k in range(HASHES):
            self.values.append(int(min(VALUES, max(16 if k else 1, cells))))
            cells /= self.values[-1]

    def keys(self, x: np.ndarray, first: int, passes: int) -> np.ndarray:
        """The hashes of each pass as one number that sorts like them."""
        x, out = x.astype(np.float32), np.zeros((len(x), passes), np.int64)
        for p in range(passes):
            rng = np.random.default_rng(first + p)
            for values in self.values:
                c = self.pool[rng.choice(len(self.pool), min(values, len(self.pool)), replace=False)]
                # Of drawn vectors that link with each other one is enough: families of near copies stay together.
                c = c[~(np.tril(c @ c.T, -1) >= self.threshold).any(axis=1)]
                out[:, p] = out[:, p] * VALUES + (x @ c.T).argmax(axis=1)
        return out


def _linked(x: np.ndarray, a: slice, b: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs between two stretches of unit vectors with a cosine of at least ``threshold``."""
    cosine = x[a].astype(np.float32) @ x[b].astype(np.float32).T
    i, j = np.nonzero(cosine >= threshold - ROUNDING)
    sure = cosine[i, j] >= threshold + ROUNDING
    i, j = i + a.start, j + b.start
    unsure = np.flatnonzero(~sure)
    sure[unsure] = np.einsum("ij,ij->i", x[i[unsure]], x[j[unsure]]) >= threshold
    return i[sure], j[sure]


def _draw(nodes: DataFrame, threshold: float, miss: float) -> tuple[dict[int, Hasher], pa.Table]:
    """A hasher for each length of vectors, and pairs at the threshold: a vector made for each drawn ``partner``."""
    n_probes, hashers = math.ceil(3 / miss), {}  # if 3 / miss pairs have all met, misses are rarer than ``miss`` (at 95 %)
    probes = []
    for dims, n in nodes.groupBy("dims").count().collect():
        share = math.ceil(min(1.0, 1.2 * (n_probes + 8 * VALUES) / n) * 2**31)
        drawn = nodes.where((F.col("dims") == dims) & (F.pmod("h2", F.lit(2**31)) < share)).select("h", "h2", "id", "vector")
        drawn = drawn.toArrow().sort_by([("h", "ascending"), ("h2", "ascending")]).combine_chunks()
        x = _units(drawn.column("vector").combine_chunks(), dims)
        hashers[dims] = Hasher(x[-8 * VALUES:], n, threshold)
        if n > WINDOW:
            x = x[:n_probes]
            # Members of large families need no test: they meet others of their family anyway.
            alone = np.flatnonzero(((x @ x.T) >= threshold).sum(axis=1) < 2)
            x, drawn = x[alone], drawn.take(pa.array(alone))
            made = _partners(x, threshold + ROUNDING, np.random.default_rng(dims))
            probes.append(pa.table({"partner": drawn.column("id")[:len(x)], "dims": np.full(len(x), dims, np.int32),
                                    "vector": pa.array(made.tolist(), pa.list_(pa.float64()))}))
    return hashers, pa.concat_tables(probes) if probes else None


def _with_keys(rows: DataFrame, hashers: dict[int, Hasher], first: int, passes: int) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("dims").to_numpy()
            for dims in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == dims)))
                keys = hashers[dims].keys(_units(own.column("vector"), dims), first, passes)
                ends = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * passes)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], [*own.schema.names, "keys"])
    return rows.mapInArrow(of, StructType([*rows.schema, StructField("keys", ArrayType(LongType()))]))


def _pairs(a: np.ndarray, b: np.ndarray, made: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), made))], ["a", "b", "made"])


def _links_of_neighbours(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare sorted vectors with their neighbours, each link as (``a``, ``b``) to the smallest vector around.

    Made vectors are only compared with their partners and come out with ``made`` set.
    """
    last = None  # of the batch before, to compare across
    for batch in batches:
        place = np.stack([batch.column(c).to_numpy() for c in ("dims", "pass")])
        cuts = [0, *(np.flatnonzero((np.diff(place) != 0).any(axis=0)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            run, at = batch.slice(start, end - start), tuple(place[:, start])
            ids, partner = (run.column(c).fill_null(-1).to_numpy() for c in ("id", "partner"))
            made, x = run.column("partner").is_valid().to_numpy(zero_copy_only=False), _units(run.column("vector"), int(at[0]))
            if last and last[0] == at:
                ids, partner, made, x = (np.concatenate(c) for c in zip(last[1], (ids, partner, made, x)))
            root = np.arange(len(ids))
            for i in range(0, len(ids), WINDOW):
                a, b = _linked(x, slice(i, i + WINDOW), slice(i, i + 2 * WINDOW), threshold)
                met = np.concatenate([a[made[a] & ~made[b] & (partner[a] == ids[b])], b[made[b] & ~made[a] & (partner[b] == ids[a])]])
                real = (a < b) & ~made[a] & ~made[b]
                _join(root, a[real], b[real])
                if len(met):
                    yield _pairs(partner[met], partner[met], True)
            own = np.flatnonzero(root != np.arange(len(root)))
            yield _pairs(ids[own], ids[root[own]], False)
            last = at, tuple(c[-WINDOW:] for c in (ids, partner, made, x))


def _count_links(rows: pa.Table, threshold: float) -> pa.Table:
    """Links of each vector to others of its group, between two parts or inside one."""
    rows = rows.sort_by([("part", "ascending"), ("component", "ascending")]).combine_chunks()
    ids, n, part, group, sizes = (rows.column(c).to_numpy() for c in ("id", "n", "part", "component", "dims"))
    first, last = (rows.column(c)[0].as_py() for c in ("first", "last"))
    more = np.zeros(len(ids))
    for dims in np.unique(sizes):
        own = np.flatnonzero(sizes == dims)
        x = _units(rows.column("vector").combine_chunks().take(pa.array(own)), int(dims))
        middle = int(np.searchsorted(part[own], first, side="right"))
        for i in range(0, middle, WINDOW):
            for j in range(i if first == last else middle, len(own), WINDOW):
                a, b = slice(i, min(i + WINDOW, middle)), slice(j, j + WINDOW)
                if first == last and group[own[a]][-1] < group[own[b]][0]:
                    break  # in order of groups, so none is shared from here on
                a, b = _linked(x, a, b, threshold)
                same = (group[own[a]] == group[own[b]]) & ((a < b) | (first != last))
                a, b = own[a[same]], own[b[same]]
                more += np.bincount(a, n[b], len(ids)) + np.bincount(b, n[a], len(ids))
    return pa.table({"id": ids, "more": more.astype(np.int64)})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, miss: float = 0.001,
                           passes_at_once: int = 4) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors link at a cosine of at least ``threshold``, in double precision; ``n_links`` counts the
    vectors linked directly. The component is the smallest ``vec_id`` reachable, and its own row is the
    one kept. Equal vectors are one node with a count. Null and zero vectors, and those holding
    null or non-finite components, link with nothing, and so do vectors of different
    lengths. Rows without an id link with nothing and are kept. The number of passes
    follows from pairs made at the threshold where the vectors lie, so that such a pair is
    missed with probability ``miss``; ``passes_at_once`` bounds the copies of the vectors in flight. Links are
    counted exactly within each group, a group of m vectors at the cost of m x m comparisons.
    """
    e = F.col("embedding")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(
        F.forall(e, finite) & F.exists(e, lambda x: x != 0), F.lit(False))
    keyed = vectors.select("vec_id", F.when(usable, e).alias("vector"),
                           F.when(usable, F.xxhash64(e)).alias("h"), F.when(usable, F.xxhash64(e, F.lit(1))).alias("h2"))
    nodes = saved(keyed.where("vector IS NOT NULL").groupBy("h", "h2", "vector").agg(
        F.min("vec_id").cast("long").alias("id"), F.count("*").alias("n")).withColumn("dims", F.size("vector")), "vectors")
    hashers, probes = _draw(nodes, threshold, miss)
    columns = ["id", "partner", "dims", "vector"]
    rows = nodes.select("id", F.lit(None).cast("long").alias("partner"), "dims", "vector")
    open_probes = set()
    if probes is not None:
        spark, kind = vectors.sparkSession, nodes.schema["vector"].dataType
        made = spark.createDataFrame(probes).withColumns({"id": F.lit(None).cast("long"), "vector": F.col("vector").cast(kind)})
        rows, open_probes = saved(rows.union(made.select(*columns)), "vectors-and-probes"), set(probes.column("partner").to_pylist())

    found, at = None, 0
    while found is None or open_probes:
        placed = _with_keys(rows, hashers, at, passes_at_once).select(*columns, F.posexplode("keys").alias("pass", "key"))
        # Equal keys go in an order that changes from pass to pass, and may be spread over several tasks.
        order = ["dims", "pass", "key", "tie"]
        placed = placed.withColumn("tie", F.xxhash64("id", "partner", F.col("pass") + at))
        links = saved(placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("key", "tie").mapInArrow(
            lambda batches: _links_of_neighbours(batches, threshold), "a long, b long, made boolean"), "vector-links")
        open_probes -= {r.a for r in links.where("made").select("a").distinct().collect()}  # of some thousand
        own = links.where("NOT made").select("a", "b").distinct()
        found, at = own if found is None else found.union(own), at + passes_at_once

    groups = saved(connected_components(found).toDF("id", "component"), "vector-groups")
    members = nodes.select("id", "n", "dims", "vector").join(groups, "id")
    # Small groups share a part; a large one has several, and every two of them are compared in a task of their own.
    large = groups.groupBy("component").count().where(F.col("count") > ROOM).select(
        "component", F.ceil(F.col("count") / ROOM).cast("int").alias("parts"))
    shared = max(1, math.ceil(groups.count() / ROOM))
    placed = members.join(large, "component", "left").withColumns({
        "place": F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("component"), F.lit(shared))).otherwise(F.col("component")),
        "whole": F.col("parts").isNull(), "parts": F.coalesce("parts", F.lit(1))})
    tiles = placed.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns(
        {"first": F.least("part", "other"), "last": F.greatest("part", "other")}).drop("parts", "other")
    counts = tiles.groupBy("whole", "place", "first", "last").applyInArrow(
        lambda rows: _count_links(rows, threshold), "id long, more long").groupBy("id").agg(F.sum("more").alias("more"))
    named = saved(nodes.select("h", "h2", "id", "n").join(counts, "id", "left").join(groups, "id", "left").select(
        "h", "h2", (F.col("n") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "named-vectors")
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return keyed.select("vec_id", "h", "h2").join(named, ["h", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
