"""Whitening of embedding vectors along their principal components.

The components are the leading eigenvectors of the covariance, found by the
Jacobi-Davidson method. The covariance itself is never built: each step multiplies
it with a block of vectors in one distributed pass over the centred table. On the
driver there are only a few vectors as long as an embedding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import saved

STEPS, SHIFT = 64, 1_000_000  # a component c becomes floor(STEPS * c) + SHIFT
TINY = 1e-300

Operator = Callable[[np.ndarray], np.ndarray]


def minres(apply: Operator, b: np.ndarray, steps: int, enough: float = 0.01) -> np.ndarray:
    """Approximate solutions of ``apply(x) = b`` for each column of ``b``; ``apply`` is symmetric in each column.

    Stops once every residual is down to the share ``enough``, or after ``steps`` products.
    """
    norm = lambda x: np.maximum(np.linalg.norm(x, axis=0), TINY)
    x, w, w_old, v_old = (np.zeros_like(b) for _ in range(4))
    beta = start = norm(b)
    v, rest = b / beta, beta
    cos = cos_old = np.ones(b.shape[1])
    sin = sin_old = np.zeros(b.shape[1])
    for _ in range(steps):
        av = apply(v)
        alpha = (v * av).sum(axis=0)
        av = av - alpha * v - beta * v_old
        after = norm(av)
        turned = cos * alpha - cos_old * sin * beta
        size = np.hypot(turned, after)
        w, w_old = (v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w) / size, w
        cos_old, sin_old, cos, sin = cos, sin, turned / size, after / size
        x = x + cos * rest * w
        rest = -sin * rest
        v, v_old, beta = av / after, v, after
        if (np.abs(rest) <= enough * start).all():
            break
    return x


def _new_directions(t: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``t`` outside the spaces of ``known``."""
    t = t / np.maximum(np.linalg.norm(t, axis=0), TINY)
    for _ in range(3):
        for q in known:
            t = t - q @ (q.T @ t)
        u, s, _ = np.linalg.svd(t, full_matrices=False)
        t = u[:, s > 1e-8]
    return t


def leading_eigenpairs(multiply: Operator, dims: int, count: int, inner_steps: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive operator.

    Ritz pairs come from a growing subspace. For each pair still wanted, MINRES solves the
    correction equation, projected off all pairs at hand; all pairs share each product.
    Pairs whose residual is down to rounding are locked from the top and leave the subspace.
    """
    count, rounding = min(count, dims), dims * np.finfo(float).eps
    locked, values = np.empty((dims, 0)), np.empty(0)
    basis = _new_directions(np.random.default_rng(dims).standard_normal((dims, min(dims, count + 4))))
    images = multiply(basis)
    while True:
        inside = basis.T @ images
        theta, turn = np.linalg.eigh((inside + inside.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        wanted = count - len(values)
        if not len(theta) or wanted <= 0 and theta[0] <= values.min():
            break
        residual = images - basis * theta
        residual -= locked @ (locked.T @ residual)
        whole = basis.shape[1] + len(values) == dims
        open_ = np.linalg.norm(residual, axis=0) > rounding * max(theta[0], values.max(initial=0))
        n = len(theta) if whole or not open_.any() else int(open_.argmax())
        locked, values = np.hstack([locked, basis[:, :n]]), np.append(values, theta[:n])
        basis, images, residual, theta = basis[:, n:], images[:, n:], residual[:, n:], theta[n:]
        m = max(1, count - len(values))
        if whole or len(values) >= count and not len(theta):
            break
        if basis.shape[1] > 6 * count:
            basis, images = basis[:, :3 * count], images[:, :3 * count]
        near = np.hstack([locked, basis[:, :m]])
        off = lambda x: x - near @ (near.T @ x)
        shifts = theta[:m]
        t = minres(lambda x: off(multiply(off(x)) - off(x) * shifts), -off(residual[:, :m]), inner_steps)
        new = _new_directions(t, locked, basis)
        if not new.shape[1]:  # corrections within rounding of what is known: take a direction of chance
            new = _new_directions(np.random.default_rng(len(values)).standard_normal((dims, 1)), locked, basis)
        basis, images = np.hstack([basis, new]), np.hstack([images, multiply(new)])
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], locked[:, order]


def _scaled(lists: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and their whole-number form."""
    right = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(lists), dims), False).to_numpy(zero_copy_only=False))
    c = lists.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
    finite = np.isfinite(c).all(axis=1)
    return right[finite], np.floor(STEPS * c[finite]).astype(np.int64) + SHIFT


def _total(fit: DataFrame, dims: int, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``of`` (a flat array from a block of vectors) over the table, added up on the executors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [of(b.column(0).flatten().to_numpy().reshape(-1, dims)) for b in batches if b.num_rows]
        if found:
            total = sum(found[1:], found[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])
    rows = fit.select("x").mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])


def _squares(d: np.ndarray) -> pa.Array:
    """Exact sums of squares of each row."""
    if len(d) and float(np.abs(d).max()) ** 2 * d.shape[1] >= 2**63:
        return pa.array([Decimal(sum(int(x) ** 2 for x in row)) for row in d], pa.decimal128(38, 0))
    return pa.array((d * d).sum(axis=1)).cast(pa.decimal128(38, 0))


def whiten_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row per usable vector of ``vectors`` (``vec_id``, ``embedding``) and leading principal component.

    Vectors are scaled to whole numbers; mean and covariance are those of the distinct ones. ``whitened`` is the
    centred vector's projection on the component divided by its standard deviation. ``explained`` is the component's
    share of all variance, ``deviation`` the exact squared distance from the mean times ``n`` squared, with ``n``
    distinct vectors, and ``identity_error`` how far the whitened covariance is from the identity.

    Null vectors, vectors with null or non-finite entries, and vectors of another length than most (the
    longest of equally frequent ones) are left out. Directions without variance can't be whitened, so a table with
    fewer than two distinct vectors gives no rows. Ids may be null or repeat; other columns are not read.
    """
    result = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    spark = vectors.sparkSession
    most = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("dims")).count().orderBy(
        F.desc("count"), F.desc("dims")).first()
    if most is None:
        return spark.createDataFrame([], result)
    dims = most["dims"]

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _scaled(batch.column(0), dims)[1]
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * dims)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], ["x"])

    fit = saved(vectors.select("embedding").mapInArrow(scale, "x array<long>").distinct(), "distinct-vectors")
    sums = _total(fit, dims, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    n, sums = (int(sums[-1]), sums[:-1]) if len(sums) else (0, sums)
    if n < 2:
        return spark.createDataFrame([], result)
    centred = lambda x: (n * x - sums) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        def of(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return (c.T @ (c @ block)).ravel() / n
        return _total(fit, dims, of).reshape(dims, -1)

    values, axes = leading_eigenpairs(multiply, dims, components)
    varied = values > dims * np.finfo(float).eps * values[0]
    scales = axes[:, varied] / np.sqrt(values[varied])
    k = scales.shape[1]

    def moments(x: np.ndarray) -> np.ndarray:
        c = centred(x)
        w = c @ scales
        return np.concatenate([(w.T @ w).ravel(), [(c * c).sum()]]) / n

    found = _total(fit, dims, moments)
    explained, error = values[varied] / found[-1], float(np.abs(found[:-1].reshape(k, k) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = _scaled(batch.column(1), dims)
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), n)), _squares(n * x - sums).take(each), pa.array((centred(x) @ scales).ravel()),
                pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(project, result)
