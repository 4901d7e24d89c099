"""Whitens embedding vectors along the leading principal components of the whole table.

The components are found by a block Jacobi-Davidson method that never forms
the covariance matrix.  It only needs products of the covariance with a few
columns, and each product is one Spark pass over the stored vectors: a task
centres its rows before it multiplies them, and Spark adds up the tasks'
results.  Between passes the driver holds only dimension-sized columns:

1. Rayleigh-Ritz: the small problem inside the current subspace gives estimates.
2. Estimates whose residual has reached double precision are locked.
3. For the others, a projected correction equation is solved by a few MINRES
   steps.  All of them share each pass.
4. The corrections widen the subspace.  A subspace at its limit restarts from
   its best estimates.

Entries become whole numbers first (a fixed-point grid), so sums and squared
deviations are exact at any number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.sources.sinks import store_aside

#: An entry c is stored as floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Larger entries leave the fixed-point grid and count as not finite.
LARGEST_ENTRY = 2.0 ** 30
#: A pair is locked when its residual is this small beside the largest eigenvalue.
TOLERANCE = 200 * np.finfo(float).eps
#: Components with less variance than this share of the first one are no directions of the data.
NO_VARIANCE = 1e-12
INNER_STEPS = 4
MAX_OUTER = 200

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: row count, exact sums per dimension, eigenpairs by falling eigenvalue."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """Each component's share of the whole variance."""
        return [float(v / self.trace) for v in self.values]


def fixed_point(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, x)`` of every usable vector, stored, with ``x`` as whole numbers.

    Left out: NULL vectors, vectors with NULL, non-finite or huge entries, and
    vectors of another length than most (of equally frequent lengths, the longest counts).
    """
    def entry_fits(c: Column) -> Column:
        return F.coalesce(F.abs(c.cast("double")) < LARGEST_ENTRY, F.lit(False))

    usable = (embeddings.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("v"))
              .where(F.col("v").isNotNull() & (F.size("v") > 0) & F.forall("v", entry_fits)))
    grid = F.transform("v", lambda c: F.floor(c.cast("double") * SCALE).cast("bigint") + F.lit(OFFSET))
    stored = store_aside(usable.select("id", grid.alias("x")), "vectors")
    lengths = (stored.groupBy(F.size("x").alias("d")).count()
               .orderBy(F.desc("count"), F.desc("d")).limit(1).collect())
    return stored.where(F.size("x") == lengths[0]["d"]) if lengths else stored


def _rows(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """The vectors of an Arrow batch as a matrix, one row each."""
    lists = batch.column(batch.schema.get_field_index(column))
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _added_up(fit: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of ``of_rows(matrix)``, a flat array of fixed size; one pass over ``fit``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_rows(_rows(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             ["place", "part"])

    parts = fit.select("x").mapInArrow(partial, f"place int, part {kind}")
    rows = parts.groupBy("place").agg(F.sum("part").alias("total")).collect()
    out = np.zeros(len(rows), dtype=np.int64 if kind == "bigint" else np.float64)
    for r in rows:
        out[r["place"]] = r["total"]
    return out


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` minus the mean; the subtraction is done on whole numbers, so nothing cancels."""
    return (n * x - sums) / float(n)


def covariance_product(fit: DataFrame, n: int, sums: np.ndarray) -> Product:
    """A function giving covariance times columns, by one pass over ``fit`` for all columns."""

    def product(columns: np.ndarray) -> np.ndarray:
        def of_rows(x: np.ndarray) -> np.ndarray:
            c = _centred(x, n, sums)
            return (c.T @ (c @ columns)).ravel()

        return _added_up(fit, of_rows, "double").reshape(columns.shape) / n

    return product


def minres(product: Product, shifts: np.ndarray, known: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of P (A - shift) P t = right, one per column, P projecting ``known`` out.

    Every step applies A once to all columns together.
    """

    def project(m: np.ndarray) -> np.ndarray:
        return m - known @ (known.T @ m)

    def unit(m: np.ndarray, size: np.ndarray) -> np.ndarray:
        return np.divide(m, size, out=np.zeros_like(m), where=size > 0)

    v = project(right)
    size = np.linalg.norm(v, axis=0)
    goal, floor = size.copy(), size * 1e-14
    v, v_old = unit(v, size), np.zeros_like(v)
    beta = np.zeros_like(size)
    c, c_old, s, s_old = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    w, w_old, found = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    for _ in range(steps):
        image = project(product(v) - v * shifts)
        alpha = np.sum(v * image, axis=0)
        following = image - alpha * v - beta * v_old
        following -= v * np.sum(v * following, axis=0)
        beta_next = np.linalg.norm(following, axis=0)
        turned = c * alpha - c_old * s * beta
        length = np.hypot(turned, beta_next)
        second, third = s * alpha + c_old * c * beta, s_old * beta
        w, w_old = unit(v - third * w_old - second * w, length), w
        c_old, s_old = c, s
        c, s = unit(turned, length), unit(beta_next, length)
        found = found + c * goal * w
        goal = -s * goal
        v, v_old = unit(following, np.where(beta_next > floor, beta_next, 0)), v
        beta = beta_next
        if not np.any(np.abs(goal) > floor):
            break
    return found


def _new_directions(basis: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Orthonormal columns that widen ``basis`` by the span of ``candidates``."""
    size = np.linalg.norm(candidates, axis=0)
    fresh = candidates[:, size > 0] / size[size > 0]
    for _ in range(2):
        fresh = fresh - basis @ (basis.T @ fresh)
    left, strength, _ = np.linalg.svd(fresh, full_matrices=False)
    left = left[:, strength > 1e-10]
    left = left - basis @ (basis.T @ left)
    return np.linalg.qr(left)[0][:, :basis.shape[0] - basis.shape[1]]


def leading_pairs(product: Product, dims: int, wanted: int, inner_steps: int = INNER_STEPS,
                  seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors, by block Jacobi-Davidson."""
    random = np.random.default_rng(seed)
    basis = np.linalg.qr(random.standard_normal((dims, wanted)))[0]
    image = product(basis)
    limit = max(4 * wanted, 40)
    for _ in range(MAX_OUTER):
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        ritz, ritz_image = basis @ turn[:, :wanted], image @ turn[:, :wanted]
        residual = ritz_image - ritz * theta[:wanted]
        wrong = np.linalg.norm(residual, axis=0)
        open_pairs = wrong > TOLERANCE * max(theta[0], 0.0)
        if not open_pairs.any() or basis.shape[1] == dims:
            return theta[:wanted], ritz
        if basis.shape[1] + open_pairs.sum() > limit:
            kept = turn[:, :2 * wanted]
            basis, image = basis @ kept, image @ kept
        steps = minres(product, theta[:wanted][open_pairs], ritz, -residual[:, open_pairs], inner_steps)
        fresh = _new_directions(basis, steps)
        if not fresh.shape[1]:
            fresh = _new_directions(basis, random.standard_normal((dims, 1)))
        basis, image = np.hstack([basis, fresh]), np.hstack([image, product(fresh)])
    raise ArithmeticError(f"{int(open_pairs.sum())} components did not converge in {MAX_OUTER} rounds")


def fit_whitening(fit: DataFrame, components: int = 32) -> Whitening | None:
    """The transform of stored fixed-point vectors; ``None`` without vectors or without any variance.

    Directions without variance are no components, so fewer than asked may come out.
    """
    moments = _added_up(fit, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    if not len(moments):
        return None
    sums, n = moments[:-1], int(moments[-1])
    trace = float(_added_up(fit, lambda x: np.array([np.square(_centred(x, n, sums)).sum()]), "double")[0]) / n
    if trace == 0:
        return None
    values, vectors = leading_pairs(covariance_product(fit, n, sums), len(sums), min(components, len(sums)))
    real = values > NO_VARIANCE * values[0]
    model = Whitening(n, sums, values[real], vectors[:, real], trace)
    k = len(model.values)

    def spread(x: np.ndarray) -> np.ndarray:
        w = _whitened(model, x)
        return np.append((w.T @ w).ravel(), w.sum(axis=0))

    sums_of = _added_up(fit, spread, "double") / n
    covariance = sums_of[:k * k].reshape(k, k) - np.outer(sums_of[k * k:], sums_of[k * k:])
    return Whitening(n, sums, model.values, model.vectors, trace, float(np.abs(covariance - np.eye(k)).max()))


def _whitened(model: Whitening, x: np.ndarray) -> np.ndarray:
    return _centred(x, model.n, model.sums) @ (model.vectors / np.sqrt(model.values))


def _deviations(model: Whitening, x: np.ndarray) -> pa.Array:
    """Exact sums of squares of ``n * x - sums``; NULL where one exceeds a 64-bit number."""
    y = model.n * x - model.sums
    if float(np.abs(y).max(initial=0)) ** 2 * y.shape[1] < 2.0 ** 62:
        return pa.array(np.square(y).sum(axis=1))
    exact = np.square(y.astype(object)).sum(axis=1)
    return pa.array([int(v) if v < 2 ** 63 else None for v in exact], pa.int64())


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 32) -> tuple[DataFrame, Whitening | None]:
    """``(id, deviation, whitened)`` of every usable vector, and the fitted transform.

    ``whitened`` holds one coordinate per component, by falling variance, with
    unit variance and no correlation over the table.  ``deviation`` is the sum
    over dimensions of ``(n * x - sum)**2``.  See :func:`fixed_point` for the
    vectors left out.  Repeated vectors and ids stay; other columns are
    ignored.  An empty table, or one whose vectors are all equal, gives no rows.
    """
    fit = fixed_point(embeddings, id_col, vector_col)
    model = fit_whitening(fit, components)
    kind = fit.schema["id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch)
                coordinates = _whitened(model, x)
                ends = np.arange(0, coordinates.size + 1, coordinates.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), _deviations(model, x),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(coordinates.ravel()))],
                    ["id", "deviation", "whitened"])

    rows = fit if model is not None else fit.limit(0)
    return rows.mapInArrow(apply, f"id {kind}, deviation bigint, whitened array<double>"), model
